import os
import unicodedata

import pyarrow as pa
import sentencepiece
import tiktoken

from pricebars.llm import byte_bpe, token_counts
from tests.llm.rows import no_documents, odd_documents, random_texts

FOLDER = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def test_encoding_equals_the_tiktoken_library():
    words = byte_bpe.Vocabulary(byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken"), cache_size=1000)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    texts = [*random_texts(20_000, " 's'treveld  \n ab1².!é🙂\t　日"), "ab" * 5000, " " * 3000]
    ids, ends = words.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode_ordinary_batch(texts)
    assert words.decode(ids, ends).to_pylist() == [text.encode() for text in texts]


def test_every_character_is_split_as_the_library_does():
    words = byte_bpe.Vocabulary(byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken"), cache_size=1000)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=words.ranks, special_tokens={})
    surrogates = range(0xD800, 0xE000)
    # Most characters are in large blocks of one class, so the edges of all blocks are tried, and some from inside.
    kinds = [unicodedata.category(chr(i)) for i in range(0x110000)]
    points = [i for i in range(0x110000) if i not in surrogates and (i % 97 == 0 or kinds[i] != kinds[i - 1] or (kinds[i] == "Cn" and i < 0x32400))]
    texts = [f"a{chr(i)}b 1{chr(i)}2 {chr(i)}" for i in points]
    assert words.encode(pa.array(texts))[0].to_pylist() == library.encode_ordinary_batch(texts)


def test_encoding_round_trip_of_odd_rows(spark):
    ranks = byte_bpe.read_ranks(f"{FOLDER}/byte_bpe_50k.tiktoken")
    docs = odd_documents(spark).withColumnRenamed("kept", "token_ids")
    back = byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks).collect()
    assert len(back) == docs.count()
    assert all(row["decoded"].decode() == (row["text"] or "") for row in back)
    assert byte_bpe.decode(byte_bpe.encode(no_documents(spark), ranks), ranks).count() == 0


def test_counts_equal_the_sentencepiece_library(spark):
    path = f"{FOLDER}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as file:
        counter = token_counts.TokenCounter(file.read(), cache_size=1000)
    texts = ["", " ", "  ", "a ", " a", "<s> </s> <unk> <0x0A>", *random_texts(20_000, " ▁ab.é<s>\n🙂1  ")]
    for first in range(0, len(texts), 100):
        part = texts[first : first + 100]
        assert counter.count(part) == [len(ids) for ids in library.encode(part)]
    for row in token_counts.with_token_counts(odd_documents(spark), path).collect():
        assert row["n_tokens"] == len(library.encode(row["text"] or ""))
    assert token_counts.with_token_counts(no_documents(spark), path).count() == 0

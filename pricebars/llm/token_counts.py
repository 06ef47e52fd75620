"""Token counts under a SentencePiece BPE model, counting whole tokens by lookup.

A model whose pieces have the word mark only in front never merges across the
start of a word, so a text's count is the sum over its words. Pieces that
encode alone as one token are found once by running the encoder over the
vocabulary; words equal to one of them count 1. Only the other words are
merged, each distinct one once while it stays in a bounded cache.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from pricebars.llm.arrow_text import row_chunks, with_arrow_columns

#: How SentencePiece writes a space.
MARK = "▁"
_WORDS = re.compile(r" *[^ ]+| +")


class TokenCounter:
    """Counts the tokens of texts; ``cache_size`` bounds the words remembered besides the vocabulary."""

    def __init__(self, model: bytes, cache_size: int = 500_000):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.cache_size = cache_size
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size()) if not (self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i))]
        if any(MARK in piece.lstrip(MARK) for piece in pieces):
            raise ValueError("the model has pieces that cross the start of a word")
        if self.model.normalize("  a  b ") != f"{MARK * 3}a{MARK * 2}b{MARK}":
            raise ValueError("the model changes white space, so words can't be counted by themselves")
        words = [piece[1:].replace(MARK, " ") for piece in pieces if piece.startswith(MARK) and len(piece) > 1]
        #: Words, without the space before them, that are one token.
        self.whole = {word: 1 for word, ids in zip(words, self.model.encode(words, num_threads=1)) if len(ids) == 1}
        self.counts = dict(self.whole)
        self.last_space = len(self.model.encode("a ")) - len(self.model.encode("a"))

    def words(self, text: str) -> list[str]:
        """The parts of a text that are merged by themselves, each without its first space."""
        text = text.replace(MARK, " ")
        if "  " in text or text[:1] == " " or text[-1:] == " ":
            return [word[1:] for word in _WORDS.findall(" " + text)]
        return text.split(" ") if text else []

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        parts = [self.words(text) for text in texts]
        new = list(set().union(*parts).difference(self.counts))
        if len(self.counts) + len(new) > self.cache_size + len(self.whole):
            self.counts = dict(self.whole)
            new = list(set().union(*parts).difference(self.counts))
        self.counts.update(zip(new, map(len, self.model.encode(new, num_threads=1))))
        if "" in self.counts:  # a space that ends a text; the encoder gives nothing for an empty text
            self.counts[""] = self.last_space
        return [sum(map(self.counts.__getitem__, words)) for words in parts]


@lru_cache(maxsize=2)
def counter(model: bytes) -> TokenCounter:
    """The counter of a model, shared by the tasks of one worker."""
    return TokenCounter(model)


def with_token_counts(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, the model's tokens without begin and end marks.

    Whole texts are counted, and the names of special tokens are plain text.
    NULL and empty texts have none. A column named ``n_tokens`` is replaced.
    The model file is read where the job is started and sent to the tasks.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            texts = pc.fill_null(batch.column(text_col), "")
            counts = [n for part in row_chunks(texts) for n in counter(model).count(part.to_pylist())]
            yield [pa.array(counts, pa.int64())]

    return with_arrow_columns(docs, "n_tokens long", run)

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricebars.llm import mixing
from tests.llm.rows import no_documents, odd_documents


def test_targets_are_capped_and_the_rest_is_shared():
    assert mixing.capped_targets([100, 100], [1, 3], 3) == [50, 150]
    assert mixing.capped_targets([10, 100, 90], [2, 1, 1], 3) == [30, 85, 85]
    assert mixing.capped_targets([0, 10], [5, 1], 3) == [0, 10]
    assert mixing.capped_targets([], [], 3) == []


@pytest.mark.parametrize("n", [1, 2, 7, 64, 1000])
def test_permutations_reach_every_index_once(n):
    assert sorted(mixing.permute(np.arange(n), n, [1, 2])) == list(range(n))


def test_shards_use_up_the_counts():
    counts = np.array([5000, 0, 37, 1200])
    shards = -(-int(counts.sum()) // 100)
    total = np.zeros_like(counts)
    for shard in range(shards):
        own, before = mixing.shard_draws(shard, shards, 100, counts, 3)
        assert (before == total).all()
        total += own
    assert (total == counts).all()


def test_mix_meets_targets_with_odd_rows(spark):
    sized = odd_documents(spark).dropDuplicates(["doc_id"]).select("doc_id", "text", "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    sizes = mixing.source_sizes(sized)
    assert list(sizes) == ["s0", "s1", None]
    targets = mixing.alternating_targets(sizes)
    mixed = mixing.mix(sized, sizes, targets, block_words=4)
    taken = {row["doc_id"]: row["n"] for row in mixed.groupBy("doc_id").agg(F.sum("n_words").alias("n")).collect()}
    own = {row["doc_id"]: row for row in sized.collect()}
    assert all(n <= 3 * own[key]["size"] for key, n in taken.items())
    for name, target in zip(sizes, targets):
        assert abs(sum(n for key, n in taken.items() if own[key]["source"] == name) - target) <= 8
    texts = mixing.mixed_texts(sized, mixed).withColumn("size", mixing.word_count(F.col("text")))
    assert texts.agg(F.sum("size")).first()[0] == sum(taken.values())


def test_empty_corpus_gives_an_empty_mix(spark):
    sized = no_documents(spark).select("doc_id", "source", F.lit(0).cast("long").alias("size"))
    assert mixing.mix(sized, {}, []).count() == 0


def test_packed_texts_equal_blocks_cut_by_a_plain_loop(spark):
    texts = {i: "\n ".join(f"{'abc'[i % 3]}{i}.{word}" for word in range(i * 7 % 40)) for i in range(60)}
    docs = spark.createDataFrame([(i, text, "abc"[i % 3]) for i, text in texts.items()], "doc_id long, text string, source string")
    sized = docs.withColumn("size", mixing.word_count(F.col("text"))).checkpoint()
    sizes = mixing.source_sizes(sized)
    targets = mixing.alternating_targets(sizes)
    packed = mixing.packed_texts(docs, mixing.mix(sized, sizes, targets, block_words=16, slots=10)).collect()

    wanted = []
    for source in sizes:
        words = [word for i, text in texts.items() if "abc"[i % 3] == source for word in text.split()]
        wanted.append([tuple(words[first : first + 16]) for first in range(0, len(words), 16)])
    times = Counter(tuple(row["text"].split()) for row in packed)
    assert set(times) <= {block for blocks in wanted for block in blocks}
    for blocks, size, target in zip(wanted, sizes.values(), targets):
        taken = [times[block] for block in blocks]
        assert sum(taken) == round(target * len(blocks) / size) and max(taken) - min(taken) <= 1
    assert all(row["doc_ids"] == list(dict.fromkeys(int(word[1:].split(".")[0]) for word in row["text"].split())) for row in packed)
    # Shards are filled one after the other, without gaps.
    assert sorted((row["shard"], row["slot"]) for row in packed) == [divmod(i, 10) for i in range(len(packed))]


def test_a_long_text_is_packed_whole(spark):
    docs = spark.createDataFrame([(1, "word " * 200_000, None), (2, None, None)], "doc_id long, text string, source string")
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    packed = mixing.packed_texts(docs, mixing.mix(sized, {None: 200_000}, [200_000.0]))
    assert packed.agg(F.count("*"), F.sum(mixing.word_count(F.col("text")))).first() == (3125, 200_000)

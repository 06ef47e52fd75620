"""Mixing sources to target weights.

Each source's words are laid end to end and cut into blocks of fixed length.
The mix is a sequence of shards with a fixed number of slots. For each shard,
multinomial draws say how many slots each source gets, and the source's blocks
fill them in a pseudorandom order, pass after pass. Any shard can be worked
out by itself from the seed, so lost tasks are repeated with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: White space between words.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """The number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: list[float], most: float) -> list[float]:
    """Shares of the total size by weight, none above ``most`` times its own size.

    What a source can't take is shared among the others by weight, until none
    is above its limit.
    """
    left, open_ = float(sum(sizes)), set(range(len(sizes)))
    targets = [0.0] * len(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] > most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ -= full
    return targets


def source_index(source: Column, sources: list[str | None]) -> Column:
    """The place of a row's source in ``sources``; NULL has a place like any other."""
    names = F.array(*[F.lit(name) for name in sources if name is not None]).cast("array<string>")
    known = [name for name in sources if name is not None]
    places = F.array(*[F.lit(sources.index(name)) for name in known]).cast("array<int>")
    null_place = F.lit(sources.index(None) if None in sources else None).cast("int")
    return F.when(source.isNull(), null_place).otherwise(F.get(places, F.array_position(names, source).cast("int") - 1))


def pack_blocks(docs: DataFrame, block_words: int, bucket_rows: int = 1000) -> DataFrame:
    """Which words of which documents make up each block.

    ``docs`` has ``doc_id``, ``place`` (its source's number) and ``size``. A
    source's documents are ordered by hashed bucket and id; sums within
    buckets and over buckets give each document's position, so a large source
    is never ordered in one task. Returns ``place``, ``block``, ``doc_id``,
    ``first_word``, ``n_words`` and ``offset``, the words before it in its block.
    """
    docs = docs.where("size > 0")
    buckets = max(1, docs.count() // bucket_rows)
    docs = docs.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    totals = docs.groupBy("place", "bucket").agg(F.sum("size").alias("total"))
    over_buckets = Window.partitionBy("place").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("place", "bucket", F.coalesce(F.sum("total").over(over_buckets), F.lit(0)).alias("before"))
    in_bucket = Window.partitionBy("place", "bucket").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = docs.withColumn("upto", F.sum("size").over(in_bucket)).join(before, ["place", "bucket"])
    start = F.col("before") + F.col("upto") - F.col("size")
    blocks = F.sequence(F.floor(start / block_words), F.floor((start + F.col("size") - 1) / block_words))
    placed = placed.select("place", "doc_id", "size", start.alias("start"), F.explode(blocks).alias("block"))
    first = F.greatest(F.lit(0), F.col("block") * block_words - F.col("start"))
    last = F.least("size", (F.col("block") + 1) * block_words - F.col("start"))
    offset = F.col("start") + first - F.col("block") * block_words
    return placed.select("place", "block", "doc_id", first.alias("first_word"), (last - first).alias("n_words"), offset.alias("offset"))


def draw(counts: np.ndarray, n: int, rng: np.random.Generator) -> np.ndarray:
    """A multinomial draw of ``n`` slots by what is left of each source, and never more than that."""
    drawn = np.zeros_like(counts)
    while short := n - int(drawn.sum()):
        room = counts - drawn
        drawn += np.minimum(rng.multinomial(short, room / room.sum()), room)
    return drawn


def shard_draws(shard: int, shards: int, slots: int, counts: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots of each source in one shard, and in all shards before it.

    The shards are halved again and again, and each half's slots are drawn from
    those of the whole, so that all shards together hold exactly ``counts``.
    """
    low, high, before = 0, shards, np.zeros_like(counts)
    while high - low > 1:
        middle = (low + high) // 2
        left = draw(counts, (middle - low) * slots, np.random.default_rng([seed, low, high]))
        if shard < middle:
            counts, high = left, middle
        else:
            before, counts, low = before + left, counts - left, middle
    return counts, before


def permute(index: np.ndarray, n: int, key: list[int]) -> np.ndarray:
    """Where a keyed pseudorandom permutation of 0..n-1 takes each index (a Feistel network with cycle walking)."""
    half = max(1, (max(1, n - 1).bit_length() + 1) // 2)
    low = np.uint64((1 << half) - 1)
    keys = np.random.default_rng(key).integers(1 << 63, size=4, dtype=np.uint64)
    out = index.astype(np.uint64)
    outside = np.ones(len(out), bool)
    while outside.any():
        left, right = out[outside] >> np.uint64(half), out[outside] & low
        for k in keys:
            mixed = (right + k) * np.uint64(0x9E3779B97F4A7C15)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(17) & low)
        out[outside] = left << np.uint64(half) | right
        outside = out >= n
    return out.astype(np.int64)


def fill_slots(docs: DataFrame, sizes: list[int], targets: list[float], block_words: int, most: int, slots: int, seed: int) -> DataFrame:
    """The blocks of the mix: ``shard``, ``slot``, ``place``, ``block`` and the ``pass`` over its source that it belongs to."""
    blocks = [-(-size // block_words) for size in sizes]
    counts = np.array([min(most * n, round(target * n / size)) if size else 0 for n, size, target in zip(blocks, sizes, targets)], np.int64)
    shards = int(-(-counts.sum() // slots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column(0).to_pylist():
                own, before = shard_draws(shard, shards, slots, counts, seed)
                order = np.random.default_rng([seed, shard]).permutation(int(own.sum()))
                places, passes, taken = [], [], []
                for place in np.flatnonzero(own).tolist():
                    number = before[place] + np.arange(own[place])
                    for turn in np.unique(number // blocks[place]).tolist():
                        index = number[number // blocks[place] == turn] % blocks[place]
                        taken.append(permute(index, blocks[place], [seed, place, turn]))
                        places.append(np.full(len(index), place, np.int32))
                        passes.append(np.full(len(index), turn, np.int32))
                columns = [np.full(len(order), shard), order, np.concatenate(places), np.concatenate(taken), np.concatenate(passes)]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["shard", "slot", "place", "block", "pass"])

    return docs.sparkSession.range(shards).mapInArrow(run, "shard long, slot long, place int, block long, pass int")


def source_sizes(docs: DataFrame) -> dict[str | None, int]:
    """Words per source, by code point with NULL last. A mix names its sources, so their number is small."""
    sizes = {row["source"]: row["size"] for row in docs.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    return {name: sizes[name] for name in sorted(sizes, key=lambda name: (name is None, name or ""))}


def mix(docs: DataFrame, sizes: dict[str | None, int], targets: list[float], most: int = 3, block_words: int = 64, slots: int = 1024, seed: int = 0) -> DataFrame:
    """The mix as runs of words: ``shard``, ``slot``, ``offset`` in the slot, ``pass``, ``doc_id``, ``first_word`` and ``n_words``.

    ``docs`` has ``doc_id``, ``source`` and ``size`` in words; ``sizes`` is its
    ``source_sizes`` and ``targets`` the words wanted of each, at most
    ``most`` times its size. A source's words come within about one block of
    its target, and no word is taken more than ``most`` times. Documents
    without words are never taken; an empty table gives an empty mix. Rows
    with a NULL or a repeated id are mixed like all others, but their runs
    can't be told apart, so give such rows keys of their own before their
    texts are looked up.
    """
    docs = docs.select("doc_id", source_index(F.col("source"), list(sizes)).alias("place"), "size")
    taken = fill_slots(docs, list(sizes.values()), targets, block_words, most, slots, seed)
    # The planner takes the slots for a small table, as they are made from a short range; they are as many as the blocks.
    return taken.hint("merge").join(pack_blocks(docs, block_words), ["place", "block"]).select("shard", "slot", "offset", "pass", "doc_id", "first_word", "n_words")


def alternating_targets(sizes: dict[str | None, int], most: int = 3) -> list[float]:
    """Targets for all words of the corpus when sources weigh 1, 2 and 3 in turn."""
    return capped_targets(list(sizes.values()), [weight for _, weight in zip(sizes, cycle([1, 2, 3]))], most)


def mixed_texts(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The mix as documents: one row for each document and pass, with the words that this pass takes.

    ``docs`` has ``doc_id`` and ``text``, and ``mixed`` is the output of ``mix``.
    The white space after each word is kept, and a text that is taken whole
    stays as it is.
    """
    runs = mixed.groupBy("doc_id", "pass").agg(F.array_sort(F.collect_list(F.struct("first_word", "n_words"))).alias("runs"), F.sum("n_words").alias("taken"))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    rows = docs.join(runs.hint("merge"), "doc_id").withColumn("words", words)
    parts = F.transform("runs", lambda run: F.array_join(F.slice("words", (run["first_word"] + 1).cast("int"), run["n_words"].cast("int")), ""))
    whole = F.size("words") == F.col("taken")
    return rows.withColumn("text", F.when(whole, F.col("text")).otherwise(F.array_join(parts, ""))).select(*docs.columns)


def packed_texts(docs: DataFrame, mixed: DataFrame, separator: str = "\n\n") -> DataFrame:
    """The mix as it is packed: one row for each slot of each shard, with its ``text`` and the ``doc_ids`` it comes from.

    ``docs`` has ``doc_id``, unique and not NULL, and ``text``; ``mixed`` is the
    output of ``mix``. Every slot holds one block of words, but for the last
    block of a source, which may be shorter. ``separator`` stands between
    documents. Sort by ``shard`` and ``slot`` for the order of training.
    """
    runs = mixed.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "slot", "offset", "first_word", "n_words")).alias("runs"))
    words = F.regexp_extract_all("text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    part = lambda words, run: F.rtrim(F.array_join(F.slice(words, (run["first_word"] + 1).cast("int"), run["n_words"].cast("int")), ""))
    # The words are an array's only element, so that a text is split once and not for each of its runs.
    parts = F.transform(F.array(words), lambda words: F.transform("runs", lambda run: F.struct(run["shard"].alias("shard"), run["slot"].alias("slot"), run["offset"].alias("offset"), part(words, run).alias("text"))))
    placed = docs.select("doc_id", "text").join(runs.hint("merge"), "doc_id").select("doc_id", F.inline(F.flatten(parts)))
    slots = placed.groupBy("shard", "slot").agg(F.array_sort(F.collect_list(F.struct("offset", "doc_id", "text"))).alias("parts"))
    return slots.select("shard", "slot", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", separator).alias("text"))

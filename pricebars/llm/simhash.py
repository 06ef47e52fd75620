"""Near-duplicates by SimHash: documents whose fingerprints differ in few bits.

Fingerprints are compared exactly, in tiles. A tile holds fingerprints with
equal population counts in each of eight 8-bit segments. As every differing
bit changes one of these counts by one, two tiles whose counts differ by more
than the allowed distance in total hold no near pair and are never brought
together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.arrow_text import text_chunks
from pricebars.sources.store import work_root

SEED = 42
#: More segments leave fewer pairs to compare, but each tile then has more others to meet.
SEGMENTS = 8
#: Above so many bits, a tile would meet too many others, and half the segments do.
FINE_BITS = 3
#: One digit of this base per segment count, with room for the largest allowed distance.
DIGIT = 64
MOST_BITS = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Texts in lower case with single spaces: bytes, starts and ends of words, and words per row."""
    space = _SPACE[data]
    after_word = np.zeros(len(data), bool)
    after_word[1:] = ~space[:-1]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    after_word[first] = False
    starts = np.flatnonzero(~space & ~after_word)
    # A word ends where a space follows it, or with its row.
    last = np.zeros(len(data), bool)
    last[:-1] = space[1:]
    last[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = True
    ends = np.flatnonzero(~space & last)
    kept = ~space | after_word
    place = np.cumsum(kept) - 1
    text = _LOWER[data[kept]]
    text[space[kept]] = 32
    return text, place[starts], place[ends] + 1, np.diff(np.searchsorted(starts, offsets))


def simhash(column: pa.Array, shingle_words: int, block: int = 1 << 16) -> np.ndarray:
    """The 64-bit SimHash of each text; 0 for a text without words."""
    prints = []
    for data, offsets in text_chunks(column):
        text, starts, ends, words = word_spans(data, offsets)
        shingles = np.where(words >= shingle_words, words - shingle_words + 1, np.minimum(words, 1))
        row = np.repeat(np.arange(len(words)), shingles)
        first_word = np.cumsum(words) - words
        at = first_word[row] + np.arange(len(row)) - (np.cumsum(shingles) - shingles)[row]
        starts, ends = starts[at], ends[at + np.minimum(words[row], shingle_words) - 1]
        raw, ones = text.tobytes(), np.zeros((len(words), 64), np.int64)
        for i in range(0, len(row), block):
            own = row[i : i + block]
            hashes = [xxhash.xxh64_intdigest(raw[a:b], SEED) for a, b in zip(starts[i : i + block].tolist(), ends[i : i + block].tolist())]
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            heads = np.flatnonzero(np.diff(own, prepend=-1))
            ones[own[heads]] += np.add.reduceat(bits, heads, axis=0, dtype=np.int64)
        prints.append(np.packbits(2 * ones > shingles[:, None], axis=1, bitorder="little").view("<i8").ravel())
    return np.concatenate(prints) if prints else np.zeros(0, np.int64)


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and its ``print``, the SimHash as a signed 64-bit number."""
    docs = docs.select("doc_id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(simhash(batch.column(1), shingle_words))], ["doc_id", "print"])

    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, print long")


def segments_for(max_bits: int) -> int:
    return SEGMENTS if max_bits <= FINE_BITS else SEGMENTS // 2


def make_tiles(prints: DataFrame, segments: int = SEGMENTS, size: int = 512) -> DataFrame:
    """Distinct fingerprints packed into tiles: ``cell`` (segment counts), ``head`` (its first print) and ``prints``."""
    width = 64 // segments
    counts = [F.bit_count(F.shiftrightunsigned("print", width * i).bitwiseAND(F.lit((1 << width) - 1))).cast("long") for i in range(segments)]
    cell = sum(((count + MOST_BITS) * DIGIT**i for i, count in enumerate(counts)), F.lit(0))
    ordered = prints.select(cell.cast("long").alias("cell"), "print").repartitionByRange("cell", "print").sortWithinPartitions("cell", "print")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, values = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            cuts = np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
            heads = [i for a, b in zip(cuts[:-1], cuts[1:]) for i in range(a, b, size)]
            packed = [values[i:j].tobytes() for i, j in zip(heads, [*heads[1:], len(values)])]
            yield pa.RecordBatch.from_arrays([pa.array(cells[heads]), pa.array(values[heads]), pa.array(packed, pa.binary())], ["cell", "head", "prints"])

    return ordered.mapInArrow(run, "cell long, head long, prints binary")


def near_steps(max_bits: int, segments: int) -> list[int]:
    """Differences between the cells of tiles that may hold near pairs, each pair of cells once."""
    steps = {0: 0}  # the fewest differing bits by difference
    for i in range(segments):
        reached = dict(steps)
        for step, bits in steps.items():
            for more in range(1, max_bits - bits + 1):
                reached[step + more * DIGIT**i] = reached[step - more * DIGIT**i] = bits + more
        steps = reached
    return sorted(step for step in steps if step >= 0)


def spanning_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Near pairs between two tiles, without those that others already connect."""
    rows, columns = np.nonzero(np.bitwise_count((left[:, None] ^ right[None, :]).view(np.uint64)) <= max_bits)
    above: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := above.get(x, x)) != x:
            above[x] = above.get(up, up)
            x = up
        return x

    links = []
    for a, b in zip(left[rows].tolist(), right[columns].tolist()):
        if (x := root(a)) != (y := root(b)):
            above[x] = y
            links.append((a, b))
    return links


def near_links(tiles: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of near fingerprints that connect all that are near, chains included."""
    left = tiles.select(F.explode(F.array(*map(F.lit, near_steps(max_bits, segments_for(max_bits))))).alias("step"), (F.col("cell") + F.col("step")).alias("cell"), F.col("head").alias("left_head"), F.col("prints").alias("left"))
    right = tiles.select("cell", "head", F.col("prints").alias("right"))
    pairs = left.join(right, "cell").where("step != 0 or left_head <= head").select("left", "right")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = []
            for a, b in zip(batch.column(0), batch.column(1)):
                links += spanning_links(np.frombuffer(a.as_buffer(), np.int64), np.frombuffer(b.as_buffer(), np.int64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array([link[i] for link in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    return pairs.mapInArrow(run, "a long, b long")


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all nodes that have one.

    Every pass hangs neighbours from their least common neighbour, first the
    larger ones and then the smaller ones, until only stars are left. The
    number of passes grows with the logarithm of the longest chain.
    """
    edges, before = links.where("a != b").checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("least", "a"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = hung.groupBy("a").agg(F.min("b").alias("least"))
        edges = hung.join(least, "a").select(F.inline(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))).where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def near_duplicates(docs: DataFrame, shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` and ``component_id``.

    The fingerprint is written as 16 hex digits. Documents whose fingerprints
    differ in at most ``max_bits`` bits are linked, and the smallest id that
    can be reached over links names the group. Shorter texts count as one
    shingle; NULL texts and texts without words have fingerprint 0 and are
    linked like any other. Rows that repeat an id are treated one by one;
    other columns are ignored, and an empty table gives no rows.
    """
    if not 0 <= max_bits <= MOST_BITS:
        raise ValueError(f"max_bits must be from 0 to {MOST_BITS}")
    work_root(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    # Tiles are kept in the shared folder: cut anew, their bounds could move between the two sides of the join.
    roots = connected(near_links(make_tiles(groups.select("print"), segments_for(max_bits)).checkpoint(), max_bits))
    placed = groups.join(roots, groups["print"] == roots["node"], "left").select("print", F.coalesce("root", "print").alias("root"), "first_id")
    names = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = placed.join(names, "root").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")

"""Order-independent document fingerprints that can be updated paragraph by paragraph.

A paragraph is hashed to a wide vector and a document's fingerprint is the
sum of its paragraphs' vectors, each word modulo a power of two. Equal
multisets of paragraphs have equal fingerprints in any order, and adding or
taking away a paragraph needs its own vector only. The vectors' lanes are
coin flips, so the angle between two fingerprints estimates how much of their
text two documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a fingerprint, a multiple of ``SHIFTS``. Each holds three lanes of 20 bits and counts modulo 2**60.
WORDS = 64
SHIFTS = 16
LANE_BITS = 20
LANES = 3
LANE_ONES = sum(1 << (LANE_BITS * lane) for lane in range(LANES))
MODULUS_MASK = (1 << (LANE_BITS * LANES)) - 1


def paragraphs(text: Column) -> Column:
    """The lines of a text, cut after each sentence, without empty ones; NULL has none.

    Cutting lets an edit inside a long line leave the rest of it as it is.
    """
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"\n|(?<=[.!?])\x20", -1), lambda part: part != "")


def fingerprint(parts: Column) -> Column:
    """The sum of the vectors of an array of paragraphs, as an array of ``WORDS`` longs.

    Each hash of a paragraph gives its bits to ``SHIFTS`` words, every bit to one lane.
    """
    keys = F.transform(parts, lambda part: F.struct(F.xxhash64(part).alias("a"), F.xxhash64(F.lit("second"), part).alias("b")))
    hashes = F.transform(F.sequence(F.lit(1), F.lit(WORDS // SHIFTS)), lambda i: F.transform(keys, lambda key: F.xxhash64(i, key["a"], key["b"])))
    bits = lambda value, shift: F.call_function("shiftrightunsigned", value, shift).bitwiseAND(F.lit(LANE_ONES))
    total = lambda values, shift: F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total + bits(value, shift))
    words = F.transform(hashes, lambda values: F.transform(F.sequence(F.lit(0), F.lit(SHIFTS - 1)), lambda shift: total(values, shift).bitwiseAND(F.lit(MODULUS_MASK))))
    return F.flatten(words)


def insert(held: Column, parts: Column) -> Column:
    """The fingerprint after adding paragraphs to the document."""
    return F.zip_with(held, fingerprint(parts), lambda a, b: (a + b).bitwiseAND(F.lit(MODULUS_MASK)))


def delete(held: Column, parts: Column) -> Column:
    """The fingerprint after taking paragraphs out of the document."""
    return F.zip_with(held, fingerprint(parts), lambda a, b: (a - b).bitwiseAND(F.lit(MODULUS_MASK)))


def centred(held: Column, n_paragraphs: Column) -> Column:
    """Lane sums as if each paragraph had added 1 or -1 to every lane."""
    lane = lambda word, k: F.shiftright(word, LANE_BITS * k).bitwiseAND(F.lit((1 << LANE_BITS) - 1))
    return F.flatten(F.transform(held, lambda word: F.array(*[(lane(word, k) * 2 - n_paragraphs).cast("double") for k in range(LANES)])))


def likeness(a: Column, b: Column) -> Column:
    """Cosine of two ``centred`` fingerprints, from 0 (nothing shared) to 1.

    Two empty documents are alike; an empty one is unlike any other.
    """
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: p * q), F.lit(0.0), lambda total, v: total + v)
    norms = F.sqrt(dot(a, a) * dot(b, b))
    return F.when(a == b, F.lit(1.0)).when(norms == 0, F.lit(0.0)).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot(a, b) / norms)))


def with_fingerprint(docs: DataFrame, text_col: str = "text", name: str = "fingerprint") -> DataFrame:
    """``docs`` with the fingerprint of each text, and ``<name>_lanes`` for ``likeness``.

    Columns of these names are replaced. NULL and empty texts have the zero
    fingerprint.
    """
    parts = f"{name}_parts"
    return (
        docs.withColumn(parts, paragraphs(F.col(text_col)))
        .withColumn(name, fingerprint(F.col(parts)))
        .withColumn(f"{name}_lanes", centred(F.col(name), F.size(parts)))
        .drop(parts)
    )

"""Exact duplicates: equal texts found by content hash and confirmed by their bytes."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def content_hash(text: Column) -> Column:
    """The 128-bit hash that groups are formed by."""
    return F.unhex(F.md5(text))


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_largest: bool = False,
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per document with the document that stands for its text.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. Texts are equal if their bytes are; NULL counts as the
    empty text. The smallest id of a group stays, or with ``keep_largest``
    the largest; rows that repeat an id share its decision, and NULL ids
    stay only where a group has no other. Other columns are ignored; an
    empty table gives no rows.

    Texts travel once: copies collapse in the tasks that read them, texts
    with one hash meet in one partition, and grouping by the text as well
    compares their bytes, so a collision of ``hashed`` splits. Documents
    then find their group by the two digests, in narrow rows that adaptive
    execution can split where one text is very frequent.
    """
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text.alias("text"))
    pick = F.max if keep_largest else F.min
    groups = (
        rows.groupBy(hashed(F.col("text")).alias("content"), "text")
        .agg(pick("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("content", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    keyed = rows.select("doc_id", hashed(F.col("text")).alias("content"), F.sha2("text", 256).alias("text_sha256"))
    return keyed.join(groups, ["content", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )

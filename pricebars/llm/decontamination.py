"""Benchmark decontamination: training texts that repeat passages of test items.

All windows of some words are hashed, of the test items and of the training
texts. The items' windows form a small table that every task gets as a hash
set; texts are read once, and only hits leave the scan. A hit counts if the
words themselves are equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes that separate words; in lower case, ASCII letters, digits and all other characters are words.
SEPARATOR = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
#: A word in either case with the separators before it, or those that end a text.
PIECE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++|.++\z"

_WINDOWS = "array<struct<n:int,at:int,hash:bigint>>"


def words_of(text: Column) -> Column:
    """A text's words, with the letters A-Z in lower case; none for NULL."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(f"[^{SEPARATOR}]++"), F.lit(0))


def windows_of(hashes: Column, n: Column | int) -> Column:
    """All runs of ``n`` words as (n, at, hash), ``at`` counting from 0; none if there are fewer words."""
    n = F.lit(n) if isinstance(n, int) else n
    starts = F.sequence(F.lit(0), F.size(hashes) - n)
    found = F.transform(starts, lambda at: F.struct(n.alias("n"), at.alias("at"), F.xxhash64(F.slice(hashes, at + 1, n)).alias("hash")))
    return F.when((n > 0) & (F.size(hashes) >= n), found).otherwise(F.array()).cast(_WINDOWS)


def word_hashes(words: str) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def gram(words: str = "words") -> Column:
    """The words of the window (``n``, ``at``) as text."""
    return F.array_join(F.slice(words, F.col("at") + 1, F.col("n")), " ")


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of the test items: ``n``, ``hash``, ``gram`` and the ``items`` that hold them."""
    rows = benchmark.select("item_id", words_of(F.col("text")).alias("words")).withColumn("hashes", word_hashes("words"))
    size = F.least(F.size("words"), F.lit(window_words))
    spans = rows.select("item_id", "words", F.inline(windows_of(F.col("hashes"), size)))
    return spans.select("item_id", "n", "hash", gram().alias("gram")).groupBy("n", "hash", "gram").agg(F.collect_set("item_id").alias("items"))


def find_overlaps(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, broadcast_rows: int = 500_000, keep_text: bool = True) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_words`` and ``items``.

    ``docs`` has ``text``, ``benchmark`` has ``item_id`` and ``text``. A
    window is a run of ``window_words`` words of an item; an item with fewer
    words is one window. ``hit_words`` lists the places, from 0, of a text's
    words inside any occurrence of a window, and ``items`` the items with such
    windows. Columns of these names are replaced. NULL and empty texts have
    no words; rows that repeat another keep their own result; items without
    an id count as hits but are not listed.

    The table of windows is broadcast up to ``broadcast_rows`` rows. A larger
    one is joined by the windows' words instead, with the same result.
    Without ``keep_text``, only the other columns of ``docs`` are returned and
    texts don't leave the task that reads them.
    """
    known = item_windows(benchmark, window_words)
    sizes = known.agg(F.count("*").alias("rows"), F.array_sort(F.collect_set("n")).alias("lengths")).first()
    replaced = {"n_words", "hit_words", "items"} | (set() if keep_text else {"text"})
    kept = [f"`{name}`" for name in docs.columns if name.lower() not in replaced]
    rows = docs.select(F.struct(*kept).alias("doc"), words_of(F.col("text")).alias("words")).withColumn("row", F.monotonically_increasing_id())
    rows = rows.withColumn("hashes", word_hashes("words"))
    # One entry without words stands for the document itself, so that it is in the result without being read again.
    itself = F.array(F.struct(F.lit(0).alias("n"), F.lit(0).alias("at"), F.xxhash64("row").alias("hash"))).cast(_WINDOWS)
    spans = rows.select("row", "doc", "words", F.inline(F.concat(itself, *[windows_of(F.col("hashes"), n) for n in sizes["lengths"]])))
    if sizes["rows"] <= broadcast_rows:
        hits = spans.join(F.broadcast(known), ["n", "hash"], "left").where((F.col("n") == 0) | (F.col("gram") == gram()))
    else:
        count = F.when(F.col("n") == 0, F.size("words"))
        wide = spans.select("row", F.when(F.col("n") == 0, F.col("doc")).alias("doc"), count.alias("n_words"), "n", "at", "hash", gram().alias("gram"))
        hits = wide.join(known, ["n", "hash", "gram"], "left").where((F.col("n") == 0) | F.col("items").isNotNull())
    own = F.when(F.col("n") == 0, F.struct("doc", (F.size("words") if "words" in hits.columns else F.col("n_words")).alias("n_words")))
    found = hits.groupBy("row").agg(
        F.any_value(own, F.lit(True)).alias("own"),
        F.collect_list(F.when(F.col("n") > 0, F.struct("at", "n"))).alias("spans"),
        F.collect_set("items").alias("items"),
    )
    inside = F.flatten(F.transform("spans", lambda span: F.sequence(span["at"], span["at"] + span["n"] - 1)))
    return found.select("own.doc.*", "own.n_words", F.array_distinct(inside).alias("hit_words"), F.array_distinct(F.flatten("items")).alias("items"))


def remove_overlaps(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, whole_documents: bool = False) -> DataFrame:
    """``docs`` without the passages of test items, or without the documents that hold any.

    A removed word takes the separators before it along. Other texts stay as they are.
    """
    found = find_overlaps(docs, benchmark, window_words)
    if whole_documents:
        return found.where(F.size("hit_words") == 0).select(*[f"`{name}`" for name in docs.columns if name in found.columns])
    pieces = found.withColumn("items", F.regexp_extract_all("text", F.lit(f"(?s){PIECE}"), F.lit(0)))
    left = F.array_except(F.sequence(F.lit(0), F.size("items") - 1), F.col("hit_words"))
    cleaned = F.array_join(F.transform(left, lambda i: F.get("items", i)), "")
    text = F.when(F.size("hit_words") == 0, F.col("text")).otherwise(cleaned)
    return pieces.withColumn("text", text).select(*[f"`{name}`" for name in docs.columns if name in found.columns])

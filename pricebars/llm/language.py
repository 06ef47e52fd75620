"""Language identification of web pages by combining several kinds of evidence.

The text's likelihood under each language is multiplied by how often pages in
that language declare what this page declares in its markup, by how often they
have its country suffix, and by how common the language is on its host.
Hosts with few pages lean on their domain, and domains on all pages.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.llm.arrow_text import text_chunks, with_arrow_columns
from pricebars.sources.store import work_root

SLOTS = 1 << 15
_OPENING = re.compile(r"<(?:(!--)|(script|style)\b)?", re.I)
#: What ends a comment, a script and a style sheet.
_CLOSING = {"!--": re.compile("-->"), "script": re.compile(r"</script\s*+>", re.I), "style": re.compile(r"</style\s*+>", re.I)}
_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


def trigrams(data: np.ndarray) -> np.ndarray:
    """Hashed byte triples in lower case."""
    data = _LOWER[data]
    return (data[:-2] * 31 + data[1:-1] * 1009 + data[2:] * 7919) % SLOTS


@dataclass
class TextModel:
    """Log-probabilities of triples by language. ``weight`` allows for neighbouring triples saying much the same."""

    languages: list[str]
    scores: np.ndarray
    weight: float = 0.2

    def score(self, texts: pa.Array) -> np.ndarray:
        """The weighted log-likelihood of each text under each language."""
        rows = []
        for data, offsets in text_chunks(texts):
            if len(data) < 3:
                rows.append(np.zeros((len(offsets) - 1, len(self.languages))))
                continue
            seen = trigrams(data)
            ends = np.maximum(offsets[1:] - 2, offsets[:-1]).clip(max=len(seen))
            sums = [np.concatenate([[0], np.cumsum(scores[seen])]) for scores in self.scores]
            rows.append(np.column_stack([total[ends] - total[offsets[:-1].clip(max=len(seen))] for total in sums]) * self.weight)
        return np.vstack(rows) if rows else np.zeros((0, len(self.languages)))


def train_text_model(samples: DataFrame) -> TextModel:
    """Fit the text model on rows with ``text`` and ``lang``; NULL languages are left out.

    ``lang`` counts by its primary code (``en`` for ``en-US``); values that are
    no language codes are left out, so languages stay few.
    Each task counts the triples of all its rows and Spark adds them up, so
    the driver gets at most ``SLOTS`` counts for each language.
    """
    primary = F.lower(F.regexp_extract("lang", r"^\s*([A-Za-z]{2,3})(?:[-_].*)?\s*$", 1))
    samples = samples.select(primary.alias("lang"), "text").where("lang != ''")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for lang in set(langs):
                counts = totals.setdefault(lang, np.zeros(SLOTS, np.int64))
                for data, offsets in text_chunks(batch.column("text").filter(pa.array(langs == lang))):
                    if len(data) > 2:
                        # Triples that begin in one text and end in another belong to neither.
                        across = np.concatenate([offsets[1:-1] - 2, offsets[1:-1] - 1])
                        seen = trigrams(data)
                        counts += np.bincount(np.delete(seen, across[(across >= 0) & (across < len(seen))]), minlength=SLOTS)
        for lang, counts in totals.items():
            slots = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(counts[slots])], ["lang", "slot", "n"])

    counts = samples.mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.full((len(languages), SLOTS), 0.5)
    table[counts["lang"].map(languages.index).to_numpy(int), counts["slot"].to_numpy(int)] += counts["n"].to_numpy(float)
    return TextModel(languages, np.log(table / table.sum(1, keepdims=True)))


def visible_text(html: str) -> str:
    """A page's text without markup, comments, scripts and styles.

    What is never closed counts as a plain tag. Each kind's missing end is
    looked for once, so broken pages take no longer than others.
    """
    kept, at, unclosed = [], 0, set()
    while opening := _OPENING.search(html, at):
        kind, end = (opening[1] or opening[2] or "").lower(), None
        if kind and kind not in unclosed:
            end = _CLOSING[kind].search(html, opening.end())
            if not end:
                unclosed.add(kind)
        after = end.end() if end else html.find(">", opening.start()) + 1
        if not after:
            break
        kept.append(html[at : opening.start()])
        at = after
    return " ".join([*kept, html[at:]])


def page_evidence(pages: DataFrame, model: TextModel) -> DataFrame:
    """``page_id``, ``host``, ``domain``, ``suffix`` and ``declared`` of each page, and its ``text_scores``.

    ``suffix`` is a two-letter country code and ``declared`` a language code of
    two or three letters, so both have few values; anything else is ''.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/@?#]*@)?([^/:?#]+)", 1))
    declared = F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]{2,3})\b""", 1)
    pages = pages.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)\.?$", 1).alias("domain"),
        F.regexp_extract(host, r"\.([a-z]{2})\.?$", 1).alias("suffix"),
        F.lower(declared).alias("declared"),
        "html",
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            texts = pa.array([visible_text(html or "") for html in batch.column("html").to_pylist()], pa.string())
            yield [pa.array(list(model.score(texts)), pa.list_(pa.float64()))]

    return with_arrow_columns(pages, "text_scores array<double>", run, ("html",))


def shares(scores: Column) -> Column:
    """Log scores as probabilities that add up to 1."""
    powers = F.transform(scores, lambda score: F.exp(score - F.array_max(scores)))
    return F.transform(powers, lambda power: power / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def identify(pages: DataFrame, model: TextModel, smoothing: float = 5.0) -> DataFrame:
    """One row per page: ``page_id``, ``lang``, ``probability``, ``text_lang``, ``declared`` and ``host``.

    ``pages`` has ``page_id``, ``url`` and ``html``; a NULL or empty one gives
    no evidence of its kind. ``smoothing`` is how many pages a host's or a
    domain's own counts must hold to weigh as much as the level above. The
    page itself is left out of its host's counts. Ties go to the language
    first in order; a model without languages gives NULL.
    """
    languages = model.languages
    if not languages:
        return pages.select("page_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (("lang", "string"), ("probability", "double"), ("text_lang", "string"), ("declared", "string"), ("host", "string"))])
    work_root(pages.sparkSession)
    rows = page_evidence(pages, model).withColumn("p", shares(F.col("text_scores"))).checkpoint()
    each = range(len(languages))
    counts = lambda frame, key: frame.groupBy(key).agg(F.array(*[F.sum(F.col("p")[i]) for i in each]).alias(f"{key}_counts"))
    total = lambda column: F.aggregate(column, F.lit(0.0), lambda a, b: a + b)
    blend = lambda own, above: F.zip_with(own, above, lambda n, share: (n + share * smoothing) / (total(own) + smoothing))

    everywhere = rows.agg(*[F.sum(F.col("p")[i]) for i in each]).first()
    pages_by_language = [(n or 0.0) + 1 for n in everywhere]
    overall = F.array(*[F.lit(n / sum(pages_by_language)) for n in pages_by_language])
    # Both keys are short codes, so these tables have at most some thousand rows.
    given = {key: F.broadcast(counts(rows, key)) for key in ("declared", "suffix")}
    domains = counts(rows, "domain").select("domain", blend(F.col("domain_counts"), overall).alias("domain_share"))
    hosts = rows.groupBy("host", "domain").agg(F.array(*[F.sum(F.col("p")[i]) for i in each]).alias("host_counts")).join(domains, "domain").drop("domain")

    others = F.zip_with("host_counts", "p", lambda n, own: F.greatest(n - own, F.lit(0.0)))
    evidence = rows.join(hosts, "host").withColumn("others", others).withColumn("prior", blend(F.col("others"), F.col("domain_share")))
    for key, table in given.items():
        evidence = evidence.join(table, key)
    chance = lambda key, i: F.when(F.col(key) == "", F.lit(0.0)).otherwise(F.log((F.col(f"{key}_counts")[i] + 0.5) / (pages_by_language[i] + 1)))
    scores = F.array(*[F.col("text_scores")[i] + F.log(F.col("prior")[i]) + chance("declared", i) + chance("suffix", i) for i in each])
    names = F.array(*map(F.lit, languages))
    best = lambda values: names[F.array_position(values, F.array_max(values)).cast("int") - 1]
    return evidence.withColumn("scores", scores).withColumn("shares", shares(F.col("scores"))).select(
        "page_id", best(F.col("shares")).alias("lang"), F.array_max("shares").alias("probability"), best(F.col("p")).alias("text_lang"), "declared", "host"
    )

"""Document quality by co-training two classifiers with separate views.

One classifier sees only the text, the other only the page's metadata. Each
round, both are fitted and score all documents without a label. Those that one
of them is surest of become training rows of the other. The calibrated outputs
are then combined.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebars.llm.arrow_text import text_chunks, with_arrow_columns
from pricebars.llm.simhash import word_spans
from pricebars.sources.store import work_root

#: Character classes whose neighbourhood describes a text; all other bytes share class 0.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:", "!?", "'\"()-", "|", "*#$%&@<>{}[]=+/\\_~^`"]
_CLASS = np.zeros(256, np.int64)
for _number, _characters in enumerate(CLASSES, 1):
    _CLASS[list(_characters.encode())] = _number
_CLASS[128:] = len(CLASSES) + 1
N_CLASSES = len(CLASSES) + 2
_WORD_KEYS = np.random.default_rng(0).integers(1 << 40, size=256)

SOURCE_SLOTS, LANG_SLOTS, SIZE_SLOTS = 64, 16, 40


def content_features(texts: pa.Array) -> np.ndarray:
    """Shares of neighbouring character classes, repeated words and word length of each text."""
    rows = []
    for data, offsets in text_chunks(texts):
        n, lengths = len(offsets) - 1, np.diff(offsets)
        row = np.repeat(np.arange(n), lengths)
        pair = _CLASS[data[:-1]] * N_CLASSES + _CLASS[data[1:]]
        same = row[:-1] == row[1:]
        shares = np.bincount((row[:-1] * N_CLASSES**2 + pair)[same], minlength=n * N_CLASSES**2).reshape(n, -1)
        text, starts, ends, words = word_spans(data, offsets)
        repeated = np.zeros(n)
        if len(starts):
            sums = np.concatenate([[0], np.cumsum(_WORD_KEYS[text])])
            keys, owner = sums[ends] - sums[starts], np.repeat(np.arange(n), words)
            repeated = np.bincount(owner[1:][(keys[1:] == keys[:-1]) & (owner[1:] == owner[:-1])], minlength=n)
        per_word = lambda values: values / np.maximum(words, 1)
        rows.append(np.column_stack([np.sqrt(shares / np.maximum(lengths, 1)[:, None]), per_word(repeated), np.log1p(per_word(lengths))]))
    return np.vstack(rows) if rows else np.zeros((0, N_CLASSES**2 + 2))


def metadata_features(batch: pa.RecordBatch) -> np.ndarray:
    """Source, language and length of each document as indicators; NULL is a value like any other."""
    out = np.zeros((batch.num_rows, SOURCE_SLOTS + LANG_SLOTS + SIZE_SLOTS))
    for i, (source, lang, size) in enumerate(zip(*(batch.column(name).to_pylist() for name in ("source", "lang", "n_chars")))):
        out[i, zlib.crc32(repr(source).encode()) % SOURCE_SLOTS] = 1
        out[i, SOURCE_SLOTS + zlib.crc32(repr(lang).encode()) % LANG_SLOTS] = 1
        out[i, SOURCE_SLOTS + LANG_SLOTS + min(SIZE_SLOTS - 1, int(max(size or 0, 0)).bit_length())] = 1
    return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Logistic:
    """A logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 15) -> Logistic:
        """Newton's method with an L2 penalty on all weights but the constant."""
        mean, scale = x.mean(0), x.std(0) + 1e-3
        x = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        weights, ridge = np.zeros(x.shape[1]), np.diag([penalty] * (x.shape[1] - 1) + [1e-6])
        for _ in range(steps):
            p = sigmoid(x @ weights)
            weights -= np.linalg.solve((x.T * (p * (1 - p) + 1e-6)) @ x + ridge, x.T @ (p - y) + ridge @ weights)
        return cls(mean, scale, weights)

    def logit(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.mean) / self.scale @ self.weights[:-1] + self.weights[-1], -30, 30)


@dataclass
class CoTrained:
    """Both views' classifiers with their calibrations, and the log odds of a good document."""

    views: list[Logistic]
    calibrations: list[Logistic]
    prior: float

    def score(self, features: list[np.ndarray]) -> np.ndarray:
        """The probability that a document is good, taking the views as independent given its quality."""
        total = np.full(len(features[0]), self.prior)
        for view, calibration, x in zip(self.views, self.calibrations, features):
            total += calibration.logit(view.logit(x)[:, None]) - self.prior
        return sigmoid(total)


def fit_views(views: list[np.ndarray], labels: np.ndarray, taught: list[tuple[np.ndarray, np.ndarray]]) -> CoTrained:
    """Fit both views on labelled rows and on what the other view has taught each.

    Each fifth labelled row is held out for calibration. With labels of one
    class or none, all documents get one score.
    """
    good = float((labels == 1).sum())
    prior = float(np.log((good + 1) / (len(labels) - good + 1)))
    if good in (0, len(labels)):
        flat = [Logistic(np.zeros(x.shape[1]), np.ones(x.shape[1]), np.zeros(x.shape[1] + 1)) for x in views]
        return CoTrained(flat, [Logistic(np.zeros(1), np.ones(1), np.array([0, prior]))] * 2, prior)
    held = np.arange(len(labels)) % 5 == 0 if len(labels) >= 50 else np.ones(len(labels), bool)
    fitted = ~held if len(labels) >= 50 else held
    models = [Logistic.fit(np.vstack([x[fitted], more]), np.concatenate([labels[fitted], guess])) for x, (more, guess) in zip(views, taught)]
    calibrations = [Logistic.fit(model.logit(x[held])[:, None], labels[held]) for model, x in zip(models, views)]
    return CoTrained(models, calibrations, prior)


def features_of(docs: DataFrame, chosen: DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
    """Both views' features and the ``label`` of the few ``chosen`` ids, in order of their ids.

    Of rows that repeat an id, one counts.
    """
    columns = ["text", "source", "lang", "n_chars"]
    rows = docs.select("doc_id", *columns).join(F.broadcast(chosen), "doc_id")
    rows = rows.groupBy("doc_id", "label").agg(F.min(F.struct(*columns)).alias("row")).select("doc_id", "label", "row.*")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            views = content_features(batch.column("text")), metadata_features(batch)
            yield [pa.array([row.tobytes() for row in view], pa.binary()) for view in views]

    found = with_arrow_columns(rows, "content binary, metadata binary", run, tuple(columns)).toPandas().sort_values("doc_id", kind="stable")
    widths = N_CLASSES**2 + 2, SOURCE_SLOTS + LANG_SLOTS + SIZE_SLOTS
    views = [np.frombuffer(b"".join(found[name]), np.float64).reshape(-1, width) for name, width in zip(("content", "metadata"), widths)]
    return views, found["label"].to_numpy(np.float64)


def surest(docs: DataFrame, known: DataFrame, model: CoTrained, sure: float, exchanged: int) -> list[DataFrame]:
    """For each view, the ids that it is surest of among all that are not ``known``, with the ``label`` it gives them.

    Per label, up to ``exchanged`` ids whose probability is at least ``sure``.
    Every document is scored where it is read; only ids and probabilities are
    kept and compared with the known ids. Probabilities are rounded, so that
    like documents tie wherever they are scored; ties go by hashed id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            views = content_features(batch.column("text")), metadata_features(batch)
            yield [pa.array(sigmoid(c.logit(view.logit(x)[:, None])).round(9)) for view, c, x in zip(model.views, model.calibrations, views)]

    scored = with_arrow_columns(docs, "content double, metadata double", run, ("text", "source", "lang", "n_chars")).checkpoint()
    scored = scored.join(known, "doc_id", "left_anti")
    chosen = []
    for view in ("content", "metadata"):
        certainty = {1.0: F.col(view), 0.0: 1 - F.col(view)}
        best = [
            scored.where(p >= sure).groupBy("doc_id").agg(F.max(p).alias("p")).orderBy(F.desc("p"), F.xxhash64("doc_id"), "doc_id").limit(exchanged).select("doc_id", F.lit(label).alias("label"))
            for label, p in certainty.items()
        ]
        chosen.append(best[0].unionByName(best[1]).groupBy("doc_id").agg(F.min("label").alias("label")))
    return chosen


def train(docs: DataFrame, labels: DataFrame, labelled_rows: int = 5000, rounds: int = 3, sure: float = 0.95, exchanged: int = 500) -> CoTrained:
    """Co-train on at most ``labelled_rows`` labelled documents and on all others.

    ``labels`` has ``doc_id`` and ``quality`` (1 or 0); others are left out.
    The rows are picked by hashed id, so the model is the same in every run.
    Each round scores all documents without a label, and each view passes on
    to the other, per class, the ``exchanged`` ids that it is surest of, if
    its probability is at least ``sure``. Rows without an id are scored by the
    result but not learned from; of rows that repeat an id, one counts.
    """
    work_root(docs.sparkSession)
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").cast("double").alias("label"))
    picked = known.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
    views, own = features_of(docs, picked)
    nothing = [(np.zeros((0, x.shape[1])), np.zeros(0)) for x in views]
    model = fit_views(views, own, nothing)
    if len(set(own)) < 2:
        return model
    others = docs.select("doc_id", "text", "source", "lang", "n_chars").where("doc_id is not null")
    for _ in range(rounds):
        taught = [features_of(others, chosen) for chosen in surest(others, known, model, sure, exchanged)]
        # Each view learns from its own features of the documents that the other one chose.
        model = fit_views(views, own, [(taught[1][0][0], taught[1][1]), (taught[0][0][1], taught[0][1])])
    return model


def with_quality(docs: DataFrame, model: CoTrained) -> DataFrame:
    """``docs`` with ``quality_score``, the probability of being good.

    Needs ``text``, ``source``, ``lang`` and ``n_chars``, any of which may be
    NULL. A column named ``quality_score`` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield [pa.array(model.score([content_features(batch.column("text")), metadata_features(batch)]))]

    return with_arrow_columns(docs, "quality_score double", run)

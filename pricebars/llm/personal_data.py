"""Personal data in texts, by patterns and by a classifier trained without labels.

Known formats are found by pattern and always reported. Looser candidates are
judged by three labelers that each vote yes or no: the span's own form, a list
of known names, and the words before the span. A name has no strict format; it
is well-formed if it fills a field, that is, if punctuation or the line's end
follows and not the rest of a sentence. Expectation-maximisation over all
votes estimates how reliable each labeler is for each kind of span, and a
classifier for each kind, which sees the votes and the span's form, decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebars.llm.arrow_text import with_arrow_columns
from pricebars.llm.quality import Logistic
from pricebars.sources.store import work_root

#: In the order in which spans with one start are listed; the last three come from the classifier.
KINDS = ["email", "ip", "card", "phone", "address", "number", "name"]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match can only begin where a run of digits does, so each run is read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

#: Common given names in the corpus's languages.
GIVEN_NAMES = "Alice Anna Antonio Carlos Carmen Charles Claire David Emma Francisco Hans Hélène Isabel James Jean Jennifer John José Juan Julia Karl Klaus Laura Linda Louis Lucía Manuel Maria María Marie Mary Michael Miguel Patricia Paul Peter Pierre Robert Sophie Susan Thomas Ursula William Wolfgang".split()
#: Words that announce personal data, in lower case.
CONTEXT = "address adresse call card carte contact contacto correo courriel dirección email karte kontakt mail mobile móvil name nom nombre phone ssn tarjeta tel telefon teléfono téléphone".split()

_GIVEN = "|".join(GIVEN_NAMES)
_UPPER = "".join(filter(str.isupper, map(chr, range(1 << 16))))
_WORD = rf"[{_UPPER}][^\W\d_]*+(?:['’-][^\W\d_]++)*+(?!\w)"
_INITIALS = rf"(?:[{_UPPER}]\.\x20)*"
#: Words that neither announce a name nor start one that is listed, so that "Dear Anna Smith" gives "Anna Smith".
_OTHER = rf"(?!(?:{_GIVEN}|(?i:{'|'.join(CONTEXT)}))\b){_WORD}"
#: Two or more capitalised words in a row.
_NAME = rf"\b(?:(?:(?:{_GIVEN})\x20)+{_INITIALS}{_WORD}|{_OTHER}(?:\x20{_INITIALS}{_OTHER})++)"
_LOOSE = {
    "address": re.compile(r"[A-Za-z0-9._%+-]{1,64}\x20?(?:\(at\)|\[at\]|@)\x20?[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?(?:\(dot\)|\[dot\])\x20?)[A-Za-z0-9-]{1,63})+"),
    "number": re.compile(r"(?<![0-9A-Za-z.])[(+]?[0-9][0-9()\x20./-]{5,20}[0-9](?![0-9A-Za-z])"),
    "name": re.compile(_NAME),
}
_STRICT = re.compile(r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}|[0-9]{3}-[0-9]{2}-[0-9]{4}|[^\x20]+(?:@|\(at\)|\[at\])[^\x20]+\.[A-Za-z]{2,}|\+[0-9][\x20().0-9-]{8,}")
_FIELD_END = re.compile(r"[^\S\n]?(?:[,;|(<\n]|\Z)")
_CONTEXT = re.compile(rf"\b(?:{'|'.join(CONTEXT)})\b[^0-9A-Za-z]*(?:\w+[^0-9A-Za-z]+)?$", re.I)
_NAMES = re.compile(rf"\b(?:{'|'.join(GIVEN_NAMES)})\b", re.I)
N_LABELERS = 3


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, left to right: what may stand before an @, up to the last match, and a host with a dot after it."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (host := _HOST.match(text, at + 1)):
            yield start, host.end()
            done = host.end()
        at = text.find("@", max(at + 1, done))


def is_octet(digits: str) -> bool:
    """Whether a number of any length, leading zeros included, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 3 or (len(digits) == 3 and digits <= "255")


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """Spans of the four known formats as (start, kind, end), in order; code points, end exclusive."""
    spans = [(start, 0, end) for start, end in emails(text)]
    if _DIGIT.search(text):
        spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(is_octet(part) for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((m.start(), 2, m.end()))
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(spans)


def candidates(text: str) -> list[dict]:
    """Looser spans with their labelers' votes, as bits, and the features that the classifier sees: form and votes."""
    found = []
    for kind, pattern in _LOOSE.items():
        if (kind == "address" and "@" not in text and "at)" not in text and "at]" not in text) or (kind == "number" and not _DIGIT.search(text)):
            continue
        for m in pattern.finditer(text):
            value, before = m[0], text[max(0, m.start() - 40) : m.start()]
            well_formed = _FIELD_END.match(text, m.end()) if kind == "name" else _STRICT.fullmatch(value)
            votes = (well_formed is not None) + 2 * (_NAMES.search(value) is not None) + 4 * (_CONTEXT.search(before) is not None)
            digits = len(_DIGIT.findall(value))
            form = [digits / 10, len(value) / 20, value.count("-") / 2, value.count(".") / 2, value.count(" ") / 2, value[0] in "(+", "@" in value, digits in (9, 10, 11)]
            features = [float(x) for x in (*form, *(votes >> i & 1 for i in range(N_LABELERS)))]
            found.append({"start": m.start(), "end": m.end(), "kind": KINDS.index(kind), "votes": votes, "features": features})
    return found


SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.int32())])
CANDIDATE = pa.struct([*SPAN, ("votes", pa.int32()), ("features", pa.list_(pa.float64()))])


def with_candidates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the text, with ``base`` (known formats) and ``candidates`` (looser spans that touch none of them)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            base, loose = [], []
            for text in batch.column(text_col).to_pylist():
                known = known_formats(text or "")
                taken = bytearray(len(text or ""))
                for start, _, end in known:
                    taken[start:end] = b"\1" * (end - start)
                base.append([{"start": start, "end": end, "kind": kind} for start, kind, end in known])
                loose.append([span for span in candidates(text or "") if taken.find(1, span["start"], span["end"]) < 0])
            yield [pa.array(base, pa.list_(SPAN)), pa.array(loose, pa.list_(CANDIDATE))]

    span = "start:int,end:int,kind:int"
    return with_arrow_columns(docs, f"base array<struct<{span}>>, candidates array<struct<{span},votes:int,features:array<double>>>", run, (text_col,))


def estimate_reliability(counts: np.ndarray, labelers: int = N_LABELERS, steps: int = 200) -> np.ndarray:
    """The probability that a span is personal data, for each pattern of votes, by expectation-maximisation.

    ``counts`` says how many spans got each pattern. Given the truth, labelers
    vote independently, and at least half of each one's yes votes are right, so
    that a yes never speaks against a span. The silence of a labeler that never
    says yes tells nothing, and a span without any yes is not personal data.
    Where only one labeler ever says yes, nothing confirms it and no span is.
    """
    votes = (np.arange(1 << labelers)[:, None] >> np.arange(labelers)) & 1
    votes = votes[:, counts @ votes > 0]
    if votes.shape[1] < 2:
        return np.zeros(1 << labelers)
    share, hit, false = 0.5, np.full(votes.shape[1], 0.7), np.full(votes.shape[1], 0.1)
    for _ in range(steps):
        yes = share * np.prod(np.where(votes, hit, 1 - hit), 1)
        no = (1 - share) * np.prod(np.where(votes, false, 1 - false), 1)
        truth = yes / (yes + no)
        on, off = counts * truth, counts * (1 - truth)
        share = (on.sum() + 1) / (counts.sum() + 2)
        wrong = np.minimum(off @ votes, counts @ votes / 2)
        false = (wrong + 1) / (off.sum() + 10)
        hit = np.maximum(np.minimum((counts @ votes - wrong + 7) / (on.sum() + 10), 0.99), false)
    truth[0] = 0
    return truth


def train(found: DataFrame, sample_rows: int = 20_000) -> dict[int, list[float]]:
    """Weights of each kind's classifier, its constant last, from the output of ``with_candidates``.

    The labelers' reliability comes from all candidates of the kind, the
    classifier from at most ``sample_rows`` of them, picked by hash. Kinds
    that no labeler says yes to are left out.
    """
    spans = found.select("doc_id", F.explode("candidates").alias("span"))
    counts: dict[int, np.ndarray] = {}
    for row in spans.groupBy("span.kind", "span.votes").count().collect():
        counts.setdefault(row["kind"], np.zeros(1 << N_LABELERS))[row["votes"]] = row["count"]
    weights = {}
    for kind in sorted(kind for kind, seen in counts.items() if seen[1:].any()):
        truth = estimate_reliability(counts[kind])
        own = spans.where(F.col("span.kind") == kind)
        sample = own.orderBy(F.xxhash64("doc_id", "span.start"), "doc_id", "span.start").limit(sample_rows).select("span.votes", "span.features").collect()
        model = Logistic.fit(np.array([row["features"] for row in sample]), truth[[row["votes"] for row in sample]])
        slopes = model.weights[:-1] / model.scale
        weights[kind] = [*slopes.tolist(), float(model.weights[-1] - slopes @ model.mean)]
    return weights


def find_personal_data(docs: DataFrame, text_col: str = "text", least: float = 0.5) -> DataFrame:
    """``docs`` without the text, with ``base`` and ``spans``, arrays of (start, end, kind) ordered by start and kind.

    ``docs`` has ``doc_id``. ``spans`` adds to the known formats the
    candidates whose probability is above ``least``. Kinds are places in
    ``KINDS``; columns of these names are replaced. NULL and empty texts have
    no spans.
    """
    work_root(docs.sparkSession)
    found = with_candidates(docs, text_col).checkpoint()
    bound = F.lit(float(np.log(least / (1 - least))))
    passes = lambda span, slopes, constant: F.aggregate(F.zip_with(span["features"], F.array(*map(F.lit, slopes)), lambda x, w: x * w), F.lit(constant), lambda a, b: a + b) > bound
    models = train(found)
    added = F.filter("candidates", lambda span: reduce(lambda other, kind: F.when(span["kind"] == kind, passes(span, models[kind][:-1], models[kind][-1])).otherwise(other), models, F.lit(False)))
    plain = F.transform(added, lambda span: F.struct(span["start"].alias("start"), span["end"].alias("end"), span["kind"].alias("kind")))
    in_order = lambda spans: F.array_sort(F.transform(spans, lambda span: F.struct(span["start"].alias("start"), span["kind"].alias("kind"), span["end"].alias("end"))))
    return found.withColumn("spans", in_order(F.concat("base", plain))).withColumn("base", in_order(F.col("base"))).drop("candidates")


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ",")

"""Credentials in texts: known formats, and strings that look random.

Known formats are found by pattern. Further strings are judged by two
character Markov models, one of random strings and one of ordinary
identifiers: a string is reported if the first makes it much likelier.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of known formats in the order in which spans with one start are listed.
#: ``assign`` needs its whole pattern, as a match that is too short still uses up its text.
#: For the other two, the least length stands in the pattern, which finds the same spans.
PATTERNS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"[0-9a-f]{16,}+",
}
ASSIGN_LENGTH = 12
#: Strings that the models judge.
CANDIDATE = r"[A-Za-z0-9+/_=-]{16,}+"
KINDS = [*PATTERNS, "random"]

#: Characters with states of their own in the models; all others share one.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(ALPHABET) + 1

SPANS = "array<struct<start:int,end:int,kind:int,value:string>>"


def matches(text: Column, pattern: str, kind: int) -> Column:
    """All matches of a pattern, left to right, as ``SPANS`` in code points, end exclusive."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    spans = F.aggregate(
        F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value")),
        F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
        lambda seen, match: F.struct(
            (seen["at"] + match["gap"] + F.length(match["value"])).alias("at"),
            F.concat(
                seen["spans"],
                F.array(
                    F.struct(
                        (seen["at"] + match["gap"]).alias("start"),
                        (seen["at"] + match["gap"] + F.length(match["value"])).alias("end"),
                        F.lit(kind).alias("kind"),
                        match["value"].alias("value"),
                    )
                ),
            ).alias("spans"),
        ),
        lambda seen: seen["spans"],
    )
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(SPANS))


def known_secrets(text: Column) -> Column:
    """Spans of the known formats, ordered by start and then by kind."""
    assigned = F.filter(
        matches(text, PATTERNS["assign"], 0),
        lambda span: F.length(F.regexp_extract(span["value"], PATTERNS["assign"], 1)) >= ASSIGN_LENGTH,
    )
    others = [matches(text, PATTERNS[kind], KINDS.index(kind)) for kind in ("access", "hex")]
    return F.array_sort(F.concat(assigned, *others))


def train(samples: DataFrame, smoothing: float = 5.0) -> list[float]:
    """Log-likelihood ratios of character pairs from labelled samples.

    ``samples`` has ``value`` and ``is_secret``; rows with a NULL in either are
    ignored. The result lists, for each pair of states, how much likelier
    the step is in secrets than in ordinary identifiers; without samples all
    ratios are 0. Only the pair counts, at most ``2 * STATES**2``, reach the
    driver.
    """
    samples = samples.where("value is not null and is_secret is not null")
    at = lambda i: F.instr(F.lit(ALPHABET), F.substring("value", i, F.lit(1)))
    steps = F.transform(
        F.filter(F.sequence(F.lit(1), F.greatest(F.length("value"), F.lit(2)) - 1), lambda i: i < F.length("value")),
        lambda i: at(i) * STATES + at(i + 1),
    )
    counts = samples.select("is_secret", F.explode(steps).alias("step")).groupBy("is_secret", "step").count()
    seen = {True: [0.0] * STATES**2, False: [0.0] * STATES**2}
    for row in counts.collect():
        seen[row["is_secret"]][row["step"]] = row["count"]
    likely = {label: step_probabilities(counts, smoothing) for label, counts in seen.items()}
    return [math.log(a / b) for a, b in zip(likely[True], likely[False])]


def step_probabilities(counts: list[float], smoothing: float) -> list[float]:
    """The probability of each state after each other; rare steps lean on how common the second state is at all."""
    total = sum(counts) + STATES
    common = [(sum(counts[second::STATES]) + 1) / total for second in range(STATES)]
    rows = [counts[first * STATES : (first + 1) * STATES] for first in range(STATES)]
    return [(n + smoothing * share) / (sum(row) + smoothing) for row in rows for n, share in zip(row, common)]


def randomness(value: Column, ratios: list[float]) -> Column:
    """The log-likelihood ratio of a string of two or more characters."""
    table = F.split(F.lit(",".join(f"{ratio:.6f}" for ratio in ratios)), ",").cast("array<double>")
    states = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    pairs = F.zip_with(F.slice(states, F.lit(1), F.size(states) - 1), F.slice(states, F.lit(2), F.size(states) - 1), lambda a, b: a * STATES + b)
    return F.aggregate(pairs, F.lit(0.0), lambda total, pair: total + F.get(table, pair))


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text", least_ratio: float = 2.0) -> DataFrame:
    """``docs`` with ``base_secrets`` and ``secrets``, arrays of spans ordered by start and kind.

    The first holds the known formats. The second adds candidates that share
    no character with them and whose log-likelihood ratio is ``least_ratio`` or more per character.
    Kinds are places in ``KINDS``; columns of these names are replaced. NULL
    and empty texts have no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    inside = lambda span: F.substring("secrets_mask", span["start"] + 1, span["end"] - span["start"])
    free = lambda span: ~F.contains(inside(span), F.lit(b"1"))
    found = (
        docs.withColumn("base_secrets", known_secrets(text))
        .withColumn("secrets", matches(text, CANDIDATE, KINDS.index("random")))
        .withColumn("secrets", F.filter("secrets", lambda span: randomness(span["value"], ratios) >= least_ratio * F.length(span["value"])))
    )
    # Masks of one kind at a time, as its spans don't overlap. Each takes time in proportion to the text.
    for kind in range(len(PATTERNS)):
        found = found.withColumn("secrets_known", F.filter("base_secrets", lambda span: span["kind"] == kind))
        found = found.withColumn("secrets_mask", mask("secrets_known")).withColumn("secrets", F.filter("secrets", free))
    found = found.withColumn("secrets", F.array_sort(F.concat("base_secrets", "secrets"))).drop("secrets_known", "secrets_mask")
    # Rows pass a generator, so that a filter on the spans does not repeat the search for each of its parts.
    return found.select(F.inline(F.array(F.struct(*[F.col(f"`{name}`") for name in found.columns]))))


def mask(spans: str) -> Column:
    """A byte for each character up to the end of the last span: 1 inside the spans, which are in order, and 0 elsewhere.

    ``spans`` names a column: an expression would be worked out again for each span.
    """
    end_before = lambda i: F.coalesce(F.get(spans, i - 1)["end"], F.lit(0))
    piece = lambda span, i: F.concat(F.repeat(F.lit("0"), span["start"] - end_before(i)), F.repeat(F.lit("1"), span["end"] - span["start"]))
    return F.array_join(F.transform(spans, piece), "").cast("binary")


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Samples for ``train``: what secrets look like, and what ordinary identifiers do.

    Values of known formats are secrets. As texts may hold few, each text also
    gives a random key: its own digest in base 64 and in hexadecimal digits.

    Ordinary are the words of the texts, and identifiers made of three words
    in a row: paths, file names, constants, slugs and camel case. Dates,
    versions and rule lines are ordinary as well.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    values = F.transform(
        known_secrets(text),
        lambda span: F.when(span["kind"] == 0, F.regexp_extract(span["value"], PATTERNS["assign"], 1)).otherwise(span["value"]),
    )
    keys = F.array(F.base64(F.unhex(F.sha2(text, 256))), F.md5(text))
    words = F.regexp_extract_all(text, F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z]+(?:[_-][A-Za-z]+)*+(?![A-Za-z0-9+/_=-])"), F.lit(0))
    found = docs.select(F.concat(values, keys).alias("secrets"), words.alias("words"))
    # Each 30th word begins a group of identifiers, so that these take about as much of the samples as the words.
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 1, F.lit(0)), F.lit(30))
    made = F.flatten(F.transform(starts, lambda i: identifiers("words", i)))
    found = found.select("secrets", F.when(F.size("words") > 0, F.concat("words", made)).alias("ordinary"))
    # A plain explode filters out empty arrays first, for which everything below would be worked out again.
    label = lambda column, secret: found.select(F.explode_outer(column).alias("value"), F.lit(secret).alias("is_secret"))
    return label("secrets", True).unionByName(label("ordinary", False))


def identifiers(words: str, i: Column) -> Column:
    """One identifier of each style from three words in a row, and numbered ones."""
    three = F.slice(words, i + 1, 3)
    day = F.date_add(F.lit("1990-01-01").cast("date"), (i * 37 + F.length(F.array_join(three, ""))) % 16000)
    sign = F.substring(F.lit("=-_/+"), (i / 30).cast("int") % 4 + 1, F.lit(1))
    return F.array(
        F.array_join(three, "/"),
        F.array_join(three, "_"),
        F.upper(F.array_join(three, "_")),
        F.lower(F.array_join(three, "-")),
        F.array_join(F.transform(three, lambda word: F.initcap(word)), ""),
        F.concat_ws("-", day.cast("string"), F.get(words, i)),
        F.concat(F.lower(F.get(words, i)), F.date_format(day, "_yyyyMMdd_HHmmss")),
        F.concat_ws("/", F.date_format(day, "yyyy/MM/dd"), F.lower(F.get(words, i))),
        F.repeat(sign, 24),
    )


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ",")

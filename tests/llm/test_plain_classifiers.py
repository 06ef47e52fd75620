"""Co-training and language evidence against plain loops over a few rows, all made up for the test."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pricebars.llm import language, quality

WORDS = "the river ran slowly past old houses while people walked home under grey evening light".split()


def test_co_training_equals_plain_loops(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        good = rng.random() < 0.6
        words = rng.choices(WORDS, k=rng.randint(5, 40))
        text = " ".join(words).capitalize() + "." if good else rng.choice(["!! ", " | ", " "]).join(words).upper()
        rows.append((i, text, rng.choice(["en", "de", None]), f"s{rng.randint(0, 3) + 2 * good}", len(text), int(good)))
    schema = "doc_id long, text string, lang string, source string, n_chars long, quality int"
    docs = spark.createDataFrame(rows, schema).repartition(5)
    known = {row[0]: row[5] for row in rows[:80]}
    found = quality.train(docs.drop("quality"), docs.where("doc_id < 80").select("doc_id", "quality"), rounds=2, sure=0.7, exchanged=20)

    batch = pa.RecordBatch.from_pylist([dict(zip(("text", "source", "lang", "n_chars"), (row[1], row[3], row[2], row[4]))) for row in rows])
    features = [quality.content_features(batch.column("text")), quality.metadata_features(batch)]
    hashed = {row[0]: row[1] for row in docs.select("doc_id", F.xxhash64("doc_id")).collect()}
    own = [x[:80] for x in features], np.array([float(known[i]) for i in range(80)])
    model = quality.fit_views(*own, [(x[:0], np.zeros(0)) for x in features])
    for _ in range(2):
        chosen = []
        for view, calibration, x in zip(model.views, model.calibrations, features):
            good = quality.sigmoid(calibration.logit(view.logit(x)[:, None])).round(9)
            labels = {}
            for label, p in ((1.0, good), (0.0, 1 - good)):
                best = sorted((i for i in range(80, 300) if p[i] >= 0.7), key=lambda i: (-p[i], hashed[i]))
                labels |= dict.fromkeys(best[:20], label)
            chosen.append(sorted(labels.items()))
        assert chosen[0] and chosen[1]
        taught = [(x[[i for i, _ in other]], np.array([label for _, label in other])) for x, other in zip(features, reversed(chosen))]
        model = quality.fit_views(*own, taught)
    assert np.allclose(found.score(features), model.score(features), atol=1e-6)


def _triples(text):
    data = [byte + 32 if 65 <= byte <= 90 else byte for byte in text.encode()]
    return [(a * 31 + b * 1009 + c * 7919) % language.SLOTS for a, b, c in zip(data, data[1:], data[2:])]


def test_language_evidence_equals_plain_loops(spark):
    rng = random.Random(2)
    texts = {"en": "The people and the river were there with them", "de": "Die Leute und der Fluss waren dort", "fr": "Les gens et la rivière étaient là avec eux"}
    samples = [(lang, " ".join(rng.choices(text.split(), k=rng.randint(0, 9)))) for lang, text in texts.items() for _ in range(20)] + [("en", "a"), ("de", None)]
    model = language.train_text_model(spark.createDataFrame(samples, "lang string, text string").repartition(3))
    assert model.languages == ["de", "en", "fr"]
    counts = {lang: Counter(triple for own, text in samples if own == lang for triple in _triples(text or "")) for lang in texts}
    sums = {lang: sum(seen.values()) + language.SLOTS / 2 for lang, seen in counts.items()}

    pages = []
    for i in range(60):
        lang = rng.choice("en de fr".split())
        host = rng.choice(["a.one.de", "b.one.de", "two.com", "c.three.fr"])
        pages.append((i, host, rng.choice([lang, "en", ""]), " ".join(rng.choices(texts[lang].split(), k=rng.randint(0, 4)))))
    html = [(i, f"https://{host}/{i}", (f"<html lang='{declared}'>" if declared else "<html>") + text) for i, host, declared, text in pages]
    found = language.identify(spark.createDataFrame(html, "page_id long, url string, html string").repartition(4), model).collect()

    def softmax(scores):
        powers = [math.exp(score - max(scores)) for score in scores]
        return [power / sum(powers) for power in powers]

    domain_of = lambda host: ".".join(host.split(".")[-2:])
    suffix_of = lambda host: host.split(".")[-1] if len(host.split(".")[-1]) == 2 else ""
    scores = {i: [sum(math.log((counts[lang][t] + 0.5) / sums[lang]) for t in _triples(" " + text)) * model.weight for lang in model.languages] for i, _, _, text in pages}
    seen = defaultdict(lambda: [0.0] * 3)
    for i, host, declared, _ in pages:
        for key in ("all", ("host", host), ("domain", domain_of(host)), ("declared", declared), ("suffix", suffix_of(host))):
            seen[key] = [n + p for n, p in zip(seen[key], softmax(scores[i]))]
    everywhere = [n + 1 for n in seen["all"]]
    blend = lambda own, above: [(n + 5 * share) / (sum(own) + 5) for n, share in zip(own, above)]
    expected = {}
    for i, host, declared, _ in pages:
        domain = blend(seen["domain", domain_of(host)], [n / sum(everywhere) for n in everywhere])
        prior = blend([max(n - p, 0) for n, p in zip(seen["host", host], softmax(scores[i]))], domain)
        total = [score + math.log(share) for score, share in zip(scores[i], prior)]
        for key in (("declared", declared), ("suffix", suffix_of(host))):
            if key[1]:
                total = [score + math.log((n + 0.5) / (pages_in + 1)) for score, n, pages_in in zip(total, seen[key], everywhere)]
        expected[i] = softmax(total)
    assert len(found) == len(pages)
    for row in found:
        shares = expected[row["page_id"]]
        assert math.isclose(row["probability"], max(shares), rel_tol=1e-6)
        assert math.isclose(shares[model.languages.index(row["lang"])], max(shares), rel_tol=1e-6)

import random
import time

from pyspark.sql import functions as F

from pricebars.llm import language, quality, reports
from tests.llm.rows import COLUMNS, no_documents, odd_documents

# Made-up text: words drawn from a short list, and junk made from the same words.
WORDS = "the river ran slowly past old houses while people walked home under grey evening light".split()


def corpus(spark, n=600):
    rng = random.Random(7)
    rows = []
    for i in range(n):
        words = rng.choices(WORDS, k=40)
        text = " ".join(words).capitalize() + "." if i % 3 else "!! ".join(words).upper()
        rows.append((i, text, "en", f"s{i % 7}", len(text), None, None, None, None))
    labels = [(i, int(i % 3 > 0)) for i in range(0, n, 2)]
    return spark.createDataFrame(rows, COLUMNS), spark.createDataFrame(labels, "doc_id long, quality int")


def test_quality_on_held_out_documents(spark):
    docs, labels = corpus(spark)
    scored = quality.with_quality(docs, quality.train(docs, labels)).where("doc_id % 2 = 1")
    wrong = scored.where((F.col("quality_score") >= 0.5) != (F.col("doc_id") % 3 > 0)).count()
    assert wrong <= 0.02 * scored.count()


def test_quality_of_odd_rows_and_without_labels(spark):
    docs, labels = corpus(spark)
    model = quality.train(docs, labels)
    odd = quality.with_quality(odd_documents(spark), model)
    assert odd.where("quality_score between 0 and 1").count() == odd.count() == odd_documents(spark).count()
    for some in (labels.limit(0), labels.where("quality = 1")):
        model = quality.train(docs, some)
        assert quality.with_quality(docs, model).where("quality_score >= 0.5").count() == docs.count()
    assert quality.with_quality(no_documents(spark), quality.train(no_documents(spark), labels)).count() == 0


def test_language_weighs_text_against_other_evidence(spark):
    english, german = "the people and the river were there with them", "die leute und der fluss waren dort mit ihnen zusammen"
    model = language.train_text_model(spark.createDataFrame([("en", english * 20), ("de", german * 20), (None, "x"), ("en", None)], "lang string, text string"))
    page = lambda i, host, lang, text: (i, f"https://{host}/p{i}", f"<html lang='{lang}'><script>und der die</script><p>{text}</p></html>")
    rows = [page(i, "a.example.de", "de", german) for i in range(20)] + [page(100 + i, "b.example.com", "en", english) for i in range(20)]
    rows += [page(200, "b.example.com", "de", english), page(201, "a.example.de", "de", ""), page(202, "b.example.com", "en", ""), (203, None, None), (204, "", ""), (204, "", "")]
    found = language.identify(spark.createDataFrame(rows, "page_id long, url string, html string"), model).collect()
    assert len(found) == len(rows)
    names = {row["page_id"]: row["lang"] for row in found}
    assert all(names[i] == "de" for i in range(20)) and all(names[100 + i] == "en" for i in range(20))
    assert (names[200], names[201], names[202]) == ("en", "de", "en") and names[203] in ("de", "en")


def test_a_language_of_one_document_in_many_is_known(spark, scratch_dir):
    n, finnish = 20_000, "ihmiset ja joki olivat siellä heidän kanssaan"
    by_hash = F.xxhash64("id").desc()
    rare = spark.range(n).orderBy(by_hash).first()["id"]
    is_rare = F.col("id") == rare
    docs = spark.range(n).select(F.col("id").alias("doc_id"), F.when(is_rare, finnish).otherwise("the people and the river").alias("text"), F.when(is_rare, "fi").otherwise("en").alias("lang"))
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    pages = [(1, "https://a.example.com/", f"<p>{finnish}</p>"), (2, "https://b.example.org/", "<p>the people and the river</p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{scratch_dir}/pages.parquet")
    assert {row["page_id"]: row["lang"] for row in reports.page_languages(spark, scratch_dir).collect()} == {1: "fi", 2: "en"}


def test_language_without_pages_or_samples(spark):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    model = language.train_text_model(spark.createDataFrame([], "lang string, text string"))
    assert language.identify(none, model).count() == 0
    assert language.identify(spark.createDataFrame([(1, "u", "h")], none.schema), model).first()["lang"] is None


def test_a_rare_kind_of_page_takes_part_in_co_training(spark):
    """Junk on one rare site, none of it labelled, is known by its text and teaches the metadata view the site."""
    rng = random.Random(3)
    rows = []
    for i in range(20_000):
        rare, junk = i % 400 == 7, i % 400 == 7 or i < 300 and i % 2 == 0
        words = " ".join(rng.choices(WORDS, k=12))
        text = "!! ".join(words.upper().split()) if junk else words.capitalize() + "."
        rows.append((i, text, "en", "rare" if rare else f"s{i % 3}", len(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(8)
    labels = spark.createDataFrame([(i, i % 2) for i in range(300) if i % 400 != 7], "doc_id long, quality int")
    model = quality.train(docs, labels)
    pages = [(0, "", "en", "rare", 80), (1, "", "en", "s1", 80)]
    found = quality.with_quality(spark.createDataFrame(pages, docs.schema), model)
    scores = {row["doc_id"]: row["quality_score"] for row in found.collect()}
    assert scores[0] < scores[1] - 0.2


def test_broken_markup_takes_no_longer_than_other_pages():
    parts = "<!-- a ", "<script> b ", "<style c ", "<", "</script ", "text "
    for part in parts:
        page = part * (1_000_000 // len(part))
        started = time.perf_counter()
        language.visible_text(page)
        assert time.perf_counter() - started < 2
    assert language.visible_text("a<!-- b > -->c<SCRIPT>d</script >e<p f>g <!-- h>i < 5").split() == ["a", "c", "e", "g", "i", "<", "5"]


def test_languages_go_by_their_primary_code(spark):
    rows = [("en-US", "the river"), ("EN", "the people"), ("de_AT", "der fluss")] + [(f"value {i}", "x y z") for i in range(5000)]
    assert language.train_text_model(spark.createDataFrame(rows, "lang string, text string")).languages == ["de", "en"]

import corpus_pipeline
from pyspark.sql import functions as F

from pricebars.llm import exact_dedup
from tests.llm.rows import no_documents, odd_documents
from tests.llm.test_classifiers import corpus


def test_every_stage_takes_effect_on_built_rows(spark, scratch_dir):
    docs, labels = corpus(spark)
    copies = docs.where("doc_id between 1 and 30").withColumn("doc_id", F.col("doc_id") + 10_000)
    docs.unionByName(copies).unionByName(odd_documents(spark).withColumn("doc_id", F.col("doc_id") + 20_000)).write.parquet(f"{scratch_dir}/documents.parquet")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    kept = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, kept, scratch_dir).write.parquet(f"{scratch_dir}/{number}")
        kept = spark.read.parquet(f"{scratch_dir}/{number}")
        if name == "quality classifier":
            assert kept.where("doc_id < 600 and doc_id % 3 = 0").count() <= 4
        if name == "exact dedup":
            assert kept.where("doc_id between 10000 and 19999").count() == 0
            assert kept.where("doc_id < 600").count() >= 390
    assert kept.where("size(token_ids) = 0").count() == 0
    assert corpus_pipeline.run(spark, scratch_dir).count() == kept.count()


def test_rows_without_an_id_of_their_own_are_kept(spark, scratch_dir):
    texts = {letter: " ".join(f"{letter}{i}" for i in range(40)) for letter in "abcd"}
    rows = [(1, texts["a"]), (2, texts["a"]), (2, texts["b"]), (None, texts["c"]), (None, texts["d"]), (3, texts["b"])]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text)) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        docs = stage(spark, docs, scratch_dir).checkpoint()
        assert {row["text"] for row in docs.collect()} == set(texts.values())
        assert docs.where("doc_id = 3").count() == 0
    assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_one_row_stays_of_texts_repeated_in_full_or_without_an_id(spark, scratch_dir):
    long = " ".join(f"word{i}" for i in range(200))
    rows = [(1, "landed twice"), (1, "landed twice"), (None, "has no id"), (None, "has no id"), (None, "one has an id"), (5, "one has an id"), (None, None), (None, long), (None, long), (None, long.upper())]
    docs = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    key = lambda row: (row["doc_id"], row["text"])
    exact = corpus_pipeline.drop_exact_copies(spark, docs, scratch_dir).collect()
    assert len(exact) == 6 and {key(row) for row in exact} == {(1, "landed twice"), (None, "has no id"), (5, "one has an id"), (None, None), (None, long), (None, long.upper())}
    near = corpus_pipeline.drop_near_copies(spark, docs, scratch_dir).collect()
    assert len(near) == 5 and len({(row["text"] or "").lower() for row in near}) == 5


def test_exact_copies_are_those_that_the_exact_dedup_names(spark, scratch_dir, monkeypatch):
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "doc_id long, text string")
    decide = exact_dedup.exact_duplicates
    assert {row["doc_id"] for row in corpus_pipeline.drop_exact_copies(spark, docs, scratch_dir).collect()} == {1, 3, 4}
    monkeypatch.setattr(exact_dedup, "exact_duplicates", lambda rows: decide(rows, keep_largest=True))
    assert {row["doc_id"] for row in corpus_pipeline.drop_exact_copies(spark, docs, scratch_dir).collect()} == {2, 3, 4}


def test_empty_tables(spark, scratch_dir):
    no_documents(spark).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch_dir).count() == 0

"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder, applies one operator to the
whole table with production settings, and returns one row per document or
page with compact columns: counts, ids and digests rather than texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm import byte_bpe, clustering, decontamination, exact_dedup, fingerprints, language, mixing, personal_data, quality, secret_scan, simhash, token_counts
from pricebars.sources.store import work_root


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The table of documents: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sample_by_id(docs: DataFrame, rows: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``rows`` documents for training, the same ones in every run.

    The chosen ids are few, so they are sent to every task.
    """
    chosen = docs.select(id_col).orderBy(F.xxhash64(id_col), id_col).limit(rows)
    return docs.join(F.broadcast(chosen), id_col, "left_semi")


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each document the newest one with the same text, which is the one to keep."""
    return exact_dedup.exact_duplicates(read_documents(spark, source_dir), keep_largest=True)


def edit_likeness(versions: DataFrame) -> DataFrame:
    """How far fingerprints follow an edit.

    ``versions`` has ``doc_id``, ``text``, its ``edited_text`` and an
    unrelated ``next_text``. All three are fingerprinted and compared.
    """
    for name in ("text", "edited_text", "next_text"):
        versions = fingerprints.with_fingerprint(versions, name, f"{name}_print")
    digest = lambda name: F.sha2(F.array_join(F.transform(name, lambda word: F.hex(word)), " "), 256)
    near = lambda other: fingerprints.likeness(F.col("text_print_lanes"), F.col(other))
    return versions.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"),
        F.sha2(F.coalesce("edited_text", F.lit("")), 256).alias("edited_sha256"),
        digest("text_print").alias("fingerprint"),
        digest("edited_text_print").alias("edited_fingerprint"),
        near("edited_text_print_lanes").alias("near_edited"),
        near("next_text_print_lanes").alias("near_next"),
    )


def secrets(spark: SparkSession, source_dir: str, train_rows: int = 20_000) -> DataFrame:
    """Credentials in each document.

    The character models are trained on at most ``train_rows`` documents.
    """
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    ratios = secret_scan.train(secret_scan.labelled_samples(sample_by_id(docs, train_rows)))
    found = secret_scan.find_secrets(docs, ratios)
    count = lambda kind: F.size(F.filter("base_secrets", lambda span: span["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.span_list(F.col("base_secrets")), 256).alias("base_sha256"),
        secret_scan.span_list(F.col("secrets")).alias("spans"),
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Sources are weighted 1, 2 and 3 in turn and share the words of the whole
    corpus, but none gives more than three times its own.
    """
    work_root(spark)
    docs = read_documents(spark, source_dir).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    sizes = mixing.source_sizes(docs)
    targets = mixing.alternating_targets(sizes)
    taken = mixing.mix(docs, sizes, targets).groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    place = mixing.source_index(F.col("source"), list(sizes))
    look_up = lambda values, kind: F.get(F.split(F.lit(",".join(map(repr, values))), ",").cast(f"array<{kind}>"), place)
    return docs.join(taken.hint("merge"), "doc_id", "left").select(
        "doc_id",
        "source",
        "size",
        look_up(list(sizes.values()), "bigint").alias("source_size"),
        look_up(targets, "double").alias("target"),
        F.coalesce("taken", F.lit(0)).alias("taken"),
    )


def byte_bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document encoded to token ids and decoded again, as counts and digests."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    decoded = byte_bpe.decode(byte_bpe.encode(docs, ranks, keep_text=False), ranks)
    return decoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, source_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of ``limit`` tokens."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    counted = token_counts.with_token_counts(docs, tokenizer_file("piece_bpe_32k.model"))
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose SimHashes over three-word shingles are within two bits."""
    return simhash.near_duplicates(read_documents(spark, source_dir), shingle_words=3, max_bits=2)


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each document is good, and whether it should stay.

    Trained on the documents that the table of labels covers.
    """
    docs = read_documents(spark, source_dir)
    model = quality.train(docs, spark.read.parquet(f"{source_dir}/labels.parquet"))
    scored = quality.with_quality(docs, model)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each web page. The text model is trained on all documents, so it knows rare languages too."""
    model = language.train_text_model(read_documents(spark, source_dir))
    return language.identify(spark.read.parquet(f"{source_dir}/pages.parquet"), model)


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document."""
    found = personal_data.find_personal_data(read_documents(spark, source_dir).select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(i).alias(f"n_{name}") for i, name in enumerate(personal_data.KINDS[:4])],
        F.sha2(personal_data.span_list(F.col("base")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document that lie in passages of ten words from the test items, and the items they come from."""
    docs = read_documents(spark, source_dir).select("doc_id", "text")
    found = decontamination.find_overlaps(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"), keep_text=False)
    return found.select(
        "doc_id",
        F.col("n_words").cast("long"),
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def embedding_clusters(spark: SparkSession, source_dir: str, dims: int = 64) -> DataFrame:
    """The cluster of each embedding, how far it is from the centre, and how tight its cluster and all of them are."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found, centroids = clustering.cluster_vectors(vectors, dims, seed=3)
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    look_up = lambda values, kind: F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))
    return found.select(
        F.col("id").alias("vec_id"),
        "cluster",
        "distance",
        look_up([inertia.get(i, 0) for i in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        look_up([hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest() for centroid in centroids], "string").alias("centroid_sha256"),
    )

"""Prepares a corpus for language-model training, from raw documents to token ids.

The stages reject poor documents, drop exact copies, keep one document of each
group of near copies, mix the sources to their target weights and encode the
result. Every stage takes the session, the documents that the stage before it
kept and the folder of source tables, and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebars.llm import byte_bpe, exact_dedup, mixing, quality, simhash
from pricebars.llm.reports import tokenizer_file
from pricebars.sources.store import new_job_folder, remove_job_folder


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, trained on the table of labels, finds good."""
    model = quality.train(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.with_quality(docs, model).where("quality_score >= 0.5").select(*docs.columns)


def _row_without_text(docs: DataFrame) -> Column:
    """All but a row's text, in the order in which rows of one text are preferred: by id, and those without one last."""
    others = [name for name in docs.columns if name not in ("doc_id", "text")]
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("text").isNull().alias("no_text"), *others)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each text: the one with the smallest id, or one without an id if no other has the text.

    NULL counts as the empty text. Documents may lack an id or share one, so
    all of a row but its text stands for its id; of rows repeated in full one
    stays.
    """
    row = _row_without_text(docs)
    decided = exact_dedup.exact_duplicates(docs.select(row.alias("doc_id"), "text"))
    kept = decided.where("kept").select("text_sha256", F.col("doc_id").alias("row")).distinct()
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    texts = docs.select(digest.alias("text_sha256"), row.alias("row"), "text")
    firsts = texts.join(kept, ["text_sha256", "row"]).dropDuplicates(["text_sha256", "row"])
    return firsts.select(*[F.col("text") if name == "text" else F.col(f"row.`{name}`") for name in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row for each group of near copies: the one with the smallest id, or one without an id if no other is in the group.

    Rows are told apart by id and text, so a text whose id another row repeats
    is not lost with that row.
    """
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", exact_dedup.content_hash(F.coalesce("text", F.lit(""))).alias("content"))
    groups = simhash.near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias("row_key")).distinct()
    firsts = docs.withColumn("row_key", key).join(copies, "row_key", "left_anti").select(*docs.columns)
    # Rows with the same id and text have one key, so each of them is still there.
    text = F.coalesce("text", F.lit(""))
    rows = firsts.select(exact_dedup.content_hash(text).alias("content"), text.alias("same"), _row_without_text(firsts).alias("row"))
    first = rows.groupBy("content", "same").agg(F.min("row").alias("row"))
    return first.select(*[F.when(~F.col("row.no_text"), F.col("same")).alias(name) if name == "text" else F.col(f"row.`{name}`") for name in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources, a row for each time that a document is taken.

    Blocks are long, so most documents are taken whole. ``n_chars`` follows
    the text. Documents are told apart by id and text, so those without an id
    or with a repeated one take part; rows repeated in full are mixed alike.
    """
    key = F.md5(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit("\n"), F.coalesce("text", F.lit(""))))
    sized = docs.select(key.alias("doc_id"), "source", mixing.word_count(F.col("text")).alias("size"))
    sized = sized.groupBy("doc_id").agg(F.min("source").alias("source"), F.min("size").alias("size")).checkpoint()
    sizes = mixing.source_sizes(sized)
    mixed = mixing.mix(sized, sizes, mixing.alternating_targets(sizes), block_words=512)
    others = F.struct(*[name for name in docs.columns if name not in ("text", "n_chars")]).alias("others")
    texts = mixing.mixed_texts(docs.select(key.alias("doc_id"), "text", others), mixed)
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return texts.select(*[changed[name].alias(name) if name in changed else F.col(f"others.`{name}`") for name in docs.columns])


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the byte position in its text at which each token ends."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs.select("doc_id", "source", "lang", "text"), ranks, keep_text=False)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table of documents.

    Each stage's result is written to the shared folder and read again, so a
    lost executor repeats one stage at most. Only the last result is left there.
    """
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_job_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_job_folder(spark, f"{folder}/{number - 1}")
    return docs

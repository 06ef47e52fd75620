import struct

import xxhash
from pyspark.sql import functions as F

from pricebars.llm import fingerprints as fp
from pricebars.llm.reports import edit_likeness
from tests.llm.rows import random_texts


def test_order_does_not_matter_and_paragraphs_can_be_added_and_taken_away(spark):
    row = spark.range(1).select(
        fp.fingerprint(fp.paragraphs(F.lit("a\nb\nb\nc"))).alias("whole"),
        fp.fingerprint(fp.paragraphs(F.lit("b\nc\na\nb"))).alias("moved"),
        fp.fingerprint(fp.paragraphs(F.lit("a\nb\nc"))).alias("less"),
        fp.insert(fp.fingerprint(fp.paragraphs(F.lit("a\nb\nc"))), F.array(F.lit("b"))).alias("added"),
        fp.delete(fp.fingerprint(fp.paragraphs(F.lit("a\nb\nb\nc"))), F.array(F.lit("b"))).alias("taken"),
    ).first()
    assert row["whole"] == row["moved"] == row["added"] != row["less"] == row["taken"]


def test_likeness_follows_shared_paragraphs(spark):
    lines = [f"line {i}" for i in range(40)]
    rows = [(1, "\n".join(lines)), (2, "\n".join(lines[:20] + [f"other {i}" for i in range(20)])), (3, "\n".join(f"new {i}" for i in range(40))), (4, None)]
    docs = fp.with_fingerprint(spark.createDataFrame(rows, "id int, text string"))
    lanes = lambda i: docs.where(F.col("id") == i).select(F.col("fingerprint_lanes").alias(f"l{i}"))
    pair = lambda a, b: lanes(a).join(lanes(b)).select(fp.likeness(F.col(f"l{a}"), F.col(f"l{b}"))).first()[0]
    assert 0.3 < pair(1, 2) < 0.7 and pair(1, 3) < 0.25 and pair(1, 4) == 0


def test_an_edit_inside_a_line_leaves_its_other_sentences(spark):
    sentences = [f"Sentence number {i}." for i in range(40)]
    text, edited, other = " ".join(sentences), " ".join(sentences[:20]) + " Som" + "e" * 300, "Quite another text. With other words."
    rows = [(1, text, edited, other, "k"), (2, None, None, None, "k"), (3, "one", "one", None, "k"), (3, "one", "one", None, "k")]
    found = edit_likeness(spark.createDataFrame(rows, "doc_id int, text string, edited_text string, next_text string, fingerprint string")).collect()
    assert len(found) == 4 and found[0]["near_edited"] > 0.5 > 0.3 > found[0]["near_next"]
    assert (found[1]["n_chars"], found[1]["near_edited"], found[1]["near_next"]) == (0, 1, 1)
    assert found[2] == found[3] and found[2]["fingerprint"] == found[2]["edited_fingerprint"] and (found[2]["near_edited"], found[2]["near_next"]) == (1, 0)


def test_fingerprints_equal_sums_made_by_a_plain_loop(spark):
    def hashed(data, seed=42):
        return xxhash.xxh64_intdigest(data, seed)

    def plain(text):
        total = [0] * fp.WORDS
        for part in filter(None, text.split("\n")):
            a, b = hashed(part.encode()), hashed(part.encode(), hashed(b"second"))
            for i in range(fp.WORDS // fp.SHIFTS):
                bits = hashed(struct.pack("<Q", b), hashed(struct.pack("<Q", a), hashed(struct.pack("<i", i + 1))))
                for shift in range(fp.SHIFTS):
                    word = i * fp.SHIFTS + shift
                    total[word] = (total[word] + (bits >> shift & fp.LANE_ONES)) % 2**60
        return total

    texts = random_texts(40, "aé🙂 \n\n", longest=60) + ["", "same\n" * 3000]
    found = fp.with_fingerprint(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect()
    assert all(row["fingerprint"] == plain(row["text"]) for row in found)

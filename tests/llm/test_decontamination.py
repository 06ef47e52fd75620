import random
import re

import pytest
from pyspark.sql import functions as F

from pricebars.llm import decontamination
from tests.llm.rows import no_documents, odd_documents

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LOWER = {i: i + 32 for i in range(65, 91)}


def made_up_tables(spark):
    """Texts and test items over few words, so that windows occur often, whole and in part."""
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(["Red", "green,", "bLue", "ñandú", "4"]) for _ in range(n))
    items = [some(rng.randint(3, 9)) for _ in range(20)] + ["lone", "", None, "?!", "the same passage of six words", "The SAME passage; of six words"]
    texts = [some(rng.randint(0, 60)) for _ in range(60)] + [f"{some(5)} ... {item}! {some(4)}" for item in items if item]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, items string")
    docs = docs.unionByName(odd_documents(spark).select("doc_id", "text", F.lit("y").alias("items")))
    return docs, spark.createDataFrame([*enumerate(items), (None, "ñandú 4 red blue")], "item_id long, text string")


def plain_hits(text, items, n):
    words = re.findall(WORD, (text or "").translate(LOWER))
    inside, found = set(), set()
    for key, item in items:
        own = re.findall(WORD, (item or "").translate(LOWER))
        size = min(n, len(own))
        for i in range(len(own) - size + 1 if own else 0):
            for at in range(len(words) - size + 1):
                if words[at : at + size] == own[i : i + size]:
                    inside |= set(range(at, at + size))
                    found |= {key} - {None}
    return len(words), tuple(sorted(inside)), tuple(sorted(found))


@pytest.mark.parametrize("broadcast_rows", [500_000, 0])
def test_overlaps_equal_a_plain_search(spark, broadcast_rows):
    docs, items = made_up_tables(spark)
    tests = [tuple(row) for row in items.collect()]
    expected = sorted((row["doc_id"], *plain_hits(row["text"], tests, 5)) for row in docs.collect())
    found = decontamination.find_overlaps(docs, items, 5, broadcast_rows)
    assert found.columns == ["doc_id", "text", "n_words", "hit_words", "items"]
    assert sorted((r["doc_id"], r["n_words"], tuple(sorted(r["hit_words"])), tuple(sorted(r["items"]))) for r in found.collect()) == expected
    assert sum(len(row[2]) > 0 for row in expected) > 20


def test_passages_or_documents_are_removed(spark):
    items = spark.createDataFrame([(1, "one two three four"), (2, "Only THREE words")], "item_id long, text string")
    texts = ["Say: One, two three (four) five!", "only three words", "only two words.\n", None, "x one two\nthree FOUR one two three four y; "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cleaned = {row["doc_id"]: row["text"] for row in decontamination.remove_overlaps(docs, items, 4).collect()}
    assert cleaned == {0: "Say) five!", 1: "", 2: texts[2], 3: None, 4: "x y; "}
    left = decontamination.remove_overlaps(docs, items, 4, whole_documents=True).collect()
    assert sorted(row["doc_id"] for row in left) == [2, 3]


def test_empty_tables(spark):
    docs, items = made_up_tables(spark)
    assert decontamination.find_overlaps(no_documents(spark), items).count() == 0
    clean = decontamination.find_overlaps(docs, items.limit(0))
    assert clean.where("size(hit_words) = 0 and size(items) = 0").count() == docs.count()

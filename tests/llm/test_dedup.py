import re
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from pricebars.llm import exact_dedup, simhash
from tests.llm.rows import no_documents, odd_documents


def test_exact_groups_even_if_hashes_collide(spark):
    docs = odd_documents(spark)
    groups = defaultdict(list)
    for row in docs.collect():
        groups[row["text"] or ""].append(row["doc_id"])
    for hashed in (exact_dedup.content_hash, lambda text: F.lit(b"same")):
        for largest in (False, True):
            found = exact_dedup.exact_duplicates(docs, keep_largest=largest, hashed=hashed).collect()
            assert len(found) == docs.count()
            texts = {row["doc_id"]: row["text"] or "" for row in docs.collect()}
            for row in found:
                ids = groups[texts[row["doc_id"]]]
                keep = max(ids) if largest else min(ids)
                assert (row["keep_id"], row["group_size"], row["kept"]) == (keep, len(ids), row["doc_id"] == keep)
    assert exact_dedup.exact_duplicates(no_documents(spark)).count() == 0


def plain_simhash(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    shingles = [" ".join(found[i : i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_groups_equal_brute_force(spark):
    base = [f"word{i}" for i in range(60)]
    edited = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(0, 60, 4)]
    rows = [(100 + i, text) for i, text in enumerate([" ".join(base), *edited])]
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {row["doc_id"]: row["text"] for row in docs.collect()}
    for words, bits in ((3, 2), (2, 6)):
        prints = {key: plain_simhash(text, words) for key, text in texts.items()}
        group = {key: key for key in prints}
        while True:
            least = {a: min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= bits) for a in prints}
            if least == group:
                break
            group = least
        found = simhash.near_duplicates(docs, words, bits).collect()
        assert len(found) == docs.count()
        for row in found:
            assert row["fingerprint"] == f"{prints[row['doc_id']]:016x}"
            assert row["component_id"] == group[row["doc_id"]]
    assert simhash.near_duplicates(no_documents(spark)).count() == 0


def test_long_chains_become_one_group(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {row["node"]: row["root"] for row in simhash.connected(links).collect()}
    assert roots == {**{i: 0 for i in range(1, 41)}, 101: 100}

"""Exact copies, near copies and repeated strings against brute-force versions. All texts are made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from roadlens.llm import exact_dedup, repeats, simhash
from roadlens.llm.components import connected_components

SCHEMA = "doc_id long, text string, keep_id string, fp int"  # two columns clash with names of results


def table(spark, texts, schema=SCHEMA):
    return spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], schema)


ODD = [None, "", " ", "a", "a", None, "b" * 5000, "b" * 5000, "c" * 64 + "1", "c" * 64 + "2", "a b c d e", "A B C D E"]


def test_copies_keep_the_largest_id(spark):
    rows = exact_dedup.exact_duplicates(spark, table(spark, ODD)).collect()
    groups = {}
    for k, t in enumerate(ODD):
        groups.setdefault(t or "", []).append(k)
    assert len(rows) == len(ODD)
    for r in rows:
        own = groups[r.text or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256((r.text or "").encode()).hexdigest()


def test_dropping_copies_leaves_one_row_of_each_text(spark):
    docs = table(spark, ODD)
    kept = exact_dedup.drop_exact_duplicates(spark, docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for t in ODD})


def test_segments_find_every_pair_within_reach():
    rng = random.Random(1)
    for bits in (0, 1, 4, 7):
        plan = simhash.segment_plan(bits)
        for _ in range(500):
            difference = sum(1 << b for b in rng.sample(range(64), bits))
            assert any((difference >> lo & ((1 << width) - 1)).bit_count() <= radius for lo, width, radius in plan)


def near_texts(seed):
    rng = random.Random(seed)
    base = [[rng.choice("abcdefghijklm") * rng.randint(1, 3) for _ in range(300)] for _ in range(6)]
    out = [None, "", "  ", "one two", "one two"]
    for _ in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(300)] = "zz"
        out.append(" ".join(words))
    return out


def test_near_copies_match_all_pairs(spark):
    texts = near_texts(3)
    rows = {r.id: r for r in simhash.near_duplicates(spark, table(spark, texts)).collect()}
    fp = [simhash.text_fingerprint(t, 4) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            smallest[a] = min(smallest[b] for b in range(len(texts)) if (fp[a] ^ fp[b]).bit_count() <= 4)
    assert [rows[k].component_id for k in range(len(texts))] == smallest
    kept = simhash.drop_near_duplicates(spark, table(spark, texts))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(smallest))


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(8, 60)] + [(9, 9)]
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(100, 141), 100), **dict.fromkeys(range(7, 60), 7)}


def without_repeats(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[p:p + length] for d in data for p in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d), dtype=bool)
        for p in range(len(d) - length + 1):
            gone[p:p + length] |= seen[d[p:p + length]] > 1
        out.append(np.frombuffer(d, np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_strings_match_all_windows(spark, seed):
    rng = random.Random(seed)
    shared = ["".join(rng.choice("abcdefgh é") for _ in range(rng.randint(95, 130))) for _ in range(6)] + ["ab" * 90, "x" * 200]
    texts = [None, "", "x" * 99] + ["".join(rng.choice(shared)[rng.randint(0, 9):] + "klm nop"[:rng.randint(0, 7)] for _ in range(rng.randint(0, 5)))
                                    for _ in range(80)]
    found = {r.id: r for r in repeats.remove_repeats(spark, table(spark, texts), length=100).collect()}
    assert [bytes(found[k].kept) for k in range(len(texts))] == without_repeats(texts, 100)


def test_empty_tables(spark):
    empty = table(spark, [])
    assert exact_dedup.exact_duplicates(spark, empty).count() == 0
    assert simhash.near_duplicates(spark, empty).count() == 0
    assert repeats.remove_repeats(spark, empty).count() == 0


def test_one_row_of_each_near_copy_group_stays(spark):
    text = " ".join(f"word{k}" for k in range(80))
    rows = [(None, text, 1), (None, text, 2), (5, text + " more", 3), (5, text + " more", 4), (None, "another text altogether", 5), (None, "another text altogether", 5),
            (7, None, 6), (8, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, __kept int").repartition(3)
    kept = simhash.drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted([(r.doc_id, r.text or "") for r in kept.collect()], key=repr) == sorted([(5, text + " more"), (None, "another text altogether"), (7, "")], key=repr)
    assert simhash.drop_near_duplicates(spark, docs.limit(0)).count() == 0

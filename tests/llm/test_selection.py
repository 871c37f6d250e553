"""Mixing, shards, toxicity, personal data and neighbour search. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from pyspark.sql import functions as F

from roadlens.llm import mixing, neighbours, personal_data, sharding, toxicity
from roadlens.llm.staging import even_sample


def targets(sizes, weights=(1, 2, 3), most=3):
    """Shares by weight; what exceeds a source's limit is shared again until nothing does."""
    weight = {s: weights[k % len(weights)] for k, s in enumerate(sizes)}
    capped = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in capped)
        spread = sum(weight[s] for s in sizes if s not in capped)
        found = {s: most * sizes[s] if s in capped else left * weight[s] / spread for s in sizes}
        over = {s for s in sizes if s not in capped and found[s] > most * sizes[s] + 1e-9}
        if not over:
            return found
        capped |= over


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(1)
    sources = {"a": 2000, "b": 20, "c": 300, "d": 5, "é": 400, None: 60}
    rows = [(s, "w " * rng.randint(0, 9)) for s, n in sources.items() for _ in range(n)] + [("empty", None)]
    docs = spark.createDataFrame([(k, t, s, 1) for k, (s, t) in enumerate(rows)], "doc_id long, text string, source string, size int")
    found = mixing.mix_sources(spark, docs).collect()
    assert len(found) == len(rows)
    order = ["a", "b", "c", "d", "empty", "é", None]
    sizes = {s: sum(r["size"] for r in found if r["source"] == s) for s in order}
    want = targets(sizes)
    for s in order:
        own = [r for r in found if r["source"] == s]
        assert own[0]["target"] == pytest.approx(want[s]) and abs(sum(r["taken"] for r in own) - want[s]) <= 9
        assert all(r["taken"] <= 3 * r["size"] for r in own)
    again = mixing.mixed_documents(spark, docs)
    assert again.columns == docs.columns and again.count() == sum(r["repeats"] for r in found)


def test_a_long_document_does_not_end_a_small_source(spark):
    rows = [("a", "w " * 10) for _ in range(3000)]
    for k in range(12):  # small sources of few long and some short documents
        rows += [(f"b{k}", "w " * n) for n in (3000, 2500, *[120] * 30, 60, 40)]
    docs = spark.createDataFrame([(k, t, s) for k, (s, t) in enumerate(rows)], "doc_id long, text string, source string").repartition(5)
    found = mixing.mix_sources(spark, docs).collect()
    for source in {s for s, _ in rows}:
        own = [r for r in found if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.1 * own[0]["target"], source
    again = {r["id"]: r["repeats"] for r in mixing.mix_sources(spark, docs).collect()}
    assert again == {r["id"]: r["repeats"] for r in found}
    assert mixing.mixed_documents(spark, docs).count() == sum(again.values())


def test_shards_are_even_and_gapless(spark):
    rows = spark.range(0, 1003, 1, 7).selectExpr("id as doc_id", "cast(null as string) as text", "1 as slot")
    found = sharding.shuffle_into_shards(spark, rows, 8, seed=3).collect()
    slots = {k: sorted(r.slot for r in found if r.shard == k) for k in range(8)}
    assert sorted(r.doc_id for r in found) == list(range(1003))
    assert all(s == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} == {125, 126}
    assert sharding.shuffle_into_shards(spark, rows.limit(0)).count() == 0


def test_places_are_permuted_one_to_one():
    for size in (1, 2, 3, 100, 4097):
        assert sorted(sharding.permuted(np.arange(size), size, 5)) == list(range(size))


def test_index_search_equals_full_comparison():
    rng = random.Random(2)
    weights = np.linspace(1, 5, 30) ** 3
    examples = []
    for _ in range(700):
        terms = np.array(rng.sample(range(30), rng.randint(1, 6)))
        examples.append((terms, np.array([rng.randint(1, 3) for _ in terms]), rng.random(), 1.0))
    model = toxicity.NearestExamples({str(t): t for t in range(30)}, weights, examples, 0.1)

    def dense(terms, counts):
        row = np.zeros(30)
        row[terms] = (1 + np.log(counts)) * weights[terms]
        return row / np.linalg.norm(row)

    rows = np.array([dense(terms, counts) for terms, counts, _, _ in examples])
    for _ in range(60):
        terms = np.array(rng.sample(range(30), rng.randint(1, 8)))
        counts = np.array([rng.randint(1, 4) for _ in terms])
        want = np.sort(rows @ dense(terms, counts))[::-1][:model.neighbours]
        assert model.nearest(terms, model.vector(terms, counts))[1] == pytest.approx(want[want > 0])


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(3)
    rows = []
    for k in range(1500):
        toxic = k % 6 == 0
        words = ["".join(rng.choice("abcdef") for _ in range(3)) for _ in range(40)] + (rng.sample(["nasty", "vile", "awful"], 2) if toxic else [])
        rows.append((k, " ".join(rng.sample(words, len(words))), int(toxic)))
    docs = spark.createDataFrame([*[(k, t, 9.0) for k, t, _ in rows], (None, None, 9.0), (9999, "", 9.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([*[(k, y) for k, _, y in rows], (3, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(spark, docs, labels)
    found = toxicity.score(spark, docs, model).collect()
    assert len(found) == len(docs.collect()) and all(0 <= r.score <= 1 for r in found)
    truth = {k: y for k, _, y in rows}
    assert all(r.predicted == truth[r.doc_id] for r in found if r.doc_id in truth)
    none = toxicity.fit(spark, docs, labels.limit(0))
    assert {r.score for r in toxicity.score(spark, docs.limit(3), none).collect()} == {0.0}


def test_toxicity_from_few_examples(spark):
    rng = random.Random(5)
    telling = ["nasty", "vile", "awful"]
    rows = [(k, " ".join(["".join(rng.choice("abcdef") for _ in range(3)) for _ in range(40)] + (telling[k % 3:][:2] if k % 7 == 0 else [])), int(k % 7 == 0))
            for k in range(90)]
    docs = spark.createDataFrame([(k, t) for k, t, _ in rows], "doc_id long, text string")
    model = toxicity.fit(spark, docs, spark.createDataFrame([(k, y) for k, _, y in rows], "doc_id long, toxic int"))
    for word in telling:
        score, evidence = model.score(f"abc fed {word} cab")
        assert score >= 0.5 and word in evidence
    assert model.score("abc fed cab")[0] < 0.5


def test_personal_data_in_other_formats(spark):
    # Invented numbers; the cards pass the check digit.
    cards = ["4111111111111111", "5500005555555559"]
    texts = [f"call +1 ({200 + k}) 555-{1000 + k} or pay {cards[k % 2]} now" for k in range(60)] + [None, "", "7" * 4000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = personal_data.fit(docs)
    fixed, spans = personal_data.all_spans(f"pay {cards[0]} {cards[1]} or call (212) 555-7788, a.b@c.example", model)
    assert [k for k, _, _ in fixed] == ["email"]
    assert [k for k, _, _ in spans] == ["card", "card", "phone", "email"]
    found = personal_data.find_personal_data(spark, docs, model).collect()
    assert [len(r.fixed) for r in sorted(found, key=lambda r: r.id)] == [2] * 60 + [0] * 3


def test_neighbours_against_full_comparison(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[100:400] = vectors[100]  # one vector very often
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(spark, table, table.where("vec_id % 20 = 0"), block_rows=50).collect()
    hits = 0
    for q in range(0, 1500, 20):
        scores = np.round(vectors @ vectors[q], 10)
        scores[q] = -np.inf
        want = np.lexsort((np.arange(1500), -scores))[:20]
        own = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 21)) and q not in {r.id for r in own}
        hits += len(set(want.tolist()) & {r.id for r in own})
    assert hits >= 0.9 * 75 * 20 and len(found) == 75 * 20
    assert neighbours.nearest(spark, table.limit(0), table).count() == 0


def test_even_sample_takes_the_lowest_hashes(spark):
    rows = spark.range(20_000).withColumn("body", F.lit("x"))
    want = [r.id for r in rows.orderBy(F.xxhash64("id")).limit(50).collect()]
    assert [r.id for r in even_sample(rows, "id", 50).collect()] == want
    assert even_sample(rows.limit(7), "id", 50).count() == 7 and even_sample(rows.limit(0), "id", 50).count() == 0

"""Aligned tokens against a plain version. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from roadlens.llm import tokenizer_alignment as ta

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PIECES = ["road", " traffic", "é", "你好", "😀", " ", "  ", "\n", "\t", "1", "2024", ".", "<|endoftext|>", "<s>", "<0x41>", "ﬁ", "é", "Bergen", "\x00", "ing", "'s", " ", "½"]


def made_up_texts(n):
    rng = random.Random(6)
    return [None, "", " ", "a" * 4000, "▁x", "ab " * 2000, "😀" * 300] + ["".join(rng.choice(PIECES) for _ in range(rng.randint(1, 40))) for _ in range(n)]


def plain_groups(pair, text):
    """(ids of both, groups as lists of ids) by walking along both token lists."""
    if not text:
        return [], [], []
    a, b = pair.a.encode(" " + text, add_special_tokens=False).ids, pair.b.encode(text)
    raw = (" " + text).encode()
    if b"".join(pair.a_bytes[t] for t in a) != raw or b"".join(pair.b_bytes[t] for t in b) != raw:
        return [], [], []
    groups, i, j = [], 0, 0
    while i < len(a):
        first, second, x, y = [a[i]], [b[j]], len(pair.a_bytes[a[i]]), len(pair.b_bytes[b[j]])
        i, j = i + 1, j + 1
        while x != y:
            if x < y:
                first.append(a[i])
                x, i = x + len(pair.a_bytes[a[i]]), i + 1
            else:
                second.append(b[j])
                y, j = y + len(pair.b_bytes[b[j]]), j + 1
        groups.append((first, second))
    return a, b, groups


@pytest.fixture(scope="module")
def pair():
    with open(os.path.join(FOLDER, ta.BYTE_TOKENIZER), encoding="utf-8") as a, open(os.path.join(FOLDER, ta.PIECE_MODEL), "rb") as b:
        return ta.TokenizerPair(a.read(), b.read())


def test_shared_cuts_are_all_common_ends():
    rng = np.random.default_rng(2)
    for _ in range(2000):
        end = int(rng.integers(1, 80))
        a, b = (np.unique([*rng.integers(1, end + 1, size=rng.integers(0, 40)), end]) for _ in range(2))
        assert a[ta.shared_cuts(a, b, np.array([len(a) - 1]))].tolist() == np.intersect1d(a, b).tolist()


def test_groups_equal_a_walk_along_both_lists(pair):
    texts = [t or "" for t in made_up_texts(1500)]
    aligned = pair.align(texts)
    assert sum(f is not None for f in aligned) > 1000
    for text, found in zip(texts, aligned):
        a, b, groups = plain_groups(pair, text)
        lists = ta.as_lists(found)
        assert list(lists["a_ids"]) == list(a) and list(lists["b_ids"]) == list(b)
        ends = np.cumsum([[len(x), len(y)] for x, y in groups], axis=0).reshape(-1, 2)
        assert list(lists["a_ends"]) == ends[:, 0].tolist() and list(lists["b_ends"]) == ends[:, 1].tolist()


def test_wide_groups_count_equal_ids_first(monkeypatch):
    rng = np.random.default_rng(4)
    found = ta.Alignment(rng.integers(0, 5, 60), rng.integers(0, 5, 50), np.array([1, 40, 60]), np.array([30, 31, 50]))
    pairs, counts = found.links(100)
    monkeypatch.setattr(ta, "WIDE_GROUP", 1)
    assert [v.tolist() for v in found.links(100)] == [pairs.tolist(), counts.tolist()] and counts.sum() == 30 + 39 + 20 * 19


@pytest.mark.parametrize("frequent_pairs", [3, 1_000_000])
def test_query_columns_equal_a_plain_version(spark, pair, tmp_path, frequent_pairs):
    texts = made_up_texts(150) + ["the same text"] * 3
    rows = [(k if k else None, t, k, "x") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, row int, pairs string").repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    plain = [plain_groups(pair, t) for t in texts]
    links = [Counter((x, y) for first, second in groups for x in first for y in second) for _, _, groups in plain]
    held = Counter(p for found in links for p in found)
    most = Counter()
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    got = {r.doc_id: tuple(r)[1:] for r in ta.document_alignment(spark, str(tmp_path), FOLDER, frequent_pairs).collect()}
    assert len(got) == len(texts)
    for k, ((a, b, groups), found) in enumerate(zip(plain, links)):
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        want = (len(a), len(b), len(groups), sum(found.values()), sum(n for p, n in found.items() if held[p] == most[p[0]]),
                sum(n * held[p] for p, n in found.items()), hashlib.sha256(text.encode()).hexdigest() if groups else "")
        assert got[k if k else None] == want


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert ta.document_alignment(spark, str(tmp_path), FOLDER).count() == 0

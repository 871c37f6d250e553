"""The prefix trie against a plain Python version. All chat turns are made up for the tests."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

from roadlens.llm import conversation_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_trie(rows):
    """Every prefix of every rebuilt conversation, by plain loops."""
    own = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(ts)] for c, ts in own.items()}
    members = defaultdict(list)
    length = {}
    for c, turns in own.items():
        h = zlib.crc32(str(c).encode()) % 4
        rebuilt = own.get(c - c % 20, [])[:h] + turns[h:]
        length[c] = len(rebuilt)
        for d in range(len(rebuilt) + 1):
            members[tuple(rebuilt[:d])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, out = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        words = len(WORD.findall(node[-1][1])) if node else 0
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + (len(members[node]) - 1) * words
        ends = ",".join(str(c) for c in sorted(members[node]) if length[c] == len(node))
        out.append((min(members[node]), len(node), min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]),
                    leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=repr)


def result(spark, tmp_path, rows, name="t"):
    folder = str(tmp_path / name)
    spark.createDataFrame([(*r, 1, "z") for r in rows], "conv_id long, turn long, role string, text string, depth int, a string").write.parquet(folder + "/conversations.parquet")
    return sorted([tuple(r) for r in conversation_trie.conversation_nodes(spark, folder).collect()], key=repr)


def test_nodes_equal_a_plain_version(spark, tmp_path):
    rng = random.Random(8)
    texts = ["", None, "yes", "no", "tell me more", "a b  c\td", "x" * 50_000, "é \x0b 你好"]
    rows = []
    for c in rng.sample(range(130), 90):
        for turn in range(rng.randint(1, 6)):
            rows.append((c, turn if rng.random() < 0.9 else None, rng.choice(["user", "assistant", None, ""]), rng.choice(texts[:4] if c % 3 else texts)))
    long = [(200, t, "user", f"turn {t}") for t in range(60)] + [(c, t, "user", f"turn {t}") for c in (201, 202, 203) for t in range(60)]
    rows += long + [(None, 1, "user", "left out")] + rows[:5]
    assert result(spark, tmp_path, rows) == plain_trie(rows)


def test_single_and_missing_conversations(spark, tmp_path):
    assert result(spark, tmp_path, [], "empty") == []
    for k, rows in enumerate([[(7, 0, "user", "hi there")], [(7, 0, "user", "hi"), (9, 0, "user", "hi")], [(40, 0, "user", "a b"), (41, 1, None, None), (42, 1, "", "")]]):
        assert result(spark, tmp_path, rows, f"few{k}") == plain_trie(rows)

"""Secrets in made-up texts. All keys, tokens and passwords are invented for the tests."""

import hashlib
import random
import string

import numpy as np

from roadlens.llm import secret_scan

WORDS = "the road was closed after an accident near station and traffic moved slowly towards Bergen while snow fell over mountains".split()


def plain_fixed(text):
    """The fixed formats character by character, without regular expressions."""
    found = []
    lower = "".join(c.lower() if c in string.ascii_uppercase else c for c in text)

    def run(at, allowed):
        end = at
        while end < len(text) and text[end] in allowed:
            end += 1
        return end

    at = 0
    while at < len(text):
        name = next((n for n in ("password", "passwd", "secret", "token", "api_key", "apikey") if lower.startswith(n, at)), None)
        if name:
            p = at + len(name)
            p += text[p:p + 1] in ('"', "'") and p < len(text)
            p = run(p, " ")
            if text[p:p + 1] in (":", "=") and p < len(text):
                p = run(p + 1, " ")
                p += text[p:p + 1] in ('"', "'") and p < len(text)
                end = run(p, string.ascii_letters + string.digits + "+/_.=-")
                if end > p:
                    if end - p >= 12:
                        found.append(("assign", at, end))
                    at = end
                    continue
        at += 1
    at = text.find("AKIA")
    while at >= 0:
        end = run(at + 4, string.ascii_uppercase + string.digits)
        if end - at >= 18:
            found.append(("access", at, end))
        at = text.find("AKIA", max(end, at + 1))
    at = 0
    while at < len(text):
        end = run(at, "0123456789abcdef")
        if end - at >= 16:
            found.append(("hex", at, end))
        at = max(end, at + 1)
    return sorted(found, key=lambda s: (s[1], secret_scan.KINDS.index(s[0])))


def test_fixed_formats_equal_a_plain_reading():
    rng = random.Random(5)
    pieces = ["password", "PassWd", "secret", "TOKEN", "api_key", "apiKey", "'", '"', " ", ":", "=", "AKIA", "AKIAKIA", "0123456789ab", "cdef", "Zz+/", ".", "-", "\n", "é", "K", "ſecret", "x"]
    for _ in range(20_000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 12)))
        assert secret_scan.fixed_formats(text) == plain_fixed(text), text


def test_battery_agrees_with_the_formulas_one_by_one():
    battery = secret_scan.Battery()
    rng = random.Random(1)
    strings = ["".join(rng.choices(rng.choice(list(secret_scan.ALPHABETS.values())), k=rng.randint(16, 90))) for _ in range(300)]
    kinds, total = battery.deviations(strings)
    for s, kind, got in zip(strings, kinds, total):
        name, alphabet = next((n, a) for n, a in secret_scan.ALPHABETS.items() if set(s) <= set(a))
        assert battery.names[kind] == name
        n, size, bins = len(s), len(alphabet), min(max(len(s) // 4, 2), secret_scan.MOST_BINS)
        place = [alphabet.index(c) for c in s]
        chi = 0.0
        for b in range(bins):
            share = sum(p * bins // size == b for p in range(size)) / size
            chi += (sum(p * bins // size == b for p in place) - n * share) ** 2 / (n * share)
        k = bins - 1
        uneven = ((chi / k) ** (1 / 3) - (1 - 2 / (9 * k))) / (2 / (9 * k)) ** 0.5
        changes = sum((a >= size / 2) != (b >= size / 2) for a, b in zip(place, place[1:]))
        u = [(p + 0.5) / size - 0.5 for p in place]
        serial = sum(a * b for a, b in zip(u, u[1:])) / ((1 - 1 / size**2) / 12 * (n - 1) ** 0.5)
        assert np.isclose(got, max(uneven, 0) ** 2 + (changes - (n - 1) / 2) ** 2 / ((n - 1) / 4) + serial**2)
    assert (total <= secret_scan.LIMIT).mean() > 0.95


def held_in(r, text, kind):
    return [text[s.begin:s.end] for s in r.spans if s.kind == kind]


def test_random_strings_are_found_and_ordinary_ones_left(spark):
    rng = random.Random(3)
    texts, keys = [], {}
    for k in range(300):
        words = [rng.choice(WORDS) for _ in range(60)]
        words.insert(5, "-".join(rng.choices(WORDS, k=5)))  # long, but ordinary
        words.insert(9, "".join(w.title() for w in rng.choices(WORDS, k=6)))
        if k % 3 == 0:
            alphabet = rng.choice([string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/"])
            keys[k] = "".join(rng.choices(alphabet, k=40))
            words.insert(20, keys[k])
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.id: r for r in secret_scan.find_secrets(spark, docs).collect()}
    hits = sum(held_in(rows[k], texts[k], secret_scan.RANDOM) == [key] for k, key in keys.items())
    false = sum(len(held_in(r, texts[k], secret_scan.RANDOM)) for k, r in rows.items()) - hits
    assert hits >= 0.9 * len(keys) and false <= 0.1 * hits


def test_query_columns_over_odd_rows(spark, tmp_path):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = [None, "", f'token = "{key}"', f'token = "{key}"', "AKIA" + "Q7" * 8, "😀 " + key + " " + "word " * 50_000, "password: short"]
    rows = [(k if k else None, t, "x", "y") for k, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, spans string, fixed string").write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in secret_scan.document_secrets(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        want = plain_fixed(text or "")
        joined = ",".join(f"{a}:{b}:{c}" for a, b, c in want)
        r = got[k if k else None]
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s[0] == kind for s in want) for kind in secret_scan.KINDS)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and r.spans == joined
    empty = str(tmp_path / "none")
    spark.createDataFrame([], "doc_id long, text string").write.parquet(empty + "/documents.parquet")
    assert secret_scan.document_secrets(spark, empty).count() == 0

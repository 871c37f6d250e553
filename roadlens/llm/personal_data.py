"""Personal data in texts: fixed formats, and further spans from a semi-Markov conditional random field.

E-mail addresses, IP addresses, card and phone numbers in their fixed formats are
always reported. Around other groups of digits a semi-Markov model decides: it
scores whole candidate segments by their shape, number of digits, check digit and
the word before, and a dynamic program over all ways to cut the stretch finds
boundaries and kinds together. Segments have a bounded length, so the program is
linear in the text. The model learns from the fixed formats in a bounded sample of
the documents, also with the marks left out that the formats insist on, such as
the country code.

Defined results: a null text is an empty one. Spans are in code points, the end
exclusive; spans of one kind never overlap. Repeated rows are reported each on
its own.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.staging import even_sample, read_table

KINDS = ("email", "ip", "card", "phone")
OTHER = "other"
SAMPLE_DOCUMENTS = 2_000
MAX_TOKENS = 12
LEAST_DIGITS = 7
PASSES, STEP, SHRINK = 4, 0.5, 1e-4

NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Possessive, and only from the first digit of a run: a long run of digits is read once.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Stretches that may hold a number in another format.
STRETCH = re.compile(r"[+(]?[0-9](?:[ ().-]{0,2}[0-9])+")
TOKEN = re.compile(r"[0-9]+|[^0-9\s]")
WORD_BEFORE = re.compile(r"([^\W\d_]+)\W*\Z")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long words without one cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and NOT_LOCAL.match(text, begin - 1) is None:
            begin -= 1
        found = DOMAIN.match(text, at) if begin < at else None
        if found:
            yield begin, found.end()
            done = found.end()
        at = text.find("@", max(at + 1, done))


def fixed_formats(text: str) -> list[Span]:
    """All spans in the fixed formats, by begin, then kind."""
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def span_features(text: str, begin: int, end: int) -> list[str]:
    """What a whole candidate segment looks like."""
    body = text[begin:end]
    digits = _digits(body)
    shape = re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 9)), body)
    before = WORD_BEFORE.search(text, max(0, begin - 24), begin)
    return ["segment", f"digits={min(len(digits), 20)}", f"shape={shape}", f"check={14 <= len(digits) <= 19 and luhn(digits)}",
            f"split={begin > 0 and text[begin - 1].isalnum() or text[end:end + 1].isalnum()}", f"after={before[1].lower() if before else ''}"]


class SegmentModel:
    """Log-linear scores of labelled segments; a stretch's probability is over all its segmentations."""

    def __init__(self) -> None:
        self.weights: dict[tuple[str, str], float] = defaultdict(float)

    def candidates(self, text: str, begin: int, end: int) -> tuple[list[int], list[tuple[int, int, list[str]]]]:
        """The tokens' edges, and segments (first token, token after the last, features) with enough digits."""
        tokens = [m.span() for m in TOKEN.finditer(text, begin, end)]
        segments = []
        for i, (a, _) in enumerate(tokens):
            for j in range(i + 1, min(i + MAX_TOKENS, len(tokens)) + 1):
                b = tokens[j - 1][1]
                if text[b - 1].isdigit() and text[a] in "+(0123456789" and len(_digits(text[a:b])) >= LEAST_DIGITS:
                    segments.append((i, j, span_features(text, a, b)))
        return tokens, segments

    def _score(self, features: list[str], kind: str) -> float:
        get = self.weights.get
        return sum(get((f, kind), 0.0) for f in features)

    def best(self, text: str, begin: int, end: int) -> list[Span]:
        """The likeliest segmentation; tokens outside segments score 0."""
        tokens, segments = self.candidates(text, begin, end)
        ending = defaultdict(list)
        for i, j, features in segments:
            for kind in KINDS[1:]:
                ending[j].append((i, kind, self._score(features, kind)))
        best, back = [0.0], [None]
        for j in range(1, len(tokens) + 1):
            choice = max([(best[j - 1], j - 1, OTHER), *[(best[i] + s, i, kind) for i, kind, s in ending[j]]])
            best.append(choice[0])
            back.append(choice[1:])
        out, j = [], len(tokens)
        while j:
            i, kind = back[j]
            if kind != OTHER:
                out.append((kind, tokens[i][0], tokens[j - 1][1]))
            j = i
        return out[::-1]

    def learn(self, text: str, begin: int, end: int, spans: list[Span], step: float) -> None:
        """One step up the log-likelihood of spans as the segmentation of a stretch."""
        tokens, segments = self.candidates(text, begin, end)
        n = len(tokens)
        scored = [(i, j, f, kind, self._score(f, kind)) for i, j, f in segments for kind in KINDS[1:]]
        into, out_of = defaultdict(list), defaultdict(list)
        for i, j, _, _, s in scored:
            into[j].append((i, s))
            out_of[i].append((j, s))
        ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
        for j in range(1, n + 1):
            ahead[j] = _log_sum([ahead[j - 1], *[ahead[i] + s for i, s in into[j]]])
        for i in range(n - 1, -1, -1):
            behind[i] = _log_sum([behind[i + 1], *[behind[j] + s for j, s in out_of[i]]])
        true = set(spans)
        for i, j, features, kind, s in scored:
            wanted = (kind, tokens[i][0], tokens[j - 1][1]) in true
            change = step * (wanted - math.exp(min(0.0, ahead[i] + s + behind[j] - ahead[n])))
            if abs(change) > 1e-6:
                for f in features:
                    self.weights[f, kind] += change - step * SHRINK * self.weights[f, kind]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def _examples(text: str) -> Iterator[tuple[str, int, int, list[Span]]]:
    """Stretches of a text with their spans in the fixed formats; phone numbers also without their country code."""
    spans = [s for s in fixed_formats(text) if s[0] != "email"]
    for m in STRETCH.finditer(text):
        if len(_digits(m[0])) < LEAST_DIGITS:
            continue
        own = [s for s in spans if s[1] >= m.start() and s[2] <= m.end()]
        near = max(0, m.start() - 24)
        piece = text[near:m.end() + 1]
        yield piece, m.start() - near, m.end() - near, [(k, a - near, b - near) for k, a, b in own]
        if [k for k, _, _ in own] == ["phone"] and (code := re.match(r"\+[0-9]{1,3} ", m[0])):
            local = piece[:m.start() - near] + piece[m.start() - near + code.end():]
            end = m.end() - near - code.end()
            yield local, m.start() - near, end, [("phone", m.start() - near, end)]


def fit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_documents: int = SAMPLE_DOCUMENTS) -> SegmentModel:
    """Learn from the stretches with digits in at most sample_documents documents, an even spread over all."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for t in batch.column("body").to_pylist() for e in _examples(t or "")]
            if found:
                yield pa.RecordBatch.from_pylist([{"piece": p, "begin": a, "end": b, "spans": [f"{k}:{x}:{y}" for k, x, y in s]} for p, a, b, s in found])

    sample = even_sample(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")), "id", sample_documents)
    examples = (sample.select("body").mapInArrow(gather, "piece string, begin long, end long, spans array<string>")
                .dropDuplicates(["piece"]).orderBy(F.xxhash64("piece")).limit(sample_documents).collect())
    model = SegmentModel()
    for k in range(PASSES):
        for e in examples:
            spans = [(kind, int(a), int(b)) for kind, a, b in (s.split(":") for s in e["spans"])]
            model.learn(e["piece"], e["begin"], e["end"], spans, STEP / (1 + k))
    return model


def parts_between(begin: int, end: int, spans: list[Span]) -> Iterator[tuple[int, int]]:
    """What spans, ordered by begin, leave of a stretch."""
    for _, a, b in spans:
        if a < end and b > begin:
            if a > begin:
                yield begin, a
            begin = b
    if begin < end:
        yield begin, end


def all_spans(text: str, model: SegmentModel) -> tuple[list[Span], list[Span]]:
    """(spans in the fixed formats, these and the model's further ones that touch none of them)."""
    fixed = fixed_formats(text)
    more: list[Span] = []
    for m in STRETCH.finditer(text):
        for begin, end in parts_between(*m.span(), fixed):
            if end - begin >= LEAST_DIGITS:
                more += model.best(text, begin, end)
    return fixed, sorted(fixed + more, key=lambda s: (s[1], KINDS.index(s[0]))) if more else fixed


def find_personal_data(spark: SparkSession, docs: DataFrame, model: SegmentModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: id, fixed and spans, both lists of kind, begin and end."""
    shared = spark.sparkContext.broadcast(dict(model.weights))
    span = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = SegmentModel()
        own.weights.update(shared.value)
        for batch in batches:
            found = [all_spans(t or "", own) for t in batch.column("body").to_pylist()]
            lists = [pa.array([[dict(zip(("kind", "begin", "end"), s)) for s in f[k]] for f in found], span) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *lists], ["id", "fixed", "spans"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    kind = "array<struct<kind: string, begin: int, end: int>>"
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, fixed {kind}, spans {kind}")


def document_personal_data(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every document's personal data: how many spans of each fixed format, a digest of these, and all spans."""
    docs = read_table(spark, inputs_dir, "documents").select("doc_id", "text")
    found = find_personal_data(spark, docs, fit(docs))

    def listed(column: str) -> F.Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *[number(k) for k in KINDS], F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("spans").alias("spans"))

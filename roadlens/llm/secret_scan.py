"""Secrets in texts: fixed formats, and other strings that look as random as a key.

Assigned passwords and keys, cloud access ids and long hexadecimal strings are
always reported. Every other long string without white space is taken as written
in the smallest alphabet that holds it (base 16, 32, 36, 62 or 64) and goes through
a battery of randomness tests: chi-squared for an even use of the alphabet, the
number of runs above and below its middle, and the correlation of neighbours.
A random string passes them all; ordinary text fails, the more surely the longer it
is. So how short a string may be is decided by false-discovery control over the
whole table: for each string, pieces of ordinary text of the same length go through
the same tests, and from the longest strings down, strings are accepted as long as
the expected share of ordinary ones among them stays below a limit.

Alphabets are ordered by how frequent letters are in ordinary text, which makes all
three tests sharper.

Defined results: a null text is an empty one. Spans are in code points, the end
exclusive. Strings inside a span of a fixed format are not reported again. Repeated
rows are reported each on its own. An empty table gives an empty result.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlens.llm.staging import read_table, staged

KINDS = ("assign", "access", "hex")
RANDOM = "random"
LEAST_CHARS = 16
PIECES = 4  # of ordinary text, for each string that is tested
MOST_FALSE = 0.05  # expected share of ordinary strings among the accepted ones
LIMIT = 11.34  # of the summed squared deviations: a random string exceeds it once in a hundred times
LONGEST = 128  # strings from here on count as equally long when errors are estimated

NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
STRING = re.compile(r"[A-Za-z0-9+/_-]{%d,}={0,2}" % LEAST_CHARS)
UNUSUAL = re.compile(r"[^A-Za-z0-9+/_-]+")

LOWER, DIGITS = "etaoinsrhldcumfpgwybvkxjqz", "0123456789"  # letters from the most frequent on
UPPER = LOWER.upper()
ALPHABETS = {
    "base16": DIGITS + "ABCDEF",
    "base32": UPPER + "234567",
    "base36": LOWER + DIGITS,
    "base36 upper": UPPER + DIGITS,
    "base62": LOWER + UPPER + DIGITS,
    "base64": LOWER + UPPER + DIGITS + "+/",
    "base64 url": LOWER + UPPER + DIGITS + "-_",
}
MOST_BINS = 8

Span = tuple[str, int, int]


def fixed_formats(text: str) -> list[Span]:
    """All spans in the fixed formats, by begin, then kind."""
    found: list[Span] = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


class Battery:
    """Tests many strings at once for being random in their alphabets."""

    def __init__(self) -> None:
        self.names = list(ALPHABETS)
        self.sizes = np.array([len(a) for a in ALPHABETS.values()])
        self.places = np.full((len(self.names), 128), -1)
        for row, alphabet in zip(self.places, ALPHABETS.values()):
            row[[ord(c) for c in alphabet]] = np.arange(len(alphabet))

    def deviations(self, strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(alphabet, summed squared deviation) of each string; alphabet -1 and infinity if none holds it."""
        if not strings:
            return np.zeros(0, np.int64), np.zeros(0)
        lengths = np.array([len(s) for s in strings])
        owner = np.repeat(np.arange(len(strings)), lengths)
        chars = np.frombuffer("".join(strings).encode("ascii"), np.uint8)
        begins = np.cumsum(lengths) - lengths
        holds = np.stack([np.logical_and.reduceat(row[chars] >= 0, begins) for row in self.places])
        alphabet = np.where(holds.any(axis=0), holds.argmax(axis=0), -1)  # the first that fits is the smallest
        size, place = self.sizes[alphabet], self.places[alphabet[owner], chars]

        # Chi-squared over stretches of the alphabet, wide enough for each to expect some characters.
        bins = np.clip(lengths // 4, 2, MOST_BINS)
        within = place * bins[owner] // size[owner]
        seen = np.bincount(owner * MOST_BINS + within.clip(0), minlength=len(strings) * MOST_BINS).reshape(-1, MOST_BINS)
        edges = -(-np.arange(MOST_BINS + 1) * size[:, None] // bins[:, None])  # ceiling: the first place of each stretch
        width = np.diff(np.minimum(edges, size[:, None]))
        expected = lengths[:, None] * width / size[:, None]
        chi = np.where(width > 0, (seen - expected) ** 2 / np.maximum(expected, 1e-9), 0).sum(axis=1)
        free = 2 / (9 * (bins - 1))
        uneven = ((chi / (bins - 1)) ** (1 / 3) - 1 + free) / np.sqrt(free)  # close to a standard normal (Wilson, Hilferty)

        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs = lengths - 1
        upper = place * 2 >= size[owner]
        changes = np.bincount(owner[inside], upper[inside + 1] != upper[inside], len(strings))
        runs = (changes - pairs / 2) / np.sqrt(pairs / 4)

        centred = (place + 0.5) / size[owner] - 0.5
        products = np.bincount(owner[inside], centred[inside] * centred[inside + 1], len(strings))
        serial = products / np.sqrt(pairs) * 12 / (1 - 1.0 / size**2)
        total = np.maximum(uneven, 0) ** 2 + runs**2 + serial**2
        return alphabet, np.where(alphabet >= 0, total, np.inf)


def ordinary_pieces(text: str, strings: list[tuple[int, int]], fixed: list[Span]) -> list[str]:
    """Pieces of a text's other words, as long as its strings, from places that the strings decide."""
    rest, at = [], 0
    for begin, end in sorted([*strings, *[(a, b) for _, a, b in fixed]]):
        rest.append(text[at:max(at, begin)])
        at = max(at, end)
    plain = UNUSUAL.sub("", "".join([*rest, text[at:]]))
    pieces = []
    for begin, end in strings:
        body = text[begin:end].rstrip("=")
        room = len(plain) - len(body)
        if room >= 0:
            starts = [zlib.crc32(f"{k}{body}".encode()) % (room + 1) for k in range(PIECES)]
            pieces += [plain[s:s + len(body)] for s in starts]
    return pieces


def scan(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: id, fixed (kind, begin, end), strings (begin, end, length, encoding, deviation) and pieces (length, passed)."""
    span = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32())]))
    tested = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("length", pa.int32()), ("encoding", pa.string()), ("deviation", pa.float64())]))
    piece = pa.list_(pa.struct([("length", pa.int32()), ("passed", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        battery = Battery()
        for batch in batches:
            columns: list[list] = [[], [], []]
            for text in batch.column("body"):
                text = text.as_py() or ""
                fixed = fixed_formats(text)
                spans = [m.span() for m in STRING.finditer(text)]
                spans = [(a, b) for a, b in spans if not any(x <= a and b <= y for _, x, y in fixed)]
                bodies = [text[a:b].rstrip("=") for a, b in spans]
                kinds, off = battery.deviations(bodies)
                pieces = ordinary_pieces(text, spans, fixed) if spans else []
                columns[0].append([dict(zip(("kind", "begin", "end"), s)) for s in fixed])
                columns[1].append([{"begin": a, "end": b, "length": min(len(s), LONGEST), "encoding": battery.names[k] if k >= 0 else None, "deviation": d}
                                   for (a, b), s, k, d in zip(spans, bodies, kinds.tolist(), off.tolist())])
                columns[2].append([{"length": min(len(p), LONGEST), "passed": d <= LIMIT} for p, d in zip(pieces, battery.deviations(pieces)[1].tolist())])
            yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c, t) for c, t in zip(columns, (span, tested, piece))]],
                                             ["id", "fixed", "strings", "pieces"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, fixed array<struct<kind: string, begin: int, end: int>>, "
                                "strings array<struct<begin: int, end: int, length: int, encoding: string, deviation: double>>, "
                                "pieces array<struct<length: int, passed: boolean>>")


def least_length(scanned: DataFrame, most_false: float = MOST_FALSE) -> int:
    """The shortest length from which on at most the given share of accepted strings is expected to be ordinary text."""
    strings = (scanned.select(F.explode("strings").alias("s")).groupBy(F.col("s.length").alias("length"))
               .agg(F.count("*").alias("tested"), F.count_if(F.col("s.deviation") <= LIMIT).alias("accepted")))
    pieces = (scanned.select(F.explode("pieces").alias("p")).groupBy(F.col("p.length").alias("length"))
              .agg(F.count("*").alias("n"), F.count_if("p.passed").alias("passed")))
    # One row for each length up to LONGEST.
    rows = strings.join(pieces, "length", "left").fillna(0).collect()
    least, accepted, false = LONGEST + 1, 0, 0.0
    for r in sorted(rows, key=lambda r: -r["length"]):
        accepted += r["accepted"]
        false += r["tested"] * r["passed"] / max(r["n"], 1)
        if r["accepted"] and false <= most_false * accepted:
            least = r["length"]
    return least


def find_secrets(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_false: float = MOST_FALSE) -> DataFrame:
    """Per row of docs: id, fixed and spans (both lists of kind, begin and end) and random (the accepted strings with encoding and deviation)."""
    scanned = staged(spark, scan(spark, docs, id_col, text_col), "secret-strings")
    least = least_length(scanned, most_false)
    accepted = F.filter("strings", lambda s: (s["length"] >= least) & (s["deviation"] <= LIMIT))
    added = F.transform("random", lambda s: F.struct(F.lit(RANDOM).alias("kind"), s["begin"].alias("begin"), s["end"].alias("end")))
    order = F.transform(F.concat("fixed", added), lambda s: F.struct(
        s["begin"].alias("begin"), F.array_position(F.lit([*KINDS, RANDOM]), s["kind"]).alias("place"), s["kind"].alias("kind"), s["end"].alias("end")))
    spans = F.transform(F.array_sort(order), lambda s: F.struct(s["kind"].alias("kind"), s["begin"].alias("begin"), s["end"].alias("end")))
    return scanned.withColumn("random", accepted).withColumn("spans", spans).select("id", "fixed", "spans", "random")


def document_secrets(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """Every document's secrets: how many spans of each fixed format, a digest of these, and all spans."""
    found = find_secrets(spark, read_table(spark, inputs_dir, "documents"))

    def listed(column: str) -> F.Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", s["kind"], s["begin"], s["end"])), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("fixed", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(F.col("id").alias("doc_id"), *[number(k) for k in KINDS], F.sha2(listed("fixed"), 256).alias("base_sha256"), listed("spans").alias("spans"))

"""Byte-level BPE encoding and decoding with vectorised pre-tokenisation.

Texts are split without a regular expression. Every code point gets a symbol
from its class and its next neighbours; each symbol is a function from the state
before it to the state after it. Such functions can be composed in any grouping,
so blocks of text are composed side by side, the blocks' results are scanned,
and then all blocks run at once from their true entry states. Piece boundaries
follow from symbol and state. Each different piece is merged by rank once and
then served from a cache.

The split is that of the pattern
    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Defined results: a null text is an empty one and has no ids. Rows that repeat are
encoded each on their own. `encode` and `decode` add or replace the column they
are asked to write; other columns pass through.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.staging import kept_in_worker, read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
CHUNK_CHARS = 1 << 20
CACHED_PIECES = 500_000
LONG_PIECE = 64
BLOCK = 64

# Symbols of a code point: letter, number, other, an apostrophe that can open a contraction of two or three characters, white
# space within a run, a last space before text, other last white space before text, and the gap between two documents.
LETTER, NUMBER, OTHER, SHORT, LONG, WHITE, LAST_SPACE, LAST_WHITE, GAP = range(9)
# States after a code point: nothing can be joined, inside letters, numbers, others, white space, after a joining space, and one
# or two characters of a contraction still to come.
FRESH, IN_LETTERS, IN_NUMBERS, IN_OTHERS, IN_WHITE, JOINING, ONE_MORE, TWO_MORE = range(8)


def _transition(symbol: int, state: int) -> tuple[int, bool]:
    """The next state, and whether a piece starts here."""
    if symbol == GAP:
        return FRESH, True
    if state in (ONE_MORE, TWO_MORE):
        return (FRESH if state == ONE_MORE else ONE_MORE), False
    runs = {LETTER: IN_LETTERS, NUMBER: IN_NUMBERS, OTHER: IN_OTHERS}
    if symbol in (SHORT, LONG):
        if state in (IN_OTHERS, JOINING):
            return IN_OTHERS, False
        return (ONE_MORE if symbol == SHORT else TWO_MORE), True
    if symbol in runs:
        return runs[symbol], state not in (runs[symbol], JOINING)
    if symbol == WHITE:
        return IN_WHITE, state != IN_WHITE
    return (JOINING if symbol == LAST_SPACE else FRESH), True


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(next state by symbol and state, starts by symbol and state, function of each symbol, composition, functions by state)."""
    step = np.array([[_transition(a, s)[0] for s in range(8)] for a in range(9)], dtype=np.uint8)
    starts = np.array([[_transition(a, s)[1] for s in range(8)] for a in range(9)], dtype=bool)
    known = {tuple(range(8)): 0}
    generators = [tuple(row) for row in step.tolist()]
    queue = list(known)
    while queue:  # every function that some string of symbols has
        f = queue.pop()
        for g in generators:
            h = tuple(g[x] for x in f)
            if h not in known:
                known[h] = len(known)
                queue.append(h)
    functions = np.array(list(known), dtype=np.uint8)
    compose = np.array([[known[tuple(g[f].tolist())] for g in functions] for f in functions], dtype=np.uint16)
    return step, starts, np.array([known[g] for g in generators], dtype=np.uint16), compose, functions


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER or WHITE for each code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), dtype=np.uint8, count=0x110000)
    spaces = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    table[spaces] = WHITE
    return table


def _entry_states(functions: np.ndarray, compose: np.ndarray, by_state: np.ndarray) -> np.ndarray:
    """The state before each function, when all are applied in turn from FRESH: a scan by blocks."""
    n = len(functions)
    if n <= BLOCK:
        states, state = np.empty(n, dtype=np.uint8), FRESH
        for i, f in enumerate(functions.tolist()):
            states[i] = state
            state = by_state[f, state]
        return states
    rows = -(-n // BLOCK)
    grid = np.zeros(rows * BLOCK, dtype=np.uint16)  # 0 is the identity
    grid[:n] = functions
    grid = np.ascontiguousarray(grid.reshape(rows, BLOCK).T)
    whole = grid[0]
    for k in range(1, BLOCK):
        whole = compose[whole, grid[k]]
    state = _entry_states(whole, compose, by_state)
    states = np.empty((BLOCK, rows), dtype=np.uint8)
    for k in range(BLOCK):
        states[k] = state
        state = by_state[grid[k], state]
    return states.T.ravel()[:n]


def piece_starts(text: str, gaps: np.ndarray) -> np.ndarray:
    """Positions in text at which a piece starts. gaps: positions of the one character that stands between two documents."""
    step, starts, of_symbol, compose, by_state = _tables()
    code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    symbol = _classes()[code]
    symbol[gaps] = WHITE
    last = np.flatnonzero((symbol[:-1] == WHITE) & (symbol[1:] != WHITE))
    quotes = np.flatnonzero(code == ord("'"))
    symbol[last] = np.where(code[last] == ord(" "), LAST_SPACE, LAST_WHITE)
    symbol[gaps] = GAP
    for at in quotes.tolist():
        if text[at + 1:at + 2] in ("s", "t", "m", "d"):
            symbol[at] = SHORT
        elif text[at + 1:at + 3] in ("re", "ve", "ll"):
            symbol[at] = LONG
    return np.flatnonzero(starts[symbol, _entry_states(of_symbol[symbol], compose, by_state)])


class ByteBpe:
    """Encodes by a file of ranks: one line per token, its bytes in base 64 and its id."""

    def __init__(self, lines: str):
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in lines.splitlines() if line)}
        self.cache: dict[str, bytes] = {}
        size = max(self.ranks.values(), default=-1) + 1
        tokens = [b""] * size
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.blob = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def merge(self, piece: bytes) -> list[int]:
        """Joins the neighbours of lowest rank, leftmost first, until none can be joined."""
        ranks = self.ranks
        if piece in ranks:
            return [ranks[piece]]
        if len(piece) > LONG_PIECE:
            return self._merge_long(piece)
        parts = [piece[i:i + 1] for i in range(len(piece))]
        scores = [ranks.get(a + b, 1 << 40) for a, b in pairwise(parts)]
        while scores and (low := min(scores)) < 1 << 40:
            i = scores.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 40)
            if i < len(scores):
                scores[i] = ranks.get(parts[i] + parts[i + 1], 1 << 40)
        return [ranks[p] for p in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same with a queue, in n log n steps."""
        ranks, n = self.ranks, len(piece)
        ends, before = list(range(1, n + 1)), list(range(-1, n - 1))
        alive = [True] * n

        def pair(i: int) -> tuple[int, int, int, int] | None:
            j = ends[i]
            rank = ranks.get(piece[i:ends[j]]) if j < n else None
            return None if rank is None else (rank, i, j, ends[j])

        queue = [p for i in range(n) if (p := pair(i))]
        heapq.heapify(queue)
        while queue:
            _, i, j, end = heapq.heappop(queue)
            if not alive[i] or ends[i] != j or j >= n or not alive[j] or ends[j] != end:
                continue  # one side has been joined meanwhile
            ends[i], alive[j] = end, False
            if end < n:
                before[end] = i
            for k in (before[i], i):
                if k >= 0 and (p := pair(k)):
                    heapq.heappush(queue, p)
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:ends[i]]])
            i = ends[i]
        return out

    def _pack(self, piece: str) -> bytes:
        packed = np.array(self.merge(piece.encode("utf-8", "replace")), dtype=np.int32).tobytes()
        if len(self.cache) >= CACHED_PIECES:
            self.cache.clear()
        if len(piece) <= LONG_PIECE:
            self.cache[piece] = packed
        return packed

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        joined = "\n".join([*texts, ""])
        gaps = np.cumsum([len(t) + 1 for t in texts]) - 1
        starts = piece_starts(joined, gaps)
        edges = [*starts.tolist(), len(joined)]
        get, pack = self.cache.get, self._pack
        packed = [get(p) or pack(p) for p in [joined[a:b] for a, b in pairwise(edges)]]
        at = np.searchsorted(starts, gaps).tolist()
        return [b"".join(packed[a:b]) for a, b in zip([0, *[x + 1 for x in at]], at)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts in a row, and where each begins. offsets: where each text's ids begin, and the end."""
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)])
        at = np.arange(ends[-1]) + np.repeat(self.starts[ids] - ends[:-1], lengths)
        return self.blob[at], ends[offsets]


def _bpe(lines: str) -> ByteBpe:
    return kept_in_worker(("byte-level BPE", lines), lambda: ByteBpe(lines))


def _with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*[batch.column(n) for n in names], values], [*names, name])


def _schema(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*[f for f in df.schema.fields if f.name != name], T.StructField(name, kind)])


def _read_lines(path: str) -> str:
    with open(path, encoding="ascii") as lines:
        return lines.read()


def _slices(texts: list[str]) -> Iterator[list[str]]:
    """Runs of whole texts of about CHUNK_CHARS characters."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= CHUNK_CHARS:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode(spark: SparkSession, docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """docs with ids_col: the ids of the whole text. ranks_path is read on the driver and broadcast; its size is the vocabulary's."""
    ranks = spark.sparkContext.broadcast(_read_lines(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks.value)
        for batch in batches:
            texts = [t or "" for t in batch.column(text_col).to_pylist()]
            packed = [p for part in _slices(texts) for p in bpe.encode(part)]
            offsets = np.concatenate([[0], np.cumsum([len(p) // 4 for p in packed])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), dtype=np.int32)))
            yield _with_column(batch, ids_col, ids)

    return docs.mapInArrow(run, _schema(docs, ids_col, T.ArrayType(T.IntegerType())))


def decode(spark: SparkSession, encoded: DataFrame, ranks_path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """encoded with bytes_col: the bytes that the ids stand for."""
    ranks = spark.sparkContext.broadcast(_read_lines(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = _bpe(ranks.value)
        for batch in batches:
            out = []
            for at in range(0, len(batch), 256):  # bounds the index arrays
                ids = batch.column(ids_col).slice(at, 256).fill_null([])
                flat, offsets = ids.flatten().to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
                found, begins = bpe.decode(flat, offsets - offsets[0])
                out.append(pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(begins.astype(np.int64)), pa.py_buffer(found)]))
            yield _with_column(batch, bytes_col, pa.concat_arrays(out).cast(pa.binary()) if out else pa.array([], pa.binary()))

    return encoded.mapInArrow(run, _schema(encoded, bytes_col, T.BinaryType()))


def encoding_digests(spark: SparkSession, docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encodes and decodes every document: its ids, their number, and digests of ids and decoded bytes."""
    return id_digests(spark, encode(spark, docs.select("doc_id", "text"), ranks_path).drop("text"), ranks_path)


def id_digests(spark: SparkSession, encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Each document's ids, their number, and digests of the ids and of the bytes that they decode to."""
    decoded = decode(spark, encoded, ranks_path)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_bpe_round_trip(spark: SparkSession, inputs_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Byte-level BPE of every document and back."""
    ranks = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    return encoding_digests(spark, read_table(spark, inputs_dir, "documents"), ranks).drop("ids")

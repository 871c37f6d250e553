"""Which tokens of two tokenizers cover the same text.

Both cut a text's bytes into tokens. Where a token ends in either is a cut that both
share; between neighbouring shared cuts lies a group: the smallest stretches that
tokens of both cover whole. Cuts are found by divide and conquer: from the middle of
a stretch, bisection leaps from an end in one tokenizer to the next in the other
until both agree, and both sides are divided further; a stretch without a shared cut
is a group. All stretches of many texts are divided side by side.

Tokens of a group are linked, each with each. How many documents hold a linked pair
of ids tells which token of one vocabulary stands for which of the other. The
frequent pairs, a bounded number, go to every task; the many rare ones are looked up
by a join, so no pair is too common for one task.

Defined results: texts that are null or empty, or that a tokenizer doesn't give back
byte by byte, have no tokens. Repeated rows count as documents of their own. Columns
of the input other than id and text play no part. An empty table gives an empty
result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from roadlens.llm.packed_tokens import chunks
from roadlens.llm.staging import read_table, staged

BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
TOGETHER = 256  # words encoded at once
CACHED_CHARS = 4_000_000  # of different words
WIDE_SPACE = re.compile(r" \s|\s |^ | $")
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
WIDE_GROUP = 1 << 12  # links from which on a group's equal ids are counted before they are paired
FREQUENT_PAIRS = 1_000_000


def _follow(leap: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Each place after leaping on until a leap leads nowhere else."""
    at, moving = at.copy(), np.arange(len(at))
    while len(moving):
        there = leap[at[moving]]
        moved = there != at[moving]
        at[moving] = there
        moving = moving[moved]
    return at


def shared_cuts(a: np.ndarray, b: np.ndarray, wholes: np.ndarray) -> np.ndarray:
    """Places in a of all ends that a and b share. wholes: such places known beforehand, the last one among them."""
    # Bisection for all ends in order: the next end in the other list, and from there back to this one.
    next_b = np.searchsorted(b, a)
    onward = np.searchsorted(a, b)[next_b]
    last_b = next_b - (b[next_b] != a)
    back = np.where(last_b >= 0, np.searchsorted(a, b, "right")[last_b] - 1, -1)
    back = np.append(back, -1)  # -1 leads to itself
    cuts = [wholes]
    low, high = np.concatenate([[-1], wholes[:-1]]), wholes
    while len(low):
        open_ = high - low > 1
        low, high = low[open_], high[open_]
        middle = (low + high) // 2
        right = _follow(onward, middle)
        split = right < high
        # Nothing shared from the middle on: all that is left lies before it.
        before = ~split
        left = np.maximum(_follow(back, middle[before] - 1), low[before])
        found = left > low[before]
        cuts += [right[split], left[found]]
        low, high = (np.concatenate([low[split], right[split], low[before][found]]), np.concatenate([right[split], high[split], left[found]]))
    return np.sort(np.concatenate(cuts))


class Alignment:
    """Ids of both tokenizers for one text, and where each group ends in them."""

    def __init__(self, a_ids: np.ndarray, b_ids: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray):
        self.a_ids, self.b_ids, self.a_ends, self.b_ends = a_ids, b_ids, a_ends, b_ends
        self.a_sizes, self.b_sizes = np.diff(a_ends, prepend=0), np.diff(b_ends, prepend=0)

    def links(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Different linked pairs as a * width + b, and how often each is linked."""
        wide = self.a_sizes * self.b_sizes >= WIDE_GROUP
        sizes = np.where(wide, 0, self.b_sizes)
        per_a = np.repeat(sizes, self.a_sizes)
        within = np.arange(per_a.sum()) - np.repeat(np.cumsum(per_a) - per_a, per_a)
        of_b = np.repeat(np.repeat(self.b_ends - self.b_sizes, self.a_sizes), per_a) + within
        pairs, counts = np.unique(np.repeat(self.a_ids, per_a).astype(np.int64) * width + self.b_ids[of_b], return_counts=True)
        if wide.any():
            parts = [(pairs, counts)]
            for g in np.flatnonzero(wide):
                a, n_a = np.unique(self.a_ids[self.a_ends[g] - self.a_sizes[g]:self.a_ends[g]], return_counts=True)
                b, n_b = np.unique(self.b_ids[self.b_ends[g] - self.b_sizes[g]:self.b_ends[g]], return_counts=True)
                parts.append(((a.astype(np.int64)[:, None] * width + b).ravel(), (n_a[:, None] * n_b).ravel()))
            pairs, place = np.unique(np.concatenate([p for p, _ in parts]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([n for _, n in parts])).astype(np.int64)
        return pairs, counts


def _cut(ids: np.ndarray, token_ends: np.ndarray, ends: np.ndarray) -> list[bytes]:
    """The ids up to each of the given byte positions, at which a token ends."""
    raw, places = ids.tobytes(), (4 * (np.searchsorted(token_ends, ends) + 1)).tolist()
    return [raw[a:b] for a, b in pairwise([0, *places])]


class TokenizerPair:
    """A byte-level BPE definition of the tokenizers library and a sentencepiece model, with the bytes of each token."""

    def __init__(self, definition: str, model: bytes):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_str(definition)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Byte-level vocabularies write printable Latin-1 bytes as themselves and the others, in order, from U+0100 on.
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
        size = self.a.get_vocab_size()
        tokens = [self.a.id_to_token(k) for k in range(size)]
        self.a_bytes = [bytes(byte[c] for c in t) if all(c in byte for c in t) else t.encode() for t in tokens]
        self.b_bytes = [bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k) else self.b.id_to_piece(k).replace("▁", " ").encode()
                        for k in range(self.b.get_piece_size())]
        self.known, self.chars = {}, 0
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))

    def _learn(self, words: list[str]) -> None:
        """Encode words that come after a space in both; None for those that either doesn't give back."""
        # White space at a word's edge would join the space between words.
        plain = [w for w in words if w and not (w[0].isspace() or w[-1].isspace())]
        alone = [[w] for w in set(words).difference(plain)]
        for part in [*[plain[at:at + TOGETHER] for at in range(0, len(plain), TOGETHER)], *alone]:
            self.chars += sum(map(len, part))
            joined = " ".join(part)
            a = np.array(self.a.encode_batch_fast([" " + joined], add_special_tokens=False)[0].ids, np.int32)
            b = np.array(self.b.encode(joined), np.int32)
            # Where the tokens give all words back, each word's bytes end with a token.
            ends = np.cumsum([len(w.encode()) + 1 for w in part])
            whole = (" " + joined).encode()
            if b"".join([self.a_bytes[t] for t in a.tolist()]) == whole == b"".join([self.b_bytes[t] for t in b.tolist()]):
                self.known.update(zip(part, zip(_cut(a, np.cumsum(self.a_sizes[a]), ends), _cut(b, np.cumsum(self.b_sizes[b]), ends))))
            elif len(part) > 1:
                for half in (part[:len(part) // 2], part[len(part) // 2:]):
                    self._learn(half)
            else:
                self.known[part[0]] = None

    def ids(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray] | None]:
        """Ids of a space and each text in both, None if either loses a byte.

        Neither joins a single space to what is before it, so each different word is encoded once.
        """
        split = [(BETWEEN.split(t) if WIDE_SPACE.search(t) else t.split(" ")) if t else [] for t in texts]
        different = set().union(*split)
        missing = [w for w in different if w not in self.known]
        if missing and self.chars > CACHED_CHARS:
            self.known, self.chars = {}, 0
            missing = list(different)
        self._learn(missing)
        found = []
        for words in split:
            both = [self.known[w] for w in words]
            found.append(None if not both or None in both else
                         tuple(np.frombuffer(b"".join(side), np.int32) for side in zip(*both)))
        return found

    def align(self, texts: list[str]) -> list[Alignment | None]:
        """Groups of each text, None for those without tokens."""
        found = self.ids(texts)
        kept, ids = [k for k, f in enumerate(found) if f], [f for f in found if f]
        out: list[Alignment | None] = [None] * len(texts)
        if not kept:
            return out
        a_upto, b_upto = (np.cumsum([len(i[side]) for i in ids]) for side in (0, 1))
        a_ends = np.cumsum(self.a_sizes[np.concatenate([a for a, _ in ids])])
        b_ends = np.cumsum(self.b_sizes[np.concatenate([b for _, b in ids])])
        cuts = shared_cuts(a_ends, b_ends, a_upto - 1)
        b_cuts = np.searchsorted(b_ends, a_ends[cuts]) + 1
        cuts += 1
        of_text = np.searchsorted(cuts, a_upto) + 1
        for k, (a, b), first, last in zip(kept, ids, [0, *of_text.tolist()], of_text.tolist()):
            begins = (cuts[first - 1], b_cuts[first - 1]) if first else (0, 0)
            out[k] = Alignment(a, b, cuts[first:last] - begins[0], b_cuts[first:last] - begins[1])
        return out


@lru_cache(maxsize=1)
def _pair(definition: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(definition, model)


def as_lists(found: Alignment | None) -> dict:
    """Ids of both tokenizers and the end of each group in either list."""
    parts = ([], [], [], []) if found is None else (found.a_ids, found.b_ids, found.a_ends, found.b_ends)
    return dict(zip(("a_ids", "b_ids", "a_ends", "b_ends"), parts))


def align(spark: SparkSession, docs: DataFrame, byte_tokenizer: str, piece_model: str, result: Callable[[Alignment | None], dict] = as_lists,
          schema: str = "a_ids array<int>, b_ids array<int>, a_ends array<int>, b_ends array<int>", id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of docs: id, and what result makes of its groups (schema names and types it)."""
    with open(byte_tokenizer, encoding="utf-8") as a, open(piece_model, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    out = f"id {dict(rows.dtypes)['id']}, {schema}"
    arrow = to_arrow_schema(T.StructType.fromDDL(out))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = _pair(*files.value)

        def results(ids: list, texts: list[str]) -> pa.RecordBatch:
            found = [result(f) for f in pair.align(texts)]
            return pa.RecordBatch.from_arrays([pa.array(ids, arrow[0].type), *[pa.array([f[c.name] for f in found], c.type) for c in list(arrow)[1:]]], schema=arrow)

        for batch in batches:
            for ids, texts in chunks(batch):
                yield results(ids, texts)

    return rows.mapInArrow(run, out)


def pair_counts(linked: DataFrame, width: int) -> DataFrame:
    """linked(pairs) -> pair, n (documents that hold it), best (whether no pair with the same first id is held by more)."""
    counts = linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    first = F.floor(F.col("pair") / width)
    # At most one row for each id of the first vocabulary.
    highest = F.broadcast(counts.groupBy(first.alias("first")).agg(F.max("n").alias("most")))
    return counts.withColumn("first", first).join(highest, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_strength(spark: SparkSession, linked: DataFrame, width: int, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """linked(row, pairs, links) -> row, n_best (links whose pair is best) and count_sum (over links, the documents that hold the pair)."""
    counts = staged(spark, pair_counts(linked, width), "pair-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # Counts add up to total, so no more than frequent_pairs pairs can reach this share of it.
    often = F.col("n") * frequent_pairs >= total
    table = counts.where(often).orderBy("pair").toArrow()
    frequent = spark.sparkContext.broadcast([table.column(c).to_numpy() for c in ("pair", "n", "best")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, n, best = frequent.value
        for whole in batches:
            for at in range(0, len(whole), 256):
                batch = whole.slice(at, 256)
                pairs, links = (batch.column(c).flatten().to_numpy() for c in ("pairs", "links"))
                owner = np.repeat(np.arange(len(batch)), batch.column("pairs").value_lengths().to_numpy())
                place = np.searchsorted(known, pairs).clip(max=max(len(known) - 1, 0))
                hit = known[place] == pairs if len(known) else np.zeros(len(pairs), bool)
                sums = np.zeros((2, len(batch)), dtype=np.int64)
                np.add.at(sums[0], owner[hit], links[hit] * best[place[hit]])
                np.add.at(sums[1], owner[hit], links[hit] * n[place[hit]])
                ends = np.concatenate([[0], np.cumsum(np.bincount(owner[~hit], minlength=len(batch)))]).astype(np.int32)
                rest = [pa.ListArray.from_arrays(pa.array(ends), pa.array(v[~hit], pa.int64())) for v in (pairs, links)]
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(sums[0]), pa.array(sums[1]), *rest], ["row", "n_best", "count_sum", "pairs", "links"])

    looked_up = staged(spark, linked.select("row", "pairs", "links").mapInArrow(run, "row long, n_best long, count_sum long, pairs array<long>, links array<long>"), "links")
    rare = looked_up.select("row", F.explode(F.arrays_zip("pairs", "links")).alias("x")).select("row", "x.pairs", "x.links")
    more = (rare.join(counts.where(~often).withColumnRenamed("pair", "pairs"), "pairs").groupBy("row")
            .agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("n")).alias("more_sum")))
    zero = F.lit(0)
    return looked_up.join(more, "row", "left").select(
        "row", (F.col("n_best") + F.coalesce("more_best", zero)).alias("n_best"), (F.col("count_sum") + F.coalesce("more_sum", zero)).alias("count_sum"))


@lru_cache(maxsize=1)
def _numbers(marks: str) -> np.ndarray:
    """Ids as text, each followed by one of the marks."""
    return np.array([[f"{k}{mark}" for k in range(1 << 16)] for mark in marks], dtype=object)


def groups_text(found: Alignment) -> str:
    """Ids of all groups: those of the first tokenizer, a bar, those of the second; groups parted by semicolons."""
    numbers = _numbers(",|;")
    out = np.empty(len(found.a_ids) + len(found.b_ids), dtype=object)
    a_last, b_last = np.zeros(len(found.a_ids), np.int64), np.zeros(len(found.b_ids), np.int64)
    a_last[found.a_ends - 1], b_last[found.b_ends - 1] = 1, 2
    out[np.arange(len(found.a_ids)) + np.repeat(found.b_ends - found.b_sizes, found.a_sizes)] = numbers[a_last, found.a_ids]
    out[np.arange(len(found.b_ids)) + np.repeat(found.a_ends, found.b_sizes)] = numbers[b_last, found.b_ids]
    return "".join(out.tolist())[:-1]


PAIR_WIDTH = 1 << 16


def _digest(found: Alignment | None) -> dict:
    if found is None:
        return {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": [], "links": []}
    pairs, links = found.links(PAIR_WIDTH)
    return {"n_a": len(found.a_ids), "n_b": len(found.b_ids), "n_groups": len(found.a_ends), "n_links": int(links.sum()),
            "groups_sha256": hashlib.sha256(groups_text(found).encode()).hexdigest(), "pairs": pairs, "links": links}


def document_alignment(spark: SparkSession, inputs_dir: str, tokenizer_dir: str | None = None, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in every document, and how usual its links are in the corpus."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align(spark, read_table(spark, inputs_dir, "documents"), os.path.join(folder, BYTE_TOKENIZER), os.path.join(folder, PIECE_MODEL), _digest,
                  "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, links array<long>")
    found = staged(spark, found.withColumn("row", F.monotonically_increasing_id()), "aligned")
    strength = link_strength(spark, found, PAIR_WIDTH, frequent_pairs)
    return found.join(strength, "row").select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")

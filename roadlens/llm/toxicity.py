"""Toxicity scores from the nearest labelled examples by weighted TF-IDF cosine.

The classifier is fitted on a bounded sample of labelled texts, with every word
in them. How many documents hold each word is counted over the whole corpus. A
word also weighs by how strongly it goes with either label in the sample: no word
is left out for being rare, and the many neutral ones don't drown the telling
ones. Example vectors lie in an inverted index in blocks of like examples, with each
word's largest weight in each block. A search adds up a text's heavy words; the
largest weights bound what its light ones can still add to any example of a block,
and only examples that this could lift among the nearest are
compared in full, so its result is that of a full comparison. Neighbours vote by
their cosine over their distance; votes are weighted so that the sample's shares of the labels equal
those of all labels.

Defined results: a word that is exactly as frequent under both labels has no
weight. Null and empty texts, and texts without a weighted word of the examples,
get the share of toxic examples among examples without one. Equal example vectors
count as one neighbour with the sum of their votes; ties go to the vector first
in order. Repeated label rows count once, and as toxic if any says so. Without
any usable label every score is 0. Input columns named score, predicted or
evidence are replaced.
"""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadlens.llm.staging import kept_in_worker, read_table, staged

WORD = re.compile(r"[^\W\d_]+")
MAX_EXAMPLES = 3_000
ASSOCIATION_POWER = 1.5  # of chi-squared, in a word's weight
NEIGHBOURS = 25
SLACK = 0.03  # of cosine that a text's lightest words may add together
BLOCK = 32  # examples that share a bound
ROUNDING = 1e-5  # more than single precision can lose in a cosine
EVIDENCE = 0.9  # of a text's squared length


def in_fit(id_col: str) -> F.Column:
    """Whether a row's labels may be learned from; the other fifth is held out."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 != 0


def _add(terms: np.ndarray, query: np.ndarray, starts: np.ndarray, places: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums by place of the listed values of each term times its weight in the query."""
    begins = starts[terms]
    lengths = starts[terms + 1] - begins
    upto = np.cumsum(lengths)
    at = np.repeat(begins - upto + lengths, lengths)
    at += np.arange(len(at))
    weights = values.take(at)
    weights *= np.repeat(query.astype(values.dtype), lengths)
    return np.bincount(places.take(at), weights, size)


Example = tuple[np.ndarray, np.ndarray, float, float]


class NearestExamples:
    """vocabulary: word to number. weights: of each word, above 0. examples: (words, counts, toxic votes, clean votes) of each different vector."""

    def __init__(self, vocabulary: dict[str, int], weights: np.ndarray, examples: list[Example], blank: float, neighbours: int = NEIGHBOURS):
        self.vocabulary, self.weights, self.blank, self.neighbours = vocabulary, weights, blank, neighbours
        self.examples, self.starts = examples, None

    def __getstate__(self) -> bytes:
        """Without the index and compressed: every executor keeps a copy on disk."""
        parts = self.vocabulary, self.weights, self.examples, self.blank, self.neighbours
        return zlib.compress(pickle.dumps(parts, pickle.HIGHEST_PROTOCOL), 1)

    def __setstate__(self, state: bytes) -> None:
        vocabulary, weights, examples, blank, neighbours = pickle.loads(zlib.decompress(state))
        self.__init__(vocabulary, weights, examples, blank, neighbours)

    def _index(self) -> None:
        """Made at the first search, so that only the processes that search hold it."""
        vectors = [self.vector(terms, counts) for terms, counts, _, _ in self.examples]
        # Examples with the same heaviest word lie side by side, so that few blocks hold much of any word.
        order = sorted(range(len(vectors)), key=lambda k: int(self.examples[k][0][vectors[k].argmax()]))
        examples, vectors = [self.examples[k] for k in order], [vectors[k] for k in order]
        self.numbers = np.array(order, dtype=np.int64)
        self.toxic = np.array([e[2] for e in self.examples])
        self.clean = np.array([e[3] for e in self.examples])
        self.starts = np.cumsum([0, *[len(v) for v in vectors]])
        self.terms = np.concatenate([np.zeros(0, np.int64), *[e[0] for e in examples]]).astype(np.int64)
        self.values = np.concatenate([np.zeros(0), *vectors])
        # The same by word: which examples hold it and its weight there, and the largest weight in each block.
        by = np.argsort(self.terms, kind="stable")
        self.holders = np.repeat(np.arange(len(examples)), np.diff(self.starts))[by]
        self.held = self.values[by].astype(np.float32)
        n_terms = np.arange(len(self.weights) + 1)
        self.of_term = np.searchsorted(self.terms[by], n_terms)
        word, block = self.terms[by], self.holders // BLOCK
        first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (block[1:] != block[:-1])][:len(word)])
        self.blocks = block[first]
        self.most = np.maximum.reduceat(self.held, first) if len(first) else self.held
        self.blocks_of_term = np.searchsorted(word[first], n_terms)
        self.own = np.zeros(len(self.weights))
        self.highest = np.zeros(len(self.weights))
        np.maximum.at(self.highest, self.terms, self.values)

    def vector(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The weights of a text's words, of length 1 together."""
        raw = (1 + np.log(counts)) * self.weights[terms]
        return raw / np.sqrt(raw @ raw)

    def nearest(self, terms: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(example, cosine) of the nearest examples with a common word, exact."""
        if self.starts is None:
            self._index()
        n = len(self.toxic)
        if not n:
            return np.zeros(0, dtype=np.int64), np.zeros(0)
        reach = query * self.highest[terms]
        by_reach = np.argsort(reach)
        n_light = int(np.searchsorted(np.cumsum(reach[by_reach]), SLACK))
        light, heavy = by_reach[:n_light], by_reach[n_light:]
        sums = _add(terms[heavy], query[heavy], self.of_term, self.holders, self.held, n)
        # What the light words can add at most, for all examples of a block.
        more = _add(terms[light], query[light], self.blocks_of_term, self.blocks, self.most, -(-n // BLOCK))
        last = max(0, n - self.neighbours)
        worst = float(np.partition(sums, last)[last])
        bound = sums + np.repeat(more, BLOCK)[:n]
        found = np.flatnonzero((bound >= worst - ROUNDING) & (bound > 0))
        if not len(found):
            return found, np.zeros(0)
        sizes = self.starts[found + 1] - self.starts[found]
        begins = np.cumsum(sizes) - sizes
        at = np.repeat(self.starts[found] - begins, sizes)
        at += np.arange(len(at))
        own = self.own
        own[terms] = query
        products = own.take(self.terms.take(at))
        products *= self.values.take(at)
        scores = np.add.reduceat(products, begins)
        own[terms] = 0
        best = np.lexsort((self.numbers[found], -np.round(scores, 12)))[:self.neighbours]
        best = best[scores[best] > 0]
        return self.numbers[found[best]], scores[best]

    def score(self, text: str | None) -> tuple[float, list[str]]:
        """The chance that a text is toxic, and its words that make up most of its vector."""
        known = self.vocabulary
        counts = Counter(WORD.findall((text or "").lower()))
        terms = np.fromiter(map(known.get, counts, repeat(-1)), np.int64, len(counts))
        there = np.flatnonzero(terms >= 0)
        if not len(there):
            return self.blank, []
        terms = terms[there]
        query = self.vector(terms, np.fromiter(counts.values(), np.int64, len(counts))[there])
        found, cosine = self.nearest(terms, query)
        votes = np.minimum(cosine, 1.0) / (1.1 - np.minimum(cosine, 1.0))
        toxic, clean = float(votes @ self.toxic[found]), float(votes @ self.clean[found])
        heaviest = np.argsort(-query, kind="stable")
        decisive = heaviest[:int(np.searchsorted(np.cumsum(query[heaviest] ** 2), EVIDENCE)) + 1]
        names = list(counts)
        # A tenth of a vote of the examples without a word steadies faint likenesses.
        return (toxic + 0.1 * self.blank) / (toxic + clean + 0.1), sorted(names[k] for k in there[decisive].tolist())


def _sampled_labels(spark: SparkSession, labels: DataFrame, id_col: str, label_col: str, max_examples: int) -> tuple[DataFrame, dict[int, float]]:
    """A bounded sample with as many of either label as there are, up to half each; and what an example of each label stands for."""
    usable = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & in_fit(id_col))
              .groupBy(F.col(id_col).cast("long").alias("id")).agg(F.max(label_col).cast("int").alias("label")))
    usable = staged(spark, usable, "labels")
    totals = {r["label"]: r["n"] for r in usable.groupBy("label").agg(F.count("*").alias("n")).collect()}
    half = max_examples // 2
    parts = [usable.where(F.col("label") == k).orderBy(F.xxhash64("id")).limit(half) for k in (0, 1)]
    return staged(spark, parts[0].unionByName(parts[1]), "label-sample"), {k: n / min(n, half) for k, n in totals.items()}


def fit(spark: SparkSession, docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
        max_examples: int = MAX_EXAMPLES) -> NearestExamples:
    """Learn from all words of at most max_examples labelled documents; document counts cover all of docs."""
    sample, stands_for = _sampled_labels(spark, labels, id_col, label_col, max_examples)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    # The sample holds at most max_examples ids and labels, so each task can have all of it.
    labelled = texts.join(F.broadcast(sample), "id").withColumn("digest", F.xxhash64("body"))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [Counter(WORD.findall(t.lower())) for t in batch.column("body").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), batch.column("label"), pa.array([list(c) for c in counts], pa.list_(pa.string())),
                 pa.array([list(c.values()) for c in counts], pa.list_(pa.int32()))], ["digest", "label", "words", "counts"])

    found = labelled.select("body", "digest", "label").mapInArrow(words, "digest long, label int, words array<string>, counts array<int>")
    examples = staged(spark, found.dropDuplicates(["digest", "label"]), "examples")
    n = {r["label"]: r["n"] for r in examples.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = n.get(1, 0), n.get(0, 0)
    held = (examples.select("label", F.explode("words").alias("word")).groupBy("word")
            .agg(F.sum("label").cast("double").alias("t"), F.sum(1 - F.col("label")).cast("double").alias("c"))
            .where(F.col("t") * clean != F.col("c") * toxic).orderBy("word").toArrow())
    t, c = held.column("t").to_numpy(), held.column("c").to_numpy()
    spread = (t + c) * (toxic + clean - t - c) * toxic * clean
    association = (toxic + clean) * (t * clean - c * toxic) ** 2 / spread
    names = held.column("word").combine_chunks()
    shared = spark.sparkContext.broadcast({w: k for k, w in enumerate(names.to_pylist())})

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = kept_in_worker(("toxicity words", id(shared.value)), lambda: shared.value)
        rows, holding = 0, np.zeros(len(vocabulary), dtype=np.int64)
        for batch in batches:
            rows += len(batch)
            for text in batch.column("body"):
                holding[[vocabulary[w] for w in set(WORD.findall(text.as_py().lower())) if w in vocabulary]] += 1
        terms = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, terms], pa.int32()), pa.array(np.r_[rows, holding[terms]], pa.int64())], ["term", "n"])

    totals = texts.select("body").mapInArrow(document_counts, "term int, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    documents = np.zeros(len(names) + 1)  # the last place, -1, has the number of all
    documents[totals.column("term").to_numpy()] = totals.column("n").to_numpy()
    weights = (np.log((1 + documents[-1]) / (1 + documents[:-1])) + 1) * association ** ASSOCIATION_POWER

    votes: dict[bytes, list[float]] = {}
    for batch in examples.orderBy("digest", "label").select("label", "words", "counts").toArrow().combine_chunks().to_batches():
        terms = pc.fill_null(pc.index_in(batch.column("words").flatten(), value_set=names), -1).to_numpy(zero_copy_only=False)
        counts = batch.column("counts").flatten().to_numpy(zero_copy_only=False)
        ends = np.cumsum(pc.list_value_length(batch.column("words")).to_numpy(zero_copy_only=False))
        for label, a, b in zip(batch.column("label").to_pylist(), [0, *ends.tolist()], ends.tolist()):
            known = a + np.flatnonzero(terms[a:b] >= 0)
            known = known[np.argsort(terms[known])]
            key = np.stack([terms[known], counts[known]]).astype(np.int32).tobytes()
            votes.setdefault(key, [0.0, 0.0])[label] += stands_for[label]
    blank = votes.pop(b"", [1.0, 0.0])
    vectors = [(*np.frombuffer(k, np.int32).reshape(2, -1), t, c) for k, (c, t) in votes.items()]
    return NearestExamples(shared.value, weights, vectors, blank[1] / max(sum(blank), 1e-9))


def score(spark: SparkSession, docs: DataFrame, model: NearestExamples, text_col: str = "text") -> DataFrame:
    """docs with score, predicted (1 from a score of 0.5) and evidence, the vocabulary words of the text."""
    shared = spark.sparkContext.broadcast(model)
    own = docs.drop("score", "predicted", "evidence")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = kept_in_worker(("toxicity", shared.value), lambda: shared.value)
        for batch in batches:
            results = [examples.score(t.as_py()) for t in batch.column(text_col)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([r[0] for r in results], pa.float64()), pa.array([int(r[0] >= 0.5) for r in results], pa.int32()),
                 pa.array([r[1] for r in results], pa.list_(pa.string()))], [*batch.schema.names, "score", "predicted", "evidence"])

    added = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType()), T.StructField("evidence", T.ArrayType(T.StringType()))]
    return own.mapInArrow(run, T.StructType([*own.schema.fields, *added]))


def drop_toxic(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with their columns."""
    return score(spark, docs, fit(spark, docs, labels)).where("predicted = 0").select(*docs.columns)


def document_toxicity(spark: SparkSession, inputs_dir: str) -> DataFrame:
    """A toxicity score for every document, with the words it rests on."""
    docs = read_table(spark, inputs_dir, "documents").select("doc_id", "text")
    scored = score(spark, docs, fit(spark, docs, read_table(spark, inputs_dir, "labels")))
    return scored.select("doc_id", (~in_fit("doc_id")).alias("held_out"), "score", "predicted", "evidence")

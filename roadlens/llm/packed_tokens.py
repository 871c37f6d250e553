"""Token files with ids packed into the vocabulary's minimum number of bits.

A file holds the ids of a range of documents, in blocks of a fixed number of ids
that all start on a whole byte, then an index and a fixed-size tail:

    blocks | document ids, int64 | end of each document in ids, int64 | begin of each block in bytes, int64 | tail

All numbers are little-endian; within a block the ids follow each other from the
highest bit on. The tail holds the number of documents, blocks and ids, the bits
of an id, the ids of a block, and a mark. A reader finds any document by its ends
and unpacks only the blocks it lies in, with numpy alone.

Each task writes its own file under a new name and reports it; files of lost
tasks are never reported and never read.

Defined results: a null text is an empty one and has the end id only; null
document ids come first and read back as null. Repeated ids stay next to each
other, ordered by text.
"""

from __future__ import annotations

import json
import os
import re
import struct
import unicodedata
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.staging import read_table, shared_folder, staged

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
BLOCK_IDS = 1 << 16  # a multiple of 8, so that every block ends on a whole byte
TAIL = struct.Struct("<QQQII8s")
MARK = b"IDSPACK1"
NO_ID = np.iinfo(np.int64).min
CACHED_WORDS = 700_000
CHUNK_CHARS = 500_000
MARKS = ".,;:!?*#$%&|)(\"-"  # end a word that is otherwise letters; the tokenizer takes them apart
# Letters whose small form depends on more than themselves, and marks that can join the letter before them into one character.
JOINING = re.compile("[Σİ" + "".join(sorted({m for c in map(chr, range(0xC0, 0x3000)) for m in unicodedata.normalize("NFD", c)[1:] if unicodedata.combining(m)})) + "]")
SEPARATOR = re.compile("[\x1c-\x1f]")  # white space to split(), text to the tokenizer


def only_letters(word: str) -> bool:
    """Whether a word is still nothing but letters once the tokenizer has composed and lower-cased it."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The lowest bits of each id, one after the other."""
    octets = np.ascontiguousarray(ids, dtype=">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return octets[:, 4 - bits // 8:].tobytes()
    return np.packbits(np.unpackbits(octets, axis=1)[:, 32 - bits:]).tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first count ids of packed data."""
    octets = np.zeros((count, 4), dtype=np.uint8)
    raw = np.frombuffer(data, dtype=np.uint8)
    if bits % 8 == 0:
        octets[:, 4 - bits // 8:] = raw[:count * bits // 8].reshape(count, -1)
    else:
        wide = np.zeros((count, 32), dtype=np.uint8)
        wide[:, 32 - bits:] = np.unpackbits(raw, count=count * bits).reshape(count, bits)
        octets = np.packbits(wide, axis=1)
    return octets.view(">u4").ravel().astype(np.uint32)


class TokenFileWriter:
    """Writes blocks as they fill, and the index at the end."""

    def __init__(self, out, bits: int, block_ids: int = BLOCK_IDS):
        self.out, self.bits, self.block_ids = out, bits, block_ids
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = self.n_bytes = 0
        self.doc_ids: list[int] = []
        self.ends: list[int] = []
        self.begins: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        self.doc_ids.append(NO_ID if doc_id is None else doc_id)
        self.ends.append(self.n_ids)
        if self.n_waiting >= self.block_ids:
            self._flush(self.n_waiting // self.block_ids * self.block_ids)

    def _flush(self, count: int) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, np.uint32)
        for at in range(0, count, self.block_ids):
            block = pack(ids[at:min(at + self.block_ids, count)], self.bits)
            self.begins.append(self.n_bytes)
            self.n_bytes += len(block)
            self.out.write(block)
        self.waiting, self.n_waiting = [ids[count:]], len(ids) - count

    def close(self) -> None:
        self._flush(self.n_waiting)
        for numbers in (self.doc_ids, self.ends, self.begins):
            self.out.write(np.array(numbers, dtype="<i8").tobytes())
        self.out.write(TAIL.pack(len(self.ends), len(self.begins), self.n_ids, self.bits, self.block_ids, MARK))


class TokenFile:
    """Random access to the documents of one file, which must allow seek and read."""

    def __init__(self, source, size: int):
        self.source = source
        source.seek(size - TAIL.size)
        docs, blocks, self.n_ids, self.bits, self.block_ids, mark = TAIL.unpack(source.read(TAIL.size))
        if mark != MARK:
            raise ValueError("not a packed token file")
        self.index_at = size - TAIL.size - 8 * (2 * docs + blocks)
        source.seek(self.index_at)
        numbers = np.frombuffer(source.read(8 * (2 * docs + blocks)), dtype="<i8")
        self.doc_ids, self.ends, self.begins = numbers[:docs], numbers[docs:2 * docs], numbers[2 * docs:]

    def __len__(self) -> int:
        return len(self.ends)

    def ids(self, first: int, last: int | None = None) -> np.ndarray:
        """The ids of documents first to last (without last; by default one document)."""
        last = first + 1 if last is None else last
        begin, end = int(self.ends[first - 1]) if first else 0, int(self.ends[last - 1]) if last else 0
        if end <= begin:
            return np.zeros(0, np.uint32)
        a, b = begin // self.block_ids, -(-end // self.block_ids)
        self.source.seek(int(self.begins[a]))
        data = self.source.read((int(self.begins[b]) if b < len(self.begins) else self.index_at) - int(self.begins[a]))
        there = min(b * self.block_ids, self.n_ids) - a * self.block_ids
        return unpack(data, self.bits, there)[begin - a * self.block_ids:end - a * self.block_ids]


class WordEncoder:
    """Encodes texts with a tokenizer that never joins characters across white space, each different word once."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends_word[[k for token, k in vocabulary.items() if token.endswith("</w>")]] = True
        self.cache: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=np.uint32).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_letters(self, words: list[str]) -> list[bytes]:
        """Words of letters only, encoded in one go and taken apart after the token that ends each."""
        found: list[bytes] = []
        for at in range(0, len(words), 512):
            part = words[at:at + 512]
            ids = np.array(self.tokenizer.encode_batch_fast([" ".join(part)], add_special_tokens=False)[0].ids, dtype=np.uint32)
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(part):
                raw, places = ids.tobytes(), [0, *(4 * ends).tolist()]
                found += [raw[a:b] for a, b in pairwise(places)]
            else:  # a letter that the tokenizer doesn't take for one
                found += self._encode(part)
        return found

    def _learn(self, words: list[str]) -> None:
        """Cache the ids of words: letters and closing marks apart, since many words differ in their marks only."""
        cache, stems, letters, others = self.cache, {}, [], []
        for w in words:
            if w.isalpha():
                (letters if only_letters(w) else others).append(w)
            elif (stem := w.rstrip(MARKS)) != w and only_letters(stem):
                stems[w] = stem
            else:
                others.append(w)
        letters += [stem for stem in set(stems.values()).difference(letters) if stem not in cache]
        others += [mark for mark in {w[len(stem):] for w, stem in stems.items()} if mark not in cache]
        cache.update(zip(letters, self._encode_letters(letters)))
        cache.update(zip(others, self._encode(others)))
        cache.update({w: cache[stem] + cache[w[len(stem):]] for w, stem in stems.items()})

    def _words(self, text: str) -> list[str]:
        # The tokenizer lowers letters one by one; lower() looks at a capital sigma's neighbours.
        # It also joins marks to letters before that, and some only join the small letter.
        as_is = not text.isascii() and JOINING.search(text) is not None
        return (text if as_is else text.lower()).split()

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [None if SEPARATOR.search(t) else self._words(t) for t in texts]
        different = set().union(*[words for words in split if words])
        missing = [w for w in different if w not in self.cache]
        if missing and len(self.cache) + 2 * len(missing) > CACHED_WORDS:
            self.cache.clear()
            missing = list(different)
        if missing:
            self._learn(missing)
        cache = self.cache
        return [np.frombuffer(self._encode([text])[0] if words is None else b"".join([cache[w] for w in words]), dtype=np.uint32)
                for text, words in zip(texts, split)]

    def encode(self, text: str) -> np.ndarray:
        return self.encode_all([text])[0]


def chunks(batch: pa.RecordBatch, most_chars: int = CHUNK_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Ids and texts of a batch's rows, as many at a time as hold most_chars together, one at least."""
    ids, texts, chars = [], [], 0
    for doc_id, body in zip(batch.column("id"), batch.column("body")):
        text = body.as_py() or ""
        if texts and chars + len(text) > most_chars:
            yield ids, texts
            ids, texts, chars = [], [], 0
        ids.append(doc_id.as_py())
        texts.append(text)
        chars += len(text)
    if texts:
        yield ids, texts


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordEncoder:
    return WordEncoder(definition)


def vocabulary_bits(definition: str) -> int:
    """Bits that hold every id of a tokenizer definition."""
    parts = json.loads(definition)
    top = max([*parts["model"]["vocab"].values(), *[t["id"] for t in parts.get("added_tokens") or []]])
    return max(1, int(top).bit_length())


def write_token_files(spark: SparkSession, docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = END_ID) -> DataFrame:
    """Encode every text and write the ids in ascending id order; one row per file: part, file, n_docs, n_ids, first_id.

    first_id counts the ids in all files before.
    """
    with open(tokenizer_path, encoding="utf-8") as source:
        text = source.read()
    definition, bits = spark.sparkContext.broadcast(text), vocabulary_bits(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder, writer, end = _encoder(definition.value), None, np.array([end_id], dtype=np.uint32)
        name = f"{folder}/{uuid.uuid4().hex}.ids"
        files, path = FileSystem.from_uri(name)
        for batch in batches:
            if len(batch) and writer is None:
                files.create_dir(os.path.dirname(path), recursive=True)
                out = files.open_output_stream(path)
                writer = TokenFileWriter(out, bits)
            for doc_ids, texts in chunks(batch):
                for doc_id, ids in zip(doc_ids, encoder.encode_all(texts)):
                    writer.add(doc_id, np.concatenate([ids, end]))
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": name, "n_docs": len(writer.ends), "n_ids": writer.n_ids}])

    ordered = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
               .repartitionByRange("id").sortWithinPartitions("id", "body"))
    written = staged(spark, ordered.mapInArrow(run, "part long, file string, n_docs long, n_ids long"), "token-files")
    # One row per file: small enough for one task.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return written.withColumn("first_id", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, files: DataFrame, result: Callable[[np.ndarray], dict], schema: str) -> DataFrame:
    """Per document of the files: id, start (ids before it in all files), n_ids, and what result makes of its ids (schema names it)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = FileSystem.from_uri(row["file"])
                with store.open_input_file(path) as source:
                    tokens = TokenFile(source, source.size())
                    for at in range(0, len(tokens), 256):
                        upto = min(at + 256, len(tokens))
                        ends = tokens.ends[at:upto]
                        begins = np.concatenate([[tokens.ends[at - 1] if at else 0], ends[:-1]])
                        ids = tokens.ids(at, upto)
                        yield pa.RecordBatch.from_pylist([
                            {"id": None if d == NO_ID else int(d), "start": int(row["first_id"] + b), "n_ids": int(e - b), **result(ids[b - begins[0]:e - begins[0]])}
                            for d, b, e in zip(tokens.doc_ids[at:upto], begins, ends)])

    # A task for each file; the number of files is that of the tasks that wrote them.
    return files.repartition(max(1, files.count())).mapInArrow(run, f"id long, start long, n_ids long, {schema}")


def _crc(ids: np.ndarray) -> dict:
    return {"ids_crc32": zlib.crc32(np.ascontiguousarray(ids, dtype="<u4").tobytes())}


def token_files_round_trip(spark: SparkSession, inputs_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes all documents as packed token files and reads from them where each document's ids start, their number and checksum."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    files = write_token_files(spark, read_table(spark, inputs_dir, "documents"), tokenizer, shared_folder(spark, "ids"))
    found = read_token_files(spark, files, _crc, "ids_crc32 long")
    return found.select(F.col("id").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")

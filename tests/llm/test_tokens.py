"""Token ids against the tokenizer libraries. All texts are made up for the tests."""

import io
import os
import random

import numpy as np
import pytest

from roadlens.llm import byte_bpe, packed_tokens

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ["'", "s", "t", "re", "ll", "d", " ", " ", "\n", "\t", "a", "é", "1", "½", ".", "!", "\xa0", "你", "😀", "R", "Σ", "word,", "\x1c", "|"]


def made_up_texts(n):
    rng = random.Random(4)
    return ["", "a" * 3000, "ab'" * 300, " " * 500] + ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_byte_bpe_gives_the_ids_of_tiktoken_and_the_text_back(spark):
    import tiktoken

    path = os.path.join(FOLDER, byte_bpe.RANKS_FILE)
    with open(path) as lines:
        ranks = byte_bpe.ByteBpe(lines.read()).ranks
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*made_up_texts(3000), None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = byte_bpe.decode(spark, byte_bpe.encode(spark, docs, path), path).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert r.ids == library.encode_ordinary(r.text or "") and bytes(r.decoded) == (r.text or "").encode()


def test_words_get_the_ids_of_the_whole_text():
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, packed_tokens.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    with open(path, encoding="utf-8") as source:
        own = packed_tokens.WordEncoder(source.read())
    marked = ["J\u030cab", "H\u0331ab", "T\u0308ab", "E\u0301ab J\u030c"]
    for text in made_up_texts(3000) + marked:
        assert own.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_every_character_before_a_closing_mark():
    from tokenizers import Tokenizer

    path = os.path.join(FOLDER, packed_tokens.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    with open(path, encoding="utf-8") as source:
        own = packed_tokens.WordEncoder(source.read())
    texts = [f"a{chr(c)}. {chr(c)}! {chr(c)}" for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000]
    for text, whole in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert own.encode(text).tolist() == whole.ids, ascii(text)


@pytest.mark.parametrize("bits", [1, 7, 8, 13, 16, 17, 32])
def test_files_give_back_any_document(bits):
    rng = np.random.default_rng(bits)
    docs = [rng.integers(0, 2**bits, size=n, dtype=np.uint32) for n in (0, 3, 100, 0, 1, 64, 7)]
    out = io.BytesIO()
    writer = packed_tokens.TokenFileWriter(out, bits, block_ids=16)
    for k, ids in enumerate(docs):
        writer.add(k if k else None, ids)
    writer.close()
    tokens = packed_tokens.TokenFile(out, out.tell())
    assert len(tokens) == len(docs) and all((tokens.ids(k) == ids).all() for k, ids in enumerate(docs))
    assert (tokens.ids(1, 6) == np.concatenate(docs[1:6])).all()


def test_token_files_follow_the_ids_of_documents(spark, scratch):
    docs = spark.createDataFrame([(5, "five words"), (None, None), (2, ""), (9, "nine " * 50), (5, "again")], "doc_id long, text string").repartition(3)
    files = packed_tokens.write_token_files(spark, docs, os.path.join(FOLDER, packed_tokens.TOKENIZER_FILE), scratch)
    rows = sorted(packed_tokens.read_token_files(spark, files, lambda ids: {"last": int(ids[-1])}, "last long").collect(), key=lambda r: r.start)
    assert [r.id for r in rows] == [None, 2, 5, 5, 9] and {r["last"] for r in rows} == {packed_tokens.END_ID}
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_ids for r in rows])[:-1]]

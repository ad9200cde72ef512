import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlake.llm import simple8b
from eventlake.llm.packing import BYTE_BPE, pack
from eventlake.llm.token_files import WORD_BPE, read_token_files, write_token_files
from eventlake.llm.tokens import ByteEncoder, WordEncoder

from .rows import documents

PARTS = ["foo", "Bar", " ", "  ", "\n", "'s", "é", "!", "1", "23", "\x1c", "\x85", "\xa0", "<|endoftext|>", ",", "日本",
         "É", "e\u0301", "ÀÿßµªÇ", "ΣΑΣ", "İ", "$$$", "(a).", "'", "\xad", "_", "²"]


def random_texts(n, seed=1):
    choose = random.Random(seed)
    return [None, "", *("".join(choose.choices(PARTS, k=choose.randint(0, 60))) for _ in range(n))]


def expected_ids(path, text, end):
    tokenizer = Tokenizer.from_file(os.path.expandvars(path))
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [end]


@pytest.mark.parametrize("encoder, path", [(ByteEncoder, BYTE_BPE), (WordEncoder, WORD_BPE)])
def test_encoders_equal_the_tokenizers_library(encoder, path):
    tokenizer = Tokenizer.from_file(os.path.expandvars(path))
    tokenizer.encode_special_tokens = True
    texts = random_texts(2000)
    for text, ids in zip(texts, encoder(path).encode_all(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_long_white_space_is_packed(spark):
    text = "start" + " " * 1_000_000 + "end"
    pieces = pack(documents(spark, [text, "short"])).toPandas().sort_values("start")
    ids = np.frombuffer(b"".join(pieces["ids"][pieces["doc_id"] == 0]), "<u4").tolist()
    assert ids == expected_ids(BYTE_BPE, text, 0)


def test_words_are_forgotten_once_too_many_are_known():
    texts = random_texts(300, seed=4)
    encoder = WordEncoder(WORD_BPE, cache_size=50)
    assert list(encoder.encode_all(texts)) == list(WordEncoder(WORD_BPE).encode_all(texts))
    assert len(encoder._known) < 150


@pytest.mark.parametrize("n", [0, 1, 127, 128, 129, 3000])
@pytest.mark.parametrize("below", [1, 2, 50_000, 2**40, 2**64 - 1])
def test_simple8b_round_trip(n, below):
    values = np.random.default_rng(n).integers(0, below, n, dtype=np.uint64)
    values[::9] = 2**64 - 1  # escapes that look like escapes
    words, offsets = simple8b.encode(values)
    assert (simple8b.decode(words, offsets, n) == values).all()


@pytest.mark.parametrize("weights", [None, {"s0": 5.0, "s1": 1.0, "s2": 0.1}])
def test_packing_places_every_token_once(spark, weights):
    texts = random_texts(60, seed=2)
    pieces = pack(documents(spark, texts).repartition(4), size=64, weights=weights).toPandas()
    for doc, rows in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows["ids"]), "<u4").tolist()
        assert ids == expected_ids(BYTE_BPE, texts[doc], 0)
        assert (rows["doc_tokens"] == len(ids)).all()
    assert pieces["doc_id"].nunique() == len(texts)
    filled = pieces.groupby("sequence_id")["length"].sum()
    assert (filled.iloc[:-1] == 64).all() and filled.index.tolist() == list(range(len(filled)))
    pieces = pieces.sort_values(["sequence_id", "offset"])
    position = pieces["sequence_id"] * 64 + pieces["offset"]
    assert (position == pieces["length"].cumsum() - pieces["length"]).all()


def test_packing_holds_the_mixture_in_every_sequence(spark):
    texts = ["one two three four " * (30 if k % 3 else 90) for k in range(60)]
    docs = documents(spark, texts)
    pieces = pack(docs, size=128).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    shares = pieces.groupby("source")["length"].sum() / pieces["length"].sum()
    full = pieces[pieces["sequence_id"] < pieces["sequence_id"].max()]
    counts = full.pivot_table(index="sequence_id", columns="source", values="length", aggfunc="sum", fill_value=0)
    assert ((counts - 128 * shares).abs() <= 3).all().all()


def test_packing_without_documents(spark):
    assert pack(documents(spark, ["x"]).limit(0)).count() == 0


def test_token_files_round_trip(spark, tmp_path):
    texts = random_texts(80, seed=3)
    path = str(tmp_path / "ids")
    write_token_files(documents(spark, texts).repartition(5), path)
    rows = read_token_files(spark, path).toPandas().sort_values("doc_id")
    at = 0
    for (doc, row), text in zip(rows.set_index("doc_id").iterrows(), texts, strict=True):
        ids = expected_ids(WORD_BPE, text, 1)
        assert (row["start"], row["n_tokens"]) == (at, len(ids)), doc
        assert zlib.crc32(row["ids"]) == zlib.crc32(np.array(ids, "<u4").tobytes())
        at += len(ids)

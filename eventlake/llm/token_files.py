"""Token ids in compact binary files, in ascending document order.

A file is a series of chunks of little-endian 64-bit words::

    header      magic, range number, ids in the range before this chunk,
                documents, ids, blocks, words
    documents   for each: 1 if its id is null, its id, its number of ids
    offsets     for each block of 128 ids, the word at which it starts
    words       the ids as Simple-8b words
    separator   one zero word

Ranges of document ids are numbered in ascending order; each range is written
by one task. The reader decodes whole chunks with array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.llm import simple8b
from eventlake.llm.tokens import WordEncoder, once_per_process

WORD_BPE = "$TOKENIZER_DIR/word_bpe_49k.json"
MAGIC = 0x4B4F5438534E4B54
HEADER = 7
SEPARATOR = "\0" * 8
# A chunk is closed once it holds so many ids, a file once it holds so many chunks.
CHUNK_IDS = 1 << 18
FILE_CHUNKS = 64


def write_token_files(documents: DataFrame, path: str, tokenizer: str = WORD_BPE, end_id: int = 1) -> None:
    """Encode whole texts, end each with ``end_id``, and write the ids in ascending ``doc_id`` order.

    Null texts are empty; documents without an id come first; documents that
    share an id are ordered by text; other columns are ignored.
    """
    spark = documents.sparkSession
    ordered = (
        documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = once_per_process(WordEncoder, tokenizer), TaskContext.get().partitionId()
        end = np.array([end_id], dtype="<u4").tobytes()
        done = waiting = 0
        doc_ids: list = []
        texts: list[bytes] = []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].astype("Int64"), encoder.encode_all(batch["text"])):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                waiting += len(texts[-1]) // 4
                if waiting >= CHUNK_IDS:
                    yield pd.DataFrame({"chunk": [_chunk(part, done, doc_ids, texts)]})
                    done, waiting, doc_ids, texts = done + waiting, 0, [], []
        if texts:
            yield pd.DataFrame({"chunk": [_chunk(part, done, doc_ids, texts)]})

    # The text writer puts each value's bytes into the file as they are.
    chunks = ordered.mapInPandas(encode, "chunk binary").select(F.col("chunk").cast("string"))
    chunks.write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", FILE_CHUNKS).text(path)


def _chunk(part: int, before: int, doc_ids: list, texts: list[bytes]) -> bytes:
    ids = np.frombuffer(b"".join(texts), dtype="<u4")
    words, offsets = simple8b.encode(ids)
    header = [MAGIC, part, before, len(texts), len(ids), len(offsets), len(words)]
    docs = [(x is pd.NA, 0 if x is pd.NA else x, len(t) // 4) for x, t in zip(doc_ids, texts)]
    numbers = np.concatenate([np.array(header), np.array(docs, dtype=np.int64).ravel(), offsets])
    return numbers.astype("<i8").tobytes() + words.astype("<u8").tobytes()


def _chunks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Header and body of each chunk of a file."""
    words = np.frombuffer(content, dtype="<i8")
    at = 0
    while at < len(words):
        header = words[at : at + HEADER]
        if header[0] != MAGIC:
            raise ValueError("not a token file, or a damaged one")
        end = at + HEADER + 3 * header[3] + header[5] + header[6]
        yield header, words[at + HEADER : end]
        at = end + 1


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, the end id included.
    """

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            headers = [header for content in batch["content"] for header, _ in _chunks(content)]
            yield pd.DataFrame([(int(h[1]), int(h[2] + h[4])) for h in headers], columns=["part", "n_ids"])

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for (_, part, before, n_docs, n_ids, n_blocks, _), body in _chunks(content):
                    docs, offsets, words = np.split(body, [3 * n_docs, 3 * n_docs + n_blocks])
                    ids = simple8b.decode(words.view("<u8"), offsets, int(n_ids)).astype("<u4").tobytes()
                    is_null, doc_id, n = docs.reshape(-1, 3).T
                    ends = np.cumsum(n)
                    yield pd.DataFrame({
                        "part": part,
                        "doc_id": pd.arrays.IntegerArray(doc_id.copy(), is_null.astype(bool)),
                        "part_start": before + ends - n,
                        "n_tokens": n,
                        "ids": [ids[4 * (e - k) : 4 * e] for e, k in zip(ends.tolist(), n.tolist())],
                    })

    files = spark.read.format("binaryFile").load(path).select("content")
    per_part = files.mapInPandas(sizes, "part long, n_ids long").groupBy("part").agg(F.max("n_ids").alias("n_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each range
    bases = per_part.select("part", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("base"))
    docs = files.mapInPandas(decode, "part long, doc_id long, part_start long, n_tokens long, ids binary")
    # One row for each task that wrote; joined in place, so that the ids needn't move.
    return docs.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("part_start")).alias("start"), "n_tokens", "ids"
    )

"""Training sequences that mix the sources of a corpus in fixed proportions.

Each source is a queue of tokens. Deficit round-robin serves the queues: in
every round a queue's deficit grows by its quantum, it sends as many whole
tokens as its deficit holds, and the rest is carried on. A round is about one
sequence long, and the tokens sent are cut into sequences one after the other,
so every sequence holds the target proportions to within a token or two per
source, and no sequence but the last has padding.

After ``r`` rounds a queue has sent ``floor(r * quantum)`` tokens, or all it
has. So any task can work out where its own documents go, deficits included,
and the token ids never need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.staging import stage
from eventlake.llm.tokens import ByteEncoder

BYTE_BPE = "$TOKENIZER_DIR/byte_bpe_50k.json"
# Pieces are handed on whenever documents of about so many tokens are cut.
FRAME_TOKENS = 1 << 20
PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class RoundRobin:
    """Deficit round-robin over queues of known lengths, one quantum of tokens each per round."""

    def __init__(self, lengths: list[int], quanta: list[float]):
        self.lengths = lengths
        self.quanta = quanta

    def sent(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Tokens that a queue has sent after so many rounds."""
        return np.minimum(np.floor(rounds * self.quanta[queue]).astype(np.int64), self.lengths[queue])

    def round_of(self, queue: int, token: np.ndarray) -> np.ndarray:
        """The round that sends a queue's token, both counted from 0."""
        guess = np.maximum(np.ceil((token + 1) / self.quanta[queue]).astype(np.int64) - 1, 0)
        guess -= self.sent(queue, guess) > token  # floating-point division may be one round off
        return guess + (self.sent(queue, guess + 1) <= token)

    def sent_before(self, queue: int, rounds: np.ndarray) -> np.ndarray:
        """Tokens that all queues have sent when ``queue`` has its turn in each of these rounds."""
        total = np.zeros(len(rounds), dtype=np.int64)
        for other in range(len(self.lengths)):
            total += self.sent(other, rounds + (other < queue))
        return total

    def pieces(self, queue: int, start: np.ndarray, n: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        """How documents of ``n`` tokens, from token ``start`` of a queue on, are cut.

        Returns each piece's document, first token there, length, and place in the stream.
        """
        first, last = self.round_of(queue, start), self.round_of(queue, start + n - 1)
        doc, nth = _each(last - first + 1)
        rounds = first[doc] + nth
        sent = self.sent(queue, rounds)
        begin = np.maximum(sent, start[doc])
        length = np.minimum(self.sent(queue, rounds + 1), (start + n)[doc]) - begin
        place = self.sent_before(queue, rounds) + begin - sent
        doc, begin, place, length = (x[length > 0] for x in (doc, begin, place, length))
        # A turn may run over the end of a sequence, several times if its quantum is large.
        turn, nth = _each((place + length - 1) // size - place // size + 1)
        at = np.where(nth == 0, place[turn], (place[turn] // size + nth) * size)
        end = np.minimum((at // size + 1) * size, (place + length)[turn])
        doc = doc[turn]
        return doc, begin[turn] + at - place[turn] - start[doc], end - at, at


def _each(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For items with so many parts each: the item of every part, and the part's number within it."""
    item = np.repeat(np.arange(len(counts)), counts)
    return item, np.arange(len(item)) - np.repeat(np.cumsum(counts) - counts, counts)


def pack(
    documents: DataFrame,
    tokenizer: str = BYTE_BPE,
    size: int = 1024,
    end_id: int = 0,
    weights: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Pack all documents into sequences of ``size`` tokens that mix the sources.

    One row per piece of a document: ``start`` counts the document's ids before
    it, ``ids`` are little-endian unsigned 32-bit integers, and the piece lies
    at ``offset`` of sequence ``sequence_id``. Each document ends with
    ``end_id``; only the last sequence is shorter than ``size``.

    ``weights`` gives the sources' target shares (missing ones: 0.001 of the
    largest); by default each source has its share of the corpus, so all queues
    run dry together. When a queue is dry the others share its place. Sources
    too small for one token a sequence are served as one queue.

    Null texts are empty, null sources are a source of their own, equal rows are
    separate documents, no documents give no rows, and other columns are ignored.
    """
    encoded = stage(_encode(documents, tokenizer, end_id), "packing-ids", "zstd")
    per_part = encoded.groupBy("part", "source").agg(F.sum("n_tokens").alias("tokens"))
    per_part = stage(per_part, "packing-sources")
    total = per_part.agg(F.sum("tokens")).first()[0] or 0
    by_source = per_part.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    # At most `size` sources have one token in `size`; only those are queues of their own.
    large = by_source.filter(F.col("tokens") * size >= total).orderBy(F.desc("tokens"), "source").collect()
    names = [r["source"] for r in large]
    lengths = [r["tokens"] for r in large]
    rest = total - sum(lengths)
    shares = _shares(names, lengths, weights)
    if rest:
        shares.append(rest / total)
        lengths.append(rest)
    robin = RoundRobin(lengths, [size * s / sum(shares) for s in shares])

    queue = F.lit(len(names))
    for k, name in enumerate(names):
        queue = F.when(F.col("source").eqNullSafe(F.lit(name)), k).otherwise(queue)
    earlier = Window.partitionBy("queue").orderBy("part", "source").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_part.withColumn("queue", queue).select(
        "part", F.col("source").alias("from_source"), "queue",
        F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("queue_start"),
    )
    starts = stage(starts, "packing-starts")
    placed = encoded.join(
        starts, (encoded["part"] == starts["part"]) & encoded["source"].eqNullSafe(starts["from_source"])
    ).select("doc_id", "n_tokens", "ids", "queue", (F.col("queue_start") + F.col("source_start")).alias("start"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for (queue, _), docs in batch.groupby(["queue", batch["n_tokens"].cumsum() // FRAME_TOKENS]):
                n = docs["n_tokens"].to_numpy()
                doc, first, length, at = robin.pieces(queue, docs["start"].to_numpy(), n, size)
                ids = docs["ids"].tolist()
                yield pd.DataFrame({
                    "doc_id": docs["doc_id"].astype("Int64").array[doc],
                    "start": first,
                    "length": length,
                    "ids": [ids[d][a:b] for d, a, b in zip(doc.tolist(), (4 * first).tolist(), (4 * (first + length)).tolist())],
                    "doc_tokens": n[doc],
                    "sequence_id": at // size,
                    "offset": at % size,
                })

    return placed.mapInPandas(cut, PIECES)


def _shares(names: list, lengths: list[int], weights: Mapping[str | None, float] | None) -> list[float]:
    if weights is None:
        return [n / sum(lengths) for n in lengths]
    least = max(weights.values()) / 1000
    return [max(weights.get(name, 0), least) for name in names]


def _encode(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids, and how many ids of its source come before it in the same task."""

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = ByteEncoder(tokenizer), TaskContext.get().partitionId()
        end, sent = np.array([end_id], dtype="<u4").tobytes(), {}
        for batch in batches:
            batch["ids"] = [ids + end for ids in encoder.encode_all(batch.pop("text"))]
            batch["n_tokens"] = batch["ids"].map(len) // 4
            starts = []
            for source, n in zip(batch["source"], batch["n_tokens"]):
                starts.append(sent.get(source, 0))
                sent[source] = starts[-1] + n
            batch["source_start"], batch["part"] = starts, part
            yield batch.astype({"doc_id": "Int64"})

    columns = documents.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.col("text").cast("string"))
    return columns.mapInPandas(
        encode, "doc_id long, source string, ids binary, n_tokens long, source_start long, part int"
    )

"""Exact removal of passages that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere
else. Comparing all strings of a corpus would take a row for every byte; three
steps leave few to compare:

1. Each string is filed under the gram of 40 bytes in it with the smallest
   hash, which equal strings share. Neighbouring strings mostly share it too,
   so a document has one row for some 80 strings. A gram found once has no
   repeats; spans around a gram that are equal throughout repeat as a whole.
2. What is left lies around the ends of repeated passages. It is filed again,
   under grams of 160 bytes.
3. Strings around an equal gram are told apart by the few bytes beside it. A
   suffix array over these puts equal strings next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.staging import stage
from eventlake.llm.suffix_array import suffix_array

LENGTH = 200
COARSE = 40
FINE = 160
# Texts are hashed in stretches of so many bytes.
STRETCH = 1 << 20
# A larger group of strings around one gram is compared by hashes instead, spread over the cluster.
GROUP_ROWS = 4000

# Bytes that UTF-8 never uses.
GRAM, END = b"\xff", b"\xfe"


class SubstringHash:
    """64-bit hashes of any substrings of a text, by differences of prefix sums."""

    def __init__(self, seed: int):
        random = np.random.default_rng(seed)
        self._codes = random.integers(1, 2**63, 256, dtype=np.uint64)
        self._base = int(random.integers(1, 2**62)) * 2 + 1
        self._up = self._down = np.ones(1, dtype=np.uint64)

    def read(self, text: np.ndarray) -> None:
        if len(text) >= len(self._up):
            size = 2 * len(text) + 2
            bases = (self._base, pow(self._base, -1, 2**64))
            self._up, self._down = (np.multiply.accumulate(np.array([1] + [b] * (size - 1), dtype=np.uint64)) for b in bases)
        self._sums = np.zeros(len(text) + 1, dtype=np.uint64)
        np.cumsum(self._codes[text] * self._up[: len(text)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        value = (value ^ (value >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
        return value ^ (value >> np.uint64(29))


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(hashes) - width + 1
    blocks = np.full(-(-len(hashes) // width) * width, 2**64 - 1, dtype=np.uint64)
    blocks[: len(hashes)] = hashes
    blocks = blocks.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def _file(text: np.ndarray, hasher: SubstringHash, gram: int, length: int) -> tuple[np.ndarray, ...]:
    """File all strings of ``length`` bytes under a gram: its hash, and the first and last string of each run.

    Also returns the hashes of all grams.
    """
    hasher.read(text)
    at = np.arange(len(text) - gram + 1)
    hashes = hasher.of(at, at + gram)
    width = length - gram + 1
    smallest = _smallest(hashes, width)
    moved = (smallest[1:] != smallest[:-1]) | (hashes[: len(smallest) - 1] == smallest[:-1])
    first = np.concatenate([[0], np.flatnonzero(moved) + 1])
    last = np.append(first[1:], len(smallest)) - 1
    return smallest[first], first, last, hashes


def _places(hashes: np.ndarray, gram: np.ndarray, last: np.ndarray, width: int) -> np.ndarray:
    """Where the gram of each run is: all strings of a run hold it, so it is the first such gram in the last one."""
    places = [np.zeros(0, dtype=np.int64)]
    for k in range(0, len(gram), 1 << 14):
        starts = last[k : k + (1 << 14)]
        inside = hashes[starts[:, None] + np.arange(width)] == gram[k : k + (1 << 14), None]
        places.append(starts + inside.argmax(axis=1))
    return np.concatenate(places)


def _stretches(text: np.ndarray, length: int) -> Iterator[tuple[int, np.ndarray]]:
    """Parts of a text that together hold each of its strings once."""
    for at in range(0, len(text) - length + 1, STRETCH):
        yield at, text[at : at + STRETCH + length - 1]


def _merged(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First row and length of each run of rows that are equal in all columns, as periodic texts have them."""
    new = np.ones(len(columns[0]), dtype=bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(new)))


def _coarse_rows(texts: DataFrame, length: int) -> DataFrame:
    """Runs of strings under 40-byte grams: ``gram``, hash of the whole ``span``, ``first`` and ``last`` start."""

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        grams, spans = SubstringHash(1), SubstringHash(2)
        for batch in batches:
            out = []
            for key, text in zip(batch["text_key"], batch["text"]):
                for at, part in _stretches(np.frombuffer(text.encode(), dtype=np.uint8), length):
                    gram, first, last, _ = _file(part, grams, COARSE, length)
                    spans.read(part)
                    span = spans.of(first, last + length)
                    head, times = _merged(gram, span)
                    out.append((
                        np.full(len(head), key), gram[head].view(np.int64), span[head].view(np.int64),
                        at + first[head], at + last[head + times - 1], times,
                    ))
            if out:
                yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*out)))))

    columns = ["text_key", "gram", "span", "first", "last", "times"]
    return texts.select("text_key", "text").mapInPandas(
        rows, "text_key long, gram long, span long, first int, last int, times int"
    )


def _fine_rows(packed: DataFrame, open_: DataFrame, length: int) -> DataFrame:
    """Runs of the open strings under 160-byte grams, with the bytes ``left`` and ``right`` of the gram."""
    ranges = open_.groupBy("text_key").agg(F.collect_list(F.struct("first", "last")).alias("open"))

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        grams = SubstringHash(3)
        for batch in batches:
            out = []
            for key, data, opened in zip(batch["text_key"], batch["packed"], batch["open"]):
                text = zstandard.decompress(data)
                edges = np.zeros(len(text) + 2, dtype=np.int32)
                for r in opened:
                    edges[r["first"]] += 1
                    edges[r["last"] + 1] -= 1
                wanted = np.concatenate([[0], np.cumsum(np.cumsum(edges) > 0)])
                for at, part in _stretches(np.frombuffer(text, dtype=np.uint8), length):
                    gram, first, last, hashes = _file(part, grams, FINE, length)
                    open_runs = wanted[at + last + 1] > wanted[at + first]
                    gram, first, last = gram[open_runs], first[open_runs], last[open_runs]
                    place = _places(hashes, gram, last, length - FINE + 1)
                    runs = (gram.view(np.int64), at + first, at + place, at + last)
                    for g, a, p, b in zip(*(x.tolist() for x in runs)):
                        row = (g, text[a:p], text[p + FINE : b + length])
                        if out and out[-1][0] == key and out[-1][1:4] == row:
                            out[-1] = (*out[-1][:5], b, out[-1][6] + 1)
                        else:
                            out.append((key, *row, a, b, 1))
            yield pd.DataFrame(out, columns=["text_key", "gram", "left", "right", "first", "last", "times"])

    joined = packed.select("text_key", "packed").distinct().join(ranges, "text_key")
    return joined.mapInPandas(
        rows, "text_key long, gram long, left binary, right binary, first int, last int, times int"
    )


def _repeated_starts(sides: list[tuple[bytes, bytes]], length: int) -> list[list[int]]:
    """For each left and right side of one gram, where a string starts that another pair holds too."""
    room = length - FINE + 1  # a string's bytes beside the gram, and one for the gram
    text = b"".join(left + GRAM + right + END for left, right in sides)
    owner = np.repeat(np.arange(len(sides)), [len(a) + len(b) + 2 for a, b in sides])
    begin = np.cumsum([0] + [len(a) + len(b) + 2 for a, b in sides]).tolist()
    found: list[set[int]] = [set() for _ in sides]
    order = [s for s in suffix_array(text) if s - begin[owner[s]] <= begin[owner[s] + 1] - begin[owner[s]] - 1 - room]
    for a, b in zip(order, order[1:]):
        if text[a : a + room] == text[b : b + room]:
            for s in (a, b):
                found[owner[s]].add(s - begin[owner[s]])
    return [sorted(f) for f in found]


def _compare(rows: DataFrame, length: int) -> DataFrame:
    """The repeated strings among those that share a gram: ``text_key``, ``first`` and ``last`` start."""

    def compare(group: Iterator[tuple]) -> Iterator[tuple[int, int, int]]:
        by_sides: dict = {}
        for _, key, left, right, first, last, times in group:
            by_sides.setdefault((left, right), []).append((key, first, last, times))
        starts = _repeated_starts(list(by_sides), length) if len(by_sides) > 1 else [[]]
        for members, repeated in zip(by_sides.values(), starts):
            if len(members) > 1 or members[0][3] > 1:
                yield from ((key, first, last) for key, first, last, _ in members)
            else:
                key, first = members[0][:2]
                for _, run in groupby(enumerate(repeated), lambda x: x[1] - x[0]):
                    run = [s for _, s in run]
                    yield key, first + run[0], first + run[-1]

    def stream(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            going_on = rest["gram"] == rest["gram"].iloc[-1]
            yield results(rest[~going_on])
            rest = rest[going_on]
        if rest is not None:
            yield results(rest)

    def results(rows: pd.DataFrame) -> pd.DataFrame:
        again = rows["gram"].duplicated(keep=False) | (rows["times"] > 1)
        plain = zip(*(rows.loc[again, c].tolist() for c in columns))
        found = [x for _, group in groupby(plain, lambda row: row[0]) for x in compare(group)]
        return pd.DataFrame(found, columns=["text_key", "first", "last"])

    columns = ["gram", "text_key", "left", "right", "first", "last", "times"]
    return rows.select(columns).repartition("gram").sortWithinPartitions("gram").mapInPandas(
        stream, "text_key long, first int, last int"
    )


def _compare_hashes(rows: DataFrame, length: int) -> DataFrame:
    """The same as ``_compare`` for grams with very many strings: one row for each string, counted by hash."""
    beside = length - FINE
    string = F.xxhash64(
        F.expr("substring(left, at + 1)"), F.expr(f"substring(right, 1, {beside} - length(left) + at)"), F.lit(1)
    )
    each = rows.withColumn("at", F.explode(F.expr(f"sequence(0, length(left) + length(right) - {beside})")))
    each = each.select("gram", string.alias("string"), "text_key", (F.col("first") + F.col("at")).alias("first"), "times")
    counts = each.groupBy("gram", "string").agg(F.sum("times").alias("n")).filter("n > 1")
    single = each.join(counts, ["gram", "string"], "left_semi").select("text_key", "first", F.col("first").alias("last"))
    return single.union(rows.filter("times > 1").select("text_key", "first", "last"))


def find_repeats(texts: DataFrame, length: int = LENGTH) -> DataFrame:
    """Starts of strings of ``length`` bytes that occur again: ranges ``first`` to ``last`` for each ``text_key``."""
    runs = stage(_coarse_rows(texts, length), "repeats-runs")
    grams = runs.groupBy("gram").agg(F.sum("times").alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
    again = grams.filter("n > 1").select("gram", (F.col("low") != F.col("high")).alias("mixed"))
    shared = stage(runs.join(again, "gram"), "repeats-coarse")
    whole = shared.filter("NOT mixed").select("text_key", "first", "last")

    # Among different spans around one gram, equal ones repeat as a whole, and one of them stands for all.
    mixed = shared.filter("mixed")
    spans = mixed.groupBy("gram", "span").agg(
        F.sum("times").alias("n"), F.min(F.struct("text_key", "first")).alias("example")
    )
    mixed = stage(mixed.join(spans, ["gram", "span"]), "repeats-mixed")
    equal = mixed.filter("n > 1").select("text_key", "first", "last")
    open_ = mixed.filter("n = 1 OR example = struct(text_key, first)").select("text_key", "first", "last")

    packed = texts.select("text_key", _pack(F.col("text")).alias("packed"))
    fine = stage(_fine_rows(packed, open_, length), "repeats-fine")
    large = stage(fine.groupBy("gram").count().filter(F.col("count") > GROUP_ROWS).select("gram"), "repeats-large")
    compared = _compare(fine.join(large, "gram", "left_anti"), length)
    return whole.union(equal).union(compared).union(_compare_hashes(fine.join(large, "gram", "left_semi"), length))


def _pack(text):
    """Compressed UTF-8 bytes: texts are moved twice, and take half the room this way."""

    def pack(texts: pd.Series) -> pd.Series:
        import zstandard

        compressor = zstandard.ZstdCompressor(level=3)
        return texts.map(lambda t: compressor.compress(t.encode()))

    return F.pandas_udf(pack, "binary")(text)


def remove_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts anywhere else.

    Texts are UTF-8 bytes, and strings never cross documents; overlapping
    repeats count, within a document too, and all are judged on the input.
    Returns ``doc_id``, ``kept`` (the remaining bytes), ``n_bytes``,
    ``n_removed`` and ``n_spans`` (stretches removed), one row per document.
    Null texts are empty; repeated rows are copies of each other; other columns
    are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = documents.select(F.xxhash64("doc_id", text).alias("text_key"), F.col("doc_id").cast("long"), text.alias("text"))
    found = stage(find_repeats(texts, length), "repeats-found")
    ranges = found.groupBy("text_key").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import zstandard

        for batch in batches:
            out = []
            for data, ranges in zip(batch["packed"], batch["ranges"]):
                text = np.frombuffer(zstandard.decompress(data), dtype=np.uint8)
                edges = np.zeros(len(text) + 1, dtype=np.int32)
                for r in ranges if ranges is not None else ():
                    edges[r["first"]] += 1
                    edges[r["last"] + length] -= 1
                removed = np.cumsum(edges)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(removed, prepend=False) & removed))
                out.append((text[~removed].tobytes(), len(text), int(removed.sum()), spans))
            result = pd.DataFrame(out, columns=["kept", "n_bytes", "n_removed", "n_spans"])
            yield result.assign(doc_id=batch["doc_id"].astype("Int64").to_numpy())

    packed = texts.select("text_key", "doc_id", _pack(F.col("text")).alias("packed"))
    return packed.join(ranges, "text_key", "left").mapInPandas(
        cut, "kept binary, n_bytes long, n_removed long, n_spans long, doc_id long"
    )

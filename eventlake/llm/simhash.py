"""Near-duplicate texts by SimHash fingerprints.

Fingerprints that differ in few bits are found by multi-index hashing. Their 64
bits are cut into segments; two fingerprints within the distance must come
close in at least one of them. So each fingerprint is filed in one table per
segment, also under every value in a small Hamming ball around its own, and
only fingerprints that meet in a bucket are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.components import connected_components
from eventlake.llm.staging import stage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
BITS = 64
SEGMENTS = 3


def fingerprint(text: str | None, words_each: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit integer.

    A-Z are lower-cased, words end at ASCII white space. A text with fewer
    words is one shingle; one without words has fingerprint 0.
    """
    import xxhash

    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts, ends[words_each - 1 :] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """The documents with their ``fingerprint`` (bigint) in place of ``text``."""
    simhash = F.pandas_udf(lambda texts: texts.map(lambda t: fingerprint(t, words_each)).astype("int64"), "long")
    return documents.withColumn("fingerprint", simhash(F.col("text").cast("string"))).drop("text")


def _segments(max_bits: int) -> list[tuple[int, int, int]]:
    """First bit, width and ball radius of each segment; the radii leave no pair within ``max_bits`` unmet."""
    edges = [round(k * BITS / SEGMENTS) for k in range(SEGMENTS + 1)]
    spare = max(max_bits + 1 - SEGMENTS, 0)
    radii = [(spare + SEGMENTS - 1 - k) // SEGMENTS for k in range(SEGMENTS)]
    return [(a, b - a, r) for a, b, r in zip(edges, edges[1:], radii)]


def link_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Link distinct fingerprints that differ in at most ``max_bits`` bits.

    Each bucket gives a spanning forest of its links, not every pair: two
    fingerprints are connected by the result exactly if a chain of such links
    connects them, and a dense group adds one row per member. Returns ``a, b``.
    """
    value, buckets = F.col("fingerprint"), []
    segments = _segments(max_bits)
    for table, (first, width, radius) in enumerate(segments):
        segment = F.shiftrightunsigned(value, first).bitwiseAND((1 << width) - 1)
        for flips in range(radius + 1):
            for bits in combinations(range(width), flips):
                changed = segment.bitwiseXOR(F.lit(sum(1 << b for b in bits)).cast("long"))
                buckets.append(changed + F.lit(table << 32).cast("long"))
    filed = distinct.select("fingerprint", F.explode(F.array(*buckets)).alias("bucket"))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, values = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        for batch in batches:
            keys = np.concatenate([keys, batch["bucket"].to_numpy()])
            values = np.concatenate([values, batch["fingerprint"].to_numpy().view(np.uint64)])
            whole = np.searchsorted(keys, keys[-1])  # the last bucket may go on in the next batch
            yield _links(keys[:whole], values[:whole], segments, max_bits)
            keys, values = keys[whole:], values[whole:]
        yield _links(keys, values, segments, max_bits)

    return filed.repartition("bucket").sortWithinPartitions("bucket").mapInPandas(link, "a long, b long").distinct()


def _links(keys: np.ndarray, values: np.ndarray, segments: list, max_bits: int) -> pd.DataFrame:
    """The links within each bucket of rows sorted by bucket."""
    first, width, _ = (np.array(x, dtype=np.uint64)[keys >> 32] for x in zip(*segments))
    own = ((values >> first) & ((np.uint64(1) << width) - np.uint64(1))) == (keys & 0xFFFFFFFF).astype(np.uint64)
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    ends = np.append(starts[1:], len(keys))
    linkable = (ends - starts > 1) & (np.add.reduceat(own, starts) > 0) if len(keys) else []
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for start, end in zip(starts[linkable].tolist(), ends[linkable].tolist()):
        found += _forest(values[start:end], own[start:end], max_bits)
    a, b = (np.concatenate(x) if found else np.zeros(0, dtype=np.uint64) for x in (zip(*found) if found else ([], [])))
    return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})


def _forest(values: np.ndarray, own: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Search one bucket breadth-first; each fingerprint is reached once.

    Fingerprints filed only by a ball are compared with the bucket's own ones.
    """
    links = []
    order = np.argsort(~own, kind="stable")
    values, n_own = values[order], int(own.sum())
    left = np.arange(len(values))
    while len(left) and left[0] < n_own:
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            node = reached.pop()
            among = left if node < n_own else left[: np.searchsorted(left, n_own)]
            near = np.bitwise_count(values[among] ^ values[node]) <= max_bits
            if near.any():
                new = among[near]
                links.append((np.full(len(new), values[node]), values[new]))
                reached.extend(new.tolist())
                left = np.setdiff1d(left, new, assume_unique=True)
    return links


def near_duplicates(documents: DataFrame, words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    One row per document: ``doc_id``, ``fingerprint`` (bigint), ``component``
    (the group's smallest fingerprint) and ``component_id``, the smallest
    ``doc_id`` in reach. Null and blank texts have fingerprint 0 and group like
    others; ``component_id`` is null only where no member has an id; equal rows
    give equal rows; other columns are ignored.
    """
    docs = stage(fingerprints(documents.select("doc_id", "text"), words_each), "fingerprints")
    distinct = stage(docs.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "distinct-fingerprints")
    labels = connected_components(link_fingerprints(distinct.select("fingerprint"), max_bits))
    labelled = distinct.join(labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "doc_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = stage(labelled.drop("doc_id").join(smallest, "component"), "fingerprint-groups")
    return docs.join(groups, "fingerprint").select("doc_id", "fingerprint", "component", "component_id")


def drop_near_duplicates(documents: DataFrame, words_each: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group, the one with the smallest ``doc_id``, with all its columns.

    Of several rows that share this id, or lack one, any one stays.
    """
    groups = stage(near_duplicates(documents, words_each, max_bits), "near-duplicates")
    first = F.col("doc_id").eqNullSafe(F.col("component_id"))
    shared = stage(groups.filter(first).groupBy("doc_id").count().filter("count > 1 OR doc_id IS NULL"), "shared-ids")
    kept = groups.filter(first).join(shared, "doc_id", "left_anti").filter("doc_id IS NOT NULL").select("doc_id")
    whole = documents.join(kept, "doc_id", "left_semi")

    # Rows that an id can't tell apart are told apart by their fingerprint.
    rows = documents.select("doc_id", "text", F.struct("*").alias("row"))
    rows = rows.join(shared, rows["doc_id"].eqNullSafe(shared["doc_id"]), "left_semi")
    component = groups.filter(first).select("fingerprint", "component").distinct()
    one = fingerprints(rows, words_each).join(component, "fingerprint").dropDuplicates(["component"])
    return whole.select(documents.columns).unionByName(one.select("row.*"))

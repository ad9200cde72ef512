"""Language identification by nearest centroid.

A text is a TF-IDF vector of its letter n-grams, hashed to a fixed number of
dimensions, centred and scaled to length one: a text that shares nothing with a
language has a cosine near 0, however many dimensions it fills. Each language has several centroids, so
that styles within a language do not blur into one; a text gets the language
of the centroid with the highest cosine, or is rejected if even that is too far
for a text of its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = 2048
CENTROIDS = 4
# Labelled rows of each language that the classifier is fitted on.
SAMPLE_ROWS = 1000
# A text is rejected if its cosine is below this share of what nearly all learned texts of its length reach.
REJECT_BELOW = 0.5
# Learned texts are cut to these numbers of bytes to see what cosine a text of that length reaches.
CUTS = (4, 16, 64, 256, 1024, 4096)
UNDETERMINED = "und"

_BREAKS = re.compile(r"[\W\d_]+")


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Hashed counts of the byte 1- to 4-grams within a text's lower-cased words; None without a letter."""
    words = _BREAKS.sub(" ", (text or "").lower()).strip()
    if not any(map(str.isalpha, words[:64])) and not any(map(str.isalpha, words)):
        return None
    codes = np.frombuffer(f" {words} ".encode(), dtype=np.uint8).astype(np.uint32)
    counts = np.zeros(DIMENSIONS)
    gram = np.zeros(len(codes), dtype=np.uint32)
    for size in range(1, 5):
        if len(codes) < size:
            break
        gram = gram[: len(codes) - size + 1] * np.uint32(256) + codes[size - 1 :]
        counts += np.bincount((gram * np.uint32(2654435761)) >> np.uint32(21), minlength=DIMENSIONS)
    return counts


@dataclass
class LanguageModel:
    """Inverse document frequencies, and the centroids with their languages and least cosines at each of ``CUTS``."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    reach: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether the text is rejected as too far from all."""
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = self.centroids @ _unit(counts, self.idf)
        best = int(np.argmax(cosines))
        score = float(np.clip(cosines[best], 0, 1))
        # A byte starts four n-grams.
        least = np.interp(np.log(counts.sum() / 4), np.log(CUTS), self.reach[best])
        return self.languages[best], score, bool(score < least)


def _unit(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    vector = np.log1p(counts) * idf
    vector -= vector.mean()
    return vector / max(np.linalg.norm(vector), 1e-12)


def _cuts(text: str | None) -> Iterator[tuple[int, np.ndarray]]:
    """N-gram counts of a text (as cut 0) and of its beginnings of ``CUTS`` bytes."""
    whole = ngram_counts(text)
    if whole is None:
        return
    yield 0, whole
    start = text[: CUTS[-1]].encode()
    for cut in CUTS:
        if len(start) >= cut:
            counts = ngram_counts(start[:cut].decode(errors="ignore"))
            if counts is not None:
                yield cut, counts


def _cluster(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centroids by spherical k-means from the vectors furthest apart."""
    chosen = [vectors.mean(axis=0)]
    for _ in range(min(k, len(vectors)) - 1):
        chosen.append(vectors[np.argmin(np.max(vectors @ np.array(chosen).T, axis=1))])
    centroids = np.array(chosen)
    for _ in range(10):
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        centroids = np.array([vectors[nearest == c].mean(axis=0) for c in np.unique(nearest)])
    return centroids / np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)


def fit_languages(
    labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, centroids: int = CENTROIDS, reject_below: float = REJECT_BELOW
) -> LanguageModel:
    """Learn from ``doc_id, text, lang``; rows without a language or a letter teach nothing.

    At most ``sample_rows`` rows of each language are used, picked by a hash of
    their id, so the model does not depend on partitioning.
    """
    ids = labelled.filter("lang IS NOT NULL").select("doc_id", "lang", F.xxhash64("doc_id").alias("hash"))
    # First within shares of a language, so that a common one doesn't meet in one task.
    for part in (["lang", F.pmod(F.xxhash64("hash"), F.lit(64))], ["lang"]):
        rank = Window.partitionBy(*part).orderBy("hash", "doc_id")
        ids = ids.withColumn("rank", F.row_number().over(rank)).filter(F.col("rank") <= sample_rows).drop("rank")
    ids = ids.select("doc_id", "lang")
    sample = labelled.select("doc_id", "lang", "text").join(ids, ["doc_id", "lang"], "left_semi")

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [
                (lang, cut, counts.astype("<f4").tobytes())
                for lang, text in zip(batch["lang"], batch["text"]) for cut, counts in _cuts(text)
            ]
            yield pd.DataFrame(found, columns=["lang", "cut", "counts"])

    counted = sample.mapInPandas(vectors, "lang string, cut int, counts binary").persist()

    def document_frequency(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros(DIMENSIONS), 0
        for batch in batches:
            total += sum((np.frombuffer(c, "<f4") > 0 for c in batch["counts"]), np.zeros(DIMENSIONS))
            n += len(batch)
        yield pd.DataFrame({"df": [total.tobytes()], "n": [n]})

    parts = counted.filter("cut = 0").coalesce(8).mapInPandas(document_frequency, "df binary, n long").collect()  # one vector from each task
    frequency = sum((np.frombuffer(r["df"]) for r in parts), np.zeros(DIMENSIONS))
    idf = np.log((1 + sum(r["n"] for r in parts)) / (1 + frequency)) + 1

    def cluster(rows: pd.DataFrame) -> pd.DataFrame:
        def units(cut: int) -> np.ndarray:
            counts = rows["counts"][rows["cut"] == cut]
            return np.array([_unit(np.frombuffer(c, "<f4"), idf) for c in counts]).reshape(-1, DIMENSIONS)

        found = _cluster(units(0), centroids)
        reach = [0.0]
        for cut in CUTS:
            cosines = np.max(units(cut) @ found.T, axis=1)
            # Where no learned text is as long, the last length holds.
            reach.append(float(np.quantile(cosines, 0.05)) if len(cosines) else reach[-1])
        return pd.DataFrame({
            "lang": rows["lang"].iloc[0], "centroid": [c.tobytes() for c in found], "reach": [reach[1:]] * len(found)
        })

    learned = counted.groupBy("lang").applyInPandas(cluster, "lang string, centroid binary, reach array<double>")
    learned = learned.orderBy("lang", "centroid").collect()  # a few for each language
    counted.unpersist()
    return LanguageModel(
        idf,
        np.array([np.frombuffer(r["centroid"]) for r in learned]).reshape(-1, DIMENSIONS),
        [r["lang"] for r in learned],
        np.array([r["reach"] for r in learned]).reshape(-1, len(CUTS)) * reject_below,
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``prediction``: a struct of ``lang``, ``score`` (0 to 1) and ``rejected``.

    Null texts and texts without a letter are undetermined and rejected. Every row stays.
    """

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(model.predict, texts), columns=["lang", "score", "rejected"])

    udf = F.pandas_udf(predict, "lang string, score double, rejected boolean")
    return documents.withColumn("prediction", udf(F.col("text").cast("string")))

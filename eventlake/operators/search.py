"""Keyword search over a stored index of the normalized corpus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.text import filter_lemmas

LIMIT = 10


def search_terms(texts: Sequence[str], index: DataFrame, stop_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """``search, term``: the distinct lemmas of each search text, numbered from 1."""
    searches = index.sparkSession.createDataFrame(list(enumerate(texts, 1)), "doc_id int, text string")
    lemmas = filter_lemmas(searches, stop_words, lexicon)
    return lemmas.select(F.col("doc_id").alias("search"), F.explode(F.array_distinct("lemmas")).alias("term"))


def search_corpus(terms: DataFrame, index: DataFrame, limit: int = LIMIT) -> DataFrame:
    """``search, rank, doc_id, score``: the documents that fit each search best.

    ``index`` is a stored keyword index. A score is the sum of a document's
    weights for the search's terms, divided by the length of the vector of all
    its weights. Equal scores go by ``doc_id``; documents with score 0 are left out.
    """
    hits = index.join(F.broadcast(terms), "term")  # as many terms as the search texts have words
    found = hits.groupBy("search", "doc_id").agg(F.sum("weight").alias("weight")).filter("weight > 0")
    # Only the documents found need their length.
    lengths = index.join(found.select("doc_id").distinct(), "doc_id", "left_semi").groupBy("doc_id").agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")
    )
    scored = found.join(lengths, "doc_id").select("search", "doc_id", F.round(F.col("weight") / F.col("length"), 9).alias("score"))
    best = Window.partitionBy("search").orderBy(F.desc("score"), "doc_id")
    ranked = scored.filter("score > 0").withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= limit)
    return ranked.select("search", "rank", "doc_id", "score")

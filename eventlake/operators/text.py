"""Corpus normalization over a ``(doc_id, text)`` table.

The steps, in order: lower-case, split into tokens, keep all-letter tokens,
drop stop words, replace each token by its lemma, drop lemmas that are stop
words or one letter long, join with single spaces. Token order and repeats
are kept, and every document gives exactly one row: null text stays null, and
a document with no surviving token gives ``""``.

Plan: documents are hash-partitioned by ``doc_id`` once, which also removes
repeated rows. Letter tokens are then exploded with their positions, joined to
the stop words and the lexicon, and regrouped per document. Where Spark finds
these two small enough to broadcast, the exploded rows never leave their
partition, and the regroup needs no second shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import letter_tokens, lowercase, tokenize
from eventlake.storage import run_folder

# Text that one task splits into tokens, whose rows take many times its memory.
TASK_BYTES = 4_000_000


def distinct_docs(corpus: DataFrame, column: str = "text", partitions: int | None = None) -> DataFrame:
    """One row per ``doc_id``, hash-partitioned by ``doc_id`` (repeated rows are copies)."""
    docs = corpus.select("doc_id", column)
    return (docs.repartition(partitions, "doc_id") if partitions else docs.repartition("doc_id")).distinct()


def lowercase_docs(corpus: DataFrame, column: str = "text") -> DataFrame:
    return distinct_docs(corpus, column).select("doc_id", lowercase(F.col(column)).alias("lowered"))


def token_docs(corpus: DataFrame, column: str = "text") -> DataFrame:
    return distinct_docs(corpus, column).select("doc_id", tokenize(lowercase(F.col(column))).alias("tokens"))


def letter_token_docs(corpus: DataFrame, column: str = "text") -> DataFrame:
    tokens = letter_tokens(tokenize(lowercase(F.col(column))))
    return distinct_docs(corpus, column).select("doc_id", tokens.alias("tokens"))


def _token_rows(
    corpus: DataFrame, column: str, stop_words: DataFrame, lexicon: DataFrame | None = None, partitions: int | None = None
) -> DataFrame:
    """One row per letter token (or one per document without any), with its lemma and what stop words say of both."""
    rows = distinct_docs(corpus, column, partitions).select(
        "doc_id",
        F.col(column).isNull().alias("__null_text"),
        F.posexplode_outer(letter_tokens(tokenize(lowercase(F.col(column))))).alias("pos", "token"),
    )
    rows = rows.join(stop_words.select(F.col("word").alias("token"), F.lit(True).alias("is_stop")), "token", "left")
    rows = rows.withColumn("kept", F.col("token").isNotNull() & F.col("is_stop").isNull())
    if lexicon is None:
        return rows
    rows = rows.join(lexicon.select(F.col("form").alias("token"), F.col("lemma").alias("listed")), "token", "left")
    rows = rows.withColumn("lemma", F.coalesce("listed", "token"))
    lemma_stops = stop_words.select(F.col("word").alias("lemma"), F.lit(True).alias("lemma_is_stop"))
    return rows.join(lemma_stops, "lemma", "left").withColumn(
        "lemma_kept", F.col("kept") & F.col("lemma_is_stop").isNull() & (F.length("lemma") > 1)
    )


def _regroup(rows: DataFrame, keep: Column, value: Column, out: str) -> DataFrame:
    """Reassemble per-document lists in token order; a null text stays null."""
    picked = F.collect_list(F.when(keep, F.struct(F.col("pos"), value.alias("v"))))
    grouped = rows.groupBy("doc_id").agg(F.first("__null_text").alias("__null_text"), picked.alias("__items"))
    ordered = F.transform(F.array_sort(F.col("__items")), lambda x: x["v"])
    return grouped.select("doc_id", F.when(~F.col("__null_text"), ordered).alias(out))


def remove_stopwords(corpus: DataFrame, stop_words: DataFrame, column: str = "text") -> DataFrame:
    """``doc_id, tokens``: letter tokens that are not stop words."""
    rows = _token_rows(corpus, column, stop_words)
    return _regroup(rows, F.col("kept"), F.col("token"), "tokens")


def lemmatize(corpus: DataFrame, stop_words: DataFrame, lexicon: DataFrame, column: str = "text") -> DataFrame:
    """``doc_id, lemmas``: the lemma of each remaining token (a form not in the lexicon is its own lemma)."""
    rows = _token_rows(corpus, column, stop_words, lexicon)
    return _regroup(rows, F.col("kept"), F.col("lemma"), "lemmas")


def filter_lemmas(
    corpus: DataFrame, stop_words: DataFrame, lexicon: DataFrame, column: str = "text", partitions: int | None = None
) -> DataFrame:
    """``doc_id, lemmas``: lemmas that are neither stop words nor one letter long.

    ``partitions`` is the number of tasks that share the documents; by default Spark chooses it by their compressed size.
    """
    rows = _token_rows(corpus, column, stop_words, lexicon, partitions)
    return _regroup(rows, F.col("lemma_kept"), F.col("lemma"), "lemmas")


def normalize_corpus(
    corpus: DataFrame, stop_words: DataFrame, lexicon: DataFrame, column: str = "text", out: str = "normalized"
) -> DataFrame:
    """``doc_id, <out>``: the surviving lemmas joined with single spaces."""
    lemmas = filter_lemmas(corpus, stop_words, lexicon, column)
    return lemmas.select("doc_id", F.array_join("lemmas", " ").alias(out))


def keyword_index(corpus: DataFrame, stop_words: DataFrame, lexicon: DataFrame, column: str = "text") -> DataFrame:
    """``doc_id, term, tf, df, weight``: one row per document and distinct lemma in it.

    ``tf`` counts the term in the document, ``df`` the documents that hold it;
    ``weight`` is ``tf * ln((N + 1) / (df + 1))`` for ``N`` documents with a text.
    """
    # Compressed sizes would give a task more text than it can hold as tokens.
    texts = corpus.filter(F.col(column).isNotNull()).groupBy("doc_id").agg(F.max(F.octet_length(column)).alias("size"))
    n_docs, size = texts.agg(F.count("*"), F.sum("size")).first()
    partitions = max(-(-(size or 0) // TASK_BYTES), corpus.sparkSession.sparkContext.defaultParallelism)
    lemmas = filter_lemmas(corpus, stop_words, lexicon, column, partitions)
    terms = lemmas.select("doc_id", F.explode("lemmas").alias("term")).groupBy("doc_id", "term").agg(F.count("*").alias("tf"))
    # Stored, since they are read twice: to count each term's documents, and to weigh it in them.
    path = run_folder(corpus.sparkSession, "index_terms")
    terms.write.parquet(path)
    terms = corpus.sparkSession.read.schema(terms.schema).parquet(path)
    holders = terms.groupBy("term").agg(F.count("*").alias("df"))
    weight = F.col("tf") * F.ln(F.lit(n_docs + 1) / (F.col("df") + 1))
    return terms.join(holders, "term").select("doc_id", "term", "tf", "df", weight.alias("weight"))

"""Corpus jobs: the normalization steps, one query per step."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from eventlake import storage
from eventlake.operators import embed, search
from eventlake.operators import text as ops
from eventlake.sources.tables import read_table

CORPUS = "corpus_docs"
STOP_WORDS = "stop_words"
LEXICON = "lemma_lexicon"
SEARCHES = ("Running streams", "Which tickets were reported?", "broken kitchen windows", "the café")


def _corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CORPUS)


def text_lowercase(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lowercase_docs(_corpus(spark, data_dir))


def text_tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.token_docs(_corpus(spark, data_dir))


def text_alpha_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.letter_token_docs(_corpus(spark, data_dir))


def text_remove_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.remove_stopwords(_corpus(spark, data_dir), read_table(spark, data_dir, STOP_WORDS))


def text_lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.lemmatize(
        _corpus(spark, data_dir), read_table(spark, data_dir, STOP_WORDS), read_table(spark, data_dir, LEXICON)
    )


def text_lemma_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.filter_lemmas(
        _corpus(spark, data_dir), read_table(spark, data_dir, STOP_WORDS), read_table(spark, data_dir, LEXICON)
    )


def normalize_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.normalize_corpus(
        _corpus(spark, data_dir), read_table(spark, data_dir, STOP_WORDS), read_table(spark, data_dir, LEXICON)
    )


def keyword_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyword search index of the normalized corpus."""
    stop_words, lexicon = (read_table(spark, data_dir, t) for t in (STOP_WORDS, LEXICON))
    return ops.keyword_index(_corpus(spark, data_dir), stop_words, lexicon)


def search_corpus(spark: SparkSession, data_dir: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """Store a keyword index of the corpus and return the ten documents that fit each search text best."""
    path = storage.run_folder(spark, "keyword_index")
    keyword_index(spark, data_dir).write.parquet(path)
    index = spark.read.parquet(path)
    terms = search.search_terms(searches, index, *(read_table(spark, data_dir, t) for t in (STOP_WORDS, LEXICON)))
    return search.search_corpus(terms, index)


def embed_corpus_stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed every document with the stand-in encoder, whose values carry no meaning."""
    return embed.embed_corpus(_corpus(spark, data_dir))

"""Sentence embeddings as distributed batch inference."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from pyspark import cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import lowercase, tokenize
from eventlake.operators.text import distinct_docs
from eventlake.schemas import EMBEDDING

# The functions below run on executors, which need not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DIMENSIONS = 384
Encoder = Callable[[np.ndarray], np.ndarray]


def make_stand_in_encoder() -> Encoder:
    """A stand-in for a sentence encoder: it counts words by hash, and its values carry no meaning.

    It shows that batches and rows stay aligned where no trained encoder is at
    hand. Takes texts whose tokens are separated by single spaces.
    """

    @lru_cache(maxsize=100_000)
    def bucket(token: str) -> int:
        return int(hashlib.md5(token.encode()).hexdigest()[:8], 16) % DIMENSIONS

    def encode(texts: np.ndarray) -> np.ndarray:
        vectors = np.zeros((len(texts), DIMENSIONS), dtype=np.float32)
        for vector, text in zip(vectors, texts):
            np.add.at(vector, [bucket(token) for token in (text or "").split(" ") if token], 1)
        return vectors

    return encode


def embed_corpus(
    corpus: DataFrame, make_encoder: Callable[[], Encoder] = make_stand_in_encoder, batch_size: int = 256, column: str = "text"
) -> DataFrame:
    """``doc_id, embedding``: each distinct document's lower-cased tokens, encoded ``batch_size`` texts at a time.

    ``make_encoder`` is called once in each worker, so that it can load a model
    there. Null texts give null.
    """
    encode = predict_batch_udf(make_encoder, return_type=EMBEDDING, batch_size=batch_size)
    tokens = F.array_join(tokenize(lowercase(F.col(column))), " ")
    docs = distinct_docs(corpus, column).select("doc_id", tokens.alias("tokens"))
    vectors = docs.withColumn("vector", encode(F.coalesce("tokens", F.lit(""))))
    return vectors.select("doc_id", F.when(F.col("tokens").isNotNull(), F.col("vector")).alias("embedding"))

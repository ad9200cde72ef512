"""Text expressions: UTF-8 payload text and the corpus tokenizer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word splitter for lower-cased English text: white space, dashes and
# ellipses, brackets, quotes and other symbols, commas and colons, a sentence
# final period (with closing quotes or brackets), and the clitics n't 's 'm 'd
# 'll 're 've. Java regular expression; \s is ASCII white space.
TOKEN_SPLIT = r"""\s+|--|\.{2,}|[;@#$%&?!*()\[\]{}<>"`]|[,:]|\.["')\]]*(?:\s|$)|(?:n't|'(?:s|m|d|ll|re|ve))\b"""

# A kept token is made wholly of ASCII letters.
LETTERS_ONLY = r"\A[a-z]+\z"


def utf8_text(binary: Column) -> Column:
    """Bytes read as UTF-8; each maximal invalid byte sequence becomes U+FFFD."""
    return F.make_valid_utf8(binary.cast("string"))


def lowercase(text: Column) -> Column:
    """Unicode default lower-casing, independent of locale.

    Plain ``lower`` follows the JVM's default locale (under a Turkish locale
    ``I`` becomes a dotless ``ı``); under the ``UNICODE`` collation it uses the
    root locale's full case mapping. The result is returned in the default
    collation so that splitting and joins work on it as on any string.
    """
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def tokenize(lowered: Column) -> Column:
    """Split at every separator match and drop empty pieces; order and repeats kept."""
    return F.array_remove(F.split(lowered, TOKEN_SPLIT, -1), "")


def letter_tokens(tokens: Column) -> Column:
    """Keep tokens made wholly of ASCII letters; others are dropped whole."""
    return F.filter(tokens, lambda t: t.rlike(LETTERS_ONLY))

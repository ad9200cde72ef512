"""Token ids of whole texts with a public tokenizer file.

Encoders return a text's ids as little-endian unsigned 32-bit integers. Paths
may hold environment variables, which are resolved where the encoder is made.
Strings of special tokens within a text are ordinary text; null is an empty text.
"""

from __future__ import annotations

import json
import os
import re
import string
import sys
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from types import ModuleType

import numpy as np

# White space; U+001C to U+001F are white space to Python, but not to the tokenizers.
WORD = re.compile(r"[\S\x1c-\x1f]+")
SEPARATORS = re.compile(r"[\x1c-\x1f]")

# How byte-level tokenizers split text before they merge bytes.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Punctuation that ends the letters before it; an apostrophe may belong to them.
PUNCTUATION = string.punctuation.replace("'", "")


def byte_characters() -> dict[int, str]:
    """How byte-level vocabularies write each byte: printable ones as themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + k) for k, b in enumerate(others)}


def load_tokenizer(path: str):
    """A tokenizer of the ``tokenizers`` library that treats strings of special tokens as text."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.expandvars(path))
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordEncoder:
    """Encodes texts with the ``tokenizers`` library, each distinct word once.

    For lower-casing BPE with word ends that drops white space. Natural text
    repeats its words, and a lookup is far cheaper than running the merges
    again. Words are forgotten once ``cache_size`` are known.
    """

    def __init__(self, path: str, cache_size: int = 600_000):
        self._known = _KnownWords(load_tokenizer(path))
        self._cache_size = cache_size

    def encode_all(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        for text in texts:
            text = text or ""
            if len(self._known) > self._cache_size:
                self._known.clear()
            if _is_latin(text):  # fewer different words
                text = text.lower()
            words = WORD.findall(text) if SEPARATORS.search(text) else text.split()
            yield b"".join(map(self._known.__getitem__, words))


def _is_latin(text: str) -> bool:
    """Whether all characters are of Latin-1, which normalising leaves as they are but for upper case."""
    try:
        return text.isascii() or bool(text.encode("latin-1"))
    except UnicodeEncodeError:
        return False


class _KnownWords(dict):
    """The ids of words, encoded when they are first asked for.

    Letters of Latin-1 need no normalising but lower case, and are one token
    of the text up to the punctuation after them. So such words go straight to
    the tokenizer's merges, which takes a third of the time.
    """

    def __init__(self, tokenizer):
        self._tokenizer, self._model = tokenizer, tokenizer.model
        self._bytes = byte_characters()

    def __missing__(self, word: str) -> bytes:
        if word.isalpha() and _is_latin(word):
            ids = self._merge(word.lower())
        elif (letters := word.rstrip(PUNCTUATION)) != word and letters.isalpha() and _is_latin(letters):
            ids = self[letters] + self._merge(word[len(letters) :])
        else:
            ids = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def _merge(self, part: str) -> bytes:
        written = part if part.isascii() else part.encode().decode("latin-1").translate(self._bytes)
        return array("I", [token.id for token in self._model.tokenize(written)]).tobytes()


def once_per_process(make: Callable, *arguments):
    """``make(*arguments)``, kept for later tasks of the same Python worker.

    Each task unpickles its functions anew, so their own globals don't last.
    """
    kept = sys.modules.setdefault("eventlake_kept", ModuleType("eventlake_kept")).__dict__
    key = repr((make.__qualname__, arguments))
    if key not in kept:
        kept[key] = make(*arguments)
    return kept[key]


class ByteEncoder:
    """Encodes texts with ``tiktoken``, several times faster, by the vocabulary of a ``tokenizers`` file.

    For byte-level BPE whose ids follow the order of its merges.
    """

    def __init__(self, path: str):
        import tiktoken

        with open(os.path.expandvars(path), encoding="utf-8") as file:
            saved = json.load(file)
        special = {t["content"] for t in saved["added_tokens"]}
        byte = {character: b for b, character in byte_characters().items()}
        ranks = {bytes(map(byte.__getitem__, t)): i for t, i in saved["model"]["vocab"].items() if t not in special}
        self._encoding = tiktoken.Encoding("file", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._path = path

    def encode_all(self, texts: Sequence[str | None]) -> list[bytes]:
        return [self._encode(text or "") for text in texts]

    def _encode(self, text: str) -> bytes:
        try:
            ids = self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:  # it can't split very long white space
            ids = np.array(self._slow.encode(text, add_special_tokens=False).ids)
        return ids.astype("<u4").tobytes()

    @cached_property
    def _slow(self):
        return load_tokenizer(self._path)

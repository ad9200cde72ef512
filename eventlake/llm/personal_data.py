"""Personal data in texts: email and IP addresses, payment cards and phone numbers, disguised ones included.

Each text is searched as it stands. A chain of transducers then undoes common
disguises - look-alike letters, invisible characters, "name at example dot
com", spelled digits - while it keeps for each character the place it came
from. The result is searched again, and what only then appears is mapped back
to the characters of the source.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Letters that look like Latin ones, and the Latin letters they stand for.
_LOOK_ALIKE = str.maketrans("аеорсухіјѕԁԛԝһАВЕКМНОРСТУХІЈЅοανιρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdqwhABEKMHOPCTYXIJSoaviupABEZHIKMNOPTYX")
# Full-width forms follow ASCII in the same order.
_LOOK_ALIKE |= {0xFF01 + k: 0x21 + k for k in range(94)}
_INVISIBLE = re.compile("[\\u00ad\\u200b-\\u200d\\u2060\\ufeff]")
_DIGITS = {w: str(k) for k, w in enumerate("zero one two three four five six seven eight nine".split())}
_DIGIT = "|".join(_DIGITS)
_SPELLED = re.compile(rf"\b(?:{_DIGIT})(?:[\s-]+(?:{_DIGIT}))+\b", re.I)
_DIGIT_WORD = re.compile(_DIGIT, re.I)
# White space in front is only tried from its start, so that a long run of it is read once.
_DOT = re.compile(r"(?:(?<!\s)\s++)?[\[({<]\s*dot\s*[\])}>]\s*|(?<=\w)\s+dot\s+(?=\w)", re.I)
_AT = re.compile(r"(?:(?<!\s)\s++)?[\[({<]\s*at\s*[\])}>]\s*|(?<=\w)\s+at\s+(?=\w)", re.I)
# Without one of these there is nothing to undo but look-alike letters.
_CUE = re.compile(
    rf"[\[({{<]\s*(?:at|dot)\s*[\])}}>]|\sdot\s|\b(?:{_DIGIT})[\s-]+(?:{_DIGIT})\b|{_INVISIBLE.pattern}", re.I
)
# A bare "at" is an ordinary word; it makes an address only together with one of these.
_ADDRESS_SIGN = re.compile(r"[@\uff20\[({<]|\bdot\b", re.I)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for domain in _DOMAIN.finditer(text):
        start = at = domain.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done


def _matches(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m[0]))


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


_FINDERS = {
    "email": _emails,
    "ip": _matches(_IP, lambda x: all(int(part[-20:]) <= 255 and len(part.lstrip("0")) <= 3 for part in x.split("."))),
    "card": _matches(_CARD, lambda x: 16 <= len(d := _digits(x)) <= 19 and _luhn(d)),
    "phone": _matches(_PHONE, lambda x: 8 <= len(_digits(x)) <= 15),
}


class Traced:
    """A text derived from a source, with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text = text
        self.starts = list(range(len(text)))
        self.ends = list(range(1, len(text) + 1))

    def replace(self, pattern: re.Pattern, new: Callable[[re.Match], str]) -> None:
        """Replace each match by ``new``, whose characters all come from the whole match."""
        text, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            a, b = m.span()
            put = new(m)
            text += [self.text[done:a], put]
            starts += self.starts[done:a] + [self.starts[a]] * len(put)
            ends += self.ends[done:a] + [self.ends[b - 1]] * len(put)
            done = b
        if done:
            self.text = "".join(text) + self.text[done:]
            self.starts, self.ends = starts + self.starts[done:], ends + self.ends[done:]

    def spell_digits(self) -> None:
        """Write digits for runs of digit words, one character for each word."""
        runs = [m.span() for m in _SPELLED.finditer(self.text)]
        inside = iter(runs)
        run = next(inside, None)

        def digit(m: re.Match) -> str:
            nonlocal run
            while run and run[1] <= m.start():
                run = next(inside, None)
            return _DIGITS[m[0].lower()] if run and run[0] <= m.start() else m[0]

        if runs:
            self.replace(_DIGIT_WORD, digit)


def _disguised(text: str) -> Iterator[tuple[str, int, int]]:
    """What shows up only once disguises are undone, as spans of the source."""
    plain = text if text.isascii() else text.translate(_LOOK_ALIKE)
    if plain == text and not _CUE.search(text):
        return
    traced = Traced(plain)
    traced.replace(_INVISIBLE, lambda m: "")
    traced.spell_digits()
    traced.replace(_DOT, lambda m: ".")
    traced.replace(_AT, lambda m: "@")
    for kind, find in _FINDERS.items():
        for a, b in find(traced.text):
            start, end = traced.starts[a], traced.ends[b - 1]
            source = text[start:end]
            if source != traced.text[a:b] and (kind != "email" or _ADDRESS_SIGN.search(source)):
                yield kind, start, end


def find_personal_data(text: str | None) -> list[tuple[str, int, int, bool]]:
    """Spans of ``text`` as (kind, start, end, disguised), ordered by kind, then start; null has none.

    Spans found in the text as it stands are all kept; a disguised one is added
    where it is apart from the others or takes in more than they do.
    """
    if not text:
        return []
    spans = [(kind, a, b, False) for kind, find in _FINDERS.items() for a, b in find(text)]
    disguised = list(_disguised(text))
    if disguised:
        # A span is apart from the others or takes them in if neither of its ends lies within one.
        taken, within = {s[1:3] for s in spans}, bytearray(len(text) + 1)
        for _, a, b, _ in spans:
            within[a + 1 : b] = b"\1" * (b - a - 1)
        for kind, a, b in disguised:
            if not (within[a] or within[b] or (a, b) in taken):
                spans.append((kind, a, b, True))
                taken.add((a, b))
                within[a + 1 : b] = b"\1" * (b - a - 1)
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def personal_data(text: Column) -> Column:
    """The spans of personal data in a text column, in code points, ends exclusive."""
    found = F.pandas_udf(lambda texts: texts.map(find_personal_data, na_action=None), SPANS)
    return found(text.cast("string"))


def redact(documents: DataFrame) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets, and adjust ``n_chars`` where there is one.

    Every row stays, with all columns; texts without personal data are unchanged, null ones stay null.
    """

    def mask(text: str | None) -> str | None:
        done, out = 0, []
        for kind, start, end, _ in sorted(find_personal_data(text), key=lambda s: (s[1], -s[2])):
            if end > done:
                out += [text[done:start], f"<{kind}>" if start >= done else ""]
                done = end
        return "".join(out) + text[done:] if out else text

    masked = F.pandas_udf(lambda texts: texts.map(mask, na_action=None), "string")
    columns = documents.columns
    documents = documents.withColumn("text", masked(F.col("text").cast("string")))
    return documents.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in columns else documents

"""Strict reading of texts that should hold one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Depth and lengths have no limit, so a member of any size can stand beside the fields.
STRICT = {
    "mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
    "maxNestingDepth": "2147483647", "maxNumLen": "2147483647",
}

# A string, or a number outside of strings.
_TOKEN = r'("(?:[^"\\]++|\\.)*+")|(-?[0-9][0-9.eE+-]*+)'
# A number that Spark doesn't return as it is written: 1.50, 1e5 or -0.
_REWRITTEN = r":[ \t\n\r]*(?:-?[0-9]+[.eE]|-0)"
# No valid JSON text holds this character as it is.
_MARK = "\u0001"


def _member(text: Column, fields: str) -> Column:
    return F.from_json(F.concat(F.lit('{"d":'), text, F.lit("}")), f"d struct<{fields}>", STRICT)["d"]


def json_object(text: Column, fields: str) -> Column:
    """The ``fields`` of a text that is exactly one JSON object, else null.

    Spark's reader ignores what follows the first value. So the text is read
    both as a member of an object and as the only element of an array; what
    follows a first value breaks one of them.
    """
    alone = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<struct<d: string>>", STRICT)
    return F.when(text.rlike(r"\A[ \t\n\r]*\{") & (F.size(alone) == 1), _member(text, fields))


def written_numbers(text: Column, names: list[str]) -> Column:
    """A struct of the named members of a JSON object, numbers as they stand in the text.

    Null where no number would be changed by reading it. Every number is put in
    quotes first; so check that the text is valid before.
    """
    marked = F.regexp_replace(text, _TOKEN, f"$1{_MARK}$2{_MARK}")
    quoted = F.replace(F.replace(marked, F.lit(_MARK * 2), F.lit("")), F.lit(_MARK), F.lit('"'))
    return F.when(text.rlike(_REWRITTEN), _member(quoted, ", ".join(f"{n} string" for n in names)))

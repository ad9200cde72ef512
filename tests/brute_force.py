"""Plain-Python statements of the rules, row by row, to check the Spark jobs against."""

from __future__ import annotations

import json
import re

# White space, dashes, dots, brackets and signs, commas and colons, a final period, clitics.
TOKEN_SPLIT = r"""\s+|--|\.{2,}|[;@#$%&?!*()\[\]{}<>"`]|[,:]|\.["')\]]*(?:\s|$)|(?:n't|'(?:s|m|d|ll|re|ve))\b"""


def read_varint(b, i, max_bytes=10):
    value = 0
    for k in range(max_bytes):
        if i >= len(b):
            return None
        c = b[i]
        i += 1
        value |= (c & 0x7F) << (7 * k)
        if c < 0x80:
            value &= (1 << 64) - 1
            return (value >> 1) ^ -(value & 1), i
    return None


def read_record(b, i, fields):
    out = {}
    for name, kind in fields:
        got = read_varint(b, i)
        if got is None:
            return None
        v, i = got
        if kind == "long":
            out[name] = v
            continue
        if v < 0 or i + v > len(b):
            return None
        out[name] = b[i : i + v].decode("utf-8", "replace")
        i += v
    return out


def schemas_of(rows):
    return {r["schema_id"]: [(f["name"], f["type"]) for f in json.loads(r["schema_json"])["fields"]] for r in rows}


def decode_framed(value, schemas, reader_fields, defaults):
    """(fields dict or None, schema_id, error) for one payload."""
    if value is None:
        return None, None, "null_value"
    if len(value) < 5:
        return None, None, "too_short"
    if value[0] != 0:
        return None, None, "bad_magic"
    sid = int.from_bytes(value[1:5], "big", signed=True)
    if sid not in schemas:
        return None, sid, "unknown_schema"
    rec = read_record(value, 5, schemas[sid])
    if rec is None:
        return None, sid, "bad_record"
    return {f: rec.get(f, defaults.get(f)) for f in reader_fields}, sid, None


def request_fields(body):
    try:
        doc = json.loads(body) if body is not None else None
    except ValueError:
        doc = None
    if isinstance(doc, dict) and isinstance(doc.get("name"), str) and isinstance(doc.get("email"), str):
        return True, doc["name"], doc["email"]
    return False, None, None


def register(requests, users):
    """(accepted [(id, name, email, seq)], rejects {seq: (reason, id)}) of one load."""
    mark = max((u[0] for u in users), default=0)
    stored = {u[2] for u in users}
    seen = set()
    accepted, rejects = [], {}
    for seq in sorted(requests):
        valid, name, email = request_fields(requests[seq])
        if not valid:
            rejects[seq] = ("invalid", None)
            continue
        mark += 1
        if email in stored or email in seen:
            rejects[seq] = ("duplicate_email", mark)
        else:
            seen.add(email)
            accepted.append((mark, name, email, seq))
    return accepted, rejects


_SPLIT = re.compile(TOKEN_SPLIT.replace(r"\s", r"[ \t\n\x0b\f\r]"))


def normalize_steps(text, stop, lexicon):
    if text is None:
        return None
    lowered = text.lower()
    tokens = [t for t in _SPLIT.split(lowered) if t]
    letters = [t for t in tokens if re.fullmatch(r"[a-z]+", t)]
    kept = [t for t in letters if t not in stop]
    lemmas = [lexicon.get(t, t) for t in kept]
    final = [x for x in lemmas if x not in stop and len(x) > 1]
    return {"lowered": lowered, "tokens": tokens, "letters": letters, "kept": kept, "lemmas": lemmas,
            "final": final, "normalized": " ".join(final)}

"""Checks of raw sign-up request bodies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.functions.json import json_object


def _string(member: Column) -> tuple[Column, Column]:
    is_string = F.coalesce(F.schema_of_variant(member) == F.lit("STRING"), F.lit(False))
    return is_string, F.when(is_string, F.variant_get(member, "$", "string"))


def request_fields(body: Column) -> tuple[Column, Column, Column]:
    """(valid, name, email) of a request body.

    Valid means one JSON object whose keys ``name`` and ``email`` (exact case)
    both hold JSON strings; other keys are ignored. Strings are returned as
    decoded, without trimming or case changes; ``""`` is valid. name and email
    are null for an invalid body.
    """
    doc = json_object(body, "name variant, email variant")
    name_ok, name = _string(doc["name"])
    email_ok, email = _string(doc["email"])
    valid = name_ok & email_ok
    return valid, F.when(valid, name), F.when(valid, email)

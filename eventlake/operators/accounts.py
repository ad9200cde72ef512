"""Users who probably signed up twice, by emails that differ in at most one character."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import lowercase


def _without(email: Column, i: Column) -> Column:
    """The email without its ``i``-th character, counted from 1."""
    return F.concat(F.substring(email, F.lit(1), i - 1), F.substring(email, i + 1, F.length(email)))


def _parts_to_compare(emails: DataFrame) -> DataFrame:
    """Parts of emails outside which another email is the same: ``email, size, start, end``.

    ``size`` is the length of the shorter email of a pair, so each email is cut
    once by its own length and once as the one that has a character more. It is
    cut into at most four parts. An edit falls into one of them, and what stands
    before and after that part is equal in both emails. Most emails share that
    with no other and are left out here.
    """
    email, size, start, end = F.col("email"), F.col("size"), F.col("start"), F.col("end")
    width = F.floor(size / 4).cast("int") + 1
    parts = emails.select("email", F.explode(F.array(F.length(email), F.length(email) - 1)).alias("size")).filter(size >= 0)
    parts = parts.select("email", "size", F.explode(F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), width)).alias("start"))
    parts = parts.withColumn("end", F.least(start + width, size))
    parts = parts.withColumn("around", F.xxhash64("size", "start", F.left(email, start), F.right(email, size - end)))
    shared = parts.groupBy("around").agg(F.count("*").alias("emails"), F.min(F.length(email) - size).alias("longer_by"))
    return parts.join(shared.filter("emails > 1 and longer_by = 0"), "around", "left_semi").drop("around")


def _similar_emails(emails: DataFrame) -> DataFrame:
    """Pairs of distinct ``email`` one edit apart: ``a, b``.

    Two emails that differ in one character are equal without it; one that has a
    character more equals the other without it. So each email is filed under
    what is left when any one character is taken out of a part to compare, and
    only emails that meet there are paired; every such pair is one edit apart.
    """
    email, i = F.col("email"), F.col("i")
    parts = _parts_to_compare(emails)
    filed = parts.filter((F.length(email) == F.col("size")) & (F.col("size") > 0))
    filed = filed.select("email", F.explode(F.sequence(F.col("start") + 1, F.col("end"))).alias("i"))
    filed = filed.withColumn("left", F.xxhash64(_without(email, i)))
    meet = (F.col("x.left") == F.col("y.left")) & (F.col("x.i") == F.col("y.i")) & (F.col("x.email") < F.col("y.email"))
    replaced = filed.alias("x").join(filed.alias("y"), meet).select(F.col("x.email").alias("a"), F.col("y.email").alias("b"))
    longer = parts.filter(F.length(email) > F.col("size"))
    longer = longer.select("email", F.explode(F.sequence(F.col("start") + 1, F.col("end") + 1)).alias("i"))
    # Of equal characters in a row, taking out the first one stands for all.
    is_first = (i == 1) | (F.substring(email, i, F.lit(1)) != F.substring(email, i - 1, F.lit(1)))
    shorter = longer.filter(is_first).select(email.alias("a"), _without(email, i).alias("b"))
    # Neighbouring parts both hold the place between them.
    inserted = shorter.join(emails.select(email.alias("b")), "b", "left_semi").select("a", "b").distinct()
    # Hashes may collide.
    return replaced.filter(F.levenshtein("a", "b", 1) == 1).union(inserted)


def similar_accounts(users: DataFrame) -> DataFrame:
    """``id_a, id_b, email_a, email_b, edits``: pairs of users whose lower-cased emails are at most one edit apart.

    An edit inserts, deletes or replaces one character. ``id_a`` is the smaller
    id; emails are returned as stored.
    """
    users = users.select("id", F.col("email").alias("stored"), lowercase(F.col("email")).alias("email"))
    left = users.select(F.col("id").alias("x"), F.col("stored").alias("email_x"), F.col("email").alias("a"))
    right = users.select(F.col("id").alias("y"), F.col("stored").alias("email_y"), F.col("email").alias("b"))
    same = left.join(right, (F.col("a") == F.col("b")) & (F.col("x") < F.col("y"))).withColumn("edits", F.lit(0))
    close = _similar_emails(users.select("email").distinct()).join(left, "a").join(right, "b").withColumn("edits", F.lit(1))
    pairs = same.unionByName(close)
    first = F.col("x") < F.col("y")
    return pairs.select(
        F.least("x", "y").alias("id_a"), F.greatest("x", "y").alias("id_b"),
        F.when(first, F.col("email_x")).otherwise(F.col("email_y")).alias("email_a"),
        F.when(first, F.col("email_y")).otherwise(F.col("email_x")).alias("email_b"), "edits",
    )

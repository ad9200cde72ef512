"""Reports over the corpus and the lake, against plain counting."""

import datetime as dt
import math
from collections import Counter

from eventlake.operators.topic import daily_signups
from eventlake.plans import text as plans


def test_keyword_index(spark, data_dir):
    docs = {r.doc_id: r.lemmas for r in plans.text_lemma_filter(spark, data_dir).collect() if r.lemmas is not None}
    df = Counter(t for lemmas in docs.values() for t in set(lemmas))
    expected = {(d, t): (n, df[t]) for d, lemmas in docs.items() for t, n in Counter(lemmas).items()}
    rows = plans.keyword_index(spark, data_dir).collect()
    assert {(r.doc_id, r.term): (r.tf, r.df) for r in rows} == expected and len(rows) == len(expected)
    assert all(math.isclose(r.weight, r.tf * math.log((len(docs) + 1) / (r.df + 1)), abs_tol=1e-12) for r in rows)


def test_daily_signups(spark):
    # Made-up events: late, repeated and unreadable times.
    rows = [
        (1, "2026-03-05T10:00:00+00:00"), (1, "2026-03-04T23:59:59.000001Z"), (2, "2026-03-04T00:00:00Z"),
        (3, "2026-02-30T00:00:00Z"), (3, "2026-03-07T24:00:00Z"), (4, ""), (4, "2026-03-06T01:02:03Z"), (5, " 2026-03-06T01:02:03Z"),
    ]
    got = {r.day: (r.new_users, r.total_users) for r in daily_signups(spark.createDataFrame(rows, "id long, event_time string")).collect()}
    assert got == {dt.date(2026, 3, 4): (2, 2), dt.date(2026, 3, 6): (1, 3), None: (2, None)}

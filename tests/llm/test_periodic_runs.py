import random

import pytest

from eventlake.llm.periodic_runs import Run, collapse, find_runs, frequent_segments, periodic_runs
from tests.llm.rows import documents


def runs_by_definition(words):
    """Compare every word with the one a period later, for every period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = max(end, start) + 1
    return sorted((Run(start, length, period) for (start, length), period in found.items()), key=lambda r: (r.start, r.period))


@pytest.mark.parametrize("letters", [1, 2, 3, 6])
def test_runs_follow_the_definition(letters):
    choose = random.Random(letters)
    for _ in range(400):
        words = []
        while len(words) < choose.choice([0, 5, 30, 120]):
            turn = [b"%d" % choose.randrange(letters) for _ in range(choose.randint(1, 7))]
            words += turn * choose.choice([1, 1, 3, 4, 5, 9]) + turn[: choose.randrange(len(turn) + 1)]
        assert find_runs(words) == runs_by_definition(words)


def test_segments_split_until_stable():
    # "a" is frequent in the text, but not on either side of the word "b".
    words = b"a a a b a a a c c c c c c".split()
    assert frequent_segments(words) == [(7, 13)]


def test_long_texts_take_no_quadratic_time():
    choose = random.Random(5)
    two_words = [choose.choice([b"tick", b"tock"]) for _ in range(200_000)]
    two_words[1000:1700] = [b"a", b"b", b"tick", b"c", b"d", b"e", b"f"] * 100
    assert Run(1000, 700, 7) in find_runs(two_words)
    assert find_runs([b"on"] * 500_000) == [Run(0, 500_000, 1)]
    # Each word becomes rare only once the one before it is gone.
    chain = [b"%d" % (k // 4 + k % 4 // 3) for k in range(200_000)]
    assert find_runs(chain) == []


def test_every_row_has_a_result(spark):
    texts = [None, "", " \n\t ", "so it goes " * 5 + "on", "so it goes " * 5 + "on", "nothing here repeats", "x y " * 6]
    rows = periodic_runs(documents(spark, texts)).collect()
    by_id = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(texts)
    assert [by_id[k]["collapsed"] for k in range(3)] == ["", "", ""]
    assert by_id[0]["runs"] == [] and by_id[0]["strongest"] is None
    assert by_id[3]["runs"] == by_id[4]["runs"] == [(0, 15, 3)] and by_id[3]["collapsed"] == "so it goes on"
    assert by_id[5]["collapsed"] == texts[5]
    assert by_id[6]["strongest"] == (0, 6, 1)
    assert periodic_runs(documents(spark, [])).collect() == []


def test_strongest_run_has_most_turns():
    words = b"a b a b a b a b c d c d c d c d c e e e e e e".split()
    assert find_runs(words) == [Run(0, 8, 2), Run(8, 9, 2), Run(17, 6, 1)]
    assert collapse(words, find_runs(words)) == b"a b c d e".split()

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from eventlake.llm import components, repeats
from eventlake.llm.components import connected_components
from eventlake.llm.repeats import remove_repeats
from eventlake.llm.simhash import drop_near_duplicates, link_fingerprints, near_duplicates
from eventlake.llm.staging import stage
from eventlake.llm.suffix_array import suffix_array

from .rows import documents


def groups_of(nodes, links):
    """Smallest reachable node of each node, by repeated relabelling."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= (label[a], label[b]) != (low, low)
            label[a] = label[b] = low
    return label


def test_suffix_array_equals_sorting():
    choose = random.Random(1)
    for _ in range(3000):
        text = bytes(choose.choices(b"abc"[: choose.randint(1, 3)], k=choose.randint(0, 14)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda k: text[k:])


def test_connected_components(spark):
    choose = random.Random(2)
    links = [(choose.randrange(200), choose.randrange(200)) for _ in range(120)] + [(500 + k, 501 + k) for k in range(40)]
    found = connected_components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == groups_of({n for link in links for n in link}, links)


def test_a_long_chain_takes_few_steps(spark, monkeypatch):
    steps = []
    monkeypatch.setattr(components, "stage", lambda df, name: steps.append(name) or stage(df, name))
    chain = [(k, k + 1) for k in range(1000)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert len(found) == 1001 and {r["component"] for r in found} == {0}
    assert len(steps) <= 20


def test_fingerprint_links_connect_what_lies_within_the_distance(spark):
    random_bits = np.random.default_rng(3)
    centres = random_bits.integers(0, 2**63, 12, dtype=np.int64)
    values = set(centres.tolist())
    for centre in centres.tolist():
        for _ in range(30):
            flips = random_bits.choice(63, random_bits.integers(1, 7), replace=False)
            values.add(centre ^ sum(1 << int(b) for b in flips))
    values = sorted(values)
    near = [(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 4]
    rows = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    assert all((r["a"] ^ r["b"]).bit_count() <= 4 for r in rows)
    assert groups_of(values, [(r["a"], r["b"]) for r in rows]) == groups_of(values, near)


def test_near_duplicates(spark):
    words = random.Random(4).choices([f"word{k}" for k in range(500)], k=400)
    text = " ".join(words)
    texts = [text, text.upper(), " ".join([*words, "end"]), None, "", " \n", "something else entirely here", "one"]
    rows = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts)).collect()}
    assert [rows[k]["component_id"] for k in range(8)] == [0, 0, 0, 3, 3, 3, 6, 7]
    assert rows[3]["fingerprint"] == 0
    # A single shingle is its own fingerprint.
    assert rows[7]["fingerprint"] & (2**64 - 1) == xxhash.xxh64_intdigest(b"one", 42)


def test_one_of_each_group_stays(spark):
    docs = documents(spark, ["a b c d e", "A b c d e", None, "other words", "other words"])
    unnamed = docs.filter("doc_id = 3").selectExpr("CAST(NULL AS long) doc_id", "'no id' text", *docs.columns[2:])
    kept = drop_near_duplicates(docs.union(docs).union(unnamed).union(unnamed))
    assert kept.columns == docs.columns
    texts = {(r["doc_id"], r["text"]) for r in kept.collect()}
    assert texts == {(0, "a b c d e"), (2, None), (3, "other words"), (None, "no id")}
    assert Counter(r["doc_id"] for r in kept.collect()) == {0: 1, 2: 1, 3: 1, None: 1}


def expected_removal(texts, length):
    counts = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    for text in texts:
        gone = [False] * len(text)
        for k in range(len(text) - length + 1):
            if counts[text[k : k + length]] > 1:
                gone[k : k + length] = [True] * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        yield kept, sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))


@pytest.mark.parametrize("group_rows", [4000, 3])
def test_repeats_are_removed_exactly(spark, monkeypatch, group_rows):
    monkeypatch.setattr(repeats, "GROUP_ROWS", group_rows)
    choose = random.Random(5)
    passages = ["".join(choose.choices("abcdefgh é", k=900)) for _ in range(4)]
    texts = [None, "", "short"]
    for _ in range(100):
        start = choose.randint(0, 500)
        text = choose.choice(passages)[start : choose.randint(start, 900)]
        middle = choose.choice(["", "X", "xy" * choose.randint(1, 200), "a" * choose.randint(1, 500)])
        cut = choose.randint(0, len(text))
        texts.append(text[:cut] + middle + text[cut:])
    found = {r["doc_id"]: r for r in remove_repeats(documents(spark, texts).repartition(3)).collect()}
    expected = expected_removal([(t or "").encode() for t in texts], 200)
    for k, (kept, removed, spans) in enumerate(expected):
        assert (bytes(found[k]["kept"]), found[k]["n_removed"], found[k]["n_spans"]) == (kept, removed, spans)

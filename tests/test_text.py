import re

import pytest

from eventlake.operators import text as ops
from eventlake.plans import text as plans
from eventlake.sources.tables import read_table
from tests import brute_force as bf

# A made-up stop list, lexicon and kitchen notes for the test.
STOP = ["a", "for", "from", "in", "our", "until", "we", "were", "with"]
LEXICON = [("loaves", "loaf"), ("baked", "bake"), ("kneaded", "knead"), ("knives", "knife"), ("hotter", "hot"), ("ours", "we")]
DOCS = [
    (1, "Loaves baked in a hotter oven rise with loaves", "loaf bake hot oven rise loaf"),
    (2, "We kneaded: dough?", "knead dough"),
    (3, "Salt, from a jar. Two knives were lost!", "salt jar two knife lost"),
    (4, "slow-cooked purée 250g butter", "butter"),
    (5, "orders cook@kitchen.example for soup", "orders cook soup"),
    (6, "onion;leek[garlic]", "onion leek garlic"),
    (7, "b sides b", "sides"),
    (8, "recipe ours", "recipe"),
    (9, "until we were", ""),
    (10, "", ""),
    (11, None, None),
    (12, "   \t\n", ""),
    (13, "Mustn't BOIL... that's enough--stir {gently}", "must boil that enough stir gently"),
    (14, "basil\u0085 thyme\u2028 our\u2029 sage", "sage"),
    (1, "Loaves baked in a hotter oven rise with loaves", "loaf bake hot oven rise loaf"),
]


@pytest.fixture
def tables(spark):
    corpus = spark.createDataFrame([(d, t) for d, t, _ in DOCS], "doc_id long, text string")
    stop = spark.createDataFrame([(w,) for w in STOP], "word string")
    lexicon = spark.createDataFrame(LEXICON, "form string, lemma string")
    return corpus, stop, lexicon


def test_normalize_fixture(spark, tables):
    got = {r.doc_id: r.normalized for r in ops.normalize_corpus(*tables).collect()}
    assert got == {d: n for d, _, n in DOCS}


def test_stop_words_go_before_lemmas(spark, tables):
    lemmas = {r.doc_id: r.lemmas for r in ops.lemmatize(*tables).collect()}
    assert lemmas[8] == ["recipe", "we"]
    assert lemmas[11] is None and lemmas[10] == []


def test_every_step_matches_brute_force(spark, data_dir):
    docs = {r.doc_id: r.text for r in read_table(spark, data_dir, "corpus_docs").collect()}
    stop = {r.word for r in read_table(spark, data_dir, "stop_words").collect()}
    lexicon = {r.form: r.lemma for r in read_table(spark, data_dir, "lemma_lexicon").collect()}
    expected = {d: bf.normalize_steps(t, stop, lexicon) for d, t in docs.items()}
    steps = [
        (plans.text_lowercase, "lowered", "lowered"),
        (plans.text_tokenize, "tokens", "tokens"),
        (plans.text_alpha_filter, "tokens", "letters"),
        (plans.text_remove_stopwords, "tokens", "kept"),
        (plans.text_lemmatize, "lemmas", "lemmas"),
        (plans.text_lemma_filter, "lemmas", "final"),
        (plans.normalize_corpus, "normalized", "normalized"),
    ]
    for job, column, key in steps:
        got = {r.doc_id: r[column] for r in job(spark, data_dir).collect()}
        want = {d: (None if e is None else e[key]) for d, e in expected.items()}
        assert got == want, job.__name__


def test_index_tasks_are_sized_by_text_length(tables, monkeypatch):
    expected = sorted(map(tuple, ops.keyword_index(*tables).collect()))
    made, filter_lemmas = [], ops.filter_lemmas
    monkeypatch.setattr(ops, "filter_lemmas", lambda *args: made.append(filter_lemmas(*args)) or made[-1])
    monkeypatch.setattr(ops, "TASK_BYTES", 10)
    assert sorted(map(tuple, ops.keyword_index(*tables).collect())) == expected
    size = sum(len((text or "").encode()) for text in {d: t for d, t, _ in DOCS}.values())
    plan = made[0]._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"RepartitionByExpression \[doc_id#\d+L\], (\d+)", plan) == [str(-(-size // 10))]


def test_index_splits_texts_once(tables):
    plan = ops.keyword_index(*tables)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" in plan and "Generate" not in plan


def test_index_without_texts(spark, tables):
    for rows in ([], [(1, None)], [(1, ""), (2, None)]):
        assert ops.keyword_index(spark.createDataFrame(rows, "doc_id long, text string"), *tables[1:]).count() == 0

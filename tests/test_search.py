import math
from collections import defaultdict

from eventlake.operators.search import search_corpus
from eventlake.plans import text as plans
from eventlake.sources.tables import read_table
from tests import brute_force as bf


def test_search_ranks_by_cosine(spark, data_dir):
    stop = {r.word for r in read_table(spark, data_dir, "stop_words").collect()}
    lexicon = {r.form: r.lemma for r in read_table(spark, data_dir, "lemma_lexicon").collect()}
    weights = defaultdict(dict)
    for row in plans.keyword_index(spark, data_dir).collect():
        weights[row.doc_id][row.term] = row.weight
    searches = [*plans.SEARCHES, "", "WINDOWS, kitchen; broken broken"]
    expected = []
    for number, search in enumerate(searches, 1):
        terms = set(bf.normalize_steps(search, stop, lexicon)["final"])
        scores = {
            doc: round(sum(w.get(t, 0) for t in terms) / math.sqrt(sum(x * x for x in w.values()) or 1), 9)
            for doc, w in weights.items()
        }
        best = sorted((-score, doc) for doc, score in scores.items() if score > 0)[:10]
        expected += [(number, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)]
    got = [tuple(r) for r in plans.search_corpus(spark, data_dir, searches).orderBy("search", "rank").collect()]
    assert got == expected
    assert [r[1:] for r in got if r[0] == 3] == [r[1:] for r in got if r[0] == 6]


def test_search_leaves_the_index_where_it_is(spark):
    # A made-up index: a term without weight, a null term and a document found by two searches.
    rows = [(1, "bread", 3.0), (1, "oven", 4.0), (2, "bread", 2.0), (3, "salt", 0.0), (4, None, 1.0), (5, "soup", 1.0)]
    index = spark.createDataFrame(rows, "doc_id long, term string, weight double")
    terms = spark.createDataFrame([(1, "bread"), (2, "oven"), (2, "salt"), (3, None), (4, "tea")], "search int, term string")
    best = search_corpus(terms, index)
    assert "SortMergeJoin [term" not in best._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, best.collect())) == [(1, 1, 2, 1.0), (1, 2, 1, 0.6), (2, 1, 1, 0.8)]

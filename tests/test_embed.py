import hashlib
from collections import Counter

from eventlake.operators.embed import embed_corpus
from eventlake.plans import text as plans


def test_vectors_count_hashed_tokens(spark, data_dir):
    tokens = {r.doc_id: r.tokens for r in plans.text_tokenize(spark, data_dir).collect()}
    got = plans.embed_corpus_stand_in(spark, data_dir).collect()
    assert len(got) == len(tokens)
    for row in got:
        if tokens[row.doc_id] is None:
            assert row.embedding is None
            continue
        counts = Counter(int(hashlib.md5(t.encode()).hexdigest()[:8], 16) % 384 for t in tokens[row.doc_id])
        assert row.embedding == [counts[k] for k in range(384)]


def test_batch_size_changes_nothing(spark):
    docs = spark.createDataFrame([(k, "Run " * k) for k in range(20)] + [(99, None)], "doc_id long, text string")
    results = [{r.doc_id: r.embedding for r in embed_corpus(docs, batch_size=size).collect()} for size in (1, 7, 1000)]
    assert results[0] == results[1] == results[2]
    assert all(results[0][k][247] == k == sum(results[0][k]) for k in range(20)) and results[0][99] is None

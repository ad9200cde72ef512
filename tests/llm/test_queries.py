"""The ready-made jobs against plain statements of their rules. All secrets and personal data are made up."""

import hashlib
import re

import pytest
import xxhash

import corpus_pipeline
from eventlake.llm import queries

from .rows import documents

LONG = "plain words in a row " * 60_000
TEXTS = [
    None, "", " \n", "password: hunter22, token=abc", "é😀 API-KEY='x' api_key = 'abcdef/12' AKIA" + "B2" * 9,
    "0123456789abcdef" * 2 + " secret=secret=abcdef", "mail jo@mail.example.org or 10.0.0.7, not 10.0.0.256",
    "pay 4111-1111-1111-1111 or 4111 1111 1111 1112, call +1 (555) 010-9999 or +1 2", "One two three four five",
    "one TWO three\tfour five", LONG + "token=abcdef1 a@b.example", LONG,
]
URLS = {
    "https://Example.net/en/a?b#c": ("example.net/en/", "allow"), "http://x.example.net/de": ("net/", "block"),
    "http://example.com/de/1": ("example.com/de/", "block"), "http://a.org/fr/": ("org/fr/", "allow"),
    "http://notexample.com/de/": None, "http://example.com": None, "no address": None, None: None,
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    documents(spark, TEXTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([*enumerate(URLS)], "page_id long, url string").write.parquet(f"{folder}/pages.parquet")
    return folder


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{a}:{b}" for kind, a, b in spans).encode()).hexdigest()


def test_secret_scan(spark, tables):
    assign = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))"""
    rules = {"assign": (assign, 2, 6), "access": ("AKIA[A-Z0-9]+", 0, 20), "hex": ("[0-9a-f]+", 0, 24)}
    rows = {r["doc_id"]: r for r in queries.scan_secrets(spark, tables).collect()}
    for k, text in enumerate(TEXTS):
        spans = [(kind, *m.span()) for kind, (pattern, group, least) in rules.items()
                 for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
        spans.sort(key=lambda s: s[1])
        assert rows[k]["base_sha256"] == digest(spans), k
        assert [rows[k][f"n_{kind}"] for kind in rules] == [sum(s[0] == kind for s in spans) for kind in rules]


def is_card(text):
    digits = [int(c) for c in re.sub(r"\D", "", text)][::-1]
    return 16 <= len(digits) <= 19 and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0


def test_personal_data_scan(spark, tables):
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 8 <= len(re.sub(r"\D", "", t)) <= 15),
    }
    rows = {r["doc_id"]: r for r in queries.scan_personal_data(spark, tables).collect()}
    for k, text in enumerate(TEXTS):
        spans = [(kind, *m.span()) for kind, (p, fits) in rules.items() for m in re.finditer(p, text or "") if fits(m[0])]
        assert rows[k]["base_sha256"] == digest(spans), k
        assert [rows[k][f"n_{kind}"] for kind in rules] == [sum(s[0] == kind for s in spans) for kind in rules]


def test_url_filter(spark, tables):
    rows = {r["page_id"]: r for r in queries.filter_urls(spark, tables).collect()}
    for k, (url, expected) in enumerate(URLS.items()):
        rest = (url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        assert (rows[k]["host"], rows[k]["path"]) == (host.lower(), re.match("[^?#]*", rest[len(host) :])[0])
        rule, verdict = expected or (None, "allow")
        assert (rows[k]["rule"], rows[k]["verdict"]) == (rule, verdict), url


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(prints):
    """For each id, the smallest that links of at most four different bits lead to."""
    group = {k: k for k in prints}
    for a in sorted(prints):
        for b in prints:
            if group[a] != group[b] and (prints[a] ^ prints[b]).bit_count() <= 4:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


def test_near_duplicate_groups(spark, tables):
    prints = {k: simhash(text) for k, text in enumerate(TEXTS)}
    rows = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.group_near_duplicates(spark, tables).collect()}
    assert rows == {k: (f"{prints[k]:016x}", group) for k, group in smallest_reachable(prints).items()}


@pytest.mark.parametrize("job", [
    queries.scan_secrets, queries.scan_personal_data, queries.judge_quality, queries.group_near_duplicates,
    queries.remove_repeated_passages, queries.write_token_ids,
])
def test_jobs_without_documents(spark, tmp_path, job):
    documents(spark, ["x"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_pipeline_keeps_one_of_each_group_and_packs_it_whole(spark, small_dir):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    pieces = corpus_pipeline.run(spark, small_dir).toPandas()
    kept = set(pieces["doc_id"])
    groups = smallest_reachable({k: simhash(texts[k]) for k in kept})
    assert len(kept) > len(texts) / 2 and len(set(groups.values())) == len(kept)
    assert (pieces.groupby("doc_id")["length"].sum() == pieces.groupby("doc_id")["doc_tokens"].first()).all()

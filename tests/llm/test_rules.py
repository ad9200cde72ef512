"""Rules on texts and URLs. All credentials, addresses and numbers are made up."""

import random
import re
import time
from collections import Counter
from itertools import product

from eventlake.llm.credentials import find_secrets, trigram_query
from eventlake.llm.decontamination import drop_leaks, find_leaks
from eventlake.llm.language import fit_languages, identify_languages
from eventlake.llm.personal_data import find_personal_data, redact
from eventlake.llm.quality import judge
from eventlake.llm.url_rules import PatternRule, judge_urls

from .rows import documents


def spans(text, found):
    return [(s[0], text[s[1] : s[2]]) for s in found]


def test_trigram_queries():
    assert trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]
    assert set(trigram_query("(abc|x_?def)+z")) == {frozenset({"abc"}), frozenset({"def"})}
    assert trigram_query("[0-9a-f]{24,}") == [frozenset()]
    assert trigram_query("(abc)?") == [frozenset()]


def test_secrets(spark):
    texts = [
        None, "", "no secret here", 'é😀 api_key = "abcdef123" and TOKEN:xyz123 token=abc',
        "secret=token: abcdefgh", "AKIA" + "A1" * 8 + " AKIASHORT " + "0af" * 9, "x xoxb-1234567890ab " + "f" * 24,
    ]
    docs = documents(spark, texts)
    rows = {r["doc_id"]: r["spans"] for r in find_secrets(docs.union(docs.filter("doc_id = 6"))).collect()}
    found = {k: [(s["kind"], texts[k][s["start"] : s["end"]]) for s in v] for k, v in rows.items() if v}
    assert found == {
        3: [("assign", 'api_key = "abcdef123'), ("assign", "TOKEN:xyz123")],
        5: [("access", "AKIA" + "A1" * 8), ("hex", "0af" * 9)],
        6: [("slack", "xoxb-1234567890ab"), ("hex", "f" * 24)],
    }
    assert len(rows) == len(texts)


def test_many_secrets_in_one_text(spark):
    text = "é token=abc123 " * 60_000 + "secret: abc "
    started = time.monotonic()
    (row,) = find_secrets(documents(spark, [text])).collect()
    assert [(s["start"], s["end"]) for s in row["spans"]] == [(15 * k + 2, 15 * k + 14) for k in range(60_000)]
    assert time.monotonic() - started < 30


def test_personal_data():
    text = "é a.b@mail.example.org, 10.0.0.255 10.0.0.256, 4111 1111 1111 1111, 4111 1111 1111 1112, +1 (555) 010-9999"
    assert spans(text, find_personal_data(text)) == [
        ("email", "a.b@mail.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
    ]
    assert find_personal_data(None) == find_personal_data("") == []


def test_disguised_personal_data():
    for text, found in {
        "write to jo dot doe at example dot com now": [("email", "jo dot doe at example dot com")],
        "write to jo [at] example (dot) com": [("email", "jo [at] example (dot) com")],
        "jоe@example.com": [("email", "jоe@example.com")],  # with a Cyrillic o
        "call +one five five five zero one zero nine nine": [("phone", "+one five five five zero one zero nine nine")],
        "call +1 five five five zero one zero nine nine": [("phone", "+1 five five five zero one zero nine nine")],
        "look at example.com, it is at the dot": [],
        "one two three": [],
    }.items():
        assert spans(text, [s for s in find_personal_data(text) if s[3]]) == found, text


def test_redaction(spark):
    docs = documents(spark, ["mail a@b.example now", None, "clean"])
    rows = {r["doc_id"]: r for r in redact(docs).collect()}
    assert [rows[k]["text"] for k in range(3)] == ["mail <email> now", None, "clean"]
    assert rows[0]["n_chars"] == len("mail <email> now")
    assert redact(docs).columns == docs.columns


def expected_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = Counter(line for line in (text or "").split("\n") if line.strip(" \t\v\f\r"))
    windows = list(zip(words, words[1:], words[2:]))
    count = Counter(windows)
    repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text or "")), sum(lines.values()) - len(lines), len(repeated)


def test_quality(spark):
    choose = random.Random(1)
    english = [" ".join(choose.choices("the of and to in cat sat green mat is that for".split(), k=120)) for _ in range(20)]
    texts = [None, "", "a b a b a b a b", "x\n x\nx\nx\n\n", "$$$ %%% " * 3, " ".join(f"#{k}$%{k}&*" for k in range(200)), *english]
    rows = {r["doc_id"]: r for r in judge(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        r = rows[k]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected_measures(text)
    assert not rows[5]["base_failed"] and not rows[5]["kept"]  # symbols only
    assert rows[1]["base_failed"] and rows[1]["character_distance"] is None
    assert all(rows[k]["kept"] for k in range(6, 26) if not rows[k]["base_failed"])


def test_quality_of_unnatural_text(spark):
    choose = random.Random(3)
    english = [" ".join(choose.choices("the of and to in cat sat green mat is that for".split(), k=120)) for _ in range(20)]
    # Made up for the test: lower-case text without a vowel.
    gibberish = " ".join("".join(choose.choices("bcdfghjklmnpqrstvwxz", k=6)) for _ in range(100))
    # A long list of keywords, with few common words among them.
    different = ["".join(parts) for parts in product("green mat cat sat that for in".split(), repeat=3)]
    keywords = " | ".join(["the", "of", *choose.sample(different, 300)])
    rows = {r["doc_id"]: r for r in judge(documents(spark, [gibberish, keywords, *english])).collect()}
    assert not rows[0]["base_failed"] and rows[0]["character_distance"] > 0.28 and not rows[0]["kept"]
    assert not rows[1]["base_failed"] and rows[1]["word_distance"] > 0.22 and not rows[1]["kept"]
    assert all(rows[k]["kept"] for k in range(2, 22) if not rows[k]["base_failed"])


def test_words_with_an_innocent_meaning_block_no_site(spark):
    # Hosts made up for the test.
    blocked = ["http://ads-track.example", "http://free-bets.example/x", "http://my.ad-server.example", "https://escort-service.example"]
    allowed = ["http://news.ad/a", "http://alpha-bet.example", "http://escort.example/mk2", "http://" + "a." * 30_000 + "example"]
    pages = spark.createDataFrame(list(enumerate(blocked + allowed)), "page_id long, url string")
    verdicts = {r["url"]: r["verdict"] for r in judge_urls(pages).collect()}
    assert verdicts == dict.fromkeys(blocked, "block") | dict.fromkeys(allowed, "allow")


def test_personal_data_in_long_texts():
    started = time.monotonic()
    for text in ("bob [at] example.com" + " " * 300_000, "bob at example dot com " * 15_000, "[ " * 300_000):
        find_personal_data(text)
    assert time.monotonic() - started < 20
    assert len(find_personal_data("bob at example dot com, " * 15_000)) == 15_000


def test_urls(spark):
    urls = {
        "http://a.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/fr": ("a.example.net", "/fr", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://x.org/buy-gold": ("x.org", "/buy-gold", None, "block"),
        "http://x.org/buygold": ("x.org", "/buygold", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(k, u) for k, u in enumerate([*urls, *urls])], "page_id long, url string")
    rows = judge_urls(pages, pattern_rules=[PatternRule("/buy-gold$", ("buy", "gold"))]).collect()
    assert len(rows) == 2 * len(urls)
    assert {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == urls


def test_unwanted_kinds_of_sites(spark):
    urls = {
        "https://lucky-Poker.example.org/en/1": "block",
        "http://www.casino-royal.example.com": "block",
        "http://betting.example.org:8080/": "block",
        "http://ads.shop.example.com/x": "block",
        "http://adult-videos.example.org/": "block",
        "http://buy.pills.example.org?x=1": "block",
        "http://adult-education.example.org/": "allow",
        "http://news.example.org/casino-fire?from=http://casino.example.org": "allow",
        "http://pillsbury.example.org/ads": "allow",
    }
    rows = judge_urls(spark.createDataFrame([*enumerate(urls)], "page_id long, url string")).collect()
    assert {r["url"]: r["verdict"] for r in rows} == urls


def test_languages_on_held_out_texts(spark):
    choose = random.Random(2)
    parts = {"en": "the tion ing and ous wh", "de": "der ung sch ein keit zu", "es": "ción que los ado mente y"}
    texts = [" ".join("".join(choose.choices(parts[l].split(), k=2)) for _ in range(30)) for l in [*parts] * 40]
    docs = documents(spark, texts, [*parts] * 40)
    model = fit_languages(docs.filter("doc_id < 60"))
    rows = identify_languages(docs.filter("doc_id >= 60"), model).collect()
    assert all(r["prediction"]["lang"] == r["lang"] and not r["prediction"]["rejected"] for r in rows)
    assert model.predict(None) == model.predict("123 !?") == ("und", 0.0, True)
    assert model.predict("жжж ььь ъъъ " * 9)[2]
    # Long texts of made-up words in scripts and spellings that were not learned, and single clean words.
    for letters in ("абвгдежзиклмнопрстуфхцчшы", "αβγδεζηθικλμνξοπρστυφχψω", "aäkkiijlmnoöppttuuvyy"):
        for n in (40, 1000, 5000):
            assert model.predict(" ".join("".join(choose.choices(letters, k=7)) for _ in range(n)))[2], (letters, n)
    assert not any(model.predict(word)[2] for word in ("thetion", "The", "derung", "quelos"))
    assert fit_languages(docs.limit(0)).predict("the")[0] == "und"


def test_benchmark_leaks(spark):
    question = "If Tom buys 12 apples for 3 dollars each, how many dollars does Tom pay in total to the old shop?"
    items = spark.createDataFrame([(7, question), (8, "too short"), (9, None)], "item_id long, text string")
    texts = [
        f"before. {question} after", question.upper(), None, "", "clean text about apples and the old shop",
        "If Anna buys 7 apples for 2 euros each, how many euros does Anna pay in total to the old shop?",
        "If Anna buys 7 apples for 2 euros each, how many euros does Bob pay in total to the old shop?",
    ]
    docs = documents(spark, texts)
    assert {(r["doc_id"], r["item_id"]) for r in find_leaks(docs, items).collect()} == {(0, 7), (1, 7), (5, 7)}
    left = drop_leaks(docs, items)
    assert {r["doc_id"] for r in left.collect()} == {2, 3, 4, 6}
    assert left.columns == docs.columns


def test_benchmark_leaks_with_names_anywhere(spark):
    question = "{0} has 12 apples. {0} gives 3 apples to {1}. How many apples does {0} have left?"
    items = spark.createDataFrame([(7, question.format("Tom", "Mary"))], "item_id long, text string")
    other = question.format("Anna", "Bob")
    docs = documents(spark, [other, other.upper(), other.lower(), "Anna has 12 pears. How many pears are left to Bob?"])
    assert {r["doc_id"] for r in find_leaks(docs, items).collect()} == {0, 1, 2}

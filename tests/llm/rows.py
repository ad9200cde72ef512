"""Small document tables, made up for the tests."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component string, spans string"


def documents(spark, texts, langs=None):
    """Documents numbered from 0, with extra columns whose names operators use too."""
    langs = langs or ["en"] * len(texts)
    rows = [(k, t, l, f"s{k % 3}", len(t or ""), "x", "y") for k, (t, l) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, SCHEMA)

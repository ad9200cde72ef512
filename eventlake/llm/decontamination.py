"""Benchmark questions in training documents, also with other numbers, names or units.

Texts are reduced to templates: numbers, names and units become typed
placeholders, everything else lower-case words. Only words that the benchmark
uses as ordinary ones can match as such, so any other word of a document counts
as a name, wherever it stands and however it is written. Five-word windows of the
templates are joined by hash. What stood in the placeholders must then fit: in
one copy of a question, a value of the benchmark is always replaced by the same
value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.staging import stage

WINDOW = 5
# Share of a benchmark text's windows that a document must hold.
MIN_SHARE = 0.8
# A window of little but placeholders says nothing.
MIN_LITERAL_WORDS = 3

UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams ounce ounces pound pounds ton tons "
    "ml l liter liters litre litres second seconds minute minutes hour hours day days week weeks month months year years "
    "cent cents dollar dollars euro euros percent degree degrees"
).split()

_GAP = r"\s+"
# A capitalised word within a sentence is a name even if the same word is an ordinary one elsewhere.
_NAME = r"(?<=[\p{Ll}\p{N},;] )(?=\p{Lu}\p{Ll})"
_NOT_WORD = r"[^\p{L}\p{N}_.]+|\.(?!\d)"
_NUMBER = r"^\d[\d.]*$"


def _words(text: Column) -> Column:
    """Words without punctuation, as written; names within a sentence start with an underscore."""
    marked = F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), _NAME, "_")
    return F.btrim(F.regexp_replace(marked, _NOT_WORD, " "))


def ordinary_words(benchmark: DataFrame) -> list[str]:
    """All words of the benchmark but names: those that it capitalises within a sentence and never writes in lower case."""
    words = benchmark.select(F.explode(F.split(_words(F.col("text")), _GAP)).alias("written"))
    lower = F.lower(F.ltrim("written", F.lit("_")))
    ordinary = F.bool_or(F.col("written") == lower) | ~F.bool_or(F.col("written").startswith("_"))
    found = words.groupBy(lower.alias("word")).agg(ordinary.alias("ordinary")).filter("ordinary")
    found = found.filter(~F.col("word").isin(UNITS) & ~F.col("word").rlike(_NUMBER) & (F.col("word") != ""))
    return [r["word"] for r in found.select("word").orderBy("word").collect()]  # a vocabulary, not texts


def _label(word: Column, ordinary: Column) -> Column:
    """An ordinary word itself, else its typed placeholder."""
    return (
        F.when(ordinary, word).when(word.isin(UNITS), "<unit>").when(word.rlike(_NUMBER), "<number>").otherwise("<name>")
    )


def template_windows(texts: DataFrame, vocabulary: list[str], *keys: str) -> DataFrame:
    """Five-word windows of the texts' templates that tell something: ``keys``, ``at``, ``window`` (a hash) and ``slots``.

    ``vocabulary`` are the words that are no names. ``slots`` are the window's
    words where it has placeholders, else null.
    """
    words = texts.select(*keys, F.split(F.lower(_words(F.col("text"))), _GAP).alias("words"))
    split = words.withColumn("template", F.transform("words", lambda w: _label(w, w.isin(vocabulary))))
    starts = F.slice("template", F.lit(1), F.greatest(F.size("template") - WINDOW + 1, F.lit(0)))

    def window(first: Column, at: Column) -> Column:
        words = [first, *(F.get("template", at + k) for k in range(1, WINDOW))]
        joined = F.concat(*words)
        slots = F.when(F.contains(joined, F.lit("<")), F.slice("words", at + 1, F.lit(WINDOW)))
        # Names and numbers both start with "<n".
        return F.when(
            F.size(F.split(joined, "<n")) - 1 <= WINDOW - MIN_LITERAL_WORDS,
            F.struct(at.alias("at"), F.xxhash64(*words).alias("window"), slots.alias("slots")),
        )

    return split.select(*keys, F.inline(F.array_compact(F.transform(starts, window))))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Documents that hold a benchmark text: ``doc_id``, ``text_hash``, ``item_id`` and ``share`` of its windows found.

    ``benchmark`` has ``item_id`` and ``text``; items of fewer than five words
    are too short to recognise and never found. Null texts are empty. Equal
    rows give one row; documents that share an id, or lack one, are told apart
    by ``text_hash``. Other columns are ignored.
    """
    vocabulary = ordinary_words(benchmark)

    def mark(word: Column) -> Column:
        """Names with an underscore, to tell them from ordinary words that are written the same."""
        name = _label(word, word.isin(vocabulary)) == "<name>"
        return F.when(name, F.concat(F.lit("_"), F.ltrim(word, F.lit("_")))).otherwise(word)

    items = template_windows(benchmark.select("item_id", "text").distinct(), vocabulary, "item_id").select(
        "item_id", F.col("at").alias("item_at"), "window", F.transform("slots", mark).alias("item_slots")
    )
    # Stored, its size is known, and Spark can see whether it is small enough to broadcast.
    items = stage(items, "benchmark-windows")
    totals = items.groupBy("item_id").agg(F.count_distinct("window").alias("windows"))

    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    matches = template_windows(keyed, vocabulary, "doc_id", "text_hash").join(items, "window")
    written = F.transform("slots", lambda w: F.ltrim(w, F.lit("_")))
    pairs = F.coalesce(F.arrays_zip(F.col("item_slots").alias("item"), written.alias("doc")), F.array())
    pairs = F.array_distinct(F.flatten(F.collect_set(pairs)))
    copies = matches.groupBy("doc_id", "text_hash", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        F.collect_set("window").alias("windows"), pairs.alias("pairs")
    )
    consistent = F.size("pairs") == F.size(F.array_distinct(F.transform("pairs", lambda p: p["item"])))
    found = copies.filter(consistent).select("doc_id", "text_hash", "item_id", F.explode("windows").alias("window"))
    found = found.groupBy("doc_id", "text_hash", "item_id").agg(F.count_distinct("window").alias("found"))
    share = F.col("found") / F.col("windows")
    return found.join(totals, "item_id").select("doc_id", "text_hash", "item_id", share.alias("share")).filter(
        F.col("share") >= min_share
    )


def drop_leaks(documents: DataFrame, benchmark: DataFrame, min_share: float = MIN_SHARE) -> DataFrame:
    """Keep the documents that hold no benchmark text, with all their columns."""
    leaks = stage(find_leaks(documents, benchmark, min_share).select("doc_id", "text_hash").distinct(), "leaks")
    same = documents["doc_id"].eqNullSafe(leaks["doc_id"]) & (F.xxhash64(documents["text"]) == leaks["text_hash"])
    return documents.join(leaks, same, "left_anti")

"""Benchmark items that leaked into documents, also with other numbers, names or units.

Words become a template: numbers, names and units turn into typed placeholders. Windows
of template words are hashed, and the windows of documents joined with those of the
items. Where enough of an item is found close together, the placeholders are compared:
each value of the item must stand for one value of the document throughout, as it does
when a question was given new parameters, unless most of it is copied as it is. All of it is expressed in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.common import rows_among
from ledgerloom.session import cut_lineage, read_table

WINDOW_WORDS = 6
# Of a window's words, so many must be plain, or its template says too little and its words count.
PLAIN_WORDS = 4
# Items from so many words on are searched inside documents.
SHORTEST_RUN = 3
# Share of an item's windows that a document must have.
COVERAGE = 0.4
UNITS = ("mm", "cm", "m", "km", "inches", "inch", "feet", "foot", "ft", "yards", "miles", "mile", "mg", "g", "kg", "grams", "pounds", "lb", "oz",
         "ml", "l", "liters", "litres", "gallons", "seconds", "minutes", "hours", "days", "weeks", "months", "years", "percent", "dollars", "euros", "cents",
         "degrees", "watts", "volts", "mph", "kmh")


def words_of(text: str | Column) -> Column:
    """The words of a text, cut at white space; NULL has none."""
    plain = F.trim(F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"\s+", " "))
    return F.when(plain == "", F.array().cast("array<string>")).otherwise(F.split(plain, " "))


def template_of(text: str) -> Column:
    """One template word for each word: ``#`` a number, ``%`` a unit after one, ``@`` a name, else lower-case letters."""
    plain = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"\s+", " "))
    plain = F.translate(plain, "#@%", "")
    plain = F.regexp_replace(plain, r"([^.!?: ] )[\"'(]?\p{Lu}[\p{L}'-]*", "$1@")  # a capital inside a sentence
    numbers = F.regexp_replace(plain, r"(?<![^ ])[^ \d]*\d[^ ]*", "#")
    numbers = F.regexp_replace(numbers, rf"(?<=# )(?:{'|'.join(UNITS)})(?![\p{{L}}])", "%")
    plain = F.when(F.col(text).rlike("[0-9]"), numbers).otherwise(plain)
    plain = F.regexp_replace(F.lower(plain), r"[^\p{L} #@%]+", "")
    return F.split(plain, " ")


def _is_plain(word: Column) -> Column:
    return ~word.isin("#", "@", "%", "")


def _is_simple(template: Column) -> Column:
    """Whether all windows have enough plain words, as in texts without placeholders."""
    return (F.size(template) >= PLAIN_WORDS) & F.forall(template, _is_plain)


def _hashed_windows(texts: DataFrame, *keep: str) -> DataFrame:
    """(place, hash) of each window of ``text``: of its template, or of its own words if too few are plain.

    A text shorter than a window is one window.
    """
    placed = texts.select(*keep, "text", template_of("text").alias("template"))
    placed = placed.select(*keep, "template", F.when(~_is_simple(F.col("template")), words_of(F.lower("text"))).alias("words"))
    starts = lambda words: F.slice(words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(1)))
    window = lambda words, k: F.slice(words, k + 1, WINDOW_WORDS)
    template, words = F.col("template"), F.col("words")
    by_template = F.transform(starts(template), lambda _, k: F.xxhash64(window(template, k)))
    by_either = F.transform(starts(words), lambda _, k: F.when(
        F.size(F.filter(window(template, k), _is_plain)) >= PLAIN_WORDS, F.xxhash64(window(template, k))).otherwise(F.xxhash64(F.lit("words"), window(words, k))))
    return placed.select(*keep, "template", F.posexplode(F.when(words.isNull(), by_template).otherwise(by_either)).alias("place", "hash"))


def _short_runs(texts: DataFrame, length: int, *keep: str) -> DataFrame:
    """(place, hash) of each run of ``length`` words of ``text``, as they stand."""
    words = F.col("words")
    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - length + 1, F.lit(0))), lambda _, k: F.xxhash64(F.lit(length), F.slice(words, k + 1, length)))
    return texts.select(*keep, words_of(F.lower("text")).alias("words")).select(*keep, F.posexplode(runs).alias("place", "hash"))


def find_leaks(df: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text",
               coverage: float = COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, changed): which documents hold which items.

    ``coverage`` is the share of the item's windows found in one stretch of the document,
    about as long as the item; ``changed`` lists the item's values that stand for others
    there. Windows with too few plain words are found in exact copies only. Empty and NULL
    texts match nothing; items of one or two words match only documents that consist of
    them. Both tables' ids are integers.
    """
    spark = df.sparkSession
    named = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(text).alias("text"))
    asked = named.select("item_id", words_of("text").alias("item_words"), template_of("text").alias("item_template")).where(F.size("item_words") > 0)
    source = df.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    plain = F.size(F.filter(F.slice("template", F.col("place") + 1, WINDOW_WORDS), _is_plain)) >= PLAIN_WORDS
    windows = _hashed_windows(named, "item_id").select("item_id", F.col("place").alias("item_place"), "hash", plain.alias("plain"))
    placed = _hashed_windows(source, "doc_id").select("doc_id", "place", "hash")
    lengths = asked.select(F.size("item_words").alias("n")).where(F.col("n").between(SHORTEST_RUN, WINDOW_WORDS - 1)).distinct()
    for length in sorted(row.n for row in lengths.collect()):  # three values at most
        whole = named.where(F.size(words_of("text")) == length)
        windows = windows.union(_short_runs(whole, length, "item_id").select("item_id", "place", "hash", F.lit(False)))
        placed = placed.union(_short_runs(source, length, "doc_id"))
    # Stretches start every half length of the item and are one and a half long, so each copy lies within one.
    step = F.ceil(F.size("item_words") / 2).cast("int").alias("step")
    windows = cut_lineage(windows.join(asked.select("item_id", step), "item_id"), spark, "item-windows")
    sizes = windows.groupBy("item_id").agg(F.count_distinct("item_place").alias("size"), F.count_distinct(F.when(F.col("plain"), F.col("item_place"))).alias("plain_size"))

    bucket = F.floor(F.col("place") / F.col("step"))
    hits = placed.join(windows, "hash").select("doc_id", "item_id", F.explode(F.sequence(bucket - 2, bucket)).alias("stretch"), F.struct("item_place", "place", "plain").alias("hit"))
    stretches = hits.groupBy("doc_id", "item_id", "stretch").agg(F.array_sort(F.collect_set("hit")).alias("hits")).join(sizes, "item_id")
    share = lambda found, size: F.coalesce(F.size(F.array_distinct(found["item_place"])) / F.nullif(F.col(size), F.lit(0)), F.lit(0.0))
    stretches = stretches.withColumn("coverage", F.greatest(share(F.col("hits"), "size"), share(F.filter("hits", lambda h: h.plain), "plain_size")))
    found = cut_lineage(stretches.where(F.col("coverage") >= coverage).groupBy("doc_id", "item_id").agg(
        F.collect_set(F.struct("coverage", "size", "hits")).alias("found")), spark, "item-hits")

    # Of the places of an item's window, the one that fits the others best counts.
    both = rows_among(source, found, "doc_id").join(found, "doc_id").select("doc_id", "item_id", "found", words_of("text").alias("words")).join(asked, "item_id")
    both = both.select("doc_id", "item_id", "words", "item_words", "item_template", F.inline("found"))
    shifts = F.array_sort(F.transform("hits", lambda h: h.place - h.item_place))
    both = both.withColumn("middle", F.get(shifts, F.floor(F.size("hits") / 2).cast("int")))
    ranked = F.array_sort(F.transform("hits", lambda h: F.struct(h.item_place.alias("item_place"), F.abs(h.place - h.item_place - F.col("middle")).alias("off"), h.place.alias("place"))))
    both = both.withColumn("ranked", ranked)
    both = both.withColumn("matched", F.filter("ranked", lambda h, k: (k == 0) | (F.get("ranked", k - 1)["item_place"] != h.item_place)))

    # Values behind the placeholders, window by window.
    bare = lambda word: F.regexp_replace(F.lower(word), r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "")
    offsets = F.sequence(F.lit(0), F.lit(WINDOW_WORDS - 1))
    slots = F.transform("matched", lambda h: F.transform(
        F.filter(offsets, lambda k: F.get("item_template", h.item_place + k).isin("#", "@", "%")),
        lambda k: F.struct((h.item_place + k).alias("at"), bare(F.get("item_words", h.item_place + k)).alias("item"), bare(F.get("words", h.place + k)).alias("document"))))
    both = both.select("doc_id", "item_id", "coverage", "size", slots.alias("slots"))
    both = both.withColumn("each", F.array_distinct(F.flatten("slots")))
    both = both.withColumn("values", F.array_distinct(F.transform("each", lambda v: F.struct(v["item"].alias("item"), v.document.alias("document")))))
    one_each = F.size("values") == F.size(F.array_distinct("values.item"))
    # A copy that kept enough windows, or half of the values, is one whatever the others became.
    same = lambda v: v["item"] == v.document
    literal = (F.size(F.filter("slots", lambda window: F.forall(window, same))) >= F.col("size") * coverage) | (2 * F.size(F.filter("each", same)) >= F.size("each"))
    changed = F.filter("values", lambda v: ~same(v))
    best = both.where(one_each | literal).withColumn("changed", changed).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("coverage", -F.size("changed"), "changed")).alias("best"))
    return best.select("doc_id", "item_id", "best.coverage", "best.changed")


def run_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold which items of the ``benchmark`` table."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))

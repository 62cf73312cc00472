"""Find benchmark questions in documents, also with their numbers and names changed.

Numbers, units and names are replaced by typed placeholders, which leaves the
template of a text. Windows of template words are matched by hash between
benchmark items and documents. An item counts as found in a document when
enough of its windows occur there and the replaced values are consistent: each
value of the item stands for one value throughout. Both are judged for each place
of the document where the item may occur, so other versions of the question
elsewhere in the text do not hide it.

Whether the capitalised first word of a sentence is a name cannot be told from
the word. So texts are read in two ways, with such words as they stand and with
all of them replaced, and an item counts as found if either reading matches.

An item without a useful window, because it is short or nearly all numbers and
names, is found where its exact words occur in order, values included.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeledger.llm.storage import written

WINDOW_WORDS = 5
FOUND_SHARE = 0.8  # of an item's windows
CONSISTENT_SHARE = 0.8  # of the places of values that an item repeats
LITERAL_WORDS = 3  # a window with fewer words beside its placeholders proves nothing
BROADCAST_WINDOWS = 500_000  # at 20 bytes each

UNITS = (
    "mm|cm|m|km|inches|inch|feet|ft|yards|miles|mile|mg|g|kg|tons|pounds|lbs|ounces|oz|ml|l|litres|liters|gallons|"
    "seconds|minutes|hours|hour|days|day|weeks|months|years|dollars|cents|euros|usd|eur|percent|mph|kmh|degrees"
)
# A mark before a word says what it is: number, unit, name, or a capitalised word that may be a name.
_NUMBER, _UNIT, _NAME, _FIRST = "\u0001", "\u0002", "\u0003", "\u0004"


def marked_words(text: Column) -> Column:
    """Lower-case words of a text, those to be replaced with a leading mark.

    A name is a capitalised word right after a word or comma. Elsewhere, as at
    the start of a sentence, a capitalised word may be a name.
    """
    text = F.regexp_replace(F.coalesce(text, F.lit("")), f"[{_NUMBER}{_UNIT}{_NAME}{_FIRST}]", " ")
    text = F.regexp_replace(text, r"(?<=[\p{L}\p{N}],? )(\p{Lu}\p{Ll}+)", f"{_NAME}$1")
    text = F.regexp_replace(text, rf"(?<![\p{{L}}\p{{N}}{_NAME}])(\p{{Lu}}\p{{Ll}}+)", f"{_FIRST}$1")
    text = F.regexp_replace(F.lower(text), rf"(?<![\p{{L}}\p{{N}}])(\d+(?:[.,]\d+)*)(?:\s?({UNITS})(?![\p{{L}}\p{{N}}]))?", f" {_NUMBER}$1 {_UNIT}$2 ")
    text = F.regexp_replace(text, f"{_UNIT} ", " ")
    return F.split(F.regexp_replace(F.trim(F.regexp_replace(text, rf"[^\p{{L}}\p{{N}}{_NUMBER}{_UNIT}{_NAME}{_FIRST}]+", " ")), r"(?<=\d) (?=\d)", "."), " ")


def template_words(marked: Column, first_words: bool = False) -> Column:
    """The words with every marked one reduced to its mark; first words of sentences stay unless ``first_words``."""
    joined = F.translate(F.array_join(marked, " "), _FIRST, _NAME if first_words else "")
    return F.split(F.regexp_replace(joined, f"([{_NUMBER}{_UNIT}{_NAME}])[^ ]+", "$1"), " ")


def _windows(words: Column) -> Column:
    """Hash of every window of template words, in order; none for shorter texts."""
    last = F.size(words) - WINDOW_WORDS
    hashes = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS)))
    return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Windows of every item in both readings (item_id, first_words, item_at, window, windows in the reading).

    Repeated items and windows that hold hardly any literal word are left out.
    """
    texts = items.select("item_id", "text").filter("item_id is not null").distinct()
    marked = texts.select("item_id", marked_words(F.col("text")).alias("marked"))
    readings = F.array(*(F.struct(F.lit(first).alias("first_words"), template_words(F.col("marked"), first).alias("words")) for first in (False, True)))
    words = marked.select("item_id", F.explode(readings).alias("reading")).select("item_id", "reading.*")
    listed = words.select("item_id", "first_words", "words", F.posexplode(_windows(F.col("words"))).alias("item_at", "window"))
    inside = F.slice("words", F.col("item_at") + 1, WINDOW_WORDS)
    literal = F.size(F.filter(inside, lambda w: ~w.isin(_NUMBER, _UNIT, _NAME)))
    useful = listed.filter(literal >= LITERAL_WORDS).select("item_id", "first_words", "item_at", "window")
    totals = useful.groupBy("item_id", "first_words").agg(F.count_distinct("window").alias("windows"))
    return useful.join(totals, ["item_id", "first_words"])


def _document_windows(texts: DataFrame) -> DataFrame:
    """Windows of documents (doc_id, doc_at, window); two at a place where the readings differ."""
    marked = texts.select("doc_id", marked_words(F.col("text")).alias("marked"))
    words = marked.select("doc_id", *(template_words(F.col("marked"), first).alias(f"words{first:d}") for first in (False, True)))
    both = words.select("doc_id", F.posexplode(F.arrays_zip(_windows(F.col("words0")).alias("a"), _windows(F.col("words1")).alias("b"))).alias("doc_at", "of"))
    return both.select("doc_id", "doc_at", F.explode(F.array_distinct(F.array("of.a", "of.b"))).alias("window"))


def benchmark_matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, share of its windows found.

    ``docs`` needs doc_id and text, ``items`` item_id and text. NULL and texts
    without words match nothing, rows without an id are passed over, and
    repeated rows give one match.
    """
    wanted = written(benchmark_windows(items), "benchmark-windows")
    bounded = wanted.count() <= BROADCAST_WINDOWS
    texts = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    hits = written(_document_windows(texts).join(F.broadcast(wanted) if bounded else wanted, "window"), "benchmark-hits")

    reading = ["doc_id", "item_id", "first_words"]
    found = hits.groupBy(*reading).agg((F.count_distinct("window") / F.max("windows")).alias("share"))
    found = written(found.filter(F.col("share") >= FOUND_SHARE), "benchmark-found")

    placed = hits.join(found, reading, "left_semi").withColumn("place", F.explode(_places()))
    whole = placed.groupBy(*reading, "place").agg((F.count_distinct("window") / F.max("windows")).alias("share"))
    placed = placed.join(whole.filter(F.col("share") >= FOUND_SHARE), [*reading, "place"], "left_semi")
    placed = written(placed, "benchmark-places")
    consistent = placed.select(*reading, "place").distinct().join(_inconsistent(placed, texts, items), [*reading, "place"], "left_anti")
    found = found.join(consistent, reading, "left_semi").select("doc_id", "item_id", "share")
    exact = _exact_matches(texts, items, wanted)
    return (found if exact is None else found.unionByName(exact)).groupBy("doc_id", "item_id").agg(F.max("share").alias("share"))


def _plain_words(text: Column) -> Column:
    """Lower-case words of a text with numbers, units and names as they stand."""
    return F.filter(F.transform(marked_words(text), lambda w: F.translate(w, _NUMBER + _UNIT + _NAME + _FIRST, "")), lambda w: w != "")


def _exact_matches(texts: DataFrame, items: DataFrame, windows: DataFrame) -> DataFrame | None:
    """Documents that hold all words of an item without a useful window, in order; None without such items.

    The first words of an item, at most a window, are matched by hash; then the
    whole item is compared.
    """
    rest = items.select("item_id", _plain_words(F.col("text")).alias("item_words")).filter("item_id is not null and size(item_words) > 0").distinct()
    rest = rest.join(windows.select("item_id").distinct(), "item_id", "left_anti")
    rest = written(rest.withColumn("start", F.xxhash64(F.slice("item_words", 1, WINDOW_WORDS))), "benchmark-short-items")
    # At most WINDOW_WORDS numbers.
    sizes = [n for (n,) in rest.select(F.least(F.size("item_words"), F.lit(WINDOW_WORDS))).distinct().collect()]
    if not sizes:
        return None
    words = texts.select("doc_id", _plain_words(F.col("text")).alias("words"))
    at_place = lambda i: F.array(*(F.xxhash64(F.slice("words", i, n)) for n in sizes))
    starts = F.when(F.size("words") > 0, F.transform(F.sequence(F.lit(1), F.size("words")), at_place))
    listed = words.select("doc_id", F.posexplode(starts).alias("doc_at", "starts")).select("doc_id", "doc_at", F.explode("starts").alias("start"))
    hits = listed.join(rest, "start").select("doc_id", "item_id", "doc_at", "item_words")
    short = F.size("item_words") <= WINDOW_WORDS
    to_compare = (F.when(~short, F.col(c)).alias(c) for c in ("doc_at", "item_words"))
    hits = written(hits.select("doc_id", "item_id", *to_compare).distinct(), "benchmark-starts")
    same = F.slice("words", F.col("doc_at") + 1, F.size("item_words")) == F.col("item_words")
    longer = hits.filter("doc_at is not null").join(words, "doc_id").filter(same)
    exact = hits.filter("doc_at is null").select("doc_id", "item_id").unionByName(longer.select("doc_id", "item_id"))
    return exact.select("doc_id", "item_id", F.lit(1.0).alias("share"))


def _places() -> Column:
    """Places of a document that a matching window may belong to, told by where its item would start.

    These are the exact start; two overlapping ranges of starts, for copies with
    some words added or missing; and the whole document, for scattered parts.
    """
    start = F.col("doc_at") - F.col("item_at")
    step = F.ceil(F.col("windows") / 4)
    near = F.floor(start / step)
    places = [("exact", start), ("near", near), ("near", near - 1), ("document", F.lit(0))]
    return F.array(*(F.struct(F.lit(kind).alias("kind"), at.cast("bigint").alias("at")) for kind, at in places))


def _marked(texts: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """Values of texts that some reading replaces, with their position and whether only one with ``first_words`` does."""
    words = texts.distinct().select(key, F.posexplode(marked_words(F.col("text"))).alias(at, value))
    mark = F.substring(value, 1, 1)
    words = words.filter(mark.isin(_NUMBER, _UNIT, _NAME, _FIRST))
    return words.select(key, at, F.translate(value, _FIRST, _NAME).alias(value), (mark == _FIRST).alias("first"))


def _inconsistent(placed: DataFrame, docs: DataFrame, items: DataFrame) -> DataFrame:
    """Places (doc_id, item_id, first_words, place) whose replaced values do not correspond one to one."""
    place = ["doc_id", "item_id", "first_words", "place"]
    aligned = placed.select(*place, "doc_at", "item_at", F.explode(F.sequence(F.lit(0), F.lit(WINDOW_WORDS - 1))).alias("i"))
    aligned = aligned.select(*place, (F.col("doc_at") + F.col("i")).alias("doc_at"), (F.col("item_at") + F.col("i")).alias("item_at")).distinct()
    item_values = _marked(items.select("item_id", "text"), "item_id", "item_at", "item_value")
    doc_values = _marked(docs.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id", "doc_at", "doc_value").drop("first")
    replaced = aligned.join(item_values, ["item_id", "item_at"]).filter(F.col("first_words") | ~F.col("first"))
    pairs = replaced.join(doc_values, ["doc_id", "doc_at"])
    counted = pairs.groupBy(*place, "item_value", "doc_value").agg(F.count(F.lit(1)).alias("n"))
    by_value = counted.groupBy(*place, "item_value").agg(F.max("n").alias("agreeing"), F.sum("n").alias("n"))
    by_value = by_value.filter("n > 1")  # a value that occurs once cannot contradict itself
    total = by_value.groupBy(*place).agg((F.sum("agreeing") / F.sum("n")).alias("consistent"))
    return total.filter(F.col("consistent") < CONSISTENT_SHARE).select(*place)

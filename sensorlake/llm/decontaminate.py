"""Finds benchmark items in documents, also where their numbers, names or units were changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import bind, stored, words

# Units that may follow a number, lower case.
UNITS = ["mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "ft", "yard", "yards", "mile", "miles", "g", "kg", "mg",
         "lb", "lbs", "pound", "pounds", "ounce", "ounces", "oz", "s", "sec", "second", "seconds", "min", "minute", "minutes",
         "h", "hr", "hrs", "hour", "hours", "day", "days", "week", "weeks", "month", "months", "year", "years", "l", "ml",
         "liter", "liters", "litre", "litres", "gallon", "gallons", "dollar", "dollars", "euro", "euros", "cent", "cents",
         "percent", "degree", "degrees", "kmh", "mph", "w", "kw", "v", "hz", "watt", "watts", "kilowatt", "kilowatts",
         "volt", "volts", "hertz", "ton", "tons", "tonne", "tonnes",
         *[f"{size}{unit}{end}" for size in ("milli", "centi", "kilo") for unit in ("meter", "metre", "gram", "liter", "litre")
           for end in ("", "s")], "meter", "meters", "metre", "metres", "gram", "grams"]
WINDOW = 8
# A run of capitalised words, a run of numbers, or a word. Runs never give back what they matched (``*+``): Java
# would otherwise go one call deeper for each word, and thousands of them would overflow the stack.
TOKENS = r"\p{Lu}\p{L}*(?:[\s'’-]+\p{Lu}\p{L}*)*+|\p{N}+(?:[\s.,:/-]\p{N}+)*+|\p{L}+"


def tokens_of(text: Column) -> Column:
    """Words of a text, with neighbouring capitalised words, and neighbouring numbers, as one token."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKENS), F.lit(0))


def readings(texts: DataFrame, key: str) -> DataFrame:
    """``key``, ``reading`` and ``tokens`` of every text: as written (0), and in lower case (1), which has no names.

    The second reading finds passages copied in other letter case.
    """
    return texts.select(key, F.posexplode(F.array(
        tokens_of(F.col("text")), tokens_of(F.lower("text")))).alias("reading", "tokens"))


def template(tokens: Column) -> Column:
    """Tokens with numbers, units after a number and capitalised words replaced by typed placeholders."""
    def typed(all_tokens: Column) -> Column:
        def one(t: Column, i: Column) -> Column:
            first, before = F.substring(t, 1, 1), F.substring(F.get(all_tokens, i - 1), 1, 1)
            return (F.when(first.between("0", "9"), F.lit("<number>"))
                    .when((i > 0) & before.between("0", "9") & F.lower(t).isin(UNITS), F.lit("<unit>"))
                    .when(F.lower(first) != first, F.lit("<name>"))
                    .otherwise(t))
        return F.transform(all_tokens, one)
    return bind(tokens, typed)


def template_windows(tokens: Column) -> Column:
    """Hashes of every 8 consecutive template tokens; none for shorter texts.

    Built by doubling: pairs, then fours, then eights, so that each window costs three hashes.
    """
    def paired(h: Column, step: int) -> Column:
        return bind(h, lambda a: F.transform(a, lambda x, i: F.xxhash64(x, F.get(a, i + step))))

    hashes = F.transform(template(tokens), lambda t: F.xxhash64(t))
    for step in (1, 2, 4):
        hashes = paired(hashes, step)
    return bind(hashes, lambda a: F.slice(a, F.lit(1), F.greatest(F.size(a) - WINDOW + 1, F.lit(0))))


def slots(item: Column, doc: Column, hits: Column, main: Column) -> Column:
    """Placeholders of an item that lie in a window found, with their values in both texts.

    Where windows found at several offsets hold a placeholder, the one nearest to the offset ``main`` counts.
    """
    def plain(value: Column) -> Column:
        return F.regexp_replace(value, r"[\s'’-]+", " ")

    def slot(kind: Column, j: Column) -> Column:
        around = F.filter(hits, lambda h: (h["at"] <= j) & (j < h["at"] + WINDOW))
        offset = F.array_min(F.transform(around, lambda h: F.struct(F.abs(h["offset"] - main), h["offset"].alias("offset"))))["offset"]
        return F.when(kind.isin("<number>", "<name>", "<unit>"), F.struct(
            kind.alias("kind"), ((j == 0) | (j == F.size(item) - 1)).alias("edge"),
            plain(F.get(item, j)).alias("a"), plain(F.get(doc, j + offset)).alias("b")))

    return F.filter(F.transform(template(item), slot), lambda x: x["b"].isNotNull())


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, min_share: float = 0.5) -> DataFrame:
    """One row per document and benchmark item that it contains.

    Both texts, as written and in lower case, become templates, in which a run of names or of numbers is one
    token. Windows of 8 template tokens are joined by hash; an item counts as
    found where the windows found in one stretch of the document cover at least
    ``min_share`` of its tokens, so words may be added or left out between them,
    and where names and numbers are filled in consistently there: equal values of
    the item stand for equal values in the document; different ones may become
    equal. The item's first and last token are not held to that, as
    they may run on into names beside the item.

    Items of fewer than 8 tokens and null or empty texts match nothing. Repeated
    items are compared once for each ``item_id``. Columns: ``doc_id``,
    ``item_id``, ``first_word`` (where the item starts in the document),
    ``share`` (of its tokens found) and ``changed`` (a slot value differs).

    The windows of the benchmark are stored first, so Spark broadcasts them
    only when their real size is under its threshold.
    """
    items = stored(readings(benchmark, "item_id").withColumnRenamed("tokens", "item").where(
        F.size("item") >= WINDOW).distinct(), "benchmark-items")
    windows = stored(items.select("item_id", "reading", F.size("item").alias("size"), F.posexplode(
        template_windows(F.col("item"))).alias("at", "hash")), "benchmark-windows")
    known = stored(windows.select("reading", "hash").distinct(), "benchmark-hashes")
    found = (readings(documents, "doc_id")
             .select("doc_id", "reading", F.posexplode(template_windows(F.col("tokens"))).alias("pos", "hash"))
             .join(known, ["reading", "hash"], "left_semi").join(windows, ["reading", "hash"])
             .withColumn("offset", F.col("pos") - F.col("at")))
    # Stretches overlap by half, so offsets up to an item's length apart always share one.
    stretch = F.floor(F.col("offset") / F.col("size"))
    covered = F.array_distinct(F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + WINDOW - 1))))
    likely = (found.withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
              .groupBy("doc_id", "item_id", "reading", "size", "stretch")
              .agg(F.collect_set(F.struct("at", "offset")).alias("hits"), F.mode("offset", True).alias("main"))
              .withColumn("share", F.size(covered) / F.col("size")).where(F.col("share") >= min_share))
    likely = stored(likely.drop("size", "stretch"), "benchmark-places")
    text = F.when(F.col("reading") == 0, F.col("text")).otherwise(F.lower("text"))
    # Few documents are read again. Their ids alone are a small table, which Spark can send to the texts.
    ids = stored(likely.select("doc_id").distinct(), "benchmark-documents")
    texts = documents.select("doc_id", "text").join(ids, "doc_id", "left_semi")
    placed = (likely.join(texts, "doc_id").join(items, ["item_id", "reading"])
              .withColumn("doc", tokens_of(text)))

    values = F.size(F.array_distinct(F.transform("held", lambda x: x["a"])))
    pairs = F.size(F.array_distinct(F.transform("held", lambda x: F.struct(x["a"], x["b"]))))
    start = F.greatest(F.array_min("hits")["offset"], F.lit(0))
    filled = bind(F.struct("item", "doc", "hits", "main"), lambda s: slots(s["item"], s["doc"], s["hits"], s["main"]))
    return (placed.withColumn("slots", filled)
            .withColumn("held", F.filter("slots", lambda x: ~x["edge"] & (x["kind"] != "<unit>")))
            .where(pairs == values)
            .withColumn("changed", F.exists("slots", lambda x: F.when(x["edge"], ~F.contains(x["b"], x["a"]))
                                            .otherwise(x["a"] != x["b"])))
            .withColumn("first_word", F.size(words(F.concat_ws(" ", F.slice("doc", F.lit(1), start)))))
            .groupBy("doc_id", "item_id")
            .agg(F.min("first_word").alias("first_word"), F.max("share").alias("share"),
                 F.min("changed").alias("changed")))


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = stored(find_benchmark_items(documents, benchmark).select("doc_id").distinct(), "contaminated")
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)

"""Groups spelling variants: rare words one edit away from a much more frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import bind, stored

WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters are reduced to so many symbols, by code point.
SYMBOLS = "01234567"
LETTERS = LOWER + "".join(map(chr, range(0xC0, 0x100)))
REDUCED = "".join(SYMBOLS[ord(c) % len(SYMBOLS)] for c in LETTERS)


def plain_lower(text: Column) -> Column:
    """Lower-cases A to Z only."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def without_one(word: Column, at: Column) -> Column:
    """The word without its character at ``at``, counted from 0."""
    return F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.char_length(word)))


def word_counts(documents: DataFrame, damage: int = 97) -> DataFrame:
    """``word`` and ``n`` of every word of the corpus, in which about one occurrence in ``damage`` is misspelt on purpose.

    Words are runs of Latin letters. Where ``damage`` divides the checksum of
    ``<doc_id>:<word>``, the occurrence loses one letter, so that a corpus without
    errors has variants to find as well. Null texts have no words.
    """
    words = documents.select(F.col("doc_id"), F.explode(F.regexp_extract_all(plain_lower(F.col("text")), F.lit(WORD), F.lit(0))).alias("word"))
    word = F.col("word")
    sums = words.select("word", F.crc32(F.concat(F.col("doc_id").cast("string"), F.lit(":"), word).cast("binary")).alias("h"))
    at = (F.col("h") % F.char_length(word)).cast("int")
    spelt = F.when(F.col("h") % damage == 0, without_one(word, at)).otherwise(word)
    return sums.groupBy(spelt.alias("word")).agg(F.count(F.lit(1)).alias("n"))


def neighbourhood(reduced: Column) -> Column:
    """Keys of a reduced word, of all its replacements of one symbol, and of all its deletions of one.

    An insertion into one word is a deletion from the other, so it is generated there.
    """
    def changed(word: Column) -> Column:
        places = F.sequence(F.lit(0), F.char_length(word) - 1)
        replaced = F.transform(places, lambda i: F.transform(F.array(*map(F.lit, SYMBOLS)), lambda s: F.xxhash64(
            F.concat(F.substring(word, F.lit(1), i), s, F.substring(word, i + 2, F.char_length(word))))))
        deleted = F.transform(places, lambda i: F.xxhash64(without_one(word, i)))
        return F.array_distinct(F.concat(F.flatten(replaced), deleted))
    return bind(reduced, changed)


def near_words(words: DataFrame) -> DataFrame:
    """``(word, other, m)``: every word with each word one edit away, both ways, and that word's count.

    ``words`` has ``word`` and ``n``, one row per word. Reduced words are joined,
    and what meets is compared as written. Each word has dozens of keys, which the
    stored size of the words doesn't show, so they are merged and never broadcast.
    """
    reduced = F.translate("word", LETTERS, REDUCED)
    generated = words.select("word", "n", F.explode(neighbourhood(reduced)).alias("key"))
    known = words.select(F.col("word").alias("other"), F.col("n").alias("m"), F.xxhash64(reduced).alias("key"))
    longer = F.char_length("word") - F.char_length("other")
    met = generated.join(known.hint("merge"), "key").where(longer.isin(0, 1) & (F.levenshtein("word", "other", 1) == 1)).select(
        "word", "n", "other", "m", (longer == 1).alias("both"))
    ways = F.array(F.struct("word", "other", "m"), F.when(F.col("both"), F.struct(
        F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("m"))))
    return met.select(F.explode(F.array_compact(ways)).alias("way")).select("way.*")


def roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` for rows ``(word, form)``: the last word that is reached from form to form.

    Each step doubles the distance looked ahead. A form is at least twice as
    frequent as its word, so there are few steps and no circles. The forms grow
    with the vocabulary and are merged at every size.
    """
    ahead = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        then = ahead.select(F.col("word").alias("root"), F.col("root").alias("further"))
        further = stored(ahead.join(then.hint("merge"), "root", "left").select("word", F.coalesce("further", "root").alias("root"),
                                                                 F.col("further").isNotNull().alias("moved")), "roots")
        ahead = further.select("word", "root")
        if further.where("moved").isEmpty():
            return ahead


def spelling_variants(documents: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Every word of at least ``min_length`` letters and ``min_count`` occurrences, with the form that it is a variant of.

    Two words are near if one inserted, deleted or replaced letter makes one of
    the other. A word's ``form`` is its most frequent near word, the first in code
    point order among equals, if that is at least ``times`` as frequent; else null.
    ``root`` is the last word reached from form to form, or the word itself.
    Further columns: ``n``, ``n_near`` (number of near words) and ``form_n``.
    """
    words = stored(word_counts(documents).where((F.char_length("word") >= min_length) & (F.col("n") >= min_count)), "words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("m")).alias("less"), "other")).alias("best"))
    known = stored(words.join(best.hint("merge"), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.less") >= F.col("n") * times, F.struct(F.col("best.other").alias("form"), (-F.col("best.less")).alias("n")))
        .alias("best")), "variants")
    last = roots(known.where("best IS NOT NULL").select("word", "best.form"))
    return known.join(last.hint("merge"), "word", "left").select(
        "word", "best.form", F.coalesce("root", "word").alias("root"), "n", "n_near", F.col("best.n").alias("form_n"))

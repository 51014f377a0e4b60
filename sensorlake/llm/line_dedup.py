"""Removes lines that repeat, exactly or within a few edits, an earlier line of the corpus."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import bind, stored, unused, word_windows

PLACE = ["doc_id", "pos"]
# Letters whose counts form a line's signature; one edit changes two counts by one at most.
SIGNATURE_LETTERS = ["etaoinsr", "hldcumfp", "gwybvkqj"]  # eight to a 64-bit number
# Counts 0 to 15 in 8 bits each, so that two counts differ in as many bits as steps lie between them on a circle of 16.
COUNT_CODES = [(1 << n) - 1 if n <= 8 else 256 - (1 << n - 8) for n in range(16)]
LENGTH_BIN = 16
CROWD = 100  # lines with a common segment, beyond which they meet only where they leave the earliest one
UNIT, UNITS = 8, 64  # characters in a unit, at least, and units in a line, about
PAIR_WORDS = 4  # 64-bit numbers that mark those pairs


def document_lines(documents: DataFrame) -> DataFrame:
    """Every line that is not blank, with its document and position."""
    return (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
            .where(F.col("line").rlike(r"\S")))


def equal_lines(lines: DataFrame) -> DataFrame:
    """``(doc_id, pos)`` of every line that equals an earlier one; lines travel as 128 bits of hashes."""
    hashed = lines.select(*PLACE, F.xxhash64("line").alias("a"), F.xxhash64(F.lit(1), "line").alias("b"))
    groups = hashed.groupBy("a", "b").agg(F.min(F.struct(*PLACE)).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return hashed.join(groups, ["a", "b"]).where(F.struct(*PLACE) != F.col("first")).select(*PLACE)


def size_class(length: Column) -> Column:
    """The length rounded down to a multiple of half its highest power of two, so 32, 48, 64, 96 and so on."""
    step = F.lit(1) * F.pow(F.lit(2), F.length(F.bin(length)) - 2).cast("int")
    return (length - length % step).cast("int")


def segment_keys(lines: DataFrame, edits: int) -> DataFrame:
    """``(doc_id, pos, key, own)``: hashes of the segments of each line, and of what lies where they may have moved to.

    A line is cut into ``edits + 1`` segments, one half of them counted from its
    start and the other from its end. If two lines are within ``edits`` edits, then
    in one of the halves there is a segment ``i`` without an edit and with no more than
    ``i`` edits between it and the line's end, so it has moved by ``i`` characters at
    most. Segments are sized by length class; a line that is little longer than its
    class's least length belongs to the class below, too. ``own`` marks segments in place.
    """
    size = F.char_length("line")
    classed = lines.select(*PLACE, "line", size.alias("size"), F.explode(
        F.array_distinct(F.array(size_class(size), size_class(size - edits)))).alias("class"))
    width = F.floor(F.col("class") / (edits + 1)).cast("int")
    keys = []
    for n in range(edits + 1):
        front = n <= edits // 2
        i = n if front else edits - n
        start = width * i if front else F.col("size") - width * (i + 1)
        keys += [F.struct(F.xxhash64("class", F.lit(n), F.substring("line", start + shift + 1, width)).alias("key"),
                          F.lit(shift == 0).alias("own")) for shift in range(-i, i + 1)]
    return classed.select(*PLACE, F.inline(F.array(*keys)))


def shared_segments(lines: DataFrame, equal: DataFrame, edits: int) -> DataFrame:
    """The lines that share a segment with another, with those segments, but for lines that equal an earlier one.

    Only hashes and places travel here. Most lines share nothing and are done.
    """
    keys = segment_keys(lines, edits)
    shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bool_or("own").alias("own")).where("n > 1 AND own")
    return (keys.join(shared.select("key"), "key", "left_semi").groupBy(*PLACE)
            .agg(F.collect_list(F.struct("key", "own")).alias("keys")).join(equal, PLACE, "left_anti"))


def lines_at(documents: DataFrame, places: DataFrame) -> DataFrame:
    """``place``, ``line``, ``size`` and ``sig`` of the lines at ``(doc_id, pos)``, read from their documents again.

    The places grow with the corpus, so they are merged with the documents at every size and never broadcast.
    """
    wanted = stored(places.groupBy("doc_id").agg(F.collect_set("pos").alias("wanted")), "places")
    found = documents.select("doc_id", "text").join(wanted.hint("merge"), "doc_id")
    lines = (found.select("doc_id", "wanted", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
             .where(F.array_contains("wanted", F.col("pos"))))
    return lines.select(F.struct(*PLACE).alias("place"), "line", F.char_length("line").alias("size"), signature(F.col("line")).alias("sig"))


def signature(line: Column) -> Column:
    """Codes of the signature's letter counts, each modulo 16, as an array of one number for every eight letters."""
    codes = F.array(*[F.lit(code).cast("bigint") for code in COUNT_CODES])

    def packed(letters: str) -> Column:
        total = F.lit(0).cast("bigint")
        for n, letter in enumerate(letters):
            count = F.length(line) - F.length(F.replace(line, F.lit(letter)))
            total = total.bitwiseOR(F.shiftleft(F.get(codes, count % len(COUNT_CODES)), 8 * n))
        return total
    return F.array(*map(packed, SIGNATURE_LETTERS))


def character_pairs(line: Column) -> Column:
    """Bits that tell which pairs of neighbouring characters occur an odd number of times, as an array of numbers.

    Pairs share bits by hash. An inserted or deleted character changes three bits at most, a replaced one four.
    """
    def odd(pairs: Column, word: int) -> Column:
        mine = F.filter(pairs, lambda h: F.shiftright(h, 6).bitwiseAND(PAIR_WORDS - 1) == word)
        return F.aggregate(mine, F.lit(0).cast("bigint"), lambda bits, h: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), h.bitwiseAND(63).cast("int"))))
    return bind(word_windows(F.split(line, ""), 2), lambda pairs: F.array(*[odd(pairs, n) for n in range(PAIR_WORDS)]))


def bits_apart(a: Column, b: Column, words: int) -> Column:
    """In how many bits two arrays of ``words`` numbers differ."""
    total = F.lit(0)
    for n in range(words):
        total = total + F.bit_count(F.get(a, F.lit(n)).bitwiseXOR(F.get(b, F.lit(n))))
    return total


def departure(line: Column, first: Column, unit: Column, last: Column, edits: int) -> Column:
    """``low`` and ``high``: the units of a line from where it differs from ``first`` to where it has left it.

    It has left where its start is more than ``edits`` edits from every start of
    ``first``. A line that is still equal to ``first`` there can't be within ``edits``
    edits of it. So two lines can only be near if their units overlap.
    """
    def at(text: Column, start: Column, size: Column) -> Column:
        return F.substring(text, start * unit + 1, size)

    low = F.coalesce(F.get(F.filter(F.sequence(F.lit(0), last), lambda i: at(line, i, unit) != at(first, i, unit)), F.lit(0)), last)

    def left(low: Column, n: int) -> Column:
        return F.when((low + n <= last) & F.forall(F.array(*map(F.lit, range(-edits, edits + 1))), lambda shift: F.levenshtein(
            at(line, low, n * unit), at(first, low, n * unit + shift), edits) < 0), low + n)
    return bind(low, lambda low: F.struct(low.alias("low"), F.coalesce(*[left(low, n) for n in (2, 3, 4, 8)], last + 1).alias("high")))


def departures(pairs: DataFrame, lines: DataFrame, edits: int) -> DataFrame:
    """For pairs of places ``at`` and ``first``: where the line leaves the first one from its start and from its end, and its pairs."""
    texts = pairs.join(lines.select(F.col("place").alias("at"), "line"), "at").join(
        lines.select(F.col("place").alias("first"), F.col("line").alias("model")), "first")
    sized = texts.withColumn("unit", F.greatest(F.lit(UNIT), F.floor(F.char_length("model") / UNITS).cast("int"))).select(
        "*", F.floor(F.char_length("line") / F.col("unit")).cast("int").alias("last"),
        F.reverse("line").alias("back"), F.reverse("model").alias("model_back"))

    def leaves(line: str, model: str) -> Column:
        return departure(F.col(line), F.col(model), F.col("unit"), F.col("last"), edits)
    return sized.select("at", "first", leaves("line", "model").alias("head"), leaves("back", "model_back").alias("tail"),
                        character_pairs(F.col("line")).alias("pairs"))


def late_lines(lines: DataFrame, segments: DataFrame, edits: int) -> DataFrame:
    """``(doc_id, pos)`` of the lines within ``edits`` edits of an earlier one; no two lines are equal.

    Each line is first compared with the earliest line of each segment that it has.
    Near copies of one line mostly end there, so their pairs don't multiply. Only
    lines that match none of those are compared with all others of about their
    length that share a segment. Texts are compared only where lengths and counts of
    a few letters allow a match. Many lines may share a segment because each changed
    one text in a place of its own. Those meet only if they leave the earliest line in
    about the same place, and have about the same pairs of neighbouring characters.
    """
    facts = lines.select("place", F.struct("place", "size", "sig").alias("line"))
    keys = stored(segments.select(F.struct(*PLACE).alias("place"), "keys").join(facts, "place").select("line", F.inline("keys")), "segments")
    index = keys.where("own").select("key", F.col("line").alias("other"))
    likely = ((F.col("other.place") < F.col("line.place")) & (F.abs(F.col("other.size") - F.col("line.size")) <= edits)
              & (bits_apart(F.col("other.sig"), F.col("line.sig"), len(SIGNATURE_LETTERS)) <= 2 * edits))

    def near(pairs: DataFrame) -> DataFrame:
        """Places of lines that are near another; each pair fetches its two texts in one join."""
        pairs = stored(pairs.select(F.col("line.place").alias("late"), F.col("other.place").alias("early")).distinct(), "line-pairs")
        sides = pairs.select("late", "early", F.explode(F.array("late", "early")).alias("place"))
        both = sides.join(lines.select("place", "line"), "place").groupBy("late", "early").agg(
            F.min("line").alias("a"), F.max("line").alias("b"))
        return both.where(F.levenshtein("a", "b", edits) >= 0).select(F.col("late").alias("place")).distinct()

    earliest = stored(index.groupBy("key").agg(F.min("other").alias("other"), F.count(F.lit(1)).alias("n")), "earliest-lines")
    matched = stored(near(keys.join(earliest, "key").where(likely)), "near-lines")
    # Lines of nearly equal length share one of two neighbouring bins.
    bins = F.array_distinct(F.array(*[F.floor((F.col("line.size") + d) / LENGTH_BIN) for d in (-edits, edits)]))
    firsts = earliest.select("key", F.col("other.place").alias("first"), "n")
    rest = (keys.join(matched, F.col("line.place") == F.col("place"), "left_anti").join(firsts, "key")
            .where(F.col("first") < F.col("line.place")).select("key", "line", "first", "n", F.explode(bins).alias("bin")))
    binned = index.join(firsts, "key").where(F.col("first") != F.col("other.place")).withColumn("bin", F.floor(F.col("other.size") / LENGTH_BIN))
    few = rest.where(F.col("n") <= CROWD).join(binned.drop("first", "n"), ["key", "bin"]).where(likely)

    crowd = F.col("n") > CROWD
    left = stored(departures(keys.join(firsts.where(crowd), "key").select(F.col("line.place").alias("at"), "first").distinct(), lines, edits), "departures")

    def leaving(rows: DataFrame, side: str) -> DataFrame:
        """The rows of crowds, once for each unit between where the line differs from the first one and where it has left it."""
        found = left.select("first", F.col("at").alias("place"), F.struct("head", "tail", "pairs").alias(f"{side}_left"))
        return (rows.where(crowd).withColumn("place", F.col(f"{side}.place")).join(found, ["first", "place"])
                .select("key", "bin", side, f"{side}_left", F.explode(F.sequence(f"{side}_left.head.low", f"{side}_left.head.high")).alias("unit")))

    a, b = F.col("line_left"), F.col("other_left")
    # A replaced character changes four bits of the pairs, one more or less only three.
    alike = ((F.col("unit") == F.greatest(a.head.low, b.head.low)) & (a.tail.low <= b.tail.high) & (b.tail.low <= a.tail.high)
             & (bits_apart(a.pairs, b.pairs, PAIR_WORDS) <= 4 * edits - F.abs(F.col("other.size") - F.col("line.size"))))
    many = leaving(rest, "line").join(leaving(binned, "other"), ["key", "bin", "unit"]).where(likely & alike)
    others = near(few.select("line", "other").union(many.select("line", "other")))
    return matched.union(others).select("place.*")


def repeated_lines(documents: DataFrame, edits: int = 3, min_length: int = 20) -> DataFrame:
    """``(doc_id, pos)`` of every line that repeats an earlier one; positions count from 0.

    Earlier means in a document of smaller ``doc_id``, or higher up in the same
    one. A line repeats another if the two differ by at most ``edits`` inserted,
    deleted or replaced characters.

    Lines under ``min_length`` characters repeat only equal ones, as few edits
    make one short line of another. Blank lines stay. Null texts have no lines.
    """
    if min_length < 4 * (edits + 1) or 2 * edits >= LENGTH_BIN:
        raise ValueError("too many edits, or lines of under 4 characters for each segment")
    lines = document_lines(documents)
    equal = stored(equal_lines(lines), "equal-lines")
    segments = stored(shared_segments(lines.where(F.char_length("line") >= min_length), equal, edits), "shared-segments")
    met = stored(lines_at(documents, segments), "lines")
    return equal.union(late_lines(met, segments, edits))


def count_repeated_lines(documents: DataFrame, edits: int = 3, min_length: int = 20) -> DataFrame:
    """Per document: ``n_lines``, ``n_removed`` and ``removed``, the positions of the lines to remove."""
    gone = repeated_lines(documents, edits, min_length).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("pos")).alias("removed"))
    return (documents.select("doc_id", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"))
            .join(gone, "doc_id", "left")
            .select("doc_id", "n_lines", F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
                    F.coalesce("removed", F.array().cast("array<int>")).alias("removed")))


def drop_repeated_lines(documents: DataFrame, edits: int = 3, min_length: int = 20, most: float = 1.0) -> DataFrame:
    """The documents without their repeated lines; one that loses all its text goes, as earlier ones hold it.

    A document of whose text more than the share ``most`` repeats stays as it is:
    it may be a near copy of a whole document, which takes whole texts to find. All
    columns stay; ``n_chars``, where present, is brought up to date.
    """
    gone = unused(documents, "gone")
    places = repeated_lines(documents, edits, min_length).groupBy("doc_id").agg(F.collect_set("pos").alias(gone))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains(gone, i)), "\n")
    cut = F.col(gone).isNotNull() & (F.char_length(kept) >= F.char_length("text") * (1 - most))
    cleaned = (documents.join(stored(places, "lines-to-remove"), "doc_id", "left")
               .withColumn(gone, F.when(cut, kept)).where(F.col(gone).isNull() | (F.trim(gone) != "")))
    changed = {"text": F.coalesce(gone, "text")}
    if "n_chars" in documents.columns:
        changed["n_chars"] = F.coalesce(F.char_length(gone), "n_chars").cast(documents.schema["n_chars"].dataType)
    return cleaned.withColumns(changed).select(documents.columns)

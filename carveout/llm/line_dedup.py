"""Removal of lines that repeat an earlier line, exactly or with a few edits.

Two lines within ``edits`` edits share, cut into ``edits`` + 1 segments, at least
one segment unchanged, shifted by no more than the difference in length. So

1. equal lines are grouped first, and only the first place of each goes on,
   however often the line occurs;
2. every distinct line is indexed by its segments, and probes that index with
   its own substrings of the lengths and at the positions where a segment of a
   line up to ``edits`` shorter can stand;
3. the lines that meet are verified in pairs by edit distance, within a band as
   wide as the threshold; for one edit by their common beginning and end. Where
   more than ``CROWD`` lines share a segment, one edit is verified without pairs, to
   the same result: lines are grouped by what is left and right of each character;
4. lines of at least ``LEAST_WORDS`` words also repeat each other if one word is
   changed, added or missing, however long it is. The same segments, cut in words,
   find the lines in question, and the same grouping, by words, verifies them.

A line goes if an earlier line (smaller document id, or earlier in the same
document) is equal, within the edits or, where asked for, within a word. Lines shorter than ``SHORTEST``
characters differ in meaning by a letter, so for them only equal ones count.
Everything is DataFrame operations: joins on hashes, whose hot keys adaptive
execution splits, and grouped minima.

Defined results: null and empty texts are returned as they are; lines of white
space only are never repeats and go only with the lines around them, at the
ends of a text; a document whose every line repeats others is dropped; rows
that repeat an id count as one document; rows without an id are returned as
they are. All columns are kept, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carveout.sources.scratch import Scratch

EDITS = 1
"""Most inserted, deleted or changed characters between a line and its repeat."""

SHORTEST = 20
"""Characters from which a line may differ from its repeat."""

LEAST_WORDS = 10
"""Words from which a line may differ from its repeat by a whole word."""

CROWD = 30
"""Most lines that are compared in pairs because they share a segment."""


FIRST_HALF, LAST_HALF = 1, 3
"""Lowest two bits of keys of a line's halves in words; those of segments in characters are even."""


def _segment(i: int, length: Column, edits: int) -> tuple[Column, Column]:
    """Start (from 0) and length of segment ``i`` of a line; the last segments take the remainder."""
    parts = edits + 1
    short = F.floor(length / parts).cast("int")
    longer = length - short * parts
    before = F.greatest(F.lit(0), F.lit(i) - (F.lit(parts) - longer))
    return short * i + before, short + F.when(F.lit(i) >= F.lit(parts) - longer, 1).otherwise(0)


def _hashed(line: Column, start: Column, size: Column, i: int, length: Column) -> Column:
    """Key of a substring as segment ``i`` of a line of ``length`` characters."""
    return F.xxhash64(F.substring(line, start + 1, size), F.lit(i), length)


def _character_keys(line: Column, length: Column, edits: int) -> list[tuple[Column, bool]]:
    """Keys of a line's own segments, and those under which it finds lines no longer than itself.

    Segment ``i`` of another line can have moved by at most ``i`` edits on its left
    and by the edits that its right side leaves, given the difference in length.
    Own keys are marked; they find the other lines that have them, too.
    """
    keys = []
    for less in range(edits + 1):
        other = length - less
        for i in range(edits + 1):
            start, size = _segment(i, other, edits)
            for shift in range(max(-i, less - (edits - i)), min(i, less + (edits - i)) + 1):
                at = start + shift
                fits = (at >= 0) & (at + size <= length)
                keys.append((F.when(fits, _hashed(line, at, size, i, other)), not less and not shift))
    return [(key.bitwiseAND(F.lit(-2)), own) for key, own in keys]


def _word_keys(line: Column, count: Column) -> list[tuple[Column, bool]]:
    """As above for the halves of a line in words, for lines as long or a word shorter.

    The lowest two bits of a key tell which half it stands for, see ``FIRST_HALF``.
    """
    keys = []
    for other, own in ((count, True), (count - 1, False)):
        first = F.floor(other / 2).cast("int")
        for i, words in enumerate((first, first - other)):
            part = F.call_function("substring_index", line, F.lit(" "), words)
            keys.append((F.when(count >= LEAST_WORDS, F.xxhash64(part, other).bitwiseAND(F.lit(-4)).bitwiseOR(F.lit((FIRST_HALF, LAST_HALF)[i]))), own))
    return keys


def _lines(texts: DataFrame) -> DataFrame:
    """``hash`` (128 bits), ``id``, ``number``, ``line`` and ``size`` of every line that is more than spaces."""
    split = texts.select("id", F.posexplode(F.split("text", "\n", -1)).alias("number", "line")).where("trim(line) != ''")
    return split.select(F.unhex(F.md5("line")).alias("hash"), "id", "number", "line", F.length("line").alias("size"))


def _close(lines: DataFrame, scratch: Scratch, edits: int, words: bool) -> DataFrame:
    """``key``, ``short`` (64 bits of the hash) and ``indexed`` of the distinct lines that share a segment with another.

    Keys of segments in words are odd, those of segments in characters even. The
    keys that two lines have are found first, and written, as they are few; the
    lines' keys are then computed again, which costs less than storing them all.
    """
    line, size = F.col("line"), F.col("size")
    counted = lines.where(size >= SHORTEST).withColumn("words", size - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)
    keys = _character_keys(line, size, edits) + (_word_keys(line, F.col("words")) if words else [])
    # Keys are columns first, as only there Spark computes what they have in common once.
    columns = counted.select(F.xxhash64("hash").alias("short"), *[key.alias(f"key_{i}") for i, (key, _) in enumerate(keys)])
    keyed = columns.select("short", F.stack(F.lit(len(keys)), *[c for i, (_, own) in enumerate(keys) for c in (F.col(f"key_{i}"), F.lit(own))]).alias("key", "indexed")).where("key is not null")
    shared = keyed.groupBy("key").agg(F.min("short").alias("low"), F.max("short").alias("high")).where("low != high").select("key")
    return keyed.join(scratch.materialize(shared, "shared"), "key").distinct()


def _pairs(close: DataFrame) -> DataFrame:
    """Pairs of lines, by short hash, where one finds a segment of the other."""
    other = close.where("indexed").select("key", F.col("short").alias("other"))
    met = close.select("key", "short").join(other, "key").where("short != other")
    return met.select(F.least("short", "other").alias("one"), F.greatest("short", "other").alias("two")).distinct()


def _one_edit(one: Column, two: Column) -> Column:
    """Whether two texts are one edit apart, from the length of their common beginning.

    It is found by halving steps, so even texts of a million characters are
    compared in a few passes.
    """
    least = F.least(F.length(one), F.length(two))
    steps = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(least + 1)).cast("int")), lambda i: F.pow(F.lit(2.0), F.ceil(F.log2(least + 1)) - i).cast("int"))
    longer = lambda at, step: (at + step <= least) & (F.substring(one, at + 1, step) == F.substring(two, at + 1, step))
    same = F.aggregate(steps, F.lit(0), lambda at, step: F.when(longer(at, step), at + step).otherwise(at))
    rest = lambda text, other, at: F.substring(text, at + 1 + (F.length(text) >= F.length(other)).cast("int"), F.length(text))
    return (F.abs(F.length(one) - F.length(two)) <= 1) & F.transform(F.array(same), lambda at: rest(one, two, at) == rest(two, one, at))[0]


def _later_of_pairs(pairs: DataFrame, known: DataFrame, edits: int) -> DataFrame:
    """The later line of every pair within the edits, and the document of the earlier."""
    one, two = (known.select(F.col("short").alias(n), F.struct("hash", "first", "line").alias(f"line_{n}")) for n in ("one", "two"))
    a, b = F.col("line_one.line"), F.col("line_two.line")
    near = pairs.join(one, "one").join(two, "two").where(_one_edit(a, b) if edits == 1 else F.levenshtein(a, b, edits) >= 0)
    later = F.when(F.col("line_one.first") < F.col("line_two.first"), F.col("line_two.hash")).otherwise(F.col("line_one.hash"))
    return near.select(later.alias("hash"), F.least("line_one.first", "line_two.first")["id"].alias("source"))


def _all_of(hashes: Column) -> Column:
    return F.aggregate(hashes, F.lit(0).cast("bigint"), lambda one, other: one.bitwiseXOR(other))


def _first_of(hashes: Column) -> Column:
    """The combined hashes of the first 0, 1, 2 ... elements.

    Summed in blocks of about the square root of their number, so that a line of
    a hundred thousand words takes seconds. Arrays of one element name a value.
    """
    size, step = F.size(hashes), F.greatest(F.lit(1), F.ceil(F.sqrt(F.size(hashes))).cast("int"))

    def by_blocks(v: Column) -> Column:
        blocks = F.sequence(F.lit(0), F.floor(v["size"] / v["step"]).cast("int"))
        whole = F.transform(blocks, lambda k: _all_of(F.slice(v["hashes"], k * v["step"] + 1, v["step"])))
        before = F.transform(F.array(whole), lambda sums: F.transform(blocks, lambda k: _all_of(F.slice(sums, F.lit(1), k))))[0]

        def places(before: Column) -> Column:
            block = lambda i: F.floor(i / v["step"]).cast("int")
            return F.transform(F.sequence(F.lit(0), v["size"]), lambda i: before[block(i)].bitwiseXOR(_all_of(F.slice(v["hashes"], block(i) * v["step"] + 1, i % v["step"]))))

        return F.transform(F.array(before), places)[0]

    return F.transform(F.array(F.struct(hashes.alias("hashes"), size.alias("size"), step.alias("step"))), by_blocks)[0]


def _gaps(known: DataFrame, separator: str) -> DataFrame:
    """Every line without each of its parts, and as it is around each place between them.

    ``place`` and the hashes ``a`` and ``b`` stand for what is left and right of
    a gap: parts count from the start of a line on its left and from the end on
    its right. ``lacks`` tells whether a part is left out.

    A line differs from one with the same first half only from its middle on, and
    from one with the same last half only up to there. ``starts`` and ``ends`` tell
    whether there is such a line; places that cannot matter are left out.
    """
    parts = known.select("hash", "first", "starts", "ends", F.split("line", separator).alias("parts")).withColumn("n", F.size("parts"))
    lowest = F.when(F.col("ends"), 0).otherwise(F.floor((F.col("n") - 1) / 2).cast("int"))
    highest = F.when(F.col("starts"), F.col("n")).otherwise(F.floor(F.col("n") / 2).cast("int"))
    for name in ("a", "b"):
        left = F.transform("parts", lambda part, i: F.xxhash64(F.lit(f"{name} left"), i, part))
        right = F.transform("parts", lambda part, i: F.xxhash64(F.lit(f"{name} right"), F.col("n") - i, part))
        parts = parts.withColumn(f"{name}_left", _first_of(left)).withColumn(f"{name}_right", _first_of(right))
    parts = parts.drop("parts").withColumn("place", F.explode(F.sequence(lowest, highest))).withColumn("lacks", F.explode(F.array(F.lit(False), F.lit(True)))).where("place < n or not lacks")
    after = F.col("place") + F.col("lacks").cast("int")
    side = lambda name: F.get(f"{name}_left", F.col("place")).bitwiseXOR(F.get(f"{name}_right", F.col("n"))).bitwiseXOR(F.get(f"{name}_right", after))
    return parts.select("hash", "first", "place", "lacks", side("a").alias("a"), side("b").alias("b"))


def _later_by_part(known: DataFrame, separator: str, scratch: Scratch, name: str) -> DataFrame:
    """Lines that differ from an earlier one by one part, found without pairs.

    Lines that agree without the part at one place differ in that part only; a
    line that agrees so with another as it is around that place lacks the part.
    """
    gap = ["place", "a", "b"]
    gaps = scratch.materialize(_gaps(known, separator).withColumn("short", F.xxhash64(*gap)), name)
    # Hardly any gap occurs twice. Those that may are found by a short hash, and only they are grouped in full.
    twice = gaps.groupBy("short").agg(F.count("*").alias("n"), F.count_if("lacks").alias("lacking")).where("n > 1 and lacking > 0").select("short")
    gaps = scratch.materialize(gaps.join(scratch.materialize(twice, f"{name}-twice"), "short"), f"{name}-shared")
    earliest = gaps.groupBy(*gap).agg(F.min(F.when(F.col("lacks"), F.col("first"))).alias("lacking"), F.min(F.when(~F.col("lacks"), F.col("first"))).alias("whole"))
    earliest = scratch.materialize(earliest.where("lacking is not null"), f"{name}-earliest")
    source = F.when(F.col("lacks"), F.least("lacking", "whole")).otherwise(F.col("lacking"))
    return gaps.join(earliest, gap).where(source < F.col("first")).select("hash", source["id"].alias("source"))


def _repeats(texts: DataFrame, scratch: Scratch, edits: int, words: bool) -> DataFrame:
    """``id``, ``number`` and ``size`` of every line that repeats an earlier one, and the ``source`` that has it first."""
    texts = texts.where("id is not null")
    lines = _lines(texts)
    place = F.struct("id", "number")
    firsts = scratch.materialize(lines.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")), "lines")
    close = scratch.materialize(_close(lines, scratch, edits, words), "close")
    by_word = F.col("key").bitwiseAND(F.lit(1)) == 1
    crowds = close.where(~by_word).groupBy("key").agg(F.count_distinct("short").alias("n")).where(F.col("n") > CROWD) if edits == 1 else close.limit(0)
    crowds = scratch.materialize(crowds.select("key"), "crowds")
    pairs = scratch.materialize(_pairs(close.where(~by_word).join(crowds, "key", "left_anti")), "pairs")
    crowded = close.join(crowds.withColumn("crowded", F.lit(True)), "key", "left")

    # The texts of the lines that met, fetched from their first places.
    half = F.col("key").bitwiseAND(F.lit(3))
    halves = [F.bool_or(half == bits).alias(name) for name, bits in (("starts", FIRST_HALF), ("ends", LAST_HALF))]
    sought = crowded.groupBy("short").agg(F.coalesce(F.bool_or("crowded"), F.lit(False)).alias("crowded"), *halves)
    sought = firsts.withColumn("short", F.xxhash64("hash")).join(sought, "short")
    listed = sought.groupBy("first.id").agg(F.collect_list(F.struct(F.col("first.number").alias("number"), "hash", "short", "crowded", "starts", "ends")).alias("wanted"))
    held = texts.join(listed, "id").select(F.split("text", "\n", -1).alias("lines"), "id", F.explode("wanted").alias("w"))
    known = scratch.materialize(held.select("w.hash", "w.short", "w.crowded", "w.starts", "w.ends", F.struct("id", "w.number").alias("first"), F.expr("lines[w.number]").alias("line")), "known")
    later = _later_of_pairs(pairs, known, edits).unionByName(_later_by_part(known.where("crowded").withColumns({"starts": F.lit(True), "ends": F.lit(True)}), "", scratch, "characters"))
    if words:
        later = later.unionByName(_later_by_part(known.where("starts or ends"), " ", scratch, "words"))
    later = later.groupBy("hash").agg(F.min("source").alias("source"))

    changed = firsts.join(later, "hash", "left").where("n > 1 or source is not null").select("hash", "first", "source")
    gone = lines.select("hash", "id", "number", "size").join(changed, "hash").where(F.col("source").isNotNull() | (place != F.col("first")))
    return gone.select("id", "number", "size", F.coalesce("source", "first.id").alias("source"))


def repeated_lines(texts: DataFrame, scratch: Scratch, edits: int = EDITS, words: bool = False) -> DataFrame:
    """``id`` and ``gone``: the numbers of each document's lines that repeat earlier ones.

    ``texts`` has the columns ``id`` and ``text``. With ``words``, a line also
    repeats one that differs by a whole word.
    """
    return _repeats(texts, scratch, edits, words).groupBy("id").agg(F.collect_set("number").alias("gone"))


def _kept(gone: str = "gone") -> Column:
    return F.filter("lines", lambda line, i: ~F.array_contains(gone, i))


def _shingles(text: Column) -> Column:
    """Hashes of the distinct runs of five words of a text, or of all its words if it has fewer."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"\s+", " ")), " ")


    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - 4, F.lit(1)))
        return F.array_distinct(F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, 5))))

    # As an element of an array the words are split once, not again for every run.
    return F.transform(F.array(words), runs)[0]


def _without_copies(texts: DataFrame, scratch: Scratch, edits: int, words: bool, alike: float) -> DataFrame:
    """As :func:`repeated_lines`, but copies keep the lines that they share with their original.

    The original is the document that most of the repeated text comes from. Lines
    that both repeat from elsewhere go from both, so the two are compared, and
    returned, without them.
    """
    by_source = _repeats(texts, scratch, edits, words).groupBy("id", "source").agg(F.sum("size").alias("size"), F.collect_set("number").alias("numbers"))
    most = F.max_by(F.struct("source", "size", "numbers"), F.when(F.col("source") != F.col("id"), F.struct("size", "source")))
    gone = by_source.groupBy("id").agg(F.flatten(F.collect_list("numbers")).alias("gone"), F.sum("size").alias("lost"), most.alias("most"))
    gone = scratch.materialize(gone.withColumn("others", F.array_except("gone", "most.numbers")), "gone")

    # Lengths first: texts of very different length are no copies, and need not be fetched.
    left = texts.groupBy("id").agg(F.max(F.length("text")).alias("length")).join(gone.select("id", "lost", "most"), "id", "left")
    left = left.select("id", "most", (F.col("length") - F.coalesce("lost", F.lit(0))).alias("left"))
    original = left.select(F.col("id").alias("source"), F.col("left").alias("size"))
    copy = left.where("most is not null").select("id", "most.source", (F.col("left") + F.col("most.size")).alias("own"))
    pairs = scratch.materialize(copy.join(original, "source").where("2 * least(own, size) > greatest(own, size)").select("id", "source"), "copies")

    held = texts.join(gone.select("id", "gone", "others"), "id", "left").withColumn("lines", F.split("text", "\n", -1))
    copies = held.join(pairs, "id").select("id", "source", _shingles(F.array_join(_kept("others"), "\n")).alias("own"))
    cleaned = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(_kept(), "\n"))
    originals = held.join(pairs.select(F.col("source").alias("id")).distinct(), "id").select(F.col("id").alias("source"), _shingles(cleaned).alias("theirs"))
    shared = F.size(F.array_intersect("own", "theirs"))
    near = copies.join(originals, "source").where(shared >= alike * (F.size("own") + F.size("theirs") - shared)).select("id", F.lit(True).alias("copy")).distinct()
    return gone.join(near, "id", "left").select("id", F.when(F.col("copy"), F.col("others")).otherwise(F.col("gone")).alias("gone"))


def dedup_lines(
    docs: DataFrame, scratch: Scratch, edits: int = EDITS, key: str = "doc_id", copies_from: float | None = None, words: bool = False
) -> DataFrame:
    """``docs`` without repeated lines, and without documents of which nothing else is left.

    With ``words``, a line also repeats one that differs by a whole word.

    With ``copies_from``, a document that shares at least this part of its
    five-word shingles with the earlier one that most of its repeated lines come
    from keeps those lines: it is a copy as a whole, for removal of
    near-duplicate documents to find. All others lose every repeated line.
    """
    texts = docs.select(docs[key].alias("id"), docs["text"])
    if copies_from is None:
        gone = repeated_lines(texts, scratch, edits, words)
    else:
        gone = _without_copies(texts.where("id is not null"), scratch, edits, words, copies_from)
    row = docs.select(docs[key].alias("id"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    found = row.join(gone, "id", "left").withColumn("lines", F.split("row.text", "\n", -1))
    found = found.withColumn("left", F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(F.array_join(_kept(), "\n")))
    found = found.where("gone is null or size(gone) = 0 or trim(replace(left, '\n', '')) != ''")
    return found.select(*[F.col("left").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def line_report(spark: SparkSession, location: str) -> DataFrame:
    """Lines of every document under ``location``, those removed, and a digest of what stays."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    found = texts.join(repeated_lines(texts, Scratch(spark), words=True), "id", "left").withColumn("lines", F.split(F.coalesce("text", F.lit("")), "\n", -1))
    kept = F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(_kept(), "\n"))
    removed = F.coalesce(F.array_size("gone"), F.lit(0)).cast("bigint")
    return found.select(F.col("id").alias("doc_id"), F.size("lines").cast("bigint").alias("n_lines"), removed.alias("n_removed"), F.sha2(F.coalesce(kept, F.lit("")), 256).alias("kept_sha256"))

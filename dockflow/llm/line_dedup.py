"""Removal of lines that repeat an earlier line, exactly or within one word.

Lines are compared by their words; the edit distance counts inserted, deleted
and replaced words. The search is a deletion-neighbourhood join: a line has a
hashed key for each of its words left out, and lines within the bound share
one. (A line also stands for itself with a gap at each place, which meets the
lines that have one word more there.) Keys hold the order of the words left, so
all lines with the same key are within one word of each other, and each needs
to meet only the earliest. The distance is still verified before a line goes,
as hashes can collide.

Most lines have no neighbour, and the join first rules them out: one edited
word leaves the first or the second half of a line as it was, so only lines
that share a half with a different line get keys. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import work_dir

BLANKS = " \t\n\x0b\f\r"
BLOCK = 256


def _halves(words: Column, n: Column) -> Column:
    """Keys of both halves of a line, as one of ``n`` words and as one of a
    word less with a word inserted: (key, length that it is for)."""
    keys = []
    for length in (n, n - 1):
        head = F.floor(length / 2).cast("int")
        for side, part in ((0, F.slice(words, F.lit(1), head)), (1, F.slice(words, n - (length - head) + 1, length - head))):
            keys.append(F.struct(F.xxhash64(F.lit(side), length, part).alias("half"), length.alias("length")))
    return F.array(*keys)


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _running_xor(values: Column) -> Column:
    """XOR of the first 0, 1, 2 ... ``values``. An array is copied to grow, so
    long ones grow by blocks."""
    def extended(seen: Column, x: Column) -> Column:
        return F.concat(seen, F.array(F.element_at(seen, -1).bitwiseXOR(x)))

    blocks = F.transform(F.sequence(F.lit(1), F.size(values), F.lit(BLOCK)), lambda at: F.slice(values, at, BLOCK))
    return F.aggregate(blocks, F.array(F.lit(0).cast("long")), lambda seen, block: F.concat(
        seen, F.slice(F.aggregate(block, F.array(F.element_at(seen, -1)), extended), 2, BLOCK)))


def _keys(words: Column, gaps: Column) -> Column:
    """Hashed keys of a line with one word left out, and of the line with a
    gap at each place where ``gaps`` is true.

    A sequence of words hashes to the XOR of its words' hashes, each taken with
    its place. Leaving a word out moves the later ones up a place: all words
    are taken as moved, and ``back`` puts the first ``i`` in their place again.
    """
    placed = F.transform(words, lambda w, i: F.struct(F.xxhash64(i, w).alias("here"), F.xxhash64(i - 1, w).alias("moved")))

    def all_keys(line: Column) -> Column:
        left_out = F.transform(line["moved"], lambda m, i: F.xxhash64(
            i, line["all_moved"].bitwiseXOR(F.get(line["back"], i)).bitwiseXOR(m)))
        whole = line["all_moved"].bitwiseXOR(F.element_at(line["back"], -1))
        gapped = F.transform(line["back"], lambda _, i: F.xxhash64(i, whole))
        return F.concat(left_out, F.when(gaps, gapped).otherwise(F.array().cast("array<bigint>")))

    return _bound(placed, lambda p: _bound(F.struct(
        p["moved"].alias("moved"),
        F.aggregate(p["moved"], F.lit(0).cast("long"), lambda a, x: a.bitwiseXOR(x)).alias("all_moved"),
        _running_xor(F.transform(p, lambda x: x["here"].bitwiseXOR(x["moved"]))).alias("back")), all_keys))


def _within_one_word(a: Column, b: Column) -> Column:
    """Equal words at the start and at the end leave at most one apart."""
    def equal(x: Column, y: Column) -> Column:
        shorter = F.least(F.size(x), F.size(y))
        differs = F.array_position(F.zip_with(x, y, lambda p, q: F.coalesce(p == q, F.lit(False))), False)
        return F.when(differs > 0, F.least(differs - 1, shorter)).otherwise(shorter)
    return equal(a, b) + equal(F.reverse(a), F.reverse(b)) >= F.greatest(F.size(a), F.size(b)) - 1


def repeated_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines of ``docs`` that repeat an earlier one: ``doc_id``,
    ``row_key`` (hash of id and text) and ``line_no`` from 0.

    Earlier means in a document with a smaller id, or higher up in the same
    one. Lines count as equal when their words are. Two lines that both have
    ``min_words`` words and more also count when they are within one word;
    shorter ones say too little for that. Lines without words are never repeats,
    and neither are lines of rows without an id.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "line-dedup")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    # The key comes first: beside the lines, it would hash the whole text again for each.
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(id_col, text_col).alias("row_key"),
        F.col(text_col).alias("text")).select(
            "doc_id", "row_key", F.posexplode(F.split("text", "\n")).alias("line_no", "text"))

    def with_words(rows: DataFrame) -> DataFrame:
        return rows.withColumn("text", F.trim("text", F.lit(BLANKS))).where("text != ''") \
            .withColumn("words", F.split("text", "[ \t-\r]+")).withColumn("line", F.xxhash64("words"))

    places = written(with_words(texts).withColumn("n", F.size("words")).select(
        "doc_id", "row_key", "line_no", "line", "n",
        F.when(F.col("n") >= min_words, _halves(F.col("words"), F.col("n"))).alias("halves")), "places")
    firsts = places.groupBy("line").agg(F.min(F.struct("doc_id", "line_no")).alias("first"))

    halves = places.select("line", "n", F.explode("halves").alias("h")).select("line", "n", "h.half", "h.length")
    shared = halves.groupBy("half").agg(F.min("line").alias("low"), F.max("line").alias("high"),
                                        (F.min("n") != F.max("n")).alias("unequal")).where("low != high").select("half", "unequal")
    near = halves.join(shared, "half").groupBy("line").agg(F.bool_or(F.col("unequal") & (F.col("n") == F.col("length"))).alias("gaps"))

    chosen = firsts.join(near, "line").select("first.*", F.col("line").alias("wanted"), "first", "gaps")
    likely = written(with_words(texts.join(chosen, ["doc_id", "line_no"])).where("line = wanted")
                     .select("line", "first", "gaps", "words").dropDuplicates(["line"]), "likely")
    keys = likely.select("line", F.explode(_keys(F.col("words"), F.col("gaps"))).alias("key"))
    met = keys.groupBy("key").agg(F.min("line").alias("low"), F.max("line").alias("high")).where("low != high").select("key")
    meeting = written(keys.join(met, "key").join(likely.select("line", "first"), "line"), "meeting")
    earliest = meeting.groupBy("key").agg(F.min(F.struct("first", "line")).alias("e")).select("key", F.col("e.line").alias("other"))
    pairs = meeting.join(earliest, "key").where("line != other").select("line", "other").distinct()
    changed = pairs.join(likely.select("line", F.col("words").alias("a")), "line") \
        .join(likely.select(F.col("line").alias("other"), F.col("words").alias("b")), "other") \
        .where(_within_one_word(F.col("a"), F.col("b"))).select("line", F.lit(True).alias("changed")).distinct()

    return places.drop("halves").join(firsts, "line").join(changed, "line", "left").where(
        F.col("changed").isNotNull() | (F.col("first") != F.struct("doc_id", "line_no"))) \
        .select("doc_id", "row_key", "line_no")


def drop_repeated_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the lines that ``repeated_lines`` finds; all columns
    stay. A document of repeats alone keeps an empty text; null texts stay."""
    repeats = repeated_lines(docs, min_words, id_col, text_col).groupBy("doc_id", "row_key") \
        .agg(F.collect_set("line_no").alias("_gone")).select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"), "_gone")
    keyed = docs.withColumns({"_row": F.struct(*docs.columns), "_id": F.col(id_col).cast("long"),
                              "_key": F.xxhash64(id_col, text_col)}).select("_row", "_id", "_key")
    text = F.col("_row")[text_col]
    left = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains("_gone", i)), "\n")
    kept = F.when(F.col("_gone").isNull(), text).otherwise(left)
    return keyed.join(repeats, ["_id", "_key"], "left").select(
        *[kept.alias(c) if c == text_col else F.col("_row")[c].alias(c) for c in docs.columns])

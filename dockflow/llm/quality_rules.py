"""Quality rules for documents, compiled from a table of thresholds.

Every measure is a column expression of built-in functions, and the rules of
``RULES`` become one projection over them: no user function, no shuffle, one
pass over the texts. A word is a run of characters other than ASCII white
space.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "the of and to in is that it for with as on be are this by an or at from "
    "le la les de des du et un une en est que qui dans pour sur par au avec "
    "der die das und ist von zu den mit für auf im ein eine nicht sich "
    "el los las y se no su con por para como del al"
).split()

WINDOW = 8
BLANKS = " \t\n\x0b\f\r"


@dataclass(frozen=True)
class Rule:
    """``measure`` must lie between ``low`` and ``high``; None leaves a side
    open. Documents of fewer than ``min_words`` words pass."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


# Too short to judge, or made of repetition: fails whatever else holds.
BASE_RULES = (
    Rule("n_words", low=20),
    Rule("repeat_word_percent", high=30),
)
RULES = BASE_RULES + (
    Rule("mean_word_chars", low=2, high=25),
    Rule("symbol_word_ratio", high=0.1),
    Rule("dup_line_ratio", high=0.6),
    Rule("stutter_ratio", high=0.2),
    Rule("stop_word_ratio", low=0.05, min_words=50),
)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _split_words(text: Column) -> Column:
    inner = F.trim(text, F.lit(BLANKS))
    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, "[ \t-\r]+"))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found twice or more.

    Windows are compared by hash. Only a text with a repeated window has them
    sorted with their positions to find which ones repeat.
    """
    def covered(at: Column) -> Column:
        steps = F.zip_with(at, F.slice(at, F.lit(2), F.size(at)),
                           lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeats(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return _with(ranked, lambda s: covered(F.sort_array(F.transform(
            F.filter(s, lambda x, j: F.coalesce(F.get(s, j - 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, j + 1)["h"] == x["h"], F.lit(False))),
            lambda x: x["i"]))))

    def joined(hashes: Column, span: int) -> Column:
        """Hashes of twice as many words: each with the one ``span`` on."""
        return _with(hashes, lambda all_: F.transform(
            all_, lambda h, i: h.bitwiseXOR(F.shiftleft(F.get(all_, i + span), span))))

    windows = F.transform(words, lambda w: F.xxhash64(w))
    for span in (1, 2, 4):
        windows = joined(windows, span)
    found = _with(F.slice(windows, F.lit(1), F.size(words) - (WINDOW - 1)), lambda w: F.when(
        F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(repeats(w)))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(found)


def measures(text: Column) -> Column:
    """A struct of the counts and ratios that rules can name. A null text
    counts as empty; ratios of an empty text are 0."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(BLANKS)) != "")

    def counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
            _with(lines, lambda x: F.struct(
                F.size(x).cast("long").alias("all"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("repeated"))).alias("lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.size(F.filter(words, lambda w, i: w == F.get(words, i - 1))).cast("long").alias("n_stutters"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"))

    def ratios(c: Column) -> Column:
        per_word = F.greatest(c["n_words"], F.lit(1))
        return F.struct(
            c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"), c["n_symbols"].alias("n_symbols"),
            c["lines"]["repeated"].alias("n_dup_lines"), c["n_repeat_words"].alias("n_repeat_words"),
            (c["word_chars"] / per_word).alias("mean_word_chars"),
            (c["n_symbols"] / per_word).alias("symbol_word_ratio"),
            (c["lines"]["repeated"] / F.greatest(c["lines"]["all"], F.lit(1))).alias("dup_line_ratio"),
            (100 * c["n_repeat_words"] / per_word).alias("repeat_word_percent"),
            (c["n_stutters"] / per_word).alias("stutter_ratio"),
            (c["n_stop_words"] / per_word).alias("stop_word_ratio"))

    return _with(_with(_split_words(text), counts), ratios)


def passes(measured: Column, rules: tuple[Rule, ...]) -> Column:
    """True where every rule of the table holds."""
    held = F.lit(True)
    for rule in rules:
        value, ok = measured[rule.measure], F.lit(True)
        if rule.low is not None:
            ok = ok & (value >= rule.low)
        if rule.high is not None:
            ok = ok & (value <= rule.high)
        held = held & (ok | (measured["n_words"] < rule.min_words))
    return held


def judge(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the columns ``quality`` (its measures), ``base_failed``
    and ``kept``; columns of these names are replaced, all others stay."""
    return docs.withColumn("quality", measures(F.col(text_col))).withColumns({
        "base_failed": ~passes(F.col("quality"), BASE_RULES), "kept": passes(F.col("quality"), rules)})

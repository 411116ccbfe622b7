"""Rule-based quality filter: a threshold table compiled into column expressions.

Every measure is a built-in column expression over the whole text, so the filter is one
narrow projection over the scan: no shuffle, no user function, and no row depends on another.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rotaflow.llm.text import WHITE_SPACE, whole_text, with_value, words

REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = [
    "the", "of", "and", "to", "a", "in", "is", "that", "for", "it", "with", "as", "was", "on",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "ist", "ein", "eine", "nicht", "im",
    "le", "la", "les", "de", "des", "et", "un", "une", "est", "que", "pour", "dans", "du",
    "el", "los", "las", "y", "en", "por", "con", "una", "para", "del", "se", "no",
]


class Rule(NamedTuple):
    """A document breaks the rule when the measure lies outside [low, high]; null is open.

    ``min_words`` exempts shorter documents, whose ratios say little.
    """

    name: str
    measure: str
    low: float | None
    high: float | None
    min_words: int = 0


RULES = [
    Rule("too_short", "n_words", 20, None),
    Rule("repeats_itself", "repeat_word_ratio", None, 0.3),
    Rule("odd_word_length", "mean_word_length", 2.0, 15.0),
    Rule("symbols", "symbols_per_word", None, 0.1),
    Rule("repeated_lines", "dup_line_ratio", None, 0.5),
    Rule("no_stop_words", "stop_word_ratio", 0.02, None, 50),
]

def _repeated_words(words_: Column) -> Column:
    """Words inside windows of REPEAT_WINDOW words that occur at least twice in the text."""

    def pairs(distance: int) -> Callable[[Column], Column]:
        return lambda h: F.zip_with(
            F.slice(h, 1, F.size(h) - distance), F.slice(h, distance + 1, F.size(h) - distance),
            lambda a, b: F.shiftleft(a, distance).bitwiseXOR(b))

    def windows(hashes: Column) -> Column:
        # Windows of 2, 4 and then 8 words, each mixed from two neighbours of half the length.
        return with_value(with_value(with_value(hashes, pairs(1)), pairs(2)), pairs(4))

    def starts(in_order: Column) -> Column:
        same = lambda window, i: F.coalesce(F.get(in_order, i)["hash"] == window["hash"],
                                            F.lit(False))
        again = F.filter(in_order, lambda w, i: same(w, i - 1) | same(w, i + 1))
        return F.sort_array(F.transform(again, lambda w: w["at"]))

    def covered(at: Column) -> Column:
        reach = F.transform(at, lambda p, i: F.least(
            F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(REPEAT_WINDOW))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def count(hashes: Column) -> Column:
        # Sorting is needed only where some window occurs twice, which most texts don't have.
        in_order = F.sort_array(F.transform(
            hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            with_value(in_order, lambda x: with_value(starts(x), covered)))

    hashes = F.transform(words_, lambda w: F.xxhash64(w))
    return F.when(F.size(words_) <= REPEAT_WINDOW, 0).otherwise(
        with_value(hashes, lambda x: with_value(windows(x), count)))


def text_counts(text: Column) -> Column:
    """The counts that the rules are built on, as one struct.

    ``n_repeat_words`` counts the words inside 8-word windows that the text holds at least twice,
    the first occurrence included. ``n_dup_lines`` counts lines with a word that equal an earlier
    line. Null text counts as empty.
    """
    body = whole_text(text)
    lines = F.filter(F.split(body, "\n"), lambda x: F.btrim(x, F.lit(WHITE_SPACE)) != "")
    of_words = with_value(words(text), lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
        _repeated_words(w).alias("repeated"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(STOP_WORDS))).alias("stop")))
    of_lines = with_value(lines, lambda x: F.struct(
        F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
    return with_value(F.struct(of_words.alias("words"), of_lines.alias("lines")), lambda x: F.struct(
        x["words"]["n"].cast("long").alias("n_words"),
        x["words"]["chars"].cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        x["lines"]["n"].cast("long").alias("n_lines"),
        x["lines"]["dup"].cast("long").alias("n_dup_lines"),
        x["words"]["repeated"].cast("long").alias("n_repeat_words"),
        x["words"]["stop"].cast("long").alias("n_stop_words")))


def _measures(counts: Column) -> dict[str, Column]:
    n_words = F.greatest(counts["n_words"], F.lit(1))
    return {
        "n_words": counts["n_words"],
        "mean_word_length": counts["word_chars"] / n_words,
        "symbols_per_word": counts["n_symbols"] / n_words,
        "stop_word_ratio": counts["n_stop_words"] / n_words,
        "dup_line_ratio": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "repeat_word_ratio": counts["n_repeat_words"] / n_words,
    }


def broken_rules(counts: Column, rules: list[Rule] = RULES) -> Column:
    """Names of the rules that a document with these counts breaks, in table order."""
    measures = _measures(counts)
    names = []
    for rule in rules:
        value = measures[rule.measure]
        outside = F.lit(False)
        if rule.low is not None:
            outside = outside | (value < rule.low)
        if rule.high is not None:
            outside = outside | (value > rule.high)
        names.append(F.when(outside & (counts["n_words"] >= rule.min_words), F.lit(rule.name)))
    return F.array_compact(F.array(*names))


def judge_quality(documents: DataFrame, text: str = "text",
                  rules: list[Rule] = RULES) -> DataFrame:
    """Add ``counts`` and ``broken_rules`` (empty for a document worth keeping) to every row.

    Rows are judged one by one: repeated rows get equal results, null text is an empty text and
    breaks ``too_short``, and an empty table stays empty. Input columns named ``counts`` or
    ``broken_rules`` are replaced.
    """
    judged = documents.withColumn("counts", text_counts(documents[f"`{text}`"]))
    return judged.withColumn("broken_rules", broken_rules(F.col("counts"), rules))


def good_documents(documents: DataFrame, text: str = "text",
                   rules: list[Rule] = RULES) -> DataFrame:
    """The documents that break no rule, with their columns unchanged."""
    broken = with_value(text_counts(documents[f"`{text}`"]), lambda x: broken_rules(x, rules))
    return documents.where(F.size(broken) == 0)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    judged = judge_quality(spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"))
    n_words, repeated = F.col("counts.n_words"), F.col("counts.n_repeat_words")
    base_failed = (n_words < 20) | (100 * repeated > 30 * n_words)
    return judged.select(
        "doc_id", "counts.n_words", "counts.word_chars", "counts.n_symbols",
        "counts.n_dup_lines", "counts.n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules")

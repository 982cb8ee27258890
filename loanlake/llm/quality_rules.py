"""Rule-based quality filter: a table of thresholds compiled into one projection."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.tables import read_table

BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
REPEAT_WORDS = 5

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "that", "for", "with", "der", "die", "und", "das", "mit",
              "nicht", "ein", "le", "la", "les", "des", "et", "un", "une", "que", "el", "los", "en", "de", "por", "con")

#: (measure, lowest, highest) of a text that is kept; None leaves a side open.
THRESHOLDS = (
    ("mean_word_chars", 2.0, 20.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.01, None),
    ("dup_line_share", None, 0.3),
    ("ellipsis_line_share", None, 0.3),
)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with `value` computed once per row."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """How many words lie in a five-word window that occurs twice or more.

    Windows are compared by 64-bit hash within one text.
    """
    def covered(starts: Column) -> Column:
        # Each window adds its words up to where the next one begins.
        steps = F.transform(starts, lambda s, k: F.least(
            F.lit(REPEAT_WORDS), F.coalesce(F.get(starts, k + 1) - s, F.lit(REPEAT_WORDS))))
        return F.aggregate(steps, F.lit(0), lambda a, b: a + b)

    def repeated(windows: Column) -> Column:
        twice = F.filter(windows, lambda w, k: F.coalesce(
            (w["hash"] == F.get(windows, k + 1)["hash"]), F.lit(False)) | F.coalesce(
            (k > 0) & (w["hash"] == F.get(windows, F.greatest(k - 1, F.lit(0)))["hash"]), F.lit(False)))
        return _bind(F.array_sort(F.transform(twice, lambda w: w["at"])), covered)

    def count(w: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(w) - REPEAT_WORDS)
        windows = F.transform(starts, lambda i: F.struct(
            F.xxhash64(*(F.get(w, i + k) for k in range(REPEAT_WORDS))).alias("hash"), i.alias("at")))
        return F.when(F.size(w) > REPEAT_WORDS, _bind(F.sort_array(windows), repeated)).otherwise(0)

    return _bind(words, count)


def apply_rules(docs: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """`docs` with the measures of its texts, base_failed and kept; columns of those names are replaced.

    A null text has no words.  base_failed marks texts of fewer than ten words
    or with over a fifth of their words in repeated windows; kept texts are
    also within every threshold.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.filter(F.split(text, "[ \\t-\\r]+", -1), lambda w: w != "")
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.length(F.translate(line, BLANKS, "")) > 0)
    measured = docs.withColumns({
        "n_words": F.size(words).cast("long"),
        "word_chars": (F.length(text) - _count_of(text, BLANKS)).cast("long"),
        "n_symbols": _count_of(text, SYMBOLS).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_ellipsis_lines": F.size(F.filter(lines, lambda x: F.rtrim(x).endswith("..."))).cast("long"),
        "n_stop_words": F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS))).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
    })
    n_words, n_lines = F.greatest("n_words", F.lit(1)), F.greatest("n_lines", F.lit(1))
    measures = {
        "mean_word_chars": F.col("word_chars") / n_words,
        "symbols_per_word": F.col("n_symbols") / n_words,
        "stop_word_share": F.col("n_stop_words") / n_words,
        "dup_line_share": F.col("n_dup_lines") / n_lines,
        "ellipsis_line_share": F.col("n_ellipsis_lines") / n_lines,
    }
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    limits = [measures[name] >= low for name, low, _ in thresholds if low is not None]
    limits += [measures[name] <= high for name, _, high in thresholds if high is not None]
    return measured.withColumns({"base_failed": base_failed, "kept": reduce(Column.__and__, limits, ~base_failed)})


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule measures and verdict of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return apply_rules(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                    "base_failed", "kept")

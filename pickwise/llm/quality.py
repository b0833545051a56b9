"""Quality rules: a table of thresholds on simple measures of a text, checked in one projection."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Frequent short words of English, German, French and Spanish. Running text of these languages
# holds many; lists, tables and spam hold few.
STOP_WORDS = (
    "a an and are as at be but by for from had has have he her his in is it not of on or she that the their they "
    "this to was were which with you "
    "als am auch auf aus bei das dass dem den der des die ein eine einen einer es für ich im ist mit nicht sich sie "
    "sind und von war wie wir zu zum "
    "au aux avec ce ces dans de des du elle est et il ils la le les mais ne nous par pas pour que qui sa se son sur "
    "un une vous "
    "al como con del el ella en era esta las lo los más no para pero por su sus una y"
).split()
STOP_WORD_LANGUAGES = ("en", "de", "fr", "es")


class Rule(NamedTuple):
    """A text passes when its measure is from ``least`` to ``most``; None is no bound.

    With ``languages``, texts known to be in another language pass in any case.
    """

    measure: str
    least: float | None = None
    most: float | None = None
    languages: tuple[str, ...] | None = None


# The first two hold for every text; the others are ratios of its own words or lines.
BASE_RULES = (Rule("n_words", least=50), Rule("repeat_ratio", most=0.5))
RULES = (
    Rule("mean_word_length", least=2, most=15),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.05, languages=STOP_WORD_LANGUAGES),
    Rule("dup_line_ratio", most=0.5),
)


def _passes(rule: Rule, lang: Column) -> Column:
    value = F.col(rule.measure)
    least = F.lit(True) if rule.least is None else value >= rule.least
    inside = least & (F.lit(True) if rule.most is None else value <= rule.most)
    return inside if rule.languages is None else inside | F.coalesce(~lang.isin(*rule.languages), F.lit(False))


def measure_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with counts and ratios of each whole ``text`` added or replaced; null text has none.

    Words are runs without white space. ``word_chars`` are their characters, ``n_symbols``
    those of ``#*$%&|<>``, ``n_dup_lines`` the lines with a word that equal an earlier line,
    ``n_repeat_words`` the words in any run of three that the text has twice or more.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in MEASURES]
    stop_words = [*STOP_WORDS, *(w.capitalize() for w in STOP_WORDS)]

    # Each step is used several times by the next, so it is a column of its own.
    rows = docs.select(*kept, words.alias("_words"), lines.alias("_lines"), F.regexp_count(text, F.lit("[#*$%&|<>]")).alias("_symbols"))
    n = F.size("_words")
    runs = F.arrays_zip(
        F.col("_words").alias("a"), F.slice("_words", 2, n).alias("b"), F.slice("_words", 3, n).alias("c")
    )
    runs = F.when(n >= 3, F.transform(F.slice(runs, 1, n - 2), lambda x: F.xxhash64(x["a"], x["b"], x["c"])))
    rows = rows.withColumn("_runs", runs)
    places = F.arrays_zip(F.col("_runs").alias("run"), F.sequence(F.lit(0), F.size("_runs") - 1).alias("at"))
    repeats = F.size(F.array_distinct("_runs")) < F.size("_runs")
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(places)))
    again = F.filter(
        "_sorted",
        lambda x, i: F.coalesce(F.get("_sorted", i + 1)["run"] == x["run"], F.lit(False))
        | F.coalesce(F.get("_sorted", i - 1)["run"] == x["run"], F.lit(False)),
    )
    rows = rows.withColumn("_again", F.transform(again, lambda x: x["at"]))
    covered = F.concat("_again", F.transform("_again", lambda i: i + 1), F.transform("_again", lambda i: i + 2))
    counted = rows.select(
        *kept,
        n.cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        F.col("_symbols").cast("bigint").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)).cast("bigint").alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"),
        F.size(F.filter("_words", lambda w: w.isin(stop_words))).alias("_n_stop_words"),
    )

    def ratio(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return counted.select(
        *kept,
        *COUNTS,
        ratio("n_repeat_words", "n_words").alias("repeat_ratio"),
        ratio("word_chars", "n_words").alias("mean_word_length"),
        ratio("n_symbols", "word_chars").alias("symbol_ratio"),
        ratio("_n_stop_words", "n_words").alias("stop_word_ratio"),
        ratio("n_dup_lines", "_n_lines").alias("dup_line_ratio"),
    )


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = (*COUNTS, "repeat_ratio", "mean_word_length", "symbol_ratio", "stop_word_ratio", "dup_line_ratio")


def apply_rules(docs: DataFrame, base_rules: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with their measures, ``base_failed``, ``kept`` and ``failed``, the measures out of bounds.

    A text's language is read from ``lang``; without that column, or where it is null, every rule holds.
    """
    every = (*base_rules, *rules)
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    failed = F.array_compact(F.array(*(F.when(~_passes(r, lang), F.lit(r.measure)) for r in every)))
    measured = measure_texts(docs.drop("base_failed", "kept", "failed"))
    base_failed = F.lit(False)
    for rule in base_rules:
        base_failed = base_failed | ~_passes(rule, lang)
    # Always true, but no plain function of the row: else Spark would move a filter on ``kept`` below
    # the measures and repeat them in it, many times over.
    measured_once = F.monotonically_increasing_id() >= 0
    kept = (F.size(failed) == 0) & measured_once
    return measured.select("*", base_failed.alias("base_failed"), kept.alias("kept"), failed.alias("failed"))

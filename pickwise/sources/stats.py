"""The outside pair-statistics text: ``adversary_id,champion_id,win_pct,wins,games`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions import rstrip_space

_INTEGER = r"-?[0-9]+"
_DECIMAL = r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
# A whole valid line: integer, integer, finite decimal, integer, integer.
_VALID_LINE = "^" + ",".join([_INTEGER, _INTEGER, _DECIMAL, _INTEGER, _INTEGER]) + r"\z"

STAT_COLUMNS = ["adversary_id", "champion_id", "win_pct", "wins", "games"]


def read_counter_stats_text(spark: SparkSession, path: str) -> DataFrame:
    """Lines of statistics text files, one row per line, as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def counter_stat_lines(lines: DataFrame) -> DataFrame:
    """Every line checked: the typed fields, plus ``problem`` (null for a valid line).

    Trailing white space, carriage returns included, is removed first. A valid line has
    exactly five fields: integer ids, a finite decimal percentage, integer counts. The
    reason is worked out only for invalid lines.
    """
    text = rstrip_space(F.col("line"))
    checked = lines.select("line", text.alias("_text")).select(
        "line", "_text", F.col("_text").rlike(_VALID_LINE).alias("_shaped"), F.split("_text", ",", -1).alias("_f")
    )
    f = [F.try_element_at("_f", F.lit(i + 1)) for i in range(5)]
    # The pattern holds numbers of any length; those too large for their type are no numbers.
    fits = F.abs(f[2].try_cast("double")) < float("inf")
    for i in (0, 1, 3, 4):
        fits = fits & f[i].try_cast("bigint").isNotNull()
    valid = F.col("_shaped") & F.coalesce(fits, F.lit(False))
    ints_ok = F.forall(F.array(f[0], f[1], f[3], f[4]), lambda x: x.rlike("^" + _INTEGER + r"\z") & x.try_cast("bigint").isNotNull())
    problem = (
        F.when(valid, F.lit(None).cast("string"))
        .when(F.size("_f") != 5, F.lit("field_count"))
        .when(~ints_ok, F.lit("bad_integer"))
        .otherwise(F.lit("bad_percentage"))
    )
    return checked.select(
        "line",
        problem.alias("problem"),
        F.when(valid, f[0].try_cast("bigint")).alias("adversary_id"),
        F.when(valid, f[1].try_cast("bigint")).alias("champion_id"),
        F.when(valid, f[2].try_cast("double")).alias("win_pct"),
        F.when(valid, f[3].try_cast("bigint")).alias("wins"),
        F.when(valid, f[4].try_cast("bigint")).alias("games"),
    )


def valid_counter_stats(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Typed rows of the valid lines, repeats kept.

    With ``strict`` the job fails at the first invalid line instead of skipping it; the
    check rides along in the same pass, so no extra scan is needed.
    """
    checked = counter_stat_lines(lines)
    valid = F.col("problem").isNull()
    if strict:
        failure = F.raise_error(F.concat(F.lit("invalid statistics line: "), F.col("line")))
        valid = F.when(valid, F.lit(True)).otherwise(failure.cast("boolean"))
    return checked.where(valid).select(*STAT_COLUMNS)


def rejected_counter_stats(lines: DataFrame) -> DataFrame:
    """The lines set aside, with their text and what is wrong with them."""
    return counter_stat_lines(lines).where(F.col("problem").isNotNull()).select("line", "problem")

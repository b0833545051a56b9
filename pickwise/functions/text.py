"""Text, path, version and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pickwise.functions.keys import MAX_CHAMPION_ID, MIN_CHAMPION_ID


def rstrip_space(c: Column) -> Column:
    """Remove trailing white space, carriage returns included."""
    return F.regexp_replace(c, r"\s+\z", "")


def champion_id_from_text(c: Column) -> Column:
    """A request id as a number: ASCII digits only, valued 1-999, else null.

    '19.0', '-5', '0', '1000', '' and full-width digits all give null.
    """
    digits = c.rlike(r"^[0-9]+\z")
    value = F.when(digits & (F.length(F.ltrim(c, F.lit("0"))) <= 3), c.try_cast("bigint"))
    return F.when(value.between(MIN_CHAMPION_ID, MAX_CHAMPION_ID), value)


def file_key(path: Column, folder: str, suffix: str = ".json") -> Column:
    """The file-name key of ``folder/KEY.json``, as written (no URL decoding); null otherwise."""
    pattern = "^" + folder.replace(".", r"\.") + "/(.*)" + suffix.replace(".", r"\.") + "$"
    key = F.regexp_extract(path, pattern, 1)
    return F.when(path.rlike(pattern), key)


def account_id_from_file(path: Column) -> Column:
    """Account id of a match-list file ``accountIds/ID.json``; null when ID is not an integer."""
    pattern = r"^accountIds/([0-9]+)\.json\z"
    return F.when(path.rlike(pattern), F.regexp_extract(path, pattern, 1).try_cast("bigint"))


def player_key_of_name(name: Column) -> Column:
    """Player file key of a league name: every space written as %20, nothing else changed."""
    return F.replace(name, F.lit(" "), F.lit("%20"))


def version_order(version: Column) -> Column:
    """Sortable form of a dotted version: its fields as integers ('7.24.1' > '7.9.1')."""
    return F.transform(F.split(version, r"\."), lambda s: s.try_cast("int"))


def patch_of(game_version: Column) -> Column:
    """The first two dotted fields of a game version: '7.14.195.8453' gives '7.14'."""
    return F.regexp_extract(game_version, r"^([^.]*\.[^.]*)", 1)


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def two_decimals(x: Column) -> Column:
    """A percentage rounded half away from zero and printed with exactly two decimals."""
    return F.format_string("%.2f", F.round(x, 2))

"""Pick requests: validation, enemies, ranked counters, answer documents and display rows.

Every request is answered by one plan: requests are joined to the top-counter table, which
holds at most k rows for each of the 999 possible enemy ids and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.functions import TEAM_SIZE, champion_id_from_text, two_decimals
from pickwise.operators.counters import bounded_top_counters
from pickwise.sources.catalog import release_entries

PLACEHOLDER_LABEL = "sem ocorrência"  # label the results page shows when an enemy has no counter
PLACEHOLDER_IMAGE = "#"

ANSWER_COLUMNS = [
    "request_file",
    "reject_reason",
    "slot",
    "adversary_id",
    "rank",
    "champion_id",
    "win_pct",
    "wins",
    "games",
]


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def validate_requests(requests: DataFrame, team_size: int = TEAM_SIZE) -> DataFrame:
    """Flag requests that break the picker's rules and cast the ids of the others.

    reject_reason, first that applies: 'empty', 'too_many' (over ``team_size``), 'bad_id'
    (not ASCII digits valued 1-999 after trimming), 'duplicate' (an id value twice).
    """
    ids = F.transform("raw_ids", lambda x: champion_id_from_text(_strip(x)))
    reason = (
        F.when(F.col("raw_ids").isNull() | (F.size("raw_ids") == 0), F.lit("empty"))
        .when(F.size("raw_ids") > team_size, F.lit("too_many"))
        .when(F.exists(ids, lambda x: x.isNull()), F.lit("bad_id"))
        .when(F.size(F.array_distinct(ids)) < F.size(ids), F.lit("duplicate"))
    )
    checked = requests.withColumn("reject_reason", reason)
    return checked.select(
        "request_file",
        F.when(F.col("reject_reason").isNull(), ids).alias("champion_ids"),
        "reject_reason",
    )


def request_adversaries(validated: DataFrame, pad_to: int | None = None) -> DataFrame:
    """One row per enemy of each accepted request; slot counts from 1 in ascending id order.

    With ``pad_to``, shorter requests get leading enemy-0 rows up to that many slots.
    """
    ids = F.sort_array(F.array_distinct("champion_ids"))
    if pad_to is not None:
        pad = F.greatest(F.lit(pad_to) - F.size(ids), F.lit(0))
        ids = F.concat(F.array_repeat(F.lit(0).cast("bigint"), pad), ids)
    accepted = validated.where(F.col("reject_reason").isNull())
    return accepted.select("request_file", F.posexplode(ids)).select(
        "request_file",
        (F.col("pos") + 1).cast("int").alias("slot"),
        F.col("col").alias("adversary_id"),
    )


def recommend_counters(adversaries: DataFrame, top: DataFrame) -> DataFrame:
    """Each enemy's ranked counters; an enemy with none gets one placeholder row.

    The placeholder is rank 1, champion 0 and zero measures.
    """
    return _with_placeholders(adversaries.join(F.broadcast(bounded_top_counters(top)), "adversary_id", "left"))


def _with_placeholders(joined: DataFrame, *keep: str) -> DataFrame:
    found = F.col("rank").isNotNull()
    return joined.select(
        *keep,
        "request_file",
        "slot",
        "adversary_id",
        F.coalesce("rank", F.lit(1)).cast("int").alias("rank"),
        F.when(found, F.col("champion_id")).otherwise(F.lit(0)).cast("bigint").alias("champion_id"),
        F.when(found, F.col("win_pct")).otherwise(F.lit(0.0)).alias("win_pct"),
        F.when(found, F.col("wins")).otherwise(F.lit(0)).cast("bigint").alias("wins"),
        F.when(found, F.col("games")).otherwise(F.lit(0)).cast("bigint").alias("games"),
    )


def answer_requests(validated: DataFrame, top: DataFrame, pad_to: int | None = None) -> DataFrame:
    """Rows for every request: the counters of each enemy, or one row with the rejection.

    With ``pad_to``, short requests get leading enemy-0 slots (see ``request_adversaries``),
    each answered by the placeholder.
    """
    answered = recommend_counters(request_adversaries(validated, pad_to), top).withColumn(
        "reject_reason", F.lit(None).cast("string")
    )
    return answered.select(*ANSWER_COLUMNS).unionByName(_rejections(validated))


def _rejections(validated: DataFrame, *keep: str) -> DataFrame:
    return validated.where(F.col("reject_reason").isNotNull()).select(
        *keep,
        "request_file",
        "reject_reason",
        F.lit(None).cast("int").alias("slot"),
        F.lit(None).cast("bigint").alias("adversary_id"),
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("bigint").alias("champion_id"),
        F.lit(None).cast("double").alias("win_pct"),
        F.lit(None).cast("bigint").alias("wins"),
        F.lit(None).cast("bigint").alias("games"),
    )


def answer_requests_by_day(validated: DataFrame, days: DataFrame, top: DataFrame) -> DataFrame:
    """``answer_requests`` with the counters that ``top`` has for the ``stats_day`` of each request.

    ``days`` gives each ``request_file`` its ``stats_day``, which is added to every row.
    """
    enemies = request_adversaries(validated).join(days, "request_file")
    answered = _with_placeholders(enemies.join(top, ["stats_day", "adversary_id"], "left"), "stats_day")
    rejected = _rejections(validated.join(days, "request_file"), "stats_day")
    columns = ["request_file", "stats_day", *ANSWER_COLUMNS[1:]]
    return answered.withColumn("reject_reason", F.lit(None).cast("string")).unionByName(rejected).select(*columns)


def answer_documents(answers: DataFrame) -> DataFrame:
    """One JSON answer per accepted request: enemy ids, then per enemy its counter lists.

    ``[[19, 51], [[22, 75.0, 30, 40], ...], [[0]]]``: a placeholder enemy lists ``[[0]]``.
    One grouping by request builds both levels with array functions (a single shuffle).
    """
    rows = answers.where(F.col("reject_reason").isNull() & F.col("slot").isNotNull())
    item = F.when(
        F.col("champion_id") == 0, F.lit("[0]")
    ).otherwise(
        F.format_string(
            "[%s,%s,%s,%s]",
            F.col("champion_id").cast("string"),
            F.col("win_pct").cast("string"),
            F.col("wins").cast("string"),
            F.col("games").cast("string"),
        )
    )
    per_request = rows.groupBy("request_file").agg(
        F.sort_array(F.collect_list(F.struct("slot", "rank", "adversary_id", item.alias("item")))).alias("r")
    )
    slots = F.array_distinct(F.transform("r", lambda x: x["slot"]))
    enemies = F.transform(
        slots, lambda s: F.filter("r", lambda x: x["slot"] == s)[0]["adversary_id"].cast("string")
    )
    lists = F.transform(
        slots,
        lambda s: F.concat(
            F.lit("["),
            F.array_join(F.transform(F.filter("r", lambda x: x["slot"] == s), lambda x: x["item"]), ","),
            F.lit("]"),
        ),
    )
    document = F.concat(
        F.lit("[["), F.array_join(enemies, ","), F.lit("],"), F.array_join(lists, ","), F.lit("]")
    )
    return per_request.select("request_file", document.alias("document"))


def read_recommendations(documents: DataFrame) -> DataFrame:
    """Answer documents back into rows: the inverse of ``answer_documents``.

    ``[[0]]`` reads as rank 1, champion 0 and zero measures.
    """
    parts = documents.select("request_file", F.from_json("document", "array<string>").alias("d"))
    enemies = F.from_json(F.try_element_at("d", F.lit(1)), "array<bigint>")
    lists = F.slice("d", F.lit(2), F.greatest(F.size("d") - 1, F.lit(0)))
    per_enemy = parts.select(
        "request_file",
        F.posexplode(F.arrays_zip(enemies.alias("adversary_id"), lists.alias("list"))).alias("pos", "e"),
    )
    items = per_enemy.select(
        "request_file",
        (F.col("pos") + 1).cast("int").alias("slot"),
        F.col("e.adversary_id").alias("adversary_id"),
        F.posexplode(F.from_json("e.list", "array<array<double>>")).alias("rpos", "x"),
    )

    def field(i: int) -> Column:
        return F.coalesce(F.try_element_at("x", F.lit(i)), F.lit(0.0))

    return items.select(
        "request_file",
        "slot",
        "adversary_id",
        (F.col("rpos") + 1).cast("int").alias("rank"),
        field(1).cast("bigint").alias("champion_id"),
        field(2).alias("win_pct"),
        field(3).cast("bigint").alias("wins"),
        field(4).cast("bigint").alias("games"),
    )


def answer_report(
    answers: DataFrame, roster: DataFrame, image_base: str = "", empty_label: str = PLACEHOLDER_LABEL
) -> DataFrame:
    """Display rows: names, image links and a two-decimal percentage for every suggestion.

    Placeholders show ``empty_label``, image ``#`` and 0.00. Ids missing from the roster
    keep their row with null name and image.
    """
    rows = answers.where(F.col("reject_reason").isNull() & F.col("slot").isNotNull())
    names = F.broadcast(roster.select("champion_id", "name", "image_file"))
    adv = names.select(
        F.col("champion_id").alias("adversary_id"),
        F.col("name").alias("adversary_name"),
        F.concat(F.lit(image_base), "image_file").alias("adversary_image"),
    )
    champ = names.select(
        "champion_id",
        F.col("name").alias("_name"),
        F.concat(F.lit(image_base), "image_file").alias("_image"),
    )
    joined = rows.join(F.broadcast(adv), "adversary_id", "left").join(
        F.broadcast(champ), "champion_id", "left"
    )
    placeholder = F.col("champion_id") == 0
    return joined.select(
        "request_file",
        "slot",
        "adversary_id",
        "adversary_name",
        "adversary_image",
        "rank",
        "champion_id",
        F.when(placeholder, F.lit(empty_label)).otherwise(F.col("_name")).alias("champion_name"),
        F.when(placeholder, F.lit(PLACEHOLDER_IMAGE)).otherwise(F.col("_image")).alias("champion_image"),
        F.when(placeholder, F.lit("0.00")).otherwise(two_decimals(F.col("win_pct"))).alias("win_pct_text"),
        "wins",
        "games",
    )


def request_reject_summary(validated: DataFrame) -> DataFrame:
    return validated.groupBy(
        F.coalesce("reject_reason", F.lit("accepted")).alias("reason")
    ).agg(F.count(F.lit(1)).alias("requests"))


def reports_to_refresh(answers: DataFrame, requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """Champions that a request's report shows under another name or image than the newest release.

    A report uses the highest version that had been fetched when its request was submitted
    (``requests``: ``request_file``, ``submitted_at``). What a release doesn't list has no name and image in it.
    """
    # A handful of releases a year: their numbers and times are brought to the driver.
    releases = catalog.select("version", F.unix_micros("fetched_at").alias("at")).collect()
    releases.sort(key=lambda r: [int(x) for x in r["version"].split(".")], reverse=True)
    submitted = F.unix_micros("submitted_at")
    none_yet = F.lit("")
    version = F.coalesce(*(F.when(submitted >= r["at"], F.lit(r["version"])) for r in releases), none_yet)
    versions = F.array(none_yet, *(F.lit(r["version"]) for r in releases))

    entries = release_entries(catalog)
    newest = entries.where(F.col("version") == (releases[0]["version"] if releases else ""))
    newest = newest.select(F.explode(F.array_distinct(versions)).alias("version"), "champion_id", F.col("entry").alias("new"))
    both = entries.withColumnRenamed("entry", "old").join(newest, ["version", "champion_id"], "full")
    same = F.col("old.name").eqNullSafe(F.col("new.name")) & F.col("old.image").eqNullSafe(F.col("new.image"))

    shown = answers.where(F.col("reject_reason").isNull()).select(
        "request_file", F.explode(F.array("adversary_id", "champion_id")).alias("champion_id")
    )
    dated = requests.select("request_file", version.alias("version"))
    stale = shown.where("champion_id != 0").join(dated, "request_file").join(both.where(~same), ["version", "champion_id"])
    return stale.select(
        "request_file",
        "champion_id",
        F.col("old.name").alias("old_name"),
        F.col("new.name").alias("new_name"),
        F.col("old.image").alias("old_image"),
        F.col("new.image").alias("new_image"),
    ).distinct()


def answer_coverage(answers: DataFrame, supported: DataFrame, roster: DataFrame) -> DataFrame:
    """Per enemy named in accepted requests: how often it was asked for and left unanswered.

    ``answers`` are rows of ``answer_requests``; ``supported`` are the candidate pairs (at
    least the minimum games). ``placeholder_requests`` counts requests where the enemy got
    only the no-counter row; ``supported_counters`` how many candidates it has at all.
    """
    firsts = answers.where(F.col("reject_reason").isNull() & (F.col("rank") == 1))
    asked = firsts.groupBy("adversary_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum((F.col("champion_id") == 0).cast("bigint")).alias("placeholder_requests"),
    )
    candidates = supported.select("adversary_id", "champion_id").distinct().groupBy("adversary_id").agg(
        F.count(F.lit(1)).alias("supported_counters")
    )
    joined = asked.join(candidates, "adversary_id", "left").join(
        F.broadcast(roster.select(F.col("champion_id").alias("adversary_id"), "name")), "adversary_id", "left"
    )
    return joined.select(
        "adversary_id",
        "name",
        "requests",
        "placeholder_requests",
        F.coalesce("supported_counters", F.lit(0)).cast("bigint").alias("supported_counters"),
        (F.lit(100.0) * (F.col("requests") - F.col("placeholder_requests")) / F.col("requests")).alias(
            "answered_pct"
        ),
    )

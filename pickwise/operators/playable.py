"""One team against each request's enemies that can be played as it is: no champion twice."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.functions import TEAM_SIZE
from pickwise.operators.counters import bounded_top_counters, supported_counters


def best_plan(options: list[list[tuple[int, float]]]) -> list[int | None]:
    """For each enemy the place of its pick among its (champion, win percentage) options, or None.

    No champion is picked twice; as many enemies as possible get one, and the percentages add up to the most.
    """
    # Of the champions used so far, only those that a later enemy could want tell plans apart.
    plans = {frozenset(): (0, 0.0, [])}
    for at, own in enumerate(options):
        wanted = {champion for later in options[at + 1 :] for champion, _ in later}
        longer: dict[frozenset, tuple[int, float, list]] = {}
        for used, (served, total, picks) in plans.items():
            steps = [(used, (served, total, [*picks, None]))]
            steps += [
                (used | {champion}, (served + 1, total + win_pct, [*picks, place]))
                for place, (champion, win_pct) in enumerate(own)
                if champion not in used
            ]
            for now_used, plan in steps:
                key = frozenset(now_used & wanted)
                if key not in longer or plan[:2] > longer[key][:2]:
                    longer[key] = plan
        plans = longer
    return plans[frozenset()][2]


def best_plans(slots: pa.Array) -> pa.Array:
    """``best_plan`` for each row of options. Only one row at a time becomes Python objects, which take far more memory."""
    rows = ([[(x["champion_id"], x["win_pct"]) for x in own or []] for own in row.as_py()] for row in slots)
    return pa.array((best_plan(row) for row in rows), pa.list_(pa.int32()), size=len(slots))


def playable_counter_teams(validated: DataFrame, stats: DataFrame, min_games: int = 30) -> DataFrame:
    """One row per enemy of each accepted request, with its counter in the best playable team.

    Each enemy gets at most one counter, backed by ``min_games``, that is neither an enemy nor picked against
    another. The team serves as many enemies as possible and has the highest sum of win
    percentages. Each distinct set of enemies is planned once. An enemy's best ten counters
    suffice: five may be enemies, and four taken by others.
    """
    lines = supported_counters(stats, min_games).groupBy("adversary_id", "champion_id")
    lines = lines.agg(F.max(F.struct("win_pct", "games", "wins")).alias("line"))
    order = Window.partitionBy("adversary_id").orderBy(F.col("line").desc(), "champion_id")
    best = bounded_top_counters(lines.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 2 * TEAM_SIZE))
    counter = F.struct("rank", "champion_id", "line.win_pct", "line.wins", "line.games")
    lists = best.groupBy("adversary_id").agg(F.sort_array(F.collect_list(counter)).alias("list"))

    requests = validated.where(F.col("reject_reason").isNull()).select("request_file", F.sort_array("champion_ids").alias("ids"))
    enemies = requests.select("ids").distinct().select("ids", F.posexplode("ids").alias("pos", "adversary_id"))
    enemies = enemies.join(F.broadcast(lists), "adversary_id", "left")  # at most 999 lists of ten
    allowed = F.slice(F.filter("list", lambda x: ~F.array_contains("ids", x["champion_id"])), 1, TEAM_SIZE)
    sets = enemies.groupBy("ids").agg(
        F.sort_array(F.collect_list(F.struct("pos", "adversary_id", allowed.alias("options")))).alias("slots")
    )

    @F.arrow_udf("array<int>")
    def plan(options: pa.Array) -> pa.Array:
        return best_plans(options)

    planned = sets.withColumn("plan", plan.asNondeterministic()(F.col("slots.options")))  # so that it runs once
    team = F.transform(
        "slots",
        lambda s, i: F.struct(
            (i + 1).cast("int").alias("slot"),
            s["adversary_id"].alias("adversary_id"),
            F.get(s["options"], F.get("plan", i)).alias("pick"),
        ),
    )
    planned = planned.select("ids", team.alias("team")).withColumn("picked", F.array_compact("team.pick.win_pct"))
    served = F.size("picked")
    total = F.aggregate("picked", F.lit(0.0), lambda a, x: a + x)
    planned = planned.select("ids", "team", served.alias("served"), F.when(served > 0, total / served).alias("team_win_pct"))
    rows = requests.join(planned, "ids").select("request_file", F.inline("team"), "served", "team_win_pct")
    return rows.select(
        "request_file", "slot", "adversary_id", "pick.champion_id", "pick.win_pct", "pick.wins", "pick.games", "served", "team_win_pct"
    )

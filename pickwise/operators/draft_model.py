"""A win model over drafts: the chance that a line-up beats another, from their champions.

The chance is a logistic regression: each own champion has a weight, each enemy champion and
each pair of an own and an enemy champion. All are kept in one table ``weights[own, enemy]``,
where the place 0 means "none": a draft's score is the sum of the table over both line-ups, each
with "none" added. Seen from the other side every game has the opposite result, so the table
is its own negative mirror image, and one row per game tells all that both sides' rows would.

Games are packed into 24 bytes each and stay on the executors. Every step of the fit is one pass
over them that adds up a table of slopes (at most 999 x 999, since ids lie in 1-999).

The split between training and held-out games is a hash of the game id: stable across
reruns and retried tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.functions import TEAM_SIZE
from pickwise.operators.recommend import request_adversaries

SIDE = TEAM_SIZE + 1  # "none" and the champions of a line-up
FILL = 1000  # fills up a line-up with fewer champions; above all ids, and without weight


def _tokens(own: Column, enemy: Column) -> Column:
    """Both line-ups in one array of fixed length: for each, 0 for "none", its champions and ``FILL``."""

    def side(ids: Column) -> Column:
        filled = F.concat(F.array(F.lit(0)), ids.cast("array<int>"), F.array_repeat(F.lit(FILL), TEAM_SIZE))
        return F.slice(filled, 1, SIDE)

    return F.concat(side(own), side(enemy)).cast("array<smallint>")


def draft_rows(games: DataFrame) -> DataFrame:
    """One row per accepted game, from the winner's side: (game_id, winner_key, loser_key, tokens)."""
    tokens = _tokens(F.array_distinct("winner_ids"), F.array_distinct("loser_ids"))
    accepted = games.where(F.col("reject_reason").isNull())
    return accepted.select("game_id", "winner_key", "loser_key", tokens.alias("tokens"))


def held_out(df: DataFrame, percent: int = 20, seed: int = 29) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col("game_id")), F.lit(100)) < percent


def _drafts(tokens: pa.Array) -> np.ndarray:
    return tokens.flatten().to_numpy(zero_copy_only=False).astype(np.int16).reshape(-1, 2, SIDE)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            yield pa.record_batch([pa.array([_drafts(batch.column(0)).tobytes()], pa.binary())], ["drafts"])


def _cells(drafts: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each draft, where its pairs stand in the flattened table; ``places`` holds each id's row."""
    own, enemy = places[drafts[:, 0]], places[drafts[:, 1]]
    return (own[:, :, None] * (places[FILL] + 1) + enemy[:, None, :]).reshape(len(drafts), -1)


def _scores(weights: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return weights.ravel()[cells].sum(axis=1)


class DraftModel(Transformer):
    """Adds ``win_probability`` to rows with ``tokens``.

    ``champions`` are those with a weight, ``places`` the row of each id in ``weights``, and ``known``
    the cells of the table that were seen often enough to have a weight.
    """

    def __init__(self, champions: list[int], places: np.ndarray, weights: np.ndarray, known: np.ndarray):
        super().__init__()
        self.champions, self.places, self.weights, self.known = champions, places, weights, known

    @property
    def vocabulary(self) -> list[str]:
        """What has a weight: ``a<c>`` for an own champion, ``e<c>`` for an enemy, ``p<c>_<e>`` for a pair."""
        ids = {int(self.places[c]): c for c in self.champions}
        cells = np.argwhere(self.known).tolist()
        return [f"p{ids[c]}_{ids[e]}" if c and e else f"a{ids[c]}" if c else f"e{ids[e]}" for c, e in cells]

    def _transform(self, rows: DataFrame) -> DataFrame:
        places, weights = self.places, self.weights

        @F.arrow_udf("double")
        def chance(tokens: pa.Array) -> pa.Array:
            return pa.array(1 / (1 + np.exp(-_scores(weights, _cells(_drafts(tokens), places)))))

        return rows.withColumn("win_probability", chance("tokens"))


def _minimum(slope: Callable[[np.ndarray], tuple[float, np.ndarray]], start: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Where a smooth convex function is least, by L-BFGS; ``slope`` gives its value and gradient at a point."""
    at, (value, gradient) = start, slope(start)
    moves: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(steps):
        if np.linalg.norm(gradient) <= tolerance:
            break
        step, shares = -gradient, []
        for moved, turned in reversed(moves):
            shares.append(np.vdot(moved, step) / np.vdot(moved, turned))
            step = step - shares[-1] * turned
        if moves:
            moved, turned = moves[-1]
            step = step * (np.vdot(moved, turned) / np.vdot(turned, turned))
        for (moved, turned), share in zip(moves, reversed(shares), strict=True):
            step = step + (share - np.vdot(turned, step) / np.vdot(moved, turned)) * moved
        size, fall = 1.0, np.vdot(gradient, step)
        new_value, new_gradient = slope(at + step)
        while new_value > value + 1e-4 * size * fall + 1e-14 * abs(value) and size > 1e-6:
            size /= 2
            new_value, new_gradient = slope(at + size * step)
        moved, turned = size * step, new_gradient - gradient
        at, value, gradient = at + moved, new_value, new_gradient
        if np.vdot(moved, turned) > 0:
            moves = [*moves[-9:], (moved, turned)]
    return at


def _summed(drafts: RDD, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``part`` of all blocks of drafts, added up on the executors."""
    return drafts.treeAggregate(0.0, lambda total, block: total + part(np.frombuffer(block, np.int16).reshape(-1, 2, SIDE)), add)


def fit_draft_model(rows: DataFrame, min_games: int = 5, reg: float = 0.01) -> PipelineModel:
    """Fit the weights to ``draft_rows``; what was on a side in fewer than ``min_games`` cases has none.

    The mean log loss plus ``reg`` / 2 times the sum of all squared weights is least.
    """
    drafts = rows.select("tokens").mapInArrow(_packed, "drafts binary").rdd.map(lambda row: bytes(row.drafts))
    drafts = drafts.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        games = _summed(drafts, lambda block: np.bincount(block[:, :, 1:].ravel(), minlength=FILL + 1))
        champions = [c for c in np.flatnonzero(games).tolist() if c != FILL] if np.ndim(games) else []
        places = np.full(FILL + 1, len(champions) + 1)  # ids never seen have no weight either
        places[[0, *champions]] = np.arange(len(champions) + 1)
        size = len(champions) + 2

        def pairs(block: np.ndarray) -> np.ndarray:
            return np.bincount(_cells(block, places).ravel(), minlength=size * size)

        seen = (_summed(drafts, pairs) + np.zeros(size * size)).reshape(size, size)
        total = max(seen[0, 0], 1.0)
        known = seen + seen.T >= min_games
        known[-1, :] = known[:, -1] = known[0, 0] = False

        def slope(weights: np.ndarray) -> tuple[float, np.ndarray]:
            def part(block: np.ndarray) -> np.ndarray:
                cells = _cells(block, places)
                scores = _scores(weights, cells)
                pull = np.repeat(-1 / (1 + np.exp(scores)), cells.shape[1])
                return np.append(np.bincount(cells.ravel(), pull, size * size), np.logaddexp(0, -scores).sum())

            sums = _summed(drafts, part) + np.zeros(size * size + 1)
            table = sums[:-1].reshape(size, size)
            gradient = np.where(known, (table - table.T) / (2 * total) + reg * weights, 0.0)
            return sums[-1] / total + reg / 2 * np.vdot(weights, weights), gradient

        weights = _minimum(slope, np.zeros((size, size)), steps=100, tolerance=1e-7)
    finally:
        drafts.unpersist()
    return PipelineModel([DraftModel([c for c in champions if known[places[c], 0]], places, weights, known)])


def win_probability(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return model.transform(rows)


def draft_win_model(games: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Train on most games and score the held-out ones from the winner's side.

    One row per held-out accepted game: the model's probability that the side that won
    wins, and whether it favoured that side.
    """
    rows = draft_rows(games)
    model = fit_draft_model(rows.where(~held_out(rows, holdout_percent)))
    scored = win_probability(model, rows.where(held_out(rows, holdout_percent)))
    return scored.select(
        "game_id",
        "winner_key",
        "loser_key",
        "win_probability",
        (F.col("win_probability") > 0.5).alias("favoured_winner"),
    )


def pick_scores(spark: SparkSession, model: PipelineModel) -> tuple[DataFrame, list[int], list[float]]:
    """What the model's weights say about each pick: (scores by enemy, candidates, their own scores).

    Candidates are the champions the model has seen on a team often enough to have a weight
    (``min_games`` of ``fit_draft_model``). The table has a row per enemy, ``scores`` holding what
    that enemy adds to each candidate's score, and minus infinity for itself. Ids lie in
    1-999, so it has at most 999 x 999 numbers; a fitted model is on Spark's driver anyway.
    """
    fitted = model.stages[0]
    candidates = fitted.champions
    at = fitted.places[candidates]
    scores = fitted.weights[0, at] + fitted.weights[np.ix_(at, at)]  # by candidate and enemy
    np.fill_diagonal(scores, -np.inf)
    table = spark.createDataFrame(
        list(zip(candidates, scores.T.tolist(), strict=True)), "adversary_id bigint, scores array<double>"
    )
    return table, candidates, fitted.weights[at, 0].tolist()


def best_picks(spark: SparkSession, model: PipelineModel, validated: DataFrame, roster: DataFrame) -> DataFrame:
    """For every accepted request, the pick that ``model`` rates most likely to win against it.

    Each distinct enemy line-up is scored once: its enemies' scores (at most five arrays) are
    added up in its row, so candidates never become rows. Of equally good picks, the
    smallest id is taken.
    """
    by_enemy, candidates, own = pick_scores(spark, model)
    requests = request_adversaries(validated).groupBy("request_file").agg(
        F.sort_array(F.collect_set("adversary_id")).alias("enemy_ids")
    )
    line_ups = requests.select("enemy_ids").distinct().withColumn("adversary_id", F.explode("enemy_ids"))
    known = line_ups.join(F.broadcast(by_enemy), "adversary_id", "left").groupBy("enemy_ids").agg(F.collect_list("scores").alias("all"))
    start = F.lit(own) if own else F.array().cast("array<double>")
    total = F.aggregate("all", start, lambda s, x: F.zip_with(s, x, lambda a, b: a + b))
    rated = F.transform(total, lambda score, i: F.struct(score.alias("score"), (-i).alias("place")))
    best = known.select("enemy_ids", F.array_max(rated).alias("best")).where("best.score > double('-infinity')")
    ids = F.lit(candidates) if candidates else F.array().cast("array<int>")
    picks = best.select("enemy_ids", F.get(ids, -F.col("best.place")).cast("bigint").alias("champion_id"), "best.score")
    named = requests.join(picks, "enemy_ids").join(F.broadcast(roster.select("champion_id", "name")), "champion_id", "left")
    return named.select("request_file", "champion_id", "name", (1 / (1 + F.exp(-F.col("score")))).alias("win_probability"))


def learned_counter_picks(spark: SparkSession, games: DataFrame, validated: DataFrame, roster: DataFrame) -> DataFrame:
    """``best_picks`` of a model fitted on all accepted games."""
    return best_picks(spark, fit_draft_model(draft_rows(games)), validated, roster)

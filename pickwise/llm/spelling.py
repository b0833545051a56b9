"""Spelling variants of words, found by walking a trie that is a distributed table.

Two words are near if one inserted, deleted or replaced letter turns one into the other. All
words form a trie, kept as a table of edges. Each word walks down it, as a row (word, place,
node, edits), and all rows take one level at a time by a join with the edges of that level. A row
without an edit stands at the word's own node, and goes over to any child that it reaches with one edit;
a row that has spent its edit takes only the edge that matches. Rows that reach the end of a word
with one edit are neighbours. Rows replace or leave out a letter of theirs; an inserted letter is one that the
neighbour leaves out.

Near the root, every word could turn into every branch. But an edit lies either in the second
half of a word, or in the second half of the word read backwards. So there is a trie for each
direction, and a word starts at the node of its own first half. An edge also has the two letters
that follow it as part of its key, so rows that would end at the next level aren't made. Levels are
one letter deep at first and grow with depth, so that even a word of thousands of letters takes
few.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pickwise.plans.workspace import run_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Letters of the shortest words that are looked at.
SHORTEST = 7


def letter_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``doc_id`` and ``run`` for each run of at least ``shortest`` Latin letters in ``text``, A-Z in lower case.

    Null texts have none; repeated rows count each.
    """
    letters = "[A-Za-zÀ-ÿ]"
    # Short runs are passed over at their first letter.
    found = F.regexp_extract_all("text", F.lit(f"(?<!{letters}){letters}{{{shortest},}}"), F.lit(0))
    run = F.col("run")
    lower = F.when(F.lower(run) == run, run).otherwise(F.translate(run, UPPER, LOWER))
    return docs.select("doc_id", F.explode(found).alias("run")).withColumn("run", lower)


def count_words(runs: DataFrame, shortest: int = SHORTEST, least: int = 2) -> DataFrame:
    """``word`` and ``n`` for each distinct ``run`` of at least ``shortest`` letters that occurs ``least`` times."""
    words = runs.where(F.char_length("run") >= shortest).groupBy(F.col("run").alias("word"))
    return words.agg(F.count("*").alias("n")).where(F.col("n") >= least)


def _depths(longest: int) -> list[int]:
    """Where levels begin and end: each letter at first, then ever longer steps, up to ``longest``."""
    depths = [SHORTEST // 2, SHORTEST // 2 + 1]
    while depths[-1] < longest:
        depths.append(depths[-1] + max(1, depths[-1] // 4))
    return depths


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``near``) for all pairs of words that one edit turns into each other, both ways.

    ``words`` has distinct words of at least SHORTEST letters in ``word``; null isn't one. Other
    columns are ignored.
    """
    spark, folder = words.sparkSession, run_folder(words.sparkSession, "near-words")
    ways = F.array(
        F.struct(F.lit(False).alias("backward"), F.col("word").alias("text")),
        F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("text")),
    )
    texts = words.where("word is not null").select(F.inline(ways)).withColumn("size", F.char_length("text"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    depths = _depths(texts.agg(F.coalesce(F.max("size"), F.lit(0))).first()[0])
    levels = [F.struct(F.lit(k).alias("level"), F.lit(a).alias("top"), F.lit(b).alias("end")) for k, (a, b) in enumerate(pairwise(depths))]
    steps = texts.select("backward", "text", F.explode(F.filter(F.array(*levels), lambda x: x["top"] < F.col("size"))).alias("s"))
    # Where a word ends, no letters follow.
    edges = steps.selectExpr(
        "s.level", "backward", "left(text, s.top) node", "left(text, s.end) child", "substring(text, s.end + 1, 2) next"
    )
    edges.distinct().write.partitionBy("level").parquet(f"{folder}/edges")
    edges = spark.read.schema("backward boolean, node string, child string, next string, level int").parquet(f"{folder}/edges")

    schema = "backward boolean, text string, place int, node string, edits int"
    spent = spark.createDataFrame([], schema)
    for level, (top, end) in enumerate(pairwise(depths)):
        here = edges.where(F.col("level") == level).drop("level")
        own = texts.where((F.col("size") > top) & (F.floor(F.col("size") / 2) < end))
        own = own.selectExpr("*", f"left(text, {top}) node", "explode(array(0, 1)) left_out")
        own = own.withColumn("next", F.expr(f"substring(text, {end + 1} + left_out, 2)")).join(here, ["backward", "node", "next"])
        own = own.withColumn("place", F.char_length("child") + F.col("left_out")).where("place <= size and substring(text, place + 1, 2) = next")
        own = own.withColumn("edits", F.expr(f"levenshtein(substring(text, {top + 1}, place - {top}), substring(child, {top + 1}), 1)"))
        spent = spent.withColumn("child", F.expr(f"concat(node, substring(text, place + 1, {end - top}))")).drop("node")
        spent = spent.withColumn("place", F.least(F.col("place") + (end - top), F.char_length("text")))
        spent = spent.withColumn("next", F.expr("substring(text, place + 1, 2)")).join(here, ["backward", "child", "next"])
        columns = ["backward", "text", "place", F.col("child").alias("node"), "edits"]
        moved = own.where("edits = 1").select(columns).union(spent.select(columns))
        moved.write.parquet(f"{folder}/rows/level={level}")
        spent = spark.read.schema(schema).parquet(f"{folder}/rows/level={level}")
    found = spark.read.schema(f"{schema}, level int").parquet(f"{folder}/rows").where("place = char_length(text)")
    word, near = (F.when(F.col("backward"), F.reverse(c)).otherwise(F.col(c)) for c in ("text", "node"))
    pair = F.array(F.struct(word.alias("word"), near.alias("near")), F.struct(near.alias("word"), word.alias("near")))
    return found.select(F.inline(pair)).distinct()


def spelling_forms(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Groups the spelling variants among ``words``, distinct ones with their counts ``n``.

    Gives ``word``, ``n``, ``n_near`` (how many words are near), ``form`` and ``form_n`` (the near
    word with the greatest count, or the first of these by code point, if it occurs at least
    ``ratio`` times as often) and ``root``, the end of the chain of forms, which is the word itself without a form.
    Null words are left out, and other columns ignored.
    """
    spark, folder = words.sparkSession, run_folder(words.sparkSession, "spelling")
    words.where("word is not null").select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n")
    )
    often = F.col("form_n") >= ratio * F.col("n")
    found = found.withColumns({"form": F.when(often, F.col("form")), "form_n": F.when(often, F.col("form_n"))})
    found.write.parquet(f"{folder}/forms")
    found = spark.read.parquet(f"{folder}/forms")

    # Each round doubles how far a chain is followed. Counts grow along it, so it has an end.
    roots, done = found.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        roots.write.parquet(f"{folder}/roots-{done}")
        roots = spark.read.parquet(f"{folder}/roots-{done}")
        if roots.where("moved").isEmpty():
            break
        done += 1
    return found.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

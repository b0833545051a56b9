"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

A document is the set of its word shingles. Its signature holds, for each of 126 hash
functions, 16 bits of the smallest hash in the set, so two signatures differ at about the share
of places by which the sets differ. Signatures are split into 21 chunks of 6 places. If two
differ at no more than 41 places, one chunk has at most one error (22 chunks with two each
would make 42), so both documents meet under the key of that chunk with the wrong place left out: all
pairs under the threshold are found, and a pair with similarity 0.8 is over it about
four times in ten thousand. Pairs found are confirmed on the full sets.

Groups of copies are never expanded into pairs. Equal sets are one class. Of the classes that
meet under a key, each is compared with one only. That can leave a key's classes unconnected, mostly
documents that are nearly, but not quite, like a large group. Comparing them with all of the group
would take pairs without end, so the sets are looked at first. Whatever shingles are called
common, two sets share at most as many as the smaller number of common ones they have, plus those that aren't
common. So only pairs that share an uncommon shingle, or that have enough common ones,
can be links, and only these are compared. Common are those that a tenth of a group's classes have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pickwise.llm.encoding import mixed, steps, text_bytes
from pickwise.llm.words import NOT_SPACE, run_hashes, word_hashes
from pickwise.operators.graph import connected_components
from pickwise.plans.workspace import run_folder

CHUNKS, PLACES = 21, 6
# Differing places up to which all pairs are found.
MOST_ERRORS = 2 * CHUNKS - 1
# One in so many classes of a group has to have a shingle for it to be called common there.
COMMON = 10

_HASHES = CHUNKS * PLACES
_rng = np.random.default_rng(20)
_XOR = _rng.integers(0, 1 << 32, _HASHES, dtype=np.uint32)
_TIMES = _rng.integers(0, 1 << 32, _HASHES, dtype=np.uint32) | np.uint32(1)
# Goes into the second of the two sums that stand for a set.
_BASE = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    With fewer words, the whole sequence is the only one; without words, the set is empty.
    """
    data, bounds = text_bytes(texts)
    for first, last in steps(bounds, 2 << 20):
        hashes, at = word_hashes(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], NOT_SPACE)
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield np.unique(run_hashes(hashes[a:b], min(words, b - a))) if a < b else hashes[:0]


def signature(shingles: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value under each hash function; the set mustn't be empty."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(_HASHES, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(low), 4096):
        part = (low[None, at : at + 4096] ^ _XOR[:, None]) * _TIMES[:, None]
        lowest = np.minimum(lowest, part.min(1))
    return (lowest * np.uint32(0x85EBCA6B) >> np.uint32(16)).astype("<u2")


def _fingerprint(shingles: np.ndarray) -> tuple[int, int]:
    """Two sums over a set, which tell it from any other."""
    return tuple(int(mixed(shingles ^ x).sum(dtype=np.uint64).astype(np.int64)) for x in (np.uint64(0), _BASE))


def _signed(words: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, high, low, signatures = [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                n.append(len(shingles))
                for sums, x in zip((high, low), _fingerprint(shingles), strict=True):
                    sums.append(x)
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (n, high, low)), pa.array(signatures, pa.binary())],
                ["doc", "n_shingles", "high", "low", "signature"],
            )

    return sign


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The keys of each class: one for each chunk and each of its places left out."""
    for batch in batches:
        for at in range(0, len(batch), 2000):
            part = batch.slice(at, 2000)
            x = np.frombuffer(b"".join(part.column(1).to_pylist()), "<u2").astype(np.uint64).reshape(-1, CHUNKS, PLACES)
            keys = np.empty((len(part), CHUNKS, PLACES), np.uint64)
            for out in range(PLACES):
                h = np.broadcast_to(mixed(np.arange(CHUNKS, dtype=np.uint64) * np.uint64(PLACES) + np.uint64(out + 1)), x.shape[:2])
                kept = [i for i in range(PLACES) if i != out]
                h = mixed(h ^ (x[..., kept[0]] | x[..., kept[1]] << np.uint64(16) | x[..., kept[2]] << np.uint64(32)))
                keys[..., out] = mixed(h ^ (x[..., kept[3]] | x[..., kept[4]] << np.uint64(16)))
            ids = np.repeat(part.column(0).to_numpy(), CHUNKS * PLACES)
            yield pa.record_batch({"key": keys.reshape(-1).view(np.int64), "class": ids})


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures differ at few enough places."""
    for batch in batches:
        if len(batch):
            a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, _HASHES) for i in (2, 3))
            near = (a != b).sum(1) <= MOST_ERRORS
            yield pa.record_batch([c.filter(pa.array(near)) for c in batch.columns[:2]], ["a", "b"])


class _Search:
    """Tables of one search, written to a folder that all executors share."""

    def __init__(self, docs: DataFrame, words: int, share: int):
        self.docs, self.words, self.share = docs, words, share
        self.spark, self.folder = docs.sparkSession, run_folder(docs.sparkSession, "near-duplicates")

    def stored(self, name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def sets(self, name: str, asked: DataFrame, classes: DataFrame) -> DataFrame:
        """The full set of each ``class`` in ``asked``, from its first document's text.

        The shingles are made again, as those of all documents would take more room than the
        corpus. Repeats of a row add nothing.
        """
        asked = classes.join(asked.distinct(), "class").select("class", "high", "low", "text_hash", F.col("doc_id").alias("id"))
        texts = self.docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(asked, "text_hash")
        texts = texts.where(F.col("doc_id").eqNullSafe(F.col("id"))).select("class", "text", "high", "low")
        words = self.words

        def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found, own = [np.zeros(0, np.uint64)], []
                sums = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)
                for x, expected in zip(shingle_sets(batch.column(1), words), sums, strict=True):
                    own.append(_fingerprint(x) == expected)
                    found.append(x)
                ends = np.cumsum([len(x) for x in found]).astype(np.int32)
                shingles = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
                yield pa.record_batch([batch.column(0), shingles], ["class", "shingles"]).filter(pa.array(own, pa.bool_()))

        full = texts.mapInArrow(sets, "class bigint, shingles array<bigint>")
        return self.stored(f"{name}-sets", full.groupBy("class").agg(F.first("shingles").alias("shingles")))

    def near(self, name: str, pairs: DataFrame, classes: DataFrame) -> DataFrame:
        """Those of the distinct ``pairs`` (a, b) of classes whose signatures are near."""
        signed = classes.select("class", "signature")
        rows = pairs.join(signed.toDF("a", "x"), "a").join(signed.toDF("b", "y"), "b").select("a", "b", "x", "y")
        return self.stored(f"{name}-near", rows.mapInArrow(_near, "a bigint, b bigint"))

    def links(self, name: str, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Those of the ``pairs`` whose full sets have enough in common."""
        found = pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        common = F.size(F.array_intersect("x", "y"))
        alike = common * 100 >= (F.size("x") + F.size("y") - common) * self.share
        return self.stored(f"{name}-links", found.where(alike).select("a", "b"))

    def possible(self, rest: DataFrame, sets: DataFrame) -> DataFrame:
        """Pairs of classes of different groups that may be links, among those that a key of ``rest`` brought together.

        A key counts to the group that most of its classes are in; what is common is judged for each of these ``ground``s.
        """
        ground = rest.groupBy("key", "group").count().groupBy("key").agg(F.max_by("group", F.struct("count", "group")).alias("ground"))
        within = rest.join(ground, "key").select("ground", "class", "group", "size").distinct()
        within = self.stored("within", within)
        share, own = self.share, ["ground", "group", "size", "common"]
        shingles = within.join(sets, "class").select("ground", "class", "group", "size", F.explode("shingles").alias("shingle"))
        often = shingles.groupBy("ground", "shingle").agg(F.count("*").alias("n")).where("n > 1")
        often = often.join(within.groupBy("ground").agg(F.count("*").alias("classes")), "ground")
        often = self.stored("often", often.select("ground", "shingle", (F.col("n") * COMMON > F.col("classes")).alias("is_common")))
        held = self.stored("held", shingles.join(often, ["ground", "shingle"]))

        def enough(common: Column) -> Column:
            return common * (100 + share) >= (F.col("size") + F.col("other_size")) * share

        # Shingles that no other class has were left out, so both counts say what a class can share at most.
        counts = F.count_if("is_common").alias("common"), F.count_if(~F.col("is_common")).alias("rare")
        counted = held.groupBy("ground", "class", "group", "size").agg(*counts)
        counted = self.stored("counted", counted.where((F.col("common") + F.col("rare")) * 100 >= F.col("size") * share))

        # Classes that agree in size and common shingles are looked at as one.
        kinds = counted.select(own).distinct()
        others = kinds.toDF("ground", "other_group", "other_size", "other_common")
        kinds = kinds.join(others, "ground").where((F.col("group") < F.col("other_group")) & enough(F.least("common", "other_common")))
        members = counted.drop("rare")
        by_size = kinds.join(members.withColumnRenamed("class", "a"), own).drop("group", "size", "common")
        by_size = by_size.withColumnsRenamed({"other_group": "group", "other_size": "size", "other_common": "common"})
        by_size = by_size.join(members.withColumnRenamed("class", "b"), own)

        rare = held.where("not is_common").select("ground", "shingle", "class").join(counted, ["ground", "class"])
        rare = rare.select("ground", "shingle", "class", "group", "size", "common", "rare")
        met = rare.join(rare.toDF("ground", "shingle", "b", *(f"other_{c}" for c in rare.columns[3:])), ["ground", "shingle"])
        shared = F.least("common", "other_common") + F.least("rare", "other_rare")
        met = met.where((F.col("group") < F.col("other_group")) & enough(shared))
        pairs = by_size.select("a", "b").union(met.select("class", "b"))
        return self.stored("possible", pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def near_duplicates(docs: DataFrame, words: int = 5, share: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id``, ``kept``, ``text_hash`` and ``group`` for each row of ``docs``.

    Documents are linked when their sets of ``words``-word shingles have at least ``share`` percent
    in common; ``component_id`` is the smallest ``doc_id`` that links lead to, itself included,
    and ``kept`` marks the document with that id. Null and empty texts are linked with
    nothing. Rows without ``doc_id`` take part, but only a group of nothing else has a null
    ``component_id``. Of rows with one ``doc_id``, each has its own text. ``group`` numbers the
    groups and is null without words; ``text_hash`` is the text's ``xxhash64``. Other columns
    of ``docs`` are ignored.
    """
    search = _Search(docs.select("doc_id", "text"), words, share)
    doc = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    signed = (
        docs.select(doc.alias("doc"), "text")
        .mapInArrow(
            _signed(words),
            "doc struct<doc_id:bigint,text_hash:bigint>, n_shingles bigint, high bigint, low bigint, signature binary",
        )
        .select("doc.*", "n_shingles", "high", "low", "signature", F.monotonically_increasing_id().alias("row"))
    )
    signed = search.stored("signed", signed)
    group = ["high", "low", "n_shingles"]
    first = signed.where("n_shingles > 0").groupBy(*group).agg(F.min("row").alias("row"), F.min("doc_id").alias("first_id"))
    classes = first.join(signed.select("row", "doc_id", "text_hash", "signature"), "row").withColumnRenamed("row", "class")
    classes = search.stored("classes", classes)

    keys = classes.select("class", "signature").mapInArrow(_keys, "key bigint, class bigint")
    # By one order for all keys, so that the keys of a large group mostly name the same few classes.
    shared = keys.groupBy("key").agg(F.min("class").alias("root"), F.count("*").alias("n")).where("n > 1")
    met = search.stored("met", keys.join(search.stored("shared", shared), "key"))
    pairs = met.where("class != root").select(F.least("root", "class").alias("a"), F.greatest("root", "class").alias("b"))
    near = search.near("first", pairs.distinct(), classes)
    asked = near.select(F.col("a").alias("class")).union(near.select("b"))
    links = search.links("first", near, search.sets("first", asked, classes))

    groups = classes.select("class", F.col("n_shingles").alias("size")).join(connected_components(links).toDF("class", "group"), "class", "left")
    groups = search.stored("groups", groups.withColumn("group", F.coalesce("group", "class")))
    members = search.stored("members", met.where("n > 2").join(groups, "class").select("key", "class", "root", "group", "size"))
    split = members.groupBy("key").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x != y").select("key")
    rest = search.stored("rest", members.join(split, "key").where("class != root").drop("root"))
    component = groups.select("class", F.col("group").alias("component"))
    if not rest.isEmpty():
        sets = search.sets("rest", rest.select("class"), classes)
        more = search.links("rest", search.near("rest", search.possible(rest, sets), classes), sets)
        component = connected_components(links.union(more)).toDF("class", "component")
    joined = classes.join(component, "class", "left").withColumn("component", F.coalesce("component", "class"))
    lowest = joined.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = joined.join(lowest, "component").select(*group, "component_id", "component")
    rows = signed.where("n_shingles > 0").join(found, group)
    empty = signed.where("n_shingles = 0").withColumns({"component_id": F.col("doc_id"), "component": F.lit(None)})
    columns = ["doc_id", "n_shingles", "component_id"]
    return (
        rows.select(*columns, "text_hash", "component")
        .union(empty.select(*columns, "text_hash", "component"))
        .select(
            *columns,
            F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
            "text_hash",
            F.col("component").alias("group"),
        )
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, share: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that with the smallest ``doc_id``.

    Rows without words are all kept.
    """
    groups = near_duplicates(docs, words, share)
    first = F.min(F.struct(F.col("doc_id").isNull(), F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")))
    first = groups.where("group is not null").groupBy("group").agg(first.alias("first")).select("first.id", "first.hash")
    # Whole rows in one column, so none of their names can clash.
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash"))
    same = (F.col("text_hash") == F.col("hash")) & F.col("row.doc_id").eqNullSafe(F.col("id"))
    one = rows.join(first, same, "left_semi").select(F.col("row.doc_id").alias("id"), "text_hash", "row")
    one = one.dropDuplicates(["id", "text_hash"]).select("row.*")
    return one.union(docs.where(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))))

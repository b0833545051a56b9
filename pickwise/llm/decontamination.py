"""Benchmark passages in training documents, found by winnowing.

Of the hashes of five successive words, a text keeps each one that is the least in some window
of six, and joins those it has in common with benchmark items. A run of ten words holds such a
window, and which hash is least depends on the run alone. So whatever run of ten words a
document shares with an item, both keep the same hash in it. Each hit is extended over the
words around it, and counts if at least ten successive words agree. An item with fewer words is
looked for as a whole.

Nearly all hashes of a corpus are in no benchmark. A table of fixed size, with one bit for each
hash value that items have, drops them before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pickwise.llm.encoding import steps, text_bytes
from pickwise.llm.words import LETTERS, run_hashes, word_hashes
from pickwise.plans.workspace import run_folder

# Words that must agree in a row, and words of one hash.
SHARED, GRAM = 10, 5
# Words kept beside a hash, enough to see every run of SHARED words around it.
_BESIDE = SHARED - GRAM
_AROUND = GRAM + 2 * _BESIDE
# The table of hash values that items have takes 2**25 bits, 4 MB, however many items there are.
_SLOT_BITS = 25
_WORD_BITS = 6
_STEP = 2 << 20


def least_in_a_window(hashes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Whether each hash is the least of some window of SHARED - GRAM + 1 hashes.

    ``texts`` tells the text of each word; windows that reach into another text don't count.
    """
    size = SHARED - GRAM + 1
    kept = np.zeros(len(hashes), bool)
    if len(texts) >= SHARED:
        least = np.lib.stride_tricks.sliding_window_view(hashes, size)
        lowest = least[:, 0].copy()
        for i in range(1, size):
            np.minimum(lowest, least[:, i], out=lowest)
        whole = texts[: len(lowest)] == texts[SHARED - 1 :]
        for i in range(size):
            kept[i : i + len(lowest)] |= whole & (least[:, i] == lowest)
    return kept


def _words_around(hashes: np.ndarray, texts: np.ndarray, at: np.ndarray, outside: int) -> np.ndarray:
    """The words from _BESIDE before to _BESIDE after each hash, ``outside`` where the text has none."""
    places = at[:, None] + np.arange(-_BESIDE, GRAM + _BESIDE)
    inside = np.clip(places, 0, len(hashes) - 1)
    same = (places == inside) & (texts[inside] == texts[at][:, None])
    return np.where(same, hashes[inside], np.uint64(outside))


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as binary."""
    rows = np.ascontiguousarray(rows)
    width = rows.shape[1] * rows.itemsize
    ends = pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * np.int32(width))
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, ends, pa.py_buffer(rows)])


def _item_marks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hashes that each benchmark item keeps, with the words around them."""
    for batch in batches:
        data, bounds = text_bytes(batch.column(1))
        for first, last in steps(bounds, _STEP):
            hashes, at = word_hashes(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], LETTERS)
            if not len(hashes):
                continue
            count = np.diff(at)
            texts = np.repeat(np.arange(last - first), count)
            grams = run_hashes(hashes, GRAM)
            places = [np.flatnonzero(least_in_a_window(grams, texts))]
            marks, sizes = [grams[places[0]]], [np.full(len(places[0]), GRAM)]
            for size in range(1, SHARED):
                short = at[:-1][count == size]
                places.append(short)
                marks.append(run_hashes(hashes, size)[short])
                sizes.append(np.full(len(short), size))
            place = np.concatenate(places)
            whole = count[texts[place]] < SHARED
            yield pa.record_batch(
                {
                    "item_id": batch.column(0).take(pa.array(first + texts[place])),
                    "mark": np.concatenate(marks).view(np.int64),
                    "size": np.concatenate(sizes),
                    "whole": whole,
                    "item_words": _binary(_words_around(hashes, texts, place, 1)),
                }
            )


def _document_marks(slots: np.ndarray, bits: np.ndarray, short: list[int]):
    """Finds in documents the hashes that items may have; ``short`` are the lengths of items looked for as a whole."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << _SLOT_BITS - _WORD_BITS, np.uint64)
        known[slots] = bits

        def may_be_known(marks: np.ndarray) -> np.ndarray:
            slot = marks >> np.uint64(64 - _SLOT_BITS)
            return known[slot >> np.uint64(_WORD_BITS)] >> (slot & np.uint64(63)) & np.uint64(1) > 0

        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            for first, last in steps(bounds, _STEP):
                part = data[bounds[first] : bounds[last]]
                hashes, at = word_hashes(part, bounds[first : last + 1] - bounds[first], LETTERS)
                texts = np.repeat(np.arange(last - first), np.diff(at))
                grams = run_hashes(hashes, GRAM)
                places = [np.flatnonzero(least_in_a_window(grams, texts) & may_be_known(grams))]
                marks = [grams[places[0]]]
                for size in short:
                    runs = run_hashes(hashes, size)
                    inside = texts[: len(runs)] == texts[size - 1 :]
                    places.append(np.flatnonzero(inside & may_be_known(runs)))
                    marks.append(runs[places[-1]])
                place = np.concatenate(places)
                order = np.argsort(texts[place], kind="stable")
                place, mark = place[order], np.concatenate(marks)[order]
                found = pa.StructArray.from_arrays(
                    [
                        pa.array(mark.view(np.int64)),
                        pa.array(place - at[texts[place]]),
                        _binary(_words_around(hashes, texts, place, 0) if len(place) else np.zeros((0, _AROUND), np.uint64)),
                    ],
                    ["mark", "at", "words"],
                )
                ends = np.searchsorted(texts[place], np.arange(last - first + 1)).astype(np.int32)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0).slice(first, last - first),
                        "n_words": np.diff(at),
                        "found": pa.ListArray.from_arrays(pa.array(ends), found),
                    }
                )

    return find


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Extends each hit over the words around it; gives those of enough words, from ``start`` up to ``end``."""
    for batch in batches:
        if not len(batch):
            continue
        of_doc, of_item = (
            np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint64).reshape(-1, _AROUND)
            for name in ("words", "item_words")
        )
        same = of_doc == of_item
        before = np.cumprod(same[:, _BESIDE - 1 :: -1], axis=1).sum(1)
        after = np.cumprod(same[:, _BESIDE:], axis=1).sum(1)
        whole, size, at = (batch.column(name).to_numpy(zero_copy_only=False) for name in ("whole", "size", "at"))
        good = np.where(whole, after >= size, (after >= GRAM) & (before + after >= SHARED))
        start, end = np.where(whole, at, at - before), at + np.where(whole, size, after)
        rows = {"row": batch.column("row"), "start": start, "end": end, "passage": batch.column("passage")}
        yield pa.record_batch(rows).filter(pa.array(good))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """What each row of ``docs`` shares with the items of ``benchmark``.

    Both have ``text``, with ``doc_id`` and ``item_id``. Words are runs of letters, digits and
    characters beyond ASCII, with A-Z in lower case. Gives ``doc_id``, ``n_words``, ``n_hit``
    (words in runs of ten that an item has, too), ``spans`` (where these words are, as
    ``start`` and ``end`` by word) and ``items`` (the ids of the items, as text in order).

    Null and empty texts have no words and share nothing. Repeated rows give a row each, a
    null ``doc_id`` is kept, items without an id are left out, and repeated items count once.
    Other columns are ignored.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "benchmark-passages")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    items = benchmark.where("item_id is not null").select(F.col("item_id").cast("string"), "text").mapInArrow(
        _item_marks, "item_id string, mark bigint, size bigint, whole boolean, item_words binary"
    )
    items = stored("items", items.withColumn("passage", F.xxhash64("mark", "size", "whole", "item_words")).distinct())
    slot = F.shiftrightunsigned("mark", 64 - _SLOT_BITS)
    table = items.groupBy(F.shiftright(slot, _WORD_BITS).alias("slot")).agg(
        F.expr(f"bit_or(shiftleft(1L, cast(shiftrightunsigned(mark, {64 - _SLOT_BITS}) & 63 as int)))").alias("bits")
    )
    table = table.toArrow()  # at most 2**19 rows
    short = [r.size for r in items.where("whole").select("size").distinct().collect()]
    find = _document_marks(table["slot"].to_numpy(), table["bits"].to_numpy().view(np.uint64), sorted(short))

    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = docs.select("doc_id", "text").mapInArrow(
        find, f"doc_id {id_type}, n_words bigint, found array<struct<mark:bigint,at:bigint,words:binary>>"
    )
    marked = stored("documents", marked.withColumn("row", F.monotonically_increasing_id()))
    # Items that share a passage have equal rows but for their ids, so a document meets it once.
    passages = items.drop("item_id").distinct()
    hits = marked.select("row", F.inline("found")).join(passages, "mark")
    hits = hits.select("row", "at", "words", "size", "whole", "passage", "item_words").mapInArrow(
        _agreeing, "row bigint, start bigint, end bigint, passage bigint"
    )
    hits = stored("hits", hits)

    in_order = Window.partitionBy("row").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    runs = hits.select("row", "start", "end").distinct()
    runs = runs.withColumn("begins", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("begins").over(in_order)).groupBy("row", "run")
    runs = runs.agg(F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias("span"))
    spans = runs.groupBy("row").agg(
        F.sum(F.col("span.end") - F.col("span.start")).alias("n_hit"), F.sort_array(F.collect_list("span")).alias("spans")
    )
    shared = hits.select("row", "passage").distinct().join(items.select("passage", "item_id").distinct(), "passage")
    shared = shared.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    return (
        marked.select("row", "doc_id", "n_words")
        .join(spans.join(shared, "row"), "row", "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
            F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>")).alias("spans"),
            F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        )
    )

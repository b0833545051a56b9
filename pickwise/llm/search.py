"""Ranked lexical search with hashed max-sketches.

The index has a row for each document: its terms with their counts, and a sketch of them. A
term's hash picks a cell of the sketch, and the cell holds the greatest count of the terms that
fall into it. So the cell of a term never says less than its true count, and as a score grows
with every count, sketches give upper bounds.

A search looks up all terms of a block of queries in the sketches, many documents at a time. Each query
then takes the documents with the highest bounds first and scores them exactly. It stops where no bound
reaches the score of its worst result so far, so every document that belongs to the results is
found. Each task returns its own best documents, and the best of those are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pickwise.llm.encoding import steps, text_bytes
from pickwise.llm.words import LETTERS, word_hashes
from pickwise.plans.workspace import run_folder

# Cells of a sketch for each distinct term, at least. Counts above MOST count as MOST here and are
# bounded by the highest possible score.
CELLS, MOST = 4, 255
# Terms of queries that are looked for together. More queries take more passes over the index.
BLOCK_TERMS = 200_000
# Bytes of terms, and documents, that are scored together, and documents that a query scores at a time.
_STEP_BYTES, _STEP_ROWS, _AT_ONCE = 16 << 20, 1000, 8
_STEP = 2 << 20

_SCALE = 1_000_000_000


def _terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """The hashes of each text's terms, repeats included."""
    data, bounds = text_bytes(texts)
    for first, last in steps(bounds, _STEP):
        hashes, at = word_hashes(data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], LETTERS)
        for a, b in zip(at[:-1], at[1:], strict=True):
            yield hashes[a:b]


def sketch(terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The greatest count of the terms of each cell; the cell is in the low bits of a term's hash."""
    cells = np.zeros(1 << int(CELLS * max(len(terms), 4) - 1).bit_length(), np.uint8)
    order = np.argsort(counts, kind="stable")
    cells[terms[order] & np.uint64(len(cells) - 1)] = np.minimum(counts[order], MOST)
    return cells


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size, terms, counts, sketches = [], [], [], []
        for hashes in _terms(batch.column(1)):
            distinct, n = np.unique(hashes, return_counts=True)
            size.append(len(hashes))
            terms.append(distinct.tobytes())
            counts.append(n.astype(np.uint32).tobytes())
            sketches.append(sketch(distinct, n).tobytes())
        binary = (pa.array(c, pa.binary()) for c in (terms, counts, sketches))
        yield pa.record_batch([batch.column(0), pa.array(size, pa.int64()), *binary], ["doc_id", "size", "terms", "counts", "sketch"])


def build_index(docs: DataFrame, folder: str) -> DataFrame:
    """Writes the index of ``docs`` (``doc_id`` and ``text``) to ``folder``, a row for each row with a term.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    """
    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    schema = "doc_id bigint, size bigint, terms binary, counts binary, sketch binary"
    rows.mapInArrow(_indexed, schema).where("size > 0").write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _joined(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all rows of a binary column one after the other, and where each row's begin."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in column]
    return np.concatenate(parts), np.cumsum([0, *map(len, parts)])


def _holding(wanted: np.ndarray):
    """Counts for each of the sorted ``wanted`` terms the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for at in range(0, len(batch), _STEP_ROWS):
                terms, _ = _joined(batch.column(0).slice(at, _STEP_ROWS), "<u8")
                place = np.minimum(np.searchsorted(wanted, terms), len(wanted) - 1)
                n += np.bincount(place[wanted[place] == terms], minlength=len(wanted))
        held = np.flatnonzero(n)
        yield pa.record_batch({"term": held, "n": n[held]})

    return count


def _impact(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to a score for each unit of its weight; grows with ``counts``."""
    return _SCALE * counts // (1000 * counts + 8 * length)


class _Queries:
    """A block of queries: their distinct terms, and each query's terms with their weights."""

    def __init__(self, query: np.ndarray, term: np.ndarray):
        order = np.lexsort((term, query))
        self.vocabulary, place = np.unique(term[order], return_inverse=True)
        self.query, self.start = np.unique(query[order], return_index=True)
        self.term, self.size = place, np.diff(self.start, append=len(order))
        self.weight = np.zeros(len(order), np.int64)

    def weigh(self, held: np.ndarray, documents: int) -> None:
        """Sets the weights from how many of all documents hold each term."""
        ratio = (2 * documents + 2) / (2 * held + 1)
        self.weight = np.floor(1000 * np.log(ratio)).astype(np.int64)[self.term]


class _Documents:
    """Some documents of the index."""

    def __init__(self, batch: pa.RecordBatch, documents: int, all_terms: int):
        self.doc_id = batch.column("doc_id")
        size = batch.column("size").to_numpy()
        self.length = 10 + 90 * size * documents // all_terms
        self.terms, self.bounds = _joined(batch.column("terms"), "<u8")
        self.counts, _ = _joined(batch.column("counts"), "<u4")
        self.cells, self.cell_bounds = _joined(batch.column("sketch"), "u1")

    def upper_bounds(self, queries: _Queries) -> np.ndarray:
        """For each document and query, a score that the document can't exceed."""
        out = np.empty((len(self.length), len(queries.query)), np.int64)
        possible = np.arange(MOST + 1, dtype=np.int64)
        for i, length in enumerate(self.length):
            cells = self.cells[self.cell_bounds[i] : self.cell_bounds[i + 1]]
            impact = _impact(possible, length)
            impact[MOST] = _SCALE // 1000
            found = impact[cells[queries.vocabulary & np.uint64(len(cells) - 1)]]
            out[i] = np.add.reduceat(found[queries.term] * queries.weight, queries.start)
        return out

    def scores(self, doc: np.ndarray, query: np.ndarray, queries: _Queries) -> np.ndarray:
        """The exact score of each pair of a document and a query."""
        size = queries.size[query]
        first = np.cumsum(size) - size
        place = np.arange(size.sum()) - np.repeat(first - queries.start[query], size)
        term = queries.vocabulary[queries.term[place]]
        low, end = (np.repeat(b[doc], size) for b in (self.bounds[:-1], self.bounds[1:]))
        high = end
        while (low < high).any():  # search in halves, in all documents at once
            middle = (low + high) // 2
            less = (low < high) & (self.terms[np.minimum(middle, len(self.terms) - 1)] < term)
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        at = np.minimum(low, len(self.terms) - 1)
        count = np.where((low < end) & (self.terms[at] == term), self.counts[at], 0).astype(np.int64)
        impact = _impact(count, np.repeat(self.length[doc], size))
        return np.add.reduceat(impact * queries.weight[place], first)


def _best(queries: _Queries, documents: int, all_terms: int, k: int):
    """Each query's ``k`` best documents of a task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(queries.query)
        # The best so far: query, score and document, an id that is null coming last among equals.
        best = np.zeros((3, 0), np.int64)
        worst = np.ones(n, np.int64)  # a score has to be at least this
        last = np.iinfo(np.int64).max

        def add(found: np.ndarray) -> None:
            nonlocal best
            best = np.concatenate([best, found[:, found[1] > 0]], axis=1)
            best = best[:, np.lexsort((best[2], -best[1], best[0]))]
            start = np.searchsorted(best[0], np.arange(n))
            rank = np.arange(best.shape[1]) - start[best[0]]
            best = best[:, rank < k]
            full = best[:, rank[rank < k] == k - 1]
            worst[full[0]] = full[1]

        for batch in batches:
            kept = np.cumsum([len(x.as_buffer()) for x in batch.column("terms")]) // _STEP_BYTES
            cuts = {0, len(batch), *range(0, len(batch), _STEP_ROWS), *(np.flatnonzero(np.diff(kept)) + 1).tolist()}
            for a, b in zip(sorted(cuts)[:-1], sorted(cuts)[1:], strict=True):
                docs = _Documents(batch.slice(a, b - a), documents, all_terms)
                ids = docs.doc_id.fill_null(last).to_numpy()
                bounds = docs.upper_bounds(queries)
                order = np.argsort(-bounds, axis=0, kind="stable")
                left, at = np.arange(n), 0
                while len(left) and at < len(order):
                    doc = order[at : at + _AT_ONCE, left]
                    query = np.broadcast_to(left, doc.shape)
                    reach = bounds[doc, query] >= worst[query]
                    doc, query = doc[reach], query[reach]
                    if len(doc):
                        add(np.stack([query, docs.scores(doc, query, queries), ids[doc]]))
                    left, at = left[reach[-1]], at + _AT_ONCE
        doc_ids = pa.array(best[2], mask=best[2] == last)
        yield pa.record_batch({"query": queries.query[best[0]], "score": best[1], "doc_id": doc_ids})

    return search


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents of ``index`` that score highest for each row of ``queries``.

    ``queries`` has ``item_id`` and ``text``. Gives ``item_id``, ``rank`` from 1, ``doc_id`` and
    ``score``; equal scores are ordered by ``doc_id``, null last. Scores are whole numbers: a rare
    term weighs more, each repeat of it in a document adds less, and long documents count for
    less. Documents without any of a query's terms are no results, so a query with null or empty
    text has none. Repeated queries and documents each count for themselves. Other columns are
    ignored.
    """
    spark, folder = index.sparkSession, run_folder(index.sparkSession, "search")

    def distinct_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query, hashes in zip(batch.column(0).to_pylist(), _terms(batch.column(1)), strict=True):
                terms = np.unique(hashes).view(np.int64)
                yield pa.record_batch({"query": np.full(len(terms), query), "term": terms})

    queries.select("item_id", "text").withColumn("query", F.monotonically_increasing_id()).write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    asked.select("query", "text").mapInArrow(distinct_terms, "query bigint, term bigint").write.parquet(f"{folder}/terms")
    terms = spark.read.parquet(f"{folder}/terms")
    documents, all_terms = index.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    blocks = -(-terms.count() // BLOCK_TERMS) if documents else 0
    found = [spark.createDataFrame([], "query bigint, score bigint, doc_id bigint")]
    for block in range(blocks):
        part = terms.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == block).toArrow()
        if part.num_rows:
            asked_for = _Queries(part["query"].to_numpy(), part["term"].to_numpy().view(np.uint64))
            found.append(_search_block(index, asked_for, documents, all_terms, k))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(asked.select("query", "item_id"), "query").select("item_id", "rank", "doc_id", "score")


def _search_block(index: DataFrame, queries: _Queries, documents: int, all_terms: int, k: int) -> DataFrame:
    held = np.zeros(len(queries.vocabulary), np.int64)
    counted = index.select("terms").mapInArrow(_holding(queries.vocabulary), "term bigint, n bigint")
    counted = counted.groupBy("term").agg(F.sum("n").alias("n")).toArrow()  # at most a row for each term of the block
    held[counted["term"].to_numpy()] = counted["n"].to_numpy()
    queries.weigh(held, documents)
    return index.mapInArrow(_best(queries, documents, all_terms, k), "query bigint, score bigint, doc_id bigint")


def search_documents(spark: SparkSession, docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """``search`` over an index that is built for it alone."""
    return search(build_index(docs, run_folder(spark, "search-index")), queries, k)

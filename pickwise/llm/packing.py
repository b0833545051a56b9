"""Hierarchical multi-length packing of documents into training sequences.

Each document goes to a tier: the shortest context size it fits, or the longest context for
the full windows of a document longer than that. Each tier opens its windows with its own
documents, and the gaps of a window are filled with pieces from shorter tiers, the longest
that fits first; where none fits, the longest gives its first ids to the gap. Full windows of a tier are dealt to
steps so that each step has about as many tokens and as much attention work as the next.

Packing happens where the documents are read: a task packs the rows of its own partition,
pool by pool, so nothing is shuffled, memory doesn't grow with the input, and a task that is
run again gives the same sequences. Only the last window of a partition can have padding.

Documents with a training order are sorted by it first. Then a window is filled from a short
stretch of that order only, and sequences and steps are numbered along it.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from pickwise.llm.encoding import encoder

# Context sizes, shortest first; powers of two.
TIERS = (256, 512, 1024, 2048)
# Tokens of a training step.
STEP_TOKENS = 16_384
# Tokens packed together; bounds a task's memory.
POOL_TOKENS = 2_000_000
# Where an order is kept: tokens in a row that windows are filled from, and steps in a row of
# one context size that windows are dealt to.
STRETCH_TOKENS = 131_072
STRETCH_STEPS = 4

PIECES = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
    "context_size int, step_id bigint, ids binary"
)


@dataclass(order=True)
class Piece:
    """Some ids of a document in a row."""

    length: int
    number: int
    doc_id: int | None = field(compare=False)
    start: int = field(compare=False)
    doc_tokens: int = field(compare=False)
    ids: np.ndarray = field(compare=False, repr=False)

    def cut(self, length: int) -> tuple[Piece, Piece]:
        """The first ``length`` ids, and the rest."""
        rest = self.length - length
        return (
            Piece(length, self.number, self.doc_id, self.start, self.doc_tokens, self.ids[:length]),
            Piece(rest, self.number, self.doc_id, self.start + length, self.doc_tokens, self.ids[length:]),
        )


def pack_pool(
    pieces: list[Piece], tiers: tuple[int, ...], last: bool, begun: list[Piece] | None = None
) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Full windows as (context size, pieces), and the pieces left for the next pool.

    No piece may be longer than the longest tier. With ``last``, nothing is left: the final
    window is as full as the remaining pieces make it. ``begun`` is what an earlier pool left,
    if that window is to be filled before others are opened.
    """
    waiting = sorted(pieces)
    windows = []
    while waiting or begun:
        window, begun = begun or [waiting.pop()], None
        size = next(t for t in tiers if t >= window[0].length)
        gap = size - sum(p.length for p in window)
        while gap and waiting:
            at = bisect.bisect_right(waiting, gap, key=lambda p: p.length)
            if at:
                piece = waiting.pop(at - 1)
            else:
                piece, rest = waiting.pop().cut(gap)
                bisect.insort(waiting, rest)
            window.append(piece)
            gap -= piece.length
        if gap and not last:
            return windows, window
        windows.append((size, window))
    return windows, []


def place_of(window: tuple[int, list[Piece]]) -> float:
    """Where the mean token of a window stands in the order of documents."""
    pieces = window[1]
    return sum(p.number * p.length for p in pieces) / sum(p.length for p in pieces)


def deal_steps(windows: list[tuple[int, list[Piece]]], step_tokens: int, in_a_row: int | None = None) -> list[int]:
    """A step number for each window: windows of one size, as many and as costly in each of its steps.

    With ``in_a_row``, the order of ``windows`` is kept: they are dealt to so many steps at a
    time, and steps are numbered by the mean place of their windows.
    """
    step, out = 0, [0] * len(windows)
    for size in sorted({size for size, _ in windows}):
        every = [i for i, (s, _) in enumerate(windows) if s == size]
        together = max(1, in_a_row * step_tokens // size) if in_a_row else len(every)
        for at in range(0, len(every), together):
            own = every[at : at + together]
            steps = -(-len(own) * size // step_tokens)
            # Attention within documents costs the square of their lengths; dealing back and
            # forth from the dearest window evens it out.
            own.sort(key=lambda i: (-sum(p.length**2 for p in windows[i][1]), i))
            for rank, i in enumerate(own):
                lap, place = divmod(rank, steps)
                out[i] = step + (place if lap % 2 == 0 else steps - 1 - place)
            step += steps
    if not in_a_row:
        return out
    places = defaultdict(list)
    for i, own_step in enumerate(out):
        places[own_step].append(i)
    number = {s: n for n, s in enumerate(sorted(places, key=lambda s: (sum(places[s]) / len(places[s]), s)))}
    return [number[s] for s in out]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = STEP_TOKENS,
    order: str | None = None,
) -> DataFrame:
    """One row per piece of a document: which ids it has and where they lie in a sequence.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored, null text counts as
    empty, and each row is packed for itself, repeated or not. A document is its ids and
    ``end_id``. ``ids`` holds the piece's ids as little-endian 32-bit integers; ``offset``
    says where in ``sequence_id`` they start. A sequence has ``context_size`` ids, but the last
    one of a partition may have fewer and is padded by the reader. ``step_id`` groups
    sequences of one size into training steps of ``step_tokens`` at most.

    ``order`` names a column with each row's place in training. ``sequence_id`` and ``step_id``
    then rise with it, over all partitions; this takes a sort of the documents.
    """
    longest = tiers[-1]
    stretch = STRETCH_TOKENS if order else POOL_TOKENS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 33
        sequence, step, number = base, base, 0
        pool: list[Piece] = []
        begun: list[Piece] = []
        windows: list[tuple[int, list[Piece]]] = []
        tokens = filled = 0

        def fill(last: bool) -> None:
            nonlocal pool, begun, tokens, filled
            full, left = pack_pool(pool, tiers, last, begun)
            # In an order, what is left must not wait behind later pieces.
            pool, begun = ([], left) if order else (left, [])
            tokens = sum(p.length for p in pool)
            filled += sum(size for size, _ in full)
            windows.extend(full)

        def emit() -> Iterator[pa.RecordBatch]:
            nonlocal filled, sequence, step
            if order:
                windows.sort(key=place_of)
            steps = deal_steps(windows, step_tokens, STRETCH_STEPS if order else None)
            for at in range(0, len(windows), 500):
                rows = []
                for (size, window), own_step in zip(windows[at : at + 500], steps[at : at + 500], strict=True):
                    offset = 0
                    for p in window:
                        ids = p.ids.astype("<u4").tobytes()
                        rows.append(
                            (p.doc_id, p.start, p.length, p.doc_tokens, sequence, offset, size, step + own_step, ids)
                        )
                        offset += p.length
                    sequence += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _TYPES, strict=True)]
                yield pa.record_batch(columns, _NAMES)
            step += max(steps, default=-1) + 1
            windows.clear()
            filled = 0

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, ids, bounds in encoder(tokenizer_file).encode(batch.column(1)):
                for i in range(len(bounds) - 1):
                    own = np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id))
                    for start in range(0, len(own), longest):
                        part = own[start : start + longest]
                        pool.append(Piece(len(part), number, doc_ids[first + i], start, len(own), part))
                        number += 1
                        tokens += len(part)
                    if tokens >= stretch:
                        fill(last=False)
                        if filled + stretch > POOL_TOKENS:
                            yield from emit()
        fill(last=True)
        yield from emit()

    if order:
        docs = docs.orderBy(order, "doc_id")
    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


_NAMES = [x.split()[0] for x in PIECES.split(", ")]
_TYPES = [{"bigint": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[x.split()[1]] for x in PIECES.split(", ")]

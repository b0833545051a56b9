"""Token ids of whole texts, batch by batch, with a tokenizer file of the ``tokenizers`` library.

Most text repeats: the same words come again and again. A text is cut before single spaces,
where these tokenizers always start a new token, and each distinct piece is encoded once and
remembered. The ids are those the tokenizer gives for the whole text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Bytes per step, longest remembered piece, and remembered pieces before starting anew: they
# bound memory and change no result.
STEP_BYTES = 4 << 20
PIECE_BYTES = 48
KEPT_PIECES = 1_500_000

# A character that marks where one piece ends among pieces encoded together. Pieces that
# hold it are encoded alone.
_MARK = "\x01"

# Bytes after a space that surely start a word or a sign, never more white space: printable
# ASCII and the lead bytes of two-byte letters. Before other bytes the text isn't cut.
_STARTS_WORD = np.zeros(256, bool)
_STARTS_WORD[0x21:0x7F] = True
_STARTS_WORD[0xC3:0xE0] = True


def tokenizer_path(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, and where each begins (one more entry ends the last); null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    if not len(texts):
        return data[:0], np.zeros(1, np.int64)
    return data[bounds[0] : bounds[-1]], bounds - bounds[0]


def steps(bounds: np.ndarray, step_bytes: int = STEP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``step_bytes`` together, so temporary arrays stay small."""
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + step_bytes, "right")) - 1)
        yield first, min(last, n)
        first = last


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


class Encoder:
    """Encodes Arrow arrays of texts; keep one per process to profit from remembered pieces."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # control strings in a text are ordinary text
        self.mark = self._ids([" " + _MARK])[0]
        self._forget()

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32) for e in encoded]

    def _forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.begin = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.pool = np.zeros(1 << 16, np.uint32)
        self.used = 0

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(index of the first text, ids of some texts in a row, where each text's ids begin) for all texts."""
        data, bounds = text_bytes(texts)
        for first, last in steps(bounds):
            part = data[bounds[first] : bounds[last]]
            yield first, *self._encode(part, bounds[first : last + 1] - bounds[first])

    def _encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(bounds), np.int64)
        filled = bounds[1:] > bounds[:-1]
        cut = np.zeros(len(data), bool)
        cut[:-1] = (data[:-1] == 0x20) & _STARTS_WORD[data[1:]]
        cut[bounds[1:][filled] - 1] = False  # what follows a text's last byte is another text
        cut[bounds[:-1][filled]] = True
        start = np.flatnonzero(cut)
        size = np.diff(start, append=len(data))
        alone = size > PIECE_BYTES
        if (data == ord(_MARK)).any():
            alone |= np.logical_or.reduceat(data == ord(_MARK), start)

        kept, single = np.flatnonzero(~alone), np.flatnonzero(alone)
        begin, count = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        begin[kept], count[kept] = self._remembered(data, start[kept], size[kept])
        end = self.used
        found = self._ids([_text(data, start[i], size[i]) for i in single])
        for i, ids in zip(single, found, strict=True):
            self._store(end, ids)
            begin[i], count[i] = end, len(ids)
            end += len(ids)

        so_far = np.concatenate([[0], np.cumsum(count)])
        ids = self.pool[np.repeat(begin - so_far[:-1], count) + np.arange(so_far[-1])]
        return ids, so_far[np.searchsorted(start, bounds)]

    def _store(self, at: int, ids: np.ndarray) -> None:
        if at + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros(len(self.pool) + len(ids), np.uint32)])
        self.pool[at : at + len(ids)] = ids

    def _remembered(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where in the pool each piece's ids are, and how many; new pieces are encoded first."""
        import pandas as pd

        if not len(start):
            return start, size
        code, keys = pd.factorize(_fingerprints(data, start, size))
        if len(self.keys) + len(keys) > KEPT_PIECES:
            self._forget()
        one = np.zeros(len(keys), np.int64)
        one[code[::-1]] = np.arange(len(start))[::-1]
        at = np.searchsorted(self.keys, keys)
        known = at < len(self.keys)
        known[known] = self.keys[at[known]] == keys[known]
        new = np.flatnonzero(~known)
        new = new[np.argsort(keys[new])]
        if len(new):
            first = one[new]
            begin, count = self._learn(data, start[first], size[first])
            place = at[new]
            self.keys = np.insert(self.keys, place, keys[new])
            self.begin = np.insert(self.begin, place, begin)
            self.count = np.insert(self.count, place, count)
            at = np.searchsorted(self.keys, keys)
        at = at[code]
        return self.begin[at], self.count[at]

    def _learn(self, data: np.ndarray, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode pieces and add their ids to the pool."""
        joined = (size > 1) & (data[start] == 0x20)
        joined[joined] = _STARTS_WORD[data[start[joined] + 1]]
        ids: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(start)
        alone = np.flatnonzero(~joined)
        for i, x in zip(alone, self._ids([_text(data, start[i], size[i]) for i in alone]), strict=True):
            ids[i] = x
        together = np.flatnonzero(joined)
        groups = [together[i : i + 1000] for i in range(0, len(together), 1000)]
        mark = " " + _MARK
        for group, x in zip(
            groups,
            self._ids(["".join(_text(data, start[i], size[i]) + mark for i in g) for g in groups]),
            strict=True,
        ):
            ends = np.flatnonzero(x == self.mark[-1]) + 1
            assert len(ends) == len(group), "a piece was not encoded by itself"
            for i, a, b in zip(group, np.concatenate([[0], ends[:-1]]), ends - len(self.mark), strict=True):
                ids[i] = x[a:b]
        count = np.array([len(x) for x in ids], np.int64)
        begin = self.used + np.cumsum(count) - count
        self._store(self.used, np.concatenate(ids))
        self.used += int(count.sum())
        return begin, count


def _text(data: np.ndarray, start: int, size: int) -> str:
    return data[start : start + size].tobytes().decode("utf-8", "replace")


def _fingerprints(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """A 64-bit value for each piece of text, from eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray((len(data),), "<u8", buffer=padded, strides=(1,))
    h = mixed(size.astype(np.uint64))
    left = np.arange(len(start))
    for at in range(0, int(size.max()), 8):
        left = left[size[left] > at]
        rest = np.minimum(size[left] - at, 8).astype(np.uint64)
        value = eight[start[left] + at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * rest))
        h[left] = mixed(h[left] ^ value)
    return h


_ENCODERS: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """This process's encoder for a tokenizer file."""
    if path not in _ENCODERS:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _ENCODERS[path] = Encoder(path)
    return _ENCODERS[path]

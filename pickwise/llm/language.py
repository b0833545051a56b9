"""Language identification: averaged embeddings of hashed subwords, and a linear softmax.

A text's bytes, in lower case and with signs and digits as spaces, are seen through windows
of three and four. Each window has an embedding, found by its hash; their mean goes through a
linear layer to a probability for each language. Embeddings and layer are trained together by
stochastic gradient descent on a bounded sample. Once trained, both are multiplied out to one
table of scores by window, so judging a text is looking up and adding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pickwise.llm.encoding import steps, text_bytes

UNKNOWN = "und"
BUCKETS = 1 << 14
DIMENSIONS = 8
# Documents learned from, at most about so many of each language.
SAMPLE_PER_LANGUAGE = 600
# Share of rightly judged texts that the calibrated threshold may turn away.
REJECTED_SHARE = 0.002

# Letters in lower case; bytes of multi-byte letters as they are; everything else a space.
_FOLD = np.full(256, 0x20, np.uint32)
_FOLD[0x80:] = np.arange(0x80, 0x100)
for _i in range(26):
    _FOLD[0x41 + _i] = _FOLD[0x61 + _i] = 0x61 + _i


def _windows(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(index of the first text, bucket of each window, where each text's windows begin) for all texts.

    A window that reaches beyond its text, or begins with two spaces, has bucket ``BUCKETS``.
    """
    edge, texts = pa.scalar("", pa.large_string()), pc.fill_null(texts, "").cast(pa.large_string())
    spaced = pc.binary_join_element_wise(edge, texts, edge, pa.scalar(" ", pa.large_string()))
    data, bounds = text_bytes(spaced)
    for first, last in steps(bounds, 1 << 20):
        own = bounds[first : last + 1] - bounds[first]
        x = np.concatenate([_FOLD[data[bounds[first] : bounds[last]]], np.full(3, 0x20, np.uint32)])
        three = (x[:-3] * np.uint32(0x9E3779B1)) ^ (x[1:-2] * np.uint32(0x85EBCA77)) ^ (x[2:-1] * np.uint32(0xC2B2AE3D))
        four = three ^ (x[3:] * np.uint32(0x27D4EB2F))
        out = np.empty((len(three), 2), np.int64)
        for i, h in enumerate((three, four)):
            h = (h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D + 2 * i)
            out[:, i] = h >> np.uint32(18)
        out[(x[:-3] == 0x20) & (x[1:-2] == 0x20)] = BUCKETS
        for back in (1, 2, 3):
            ends = own[1:] - back
            out[ends[ends >= own[:-1]], 1 if back == 3 else slice(None)] = BUCKETS
        yield first, out.reshape(-1), own * 2


@dataclass(frozen=True)
class Model:
    """``scores``: a row for each bucket and one of zeros; ``bias`` by language; ``threshold`` of the probability."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    scale: float
    threshold: float

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language and its probability, for each text."""
        best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
        for first, buckets, bounds in _windows(texts):
            n = len(bounds) - 1
            seen = np.add.reduceat((buckets < BUCKETS).astype(np.int64), bounds[:-1])
            total = np.stack([np.add.reduceat(s[buckets], bounds[:-1], dtype=np.float64) for s in self.scores.T], 1)
            p = _softmax((total / np.maximum(seen, 1)[:, None] + self.bias) * self.scale)
            best[first : first + n], score[first : first + n] = p.argmax(1), p.max(1)
        return best, score


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(c.isalpha() for c in text)


def train(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, seed: int = 7) -> Model:
    """Learn from ``text`` and ``lang`` of ``labelled``; rows without either are left out.

    About ``per_language`` distinct texts of each language are used at most, chosen by a hash
    of the text. Of them, executors send the driver how often each bucket occurs in the whole text, so a
    very long text is no larger there than ``BUCKETS`` counts.
    """
    known = labelled.where("text is not null and lang is not null").select("text", "lang")
    # The draw is by text, so a language's rate depends on its distinct texts, not on their copies.
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.approx_count_distinct("text").alias("n")).collect()}
    if not sizes:
        return Model([], np.zeros((BUCKETS + 1, 0), np.float32), np.zeros(0), 1.0, 0.0)
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30))
    chosen = F.lit(False)
    for lang, n in sizes.items():
        chosen = chosen | ((F.col("lang") == lang) & (draw < int(min(1.0, per_language / max(n, 1)) * (1 << 30))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, buckets, bounds in _windows(batch.column(0)):
                rows = []
                for i in range(len(bounds) - 1):
                    own, times = np.unique(buckets[bounds[i] : bounds[i + 1]], return_counts=True)
                    inside = own < BUCKETS
                    rows.append((own[inside].astype("<i4").tobytes(), times[inside].astype("<f4").tobytes()))
                own, times = zip(*rows, strict=True)
                yield pa.record_batch(
                    {"lang": batch.column(1)[first : first + len(rows)], "buckets": pa.array(own), "times": pa.array(times)}
                )

    # Copies are drawn together, so only one of each text is taken.
    sample = known.where(chosen).dropDuplicates(["text", "lang"])
    rows = sample.orderBy(F.xxhash64("text")).mapInArrow(count, "lang string, buckets binary, times binary").collect()
    rows = [r for r in rows if r["buckets"]]
    return fit(
        [r["lang"] for r in rows],
        [np.frombuffer(r["buckets"], "<i4") for r in rows],
        [np.frombuffer(r["times"], "<f4") for r in rows],
        seed,
    )


def fit(langs: list[str], buckets: list[np.ndarray], times: list[np.ndarray], seed: int = 7, epochs: int = 12) -> Model:
    """Stochastic gradient descent on four fifths of the texts; scale and threshold are set on the rest."""
    languages = sorted(set(langs))
    if not languages:
        return Model([], np.zeros((BUCKETS + 1, 0), np.float32), np.zeros(0), 1.0, 0.0)
    y = np.array([languages.index(x) for x in langs])
    means = [t / t.sum() for t in times]
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer, bias = rng.normal(0, 0.1, (DIMENSIONS, len(languages))), np.zeros(len(languages))
    order = rng.permutation(len(y))
    checked, learned = order[: len(order) // 5], order[len(order) // 5 :]
    for epoch in range(epochs):
        rate = 1.0 * (1 - epoch / epochs)
        for i in rng.permutation(learned):
            hidden = means[i] @ embeddings[buckets[i]]
            error = _softmax((hidden @ layer + bias)[None])[0]
            error[y[i]] -= 1
            back = layer @ error
            layer -= rate * np.outer(hidden, error)
            bias -= 0.1 * rate * error
            # The mean spreads a step over all of a text's windows; this makes up for it.
            embeddings[buckets[i]] -= 20 * rate * means[i][:, None] * back
    scores = np.concatenate([embeddings @ layer, np.zeros((1, len(languages)))])
    logits = np.array([means[i] @ scores[buckets[i]] + bias for i in checked]).reshape(-1, len(languages))
    scale, threshold = _calibrate(logits, y[checked])
    return Model(languages, scores.astype(np.float32), bias, scale, threshold)


def _calibrate(logits: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """The scale under which probabilities tell how often they are right, and the threshold below which texts are rejected."""
    if not len(y):
        return 1.0, 0.0
    # Some doubt is left in each label, or a faultless model would be taken to be certain.
    doubt = np.full(logits.shape, 1 / (len(y) + 2) / max(1, logits.shape[1] - 1))
    doubt[np.arange(len(y)), y] = 1 - 1 / (len(y) + 2)
    loss = {s: -(doubt * np.log(_softmax(logits * s) + 1e-300)).sum(1).mean() for s in np.geomspace(0.01, 10, 61)}
    scale = min(loss, key=loss.get)
    p = _softmax(logits * scale)
    right = p.max(1)[p.argmax(1) == y]
    # No language can be told from chance below 1 / languages; half-way up from there is enough in any case.
    most = (1 + 1 / logits.shape[1]) / 2 if logits.shape[1] > 1 else 0.0
    return float(scale), float(min(most, np.quantile(right, REJECTED_SHARE))) if len(right) else 0.0


JUDGED = T.StructType(
    [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
)


def language_of(text: Column, model: Model) -> Column:
    """(``lang_pred``, ``score``, ``accepted``) of each whole text.

    ``score`` is the calibrated probability, and texts below the model's threshold aren't
    accepted. Null texts and those without a letter are ``und`` with score 0, and not accepted
    either; so are all texts when the model has learned no language.
    """
    @F.arrow_udf(JUDGED)
    def judge(texts: pa.Array) -> pa.Array:
        best, score = model.judge(texts) if model.languages else (np.zeros(len(texts), int), np.zeros(len(texts)))
        plain = pc.fill_null(pc.match_substring_regex(texts, "[A-Za-z]"), False).to_numpy(zero_copy_only=False)
        for i in np.flatnonzero(~plain):
            plain[i] = _has_letter(texts[int(i)].as_py())
        plain &= bool(model.languages)
        names = np.array([*model.languages, UNKNOWN], object)[np.where(plain, best, -1)]
        score = np.where(plain, score, 0.0)
        accepted = plain & (score >= model.threshold)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(score), pa.array(accepted)], ["lang_pred", "score", "accepted"]
        )

    return judge.asNondeterministic()(text)  # so that Spark never judges a text twice

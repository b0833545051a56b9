import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from pickwise.llm.encoding import tokenizer_path
from pickwise.llm.lengths import length_histogram, token_counts
from pickwise.llm.packing import STEP_TOKENS, TIERS, pack_documents

FILE = "byte_bpe_50k.json"


def corpus():
    rng = random.Random(8)
    texts = [" ".join(rng.choices(["one", "two", "three", "four"], k=int(rng.paretovariate(0.7) * 20) % 9000)) for _ in range(400)]
    return [*enumerate(texts), (1000, None), (1001, ""), (None, "no id"), (1002, texts[0]), (1003, "word " * 50_000)]


def lengths_of(rows):
    plain = Tokenizer.from_file(tokenizer_path(FILE))
    return {doc_id: [*plain.encode(text or "", add_special_tokens=False).ids, 1] for doc_id, text in rows}


def test_every_id_lies_in_one_place_and_little_is_padded(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3)
    pieces = pack_documents(docs, tokenizer_path(FILE), 1).collect()

    ids, windows, steps = defaultdict(dict), defaultdict(list), defaultdict(set)
    for p in pieces:
        ids[p.doc_id][p.start] = np.frombuffer(p.ids, "<u4").tolist()
        windows[p.sequence_id].append((p.offset, p.length, p.context_size))
        steps[p.step_id].add((p.sequence_id, p.context_size))
    for doc_id, expected in lengths_of(rows).items():
        at = 0
        for start, own in sorted(ids[doc_id].items()):
            assert start == at
            at += len(own)
        assert [x for _, own in sorted(ids[doc_id].items()) for x in own] == expected
        assert {p.doc_tokens for p in pieces if p.doc_id == doc_id} == {len(expected)}

    padded = 0
    for window in windows.values():
        at, size = 0, window[0][2]
        for offset, length, context_size in sorted(window):
            assert offset == at and context_size == size
            at += length
        assert at <= size and size in TIERS
        padded += size - at
    assert padded < 3 * TIERS[-1]  # a last window for each partition
    assert all(sum(size for _, size in own) <= STEP_TOKENS and len({s for _, s in own}) == 1 for own in steps.values())


def test_sequences_follow_a_given_order(spark):
    rng = random.Random(4)
    rows = [(i, "word " * rng.randint(1, 400), i / 3000) for i in range(3000)]
    docs = spark.createDataFrame(rng.sample(rows, len(rows)), "doc_id bigint, text string, time double").repartition(5)
    pieces = pack_documents(docs, tokenizer_path(FILE), 1, order="time").collect()
    assert sum(p.length for p in pieces) == sum({p.doc_id: p.doc_tokens for p in pieces}.values())
    assert len({p.doc_id for p in pieces}) == len(rows)

    sequences, steps = defaultdict(list), defaultdict(dict)
    for p in pieces:
        sequences[p.sequence_id].append(p)
        steps[p.step_id][p.sequence_id] = p.context_size
    places = [sum(p.doc_id * p.length for p in own) / sum(p.length for p in own) for _, own in sorted(sequences.items())]
    assert all(a <= b + 1e-6 for a, b in zip(places, places[1:], strict=False))
    # A stretch holds about 650 of these documents, and a window begun in one may end in the next.
    assert all(max(p.doc_id for p in own) - min(p.doc_id for p in own) < 1400 for own in sequences.values())
    assert all(sum(own.values()) <= STEP_TOKENS and len(set(own.values())) == 1 for own in steps.values())


def test_histogram_answers_every_limit(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    n = [len(x) for x in lengths_of(rows).values()]
    found = length_histogram(token_counts(docs, tokenizer_path(FILE))).collect()
    assert sorted(r.length for r in found) == sorted(set(n))
    for r in found:
        over = [x for x in n if x > r.length]
        assert (r.documents, r.tokens) == (n.count(r.length), n.count(r.length) * r.length)
        assert (r.documents_over, r.tokens_over) == (len(over), sum(over))
        assert r.tokens_kept == sum(min(x, r.length) for x in n)
        assert abs(r.quantile - (1 - len(over) / len(n))) < 1e-12


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(docs, tokenizer_path(FILE), 1).collect() == []
    assert length_histogram(token_counts(docs, tokenizer_path(FILE))).collect() == []

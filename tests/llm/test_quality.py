import random
import re

from pickwise.llm.quality import COUNTS, apply_rules

PIECES = ["a", "b", "the", "und", "#", "$x|", "é", "🙂", " ", " ", " ", "\n", "\n", "\t", "\r", "\x0b", "\u00a0", "a b a", "line one\n"]


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
    counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
    return counts, len(words) < 50 or 100 * len(repeated) > 50 * len(words)


def test_counts_of_odd_texts(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choices(PIECES, k=rng.choice([0, 1, 3, 30, 200, 400]))) for _ in range(300)]
    texts += [None, "", " \n ", "x " * 3000, " ".join(f"w{i}" for i in range(50)), " ".join(f"w{i}" for i in range(49))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, kept int")
    found = {r.doc_id: r for r in apply_rules(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        row = found[i]
        assert (tuple(row[c] for c in COUNTS), row.base_failed) == expected(text), repr(text)
        assert row.kept == (not row.failed) and not (row.kept and row.base_failed)


def test_running_text_is_kept_and_junk_is_not(spark):
    rng = random.Random(1)
    words = [f"word{i}" for i in range(500)]
    prose = " ".join(w for i in range(60) for w in (rng.choice(words), "the", rng.choice(words), "of", rng.choice(words)))
    signs = " ".join(w + "###" for w in prose.split())
    rows = [(1, prose), (2, signs), (3, " ".join(words)), (4, (prose[:300] + "\n") * 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.kept for r in apply_rules(docs).collect()} == {1: True, 2: False, 3: False, 4: False}


def test_stop_words_are_asked_only_of_languages_that_the_list_covers(spark):
    text = " ".join(f"sana{i}" for i in range(80))
    docs = spark.createDataFrame([(x, text) for x in ("fi", "en", None)], "lang string, text string")
    assert {r.lang: r.failed for r in apply_rules(docs).collect()} == {"fi": [], "en": ["stop_word_ratio"], None: ["stop_word_ratio"]}


def test_no_documents(spark):
    assert apply_rules(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []

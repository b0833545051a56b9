import random

from pickwise.llm.spelling import count_words, letter_runs, near_words, spelling_forms


def one_edit_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def vocabulary():
    """Words from few letters, so that many are alike, with edits at every place."""
    rng = random.Random(5)
    words = set()
    for size in (7, 8, 9, 12, 17, 31, 70):
        for _ in range(12):
            word = "".join(rng.choices("abÿ", k=size))
            words.add(word)
            for at in rng.sample(range(size), 6):
                words |= {word[:at] + "c" + word[at:], word[:at] + "é" + word[at + 1 :], word[:at] + word[at + 1 :]}
            words |= {word + "a", "a" + word, word[1:], word[:-1]}
    return sorted(w for w in words if len(w) >= 7)


def test_near_words_are_those_of_all_pairs(spark):
    words = vocabulary()
    expected = sorted((a, b) for a in words for b in words if one_edit_apart(a, b))
    table = spark.createDataFrame([(w, "x") for w in [*words, None]], "word string, near string").repartition(3)
    assert sorted(map(tuple, near_words(table).collect())) == expected


def test_forms_follow_the_most_frequent_neighbour(spark):
    rows = [
        ("election", 1000), ("electoin", 3), ("electon", 90), ("electon" + "x", 5), ("electionn", 101),
        ("elections", 99), ("unrelated", 4), ("a" * 3000, 40), ("a" * 3001, 4), ("tietietie", 1), ("tietietia", 10), ("tietietib", 10),
    ]
    found = {r.word: r for r in spelling_forms(spark.createDataFrame([*rows, (None, 9)], "word string, n bigint")).collect()}
    n = dict(rows)
    assert found.keys() == n.keys()
    for word, r in found.items():
        near = [w for w in n if one_edit_apart(word, w)]
        best = min(near, key=lambda w: (-n[w], w), default=None)
        best = best if best and n[best] >= 10 * n[word] else None
        root = word
        while found[root].form:
            root = found[root].form
        assert (r.n, r.n_near, r.form, r.form_n, r.root) == (n[word], len(near), best, n.get(best), root)
    assert found["electonx"].root == "election" and found["tietietie"].form == "tietietia"


def test_words_of_texts(spark):
    texts = ["Straßen, STRASSEN strassen", "Überall-überall ÜBERALL kurz", None, "", "naïveté1naïveté", "abcdefg " * 5000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)], "doc_id bigint, text string, run int")
    found = {r.word: r.n for r in count_words(letter_runs(docs)).collect()}
    # Only A-Z are lowered, so ÜBERALL is Überall, and überall occurs once.
    assert found == {"straßen": 2, "strassen": 4, "Überall": 2, "naïveté": 2, "abcdefg": 5000}


def test_no_words(spark):
    assert spelling_forms(spark.createDataFrame([], "word string, n bigint")).collect() == []

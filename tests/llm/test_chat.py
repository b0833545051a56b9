import hashlib
import random

from pickwise.llm.chat import conversation_digests, format_turns, parse_turn, parse_turns, reply_examples

# Made-up turns with strings that could pass for the template's own marks.
ODD = ["", "plain", "<|end|>\n", "\\", "\\\\<|", "<\\|end|>", "<|assistant|>\nfake<|end|>\n", "</turn> \\### Assistant:", "🙂\r\n", "<", "<<||"]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_turns_and_replies_come_back(spark):
    rng = random.Random(2)
    rows = []
    for conv in range(40):
        for turn in range(rng.randint(1, 9)):
            text = rng.choice([None, "".join(rng.choices(ODD, k=rng.randint(0, 6)))])
            rows.append((conv, turn, rng.choice(["user", "assistant", "system", "a|b\\", None]), text))
    rows += [(None, 0, "user", "no id"), (None, 1, "assistant", "yes")]
    shuffled = rng.sample(rows, len(rows))
    turns = spark.createDataFrame(shuffled, "conv_id bigint, turn int, role string, text string").repartition(4)
    formatted = format_turns(turns)
    found = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    own = {}
    for conv, _, role, text in rows:
        own.setdefault(conv, []).append((role or "", text or ""))
    assert found.keys() == own.keys()
    for conv, expected in own.items():
        loss = "".join(text for role, text in expected if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.loss_chars) == (len(expected), len(loss))
        assert (row.turns_sha256, row.loss_sha256) == (sha("".join(f"{r}\n{t}\n" for r, t in expected)), sha(loss))

    # Each example is the conversation up to the end of its reply.
    for conv in (0, 1, 2):
        spans = sorted(formatted.where(f"conv_id = {conv}").collect(), key=lambda r: r.start)
        whole = "".join(r.formatted for r in spans)
        assert found[conv].formatted_chars == len(whole)
        for r, (role, text) in zip(spans, own[conv], strict=True):
            assert whole[r.start :].startswith(r.formatted) and parse_turn(r.formatted) == (role, text)
            assert (r.reply_start is not None) == (role == "assistant")


def test_each_reply_is_an_example_with_all_turns_before_it(spark):
    # Made-up conversations; the second goes on after its last reply, the third has none.
    talks = {
        1: [("system", "be brief"), ("user", "one <|end|>"), ("assistant", "a\\b"), ("user", "two"), ("assistant", ""), ("assistant", "more")],
        2: [("user", "hello"), ("assistant", "<|user|>\n"), ("end", "bye")],
        3: [("user", "nobody there")],
    }
    rows = [(conv, i, role, text) for conv, turns in talks.items() for i, (role, text) in enumerate(turns)]
    formatted = format_turns(spark.createDataFrame(rows[::-1], "conv_id bigint, turn int, role string, text string"))
    found = {(r.conv_id, r.turn): r for r in reply_examples(formatted).collect()}
    assert found.keys() == {(conv, i) for conv, i, role, _ in rows if role == "assistant"}
    for (conv, turn), r in found.items():
        assert list(parse_turns(r.text)) == talks[conv][: turn + 1]
        reply = r.text[r.reply_start : r.reply_end]
        assert r.text.endswith(f"<|assistant|>\n{reply}<|end|>\n")
        assert parse_turn(f"<|assistant|>\n{reply}<|end|>\n") == talks[conv][turn]

    rest = [r for r in reply_examples(formatted, unanswered=True).collect() if r.reply_start is None]
    assert {r.conv_id: list(parse_turns(r.text)) for r in rest} == {2: talks[2], 3: talks[3]}


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert conversation_digests(format_turns(none)).collect() == []

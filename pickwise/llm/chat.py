"""Chat examples: every assistant reply with all turns before it as context.

All examples of a conversation are beginnings of the same formatted text. ``format_turns``
gives that text, a row per turn, and ``reply_examples`` writes out a row per reply: all turns
up to it, and which characters are trained on. A conversation's examples take the square of
its length; they are made one after the other, so memory holds the conversation, not all of them.

A turn is written as ``<|role|>``, a newline, its text, ``<|end|>`` and a newline. In roles
and texts, a backslash is doubled and ``<|`` becomes ``<\\|``, so no text can pass for a mark.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_END = "<|end|>\n"
_TURN = re.compile(r"<\|((?:[^\\|]|\\.)*)\|>\n(.*?)<\|end\|>\n", re.S)
_ESCAPED = re.compile(r"\\(.)", re.S)


def escaped(text: Column) -> Column:
    """Text without control strings; ``unescaped`` gives it back."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per turn: ``conv_id``, ``turn``, ``formatted`` text, and where it lies in its conversation.

    ``start`` counts the characters before it. ``reply_start`` and ``reply_end`` are set for
    assistant turns: each is an example that reads from 0 to ``reply_end`` and trains on
    the span from ``reply_start``. Turns after the last reply are context of none. Null
    texts and roles count as empty; turns with one number, repeated ones too, are ordered by
    role and text; rows without ``conv_id`` form one conversation; other columns are ignored.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # In a role, a bar could end the mark.
    head = F.concat(F.lit("<|"), F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("|"), F.lit("\\|")), F.lit("|>\n"))
    body = escaped(text)
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"), F.concat(head, body, F.lit(_END)).alias("formatted"),
        F.length(head).alias("head"), F.length(body).alias("body"),
    )
    start = F.sum(F.length("formatted")).over(before.rowsBetween(Window.unboundedPreceding, 0)) - F.length("formatted")
    reply = F.when(F.col("role") == "assistant", F.col("start") + F.col("head"))
    return rows.withColumn("start", start).select(
        "conv_id", "turn", "formatted", "start", reply.alias("reply_start"), (reply + F.col("body")).alias("reply_end")
    )


def reply_examples(formatted: DataFrame, unanswered: bool = False) -> DataFrame:
    """One row per assistant turn of ``format_turns``: ``conv_id``, ``turn``, ``text``, ``reply_start``, ``reply_end``.

    ``text`` is the conversation up to the end of that turn; of its characters, those from
    ``reply_start`` to before ``reply_end`` are trained on. With ``unanswered``, a conversation
    that goes on after its last reply, or has none, also gives a row with all of its text, in
    which nothing is trained on. Examples of a conversation follow each other, shortest first.
    """
    turn = F.struct("start", "turn", "reply_start", "reply_end", "formatted")
    whole = formatted.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
    ends = F.transform(
        "_turns", lambda t, i: F.struct((i + 1).alias("n"), t["turn"].alias("turn"), t["reply_start"].alias("reply_start"), t["reply_end"].alias("reply_end"))
    )
    wanted = lambda e: e["reply_start"].isNotNull() | (F.lit(unanswered) & (e["n"] == F.size("_turns")))
    rows = whole.select("conv_id", F.col("_turns.formatted").alias("_texts"), F.explode(F.filter(ends, wanted)).alias("_end"))
    text = F.array_join(F.slice("_texts", F.lit(1), F.col("_end.n")), "")
    return rows.select("conv_id", "_end.turn", text.alias("text"), "_end.reply_start", "_end.reply_end")


def parse_turns(text: str, start: int = 0) -> Iterator[tuple[str, str]]:
    """Role and text of each formatted turn from ``start`` on."""
    while start < len(text):
        found = _TURN.match(text, start)
        if not found:
            raise ValueError(f"not a formatted turn: {text[start : start + 80]!r}")
        yield unescaped(found[1]), unescaped(found[2])
        start = found.end()


def parse_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    turns = list(parse_turns(formatted))
    if len(turns) != 1:
        raise ValueError(f"not one formatted turn: {formatted[:80]!r}")
    return turns[0]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Write out all examples of formatted turns and read them back; one row per conversation with digests of what they hold.

    ``turns_sha256`` covers role, newline, text, newline of each turn; ``loss_chars`` and
    ``loss_sha256`` cover the text that is trained on, without escapes. An example that
    doesn't begin with the whole one before it is an error.
    """
    examples = reply_examples(formatted, unanswered=True).select("conv_id", "text", "reply_start", "reply_end")
    return examples.mapInArrow(
        _digests,
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint",
    )


class _Digest:
    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.text = conv_id, 0, 0, ""
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, text: str, reply_start: int | None, reply_end: int | None) -> None:
        if not text.startswith(self.text):
            raise ValueError(f"an example of conversation {self.conv_id} lacks turns of the one before it")
        for role, own in parse_turns(text, len(self.text)):
            self.turns += 1
            self.all.update(f"{role}\n{own}\n".encode())
        self.text = text
        if reply_start is not None:
            reply = unescaped(text[reply_start:reply_end])
            self.loss_chars += len(reply)
            self.loss.update(reply.encode())

    def row(self) -> dict:
        return {
            "conv_id": self.conv_id,
            "n_turns": self.turns,
            "turns_sha256": self.all.hexdigest(),
            "loss_chars": self.loss_chars,
            "loss_sha256": self.loss.hexdigest(),
            "formatted_chars": len(self.text),
        }


_DIGEST = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now = None
    for batch in batches:
        done = []
        for conv_id, *example in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if now is None or now.conv_id != conv_id:
                if now:
                    done.append(now.row())
                now = _Digest(conv_id)
            now.add(*example)
        yield pa.RecordBatch.from_pylist(done, _DIGEST)
    if now:
        yield pa.RecordBatch.from_pylist([now.row()], _DIGEST)

"""Conversations as training text, with one example for each reply.

An example is the whole text of one assistant turn with all turns before it as
context, and only that reply is trained on. All examples of a conversation begin
with the same text, so only what each adds is shuffled; the task that gets a
conversation's additions in order writes out its examples one after the other.

A turn is ``<|im_start|>role``, a line feed, its text, ``<|im_end|>`` and a line
feed. Texts cannot hold these marks: a backslash is put between ``<`` and ``|``,
and one more where there already are some, which can be undone.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbed.llm.textbytes import BLOCK_BYTES, blocks
from riverbed.operators.ordered import Prefix, prefix_over, with_key_buckets

START, END = "<|im_start|>", "<|im_end|>"
ASSISTANT = "assistant"
TURN = re.compile(re.escape(START) + "(.*)\n((?s:.*?))" + re.escape(END) + "\n")


def escape_text(text: Column) -> Column:
    """``text`` without ``<|``, so that it cannot hold a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: Column) -> Column:
    """``role`` on one line and without ``|``."""
    for plain, safe in (("\\", "\\\\"), ("\n", "\\n"), ("|", "\\p")):
        role = F.replace(role, F.lit(plain), F.lit(safe))
    return role


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: {"n": "\n", "p": "|"}.get(m[1], m[1]), role)


def added_turns(turns: DataFrame) -> DataFrame:
    """The rows of ``reply_examples``, but with only those turns as ``text`` that the example before lacks.

    Long conversations are spread over several tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head, body = F.concat(F.lit(START), escape_role(role), F.lit("\n")), escape_text(text)
    own = turns.select("conv_id", "turn", role.alias("role"), text.alias("said"), head.alias("head"), body.alias("body"),
                       F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.lit("")).alias("conv"))
    own = own.withColumn("piece", F.concat("head", "body", F.lit(END + "\n"))).withColumn("reply", (F.col("role") == ASSISTANT).cast("int"))
    placed = prefix_over(
        with_key_buckets(own, ["conv"], "turn"), ["conv"], [F.col("turn"), F.col("role"), F.col("said")], F.col("_bucket"),
        [Prefix("replies", F.col("reply"), inclusive=False), Prefix("at", F.length("piece"), inclusive=False)])
    loss = F.when(F.col("reply") == 1, F.col("at") + F.length("head"))
    pieces = F.array_sort(F.collect_list(F.struct("at", "piece")))
    return placed.groupBy("conv", (F.col("replies") + 1).alias("example")).agg(
        F.first("conv_id").alias("conv_id"), F.min("at").alias("context_chars"), F.array_join(F.transform(pieces, lambda p: p["piece"]), "").alias("text"),
        F.max(loss).alias("loss_start"), F.max(loss + F.length("body")).alias("loss_end"),
    ).select("conv_id", "example", "context_chars", "text", "loss_start", "loss_end")


def reply_examples(turns: DataFrame) -> DataFrame:
    """One row for each assistant turn of ``turns`` (conv_id, turn, role, text), and one for turns after the last of them.

    ``example`` counts from 1 in each conversation. ``text`` has all turns from
    the first of the conversation to the reply, and ``context_chars`` is the
    length of what the example before has of it. Characters ``loss_start`` to
    ``loss_end`` are trained on; both are null in a row without a reply, which
    keeps closing turns and conversations that nobody answers.

    Turns are ordered by ``turn`` (null first), equal ones by role and text. Null
    texts and roles are empty. Turns without a ``conv_id`` form one conversation,
    and repeated turns stay. A conversation's rows lie one after the other. They
    grow with the square of its length; a task holds few of them at a time.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, context, rows, size = (), "", [], 0
        for batch in blocks(batches, "text"):
            for row in batch.to_pylist():
                if conversation != (row["conv_id"],):
                    conversation, context = (row["conv_id"],), ""
                context += row["text"]
                rows.append(row | {"text": context})
                size += len(context)
                if size >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)
                rows, size = [], 0

    added = added_turns(turns)
    return added.repartition("conv_id").sortWithinPartitions("conv_id", "example").mapInArrow(write, added.schema)


def whole_examples(examples: DataFrame) -> DataFrame:
    """The rows of ``reply_examples`` that have a reply."""
    return examples.where("loss_start is not null")


DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


class ConversationDigest:
    """What can be read back from a conversation's examples, taken in order."""

    def __init__(self, conversation: int | None):
        self.conversation, self.text = conversation, ""
        self.loss_chars, self.trained = 0, hashlib.sha256()

    def add(self, text: str, loss_start: int | None, loss_end: int | None) -> None:
        self.text = text
        if loss_start is not None:
            reply = unescape_text(text[loss_start:loss_end])
            self.loss_chars += len(reply)
            self.trained.update(reply.encode())

    def row(self) -> tuple:
        """The last example has all turns."""
        turns, said = 0, hashlib.sha256()
        for turn in TURN.finditer(self.text):
            turns += 1
            said.update(f"{unescape_role(turn[1])}\n{unescape_text(turn[2])}\n".encode())
        return self.conversation, turns, said.hexdigest(), self.loss_chars, self.trained.hexdigest(), len(self.text)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """For each conversation, what its examples hold once they are read back: turns, and the text that is trained on."""
    names = [c.split()[0] for c in DIGEST.split(", ")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, done = None, []
        for batch in blocks(batches, "text"):
            for row in batch.to_pylist():
                if digest is None or digest.conversation != row["conv_id"]:
                    done += [digest.row()] if digest else []
                    digest = ConversationDigest(row["conv_id"])
                digest.add(row["text"], row["loss_start"], row["loss_end"])
            yield _table(done)
            done = []
        yield _table([digest.row()] if digest else [])

    def _table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names=names)

    examples = reply_examples(turns).withColumn("conv_id", F.col("conv_id").cast("long"))
    return examples.mapInArrow(read, DIGEST)

"""Formats conversations with a chat template that is treated as a black box.

The template is only ever called: on each prefix of a conversation, and once more with a probe in
place of the last text. Comparing consecutive outputs shows which characters a turn added and
where its text lies, so a loss mask needs no knowledge of the template. If a longer prefix changes
what was written before, the template rewrites history and no mask over earlier turns would hold.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Template = Callable[[list[tuple[str, str]]], str]
#: Stands for a text while its place is looked for; a character that no text should hold.
PROBE = "\U0010fffd"

#: What follows the first character of each control string of the template below.
TAILS = r"(?=/s>|/?INST\]|/?TURN\]|</?SYS>>)"
PLAIN, ESCAPED = re.compile(rf"([<\[])(\\*){TAILS}"), re.compile(rf"([<\[])\\(\\*){TAILS}")


def escape(text: str) -> str:
    """Text in which no control string occurs: a backslash follows the first character of each."""
    return PLAIN.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2", text)


def instruction_template(turns: list[tuple[str, str]]) -> str:
    """User turns in [INST], system turns in <<SYS>>, assistant turns up to </s>, others named."""
    parts = []
    for role, text in turns:
        text = escape(text)
        if role == "user":
            parts.append(f"[INST] {text} [/INST]")
        elif role == "system":
            parts.append(f"<<SYS>> {text} <</SYS>>")
        elif role == "assistant":
            parts.append(f" {text} </s>")
        else:
            parts.append(f"[TURN] {escape(role)} [/TURN] {text} </s>")
    return "".join(parts)


TURN = re.compile(
    r"\[INST\] (?P<user>.*?) \[/INST\]|<<SYS>> (?P<system>.*?) <</SYS>>"
    r"|\[TURN\] (?P<role>.*?) \[/TURN\] (?P<text>.*?) </s>| (?P<assistant>.*?) </s>", re.DOTALL)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Roles and texts that ``instruction_template`` has written."""
    for match in TURN.finditer(formatted):
        found = {name: value for name, value in match.groupdict().items() if value is not None}
        if "role" in found:
            yield unescape(found["role"]), unescape(found["text"])
        else:
            (role, text), = found.items()
            yield role, unescape(text)


@dataclass
class Rendered:
    """A formatted conversation, and where each turn and its text lie in it."""

    text: str
    turns: list[tuple[int, int]]
    contents: list[tuple[int, int]]
    rewrites_history: bool


def render_incrementally(turns: list[tuple[str, str]], template: Template = instruction_template) -> Rendered:
    """Renders successive prefixes and locates each turn by what it adds.

    A turn's text is located by rendering a probe in its place; a template that leaves the text
    out, or shows it more than once, gives an empty span. The work grows with the square of the
    number of turns, as the template is called on every prefix.
    """
    before, spans, contents, rewrites = template([]) if not turns else "", [], [], False
    for count, (role, _) in enumerate(turns, 1):
        now = template(turns[:count])
        same = len(before)
        if not now.startswith(before):
            rewrites = True
            same = next((i for i, (a, b) in enumerate(zip(before, now)) if a != b), min(len(before), len(now)))
        spans.append((same, len(now)))
        probed = template([*turns[: count - 1], (role, PROBE)])
        start = probed.find(PROBE, same)
        found = start >= 0 and probed.count(PROBE, same) == 1 and probed[:start] == now[:start]
        contents.append((start, len(now) - (len(probed) - start - 1)) if found else (len(now), len(now)))
        before = now
    return Rendered(before, spans, contents, rewrites)


def format_conversations(
    conversations: DataFrame, template: Template = instruction_template, conv_id: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text", learn: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``n_turns``, ``formatted``, ``loss_spans`` and ``rewrites_history``.

    ``loss_spans`` holds start and end, in turn, of each text of role ``learn`` in ``formatted``;
    it is empty if the template rewrites history. Turns go by number (null first), equal numbers
    by role and text, so repeated rows stay. Null texts and roles are empty; rows with a null id
    are one conversation.
    """
    entry = F.struct(F.col(turn).cast("long").alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    whole = conversations.select(F.col(conv_id).alias("conv_id"), entry.alias("entry")).groupBy("conv_id").agg(
        F.sort_array(F.collect_list("entry")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = {"n_turns": [], "formatted": [], "loss_spans": [], "rewrites_history": []}
            for turns in batch["turns"]:
                turns = [(x["role"], x["text"]) for x in turns.as_py()]
                made = render_incrementally(turns, template)
                spans = [] if made.rewrites_history else [x for (who, _), x in zip(turns, made.contents) if who == learn]
                for column, value in zip(rows.values(), (len(turns), made.text, [i for x in spans for i in x], made.rewrites_history)):
                    column.append(value)
            types = pa.int64(), pa.string(), pa.list_(pa.int64()), pa.bool_()
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], *(pa.array(x, t) for x, t in zip(rows.values(), types))], ["conv_id", *rows])

    kind = whole.schema["conv_id"].dataType.simpleString()
    return whole.mapInArrow(
        run, f"conv_id {kind}, n_turns long, formatted string, loss_spans array<bigint>, rewrites_history boolean")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: turns and learned text, as counts and hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(*(batch[x].to_pylist() for x in ("conv_id", "formatted", "loss_spans"))):
                turns = list(read_turns(text))
                said = "".join(f"{role}\n{content}\n" for role, content in turns)
                learned = "".join(unescape(text[a:b]) for a, b in zip(spans[::2], spans[1::2]))
                rows.append((conv_id, len(turns), digest(said), len(learned), digest(learned), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            types = batch["conv_id"].type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(columns, types)], names)

    kind = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.mapInArrow(
        run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

"""Formatting conversations for training, with the template as a black box.

A template is any function from a list of turns to text. Each conversation is rendered turn by
turn: what one more turn adds to the output is that turn's span, and two renderings that differ
in a single letter show where its text begins. So the loss mask needs no knowledge of the
template, and a template that changes what it wrote for earlier turns is found out.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
Template = Callable[[Sequence[Turn]], str]

#: Conversations handled at once.
ROWS = 500
MARKED_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|\|>\n", re.S)


def escape(text: str) -> str:
    """``text`` without the marks ``<|`` and ``|>``: a backslash goes between, or one more."""
    return re.sub(r"([<|])(?=\\*[|>])", r"\1\\", text)


def unescape(text: str) -> str:
    return re.sub(r"([<|])\\(?=\\*[|>])", r"\1", text)


def marked(turns: Sequence[Turn]) -> str:
    """The default template: each turn between a mark with its role and an end mark."""
    return "".join(f"<|{escape(role)}|>\n{escape(text)}<||>\n" for role, text in turns)


def read_marked(formatted: str) -> list[Turn]:
    """The turns that :func:`marked` wrote."""
    return [(unescape(role), unescape(text)) for role, text in MARKED_TURN.findall(formatted)]


def first_difference(one: str, other: str, start: int) -> int | None:
    return next((i for i in range(start, min(len(one), len(other))) if one[i] != other[i]), None)


def text_spans(turns: Sequence[Turn], template: Template) -> tuple[str, list[tuple[int, int] | None], bool]:
    """The formatted conversation, where each turn's text is in it, and whether history was rewritten.

    A turn whose output a later turn changed has no span. The work grows with the square of
    the number of turns, as every prefix is rendered.
    """
    done, spans, rewritten = template([]), [], False
    for n, (role, _) in enumerate(turns):
        after = template(turns[: n + 1])
        if not after.startswith(done):
            rewritten, same = True, len(commonprefix([done, after]))
            spans = [s if s and s[1] <= same else None for s in spans]
        one, other = (template([*turns[:n], (role, letter)]) for letter in "ab")
        start = first_difference(one, other, len(done) if one.startswith(done) else 0)
        spans.append(None if start is None else (start, len(after) - (len(one) - start - 1)))
        done = after
    return done, spans, rewritten


def format_conversations(rows: DataFrame, template: Template = marked, learn_from: str = "assistant") -> DataFrame:
    """``(conv_id, formatted, loss_spans, rewritten)`` for each conversation of ``rows``.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``; a NULL role or text is empty.
    Turns are ordered by number, then role and text, NULL first; repeated rows are turns of
    their own. ``loss_spans`` holds the start and end of each text by ``learn_from``. A
    conversation is one training example and so one value; it must fit into a task.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part, out = batch.slice(at, ROWS), []
                for found in part.column("turns").to_pylist():
                    own = [(t["role"], t["text"]) for t in found]
                    text, spans, rewritten = text_spans(own, template)
                    out.append((text, [{"start": s[0], "end": s[1]} for s, (role, _) in zip(spans, own, strict=True) if s and role == learn_from], rewritten))
                columns = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), *[pa.array(c, k) for c, k in zip(columns, (pa.string(), kind, pa.bool_()), strict=True)]],
                    ["conv_id", "formatted", "loss_spans", "rewritten"],
                )

    grouped = rows.groupBy("conv_id").agg(turns.alias("turns"))
    return grouped.mapInArrow(run, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>, rewritten boolean")


def read_conversations(formatted: DataFrame) -> DataFrame:
    """``(conv_id, turns, loss_text, formatted_chars)`` read back from text in the default template."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                part = batch.slice(at, ROWS)
                texts = part.column("formatted").to_pylist()
                turns = [[{"role": r, "text": t} for r, t in read_marked(text)] for text in texts]
                loss = ["".join(unescape(text[s["start"] : s["end"]]) for s in spans) for text, spans in zip(texts, part.column("loss_spans").to_pylist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column("conv_id"), pa.array(turns, kind), pa.array(loss, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["conv_id", "turns", "loss_text", "formatted_chars"],
                )

    return formatted.mapInArrow(run, "conv_id long, turns array<struct<role: string, text: string>>, loss_text string, formatted_chars long")


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Turn count, lengths and digests of each conversation, read back from its formatted text."""
    read = read_conversations(format_conversations(rows))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(whole, "UTF-8"), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2(F.encode("loss_text", "UTF-8"), 256).alias("loss_sha256"),
        "formatted_chars",
    )

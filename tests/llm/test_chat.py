"""Spans and round trips of formatted conversations, on made-up turns."""

import random

from tessera.llm.chat import conversation_digests, escape, format_conversations, marked, read_marked, text_spans, unescape


def test_marks_in_text_come_back():
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choices("<|>\\\na", k=rng.randint(0, 12)))
        assert unescape(escape(text)) == text and "<|" not in escape(text) and "|>" not in escape(text)
        assert read_marked(marked([(text, "x"), ("user", text)])) == [(text, "x"), ("user", text)]


def test_spans_are_found_without_knowing_the_template():
    turns = [("user", "a"), ("assistant", ""), ("user", "b|>"), ("assistant", "assistant")]
    plain = lambda ts: "<s>" + "".join(f"[{r}] {t} [/{r}]" for r, t in ts)
    text, spans, rewritten = text_spans(turns, plain)
    assert [text[s:e] for s, e in spans] == [t for _, t in turns] and not rewritten


def test_rewritten_history_is_detected():
    only_last = lambda ts: "".join(f"{r}: {t if n == len(ts) - 1 else '...'}\n" for n, (r, t) in enumerate(ts))
    text, spans, rewritten = text_spans([("user", "one"), ("assistant", "two")], only_last)
    assert rewritten and spans[0] is None and text[slice(*spans[1])] == "two"


def test_odd_rows(spark):
    rows = [(1, None, None, None, 0), (1, 0, "assistant", "x", 0), (1, 0, "assistant", "x", 0), (None, 1, "user", "y" * 100_000, 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_digests(turns).collect()}
    assert got == {1: (3, 2), None: (1, 0)}
    assert format_conversations(turns.limit(0)).count() == 0

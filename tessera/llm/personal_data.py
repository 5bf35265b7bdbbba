"""Personal data in text: cues found by one Aho-Corasick pass, expanded by small local parsers.

The automaton reports at-signs, plus signs, digits, URL schemes and identifier words. Each hit
is handed to the parser of its kind, which reads outwards from it, fixes the boundaries and
validates what it found. A text is scanned once, whatever the number of kinds.

Kinds: ``email``, ``ip``, ``card`` (13 to 19 digits with a right Luhn sum), ``phone`` (with its
country prefix), ``secret`` and ``account`` (the value after a word such as "token" or "IBAN"),
``address`` (a web address that carries a login or an identifying parameter).
"""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.batches import map_texts
from tessera.sources.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("secret", "account", "address")
SECRET_CUES = ("api_key", "api-key", "apikey", "passwd", "password", "secret", "token")
ACCOUNT_CUES = ("account", "iban", "passport", "ssn")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
VALUE = re.compile(r"""["']?\s{0,3}(?:[:=#]|\bis\b|\bno\b\.?)\s{0,3}["']?([A-Za-z0-9+/_.-]{7,}[A-Za-z0-9])""")
#: What may stand between an account word and its value, as in "account number: ".
ACCOUNT_LEAD = re.compile(r"""["']?[\s_-]{0,3}(?:(?i:number|num|nr|no|id|code)\b\.?["']?\s{0,3})?(?:[:=#]|\bis\b)?\s{0,3}["']?""")
ACCOUNT_VALUE = re.compile(r"[A-Za-z0-9+/_.-]{7,}[A-Za-z0-9]")
IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?:[ -]?[A-Za-z0-9]){11,30}(?![A-Za-z0-9])")
SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.-]*$")
ADDRESS = re.compile(r"""://(?:[^\s/?#@"'<>]+@)?[^\s"'<>]+""")
PRIVATE_ADDRESS = re.compile(r"://[^/?#]*@|[?&](?:e?mail|user|login|phone|token|key|session)[A-Za-z_]*=[^&#]", re.I)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    double = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(double[int(d)]) for d in digits[-2::-2])) % 10 == 0


def iban_end(text: str, start: int) -> int | None:
    """End of the IBAN at ``start``, in one piece or in groups, or None if no check digits fit."""
    m = IBAN.match(text, start)
    end = m.end() if m else start
    while end - start >= 15:
        compact = re.sub("[ -]", "", text[start:end])
        if len(compact) >= 15 and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1:
            return end
        end = max(text.rfind(" ", start, end), text.rfind("-", start, end))  # the last group may be the next word
    return None


def account_value(text: str, start: int) -> tuple[int, int] | None:
    """Where the value after an account word that ends at ``start`` lies."""
    lead = ACCOUNT_LEAD.match(text, start)
    if end := iban_end(text, lead.end()):
        return lead.end(), end
    m = VALUE.match(text, start)
    if m and re.search("[0-9]", m[1]):
        return m.span(1)
    m = ACCOUNT_VALUE.match(text, lead.end())
    named = re.search("[A-Za-z:=#]", lead[0])
    return m.span() if m and named and re.search("[0-9]", m[0]) else None


def cue_automaton() -> ahocorasick.Automaton:
    cues = ahocorasick.Automaton()
    for char in "0123456789":
        cues.add_word(char, ("digit", 1))
    cues.add_word("@", ("at", 1))
    cues.add_word("+", ("plus", 1))
    cues.add_word("://", ("scheme", 3))
    for kind, words in (("secret", SECRET_CUES), ("account", ACCOUNT_CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                cues.add_word(form, (kind, len(word)))
    cues.make_automaton()
    return cues


def find_spans(text: str, cues: ahocorasick.Automaton) -> list[Span]:
    """``(kind, start, end)`` in code points, by kind and then start; spans of a kind never overlap."""
    found: dict[str, list[tuple[int, int]]] = {kind: [] for kind in BASE_KINDS + ADDED_KINDS}
    free = dict.fromkeys(found, 0)  # where the next span of each kind may start

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            found[kind].append((start, end))

    for last, (cue, width) in cues.iter(text):
        at = last - width + 1
        if cue == "digit":
            if at >= free["ip"]:
                if m := IP.match(text, at):
                    take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split(".")))
                else:  # no later start inside these digits can succeed either
                    free["ip"] = DIGITS.match(text, at).end()
            if at >= free["card"] and (m := CARD.match(text, at)):
                digits = re.sub("[ -]", "", m[0])
                take("card", at, m.end(), 13 <= len(digits) <= 19 and luhn(digits))
        elif cue == "plus":
            if m := PHONE.match(text, at):
                take("phone", at, m.end(), 9 <= len(re.findall("[0-9]", m[0])) <= 15)
        elif cue == "at":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at)):
                take("email", start, m.end())
        elif cue == "scheme":
            head = SCHEME.search(text, max(free["address"], at - 16), at)
            m = ADDRESS.match(text, at)
            if head and m and at >= free["address"]:
                take("address", head.start(), m.end(), bool(PRIVATE_ADDRESS.match(m[0]) or PRIVATE_ADDRESS.search(m[0])))
        elif cue == "account":
            if at >= free[cue] and (value := account_value(text, last + 1)):
                take(cue, *value)
        elif at >= free[cue] and (m := VALUE.match(text, last + 1)) and re.search("[0-9]", m[1]):
            take(cue, m.start(1), m.end(1))
    return [(kind, s, e) for kind, spans in found.items() for s, e in spans]


def redacted(text: str, spans: list[Span]) -> str:
    """``text`` with each stretch covered by spans replaced by its first kind, as in ``[EMAIL]``."""
    out, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(out) + text[done:]


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _each_text(work: Callable[[str, list[Span]], object], kind: pa.DataType):
    def make():
        cues = cue_automaton()
        return lambda texts: [pa.array([work(t, find_spans(t, cues)) for t in texts.to_pylist()], kind)]

    return make


def personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` plus ``spans``: an array of kind, start and end in code points.

    Whole texts are searched; NULL and empty texts have no spans.
    """
    def as_rows(_: str, spans: list[Span]) -> list[dict]:
        return [{"kind": k, "start": s, "end": e} for k, s, e in spans]

    return map_texts(docs, text, keep, [T.StructField("spans", SPANS)], _each_text(as_rows, _SPANS_ARROW))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; all columns stay in order.

    NULL text becomes empty.
    """
    out = map_texts(docs, text, docs.columns, [T.StructField(text, T.StringType())], _each_text(redacted, pa.string()))
    return out.select(docs.columns)


def spans_text(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spans of personal data of every document, with counts and a digest of the four base kinds."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(F.encode(spans_text(base), "UTF-8"), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))

"""Spans against plain regular expressions over the whole text, on invented text."""

import random
import re

import pytest

from tessera.llm.personal_data import cue_automaton, document_personal_data, find_spans, luhn, personal_data, redact, redacted

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
IP = r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"
CARD = r"[0-9]([\x20-]?[0-9])+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"


def plain(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out = [("email", *m.span()) for m in re.finditer(EMAIL, text)]
    out += [("ip", *m.span()) for m in re.finditer(IP, text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in re.finditer(CARD, text) if 13 <= len(digits(m)) <= 19 and luhn(digits(m))]
    return out + [("phone", *m.span()) for m in re.finditer(PHONE, text) if 9 <= len(digits(m)) <= 15]


# All values below are made up for these tests.
def test_base_kinds_equal_plain_search():
    rng = random.Random(5)
    parts = list("0123456789.-+ @()ab🙂é") + ["1.2.3.4", "0004.3.2.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "ann@example.org", "4111111111111111"]
    cues = cue_automaton()
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert [s for s in find_spans(text, cues) if s[0] in ("email", "ip", "card", "phone")] == plain(text), text


@pytest.mark.parametrize(
    ("text", "value"),
    [
        ('token = "9f86d081884c7d65"', "9f86d081884c7d65"),
        ("IBAN: DE02120300000000202051.", "DE02120300000000202051"),
        ("IBAN: DE02 1203 0000 0000 2020 51 is mine", "DE02 1203 0000 0000 2020 51"),
        ("iban GB82 WEST 1234 5698 7654 32.", "GB82 WEST 1234 5698 7654 32"),
        ("my account number: 12345678, thanks", "12345678"),
        ("Passport No. is X1234567", "X1234567"),
        ("see https://ann:pw@example.org/x now", "https://ann:pw@example.org/x"),
    ],
)
def test_cues_lead_to_values(text, value):
    spans = [text[s:e] for k, s, e in find_spans(text, cue_automaton()) if k in ("secret", "account", "address")]
    assert spans == [value]


def test_plain_words_are_left_alone():
    assert find_spans("The token economy is an account of secrets. See https://example.org/a in 2024.", cue_automaton()) == []


def test_redaction_merges_overlaps():
    assert redacted("a bcd e", [("x", 2, 4), ("y", 3, 5)]) == "a [X] e"


def test_tables(spark):
    rows = [(1, "mail ann@example.org", "k"), (2, None, None), (3, "", "k"), (None, "x " * 200_000 + "10.0.0.1", "k"), (1, "mail ann@example.org", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = sorted((r.doc_id or 0, len(r.spans)) for r in personal_data(docs).collect())
    assert found == [(0, 1), (1, 1), (1, 1), (2, 0), (3, 0)]
    texts = {r.doc_id: r.text for r in redact(docs).collect()}
    assert texts[1] == "mail [EMAIL]" and texts[2] == "" and texts[None].endswith("x [IP]")
    assert personal_data(docs.limit(0)).count() == 0


def test_counts_of_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in document_personal_data(spark, sf001).collect():
        kinds = [kind for kind, _, _ in plain(texts[r.doc_id])]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [kinds.count(k) for k in ("email", "ip", "card", "phone")]

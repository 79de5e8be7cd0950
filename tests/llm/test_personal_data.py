"""Finding personal data. All addresses and numbers here are made up or published examples."""

import re
from hashlib import sha256
from random import Random

from tallyfold.llm import queries
from tallyfold.llm.personal_data import (
    BASE_DETECTORS,
    find_personal_data,
    redact_personal_data,
)
from tallyfold.sources.tables import read_table
from tests.llm.support import EDGE_CASE_TEXTS, documents
from tests.support import assert_rows_equal


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_luhn_valid(value):
    doubled = [
        d * 2 if i % 2 else d for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return sum(sum(divmod(number, 10)) for number in doubled) % 10 == 0


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def run_detection(spark, texts, **options):
    rows = find_personal_data(documents(spark, enumerate(texts)), **options).collect()
    return [
        [(s.kind, texts[n][s.start : s.end], s.score) for s in spans]
        for n, spans in rows
    ]


def test_spans_match_reference_on_sample_tables(spark, medium_tables):
    expected = []
    for row in read_table(spark, medium_tables, "documents").collect():
        spans = base_spans(row.text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_DETECTORS
        ]
        expected.append(
            (row.doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert_rows_equal(
        queries.personal_data_spans(spark, medium_tables).drop("top_score"), expected
    )


def test_base_detectors_match_reference_on_random_text(spark):
    rng = Random(0)
    fragments = [
        *"..@@++--  ()_09a\n\U00020bb7",
        "1.2.3.4",
        "256",
        "0" * 12,
        "a@b.c",
        " order ",
    ]
    fragments += ["4111 1111 1111 1111", "+1 (202) 555-0100", "99999999999"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3000)]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "a@b.c_d@e.f"]),
        *[(None, "a@b.c")] * 2,
    ]
    spans_df = find_personal_data(documents(spark, rows), BASE_DETECTORS)
    assert_rows_equal(
        spans_df.selectExpr(
            "doc_id", "transform(spans, s -> (s.kind, s.start, s.end))"
        ),
        [(doc_id, base_spans(text)) for doc_id, text in rows],
    )


def test_checksum_validation_and_context_scoring(spark):
    iban = "DE89 3704 0044 0532 0130 00"
    cases = {
        f"{iban} EUR": [("iban", iban, 0.8)],
        "account GB82WEST12345698765432.": [("iban", "GB82WEST12345698765432", 1.0)],
        "account GB83WEST12345698765432.": [],
        "Server 10.0.0.1": [("ip", "10.0.0.1", 1.0)],
        "version 10.0.0.1": [("ip", "10.0.0.1", 0.5)],
        f"server{' ' * 50}10.0.0.1": [("ip", "10.0.0.1", 0.8)],
        "078-05-1120 is an SSN": [("ssn", "078-05-1120", 0.8)],
        "part 078-05-1120": [],
        "SSN 000-05-1120": [],
        "SIN 046 454 286": [("sin", "046 454 286", 0.6)],
        "SIN 046 454 287": [],
        "046 454 286": [],
        "call (202) 555-0100": [("local_phone", "(202) 555-0100", 0.6)],
        "call +1 (202) 555-0100": [("phone", "+1 (202) 555-0100", 1.0)],
        "202-555-0100": [],
    }
    assert run_detection(spark, list(cases)) == list(cases.values())
    assert run_detection(spark, ["version 10.0.0.1"], min_score=0.6) == [[]]


def test_handles_long_character_runs_and_many_spans(spark):
    runs = ["a" * 500_000, "1" * 500_000, "1 " * 200_000, "+1" + "(" * 200_000]
    long_email = "a@b" + ".c" * 100_000
    actual = run_detection(
        spark, [*(f"{run} é x@y.z" for run in runs), long_email, "x@y.z " * 30_000]
    )
    email_match = ("email", "x@y.z", 0.9)
    assert actual == [
        *[[email_match]] * len(runs),
        [("email", long_email, 0.9)],
        [email_match] * 30_000,
    ]
    assert run_detection(spark, []) == []


def test_redaction_replaces_only_detected_spans(spark):
    def redact_text(text):
        segments, cursor = [], 0
        for kind, start, end in base_spans(text):
            if start >= cursor:
                segments += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return text and "".join(segments) + text[cursor:]

    rng = Random(1)
    fragments = [
        *"  .@+\n\U00020bb7\ufeff\ufffe",
        "192.0.2.4",
        "a@b.c",
        "4111 1111 1111 1111",
    ]
    fragments += ["+1 (202) 555-0100", "0" * 12]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(20))) for _ in range(1000)]
    texts += [*EDGE_CASE_TEXTS, "é a@example.org " * 20_000]
    docs_df = documents(
        spark, [(n % 500 or None, text) for n, text in enumerate(texts)]
    )
    redacted_df = redact_personal_data(docs_df, BASE_DETECTORS)
    assert redacted_df.columns == docs_df.columns
    assert_rows_equal(
        redacted_df,
        [(row[0], redact_text(row.text), *row[2:]) for row in docs_df.collect()],
    )
    assert redact_personal_data(documents(spark, [])).isEmpty()

"""Finding personal data: patterns propose spans, checks confirm them, and context scores them.

All of it is column expressions on one row at a time, so nothing is shuffled and nothing leaves the
JVM. The patterns are possessive and cannot start in the middle of a run, which keeps matching
linear and off the stack on very long runs of letters or digits.
"""

import codecs
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    format_string,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
)

from tallyfold.functions.columns import evaluate_once, row_struct
from tallyfold.llm.corpus import select_texts, sanitized_text
from tallyfold.llm.expressions import array_sum, let, array_cumsum

# Context window size on each side of a match, and the score adjustment for a keyword in it.
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.3

# Keywords suggesting that a number is a non-personal identifier.
_NEGATIVE_CONTEXT_WORDS = "version|build|serial|order|invoice|tracking|isbn|sku|part"


class Detector(NamedTuple):
    """Detection rule for one PII type. ``prior`` is a valid match's score in a neutral context."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    prior: float
    supporting_words: str


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in the value pass the Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        return when(index % 2 == 0, digit).otherwise(
            digit * 2 - (digit > 4).cast("int") * 9
        )

    digits = regexp_extract_all(value, lit("[0-9]"), 0).cast("array<int>")
    return array_sum(transform(reverse(digits), weight_digit)) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Check the ISO 7064 checksum of an IBAN made of digits, uppercase letters and spaces."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return (
        aggregate(
            regexp_extract_all(rotated, lit("[0-9A-Z]"), 0), lit(0), update_remainder
        )
        == 1
    )


def _digit_count(value: Column) -> Column:
    return F.length(regexp_replace(value, "[^0-9]", ""))


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(value: Column) -> Column:
    return when(_digit_count(value).between(12, 19), passes_luhn(value))


def _is_issued_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000")


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE|RS",
    23: "AE|IL",
    24: "CZ|ES|RO|SA|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
    29: "BR|UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)

# Valid matches from these detectors score at least 0.5 in any context.
BASE_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        0.9,
        "e-?mail|mailto|contact|write",
    ),
    Detector(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4_address,
        0.8,
        "ip|address|host|server|login",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _is_card_number,
        0.8,
        "card|credit|debit|visa|mastercard|amex|cvv|karte|carte|tarjeta",
    ),
    Detector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: _digit_count(value).between(9, 15),
        0.8,
        "phone|tel|telephone|telefon|call|mobile|cell|fax",
    ),
)

# Detectors with a prior below 0.5 need a supporting keyword to reach the default threshold.
DETECTORS = (
    *BASE_DETECTORS,
    Detector(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])\b(?:{_IBAN_PATTERN})\b",
        passes_mod_97,
        0.8,
        "iban|bank|account|transfer|konto|compte|cuenta",
    ),
    Detector(
        "ssn",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_issued_ssn,
        0.5,
        "ssn|social security|taxpayer",
    ),
    Detector(
        "sin",
        r"[0-9](?<![\w-][0-9]|[0-9] [0-9])[0-9]{2}([ -])[0-9]{3}\1[0-9]{3}(?![ -]?[0-9])",
        passes_luhn,
        0.3,
        "sin|social insurance|assurance sociale",
    ),
    Detector(
        "local_phone",
        r"(?=[(2-9])(?<![\w+]|[0-9][ .-])"
        r"(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[2-9][0-9]{2}[ .-][0-9]{4}(?![0-9])",
        lambda value: lit(True),
        0.3,
        "phone|tel|telephone|call|mobile|cell|fax",
    ),
)


def find_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` in the full text of each row, including duplicates.

    Each span has a ``kind``, a ``score``, and ``start`` and ``end`` code point offsets (zero-based,
    end-exclusive). Spans are sorted by start, then by detector order. Each detector takes its
    leftmost non-overlapping matches and drops those that fail validation without rescanning them.
    Spans of different kinds may overlap. Null or empty text produces no spans.
    """
    spans = evaluate_once(_detect_all_spans(col("text"), detectors, min_score))
    return select_texts(docs).select("doc_id", spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame, detectors: Sequence[Detector] = DETECTORS, min_score: float = 0.5
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. Text without spans
    (including null text) and all other columns are unchanged.
    """
    text = col("text")
    spans = col("spans")
    row = col("row")
    redacted = when(size(spans) > 0, _redact_spans(text, spans)).otherwise(row["text"])
    return (
        docs.select(row_struct(docs.columns).alias("row"), sanitized_text())
        .withColumn(
            "spans", evaluate_once(_detect_all_spans(text, detectors, min_score))
        )
        .select(row.withField("text", redacted).alias("row"))
        .select("row.*")
    )


def _detect_all_spans(
    text: Column, detectors: Sequence[Detector], min_score: float
) -> Column:
    candidates = concat(
        *[
            _detect_spans(text, detector, rank)
            for rank, detector in enumerate(detectors)
        ]
    )
    return transform(
        sort_array(F.filter(candidates, lambda span: span["score"] >= min_score)),
        lambda span: struct(
            *[span[x].alias(x) for x in ("kind", "start", "end", "score")]
        ),
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Redact spans. With starts and ends each sorted, keep the text from an end to the next start.

    The text is sliced as UTF-32 because each UTF-8 slice would rescan it from the beginning.
    """

    def redact(utf32: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = substring(
                utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
            )
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            return decode(concat(lit(codecs.BOM_UTF32_BE), chunk), "UTF-32")

        def redact_span(span: Column, i: Column) -> Column:
            placeholder = format_string("[%s]", upper(span["kind"]))
            return when(
                ends[i] <= span["start"],
                concat(slice_text(ends[i], span["start"]), placeholder),
            )

        suffix = slice_text(element_at(ends, -1), F.length(text))
        return concat(array_join(transform(spans, redact_span), ""), suffix)

    sorted_ends = array_prepend(sort_array(spans["end"]), lit(0).cast("long"))
    return let(
        encode(text, "UTF-32"), lambda utf32: let(sorted_ends, partial(redact, utf32))
    )


def _detect_spans(text: Column, detector: Detector, rank: int) -> Column:
    """Return the detector's matches as spans, with a null score where validation fails.

    ``regexp_extract_all`` does not return offsets, so they are derived from the cumulative lengths
    of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            score = when(
                detector.is_valid(matches[i]),
                _context_score(gaps[i], gaps[i + 1], detector),
            )
            return struct(
                (end - F.length(matches[i])).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(detector.kind).alias("kind"),
                score.alias("score"),
            )

        end_deltas = transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return transform(array_cumsum(end_deltas), build_span)

    def build_spans_if_matched(matches: Column) -> Column:
        spans = let(
            split(text, detector.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(
        regexp_extract_all(text, lit(detector.pattern), 0), build_spans_if_matched
    )


def _context_score(before: Column, after: Column, detector: Detector) -> Column:
    window_size = lit(CONTEXT_CHARACTERS)
    context = concat_ws(" ", right(before, window_size), left(after, window_size))

    def has_keyword(keywords: str) -> Column:
        return context.rlike(rf"(?i)\b(?:{keywords})\b").cast("int")

    polarity = has_keyword(detector.supporting_words) - has_keyword(
        _NEGATIVE_CONTEXT_WORDS
    )
    score = F.round(detector.prior + CONTEXT_WEIGHT * polarity, 6)
    return greatest(least(score, lit(1.0)), lit(0.0))

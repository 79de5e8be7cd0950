"""Helpers for building small test corpora. All text is synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """block bucket chosen class_id cost digest docs document end host label license
    matches n_rows n_tokens part path pivot position prediction probability row rule score segment
    selected sequence serial shard slot spans start template tile
    tokens topic tree verdict""".split()
)

EDGE_CASE_TEXTS = [None, "", " ", "\n\n", "?!", "x", "\U00020bb7 é\x00İ ẞ", "one two"]

_SYLLABLES = {
    "en": "th he in er an re on at en nd ing tion ly wh".split(),
    "de": "sch ein ung ver ge ich ü ä ö ß keit pf tz ach".split(),
    "ru": "ст но то на ен ов ни ра во ко ы щ".split(),
}


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    rng = Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: Iterable[int], tag: object = "") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"other{tag}x{position}"
    return " ".join(words)


def tokenize_words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        name for name in [*CONFLICTING_COLUMN_NAMES, "a.b"] if name not in df.columns
    ]
    return df.select("*", *[lit(name).alias(name) for name in extra_columns])


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows, adding conflicting columns."""
    padded_rows = [
        (*row, *[None] * (4 - len(row)), row[1] and len(row[1]) or None) for row in rows
    ]
    return with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, padded_rows).coalesce(num_partitions)
    )

"""Generators for small tables covering the edge cases their schemas allow.

All values, including the corrupted file contents, are synthetic test data.
"""

import math
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from tallyfold import schemas
from tallyfold.functions.text import BYTE_ORDER_MARK
from tests.support import write_parquet

ENTITIES = ["L1", "L1", "L1", "L2", "l1", "L1 ", "Total", "", None, "straße"]
COUNTERPARTIES = [
    *["HOT"] * 10,
    *[
        "C1",
        "C2",
        "C3",
        "c1",
        " C1",
        "Total",
        "",
        " ",
        None,
        None,
        "NA",
        "None",
        "#1",
        "back\\",
    ],
    *['a,"b"', "two\r\nlines", "é", "e\u0301", "\uff5e", "\U00020bb7"],
]
RATINGS = [1, 2, 5, 6, 9, 9, 0, -1, 99, None, 2**31 - 1, -(2**31)]
STATUSES = [
    "ARAP",
    "ARAP",
    "ARAP",
    "ACCR",
    "ACCR",
    "PAID",
    "VOID",
    "arap",
    "ACCR ",
    "",
    "0",
    None,
]
AMOUNTS = [
    "0",
    "0.10",
    "0.20",
    "-0.20",
    "1.01",
    "40",
    "1000",
    "-1000",
    "12345678.90",
    None,
]
EXTREME_AMOUNTS = ["9999999999999999.99", "9999999999999999.98", "-9999999999999999.99"]
EDGE_CASE_DOUBLES = [
    1.005,
    -1.005,
    0.104,
    -0.0,
    1e-9,
    1e16,
    math.inf,
    -math.inf,
    math.nan,
    None,
]
TIER_LABELS = ["1", "1", "2", "3", "10", " 1", "unrated", "Total", "", None]
TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    datetime(2025, 1, 31, 23, 59, 59, tzinfo=UTC),
    datetime(2025, 2, 1, tzinfo=UTC),
    datetime(2025, 2, 1, 12, tzinfo=UTC),
    datetime(2025, 4, 5, tzinfo=UTC),
]
DELAYS = [
    timedelta(0),
    timedelta(days=2),
    timedelta(days=2, microseconds=1),
    timedelta(days=90),
]
EDGE_CASE_FIELDS = [
    *["", '""', '"', '"open', 'mid"dle', '"shut"x', '"a,b"', '"say ""hi"""', '"7"'],
    *[
        "+7",
        "-0",
        "007",
        "1.",
        ".5",
        ".",
        "1.234",
        "1e3",
        "1234567890",
        "1" * 17,
        "1" * 19,
    ],
    *[" 7", "7\N{LINE SEPARATOR}", "\N{ARABIC-INDIC DIGIT SEVEN}"],
]


def write_tables(output_dir: Path, seed: int, size: int = 300) -> str:
    """Write every table as a directory of two Parquet files, with about ``size`` invoices."""
    rng = Random(seed)
    invoices = _with_duplicates(
        rng, [_generate_invoice(rng, size) for _ in range(size)]
    )
    tiers = [
        (rng.choice(COUNTERPARTIES[8:-1]), rng.choice(TIER_LABELS))
        for _ in range(size // 10)
    ]
    tier_changes = [
        (
            change_id,
            rng.choice(COUNTERPARTIES),
            rng.choice(TIER_LABELS),
            rng.choice(TIMESTAMPS),
        )
        for change_id in range(size // 10)
    ]
    party_names = [*COUNTERPARTIES[8:], *(f"O{i}" for i in range(15))]
    owners = [
        (rng.choice(party_names), rng.choice(party_names)) for _ in range(size // 10)
    ]
    tables = {
        "invoices": (schemas.INVOICES_SCHEMA, invoices),
        "tiers": (schemas.TIERS_SCHEMA, _with_duplicates(rng, tiers)),
        "ledger_entries": (schemas.LEDGER_ENTRIES_SCHEMA, _ledger(rng, invoices)),
        "invoice_changes": (
            schemas.INVOICE_CHANGES_SCHEMA,
            _generate_changes(rng, size),
        ),
        "tier_changes": (
            schemas.TIER_CHANGES_SCHEMA,
            _with_duplicates(rng, tier_changes),
        ),
        "counterparty_owners": (
            schemas.COUNTERPARTY_OWNERS_SCHEMA,
            _with_duplicates(rng, owners),
        ),
        "invoice_files": (
            schemas.ARCHIVE_TABLE_SCHEMA,
            _files(rng, schemas.INVOICES_SCHEMA.names, invoices),
        ),
        "tier_files": (
            schemas.ARCHIVE_TABLE_SCHEMA,
            _files(rng, schemas.TIERS_SCHEMA.names, tiers),
        ),
    }
    tables["mailed_files"] = (
        schemas.ARCHIVE_TABLE_SCHEMA,
        _generate_mailed_files(tables["invoice_files"][1]),
    )
    for name, (schema, rows) in tables.items():
        for part in range(2):
            write_parquet(
                output_dir / f"{name}.parquet" / f"{part}.parquet",
                schema,
                rows[part::2],
            )
    return str(output_dir)


def _generate_invoice(rng: Random, size: int) -> tuple:
    invoice_id = (
        rng.choice([2**63 - 1, -5]) if rng.random() < 0.1 else rng.randrange(size)
    )
    amount = rng.choice(EXTREME_AMOUNTS if rng.random() < 0.05 else AMOUNTS)
    fields = [
        rng.choice(values) for values in (ENTITIES, COUNTERPARTIES, RATINGS, STATUSES)
    ]
    return (invoice_id, *fields, amount and Decimal(amount))


def _with_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    duplicates = rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 10)
    return rng.sample(rows + duplicates, len(rows) + len(duplicates))


def _ledger(rng: Random, invoices: list[tuple]) -> list[tuple]:
    entries = []
    for *fields, amount in invoices:
        entry = [*fields, None if amount is None else float(amount)]
        if rng.random() < 0.3:
            entry[0] = rng.choice([None, None, 10**6 + rng.randrange(9)])
        for column_index, values in enumerate(
            [ENTITIES, COUNTERPARTIES, RATINGS, STATUSES, EDGE_CASE_DOUBLES], 1
        ):
            if rng.random() < 0.08:
                entry[column_index] = rng.choice(values)
        entries += [tuple(entry)] * rng.choice([0, 1, 1, 1, 1, 2])
    return entries


def _generate_changes(rng: Random, size: int) -> list[tuple]:
    changes = []
    for change_id in range(size // 2):
        operation = rng.choice(["insert", "insert", "update", "delete", "DELETE"])
        changed_at = rng.choice(TIMESTAMPS)
        received_at = max(changed_at or TIMESTAMPS[2], TIMESTAMPS[2]) + rng.choice(
            DELAYS
        )
        changes.append(
            (
                change_id,
                operation,
                *_generate_invoice(rng, size // 3),
                changed_at,
                received_at,
            )
        )
    return _with_duplicates(rng, changes)


def _files(rng: Random, columns: list[str], rows: list[tuple]) -> list[tuple]:
    if not rows:
        return []
    standard_header = ",".join(columns)
    headers = [
        *[standard_header] * 4,
        BYTE_ORDER_MARK + standard_header,
        BYTE_ORDER_MARK + ",".join(f'"{name}"' for name in columns),
        ",".join([columns[1], columns[0], *columns[2:]]),
        ",".join([*columns, columns[1], ""]),
        ",".join([*columns[:-1], columns[-1].upper()]),
        ",".join(columns[:-1]),
        f'"{standard_header}',
        "",
    ]

    def generate_line() -> str:
        fields = ["" if value is None else str(value) for value in rng.choice(rows)]
        fields = [
            rng.choice(EDGE_CASE_FIELDS) if rng.random() < 0.1 else f for f in fields
        ]
        full_line = ",".join(fields)
        return rng.choice(
            [*[full_line] * 12, f"{full_line},x", fields[0], standard_header, ""]
        )

    def generate_csv(header: str, line_count: int) -> str:
        line_endings = rng.choice([["\n"], ["\r\n"], ["\r"], ["\n", "\r\n", "\r"]])
        lines = [header, *(generate_line() for _ in range(line_count))]
        csv_text = "".join(line + rng.choice(line_endings) for line in lines)
        return csv_text + rng.choice(["", generate_line()])

    contents = [
        generate_csv(header, rng.choice([3, len(rows) // 8])) for header in headers
    ]
    contents += [
        generate_csv(BYTE_ORDER_MARK + standard_header, len(rows)),
        contents[0],
    ]
    contents += ["", "\n", "\r\r\n\n", BYTE_ORDER_MARK, standard_header]
    return [(i - 2, TIMESTAMPS[-1], text) for i, text in enumerate(contents)]


def _generate_mailed_files(files: list[tuple]) -> list[tuple]:
    contents = [
        variant
        for *_, text in files
        for variant in (
            text.replace("\r\n", "\r"),
            BYTE_ORDER_MARK + text,
            text[:-1],
            text.lower(),
        )
    ]
    return [(file_id, TIMESTAMPS[-1], text) for file_id, text in enumerate(contents)]

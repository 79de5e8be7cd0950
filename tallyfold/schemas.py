"""Schemas for the tables and input files."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tallyfold.functions.money import MONEY


def make_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


_INVOICE_FIELDS = {
    "legal_entity": StringType(),
    "counter_party": StringType(),
    "rating": IntegerType(),
    "status": StringType(),
    "value": MONEY,
}

# Shared by the invoices and migrated_ledger tables.
INVOICES_SCHEMA = make_schema(invoice_id=LongType(), **_INVOICE_FIELDS)

# Input files store the invoice ID as a string because senders use their own ID formats.
INVOICE_FILE_SCHEMA = make_schema(invoice_id=StringType(), **_INVOICE_FIELDS)

TIERS_SCHEMA = make_schema(counter_party=StringType(), tier=StringType())

LEDGER_ENTRIES_SCHEMA = make_schema(
    doc_no=LongType(),
    entity=StringType(),
    account=StringType(),
    rating=IntegerType(),
    status=StringType(),
    amount=DoubleType(),
)

INVOICE_CHANGES_SCHEMA = make_schema(
    change_id=LongType(),
    change_type=StringType(),
    invoice_id=LongType(),
    **_INVOICE_FIELDS,
    changed_at=TimestampType(),
    received_at=TimestampType(),
)

# A null tier means that a review withdrew the counterparty's tier.
TIER_CHANGES_SCHEMA = make_schema(
    change_id=LongType(),
    counter_party=StringType(),
    tier=StringType(),
    effective_at=TimestampType(),
)

COUNTERPARTY_OWNERS_SCHEMA = make_schema(
    counter_party=StringType(), owned_by=StringType()
)

# Shared by invoice_files, tier_files and mailed_files. Each row holds one file's full content.
ARCHIVE_TABLE_SCHEMA = make_schema(
    file_id=LongType(), delivered_at=TimestampType(), content=StringType()
)

# Maps ledger column names to their invoice equivalents.
LEDGER_TO_INVOICE_NAMES = {
    "doc_no": "invoice_id",
    "entity": "legal_entity",
    "account": "counter_party",
    "amount": "value",
}

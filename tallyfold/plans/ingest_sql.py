"""DuckDB SQL equivalents of the ``ingest`` plans."""

_RATING_PATTERN = "'[+-]?[0-9]{1,9}'"
_VALUE_PATTERN = "'[+-]?[0-9]{1,16}([.][0-9]{1,2})?'"

_ARCHIVES = """(
    SELECT 'invoice_files' AS source, file_id, content FROM invoice_files
    UNION ALL
    SELECT 'tier_files', file_id, content FROM tier_files
)"""

_NORMALIZED_CONTENT = (
    r"regexp_replace(regexp_replace(content, '^\x{FEFF}', ''), '\r\n?', chr(10), 'g')"
)

_LINES = f"""(
    SELECT source, file_id, line_no, line
    FROM (
        SELECT source, file_id, len(parts) AS last,
            generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
        FROM (SELECT *, string_split({_NORMALIZED_CONTENT}, chr(10)) AS parts FROM {_ARCHIVES})
    )
    WHERE line_no < last OR line <> ''
)"""

POSITIONAL_LINES = f"""(
    SELECT *, string_split(line, ',') AS f,
        CASE
            WHEN line = '' THEN 'empty'
            WHEN len(f) < if(source = 'tier_files', 2, 6) THEN 'short'
            WHEN source = 'tier_files' THEN NULL
            WHEN NOT regexp_full_match(f[4], {_RATING_PATTERN}) THEN 'bad_rating'
            WHEN NOT regexp_full_match(f[6], {_VALUE_PATTERN}) THEN 'bad_value'
        END AS reason
    FROM {_LINES} WHERE line_no > 1
)"""

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

# Validly quoted lines with no more fields than their header. f: field values, h: header names.
_QUOTED_LINES = f"""(
    WITH split AS (
        SELECT *, [
            if(x LIKE '"%', replace(x[2:-2], '""', '"'), x)
            FOR x IN regexp_extract_all(line || ',', '{_FIELD_PATTERN},', 1)
        ] AS f
        FROM {_LINES} WHERE regexp_full_match(line, '{_FIELD_PATTERN}(,{_FIELD_PATTERN})*')
    )
    SELECT split.*, h
    FROM split
    JOIN (SELECT source, file_id, f AS h FROM split WHERE line_no = 1 AND line <> '')
    USING (source, file_id)
    WHERE len(f) <= len(h)
)"""


def _select_by_header(source: str, *names: str) -> str:
    select_list = ", ".join(
        f"nullif(f[list_position(h, '{name}')], '') AS {name}" for name in names
    )
    return f"""
        SELECT file_id, {select_list} FROM {_QUOTED_LINES}
        WHERE source = '{source}' AND line_no > 1 AND line <> ''
    """


_INVOICE_COLUMNS = (
    "invoice_id",
    "legal_entity",
    "counter_party",
    "rating",
    "status",
    "value",
)

INVOICES_BY_HEADER = f"""
    SELECT * REPLACE (try_cast(rating AS INT) AS rating, try_cast(value AS DECIMAL(18, 2)) AS value)
    FROM ({_select_by_header("invoice_files", *_INVOICE_COLUMNS)})
    WHERE coalesce(regexp_full_match(rating, {_RATING_PATTERN}), true)
        AND coalesce(regexp_full_match(value, {_VALUE_PATTERN}), true)
"""

TIERS_BY_HEADER = _select_by_header("tier_files", "counter_party", "tier")

INVOICES_BY_POSITION = f"""
    SELECT file_id, f[1] AS invoice_id, f[2] AS legal_entity, f[3] AS counter_party,
        try_cast(f[4] AS INT) AS rating, f[5] AS status, try_cast(f[6] AS DECIMAL(18, 2)) AS value
    FROM {POSITIONAL_LINES} WHERE source = 'invoice_files' AND reason IS NULL
"""

TIERS_BY_POSITION = f"""
    SELECT file_id, f[1] AS counter_party, f[2] AS tier
    FROM {POSITIONAL_LINES} WHERE source = 'tier_files' AND reason IS NULL
"""

UNIX_NEWLINES = rf"""
    SELECT source, file_id, regexp_replace(content, '\r\n?', chr(10), 'g') AS content
    FROM {_ARCHIVES}
"""

REJECTED_LINES = f"""
    SELECT source, file_id, line_no, reason, line FROM {POSITIONAL_LINES} WHERE reason IS NOT NULL
"""

FILE_SCHEMAS = f"""
    SELECT source, file_id, position::INT AS position, column_name,
        CASE
            WHEN count(field) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]{{1,18}}')) THEN 'integer'
            WHEN bool_and(
                regexp_full_match(field, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            ) THEN 'float'
            ELSE 'text'
        END AS inferred_type,
        count(field) AS filled
    FROM (
        SELECT *, h[position] AS column_name,
            if(line_no > 1, nullif(f[position], ''), NULL) AS field
        FROM (SELECT *, generate_subscripts(h, 1) AS position FROM {_QUOTED_LINES})
    )
    GROUP BY source, file_id, position, column_name
"""

DELIVERED_LINES = f"SELECT * FROM {_LINES} WHERE line_no > 1"

FIELD_COUNTS = f"""
    SELECT source, file_id, len(f)::INT AS fields, count(*) AS lines
    FROM {POSITIONAL_LINES} GROUP BY ALL
"""

DUPLICATE_DELIVERIES = f"""
    SELECT source, file_id,
        min(file_id) OVER alike AS first_file_id, count(*) OVER alike AS deliveries
    FROM {_ARCHIVES}
    WINDOW alike AS (PARTITION BY source, {_NORMALIZED_CONTENT})
    QUALIFY file_id <> first_file_id
"""

MAILED_DUPLICATES = f"""
    SELECT mailed.file_id, min(delivered.file_id) AS delivered_file_id
    FROM (SELECT file_id, {_NORMALIZED_CONTENT} AS text FROM mailed_files) mailed
    LEFT JOIN (SELECT file_id, {_NORMALIZED_CONTENT} AS text FROM invoice_files) delivered USING (text)
    GROUP BY ALL
"""

_TYPES = "['empty', 'integer', 'float', 'text']"

FOLDER_SCHEMAS = f"""
    WITH leftmost AS (
        SELECT source, column_name, list_position({_TYPES}, inferred_type) AS width
        FROM ({FILE_SCHEMAS})
        QUALIFY position = min(position) OVER (PARTITION BY source, file_id, column_name)
    ), counted AS (
        SELECT *, first(width) OVER (PARTITION BY source, column_name ORDER BY n DESC, width) usual
        FROM (SELECT *, count(*) AS n FROM leftmost GROUP BY ALL)
    )
    SELECT source, column_name, {_TYPES}[max(width)] AS merged_type, {_TYPES}[usual] AS usual_type,
        sum(n)::BIGINT AS files, (total - sum(n))::BIGINT AS lacking_files,
        sum(if(width > usual, n, 0))::BIGINT AS wider_files
    FROM counted
    JOIN (SELECT source, count(*) AS total FROM {_ARCHIVES} GROUP BY ALL) USING (source)
    GROUP BY source, column_name, usual, total
"""

CONVERTED_FIELDS = f"""
    SELECT *, if(rating IS NULL, ['rating'], []) || if(value IS NULL, ['value'], []) AS failed
    FROM (
        SELECT file_id, line_no,
            if(regexp_full_match(r, '[+-]?[0-9]+'), try_cast(r AS INT), NULL) AS rating,
            CASE
                WHEN regexp_full_match(v, '(?i)[+-]?nan') THEN 'nan'::DOUBLE
                WHEN regexp_full_match(
                    v, '(?i)[+-]?(inf|infinity|([0-9]+[.]?[0-9]*|[.][0-9]+)(e[+-]?[0-9]+)?)'
                ) THEN try_cast(v AS DOUBLE)
            END AS value
        FROM (
            SELECT *, trim(f[4], ' ' || chr(9)) AS r, trim(f[6], ' ' || chr(9)) AS v
            FROM {POSITIONAL_LINES} WHERE source = 'invoice_files' AND len(f) >= 6
        )
    )
"""

"""Shared fragments of the DuckDB statements that state what the jobs return."""


def text_of(column: str) -> str:
    """Bytes as text, as Spark shows them: valid UTF-8 decoded, other bytes as U+FFFD."""
    return (
        f"CASE WHEN {column} IS NULL THEN NULL "
        f"WHEN try(decode({column})) IS NOT NULL THEN decode({column}) "
        f"ELSE regexp_replace(CAST({column} AS VARCHAR), '\\\\x[89A-F][0-9A-F]', '�', 'g') END"
    )


# One row per topic record: copies share topic, partition and offset and are equal.
DISTINCT_RECORDS = "SELECT DISTINCT * FROM wire_records"

# Distinct records decoded to text.
DECODED = (
    "SELECT topic, \"partition\", \"offset\", \"timestamp\", "
    f"{text_of('key')} AS eventType, {text_of('value')} AS product FROM ({DISTINCT_RECORDS})"
)

KNOWN_TYPES = "('PRODUCT_VIEWED', 'PRODUCT_ADDED_TO_CART', 'PRODUCT_PURCHASED')"

METRIC_CASE = (
    "CASE eventType WHEN 'PRODUCT_VIEWED' THEN 'viewed' "
    "WHEN 'PRODUCT_ADDED_TO_CART' THEN 'cart' WHEN 'PRODUCT_PURCHASED' THEN 'purchased' END"
)

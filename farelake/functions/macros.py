"""SQL macros: functions that take and return SQL expression strings.

Using strings lets the same definition work in ``selectExpr``, ``F.expr`` and views stored in the catalog.
"""

NUMERIC_TYPE = "decimal(38,9)"

# Taximeter payment codes and their published descriptions.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
CARD, CASH = 1, 2


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
    )


def cast_integer(value: str) -> str:
    """Cast to bigint, rounding half away from zero. A plain cast truncates 2.5 to 2 and rejects the string ``1.0``."""
    return f"CAST(CAST({value} AS decimal(20,0)) AS bigint)"


def cast_numeric(value: str) -> str:
    """Cast to a decimal with scale 9. Spark's ``numeric`` defaults to scale 0."""
    return f"CAST({value} AS {NUMERIC_TYPE})"


def cast_timestamp(value: str) -> str:
    """Cast to ``timestamp_ntz``, which is independent of the session time zone."""
    return f"CAST({value} AS timestamp_ntz)"


def convert(value: str, from_type: str, to_type: str) -> str:
    """Cast ``value`` to ``to_type``, skipping the cast when the types match to preserve predicate pushdown."""
    if from_type == to_type:
        return value
    casts = {
        "bigint": cast_integer,
        NUMERIC_TYPE: cast_numeric,
        "timestamp_ntz": cast_timestamp,
    }
    return casts[to_type](value) if to_type in casts else f"CAST({value} AS {to_type})"


def surrogate_key(*fields: str) -> str:
    """Build the MD5 hex digest of the fields cast to strings and joined by ``-``, treating nulls as empty."""
    string_exprs = ", ".join(
        f"coalesce(CAST({field} AS string), '')" for field in fields
    )
    return f"md5(concat_ws('-', {string_exprs}))"


def trip_key(vendor: str, pickup: str) -> str:
    """Build a trip's surrogate key. It is not unique: a vendor can start two trips in the same second."""
    return surrogate_key(vendor, f"concat(CAST({pickup} AS string), '+00')")


def payment_type_description(code: str) -> str:
    """Map a payment code to its description, or null for an unrecognized code."""
    branches = " ".join(
        f"WHEN {number} THEN {literal(text)}" for number, text in PAYMENT_TYPES.items()
    )
    return f"CASE {code} {branches} END"

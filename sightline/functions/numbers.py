"""SQL expressions for formatting, parsing and validating finite numbers."""

import math

INFINITY = "double('Infinity')"
NAN = "double('NaN')"

# Matches an ASCII decimal such as -1, +2., .5 or 3E2, with optional surrounding spaces, or a blank string.
_DECIMAL_OR_BLANK_PATTERN = (
    r" *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+)?"
)


def literal(value: float) -> str:
    """Format a finite number as a DOUBLE literal. Spark would parse a bare ``0.5`` as DECIMAL."""
    if not math.isfinite(value):
        raise ValueError(f"Expected a finite number, got {value!r}.")
    return f"{float(value)!r}D"


def finite(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({value}) < {INFINITY}, {value}, NULL)"


def filled(*values: str) -> str:
    """Test whether all values are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def are_decimals(*texts: str) -> str:
    """Test whether all strings are decimals or blank, using a single regex match."""
    pattern = rf"\A(?:{_DECIMAL_OR_BLANK_PATTERN},){{{len(texts) - 1}}}{_DECIMAL_OR_BLANK_PATTERN}\z"
    return f"(concat_ws(',', {', '.join(texts)}) RLIKE r'{pattern}')"


def parse_decimal(text: str) -> str:
    """Parse a string as a double: null if blank, and NaN (flagged by ``is_invalid_number``) if malformed.

    A plain cast would accept ``NaN``, ``2.5d`` and hexadecimal floats.
    """
    return f"IF({are_decimals(text)}, try_cast({text} AS DOUBLE), {NAN})"


def is_invalid_number(parsed: str) -> str:
    """Test whether ``parse_decimal`` hit malformed input or overflowed. Spark orders NaN above infinity."""
    return f"abs({parsed}) >= {INFINITY}"


def first_matching_label(conditions_by_label: dict[str, str]) -> str:
    """Return the first label whose condition is true, or null if none match."""
    return (
        "CASE "
        + " ".join(
            f"WHEN {condition} THEN '{label}'"
            for label, condition in conditions_by_label.items()
        )
        + " END"
    )


def checksum(columns: list[str]) -> str:
    """Aggregate the columns into a checksum that depends on every value but not on row order."""
    hash_inputs = ", ".join(f"{column} IS NULL, {column}" for column in columns)
    return f"sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28)))"

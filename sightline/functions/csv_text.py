"""SQL expressions for parsing a single CSV line with strict quoting.

``from_csv`` requires the schema up front and tolerates malformed quotes. Reports define their own
columns, and a line truncated inside a quoted field must be rejected.
"""

# A field is either double-quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_VALID_LINE_PATTERN = rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
_FIELD_AFTER_COMMA_PATTERN = r',("?)((?<=")(?:[^"]++|"")*+|[^",]*+)\1'


def split_fields(line: str) -> str:
    """Split a line into fields and strip their outer quotes. A null or malformed line yields an empty array."""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')"""
        f" WHEN {line} RLIKE r'{_VALID_LINE_PATTERN}'"
        f" THEN regexp_extract_all(concat(',', {line}), r'{_FIELD_AFTER_COMMA_PATTERN}', 2) ELSE array() END"
    )


def quote_field(text: str) -> str:
    """Format text as a CSV field, quoting it if it is empty or contains a quote, comma or line break."""
    return rf"""IF({text} RLIKE r'\A\z|[",\r\n]', concat('"', replace({text}, '"', '""'), '"'), {text})"""


def unescape_field(field: str) -> str:
    """Unescape doubled quotes in a field returned by ``split_fields``."""
    return f"""replace({field}, '""', '"')"""

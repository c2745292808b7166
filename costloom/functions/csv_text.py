"""SQL expressions that parse CSV lines into fields and cast the fields to their types.

Spark's CSV reader is permissive: it accepts unclosed quotes, parses ``1e3`` or `` 7`` as numbers
and matches columns across files by position. Deliveries require a stricter format, so lines are
read as text and parsed with these expressions. Each builder takes and returns SQL strings.
"""

from collections.abc import Set

from costloom.functions.values import to_sql_literal

# A field is either quoted, with inner quotes doubled, or does not start with a quote.
# The possessive quantifiers keep the match iterative, so a long field cannot overflow the stack.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'
_VALID_LINE_PATTERN = to_sql_literal(
    rf"^(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN}))*+\z"
)
_NEXT_FIELD_PATTERN = to_sql_literal(rf"\G,({_FIELD_PATTERN})")

# Accepted text format for each type.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]++",
    "double": r"[+-]?[0-9]++(\.[0-9]++)?",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN + r"T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z",
    "boolean": r"(true|false)",
}
# Ordered from narrowest to widest.
_NUMERIC_TYPES = ("int", "bigint", "double")


def fields(line: str) -> str:
    """Parse a line into an array of fields, or null if a quoted field is not properly closed.

    Empty fields, quoted or not, become null. Whitespace is not trimmed.
    """
    raw_fields = f"""CASE
        WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
        WHEN {line} RLIKE {_VALID_LINE_PATTERN} THEN regexp_extract_all(',' || {line}, {_NEXT_FIELD_PATTERN}, 1)
    END"""
    return f"""transform({raw_fields}, field -> CASE
        WHEN NOT startswith(field, '"') THEN if(field = '', NULL, field)
        WHEN field != '""' THEN replace(substring(field, 2, length(field) - 2), '""', '"')
    END)"""


def parse_header_names(header_fields: str) -> str:
    """Return a header's ``fields`` in lowercase, or an empty array if the header is malformed."""
    return f"coalesce(transform({header_fields}, name -> lower(name)), array())"


def percent_encode(text: str) -> str:
    """URL-encode text for use as a CSV field, encoding the empty string as a single ``%``.

    This is needed because fields cannot contain line breaks and empty fields are read as null.
    """
    return f"if({text} = '', '%', url_encode({text}))"


def percent_decode(value: str) -> str:
    """Reverse ``percent_encode``, leaving values that are not validly encoded unchanged."""
    return f"if({value} = '%', '', coalesce(try_url_decode({value}), {value}))"


def try_cast(value: str, type_name: str) -> str:
    """Cast a value to ``type_name``; null if it is malformed, out of range or an invalid date."""
    if type_name == "string":
        return value
    return f"CASE WHEN {_matches_type_format(value, type_name)} THEN try_cast({value} AS {type_name}) END"


def infer_narrowest_type(value: str) -> str:
    """Infer the name of the narrowest type for a non-null value, falling back to ``string``."""
    bigint_value = f"try_cast({value} AS bigint)"
    is_valid_date = f"try_cast({value} AS date) IS NOT NULL"
    # This runs for every value in a table, so check lengths first to skip most later regex matches.
    byte_length = f"octet_length({value})"
    return f"""CASE
        WHEN {_matches_type_format(value, "double")} THEN CASE
            WHEN contains({value}, '.') OR {bigint_value} IS NULL THEN 'double'
            WHEN {bigint_value} BETWEEN {-(2**31)} AND {2**31 - 1} THEN 'int'
            ELSE 'bigint'
        END
        WHEN {byte_length} = 10 AND {_matches_type_format(value, "date")} AND {is_valid_date} THEN 'date'
        WHEN {byte_length} = 20 AND {_matches_type_format(value, "timestamp")} AND {is_valid_date} THEN 'timestamp'
        WHEN {byte_length} <= 5 AND {_matches_type_format(value, "boolean")} THEN 'boolean'
        ELSE 'string'
    END"""


def find_common_type(value_types: Set[str]) -> str:
    """Return the narrowest common type of ``value_types``, falling back to ``string``."""
    if value_types and value_types <= set(_NUMERIC_TYPES):
        return max(value_types, key=_NUMERIC_TYPES.index)
    return next(iter(value_types)) if len(value_types) == 1 else "string"


def _matches_type_format(value: str, type_name: str) -> str:
    pattern = to_sql_literal(rf"^{_TYPE_PATTERNS[type_name]}\z")
    return f"{value} RLIKE {pattern}"

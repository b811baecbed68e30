"""Parsing expressions for numbers, points and timestamps.

The functions take and return SQL expression strings, so that the DataFrame operators and the
registered SQL functions share one definition.

Spark's casts are more lenient than these formats (accepting ``1d``, ``0x1p3`` or a date without a
time), so input must also match a regex. The regex costs more than the rest of parsing combined, so
a fast path skips it when cheap checks prove that the cast cannot accept an unsupported format.
"""

_NUMBER_PATTERN = r"\A\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\s*\z"
_TIMESTAMP_PATTERN = r"\A\s*(?!0000)\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?(?:\.\d+)?\s*\z"
_CANONICAL_TIMESTAMP_FORMAT = "yyyy-mm-dd hh:mm:ss"


def quoted(column: str) -> str:
    """Quote and escape a column name for use as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"


def point_text(text: str) -> str:
    """Remove all parentheses from a point string, leaving the rest unchanged."""
    return f"replace(replace({text}, '('), ')')"


def leading_fields(text: str, count: int) -> str:
    """Split into an array of up to ``count`` comma-separated fields, followed by any remainder."""
    return f"split({text}, ',', {count + 1})"


def to_double(text: str) -> str:
    """Parse a string to the nearest double, or null if malformed. ``4e999`` yields infinity."""
    # ':' follows '9' in ASCII. Excluding a leading zero rules out hexadecimal literals.
    starts_with_digit = (
        f"{text} >= '1' AND {text} < ':' OR {text} >= '-1' AND {text} < '-:'"
    )
    fast_path = f"({starts_with_digit}) AND {_ends_with_digit(text)}"
    return f"if({fast_path} OR {text} RLIKE r'{_NUMBER_PATTERN}', try_cast({text} AS DOUBLE), NULL)"


def to_timestamp_ntz(text: str) -> str:
    """Parse a string to a ``TIMESTAMP_NTZ`` truncated to whole seconds, or null if malformed."""
    separators_ok = " AND ".join(
        f"substr({text}, {pos}, 1) = '{char}'"
        for pos, char in enumerate(_CANONICAL_TIMESTAMP_FORMAT, start=1)
        if not char.isalpha()
    )
    length_ok = f"octet_length({text}) = {len(_CANONICAL_TIMESTAMP_FORMAT)}"
    fast_path = f"{length_ok} AND {text} >= '0001' AND {separators_ok} AND {_ends_with_digit(text)}"
    return (
        f"try_cast(CASE WHEN {fast_path} THEN {text} "
        f"WHEN {text} RLIKE r'{_TIMESTAMP_PATTERN}' THEN substring_index({text}, '.', 1) END AS TIMESTAMP_NTZ)"
    )


def all_finite(*values: str) -> str:
    """Check that all values are finite. Spark orders NaN above infinity, so ``<`` rejects both."""
    return " AND ".join(f"abs({value}) < double('Infinity')" for value in values)


def _ends_with_digit(text: str) -> str:
    return f"contains('0123456789', substr({text}, -1))"

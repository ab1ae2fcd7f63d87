"""Field-level parsing expressions for comma-separated edge and rank lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed two-field line: a first field without commas, a comma, a
# non-empty second field without commas, then only commas.  ``\z`` is the true
# end of input (``$`` would also match before a final line terminator).
TWO_FIELD_PATTERN = "^[^,]*,[^,]+,*\\z"

# Characters of code U+0020 or below around a numeric field are ignored.
_EDGE_CONTROL = "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z"
_SIGNED_DIGITS = "^[+-]?[0-9]+\\z"


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip_control(field: Column | str) -> Column:
    """Drop leading and trailing characters of code U+0020 or below."""
    return F.regexp_replace(_c(field), _EDGE_CONTROL, "")


def is_two_field_line(line: Column | str) -> Column:
    return _c(line).rlike(TWO_FIELD_PATTERN)


def has_second_field(line: Column | str) -> Column:
    """Whether a comma is left once the commas at the line's end are removed."""
    return F.regexp_replace(_c(line), ",+\\z", "").contains(",")


def field(line: Column | str, index: int, sep: str = ",") -> Column:
    """The ``index``-th (0-based) field of ``line``; null when absent."""
    return F.get(F.split(_c(line), sep, -1), index)


def parse_long(field_col: Column | str) -> Column:
    """Signed 64-bit value of a field that is an optional sign and ASCII
    digits once control characters around it are stripped; null otherwise
    (including out-of-range values)."""
    stripped = strip_control(field_col)
    return F.when(stripped.rlike(_SIGNED_DIGITS), stripped.try_cast("bigint"))


def require(ok: Column, message: Column) -> Column:
    """A filter condition that is true where ``ok`` holds and raises
    ``message`` at run time where it does not."""
    return F.when(ok, F.lit(True)).otherwise(F.raise_error(message))

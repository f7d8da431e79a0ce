"""Text parsing expressions for the raw listening-log, catalogue and alias lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field: an optional sign followed by ASCII digits, nothing else. Patterns end
# with \z, not $, because $ also matches before a final line terminator such as "\r".
INT_TEXT = r"^[+-]?[0-9]+\z"


def is_int_text(c: Column) -> Column:
    """True when ``c`` is an optional + or - followed by ASCII digits only."""
    return c.rlike(INT_TEXT)


def int32_field(c: Column) -> Column:
    """``c`` as a 32-bit int, or NULL when it is not integer text or does not fit.

    The digit pattern runs first because ``try_cast`` alone accepts surrounding
    white space, which the raw formats do not allow.
    """
    return F.when(is_int_text(c), c.try_cast("int"))


def strip_control_ends(c: Column) -> Column:
    """Remove leading and trailing characters at or below U+0020 (space and controls).

    Other white space, such as the no-break space, is kept.
    """
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+\z", "")


def strip_trailing(c: Column, char: str) -> Column:
    """Remove every trailing occurrence of one literal character."""
    return F.regexp_replace(c, "[" + char + "]+\\z", "")

"""Field-level validation and parsing expressions.

All checks are built-in Spark expressions (regular expressions, ``try_cast``,
array functions), so they stay inside whole-stage code generation and never call
Python per row.  Patterns use ``\\A`` and ``\\z`` rather than ``^`` and ``$`` so a
stray line terminator inside a field can never satisfy them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits; the 32-bit range is checked by try_cast.
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"

# A decimal number token: optional sign, digits with an optional point and
# fraction (or a point and digits), then an optional exponent.
DECIMAL_NUMBER = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters the JVM's String.trim removes from both ends: code points up to U+0020.
CONTROL_OR_SPACE = "".join(chr(c) for c in range(0x21))

# Name padding removed from catalog names: space, tab and no-break space.
NAME_PADDING = " \t\u00a0"


def int32_or_null(field: Column) -> Column:
    """The field as INT when it is an optional sign and ASCII digits in 32-bit range, else NULL."""
    return F.when(field.rlike(SIGNED_DIGITS), field.try_cast("int"))


def int32_problem(field: Column, name: str) -> Column:
    """A short reason why ``field`` is not a 32-bit integer, or NULL when it is one."""
    return (
        F.when(field.isNull() | (field == ""), F.lit(f"{name} is missing"))
        .when(~field.rlike(SIGNED_DIGITS), F.lit(f"{name} is not a signed decimal integer"))
        .when(field.try_cast("int").isNull(), F.lit(f"{name} is outside the 32-bit range"))
    )


def strip_trailing_spaces(line: Column) -> Column:
    """Remove trailing U+0020 characters only (tabs and no-break spaces stay).

    Spark's one-argument ``rtrim`` trims exactly the space character.
    """
    return F.rtrim(line)


def jvm_trim(text: Column) -> Column:
    """Strip leading and trailing characters with code point up to U+0020."""
    return F.trim(text, F.lit(CONTROL_OR_SPACE))


def strip_name_padding(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and U+00A0 from a name."""
    return F.trim(text, F.lit(NAME_PADDING))


def clean_tokens(line: Column) -> Column:
    """Split at single spaces, trim each piece as the JVM does, and drop empty pieces.

    Returns ARRAY<STRING>; a tab inside a piece stays in its token.
    """
    pieces = F.split(line, " ", -1)
    return F.filter(F.transform(pieces, jvm_trim), lambda t: t != "")


def split_tab_fields(line: Column) -> Column:
    """Split at tabs and drop trailing empty fields, as a JVM ``split`` does.

    ``""`` and ``"\\t"`` both give an empty array; ``"1\\t\\t"`` gives ``["1"]``.
    """
    trimmed = F.regexp_replace(line, r"\t+\z", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, "\t", -1)
    )

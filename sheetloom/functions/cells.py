"""Column expressions over decoded cells.

A cell is a struct ``<kind, text, raw>`` from the workbook scan (see
``sheetloom.sources.workbooks``).  Every function here returns a Spark
``Column`` built from built-in functions, so the per-cell work stays inside
whole-stage code generation.  A missing cell (beyond the end of its row) is a
null struct and behaves as a blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLANK = "blank"
NUMBER = "number"
STRING = "string"
BOOLEAN = "boolean"
DATETIME = "datetime"
ERROR = "error"

# Texts that the spreadsheet reader treats as missing by default: the empty
# string and eighteen markers.  Matching is exact (case-sensitive, untrimmed).
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Whole-number text, and decimal text with an optional exponent.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# 2^63: doubles at or beyond this magnitude do not fit a 64-bit integer.
INT64_LIMIT = 9.223372036854775808e18

# ASCII white space removed before numeric conversion.
ASCII_SPACE = " \t\n\r\f\u000b"


def cell_at(cells: Column | str, col_idx: int | Column) -> Column:
    """The cell at a 0-based column position, null beyond the row's end."""
    cells = F.col(cells) if isinstance(cells, str) else cells
    return F.get(cells, col_idx)


def kind(cell: Column) -> Column:
    """Cell kind, with a missing cell counted as blank."""
    return F.coalesce(cell["kind"], F.lit(BLANK))


def text(cell: Column) -> Column:
    """Cell text as decoded (null for blanks)."""
    return cell["text"]


def is_marker(value: Column) -> Column:
    """True when a text is one of the missing-value markers."""
    return F.coalesce(value.isin(*MISSING_MARKERS), F.lit(False))


def is_missing(cell: Column) -> Column:
    """True for blanks, absent cells, error cells and marker texts."""
    k = kind(cell)
    return (k == BLANK) | (k == ERROR) | cell["text"].isNull() | is_marker(cell["text"])


def marker_text(cell: Column) -> Column:
    """The cell's text, or null when it is missing (blank, error, marker)."""
    return F.when(~is_missing(cell), cell["text"])


def ascii_trim(value: Column) -> Column:
    """Text without leading or trailing ASCII white space."""
    return F.trim(value, F.lit(ASCII_SPACE))


def _decimal_to_int(trimmed: Column) -> Column:
    as_double = trimmed.try_cast("double")
    return F.when(F.abs(as_double) < F.lit(INT64_LIMIT), as_double.cast("bigint"))


def int_value(cell: Column) -> Column:
    """64-bit integer of a cell, truncated toward zero; null when it is bad.

    Whole-number text converts exactly within the 64-bit range; other decimal
    text (with optional exponent) converts through a double whose magnitude
    must stay below 2^63.  Booleans give 1 or 0.  Blanks, errors, markers and
    any other text are bad.
    """
    trimmed = ascii_trim(cell["text"])
    k = kind(cell)
    usable = (k != BLANK) & (k != ERROR) & ~is_marker(cell["text"])
    exact = F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))
    via_double = F.when(trimmed.rlike(DECIMAL_PATTERN), _decimal_to_int(trimmed))
    return F.when(usable, F.coalesce(exact, via_double))


def typed_code(cell: Column) -> Column:
    """Value a text target column receives from a cell.

    Null when missing; booleans become TRUE or FALSE; every other cell gives
    its text unchanged (numbers their stored text, dates ISO 8601 text).
    """
    return F.when(is_missing(cell), F.lit(None).cast("string")).when(
        kind(cell) == BOOLEAN, F.when(cell["text"] == "1", F.lit("TRUE")).otherwise(F.lit("FALSE"))
    ).otherwise(cell["text"])


def typed_rate(cell: Column, data_type: str | T.DataType = "double") -> Column:
    """Value a double or decimal target column receives from a cell.

    Number cells give their number whatever their display format (a date
    shown as a date still gives its serial); text that is a decimal number
    after trimming gives its value; everything else is null.
    """
    k = kind(cell)
    trimmed = ascii_trim(cell["text"])
    return (
        F.when(k == NUMBER, cell["text"].try_cast(data_type))
        .when(k == DATETIME, F.coalesce(cell["raw"], cell["text"]).try_cast(data_type))
        .when((k == STRING) & trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast(data_type))
    )


def typed_bool(cell: Column) -> Column:
    """Value a boolean target column receives: boolean cells only."""
    return F.when(kind(cell) == BOOLEAN, cell["text"] == "1")


def typed_timestamp(cell: Column) -> Column:
    """Value a timestamp target column receives: date cells only."""
    return F.when(kind(cell) == DATETIME, F.to_timestamp_ntz(cell["text"]))


def is_whole_number(cell: Column) -> Column:
    """Number cell, or integer text, that fits a 64-bit integer exactly."""
    k = kind(cell)
    as_double = cell["text"].try_cast("double")
    # Near 2^63 a double cannot tell; digits alone are tried as they are first.
    within = cell["text"].rlike(INTEGER_PATTERN) & cell["text"].try_cast("bigint").isNotNull()
    whole = (as_double == F.floor(as_double)) & (F.abs(as_double) < F.lit(INT64_LIMIT))
    number_ok = (k == NUMBER) & (F.coalesce(within, F.lit(False)) | whole)
    text_ok = (k == STRING) & cell["text"].rlike(INTEGER_PATTERN) & cell["text"].try_cast("bigint").isNotNull()
    return F.coalesce(number_ok | text_ok, F.lit(False))


def is_decimal_number(cell: Column) -> Column:
    """Number cell, or text that is a decimal number after trimming."""
    k = kind(cell)
    return F.coalesce((k == NUMBER) | ((k == STRING) & ascii_trim(cell["text"]).rlike(DECIMAL_PATTERN)), F.lit(False))

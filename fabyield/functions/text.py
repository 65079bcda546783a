"""Column expressions for the landed text: tokens, readings, labels and times.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spellings of a missing reading in a sensor matrix export.
MISSING_TOKENS = ("NaN", "nan", "NA", "N/A", "NULL", "null", "None")

# Field separators of both text formats: space, tab and carriage return.
SEPARATORS = " \t\r"
TOKEN_PATTERN = r"[^ \t\r]+"

# A decimal reading such as 0, -524.8, 0.0162, .5 or 1e-3.
NUMBER_PATTERN = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
# An integer literal without decimal point or exponent.
INTEGER_PATTERN = r"[+-]?[0-9]+"

# Day-first test time of the label log, e.g. 05/07/2021 04:58:00.
TIME_FORMAT = "dd/MM/yyyy HH:mm:ss"
QUOTED_TIME_PATTERN = r'"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}"'
MONTH_FORMAT = "yyyy-MM"


def is_unit_line(line: Column) -> Column:
    """True when the line holds at least one character other than a separator."""
    return line.rlike(r"[^ \t\r]")


def tokens(line: Column) -> Column:
    """Maximal runs of non-separator characters, in line order (for a unit line)."""
    return F.split(F.btrim(line, F.lit(SEPARATORS)), r"[ \t\r]+")


def is_missing_token(token: Column) -> Column:
    return token.isin(*MISSING_TOKENS)


def is_number_token(token: Column) -> Column:
    return token.rlike("^" + NUMBER_PATTERN + "$")


def is_integer_token(token: Column) -> Column:
    return token.rlike("^" + INTEGER_PATTERN + "$")


def padded(values: Column, width: int | Column) -> Column:
    """The first ``width`` values; positions past a short line are NULL.

    One NULL pad keeps the generated code small, where one expression per
    position would overflow the JVM's method size limit for a matrix hundreds
    of columns wide. Most lines have the right width and are taken as they are.
    """
    width = F.lit(width)
    pad = F.array_repeat(F.lit(None).cast("double"), F.greatest(width - F.size(values), F.lit(0)))
    return F.when(F.size(values) == width, values).otherwise(F.slice(F.concat(values, pad), F.lit(1), width))


def first_and_rest(line: Column) -> Column:
    """The first token of a unit line and, if there is more, the rest of it, trimmed but still quoted."""
    return F.split(F.btrim(line, F.lit(SEPARATORS)), r"[ \t\r]+", 2)


def unquoted(rest: Column) -> Column:
    """Text without the double quotes around it."""
    return F.regexp_replace(rest, r'(?s)^"(.*)"$', "$1")


_TIME_PATTERN = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_time(text: Column) -> Column:
    """Day-first ``dd/MM/yyyy HH:mm:ss`` text to a timestamp without zone.

    NULL when the text does not follow the pattern or names an impossible
    date. The parts are read with fixed positions, so no session time zone
    and no format guessing is involved.
    """
    places = ((1, 2), (4, 2), (7, 4), (12, 2), (15, 2), (18, 2))
    day, month, year, hour, minute, second = [F.substring(text, start, n).try_cast("int") for start, n in places]
    return F.when(
        # A minute has no second 60, which the constructor would carry into the next one.
        text.rlike(_TIME_PATTERN) & (second < 60),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second.cast("decimal(8,6)")),
    )


def parse_time_strict(text: Column) -> Column:
    """As ``parse_time`` but fails the job on text that is not a valid time."""
    ts = parse_time(text)
    return F.when(
        text.isNotNull() & ts.isNull(),
        F.raise_error(F.concat(F.lit("unreadable test time: "), text)),
    ).otherwise(ts).cast("timestamp_ntz")


def month_label(ts: Column) -> Column:
    """Calendar month of a timestamp as yyyy-MM text."""
    return F.date_format(ts, MONTH_FORMAT)


def normalized_line(line: Column) -> Column:
    """A line with trailing CRs removed and separator runs collapsed to one space."""
    return F.regexp_replace(F.regexp_replace(line, r"\r+$", ""), r"[ \t\r]+", " ")

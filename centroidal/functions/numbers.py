"""Validation and parsing of landed text lines, as built-in column expressions.

A landed line holds ten tab-separated decimal numbers in file order
(``X1 .. Y2``); fields after the tenth are ignored. A field is a number when,
after removing leading and trailing ASCII spaces, it has the plain decimal
form below and its correctly rounded double value is finite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from centroidal.schema import FILE_ORDER

# Accepted number form: optional sign, digits with an optional fraction or a
# bare fraction, optional exponent. ASCII digits and a literal point only.
NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMBER_FORM = r"^" + NUMBER + r"\z"


def line_form(count: int) -> str:
    """One regex for a whole line whose first ``count`` tab-separated fields
    are numbers with optional ASCII spaces around them; later fields are free.
    Equivalent to splitting on tabs, trimming spaces and testing each field,
    but a single pass over the line."""
    field = r" *" + NUMBER + r" *"
    return r"^" + field + (r"\t" + field) * (count - 1) + r"(\t[\s\S]*)?\z"


MAYBE_HUGE = r"[eE]|[0-9]{300}"

BLANK_FORM = r"^[ \t]*\z"

# Reasons a line cannot become a record, in the order they are tested.
REASONS = ["blank", "too_few_fields", "bad_number", "not_finite"]

FIELD_SEPARATOR = "\t"


def fields(value: Column | str) -> Column:
    """All tab-separated fields of a line, trailing empty fields kept."""
    return F.split(F.col(value) if isinstance(value, str) else value, FIELD_SEPARATOR, -1)


def field_text(parts: Column, i: int) -> Column:
    """Field ``i`` trimmed of ASCII spaces; null when the line is shorter."""
    return F.trim(F.get(parts, i))



def is_finite(x: Column) -> Column:
    """True for a non-null finite double (NaN compares above infinity in Spark)."""
    return F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False))


def line_texts(value: Column | str, count: int = len(FILE_ORDER)) -> list[Column]:
    """The first ``count`` fields of a line, trimmed (null past the end)."""
    parts = fields(value)
    return [field_text(parts, i) for i in range(count)]


def parsed_fields(value: Column | str, count: int = len(FILE_ORDER)) -> list[Column]:
    """The first ``count`` fields as doubles; meaningful for valid lines only."""
    return [t.try_cast("double") for t in line_texts(value, count)]


def invalid_reason(value: Column | str, count: int = len(FILE_ORDER)) -> Column:
    """First reason that makes a line invalid, or null for a valid line.

    blank (empty or only spaces and tabs), too_few_fields, bad_number (a
    field not in number form), not_finite (a number whose double overflows).
    """
    v = F.col(value) if isinstance(value, str) else value
    all_finite = F.lit(True)
    for x in parsed_fields(v, count):
        all_finite = all_finite & is_finite(x)
    return (
        F.when(v.rlike(BLANK_FORM), F.lit("blank"))
        .when(F.size(fields(v)) < count, F.lit("too_few_fields"))
        .when(~v.rlike(line_form(count)), F.lit("bad_number"))
        # Only an exponent or very many digits can make a number overflow.
        .when(v.rlike(MAYBE_HUGE) & ~all_finite, F.lit("not_finite"))
    )


def number_or_null(text: Column) -> Column:
    """A trimmed field as a finite double, or null if it is missing or no number."""
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER_FORM) & is_finite(number), number)


def normalize_zero(x: Column) -> Column:
    """Map -0.0 to 0.0 so equal numbers compare and print alike."""
    return F.when(x == 0, F.lit(0.0)).otherwise(x)

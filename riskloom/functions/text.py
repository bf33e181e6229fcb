"""Cleaning and formatting of text."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    signum,
    when,
)

# The members of a regular-expression class: Unicode white space and the ASCII separators.
WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1C-\x1F"


def is_blank(text: Column) -> Column:
    """True for null, empty and white-space-only text."""
    return text.isNull() | ~text.rlike(f"[^{WHITESPACE_CHARS}]")


def strip(text: Column) -> Column:
    """Trim Unicode white space; ``trim`` only knows the ASCII space."""
    # The look-behind tries each run of spaces once, which keeps long runs linear.
    return regexp_replace(
        text,
        rf"\A[{WHITESPACE_CHARS}]++|(?<![{WHITESPACE_CHARS}])[{WHITESPACE_CHARS}]++\z",
        "",
    )


def tidy_lines(text: Column) -> Column:
    """The trimmed, non-empty lines of a text, in order; none for null."""
    # A dot stops at all line breaks but these five, and is several times faster than a class of them all.
    uniform = regexp_replace(coalesce(text, lit("")), "[\x0b\x0c\x1c\x1d\x1e]", "\n")
    return regexp_extract_all(
        uniform, lit(f"[^{WHITESPACE_CHARS}](?:.*[^{WHITESPACE_CHARS}])?"), 0
    )


def format_fixed_point(number: Column | str, decimals: int) -> Column:
    """A double with exactly this many decimals, rounded from its binary value, in any locale."""
    number = col(number) if isinstance(number, str) else number
    # Java takes the double nearest half of the last place for an exact tie, so that one is rounded here.
    half = 5 / 10 ** (decimals + 1)
    untied = when(
        F.abs(number) == half, signum(number) * round(half, decimals)
    ).otherwise(number)
    return call_function("format_number", untied, lit("0." + "0" * decimals))


def text_or_default(value: Column | str, default: str) -> Column:
    """A value as text, or ``default`` for null."""
    return coalesce(call_function("string", value), lit(default))


def format_boolean(condition: Column | str) -> Column:
    return call_function("if", condition, lit("True"), lit("False"))


def fill_template(template: str, **fields: Column) -> Column:
    """Fill the ``{name}`` places of a template with text columns; inserted text is never interpreted."""
    pieces = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            pieces.append(lit(literal))
        if name is not None:
            pieces.append(fields[name])
    return concat(*pieces)

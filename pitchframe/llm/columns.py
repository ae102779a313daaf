"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words are delimited by ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_valid_utf8(text: Column | str) -> Column:
    """Make text safe to decode in Python by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(null_to_empty(text))


def words(text: Column | str) -> Column:
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(words(text)).cast("bigint")


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it.

    A column alias doesn't guarantee this, because the optimiser may inline it into filters and lambdas.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]

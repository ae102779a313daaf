"""Text cleaning and comparison. Name comparisons are case- and accent-insensitive."""

import re
import unicodedata
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.schema import Field, FieldKind, Layout

NAME_COLLATION = "UNICODE_CI_AI"

# Code point ranges of the Latin, Greek and Cyrillic blocks that contain precomposed accented letters.
ACCENTED_BLOCKS = (range(0x00C0, 0x0530), range(0x1E00, 0x2000))


def collate_name(text: Column | str) -> Column:
    """Apply a case- and accent-insensitive collation for comparing, grouping and sorting."""
    return F.collate(text, NAME_COLLATION)


def matches_names(**names: str) -> Column:
    """Check whether every named column equals its given value, ignoring case and accents."""
    condition = F.lit(True)
    for column, name in names.items():
        condition &= collate_name(column) == F.lit(name)
    return condition


def collate_field(field: Field, column: str | None = None) -> Column:
    """Return a field's column for key comparison, collated if it is text. ``column`` defaults to the field name."""
    column = column or field.name
    return collate_name(column) if field.kind is FieldKind.TEXT else F.col(column)


def collate_key(layout: Layout, key_columns: Iterable[str]) -> list[Column]:
    return [collate_field(layout[name]) for name in key_columns]


def blank_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def normalise_choice(text: Column | str, choices: Sequence[str]) -> Column:
    """Return the choice that matches the text case-insensitively, or null if none does."""
    lowered = F.lower(text)
    return F.coalesce(
        *(F.when(lowered == choice.lower(), choice) for choice in choices)
    )


def contains_sql(text: str, search: str) -> str:
    """Build a SQL predicate for whether the expression ``text`` contains ``search``, ignoring case and accents.

    In ``search``, ``_`` and ``%`` are LIKE wildcards; all other characters, including backslash, are literal.
    Spark's LIKE doesn't support accent-insensitive collations, so both sides are case- and accent-folded.
    """
    pattern = rf"replace({_fold_sql(search)}, '\\', '\\\\')"
    return f"{_fold_sql(text)} LIKE concat('%', {pattern}, '%')"


def _fold_sql(text: str) -> str:
    base_letters = _build_base_letter_map()
    translated = f"translate(lower({text}), '{''.join(base_letters)}', '{''.join(base_letters.values())}')"
    return rf"regexp_replace({translated}, r'\p{{Mn}}', '')"


@cache
def _build_base_letter_map() -> dict[str, str]:
    """Map lowercase letters to base letters by Unicode decomposition, or by Unicode name for stroked letters."""
    base_letters = {}
    for letter in (
        chr(code_point) for block in ACCENTED_BLOCKS for code_point in block
    ):
        base = unicodedata.normalize("NFD", letter)[0]
        if stroke_match := re.fullmatch(
            r"LATIN SMALL LETTER (\w) WITH STROKE", unicodedata.name(base, "")
        ):
            base = stroke_match[1]
        base = base.casefold()
        if letter.islower() and len(base) == 1 and base != letter:
            base_letters[letter] = base
    return base_letters

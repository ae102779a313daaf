"""Strict CSV line parsing.

A field must either contain no quotes or be fully quoted, with embedded quotes doubled. ``from_csv`` tolerates
malformed quoting, but audits need to report it, so lines are validated with a regex instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings that are parsed as null.
NULL_TOKENS = ("", "NULL", "null", "None", "none", "NA", "N/A")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_UNQUOTED_FIELD = r'[^",]*+'
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_LINE = rf"^{_FIELD}(?:,{_FIELD})*+\z"
_FIELD_CONTENT = rf'"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?+,'


def strip_carriage_return(line: str) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.expr(
        rf"if(endswith({line}, '\r'), substr({line}, 1, length({line}) - 1), {line})"
    )


def split_fields(line: str) -> Column:
    """Split a line into fields without unescaping quotes. Return null for malformed quoting or invalid UTF-8."""
    return F.expr(f"""
        CASE WHEN NOT is_valid_utf8({line}) THEN NULL
             WHEN NOT contains({line}, '"') THEN split({line}, ',')
             WHEN {line} RLIKE r'{_LINE}'
             THEN regexp_extract_all(concat({line}, ','), r'{_FIELD_CONTENT}') END""")


def parse_header(line: str) -> Column:
    """Return trimmed, lowercase column names, or an empty array if the header is empty or malformed."""

    def normalise_name(name: Column) -> Column:
        return F.lower(F.trim(F.replace(name, F.lit('""'), F.lit('"'))))

    return F.coalesce(
        F.when(F.col(line) != "", F.transform(split_fields(line), normalise_name)),
        F.array(),
    )


def extract_fields(fields: str, indexes: str, trim: bool = False) -> Column:
    """Extract and unescape the fields at the given zero-based indexes. Missing fields and null tokens become null."""
    value_sql = f"""replace(get({fields}, index), '""', '"')"""
    values_sql = (
        f"transform({indexes}, index -> {f'trim({value_sql})' if trim else value_sql})"
    )
    return F.expr(
        f"transform({values_sql}, text -> CASE WHEN text NOT IN {NULL_TOKENS} THEN text END)"
    )

"""Strict parsing of raw strings into typed values.

Spark's casts are lenient: they accept ``3f`` as a number, ``yes`` as true and ``2019`` as a date. These
parsers therefore validate the format before casting. Each takes the name of a string column and returns
null for invalid input, regardless of ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchframe.functions.text import normalise_choice
from pitchframe.schema import Field, FieldKind

_INTEGER = r"^[+-]?\d++\z"
_NUMBER = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"^{_YEAR}-\d\d?-\d\d?\z"
_MONTH_NAME_DATE = rf"^[A-Za-z]{{3}} \d\d?, {_YEAR}\z"
_YEAR_FIRST_DATE = rf"^{_YEAR}/\d\d?/\d\d?\z"
_MONTH_FIRST_DATE = rf"^(\d\d?)/(\d\d?)/({_YEAR})\z"
_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"


def is_number(column: str) -> Column:
    """Check whether the value consists of ASCII digits with an optional sign, decimal point and exponent."""
    return F.col(column).rlike(_NUMBER)


def is_whole_number(column: str) -> Column:
    """Check whether the value is an integer of any magnitude, such as ``7``, ``7.0`` or ``1e3``."""
    return F.expr(
        f"{column} RLIKE r'{_INTEGER}' OR ({column} RLIKE r'{_NUMBER}' AND {_is_integral_sql(column)})"
    )


def to_integer(column: str, sql_type: str) -> Column:
    """Parse an integer within the range of ``sql_type``."""
    # Uncommon formats are parsed in a lambda, which bypasses Spark codegen. Inlining them for every
    # column makes the generated method too large to JIT-compile, which halves load throughput.
    exact_cast = f"CASE WHEN {_is_integral_sql('number')} THEN {_decimal_cast_sql('number', 'decimal(20,0)')} END"
    return F.expr(
        f"""
        CASE WHEN {column} RLIKE r'{_INTEGER}' THEN try_cast({column} AS {sql_type})
             WHEN {column} RLIKE r'{_NUMBER}'
             THEN try_cast(transform(array({column}), number -> {exact_cast})[0] AS {sql_type}) END"""
    )


def to_decimal(column: str, sql_type: str) -> Column:
    """Parse a decimal, rounding half away from zero. Return null if the rounded value overflows ``sql_type``."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_NUMBER}' THEN {_decimal_cast_sql(column, sql_type)} END"
    )


def to_date(column: str) -> Column:
    """Parse a valid calendar date formatted like ``2019-03-04`` or ``2019-3-4``."""
    return F.expr(
        f"CASE WHEN {column} RLIKE r'{_ISO_DATE}' THEN try_cast({column} AS date) END"
    )


def to_month_name_date(column: str) -> Column:
    """Parse a valid calendar date formatted like ``Mar 4, 2019``. The month name is case-insensitive."""
    year = f"substr({column}, -4)"
    month = f"find_in_set(lower(substr({column}, 1, 3)), '{_MONTHS}')"
    day = f"substr({column}, 5, length({column}) - 10)"
    return F.expr(f"""
        CASE WHEN {column} RLIKE r'{_MONTH_NAME_DATE}'
             THEN try_cast(concat({year}, '-', {month}, '-', {day}) AS date) END""")


def to_any_date(column: str) -> Column:
    """Parse a date formatted like ``2019-03-04``, ``Mar 4, 2019``, ``2019/3/4`` or ``3/4/2019`` (month first)."""
    slash_date_as_iso = F.expr(f"""
        CASE WHEN {column} RLIKE r'{_YEAR_FIRST_DATE}' THEN replace({column}, '/', '-')
             WHEN {column} RLIKE r'{_MONTH_FIRST_DATE}'
             THEN regexp_replace({column}, r'{_MONTH_FIRST_DATE}', '$3-$1-$2') END""")
    return F.coalesce(
        to_date(column), to_month_name_date(column), slash_date_as_iso.try_cast("date")
    )


def to_bool(column: str) -> Column:
    """Parse ``0``, ``1``, ``true`` or ``false`` as a boolean, ignoring case."""
    return F.expr(f"""
        CASE WHEN lower({column}) IN ('1', 'true') THEN true
             WHEN lower({column}) IN ('0', 'false') THEN false END""")


def to_declared_type(column: str, field: Field) -> Column:
    """Parse a string column as the type declared by ``field``."""
    match field.kind:
        case FieldKind.INTEGER:
            return to_integer(column, field.sql_type)
        case FieldKind.DECIMAL:
            return to_decimal(column, field.sql_type)
        case FieldKind.DATE:
            return to_date(column)
        case FieldKind.WORDED_DATE:
            return to_month_name_date(column)
        case FieldKind.BOOL:
            return to_bool(column)
        case FieldKind.CHOICE:
            return normalise_choice(column, field.choices)
        case FieldKind.TEXT:
            return F.when(F.length(column) <= field.max_length, F.col(column))


def _is_integral_sql(number: str) -> str:
    """Build SQL that checks for an integer without rounding: no non-zero digit may follow the scaled decimal point."""
    mantissa = rf"regexp_extract({number}, r'[\d.]+', 0)"
    last_nonzero_position = f"length(trim(TRAILING '0' FROM replace({mantissa}, '.')))"
    exponent = f"coalesce(try_cast(regexp_extract({number}, '[eE](.+)') AS double), 0)"
    point_position = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    return f"{last_nonzero_position} <= greatest({point_position}, 0)"


def _decimal_cast_sql(number: str, sql_type: str) -> str:
    """Build a SQL decimal cast that guards against extreme exponents, which a direct cast would expand in full."""
    magnitude = f"abs(try_cast({number} AS double))"
    return f"try_cast(CASE WHEN {magnitude} < 1e-38 THEN '0' WHEN {magnitude} < 1e38 THEN {number} END AS {sql_type})"

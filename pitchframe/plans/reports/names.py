"""Case- and accent-insensitive name lookups for leagues, players and coaches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchframe.functions.name_keys import NAME_KEY, name_prefilter_sql
from pitchframe.functions.text import matches_names
from pitchframe.schema import STORED_LAYOUTS, Tables
from pitchframe.sources.database import Database


def with_optional_name_key(tables: Tables, table: str) -> DataFrame:
    """Return a table, including its stored name key if the table is bucketed."""
    return tables.as_stored(table) if isinstance(tables, Database) else tables[table]


def named(tables: Tables, table: str, **name_parts: str) -> DataFrame:
    """Filter a table by name, using the stored name key to skip row groups when available."""
    df = with_optional_name_key(tables, table)
    if NAME_KEY in df.columns:
        search_columns = {
            f"asked_{part}": F.lit(name_parts[part]).cast("string")
            for part in STORED_LAYOUTS[table].names
        }
        df = (
            df.withColumns(search_columns)
            .filter(name_prefilter_sql(list(search_columns)))
            .drop(NAME_KEY, *search_columns)
        )
    return df.filter(matches_names(**name_parts))

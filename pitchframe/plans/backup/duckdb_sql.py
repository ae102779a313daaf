"""DuckDB reference queries for the expected output of each backup job after a lossless round trip."""

from pitchframe.schema import COUNTRIES, POSITIONS, STORED_LAYOUTS, USERS

SNAPSHOT_ROUNDTRIP = " UNION ALL ".join(
    f"""SELECT '{name}' AS table_name, count(*) AS row_count,
               {" + ".join(f"count(*) - count({column})" for column in layout.columns)} AS null_count,
               {f"coalesce(max({layout.key[0]}) + 1, 1)" if len(layout.key) == 1 else "NULL"} AS next_id,
               0::BIGINT AS differing_rows
        FROM {name}"""
    for name, layout in STORED_LAYOUTS.items()
    if layout not in (COUNTRIES, POSITIONS, USERS)
)

DATABASE_ROUNDTRIP = "SELECT * FROM players"

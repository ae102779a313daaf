"""Data quality checks for stored rows, since bulk loads bypass the integrity constraints."""

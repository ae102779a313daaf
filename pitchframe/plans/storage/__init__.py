"""Storage layout optimisation for lookups, joins and incremental updates."""

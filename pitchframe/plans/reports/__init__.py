"""Reports, lookups and leaderboards over the stored tables."""

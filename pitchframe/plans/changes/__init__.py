"""Batch inserts, updates, deletes and transfers with integrity constraints enforced."""

"""ID allocation for new rows.

A replayed request assigns its row the ID ``NEW_ID_BASE`` + ``request_id``, so later requests can reference it.
These requests can arrive at any time, so an ID range is *reserved* for replays. Batch inserts increment from the
table's maximum ID and skip that range, so the two never collide.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEW_ID_BASE = 10**15

_MAX_ID = 2**63 - 1


class IdRange(NamedTuple):
    """A range of IDs from ``start`` (inclusive) to ``stop`` (exclusive)."""

    start: int
    stop: int

    def covering(self, min_id: int, max_id: int) -> "IdRange":
        """Return this range extended to cover the given IDs, with headroom for future requests if ``stop`` grows."""
        stop = self.stop if max_id < self.stop else min(max_id + NEW_ID_BASE, _MAX_ID)
        return IdRange(min(self.start, min_id), stop)

    def joined_with(self, other: "IdRange") -> "IdRange":
        return IdRange(min(self.start, other.start), max(self.stop, other.stop))

    def first_outside(self, min_id: int) -> int:
        return self.stop if self.start <= min_id < self.stop else min_id


# Covers request IDs that are negative or microsecond timestamps, while staying exactly representable as a double.
REPLAY_IDS = IdRange(NEW_ID_BASE // 2, 5 * NEW_ID_BASE)


def generate_row_id(requests: DataFrame, first_id: int, reserved: IdRange) -> Column:
    """Generate a row ID for each request, starting at ``first_id`` and skipping the reserved range.

    IDs are offset from the request IDs, preserving gaps, so they need no sort and are deterministic across retries.
    """
    first_id = reserved.first_outside(first_id)
    min_request_id = requests.agg(F.min("request_id")).scalar()
    candidate_id = F.col("request_id") - min_request_id + F.lit(first_id).cast("bigint")
    if first_id >= reserved.stop:
        return candidate_id
    return candidate_id + F.when(
        candidate_id >= reserved.start, reserved.stop - reserved.start
    ).otherwise(0)

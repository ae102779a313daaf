"""Replay a log of mixed request kinds with the same result as applying them sequentially.

The log is never processed row by row. Instead, each request looks up a few *facts* as of its position in the log:
whether a row exists, which club an id resolves to, and how many rows hold a unique value or reference a parent.
These facts are derived from the stored tables and the outcomes of earlier requests, so the lookups are repeated,
only for facts that have changed, until they reach a fixed point.

This always converges to the sequential result because a request depends only on earlier ones: each iteration
corrects the earliest request with an incorrect result. The number of iterations depends on the longest chain of
requests that change one another's outcomes, not on the length of the log.
"""

__all__ = []

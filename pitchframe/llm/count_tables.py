"""Join n-grams to hash-partitioned count tables, keeping the shuffle size proportional to the data.

The n-grams from one sender to one receiver are packed into a single row, as a *run* of delta-encoded keys. This
takes about a fifth of the space of one row per n-gram, but only for long runs, so each sender's fan-out is bounded.
If a table has more shards than that bound, n-grams are routed as in a butterfly network: a *relay* aggregates one
key range from a subset of the senders and forwards it in smaller ranges. Responses follow the same route back.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pitchframe.llm.arrays import (
    lengths_to_offsets,
    mix64,
    pack_runs,
    find_run_offsets,
    unpack_runs,
)
from pitchframe.llm.tasks import map_each_group, map_partitions

RUN_SCHEMA = "sender bigint, receiver bigint, scored boolean, size bigint, keys binary, counts binary"
STORED_RUN_NGRAMS = 1 << 14

_STORED_RUN_SCHEMA = (
    "length bigint, size bigint, occurrences bigint, keys binary, counts binary"
)
_RESPONSE_SCHEMA = "sender bigint, receiver bigint, counts binary"


@dataclass(frozen=True)
class CountTables:
    """Key width and partitioning of the count tables: one table per n-gram length, each with ``shards`` shards.

    ``spans`` holds, for each hop, the number of shards in a receiver's key range. The same number of receivers share
    that range and split the senders between them, so each gets about as many n-grams as one shard.
    """

    shards: int
    spans: tuple[int, ...]
    key_bits: int

    @classmethod
    def plan(cls, min_shards: int, max_fan_out: int, key_bits: int) -> "CountTables":
        """Plan the fewest hops that reach all shards, with about the same fan-out at each hop."""
        if max_fan_out < 2:
            raise ValueError("A sender needs at least two receivers.")
        hops = next(hops for hops in count(1) if max_fan_out**hops >= min_shards)
        fan_out = next(fan_out for fan_out in count(1) if fan_out**hops >= min_shards)
        spans = tuple(
            fan_out**remaining_hops for remaining_hops in reversed(range(hops))
        )
        return cls(math.ceil(min_shards / spans[0]) * spans[0], spans, key_bits)

    def runs(
        self,
        sender: int,
        length: int,
        keys: np.ndarray,
        counts: np.ndarray,
        scored: bool,
        hop: int = 0,
    ) -> dict:
        """Pack a sender's distinct, ascending keys into ``RUN_SCHEMA`` columns. Only ``scored`` runs get a response."""
        span = self.spans[hop]
        routing_key = sender if hop else int(mix64(np.array([sender], np.uint64))[0])
        shards = (length - 1) * self.shards + keys // (
            2**self.key_bits // self.shards + 1
        )
        receivers = shards // span * span + routing_key % span
        offsets = find_run_offsets(receivers)
        return {
            "sender": np.full(len(offsets) - 1, sender),
            "receiver": receivers[offsets[:-1]],
            "scored": np.full(len(offsets) - 1, scored),
            "size": np.diff(offsets),
            "keys": _pack_keys(keys, offsets),
            "counts": pack_runs(counts, offsets),
        }


def count_from_other_senders(
    runs: DataFrame, tables: CountTables, hop: int = 0
) -> DataFrame:
    """Return each scored run's ``sender``, ``receiver`` and n-gram ``counts`` summed over all other senders."""
    if tables.spans[hop] == 1:
        return map_each_group(
            runs,
            "receiver",
            lambda shard: [_ShardCounts(shard).answers()],
            _RESPONSE_SCHEMA,
        )
    relayed_runs = map_each_group(
        runs, "receiver", partial(_relay_runs, tables=tables, hop=hop + 1), RUN_SCHEMA
    )
    responses = count_from_other_senders(relayed_runs, tables, hop + 1)
    # This matches the exchange the relays already read, so Spark reuses it instead of shuffling again.
    relays = runs.repartition("receiver").groupBy("receiver")
    return relays.cogroup(responses.groupBy("sender")).applyInArrow(
        _relay_responses, _RESPONSE_SCHEMA
    )


def merge_count_tables(runs: DataFrame, tables: CountTables) -> DataFrame:
    """Aggregate the full count tables into runs of bounded ``size`` that can be used with any number of shards."""
    for hop in range(1, len(tables.spans)):
        runs = map_each_group(
            runs, "receiver", partial(_relay_runs, tables=tables, hop=hop), RUN_SCHEMA
        )
    return map_each_group(
        runs, "receiver", partial(_build_stored_runs, tables=tables), _STORED_RUN_SCHEMA
    )


def reshard_stored_counts(
    stored_counts: DataFrame, stored_key_bits: int, tables: CountTables
) -> DataFrame:
    """Reshard ``merge_count_tables`` output as unscored (count-only) runs, truncating keys to ``tables.key_bits``."""

    def route_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for run in (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        ):
            keys = np.cumsum(unpack_runs([run["keys"]])) >> (
                stored_key_bits - tables.key_bits
            )
            yield tables.runs(
                int(keys[0]),
                run["length"],
                keys,
                unpack_runs([run["counts"]]),
                scored=False,
            )

    return map_partitions(
        stored_counts.select("length", "keys", "counts"), route_runs, RUN_SCHEMA
    )


class _ShardCounts:
    """N-gram counts aggregated from the runs sent to a single receiver."""

    def __init__(self, runs: pa.Table):
        sizes = runs["size"].to_numpy()
        self._runs = runs
        self._bounds = lengths_to_offsets(sizes)
        self._own = unpack_runs(runs["counts"].to_numpy())
        prefix_sums = lengths_to_offsets(unpack_runs(runs["keys"].to_numpy()))
        keys = prefix_sums[1:] - np.repeat(prefix_sums[self._bounds[:-1]], sizes)
        self.keys, self._rows = np.unique(keys, return_inverse=True)
        self.counts = np.bincount(self._rows, weights=self._own).astype(np.int64)

    def answers(self, external_counts: np.ndarray | int = 0) -> dict:
        """Return the totals for each scored run's keys, adding ``external_counts`` and excluding the run's own."""
        other_counts = pa.array(
            pack_runs(
                (self.counts + external_counts)[self._rows] - self._own, self._bounds
            )
        )
        responses = {
            "sender": self._runs["sender"],
            "receiver": self._runs["receiver"],
            "counts": other_counts,
        }
        return {
            name: column.filter(self._runs["scored"])
            for name, column in responses.items()
        }


def _pack_keys(keys: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    deltas = np.diff(keys, prepend=0)
    deltas[offsets[:-1]] = keys[offsets[:-1]]
    return pack_runs(deltas, offsets)


def _build_stored_runs(runs: pa.Table, tables: CountTables) -> Iterator[dict]:
    totals = _ShardCounts(runs)
    offsets = np.append(
        np.arange(0, len(totals.keys), STORED_RUN_NGRAMS), len(totals.keys)
    )
    yield {
        "length": np.full(
            len(offsets) - 1, runs["receiver"][0].as_py() // tables.shards + 1
        ),
        "size": np.diff(offsets),
        "occurrences": np.add.reduceat(totals.counts, offsets[:-1]),
        "keys": _pack_keys(totals.keys, offsets),
        "counts": pack_runs(totals.counts, offsets),
    }


def _relay_runs(runs: pa.Table, tables: CountTables, hop: int) -> Iterator[dict]:
    relay = runs["receiver"][0].as_py()
    totals = _ShardCounts(runs)
    yield tables.runs(
        relay,
        relay // tables.shards + 1,
        totals.keys,
        totals.counts,
        runs["scored"].to_numpy().any(),
        hop,
    )


def _relay_responses(runs: pa.Table, answers: pa.Table) -> pa.Table:
    if not len(answers):
        return answers
    return pa.table(
        _ShardCounts(runs).answers(
            unpack_runs(answers.sort_by("receiver")["counts"].to_numpy())
        )
    )

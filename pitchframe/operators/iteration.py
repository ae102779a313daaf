"""Iterative DataFrame transformations with periodic checkpointing."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from pitchframe.sources.scratch import materialize


def iterate_with_checkpoints(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    iterations: int,
    write_every: int = 1,
) -> DataFrame:
    """Apply ``step`` a fixed number of times, materializing every ``write_every`` iterations to truncate lineage."""
    for iteration in range(1, iterations + 1):
        state = step(state)
        if iteration % write_every == 0:
            state = materialize(state)
    return state

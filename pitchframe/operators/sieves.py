"""Bloom filters for dropping non-matching rows before a join's shuffle.

When the smaller side of a join is too large to broadcast, Spark shuffles the entire larger side, even if few of its
rows match. ``Sieve`` is a Bloom filter over the smaller side's join keys, stored as a bounded-size table that is
always broadcast. It has no false negatives and a false positive rate of about 1%. Beyond 40 million keys its size
is capped and the false positive rate rises. Rows with the same key always get the same result.

Join keys must have the same types on both sides; use ``cast_key_columns`` to ensure this.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchframe.operators.joins import JoinKey
from pitchframe.schema import Layout
from pitchframe.sources.scratch import materialize

BITS_PER_KEY = 12
MAX_BLOCKS = 1 << 20

_WORDS_PER_BLOCK = 8
# The lowest 24 hash bits select four bits within a word, the next three select the word, and the rest the block.
_BIT_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in range(0, 24, 6)
)
_WORD_INDEX_EXPR = f"int(shiftright(_hash, 24) & {_WORDS_PER_BLOCK - 1})"


@dataclass(frozen=True)
class Sieve:
    """A blocked Bloom filter of ``size`` 512-bit blocks. Only blocks with at least one bit set are stored."""

    blocks: DataFrame
    size: int

    @classmethod
    def of(
        cls, df: DataFrame, key: JoinKey, distinct_count: int | None = None
    ) -> "Sieve":
        """Build a Bloom filter over the keys of ``df``, sized for ``distinct_count`` keys (estimated if omitted)."""
        hashes = df.select(F.xxhash64(*key).alias("_hash"))
        if distinct_count is None:
            distinct_count = hashes.agg(F.approx_count_distinct("_hash")).first()[0]
        block_count = min(
            distinct_count * BITS_PER_KEY // (64 * _WORDS_PER_BLOCK) + 1, MAX_BLOCKS
        )
        words = ", ".join(
            f"bit_or(if({_WORD_INDEX_EXPR} = {index}, {_BIT_MASK_EXPR}, 0L))"
            for index in range(_WORDS_PER_BLOCK)
        )
        return cls(
            hashes.groupBy(_block(block_count).alias("_block")).agg(
                F.expr(f"array({words}) AS _words")
            ),
            block_count,
        )

    def written(self) -> "Sieve":
        """Return a materialized copy of the filter that can be reused without recomputation."""
        return replace(self, blocks=materialize(self.blocks))

    def flag(self, df: DataFrame, key: JoinKey, flag_col: str) -> DataFrame:
        """Add a boolean column indicating whether the filter might contain the row's key."""
        df = df.withColumn("_hash", F.xxhash64(*key))
        df = df.join(
            F.broadcast(self.blocks), _block(self.size) == F.col("_block"), "left"
        )
        might_contain = F.expr(
            f"(({_BIT_MASK_EXPR}) & ~_words[{_WORD_INDEX_EXPR}]) <=> 0L"
        )
        return df.withColumn(flag_col, might_contain).drop("_hash", "_block", "_words")

    def passed(self, df: DataFrame, key: JoinKey) -> DataFrame:
        """Return the rows whose key might be in the filter."""
        return self.flag(df, key, "_passes").filter("_passes").drop("_passes")

    def stopped(self, df: DataFrame, key: JoinKey) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self.flag(df, key, "_passes").filter("NOT _passes").drop("_passes")


def apply_bloom_filter(df: DataFrame, key: JoinKey, other: DataFrame) -> DataFrame:
    """Keep the rows whose key is in ``other``, plus some false positives, without shuffling ``df``."""
    return Sieve.of(other, key).passed(df, key)


def cast_key_columns(schema: Layout, columns: Sequence[str] = ()) -> list[Column]:
    """Cast ``columns`` (by default, the table's key columns) to the types declared in the schema."""
    return [F.col(name).cast(schema[name].sql_type) for name in columns or schema.key]


def _block(block_count: int) -> Column:
    return F.expr(f"shiftrightunsigned(_hash, 27) % {block_count}")

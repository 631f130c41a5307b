"""Equi-joins that handle skewed join keys.

The lookup table is broadcast when its row count is small, which avoids shuffling the rows.
Otherwise hot keys are salted: their rows are spread over several shards, and the matching lookup
rows are replicated to every shard. Spark's own skew handling is based on bytes read, so it misses
keys that are hot because of the number of output rows they produce.
"""

import operator
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoseason import limits
from geoseason.sources.scratch import cached, materialise, materialise_with_count


class HotKeySalter:
    """Salts hot keys, splitting each into shards of about `limits.ROWS_PER_SHARD` rows.

    `max_shards` caps the number of shards per key, making the shards larger instead. `row_weight`
    lets a wide or pre-aggregated row count as several rows.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        max_shards: int | None = None,
        row_weight: Column | int = 1,
    ):
        self.keys = list(keys)
        rows_per_shard = limits.ROWS_PER_SHARD.of(rows.sparkSession)
        num_shards = F.least(
            F.ceil(F.sum(F.lit(row_weight)) / rows_per_shard), F.lit(max_shards)
        )
        hot_keys = (
            rows.groupBy(*keys)
            .agg(num_shards.alias("shards"))
            .filter(F.col("shards") > 1)
        )
        # Keep only the hottest keys to bound the broadcast size. Other keys get a single shard.
        top_keys = hot_keys.orderBy(F.desc("shards")).limit(limits.HOT_KEYS)
        # Skip counting the rows when salting is disabled.
        self._counts = F.broadcast(
            top_keys.limit(0) if max_shards == 1 else materialise(top_keys)
        )

    def deal(self, rows: DataFrame) -> DataFrame:
        """Add a `shard` salt column that assigns each row to one of its key's shards.

        The hash includes the partition id to spread out exact duplicates. Rows with a null key
        never match, so they can go to any shard.
        """
        row_hash = F.xxhash64(F.spark_partition_id(), *rows.columns)
        has_key = reduce(operator.and_, map(F.isnotnull, self.keys))
        shard = F.when(has_key, F.pmod(row_hash, "shards")).otherwise(row_hash)
        return self._with_counts(rows).withColumn("shard", shard).drop("shards")

    def copy(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each lookup row to every `shard` of its key."""
        all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
        return (
            self._with_counts(lookup_df).withColumn("shard", all_shards).drop("shards")
        )

    def _with_counts(self, df: DataFrame) -> DataFrame:
        return df.join(self._counts, self.keys, "left").fillna({"shards": 1})


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    table_rows: int | None = None,
    *,
    skewed: bool = True,
) -> DataFrame:
    """Join possibly skewed rows to a narrow lookup table; `how` must be an inner or left join.

    Unless `table_rows` gives an upper bound on its size, `lookup_df` is counted, so it should be
    cheap to count. Pass `skewed=False` to skip hot key detection when the rows are not skewed.
    """
    if table_rows is None:
        table_rows = lookup_df.count()
    if table_rows <= limits.BROADCAST_ROWS.of(rows.sparkSession):
        return rows.join(F.broadcast(lookup_df), list(keys), how)
    salter = HotKeySalter(rows, keys, limits.JOIN_SHARDS if skewed else 1)
    return (
        salter.deal(rows)
        .join(salter.copy(lookup_df), [*keys, "shard"], how)
        .drop("shard")
    )


def materialised_lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `lookup_join` on an expensive lookup table, materialising and counting it in one pass."""
    lookup_df, row_count = materialise_with_count(lookup_df)
    return lookup_join(rows, lookup_df, keys, how, row_count)


@contextmanager
def repeated_lookup(
    rows: DataFrame, keys: Sequence[str], table_rows: int
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a reusable inner `lookup_join` for lookup tables of at most `table_rows` rows.

    The rows are partitioned and cached once, so each call only broadcasts or shuffles the lookup
    table.
    """
    if table_rows <= limits.BROADCAST_ROWS.of(rows.sparkSession):
        with cached(rows) as cached_df:
            yield lambda lookup_df: cached_df.join(F.broadcast(lookup_df), list(keys))
        return
    salter = HotKeySalter(rows, keys, limits.JOIN_SHARDS)
    salted_keys = [*keys, "shard"]
    cached_df = (
        salter.deal(rows).repartition(*salted_keys).sortWithinPartitions(*salted_keys)
    )
    cached_df.persist()
    try:
        yield lambda lookup_df: cached_df.join(
            salter.copy(lookup_df), salted_keys
        ).drop("shard")
    finally:
        cached_df.unpersist()

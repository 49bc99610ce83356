"""Exact global ranks without a single-partition window.

A global ``row_number`` over an unpartitioned window moves every row into one
task. Instead, rows are split into ordered parts -- the partitions of a
range-partitioned sort, or buckets that follow the order -- numbered inside
each part and shifted by the sizes of all earlier parts. Only the part sizes
(one row per part) are gathered and broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_HASH_BUCKETS = 1024


def rank_in_buckets(df: DataFrame, bucket: Column, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the 1-based rank of each row under (bucket, *order).

    ``bucket`` must be non-decreasing in the intended order; NULL buckets rank
    last. The order must be total (end it with a unique key) for ranks to be
    deterministic.
    """
    b = df.withColumn("_bucket", bucket)
    sizes = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy(F.asc_nulls_last("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col("_bucket").alias("_ob"),
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_bucket").orderBy(*order)
    joined = b.join(F.broadcast(offsets), b["_bucket"].eqNullSafe(offsets["_ob"]))
    return (joined.withColumn(name, F.col("_offset") + F.row_number().over(within))
            .drop("_bucket", "_ob", "_offset"))


def global_rank(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the exact 1-based rank of each row under a total ``order``.

    The rows are sorted once with Spark's range partitioning, whose sampled
    boundaries split the order into balanced partitions even when many rows
    share a leading value (the order is total, so ties always split). Each
    row's position inside its partition is read off as it is written to the
    session's checkpoint folder; the partition sizes (one row per partition)
    give the offsets, which are broadcast.
    """
    from eventlens.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    tagged = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_seq", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # Inside a partition, monotonically_increasing_id is (partition << 33) + row number.
    within = F.col("_seq") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + within + 1).cast("bigint"))
            .drop("_part", "_seq", "_offset"))


def rank_by_time(df: DataFrame, time_col: str, key_col: str, name: str = "pos") -> DataFrame:
    """Rank by ``time_col`` ascending (NULLs last), then ``key_col``."""
    return global_rank(df, [F.asc_nulls_last(time_col), F.asc(key_col)], name)


def seeded_hash(seed: int | str, *cols: Column | str) -> Column:
    """A 64-bit hash of the columns salted by a seed; identical on every rerun."""
    return F.xxhash64(F.lit(str(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def rank_by_hash(df: DataFrame, seed: int | str, key_cols: list[str], name: str,
                 buckets: int = DEFAULT_HASH_BUCKETS) -> DataFrame:
    """A seeded pseudo-random but reproducible total order, as ranks 1..n.

    Buckets are ranges of the hash value, so they are balanced whatever the
    keys look like; ties of the hash are broken by the keys themselves.
    """
    h = seeded_hash(seed, *key_cols)
    with_h = df.withColumn("_h", h)
    # Map the signed hash onto [0, buckets) monotonically: shift it by 2^63.
    unsigned_frac = (F.col("_h").cast("double") + F.lit(2.0 ** 63)) / F.lit(2.0 ** 64)
    bucket = F.least(F.floor(unsigned_frac * buckets), F.lit(buckets - 1))
    ranked = rank_in_buckets(with_h, bucket, [F.col("_h")] + [F.col(c) for c in key_cols], name)
    return ranked.drop("_h")

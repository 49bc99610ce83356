"""Comparing the members of buckets with each other, a bounded block pair at a time."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def block_pairs(members: DataFrame, bucket: list[str], sizes: DataFrame, block_weight: int) -> DataFrame:
    """Copy each member to the units in which its bucket's members meet.

    ``sizes`` has one row per bucket to compare with its total ``weight``. A
    bucket is cut into blocks of about ``block_weight`` by a hash of ``id``;
    every pair of blocks is one unit (``bucket``, ``low``, ``high``), so a
    bucket of any size is spread over many tasks, and two members of a bucket
    meet in exactly one unit. The added column ``block`` tells a member's own
    block.
    """
    blocks = F.ceil(F.col("weight") / F.lit(block_weight)).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(7)), F.col("_blocks")).cast("int")
    return (members.join(sizes.select(*bucket, blocks.alias("_blocks")), bucket)
            .withColumn("block", own)
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low", F.least("block", "_other")).withColumn("high", F.greatest("block", "_other"))
            .drop("_blocks", "_other"))


def to_compare(block: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of a unit's left and right members."""
    return np.flatnonzero(block == low), np.flatnonzero(block == high)


def local_roots(ids: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest id that each member reaches over the links left[k] - right[k] (row numbers)."""
    roots = ids.copy()
    while True:
        low = np.minimum(roots[left], roots[right])
        after = roots.copy()
        np.minimum.at(after, left, low)
        np.minimum.at(after, right, low)
        if (after == roots).all():
            return roots
        roots = after

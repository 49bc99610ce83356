"""Balanced shards by key ranges that are chosen from a size-weighted key sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.sources.sinks import materialise

# Key ranges per shard; a shard's size is off by about one range at most.
RANGES_PER_SHARD = 256
# Records per range at most, on average; it bounds what one task has to sort.
RECORDS_PER_RANGE = 2_000_000
# Sampled keys per range.
KEYS_PER_RANGE = 8


def splitters(records: DataFrame, key: str, size: str, ranges: int, keys_per_range: int = KEYS_PER_RANGE) -> list:
    """Ascending keys that cut the records into ``ranges`` ranges of about equal size.

    A record is drawn with a probability in proportion to its size, decided by
    a hash so that a repeated task draws the same ones. The sample holds
    ``ranges * keys_per_range`` keys however many records there are.
    """
    total = records.agg(F.sum(size)).first()[0]
    if not total:
        return []
    wanted = ranges * keys_per_range
    draw = F.pmod(F.xxhash64(key, "_row"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    # A record that is larger than the step between two draws is drawn several times.
    expected = F.col(size) * F.lit(wanted / total)
    times = F.floor(expected + draw).cast("int")
    sample = (records.where(F.col(key).isNotNull() & (times > 0))
              .agg(F.sort_array(F.flatten(F.collect_list(F.array_repeat(F.col(key), times)))).alias("keys")))
    cuts = sample.select(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.lit(ranges - 1)),
        lambda k: F.get("keys", F.floor(k * F.size("keys") / ranges).cast("int")))).alias("cuts"))
    return [c for c in cuts.first()["cuts"] if c is not None] if ranges > 1 else []


def _range_of(key: Column, cuts: list) -> Column:
    """Number of cuts at or below the key; two steps, so that a row meets few of them."""
    if not cuts:
        return F.lit(0)
    step = max(1, int(len(cuts) ** 0.5))
    groups = [cuts[k:k + step] for k in range(0, len(cuts), step)]
    coarse = F.size(F.filter(F.lit([g[0] for g in groups]), lambda c: c <= key))
    fine = F.size(F.filter(F.get(F.lit([g + [g[-1]] * (step - len(g)) for g in groups]), coarse - 1),
                           lambda c: c <= key))
    place = (coarse - 1) * step + fine
    return F.when(key.isNull() | (coarse == 0), 0).otherwise(F.least(place, F.lit(len(cuts))))


def assign_shards(records: DataFrame, shards: int, key: str, size: str) -> DataFrame:
    """Put every record into one of ``shards`` shards of nearly equal total size.

    Adds ``shard`` (0 to shards - 1) and ``slot`` (its place in the shard,
    without gaps from 0). Keys rise from shard to shard, except inside a range
    that is overfull, such as one key with very many records: it is subdivided
    by a hash of its records and may spread over several shards. Records with
    a null key are placed before all others; a null or negative size counts as
    0. Columns named ``shard`` or ``slot`` are replaced. The records are
    written once to shared storage, so that every pass sees the same ones.
    """
    spark = records.sparkSession
    own = [c for c in records.columns if c not in ("shard", "slot")]
    stored = materialise(spark, records.select(
        *own, F.greatest(F.coalesce(F.col(size), F.lit(0)), F.lit(0)).cast("long").alias("_size"),
        F.monotonically_increasing_id().alias("_row")), "shards", "records")
    ranges = max(shards * RANGES_PER_SHARD, stored.count() // RECORDS_PER_RANGE)
    placed = stored.withColumn("_range", _range_of(F.col(key), splitters(stored, key, "_size", ranges)))

    held = placed.groupBy("_range").agg(F.sum("_size").alias("held"), F.count("*").alias("n"))
    totals = held.agg(F.sum("held").alias("held"), F.sum("n").alias("n")).first()
    fair, fair_rows = max(1, (totals["held"] or 0) / ranges), max(1, (totals["n"] or 0) / ranges)
    parts = F.greatest(F.ceil(F.col("held") / (2 * fair)), F.ceil(F.col("n") / (4 * fair_rows)), F.lit(1))
    overfull = {r["_range"]: r["parts"] for r in held.select("_range", parts.alias("parts")).where("parts > 1").collect()}
    part = F.lit(0)
    if overfull:  # at most one entry a range
        counts = F.create_map(*[F.lit(x) for pair in overfull.items() for x in pair])
        part = F.pmod(F.xxhash64("_row"), F.coalesce(counts[F.col("_range")], F.lit(1)))
    placed = placed.withColumn("_part", part.cast("int"))

    pieces = placed.groupBy("_range", "_part").agg(F.sum("_size").alias("held"), F.count("*").alias("n"))
    in_order = Window.orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    middle = F.coalesce(F.sum("held").over(in_order), F.lit(0)) + F.col("held") / 2
    shard = F.least(F.floor(middle * shards / F.lit(max(1, totals["held"] or 0))), F.lit(shards - 1)).cast("int")
    in_shard = Window.partitionBy("shard").orderBy("_range", "_part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (pieces.withColumn("shard", shard)  # a few rows a range
              .withColumn("_before", F.coalesce(F.sum("n").over(in_shard), F.lit(0)))
              .select("_range", "_part", "shard", "_before"))
    in_piece = Window.partitionBy("_range", "_part").orderBy(F.col(key).asc_nulls_first(), "_row")
    return (placed.withColumn("_place", F.row_number().over(in_piece))
            .join(F.broadcast(pieces), ["_range", "_part"])
            .select(*own, "shard", (F.col("_before") + F.col("_place") - 1).alias("slot")))


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write assigned records as one folder of Parquet files per shard, each file in slot order."""
    (assigned.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))

"""Structured Streaming jobs over the click and search logs.

Landing jobs (``land_selections``, ``land_searches``) read a log as a file
stream and append each id once to a day-partitioned table, sending rows that
break the log's rules to a quarantine. Every micro-batch is de-duplicated by
id and anti-joined with the rows already landed on the batch's days only
(partition pruning), so the landed table itself is the de-duplication
state: it grows with the data, not with a state store, and a replayed batch
after a failure lands nothing twice.

Running counts (``event_popularity_stream``, ``channel_counts_stream``) are
stateful streaming aggregations. Redelivered copies of an id are dropped
against all ids seen, without a watermark, so no row is too late to count; the
aggregation state itself has one row per event or per hour and channel. Each micro-batch's changed rows are appended,
stamped with the batch id, to a results table; the current answer is the
latest row per key.

All jobs take the checkpoint folder explicitly; restarting with the same
folder resumes from the last committed batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.operators.activity import is_add, is_view
from eventlens.schemas import ANONYMOUS
from eventlens.sources.sinks import read_if_stored

# Rules a selection must pass to be landed, in the order a quarantine reports them.
LANDING_RULES = ["bad_type", "bad_source", "no_time", "anonymous_add"]
# Tasks, and so files, that the rows of one day are dealt to.
PARTS_PER_DAY = 4


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output and its progress."""
    output: str
    checkpoint: str
    quarantine: str | None = None


def log_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A log folder (or a glob of files) read as a stream with its declared schema."""
    r = spark.readStream.schema(schema)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(path)


def landing_problem() -> Column:
    """The first landing rule a selection breaks, or NULL."""
    checks = [
        ("bad_type", ~F.coalesce(F.col("selection_type").isin(schemas.SELECTION_TYPES), F.lit(False))),
        ("bad_source", ~F.coalesce(F.col("selection_source").isin(schemas.SELECTION_SOURCES), F.lit(False))),
        ("no_time", F.col("date_selected").isNull()),
        ("anonymous_add", is_add() & (F.col("user_id") == ANONYMOUS)),
    ]
    out = F.lit(None).cast("string")
    for name, bad in reversed(checks):
        out = F.when(bad, F.lit(name)).otherwise(out)
    return out


def _days_filter(days: list) -> Column:
    have_null = any(d is None for d in days)
    known = [d for d in days if d is not None]
    cond = F.col("day").isin(known) if known else F.lit(False)
    return cond | F.col("day").isNull() if have_null else cond


def one_row_per_id(batch: DataFrame, time_col: str) -> DataFrame:
    """A batch with its ``day`` and without redelivered copies, dealt by day as it will be written.

    Copies of a row have its day too, so the shuffle that brings a day
    together also brings copies together. Copies are numbered, as dropDuplicates
    would aggregate every column of every row twice.
    """
    dealt = ["day", "_part"]
    copies = Window.partitionBy(*dealt, "id").orderBy("id")
    return (batch.withColumn("day", F.to_date(time_col)).withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(PARTS_PER_DAY)))
            .repartition(*dealt).withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") == 1)
            .drop("_part", "_copy"))


def append_new_ids(batch: DataFrame, path: str, partition_col: str | None = "day") -> None:
    """Append the rows of ``batch`` whose id is not yet in the table at ``path``.

    Only the table's partitions that the batch touches are read. The batch
    must already hold one row per id, and few tasks the rows of one partition.
    """
    spark = batch.sparkSession
    existing = read_if_stored(spark, path)
    fresh = batch
    if existing is not None:
        if partition_col:
            days = [r[0] for r in batch.select(partition_col).distinct().collect()]
            existing = existing.filter(_days_filter(days))
        fresh = batch.join(existing.select("id"), "id", "left_anti")
        if partition_col:
            # The join deals rows by id. Few files a day, while a day with many rows is split over several writers.
            fresh = fresh.hint("rebalance", partition_col)
    if partition_col:
        fresh.write.mode("append").partitionBy(partition_col).parquet(path)
    else:
        fresh.write.mode("append").parquet(path)


def land_selections(stream: DataFrame, paths: StreamPaths, trigger: dict | None = None):
    """Land valid selections once per id by day; quarantine invalid ones with their reason."""
    def land(batch: DataFrame, batch_id: int) -> None:
        rows = one_row_per_id(batch, "date_selected").withColumn("_problem", landing_problem()).persist()
        try:
            append_new_ids(rows.filter(F.col("_problem").isNull()).drop("_problem"), paths.output)
            if paths.quarantine:
                # Partitioned by day too, so each batch reads only the quarantine days it touches.
                append_new_ids(rows.filter(F.col("_problem").isNotNull()).withColumnRenamed("_problem", "reason"),
                               paths.quarantine)
        finally:
            rows.unpersist()

    return _start(stream.writeStream.foreachBatch(land), paths, trigger)


def land_searches(stream: DataFrame, paths: StreamPaths, trigger: dict | None = None):
    """Land each search once by day, terms exactly as stored (blank and NULL included)."""
    def land(batch: DataFrame, batch_id: int) -> None:
        append_new_ids(one_row_per_id(batch, "date_searched"), paths.output)

    return _start(stream.writeStream.foreachBatch(land), paths, trigger)


def _start(writer, paths: StreamPaths, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    return writer.option("checkpointLocation", paths.checkpoint).trigger(**trigger).start()


def _dedupe_redeliveries(stream: DataFrame) -> DataFrame:
    """Drop redelivered copies of an id. Every id seen stays in the state store (on disk), so that a
    row counts once however late it or its copy arrives; a watermark would drop late rows."""
    return stream.dropDuplicates(["id"])


def _upsert_log(output: str):
    """foreachBatch body: append a batch's changed result rows, stamped with its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(output)
    return write


def latest_results(spark: SparkSession, output: str, keys: list[str], values: list[str]) -> DataFrame:
    """The current answer of an update-mode result log: the latest row per key."""
    log = spark.read.parquet(output)
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_v"))
            .select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values]))


def event_popularity_stream(stream: DataFrame, counts: StreamPaths, adders: StreamPaths,
                            trigger: dict | None = None):
    """Two running aggregations per event: add and view counts, and distinct adders.

    Distinct adders need each (event, user) pair once over all time, so the
    second query keeps one state row per pair; the first keeps one per event.
    """
    rows = _dedupe_redeliveries(stream)
    per_event = rows.groupBy("event_id").agg(F.count_if(is_add()).alias("adds"),
                                             F.count_if(is_view()).alias("views"))
    q1 = _start(per_event.writeStream.outputMode("update").foreachBatch(_upsert_log(counts.output)),
                counts, trigger)
    pairs = (stream.filter(is_add() & (F.col("user_id") != ANONYMOUS))
             .select("event_id", "user_id").dropDuplicates(["event_id", "user_id"]))
    per_event_adders = pairs.groupBy("event_id").agg(F.count(F.lit(1)).alias("adders"))
    q2 = _start(per_event_adders.writeStream.outputMode("update").foreachBatch(_upsert_log(adders.output)),
                adders, trigger)
    return q1, q2


def event_popularity(spark: SparkSession, counts_output: str, adders_output: str) -> DataFrame:
    """Current popularity per event from the two result logs."""
    counts = latest_results(spark, counts_output, ["event_id"], ["adds", "views"])
    adders = read_if_stored(spark, adders_output)
    if adders is None:
        return counts.select("event_id", "adds", "views", F.lit(0).cast("bigint").alias("adders"))
    adders = latest_results(spark, adders_output, ["event_id"], ["adders"])
    return counts.join(adders, "event_id", "left").select(
        "event_id", "adds", "views", F.coalesce("adders", F.lit(0)).cast("bigint").alias("adders"))


def channel_counts_stream(stream: DataFrame, paths: StreamPaths, trigger: dict | None = None):
    """Selections per hour of event time, channel and type, late rows counted in their own hour.

    No watermark is set on event time, so an hour's count stays open to late
    arrivals; its state is one row per hour, channel and type.
    """
    rows = _dedupe_redeliveries(stream).filter(F.col("date_selected").isNotNull())
    hourly = rows.groupBy(F.window(F.col("date_selected"), "1 hour").alias("w"),
                          "selection_source", "selection_type").agg(F.count(F.lit(1)).alias("n"))
    out = hourly.select(F.col("w.start").alias("window_start"), "selection_source", "selection_type", "n")
    return _start(out.writeStream.outputMode("update").foreachBatch(_upsert_log(paths.output)), paths, trigger)


def channel_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_results(spark, output, ["window_start", "selection_source", "selection_type"], ["n"])

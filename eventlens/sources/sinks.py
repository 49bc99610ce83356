"""Writing tables: append-only tables, run results, CSV and JSON.

Append-only tables (recommendations, A/B assignments, landed logs) grow by
partitioned appends; changed tables are published as versions (see
:mod:`eventlens.sources.versions`). Every path is derived
from the warehouse folder of the session, never from the input data.
"""

from __future__ import annotations

import zlib

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.session import run_folder, warehouse_dir


def table_dir(spark: SparkSession, name: str) -> str:
    return f"{warehouse_dir(spark)}/{name}"


def stored_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Folder of a table that grows over the runs on one data folder; other data folders have their own."""
    source = tables_dir.rstrip("/")
    return table_dir(spark, f"stored/{source.rsplit('/', 1)[-1]}-{zlib.crc32(source.encode()):08x}/{name}")


def read_if_stored(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The table at a path, or None where nothing was written yet."""
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def add_run(rows: DataFrame, path: str, earlier: DataFrame, partition_by: list[str], run_id: str, where: Column) -> None:
    """Add a run's rows to a stored table that begins with the ``earlier`` rows.

    Every row keeps the id of its run. Rows that this run stored already are
    left out, so a stopped run can be repeated; another run's rows are always
    added. ``where`` selects the partitions that the run writes to.
    """
    rows = rows.withColumn("run_id", F.lit(run_id))
    earlier = earlier.withColumn("run_id", F.lit(None).cast("string"))
    stored = read_if_stored(rows.sparkSession, path, earlier.schema)
    if stored is None:
        fresh = earlier.unionByName(rows)
    else:
        fresh = rows.join(stored.filter(where & (F.col("run_id") == run_id)), rows.columns, "left_anti")
    append_table(fresh.hint("rebalance", *partition_by), path, partition_by)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def materialise(spark: SparkSession, df: DataFrame, job: str, part: str = "result") -> DataFrame:
    """Write a job's result once to its run folder and return it read back.

    Later steps (appends, counts, the caller) then read the stored rows
    instead of recomputing the plan, and the lineage is cut.
    """
    path = f"{run_folder(spark, job)}/{part}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Header line, RFC 4180 quoting (quotes doubled), empty fields for NULL."""
    (df.write.mode("errorifexists")
     .option("header", "true").option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
     .option("dateFormat", "yyyy-MM-dd")
     .csv(path))


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (spark.read.schema(schema).option("header", "true").option("quote", '"').option("escape", '"')
            .option("nullValue", "").option("emptyValue", "")
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
            .option("multiLine", "true").csv(path))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file of its own, on any file system that Spark writes to; an existing one is not replaced."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, False)
    stream.write(bytearray(text.encode()))
    stream.close()


def write_json_report(report: DataFrame, path: str) -> None:
    """A one-row DataFrame as one nested JSON file with NULL fields kept."""
    document = report.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).first()[0]
    write_text(report.sparkSession, path, document + "\n")

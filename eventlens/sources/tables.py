"""Reading the raw tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.session import ensure_session_defaults


class SchemaMismatch(ValueError):
    """A stored column has a type other than the declared one."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read one table with its declared schema (no inference, no footer scan).

    ``fmt`` and ``options`` allow other sources (e.g. ``jdbc`` with
    ``dbtable``) to stand in for the Parquet folders; the result is projected
    onto the declared schema either way.
    """
    schema = schemas.TABLES[name]
    if fmt == "parquet":
        df = spark.read.schema(schema).parquet(table_path(base_dir, name))
    else:
        df = spark.read.format(fmt).options(**(options or {})).load()
        df = df.select([F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def validate_schema(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table and fail if a stored column's type differs from the declared one.

    The footer of every file is read, by a Spark job, but never the rows;
    files that disagree on a column's type fail too.
    """
    declared = schemas.TABLES[name]
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(table_path(base_dir, name)).schema
    except Py4JJavaError as e:
        if "CANNOT_MERGE_SCHEMAS" not in str(e.java_exception):
            raise
        raise SchemaMismatch(f"{name}: its files differ in their column types") from e
    stored_types = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        got = stored_types.get(f.name)
        if got is None:
            problems.append(f"{f.name}: missing")
        elif got != f.dataType:
            problems.append(f"{f.name}: stored {got.simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return read_table(spark, base_dir, name)


def table_profile(df: DataFrame, name: str) -> DataFrame:
    """One row: row count, distinct keys, exact repeats and null keys of a table.

    The key is the first column. Rows of a key are told apart by two 64-bit
    hashes of all their columns, so that long texts never shuffle.
    """
    key = F.col(df.columns[0])
    # A hash skips nulls, so each column also says whether it is null.
    parts = [x for c in df.columns for x in (F.col(c), F.col(c).isNull())]
    rows = df.groupBy(key.alias("_key"), F.xxhash64(*parts).alias("_h1"), F.xxhash64(*reversed(parts)).alias("_h2")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    keys = rows.groupBy("_key").agg(F.sum("_n").alias("_n"), F.sum(F.col("_n") - 1).alias("_repeats"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("bigint")
    return keys.agg(
        F.lit(name).alias("table"),
        total(F.col("_n")).alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        total(F.col("_repeats")).alias("n_exact_repeats"),
        total(F.when(F.col("_key").isNull(), F.col("_n"))).alias("n_null_keys"),
    )


class Tables:
    """Lazily loaded raw tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        ensure_session_defaults(spark)
        self.spark = spark
        self.base_dir = base_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def catalog(self) -> DataFrame:
        return self.read("catalog_events")

    @cached_property
    def selections(self) -> DataFrame:
        return self.read("selections")

    @cached_property
    def accounts(self) -> DataFrame:
        return self.read("accounts")

    @cached_property
    def search_log(self) -> DataFrame:
        return self.read("search_log")

    @cached_property
    def recommendations(self) -> DataFrame:
        return self.read("recommendations")

    @cached_property
    def ab_assignments(self) -> DataFrame:
        return self.read("ab_assignments")

    @cached_property
    def event_pages(self) -> DataFrame:
        return self.read("event_pages")

    @cached_property
    def event_forms(self) -> DataFrame:
        return self.read("event_forms")

    @cached_property
    def deletion_requests(self) -> DataFrame:
        return self.read("deletion_requests")

    @cached_property
    def preference_requests(self) -> DataFrame:
        return self.read("preference_requests")

    @cached_property
    def sign_ins(self) -> DataFrame:
        return self.read("sign_ins")

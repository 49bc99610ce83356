"""Settings that jobs apply to a session."""

import pyarrow as pa
from pyspark.sql import functions as F

from eventlens.session import CLUSTER_DEFAULTS, ensure_session_defaults


def test_a_large_shuffle_is_read_by_several_tasks(spark):
    ensure_session_defaults(spark)
    before = {k: spark.conf.get(k) for k in CLUSTER_DEFAULTS}
    try:
        for k, v in CLUSTER_DEFAULTS.items():
            spark.conf.set(k, v)
        pairs = spark.range(3_000_000).select(F.rand(1).alias("x"), F.rand(2).alias("y"))     # about 30 MB
        totals = pairs.groupBy("x").agg(F.max("y").alias("y"))
        assert totals.select("y", F.spark_partition_id().alias("p")).select("p").distinct().count() > 1
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_long_rows_reach_python_in_small_batches(spark):
    ensure_session_defaults(spark)

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes]})
    rows = spark.range(0, 300, 1, 1).select(F.sequence("id", F.col("id") + 20_000).alias("a"))     # 48 MB
    assert rows.mapInArrow(sizes, "bytes long").agg(F.max("bytes")).first()[0] <= 17 << 20

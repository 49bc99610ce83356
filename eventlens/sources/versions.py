"""The current tables of a data folder, which one change job hands on to the next.

The raw tables are never written to. A job that changes a table writes it to a
new folder and publishes a *version*: a small JSON file that names the current
folder of every changed table. Versions are numbered, and the file of the next
number is moved into place only if nobody else has published it meanwhile, so
two jobs cannot undo each other's changes. Readers see one whole version.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens import schemas
from eventlens.sources.sinks import read_if_stored, stored_dir, write_text
from eventlens.sources.tables import Tables, table_path

MOVED = "moved_events"      # the ids of merged events, stored beside the tables


@dataclass(frozen=True)
class Version:
    """What the current tables consist of."""
    number: int = 0
    tables: dict[str, str] = field(default_factory=dict)   # folder of each table that was changed
    removed: list[str] = field(default_factory=list)       # folders of the ids of deleted events
    done: dict[str, int] = field(default_factory=dict)     # last request of each kind that the tables hold
    next_id: int | None = None                             # lowest event id that no table uses or names


class VersionFiles:
    """The numbered version files of one folder, on any file system that Spark writes to."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.jvm, self.folder = spark, spark._jvm, folder
        self.conf = spark._jsc.hadoopConfiguration()
        self.fs = self._path("").getFileSystem(self.conf)

    def _path(self, name: str):
        return self.jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}" if name else self.folder)

    def latest(self) -> Version:
        if not self.fs.exists(self._path("")):
            return Version()
        names = [s.getPath().getName() for s in self.fs.listStatus(self._path(""))]
        names = [n for n in names if n.endswith(".json") and n[:-5].isdigit()]
        if not names:
            return Version()
        stream = self.fs.open(self._path(max(names)))
        try:
            return Version(**json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def publish(self, version: Version) -> bool:
        """Store a version unless one of its number exists; says whether it was stored."""
        held = self._path(f"{uuid.uuid4().hex}.unpublished")
        write_text(self.spark, held.toString(), json.dumps(asdict(version)))
        files = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.fs.getUri(), self.conf)
        no_overwriting = self.spark.sparkContext._gateway.new_array(self.jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            files.rename(self.fs.makeQualified(held), self.fs.makeQualified(self._path(f"{version.number:010}.json")),
                         no_overwriting)
            return True
        except Py4JJavaError as e:
            if "FileAlreadyExistsException" not in e.java_exception.getClass().getName():
                raise
            self.fs.delete(held, False)
            return False


class CurrentTables(Tables):
    """The tables of a data folder as the change jobs left them; the raw ones where none was changed.

    Selections of deleted events are left out while reading: a deletion stores
    the ids of the deleted events and leaves the log, however large, alone.
    Likewise, selections and recommendations of merged events are pointed to
    the kept event while reading. Recommendations include those of stored runs.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        super().__init__(spark, base_dir)
        self.folder = stored_dir(spark, base_dir, "tables")
        self.files = VersionFiles(spark, f"{self.folder}/versions")
        self.version = self.files.latest()
        self.done = dict(self.version.done)

    def read(self, name: str) -> DataFrame:
        path = self.version.tables.get(name)
        df = self.spark.read.schema(schemas.TABLES[name]).parquet(path) if path else super().read(name)
        if name == "recommendations":
            runs = read_if_stored(self.spark, stored_dir(self.spark, self.base_dir, name), df.schema)
            df = df if runs is None else runs.select(*df.columns)
        if name in ("selections", "recommendations") and MOVED in self.version.tables:
            moved = self.moved_events()
            of_merged = df.join(moved, "event_id").withColumn("event_id", F.col("kept_id")).select(*df.columns)
            if name == "recommendations":
                of_merged = of_merged.distinct()    # two copies recommended in one run are one pair
            df = df.join(moved, "event_id", "left_anti").select(*df.columns).unionByName(of_merged)
        if name == "selections" and self.version.removed:
            gone = self.spark.read.schema("event_id long").parquet(*self.version.removed)
            df = df.join(gone, "event_id", "left_anti").select(*df.columns)
        return df

    def moved_events(self) -> DataFrame:
        """``(event_id, kept_id)`` of the events merged so far, the kept ones included."""
        path, schema = self.version.tables.get(MOVED), "event_id long, kept_id long"
        return self.spark.read.schema(schema).parquet(path) if path else self.spark.createDataFrame([], schema)

    def publish_merged(self, catalog_rows: DataFrame, moved: DataFrame) -> bool:
        """Publish a catalog whose copies were merged; events that were merged into one of them earlier move on with it."""
        further = moved.select(F.col("event_id").alias("kept_id"), F.col("kept_id").alias("now_id"))
        earlier = self.moved_events().join(further, "kept_id", "left").select(
            "event_id", F.coalesce("now_id", "kept_id").alias("kept_id"))
        return self.publish({"catalog_events": self.write("catalog_events", catalog_rows),
                             MOVED: self.write(MOVED, earlier.unionByName(moved).distinct())})

    def untouched(self) -> bool:
        """Whether these are still the raw tables and no request was applied to them."""
        return not (schemas.TABLES.keys() & self.version.tables or self.version.removed or self.version.done)

    def input_state(self, *names: str) -> str:
        """Number of files and bytes of raw tables; it changes when they grow."""
        path = lambda n: self.files.jvm.org.apache.hadoop.fs.Path(table_path(self.base_dir, n))
        sums = [path(n).getFileSystem(self.files.conf).getContentSummary(path(n)) for n in names]
        return " ".join(f"{s.getFileCount()}:{s.getLength()}" for s in sums)

    def unseen(self, requests: DataFrame, kind: str, order_col: str = "seq") -> DataFrame:
        """Requests that the tables do not hold yet, by their order; publishing marks them as done."""
        last = requests.agg(F.max(order_col)).first()[0]
        before = self.version.done.get(kind)
        if last is not None:
            self.done[kind] = max(last, before or last)
        return requests if before is None else requests.filter(F.col(order_col) > before)

    def write(self, name: str, df: DataFrame) -> str:
        """Write a table to a new folder, which no reader sees before it is published."""
        path = f"{self.folder}/{name}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        return path

    def publish(self, tables: dict[str, str], removed: str | None = None) -> bool:
        """Make the folders the current ones, if these tables still are; says whether they were."""
        now = self.version
        return self.files.publish(replace(
            now, number=now.number + 1, tables=now.tables | tables, done=self.done,
            removed=now.removed + [removed] if removed else now.removed))


def change_tables(spark: SparkSession, base_dir: str, change: Callable[[CurrentTables], bool]) -> None:
    """Run a change on the current tables until it is published.

    ``change`` writes and publishes, and returns what ``publish`` said. If
    another job published first, it runs again on that job's tables.
    """
    while not change(CurrentTables(spark, base_dir)):
        pass


def compute_once(spark: SparkSession, base_dir: str, name: str, compute: Callable[[], DataFrame]) -> DataFrame:
    """A result that is stored under its name the first time, and read from there ever after.

    A run that stopped half-way goes on with what it had stored, and jobs that
    need the same costly result share it.
    """
    path = None
    while True:
        now = CurrentTables(spark, base_dir)
        if name in now.version.tables:
            return spark.read.parquet(now.version.tables[name])
        path = path or now.write("results", compute())
        now.publish({name: path})


def reserve_event_ids(spark: SparkSession, base_dir: str, n: int) -> int:
    """The first of ``n`` event ids that belong to the caller alone.

    Ids begin above all that the raw tables use or name, so neither the log
    nor a request can mean an event that gets one, and are never given again,
    also when their event is deleted or the job that reserved them stops.
    """
    while True:
        tables = CurrentTables(spark, base_dir)
        first = tables.version.next_id
        if first is None:
            raw = Tables(spark, base_dir)
            named = [raw.catalog.select("id"), raw.selections.select("event_id"), raw.recommendations.select("event_id"),
                     raw.event_forms.select("edit_id"), raw.deletion_requests.select("event_id")]
            tops = [df.agg(F.max(df.columns[0]).alias("id")) for df in named]
            top = tops[0]
            for t in tops[1:]:
                top = top.unionByName(t)
            first = (top.agg(F.max("id")).first()[0] or 0) + 1
        now = tables.version
        if tables.files.publish(replace(now, number=now.number + 1, next_id=first + n)):
            return first

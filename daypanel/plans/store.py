"""The snapshot store: one table per dashboard, with a day's rows replaced as a whole.

A stored row belongs to the UTC date of its ``created_at`` when it is first taken into
the store; that date is kept as ``snapshot_date``.

Parquet has no upsert.  Each write puts its days into a new version folder beside the
old ones, and a commit, one small file, then names the version that counts for each
day.  Until that file is in place, readers find the old rows; afterwards the new ones.
So a stop at any moment leaves the state before or after a write, and what must move in
step with the rows (the marks of incremental jobs) is part of the same file.

Old versions stay, and every refreshed row carries the counters that it replaced, so
the history of replaced values is written by the refresh itself.  A store has one writer
at a time.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.functions import timetext as tt
from daypanel.sources.schemas import DashboardSpec

STORE_DIR_CONF = "spark.daypanel.storeDir"
# Folder layout of the default store location; a store written in another
# layout lives under another name and is never read with this one.
STORE_LAYOUT = "layout-versions"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def shared_dir(spark: SparkSession) -> str:
    """The folder for stored rows and job state, the same in every session.

    It is the folder that the session names in ``spark.checkpoint.dir``, else
    the one given to ``setCheckpointDir`` (Spark adds a folder per session
    below it), else the warehouse folder.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    return spark.conf.get("spark.sql.warehouse.dir")


def default_store_dir(spark: SparkSession, tables_dir: str) -> str:
    """A folder named after the full path of the table folder it serves, in
    ``spark.daypanel.storeDir`` if set, else in the shared folder."""
    root = spark.conf.get(STORE_DIR_CONF, None) or os.path.join(shared_dir(spark), "daypanel-store", STORE_LAYOUT)
    fs, path = _jvm_path(spark, tables_dir)
    tag = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:12]
    return os.path.join(root, tag)


class Commits:
    """The commits of a store folder: numbered files, of which the last one counts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = os.path.join(path, "_commits")

    def last(self) -> dict | None:
        """What the last commit says, or None before the first one."""
        fs, folder = _jvm_path(self.spark, self.path)
        if not fs.exists(folder):
            return None
        names = [status.getPath().getName() for status in fs.listStatus(folder)]
        done = [name for name in names if name.endswith(".json")]
        if not done:
            return None
        stream = _jvm_path(self.spark, os.path.join(self.path, max(done)))
        opened = stream[0].open(stream[1])
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(opened, "UTF-8"))
        finally:
            opened.close()

    def add(self, state: dict) -> None:
        """Make ``state`` the last commit; it is complete before it gets its name."""
        name = os.path.join(self.path, f"{state['number']:010d}.json")
        fs, done = _jvm_path(self.spark, name)
        _, draft = _jvm_path(self.spark, f"{name}.{uuid.uuid4().hex}")
        out = fs.create(draft)
        out.write(json.dumps(state).encode())
        out.close()
        if fs.exists(done) or not fs.rename(draft, done):
            raise RuntimeError(f"{name} exists: the store has another writer")


class TableSet:
    """Tables in one folder that are replaced together, by a single commit."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.commits = Commits(spark, path)

    def replace(self, tables: dict[str, DataFrame], partition_by: str | None = None) -> None:
        """Write all tables, then let them count; other tables of the folder stay.

        With ``partition_by``, each value of that column has a folder of its own, and
        the rows of a value are in few files, or in several if they are many.
        """
        state = self.commits.last() or {"number": 0, "tables": {}}
        number = state["number"] + 1
        version = f"version-{number:010d}-{uuid.uuid4().hex[:8]}"
        for name, rows in tables.items():
            if partition_by:
                writer = rows.hint("rebalance", partition_by).write.partitionBy(partition_by)
            else:
                writer = rows.write
            writer.parquet(os.path.join(self.path, name, version))
        written = {name: [version, rows.schema.json()] for name, rows in tables.items()}
        self.commits.add({"number": number, "tables": state["tables"] | written})

    def read(self, name: str) -> DataFrame:
        """The rows of a table as of the last commit."""
        version, schema = self.commits.last()["tables"][name]
        return self.spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(
            os.path.join(self.path, name, version)
        )


class SnapshotStore:
    """The stored rows of one dashboard."""

    def __init__(self, spark: SparkSession, root: str, dash: DashboardSpec):
        self.spark = spark
        self.dash = dash
        self.path = os.path.join(root, dash.snapshot_table)
        self.commits = Commits(spark, self.path)

    @property
    def schema(self):
        return self.dash.snapshot_schema

    def exists(self) -> bool:
        """True once a seed has completed."""
        return self.commits.last() is not None

    def seed(self, stored: DataFrame | None) -> None:
        """Create the store from existing stored rows, once.

        Each row is filed under the UTC date of its ``created_at``.  An interrupted
        seed left no commit and is done again.
        """
        if self.exists():
            return
        if stored is None:
            rows = self.spark.createDataFrame([], self.schema)
        else:
            rows = stored.withColumn("snapshot_date", tt.utc_day("created_at")).select(*self.schema.names)
        self._commit({"number": 0, "days": {}, "versions": [], "marks": {}, "max_id": 0}, rows, 0)

    def read(self) -> DataFrame:
        """All rows that count."""
        state = self.commits.last()
        days = [(day and dt.date.fromisoformat(day) or None, version) for day, version in state["days"].items()]
        if not days:
            return self.spark.createDataFrame([], self.schema)
        current = F.broadcast(self.spark.createDataFrame(days, "day date, version string"))
        rows = self._versions(set(state["days"].values()))
        same_day = rows["snapshot_date"].eqNullSafe(current["day"])
        return rows.join(current, same_day & (rows["_version"] == current["version"]), "left_semi").select(
            *self.schema.names
        )

    def rows_on(self, day: dt.date) -> DataFrame:
        """The rows of one day, read from its version alone."""
        day = tt.as_date(day)
        version = self.commits.last()["days"].get(day.isoformat())
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self._versions([version]).where(F.col("snapshot_date") == F.lit(day)).select(*self.schema.names)

    def days(self) -> list[dt.date]:
        """The days that have a stored row, in order."""
        return sorted(dt.date.fromisoformat(day) for day in self.commits.last()["days"] if day)

    def mark(self, name: str) -> str | None:
        """A mark that a job has left with its last merge."""
        return self.commits.last()["marks"].get(name)

    def merge(self, values: DataFrame, days: list[dt.date], marks: dict[str, str] | None = None) -> None:
        """Merge fresh dashboard values (one row per ``snapshot_date`` in ``days``).

        Per merged day the stored row with the lowest id survives, keeping ``id`` and
        ``created_at`` and taking every new value; the day's other rows go.  A day
        without stored rows gets a new row with an id above the largest one so far
        (ascending with the day) and ``created_at`` set to the time of the write.
        ``marks`` are set by the same commit.  No values leave the rows as they are.

        The list of days, at most the calendar's length, is sent to every task; the
        values, with their large payloads, are only passed through.
        """
        state = self.commits.last()
        wanted = sorted({tt.as_date(d) for d in days})
        new = [d for d in wanted if d.isoformat() not in state["days"]]
        if not wanted:
            if marks:
                self.commits.add(state | {"number": state["number"] + 1, "marks": state["marks"] | marks})
            return
        ids = {day: state["max_id"] + rank for rank, day in enumerate(new, 1)}
        numbered = self.spark.createDataFrame([(d, ids.get(d)) for d in wanted], "snapshot_date date, _id long")
        known = [state["days"][d.isoformat()] for d in wanted if d not in ids]
        if known:
            old = F.struct("id", "created_at", F.struct(*self.dash.counters).alias("counters"))
            kept = (
                self._versions(set(known))
                .join(
                    F.broadcast(self.spark.createDataFrame(
                        [(d, state["days"][d.isoformat()]) for d in wanted if d not in ids],
                        "snapshot_date date, _version string",
                    )),
                    ["snapshot_date", "_version"],
                )
                .groupBy("snapshot_date")
                .agg(F.min_by(old, "id").alias("_kept"))
            )
            numbered = numbered.join(kept, "snapshot_date", "left")
        else:
            numbered = numbered.withColumn("_kept", F.lit(None).cast(self._kept_type))
        fresh = values.join(F.broadcast(numbered), "snapshot_date").select(
            F.coalesce("_kept.id", "_id").alias("id"),
            F.coalesce(F.col("_kept.created_at"), F.current_timestamp()).alias("created_at"),
            "snapshot_date",
            *self.dash.counters,
            *[p for p, _ in self.dash.payloads],
            F.col("_kept.counters").alias("_replaced"),
        )
        self._commit(state, fresh, len(wanted), marks)

    def dedupe(self) -> None:
        """Keep the lowest-id row of every day holding several rows.

        Only such days are written; surviving rows keep every stored value.
        """
        stored = self.read()
        crowded = (
            stored.groupBy("snapshot_date")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("id").alias("id"))
            .where(F.col("_n") > 1)
        )
        keep = stored.join(crowded.select("snapshot_date", "id"), ["snapshot_date", "id"], "left_semi")
        self._commit(self.commits.last(), keep.select(*self.schema.names), 0)

    def history(self) -> DataFrame:
        """Every change of a counter by a refresh: the old and the new value, numbered from 1.

        Columns snapshot_date, counter, replacement, old_value, new_value, replaced_at.
        A refresh that finds the same value changes nothing.
        """
        changes = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("counter"),
                        F.col("_replaced")[c].alias("old_value"),
                        F.col(c).alias("new_value"),
                    )
                    for c in self.dash.counters
                ]
            )
        )
        in_order = Window.partitionBy("snapshot_date", "counter").orderBy("_version")
        return (
            self._versions(self.commits.last()["versions"])
            .where(F.col("_replaced").isNotNull())
            .select("snapshot_date", "_version", "_written_at", changes.alias("change"))
            .select("snapshot_date", "_version", "_written_at", "change.*")
            .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
            .select(
                "snapshot_date",
                "counter",
                F.row_number().over(in_order).cast("long").alias("replacement"),
                "old_value",
                "new_value",
                F.col("_written_at").alias("replaced_at"),
            )
        )

    @property
    def _counters_type(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.LongType()) for c in self.dash.counters])

    @property
    def _kept_type(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField("id", T.LongType()),
                T.StructField("created_at", T.TimestampType()),
                T.StructField("counters", self._counters_type),
            ]
        )

    def _versions(self, versions) -> DataFrame:
        """All rows of some versions, also those that no longer count."""
        schema = T.StructType(
            self.schema.fields
            + [
                T.StructField("_replaced", self._counters_type),
                T.StructField("_written_at", T.TimestampType()),
                T.StructField("_version", T.StringType()),
            ]
        )
        return self.spark.read.schema(schema).parquet(*[os.path.join(self.path, v) for v in sorted(versions)])

    def _commit(self, state: dict, rows: DataFrame, days: int, marks: dict[str, str] | None = None) -> None:
        """Write rows as a new version, then let it count for the days that it holds.

        Rows are spread by day over the cluster's task slots, so a write of many days
        creates its files in parallel rather than from one task.
        """
        number = state["number"] + 1
        version = f"version-{number:010d}-{uuid.uuid4().hex[:8]}"
        slots = self.spark.sparkContext.defaultParallelism
        if "_replaced" not in rows.columns:
            rows = rows.withColumn("_replaced", F.lit(None).cast(self._counters_type))
        rows = rows.withColumn("_written_at", F.current_timestamp()).withColumn("_version", F.lit(version))
        rows.repartition(min(days or slots, slots), "snapshot_date").write.parquet(os.path.join(self.path, version))
        written = self._versions([version]).groupBy("snapshot_date").agg(F.max("id")).collect()
        if not written and number > 1:
            return
        self.commits.add(
            {
                "number": number,
                "days": state["days"] | {day.isoformat() if day else "": version for day, _ in written},
                "versions": state["versions"] + [version],
                "marks": state["marks"] | (marks or {}),
                "max_id": max([state["max_id"], *(most for _, most in written if most is not None)]),
            }
        )

"""Stored tables that grow by what is new since the last run.

Each run adds a part to every table; one commit lets all parts of the run count and sets
the mark from which the next run goes on.  A run that stopped left no commit and is done
again as a whole.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from daypanel.functions import timetext as tt
from daypanel.plans.store import Commits

MOST_PARTS = 50
"""Parts of a table that are read together; a run beyond that makes them one."""


class GrowingTables:
    """Tables in one folder that grow together."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.commits = Commits(spark, path)

    @property
    def mark(self) -> int | None:
        """Where the last run ended."""
        return (self.commits.last() or {"mark": None})["mark"]

    def read(self, name: str) -> DataFrame:
        """All parts of a table."""
        table = self.commits.last()["tables"][name]
        schema = T.StructType.fromJson(json.loads(table["schema"]))
        return self.spark.read.schema(schema).parquet(*[os.path.join(self.path, name, part) for part in table["parts"]])

    def add(self, new: dict[str, DataFrame], mark: int, merge: dict[str, Callable] | None = None) -> None:
        """Add rows to the tables and set the mark.

        Once a table has ``MOST_PARTS`` parts, ``merge[name]`` makes one of them and the new rows.
        """
        state = self.commits.last() or {"number": 0, "tables": {}}
        number, tables = state["number"] + 1, dict(state["tables"])
        for name, rows in new.items():
            parts = tables.get(name, {"parts": []})["parts"]
            if len(parts) >= MOST_PARTS:
                rows, parts = (merge or {}).get(name, lambda all_rows: all_rows)(self.read(name).unionByName(rows)), []
            part = f"part-{number:010d}-{uuid.uuid4().hex[:8]}"
            rows.write.parquet(os.path.join(self.path, name, part))
            tables[name] = {"parts": [*parts, part], "schema": rows.schema.json()}
        self.commits.add({"number": number, "tables": tables, "mark": mark})

    def add_received(
        self, name: str, source: DataFrame, derive: Callable[[DataFrame], DataFrame], merge: Callable, until=None
    ) -> None:
        """Add ``derive`` of the source rows received since the last run, up to ``until`` (UTC).

        Without such rows nothing is written, but for an empty table on the first run.
        """
        at, since = F.col("received_at"), self.mark
        new = source if since is None else source.where(at > tt.at_micros(since))
        if until is not None:
            new = new.where(at <= tt.at_micros(tt.utc_micros(until)))
        latest = new.agg(F.max(F.unix_micros(at))).first()[0]
        if latest is not None:
            self.add({name: derive(new.where(at <= tt.at_micros(latest)))}, latest, {name: merge})
        elif self.commits.last() is None:
            self.add({name: derive(new.limit(0))}, None)

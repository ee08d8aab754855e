"""Requests to hosted dashboard tables.  The receiver is made up: a folder with one file a request."""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import uuid

import pytest
from pyspark.sql import functions as F

from conftest import scale_dir
from daypanel import jobs
from daypanel.sources.schemas import DASHBOARDS

DAYS = dt.date(2024, 1, 10), dt.date(2024, 1, 20)


def receiver(folder, fails=None):
    """Keeps each request as a file, in order of arrival; refuses those with the action ``fails``."""
    os.makedirs(folder)

    def send(request):
        if request["action"] == fails:
            raise ConnectionError("refused")
        with open(os.path.join(folder, f"{time.time_ns()}-{uuid.uuid4().hex}"), "w") as file:
            json.dump(request, file, default=str)

    return send


def received(folder):
    requests = []
    for name in sorted(os.listdir(folder)):
        with open(os.path.join(folder, name)) as file:
            requests.append(json.load(file))
    return requests


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_each_day_ends_with_one_current_row(spark, scratch_dir, scale):
    tables, folder = scale_dir(scale), os.path.join(scratch_dir, "received")
    report = jobs.hosted_dashboards_publish(spark, tables, *DAYS, receiver(folder), os.path.join(scratch_dir, "report"))
    rows = [row.asDict() for row in report.collect()]
    requests = received(folder)
    key = lambda row: (row["dashboard"], str(row["snapshot_date"]), row["id"] or 0)
    as_text = lambda row: row | {"snapshot_date": str(row["snapshot_date"])}
    assert sorted(requests, key=key) == [as_text(row) for row in sorted(rows, key=key)]

    hosted = {
        (name, row["day"], row["id"])
        for name, table in jobs.stored_tables(spark, tables).items()
        for row in table.select(F.date_format("created_at", "yyyy-MM-dd").alias("day"), "id").collect()
        if str(DAYS[0]) <= row["day"] <= str(DAYS[1])
    }
    updated = set()
    for request in requests:
        place = request["dashboard"], request["snapshot_date"]
        if request["action"] == "insert":
            assert not any(row[:2] == place for row in hosted)
        elif request["action"] == "update":
            assert request["id"] == min(row[2] for row in hosted if row[:2] == place)
            updated.add(place)
        else:
            assert place in updated
            hosted.remove((*place, request["id"]))
    written = [r for r in requests if r["action"] != "delete"]
    assert len(written) == 11 * len(DASHBOARDS) == len({(r["dashboard"], r["snapshot_date"]) for r in written})
    assert len(hosted) == len(updated)

    day = DAYS[0] + dt.timedelta(days=5)
    expected = {row["dashboard"]: json.loads(row["document"]) for row in jobs.dashboard_json_export(spark, tables, day).collect()}
    assert {r["dashboard"]: json.loads(r["document"]) for r in written if r["snapshot_date"] == str(day)} == expected


def test_a_failed_request_fails_the_run(spark, scratch_dir):
    tables, folder = scale_dir("odd"), os.path.join(scratch_dir, "received")
    with pytest.raises(Exception, match="refused"):
        jobs.hosted_dashboards_publish(
            spark, tables, *DAYS, receiver(folder, "update"), os.path.join(scratch_dir, "report")
        )
    assert all(request["action"] == "insert" for request in received(folder))

"""The time-text rules on hand-picked values, against DuckDB's own parser."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from daypanel.functions import timetext as tt

VALUES = [
    "2024-01-15T10:00:00+00:00",
    "2024-01-15T10:00:00.123456+00:00",
    "2024-01-15T10:00:00.123456789Z",
    "2024-01-15T10:00:00.5-04:00",
    "2024-01-15 10:00:00+00",
    "2024-01-15T23:30:00-06:00",
    "2024-01-15T00:30:00+05:30",
    "2024-01-15T12:00:00+18:00",
    "2024-01-15T12:00:00-18",
    "2024-01-15T12:00:00+18:30",
    "2024-01-15T12:00:00+19:00",
    "2024-01-15T10:00:00",
    "2024-01-15",
    "  2024-01-15T10:00:00Z \t",
    "2024-02-29T10:00:00Z",
    "2023-02-29T10:00:00Z",
    "2024-02-30",
    "2024-01-15T24:00:00",
    "2024-01-15T23:59:60",
    "2024-01-15T10:60:00",
    "2024-01-15T10:00",
    "2024-1-5",
    "15/01/2024 10:00",
    "not a date",
    "",
    "null",
    "2024-01-15T10:00:00+0530",
    "2024-01-15t10:00:00",
    "2024-01-15T10:00:00.Z",
    None,
]


@pytest.fixture(scope="module")
def both(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(VALUES)], "i int, v string")
    got = {
        r.i: (r.w, r.inst, r.d, r.form)
        for r in df.select(
            "i",
            tt.written_day("v").alias("w"),
            tt.instant("v").alias("inst"),
            tt.instant_day("v").alias("d"),
            tt.text_form("v").alias("form"),
        ).collect()
    }
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute("CREATE TABLE t (i INT, v VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(i, v) for i, v in enumerate(VALUES)])
    ref = {
        i: (w, inst, d)
        for i, w, inst, d in con.execute(
            f"SELECT i, {tt.duckdb_written_day('v')}, {tt.duckdb_instant('v')}, "
            f"{tt.duckdb_instant_day('v')} FROM t"
        ).fetchall()
    }
    return got, ref


def test_rules_agree_with_duckdb(both):
    got, ref = both
    for i, v in enumerate(VALUES):
        w, inst, d, _ = got[i]
        rw, rinst, rd = ref[i]
        assert w == rw, v
        assert d == rd, v
        if rinst is None:
            assert inst is None, v
        else:
            assert inst.replace(tzinfo=None) == rinst.astimezone(dt.timezone.utc).replace(
                tzinfo=None
            ), v


def test_expected_values(both):
    got, _ = both
    by_value = dict(zip(VALUES, (got[i] for i in range(len(VALUES)))))
    assert by_value["2024-01-15T23:30:00-06:00"][0] == dt.date(2024, 1, 15)
    assert by_value["2024-01-15T23:30:00-06:00"][2] == dt.date(2024, 1, 16)
    assert by_value["2024-01-15T00:30:00+05:30"][2] == dt.date(2024, 1, 14)
    assert by_value["2024-01-15T10:00:00.123456789Z"][1].microsecond == 123456
    for bad in ("2024-02-30", "2024-01-15T24:00:00", "2024-01-15T23:59:60", "2023-02-29T10:00:00Z",
                "2024-01-15T12:00:00+19:00", "2024-01-15T10:00", "", "null", None):
        assert by_value[bad][0] is None and by_value[bad][1] is None, bad
    assert by_value["  2024-01-15T10:00:00Z \t"][3] == "utc_offset"
    assert by_value["2024-01-15"][3] == "date_only"
    assert by_value["2024-01-15T10:00:00"][3] == "no_offset"
    assert by_value["2024-01-15T12:00:00-18"][3] == "other_offset"
    assert by_value[None][3] == "null"
    assert by_value["2024-02-30"][3] == "malformed"

"""Parsing the raw trip-line feed, checked against a plain-Python reading of the rules."""

import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from cabstat.plans import ingest
from cabstat.schema import TRIP_LINE_SCHEMA
from tests.conftest import tables_dir

INT = re.compile(r"-?[0-9]+")
DEC = re.compile(r"-?[0-9]+(\.[0-9]+)?")
TS = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,6}))?")
BITS = {"int": 31, "bigint": 63}


def _parse(text, kind):
    """(ok, value) for one raw field under the feed rules."""
    if text is None or text.strip(" ") == "":
        return True, None
    s = text.strip(" ")
    if kind in BITS:
        if not INT.fullmatch(s):
            return False, None
        v = int(s)
        return (-(2 ** BITS[kind]) <= v < 2 ** BITS[kind]), v
    if kind == "double":
        return (True, float(s)) if DEC.fullmatch(s) else (False, None)
    m = TS.fullmatch(s)
    if not m:
        return False, None
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    frac = int((m.group(8) or "0").ljust(6, "0"))
    try:
        return True, dt.datetime(y, mo, d, h, mi, se, frac)
    except ValueError:
        return False, None


def brute_force(rows):
    """Accepted and rejected lines, computed one line at a time in Python."""
    seen = {}
    for r in rows:
        seen.setdefault((r["source_file"], r["line_no"]), r)
    good, bad = [], []
    for key, r in seen.items():
        values, failure = [], None
        for field, kind in ingest.FIELD_TYPES.items():
            ok, v = _parse(r[field], kind)
            if failure is None and (not ok or (field == "tpep_pickup_datetime" and v is None)):
                failure = (field, r[field])
            values.append(v)
        if failure:
            bad.append((*key, *failure))
        else:
            good.append((*key, *values))
    return good, bad


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_feed_matches_brute_force(spark, scratch, tables):
    path = f"{tables_dir(tables)}/trip_lines.parquet"
    rows = pq.read_table(path).to_pylist()
    good, bad = brute_force(rows)
    lines = spark.read.parquet(path)
    got_good = [tuple(r) for r in spark.read.parquet(ingest.write_trip_table(lines, f"{scratch}/trips")).collect()]
    got_bad = [tuple(r) for r in spark.read.parquet(ingest.write_quarantine(lines, f"{scratch}/bad")).collect()]
    assert sorted(got_good, key=str) == sorted(good, key=str)
    assert sorted(got_bad, key=str) == sorted(bad, key=str)
    assert len(got_good) + len(got_bad) == len({(r["source_file"], r["line_no"]) for r in rows})


def _line(line_no, **fields):
    base = {
        "source_file": "incoming/test.csv",
        "line_no": line_no,
        "VendorID": "2",
        "tpep_pickup_datetime": "2025-11-05 10:00:00",
        "tpep_dropoff_datetime": "2025-11-05 10:20:00",
        "passenger_count": "1",
        "trip_distance": "2.5",
        "PULocationID": "148",
        "DOLocationID": "61",
        "payment_type": "1",
        "fare_amount": "12.50",
        "total_amount": "20.00",
    }
    base.update(fields)
    return tuple(base[n] for n in TRIP_LINE_SCHEMA.fieldNames())


def test_odd_fields(spark):
    # Made-up feed lines, each broken in one way.
    lines = [
        _line(2, VendorID="  2 ", fare_amount=" 7.30  "),
        _line(3, PULocationID="１４８"),
        _line(4, fare_amount="12,50"),
        _line(5, total_amount="$9.00"),
        _line(6, tpep_pickup_datetime="2025-02-30 10:00:00"),
        _line(7, tpep_dropoff_datetime="2025-11-05 25:00:00"),
        _line(8, tpep_pickup_datetime="  "),
        _line(9, VendorID="1.5", PULocationID="abc"),
        _line(10, PULocationID="0", DOLocationID="266"),
        _line(11, passenger_count="99999999999", VendorID="99999999999"),
        _line(12, tpep_pickup_datetime="2025-11-05 10:00:00.1234567"),
        _line(13, trip_distance="1e3"),
        _line(14, tpep_pickup_datetime="2025-11-05T10:00:00"),
        _line(15, fare_amount=None, total_amount=""),
        _line(15, fare_amount=None, total_amount=""),
        _line(16, total_amount="9.50\r"),
        _line(17, tpep_dropoff_datetime="2025-11-05 10:00:00\n"),
    ]
    df = spark.createDataFrame(lines, TRIP_LINE_SCHEMA)
    good = {r.line_no: r for r in ingest.good_trips(df).collect()}
    bad = {r.line_no: (r.bad_column, r.raw_value) for r in ingest.bad_lines(df).collect()}
    assert sorted(good) == [2, 10, 15]
    assert (good[2].VendorID, good[2].fare_amount) == (2, 7.3)
    assert (good[10].PULocationID, good[10].DOLocationID) == (0, 266)
    assert good[15].fare_amount is None
    assert bad == {
        3: ("PULocationID", "１４８"),
        4: ("fare_amount", "12,50"),
        5: ("total_amount", "$9.00"),
        6: ("tpep_pickup_datetime", "2025-02-30 10:00:00"),
        7: ("tpep_dropoff_datetime", "2025-11-05 25:00:00"),
        8: ("tpep_pickup_datetime", "  "),
        9: ("VendorID", "1.5"),
        11: ("VendorID", "99999999999"),
        12: ("tpep_pickup_datetime", "2025-11-05 10:00:00.1234567"),
        13: ("trip_distance", "1e3"),
        14: ("tpep_pickup_datetime", "2025-11-05T10:00:00"),
        16: ("total_amount", "9.50\r"),
        17: ("tpep_dropoff_datetime", "2025-11-05 10:00:00\n"),
    }


def test_strict_times_fail_on_unreadable_text(spark):
    good = spark.createDataFrame([_line(2), _line(3, tpep_dropoff_datetime=" ")], TRIP_LINE_SCHEMA)
    assert ingest.good_trips(ingest.with_strict_times(good)).count() == 2
    bad = good.union(spark.createDataFrame([_line(4, tpep_dropoff_datetime="x")], TRIP_LINE_SCHEMA))
    with pytest.raises(Exception, match="unreadable tpep_dropoff_datetime: x"):
        ingest.good_trips(ingest.with_strict_times(bad)).collect()
    with pytest.raises(Exception, match="unreadable tpep_dropoff_datetime: x"):
        ingest.line_times(bad, strict=True).collect()
    assert [r.dropoff_ts is None for r in ingest.line_times(bad).orderBy("line_no").collect()] == [False, True, True]


def test_empty_feed(spark, scratch):
    lines = spark.createDataFrame([], TRIP_LINE_SCHEMA)
    assert spark.read.parquet(ingest.write_trip_table(lines, f"{scratch}/trips")).count() == 0
    assert spark.read.parquet(ingest.write_quarantine(lines, f"{scratch}/bad")).count() == 0

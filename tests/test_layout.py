"""Rewrites: what is written, how it is measured, and that reruns replace it."""

import os

import pyarrow.parquet as pq
from cabstat.sources.zone_csv import read_zone_csv, write_zone_csv
from tests.conftest import tables_dir


def _part_files(folder):
    found = []
    for root, _, names in os.walk(folder):
        found += [os.path.join(root, n) for n in names if n.endswith(".parquet") and not n.startswith(".")]
    return found


def test_zone_csv_placeholder_text_is_null_only_when_asked(spark, scratch):
    # A made-up lookup with the traits of the real one: a shared name, an apostrophe
    # and a slash in names, the text N/A and a null name.
    rows = [
        (1, "Queens", "Jamaica Bay", "Boro Zone"),
        (2, "Queens", "Jamaica Bay", "Boro Zone"),
        (3, "Manhattan", "Governor's Island/Liberty Island", "Yellow Zone"),
        (4, "N/A", None, "N/A"),
    ]
    zones = spark.createDataFrame(rows, "LocationID bigint, Borough string, Zone string, service_zone string")
    out = f"{scratch}/csv"
    write_zone_csv(zones, out)
    kept = {r.LocationID: tuple(r) for r in read_zone_csv(spark, out).collect()}
    assert kept[3][2] == "Governor's Island/Liberty Island"
    assert kept[4] == (4, "N/A", None, "N/A")
    nulled = {r.LocationID: tuple(r) for r in read_zone_csv(spark, out, null_value="N/A").collect()}
    assert nulled[4] == (4, None, None, None)

"""Streaming jobs: several batches, restarts and replays give the batch answers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from cabstat.operators.lookup import ZoneLookup
from cabstat.plans import calendar, durations, ingest, zones as zone_plans
from cabstat.schema import TRIP_SCHEMA
from cabstat.streaming import jobs as stream
from cabstat.streaming import quiet
from cabstat.streaming.snapshots import SnapshotTable
from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir
from tests.trips import trips as make_trips


def _split_into_files(df, folder, n, column):
    """Write ``df`` as ``n`` files, one per slice of ``column`` hash, in a landing folder."""
    os.makedirs(folder, exist_ok=True)
    work = tempfile.mkdtemp(prefix="cabstat-split-")
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*df.columns), F.lit(n)))
    for i in range(n):
        part = sliced.where(F.col("_slice") == i).drop("_slice")
        part.coalesce(1).write.parquet(f"{work}/{i}")
        (name,) = [f for f in os.listdir(f"{work}/{i}") if f.endswith(".parquet")]
        os.rename(f"{work}/{i}/{name}", f"{folder}/part-{column}-{i:03d}.parquet")


def _folders(scratch, landing):
    return stream.StreamFolders(
        landing_dir=landing,
        checkpoint_dir=f"{scratch}/checkpoint",
        sink_dir=f"{scratch}/sink",
        max_files_per_trigger=2,
    )


@pytest.fixture(scope="module")
def odd(spark):
    folder = tables_dir("odd")
    return spark.read.parquet(f"{folder}/trips.parquet"), spark.read.parquet(f"{folder}/zones.parquet")


def _two_runs(spark, scratch, trips, job, **kwargs):
    """Land half the files, run, land the rest, run again with the same checkpoint."""
    staging = f"{scratch}/staging"
    _split_into_files(trips, staging, 6, "trips")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    names = sorted(os.listdir(staging))
    for name in names[:3]:
        os.rename(f"{staging}/{name}", f"{landing}/{name}")
    folders = _folders(scratch, landing)
    job(spark, folders, **kwargs).collect()
    for name in names[3:]:
        os.rename(f"{staging}/{name}", f"{landing}/{name}")
    return job(spark, folders, **kwargs)


def test_ingest_is_exactly_once_across_restarts(spark, scratch, odd):
    trips, _ = odd
    result = _two_runs(spark, scratch, trips, stream.ingest_trips)
    assert result.schema == trips.schema
    assert_same_rows(result.collect(), trips.collect())


def test_running_counts_per_date(spark, scratch, odd):
    trips, _ = odd
    result = _two_runs(spark, scratch, trips, stream.trips_per_date)
    expected = calendar.trips_per_date(trips).select("pickup_date", "n_trips")
    assert_same_rows(result.collect(), expected.collect())


def test_running_longest_trip_and_day_share(spark, scratch, odd):
    trips, _ = odd
    result = _two_runs(spark, f"{scratch}/a", trips, stream.longest_trip).first()
    assert result.n_trips == trips.count()
    assert result.max_duration_whole_hours == durations.longest_trip_hours(trips).first().duration_hours
    assert result.max_duration_hours == durations.longest_trip_detail(trips).first().duration_hours
    day = _two_runs(spark, f"{scratch}/b", trips, stream.trips_on_day).first()
    assert tuple(day) == tuple(calendar.trips_on_day(trips).first())


def test_running_top_zones_and_upsert(spark, scratch, odd):
    trips, zones = odd
    top = _two_runs(spark, f"{scratch}/a", trips, stream.top_pickup_zones, zones=zones)
    assert_same_rows(top.collect(), zone_plans.top_pickup_zones(trips, ZoneLookup.of(zones)).collect())
    upserted = _two_runs(spark, f"{scratch}/b", trips, stream.zone_counts_upsert, zones=zones)
    lookup = ZoneLookup.of(zones)
    expected = lookup.attach(
        zone_plans.pickups_per_id(trips), "pu_location_id", zone_as="zone", missing_zone="Unknown"
    ).select("pu_location_id", "zone", "n_trips")
    assert_same_rows(upserted.collect(), expected.collect())


def test_replayed_upsert_batch_is_merged_once(spark, scratch):
    zones = spark.createDataFrame([(1, "B", "one", "s")], "LocationID bigint, Borough string, Zone string, service_zone string")
    lookup = ZoneLookup.of(zones)
    table = SnapshotTable(f"{scratch}/table")
    batch = make_trips(spark, [{"tpep_pickup_datetime": "2025-11-01 00:00:00", "PULocationID": 1}] * 2)
    counts = zone_plans.pickups_per_id(batch)
    for batch_id in (0, 1, 1):
        previous = table.latest(spark, before=batch_id)
        table.write(stream.merge_location_counts(previous, counts, lookup), batch_id)
    assert [tuple(r) for r in table.latest(spark).collect()] == [(1, "one", 4)]


def test_rows_behind_closed_windows_are_kept_apart(spark, scratch):
    landing = f"{scratch}/landing"
    early = make_trips(spark, [{"tpep_pickup_datetime": "2025-11-01 10:10:00"}, {"tpep_pickup_datetime": "2025-11-01 15:30:00"}])
    late = make_trips(spark, [{"tpep_pickup_datetime": "2025-11-01 10:20:00"}, {"tpep_pickup_datetime": "2025-11-01 20:05:00"}])
    early.coalesce(1).write.parquet(f"{landing}/a")
    folders = stream.StreamFolders(f"{landing}/*", f"{scratch}/checkpoint", f"{scratch}/sink")
    stream.hourly_counts_watermark(spark, folders, lateness="1 hour")
    late.coalesce(1).write.parquet(f"{landing}/b")
    result = stream.hourly_counts_watermark(spark, folders, lateness="1 hour")
    windows = {str(r.window_start): r.n_trips for r in result.collect()}
    # The 10:00 window closed once 15:30 was seen, so the 10:20 pickup came too late;
    # the 15:00 window closed when 20:05 arrived.
    assert windows == {"2025-11-01 10:00:00": 1, "2025-11-01 15:00:00": 1}
    assert [str(r.tpep_pickup_datetime) for r in stream.late_trips(spark, f"{scratch}/sink").collect()] == ["2025-11-01 10:20:00"]


def test_hourly_windows_and_late_trips_are_all_trips(spark, scratch):
    """A month in three deliveries: stray clocks running ahead must not close the days to come."""
    rows = spark.read.parquet(f"{tables_dir('sf0.001')}/trips.parquet").collect()
    third = len(rows) // 3 + 1
    landing = f"{scratch}/landing"
    folders = stream.StreamFolders(f"{landing}/*", f"{scratch}/checkpoint", f"{scratch}/sink")
    for start in range(0, len(rows), third):
        spark.createDataFrame(rows[start : start + third], TRIP_SCHEMA).coalesce(1).write.parquet(f"{landing}/{start}")
        stream.hourly_counts_watermark(spark, folders)
    windows = stream.hourly_counts(spark, folders.sink_dir)
    late = stream.late_trips(spark, folders.sink_dir).count()
    assert windows.agg(F.sum("n_trips")).first()[0] + late == len(rows)
    assert windows.where("closed").count() > 24 * 25
    assert late < 0.01 * len(rows)


def test_snapshots_stay_bounded(spark, scratch):
    table = SnapshotTable(f"{scratch}/table")
    for batch_id in range(10):
        previous = table.read(spark, "n bigint", before=batch_id)
        table.write(previous.union(spark.range(1)).agg(F.count("*").alias("n")), batch_id)
    assert len([f for f in os.listdir(f"{scratch}/table") if f.startswith("slot=")]) == 4
    assert table.latest(spark).count() == 1


def test_trip_lines_repeat_delivery_in_later_batch(spark, scratch):
    lines = spark.read.parquet(f"{tables_dir('odd')}/trip_lines.parquet")
    staging = f"{scratch}/staging"
    _split_into_files(lines, staging, 4, "lines")
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    names = sorted(os.listdir(staging))
    folders = _folders(scratch, landing)
    for name in names[:2]:
        os.rename(f"{staging}/{name}", f"{landing}/{name}")
    stream.ingest_trip_lines(spark, folders)
    # Deliver the first file again under a new name, then the rest.
    first = spark.read.parquet(f"{landing}/{names[0]}")
    first.coalesce(1).write.parquet(f"{scratch}/again")
    # The repeat gets a new name, so the stream treats it as a new file.
    (again,) = [f for f in os.listdir(f"{scratch}/again") if f.endswith(".parquet")]
    os.rename(f"{scratch}/again/{again}", f"{landing}/repeat-{names[0]}")
    for name in names[2:]:
        os.rename(f"{staging}/{name}", f"{landing}/{name}")
    sink = stream.ingest_trip_lines(spark, folders)
    assert_same_rows(
        stream.accepted_trip_lines(spark, sink).collect(), ingest.good_trips(lines).collect()
    )
    assert_same_rows(
        stream.rejected_trip_lines(spark, sink).collect(), ingest.bad_lines(lines).collect()
    )


def test_continuous_mode_reads_what_is_committed(spark, scratch, odd):
    trips, _ = odd
    landing = f"{scratch}/landing"
    _split_into_files(trips, landing, 2, "trips")
    folders = stream.StreamFolders(landing, f"{scratch}/checkpoint", f"{scratch}/sink")
    early = stream.ingest_trips(spark, folders, available_now=False)
    assert early.columns == trips.columns
    (query,) = [q for q in spark.streams.active]
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(stream.ingest_trips(spark, folders).collect(), trips.collect())


def test_quiet_zones_over_batches_and_a_restart(spark, scratch, odd):
    trips, _ = odd
    result = _two_runs(spark, scratch, trips, quiet.quiet_zones)
    assert_same_rows(result.collect(), duck(tables_dir("odd")).sql(quiet.QUIET_ZONES_SQL).fetchall())
    # Raised once and not withdrawn since: exactly the spells of the result.
    alerts = quiet.quiet_alerts(spark, f"{scratch}/sink")
    stands = F.sum(F.when(F.col("change") == "raised", 1).otherwise(-1))
    open_alerts = alerts.groupBy("pu_location_id", "quiet_from").agg(stands.alias("n"), F.max("batch_id"))
    assert {r.n for r in open_alerts.collect()} == {0, 1}
    assert_same_rows(open_alerts.where("n = 1").select("pu_location_id", "quiet_from").collect(), result.select("pu_location_id", "quiet_from").collect())


def test_late_trips_correct_a_quiet_spell(spark, scratch):
    folders = _folders(scratch, f"{scratch}/landing")
    os.makedirs(folders.landing_dir)
    seen = []
    for hours in ([0, 30], [12], [6, 36.0001], [18, 24]):
        at = lambda h: f"2025-11-0{int(1 + h // 24)} {int(h % 24):02d}:00:{'01' if h % 1 else '00'}"
        make_trips(spark, [{"tpep_pickup_datetime": at(h), "PULocationID": 7} for h in hours]).coalesce(1).write.parquet(f"{scratch}/new-{len(seen)}")
        (name,) = [f for f in os.listdir(f"{scratch}/new-{len(seen)}") if f.endswith(".parquet")]
        os.rename(f"{scratch}/new-{len(seen)}/{name}", f"{folders.landing_dir}/{name}")
        seen.append([(r.quiet_from.hour, r.quiet_hours) for r in quiet.quiet_zones(spark, folders).orderBy("quiet_from").collect()])
    # Six hours exactly aren't quiet, a second more is.
    assert seen == [[(0, 30.0)], [(0, 12.0), (12, 18.0)], [(12, 18.0), (6, 6 + 1 / 3600)], [(6, 6 + 1 / 3600)]]
    changes = [(r.quiet_from.hour, r.change) for r in quiet.quiet_alerts(spark, folders.sink_dir).orderBy("batch_id", "quiet_from").collect()]
    assert changes == [(0, "raised"), (12, "raised"), (0, "withdrawn"), (6, "raised"), (12, "withdrawn")]

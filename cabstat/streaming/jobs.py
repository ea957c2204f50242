"""Streaming jobs: ingest, running counts and a lateness-bounded hourly count.

Each job starts one streaming query over a landing folder, keeps its progress in
``checkpoint_dir`` and, run with ``available_now=True``, processes every file present
and stops; run again with the same folders it resumes where it stopped, and a file
already processed is never read again. With ``available_now=False`` the query keeps
running (see ``spark.streams.active``) with a one-minute trigger, and the returned
DataFrame reads what has been committed so far. Results:

* trip ingest appends to a Parquet file sink, whose commit log makes each batch's
  files visible exactly once; the feed ingest writes each batch to its own folder of
  a typed trips table and a quarantine table, rewritten whole if the batch replays;
* running counts keep their state in Spark's state store and write the complete,
  small result of each batch as a ``SnapshotTable`` version;
* the location upsert adds each batch's counts to the previous version of its
  keyed table, so a replayed batch is merged once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from cabstat.functions.time import (
    MICROS_PER_HOUR,
    as_time,
    day_of_month,
    duration_hours,
    duration_hours_whole,
    epoch_micros,
    pickup_date,
    start_of,
)
from cabstat.operators.frequency import count_by, ranked_top_k, value_counts
from cabstat.operators.lookup import ZoneLookup
from cabstat.plans import calendar
from cabstat.plans import zones as zone_plans
from cabstat.plans.ingest import REJECT_COLUMNS, TYPED_COLUMNS, parse_lines
from cabstat.schema import DROPOFF, LINE_NO, PICKUP, PU_LOCATION, SOURCE_FILE, TRIP_SCHEMA
from cabstat.streaming.snapshots import SnapshotTable
from cabstat.streaming.sources import trip_line_stream, trip_stream


@dataclass(frozen=True)
class StreamFolders:
    """Where a streaming job reads, keeps its progress and writes its result."""

    landing_dir: str
    checkpoint_dir: str
    sink_dir: str
    glob: str = "*.parquet"
    max_files_per_trigger: int | None = 1000


def _run(writer, available_now: bool) -> StreamingQuery:
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
        # A failed batch stops the query; surface its error instead of a partial result.
        if query.exception() is not None:
            raise query.exception()
    return query


def _read_sink(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A file sink's committed rows; an empty table before its first batch commits."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _trips(spark: SparkSession, folders: StreamFolders) -> DataFrame:
    return trip_stream(spark, folders.landing_dir, folders.glob, folders.max_files_per_trigger)


# --- ingest ------------------------------------------------------------------------


def ingest_trips(spark: SparkSession, folders: StreamFolders, available_now: bool = True) -> DataFrame:
    """Append arriving trip files to a Parquet trips table, each row exactly once."""
    writer = (
        _trips(spark, folders)
        .writeStream.format("parquet")
        .option("checkpointLocation", folders.checkpoint_dir)
        .option("path", folders.sink_dir)
        .outputMode("append")
    )
    _run(writer, available_now)
    return _read_sink(spark, folders.sink_dir, TRIP_SCHEMA)


def ingest_trip_lines(spark: SparkSession, folders: StreamFolders, available_now: bool = True) -> str:
    """Parse arriving raw trip lines into a typed trips table and a quarantine table.

    Repeat deliveries are dropped against every line key seen so far, kept in the
    state store (configure the RocksDB state store provider for large feeds). Each
    micro-batch is parsed once, held for the batch only, and written to both tables
    as their ``batch_id=N`` folder with overwrite: a batch replayed after a failure
    rewrites its folders, so no line is appended twice. Read the tables with
    ``accepted_trip_lines`` and ``rejected_trip_lines``.
    """
    lines = trip_line_stream(spark, folders.landing_dir, folders.glob, folders.max_files_per_trigger)
    parsed = parse_lines(lines.dropDuplicates([SOURCE_FILE, LINE_NO]))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            good = batch.where("bad_column IS NULL").select(*TYPED_COLUMNS)
            bad = batch.where("bad_column IS NOT NULL").select(*REJECT_COLUMNS)
            good.write.mode("overwrite").parquet(f"{_accepted_dir(folders.sink_dir)}/batch_id={batch_id}")
            bad.write.mode("overwrite").parquet(f"{_rejected_dir(folders.sink_dir)}/batch_id={batch_id}")
        finally:
            batch.unpersist()

    writer = parsed.writeStream.option("checkpointLocation", folders.checkpoint_dir).foreachBatch(write_batch)
    _run(writer, available_now)
    return folders.sink_dir


def _accepted_dir(sink_dir: str) -> str:
    return f"{sink_dir.rstrip('/')}/accepted"


def _rejected_dir(sink_dir: str) -> str:
    return f"{sink_dir.rstrip('/')}/rejected"


_ACCEPTED_LINES = (
    "source_file string, line_no bigint, VendorID int, tpep_pickup_datetime timestamp_ntz, "
    "tpep_dropoff_datetime timestamp_ntz, passenger_count bigint, trip_distance double, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, total_amount double"
)
_REJECTED_LINES = "source_file string, line_no bigint, bad_column string, raw_value string"


def accepted_trip_lines(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The typed trips parsed from accepted lines, over every batch written."""
    return _read_sink(spark, _accepted_dir(sink_dir), _ACCEPTED_LINES).select(*TYPED_COLUMNS)


def rejected_trip_lines(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The quarantined lines, over every batch written."""
    return _read_sink(spark, _rejected_dir(sink_dir), _REJECTED_LINES).select(*REJECT_COLUMNS)


# --- running results as snapshots --------------------------------------------------


def _snapshot_stream(
    spark: SparkSession,
    aggregated: DataFrame,
    folders: StreamFolders,
    finish,
    available_now: bool,
) -> None:
    """Run a complete-mode aggregation, writing ``finish(result)`` per batch as a version."""
    table = SnapshotTable(folders.sink_dir)

    def write_version(batch: DataFrame, batch_id: int) -> None:
        table.write(finish(batch), batch_id)

    writer = (
        aggregated.writeStream.outputMode("complete")
        .option("checkpointLocation", folders.checkpoint_dir)
        .foreachBatch(write_version)
    )
    _run(writer, available_now)


def trips_per_date(spark: SparkSession, folders: StreamFolders, available_now: bool = True) -> DataFrame:
    """Running trips per calendar pickup date; late rows count in their own date."""
    counts = count_by(_trips(spark, folders), pickup_date(PICKUP).alias("pickup_date"))
    _snapshot_stream(spark, counts, folders, lambda b: b, available_now)
    return SnapshotTable(folders.sink_dir).read(spark, "pickup_date date, n_trips bigint")


def longest_trip(spark: SparkSession, folders: StreamFolders, available_now: bool = True) -> DataFrame:
    """Running row count and longest exact and whole-second durations."""
    summary = _trips(spark, folders).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.max(duration_hours(PICKUP, DROPOFF)).alias("max_duration_hours"),
        F.max(duration_hours_whole(PICKUP, DROPOFF)).alias("max_duration_whole_hours"),
    )
    _snapshot_stream(spark, summary, folders, lambda b: b, available_now)
    return SnapshotTable(folders.sink_dir).read(
        spark, "n_trips bigint, max_duration_hours double, max_duration_whole_hours double"
    )


def trips_on_day(
    spark: SparkSession, folders: StreamFolders, day: int = 15, available_now: bool = True
) -> DataFrame:
    """Running count of day-``day`` trips and their share of all rows seen."""
    summary = _trips(spark, folders).agg(
        F.count_if(day_of_month(PICKUP) == F.lit(day)).alias("n_trips"),
        F.count(F.lit(1)).alias("n_rows"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "n_trips", F.try_divide(F.col("n_trips") * F.lit(100.0), F.col("n_rows")).alias("pct")
        )

    _snapshot_stream(spark, summary, folders, finish, available_now)
    return SnapshotTable(folders.sink_dir).read(spark, "n_trips bigint, pct double")


def top_pickup_zones(
    spark: SparkSession,
    folders: StreamFolders,
    zones: DataFrame,
    k: int = 5,
    available_now: bool = True,
) -> DataFrame:
    """The ``k`` busiest pickup ids over everything seen, ranked and named.

    The state holds one count per pickup id; each batch ranks that small table.
    """
    lookup = ZoneLookup.of(zones)
    counts = value_counts(_trips(spark, folders), PU_LOCATION, "pu_location_id")

    def finish(batch: DataFrame) -> DataFrame:
        top = ranked_top_k(batch, [F.col("n_trips").desc(), F.col("pu_location_id").asc()], k)
        named = lookup.attach(top, "pu_location_id", zone_as="zone", missing_zone="Unknown")
        return named.select("rank", "pu_location_id", "zone", "n_trips")

    _snapshot_stream(spark, counts, folders, finish, available_now)
    return SnapshotTable(folders.sink_dir).read(
        spark, "rank int, pu_location_id int, zone string, n_trips bigint"
    )


# --- keyed upsert ------------------------------------------------------------------


def merge_location_counts(
    previous: DataFrame | None, batch_counts: DataFrame, lookup: ZoneLookup
) -> DataFrame:
    """Add one batch's counts per pickup id to the previous table: new ids insert,
    known ids add. Both sides hold one row per id."""
    batch_counts = batch_counts.select("pu_location_id", F.col("n_trips").alias("_new"))
    if previous is None:
        merged = batch_counts.select("pu_location_id", F.col("_new").alias("n_trips"))
    else:
        merged = previous.select("pu_location_id", F.col("n_trips").alias("_old")).join(
            batch_counts, "pu_location_id", "full_outer"
        ).select(
            "pu_location_id",
            (F.coalesce("_old", F.lit(0)) + F.coalesce("_new", F.lit(0))).alias("n_trips"),
        )
    named = lookup.attach(merged, "pu_location_id", zone_as="zone", missing_zone="Unknown")
    return named.select("pu_location_id", "zone", F.col("n_trips").cast("bigint").alias("n_trips"))


def zone_counts_upsert(
    spark: SparkSession, folders: StreamFolders, zones: DataFrame, available_now: bool = True
) -> DataFrame:
    """Merge each batch's pickup counts per location into a keyed table.

    The batch's counts are merged into the newest version written before this batch,
    so replaying a batch after a failure rewrites its version instead of adding again.
    """
    lookup = ZoneLookup.of(zones)
    table = SnapshotTable(folders.sink_dir)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        counts = value_counts(batch, PU_LOCATION, "pu_location_id")
        previous = table.latest(batch.sparkSession, before=batch_id)
        table.write(merge_location_counts(previous, counts, lookup), batch_id)

    writer = _trips(spark, folders).writeStream.option(
        "checkpointLocation", folders.checkpoint_dir
    ).foreachBatch(upsert)
    _run(writer, available_now)
    return table.read(spark, "pu_location_id int, zone string, n_trips bigint")


# --- event-time windows ------------------------------------------------------------


def hourly_counts_watermark(
    spark: SparkSession,
    folders: StreamFolders,
    lateness: str = "1 day",
    available_now: bool = True,
) -> DataFrame:
    """Pickups per one-hour window, for the windows that the watermark has closed.

    After each batch the watermark moves to ``lateness`` before the time that 99 % of the
    batch's pickups don't exceed, so a few meters with a clock running ahead close nothing.
    A trip that arrives after its window has closed isn't counted but goes to a table of
    its own, see ``late_trips``: closed, open and late trips together are all with a pickup
    time. Later runs close the windows still open, see ``hourly_counts``.
    """
    table = SnapshotTable(f"{folders.sink_dir}/windows")

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        previous = table.read(batch.sparkSession, _HOURLY_STATE, before=batch_id)
        watermark = previous.agg(F.max("closed_before")).first()[0]
        closed_before = F.lit(watermark).cast("timestamp_ntz")
        trips = batch.where(F.col(PICKUP).isNotNull()).withColumn("_hour", start_of(PICKUP, MICROS_PER_HOUR))
        is_late = F.coalesce(F.col("_hour") < closed_before, F.lit(False))
        trips.where(is_late).drop("_hour").write.mode("overwrite").parquet(_late_dir(folders.sink_dir, batch_id))

        newest = trips.agg(F.percentile_approx(epoch_micros(PICKUP), 0.99, 10_000)).first()[0]
        reached = start_of(as_time(F.lit(newest).cast("bigint")) - F.expr(f"INTERVAL {lateness}"), MICROS_PER_HOUR)
        counts = trips.where(~is_late).groupBy(F.col("_hour").alias("window_start")).agg(F.count(F.lit(1)).alias("n_trips"))
        merged = previous.select("window_start", "n_trips").unionByName(counts).groupBy("window_start").agg(F.sum("n_trips").alias("n_trips"))
        table.write(merged.withColumn("closed_before", F.greatest(reached, closed_before)), batch_id)

    writer = _trips(spark, folders).writeStream.option("checkpointLocation", folders.checkpoint_dir).foreachBatch(count_batch)
    _run(writer, available_now)
    return hourly_counts(spark, folders.sink_dir).where("closed").drop("closed")


_HOURLY_STATE = "window_start timestamp_ntz, n_trips bigint, closed_before timestamp_ntz"


def _late_dir(sink_dir: str, batch_id: int | None = None) -> str:
    return f"{sink_dir.rstrip('/')}/late" + ("" if batch_id is None else f"/batch_id={batch_id}")


def hourly_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Every hour window counted so far, with whether the watermark has ``closed`` it."""
    return SnapshotTable(f"{sink_dir}/windows").read(spark, _HOURLY_STATE).select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
        "n_trips",
        F.coalesce(F.col("window_start") < F.col("closed_before"), F.lit(False)).alias("closed"),
    )


def late_trips(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The trips that arrived after their hour window had closed, over every batch."""
    return _read_sink(spark, _late_dir(sink_dir), TRIP_SCHEMA).select(*TRIP_SCHEMA.fieldNames())


# SQL stating what each stream's final result equals over the whole trip table.
INGESTED_TRIPS_SQL = "SELECT * FROM trips"

TRIPS_PER_DATE_SQL = """
SELECT tpep_pickup_datetime::DATE AS pickup_date, count(*) AS n_trips FROM trips GROUP BY 1
"""

LONGEST_TRIP_SQL = """
SELECT count(*) AS n_trips,
       max(date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 3600000000.0::DOUBLE)
         AS max_duration_hours,
       max(date_diff('second', date_trunc('second', tpep_pickup_datetime),
                     date_trunc('second', tpep_dropoff_datetime)) / 3600.0::DOUBLE) AS max_duration_whole_hours
FROM trips
"""

# The running day-15 share and top zones end equal to their batch answers.
TRIPS_ON_DAY_SQL = calendar.TRIPS_ON_DAY_SQL
TOP_PICKUP_ZONES_SQL = zone_plans.TOP_PICKUP_ZONES_SQL

ZONE_COUNTS_UPSERT_SQL = """
SELECT c.pu_location_id, if(z.LocationID IS NULL, 'Unknown', z.Zone) AS zone, c.n_trips
FROM (SELECT PULocationID AS pu_location_id, count(*) AS n_trips FROM trips
      WHERE PULocationID IS NOT NULL GROUP BY 1) c
LEFT JOIN zones z ON c.pu_location_id = z.LocationID
"""

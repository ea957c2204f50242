"""Alerts for zones without a pickup for hours, right also when trips arrive late.

A zone's pickups are kept as busy stretches: from one pickup to another with no gap longer
than the limit. A late trip can only lengthen, join or add stretches, so these small
intervals are all that has to be remembered. The gaps between them are the quiet spells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabstat.functions.time import MICROS_PER_HOUR, duration_hours, in_month, micros_between, start_of
from cabstat.plans.cleaning import REPORT_MONTH
from cabstat.schema import PICKUP, PU_LOCATION
from cabstat.streaming.jobs import StreamFolders, _read_sink, _run, _trips
from cabstat.streaming.snapshots import SnapshotTable

_STRETCHES = "pu_location_id int, first timestamp_ntz, last timestamp_ntz"
_ALERTS = "pu_location_id int, quiet_from timestamp_ntz, change string, batch_id bigint"


def _joined(stretches: DataFrame, hours: float) -> DataFrame:
    """Stretches of a zone that lie no more than ``hours`` apart, as one."""
    in_zone = Window.partitionBy("pu_location_id").orderBy("first", "last")
    so_far = F.max("last").over(in_zone.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(micros_between(so_far, "first") > hours * MICROS_PER_HOUR, F.lit(True))
    numbered = stretches.withColumn("_apart", apart.cast("int")).withColumn("_stretch", F.sum("_apart").over(in_zone.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("pu_location_id", "_stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_stretch")


def _spells(stretches: DataFrame, hours: float) -> DataFrame:
    """What lies between a zone's stretches, and after its last one if that is long enough ago."""
    following = F.lead("first").over(Window.partitionBy("pu_location_id").orderBy("first"))
    newest = stretches.agg(F.max("last")).scalar()
    until = F.coalesce("quiet_until", newest)
    return (
        stretches.select("pu_location_id", F.col("last").alias("quiet_from"), following.alias("quiet_until"))
        .where(micros_between("quiet_from", until) > hours * MICROS_PER_HOUR)
        .withColumn("quiet_hours", duration_hours("quiet_from", until))
    )


def quiet_zones(
    spark: SparkSession, folders: StreamFolders, hours: float = 6, month: str = REPORT_MONTH, available_now: bool = True
) -> DataFrame:
    """Every spell of more than ``hours`` without a pickup in a zone, as far as trips have arrived.

    An open spell has no ``quiet_until``; it lasts until the newest pickup anywhere. Pickups
    outside ``month`` don't count. Each batch also writes its alerts, see ``quiet_alerts``.
    """
    table = SnapshotTable(f"{folders.sink_dir}/stretches")

    def watch(batch: DataFrame, batch_id: int) -> None:
        known = table.read(batch.sparkSession, _STRETCHES, before=batch_id)
        # First and last pickup of an hour say all that matters of it, so a busy zone stays small.
        arrived = batch.where(in_month(PICKUP, month) & F.col(PU_LOCATION).isNotNull()).groupBy(
            F.col(PU_LOCATION).alias("pu_location_id"), start_of(PICKUP, MICROS_PER_HOUR).alias("_hour")
        ).agg(F.min(PICKUP).alias("first"), F.max(PICKUP).alias("last"))
        table.write(_joined(known.unionByName(arrived.drop("_hour")), hours), batch_id)
        now = table.latest(batch.sparkSession)
        before, after = (_spells(s, hours).select("pu_location_id", "quiet_from") for s in (known, now))
        raised = after.exceptAll(before).withColumn("change", F.lit("raised"))
        withdrawn = before.exceptAll(after).withColumn("change", F.lit("withdrawn"))
        raised.unionByName(withdrawn).write.mode("overwrite").parquet(f"{folders.sink_dir}/alerts/batch_id={batch_id}")

    _run(_trips(spark, folders).writeStream.option("checkpointLocation", folders.checkpoint_dir).foreachBatch(watch), available_now)
    return _spells(table.read(spark, _STRETCHES), hours)


def quiet_alerts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """One ``raised`` row per quiet spell, and ``withdrawn`` where a late trip has proved it wrong."""
    return _read_sink(spark, f"{sink_dir}/alerts", _ALERTS).select("batch_id", "pu_location_id", "quiet_from", "change")


QUIET_ZONES_SQL = """
WITH p AS (SELECT DISTINCT PULocationID AS z, tpep_pickup_datetime AS t FROM trips
           WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime >= '2025-11-01' AND tpep_pickup_datetime < '2025-12-01'),
s AS (SELECT z, t, lead(t) OVER (PARTITION BY z ORDER BY t) AS u, max(t) OVER () AS newest FROM p)
SELECT z AS pu_location_id, t AS quiet_from, u AS quiet_until, date_diff('microsecond', t, coalesce(u, newest)) / 3600000000.0::DOUBLE AS quiet_hours
FROM s WHERE coalesce(u, newest) > t + INTERVAL 6 HOUR
"""

"""What the text feed adds to the trip table, and which of its lines arrive late."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstat.functions.time import MICROS_PER_HOUR, micros_between
from cabstat.plans.ingest import PARSED_TRIP_LINES_SQL, good_trips, parse_lines
from cabstat.schema import DO_LOCATION, LINE_NO, PICKUP, PU_LOCATION, SOURCE_FILE, VENDOR

# Lines of one file that a single task looks at in order.
LINES_PER_BLOCK = 100_000

# Largest delivery whose keys, four columns of 24 bytes, are sent to every task.
MAX_BROADCAST_TRIPS = 1_000_000

SAME_TRIP = [VENDOR, PICKUP, PU_LOCATION, DO_LOCATION]


def late_trip_lines(lines: DataFrame, lines_per_block: int = LINES_PER_BLOCK) -> DataFrame:
    """Accepted lines picked up over a day before the newest pickup delivered ahead of them.

    A file is read in blocks: the newest pickup of all earlier blocks comes from a small
    table of block maxima, so a file of any length is spread over many tasks. A repeated
    line changes nothing, since a line is never a day older than its own copy.
    """
    block = F.floor(F.col(LINE_NO) / lines_per_block).alias("_block")
    good = parse_lines(lines).where("bad_column IS NULL").select(SOURCE_FILE, LINE_NO, PICKUP, block)

    def before(*keys: str) -> Window:
        return Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, -1)

    blocks = good.groupBy(SOURCE_FILE, "_block").agg(F.max(PICKUP).alias("_newest"))
    blocks = blocks.withColumn("_earlier", F.max("_newest").over(before(SOURCE_FILE, "_block"))).drop("_newest")
    within = good.withColumn("_within", F.max(PICKUP).over(before(SOURCE_FILE, "_block", LINE_NO)))
    behind = within.join(blocks, [SOURCE_FILE, "_block"]).select(
        SOURCE_FILE, LINE_NO, PICKUP, F.greatest("_within", "_earlier").alias("newest_pickup")
    )
    hours = micros_between(PICKUP, "newest_pickup") / F.lit(float(MICROS_PER_HOUR))
    late = micros_between(PICKUP, "newest_pickup") > F.lit(24 * MICROS_PER_HOUR)
    return behind.where(late).withColumn("hours_late", hours).distinct()


LATE_TRIP_LINES_SQL = f"""
SELECT *, date_diff('microsecond', tpep_pickup_datetime, newest_pickup) / 3600000000.0::DOUBLE AS hours_late
FROM (SELECT source_file, line_no, tpep_pickup_datetime,
             max(tpep_pickup_datetime) OVER (PARTITION BY source_file ORDER BY line_no
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_pickup
      FROM ({PARSED_TRIP_LINES_SQL}))
WHERE tpep_pickup_datetime < newest_pickup - INTERVAL 1 DAY
"""


def new_trips(trips: DataFrame, lines: DataFrame, max_broadcast_rows: int = MAX_BROADCAST_TRIPS) -> DataFrame:
    """One row for each feed trip that ``trips`` doesn't hold, with the line it comes from.

    Two records are the same trip when vendor, pickup time and both places are equal, null
    equal to null. Of several lines for one trip, the first by file name and line number is
    taken. A delivery of up to ``max_broadcast_rows`` lines is sent to where the table's rows
    lie, so that these are not shuffled; only a larger one is joined by shuffling both.
    """
    feed = good_trips(lines)
    first = feed.groupBy(*SAME_TRIP).agg(
        F.min(F.struct(SOURCE_FILE, LINE_NO, *[c for c in feed.columns if c not in (SOURCE_FILE, LINE_NO, *SAME_TRIP)])).alias("_line")
    ).select(*SAME_TRIP, "_line.*")
    same = lambda a, b: [a[c].eqNullSafe(b[f"_held_{c}"]) for c in SAME_TRIP]
    held = trips.select(*[F.col(c).alias(f"_held_{c}") for c in SAME_TRIP])
    if lines.select(LINE_NO).limit(max_broadcast_rows + 1).count() <= max_broadcast_rows:
        delivered = first.select(*SAME_TRIP)
        held = F.broadcast(held.join(F.broadcast(delivered), same(delivered, held), "left_semi").distinct())
    return first.join(held, same(first, held), "left_anti")


def merge_feed(trips: DataFrame, lines: DataFrame) -> DataFrame:
    """The trip table plus the feed's ``new_trips``.

    ``source_file`` and ``line_no`` say where an added row comes from; a table that has them
    already, the result of an earlier merge, keeps them. Merging the same feed again adds
    nothing.
    """
    return with_origin(trips).unionByName(new_trips(trips, lines), allowMissingColumns=True)


def with_origin(trips: DataFrame) -> DataFrame:
    """``trips`` with ``source_file`` and ``line_no``, null where the table doesn't have them."""
    if SOURCE_FILE in trips.columns:
        return trips
    return trips.withColumns({SOURCE_FILE: F.lit(None).cast("string"), LINE_NO: F.lit(None).cast("bigint")})


def append_feed(folder: str, lines: DataFrame) -> None:
    """Adds the feed's new trips to the trip table in ``folder``, whose files stay as they are."""
    held = lines.sparkSession.read.parquet(folder)
    added = held.limit(0).unionByName(new_trips(held, lines), allowMissingColumns=True)
    added.write.mode("append").parquet(folder)


MERGED_FEED_SQL = f"""
SELECT *, NULL::VARCHAR AS source_file, NULL::BIGINT AS line_no FROM trips
UNION ALL BY NAME
SELECT * FROM ({PARSED_TRIP_LINES_SQL}) f
WHERE NOT EXISTS (SELECT 1 FROM trips t
                  WHERE t.VendorID IS NOT DISTINCT FROM f.VendorID AND t.tpep_pickup_datetime = f.tpep_pickup_datetime
                    AND t.PULocationID IS NOT DISTINCT FROM f.PULocationID
                    AND t.DOLocationID IS NOT DISTINCT FROM f.DOLocationID)
QUALIFY row_number() OVER (PARTITION BY VendorID, tpep_pickup_datetime, PULocationID, DOLocationID
                           ORDER BY source_file, line_no) = 1
"""

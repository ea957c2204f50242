"""The zone lookup as a quoted CSV file: writing it and reading it back.

The file has a header line ``LocationID,Borough,Zone,service_zone``, strings in double
quotes (embedded quotes doubled), CRLF line ends and UTF-8 text; a null string is an
empty unquoted field, so it reads back as null while the text ``N/A`` stays text.
Spark's CSV writer allows only one-character line separators, so lines are formatted
with built-in string functions and written with the text writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabstat.schema import BOROUGH, LOCATION_ID, SERVICE_ZONE, ZONE

ZONE_CSV_COLUMNS = [LOCATION_ID, BOROUGH, ZONE, SERVICE_ZONE]


def _quoted(column: str) -> F.Column:
    text = F.col(column).cast("string")
    return F.when(text.isNull(), F.lit("")).otherwise(
        F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    )


def zone_csv_lines(zones: DataFrame) -> DataFrame:
    """Header plus one CSV line per zone, in LocationID order, as a single partition.

    The lookup is a small dimension table, so one partition keeps the header first.
    """
    spark = zones.sparkSession
    header = spark.createDataFrame([(0, ",".join(ZONE_CSV_COLUMNS))], "part int, value string")
    rows = zones.select(
        F.lit(1).alias("part"),
        F.col(LOCATION_ID).cast("bigint").alias("_id"),
        F.concat_ws(
            ",",
            F.coalesce(F.col(LOCATION_ID).cast("string"), F.lit("")),
            _quoted(BOROUGH),
            _quoted(ZONE),
            _quoted(SERVICE_ZONE),
        ).alias("value"),
    )
    return (
        header.withColumn("_id", F.lit(None).cast("bigint"))
        .select("part", "_id", "value")
        .unionByName(rows)
        .repartition(1)
        .sortWithinPartitions("part", "_id")
        .select("value")
    )


def write_zone_csv(zones: DataFrame, folder: str) -> str:
    """Write ``zones`` as one quoted CRLF CSV file under ``folder``, replacing it."""
    zone_csv_lines(zones).write.mode("overwrite").option("lineSep", "\r\n").text(folder)
    return folder


def read_zone_csv(
    spark: SparkSession, path: str, null_value: str | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Read a zone CSV with its header and column types inferred from the values.

    Pass ``schema=ZONE_SCHEMA`` to use the file as the lookup of the trip analyses: names
    then stay text whatever they look like.

    Only empty unquoted fields are null by default, so the text ``N/A`` stays text;
    pass ``null_value="N/A"`` to read that placeholder as null instead (it applies to
    quoted fields too).
    """
    reader = (
        spark.read.option("header", "true")
        .option("multiLine", "true")
        .option("encoding", "UTF-8")
        # Quotes are doubled inside quotes, and a backslash is a character like any other.
        .option("escape", '"')
    )
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)

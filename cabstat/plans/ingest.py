"""Parsing the raw trip-line feed into a typed trips table plus a quarantine.

Every field arrives as untrimmed text. A line is accepted when every non-null field
parses (see ``cabstat.functions.parse``) and it has a pickup time; otherwise it is
quarantined with the first failing field, in table column order, and that field's
text exactly as received. A line delivered twice (same ``source_file`` and
``line_no``, identical content) is kept once.

Accepted and rejected lines go to two tables, each written in a pass of its own over the
feed: only the rows of that table are shuffled, and nothing is cached between the passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstat.functions.parse import FIELD_KINDS, cleaned, parse_clean
from cabstat.schema import DROPOFF, LINE_NO, PICKUP, SOURCE_FILE

# Parsed type of each raw field, in table column order (the order bad fields are named in).
FIELD_TYPES = {
    "VendorID": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "PULocationID": "int",
    "DOLocationID": "int",
    "payment_type": "bigint",
    "fare_amount": "double",
    "total_amount": "double",
}

TYPED_COLUMNS = [SOURCE_FILE, LINE_NO, *FIELD_TYPES]
REJECT_COLUMNS = [SOURCE_FILE, LINE_NO, "bad_column", "raw_value"]


def parse_lines(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields, and ``bad_column`` and ``raw_value`` (null for good lines).

    Each step is a projection of its own, so no field is trimmed or parsed twice.
    """
    clean = lines.select("*", *[cleaned(F.col(field)).alias(f"_clean_{field}") for field in FIELD_TYPES])
    parsed = clean.select(
        "*", *[parse_clean(F.col(f"_clean_{field}"), kind).alias(f"_typed_{field}") for field, kind in FIELD_TYPES.items()]
    )
    failed = {
        field: F.col(f"_typed_{field}").isNull()
        & (F.lit(True) if field == PICKUP else F.col(f"_clean_{field}").isNotNull())
        for field in FIELD_TYPES
    }
    judged = parsed.select("*", F.coalesce(*[F.when(bad, F.lit(field)) for field, bad in failed.items()]).alias("bad_column"))
    raw_value = F.coalesce(*[F.when(F.col("bad_column") == field, F.col(field)) for field in FIELD_TYPES])
    return judged.select(
        SOURCE_FILE,
        LINE_NO,
        *[F.col(f"_typed_{field}").alias(field) for field in FIELD_TYPES],
        "bad_column",
        raw_value.alias("raw_value"),
    )


def good_trips(lines: DataFrame) -> DataFrame:
    """The typed trips of all accepted lines, each delivered line once.

    Repeat deliveries are identical, so they are removed as equal rows, after parsing,
    when a row is smaller than its text.
    """
    return parse_lines(lines).where("bad_column IS NULL").select(*TYPED_COLUMNS).distinct()


def bad_lines(lines: DataFrame) -> DataFrame:
    """The rejected lines with their first bad field and its raw text, each line once."""
    return parse_lines(lines).where("bad_column IS NOT NULL").select(*REJECT_COLUMNS).distinct()


def with_strict_times(lines: DataFrame) -> DataFrame:
    """The same lines, but reading one whose time text is no timestamp fails the job."""

    def checked(field: str) -> Column:
        text = cleaned(F.col(field))
        unreadable = text.isNotNull() & parse_clean(text, "timestamp_ntz").isNull()
        message = F.concat(F.lit(f"unreadable {field}: "), F.col(field))
        return F.when(unreadable, F.raise_error(message).cast("string")).otherwise(F.col(field))

    return lines.withColumns({field: checked(field) for field in (PICKUP, DROPOFF)})


def line_times(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Both text times of every line as timestamps, null where there is no readable time.

    With ``strict``, text that is no timestamp fails the job instead.
    """
    lines = with_strict_times(lines) if strict else lines
    times = {"pickup_ts": PICKUP, "dropoff_ts": DROPOFF}
    return lines.select(
        SOURCE_FILE, LINE_NO, *[parse_clean(cleaned(F.col(c)), "timestamp_ntz").alias(name) for name, c in times.items()]
    )


def write_trip_table(lines: DataFrame, folder: str) -> str:
    """Write the accepted lines as a typed trips table, replacing what ``folder`` held."""
    good_trips(lines).write.mode("overwrite").parquet(folder)
    return folder


def write_quarantine(lines: DataFrame, folder: str) -> str:
    """Write the rejected lines as a quarantine table, replacing what ``folder`` held."""
    bad_lines(lines).write.mode("overwrite").parquet(folder)
    return folder


# DuckDB types matching the parsed Spark types, for the SQL statement of the rules.
_SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "double": "DOUBLE", "timestamp_ntz": "TIMESTAMP"}


def _sql_value(field: str, kind: str) -> str:
    """SQL for the typed value of a text field, null unless its layout is right."""
    text = f"nullif(trim({field}, ' '), '')"
    return f"CASE WHEN regexp_full_match({text}, '{FIELD_KINDS[kind][1]}') THEN TRY_CAST({text} AS {_SQL_TYPES[kind]}) END"


def _feed_sql(accepted: bool) -> str:
    """SQL stating the feed rules: trim, layout check, typed cast, first bad field."""
    parsed, bad = [], []
    for field, kind in FIELD_TYPES.items():
        text = f"nullif(trim({field}, ' '), '')"
        value = _sql_value(field, kind)
        parsed.append(f"{value} AS {field}")
        if field == PICKUP:
            bad.append((field, f"({value}) IS NULL"))
        else:
            bad.append((field, f"({text}) IS NOT NULL AND ({value}) IS NULL"))
    bad_column = "CASE " + " ".join(f"WHEN {cond} THEN '{field}'" for field, cond in bad) + " END"
    raw_value = "CASE " + " ".join(f"WHEN {cond} THEN {field}" for field, cond in bad) + " END"
    inner = (
        f"SELECT source_file, line_no, {', '.join(parsed)}, {bad_column} AS bad_column, "
        f"{raw_value} AS raw_value FROM (SELECT DISTINCT * FROM trip_lines)"
    )
    if accepted:
        return f"SELECT {', '.join(TYPED_COLUMNS)} FROM ({inner}) WHERE bad_column IS NULL"
    return f"SELECT {', '.join(REJECT_COLUMNS)} FROM ({inner}) WHERE bad_column IS NOT NULL"


PARSED_TRIP_LINES_SQL = _feed_sql(accepted=True)
REJECTED_TRIP_LINES_SQL = _feed_sql(accepted=False)
LINE_TIMES_SQL = f"""
SELECT source_file, line_no, {_sql_value(PICKUP, "timestamp_ntz")} AS pickup_ts, {_sql_value(DROPOFF, "timestamp_ntz")} AS dropoff_ts
FROM trip_lines
"""

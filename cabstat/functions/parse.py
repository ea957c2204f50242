"""Strict parsing of trip fields that arrive as text.

Rules, applied after trimming leading and trailing spaces (an empty field is null):

* integers: an optional minus and ASCII digits only, within the 32- or 64-bit range;
* decimals: an optional minus, digits, and optionally a point followed by digits;
  commas, currency signs, exponents and any other text are bad;
* timestamps: ``yyyy-MM-dd HH:mm:ss`` with an optional point and 1 to 6 digits, naming
  a real calendar date and time of day.

The layout is checked with an anchored regular expression first, because Spark's own
casts are lenient (they accept ``T`` separators, surrounding spaces and other digits);
the cast then checks range and calendar validity and yields null when it fails. A field
is bad when its cleaned text is not null but its typed value is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Spark type each kind of field is parsed to, with the layout it must match.
FIELD_KINDS = {
    "int": ("int", INTEGER_PATTERN),
    "bigint": ("bigint", INTEGER_PATTERN),
    "double": ("double", DECIMAL_PATTERN),
    "timestamp_ntz": ("timestamp_ntz", TIMESTAMP_PATTERN),
}


def cleaned(raw: Column) -> Column:
    """The field trimmed of spaces, with the empty string read as null."""
    text = F.trim(raw)
    return F.when(text == F.lit(""), F.lit(None).cast("string")).otherwise(text)


def parse_clean(text: Column, kind: str) -> Column:
    """Typed value of an already ``cleaned`` field, null when it is null or fails to parse."""
    spark_type, pattern = FIELD_KINDS[kind]
    return F.when(text.rlike(pattern), text.try_cast(spark_type))

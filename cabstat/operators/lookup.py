"""Labelling location ids with names from the zone lookup.

The zone lookup is a dimension table with one row per ``LocationID`` (ids are unique),
so a left join onto it never multiplies fact rows. It is broadcast to every task only
after its row count has been checked against ``MAX_BROADCAST_ROWS``; a larger lookup
falls back to an ordinary shuffle join that Spark (and adaptive execution) plan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstat.schema import BOROUGH, LOCATION_ID, ZONE

# Largest lookup shipped whole to every task: rows, and bytes of the id plus the zone
# name and borough (the most any join projects). Both are checked, because names are
# free text.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


@dataclass(frozen=True)
class ZoneLookup:
    """The zone table plus the result of its size check."""

    zones: DataFrame
    broadcast: bool

    @classmethod
    def of(
        cls,
        zones: DataFrame,
        max_broadcast_rows: int = MAX_BROADCAST_ROWS,
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    ) -> "ZoneLookup":
        """Check the lookup's size once: at most ``max_broadcast_rows + 1`` rows are read."""
        width = F.lit(8) + F.coalesce(F.octet_length(ZONE), F.lit(0)) + F.coalesce(F.octet_length(BOROUGH), F.lit(0))
        rows, size = (
            zones.limit(max_broadcast_rows + 1)
            .agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0)))
            .first()
        )
        return cls(zones, rows <= max_broadcast_rows and size <= max_broadcast_bytes)

    def side(self, *columns: Column) -> DataFrame:
        """A projection of the lookup to join against, broadcast when it was checked small."""
        projected = self.zones.select(*columns)
        return F.broadcast(projected) if self.broadcast else projected

    def attach(
        self,
        df: DataFrame,
        id_col: str,
        *,
        zone_as: str | None = None,
        borough_as: str | None = None,
        missing_zone: str | None = None,
    ) -> DataFrame:
        """Left-join the zone name and/or borough for ``df[id_col]``.

        A null or unknown id gets a null borough and, for the name, ``missing_zone``
        (null when not given). A matched id whose name is null keeps the null.
        """
        key = f"_lookup_{id_col}"
        columns = [F.col(LOCATION_ID).alias(key)]
        if zone_as:
            columns.append(F.col(ZONE).alias(zone_as))
        if borough_as:
            columns.append(F.col(BOROUGH).alias(borough_as))
        right = self.side(*columns)
        joined = df.join(right, df[id_col] == right[key], "left")
        if zone_as and missing_zone is not None:
            joined = joined.withColumn(
                zone_as,
                F.when(F.col(key).isNull(), F.lit(missing_zone)).otherwise(F.col(zone_as)),
            )
        return joined.drop(key)

    def inner(self, df: DataFrame, id_col: str, *columns: tuple[str, str]) -> DataFrame:
        """Inner-join lookup columns ``(lookup_name, output_name)`` for ``df[id_col]``.

        Rows with a null id or an id missing from the lookup drop out.
        """
        key = f"_lookup_{id_col}"
        right = self.side(F.col(LOCATION_ID).alias(key), *[F.col(c).alias(a) for c, a in columns])
        return df.join(right, df[id_col] == right[key], "inner").drop(key)

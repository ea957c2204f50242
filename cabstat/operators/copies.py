"""Dealing out trip rows so that copies of one record meet."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cabstat.schema import DO_LOCATION, DROPOFF, PICKUP, PU_LOCATION


def beside_copies(trips: DataFrame) -> DataFrame:
    """The same rows, shuffled by times and route: equal records share a partition.

    Put before ``distinct`` or a grouping by every column. Few trips have copies, so looking
    for them in all that a task scanned would keep it all in memory and drop next to nothing.
    The grouping needs no shuffle of its own after this. A record with very many copies costs
    its task no memory, only the time to count them.
    """
    return trips.repartition(PICKUP, DROPOFF, PU_LOCATION, DO_LOCATION)

"""Building small trip and zone tables by hand for edge-case tests."""

import datetime as dt

from cabstat.schema import TRIP_SCHEMA, ZONE_SCHEMA


def ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def trips(spark, rows):
    """Trips from dicts holding any of the trip columns; the rest are null.

    VendorID defaults to 1; times are ISO texts.
    """
    names = TRIP_SCHEMA.fieldNames()
    records = []
    for r in rows:
        r = dict(r)
        r.setdefault("VendorID", 1)
        for key in ("tpep_pickup_datetime", "tpep_dropoff_datetime"):
            if isinstance(r.get(key), str):
                r[key] = ts(r[key])
        records.append(tuple(r.get(n) for n in names))
    return spark.createDataFrame(records, TRIP_SCHEMA)


def zones(spark, rows):
    """Zones from (LocationID, Borough, Zone, service_zone) tuples."""
    return spark.createDataFrame(rows, ZONE_SCHEMA)

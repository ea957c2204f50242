"""Readers and writers for the trip, zone and raw trip-line tables."""
from cabstat.sources.tables import read_table, read_trip_lines, read_trips, read_zones, table_path
from cabstat.sources.zone_csv import read_zone_csv, write_zone_csv

__all__ = [
    "read_table",
    "read_trip_lines",
    "read_trips",
    "read_zones",
    "read_zone_csv",
    "table_path",
    "write_zone_csv",
]

"""Answers stay exact when one pickup zone and one copied record each hold a third of all rows."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck, tables_dir
from tests.test_oracles import CASES

SKEW_CASES = [
    "exact_duplicate_trips",
    "pickup_counts_by_location",
    "top_pickup_zones",
    "least_frequent_zone",
    "longest_trip_per_pickup_location",
    "location_rank_with_ties",
    "busiest_zone_per_date",
    "borough_flow_matrix",
    "trip_zone_labels",
    "daily_location_counts",
]


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    source = tables_dir("sf0.01")
    trips = spark.read.parquet(f"{source}/trips.parquet")
    n = trips.count()
    # One zone receives as many extra trips as the table has, spread over the month;
    # one record is copied n times.
    hot_zone = trips.withColumn("PULocationID", F.lit(148).cast("int"))
    copied = trips.limit(1).withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(n)))).drop("_k")
    trips.unionByName(hot_zone).unionByName(copied).repartition(6).write.parquet(f"{folder}/trips.parquet")
    spark.read.parquet(f"{source}/zones.parquet").write.parquet(f"{folder}/zones.parquet")
    return folder


@pytest.mark.parametrize("name", SKEW_CASES)
def test_skewed_answers_match_sql(spark, skewed, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, skewed).collect(), duck(skewed).sql(sql).fetchall())

"""Table profiles checked against pyarrow's own reading of the files."""

import pyarrow.parquet as pq
import pytest

from cabstat.plans import quality
from tests.conftest import tables_dir


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_null_profile_matches_pyarrow(spark, tables):
    path = f"{tables_dir(tables)}/trips.parquet"
    table = pq.read_table(path)
    trips = spark.read.parquet(path)
    got = {r.column_name: r for r in quality.trip_column_nulls(trips).collect()}
    assert list(got) == table.column_names
    types = {f.name: f.dataType.simpleString() for f in trips.schema.fields}
    for name in table.column_names:
        column = table.column(name)
        row = got[name]
        assert row.n_rows == table.num_rows
        assert row.n_null == column.null_count
        assert row.data_type == types[name]


def test_nan_is_a_value_not_a_null(spark):
    df = spark.createDataFrame([(float("nan"),), (None,), (1.0,)], "fare_amount double")
    (row,) = quality.trip_column_nulls(df).collect()
    assert (row.column_name, row.data_type, row.n_rows, row.n_null) == ("fare_amount", "double", 3, 1)

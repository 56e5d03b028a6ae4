"""Schedule store, restart-safe appends and relational stores."""

import os
from kairos.sources.store import append_once
from tests.tables import entry

DERBY = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}


def test_append_once_skips_known_keys(spark, scratch):
    path = os.path.join(scratch, "a")
    df = spark.createDataFrame([(1, "x"), (2, "y")], "request_id long, v string")
    assert append_once(df, path, "request_id") == 2
    assert append_once(df.union(spark.createDataFrame([(3, "z")], df.schema)), path, "request_id") == 1
    assert spark.read.parquet(path).count() == 3

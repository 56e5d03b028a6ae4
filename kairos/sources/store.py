"""The schedule store: typed tables in a catalog namespace, and restart-safe appends."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.functions.times import wallclock_text
from kairos.operators.policy import attach_labels
from kairos.sources.schemas import SCHEDULE_TABLES


def init_schedule_store(spark: SparkSession, namespace: str, labels: Mapping[str, Mapping[str, str]],
                        location: str | None = None) -> None:
    """Create the namespace and its empty calendar and bookings tables if absent.

    ``labels`` maps each raw table name to its column labels; each typed
    table records its raw table's labels in the column metadata.  Tables are
    kept in folders under the namespace's location, so a table whose folder
    already holds rows (for example after a catalog restart) is registered
    over those rows instead of being recreated; existing rows always stay.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}{where}")
    root = spark.catalog.getDatabase(namespace).locationUri
    for table, (raw_name, schema) in SCHEDULE_TABLES.items():
        name = f"{namespace}.{table}"
        if spark.catalog.tableExists(name):
            continue
        labelled = attach_labels(spark.createDataFrame([], schema), labels.get(raw_name, {})).schema
        spark.catalog.createTable(name, path=f"{root.rstrip('/')}/{table}", source="parquet", schema=labelled)


def store_columns(spark: SparkSession, labels: Mapping[str, Mapping[str, str]]) -> DataFrame:
    """Declared columns of the schedule tables: name, type, nullability and label."""
    rows = [
        (table, f.name, f.dataType.simpleString(), f.nullable, labels.get(raw_name, {}).get(f.name, "secret"))
        for table, (raw_name, schema) in SCHEDULE_TABLES.items()
        for f in schema.fields
    ]
    schema = "table_name string, column_name string, data_type string, nullable boolean, label string"
    return spark.createDataFrame(rows, schema)


def append_once(rows: DataFrame, path: str, key: str) -> int:
    """Append rows to a Parquet folder unless their ``key`` is already there.

    After a stop some rows may have been appended and others not; a rerun skips
    the keys that made it.  (Where rows must appear together, use
    :mod:`kairos.sources.ledger`.)  Returns the number of rows appended.  Assumes a single
    writer at a time.
    """
    done = existing(rows.sparkSession, path)
    if done is not None:
        rows = rows.join(done.select(key), [key], "left_anti")
    rows = rows.persist()
    n = rows.count()
    if n:
        rows.write.mode("append").parquet(path)
    rows.unpersist()
    return n


def existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def text_times(df: DataFrame, columns: tuple[str, ...] = ("start_time", "end_time")) -> DataFrame:
    """Times as ``yyyy-MM-dd HH:mm:ss`` text, for stores whose time columns are text."""
    for c in columns:
        df = df.withColumn(c, wallclock_text(F.col(c)))
    return df


REJECT_SCHEMA = T.StructType([T.StructField("request_id", T.LongType()), T.StructField("reason", T.StringType())])

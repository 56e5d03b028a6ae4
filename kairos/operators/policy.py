"""Privacy labels on tables and values, purpose-limited views, guarded writes and leak audits.

Labels are ``any`` (may flow anywhere) and ``secret`` (must not reach an
``any`` output).  A table's columns carry labels from the label table: a
column's own row wins, else the table's default row (null column name), else
``secret``.  Labels ride on each column's metadata, which survives selects,
filters and Parquet round trips.

Computed values carry a label column of their own: the highest label of
their inputs, of the filter that chose their row, and of a branch's
condition and both arms.  Labels are ordered integers (0 ``any``,
1 ``secret``), so combining them is ``greatest``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kairos.settings import LABEL_ANY, LABEL_SECRET

LEVELS = {LABEL_ANY: 0, LABEL_SECRET: 1}
POLICY_KEY = "policy"


def table_columns(spark: SparkSession, tables: Mapping[str, Iterable[str]]) -> DataFrame:
    """``table_name, column_name`` of every column of the given tables."""
    rows = [(t, c) for t, cols in tables.items() for c in cols]
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("column_name", T.StringType())])
    return spark.createDataFrame(rows, schema)


def resolve_labels(columns: DataFrame, labels: DataFrame) -> DataFrame:
    """Label of every column: its own row, else the table default, else ``secret``.

    ``labels`` may repeat rows; copies are removed first.  A table-wide default
    never overrides a column's own label.  Anything but exactly ``any`` counts
    as ``secret``, a misspelt or null label included.
    """
    labels = labels.dropDuplicates(["table_name", "column_name", "label"])
    own = labels.where(F.col("column_name").isNotNull()).groupBy("table_name", "column_name").agg(
        F.max(F.when(F.col("label") == LABEL_ANY, 0).otherwise(1)).alias("_own"))
    default = labels.where(F.col("column_name").isNull()).groupBy("table_name").agg(
        F.max(F.when(F.col("label") == LABEL_ANY, 0).otherwise(1)).alias("_default"))
    out = columns.join(own, ["table_name", "column_name"], "left").join(default, ["table_name"], "left")
    level = F.coalesce("_own", "_default", F.lit(1))
    return out.select(
        "table_name", "column_name", F.when(level == 0, LABEL_ANY).otherwise(LABEL_SECRET).alias("label")
    )


def label_map(resolved: DataFrame, table: str) -> dict[str, str]:
    """Column labels of one table as a dict.

    The result has one entry per column of one table, so bringing it to the
    driver is bounded by the schema's width, not by the data.
    """
    rows = resolved.where(F.col("table_name") == table).select("column_name", "label").collect()
    return {r["column_name"]: r["label"] for r in rows}


def attach_labels(df: DataFrame, labels: Mapping[str, str], default: str = LABEL_SECRET) -> DataFrame:
    """Record each column's label in its metadata; unlisted columns get ``default``."""
    for c in df.columns:
        df = df.withMetadata(c, {**df.schema[c].metadata, POLICY_KEY: labels.get(c, default)})
    return df


def column_label(df: DataFrame, column: str) -> str:
    """Label stored on a column; a column without one counts as ``secret``."""
    return df.schema[column].metadata.get(POLICY_KEY, LABEL_SECRET)


def limited_view(df: DataFrame, labels: Mapping[str, str], clearance: str = LABEL_ANY) -> DataFrame:
    """Only the columns a reader with ``clearance`` may see, in table order.

    Columns above the clearance are not selected at all, so Spark never
    reads them from storage.
    """
    allowed = [c for c in df.columns if LEVELS.get(labels.get(c, LABEL_SECRET), 1) <= LEVELS[clearance]]
    return attach_labels(df.select(*allowed), labels)


def level(label: str) -> Column:
    """A label name as its integer level column."""
    return F.lit(LEVELS[label])


def join_labels(*levels: Column) -> Column:
    """Label of a value computed from inputs with these label levels."""
    return F.greatest(*levels) if len(levels) > 1 else levels[0]


def branch_label(condition: Column, then_label: Column, else_label: Column) -> Column:
    """Label of ``when(condition, then).otherwise(else)``.

    Whichever arm is taken, the result reveals the condition and could have
    been either arm, so all three count.
    """
    return F.greatest(condition, then_label, else_label)


def label_name(level_col: Column) -> Column:
    """Integer label level back to its name."""
    return F.when(level_col >= 1, F.lit(LABEL_SECRET)).otherwise(F.lit(LABEL_ANY))


def violations(
    rows: DataFrame, key: str, value_labels: Mapping[str, str], targets: Mapping[str, str]
) -> DataFrame:
    """One row per (key, column) whose value label does not fit its target column.

    ``value_labels`` maps each target column to the label column of ``rows``
    holding that value's label name.  A value fits when its label is ``any`` or
    the target is ``secret``.  The output holds no values, only labels.
    """
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(lc).alias("label"), F.lit(targets.get(c, LABEL_SECRET)).alias("allowed"))
        for c, lc in value_labels.items()
    ]))
    out = rows.select(key, stacked.alias("v")).select(key, "v.column_name", "v.label", "v.allowed")
    return out.where((F.col("label") == LABEL_SECRET) & (F.col("allowed") == LABEL_ANY))


def alter_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace every value of the given text columns with different text.

    Nulls become text and text becomes a digest of itself, so no value stays
    equal to the original.
    """
    for c in columns:
        df = df.withColumn(
            c, F.when(F.col(c).isNull(), F.lit("altered")).otherwise(F.concat(F.lit("altered:"), F.sha2(F.col(c), 256)))
        )
    return df


def leak_audit(run: Callable[[Mapping[str, DataFrame]], DataFrame],
               original: Mapping[str, DataFrame], altered: Mapping[str, DataFrame]) -> DataFrame:
    """Rows that differ between a job run on original and on altered inputs.

    Repeats count (``exceptAll``).  Each row is tagged ``side`` ``original`` or
    ``altered``.  An empty result means no difference was found for this
    alteration; a non-empty one proves that the altered columns reach the output.
    """
    a = run(original)
    b = run(altered)
    return a.exceptAll(b).withColumn("side", F.lit("original")).unionByName(
        b.exceptAll(a).withColumn("side", F.lit("altered"))
    )

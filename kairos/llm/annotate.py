"""Adding results to documents that come from their texts alone, computed on Arrow blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from kairos.llm.text import blocks


def annotate(docs: DataFrame, judge: Callable[[pa.Array], dict[str, pa.Array]], fields: str,
             columns: Sequence[str] = ("*",)) -> DataFrame:
    """Apply ``judge`` to the column ``text`` and return ``row`` and ``result``.

    ``row`` is a struct of the named columns (all by default), so that columns
    of ``docs`` can't clash with results; ``result`` is a struct of ``fields``
    (a schema in DDL form).  ``judge`` gets whole texts, a few megabytes at a
    time, and returns an array per field.  There is no shuffle.
    """
    source = docs.select(F.struct(*columns).alias("row"), F.col("text").cast("string").alias("text"))
    schema = T.StructType([source.schema["row"], T.StructField("result", T.StructType.fromDDL(fields))])
    names = schema["result"].dataType.names

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            found = judge(batch.column("text"))
            result = pa.StructArray.from_arrays([found[name] for name in names], names)
            yield pa.RecordBatch.from_arrays([batch.column("row"), result], ["row", "result"])

    return source.mapInArrow(apply, schema)

"""Small helpers shared by the operators: Arrow-batched row functions and saved intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from jevons.session import work_path

SLICE = 512  # rows turned into Python objects at a time


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in pieces that are small enough to be turned into Python objects."""
    return (batch.slice(start, SLICE) for start in range(0, batch.num_rows, SLICE))


def map_rows(df: DataFrame, fn: Callable[..., Iterator[tuple]], schema: str,
             setup: Callable[[], object] | None = None) -> DataFrame:
    """Run ``fn(rows)`` over slices of rows (tuples in column order); it yields output tuples.

    ``setup`` runs once per task and its result is passed to ``fn`` as a second argument. Only one
    slice of rows is held as Python objects at a time, however large the partition is.
    """
    out = StructType.fromDDL(schema)

    def run(batches):
        arrow = to_arrow_schema(out)
        args = (setup(),) if setup else ()
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE):
                part = batch.slice(start, SLICE)
                rows = list(fn(zip(*(c.to_pylist() for c in part.columns), strict=True), *args))
                if rows:
                    cols = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, type=f.type) for c, f in zip(cols, arrow, strict=True)], schema=arrow)

    return df.mapInArrow(run, out)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor makes later stages reread the files, not redo the work.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

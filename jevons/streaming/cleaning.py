"""Cleaning landed price files as they arrive, with Structured Streaming.

The landing folder is a file stream source; each micro-batch holds whole new files. A batch is
numbered and cleaned like a batch read, written to a new folder
``<out>/batch_id=<n>/attempt=<id>`` and then committed with a marker. Spark's checkpoint records
which files belong to which batch, so a query stopped at any point and started again re-runs an
unfinished batch with the same files; readers take one committed attempt per batch, so no line
is lost or read twice, and nothing written earlier is ever deleted.

``run_clean_stream`` processes everything that has landed and stops (a scheduled, incremental
run); ``start_clean_stream`` keeps running and picks files up as they land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from jevons.operators.cleaning import clean_price_lines
from jevons.sources import files, versions

CLEAN_SCHEMA = (
    "file_name STRING, line_no BIGINT, product_id STRING, category_id STRING, name STRING, "
    "price DECIMAL(12,2), date DATE, batch_id BIGINT, attempt STRING"
)


def price_file_stream(spark: SparkSession, landing: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the paths of ``*.csv`` files landing directly in ``landing``; contents are not read."""
    reader = (
        spark.readStream.format("binaryFile")
        .schema("path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing).select("path")


def _clean_batch(out: str, encoding: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]  # names of the files new in this batch
        if paths:
            write_batch(clean_price_lines(files.read_price_files(batch.sparkSession, paths, encoding)), out, batch_id)

    return handle


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Write one micro-batch's rows as a new attempt folder and commit it."""
    attempt = versions.new_id()
    df.write.mode("errorifexists").parquet(f"{out}/batch_id={batch_id}/attempt={attempt}")
    versions.commit(df.sparkSession, out, f"{batch_id}-{attempt}", batch_id=batch_id, attempt=attempt)


def committed_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """Rows of ``out`` from one committed attempt per batch, with their ``batch_id``."""
    markers = versions.commits(spark, out)
    data = spark.read.schema(schema).parquet(out)
    if markers is None:
        return data.limit(0).drop("attempt")
    chosen = markers.groupBy(F.col("batch_id").cast("bigint").alias("batch_id")).agg(
        F.max("attempt").alias("attempt")
    )
    return data.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def _query(spark, landing, out, checkpoint, encoding, max_files_per_trigger):
    stream = price_file_stream(spark, landing, max_files_per_trigger)
    return stream.writeStream.foreachBatch(_clean_batch(out, encoding)).option("checkpointLocation", checkpoint)


def run_clean_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, encoding: str = "UTF-8",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Clean every file landed since the last run, append it to ``out`` and stop; returns the table."""
    query = _query(spark, landing, out, checkpoint, encoding, max_files_per_trigger).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return cleaned_table(spark, out)


def start_clean_stream(spark: SparkSession, landing: str, out: str, checkpoint: str, encoding: str = "UTF-8",
                       interval: str = "1 minute", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep cleaning files as they land, one micro-batch per ``interval``."""
    return _query(spark, landing, out, checkpoint, encoding, max_files_per_trigger).trigger(
        processingTime=interval
    ).start()


def cleaned_table(spark: SparkSession, out: str) -> DataFrame:
    """The cleaned lines appended so far, without the batch column."""
    return committed_batches(spark, out, CLEAN_SCHEMA).drop("batch_id")

"""CSV files in and out: landed price files, cleaned tables, index series and catalogue exports.

Writers produce Spark's usual folder of part files, written in parallel; ``single_file=True``
coalesces to one part and is meant only for outputs bounded by the calendar (an index series).
A UTF-8 byte-order mark is written by prefixing the first header name with U+FEFF, so every part
starts with it; Spark's CSV reader strips it again. GBK needs Java's extended charsets, which
Spark 4 only accepts with ``spark.sql.legacy.javaCharsets`` on; the readers and writers here set it
when asked for GBK.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BOM = "﻿"
# Columns of a landed daily price file, looked up by header name.
PRICE_FILE_COLUMNS = ("product_id", "category_id", "name", "price", "change_date", "shop")
# Quotes inside a quoted field are doubled, as other CSV tools write and read them.
QUOTING = {"quote": '"', "escape": '"'}
# Stands for NULL while reading: a text that no file holds, so that quoted empty fields stay texts.
NO_TEXT = "\0"


def _charset(spark: SparkSession, encoding: str) -> str:
    if encoding.replace("-", "").upper() not in ("UTF8", "USASCII", "ISO88591", "UTF16", "UTF16LE", "UTF16BE"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
    return encoding


def write_csv(df: DataFrame, path: str, *, bom: bool = False, encoding: str = "UTF-8", single_file: bool = False,
              header: bool = True, mode: str = "errorifexists", partition_by=None) -> None:
    """Write ``df`` as CSV with a header to a new ``path``; NULL becomes an empty field."""
    out = df
    if bom and header:
        first = out.columns[0]
        out = out.withColumnRenamed(first, BOM + first)
    if single_file:
        out = out.coalesce(1)
    writer = (
        out.write.mode(mode)
        .option("header", header)
        .option("encoding", _charset(df.sparkSession, encoding))
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .options(**QUOTING)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema, *, encoding: str = "UTF-8", header: bool = True,
             null_text: str = NO_TEXT) -> DataFrame:
    """Read CSV with an explicit schema (no inference); a leading byte-order mark is dropped.

    Quoted fields may hold commas, doubled quotes and line breaks. Empty fields are NULL; quoted empty
    ones are empty texts.
    """
    return (
        spark.read.schema(schema)
        .option("nullValue", null_text)
        .option("header", header)
        .option("encoding", _charset(spark, encoding))
        .option("enforceSchema", True)
        .option("multiLine", True)
        .options(**QUOTING)
        .csv(path)
    )


def header_width(spark: SparkSession, paths: str | list[str]) -> int:
    """Columns of the widest header line, a line that names a price-file column, among the files."""
    line = F.lower(F.col("value"))
    # Looking for the underscore first spares nearly all lines the change of case, which is slow for Chinese text.
    is_header = F.col("value").contains("_") & line.contains(PRICE_FILE_COLUMNS[0]) & line.contains(PRICE_FILE_COLUMNS[3])
    widest = spark.read.text(paths).where(is_header).agg(F.max(F.size(F.split("value", ",")))).first()[0]
    return widest or len(PRICE_FILE_COLUMNS)


def read_price_folder(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """Lines of every ``*.csv`` file directly in ``folder`` (not its subfolders), all as text.

    Columns are matched by header name per file, so files with reordered columns read correctly.
    Output: file_name, line_no and the price-file columns (NULL when a file lacks one).
    """
    return read_price_files(spark, os.path.join(folder, "*.csv"), encoding)


def read_price_files(spark: SparkSession, paths: str | list[str], encoding: str = "UTF-8") -> DataFrame:
    """Lines of the named price files, of any width, as ``read_price_folder`` returns them.

    Fields may hold line breaks, so each file is read by one task; daily files are small.
    """
    names = [f"_c{i}" for i in range(header_width(spark, paths))]
    raw = (
        spark.read.schema(T.StructType([T.StructField(n, T.StringType()) for n in names]))
        .option("header", False)
        .option("encoding", _charset(spark, encoding))
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("nullValue", NO_TEXT)
        .options(**QUOTING)
        .csv(paths)
    )
    return number_lines(raw.select(F.col("_metadata.file_name").alias("file_name"), *names))


def number_lines(raw: DataFrame) -> DataFrame:
    """Number the rows of each file and name their fields by the file's header line.

    ``line_no`` counts the file's lines from the header (line 1). ``raw`` (file_name, then the fields
    in file order) must come straight from a scan that does not split files: a task then sees each
    file whole and in order, so the lines are read once and never shuffled.
    """
    text = [T.StructField(name, T.StringType()) for name in PRICE_FILE_COLUMNS]
    schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()), *text])

    def number(batches):
        arrow = to_arrow_schema(schema)
        current, header, line = None, [], 0
        for batch in batches:
            ends = pc.run_end_encode(batch.column(0)).run_ends.to_pylist()
            parts = []
            for start, end in zip([0, *ends], ends):
                rows = batch.slice(start, end - start)
                name = rows.column(0)[0].as_py()
                if name != current:
                    header = [(c[0].as_py() or "").replace(BOM, "").strip(" ").lower() for c in rows.columns[1:]]
                    current, line, rows = name, 1, rows.slice(1)
                fields = [rows.column(1 + header.index(c)).cast(pa.string()) if c in header else pa.nulls(rows.num_rows, pa.string())
                          for c in PRICE_FILE_COLUMNS]
                numbers = pa.array(range(line + 1, line + 1 + rows.num_rows), pa.int64())
                parts.append(pa.RecordBatch.from_arrays([rows.column(0).cast(pa.string()), numbers, *fields], schema=arrow))
                line += rows.num_rows
            yield from pa.Table.from_batches(parts, arrow).combine_chunks().to_batches()

    return raw.mapInArrow(number, schema)


def write_index_series(series: DataFrame, path: str, value: str = "cpi", order: str = "date") -> None:
    """Save one series as a single CSV headed ``date,cpi`` in date order; NULL is an empty field.

    A series has one row per day, so the single part is bounded by the calendar.
    """
    out = series.select(F.col(order).alias("date"), F.col(value).alias("cpi"))
    out.coalesce(1).sortWithinPartitions("date").write.mode("errorifexists").option("header", True).csv(path)


def read_index_series(spark: SparkSession, path: str) -> DataFrame:
    """Reload a saved series as (date, cpi), dropping undefined days."""
    series = read_csv(spark, path, "date DATE, cpi DOUBLE")
    return series.where(F.col("cpi").isNotNull() & F.col("date").isNotNull())


def write_series_per_run(archive: DataFrame, folder: str) -> None:
    """One CSV per saved run under ``folder/run_id=<id>/``, in day order, header ``date,cpi``.

    Rows are hash-partitioned by run, so each run is written by one task into one file; a run has
    one row per day.
    """
    out = archive.select("run_id", F.col("day").alias("date"), "cpi")
    (
        out.repartition("run_id")
        .sortWithinPartitions("run_id", "date")
        .write.mode("errorifexists")
        .option("header", True)
        .partitionBy("run_id")
        .csv(folder)
    )


def read_series_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Read back the per-run CSVs as (run_id, day, cpi), NULL values kept."""
    return (
        spark.read.schema("date DATE, cpi DOUBLE, run_id BIGINT")
        .option("header", True)
        .csv(folder)
        .select("run_id", F.col("date").alias("day"), "cpi")
    )


def write_taxonomy_csv(rows: DataFrame, path: str, headers, encoding: str = "GBK") -> None:
    """Write parsed catalogue rows as CSV in ``encoding`` with the given header names, in row order."""
    renamed = rows.toDF(*headers)
    write_csv(renamed, path, encoding=encoding)


def transcode_table_file(spark: SparkSession, src: str, dest_folder: str, schema, src_encoding: str = "GBK") -> str:
    """Rewrite a CSV table as UTF-8 with a byte-order mark under ``utf8_<name>``; values unchanged."""
    df = read_csv(spark, src, schema, encoding=src_encoding)
    dest = os.path.join(dest_folder, "utf8_" + os.path.basename(src.rstrip("/")))
    write_csv(df, dest, bom=True)
    return dest


def register_csv_table(spark: SparkSession, name: str, path: str, schema, encoding: str = "UTF-8", null_text: str = NO_TEXT) -> DataFrame:
    """Make stored CSV files queryable by SQL under ``name`` (a session view with an explicit schema)."""
    df = read_csv(spark, path, schema, encoding=encoding, null_text=null_text)
    df.createOrReplaceTempView(name)
    return df


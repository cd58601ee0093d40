"""Readers for yearly accident CSV files landed as ``RAW/<year>/.../Listado_accidentes_<year>*.csv``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.operators.accidents import file_name, file_year, layout_name


def list_accident_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its year and layout, from file metadata only."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
             .select("path", "length", "modificationTime"))
    year = file_year(F.col("path"))
    return files.select(F.col("path").alias("file_path"), file_name(F.col("path")).alias("file_name"),
                        year.alias("year"), layout_name(year).alias("layout"), "length")


def read_accident_records(spark: SparkSession, root: str, encoding: str = "UTF-8") -> DataFrame:
    """Raw CSV records of every landed file: ``file_path``, ``record_no`` and ``record``.

    Files are read whole (one task per file, in parallel across files) and cut
    into lines. A line starts a new record when the quotes before it are
    balanced; other lines continue a quoted value and are joined back to their
    record, so a quoted description may hold ';' and line breaks. Record 0 is
    the header. The result has the columns the accident jobs take as input.
    """
    from pyspark.sql import Window

    text = (spark.read.format("text").option("wholetext", "true").option("encoding", encoding)
            .option("recursiveFileLookup", "true").load(root)
            .select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("content")))
    lines = text.select("file_path", F.posexplode(
        F.split(F.regexp_replace(F.col("content"), "\r\n", "\n"), "\n")).alias("line_no", "line"))
    quotes = F.length("line") - F.length(F.regexp_replace("line", '"', ""))
    w = Window.partitionBy("file_path").orderBy("line_no")
    before = F.coalesce(F.sum(quotes).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    marked = lines.withColumn("_start", F.when(before % 2 == 0, 1).otherwise(0))
    numbered = marked.withColumn("record_no", F.sum("_start").over(
        w.rowsBetween(Window.unboundedPreceding, 0)) - 1)
    records = numbered.groupBy("file_path", "record_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_no", "line"))),
                                 lambda x: x["line"]), "\n").alias("record"))
    return (records.filter(F.col("record") != F.lit(""))
            .select("file_path", F.col("record_no").cast(T.IntegerType()), "record"))

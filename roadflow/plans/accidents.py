"""Jobs and reports over the yearly accident files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadflow.operators import accidents as ops
from roadflow.session import read_table, work_dir
from roadflow.sinks import tables
from roadflow.sinks.documents import document, write_documents


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "accident_records")


def list_accident_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yearly accident file with its year, layout and record count."""
    return ops.files(_records(spark, data_dir))


def parse_accident_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """All data records of 40 fields, bound by their year's layout, in one raw table."""
    return ops.raw_accidents(_records(spark, data_dir))


def accident_record_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident records that cannot be loaded cleanly, with the reason."""
    return ops.quarantine(_records(spark, data_dir))


def accident_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each file's header against the layout its year selects."""
    return ops.layout_check(_records(spark, data_dir))


def run_accident_load(records: DataFrame, served_path: str, archive_path: str,
                      quarantine_path: str | None = None) -> dict:
    """Reload every accident file found in ``records``.

    Years come from the file names. The raw archive and the served table are
    both partitioned by year and written with dynamic partition overwrite, so
    each year found is replaced whole (all of its files together) and every
    other year stays. A header-only file yields no rows and changes nothing.
    Records of the wrong width are counted and written to the quarantine.
    """
    bound = ops.bind_layout(ops.split_records(records)).persist()
    raw = bound.filter(F.col("fields") == ops.ACCIDENT_WIDTH).drop("fields")
    wrong_width = bound.filter(F.col("fields") != ops.ACCIDENT_WIDTH).select(
        "file_path", "record_no", F.lit("width").alias("reason"), F.col("fields").cast("int"))
    loaded = raw.count()
    rejected = wrong_width.count()
    if quarantine_path and rejected:
        wrong_width.write.mode("overwrite").parquet(quarantine_path)
    if loaded:
        tables.replace_partitions(raw, archive_path, ["year"])
        tables.replace_partitions(ops.serve(raw), served_path, ["year"])
    bound.unpersist()
    return {"loaded": loaded, "rejected": rejected}


def _load_into_work_dir(spark: SparkSession, data_dir: str) -> str:
    base = work_dir(spark, "accidents")
    run_accident_load(_records(spark, data_dir), f"{base}/served", f"{base}/archive",
                      f"{base}/quarantine")
    return base


def served(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served accident rows, computed without writing (for reports)."""
    return ops.serve(ops.raw_accidents(_records(spark, data_dir)))


def load_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload all years into a fresh served table and return its rows."""
    base = _load_into_work_dir(spark, data_dir)
    return tables.read_or_empty(spark, f"{base}/served", served(spark, data_dir).schema).select(*ops.SERVED_COLUMNS)


def archive_accidents_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw archive by file year and report what each year holds."""
    base = _load_into_work_dir(spark, data_dir)
    archive = tables.read_or_empty(spark, f"{base}/archive", "file_path string, year int")
    return archive.groupBy("year").agg(F.count_distinct("file_path").alias("files"),
                                       F.count(F.lit(1)).alias("records"))


def misfiled_accidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accident rows whose date text does not mention their file's year."""
    return ops.misfiled(served(spark, data_dir))


def accidents_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly accident and casualty totals."""
    return ops.per_year(served(spark, data_dir))


def accidents_top_junctions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five junctions with most accidents in each year."""
    return ops.top_junctions(served(spark, data_dir), 5)


def accident_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents by hour of day across all years."""
    return ops.hour_profile(served(spark, data_dir))


def accidents_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and casualties per weekday and hour, to set against congestion."""
    return ops.weekday_hour_profile(served(spark, data_dir))


def accident_severity_by_collision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties per accident for each collision type."""
    return ops.severity_by_collision(served(spark, data_dir))


def export_accident_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the served accidents as documents and return what was written."""
    rows = served(spark, data_dir)
    fields = list(zip(ops.ACCIDENT_DOCUMENT_NAMES, [c for c, _ in ops.SERVED_FIELDS]))
    docs = rows.select("file_path", "record_no", document(fields).alias("document"))
    out = work_dir(spark, "accident-documents")
    write_documents(docs, out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB) for reports that need no CSV quote handling.
LIST_ACCIDENT_FILES_SQL = """
SELECT file_path, regexp_extract(file_path, '[^/]*$') AS file_name,
       CASE WHEN regexp_full_match(substr(regexp_extract(file_path, '[^/]*$'), 20, 4), '[0-9]{4}')
            THEN substr(regexp_extract(file_path, '[^/]*$'), 20, 4)::INTEGER END AS year,
       CASE WHEN substr(regexp_extract(file_path, '[^/]*$'), 20, 4) = '2016' THEN '2016' ELSE 'standard' END AS layout,
       count(*) FILTER (WHERE record_no > 0) AS records
FROM accident_records GROUP BY file_path
"""

ACCIDENT_LAYOUT_CHECK_SQL = """
WITH f AS (SELECT DISTINCT file_path FROM accident_records),
h AS (SELECT file_path, max(record) AS header FROM accident_records WHERE record_no = 0 GROUP BY 1),
x AS (SELECT f.file_path, header,
             CASE WHEN header IS NOT NULL THEN len(string_split(header, ';')) END AS n,
             trim(string_split(header, ';')[17]) AS h17,
             substr(regexp_extract(f.file_path, '[^/]*$'), 20, 4) = '2016' AS is2016
      FROM f LEFT JOIN h USING (file_path))
SELECT file_path, n::INTEGER AS header_fields, h17 AS header_17, lower(h17) = 'hlbis' AS header_says_2016,
       CASE WHEN is2016 THEN '2016' ELSE 'standard' END AS layout,
       coalesce(n = 40 AND (lower(h17) = 'hlbis') = is2016, false) AS consistent
FROM x
"""

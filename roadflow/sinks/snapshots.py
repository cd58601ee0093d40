"""Landing of downloaded feed documents, one file each."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def land_snapshots(snapshots: DataFrame, path: str) -> None:
    """Write every document to a file of its own, in a folder that names its path and download time.

    Creating files takes the time here, not their few bytes. A fixed number of tasks keeps adaptive
    execution from merging them all into one.
    """
    tasks = int(snapshots.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = snapshots.select(F.coalesce("xml", F.lit("")).alias("value"), "file_path",
                            F.col("fetched_at").cast("string").alias("fetched_at"))
    (rows.repartition(tasks, "file_path").write.mode("append").option("maxRecordsPerFile", 1)
     .partitionBy("file_path", "fetched_at").text(path))

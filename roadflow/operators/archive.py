"""Raw archive of both topics, one folder per topic and stated day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.sinks import tables
from roadflow.sources.messages import distinct_messages, with_json_object

ARCHIVE_KEY = ["topic", "day", "kafka_partition", "kafka_offset"]


def archivable(messages: DataFrame) -> DataFrame:
    """Messages whose value is a JSON object, with every JSON field kept as text
    and ``day`` taken from the first ten characters of their own Fecha."""
    df = with_json_object(messages, T.MapType(T.StringType(), T.StringType()), "fields").select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "msg_key", "fields")
    df = df.filter(F.col("fields").isNotNull())
    day = F.try_to_date(F.substring(F.col("fields")["Fecha"], 1, 10), "yyyy-MM-dd")
    return df.withColumn("day", day)


def append_new(messages: DataFrame, archive_path: str) -> int:
    """Append messages not yet archived; return how many were written.

    Identity is (topic, partition, offset). The check reads only the archive's
    folders of days that the new messages state, and a rerun writes nothing.
    """
    spark = messages.sparkSession
    new = archivable(distinct_messages(messages))
    existing = tables.read_if_exists(spark, archive_path)
    if existing is not None:
        days = [r.day for r in new.select("day").distinct().collect()]  # one per calendar day
        existing = existing.filter(F.col("day").isin([d for d in days if d]) | F.col("day").isNull())
        seen = existing.select(*ARCHIVE_KEY)
        new = new.join(seen, [new[c].eqNullSafe(seen[c]) for c in ARCHIVE_KEY], "left_anti")
    new = new.persist()
    written = new.count()
    if written:
        tables.append(new, archive_path, ["topic", "day"])
    new.unpersist()
    return written

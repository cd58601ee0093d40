"""Streaming consumer of the incident topic, as three queries over the same messages.

- The archive query writes each message once, under the day of its own Fecha, and keeps
  undecodable messages apart.
- The table query folds all observations of an incident into one row, with the same min/max
  aggregates as the batch job. These aggregates are Spark's own stream state. It holds one row per
  incident, a micro-batch updates only the incidents it has news of, and Spark removes old versions.
  Copies of a message change nothing. The incident table is read from that state.
- The alert query emits each incident once, when its first closing observation arrives.

All three resume from their checkpoints, so stops, restarts and replayed micro-batches change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from roadflow.operators import incidents as ops
from roadflow.schemas import MESSAGE_SCHEMA
from roadflow.sinks import tables
from roadflow.sources import messages as msgs
from roadflow.streaming.traffic import archive_by_day, first_deliveries

DEFAULT_TRIGGER = "10 seconds"


@dataclass
class IncidentPaths:
    root: str

    def checkpoint(self, query: str) -> str:
        """The checkpoint of the ``archive``, ``table`` or ``alerts`` query."""
        return f"{self.root}/checkpoint-{query}"

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def changes(self) -> str:
        return f"{self.root}/incident_changes"

    @property
    def alerts(self) -> str:
        return f"{self.root}/closure_alerts"


def _observations(messages: DataFrame) -> DataFrame:
    return msgs.decode_incident_messages(messages).filter(F.col("status") == F.lit("ok"))


def _state(messages: DataFrame) -> DataFrame:
    return ops.lifecycle_state(_observations(messages), first_closed=True)


def _start(writer, checkpoint: str, trigger: str, available_now: bool, path: str | None = None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)
    return writer.start(path)


def start_incident_archive(messages: DataFrame, paths: IncidentPaths, trigger: str = DEFAULT_TRIGGER,
                           available_now: bool = False) -> StreamingQuery:
    """Archive each message once, by day."""
    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = msgs.decode_incident_messages(batch, keep_raw=True).persist()
        try:
            archive_by_day(decoded, batch_id, paths.archive, paths.quarantine)
        finally:
            decoded.unpersist()

    return _start(first_deliveries(messages).writeStream.foreachBatch(process), paths.checkpoint("archive"),
                  trigger, available_now)


def start_incident_table(messages: DataFrame, paths: IncidentPaths, trigger: str = DEFAULT_TRIGGER,
                         available_now: bool = False) -> StreamingQuery:
    """Keep the incident table up to date.

    The rows that a micro-batch adds or changes also go to ``paths.changes``, by batch, for
    serving stores that take upserts.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        changed = ops.finalize_state(batch).withColumn("batch_id", F.lit(batch_id))
        changed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(
            paths.changes)

    return _start(_state(messages).writeStream.outputMode("update").foreachBatch(process), paths.checkpoint("table"),
                  trigger, available_now)


def start_closure_alerts(messages: DataFrame, paths: IncidentPaths, trigger: str = DEFAULT_TRIGGER,
                         available_now: bool = False) -> StreamingQuery:
    """Emit each incident once, as soon as an observation closes it."""
    closed = _observations(messages).filter("is_closed").select("incident_id").dropDuplicates(["incident_id"])
    return _start(closed.writeStream.format("parquet").outputMode("append"), paths.checkpoint("alerts"),
                  trigger, available_now, paths.alerts)


def start_incident_consumer(messages: DataFrame, paths: IncidentPaths, trigger: str = DEFAULT_TRIGGER,
                            available_now: bool = False) -> list[StreamingQuery]:
    """Start the archive, table and alert queries on a stream of incident messages."""
    return [start(messages, paths, trigger, available_now)
            for start in (start_incident_archive, start_incident_table, start_closure_alerts)]


def _current_state(spark: SparkSession, paths: IncidentPaths) -> DataFrame:
    """One row per incident after the last complete micro-batch, from Spark's stream state."""
    schema = _state(spark.createDataFrame([], MESSAGE_SCHEMA)).schema
    checkpoint = paths.checkpoint("table")
    if not tables.table_exists(spark, f"{checkpoint}/state"):
        return spark.createDataFrame([], schema)
    # The state names its fields by their aggregate functions; they are in the order of the columns.
    value = F.col("value").cast(StructType(schema.fields[1:]))
    return (spark.read.format("statestore").load(checkpoint)
            .select(F.col("key.incident_id").alias("incident_id"), value.alias("value"))
            .select("incident_id", "value.*"))


def incident_table(spark: SparkSession, paths: IncidentPaths) -> DataFrame:
    """The current incident table, as served."""
    return ops.finalize_state(_current_state(spark, paths)).select(*ops.LIFECYCLE_COLUMNS)


def closure_alerts(spark: SparkSession, paths: IncidentPaths) -> DataFrame:
    """Every alert given so far, with the incident's first closing observation and first sighting."""
    given = tables.read_or_empty(spark, paths.alerts, "incident_id string")
    return (_current_state(spark, paths).filter(F.col("first_closed").isNotNull()).join(given, "incident_id")
            .select("incident_id", F.col("first.fecha").alias("first_seen"),
                    F.col("first_closed.fecha_cierre").alias("closed_raw"),
                    F.col("first_closed.kafka_ts").alias("alerted_at")))


def latest_counts(spark: SparkSession, paths: IncidentPaths) -> DataFrame:
    """How many incidents there are after the last complete micro-batch, and how many are open and closed."""
    return incident_table(spark, paths).agg(
        F.count(F.lit(1)).alias("incidents"), F.count_if(~F.col("is_closed")).alias("open"),
        F.count_if("is_closed").alias("closed"))

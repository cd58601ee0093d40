"""Decode feed messages (flat JSON values) into typed rows with a status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.text import is_closed_text
from roadflow.functions.times import parse_minute
from roadflow.sinks.tables import read_or_empty
from roadflow.schemas import INCIDENT_FIELDS, STATUS_FIELDS, json_schema

RED = "#FF0000"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message (topic, partition, offset).

    A re-delivered copy repeats its message exactly, every column included,
    so whole-row ``distinct`` removes copies. It plans as a hash aggregate
    with map-side combining, where keeping one row per key with ``first`` of
    the string columns would need a sort-based aggregate.
    """
    return messages.distinct()


def with_json_object(messages: DataFrame, schema: T.DataType, name: str) -> DataFrame:
    """Add column ``name``: ``msg_value`` parsed, or null unless it is exactly one JSON object.

    Read as the only element of an array, a value with anything before or after the object
    does not parse. Parsing happens once, through a one-element generator: a filter on the
    parsed fields then stays above it instead of parsing again per predicate.
    """
    whole = F.concat(F.lit("["), F.col("msg_value"), F.lit("]"))
    items = F.from_json(whole, T.ArrayType(schema), _STRICT_JSON)
    df = messages.select("*", F.inline(F.array(F.struct(items.alias("_items")))))
    return df.withColumn(name, F.when(F.size("_items") == 1, F.get("_items", F.lit(0)))).drop("_items")


def _parsed(messages: DataFrame, fields: list[str]) -> tuple[DataFrame, Column]:
    return with_json_object(messages, json_schema(fields), "_j"), F.col("_j").isNull()


def decode_incident_messages(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed incident observations, one per input row, with ``status``.

    ``status`` is ``null_value``, ``bad_json`` (not a JSON object), ``missing_id``
    (no ``Identificador``) or ``ok``. Field values are the JSON strings unchanged.
    """
    df, bad = _parsed(messages, INCIDENT_FIELDS)
    status = (F.when(F.col("msg_value").isNull(), F.lit("null_value"))
              .when(bad, F.lit("bad_json"))
              .when(F.col("_j.Identificador").isNull(), F.lit("missing_id"))
              .otherwise(F.lit("ok")))
    usable = F.col("msg_value").isNotNull() & ~bad

    def field(name: str) -> Column:
        return F.when(usable, F.col(f"_j.{name}"))

    cols = [
        "topic", "kafka_partition", "kafka_offset", "kafka_ts",
        status.alias("status"),
        field("Identificador").alias("incident_id"),
        field("Latitud").alias("lat"),
        field("Longitud").alias("lon"),
        field("Codigo").alias("code"),
        field("Texto").alias("text"),
        field("FechaCierre").alias("fecha_cierre"),
        field("Fecha").alias("fecha"),
        is_closed_text(field("FechaCierre")).alias("is_closed"),
    ]
    if keep_raw:
        cols += ["msg_key", "msg_value"]
    return df.select(*cols)


def decode_status_messages(messages: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Typed traffic-status rows, one per input row, with ``status``.

    ``status`` is ``null_value``, ``bad_json``, ``missing_field`` (no Latitud,
    Longitud or Fecha) or ``ok``. ``is_red`` compares the colour upper-cased.
    """
    df, bad = _parsed(messages, STATUS_FIELDS)
    status = (F.when(F.col("msg_value").isNull(), F.lit("null_value"))
              .when(bad, F.lit("bad_json"))
              .when(F.col("_j.Latitud").isNull() | F.col("_j.Longitud").isNull()
                    | F.col("_j.Fecha").isNull(), F.lit("missing_field"))
              .otherwise(F.lit("ok")))
    usable = F.col("msg_value").isNotNull() & ~bad

    def field(name: str) -> Column:
        return F.when(usable, F.col(f"_j.{name}"))

    color = field("Color")
    cols = [
        "topic", "kafka_partition", "kafka_offset", "kafka_ts",
        status.alias("status"),
        field("Latitud").alias("lat_text"),
        field("Longitud").alias("lon_text"),
        color.alias("color"),
        F.when(color.isNotNull(), F.upper(color) == F.lit(RED)).alias("is_red"),
        field("Fecha").alias("fecha"),
        parse_minute(field("Fecha")).alias("observed_at"),
    ]
    if keep_raw:
        cols += ["msg_key", "msg_value"]
    return df.select(*cols)


def write_decoded(decoded: DataFrame, path: str) -> DataFrame:
    """Write decoded messages once, partitioned by ``status``, and return them read back.

    The ``status=ok`` folder is the typed table; every other folder is the
    quarantine and keeps the raw key and value of its messages.
    """
    ok = F.col("status") == F.lit("ok")
    (decoded.withColumn("msg_key", F.when(~ok, F.col("msg_key")))
     .withColumn("msg_value", F.when(~ok, F.col("msg_value")))
     .write.mode("overwrite").partitionBy("status").parquet(path))
    return read_or_empty(decoded.sparkSession, path, decoded.schema)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be used, with their reason and raw value."""
    return decoded.filter(F.col("status") != F.lit("ok")).select(
        "topic", "kafka_partition", "kafka_offset", "kafka_ts", "status", "msg_key", "msg_value")


def incident_observations(messages: DataFrame) -> DataFrame:
    """Usable incident observations (status ok). Copies are not removed here."""
    return decode_incident_messages(messages).filter(F.col("status") == F.lit("ok"))


def status_rows(messages: DataFrame) -> DataFrame:
    """Usable traffic-status rows (status ok). Copies are not removed here."""
    return decode_status_messages(messages).filter(F.col("status") == F.lit("ok"))


def status_points(messages: DataFrame) -> DataFrame:
    """Usable traffic-status rows, one per distinct message.

    Copies are removed after decoding, so the raw values are never shuffled.
    """
    return status_rows(messages).distinct()

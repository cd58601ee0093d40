"""Readers for the daily-totals history file (XML)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.times import file_time

# XML element of each history field, mapped to the raw column it lands in.
HISTORY_ELEMENTS = [
    ("Fecha", "day_text"), ("UsuariosCalle30", "users_text"),
    ("distanciaMediaRecorrida", "mean_distance_text"), ("tiempoMediodeRecorrido", "mean_travel_text"),
    ("vehxKmRamales", "ramp_vkm_text"), ("vehxKmTotales", "total_vkm_text"),
    ("velocidadMedia", "mean_speed_text"),
]


def read_daily_totals(spark: SparkSession, path: str, zone: str = "UTC") -> DataFrame:
    """One raw row per ``Historico`` element of the history files under ``path``.

    Values stay text; ``source_file`` and ``fetched_at`` (wall-clock time in ``zone``) come from the file.
    """
    schema = T.StructType([T.StructField(e, T.StringType()) for e, _ in HISTORY_ELEMENTS])
    df = spark.read.format("xml").option("rowTag", "Historico").schema(schema).load(path)
    return df.select(F.col("_metadata.file_path").alias("source_file"),
                     file_time(zone).alias("fetched_at"),
                     *[F.col(e).alias(c) for e, c in HISTORY_ELEMENTS])


def read_feed_metadata(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``campo`` (field description) element of the history files."""
    df = spark.read.format("xml").option("rowTag", "campo").load(path)
    return df.select(F.col("_metadata.file_path").alias("source_file"), "*")

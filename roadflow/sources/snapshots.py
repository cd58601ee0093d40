"""Landed XML snapshots of the two live feeds: validate and flatten.

A snapshot is one fetched document: ``file_path``, ``fetched_at`` (download
time, the only clock a document has) and ``xml``. Each document is parsed
whole with ``from_xml`` and a fixed schema, so documents parse in parallel
across tasks and a truncated document is rejected as a whole.
"""

from __future__ import annotations

from xml.parsers import expat

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadflow.functions.hashing import java_string_hash
from roadflow.functions.text import OPEN_MARK, strip_spaces
from roadflow.functions.times import file_time, floor_to_seconds, minute_stamp, parse_closing
from roadflow.schemas import (INCIDENT_FIELDS, INCIDENT_ROOT, INCIDENT_XML_SCHEMA, STATUS_FIELDS,
                              STATUS_ROOT, STATUS_XML_SCHEMA)

_XML_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}


@F.pandas_udf(T.StringType())
def root_element(documents: pd.Series) -> pd.Series:
    """Name of each document's root element, as a parser finds it; null unless it is well-formed."""

    def root(text: str | None) -> str | None:
        names: list[str] = []
        parser = expat.ParserCreate()
        parser.StartElementHandler = lambda name, _: names or names.append(name)
        try:
            parser.Parse(text or "", True)
        except expat.ExpatError:
            return None
        return names[0]

    return documents.map(root)


def read_snapshots(spark: SparkSession, path: str, streaming: bool = False, zone: str = "UTC") -> DataFrame:
    """Read every landed XML file under ``path`` whole, one row per file.

    ``fetched_at`` is the file's modification time as wall-clock time in
    ``zone`` (whatever the session zone is); callers that copy files around
    should supply their own download times instead.
    """
    reader = spark.readStream if streaming else spark.read
    df = reader.format("text").option("wholetext", "true").load(path)
    return df.select(F.col("_metadata.file_path").alias("file_path"), file_time(zone).alias("fetched_at"),
                     F.col("value").alias("xml"))


def read_landed_snapshots(spark: SparkSession, path: str, files_per_trigger: int = 10_000) -> DataFrame:
    """Stream the files that :func:`roadflow.sinks.snapshots.land_snapshots` wrote, each one whole.

    Their folders tell where and when a document was downloaded, however late its file is read.
    """
    files = (spark.readStream.schema("value string, file_path string, fetched_at string")
             .option("maxFilesPerTrigger", files_per_trigger).text(path, wholetext=True))
    return files.select("file_path", F.col("fetched_at").cast("timestamp_ntz").alias("fetched_at"),
                        F.col("value").alias("xml"))


def _validated(snapshots: DataFrame, schema, root: str) -> DataFrame:
    xml = F.col("xml")
    parsed = F.from_xml(xml, schema, _XML_OPTIONS)
    df = snapshots.select("*", F.inline(F.array(F.struct(parsed.alias("_doc")))))
    status = (F.when(xml.isNull() | ~xml.rlike(r"\S"), F.lit("empty"))
              .when(F.col("_root").isNull(), F.lit("malformed"))
              .when(F.col("_root") != F.lit(root), F.lit("wrong_root"))
              .otherwise(F.lit("ok")))
    return df.withColumn("_root", root_element(xml)).withColumn("status", status).drop("_root")


def _has_coordinates(p: Column) -> Column:
    return p["Latitud"].isNotNull() & p["Longitud"].isNotNull()


def classify_status_snapshots(snapshots: DataFrame) -> DataFrame:
    """Validation status of each traffic-status document and the points it yields."""
    df = _validated(snapshots, STATUS_XML_SCHEMA, STATUS_ROOT)
    points = F.aggregate(F.coalesce(F.col("_doc.Estado_trafico"), F.array()), F.lit(0),
                         lambda acc, seg: acc + F.size(F.filter(F.coalesce(seg["Posicion"], F.array()),
                                                                _has_coordinates)))
    return df.select(F.lit("status").alias("feed"), "file_path", "fetched_at", "status",
                     F.when(F.col("status") == "ok", points).otherwise(F.lit(0)).alias("records"),
                     "_doc")


def classify_incident_snapshots(snapshots: DataFrame) -> DataFrame:
    """Validation status of each incident document and the incidents it lists."""
    df = _validated(snapshots, INCIDENT_XML_SCHEMA, INCIDENT_ROOT)
    n = F.coalesce(F.size(F.col("_doc.Incidencia")), F.lit(0))
    return df.select(F.lit("incident").alias("feed"), "file_path", "fetched_at", "status",
                     F.when((F.col("status") == "ok") & (n > 0), n).otherwise(F.lit(0)).alias("records"),
                     "_doc")


def traffic_points(snapshots: DataFrame) -> DataFrame:
    """One row per position with both coordinates, carrying its segment's colour.

    Segments and positions are numbered from 1 in document order, counting
    every position. ``point_id`` joins the coordinate texts and the fetch
    minute with no separator; it is not unique and rows are never merged.
    """
    df = classify_status_snapshots(snapshots).filter(F.col("status") == "ok")
    segs = df.select("file_path", "fetched_at",
                     F.posexplode(F.col("_doc.Estado_trafico")).alias("seg_pos", "seg"))
    pts = segs.select("file_path", "fetched_at", (F.col("seg_pos") + 1).alias("segment"),
                      strip_spaces(F.col("seg.Color")).alias("color"),
                      F.posexplode(F.col("seg.Posicion")).alias("pos", "p"))
    pts = pts.filter(_has_coordinates(F.col("p")))
    lat = strip_spaces(F.col("p.Latitud"))
    lon = strip_spaces(F.col("p.Longitud"))
    stamp = minute_stamp("fetched_at")
    return pts.select(
        "file_path", "segment", (F.col("pos") + 1).alias("position"),
        lat.alias("lat_text"), lon.alias("lon_text"), "color", stamp.alias("stamp"),
        F.concat(lat, lon, stamp).alias("point_id"),
        lat.try_cast("double").alias("lat"), lon.try_cast("double").alias("lon"),
        floor_to_seconds(F.col("fetched_at"), 60).alias("observed_at"))


def segment_reports(snapshots: DataFrame) -> DataFrame:
    """One row per reported road segment: its whole line as text, the line's points and its colour.

    A line joins its positions that hold both coordinates, in document order, as
    ``lat,lon;lat,lon``. Segments without any such position are left out.
    """
    df = classify_status_snapshots(snapshots).filter(F.col("status") == "ok")
    segs = df.select(F.explode(F.col("_doc.Estado_trafico")).alias("seg"))
    line = F.filter(F.coalesce("seg.Posicion", F.array()), _has_coordinates)
    texts = F.transform(line, lambda p: F.concat(strip_spaces(p["Latitud"]), F.lit(","), strip_spaces(p["Longitud"])))
    return segs.select(F.array_join(texts, ";").alias("segment"), F.size(line).alias("points"),
                       strip_spaces(F.col("seg.Color")).alias("color")).filter(F.col("points") > 0)


def drawn_links(snapshots: DataFrame) -> DataFrame:
    """One row for each two different neighbouring points of a reported segment: ``a`` and ``b``.

    Each has lat_text, lon_text and ``node``, both joined by a comma. A position without a
    coordinate separates its neighbours.
    """
    df = classify_status_snapshots(snapshots).filter(F.col("status") == "ok")
    segs = df.select(F.explode(F.col("_doc.Estado_trafico")).alias("seg"))

    def point(p: Column) -> Column:
        lat, lon = strip_spaces(p["Latitud"]), strip_spaces(p["Longitud"])
        return F.when(_has_coordinates(p), F.struct(
            F.concat(lat, F.lit(","), lon).alias("node"), lat.alias("lat_text"), lon.alias("lon_text")))

    line = segs.select(F.transform("seg.Posicion", point).alias("line")).filter(F.size("line") > 1)
    links = F.zip_with("line", F.slice("line", F.lit(2), F.size("line")), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return line.select(F.inline(links)).filter(F.col("a.node") != F.col("b.node"))


def snapshot_incidents(snapshots: DataFrame) -> DataFrame:
    """One observation row per listed incident, numbered from 1 in document order."""
    df = classify_incident_snapshots(snapshots).filter(F.col("status") == "ok")
    inc = df.select("file_path", "fetched_at",
                    F.posexplode(F.col("_doc.Incidencia")).alias("pos", "i"))
    closed_raw = strip_spaces(F.col("i.FechaCierre"))
    return inc.select(
        "file_path", (F.col("pos") + 1).alias("position"),
        strip_spaces(F.col("i.Identificador")).alias("incident_id"),
        strip_spaces(F.col("i.Posicion.Latitud")).alias("lat"),
        strip_spaces(F.col("i.Posicion.Longitud")).alias("lon"),
        strip_spaces(F.col("i.Codigo")).alias("code"),
        strip_spaces(F.col("i.Texto")).alias("text"),
        closed_raw.alias("closed_raw"),
        F.coalesce(closed_raw != F.lit(OPEN_MARK), F.lit(False)).alias("is_closed"),
        parse_closing(closed_raw).alias("closed_at"),
        minute_stamp("fetched_at").alias("seen_at"))


def incident_messages_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """The producer's messages: one keyed flat JSON value per listed incident."""
    inc = snapshot_incidents(snapshots)
    cols = dict(zip(INCIDENT_FIELDS, [F.col("lat"), F.col("lon"), F.col("incident_id"), F.col("code"),
                                      F.col("text"), F.col("closed_raw"), F.col("seen_at")]))
    value = F.to_json(F.struct(*[cols[f].alias(f) for f in INCIDENT_FIELDS]), {"ignoreNullFields": "false"})
    return (inc.select("file_path", "position", value.alias("msg_value"))
            .select("file_path", "position", java_string_hash("msg_value").alias("msg_key"), "msg_value"))


def status_messages_from_snapshots(snapshots: DataFrame) -> DataFrame:
    """The producer's messages: one keyed flat JSON value per coloured point."""
    pts = traffic_points(snapshots)
    cols = dict(zip(STATUS_FIELDS, [F.col("lat_text"), F.col("lon_text"), F.col("color"), F.col("stamp")]))
    value = F.to_json(F.struct(*[cols[f].alias(f) for f in STATUS_FIELDS]), {"ignoreNullFields": "false"})
    return (pts.select("file_path", "segment", "position", value.alias("msg_value"))
            .select("file_path", "segment", "position", java_string_hash("msg_value").alias("msg_key"),
                    "msg_value"))

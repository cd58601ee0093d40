"""Fixed schemas and field lists of the feeds. Schemas are never inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# Message identity: a message is one offset of one partition of one topic.
MESSAGE_KEY = ["topic", "kafka_partition", "kafka_offset"]
# Arrival order of messages.
ARRIVAL_ORDER = ["kafka_ts", "kafka_partition", "kafka_offset"]

INCIDENT_TOPIC = "IncidenciasTR"
STATUS_TOPIC = "EstadoTrafico"

# JSON fields of an incident message, in the order the producer writes them.
INCIDENT_FIELDS = ["Latitud", "Longitud", "Identificador", "Codigo", "Texto", "FechaCierre", "Fecha"]
# JSON fields of a traffic-status message, in producer order.
STATUS_FIELDS = ["Latitud", "Longitud", "Color", "Fecha"]

MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampNTZType()),
])

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("xml", T.StringType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("day_text", T.StringType()),
    T.StructField("users_text", T.StringType()),
    T.StructField("mean_distance_text", T.StringType()),
    T.StructField("mean_travel_text", T.StringType()),
    T.StructField("ramp_vkm_text", T.StringType()),
    T.StructField("total_vkm_text", T.StringType()),
    T.StructField("mean_speed_text", T.StringType()),
])

ACCIDENT_RECORD_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("record_no", T.IntegerType()),
    T.StructField("record", T.StringType()),
])


def json_schema(fields: list[str]) -> T.StructType:
    """All-string schema for a flat JSON message."""
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


_POSITION = T.StructType([T.StructField("Latitud", T.StringType()),
                          T.StructField("Longitud", T.StringType())])

# <Estados_trafico><Estado_trafico><Posicion>..</Posicion>...<Color/></Estado_trafico>...
STATUS_XML_SCHEMA = T.StructType([
    T.StructField("Estado_trafico", T.ArrayType(T.StructType([
        T.StructField("Posicion", T.ArrayType(_POSITION)),
        T.StructField("Color", T.StringType()),
    ]))),
    T.StructField("_corrupt_record", T.StringType()),
])

# <Incidencias><Incidencia><Posicion/><Identificador/><Codigo/><Texto/><FechaCierre/></Incidencia>...
INCIDENT_XML_SCHEMA = T.StructType([
    T.StructField("Incidencia", T.ArrayType(T.StructType([
        T.StructField("Posicion", _POSITION),
        T.StructField("Identificador", T.StringType()),
        T.StructField("Codigo", T.StringType()),
        T.StructField("Texto", T.StringType()),
        T.StructField("FechaCierre", T.StringType()),
    ]))),
    T.StructField("_corrupt_record", T.StringType()),
])

STATUS_ROOT = "Estados_trafico"
INCIDENT_ROOT = "Incidencias"

# Field names of the yearly accident CSV files, by position.
# Positions 1 to 16, shared by both layouts.
ACCIDENT_HEAD_FIELDS = [
    "Fecha", "Hora", "Dia", "Incidencia", "sitrem", "Carretera", "TramoVia", "Calzada",
    "Localizacion", "Enlace", "TipoAccidente", "TipoColision", "NVehiculos", "NTurismos",
    "NMotocicletas", "NVehiculosPesados",
]
# Positions 17 to 28 of the standard layout.
ACCIDENT_STANDARD_MIDDLE = [
    "HL", "HG", "VM", "DaniosMobiliario", "Circulacion", "EstadoFirme", "PresenciaRRExt",
    "CorteCarril", "Vertido", "GruaUsuario", "GruaPropia", "GruaExterna",
]
# Positions 17 to 28 of the 2016 layout.
ACCIDENT_2016_MIDDLE = [
    "HLbis", "HL", "HG", "VM", "DaniosMobiliario", "Circulacion", "EstadoFirme",
    "PresenciaRRExt", "CorteCarril", "Vertido", "GruaUsuario", "GruaPropia",
]
# Positions 29 to 40, shared by both layouts.
ACCIDENT_TAIL_FIELDS = [
    "GruaMovilidad", "FactoresClima", "VisibilidadSenializacion", "SenializacionPeligro",
    "VisibilidadRestringida", "Aceras", "Arboles", "VehiculosDenominacion",
    "DescripcionAccidente", "DaniosViario", "Materiales", "Observaciones",
]
ACCIDENT_STANDARD_LAYOUT = ACCIDENT_HEAD_FIELDS + ACCIDENT_STANDARD_MIDDLE + ACCIDENT_TAIL_FIELDS
ACCIDENT_2016_LAYOUT = ACCIDENT_HEAD_FIELDS + ACCIDENT_2016_MIDDLE + ACCIDENT_TAIL_FIELDS
ACCIDENT_WIDTH = 40
# Year whose files use the 2016 layout.
LAYOUT_2016_YEAR = 2016
# Union of both layouts, in the column order of the raw accident table.
ACCIDENT_RAW_COLUMNS = (ACCIDENT_HEAD_FIELDS + ["HLbis"] + ACCIDENT_STANDARD_MIDDLE
                        + ACCIDENT_TAIL_FIELDS)

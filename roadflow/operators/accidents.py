"""Yearly accident files: bind CSV records to the year's layout and serve them.

Records of every file are parsed in one pass. The year comes from the file
name, and the layout from the year: 2016 files shift positions 17 to 28 by
one (``HLbis`` first, no ``GruaExterna``), so binding by header or by column
count would silently move the casualty counts. Both layouts are bound with
one ``when(year = 2016)`` per column, so no file is scanned twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.measures import PLAIN_INTEGER, default_count, default_label
from roadflow.schemas import (ACCIDENT_2016_LAYOUT, ACCIDENT_RAW_COLUMNS, ACCIDENT_STANDARD_LAYOUT,
                              ACCIDENT_WIDTH, LAYOUT_2016_YEAR)

# File names look like Listado_accidentes_<year>[...].csv: the year is at 20-23.
YEAR_START, YEAR_LEN = 20, 4

# Served accident columns and the raw field each comes from.
SERVED_FIELDS = [
    ("accident_id", "Incidencia"), ("date_text", "Fecha"), ("time_text", "Hora"),
    ("carriageway", "Calzada"), ("junction", "Enlace"), ("accident_type", "TipoAccidente"),
    ("collision_type", "TipoColision"), ("vehicles", "NVehiculos"), ("cars", "NTurismos"),
    ("motorcycles", "NMotocicletas"), ("heavy_vehicles", "NVehiculosPesados"),
    ("minor_injuries", "HL"), ("serious_injuries", "HG"), ("fatalities", "VM"),
    ("street_furniture_damage", "DaniosMobiliario"), ("traffic_state", "Circulacion"),
    ("surface_state", "EstadoFirme"), ("lane_closure", "CorteCarril"),
    ("description", "DescripcionAccidente"),
]
LABEL_COLUMNS = {"collision_type", "street_furniture_damage", "lane_closure"}
COUNT_COLUMNS = ["vehicles", "cars", "motorcycles", "heavy_vehicles", "minor_injuries",
                 "serious_injuries", "fatalities"]
SERVED_COLUMNS = ["file_path", "record_no", "year"] + [c for c, _ in SERVED_FIELDS]

# Serving document field names, in order from accident_id to description.
ACCIDENT_DOCUMENT_NAMES = [
    "incidenciaVI", "fechaVI", "horaVI", "calzadaVI", "enlaceVI", "tipoVI", "colisiónVI",
    "numVehVI", "numTurismosVI", "numMotosVI", "vehPesadosVI", "hlVI", "hgVI", "vmVI",
    "danioMobiliarioVI", "estadoCirculaciónVI", "firmeVI", "corteCarrilVI", "descVI",
]


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, r"[^/]*$", 0)


def file_year(path: Column) -> Column:
    """Year from characters 20 to 23 of the file name; null unless four digits."""
    y = F.substring(file_name(path), YEAR_START, YEAR_LEN)
    return F.when(y.rlike(r"^[0-9]{4}$"), y.cast("int"))


def layout_name(year: Column) -> Column:
    return F.when(year == F.lit(LAYOUT_2016_YEAR), F.lit("2016")).otherwise(F.lit("standard"))


_HIDDEN = "\x1f"


def split_fields(record: Column) -> Column:
    """The fields between ';' outside double quotes; a field in quotes loses them."""
    # Every second part between quotes lies inside them.
    parts = F.transform(F.split(record, '"', -1),
                        lambda x, i: F.when(i % 2 == 1, F.translate(x, ";", _HIDDEN)).otherwise(x))
    fields = F.transform(F.split(F.array_join(parts, '"'), ";", -1), lambda x: F.translate(x, _HIDDEN, ";"))
    quoted = r'(?s)^"(.*)"\z'
    return F.transform(fields, lambda x: F.when(
        x.rlike(quoted), F.replace(F.regexp_extract(x, quoted, 1), F.lit('""'), F.lit('"'))).otherwise(x))


def field_count(record: Column) -> Column:
    """Number of ';'-separated fields, not counting ';' inside double quotes."""
    return F.size(split_fields(record))


def files(records: DataFrame) -> DataFrame:
    """One row per file: name, year, layout and data-record count."""
    per = records.groupBy("file_path").agg(
        F.count(F.when(F.col("record_no") > 0, 1)).alias("records"))
    year = file_year(F.col("file_path"))
    return per.select("file_path", file_name(F.col("file_path")).alias("file_name"),
                      year.alias("year"), layout_name(year).alias("layout"), "records")


def split_records(records: DataFrame) -> DataFrame:
    """Data records (record_no > 0) split into 40 positional fields, with width."""
    data = records.filter(F.col("record_no") > 0)
    return data.select(
        "file_path", "record_no", file_year(F.col("file_path")).alias("year"),
        F.inline(F.array(F.struct(split_fields(F.col("record")).alias("_f")))),
    ).withColumn("fields", F.size("_f"))


def _field(position: int) -> Column:
    v = F.get("_f", F.lit(position))
    return F.when(v != F.lit(""), v)


def bind_layout(split: DataFrame) -> DataFrame:
    """Name the 40 fields by the year's layout; union of both layouts by name."""
    is2016 = F.coalesce(F.col("year") == F.lit(LAYOUT_2016_YEAR), F.lit(False))
    std = {n: i for i, n in enumerate(ACCIDENT_STANDARD_LAYOUT)}
    l16 = {n: i for i, n in enumerate(ACCIDENT_2016_LAYOUT)}
    cols = []
    for name in ACCIDENT_RAW_COLUMNS:
        a, b = std.get(name), l16.get(name)
        if a == b:
            cols.append(_field(a).alias(name))
        else:
            in16 = _field(b) if b is not None else F.lit(None).cast("string")
            instd = _field(a) if a is not None else F.lit(None).cast("string")
            cols.append(F.when(is2016, in16).otherwise(instd).alias(name))
    return split.select("file_path", "record_no", "year", "fields", *cols)


def raw_accidents(records: DataFrame) -> DataFrame:
    """Every data record of 40 fields bound by its year's layout (all strings)."""
    bound = bind_layout(split_records(records))
    return bound.filter(F.col("fields") == ACCIDENT_WIDTH).drop("fields")


def serve(raw: DataFrame) -> DataFrame:
    """The 19 served columns: three labels default to NR, seven counts to 0."""
    out = []
    for col, src in SERVED_FIELDS:
        if col in LABEL_COLUMNS:
            out.append(default_label(src).alias(col))
        elif col in COUNT_COLUMNS:
            out.append(default_count(src).alias(col))
        else:
            out.append(F.col(src).alias(col))
    return raw.select("file_path", "record_no", "year", *out)


def quarantine(records: DataFrame) -> DataFrame:
    """Data records that cannot be loaded cleanly: wrong width or a bad count."""
    bound = bind_layout(split_records(records))
    counts = [src for col, src in SERVED_FIELDS if col in COUNT_COLUMNS]
    bad_count = F.lit(False)
    for src in counts:
        v = F.col(src)
        bad_count = bad_count | F.coalesce(v.isNotNull() & ~v.rlike(PLAIN_INTEGER), F.lit(False))
    reason = (F.when(F.col("fields") != ACCIDENT_WIDTH, F.lit("width"))
              .when(bad_count, F.lit("bad_count")))
    return (bound.select("file_path", "record_no", reason.alias("reason"), F.col("fields").cast("int"))
            .filter(F.col("reason").isNotNull()))


def layout_check(records: DataFrame) -> DataFrame:
    """Each file's header against the layout its year selects."""
    headers = (records.filter(F.col("record_no") == 0)
               .groupBy("file_path").agg(F.max("record").alias("header")))
    all_files = records.select("file_path").distinct()
    h = all_files.join(headers, "file_path", "left")
    parts = F.split(F.col("header"), ";", -1)
    h17 = F.trim(F.get(parts, 16))
    says2016 = F.lower(h17) == F.lit("hlbis")
    year = file_year(F.col("file_path"))
    layout = layout_name(year)
    n = F.when(F.col("header").isNotNull(), field_count(F.col("header")))
    consistent = F.coalesce((n == ACCIDENT_WIDTH) & (says2016 == (layout == F.lit("2016"))), F.lit(False))
    return h.select("file_path", n.cast("int").alias("header_fields"), h17.alias("header_17"),
                    says2016.alias("header_says_2016"), layout.alias("layout"),
                    consistent.alias("consistent"))


def accident_date(c: Column | str) -> Column:
    return F.try_to_date(F.col(c) if isinstance(c, str) else c, "d/M/yyyy")


def misfiled(served: DataFrame) -> DataFrame:
    """Rows whose date text does not mention their file's year."""
    dt = F.col("date_text")
    contains = F.coalesce(F.instr(dt, F.col("year").cast("string")) > 0, F.lit(False))
    last4 = F.substring(dt, -4, 4)
    return served.filter(~contains).select(
        "file_path", "record_no", "year", "date_text",
        F.when(last4.rlike(r"^[0-9]{4}$"), last4.cast("int")).alias("date_year"))


def per_year(served: DataFrame) -> DataFrame:
    return served.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("accident_id").alias("accidents"),
        F.sum("vehicles").cast("long").alias("vehicles"),
        F.sum("minor_injuries").cast("long").alias("minor_injuries"),
        F.sum("serious_injuries").cast("long").alias("serious_injuries"),
        F.sum("fatalities").cast("long").alias("fatalities"))


def top_junctions(served: DataFrame, n: int = 5) -> DataFrame:
    counts = (served.filter(F.col("junction").isNotNull())
              .groupBy("year", "junction").agg(F.count_distinct("accident_id").alias("accidents")))
    w = Window.partitionBy("year").orderBy(F.col("accidents").desc(), F.col("junction").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("year", "rank", "junction", "accidents"))


def hour_profile(served: DataFrame) -> DataFrame:
    t = F.col("time_text")
    h = F.regexp_extract(t, r"^([0-9]{1,2}):[0-9]{2}$", 1)
    hour = F.when(t.rlike(r"^[0-9]{1,2}:[0-9]{2}$") & (h.cast("int") <= 23), h.cast("int"))
    total = served.select(F.count(F.lit(1))).scalar()
    return (served.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("accidents"))
            .select("hour", "accidents", (F.col("accidents") / total).alias("share")))


def severity_by_collision(served: DataFrame) -> DataFrame:
    cas = (F.coalesce(F.col("minor_injuries"), F.lit(0)) + F.coalesce(F.col("serious_injuries"), F.lit(0))
           + F.coalesce(F.col("fatalities"), F.lit(0)))
    return (served.groupBy("collision_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(cas).cast("long").alias("casualties"),
                 F.count(F.when(F.col("fatalities") > 0, 1)).alias("fatal_rows"))
            .select("collision_type", "rows", "casualties",
                    (F.col("casualties") / F.col("rows")).alias("casualties_per_row"), "fatal_rows"))


def filter_year(served: DataFrame, year: int) -> DataFrame:
    """Rows whose date text mentions ``year`` (the selection a per-year delete uses)."""
    return served.filter(F.col("date_text").contains(str(year)))


def weekday_hour_profile(served: DataFrame) -> DataFrame:
    """Accidents and casualties per weekday (1 Monday to 7 Sunday) and hour of day.

    Rows whose date does not parse as d/M/yyyy or whose time is not H:MM / HH:MM
    with an hour of 0 to 23 are left out.
    """
    t = F.col("time_text")
    h = F.regexp_extract(t, r"^([0-9]{1,2}):[0-9]{2}$", 1)
    hour = F.when(t.rlike(r"^[0-9]{1,2}:[0-9]{2}$") & (h.cast("int") <= 23), h.cast("int"))
    day = accident_date("date_text")
    rows = served.select((F.weekday(day) + 1).alias("weekday"), hour.alias("hour"),
                         "minor_injuries", "serious_injuries", "fatalities")
    return (rows.filter(F.col("weekday").isNotNull() & F.col("hour").isNotNull())
            .groupBy("weekday", "hour")
            .agg(F.count(F.lit(1)).alias("accidents"),
                 F.sum(F.coalesce("minor_injuries", F.lit(0))).cast("long").alias("minor_injuries"),
                 F.sum(F.coalesce("serious_injuries", F.lit(0)) + F.coalesce("fatalities", F.lit(0)))
                 .cast("long").alias("serious_or_fatal")))

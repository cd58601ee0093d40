"""Incident lifecycle: first sighting, closure and the reports built on it.

Rules for one incident id, applied in arrival order (kafka_ts, partition, offset):

- the first observation inserts the incident and fixes ``first_seen``;
- a closed observation replaces every other field;
- an open observation after that changes nothing: a closed incident never reopens.

So ``first_seen`` comes from the earliest observation and all other fields from
the latest closed one, or from the earliest when none is closed. Both are
order statistics, which makes the state a pair of ``min``/``max`` aggregates:
associative, idempotent and partially aggregated map-side, so a hot incident
id (a standing works incident) never lands whole in one task, and any split
of the input into batches, in any order and with replays, gives one answer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadflow.functions.times import epoch_micros, minutes_between, parse_closing, parse_minute

_OBS_FIELDS = ["fecha", "lat", "lon", "code", "text", "fecha_cierre"]

LIFECYCLE_COLUMNS = ["incident_id", "lat", "lon", "code", "text", "first_seen",
                     "closed_raw", "is_closed", "closed_at"]


def _obs_struct() -> Column:
    return F.struct(F.col("kafka_ts"), F.col("kafka_partition"), F.col("kafka_offset"),
                    *[F.col(c) for c in _OBS_FIELDS])


def lifecycle_state(observations: DataFrame, first_closed: bool = False) -> DataFrame:
    """Per-id state: earliest observation, latest closed one, latest stated minute.

    ``observations`` are decoded incident messages with status ok; copies of a
    message may be present and do not change the state. With ``first_closed``
    the state also keeps the earliest closed observation (for closure alerts).
    """
    aggs = [
        F.min(_obs_struct()).alias("first"),
        F.max(F.when(F.col("is_closed"), _obs_struct())).alias("last_closed"),
        F.max(parse_minute("fecha")).alias("last_seen"),
    ]
    if first_closed:
        aggs.append(F.min(F.when(F.col("is_closed"), _obs_struct())).alias("first_closed"))
    return observations.groupBy("incident_id").agg(*aggs)


def merge_states(states: DataFrame) -> DataFrame:
    """Combine several states of the same ids (e.g. stored state and a new batch)."""
    aggs = [F.min("first").alias("first"), F.max("last_closed").alias("last_closed"),
            F.max("last_seen").alias("last_seen")]
    if "first_closed" in states.columns:
        aggs.append(F.min("first_closed").alias("first_closed"))
    return states.groupBy("incident_id").agg(*aggs)


def finalize_state(state: DataFrame, keep_state: bool = False) -> DataFrame:
    """Incident table rows from the per-id state (with the state columns if asked)."""
    chosen = F.coalesce(F.col("last_closed"), F.col("first"))
    extra = [c for c in state.columns if c != "incident_id"] if keep_state else []
    return state.select(
        *extra,
        "incident_id",
        chosen["lat"].alias("lat"),
        chosen["lon"].alias("lon"),
        chosen["code"].alias("code"),
        chosen["text"].alias("text"),
        F.col("first.fecha").alias("first_seen"),
        chosen["fecha_cierre"].alias("closed_raw"),
        F.col("last_closed").isNotNull().alias("is_closed"),
        parse_closing(chosen["fecha_cierre"]).alias("closed_at"),
    )


def incident_lifecycle(observations: DataFrame) -> DataFrame:
    """Current state of every incident seen in ``observations``."""
    return finalize_state(lifecycle_state(observations))


def change_sets(observations: DataFrame, batch_start: Column, batch_end: Column) -> DataFrame:
    """Per id, what a batch of observations does to the table built from earlier ones.

    Observations with ``kafka_ts < batch_start`` form the stored table; those in
    ``[batch_start, batch_end)`` form the batch. One aggregation pass gives,
    per id, the earliest stored and batch observations and the latest closed
    batch observation, so no join between the table and the batch is needed.
    """
    ts = F.col("kafka_ts")
    prior = ts < batch_start
    batch = (ts >= batch_start) & (ts < batch_end)
    return observations.filter(ts < batch_end).groupBy("incident_id").agg(
        F.min(F.when(prior, _obs_struct())).alias("prior_first"),
        F.min(F.when(batch, _obs_struct())).alias("batch_first"),
        F.max(F.when(batch & F.col("is_closed"), _obs_struct())).alias("batch_last_closed"),
    )


def new_incidents(changes: DataFrame) -> DataFrame:
    """Incidents first seen in the batch: absent from the stored table."""
    first = F.col("batch_first")
    return changes.filter(F.col("prior_first").isNull() & first.isNotNull()).select(
        "incident_id",
        first["fecha"].alias("first_seen"),
        first["code"].alias("code"),
        first["fecha_cierre"].alias("closed_raw"),
        F.coalesce(F.translate(first["fecha_cierre"], " \n", "") != F.lit("SINCERRAR"),
                   F.lit(False)).alias("is_closed"),
    )


def incident_closures(changes: DataFrame) -> DataFrame:
    """Stored incidents closed by the batch, keeping their stored first sighting."""
    last = F.col("batch_last_closed")
    return changes.filter(F.col("prior_first").isNotNull() & last.isNotNull()).select(
        "incident_id",
        F.col("prior_first.fecha").alias("first_seen"),
        last["code"].alias("code"),
        last["text"].alias("text"),
        last["fecha_cierre"].alias("closed_raw"),
    )


def incident_durations(incidents: DataFrame) -> DataFrame:
    """Minutes from first sighting to the stated closing time of closed incidents."""
    first_at = parse_minute("first_seen")
    return (incidents.filter(F.col("is_closed") & F.col("closed_at").isNotNull())
            .select("incident_id", "code", first_at.alias("first_seen_at"), "closed_at")
            .withColumn("minutes", minutes_between("first_seen_at", "closed_at")))


def duration_by_code(incidents: DataFrame) -> DataFrame:
    """Counts and closing times per incident code (null code is its own group)."""
    first_at = parse_minute("first_seen")
    minutes = F.when(F.col("is_closed") & F.col("closed_at").isNotNull() & first_at.isNotNull(),
                     minutes_between(first_at, F.col("closed_at")))
    timed = F.col("is_closed") & F.col("closed_at").isNotNull()
    rows = incidents.select("code", "is_closed", timed.alias("timed"), minutes.alias("minutes"))
    stats = rows.groupBy("code").agg(
        F.count(F.lit(1)).alias("incidents"),
        F.count(F.when(F.col("is_closed"), 1)).alias("closed"),
        F.count(F.when(F.col("timed"), 1)).alias("timed"),
        F.avg("minutes").alias("mean_minutes"),
        F.max("minutes").alias("max_minutes"),
    )
    medians = lower_median(rows.filter(F.col("minutes").isNotNull()), ["code"], "minutes")
    return (stats.join(medians, stats["code"].eqNullSafe(medians["code"]), "left")
            .select(stats["code"], "incidents", "closed", "timed", "mean_minutes",
                    F.col("median").alias("median_minutes"), "max_minutes"))


def lower_median(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact lower median of ``value`` per group, without gathering a group's values.

    Counts each distinct value per group, then walks the distinct values in
    order with a running count: the median is the smallest value whose running
    count reaches half of the group. Only distinct values per group are sorted.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = (counts
              .withColumn("_cum", F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_tot", F.sum("_n").over(Window.partitionBy(*keys))))
    return (ranked.filter(F.col("_cum") * 2 >= F.col("_tot"))
            .groupBy(*keys).agg(F.min(value).alias("median")))


def open_intervals(incidents: DataFrame) -> DataFrame:
    """Open interval ``[start, end)`` of each incident; ``end`` null means still open.

    Closed incidents without a parseable closing time and incidents without a
    parseable first sighting are left out.
    """
    start = parse_minute("first_seen")
    keep = start.isNotNull() & (~F.col("is_closed") | F.col("closed_at").isNotNull())
    return incidents.filter(keep).select(
        "incident_id", "lat", "lon", start.alias("start"),
        F.when(F.col("is_closed"), F.col("closed_at")).alias("end"))


def open_per_hour(intervals: DataFrame, first_hour: str, hours: int) -> DataFrame:
    """Incidents open during each hour of ``[first_hour, first_hour + hours)``.

    Each interval adds +1 at the first hour it overlaps and -1 after the last,
    and a running sum over the hour spine gives the counts, so the work grows
    with the number of incidents, not with incidents times hours. Times are
    turned into whole hours since ``first_hour`` once, in integer arithmetic.
    """
    import calendar
    import datetime as _dt

    spark = intervals.sparkSession
    hour_us = 3_600_000_000
    lo_us = int(calendar.timegm(_dt.datetime.fromisoformat(first_hour).timetuple())) * 1_000_000
    rel = intervals.select((epoch_micros("start") - F.lit(lo_us)).alias("s"),
                           (epoch_micros("end") - F.lit(lo_us)).alias("e"))
    first = F.floor(F.col("s") / F.lit(hour_us))
    # last hour overlapped by [s, e): the hour holding e, or the one before when e is on the hour
    last = F.when(F.col("e").isNull(), F.lit(hours - 1)).otherwise(
        F.ceil(F.col("e") / F.lit(hour_us)) - 1)
    spans = (rel.filter(F.col("e").isNull() | (F.col("e") > F.col("s")))
             .select(F.greatest(first, F.lit(0)).alias("a"), F.least(last, F.lit(hours - 1)).alias("b"))
             .filter(F.col("a") <= F.col("b")))
    deltas = (spans.select(F.explode(F.array(F.struct(F.col("a").alias("h"), F.lit(1).alias("d")),
                                             F.struct((F.col("b") + 1).alias("h"), F.lit(-1).alias("d"))))
                           .alias("x"))
              .groupBy(F.col("x.h").alias("h")).agg(F.sum("x.d").alias("d")))
    spine = spark.range(hours).select(F.col("id").alias("h"))
    w = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, 0)
    start_ts = F.lit(first_hour).cast("timestamp_ntz")
    return (spine.join(deltas, "h", "left")
            .select(F.timestamp_add("HOUR", F.col("h"), start_ts).alias("hour_start"),
                    F.sum(F.coalesce(F.col("d"), F.lit(0))).over(w).cast("long").alias("open_incidents")))


def reopen_attempts(observations: DataFrame) -> DataFrame:
    """Open observations that arrive after an incident's first closing one.

    ``observations`` must hold one row per distinct message.
    """
    seq = F.struct("kafka_ts", "kafka_partition", "kafka_offset")
    first_closed = (observations.groupBy("incident_id")
                    .agg(F.min(F.when(F.col("is_closed"), F.struct(seq.alias("seq"),
                                                                   F.col("fecha_cierre")))).alias("fc"))
                    .filter(F.col("fc").isNotNull())
                    .select("incident_id", F.col("fc.seq").alias("closed_seq"),
                            F.col("fc.fecha_cierre").alias("first_closed_raw")))
    opens = observations.filter(~F.col("is_closed")).select("incident_id", seq.alias("seq"), "kafka_offset")
    from roadflow.operators.joins import salted_join
    joined = salted_join(opens, first_closed, ["incident_id"], F.col("kafka_offset"))
    return (joined.filter(F.col("seq") > F.col("closed_seq"))
            .groupBy("incident_id", "first_closed_raw")
            .agg(F.count(F.lit(1)).alias("open_after_close"))
            .select("incident_id", "first_closed_raw", "open_after_close"))


def _runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Consecutive rows (in order of ``seq``) with equal ``said`` as one row; ``n`` adds up."""
    order = Window.partitionBy(*keys).orderBy("seq")
    changed = ~F.col("said").eqNullSafe(F.lag("said").over(order))
    numbered = rows.withColumn("_changed", changed.cast("int")).withColumn("run", F.sum("_changed").over(order))
    return numbered.groupBy(*keys, "run").agg(
        F.min(F.struct("seq", "said")).alias("first"), F.sum("n").alias("n")
    ).select(*keys, F.col("run").cast("int").alias("run"), "first.seq", "first.said", "n")


def incident_versions(observations: DataFrame) -> DataFrame:
    """One row per run of consecutive observations that say the same of an incident.

    ``observations`` must hold one row per distinct message. Runs are found within each day first,
    so an incident that is reported all year is spread over many tasks; only the days' runs
    of one incident meet afterwards.
    """
    rows = observations.select(
        "incident_id", F.to_date("kafka_ts").alias("day"), F.struct("kafka_ts", "kafka_partition", "kafka_offset").alias("seq"),
        F.struct("lat", "lon", "code", "text", "fecha_cierre").alias("said"), F.lit(1).cast("long").alias("n"))
    versions = _runs(_runs(rows, ["incident_id", "day"]).drop("day", "run"), ["incident_id"])
    return versions.select(
        "incident_id", F.col("run").alias("version"), "said.lat", "said.lon", "said.code", "said.text",
        F.col("said.fecha_cierre").alias("closed_raw"), F.col("seq.kafka_ts").alias("valid_from"),
        F.lead("seq.kafka_ts").over(Window.partitionBy("incident_id").orderBy("run")).alias("valid_to"),
        F.col("n").alias("observations"))


# Serving document field names of an incident, in order, with their columns.
INCIDENT_DOCUMENT_FIELDS = [
    ("idIncidencia", "incident_id"), ("latitud", "lat"), ("longitud", "lon"),
    ("codigoIncidencia", "code"), ("desc", "text"), ("fechaIncidencia", "first_seen"),
    ("fechacierreIncidencia", "closed_raw"),
]

"""Incident lifecycle: fixture cases, batch splits, replays and a sequential model."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from roadflow.operators import incidents as ops
from roadflow.schemas import MESSAGE_SCHEMA
from roadflow.sources import messages as msgs

T0 = dt.datetime(2018, 5, 1, 8, 0)


def message(i, incident, closing, text="T", minute=None, offset=None):
    """A made-up incident message: one poll of the feed listing ``incident``."""
    value = {"Latitud": "40.1", "Longitud": "-3.6", "Identificador": incident, "Codigo": "C1",
             "Texto": text, "FechaCierre": closing,
             "Fecha": (minute or T0 + dt.timedelta(minutes=i)).strftime("%Y-%m-%d %H:%M")}
    return ("k", json.dumps(value), "IncidenciasTR", 0, offset if offset is not None else i,
            T0 + dt.timedelta(minutes=i, seconds=5))


def lifecycle(spark, rows):
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    return {r.incident_id: r for r in ops.incident_lifecycle(msgs.incident_observations(df)).collect()}


OPEN = "SIN CERRAR"
CLOSE_A = "04/06/2018 19:23"
CLOSE_B = "04/06/2018 20:00"


def test_fixture_cases(spark):
    cases = {
        "I1": ([OPEN], 0, False),
        "I2": ([OPEN, (OPEN, "new text")], 0, False),
        "I3": ([OPEN, CLOSE_A], 1, True),
        "I4": ([CLOSE_A], 0, True),
        "I5": ([OPEN, CLOSE_A, OPEN], 1, True),
        "I6": ([OPEN, CLOSE_A, CLOSE_B], 2, True),
        "I7": ([OPEN, "unknown"], 1, True),
    }
    rows, offset, chosen_text = [], 0, {}
    for incident, (obs, chosen, closed) in cases.items():
        for j, o in enumerate(obs):
            closing, text = (o if isinstance(o, tuple) else (o, f"{incident}-{j}"))
            rows.append(message(offset, incident, closing, text))
            if j == chosen:
                chosen_text[incident] = text
            offset += 1
    got = lifecycle(spark, rows)
    first_minutes = {}
    for r in rows:
        v = json.loads(r[1])
        first_minutes.setdefault(v["Identificador"], v["Fecha"])
    for incident, (obs, chosen, closed) in cases.items():
        row = got[incident]
        assert row.is_closed is closed, incident
        assert row.text == chosen_text[incident], incident
        assert row.first_seen == first_minutes[incident], incident
    assert got["I3"].closed_raw == "04/06/2018 19:23"
    assert got["I3"].closed_at == dt.datetime(2018, 6, 4, 19, 23)
    assert got["I7"].closed_at is None
    assert got["I1"].closed_at is None


def test_dirty_messages_left_out(spark):
    # made-up dirty messages: a tombstone, JSON broken by an unescaped quote, a missing id
    rows = [message(0, "I1", OPEN),
            ("k", None, "IncidenciasTR", 0, 1, T0),                                 # tombstone
            ("k", '{"Latitud":"40.1","Identificador":"I9","Texto":"A"B"}', "IncidenciasTR", 0, 2, T0),
            ("k", '{"Latitud":"40.1","Longitud":"-3.6","Codigo":"C"}', "IncidenciasTR", 0, 3, T0),
            message(0, "I1", OPEN)]                                                  # re-delivered copy
    got = lifecycle(spark, rows)
    assert set(got) == {"I1"}


def sequential_model(rows):
    """Apply messages one by one in arrival order, as the original consumer did."""
    table = {}
    for r in sorted(rows, key=lambda r: (r[5], r[3], r[4])):
        v = json.loads(r[1])
        closing = v["FechaCierre"]
        closed = closing is not None and closing.replace(" ", "").replace("\n", "") != "SINCERRAR"
        inc = v["Identificador"]
        if inc not in table:
            table[inc] = dict(first_seen=v["Fecha"], text=v["Texto"], closed=closed)
        elif closed:
            table[inc].update(text=v["Texto"], closed=True)
    return table


def test_batches_and_replays_match_sequential_model(spark):
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        inc = f"I{rnd.randrange(25)}"
        closing = rnd.choice([OPEN, OPEN, OPEN, CLOSE_A, CLOSE_B, None])
        rows.append(message(i, inc, closing, text=f"t{i}"))
    rows = [r for r in rows]
    expected = sequential_model(rows)
    # split into random batches, shuffle their order, replay one, merge states batch by batch
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    cuts = sorted(rnd.sample(range(1, len(shuffled)), 5))
    batches = [shuffled[a:b] for a, b in zip([0] + cuts, cuts + [len(shuffled)])]
    batches.append(batches[2])
    state = None
    for b in batches:
        obs = msgs.incident_observations(spark.createDataFrame(b, MESSAGE_SCHEMA))
        s = ops.lifecycle_state(obs)
        state = s if state is None else ops.merge_states(state.unionByName(s))
        state = state.cache()
    got = {r.incident_id: r for r in ops.finalize_state(state).collect()}
    assert set(got) == set(expected)
    for inc, e in expected.items():
        assert got[inc].first_seen == e["first_seen"]
        assert got[inc].text == e["text"]
        assert got[inc].is_closed == e["closed"]


def test_change_sets(spark):
    rows = [message(0, "A", OPEN), message(1, "B", OPEN),
            message(60 * 24 * 5, "A", CLOSE_A), message(60 * 24 * 5 + 1, "C", OPEN),
            message(60 * 24 * 5 + 2, "C", CLOSE_B)]
    obs = msgs.incident_observations(spark.createDataFrame(rows, MESSAGE_SCHEMA))
    start = F.lit(T0 + dt.timedelta(days=2)).cast("timestamp_ntz")
    end = F.lit(T0 + dt.timedelta(days=10)).cast("timestamp_ntz")
    changes = ops.change_sets(obs, start, end)
    new = {r.incident_id: r for r in ops.new_incidents(changes).collect()}
    closed = {r.incident_id: r for r in ops.incident_closures(changes).collect()}
    assert set(new) == {"C"} and new["C"].is_closed is False
    assert set(closed) == {"A"} and closed["A"].first_seen == T0.strftime("%Y-%m-%d %H:%M")

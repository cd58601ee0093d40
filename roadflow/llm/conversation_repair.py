"""Repair of the structure of conversations by the cheapest edits.

A sound conversation is empty, or starts with at most one system message, after which user and
assistant take turns and the assistant has the last word. Messages that are blank or repeat an
earlier one must go. Each message is kept (cost 0), given another role (3) or deleted (4), and
empty messages can be inserted (3); a message that breaks off costs 3 more unless it is deleted.

The edits are found by a depth-first branch-and-bound search over the places in a conversation.
Edits are tried in the order of their initials D, I, K, R, so that of equally cheap repairs the
one whose initials come first in the alphabet is found first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadflow.session import stored

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3

#: Faults of a message, of which only the first counts.
NONE, BLANK, DUPLICATE, CUT_OFF = range(4)

#: How far a conversation has come: nothing yet, system, user or assistant spoke last.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {(_START, "s"): _SYSTEM, (_START, "u"): _USER, (_SYSTEM, "u"): _USER, (_USER, "a"): _ASSISTANT,
         (_ASSISTANT, "u"): _USER}
#: Who speaks next if the message may be chosen freely.
_NEXT = [_USER, _USER, _ASSISTANT, _USER]
_ROLES = {_USER: "user", _ASSISTANT: "assistant"}


def _suffix_bounds(roles: str, faults: bytes) -> list[list[int]]:
    """For every place and state, no more than what the rest costs.

    They leave out that the assistant must have the last word, which costs at most two insertions.
    """
    bounds = [[0] * 4 for _ in range(len(roles) + 1)]
    for i in range(len(roles) - 1, -1, -1):
        after, fault = bounds[i + 1], faults[i]
        extra = TRUNCATED if fault == CUT_OFF else 0
        row = [DELETE + rest for rest in after]
        if fault in (NONE, CUT_OFF):
            for state in range(4):
                row[state] = min(row[state], extra + REROLE + after[_NEXT[state]])
                if (state, roles[i]) in _KEPT:
                    row[state] = min(row[state], extra + after[_KEPT[state, roles[i]]])
        bounds[i] = [min(row[s], INSERT + row[_NEXT[s]]) for s in range(4)]
    return bounds


def cheapest_edits(roles: str, faults: bytes) -> tuple[int, str]:
    """Cost and initials of the cheapest edits, for one role initial and fault per message.

    ``reached`` holds the lowest cost at which each place and state was reached. A later way there
    that is no cheaper cannot win, since its initials come later in the alphabet.
    """
    n = len(roles)
    bounds = _suffix_bounds(roles, faults)
    reached = [[1 << 62] * 4 for _ in range(n + 1)]
    limit = bounds[0][_START] + 2 * INSERT
    path, best = bytearray(), b""
    stack = [(0, _START, 0, 0, "")]
    while stack:
        i, state, cost, length, edit = stack.pop()
        if cost >= reached[i][state] or cost + bounds[i][state] > limit:
            continue
        reached[i][state] = cost
        del path[max(length - 1, 0):]
        path += edit.encode()
        if i == n and state in (_START, _ASSISTANT):
            best, limit = bytes(path), cost - 1
            continue
        # The last one pushed is tried first.
        if i < n and faults[i] in (NONE, CUT_OFF):
            paid = cost + (TRUNCATED if faults[i] == CUT_OFF else 0)
            stack.append((i + 1, _NEXT[state], paid + REROLE, length + 1, "R"))
            if (state, roles[i]) in _KEPT:
                stack.append((i + 1, _KEPT[state, roles[i]], paid, length + 1, "K"))
        stack.append((i, _NEXT[state], cost + INSERT, length + 1, "I"))
        if i < n:
            stack.append((i + 1, state, cost + DELETE, length + 1, "D"))
    return limit + 1, best.decode()


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches of at most 10,000 rows, or fewer if their last column is long."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1])
        if len(held) == 10_000 or chars > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


_REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation, from messages in order. One letter and one byte per message are held."""
    def conversations() -> Iterator[tuple]:
        for conv_id, messages in groupby(_rows(batches), itemgetter(0)):
            roles, faults, first, last, turns = [], bytearray(), None, None, 0
            for _, turn, role, fault in messages:
                roles.append(role or " ")
                faults.append(fault)
                if turn is not None and turn != last:
                    first, last, turns = turn if first is None else first, turn, turns + 1
            cost, audit = cheapest_edits("".join(roles), faults)
            illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
            yield (conv_id, last - first + 1 - turns if turns else 0,
                   *(faults.count(f) for f in (BLANK, DUPLICATE, CUT_OFF)), illegal, cost, audit)

    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in (
        "gaps", "blank", "duplicate", "truncated", "illegal", "cost")), ("audit", pa.string())])
    return _batches(conversations(), schema)


def _applied(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repaired messages, from rows in which the edits of a conversation precede its messages."""
    def messages() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            edits, state, place = iter(next(rows)[2]), _START, 0
            for edit in edits:
                role = text = ""
                if edit != "I":
                    _, role, text = next(rows)
                if edit == "D":
                    continue
                if edit == "K":
                    state = _KEPT[state, role[:1]]
                else:
                    state = _NEXT[state]
                    role = _ROLES[state]
                yield conv_id, place, role, text
                place += 1

    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    return _batches(messages(), schema)


def repair_report(messages: DataFrame) -> DataFrame:
    """Faults of each conversation and the edits that repair it.

    ``messages`` has conv_id, turn, role and text; other columns are ignored. Messages go by turn
    (nulls first), role and text; a null role or text counts as empty, and a null conv_id as a
    conversation of its own. ``gaps`` counts missing turns; ``illegal`` neighbours whose roles cannot
    follow each other; ``audit`` holds the initials of Keep, Rerole, Delete and Insert.
    """
    said = r"[^\x20\x09-\x0D]"
    repeat = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    fault = (F.when(~F.col("text").rlike(said), BLANK)
             .when(F.row_number().over(repeat) > 1, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT_OFF).otherwise(NONE))
    rows = _filled(messages).repartition("conv_id").withColumn("fault", fault)
    return (rows.sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "turn", F.substring("role", 1, 1).alias("role"), "fault")
            .mapInArrow(_report, f"conv_id long, {_REPORT}"))


def _filled(messages: DataFrame) -> DataFrame:
    return messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                           *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))


def repaired(messages: DataFrame, report: DataFrame) -> DataFrame:
    """The messages after the edits of ``report``: conv_id, place (from 0), role and text.

    Each conversation lies in one partition, in order.
    """
    edits = report.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                          F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = edits.unionByName(_filled(messages).withColumn("kind", F.lit(1)))
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", "turn", "role", "text")
            .select("conv_id", "role", "text")
            .mapInArrow(_applied, "conv_id long, place long, role string, text string"))


def _digested(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def conversations() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            digest = hashlib.sha256()
            for _, place, role, text in rows:
                digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
            yield conv_id, digest.hexdigest()

    return _batches(conversations(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))


def repair_digests(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report on every conv_id of ``conversations``, with a digest of its repaired messages.

    The digest is the SHA-256 of ``role:text`` lines. Conversations without messages have no faults.
    """
    report = stored(repair_report(messages), "repair-report")
    digests = repaired(messages, report).mapInArrow(_digested, "conv_id long, sha256 string")
    ids = conversations.select(F.col("conv_id").cast("long").alias("id")).distinct()
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in report.columns[1:-1]]
    found = report.join(digests.withColumnRenamed("conv_id", "digest_id"), F.col("conv_id").eqNullSafe(F.col("digest_id")), "left")
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("id").alias("conv_id"), *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))

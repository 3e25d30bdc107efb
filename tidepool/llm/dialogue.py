"""Conversation structure repair: the cheapest edits that make a conversation alternate.

A repaired conversation is empty, or has an optional system message and then
pairs of a user and an assistant message. Rows can be kept, given the role that
is due, or deleted, and empty messages can be inserted; blank and repeated rows
have to go. What has been written so far matters only through its last role, so
a repair is a cheapest path through four states, one step a row.

The path is found by divide and conquer in linear space: costs from the front
and costs from the back meet in the middle, the best state there is fixed, and
each half is solved on its own. Long conversations are cut in the same way
across tasks: each segment of rows reports what it costs to get from any state to any
other, the states at the cuts follow from these few numbers, and all segments
are then repaired side by side.

Of equally cheap repairs the one whose edits read first in ASCII order counts.
Edits up to a given row are compared right after the letter that disposes of
that row; no such text is the start of another, so ranks of at most four
states are all that has to be remembered about the order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.session import work_dir

#: Rows of one conversation that are repaired in one go.
SEGMENT_ROWS = 1 << 16

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

# A row is one letter: its role's initial (o for any other), upper case if truncated, a digit if it has to go.
_SOUND, _TRUNCATED, _DOOMED = "suao", "SUAO", "1234"

# States: nothing written, or the last role written.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_KEPT = {"s": {_NOTHING: _SYSTEM}, "u": {_NOTHING: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
# The one role that may follow a state, for messages that are inserted or relabelled.
_DUE = {_NOTHING: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
# What it takes to end a conversation in each state.
_CLOSING = {_NOTHING: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}
# A state that is dearer than the cheapest by more than this can't be made up for later.
_HOPELESS = 16


def _row_options(letter: str, state: int) -> dict[int, tuple[int, str]]:
    """Cheapest edits, least in ASCII order, from ``state`` over one row to each state: cost and edits."""
    found: dict[int, tuple[int, str]] = {}
    inserted = ""
    for _ in range(3):
        spent = INSERT_COST * len(inserted)
        options = [(spent + DELETE_COST, inserted + "D", state)]
        if letter not in _DOOMED:
            spent += TRUNCATED_COST * (letter in _TRUNCATED)
            options.append((spent + RELABEL_COST, inserted + "R", _DUE[state]))
            kept = _KEPT.get(letter.lower(), {}).get(state)
            if kept is not None:
                options.append((spent, inserted + "K", kept))
        for cost, edits, to in options:
            found[to] = min(found.get(to, (cost, edits)), (cost, edits))
        inserted, state = inserted + "I", _DUE[state]
    return found


_OPTIONS = {letter: [_row_options(letter, state) for state in range(4)] for letter in _SOUND + _TRUNCATED + _DOOMED}

# Costs of the four states above the cheapest one, each with its rank in the order of edits; None if out of reach.
Costs = tuple[tuple[int, int] | None, ...]


def _ranked(best: dict[int, tuple]) -> tuple[int, Costs]:
    """Reduce ``{state: (cost, what to order by...)}`` to the least cost and the costs above it."""
    least = min(option[0] for option in best.values())
    order = sorted(option[1:] for option in best.values())
    near = {state: (o[0] - least, order.index(o[1:])) for state, o in best.items() if o[0] - least <= _HOPELESS}
    return least, tuple(near.get(state) for state in range(4))


@lru_cache(1 << 16)
def _forward(costs: Costs, letter: str) -> tuple[int, Costs]:
    best: dict[int, tuple] = {}
    for state, held in enumerate(costs):
        if held is not None:
            for to, (cost, edits) in _OPTIONS[letter][state].items():
                option = (held[0] + cost, held[1], edits)
                best[to] = min(best.get(to, option), option)
    return _ranked(best)


@lru_cache(1 << 16)
def _backward(costs: tuple[int | None, ...], letter: str) -> tuple[int | None, ...]:
    back = []
    for options in _OPTIONS[letter]:
        reached = [cost + costs[to] for to, (cost, _) in options.items() if costs[to] is not None]
        back.append(min(reached, default=None))
    least = min(c for c in back if c is not None)
    return tuple(None if c is None else c - least for c in back)


def _from(state: int) -> Costs:
    return tuple((0, 0) if s == state else None for s in range(4))


def segment_costs(rows: str) -> list[int]:
    """Cost and rank of getting from each state to each state over ``rows``: 32 numbers, -1 for out of reach."""
    numbers = []
    for entry in range(4):
        spent, costs = 0, _from(entry)
        for letter in rows:
            more, costs = _forward(costs, letter)
            spent += more
        for held in costs:
            numbers += (-1, -1) if held is None else (spent + held[0], held[1])
    return numbers


def route(segments: list) -> tuple[int, list[int]]:
    """Total cost and the states before, between and after the segments; each has the numbers of ``segment_costs``."""
    held, came = {_NOTHING: (0, 0)}, []
    for numbers in segments:
        best: dict[int, tuple] = {}
        for entry, (cost, rank) in held.items():
            for to in range(4):
                more, order = numbers[8 * entry + 2 * to : 8 * entry + 2 * to + 2]
                if more >= 0:
                    option = (cost + int(more), rank, int(order), entry)
                    best[to] = min(best.get(to, option), option)
        ranks = sorted(option[1:3] for option in best.values())
        held = {to: (option[0], ranks.index(option[1:3])) for to, option in best.items()}
        came.append({to: option[3] for to, option in best.items()})
    total, _, last = min((cost + INSERT_COST * len(_CLOSING[s]), rank, s) for s, (cost, rank) in held.items())
    states = [last]
    for origin in reversed(came):
        states.append(origin[states[-1]])
    return total, states[::-1]


def row_edits(rows: str, entry: int, leave: int) -> list[str]:
    """The edits of each row on the cheapest way from state ``entry`` to state ``leave``, least in ASCII order."""
    if len(rows) == 1:
        return [_OPTIONS[rows][entry][leave][1]]
    middle = len(rows) // 2
    ahead = _from(entry)
    for letter in rows[:middle]:
        ahead = _forward(ahead, letter)[1]
    behind = tuple(0 if s == leave else None for s in range(4))
    for letter in reversed(rows[middle:]):
        behind = _backward(behind, letter)
    meeting = min((a[0] + b, a[1], s) for s, (a, b) in enumerate(zip(ahead, behind)) if a is not None and b is not None)[2]
    return row_edits(rows[:middle], entry, meeting) + row_edits(rows[middle:], meeting, leave)


def messages_of(rows: str, edits: list[str], state: int) -> list[str]:
    """What each row leaves behind: u and a for inserted messages, U and A for a new role, K for the row as it is."""
    left = []
    for letter, done in zip(rows, edits):
        written = ""
        for edit in done:
            if edit == "K":
                written, state = written + "K", _KEPT[letter.lower()][state]
            elif edit != "D":
                state = _DUE[state]
                role = "u" if state == _USER else "a"
                written += role.upper() if edit == "R" else role
        left.append(written)
    return left


def _costs_of_segments(rows: pd.Series) -> pd.Series:
    return rows.map(segment_costs)


def _routes(segments: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([route(s) for s in segments], columns=["cost", "states"])


def _repairs(rows: pd.Series, entries: pd.Series, leaves: pd.Series, last: pd.Series) -> pd.DataFrame:
    repaired = []
    for letters, entry, leave, closes in zip(rows, entries, leaves, last):
        edits = row_edits(letters, entry, leave)
        if closes:
            edits[-1] += _CLOSING[leave]
        repaired.append(("".join(edits), messages_of(letters, edits, entry)))
    return pd.DataFrame(repaired, columns=["audit", "messages"])


class Repaired(NamedTuple):
    """``report``: one row for each conversation; ``messages``: the rows of the repaired conversations."""

    report: DataFrame
    messages: DataFrame


def _numbered(turns: DataFrame) -> DataFrame:
    """The rows in order of conversation and turn, numbered by ``at``; written, so that numbers never change.

    Equal rows are counted first and multiplied again after sorting, without
    their text: all but the first are repeats.
    """
    folder = work_dir(turns.sparkSession, "numbered-turns")
    given = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    counted = given.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    rows = counted.orderBy("conv_id", "turn", "role", "text").select(
        "*",
        F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1).alias("last_mark"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy"),
    )
    rows.select(
        "conv_id", "turn", "role", F.when(F.col("copy") == 1, F.col("text")).alias("text"), "last_mark",
        F.monotonically_increasing_id().alias("at"),
    ).write.parquet(folder)
    return turns.sparkSession.read.parquet(folder)


def _judged(rows: DataFrame) -> DataFrame:
    """The first fault of each numbered row and its letter: ``(conv_id, turn, at, fault, letter)``."""
    new = (
        rows.where("text IS NOT NULL")
        .groupBy("conv_id", "role", F.md5(F.col("text").cast("binary")))
        .agg(F.min("at").alias("at"))
        .select("at", F.lit(True).alias("new"))
    )
    looks = rows.select("conv_id", "turn", "at", "last_mark", F.substring("role", 1, 1).alias("initial"))
    mark, initial = F.col("last_mark"), F.col("initial")
    fault = (
        F.when(mark == "", "blank").when(F.col("new").isNull(), "duplicate").when(~mark.isin(".", "!", "?"), "truncated")
    )
    place = F.when(initial.isin("s", "u", "a"), F.instr(F.lit(_SOUND), initial)).otherwise(4)
    letters = F.when(F.col("fault") == "truncated", _TRUNCATED).when(F.col("fault").isNotNull(), _DOOMED).otherwise(_SOUND)
    return looks.join(new, "at", "left").withColumn("fault", fault).select(
        "conv_id", "turn", "at", "fault", F.substring(letters, place, F.lit(1)).alias("letter")
    )


def _segments(judged: DataFrame, segment_rows: int) -> DataFrame:
    """Rows of one conversation and one stretch of numbers as one text: ``(conv_id, at, letters)``."""
    in_order = F.array_sort(F.collect_list(F.struct("at", "letter")))
    return (
        judged.groupBy("conv_id", F.floor(F.col("at") / segment_rows))
        .agg(F.min("at").alias("at"), F.array_join(in_order["letter"], "").alias("letters"))
        .select("conv_id", "at", "letters")
    )


def _counts(judged: DataFrame) -> DataFrame:
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    kinds = [F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")]
    return judged.groupBy("conv_id").agg(F.coalesce(turns, F.lit(0)).cast("long").alias("gaps"), *kinds)


def _illegal(segments: DataFrame) -> DataFrame:
    """Neighbouring rows per conversation whose roles may not follow each other."""
    initials = F.translate("letters", _TRUNCATED + _DOOMED, _SOUND * 2)
    in_order = Window.partitionBy("conv_id").orderBy("at")
    before = F.lag(F.right(initials, F.lit(1)), 1, "").over(in_order)
    # With the last row of the segment before, every pair of neighbours lies in one text.
    joined = segments.select("conv_id", F.concat(before, initials).alias("initials"))
    illegal = F.length("initials") - 1 - F.regexp_count("initials", F.lit("(?=su|ua|au)"))
    return joined.groupBy("conv_id").agg(F.sum(illegal).cast("long").alias("illegal"))


def repair_conversations(turns: DataFrame, segment_rows: int = SEGMENT_ROWS) -> Repaired:
    """Find the faults of all conversations and repair them.

    ``turns`` need ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Rows count in order of ``turn``, nulls first, then role and text.
    A null role or text counts as empty, and rows with a null ``conv_id`` are one
    conversation. An empty table gives two empty ones.

    ``report`` has, for each ``conv_id``: ``gaps`` (turns missing between the
    first and the last), ``blank``, ``duplicate`` (role and text seen earlier) and
    ``truncated`` rows (not ending in ``.``, ``!`` or ``?``), each row counting for its first
    fault; ``illegal`` pairs of neighbours; the ``cost`` of the repair and its ``audit``, a
    letter for each edit: Keep, Relabel, Delete, Insert. ``messages`` has
    ``conv_id``, ``at`` and ``pos`` (which together give the order), ``role`` and ``text``.
    """
    spark = turns.sparkSession
    rows = _numbered(turns)
    judged = _judged(rows)
    folder = work_dir(spark, "segments")
    _segments(judged, segment_rows).write.parquet(folder)
    segments = spark.read.parquet(folder)

    costs = F.pandas_udf(_costs_of_segments, "array<long>")
    best_route = F.pandas_udf(_routes, "cost long, states array<int>")
    repair = F.pandas_udf(_repairs, "audit string, messages array<string>")
    each = F.array_sort(F.collect_list(F.struct("at", "costs")))
    routed = (
        segments.select("conv_id", "at", costs("letters").alias("costs"))
        .groupBy("conv_id")
        .agg(each.alias("segments"))
        .select("conv_id", "segments", best_route(F.col("segments.costs")).alias("route"))
    )
    states = F.col("route.states")
    crossings = routed.select("route.cost", F.size("segments").alias("n"), states.alias("states"), F.posexplode("segments.at").alias("i", "at"))
    folder = work_dir(spark, "repaired-segments")
    segments.join(crossings, "at").select(
        "conv_id", "at", F.when(F.col("i") == 0, F.col("cost")).alias("cost"),
        repair("letters", F.get("states", "i"), F.get("states", F.col("i") + 1), F.col("i") == F.col("n") - 1).alias("repair"),
    ).select("conv_id", "at", "cost", "repair.*").write.parquet(folder)
    repaired = spark.read.parquet(folder)

    audits = repaired.groupBy("conv_id").agg(
        F.sum("cost").alias("cost"), F.array_join(F.array_sort(F.collect_list(F.struct("at", "audit")))["audit"], "").alias("audit")
    )
    report = _counts(judged)
    for more in (_illegal(segments), audits):
        more = more.withColumnRenamed("conv_id", "__conv_id")
        report = report.join(more, F.col("conv_id").eqNullSafe(F.col("__conv_id"))).drop("__conv_id")

    left = repaired.select("at", F.posexplode("messages").alias("offset", "written")).where("written != ''")
    left = left.select((F.col("at") + F.col("offset")).alias("at"), F.posexplode(F.split("written", "")).alias("pos", "kind"))
    kind = F.col("kind")
    role = F.when(kind == "K", F.col("role")).when(F.lower(kind) == "u", "user").otherwise("assistant")
    text = F.when(kind.isin("K", "U", "A"), F.col("text")).otherwise("")
    messages = rows.join(left, "at").select("conv_id", "at", "pos", role.alias("role"), text.alias("text"))
    return Repaired(report, messages)


def transcript_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines: ``(conv_id, sha256)``.

    A digest needs its whole input in order, so a conversation passes through
    one task, which holds a batch of rows at a time. A conversation without
    messages has no row.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            done: dict[str, list] = {"conv_id": [], "sha256": []}
            for conv_id, line in zip(*(c.to_pylist() for c in batch.columns)):
                if running is None or conv_id != current:
                    if running is not None:
                        done["conv_id"].append(current)
                        done["sha256"].append(running.hexdigest())
                    current, running = conv_id, hashlib.sha256(line)
                else:
                    running.update(b"\n" + line)
            yield pa.RecordBatch.from_pydict(done, schema=schema)
        if running is not None:
            yield pa.RecordBatch.from_pydict({"conv_id": [current], "sha256": [running.hexdigest()]}, schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])
    lines = messages.repartition("conv_id").sortWithinPartitions("conv_id", "at", "pos")
    line = F.concat("role", F.lit(":"), "text").cast("binary")
    return lines.select(F.col("conv_id").cast("long"), line.alias("line")).mapInArrow(digest, "conv_id long, sha256 string")

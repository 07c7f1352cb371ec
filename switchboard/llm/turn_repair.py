"""Cheapest repair of a conversation's turns, so that it reads: an optional system turn, then user and assistant in turn.

Rows are kept, given another role or deleted, and empty turns are inserted. All ways to do so are paths through a lattice
of (rows done, role before), with whole-number costs. An auction finds the shortest one: every node has a price, a lower
bound on the cost from there; a path from the start is extended while its last node's price agrees with the best next
arc, and otherwise contracted after that price is raised. In the end every arc of every cheapest path is tight (its cost
is the difference of its nodes' prices), so following tight arcs gives the alphabetically first of the cheapest repairs.
Long conversations are settled in stretches from the end: prices at a stretch's end are known when it starts.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1
OPENING, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
STRETCH = 24
WORD = r"[^\x20\x09-\x0D]"

# One character per row: s, u and a for its role, o for any other, upper case if its text is truncated; x must go.
MUST_GO, END = "x", "$"


def arcs(row: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Steps from a node before row, in alphabetical order: letter, cost, rows done (0 or 1) and the next state."""
    following = AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER
    if row == END:
        if state in (OPENING, AFTER_ASSISTANT):
            yield "", 0, 1, state
    else:
        yield DELETE, DELETE_COST, 1, state
    yield INSERT, INSERT_COST, 0, following
    if row in (MUST_GO, END):
        return
    truncated = TRUNCATED_COST if row.isupper() else 0
    role = row.lower()
    if role == "s" and state == OPENING:
        yield KEEP, truncated, 1, AFTER_SYSTEM
    elif role == ("a" if state == AFTER_USER else "u"):
        yield KEEP, truncated, 1, following
    yield REROLE, REROLE_COST + truncated, 1, following


def auction(rows: str, after: tuple[int, ...]) -> list[list[int]]:
    """Prices of all nodes of a stretch; those before its first row are exact. after: exact prices behind its last row."""
    price = [[0] * 4 for _ in rows] + [list(after)]
    for origin in range(4):
        path = [(0, origin)]
        while path[-1][0] < len(rows):
            place, state = path[-1]
            best, node = min((cost + price[place + done][to], (place + done, to)) for _, cost, done, to in arcs(rows[place], state))
            if price[place][state] < best:
                price[place][state] = best
                if len(path) > 1:
                    path.pop()
            else:
                path.append(node)
    return price


@functools.lru_cache(maxsize=1 << 16)
def settled(rows: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """For each state before a stretch: the cost of the cheapest repair from there, its letters and the state behind it."""
    price = auction(rows, after)

    @functools.cache
    def trace(place: int, state: int) -> tuple[str, int] | None:
        """The alphabetically first way along tight arcs to the end of the stretch, or None if there is none."""
        if place == len(rows):
            return "", state
        for letter, cost, done, to in arcs(rows[place], state):
            if price[place][state] == cost + price[place + done][to] and (rest := trace(place + done, to)):
                return letter + rest[0], rest[1]
        return None

    return tuple(price[0]), tuple(trace(0, state) for state in range(4))


def cheapest_repair(rows: str) -> tuple[int, str]:
    """Least cost, and the alphabetically first letters (K, R, D, I) that reach it."""
    rows += END
    stretches = [rows[at:at + STRETCH] for at in range(0, len(rows), STRETCH)]
    base, after, ways = 0, (0, 0, 0, 0), []
    for stretch in reversed(stretches):
        costs, way = settled(stretch, after)
        ways.append(way)
        base += min(costs)
        after = tuple(cost - min(costs) for cost in costs)
    state, letters = OPENING, []
    for way in reversed(ways):
        part, state = way[state]
        letters.append(part)
    return base + after[OPENING], "".join(letters)


def repaired_roles(rows: str, letters: str) -> list[tuple[int | None, str | None]]:
    """Every turn of the repaired conversation: the row it comes from (None: inserted) and its new role (None: unchanged)."""
    result, row, role = [], 0, "assistant"
    for letter in letters:
        if letter in (KEEP, REROLE, INSERT):
            role = "user" if role == "assistant" else "assistant"
            if letter == KEEP and rows[row].lower() == "s":
                role = "assistant"
            result.append((None if letter == INSERT else row, None if letter == KEEP else role))
        row += letter != INSERT
    return result


@functools.cache
def _repair_udf():
    turn = pa.struct([("row", pa.int32()), ("role", pa.string())])
    kind = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("turns", pa.list_(turn))])

    def repair(column: pa.Array) -> pa.Array:
        found = []
        for rows in column.to_pylist():
            cost, letters = cheapest_repair(rows)
            turns = [{"row": row, "role": role} for row, role in repaired_roles(rows, letters)]
            found.append({"cost": cost, "audit": letters, "turns": turns})
        return pa.array(found, kind)

    return F.arrow_udf(repair, "cost long, audit string, turns array<struct<row: int, role: string>>")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text") -> DataFrame:
    """One row per conversation: conv_id, its faults, and the cheapest repair with the repaired turns.

    Rows are taken by turn, nulls first, ties by role and text; null roles and texts count as one space. gaps: turn
    numbers missing between the first and the last one. Each row counts for its first fault: blank (no word), duplicate
    (an earlier row has its role and text) or truncated (its last character that is no white space is none of `.!?`).
    illegal: neighbours whose roles may not follow each other. audit has a letter per edit: K keep, R give another role,
    D delete, I insert an empty turn. repaired is an array of (role, text). Blank and duplicate rows are always deleted.
    A conversation is one row of the result and has to fit in memory, as it does in training. Rows with a null
    conversation id form one conversation; an empty table gives an empty one.
    """
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"),
                        F.coalesce(role_col, F.lit(" ")).alias("role"), F.coalesce(text_col, F.lit(" ")).alias("text"))
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    rows = rows.repartition("conv_id").withColumn("again", F.row_number().over(same) > 1)
    inner = F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r"))
    fault = (F.when(~F.col("text").rlike(WORD), "blank").when(F.col("again"), "duplicate")
             .when(~F.substring(inner, -1, 1).isin(*".!?"), "truncated"))
    item = F.struct("turn", "role", "text", "again", fault.alias("fault"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(item)).alias("rows"))

    def code(row: Column) -> Column:
        role = F.substring(row.role, 1, 1)
        role = F.when(role.isin("s", "u", "a"), role).otherwise("o")
        return (F.when(row.fault.isin("blank", "duplicate"), MUST_GO)
                .when(row.fault == "truncated", F.upper(role)).otherwise(role))

    def faults(kind: str) -> Column:
        return F.size(F.filter("rows", lambda row: row.fault == kind)).cast("long").alias(kind)

    def neighbours(row: Column, i: Column) -> Column:
        return F.concat(F.substring(F.get("rows", i - 1).getField("role"), 1, 1), F.lit(">"), F.substring(row.role, 1, 1))

    numbers = F.array_distinct(F.filter(F.transform("rows", lambda row: row.turn), lambda turn: turn.isNotNull()))
    gaps = F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(numbers)
    illegal = F.filter(F.transform("rows", neighbours), lambda pair: ~pair.isin("s>u", "u>a", "a>u"))
    repair = _repair_udf()(F.array_join(F.transform("rows", code), ""))
    found = grouped.select("conv_id", "rows", F.coalesce(gaps, F.lit(0)).cast("long").alias("gaps"), faults("blank"),
                           faults("duplicate"), faults("truncated"), F.size(illegal).cast("long").alias("illegal"),
                           repair.alias("repair"))

    def repaired(turn: Column) -> Column:
        row = F.get("rows", turn.row)
        return F.struct(F.coalesce(turn.role, row.role).alias("role"), F.coalesce(row.text, F.lit("")).alias("text"))

    return found.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "repair.cost", "repair.audit",
                        F.transform("repair.turns", repaired).alias("repaired"))


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of every conversation named in conversations, with a checksum of its repaired turns.

    Conversations without rows in turns have no faults and an empty repair.
    """
    lines = F.array_join(F.transform("repaired", lambda turn: F.concat(turn.role, F.lit(":"), turn.text)), "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    found = repair_conversations(turns).select(F.col("conv_id").alias("found_id"), *counts, "audit", F.sha2(lines, 256).alias("digest"))
    every = conversations.select("conv_id").distinct()
    return every.join(found, every.conv_id.eqNullSafe(found.found_id), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

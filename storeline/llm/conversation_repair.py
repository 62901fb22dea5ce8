"""Repairs conversations so that their roles follow the chat format.

A conversation is an optional system row and then pairs of a user and an assistant
row, or nothing at all. Every row may be kept, given the role that the format expects
(rerole) or deleted, and empty rows may be inserted; each edit has a cost. A generalised
LR parse follows all repairs at once. Its stacks form a graph: stacks that end alike
after the same row are merged, and the cheapest edits, the alphabetically least among
equals, stay.

Conversations of any length are cut into segments of ``segment_rows`` rows. Each segment
is parsed by itself from every stack top, and the segments' results are then joined, so a
very long conversation is parsed by many tasks. Only the digest of a repaired conversation
reads its rows one after another, in a stream.

Defined results: a NULL or empty role fits nowhere and has to be reroled or deleted; a NULL
text is empty. NULL turns come first; rows with equal turns are ordered by role.
A NULL conversation id is a conversation like any other. Repeated rows are duplicates. An
empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeline.llm.tables import map_rows
from storeline.session import materialize

# What lies on top of a stack: nothing yet, a system row, a user row, or whole pairs. For each,
# the initials of the roles that may follow and the top they lead to.
SHIFTS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "ua"}, "ua": {"u": "u"}}
COMPLETE = ("", "ua")
# The role that a rerole or an insert gives on each top.
EXPECTED = {"": "user", "s": "user", "u": "assistant", "ua": "user"}
FOLLOWING = {"su", "ua", "au"}

Tops = dict[str, tuple[int, str]]


@dataclass(frozen=True)
class Costs:
    """What each edit costs, and a row that stays though its text is cut off."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


def with_inserts(top: str, cost: int, audit: str, costs: Costs) -> Iterator[tuple[str, int, str]]:
    """The stack as it is, and with one and with two rows inserted."""
    for n in range(3):
        yield top, cost + n * costs.insert, audit + "I" * n
        top = SHIFTS[top][EXPECTED[top][0]]


def read_row(tops: Tops, role: str, fault: str | None, copies: int, costs: Costs) -> Tops:
    """The merged stacks after one more row. ``copies`` - 1 repeats of it are deleted. Audits of
    equally many rows are never one another's beginning, so the least one stays the least."""
    merged: Tops = {}

    def push(top: str, cost: int, audit: str) -> None:
        if top not in merged or (cost, audit) < merged[top]:
            merged[top] = cost, audit

    again, extra = "D" * (copies - 1), costs.delete * (copies - 1)
    for start, (spent, audit) in tops.items():
        push(start, spent + extra + costs.delete, audit + "D" + again)
        if fault in ("blank", "duplicate"):
            continue
        stay = extra + (costs.truncated if fault else 0)
        for top, cost, edits in with_inserts(start, spent, audit, costs):
            if role[:1] in SHIFTS[top]:
                push(SHIFTS[top][role[:1]], cost + stay, edits + "K" + again)
            push(SHIFTS[top][EXPECTED[top][0]], cost + stay + costs.rerole, edits + "R" + again)
    return merged


def close(tops: Tops, costs: Costs) -> tuple[int, str, str]:
    """Cost, audit and top of the best stack once it is complete; the audit names final inserts."""
    return min((cost, edits, start) for start, (spent, audit) in tops.items()
               for top, cost, edits in with_inserts(start, spent, audit, costs) if top in COMPLETE)


def apply_edits(rows: list[dict], top: str, audit: str) -> list[dict]:
    """The rows after the edits of ``audit``, read from stack ``top`` on. Inserted rows have no turn."""
    out, left = [], iter([r for r in rows for _ in range(r["copies"])])
    for edit in audit:
        row = {"turn": None, "role": "", "text": ""} if edit == "I" else next(left)
        if edit == "D":
            continue
        role = row["role"] if edit == "K" else EXPECTED[top]
        top = SHIFTS[top][role[0]]
        out.append({"turn": row["turn"], "role": role, "text": row["text"], "edit": edit})
    return out


def faulty_rows(rows: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Each different row of a conversation with the number of its copies, a digest of what
    it says, and its first fault: blank, duplicate (said before) or truncated."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    given = rows.select(F.col(id_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"))
    said = F.unhex(F.sha2(F.concat_ws("\x00", F.length("role"), "role", "text"), 256))
    unique = materialize(given.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
                         .withColumn("said", said))
    first = unique.groupBy("conv_id", "said").agg(F.min(F.struct("turn")).alias("at")) \
        .select(F.col("conv_id").alias("c"), F.col("said").alias("s"), F.col("at.turn").alias("t"))
    joined = unique.join(first, (F.col("said") == F.col("s")) & F.col("conv_id").eqNullSafe(F.col("c"))
                         & F.col("turn").eqNullSafe(F.col("t")), "left")
    fault = F.when(~F.col("text").rlike(r"[^ \t-\r]"), "blank").when(F.col("s").isNull(), "duplicate") \
        .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), "truncated")
    return joined.select("conv_id", "turn", "role", "text", "copies", "said", fault.alias("fault"))


def by_conversation(rows: Iterator[dict], size: int | None = None) -> Iterator[list[dict]]:
    """Successive rows with one ``conv_id``, at most ``size`` at a time."""
    held: list[dict] = []
    for row in rows:
        if held and (row["conv_id"] != held[0]["conv_id"] or len(held) == size):
            yield held
            held = []
        held.append(row)
    if held:
        yield held


def parsed_segments(faulty: DataFrame, costs: Costs, segment_rows: int) -> DataFrame:
    """The conversations in order, cut into segments numbered by ``part``, each with its rows
    and the cheapest repair from every stack top to every other."""
    def parse(rows: Iterator[dict]) -> Iterator[dict]:
        part = TaskContext.get().partitionId() << 36
        for part, segment in enumerate(by_conversation(rows, segment_rows), part):
            ways = []
            for start in SHIFTS:
                tops: Tops = {start: (0, "")}
                for r in segment:
                    tops = read_row(tops, r["role"], r["fault"], r["copies"], costs)
                ways += [{"start": start, "top": t, "cost": c, "audit": a} for t, (c, a) in tops.items()]
            initials = [r["role"][:1] for r in segment]
            illegal = sum(a + b not in FOLLOWING for a, b in zip(initials, initials[1:]))
            yield {"conv_id": segment[0]["conv_id"], "part": part, "first": initials[0], "last": initials[-1],
                   "illegal": illegal + sum(r["copies"] - 1 for r in segment), "rows": segment, "ways": ways}

    order = ["conv_id", "turn", "role", "said"]
    placed = faulty.repartitionByRange(*order).sortWithinPartitions(*order)
    return map_rows(placed, parse, "conv_id {conv_id}, part bigint, first string, last string, illegal bigint, "
                    "rows array<struct<turn:bigint,role:string,text:string,copies:bigint>>, "
                    "ways array<struct<start:string,top:string,cost:bigint,audit:string>>", size=20)


def cheapest_path(segments: DataFrame, costs: Costs) -> DataFrame:
    """The stack top on which each segment starts in the cheapest repair of its conversation
    and the segment's part of the audit. A conversation's cost stands at its last segment."""
    def join(rows: Iterator[dict]) -> Iterator[dict]:
        for parts in by_conversation(rows):
            tops: dict[str, tuple] = {"": (0, "", None)}
            for p in parts:
                merged: dict[str, tuple] = {}
                for way in p["ways"]:
                    if way["start"] in tops:
                        cost, audit, _ = before = tops[way["start"]]
                        reached = cost + way["cost"], audit + way["audit"]
                        if way["top"] not in merged or reached < merged[way["top"]][:2]:
                            merged[way["top"]] = *reached, (before, way)
                tops = merged
            cost, audit, top = close({t: w[:2] for t, w in tops.items()}, costs)
            inserts, at = audit[len(tops[top][1]):], tops[top]
            for i in reversed(range(len(parts))):
                p, (before, way) = parts[i], at[2]
                crossing = i > 0 and parts[i - 1]["last"] + p["first"] not in FOLLOWING
                yield {"conv_id": p["conv_id"], "part": p["part"], "start": way["start"], "audit": way["audit"] + inserts,
                       "cost": cost, "illegal": p["illegal"] + crossing}
                inserts, cost, at = "", 0, before

    light = segments.select("conv_id", "part", "first", "last", "illegal", "ways")
    placed = light.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_rows(placed, join, "conv_id {conv_id}, part bigint, start string, audit string, cost bigint, illegal bigint")


def edited_segments(segments: DataFrame, path: DataFrame) -> DataFrame:
    """Each segment's rows after its edits."""
    def edit(rows: Iterator[dict]) -> Iterator[dict]:
        for r in rows:
            yield {"conv_id": r["conv_id"], "part": r["part"], "rows": apply_edits(r["rows"], r["start"], r["audit"])}

    chosen = segments.select("conv_id", "part", "rows").join(path.select("part", "start", "audit"), "part")
    return map_rows(chosen, edit, "conv_id {conv_id}, part bigint, "
                                  "rows array<struct<turn:bigint,role:string,text:string,edit:string>>", size=20)


def digests(edited: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, read as a stream."""
    def digest(rows: Iterator[dict]) -> Iterator[dict]:
        conv, state, between = None, None, b""
        for r in rows:
            if state is None or r["conv_id"] != conv:
                if state is not None:
                    yield {"conv_id": conv, "repaired_sha256": state.hexdigest()}
                conv, state, between = r["conv_id"], hashlib.sha256(), b""
            for row in r["rows"]:
                state.update(between + f"{row['role']}:{row['text']}".encode())
                between = b"\n"
        if state is not None:
            yield {"conv_id": conv, "repaired_sha256": state.hexdigest()}

    placed = edited.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return map_rows(placed, digest, "conv_id {conv_id}, repaired_sha256 string")


@dataclass(frozen=True)
class Repair:
    """The stored steps of a repair, from which its results are read."""

    faulty: DataFrame
    path: DataFrame
    edited: DataFrame

    def rows(self) -> DataFrame:
        """The repaired rows: conv_id, place (in order), turn, role, text, and the edit that each
        one had: K (kept), R (rerole) or I (inserted, without a turn)."""
        return self.edited.select("conv_id", "part", F.posexplode("rows").alias("n", "row")) \
            .select("conv_id", F.struct("part", "n").alias("place"), "row.*")

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """One row per conversation: missing turns, rows by fault, neighbours that the format
        forbids, cost and edits of the repair, and a digest of the result. ``conversations``
        names further ones (``conv_id``) that have no rows."""
        def faults(kind: str) -> Column:
            return F.sum(F.when(F.col("fault") == kind, F.when(F.lit(kind) == "truncated", 1).otherwise(F.col("copies")))
                         .otherwise(F.when((F.lit(kind) == "duplicate") & ~F.col("fault").eqNullSafe("blank"),
                                           F.col("copies") - 1).otherwise(0))).alias(kind)

        counted = self.faulty.groupBy("conv_id").agg(
            (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
            *[faults(kind) for kind in ("blank", "duplicate", "truncated")])
        edits = F.array_sort(F.collect_list(F.struct("part", "audit")))
        repaired = self.path.groupBy("conv_id").agg(
            F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"),
            F.array_join(F.transform(edits, lambda e: e["audit"]), "").alias("audit"))
        parts = [counted, repaired, digests(self.edited)]
        if conversations is not None:
            parts.append(conversations.select("conv_id"))
        all_parts = parts[0]
        for part in parts[1:]:
            all_parts = all_parts.unionByName(part, allowMissingColumns=True)
        numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
        return all_parts.groupBy("conv_id").agg(
            *[F.coalesce(F.max(c), F.lit(0)).cast("long").alias(c) for c in numbers],
            F.coalesce(F.max("audit"), F.lit("")).alias("audit"),
            F.coalesce(F.max("repaired_sha256"), F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def repair_conversations(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", costs: Costs = Costs(), segment_rows: int = 1000) -> Repair:
    """The cheapest repair of every conversation in ``rows``; other columns are ignored."""
    faulty = materialize(faulty_rows(rows, id_col, turn_col, role_col, text_col))
    segments = materialize(parsed_segments(faulty, costs, segment_rows))
    path = materialize(cheapest_path(segments, costs))
    return Repair(faulty, path, materialize(edited_segments(segments, path)))

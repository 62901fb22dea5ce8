"""Conversation repair on small made-up conversations."""

from __future__ import annotations

import hashlib

import pytest

from storeline.llm.conversation_repair import Costs, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, part string, audit string"


def rows_of(conv, *turns):
    return [(conv, i, role, text, "x", "x") for i, (role, text) in enumerate(turns)]


@pytest.fixture(scope="module")
def chats(spark):
    """Made-up chat turns with one kind of damage each, and extra columns named like results."""
    rows = rows_of(1, ("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!"))
    rows += rows_of(2, ("user", "Hi."), ("user", "Hello!"))
    rows += rows_of(3, ("user", "One."), ("assistant", " \t"), ("assistant", "Two."), ("user", "One."))
    rows += rows_of(4, ("user", "Cut off"), ("assistant", "Fine."))
    rows += rows_of(None, (None, "Who?"), ("assistant", None), ("assistant", "Me."))
    rows += [(5, 3, "user", "Late.", "x", "x"), (5, None, "system", "First.", "x", "x"), (5, 9, "assistant", "Yes.", "x", "x"),
             (5, 9, "assistant", "Yes.", "x", "x")]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_damage_has_its_repair(spark, chats):
    repair = repair_conversations(chats)
    extra = spark.createDataFrame([(1,), (6,)], "conv_id long")
    got = {r.conv_id: r for r in repair.report(extra).collect()}
    assert {c: tuple(r)[1:-1] for c, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (0, 0, 0, 0, 1, 1, "KR"), 3: (0, 1, 1, 0, 1, 4, "KDKD"),
        4: (0, 0, 0, 1, 0, 4, "DD"), None: (0, 1, 0, 0, 2, 3, "RDK"), 5: (5, 0, 1, 0, 1, 2, "KKKD"), 6: (0,) * 6 + ("",)}
    assert got[2].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Hello!").hexdigest()
    assert got[6].repaired_sha256 == got[4].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    kept = repair.rows().where("conv_id IS NULL").orderBy("place").select("turn", "role", "text", "edit").collect()
    assert list(map(tuple, kept)) == [(0, "user", "Who?", "R"), (2, "assistant", "Me.", "K")]


def test_inserts_when_they_are_cheap(chats):
    repair = repair_conversations(chats.where("conv_id = 3"), costs=Costs(rerole=9, delete=9, insert=1))
    assert [tuple(r)[6:8] for r in repair.report().collect()] == [(18, "KDKD")]
    repair = repair_conversations(chats.where("conv_id = 4 AND turn = 1"), costs=Costs(insert=1))
    assert [r.audit for r in repair.report().collect()] == ["IK"]


def test_segments_give_the_same_repair(spark, chats):
    # A long made-up conversation with a wrong role here and there.
    long = rows_of(7, *[("user" if i % 7 in (0, 2, 3, 5) else "assistant", f"Turn {i % 50}.") for i in range(300)])
    rows = chats.union(spark.createDataFrame(long, SCHEMA))
    whole = sorted(map(tuple, repair_conversations(rows).report().collect()), key=str)
    cut = repair_conversations(rows, segment_rows=2)
    assert sorted(map(tuple, cut.report().collect()), key=str) == whole


def test_no_conversations(chats):
    repair = repair_conversations(chats.limit(0))
    assert repair.report().collect() == repair.rows().collect() == []

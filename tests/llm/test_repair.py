"""Conversation repair against a search through all edits. All turns here are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re

import pytest

from turnout.llm.repair import apply_repairs, cheapest_edits, plan_repairs, repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, symbol string, audit string, place int, planned string"
COMPLETE, POSSIBLE = re.compile("(s?(ua)+)?"), re.compile("s?(ua)*u?")


def search(turns):
    """(cost, edits, repaired turns) of (role, text, fault) turns, cheapest and then ASCII-least first."""
    heap = [(0, "", 0, "", ())]
    while True:
        cost, edits, at, roles, out = heapq.heappop(heap)
        if at == len(turns) and COMPLETE.fullmatch(roles):
            return cost, edits, out
        steps = [(2, "I", at, r, (r, "")) for r in ("user", "assistant")]
        if at < len(turns):
            role, text, fault = turns[at]
            steps.append((3, "D", at + 1, "", None))
            if fault not in "bd":
                extra = fault == "t"
                steps += [(2 + extra, "R", at + 1, r, (r, text)) for r in ("user", "assistant")]
                if role[:1] in ("s", "u", "a"):
                    steps.append((extra, "K", at + 1, role, (role, text)))
        for price, edit, then, role, turn in steps:
            if POSSIBLE.fullmatch(roles + role[:1]):
                heapq.heappush(heap, (cost + price, edits + edit, then, roles + role[:1], out + ((turn,) if turn else ())))


def runs(symbols):
    return [(s, len(list(g))) for s, g in itertools.groupby(symbols)]


def test_every_short_conversation():
    symbols = ["s-", "u-", "a-", "o-", "ut", "at", "ob"]
    for n in range(5):
        for some in itertools.product(symbols, repeat=n):
            cost, edits, _ = search([({"s": "system", "u": "user", "a": "assistant"}.get(s[0], "x"), "", s[1]) for s in some])
            assert cheapest_edits(runs(some)) == (cost, edits), some


def test_long_runs_equal_single_turns():
    rng = random.Random(5)
    for _ in range(50):
        some = [(rng.choice("suao") + rng.choice("-tb"), rng.randrange(1, 40)) for _ in range(6)]
        assert cheapest_edits(some) == cheapest_edits([(s, 1) for s, n in some for _ in range(n)])
    cost, edits = cheapest_edits([("u-", 1_000_000)])
    assert cost == 1_000_000 and len(edits) == 1_000_000


def frame(spark, rows):
    return spark.createDataFrame([(*r, "s", "a", 3, "p") for r in rows], SCHEMA)


def expected(turns):
    turns = sorted(((t, r or " ", x if x is not None else " ") for t, r, x in turns), key=lambda r: (r[0] is not None, r[0] or 0, r[1:]))
    seen, marked = set(), []
    for _, role, text in turns:
        body = text.strip(" \t\n\x0b\x0c\r")
        fault = "b" if not body else "d" if (role, text) in seen else "-" if body[-1] in ".!?" else "t"
        seen.add((role, text))
        marked.append((role, text, fault))
    numbers = {t for t, _, _ in turns if t is not None}
    faults = "".join(f for _, _, f in marked)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(marked))
    cost, edits, out = search(marked)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in out).encode()).hexdigest()
    return (gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, edits, digest), out


def test_damaged_conversations(spark):
    rng = random.Random(7)
    texts = ["Hello.", "What now?", "no end", "", " \n", None, "Fine!  ", "日本語。", "Ends with "]
    rows = [
        (conv, rng.choice([None, *range(8)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]), rng.choice(texts))
        for conv in range(150)
        for _ in range(rng.randrange(1, 7))
    ]
    df = frame(spark, [*rows, (None, 1, "user", "Nobody's.")])
    want = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    got = {r[0]: tuple(r)[1:] for r in repair_conversations(df).collect()}
    assert got == {c: w[0] for c, w in want.items()}
    turns = {c: [] for c in want}
    for r in apply_repairs(df, plan_repairs(df)).orderBy("conv_id", "position").collect():
        turns[r["conv_id"]].append((r["role"], r["text"]))
        assert r["position"] == len(turns[r["conv_id"]])
    assert turns == {c: list(w[1]) for c, w in want.items()}


@pytest.mark.parametrize("batch", [7, 10_000])
def test_one_conversation_holds_most_turns(spark, batch):
    """Turns are read a batch at a time; where a batch ends makes no difference."""
    rows = [(1, i, ("user", "assistant")[i // 3 % 2], f"Turn {i}." if i % 5 else "Again.") for i in range(2000)]
    rows += [(c, 0, "user", "Hello.") for c in range(2, 50)]
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = {r["conv_id"]: r for r in repair_conversations(frame(spark, rows)).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert len(got) == 49 and got[2]["audit"] == "KI"
    first = got[1]
    assert (first["gaps"], first["duplicate"], first["illegal"]) == (0, 398, 2000 - 1 - 666)
    assert first["audit"].count("D") >= 398 and len(first["audit"].replace("I", "")) == 2000


def test_no_conversations(spark):
    assert repair_conversations(frame(spark, [])).collect() == []

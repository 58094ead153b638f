"""Repair of damaged conversations: the cheapest edits that restore the order of turns.

A repaired conversation has an optional system turn and then pairs of a user and an
assistant turn, or nothing at all. Turns can be kept, given another role, deleted or
inserted without text. Blank turns and turns that were seen before must go, and a
truncated turn that stays costs extra.

Costs depend only on a turn's role and fault, its symbol, and on which turn may come
next. A turn is thus a small matrix of costs between such states, and matrices combine
by minima of sums. Equal consecutive symbols form a run, which is crossed with the
binary powers of its matrix: a run of any length takes a few steps. The edits are then
read off from the start, halving runs in the same way.

A conversation's turns are read in order by one task, a batch at a time; it remembers
the runs and writes one letter per edit. Turns are ordered by number (nulls first), role
and text; null roles and texts are one space. Repeated rows are repeated turns. Rows
without a conv_id take no part. An empty table gives an empty result, and other columns
are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.sources.scratch import scratch_path

ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: What came last (n: nothing yet) -> what may come next.
FOLLOWS = {"n": "su", "s": "u", "u": "a", "a": "u"}
STATES = "nsua"
#: A conversation can end here.
COMPLETE = "na"
#: Edits and their costs; a truncated turn that stays costs one more.
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
NEVER = float("inf")
#: First fault of a turn.
FAULTS = {"b": "blank", "d": "duplicate", "t": "truncated"}
BLANKS = " \t\n\x0b\x0c\r"

Costs = tuple[float, ...]


# --- the cheapest edits of runs -------------------------------------------------
def _next_role(state: str) -> str:
    """The role that an inserted turn or a turn with a new role gets."""
    return "a" if state == "u" else "u"


def _choices(symbol: str, state: str) -> list[tuple[str, float, str]]:
    """(edit, cost, next state) of the edits that take a turn of ``symbol``, a role's initial and a fault."""
    found = [(DELETE, COST[DELETE], state)]
    if symbol[1] not in "bd":
        extra = TRUNCATED_COST if symbol[1] == "t" else 0
        found.append((REROLE, COST[REROLE] + extra, _next_role(state)))
        if symbol[0] in FOLLOWS[state]:
            found.append((KEEP, COST[KEEP] + extra, symbol[0]))
    return found


def _before(costs: Costs) -> Costs:
    """Costs when turns may be inserted first."""
    costs = list(costs)
    for _ in STATES:
        costs = [min(c, COST[INSERT] + costs[STATES.index(_next_role(s))]) for s, c in zip(STATES, costs, strict=True)]
    return tuple(costs)


#: Cheapest edits after the last turn, by state.
END = _before(tuple(0 if s in COMPLETE else NEVER for s in STATES))


@lru_cache(maxsize=4096)
def _power(symbol: str, k: int) -> tuple[Costs, ...]:
    """Costs between all states over 2^k turns of one symbol; one column a state at the end."""
    if k == 0:
        columns = []
        for end in STATES:
            taken = tuple(min((c for _, c, to in _choices(symbol, s) if to == end), default=NEVER) for s in STATES)
            columns.append(_before(taken))
        return tuple(columns)
    half = _power(symbol, k - 1)
    return tuple(_over(half, column) for column in half)


def _over(matrix: tuple[Costs, ...], after: Costs) -> Costs:
    """Costs before the turns of ``matrix`` from the costs after them."""
    return tuple(min(column[i] + after[j] for j, column in enumerate(matrix)) for i in range(len(STATES)))


def costs_before(symbol: str, n: int, after: Costs) -> Costs:
    """Costs of the cheapest edits before a run of ``n`` turns from those after it."""
    k = 0
    while n >> k:
        if n >> k & 1:
            after = _over(_power(symbol, k), after)
        k += 1
    return after


def _cheapest(symbol: str, n: int, state: str, after: Costs) -> tuple[str, str]:
    """The edits of a run, the ASCII-least of the cheapest ones, and the state after it."""
    if n > 1:
        half = n // 2
        first, state = _edits(symbol, n - half, state, costs_before(symbol, half, after))
        second, state = _edits(symbol, half, state, after)
        return first + second, state
    edits = ""
    while True:
        taken = [(e, c + after[STATES.index(to)], to) for e, c, to in _choices(symbol, state)]
        to = _next_role(state)
        inserted = costs_before(symbol, 1, after)[STATES.index(to)]
        taken.append((INSERT, COST[INSERT] + inserted, to))
        best = min(c for _, c, _ in taken)
        edit, _, state = min(t for t in taken if t[1] == best)
        edits += edit
        if edit != INSERT:
            return edits, state


_cached = lru_cache(maxsize=4096)(_cheapest)


def _edits(symbol: str, n: int, state: str, after: Costs) -> tuple[str, str]:
    """As ``_cheapest``; short runs with equal differences of costs are remembered."""
    least = min(after)
    relative = tuple(c - least for c in after)
    return (_cached if n <= 64 else _cheapest)(symbol, n, state, relative)


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and edits, one letter each in order, that repair turns given as (symbol, length) runs."""
    after = [END]
    for symbol, n in reversed(runs):
        after.append(costs_before(symbol, n, after[-1]))
    cost, state, pieces = after.pop()[0], "n", []
    for symbol, n in runs:
        edits, state = _edits(symbol, n, state, after.pop())
        pieces.append(edits)
    while state not in COMPLETE:
        state = _next_role(state)
        pieces.append(INSERT)
    return int(cost), "".join(pieces)


# --- turns of a table -------------------------------------------------------------
def _turns(conversations: DataFrame) -> DataFrame:
    return conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text"),
    )


def _symbol() -> Column:
    """Initial of the role (o: other) and first fault (-: none) of a turn whose ``place`` among equal turns is known."""
    ends = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = (
        F.when(ends == "", "b")
        .when(F.col("place") > 1, "d")
        .when(~ends.isin(".", "!", "?"), "t")
        .otherwise("-")
    )
    initial = F.substring("role", 1, 1)
    return F.concat(F.when(initial.isin(*ROLES), initial).otherwise("o"), fault)


class _Conversation:
    """What a task remembers of a conversation while it reads its turns."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.runs: list[tuple[str, int]] = []
        self.first = self.last = None
        self.distinct = 0

    def add(self, symbols: np.ndarray, turns: np.ndarray) -> None:
        starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        runs = list(zip(symbols[starts].tolist(), np.diff(np.r_[starts, len(symbols)]).tolist(), strict=True))
        if self.runs and self.runs[-1][0] == runs[0][0]:
            runs[0] = (runs[0][0], self.runs.pop()[1] + runs[0][1])
        self.runs += runs
        if len(turns):
            self.distinct += int((turns[1:] != turns[:-1]).sum()) + (self.last != turns[0])
            self.first = turns[0] if self.first is None else self.first
            self.last = turns[-1]

    def row(self) -> tuple:
        gaps = 0 if self.first is None else int(self.last) - int(self.first) + 1 - self.distinct
        faults = [sum(n for s, n in self.runs if s[1] == f) for f in FAULTS]
        # Within a run, the same role follows itself.
        illegal = sum(n - 1 for _, n in self.runs)
        illegal += sum(a[0] + b[0] not in ("su", "ua", "au") for (a, _), (b, _) in zip(self.runs, self.runs[1:], strict=False))
        return (self.conv_id, gaps, *faults, illegal, *cheapest_edits(self.runs))


PLAN = "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
_PLAN = pa.schema([(c.split()[0], pa.string() if c.endswith("string") else pa.int64()) for c in PLAN.split(", ")])


def plan_repairs(conversations: DataFrame) -> DataFrame:
    """Faults, cost and edits of every conversation of (conv_id, turn, role, text).

    ``audit`` has one letter per edit: K(eep), R(erole), D(elete) and I(nsert). ``gaps``
    counts missing turn numbers, and ``illegal`` neighbours whose roles do not follow each other.
    """
    rows = _turns(conversations).repartition("conv_id")
    equal = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = rows.withColumn("place", F.row_number().over(equal)).withColumn("symbol", _symbol())
    ordered = marked.sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "turn", "symbol")

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None
        for batch in batches:
            ids = batch["conv_id"].to_numpy()
            symbols, turns = np.array(batch["symbol"].to_pylist()), batch["turn"]
            done = []
            for start, end in _pieces(ids):
                if current is None or current.conv_id != ids[start]:
                    if current is not None:
                        done.append(current.row())
                    current = _Conversation(int(ids[start]))
                current.add(symbols[start:end], turns.slice(start, end - start).drop_null().to_numpy())
            yield _batch(done, _PLAN)
        if current is not None:
            yield _batch([current.row()], _PLAN)

    return ordered.mapInArrow(plan, PLAN)


def _pieces(ids: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of equal ids."""
    starts = np.flatnonzero(np.r_[len(ids) > 0, ids[1:] != ids[:-1]]).tolist()
    return list(zip(starts, [*starts[1:], len(ids)], strict=True))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)


_REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def apply_repairs(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """The repaired turns (conv_id, position, role, text): each conversation in one partition, in order.

    ``plans`` holds the ``audit`` of each conversation, which travels ahead of its turns.
    """
    turns = _turns(conversations).withColumn("planned", F.lit(1))
    audits = plans.select("conv_id", F.lit(None).cast("bigint").alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = audits.withColumn("planned", F.lit(0)).unionByName(turns).repartition("conv_id")
    ordered = rows.sortWithinPartitions("conv_id", "planned", "turn", "role", "text").select("conv_id", "planned", "role", "text")

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv_id, edits, at, state, position = None, "", 0, "n", 0

        def inserted() -> Iterator[tuple]:
            nonlocal at, state, position
            while edits[at : at + 1] == INSERT:
                at, state, position = at + 1, _next_role(state), position + 1
                yield conv_id, position, ROLES[state], ""

        for batch in batches:
            out = []
            for row_id, planned, role, text in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if not planned:
                    out += inserted()  # what stands at the end of the conversation before
                    conv_id, edits, at, state, position = row_id, text, 0, "n", 0
                    continue
                out += inserted()
                edit, at = edits[at], at + 1
                if edit != DELETE:
                    state = role[0] if edit == KEEP else _next_role(state)
                    position += 1
                    out.append((conv_id, position, role if edit == KEEP else ROLES[state], text))
            yield _batch(out, _REPAIRED)
        yield _batch(list(inserted()), _REPAIRED)

    return ordered.mapInArrow(repair, "conv_id bigint, position bigint, role string, text string")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ``role:text`` lines of each conversation, in the order of ``apply_repairs``."""
    schema = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])
    current, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for conv_id, role, text in zip(*[batch[c].to_pylist() for c in ("conv_id", "role", "text")], strict=True):
            if conv_id != current:
                if current is not None:
                    done.append((current, digest.hexdigest()))
                current, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _batch(done, schema)
    if current is not None:
        yield _batch([(current, digest.hexdigest())], schema)


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """The plan of every conversation (:func:`plan_repairs`) with the digest of its repaired turns."""
    spark = conversations.sparkSession
    path = scratch_path(spark, "repair-plans")
    plan_repairs(conversations).write.parquet(path)
    plans = spark.read.parquet(path)
    digests = apply_repairs(conversations, plans).mapInArrow(_digests, "conv_id bigint, repaired_sha256 string")
    nothing = F.lit(hashlib.sha256().hexdigest())
    return plans.join(digests, "conv_id", "left").withColumn("repaired_sha256", F.coalesce("repaired_sha256", nothing))

"""Repairs the structure of conversations with the cheapest edits.

A repaired conversation is empty or has an optional system row and then pairs
of a user row and an assistant row.  A row is kept (K, free), given another
role (R, 1) or deleted (D, 2); an empty row is inserted (I, 5).  Blank rows
and repeats must be deleted; a row that breaks off costs 5 more if it stays.
Of the cheapest repairs, the one whose edits come first in ASCII order counts.

Plan
----
1. Rows are numbered across all conversations and cut into blocks of equal
   size, so a conversation of any length is spread over many tasks.
2. How far a repair has come is one of four states: nothing yet, or the last
   role.  For the part of a conversation in a block, the costs of going from
   each state to each other one are a small table.  The tables of a long
   conversation are joined from the back into the costs that follow each
   part.
3. Within a part, Hirschberg's method finds the edits in linear space: costs
   from the front and from the back meet in the middle, the cheapest state
   there is chosen, and both halves are solved alone.  Parts of a long
   conversation are solved for each state in which they may begin; the states
   that really occur are then followed from part to part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ids import assign_ids
from ..session import cut_lineage

#: Rows of a block.
BLOCK_ROWS = 1024
#: Characters that do not make a text.
_WHITE = " \t\n\x0b\x0c\r"

_NEVER = 1 << 60
#: States: nothing yet, after a system row, after a user row, after an assistant row.
_STATES = range(4)
#: The state after a user or assistant row is put where one is due, and that row's role.
_NEXT, _DUE = (2, 2, 3, 2), "uuau"
#: Costs of ending in each state, and the rows inserted for it.
_END, _TAIL = [0, 10, 5, 0], ("", "II", "I", "")


@lru_cache(maxsize=None)
def _moves(initial: str, fault: str | None) -> tuple[tuple[int, int, int, str], ...]:
    """Ways to handle one row, with rows inserted before it: (state before, state after, cost, edits)."""
    best: dict[tuple[int, int], tuple[int, str]] = {}
    extra = 5 if fault == "truncated" else 0
    for start in _STATES:
        state = start
        for inserted in range(3):
            ways = [(state, 2, "D")]
            if fault in (None, "truncated"):
                ways.append((_NEXT[state], 1 + extra, "R"))
                if initial == _DUE[state]:
                    ways.append((_NEXT[state], extra, "K"))
                elif initial == "s" and state == 0:
                    ways.append((1, extra, "K"))
            for end, cost, edit in ways:
                way = cost + 5 * inserted, "I" * inserted + edit
                best[start, end] = min(best.get((start, end), way), way)
            state = _NEXT[state]
    return tuple((a, b, cost, edits) for (a, b), (cost, edits) in best.items())


def _forward(rows: list, costs: list[int]) -> list[int]:
    """Costs of reaching each state after some rows, from those before them."""
    for row in rows:
        new = [_NEVER] * 4
        for a, b, cost, _ in row:
            if costs[a] + cost < new[b]:
                new[b] = costs[a] + cost
        costs = new
    return costs


def _backward(rows: list, costs: list[int]) -> list[int]:
    """Costs from each state before some rows to the end, from those after them."""
    for row in reversed(rows):
        new = [_NEVER] * 4
        for a, b, cost, _ in row:
            if costs[b] + cost < new[a]:
                new[a] = costs[b] + cost
        costs = new
    return costs


def _crossing(rows: list, costs: list[int], start: int) -> int:
    """The state after some rows on the cheapest way from ``start`` whose edits come first."""
    reached = list(_STATES)
    for row in reversed(rows):
        best = [(_NEVER, "", 0)] * 4
        for a, b, cost, edits in row:
            best[a] = min(best[a], (costs[b] + cost, edits, reached[b]))
        costs, reached = [cost for cost, _, _ in best], [state for _, _, state in best]
    return reached[start]


def cheapest_edits(rows: list, start: int = 0, after: list[int] | None = None) -> tuple[list[str], int]:
    """Edits of each row, and the state after the last one.

    ``rows`` holds the moves of each row, ``after`` the costs that follow each
    state after the last row (by default those of ending there).
    """
    edits: list[str] = []
    # Ranges of rows still to solve, the next one last: (first, end, costs after it).
    todo = [(0, len(rows), after or _END)]
    state = start
    while todo:
        low, high, costs = todo.pop()
        if high - low > 1:
            middle = (low + high) // 2
            reach = [_NEVER] * 4
            reach[state] = 0
            front, back = _forward(rows[low:middle], reach), _backward(rows[middle:high], costs)
            total = [a + b for a, b in zip(front, back)]
            least = min(total)
            meet = total.index(least) if total.count(least) == 1 else _crossing(rows[low:middle], back, state)
            todo += [(middle, high, costs), (low, middle, [0 if s == meet else _NEVER for s in _STATES])]
        elif high > low:
            _, own, state = min((cost + costs[b], edit, b) for a, b, cost, edit in rows[low] if a == state)
            edits.append(own)
    return edits, state


def _roles(edits: str, state: int, initial: str) -> tuple[str, int]:
    """Initials of the roles that a row's edits give (a dot for a deleted row), and the state after them."""
    roles = ""
    for edit in edits:
        role = "." if edit == "D" else initial if edit == "K" else _DUE[state]
        roles, state = roles + role, state if role == "." else "sua".index(role) + 1
    return roles, state


def _parts(table: pa.Table) -> list[list[dict]]:
    """The rows of a block by conversation, in order."""
    return [list(rows) for _, rows in groupby(table.sort_by("number").to_pylist(), key=lambda row: row["conversation"])]


def _part_costs(table: pa.Table) -> pa.Table:
    """For each conversation's part in a block: costs between all states."""
    out = []
    for rows in _parts(table):
        moves = [_moves(row["initial"], row["fault"]) for row in rows]
        costs = [_forward(moves, [0 if s == start else _NEVER for s in _STATES]) for start in _STATES]
        out.append((rows[0]["conversation"], rows[0]["block"], [cost for line in costs for cost in line]))
    return _table(out, conversation=pa.int64(), block=pa.int64(), costs=pa.list_(pa.int64()))


def _following_costs(table: pa.Table) -> pa.Table:
    """The costs that follow each part of one long conversation."""
    after, out = _END, []
    for part in table.sort_by([("block", "descending")]).to_pylist():
        out.append((part["conversation"], part["block"], after))
        after = [min(part["costs"][4 * a + b] + after[b] for b in _STATES) for a in _STATES]
    return _table(out, conversation=pa.int64(), block=pa.int64(), after=pa.list_(pa.int64()))


def _part_edits(table: pa.Table) -> pa.Table:
    """Edits of every row of a block; those in a part of a long conversation for each state before the part."""
    out = []
    for rows in _parts(table):
        moves = [_moves(row["initial"], row["fault"]) for row in rows]
        after = rows[0]["after"]
        for start in _STATES if after else (0,):
            edits, final = cheapest_edits(moves, start, after)
            if rows[-1]["last"]:
                edits[-1] += _TAIL[final]
            state = start
            for row, own in zip(rows, edits):
                roles, state = _roles(own, state, row["initial"])
                out.append((row["conversation"], row["block"], row["number"], start, final, own, roles))
    return _table(out, conversation=pa.int64(), block=pa.int64(), number=pa.int64(), start=pa.int32(), final=pa.int32(),
                  edits=pa.string(), roles=pa.string())


def _starts(table: pa.Table) -> pa.Table:
    """The state in which each part of one long conversation begins."""
    state, out = 0, []
    for part in table.sort_by("block").to_pylist():
        out.append((part["conversation"], part["block"], state))
        state = part["finals"][state]
    return _table(out, conversation=pa.int64(), block=pa.int64(), begins=pa.int32())


def _table(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    values = list(zip(*rows)) or [[]] * len(columns)
    return pa.table([pa.array(own, kind) for own, kind in zip(values, columns.values())], names=list(columns))


def _judged(rows: DataFrame) -> DataFrame:
    """What the edits depend on: each row's conversation (its first row's number), role and fault."""
    spans = rows.groupBy("conv_id").agg(F.min("number").alias("conversation"), F.max("number").alias("end"))
    first = rows.groupBy("conv_id", "role", F.md5("text")).agg(F.min("number").alias("number")).select("number", F.lit(True).alias("first"))
    initial, ending = F.substring("role", 1, 1), F.rtrim("text", F.lit(_WHITE))
    fault = (F.when(ending == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.substring(ending, -1, 1).isin(".", "!", "?"), "truncated"))
    rows = rows.withColumnRenamed("conv_id", "_id").join(spans, F.col("_id").eqNullSafe(F.col("conv_id"))).join(first, "number", "left")
    block, last_block = (F.floor(F.col(c) / BLOCK_ROWS) for c in ("number", "end"))
    return rows.select("conversation", "number", block.alias("block"), F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
                       fault.alias("fault"), (F.col("number") == F.col("end")).alias("last"),
                       (F.floor(F.col("conversation") / BLOCK_ROWS) < last_block).alias("long"))


def _edits(judged: DataFrame) -> DataFrame:
    """``number, edits, roles``: the edits of every row, with rows inserted before it (after it at the end)."""
    part = ["conversation", "block"]
    costs = judged.where("long").groupBy("block").applyInArrow(_part_costs, "conversation long, block long, costs array<long>")
    after = costs.groupBy("conversation").applyInArrow(_following_costs, "conversation long, block long, after array<long>")
    solved = cut_lineage(judged.join(after, part, "left").groupBy("block").applyInArrow(
        _part_edits, "conversation long, block long, number long, start int, final int, edits string, roles string"))
    # Parts solved for one state only are whole conversations.
    finals = (solved.select(*part, "start", "final").distinct().groupBy(*part)
              .agg(F.sort_array(F.collect_list(F.struct("start", "final"))).alias("ways")).where(F.size("ways") > 1)
              .select(*part, F.col("ways.final").alias("finals")))
    begins = finals.groupBy("conversation").applyInArrow(_starts, "conversation long, block long, begins int")
    return (solved.join(begins, part, "left").where(F.col("start") == F.coalesce("begins", F.lit(0)))
            .select("number", "edits", "roles"))


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits that repair each conversation at the least cost, one row per edit.

    ``rows`` has ``conv_id, turn, role, text``; further columns are ignored.  A
    conversation's rows are taken by turn (NULL first), then by role and text.
    A NULL role or text is read as one space, and rows without ``conv_id`` are
    one conversation.  An empty table gives no rows.  Columns:

    * ``conv_id, number, step``: the conversation and the order of the edits;
    * ``turn, role, text, fault``: the row as found, with its first fault:
      ``blank``, ``duplicate`` (role and text stand earlier) or ``truncated``
      (no full stop, exclamation or question mark at the end).  An inserted row
      has an empty text and no turn, role or fault;
    * ``edit``: K, R, D or I; ``new_role``: the role after it, NULL if deleted.
    """
    space = F.lit(" ")
    plain = rows.select("conv_id", "turn", F.coalesce("role", space).alias("role"), F.coalesce("text", space).alias("text"))
    order = [F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    numbered = cut_lineage(assign_ids(plain, order, "number"))
    judged = cut_lineage(_judged(numbered))
    edited = numbered.join(judged.select("number", "fault"), "number").join(_edits(judged), "number")
    steps = edited.select("*", F.explode(F.sequence(F.lit(1), F.length("edits"))).alias("step"))
    edit, initial = F.substr("edits", F.col("step"), F.lit(1)), F.substr("roles", F.col("step"), F.lit(1))
    steps = steps.withColumn("edit", edit).withColumn("initial", initial)
    found = F.col("edit") != "I"
    new_role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("initial") == "u", "user").when(F.col("initial") == "a", "assistant")
    return steps.select("conv_id", "number", "step", *[F.when(found, F.col(c)).alias(c) for c in ("turn", "role")],
                        F.when(found, F.col("text")).otherwise("").alias("text"), F.when(found, F.col("fault")).alias("fault"),
                        "edit", F.when(F.col("edit") != "D", new_role).alias("new_role"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the pieces of each conversation, which follow each other, and hashes its text piece by piece."""
    names = ["conv_id", "audit", "repaired_sha256"]
    current, kind = None, None
    for batch in batches:
        done = []
        kind = batch.schema.field("conv_id").type
        for piece in batch.select(["conv_id", "edits", "lines"]).to_pylist():
            if current is None or current[0] != piece["conv_id"]:
                if current is not None:
                    done.append(current)
                current = piece["conv_id"], [], sha256(), []
            current[1].append(piece["edits"])
            if piece["lines"] is not None:
                current[2].update(("\n" * bool(current[3]) + piece["lines"]).encode())
                current[3][:] = [True]
        if done:
            yield _digest_batch(done, kind, names)
    if current is not None:
        yield _digest_batch([current], kind, names)


def _digest_batch(done: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([c[0] for c in done], kind), pa.array(["".join(c[1]) for c in done], pa.string()),
                                       pa.array([c[2].hexdigest() for c in done], pa.string())], names)


def repair_report(rows: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what the repair costs, the edits, and a digest of the repaired text.

    ``gaps`` counts missing turns between the first and the last, and
    ``illegal`` neighbouring rows whose roles cannot follow each other.  The
    digest is that of the lines ``role:text`` in order.  Long conversations are
    joined from pieces of bounded size, so none has to fit into memory whole.
    """
    steps = cut_lineage(repair_conversations(rows))
    found = steps.where("edit <> 'I'")
    initials = found.select("conv_id", "number", F.substring("role", 1, 1).alias("initial"))
    before = initials.select(F.col("conv_id").alias("id_before"), (F.col("number") + 1).alias("number"), F.col("initial").alias("before"))
    illegal = (initials.join(before, "number").where(F.col("conv_id").eqNullSafe(F.col("id_before")))
               .where(~F.concat("before", "initial").isin("su", "ua", "au"))
               .select("conv_id", F.lit(1).alias("illegal")))
    cost = (F.when(F.col("edit") == "D", 2).when(F.col("edit") == "R", 1).when(F.col("edit") == "I", 5).otherwise(0)
            + F.when((F.col("fault") == "truncated") & (F.col("edit") != "D"), 5).otherwise(0))
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = found.groupBy("conv_id").agg(F.coalesce(turns, F.lit(0)).alias("gaps"), *[
        F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    sums = (steps.select("conv_id", cost.alias("cost"), F.lit(0).alias("illegal")).unionByName(illegal.withColumn("cost", F.lit(0)))
            .groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost")))
    line = F.when(F.col("edit") != "D", F.struct("number", "step", F.concat("new_role", F.lit(":"), "text").alias("line")))
    pieces = steps.groupBy("conv_id", F.floor(F.col("number") / BLOCK_ROWS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("number", "step", "edit")))["edit"], "").alias("edits"),
        F.sort_array(F.collect_list(line))["line"].alias("lines"))
    pieces = pieces.withColumn("lines", F.when(F.size("lines") > 0, F.array_join("lines", "\n")))
    kind = steps.schema["conv_id"].dataType.simpleString()
    digests = (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")
               .mapInArrow(_digests, f"conv_id {kind}, audit string, repaired_sha256 string"))
    joined = counts
    for other in (sums, digests):
        other = other.withColumnRenamed("conv_id", "_id")
        joined = joined.join(other, F.col("conv_id").eqNullSafe(F.col("_id"))).drop("_id")
    return joined.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")

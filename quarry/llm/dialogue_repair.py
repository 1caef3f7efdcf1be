"""Least-cost repair of conversations whose turns are damaged.

A sound conversation is empty, or has user and assistant turns in alternation, user first and
assistant last, after at most one system turn. A row may be kept, given another role or deleted, and
a turn without text may be inserted anywhere. Rows without text and repeated rows must go; a row that
stays although its text was cut off costs extra. Of all cheapest repairs the one whose edits read
first in ASCII order is taken: Delete, Insert, Keep, Rerole.

The repair is a dynamic program that runs backwards over a conversation, since the first edit depends
on what all later rows will cost. Cost vectors are stored only at about sqrt(n) checkpoints; walking
forward, the vectors between two checkpoints are worked out again, and each step takes the least edit
whose cost is tight. A conversation takes a few bytes per row and two times sqrt(n) vectors.

Rows are ordered by turn (NULL first), then role and text. Texts pass through a task only in streams,
so neither a long conversation nor a long text has to fit into its memory as a whole.
"""

from __future__ import annotations

import functools
import hashlib
import math
from array import array
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.storage import stored

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
WHITE_SPACE = " \t\n\x0b\x0c\r"

_NEVER = 1 << 60
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn. For each one
#: the state that a kept role leads to, and the role that may be added with the state after it.
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_ADDED = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
_END = (0, 2 * INSERT, INSERT, 0)

EDITS = "id bigint, before string, edit string, new_role string, after string"
REPORT = ("blank bigint, duplicate bigint, truncated bigint, illegal bigint, gaps bigint, cost bigint, "
          "audit string, repaired_sha256 string")


def _back(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """The least cost from each state before a row, given that from each state after it."""
    role, cut = code.lower(), TRUNCATED if code.isupper() else 0
    cost = []
    for state in range(4):
        kept = _AFTER[state].get(role)
        cost.append(min(DELETE + after[state], cut + REROLE + after[_ADDED[state][1]],
                        _NEVER if kept is None else cut + after[kept]))
    user, assistant = min(cost[2], INSERT + cost[3]), min(cost[3], INSERT + cost[2])
    return min(cost[0], INSERT + user), min(cost[1], INSERT + user), user, assistant


def cheapest_edits(codes: str) -> Iterator[tuple[str, str, str | None, str]]:
    """(roles inserted before, edit, new role, roles inserted after) of every row.

    ``codes`` has one letter per row that may stay: the initial of its role, or ``x`` for one that
    cannot be kept, in upper case if its text was cut off. Roles are written as initials.
    """
    n = len(codes)
    block = math.isqrt(n) + 1
    marks, cost = {n: _END}, _END
    for i in range(n - 1, -1, -1):
        cost = _back(codes[i], cost)
        if i % block == 0:
            marks[i] = cost
    state, found = 0, None
    for first in range(0, n, block):
        last = min(first + block, n)
        costs = [marks[last]]
        for i in range(last - 1, first - 1, -1):
            costs.append(_back(codes[i], costs[-1]))
        costs.reverse()
        for i in range(first, last):
            if found:
                yield found
            here, after, before = costs[i - first], costs[i - first + 1], ""
            role, cut = codes[i].lower(), TRUNCATED if codes[i].isupper() else 0
            while True:
                added, then = _ADDED[state]
                if here[state] == DELETE + after[state]:
                    found = (before, "D", None, "")
                elif here[state] == INSERT + here[then]:
                    before, state = before + added[0], then
                    continue
                elif role in _AFTER[state] and here[state] == cut + after[_AFTER[state][role]]:
                    state = _AFTER[state][role]
                    found = (before, "K", None, "")
                else:
                    state = then
                    found = (before, "R", added, "")
                break
    if found:  # a system turn is never kept for the sake of turns inserted after it
        yield (*found[:3], "a" if state == 2 else "")


@functools.lru_cache(maxsize=20_000)
def _known_edits(codes: str) -> tuple[tuple[str, str, str | None, str], ...]:
    """Short conversations share few forms."""
    return tuple(cheapest_edits(codes))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bool, pa.RecordBatch]]:
    """Stretches of rows of one conversation, and whether each begins one. The first column is the
    conversation; rows come sorted by it."""
    last = object()
    for batch in batches:
        runs, lo = pc.run_end_encode(batch.column(0)), 0
        for value, hi in zip(runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True):
            yield value != last, batch.slice(lo, hi - lo)
            lo, last = hi, value


def _find_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The edits of rows (conversation, id, code), told once a conversation has ended."""
    def told() -> Iterator[pa.RecordBatch]:
        text = "".join(codes)
        edits = _known_edits(text) if len(text) <= 64 else cheapest_edits(text)
        for row in zip(ids, edits, strict=True):
            out.append((row[0], *row[1]))
            if len(out) >= 10_000:
                yield flushed()

    def flushed() -> pa.RecordBatch:
        columns = [pa.array(v, kind) for v, kind in zip(zip(*out), kinds, strict=True)]
        out.clear()
        return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in EDITS.split(", ")])

    kinds = [pa.int64(), *[pa.string()] * 4]
    out: list[tuple] = []
    codes: list[str] = []
    ids = array("q")
    for fresh, rows in _runs(batches):
        if fresh and ids:
            yield from told()
            codes, ids = [], array("q")
        codes.append("".join(rows.column(2).to_pylist()))
        ids.extend(rows.column(1).to_pylist())
    if ids:
        yield from told()
    if out:
        yield flushed()


def _rows(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """(conv, turn, role, key, text), with NULL roles and texts as empty ones; ``key`` is the text's
    hash, which stands for it wherever rows are compared or put in order."""
    text = F.coalesce(text_col, F.lit(""))
    return turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("bigint").alias("turn"),
                        F.coalesce(role_col, F.lit("")).alias("role"),
                        F.sha2(text, 256).alias("key"), text.alias("text"))


def _faults(rows: DataFrame) -> DataFrame:
    """Distinct rows without their texts, with the first fault of their first copy: ``blank`` (nothing
    but white space), ``duplicate`` (role and text seen earlier in the conversation), ``truncated``
    (the last character is not one of ``.!?``) or NULL. The table is stored."""
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    ending = F.when(end == "", "blank").when(~end.isin(".", "!", "?"), "truncated")
    # Numbering is repeatable only once it is stored.
    groups = stored(rows.select("conv", "turn", "role", "key", ending.alias("ending")).distinct()
                    .withColumn("id", F.monotonically_increasing_id()), "dialogue-rows")
    first = groups.groupBy("conv", "role", "key").agg(F.min(F.struct("turn", "id")).alias("first"))
    first = first.select(F.col("first.id").alias("id"), F.lit(True).alias("new"))
    fault = F.when((F.col("ending") == "blank") | F.col("new"), F.col("ending")).otherwise("duplicate")
    return groups.join(first, "id", "left").withColumn("fault", fault).drop("ending", "new")


def _edited(turns: DataFrame, *columns: str) -> DataFrame:
    """All rows in order, each distinct one after a row without text that holds its fault and edits:
    the roles inserted before it, what happens to its first copy, and roles inserted at the end of
    the conversation. Further copies are deleted, as are rows without edits."""
    rows = _rows(turns, *columns)
    faults = _faults(rows)
    initial = F.left("role", F.lit(1))
    code = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = F.when(F.col("fault") == "truncated", F.translate(code, "suax", "SUAX")).otherwise(code)
    edits = (faults.where("fault IS NULL OR fault = 'truncated'").withColumn("code", code)
             .repartition("conv").sortWithinPartitions("conv", "turn", "role", "key")
             .select("conv", "id", "code").mapInArrow(_find_edits, EDITS))
    return (rows.unionByName(faults.join(edits, "id", "left").drop("id"), allowMissingColumns=True)
            .repartition("conv")
            .sortWithinPartitions("conv", "turn", "role", "key", F.col("text").isNotNull())
            .select("conv", "turn", "role", "text", "fault", "before", "edit", "new_role", "after"))


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(turn, role before, fault, edit, role, text) for every edit in order, after a step of None and
    the conversation at each beginning."""
    full, here, after, turn = {"u": "user", "a": "assistant"}, {}, "", None
    for fresh, rows in _runs(batches):
        if fresh:
            yield from ((turn, None, None, "I", full[r], "") for r in after)
            yield None, rows.column(0)
            after = ""
        for r in rows.to_pylist():
            if r["text"] is None:
                here = r
                continue
            turn, role = r["turn"], r["role"]
            yield from ((turn, None, None, "I", full[b], "") for b in here["before"] or "")
            yield turn, role, here["fault"], here["edit"] or "D", here["new_role"] or role, r["text"]
            after = here["after"] or after
            again = "blank" if here["fault"] == "blank" else "duplicate"
            here = {"before": None, "fault": again, "edit": None, "new_role": None, "after": None}
    yield from ((turn, None, None, "I", full[r], "") for r in after)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def flushed() -> pa.RecordBatch:
        conv, *rest = zip(*out)
        batch = pa.RecordBatch.from_arrays([pa.array(conv, kind), *map(pa.array, rest[:1]), pa.array(
            rest[1], pa.int64()), *(pa.array(v, pa.string()) for v in rest[2:])], names=names)
        out.clear()
        return batch

    names, out, size = ["conv", "place", "turn", "role", "text"], [], 0
    for step in _steps(batches):
        if step[0] is None and len(step) == 2:
            conv, kind, place = step[1][0].as_py(), step[1].type, 0
        elif step[3] != "D":
            out.append((conv, place, step[0], *step[4:]))
            place, size = place + 1, size + len(step[5])
            if len(out) >= 10_000 or size > 1 << 24:
                yield flushed()
                size = 0
    if out:
        yield flushed()


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation; texts are only hashed."""
    def close() -> None:
        gaps = high - low + 1 - numbers if numbers else 0
        out.append((conv, *(count[f] for f in faults), illegal, gaps, cost, "".join(audit),
                    digest.hexdigest()))

    def flushed() -> pa.RecordBatch:
        ids, *rest = zip(*out)
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(ids, kind), *map(pa.array, rest)], names=names)

    names = ["conv", *(c.split()[0] for c in REPORT.split(", "))]
    faults, out, kind = ("blank", "duplicate", "truncated"), [], None
    price = {"K": 0, "R": REROLE, "I": INSERT, "D": DELETE}
    for step in _steps(batches):
        if step[0] is None and len(step) == 2:
            if kind is not None:
                close()
            if len(out) >= 10_000:
                yield flushed()
            conv, kind = step[1][0].as_py(), step[1].type
            digest, audit, joint, count = hashlib.sha256(), [], "", dict.fromkeys(faults, 0)
            illegal = cost = numbers = low = high = 0
            before = None
            continue
        turn, was, fault, edit, role, text = step
        audit.append(edit)
        cost += price[edit] + TRUNCATED * (fault == "truncated" and edit != "D")
        if edit != "D":
            digest.update(f"{joint}{role}:{text}".encode())
            joint = "\n"
        if was is None:
            continue
        if fault:
            count[fault] += 1
        illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
        before = was[:1]
        if turn is not None and (not numbers or turn != high):
            low, high, numbers = turn if not numbers else low, turn, numbers + 1
    if kind is not None:
        close()
        yield flushed()


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
           role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired conversations: (conversation, place, turn, role, text).

    ``place`` numbers the turns of a conversation from 0. Inserted turns have no text and take the
    ``turn`` number of the row that they stand next to. Conversations of which nothing is left have no
    rows.
    """
    rows = _edited(turns, conv_col, turn_col, role_col, text_col)
    kind = rows.schema["conv"].dataType.simpleString()
    found = rows.mapInArrow(_repaired, f"conv {kind}, place bigint, turn bigint, role string, text string")
    return found.toDF(conv_col, "place", turn_col, role_col, text_col)


def repair_report(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
                  role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Faults, edits and cost of every conversation, and a digest of what it is repaired to.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring rows whose roles do not follow each
    other, and ``audit`` has the initial of every edit in order. ``repaired_sha256`` is the SHA-256 of
    the repaired ``role:text`` lines. A NULL conversation id is a conversation of its own.
    """
    rows = _edited(turns, conv_col, turn_col, role_col, text_col)
    kind = rows.schema["conv"].dataType.simpleString()
    return rows.mapInArrow(_report, f"conv {kind}, {REPORT}").withColumnRenamed("conv", conv_col)

"""Repairs conversations: faulty turns go, and roles alternate again.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. ``audit`` finds the cheapest edits that give one:

* K keeps a turn (0), R makes it one of the user or the assistant (1), D deletes it (2),
  I inserts an empty turn of the user or the assistant (5);
* blank turns, and those whose role and text occurred earlier, must be deleted;
* a turn that does not end in one of ``.!?`` is truncated and costs 5 more unless deleted.

Of equally cheap edits the alphabetically least are taken.

The edits are a shortest path over a lattice of turns and of what the roles so far allow
next. An auction finds it: every node has a price, never above the cost from there to the
end. The path grows along arcs whose cost is just the difference of prices; where there is
none, the node's price rises and the path gives the node up. When the path reaches the end,
prices have proved it cheapest, and since it always grew along the first such arc by letter,
it is the least by letters. Long conversations are solved ``BLOCK`` turns at a time from the
end on, each block with the prices of the next.

Turns are taken in the order of ``turn``, NULL first, then role and text. A NULL role is no
role, a NULL text is blank, NULL ``conv_id`` is one conversation. Of a conversation, a task
holds one byte for each turn, not the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 8
#: What the roles so far allow next: anything, a user, an assistant, or a user or the end.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
NEXT = {START: AFTER_USER, AFTER_SYSTEM: AFTER_USER, AFTER_USER: AFTER_ASSISTANT, AFTER_ASSISTANT: AFTER_USER}
#: Cost and edits that complete a conversation after its last turn.
END = {START: (0, ""), AFTER_SYSTEM: (10, "II"), AFTER_USER: (5, "I"), AFTER_ASSISTANT: (0, "")}
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
ROLES = "xsua"
FOLLOWS = ("su", "ua", "au")


def arcs(code: int, state: int) -> list[tuple[str, int, int, int]]:
    """``letter, cost, turns passed, state`` of the edits at a turn, by letter."""
    fault, role = divmod(code, 4)
    after = NEXT[state]
    found = [("D", 2, 1, state), ("I", 5, 0, after)]
    if fault not in (BLANK, DUPLICATE):
        more = 5 if fault == TRUNCATED else 0
        if ROLES[role] == ("a" if state == AFTER_USER else "u"):
            found.append(("K", more, 1, after))
        elif ROLES[role] == "s" and state == START:
            found.append(("K", more, 1, AFTER_SYSTEM))
        found.append(("R", 1 + more, 1, after))
    return found


@lru_cache(maxsize=100_000)
def cheapest(codes: bytes, ends: tuple[int, ...], state: int) -> tuple[int, str, int]:
    """``cost, edits, state afterwards`` of the best way through ``codes``.

    ``ends`` are the costs that follow for each state afterwards.
    """
    prices = {(len(codes), s): cost for s, cost in enumerate(ends)}
    path = [((0, state), "")]
    while path[-1][0][0] < len(codes):
        node = path[-1][0]
        ways = [(cost + prices.get((node[0] + passed, after), 0), letter, (node[0] + passed, after))
                for letter, cost, passed, after in arcs(codes[node[0]], node[1])]
        least = min(ways, key=lambda way: way[0])[0]
        if prices.get(node, 0) < least:
            prices[node] = least
            if len(path) > 1:
                path.pop()
        else:
            path.append(next((to, letter) for price, letter, to in ways if price == least))
    return prices.get((0, state), 0), "".join(letter for _, letter in path), path[-1][0][1]


def edits(codes: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a whole conversation."""
    blocks = [codes[i : i + BLOCK] for i in range(0, len(codes), BLOCK)]
    ends, base, after = tuple(END[s][0] for s in range(4)), 0, []
    for block in reversed(blocks):
        after.append(ends)
        costs = [cheapest(block, ends, s)[0] for s in range(4)]
        base += min(costs)
        ends = tuple(c - min(costs) for c in costs)
    state, letters = START, []
    for block, ends_of_block in zip(blocks, reversed(after)):
        _, found, state = cheapest(block, ends_of_block, state)
        letters.append(found)
    return base + ends[START], "".join(letters) + END[state][1]


def _last(text: Column) -> Column:
    """The last character that is not white space; empty without one."""
    return F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)


def _in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and ``tie``, by which turns of equal number and role are ordered."""
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("tie", F.xxhash64("text"))


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def audit(turns: DataFrame) -> DataFrame:
    """For each ``conv_id`` its faults, and the cheapest edits as ``audit`` with their ``cost``.

    ``gaps``: numbers missing between the first and the last turn. ``blank``, ``duplicate``,
    ``truncated``: turns by their first fault. ``illegal``: neighbours whose roles may not follow each other.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    last = _last(F.col("text"))
    rows = _in_order(turns).select("conv_id", "turn", "role", "tie", F.length("text").alias("size"), last.alias("last")).repartition("conv_id")
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "tie", "size").orderBy(F.col("turn").asc_nulls_first())) > 1
    fault = F.when(F.col("last") == "", BLANK).when(F.col("again"), DUPLICATE).when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    # 0 for other roles, then as in ROLES.
    role = F.position(F.substring("role", 1, 1), F.lit(ROLES[1:])) * (F.col("role") != "").cast("int")
    coded = rows.withColumn("again", again).select("conv_id", "turn", "role", "tie", "again", (fault * 4 + role).alias("code")).sortWithinPartitions(
        F.col("conv_id").asc_nulls_first(), F.col("turn").asc_nulls_first(), "role", "tie", "again").select("conv_id", "turn", "code")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        codes, numbers, current = bytearray(), [None, None, 0], None

        def finish() -> None:
            faults = [c // 4 for c in codes]
            illegal = sum(ROLES[a % 4] + ROLES[b % 4] not in FOLLOWS for a, b in zip(codes, codes[1:]))
            gaps = 0 if numbers[0] is None else numbers[1] - numbers[0] + 1 - numbers[2]
            found.append((current, gaps, *map(faults.count, (BLANK, DUPLICATE, TRUNCATED)), illegal, *edits(bytes(codes))))

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in found], schema)

        schema = None
        for part in batches:
            schema = schema or pa.schema([part.schema.field("conv_id"), *(pa.field(c.split()[0], pa.string() if "string" in c else pa.int64()) for c in REPORT.split(", "))])
            for conv, turn, code in zip(*(part[name].to_pylist() for name in ("conv_id", "turn", "code"))):
                if codes and conv != current:
                    finish()
                    codes, numbers = bytearray(), [None, None, 0]
                current = conv
                codes.append(code)
                if turn is not None and turn != numbers[1]:
                    numbers = [turn if numbers[0] is None else numbers[0], turn, numbers[2] + 1]
            if len(found) > 10_000:
                yield batch()
                found.clear()
        if codes:
            finish()
            yield batch()

    return coded.mapInArrow(report, f"conv_id {kind}, {REPORT}")


def repair(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``conv_id, position, edit, role, text``: the turns that the edits of ``audits`` leave.

    Conversations without turns left have no rows. A conversation's edits travel ahead of
    its turns, so that tasks read turns one after the other and keep none.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    empty = F.lit(None).cast("long")
    ahead = audits.select("conv_id", F.lit(0).alias("part"), empty.alias("turn"), F.lit("").alias("role"), F.col("audit").alias("text"), empty.alias("tie"))
    rows = _in_order(turns).select("conv_id", F.lit(1).alias("part"), "turn", "role", "text", "tie").unionByName(ahead).repartition("conv_id").sortWithinPartitions(
        F.col("conv_id").asc_nulls_first(), "part", F.col("turn").asc_nulls_first(), "role", "tie").select("conv_id", "part", "role", "text")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left, position, previous, current = iter(""), 0, "", None
        out: list[tuple] = []

        def put(edit: str, role: str | None, text: str) -> None:
            nonlocal position, previous
            role = role or ("assistant" if previous[:1] == "u" else "user")
            out.append((current, position, edit, role, text))
            position, previous = position + 1, role

        for part in batches:
            for conv, kind_of_row, role, text in zip(*(part[name].to_pylist() for name in ("conv_id", "part", "role", "text"))):
                if kind_of_row == 0:
                    for edit in left:
                        put(edit, None, "")
                    left, position, previous, current = iter(text), 0, "", conv
                    continue
                while (edit := next(left)) == "I":
                    put(edit, None, "")
                if edit != "D":
                    put(edit, role if edit == "K" else None, text)
            yield batch(part, out)
            out.clear()
        for edit in left:
            put(edit, None, "")
        if out:
            yield batch(part, out)

    def batch(part: pa.RecordBatch, out: list[tuple]) -> pa.RecordBatch:
        schema = pa.schema([part.schema.field("conv_id"), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
        return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)

    return rows.mapInArrow(apply, f"conv_id {kind}, position long, edit string, role string, text string")

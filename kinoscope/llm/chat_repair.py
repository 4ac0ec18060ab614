"""Repair of damaged conversations with the fewest edits.

A sound conversation is empty, or an optional system turn and then pairs of a user turn and
an assistant turn. Four edits lead there: keep a turn (K, free), give it the role that is due
(R, 2), delete it (D, 3) or insert an empty turn (I, 2). Blank turns and repeated ones must
go; a truncated turn that stays costs 1 more. Of the cheapest edits the ones with the least
sequence of letters are taken.

The edits are a path through a lattice of turns read and role due, found by Dijkstra's search
from both ends at once. A conversation is cut into blocks of ``BLOCK_TURNS`` turn numbers.
If it has several, each block is solved for every pair of states at its borders, and the
cheapest chain of these is chosen: so a very long conversation is spread over many tasks,
which only meet in its sequence of edits (a letter per turn) and its digest.

Turns are read by ascending number, NULL first, equal ones by role and then by digest of
their text. NULL roles and texts count as one blank. Repeated rows are repeated turns. Rows
without a conversation id are left out. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 256
FIRST_BLOCK = -(1 << 62)

# What has been written so far: nothing, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
SOUND_ENDS = (START, ASSISTANT)

FAULTS = ("blank", "duplicate", "truncated")
SOLVED = "conv_id {id}, block long, options array<struct<`from`:int,`to`:int,cost:long,edits:string>>"


def role_due(state: int) -> int:
    return ASSISTANT if state == USER else USER


def moves(turn: str | None, state: int) -> Iterator[tuple[int, str, int]]:
    """``(cost, edit, next state)`` for the next turn, or without one. A turn is two letters: the
    first of its role, and of its fault (b, d, t, or a blank)."""
    if turn is None:
        yield 2, "I", role_due(state)
        return
    role, fault = turn
    yield 3, "D", state
    if fault in "bd":
        return
    extra = fault == "t"
    yield 2 + extra, "R", role_due(state)
    if role == "s" and state == START:
        yield extra, "K", SYSTEM
    elif role == "ua"[role_due(state) == ASSISTANT]:
        yield extra, "K", role_due(state)


@lru_cache(200_000)
def cheapest_edits(turns: str, start: int, ends: tuple[int, ...]) -> tuple[int, str, int] | None:
    """``(cost, edits, end)`` of the cheapest way from one state to any of ``ends``, or None.

    A node is ``(turns read, state)``. Both searches take nodes by cost, then in reading order
    (backwards in the second), so a node's least edits are known when it is taken: only keeping
    a turn is free, and that moves on. They go on until no crossing can be as cheap as the best
    one, so every crossing of that cost is seen, and the least joined edits win."""
    size = len(turns) // 2
    ahead = {(0, start): (0, "")}
    behind = {(size, end): (0, "", end) for end in ends}
    queue, back = [(0, 0, start)], [(0, -size, end) for end in ends]
    back.sort()
    taken, taken_back = set(), set()
    best = float("inf")
    while queue and back and queue[0][0] + back[0][0] <= best:
        if queue[0][0] <= back[0][0]:
            cost, at, state = heappop(queue)
            if (at, state) in taken:
                continue
            taken.add((at, state))
            edits = ahead[at, state][1]
            steps = [(0, *m) for m in moves(None, state)]
            if at < size:
                steps += [(1, *m) for m in moves(turns[2 * at : 2 * at + 2], state)]
            for read, price, edit, to in steps:
                node, way = (at + read, to), (cost + price, edits + edit)
                if node not in ahead or way < ahead[node]:
                    ahead[node] = way
                    heappush(queue, (way[0], *node))
                if node in behind:
                    best = min(best, way[0] + behind[node][0])
        else:
            cost, at, state = heappop(back)
            if (at, state) in taken_back:
                continue
            taken_back.add((at, state))
            at = -at
            edits, end = behind[at, state][1:]
            for read in (0, 1) if at else (0,):
                turn = turns[2 * at - 2 : 2 * at] if read else None
                for origin in STATES:
                    for price, edit, to in moves(turn, origin):
                        if to != state:
                            continue
                        node, way = (at - read, origin), (cost + price, edit + edits, end)
                        if node not in behind or way < behind[node]:
                            behind[node] = way
                            heappush(back, (way[0], -node[0], node[1]))
                        if node in ahead:
                            best = min(best, way[0] + ahead[node][0])
    ways = [(a[0] + b[0], a[1] + b[1], b[2]) for node, a in ahead.items() if (b := behind.get(node))]
    return min(ways, default=None)


def _by_turn(df: DataFrame, *columns: str) -> DataFrame:
    """One row per conversation and block with the turns in order."""
    rows = F.array_sort(F.collect_list(F.struct("order", *columns)))
    return df.groupBy("conv_id", "block").agg(rows.alias("turns"))


def prepared(chats: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, block, order)`` with NULL roles and texts as one blank."""
    text = lambda c: F.coalesce(F.col(c), F.lit(" ")).alias(c)
    rows = chats.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").cast("long").alias("turn"), text("role"), text("text"))
    digest = F.unhex(F.md5(F.to_json(F.struct("role", "text")).cast("binary")))
    return rows.select(
        "*",
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(FIRST_BLOCK)).alias("block"),
        # Structs sort NULL turns behind all others, so a flag goes before.
        F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", "role", digest.alias("digest")).alias("order"),
    )


def _fault(repeated: Column) -> Column:
    last = F.right(F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     ")), F.lit(1))
    return F.when(last == "", "b").when(repeated, "d").when(~last.isin(".", "!", "?"), "t").otherwise(" ")


def marked_turns(rows: DataFrame) -> DataFrame:
    """Per conversation and block, its turns as two letters each (see ``moves``), and whether it
    is the first or last block. Works on digests, so no text is moved."""
    earlier = Window.partitionBy("conv_id", "order.role", "order.digest").orderBy("order")
    marks = rows.select("conv_id", "block", "order", _fault(F.lit(False)).alias("fault"))
    marks = marks.withColumn("fault", F.when((F.col("fault") != "b") & (F.row_number().over(earlier) > 1), "d").otherwise(F.col("fault")))
    letter = F.rpad(F.left("order.role", F.lit(1)), 1, " ")
    blocks = _by_turn(marks.withColumn("mark", F.concat(letter, "fault")), "mark")
    near = Window.partitionBy("conv_id").orderBy("block")
    return blocks.select(
        "conv_id",
        "block",
        F.array_join("turns.mark", "").alias("marks"),
        F.size(F.array_distinct(F.filter("turns.order.turn", lambda t: t.isNotNull()))).cast("long").alias("numbers"),
        F.lag("block").over(near).isNull().alias("first"),
        F.lead("block").over(near).isNull().alias("last"),
    )


def solved_blocks(marked: DataFrame) -> DataFrame:
    """The cheapest edits of each block for each pair of states that its borders may have."""
    id_type = marked.schema["conv_id"].dataType.simpleString()

    def options(marks: str, first: bool, last: bool) -> list[dict]:
        ends = [SOUND_ENDS] if last else [(s,) for s in STATES]
        ways = [(s, cheapest_edits(marks, s, e)) for s in ((START,) if first else STATES) for e in ends]
        return [{"from": s, "to": w[2], "cost": w[0], "edits": w[1]} for s, w in ways if w]

    option = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = map(options, *[batch.column(k).to_pylist() for k in (2, 3, 4)])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, option)], ["conv_id", "block", "options"])

    return marked.select("conv_id", "block", "marks", "first", "last").mapInArrow(run, SOLVED.format(id=id_type))


def chosen_edits(solved: DataFrame, marked: DataFrame) -> DataFrame:
    """``(conv_id, block, state, cost, edits)``: the cheapest chain through the blocks."""
    id_type = solved.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {id_type}, block long, state int, cost long, edits string"
    rows = solved.join(marked.select("conv_id", "block", (F.col("first") & F.col("last")).alias("whole")), ["conv_id", "block"])
    one = F.col("options")[0]
    single = rows.where("whole").select("conv_id", "block", one["from"].alias("state"), one["cost"].alias("cost"), one["edits"].alias("edits"))

    def chain(table: pa.Table) -> pa.Table:
        table = table.sort_by("block")
        ways = {START: (0, "", ())}
        for options in table["options"].to_pylist():
            after: dict[int, tuple] = {}
            for o in options:
                if o["from"] in ways:
                    cost, edits, steps = ways[o["from"]]
                    way = (cost + o["cost"], edits + o["edits"], (steps, (o["from"], o["cost"], o["edits"])))
                    if o["to"] not in after or way[:2] < after[o["to"]][:2]:
                        after[o["to"]] = way
            ways = after
        steps, chosen = min(ways.values())[2], []
        while steps:
            steps, step = steps
            chosen.append(step)
        state, cost, edits = zip(*reversed(chosen))
        return pa.table({
            "conv_id": table["conv_id"], "block": table["block"], "state": pa.array(state, pa.int32()),
            "cost": pa.array(cost, pa.int64()), "edits": pa.array(edits, pa.string()),
        })

    several = rows.where("NOT whole").select("conv_id", "block", "options")
    return single.unionByName(several.groupBy("conv_id").applyInArrow(chain, schema))


def apply_edits(turns: list[dict], edits: str, state: int) -> list[dict]:
    """The turns that the edits leave, keep or insert, as role and text."""
    out, rest = [], iter(turns)
    for edit in edits:
        turn = {"role": "", "text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        if edit == "K":
            role = turn["role"]
            state = SYSTEM if role[:1] == "s" else role_due(state)
        else:
            state = role_due(state)
            role = ROLES[state]
        out.append({"role": role, "text": turn["text"]})
    return out


def repair(chats: DataFrame) -> DataFrame:
    """``(conv_id, block, marks, numbers, lowest, highest, cost, edits, turns)``: the repaired turns
    of each block of each conversation, with what was wrong and what was done."""
    rows = prepared(chats)
    marked = marked_turns(rows)
    edits = chosen_edits(solved_blocks(marked), marked)
    texts = rows.groupBy("conv_id", "block").agg(
        F.array_sort(F.collect_list(F.struct("order", "text"))).alias("read"), F.min("turn").alias("lowest"), F.max("turn").alias("highest")
    )
    whole = texts.join(marked.drop("first", "last"), ["conv_id", "block"]).join(edits, ["conv_id", "block"])
    plain = F.transform("read", lambda t: F.struct(t["order"]["role"].alias("role"), t["text"].alias("text")))
    whole = whole.select("conv_id", "block", "marks", "numbers", "lowest", "highest", "cost", "edits", "state", plain.alias("turns"))
    kept = [c for c in whole.columns if c != "state"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = map(apply_edits, *[batch.column(c).to_pylist() for c in ("turns", "edits", "state")])
            columns = [batch.column(c) for c in kept[:-1]]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(done, batch.schema.field("turns").type)], kept)

    return whole.mapInArrow(run, whole.select(*kept).schema)


def report(repaired: DataFrame) -> DataFrame:
    """One row per conversation: gaps in its numbering, faults, breaks in the order of roles, the
    edits with their cost, and a digest of the repaired turns.

    A digest can only be taken in order. Each conversation is read as a stream of its blocks, so
    the task holds one batch of them, its edits and no more of its text."""
    id_type = repaired.schema["conv_id"].dataType
    counts = ("gaps", *FAULTS, "illegal", "cost")
    schema = f"conv_id {id_type.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    names = ["conv_id", *counts, "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: dict | None = None

        def summary() -> tuple:
            low, high = min(now["turns"], default=0), max(now["turns"], default=-1)
            faults = [now["faults"].get(f[0], 0) for f in FAULTS]
            return (now["id"], high - low + 1 - now["numbers"], *faults, now["illegal"], now["cost"], "".join(now["edits"]), now["digest"].hexdigest())

        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if now is None or row["conv_id"] != now["id"]:
                    if now:
                        done.append(summary())
                    now = {"id": row["conv_id"], "turns": [], "numbers": 0, "faults": {}, "illegal": 0, "cost": 0, "edits": [],
                           "digest": hashlib.sha256(), "role": "", "lines": 0}
                roles = now["role"] + row["marks"][::2]
                now["illegal"] += sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
                now["role"] = roles[-1:]
                for fault in "bdt":
                    now["faults"][fault] = now["faults"].get(fault, 0) + row["marks"][1::2].count(fault)
                now["turns"] = [t for t in (*now["turns"], row["lowest"], row["highest"]) if t is not None]
                now["turns"] = [min(now["turns"]), max(now["turns"])] if now["turns"] else []
                now["numbers"] += row["numbers"]
                now["cost"] += row["cost"]
                now["edits"].append(row["edits"])
                for turn in row["turns"]:
                    line = f"{turn['role']}:{turn['text']}"
                    now["digest"].update((("\n" if now["lines"] else "") + line).encode("utf-8", "replace"))
                    now["lines"] += 1
            yield packed(done)
        if now:
            yield packed([summary()])

    kinds = [None, *[pa.int64()] * len(counts), pa.string(), pa.string()]
    arrow_id = repaired.select("conv_id").limit(0).toArrow().schema.field(0).type

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t or arrow_id) for k, t in enumerate(kinds)], names)

    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(run, schema)


def reported(chats: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report for every id of ``conversations``, also for those without a row left in ``chats``."""
    ids = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    rows = report(repair(chats))
    empty = hashlib.sha256().hexdigest()
    filled = [F.coalesce(F.col(c), F.lit(0 if t == "bigint" else "" if c == "audit" else empty)).alias(c) for c, t in rows.dtypes[1:]]
    return ids.join(rows, "conv_id", "left").select("conv_id", *filled)

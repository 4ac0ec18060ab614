"""Interleaving of sources to target weights.

Each source is a stream of documents, cut into blocks of equal size in characters. As in
proportionate-fair scheduling, the k-th block of a source with share w may start after
(k - 1) / w slots and must be placed within k / w. Earliest deadline first then fills one slot
after the other, and at every point each source is less than one block away from its target.
The pattern repeats after as many slots as the weights sum up to, so only one such period
is worked out; each document finds its slot from it. When a source runs out, the others go
on with their own weights in proportion. Every document is placed once; none is dropped.

NULL is a source of its own. Empty and NULL texts take the place they fall on. A document
longer than a block belongs to the block in which it starts. Repeated rows follow each
other. An empty table gives no rows. A mix names its sources one by one, so their number,
unlike that of the documents, is small enough for one process.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.operators.sequences import CHUNK, range_chunks

BLOCK_CHARS = 1 << 16
PERIOD = 1000

PHASES = "source string, phases array<struct<first:long,until:long,slot:long,weight:int,period:int,places:array<int>>>"


def tempered_weights(sizes: Mapping[str | None, int], exponent: float = 0.5, period: int = PERIOD) -> dict[str | None, int]:
    """Whole weights in proportion to a power of each source's size; 1 keeps the natural
    proportions, 0 makes all sources equal. No source gets less than 1."""
    total = sum(max(n, 1) ** exponent for n in sizes.values())
    return {s: max(1, round(period * max(n, 1) ** exponent / total)) for s, n in sizes.items()}


def one_period(weights: Mapping[str | None, int]) -> list[str | None]:
    """The sources of the slots of one period, earliest deadline first among released blocks."""
    period = sum(weights.values())
    names = list(weights)
    waiting = [(0, n, 0) for n in range(len(names))]  # release time, source, blocks placed before
    ready: list[tuple[int, int, int]] = []  # deadline, source, blocks placed before
    slots: list[str | None] = []
    for now in range(period):
        while waiting and waiting[0][0] <= now:
            _, n, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(k + 1) * period // weights[names[n]]), n, k))
        _, n, k = heapq.heappop(ready)
        slots.append(names[n])
        if k + 1 < weights[names[n]]:
            heapq.heappush(waiting, ((k + 1) * period // weights[names[n]], n, k + 1))
    return slots


def phases(blocks: Mapping[str | None, int], weights: Mapping[str | None, int]) -> dict[str | None, list[tuple]]:
    """Per source: which of its blocks belong to which phase, and where they go in it.

    A phase lasts until a source has no blocks left."""
    left, done, slot = dict(blocks), dict.fromkeys(blocks, 0), 0
    out: dict[str | None, list[tuple]] = {s: [] for s in blocks}
    while left := {s: n for s, n in left.items() if n > 0}:
        active = {s: weights[s] for s in left}
        period = sum(active.values())
        places: dict[str | None, list[int]] = {s: [] for s in left}
        for at, s in enumerate(one_period(active)):
            places[s].append(at)
        length = min((n - 1) // active[s] * period + places[s][(n - 1) % active[s]] + 1 for s, n in left.items())
        for s in left:
            n = length // period * active[s] + sum(p < length % period for p in places[s])
            out[s].append((done[s], done[s] + n, slot, active[s], period, places[s]))
            done[s] += n
            left[s] -= n
        slot += length
    return out


def mix(
    docs: DataFrame,
    weights: Mapping[str | None, int] | None = None,
    block_chars: int = BLOCK_CHARS,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """``(doc_id, source, n_chars, offset, block, slot)``: reading by ``slot``, then ``offset``, gives the mix.

    ``weights`` are whole numbers per source; by default they follow the square root of each
    source's size. Sources without a weight raise an error."""
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.length(text_col), F.lit(0)).cast("long").alias("n_chars"),
    )
    # Running sizes within a source, without bringing a source into one task.
    rows = range_chunks(rows, ["source", "doc_id"])
    within = Window.partitionBy(CHUNK, "source").orderBy("doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("offset", F.coalesce(F.sum("n_chars").over(within), F.lit(0)))
    parts = rows.groupBy(CHUNK, "source").agg(F.sum("n_chars").alias("size"))
    earlier = Window.partitionBy("source").orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col(CHUNK).alias("c"), F.col("source").alias("s"), F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    rows = rows.join(parts, (F.col(CHUNK) == F.col("c")) & F.col("source").eqNullSafe(F.col("s")))
    rows = rows.withColumn("offset", F.col("offset") + F.col("before")).drop("c", "s", "before", CHUNK)
    rows = rows.withColumn("block", F.floor(F.col("offset") / block_chars))

    ends = {r["source"]: (r["blocks"], r["size"]) for r in rows.groupBy("source").agg(F.max("block").alias("blocks"), F.sum("n_chars").alias("size")).collect()}
    if weights is None:
        weights = tempered_weights({s: size for s, (_, size) in ends.items()})
    if missing := [s for s in ends if weights.get(s, 0) < 1]:
        raise ValueError(f"no weight for source(s): {missing[:5]}")
    # In order of their names, so that equal deadlines are settled alike in every run.
    plan = phases({s: ends[s][0] + 1 for s in sorted(ends, key=lambda s: (s is None, s))}, weights)
    table = docs.sparkSession.createDataFrame(list(plan.items()), PHASES).withColumnRenamed("source", "s")
    rows = rows.join(F.broadcast(table), F.col("source").eqNullSafe(F.col("s")))
    rows = rows.withColumn("p", F.filter("phases", lambda p: (F.col("block") >= p["first"]) & (F.col("block") < p["until"]))[0])
    nth = F.col("block") - F.col("p.first")
    slot = F.col("p.slot") + F.floor(nth / F.col("p.weight")) * F.col("p.period") + F.get("p.places", (nth % F.col("p.weight")).cast("int"))
    return rows.select("doc_id", "source", "n_chars", "offset", "block", slot.cast("long").alias("slot"))


def in_mixed_order(docs: DataFrame, weights: Mapping[str | None, int] | None = None, with_places: bool = False) -> DataFrame:
    """``docs`` with all its rows and columns, laid out in the order of the mix.

    Files are not always read in the order they were written; ``with_places`` adds ``slot``
    and ``offset``, by which readers can restore it, in place of columns of these names."""
    places = mix(docs, weights).groupBy("doc_id").agg(F.min(F.struct("slot", "offset")).alias("__place"))
    places = places.withColumnRenamed("doc_id", "__id")
    rows = docs.join(places.hint("merge"), docs["doc_id"].eqNullSafe(places["__id"]))
    order = ["__place.slot", "__place.offset"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    kept = [c for c in docs.columns if not with_places or c.lower() not in ("slot", "offset")]
    return rows.select(*[docs[f"`{c}`"] for c in kept], *(order if with_places else []))

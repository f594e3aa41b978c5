"""Mixing documents of several, possibly overlapping sources to target weights.

Documents are summed by the set of sources they belong to.  A min-cost flow
routes the words of each set to the sources' quotas, where repeating a document
costs more each time.  Seeded documents then fill what the flow asks for.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunfleet.llm.common import stored

# Cost of a word's first, second and third use: rising, so repeats come last.
REPEAT_COSTS = (0, 1, 4)
WEIGHTS = (1, 2, 3)
FAN_OUT = 256
# Documents among which the last words of a quota are filled one by one.
LAST_ROWS = 1024
KEY_BITS = 62


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_words(sizes: dict[str | None, int], weights: Sequence[float] = WEIGHTS,
                 repeats: int = len(REPEAT_COSTS)) -> dict[str | None, float]:
    """Share the total size over the sources by weight.

    Sources in code point order, null last, weigh ``weights`` in turn.  No
    target exceeds ``repeats`` times its source; the excess goes to the others.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, targets, free = float(sum(sizes.values())), {}, set(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in free}
        targets |= {s: float(repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        free -= full
    return targets


def route(capacity: dict[str, int], members: dict[str, list], quotas: dict, costs: Sequence[int] = REPEAT_COSTS
          ) -> dict[str, int]:
    """Words taken from each group of documents by the cheapest flow that fills the quotas.

    ``members`` names the sources that a group belongs to.  Each use of a
    group's words is an arc of its own, so the flow repeats a group only when
    no fresh words are left on any path to a quota.
    """
    start, end = ("start",), ("end",)
    arcs: list[list] = []  # from, to, room, cost; the arc back follows
    at: dict[tuple, list[int]] = {}

    def connect(a: tuple, b: tuple, room: int, cost: int) -> None:
        for arc in ([a, b, room, cost], [b, a, 0, -cost]):
            at.setdefault(arc[0], []).append(len(arcs))
            arcs.append(arc)

    for group, size in capacity.items():
        for cost in costs:
            connect(start, ("group", group), size, cost)
        for source in members[group]:
            connect(("group", group), ("source", source), size * len(costs), 0)
    for source, quota in quotas.items():
        connect(("source", source), end, int(round(quota)), 0)
    while True:
        best, via, queue = {start: 0}, {}, [start]
        for node in queue:  # the queue grows while shorter ways are found
            for i in at.get(node, []):
                _, to, room, cost = arcs[i]
                if room and best[node] + cost < best.get(to, float("inf")):
                    best[to], via[to] = best[node] + cost, i
                    queue.append(to)
        if end not in best:
            break
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = arcs[via[node]][0]
        amount = min(arcs[i][2] for i in path)
        for i in path:
            arcs[i][2] -= amount
            arcs[i ^ 1][2] += amount
    taken = dict.fromkeys(capacity, 0)
    for a, b, room, _ in arcs[1::2]:
        if b == start:
            taken[a[1]] += room
    return taken


def mix(docs: DataFrame, sources: Column, size: Column, weights: Sequence[float] = WEIGHTS,
        seed: int = 0) -> DataFrame:
    """Say how often the mix takes each document.

    ``sources`` is the array of a document's sources (a null element is a
    source of its own).  Adds ``size``, ``source_size`` and ``target`` (of the
    first source), ``copies`` and ``taken``, the words taken with repeats.  A
    document is taken three times at most, and whole but for one of each set of
    sources: of that the mix takes the first words still wanted, ``part``.  The choice depends on
    ``doc_id`` and ``seed`` alone, so reruns agree.  Columns of those names
    are replaced.  An empty table stays empty.
    """
    added = ["size", "source_size", "target", "copies", "part", "taken"]
    key = (F.shiftleft(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 40)), 22)
           + F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(1 << 22)))
    kept = [c for c in docs.columns if c not in added]
    rows = stored(docs.select(*kept, size.alias("size"), F.to_json(F.struct(sources.alias("s"))).alias("_group"),
                              key.alias("_key")), "mixture")
    # One row for each set of sources, whatever the number of documents.
    groups = {r["_group"]: r for r in rows.groupBy("_group").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()}
    members = {g: json.loads(g).get("s") or [None] for g in groups}
    sizes: dict[str | None, int] = {}
    for g, r in groups.items():
        for s in members[g]:
            sizes[s] = sizes.get(s, 0) + r["size"]
    targets = target_words(sizes, weights)
    taken = route({g: r["size"] for g, r in groups.items()}, members, targets)
    plan = {g: (taken[g] // r["size"], taken[g] % r["size"]) if r["size"] else (0, 0) for g, r in groups.items()}
    cuts, last = _cut(rows, {g: need for g, (_, need) in plan.items()}, {g: r["n"] for g, r in groups.items()})
    spark = docs.sparkSession
    table = [(g, sizes[members[g][0]], float(targets[members[g][0]]), int(plan[g][0]), cuts[g]) for g in groups]
    facts = spark.createDataFrame(table, "_group string, source_size long, target double, whole long, below long")
    complete = (F.col("_key") < F.col("below")) | F.coalesce(F.col("words") == F.col("size"), F.lit(False))
    copies = F.col("whole") + complete.cast("long")
    return (rows.join(F.broadcast(facts), "_group").join(last, ["_group", "_key"], "left")
            .withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(F.least("whole", F.lit(1))))
            .withColumn("part", F.when(F.col("words") < F.col("size"), F.col("words")).otherwise(0))
            .withColumn("taken", F.col("copies") * F.col("size") + F.col("part")).select(*kept, *added))


def _cut(rows: DataFrame, needs: dict[str, int], counts: dict[str, int]) -> tuple[dict[str, int], DataFrame]:
    """Choose documents of each group in the order of their keys until ``needs`` words are taken.

    Returns the key below which all are taken, and the few documents picked
    beyond it with the ``words`` taken of each.  Each pass narrows the range around the last document taken,
    from sums over parts of it.
    """
    spark = rows.sparkSession
    state = {g: [0, 1 << KEY_BITS, need] for g, need in needs.items()}  # start and width of the range, words to take
    wide = {g for g in needs if needs[g] and counts[g] > LAST_ROWS}

    def inside(groups: set[str]) -> DataFrame:
        facts = spark.createDataFrame([(g, *state[g]) for g in groups], "_group string, low long, width long, need long")
        near = F.col("_key").between(F.col("low"), F.col("low") + F.col("width") - 1)
        return rows.join(F.broadcast(facts), "_group").filter(near & (F.col("size") > 0))

    while wide:
        part = F.expr(f"(_key - low) div (width div {FAN_OUT})")
        sums = (inside(wide).groupBy("_group", part.alias("part"))
                .agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect())
        for g in list(wide):
            low, width, need = state[g]
            step, n = width // FAN_OUT, 0
            for r in sorted((r for r in sums if r["_group"] == g), key=lambda r: r["part"]):
                low, n = state[g][0] + r["part"] * step, r["n"]
                if r["size"] > need:
                    break
                need -= r["size"]
            state[g] = [low, step, need]
            if n <= LAST_ROWS or step < FAN_OUT:
                wide.discard(g)

    def fill(frame: pd.DataFrame) -> pd.DataFrame:
        """Take the next documents that still fit, and the rest from the first that doesn't."""
        left, words = int(frame["need"].iloc[0]), []
        frame = frame.sort_values("_key")
        for size in frame["size"]:
            words.append(size if size <= left else 0)
            left -= words[-1]
        if 0 in words:
            words[words.index(0)] = left
        return frame[["_group", "_key"]].assign(words=words).query("words > 0")

    some = {g for g in needs if state[g][2]}
    narrow = inside(some).select("_group", "_key", "size", "need")
    picked = narrow.groupBy("_group").applyInPandas(fill, "_group string, _key long, words long")
    return {g: s[0] for g, s in state.items()}, stored(picked.dropDuplicates(["_group", "_key"]), "mixture-last")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: each document of ``docs`` (with text and source) as often as it is taken.

    A document that is taken in part is cut behind its last word taken.
    """
    chosen = mix(docs.select(F.struct("*").alias("_doc"), "doc_id", "source"), F.array("source"),
                 word_count(F.col("_doc.text")), seed=seed)
    copies = F.array_repeat(F.lit(0).cast("long"), F.col("copies").cast("int"))
    cut = F.when(F.col("part") > 0, F.array("part")).otherwise(F.array().cast("array<long>"))
    words = F.regexp_extract_all("_doc.text", F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    text = (F.when(F.col("_cut") > 0, F.array_join(F.slice(words, F.lit(1), F.col("_cut").cast("int")), ""))
            .otherwise(F.col("_doc.text")))
    return (chosen.withColumn("_cut", F.explode(F.concat(copies, cut)))
            .select(*[text.alias(c) if c == "text" else F.col(f"_doc.`{c}`") for c in docs.columns]))

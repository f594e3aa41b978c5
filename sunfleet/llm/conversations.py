"""Repair of conversations whose turns got lost, blank, cut off, repeated or mislabelled.

A sound conversation is an optional system turn and then any number of pairs of
a user and an assistant turn.  A generalised LR parser reads the turns with that
grammar.  Where a turn doesn't fit, its stack forks: the turn may be deleted or
given another role, or an empty turn inserted before it.  Forks whose stacks end
in the same state merge, and the one with the least cost stays; among equals,
the one whose edits come first in the alphabet.

Long conversations are cut where Spark cuts its partitions.  Each part is parsed
from every state that the part before it may end in, and the parts are joined by
the states that match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# States of the grammar  Conversation -> [s] Pairs | nothing;  Pairs -> Pairs u a | u a
# (s, u and a: system, user and assistant turn).
START, SYSTEM, FIRST_USER, FIRST_PAIR, PAIRS, USER, PAIR = range(7)
SHIFTS = {(START, "s"): SYSTEM, (START, "u"): FIRST_USER, (SYSTEM, "u"): FIRST_USER,
          (FIRST_USER, "a"): FIRST_PAIR, (PAIRS, "u"): USER, (USER, "a"): PAIR}
# A finished pair takes so many states off the stack; what lies below then goes on to PAIRS.
REDUCTIONS = {FIRST_PAIR: 2, PAIR: 3}
COMPLETE = (START, PAIRS)
# A stack for each state in which a part of a conversation may begin.
STACKS = {START: (START,), SYSTEM: (START, SYSTEM), FIRST_USER: (START, FIRST_USER),
          PAIRS: (START, PAIRS), USER: (START, PAIRS, USER)}

# Roles that may follow each other.
LEGAL = ("su", "ua", "au")
# Edits by their initials: Delete, Insert, Keep, Rerole.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
GAP = r"[^\x20\x09-\x0D]"


def shifted(stack: tuple[int, ...], turn: str) -> tuple[int, ...] | None:
    """The stack after one more turn, with finished pairs reduced; None if it doesn't fit."""
    state = SHIFTS.get((stack[-1], turn))
    if state is None:
        return None
    stack += (state,)
    if stack[-1] in REDUCTIONS:
        stack = stack[:-REDUCTIONS[stack[-1]]] + (PAIRS,)
    return stack


def insertions(stack: tuple[int, ...]) -> Iterator[tuple[int, tuple[int, ...]]]:
    """The stack after 0, 1, ... inserted turns, until a state comes again."""
    count, seen = 0, set()
    while stack[-1] not in seen:
        seen.add(stack[-1])
        yield count, stack
        stack = shifted(stack, "u") or shifted(stack, "a")
        count += 1


@lru_cache(maxsize=100_000)
def step(tops: tuple, turn: str, must_go: bool, truncated: bool) -> tuple[tuple, int, tuple]:
    """Read one turn.

    ``tops`` are the stacks still open with what each costs more than the
    cheapest, in the alphabetical order of their edits.  Returns the next tops,
    what the cheapest now costs more, and for each top the one it came from and
    the edits added.  No top's edits begin with all of another's, so their order
    never changes later.
    """
    best: dict[int, tuple] = {}

    def offer(cost: int, origin: int, edits: str, stack: tuple[int, ...] | None) -> None:
        if stack and (stack[-1] not in best or (cost, origin, edits) < best[stack[-1]][:3]):
            best[stack[-1]] = cost, origin, edits, stack

    for origin, (stack, cost) in enumerate(tops):
        for count, now in insertions(stack):
            spent, edits = cost + count * INSERT, "I" * count
            offer(spent + DELETE, origin, edits + "D", now)
            if not must_go:
                spent += TRUNCATED * truncated
                offer(spent, origin, edits + "K", shifted(now, turn))
                for role in "ua":
                    offer(spent + REROLE, origin, edits + "R", shifted(now, role))
    least = min(x[0] for x in best.values())
    found = sorted(best.values(), key=lambda x: x[1:3])
    return tuple((x[3], x[0] - least) for x in found), least, tuple(x[1:3] for x in found)


class Parse:
    """The cheapest edits of a run of turns that begins in ``state``, for each state it can end in."""

    def __init__(self, state: int):
        self.state, self.tops, self.cost, self.moves = state, ((STACKS[state], 0),), 0, []

    def read(self, turn: str, must_go: bool, truncated: bool) -> None:
        self.tops, more, moves = step(self.tops, turn, must_go, truncated)
        self.cost += more
        self.moves.append(moves)

    def ends(self) -> list[dict]:
        out = []
        for at, (stack, extra) in enumerate(self.tops):
            edits = []
            for moves in reversed(self.moves):
                at, added = moves[at]
                edits.append(added)
            out.append({"begin": self.state, "end": stack[-1], "cost": self.cost + extra,
                        "audit": "".join(reversed(edits))})
        return out


def joined(parts: list[list[dict]]) -> tuple[int, str]:
    """The least cost, and its edits, of a whole conversation given the parses of its parts."""
    best = {START: (0, "")}
    for parses in parts:
        reached: dict[int, tuple[int, str]] = {}
        for p in parses:
            if p["begin"] in best:
                cost, audit = best[p["begin"]]
                found = cost + p["cost"], audit + p["audit"]
                reached[p["end"]] = min(found, reached.get(p["end"], found))
        best = reached
    closed = []
    for state, (cost, audit) in best.items():
        count = next(n for n, stack in insertions(STACKS[state]) if stack[-1] in COMPLETE)
        closed.append((cost + count * INSERT, audit + "I" * count))
    return min(closed)


def _read(rows: DataFrame) -> DataFrame:
    """The turns with a null role or text read as one space, and a digest that names equal ones."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    return (rows.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
            .withColumn("digest", F.unhex(F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256))))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    """The rows of each conversation, which follow each other."""
    return groupby((row for batch in batches for row in batch.to_pylist()), key=lambda r: r["conv_id"])


def examine(rows: DataFrame) -> DataFrame:
    """The faults of each conversation in ``rows`` (conv_id, turn, role, text) and its cheapest repair.

    Turns are taken in the order of ``turn``, null first, then of their role.
    The first fault of a turn counts: ``blank``, ``duplicate`` of an earlier
    turn, or ``truncated``, which means that it doesn't end with a mark.  Blank
    turns and duplicates are always deleted.  ``gaps`` are missing turn numbers
    and ``illegal`` neighbours whose roles may not follow each other.  ``audit``
    has the initial of each edit: Keep, Rerole, Delete, Insert.  Null roles and
    texts count as one space, rows with a null conv_id as one conversation, and
    repeated rows as repeated turns.  Other columns are ignored.  A conversation
    of any length is handled in parts, but its ``audit`` must fit in a string.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    blank = ~F.col("text").rlike(GAP)
    finished = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    # Equal turns under one number become one row with their count.
    turns = (_read(rows).select("conv_id", "turn", "role", "digest", blank.alias("blank"), finished.alias("finished"))
             .groupBy("conv_id", "turn", "role", "digest", "blank", "finished").agg(F.count("*").alias("copies")))
    first = (turns.groupBy(F.col("conv_id").alias("_conv"), F.col("digest").alias("_digest"))
             .agg(F.min(F.struct("turn")).alias("_first")))
    seen = turns.join(first, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest")))
    later = ~F.col("turn").eqNullSafe(F.col("_first.turn"))
    order = ["conv_id", "turn", "role", "digest"]
    ordered = (seen.select(*order, F.substring("role", 1, 1).alias("initial"), "blank", "finished", "copies",
                           later.alias("later")).repartitionByRange(*order).sortWithinPartitions(*order))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, begins = TaskContext.get().partitionId(), list(STACKS)
        for conv, run in _runs(batches):
            # Only the first conversation can have begun in an earlier partition.
            parses, begins = [Parse(state) for state in begins], [START]
            row = {"conv_id": conv, "part": part, "first": None, "last": None, "illegal": 0, "blank": 0,
                   "duplicate": 0, "truncated": 0, "distinct": 0, "lowest": None, "highest": None}
            for r in run:
                if r["turn"] is not None and r["turn"] != row["highest"]:
                    row["distinct"] += 1
                    row["lowest"] = r["turn"] if row["lowest"] is None else row["lowest"]
                    row["highest"] = r["turn"]
                for copy in range(r["copies"]):
                    repeated = r["later"] or copy > 0
                    fault = ("blank" if r["blank"] else "duplicate" if repeated else
                             "" if r["finished"] else "truncated")
                    if fault:
                        row[fault] += 1
                    for p in parses:
                        p.read(r["initial"], fault in ("blank", "duplicate"), fault == "truncated")
                    if row["first"] is None:
                        row["first"] = r["initial"]
                    elif row["last"] + r["initial"] not in LEGAL:
                        row["illegal"] += 1
                    row["last"] = r["initial"]
            row["parses"] = [end for p in parses for end in p.ends()]
            yield pa.RecordBatch.from_pylist([row], schema=parts_schema)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, run in _runs(batches):
            parts = list(run)
            out = {k: sum(p[k] for p in parts) for k in ("blank", "duplicate", "truncated", "illegal")}
            out["illegal"] += sum(a["last"] + b["first"] not in LEGAL for a, b in zip(parts, parts[1:], strict=False))
            numbered = [p for p in parts if p["distinct"]]
            # A turn number may go on in the next part.
            same = sum(a["highest"] == b["lowest"] for a, b in zip(numbered, numbered[1:], strict=False))
            out["gaps"] = (numbered[-1]["highest"] - numbered[0]["lowest"] + 1 + same
                           - sum(p["distinct"] for p in numbered)) if numbered else 0
            out["cost"], out["audit"] = joined([p["parses"] for p in parts])
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, **out}], schema=report_schema)

    counts = "illegal long, blank long, duplicate long, truncated long"
    parts_ddl = (f"conv_id {kind}, part int, first string, last string, {counts}, distinct long, lowest long, "
                 "highest long, parses array<struct<begin: int, end: int, cost: long, audit: string>>")
    report_ddl = f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
    parts_schema, report_schema = _arrow(parts_ddl), _arrow(report_ddl)
    parts = ordered.mapInArrow(_batched(parse), parts_ddl)
    return parts.repartition("conv_id").sortWithinPartitions("conv_id", "part").mapInArrow(_batched(join), report_ddl)


def _arrow(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _batched(work, rows: int = 1000):
    """Put the single rows that ``work`` yields together into batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in work(batches):
            held.append(batch)
            if len(held) == rows:
                yield pa.concat_batches(held)
                held = []
        if held:
            yield pa.concat_batches(held)
    return run


def repaired_turns(rows: DataFrame, report: DataFrame) -> DataFrame:
    """The turns (conv_id, place, role, text) left or inserted by the edits in ``report``.

    They come in order, each conversation within one partition; ``place``
    counts from 0.  Turns are streamed, so a long conversation needs no more
    memory than its audit.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    order = ["conv_id", "heading", "turn", "role", "digest"]
    heads = report.select("conv_id", F.lit(0).alias("heading"), F.lit(None).cast("long").alias("turn"),
                          F.lit("").alias("role"), F.col("audit").alias("text"), F.lit(b"").alias("digest"))
    lines = heads.unionByName(_read(rows).withColumn("heading", F.lit(1)))
    ddl = f"conv_id {kind}, place long, role string, text string"
    schema = _arrow(ddl)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _edited(batches):
            yield pa.RecordBatch.from_pylist(batch, schema=schema)

    return lines.repartition("conv_id").sortWithinPartitions(*order).drop("digest").mapInArrow(apply, ddl)


def _edited(batches: Iterator[pa.RecordBatch], size: int = 1000) -> Iterator[list[dict]]:
    out: list[dict] = []
    for conv, run in _runs(batches):
        edits = iter(next(run)["text"])
        place, wanted = 0, "user"
        for row in _with_end(run):
            for edit in edits:
                role, text = wanted, ""
                if edit == "D":
                    break
                if edit != "I":
                    text = row["text"]
                    role = row["role"] if edit == "K" else wanted
                out.append({"conv_id": conv, "place": place, "role": role, "text": text})
                place, wanted = place + 1, "assistant" if role[0] == "u" else "user"
                if len(out) == size:
                    yield out
                    out = []
                if edit != "I":
                    break
    if out:
        yield out


def _with_end(run: Iterator[dict]) -> Iterator[dict | None]:
    """The rows and then None, which stands for the place behind the last one."""
    yield from run
    yield None


def fingerprints(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` lines, given ordered ``turns``."""
    ddl = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string"
    schema = _arrow(ddl)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for conv, run in _runs(batches):
            digest = hashlib.sha256()
            for row in run:
                digest.update(("\n" * (row["place"] > 0) + f"{row['role']}:{row['text']}").encode())
            yield pa.RecordBatch.from_pylist([{"conv_id": conv, "sha256": digest.hexdigest()}], schema=schema)

    return turns.mapInArrow(_batched(work), ddl)

"""Conversation repair against a search over all edits."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from sunfleet.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, extra string"
SOUND = re.compile(r"(s?(ua)+)?\Z")


def by_search(turns):
    """All edit strings of growing length, without the parser: (cost, audit, repaired lines)."""
    best = None
    seen = set()
    faults = []
    for _, role, text in turns:
        if not re.search(r"[^\x20\x09-\x0D]", text):
            faults.append("gone")
        elif (role, text) in seen:
            faults.append("gone")
        else:
            faults.append("" if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "cut")
        seen.add((role, text))
    choices = []
    for (_, role, text), fault in zip(turns, faults, strict=True):
        options = [(3, "D", None)]
        if fault != "gone":
            more = int(fault == "cut")
            options += [(more, "K", (role, text)), (2 + more, "R", ("user", text)), (2 + more, "R", ("assistant", text))]
        choices.append(options)
    inserted = [(2 * n, "I" * n, list(kinds)) for n in range(3) for kinds in itertools.product(("user", "assistant"), repeat=n)]
    for plan in itertools.product(inserted, *itertools.chain.from_iterable((c, inserted) for c in choices)):
        cost = sum(p[0] for p in plan)
        if best and cost > best[0]:
            continue
        lines = []
        for p in plan:
            if isinstance(p[2], list):
                lines += [(role, "") for role in p[2]]
            elif p[2]:
                lines.append(p[2])
        if SOUND.match("".join(role[:1] or "?" for role, _ in lines)):
            found = (cost, "".join(p[1] for p in plan), lines)
            best = min(best, found) if best else found
    return best


def repaired(spark, rows, partitions=3):
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(partitions)
    report = conversations.examine(df)
    hashes = conversations.fingerprints(conversations.repaired_turns(df, report))
    return ({r.conv_id: r for r in report.collect()}, {r.conv_id: r.sha256 for r in hashes.collect()})


def test_repairs_are_the_cheapest(spark):
    # Made-up turns: every mix of roles, cut-off, blank and repeated texts.
    draw = random.Random(5)
    rows = []
    for conv in range(80):
        for turn in range(draw.randint(1, 3)):
            rows.append((conv, turn, draw.choice(["user", "assistant", "system", "user", "assistant", " "]),
                         draw.choice(["Yes.", "No!", "Why", " ", "", "So it is. ", f"Line {turn}?"])))
    report, hashes = repaired(spark, rows)
    for conv, group in itertools.groupby(rows, key=lambda r: r[0]):
        cost, audit, lines = by_search([r[1:] for r in group])
        assert (report[conv].cost, report[conv].audit) == (cost, audit)
        expected = hashlib.sha256("\n".join(f"{a}:{b}" for a, b in lines).encode()).hexdigest()
        assert hashes.get(conv, hashlib.sha256().hexdigest()) == expected


def test_faults_of_odd_turns(spark):
    # Made-up turns: null fields, repeated rows and a gap in the numbers.
    rows = [(1, None, "user", "Hello."), (1, 2, None, None), (1, 5, "user", "Hello."), (1, 5, "assistant", "Hi."),
            (1, 5, "assistant", "Hi."), (None, None, "user", "Alone")]
    report, hashes = repaired(spark, rows)
    one = report[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated) == (2, 1, 2, 0)
    assert (one.audit, one.cost) == ("KDKDD", 9)
    assert hashes[1] == hashlib.sha256(b"user:Hello.\nassistant:Hi.").hexdigest()
    assert (report[None].gaps, report[None].truncated, report[None].audit) == (0, 1, "D")


@pytest.mark.parametrize("partitions", ["1", "16"])
def test_long_conversations_are_parsed_in_parts(spark, partitions):
    """One conversation over many partitions gives what it gives in one."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set(coalesce, "false")
    try:
        draw = random.Random(7)
        turns = [(1, k, draw.choice(["user", "assistant", "system"]), f"Turn {k // 2}" + draw.choice(".!?x"))
                 for k in range(3000)]
        report, hashes = repaired(spark, turns)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset(coalesce)
    parse = conversations.Parse(conversations.START)
    seen = set()
    for _, _, role, text in turns:
        parse.read(role[0], (role, text) in seen, not text.endswith((".", "!", "?")))
        seen.add((role, text))
    assert (report[1].cost, report[1].audit) == conversations.joined([parse.ends()])
    assert len(hashes) == 1


def test_no_turns(spark):
    assert repaired(spark, []) == ({}, {})

"""Incidents of a plant, and repeated warnings merged into one."""

from __future__ import annotations

import datetime as dt

from sunfleet import schemas
from sunfleet.operators import incidents, repair


def at(text):
    return dt.datetime.fromisoformat(f"2025-05-{text}")


def test_incidents_cross_midnight_and_know_their_first_message(spark):
    warn = spark.createDataFrame([(i, "1", at(t)) for i, t in enumerate(
        ["01 23:30", "02 00:30", "02 01:31", "02 09:00", "05 09:00", "05 09:00"])], "id long, plant_no string, created_at timestamp_ntz")
    sent = spark.createDataFrame([("1", at(t)) for t in ["01 20:00", "02 01:31", "04 08:00", "04 08:00"]],
                                 "plant_no string, sent_at timestamp_ntz")
    found = incidents.incident_history(warn, sent, dt.timedelta(hours=1)).orderBy("started_at").collect()
    assert [tuple(r)[1:] for r in found] == [
        (at("01 23:30"), at("02 00:30"), 2, 0, None),
        (at("02 01:31"), at("02 01:31"), 1, 2, at("02 01:31")),
        (at("02 09:00"), at("02 09:00"), 1, 3, at("04 08:00")),
        (at("05 09:00"), at("05 09:00"), 2, 4, None)]


def test_repeated_warnings_leave_their_lowest_id(spark):
    rows = [(7, "　０12 ", None, "a"), (3, "012", None, "a"), (5, "012", "s", "a"), (6, None, None, "a"), (9, None, None, "a")]
    warn = repair.clean_warnings(spark.createDataFrame([(*r, None, None) for r in rows], schemas.WARN))
    merged = repair.merge_copies(warn)
    assert sorted((r.id, r.plant_no, r.copies) for r in merged.collect()) == [(3, "012", 2), (5, "012", 1), (6, None, 2)]
    assert sorted(map(tuple, repair.replaced_ids(warn, merged).collect())) == [(7, 3), (9, 6)]
    again = repair.merge_copies(repair.clean_warnings(merged.drop("copies")))
    assert sorted(r.id for r in again.collect()) == [3, 5, 6]

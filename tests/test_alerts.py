"""Alert operators on small hand-made tables, including the odd cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sunfleet import schemas
from sunfleet.operators import alerts
from sunfleet.plans import jobs
from sunfleet.sources.tables import Tables

D = dt.date(2024, 1, 30)


def ts(text):
    return dt.datetime.fromisoformat(text)


def frames(spark, warn, ledger=(), links=(), users=()):
    return (spark.createDataFrame(list(warn), schemas.WARN),
            spark.createDataFrame(list(ledger), schemas.NOTIFICATION),
            spark.createDataFrame(list(links), schemas.LINK_SITE),
            spark.createDataFrame(list(users), schemas.APP_USER))


W8 = (1, "00000000001", "Site A", "fault", ts("2024-01-30 08:00:00"), ts("2024-01-30 07:59:00"))
W9 = (2, "00000000001", "Site A", "fault 2", ts("2024-01-30 09:00:00"), None)
# Made-up recipients and chat tokens.
USERS = [(10, "ann", "tok-a", None), (11, "bob", "", None)]
LINKS = [(10, "00000000001"), (11, "00000000001")]


def test_newest_warning_once_per_subscriber(spark):
    out = alerts.pending_alerts(*frames(spark, [W8, W9], [], LINKS, USERS), D).collect()
    assert sorted((r.warn_id, r.user_id) for r in out) == [(2, 10), (2, 11)]


def test_ledger_row_today_for_any_recipient_suppresses_the_plant(spark):
    ledger = [(1, "00000000001", 1, "tok-a", "10", ts("2024-01-30 08:05:00"), ts("2024-01-30 08:00:00"))]
    assert alerts.pending_alerts(*frames(spark, [W8, W9], ledger, LINKS, USERS), D).count() == 0


def test_ledger_row_from_yesterday_does_not_suppress(spark):
    ledger = [(1, "00000000001", 1, "tok-a", "10", ts("2024-01-29 08:05:00"), ts("2024-01-29 08:00:00"))]
    assert alerts.pending_alerts(*frames(spark, [W8, W9], ledger, LINKS, USERS), D).count() == 2


def test_plant_without_valid_subscriber_gives_one_null_row(spark):
    links = [(None, "00000000001"), (99, "00000000001"), (98, "00000000001")]
    out = alerts.pending_alerts(*frames(spark, [W8], [], links, USERS), D).collect()
    assert [(r.user_id, r.linked_user_id) for r in out] == [(None, 98)]


def test_future_and_null_plant_are_pending_but_not_summarized(spark):
    future = (3, "00000000002", "B", "x", ts("2024-01-31 10:00:00"), None)
    nullplant = (4, None, "C", "y", ts("2024-01-30 10:00:00"), None)
    pending = alerts.pending_alerts(*frames(spark, [future, nullplant]), D).collect()
    assert sorted(r.warn_id for r in pending) == [3, 4]
    warn = frames(spark, [future, nullplant])[0]
    assert alerts.daily_plant_summary(warn, D).count() == 0


def test_equal_times_keep_the_higher_id(spark):
    a = (5, "00000000003", "S", "a", ts("2024-01-30 10:00:00"), None)
    b = (6, "00000000003", "S", "b", ts("2024-01-30 10:00:00"), None)
    out = alerts.pending_alerts(*frames(spark, [a, b]), D).collect()
    assert [r.warn_id for r in out] == [6]


def test_unsent_pairs_every_warning_with_every_link(spark):
    links = [(10, "00000000001"), (10, "00000000001")]
    out = alerts.unsent_warnings(*frames(spark, [W8, W9], [], links, USERS), D)
    assert out.count() == 4


def test_device_tokens_parse_each_user_alone(spark):
    # Made-up tokens.
    users = spark.createDataFrame([
        (1, "a", None, None), (2, "b", None, "[]"), (3, "c", None, "[{}]"),
        (4, "d", None, '[{"firebase_token": "t1"'), (5, "e", None, '{"firebase_token": "t"}'),
        (6, "f", None, '[{"firebase_token": "x"}, {"firebase_token": null}, 7, {"firebase_token": "x"}]'),
    ], schemas.APP_USER)
    out = sorted((r.user_id, r.pos, r.firebase_token) for r in alerts.device_tokens(users).collect())
    assert out == [(3, 0, None), (6, 0, "x"), (6, 1, None), (6, 2, None), (6, 3, "x")]


def test_push_prefers_a_usable_token_then_lowest_user(spark):
    # Made-up tokens.
    users = [(10, "ann", None, '[{"firebase_token": ""}]'), (11, "bob", None, '[{"firebase_token": "zz"}, {"firebase_token": "aa"}]'),
             (12, "cy", None, '[{"firebase_token": "bb"}]')]
    links = [(10, "00000000001"), (11, "00000000001"), (12, "00000000001")]
    warn, _, lk, us = frames(spark, [W8], [], links, users)
    one = alerts.push_targets(warn, lk, us, D).collect()
    assert [(r.user_id, r.firebase_token) for r in one] == [(11, "aa")]
    every = alerts.push_targets(warn, lk, us, D, all_devices=True).collect()
    assert len(every) == 4


def test_render_skips_unusable_tokens_and_writes_invalid_date(spark):
    # Made-up chat tokens.
    users = [(10, "ann", "tok", None), (11, "bob", None, None), (12, "cy", " ", None)]
    links = [(10, "00000000001"), (11, "00000000001"), (12, "00000000001")]
    pending = alerts.pending_alerts(*frames(spark, [W9], [], links, users), D)
    out = sorted(alerts.render_alert_messages(pending).collect(), key=lambda r: r.user_id)
    assert [r.user_id for r in out] == [10, 12]
    assert out[0].message == "通報-fault 2\n案場名稱：Site A\n最後更新時間：Invalid date"


def test_record_sent_numbers_after_the_ledger_in_plant_then_user_order(spark):
    # Made-up ledger rows and tokens.
    ledger = [(7, "x", 1, "t", "1", ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"))]
    delivered = spark.createDataFrame([
        ("00000000002", 9, 5, "t5", ts("2024-01-30 10:00:00")),
        ("00000000001", 8, 6, "t6", ts("2024-01-30 09:00:00")),
        ("00000000001", 8, 2, "t2", ts("2024-01-30 09:00:00")),
    ], "plant_no string, warn_id bigint, user_id bigint, line_token string, created_at timestamp_ntz")
    out = alerts.record_sent(spark.createDataFrame(ledger, schemas.NOTIFICATION), delivered,
                             dt.datetime(2024, 1, 30, 17, 55))
    rows = sorted((r.id, r.plant_no, r.user_id) for r in out.collect())
    assert rows == [(7, "x", "1"), (8, "00000000001", "2"), (9, "00000000001", "6"), (10, "00000000002", "5")]


@pytest.mark.parametrize("time,slot", [
    ("03:00:00", "08:00:00"), ("08:00:01", "08:05:00"), ("17:55:00", "17:55:00"), ("17:55:01", None)])
def test_backfill_slots(spark, time, slot):
    warn = spark.createDataFrame(
        [(1, "00000000001", "S", "m", ts(f"2024-01-30 {time}"), None)], schemas.WARN)
    out = alerts.alert_backfill(warn).collect()
    assert [str(r.first_slot.time()) for r in out] == ([slot] if slot else [])


def test_day_partitioned_tables_are_pruned(spark):
    import io
    import tempfile
    from contextlib import redirect_stdout

    from sunfleet.plans.ingest import write_warnings
    from sunfleet.sources.tables import read_table
    folder = tempfile.mkdtemp(prefix="sunfleet-days-")
    old = (7, "00000000001", "Site A", "old", ts("2024-01-20 08:00:00"), None)
    warn, ledger, links, users = frames(spark, [old, W8, W9], [], LINKS, USERS)
    write_warnings(warn, f"{folder}/warn.parquet")
    stored = read_table(spark, folder, "warn")
    assert "day" in stored.columns
    result = alerts.pending_alerts(stored, ledger, links, users, D)
    plan = io.StringIO()
    with redirect_stdout(plan):
        result.explain("formatted")
    assert "PartitionFilters: [isnotnull(day" in plan.getvalue()
    assert sorted((r.warn_id, r.user_id) for r in result.collect()) == [(2, 10), (2, 11)]


def test_backfill_ignores_the_session_time_zone(spark):
    warn = spark.createDataFrame(
        [(1, "p", "S", "m", ts("2024-01-30 08:00:01.5"), None), (2, "p", "S", "m", ts("2024-01-30 08:04:59"), None)],
        schemas.WARN)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
        out = alerts.alert_backfill(warn).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [(str(r.first_slot), r.warn_id) for r in out] == [("2024-01-30 08:05:00", 2)]


@pytest.mark.parametrize("name", ["daily_digest", "pending_alerts"])
def test_recipients_are_found_when_only_the_users_are_broadcast(spark, small_dir, name):
    """So many links and plants that both are shuffled, but users that still fit a broadcast."""
    expected = sorted(map(str, getattr(jobs, name)(spark, small_dir).collect()))
    t = Tables(spark, small_dir)
    users = F.broadcast(t.app_user)
    tables = (t.link_site, users) if name == "daily_digest" else (t.notification, t.link_site, users)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = getattr(alerts, name)(t.warn, *tables, jobs.DEFAULT_DAY).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sorted(map(str, found)) == expected

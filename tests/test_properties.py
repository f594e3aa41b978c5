"""Properties over the small data set and a deliberately skewed one."""

from __future__ import annotations

import collections
import datetime as dt
import io
import random
from contextlib import redirect_stdout

from sunfleet import schemas
from sunfleet.operators import alerts
from sunfleet.sources.tables import Tables
from tests.oracle import spark_rows

DAY = dt.date(2025, 5, 28)


def test_recording_sent_alerts_leaves_only_future_dated_plants_pending(spark, small_dir):
    t = Tables(spark, small_dir)
    pending = alerts.pending_alerts(t.warn, t.notification, t.link_site, t.app_user, DAY)
    delivered = alerts.render_alert_messages(pending)
    ledger = alerts.record_sent(t.notification, delivered, dt.datetime(2025, 5, 28, 17, 55)).checkpoint()
    again = alerts.pending_alerts(t.warn, ledger, t.link_site, t.app_user, DAY)
    sent = {r.plant_no for r in delivered.collect()}
    still = {r.plant_no: r.created_at for r in again.collect() if r.plant_no in sent}
    assert all(created.date() > DAY for created in still.values())


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    t = Tables(spark, small_dir)
    one = alerts.pending_alerts(t.warn.coalesce(1), t.notification.coalesce(1), t.link_site,
                                t.app_user, DAY)
    many = alerts.pending_alerts(t.warn.repartition(13), t.notification.repartition(7),
                                 t.link_site.repartition(5), t.app_user.repartition(3), DAY)
    assert collections.Counter(spark_rows(one)[1]) == collections.Counter(spark_rows(many)[1])


def test_a_plant_with_a_third_of_all_rows(spark):
    rng = random.Random(3)
    base = dt.datetime(2025, 5, 28)
    rows = []
    for i in range(1, 6001):
        plant = "00000000001" if i % 3 == 0 else f"{rng.randint(2, 400):011d}"
        rows.append((i, plant, "S", f"m{i}", base + dt.timedelta(seconds=rng.randint(0, 86399)), None))
    warn = spark.createDataFrame(rows, schemas.WARN).repartition(8)
    summary = alerts.daily_plant_summary(warn, DAY)
    got = {r.plant_no: (r.warn_count, r.warn_id) for r in summary.collect()}
    want = {}
    for r in rows:
        count, best = want.get(r[1], (0, None))
        if best is None or (r[4], r[0]) > (best[4], best[0]):
            best = r
        want[r[1]] = (count + 1, best)
    assert got == {k: (c, b[0]) for k, (c, b) in want.items()}
    plan = io.StringIO()
    with redirect_stdout(plan):
        summary.explain()
    text = plan.getvalue()
    assert text.index("partial_") > text.index("Exchange hashpartitioning(plant_no")

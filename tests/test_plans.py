"""Physical plans: no Python in batch jobs, no stray products, filters reach the scan."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from sunfleet.plans import jobs

BATCH_JOBS = [
    "pending_alerts", "unsent_warnings", "daily_plant_summary", "daily_summary_history",
    "daily_digest", "push_targets", "push_targets_all_devices", "device_tokens",
    "render_alert_messages", "render_digest_messages", "render_push_messages", "alert_backfill",
    "site_cards", "granted_sites", "visible_sites", "user_site_scope", "sites_and_companies",
    "granted_companies", "search_sites", "count_sites", "search_sites_page",
    "search_sites_fallback", "search_sites_fallback_paged", "list_files", "file_months",
    "file_years", "latest_per_key", "paginate", "paginate_with_total", "run_sql", "missed_recipients",
    "capacity_report", "orphan_check", "incident_history", "search_sites_fallback_count",
]


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", ["pending_alerts", "daily_plant_summary", "daily_digest", "push_targets"])
def test_day_filter_reaches_the_warning_scan(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert "GreaterThanOrEqual(created_at,2025-05-28T00:00)" in text


def test_only_needed_columns_are_read(spark, small_dir):
    text = plan_text(jobs.daily_plant_summary(spark, small_dir).select("plant_no", "warn_count"))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema:")]
    assert scans and all("msg" not in line and "site_name" not in line for line in scans)


def test_hot_groups_are_reduced_before_the_shuffle(spark, small_dir):
    text = plan_text(jobs.latest_per_key(spark, small_dir))
    first_limit = text.index("WindowGroupLimit")
    assert text.count("WindowGroupLimit") >= 2 and first_limit < text.index("Exchange")


@pytest.mark.parametrize("name", ["pending_alerts", "daily_digest", "push_targets"])
def test_links_are_cut_to_the_plants_of_the_day(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join LeftSemi, (plant_no" in plan

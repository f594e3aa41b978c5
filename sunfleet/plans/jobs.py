"""Ready-to-run jobs: each reads the tables of a data folder and returns a result.

Every job takes ``(spark, data_dir)`` and keyword parameters with the
defaults below, so a scheduler can call any of them the same way.  The
results are lazy DataFrames; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunfleet.operators import access, alerts, catalog, incidents, ingest, mutations, relational, reports
from sunfleet.sources.sql import run_statement
from sunfleet.sources.tables import Tables, read_table

# The default report day.
DEFAULT_DAY = dt.date(2025, 5, 28)


def pending_alerts(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """The newest unalerted warning of each plant for the day, once per recipient."""
    t = Tables(spark, data_dir)
    return alerts.pending_alerts(t.warn, t.notification, t.link_site, t.app_user, day)


def unsent_warnings(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Every unalerted warning of the day paired with every subscription row."""
    t = Tables(spark, data_dir)
    return alerts.unsent_warnings(t.warn, t.notification, t.link_site, t.app_user, day)


def daily_plant_summary(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Per plant, the day's warning count and newest warning."""
    return alerts.daily_plant_summary(Tables(spark, data_dir).warn, day)


def daily_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and day of history, the warning count and newest warning."""
    return alerts.daily_summary_history(Tables(spark, data_dir).warn)


def daily_digest(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """The end-of-day digest rows: count and newest warning per plant and recipient."""
    t = Tables(spark, data_dir)
    return alerts.daily_digest(t.warn, t.link_site, t.app_user, day)


def push_targets(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Per plant, the day's count and newest warning with one device token."""
    t = Tables(spark, data_dir)
    return alerts.push_targets(t.warn, t.link_site, t.app_user, day)


def push_targets_all_devices(spark: SparkSession, data_dir: str,
                             day: dt.date = DEFAULT_DAY) -> DataFrame:
    """As push_targets, fanned out to every device token of every recipient."""
    t = Tables(spark, data_dir)
    return alerts.push_targets(t.warn, t.link_site, t.app_user, day, all_devices=True)


def device_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored app device token, one row per list entry."""
    return alerts.device_tokens(Tables(spark, data_dir).app_user)


def render_alert_messages(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Alert texts for the day's pending alerts with a usable chat token."""
    return alerts.render_alert_messages(pending_alerts(spark, data_dir, day))


def render_digest_messages(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Digest texts for the day's plant recipients with a usable chat token."""
    return alerts.render_digest_messages(daily_digest(spark, data_dir, day))


def render_push_messages(spark: SparkSession, data_dir: str, day: dt.date = DEFAULT_DAY) -> DataFrame:
    """Push notifications for the day's plants whose chosen device token is usable."""
    return alerts.render_push_messages(push_targets(spark, data_dir, day))


def alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and day of history, the first polling slot that alerts and its warning."""
    return alerts.alert_backfill(Tables(spark, data_dir).warn)


def alert_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per plant and day with warnings, whether anybody was alerted and, if not, why."""
    t = Tables(spark, data_dir)
    return alerts.alert_coverage(t.warn, t.notification, t.link_site, t.app_user)


def missed_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per alerted plant and day, the subscribers whom no alert reached."""
    t = Tables(spark, data_dir)
    return alerts.missed_recipients(t.notification, t.link_site, t.app_user)


def incident_history(spark: SparkSession, data_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Each plant's warnings joined into incidents, and when somebody was first told."""
    t = Tables(spark, data_dir)
    return incidents.incident_history(t.warn, t.notification, dt.timedelta(minutes=gap_minutes))


def capacity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equipment and installed capacity of each site, each company and the fleet."""
    t = Tables(spark, data_dir)
    return reports.capacity_report(t.sites, t.company, t.equipment)


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every id that should name a row of another table but doesn't."""
    t = Tables(spark, data_dir)
    kinds = {k: t.equipment.filter(F.col("kind") == k) for k in ("node", "device", "mppt", "ssc")}
    return reports.orphans({
        "notification.warn_id": (t.notification, "warn_id", t.warn),
        "link_site.user_id": (t.link_site, "user_id", t.app_user),
        "user_site_access.user_id": (t.user_site_access, "user_id", t.users),
        "company_users.user_id": (t.company_users, "user_id", t.users),
        "user_site_access.site_id": (t.user_site_access, "site_id", t.sites),
        "company_users.company_id": (t.company_users, "company_id", t.company),
        "sites.investment_company_id": (t.sites, "investment_company_id", t.company),
        "sites.om_company_id": (t.sites, "om_company_id", t.company),
        "sites.location_id": (t.sites, "location_id", t.location),
        "node.site_id": (kinds["node"], "site_id", t.sites),
        "device.parent_id": (kinds["device"], "parent_id", kinds["node"]),
        "mppt.parent_id": (kinds["mppt"], "parent_id", kinds["device"]),
        "ssc.parent_id": (kinds["ssc"], "parent_id", kinds["mppt"]),
    })


def resolve_accounts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every web account with its logins and the latest expiry."""
    t = Tables(spark, data_dir)
    return access.logins_by_account(t.logins, t.web_user)


# Site access ---------------------------------------------------------------

# Default search arguments of the packaged site searches.
DEFAULT_SEARCH = {"word": "光電", "distinguish": "南"}
DEFAULT_FALLBACK_SEARCH = {"word": "光電"}
DEFAULT_CITY_SEARCH = {"city": "市"}


def _site_tables(spark: SparkSession, data_dir: str):
    t = Tables(spark, data_dir)
    return t.users, t.user_site_access, t.company_users, t.sites, t.location, t.company


def site_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site with its location and investing company."""
    t = Tables(spark, data_dir)
    return access.site_cards(t.sites, t.location, t.company)


def granted_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, the cards granted directly or through the investing company."""
    _, acc, members, sites, location, company = _site_tables(spark, data_dir)
    return access.granted_sites(acc, members, sites, location, company)


def visible_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site-role user, the cards their role lets them see."""
    return access.visible_sites(*_site_tables(spark, data_dir))


def user_site_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, every site card they may search."""
    return access.user_site_scope(*_site_tables(spark, data_dir))


def sites_and_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, direct cards or, failing those, their companies' investments."""
    return access.sites_and_companies(*_site_tables(spark, data_dir))


def granted_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies of each user who has no direct card."""
    return access.granted_companies(*_site_tables(spark, data_dir))


def search_sites(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 10,
                 **search) -> DataFrame:
    """One page per user of the role-scoped site search."""
    pred = access.site_search(**(search or DEFAULT_SEARCH))
    return access.search_sites(*_site_tables(spark, data_dir), pred, offset, size)


def count_sites(spark: SparkSession, data_dir: str, **search) -> DataFrame:
    """Per user, the number of scoped sites matching the search."""
    pred = access.site_search(**(search or DEFAULT_SEARCH))
    return access.count_sites(*_site_tables(spark, data_dir), pred)


def search_sites_page(spark: SparkSession, data_dir: str, offset: int = 0, size: int = 10,
                      **search) -> DataFrame:
    """One page per user with the total matches and page count."""
    pred = access.site_search(**(search or DEFAULT_SEARCH))
    return access.search_sites_page(*_site_tables(spark, data_dir), pred, offset, size)


def search_sites_fallback(spark: SparkSession, data_dir: str, **search) -> DataFrame:
    """Per user, matching direct cards, else matching company cards."""
    pred = access.site_search(**(search or DEFAULT_FALLBACK_SEARCH))
    return access.search_sites_fallback(*_site_tables(spark, data_dir), pred)


def search_sites_fallback_city_substring(spark: SparkSession, data_dir: str, **search) -> DataFrame:
    """The fallback search where the city argument matches by containment."""
    pred = access.site_search(**(search or DEFAULT_CITY_SEARCH), city_substring=True)
    return access.search_sites_fallback(*_site_tables(spark, data_dir), pred)


def search_sites_fallback_paged(spark: SparkSession, data_dir: str, offset: int = 0,
                                size: int = 10, **search) -> DataFrame:
    """One page per user of the fallback search."""
    pred = access.site_search(**(search or DEFAULT_FALLBACK_SEARCH))
    return access.search_sites_fallback_paged(*_site_tables(spark, data_dir), pred, offset, size)


def search_sites_fallback_count(spark: SparkSession, data_dir: str, **search) -> DataFrame:
    """Per user, how many cards the fallback search returns."""
    pred = access.site_search(**(search or DEFAULT_FALLBACK_SEARCH))
    return access.search_sites_fallback_count(*_site_tables(spark, data_dir), pred)


# Report catalog ------------------------------------------------------------


def list_files(spark: SparkSession, data_dir: str, type_: str | None = None, year: int | None = 2024,
               month: int | None = None, page: int = 2, size: int = 10) -> DataFrame:
    """One page of the report catalog with totals."""
    return catalog.list_files(Tables(spark, data_dir).files, type_, year, month, page, size)


def file_months(spark: SparkSession, data_dir: str, type_: str | None = "月報",
                year: int | None = None, month: int | None = None) -> DataFrame:
    """Distinct report months for a drop-down list."""
    return catalog.file_months(Tables(spark, data_dir).files, type_, year, month)


def file_years(spark: SparkSession, data_dir: str, type_: str | None = "月報",
               year: int | None = None, month: int | None = None) -> DataFrame:
    """Distinct report years for a drop-down list."""
    return catalog.file_years(Tables(spark, data_dir).files, type_, year, month)


# Warning posts and table upkeep ---------------------------------------------

PATCH_ORDER = ["received_at", "request_id", "pos"]


def warning_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid elements of every stored warning post, as sparse patches.

    The parsed posts are checkpointed, so the JSON is parsed once although
    inserts and updates both read the patches.
    """
    parsed = ingest.parse_posts(Tables(spark, data_dir).warn_requests).checkpoint(eager=True)
    return ingest.patches(parsed)


def upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warnings table after applying every stored warning post."""
    t = Tables(spark, data_dir)
    return mutations.upsert(t.warn, warning_patches(spark, data_dir), PATCH_ORDER)


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ids that the new warnings of the stored posts receive."""
    t = Tables(spark, data_dir)
    ids = mutations.new_ids(t.warn, warning_patches(spark, data_dir), PATCH_ORDER)
    return ids.select("request_id", "pos", "id")


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest warning of each plant number, null plant numbers forming one group."""
    return relational.latest_per_key(
        Tables(spark, data_dir).warn, ["plant_no"],
        [F.col("created_at").desc_nulls_last(), F.col("id").desc()])


def paginate(spark: SparkSession, data_dir: str, offset: int = 1000, size: int = 50) -> DataFrame:
    """One page of warnings in id order."""
    return relational.paginate(Tables(spark, data_dir).warn, [F.col("id").asc()], offset, size)


def paginate_with_total(spark: SparkSession, data_dir: str, offset: int = 1000,
                        size: int = 50) -> DataFrame:
    """One page of warnings in id order with the total and page count."""
    return relational.paginate_with_total(Tables(spark, data_dir).warn, [F.col("id").asc()],
                                          offset, size)


def scan_table(spark: SparkSession, data_dir: str, name: str = "warn") -> DataFrame:
    """A stored table read with its declared schema."""
    return read_table(spark, data_dir, name)


RUN_SQL_EXAMPLE = ("SELECT plant_no, count(*) AS n FROM warn WHERE created_at >= :day "
                   "GROUP BY plant_no")


def run_sql(spark: SparkSession, data_dir: str, sql: str = RUN_SQL_EXAMPLE,
            params: dict | None = None) -> DataFrame:
    """A caller's Spark SQL statement with bound parameters over the stored tables."""
    if params is None:
        params = {"day": dt.datetime.combine(DEFAULT_DAY, dt.time())}
    return run_statement(spark, data_dir, sql, params)

"""Site access: which site cards each user may see and search, by role.

A *site card* is a site joined to its location and its investing company.
Access is granted directly (``user_site_access``) or through membership of
the investing company (``company_users``); maintenance roles 4 and 5 see
the sites their company maintains; staff (role 1) may search every site.

Every operator answers for all users at once.  Pairs are built by equi-joins,
block by block for large companies; a site granted in both ways is left to the
company, so pairs are never compared, and there is no users-by-sites product.  Staff see every card,
so their pages and counts are computed once from the matching cards and then
given to each staff user, instead of pairing every staff user with every
site first.  Searches and counts work the same way for members of a company:
each company's matching sites are ranked and counted once, and its members
merge the short lists or add up the counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunfleet.functions.text import contains
from sunfleet.operators.relational import page_per_group, paginate
from sunfleet.session import BUSINESS_UTC_OFFSET_HOURS

CARD_COLS = ["site_id", "investment_company_id", "name", "report_total_device", "location_id",
             "bulk_sale_default_rate", "zip_code", "city_name", "area_name", "longitude",
             "latitude", "distinguish", "company"]
INVESTS, MAINTAINS = "investment_company_id", "om_company_id"
STAFF = 1
# The members and the sites of a company are paired in blocks of about this many each.
BLOCK = 1_000
MAINTENANCE = (4, 5)


def site_cards(sites: DataFrame, location: DataFrame, company: DataFrame) -> DataFrame:
    """Each site with its location and investing company; sites missing either are absent."""
    return _cards_with_maintainer(sites, location, company).select(*CARD_COLS)


def _cards_with_maintainer(sites: DataFrame, location: DataFrame, company: DataFrame) -> DataFrame:
    loc = location.select(F.col("id").alias("location_id"), "zip_code", "city_name", "area_name",
                          "longitude", "latitude", "distinguish")
    comp = company.select(F.col("id").alias("investment_company_id"), F.col("name").alias("company"))
    cards = (sites.withColumnRenamed("id", "site_id")
             .join(loc, "location_id")
             .join(comp, "investment_company_id"))
    return cards.select(*CARD_COLS, MAINTAINS)


def _with_cards(pairs: DataFrame, cards: DataFrame) -> DataFrame:
    return pairs.join(cards, "site_id").select("user_id", *CARD_COLS, *[
        c for c in pairs.columns if c not in ("user_id", "site_id")])


def _member_sites(members: DataFrame, sites: DataFrame) -> DataFrame:
    """Every row of ``sites`` with each ``user_id`` that ``members`` has for its ``company_id``.

    A company with many members and many sites gives far more pairs than it has
    rows.  Both are cut into blocks, and every two blocks are paired apart, so no
    task pairs a whole company and the pairs themselves are never shuffled.
    """
    def blocks(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("company_id").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))

    def each(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    counts = blocks(members, "_users").join(blocks(sites, "_sites"), "company_id")
    users = (members.join(counts, "company_id")
             .withColumn("_u", F.pmod(F.hash("user_id"), "_users")).withColumn("_s", each("_sites")))
    placed = (sites.join(counts, "company_id")
              .withColumn("_s", F.pmod(F.hash("site_id"), "_sites")).withColumn("_u", each("_users")))
    # The blocks are small but not their pairs, so the number of tasks must not follow their size.
    # Spark may send either side to every task, so both are spread.
    keys = ["company_id", "_u", "_s"]
    tasks = 4 * sites.sparkSession.sparkContext.defaultParallelism
    spread = placed.repartition(tasks, *keys)
    return spread.join(users.select("user_id", *keys).repartition(tasks, *keys), keys).drop("_u", "_s", "_users", "_sites")


def _of_company(cards: DataFrame, link: str) -> DataFrame:
    return cards.withColumn("company_id", F.col(link)).filter(F.col("company_id").isNotNull())


def direct_pairs(access: DataFrame) -> DataFrame:
    return access.select("user_id", "site_id").distinct()


def _memberships(members: DataFrame) -> DataFrame:
    return members.select("user_id", "company_id").filter(F.col("company_id").isNotNull()).distinct()


def company_pairs(members: DataFrame, sites: DataFrame, site_company_col: str) -> DataFrame:
    """(user, site) for every site whose ``site_company_col`` is a company of the user."""
    owned = _of_company(sites.select(F.col("id").alias("site_id"), site_company_col), site_company_col)
    return _member_sites(_memberships(members), owned).select("user_id", "site_id")


def _granted(access: DataFrame, belongs: DataFrame, cards: DataFrame) -> DataFrame:
    """Cards granted through the investing company or directly, once for each user.

    A direct grant counts if the user isn't a member of the company anyway, so
    the pairs need not be compared with each other.
    """
    invested = _of_company(cards, INVESTS)
    single = direct_pairs(access).join(invested, "site_id").join(belongs, ["user_id", "company_id"], "left_anti")
    return _member_sites(belongs, invested).unionByName(single).drop("company_id")


def granted_sites(access: DataFrame, members: DataFrame, sites: DataFrame, location: DataFrame,
                  company: DataFrame) -> DataFrame:
    """For every user in either grant table, the site cards granted to them."""
    cards = site_cards(sites, location, company)
    return _granted(access, _memberships(members), cards).select("user_id", *CARD_COLS)


def _roles(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("user_id"), F.col("group_id"))


def _for_users(pairs: DataFrame, users: DataFrame, role_filter: Column) -> DataFrame:
    chosen = _roles(users).filter(role_filter).select("user_id")
    return pairs.join(chosen, "user_id", "left_semi")


def _maintenance() -> Column:
    return F.col("group_id").isin(*MAINTENANCE)


def _not_maintenance() -> Column:
    return F.col("group_id").isNull() | ~F.col("group_id").isin(*MAINTENANCE)


def _by_grants() -> Column:
    """Roles that may search what they are granted: all but staff and maintenance."""
    return F.col("group_id").isNull() | ~F.col("group_id").isin(STAFF, *MAINTENANCE)


def _by_role(users: DataFrame, access: DataFrame, members: DataFrame, cards: DataFrame,
             by_grants: Column) -> DataFrame:
    """Cards that roles 4 and 5 maintain, and the granted ones of the roles ``by_grants``."""
    belongs = _memberships(members)
    maintained = _member_sites(_for_users(belongs, users, _maintenance()), _of_company(cards, MAINTAINS))
    granted = _granted(_for_users(access, users, by_grants), _for_users(belongs, users, by_grants), cards)
    return maintained.drop("company_id").unionByName(granted)


def visible_sites(users: DataFrame, access: DataFrame, members: DataFrame, sites: DataFrame,
                  location: DataFrame, company: DataFrame) -> DataFrame:
    """For every site-role user, the cards their role lets them see."""
    cards = _cards_with_maintainer(sites, location, company)
    return _by_role(users, access, members, cards, _not_maintenance()).select("user_id", *CARD_COLS)


def staff_users(users: DataFrame) -> DataFrame:
    return _roles(users).filter(F.col("group_id") == STAFF).select("user_id")


def user_site_scope(users: DataFrame, access: DataFrame, members: DataFrame, sites: DataFrame,
                    location: DataFrame, company: DataFrame) -> DataFrame:
    """Every (user, site card) a user may search.

    Staff may search every card, so their part of the answer is the product
    of staff users and cards; it is built as that product on purpose, card by
    card over the whole cluster, with Spark choosing a broadcast of the staff
    when its size allows.
    """
    cards = _cards_with_maintainer(sites, location, company).select("site_id", INVESTS, MAINTAINS)
    others = _by_role(users, access, members, cards, _by_grants())
    spread = cards.select("site_id").repartition(4 * cards.sparkSession.sparkContext.defaultParallelism)
    staff = spread.crossJoin(staff_users(users))
    return others.select("user_id", "site_id").unionByName(staff.select("user_id", "site_id"))


def site_search(city: str | None = None, company: str | None = None,
                distinguish: str | None = None, word: str | None = None,
                city_substring: bool = False) -> Column:
    """The search predicate over card columns.

    With every argument absent, every card matches.  Otherwise a card
    matches when any given condition holds: the company name contains
    ``company``; the city equals one comma-separated item of ``city`` (or,
    with ``city_substring``, contains ``city``); the region label contains
    ``distinguish``; the site or company name contains ``word``.  An empty
    argument matches every non-null value.
    """
    conds: list[Column] = []
    if company is not None:
        conds.append(contains(F.col("company"), company))
    if city is not None:
        if city_substring or city == "":
            conds.append(contains(F.col("city_name"), city))
        else:
            conds.append(F.col("city_name").isin(*city.split(",")))
    if distinguish is not None:
        conds.append(contains(F.col("distinguish"), distinguish))
    if word is not None:
        conds.append(contains(F.col("name"), word) | contains(F.col("company"), word))
    if not conds:
        return F.lit(True)
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def _zip_order() -> list[Column]:
    return [F.col("zip_code").asc_nulls_last(), F.col("site_id").asc()]


def _company_sites(matching: DataFrame) -> DataFrame:
    """Each matching card under the company that invests in it and the one that maintains it."""
    companies = F.create_map(F.lit(INVESTS), F.col(INVESTS), F.lit(MAINTAINS), F.col(MAINTAINS))
    return (matching.select(F.explode(companies).alias("link", "company_id"), "site_id", "zip_code")
            .filter(F.col("company_id").isNotNull()))


def _scope(users: DataFrame, access: DataFrame, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What users other than staff may search: (user, link, company) and single (user, site) grants."""
    belongs = _memberships(members)
    companies = (_for_users(belongs, users, _maintenance()).withColumn("link", F.lit(MAINTAINS)).unionByName(
        _for_users(belongs, users, _by_grants()).withColumn("link", F.lit(INVESTS))))
    return companies, _for_users(direct_pairs(access), users, _by_grants())


def _pages_in_scope(companies: DataFrame, grants: DataFrame, matching: DataFrame, offset: int,
                    size: int) -> DataFrame:
    """One page of matching cards per user.

    A site on a user's page is as high or higher in the list of the company it
    comes from, so the first ``offset + size`` sites of each company suffice.
    """
    lists = page_per_group(_company_sites(matching), ["link", "company_id"], _zip_order(), 0, offset + size)
    columns = ["user_id", "site_id", "zip_code"]
    candidates = (companies.join(lists, ["link", "company_id"]).select(*columns)
                  .unionByName(grants.join(matching, "site_id").select(*columns)).distinct())
    page = page_per_group(candidates, ["user_id"], _zip_order(), offset, size)
    return _with_cards(page.select("user_id", "site_id", F.col("pos").cast("int").alias("pos")), matching)


def _counts_in_scope(companies: DataFrame, grants: DataFrame, matching: DataFrame) -> DataFrame:
    """(user, number of matching cards): sums over companies, plus the grants that these don't cover."""
    sizes = _company_sites(matching).groupBy("link", "company_id").agg(F.count(F.lit(1)).alias("_n"))
    invested = companies.filter(F.col("link") == INVESTS)
    others = (grants.join(matching.select("site_id", F.col(INVESTS).alias("company_id")), "site_id")
              .join(invested, ["user_id", "company_id"], "left_anti"))
    return (companies.join(sizes, ["link", "company_id"]).select("user_id", "_n")
            .unionByName(others.select("user_id", F.lit(1).cast("bigint").alias("_n")))
            .groupBy("user_id").agg(F.sum("_n").alias("_n")))


def search_sites(users: DataFrame, access: DataFrame, members: DataFrame, sites: DataFrame,
                 location: DataFrame, company: DataFrame, predicate: Column,
                 offset: int = 0, size: int = 10) -> DataFrame:
    """One page per user of the matching cards in their scope, by zip code then site id."""
    matching = _cards_with_maintainer(sites, location, company).filter(predicate)
    pages = _pages_in_scope(*_scope(users, access, members), matching, offset, size)
    staff_page = paginate(matching, _zip_order(), offset, size).withColumn("pos", F.col("pos").cast("int"))
    return pages.unionByName(staff_users(users).crossJoin(staff_page).select(*pages.columns))


def count_sites(users: DataFrame, access: DataFrame, members: DataFrame, sites: DataFrame,
                location: DataFrame, company: DataFrame, predicate: Column) -> DataFrame:
    """Per users row, the number of matching cards in scope; 0 when none."""
    matching = _cards_with_maintainer(sites, location, company).filter(predicate)
    staff_total = matching.agg(F.count(F.lit(1)).alias("_staff_n"))
    out = (_roles(users).crossJoin(F.broadcast(staff_total))
           .join(_counts_in_scope(*_scope(users, access, members), matching), "user_id", "left"))
    n = F.when(F.col("group_id") == STAFF, F.col("_staff_n")).otherwise(F.coalesce("_n", F.lit(0)))
    return out.select("user_id", n.cast("bigint").alias("site_count"))


def search_sites_page(users: DataFrame, access: DataFrame, members: DataFrame, sites: DataFrame,
                      location: DataFrame, company: DataFrame, predicate: Column,
                      offset: int = 0, size: int = 10) -> DataFrame:
    """A user's page of the search with the total matches and number of pages."""
    tables = (users, access, members, sites, location, company, predicate)
    totals = count_sites(*tables).select(
        "user_id", F.col("site_count").alias("total"),
        F.ceil(F.col("site_count") / F.lit(size)).cast("bigint").alias("page_total"))
    return search_sites(*tables, offset, size).join(totals, "user_id")


def sites_and_companies(users: DataFrame, access: DataFrame, members: DataFrame,
                        sites: DataFrame, location: DataFrame, company: DataFrame,
                        predicate: Column | None = None) -> DataFrame:
    """Per users row: directly granted cards, or failing those, their companies' investments.

    With a ``predicate``, both branches are filtered first, so the fallback
    is decided after matching.
    """
    cards = site_cards(sites, location, company)
    if predicate is not None:
        cards = cards.filter(predicate)
    known = _roles(users).select("user_id")
    direct = direct_pairs(access).join(known, "user_id", "left_semi").join(cards, "site_id")
    others = (_memberships(members).join(known, "user_id", "left_semi")
              .join(direct.select("user_id"), "user_id", "left_anti"))
    through = _member_sites(others, _of_company(cards, INVESTS))
    columns = ["user_id", *CARD_COLS]
    return (direct.select(*columns, F.lit("direct").alias("source"))
            .unionByName(through.select(*columns, F.lit("company").alias("source"))))


def granted_companies(users: DataFrame, access: DataFrame, members: DataFrame,
                      sites: DataFrame, location: DataFrame, company: DataFrame) -> DataFrame:
    """For users without a direct card, the distinct known companies they belong to."""
    cards = site_cards(sites, location, company).select("site_id")
    with_direct = direct_pairs(access).join(cards, "site_id", "left_semi").select("user_id")
    fallback_users = _roles(users).select("user_id").join(with_direct, "user_id", "left_anti")
    names = company.select(F.col("id").alias("company_id"), F.col("name").alias("company_name"))
    return (members.select("user_id", "company_id").distinct()
            .join(fallback_users, "user_id", "left_semi")
            .join(names, "company_id")
            .select("user_id", "company_id", "company_name"))


def search_sites_fallback(users: DataFrame, access: DataFrame, members: DataFrame,
                          sites: DataFrame, location: DataFrame, company: DataFrame,
                          predicate: Column) -> DataFrame:
    """Per users row, matching direct cards, or only when none match, matching company cards."""
    return sites_and_companies(users, access, members, sites, location, company, predicate)


def _fallback_scope(users: DataFrame, access: DataFrame, members: DataFrame,
                    matching: DataFrame) -> tuple[DataFrame, DataFrame]:
    """As ``_scope``, for the fallback search: companies only for users without a matching grant."""
    known = _roles(users).select("user_id")
    grants = (direct_pairs(access).join(known, "user_id", "left_semi")
              .join(matching.select("site_id"), "site_id", "left_semi").select("user_id", "site_id"))
    companies = (_memberships(members).join(known, "user_id", "left_semi")
                 .join(grants.select("user_id"), "user_id", "left_anti").withColumn("link", F.lit(INVESTS)))
    return companies, grants


def search_sites_fallback_paged(users: DataFrame, access: DataFrame, members: DataFrame, sites: DataFrame,
                                location: DataFrame, company: DataFrame, predicate: Column,
                                offset: int = 0, size: int = 10) -> DataFrame:
    """One page per user of the fallback search; the fallback is decided before paging."""
    matching = _cards_with_maintainer(sites, location, company).filter(predicate)
    companies, grants = _fallback_scope(users, access, members, matching)
    pages = _pages_in_scope(companies, grants, matching, offset, size)
    granted = grants.select("user_id", F.lit("direct").alias("_direct")).distinct()
    return (pages.join(granted, "user_id", "left")
            .select("user_id", *CARD_COLS, F.coalesce("_direct", F.lit("company")).alias("source"), "pos"))


def search_sites_fallback_count(users: DataFrame, access: DataFrame, members: DataFrame, sites: DataFrame,
                                location: DataFrame, company: DataFrame, predicate: Column) -> DataFrame:
    """Per users row, the number of cards that the fallback search returns; 0 when none."""
    matching = _cards_with_maintainer(sites, location, company).filter(predicate)
    counts = _counts_in_scope(*_fallback_scope(users, access, members, matching), matching)
    return (_roles(users).select("user_id").join(counts, "user_id", "left")
            .select("user_id", F.coalesce("_n", F.lit(0)).cast("bigint").alias("site_count")))


def role_permissions(group_permissions: DataFrame, permissions: DataFrame) -> DataFrame:
    """The page permissions granted to each role."""
    perms = permissions.select(F.col("id").alias("permission_id"), "name", "page_access", "note")
    return group_permissions.select("group_id", "permission_id").join(perms, "permission_id").select(
        "group_id", "permission_id", "name", "page_access", "note")


def resolve_accounts(logins: DataFrame, accounts: DataFrame,
                     local_offset_hours: int = BUSINESS_UTC_OFFSET_HOURS,
                     valid_hours: int = 168) -> DataFrame:
    """Match each login to the lowest-id account with exactly its email.

    Adds the login time in business-zone wall clock and when the session
    expires.  No password or token is read.
    """
    first = accounts.groupBy("email").agg(
        F.min_by(F.struct(F.col("id").alias("account_id"), "username"), F.col("id")).alias("_a"))
    joined = logins.join(first, "email", "left")
    return joined.select(
        F.col("id").alias("login_id"), "email", "login_at",
        F.col("_a.account_id").alias("account_id"), F.col("_a.username").alias("username"),
        (F.col("login_at") + _hours(local_offset_hours)).alias("local_login_at"),
        (F.col("login_at") + _hours(valid_hours)).alias("expires_at"))


def logins_by_account(logins: DataFrame, accounts: DataFrame,
                      local_offset_hours: int = BUSINESS_UTC_OFFSET_HOURS,
                      valid_hours: int = 168) -> DataFrame:
    """Every account with its logins, oldest first, and the latest expiry.

    Logins belong to the lowest-id account with exactly their email, so other
    accounts sharing it have none.  Logins without a time come last.
    """
    owned = resolve_accounts(logins, accounts, local_offset_hours, valid_hours).filter(
        F.col("account_id").isNotNull())
    entry = F.struct(F.col("login_at").isNull().alias("undated"), "login_at", "login_id",
                     "local_login_at", "expires_at")
    per_account = owned.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("_n"), F.sort_array(F.collect_list(entry)).alias("_logins"),
        F.max("expires_at").alias("latest_expiry"))
    shown = F.transform("_logins", lambda x: F.struct(
        x["login_id"].alias("login_id"), x["local_login_at"].alias("local_login_at"),
        x["expires_at"].alias("expires_at")))
    listed = per_account.select("account_id", "_n", shown.alias("logins"), "latest_expiry")
    none = F.array().cast(listed.schema["logins"].dataType)
    return (accounts.select(F.col("id").alias("account_id"), "email", "username")
            .join(listed, "account_id", "left")
            .select("account_id", "email", "username", F.coalesce("_n", F.lit(0)).cast("bigint").alias("login_count"),
                    F.coalesce("logins", none).alias("logins"), "latest_expiry"))


def _hours(n: int) -> Column:
    return F.make_dt_interval(F.lit(0), F.lit(n))

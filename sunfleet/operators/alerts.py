"""Alerts: which plants raised warnings, who must be told, and how often.

Plants are matched by exact ``plant_no`` text throughout: a padded or
full-width number is another plant.  "Newest warning" always means latest
``created_at``, then highest ``id``.

Per-plant reductions are aggregations (``count`` and ``max_by``) rather
than windows, so Spark combines them map-side and the plant that holds a
tenth of all warnings costs no more than the others after the first stage.
The newest warning is picked before recipients are joined, so the join fans
out one row per plant, not one per warning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunfleet.functions.text import or_null_text, usable_token, with_json
from sunfleet.functions.times import (as_datetime, day_partition_on, day_partitions_from, ntz, on_day,
                                      since_midnight, text_or_invalid)
from sunfleet.operators.relational import assign_ids_after

WARNING_COLS = ["plant_no", "site_name", "msg", "created_at", "source_updated_at"]
RECIPIENT_COLS = ["user_id", "user_name", "line_token"]
LEDGER_COLS = ["id", "plant_no", "warn_id", "line_token", "user_id", "sent_at", "created_at"]
ENTRY_ORDER = ["plant_no", "_user_order"]

# Message templates, with the values in braces filled from each row.
ALERT_TEMPLATE = "通報-{msg}\n案場名稱：{site_name}\n最後更新時間：{source_updated_at}"
GENERIC_TEMPLATE = "異常通報\n案場名稱：{site_name}\n最後更新時間：{source_updated_at}"
DIGEST_TEMPLATE = "異常統計\n【 {plant_no} 】案場名稱：{site_name}\n發報次數：【 {warn_count} 】"
PUSH_TITLE = "異常通知"
PUSH_BODY_TEMPLATE = ("案場名稱: {site_name}, 訊息: 【 {msg} 】, 發報次數:【 {warn_count} 】, "
                      "更新時間: {source_updated_at}")


def _newest_first() -> Column:
    return F.struct(F.col("created_at"), F.col("id"))


def _warning_struct() -> Column:
    return F.struct(F.col("id").alias("warn_id"), *[F.col(c) for c in WARNING_COLS[1:]])


def newest_warning_per_plant(warn: DataFrame, with_count: bool = False,
                             extra_keys: tuple[Column, ...] = ()) -> DataFrame:
    """One row per plant (and extra keys): its newest warning, optionally with a count."""
    aggs = [F.max_by(_warning_struct(), _newest_first()).alias("_w")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("warn_count"))
    out = warn.groupBy("plant_no", *extra_keys).agg(*aggs)
    return out.select("plant_no", *[c for c in out.columns if c not in ("plant_no", "_w")], "_w.*")


def plants_alerted_on(ledger: DataFrame, day: dt.date | str) -> DataFrame:
    """Plant numbers that have a ledger row dated on the day."""
    rows = ledger.filter(day_partition_on(ledger, day) & on_day(F.col("created_at"), day))
    return rows.select("plant_no").distinct()


def plant_recipients(links: DataFrame, users: DataFrame) -> DataFrame:
    """Who hears about each linked plant.

    One row per distinct app user linked to the plant.  A plant with a link
    whose user is null or unknown also gets one row with null user columns;
    its ``linked_user_id`` is the lowest such non-null link id.
    """
    people = users.select(F.col("id").alias("_id"), "user_name", "line_token")
    # One aggregate rather than a union of known and unknown users: Spark may take such a union
    # for partitioned by plant, and then fails to join it to the plants.
    return (links.select("plant_no", "user_id").distinct()
            .join(people, F.col("user_id") == F.col("_id"), "left")
            .groupBy("plant_no", "_id", "user_name", "line_token").agg(F.min("user_id").alias("linked_user_id"))
            .select("plant_no", F.col("_id").alias("user_id"), "user_name", "line_token", "linked_user_id"))


def with_recipients(per_plant: DataFrame, links: DataFrame, users: DataFrame) -> DataFrame:
    """Pair one row per plant with each of its recipients; plants without any
    get one row with null recipient columns.

    Only links of these plants meet the users.  Written as an inner join plus an anti-join rather than a left join, so
    that Spark may split a plant with very many recipients across tasks.
    """
    recipients = plant_recipients(links.join(per_plant.select("plant_no"), "plant_no", "left_semi"), users)
    paired = per_plant.join(recipients, "plant_no")
    alone = per_plant.join(recipients.select("plant_no").distinct(), "plant_no", "left_anti")
    for field in recipients.schema.fields:
        if field.name != "plant_no":
            alone = alone.withColumn(field.name, F.lit(None).cast(field.dataType))
    return paired.unionByName(alone)


def pending_alerts(warn: DataFrame, ledger: DataFrame, links: DataFrame, users: DataFrame,
                   day: dt.date | str) -> DataFrame:
    """For the day, the newest warning of each plant not yet alerted, once per recipient.

    A warning counts from the day's midnight with no upper bound, so a
    future-dated one is pending too.  A plant is suppressed by any ledger
    row dated on the day, whoever received it.  Null plants are never
    suppressed and form one group.
    """
    fresh = warn.filter(day_partitions_from(warn, day) & since_midnight(F.col("created_at"), day))
    unsent = fresh.join(plants_alerted_on(ledger, day), "plant_no", "left_anti")
    newest = newest_warning_per_plant(unsent)
    joined = with_recipients(newest, links, users)
    return joined.select("warn_id", *WARNING_COLS, *RECIPIENT_COLS, "linked_user_id")


def unsent_warnings(warn: DataFrame, ledger: DataFrame, links: DataFrame, users: DataFrame,
                    day: dt.date | str) -> DataFrame:
    """Every pending warning paired with every subscription row, without de-duplication."""
    fresh = warn.filter(day_partitions_from(warn, day) & since_midnight(F.col("created_at"), day))
    unsent = fresh.join(plants_alerted_on(ledger, day), "plant_no", "left_anti")
    people = users.select(F.col("id").alias("user_id"), "user_name", "line_token")
    subs = links.select("plant_no", F.col("user_id").alias("_link_user"))
    joined = (unsent.join(subs, "plant_no", "left")
              .join(people, F.col("_link_user") == people["user_id"], "left"))
    return joined.select(F.col("id").alias("warn_id"), *WARNING_COLS, *RECIPIENT_COLS)


def daily_plant_summary(warn: DataFrame, day: dt.date | str) -> DataFrame:
    """Per plant, the day's warning count and newest warning.  Null plants are left out."""
    today = warn.filter(day_partition_on(warn, day) & on_day(F.col("created_at"), day)
                        & F.col("plant_no").isNotNull())
    out = newest_warning_per_plant(today, with_count=True)
    return out.select("plant_no", "warn_id", *WARNING_COLS[1:], "warn_count")


def daily_summary_history(warn: DataFrame) -> DataFrame:
    """For every calendar day with warnings, each plant's count and newest warning."""
    dated = (warn.filter(F.col("plant_no").isNotNull() & F.col("created_at").isNotNull())
                 .withColumn("day", F.to_date("created_at")))
    out = newest_warning_per_plant(dated, with_count=True, extra_keys=(F.col("day"),))
    return out.select("plant_no", "day", "warn_id", *WARNING_COLS[1:], "warn_count")


def daily_digest(warn: DataFrame, links: DataFrame, users: DataFrame,
                 day: dt.date | str) -> DataFrame:
    """The day's count and newest warning per plant, once per recipient.  Ignores the ledger."""
    summary = daily_plant_summary(warn, day)
    joined = with_recipients(summary, links, users)
    return joined.select("plant_no", "warn_id", *WARNING_COLS[1:], "warn_count", *RECIPIENT_COLS)


def device_tokens(users: DataFrame) -> DataFrame:
    """One row per entry of each user's JSON list of app device tokens.

    Parsed as VARIANT inside the JVM.  Text that is null, broken or not a
    JSON array yields no rows, and only that user's rows.  An entry that is
    not an object, lacks the key or holds a non-text value gives a null
    token.  Tokens are returned unchanged.
    """
    parsed = with_json(users, "app_token", "_doc").select(F.col("id").alias("user_id"), "_doc")
    arrays = parsed.filter(F.schema_of_variant("_doc").startswith("ARRAY"))
    entries = arrays.select("user_id", F.posexplode(F.col("_doc").cast("array<variant>"))
                            .alias("pos", "_entry"))
    token = F.try_variant_get("_entry", "$.firebase_token", "string")
    is_text = F.schema_of_variant(F.variant_get("_entry", "$.firebase_token", "variant")) == "STRING"
    return entries.select("user_id", F.col("pos").cast("int"),
                          F.when(is_text, token).alias("firebase_token"))


def push_candidates(warn: DataFrame, links: DataFrame, users: DataFrame,
                    day: dt.date | str) -> DataFrame:
    """Every (plant, recipient, device token) a push for the day could go to.

    A recipient without tokens gives one candidate with a null token; a
    plant without a matched user gives one candidate with a null user.
    """
    digest = daily_digest(warn, links, users, day).drop("line_token")
    tokens = device_tokens(users)
    joined = digest.join(tokens, "user_id", "left")
    return joined.select("plant_no", "warn_id", *WARNING_COLS[1:], "warn_count", "user_id",
                         "user_name", "pos", "firebase_token")


def push_targets(warn: DataFrame, links: DataFrame, users: DataFrame, day: dt.date | str,
                 all_devices: bool = False) -> DataFrame:
    """Per plant, the day's count and newest warning with one device token.

    The chosen candidate has a usable token if any does, then the lowest
    user id, then the smallest token by code point, a missing token last.
    ``all_devices=True`` returns every candidate instead.
    """
    candidates = push_candidates(warn, links, users, day)
    if all_devices:
        return candidates
    preference = F.struct(
        (~usable_token(F.col("firebase_token"))).alias("_unusable"),
        F.col("user_id").isNull().alias("_no_user"),
        F.col("user_id"),
        F.col("firebase_token").isNull().alias("_no_token"),
        F.col("firebase_token"),
    )
    keep = ["warn_id", *WARNING_COLS[1:], "warn_count", "user_id", "user_name", "firebase_token"]
    picked = candidates.groupBy("plant_no").agg(
        F.min_by(F.struct(*[F.col(c) for c in keep]), preference).alias("_c"))
    return picked.select("plant_no", "_c.*")


def _fill(template: str, values: dict[str, Column]) -> Column:
    """Render a template whose ``{name}`` fields are filled from columns."""
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        if head:
            parts.append(F.lit(head))
        parts.append(values[name])
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)


def _alert_values() -> dict[str, Column]:
    return {
        "msg": or_null_text(F.col("msg")),
        "site_name": or_null_text(F.col("site_name")),
        "plant_no": or_null_text(F.col("plant_no")),
        "source_updated_at": text_or_invalid(F.col("source_updated_at")),
    }


def render_alert_messages(pending: DataFrame, template: str = ALERT_TEMPLATE) -> DataFrame:
    """The alert text for each pending alert whose chat token is usable."""
    values = _alert_values()
    return (pending.filter(usable_token(F.col("line_token")))
            .select("plant_no", "warn_id", "user_id", "line_token", "created_at",
                    _fill(template, values).alias("message")))


def render_digest_messages(digest: DataFrame, template: str = DIGEST_TEMPLATE) -> DataFrame:
    """The end-of-day digest text for each recipient whose chat token is usable."""
    values = {
        "plant_no": or_null_text(F.col("plant_no")),
        "site_name": or_null_text(F.col("site_name")),
        "msg": or_null_text(F.col("msg")),
        "warn_count": or_null_text(F.col("warn_count")),
    }
    return (digest.filter(usable_token(F.col("line_token")))
            .select("plant_no", "user_id", "line_token", _fill(template, values).alias("message")))


def render_push_messages(targets: DataFrame, title: str = PUSH_TITLE,
                         body_template: str = PUSH_BODY_TEMPLATE) -> DataFrame:
    """The app push notification, with its JSON payload, for each usable chosen token."""
    values = {
        "site_name": or_null_text(F.col("site_name")),
        "msg": or_null_text(F.col("msg")),
        "warn_count": or_null_text(F.col("warn_count")),
        "source_updated_at": text_or_invalid(F.col("source_updated_at")),
    }
    rendered = (targets.filter(usable_token(F.col("firebase_token")))
                .select("plant_no", "user_id", "firebase_token", F.lit(title).alias("title"),
                        _fill(body_template, values).alias("body")))
    payload = F.to_json(F.struct(
        F.col("firebase_token").alias("token"),
        F.struct(F.col("title"), F.col("body")).alias("notification"),
        F.struct(F.struct(F.struct(F.lit("default").alias("sound")).alias("aps"))
                 .alias("payload")).alias("apns"),
    ))
    return rendered.withColumn("payload", payload)


def ledger_entries(delivered: DataFrame, sent_at: dt.datetime | str) -> DataFrame:
    """Ledger rows for delivered alerts, still without ids, which follow ``ENTRY_ORDER``.

    ``created_at`` is the warning's time, not the send time, so a plant stays
    suppressed for the day its warning is dated.
    """
    return delivered.select(
        "plant_no", "warn_id", "line_token",
        F.col("user_id").cast("string").alias("user_id"),
        ntz(as_datetime(sent_at)).alias("sent_at"),
        "created_at",
        F.col("user_id").cast("bigint").alias("_user_order"))


def ledger_rows(delivered: DataFrame, ledger: DataFrame,
                sent_at: dt.datetime | str) -> DataFrame:
    """New ledger rows for delivered alerts, numbered after the ledger's highest id."""
    numbered = assign_ids_after(ledger_entries(delivered, sent_at), ledger, ENTRY_ORDER)
    return numbered.select(*LEDGER_COLS)


def record_sent(ledger: DataFrame, delivered: DataFrame, sent_at: dt.datetime | str) -> DataFrame:
    """The next ledger: every existing row plus one row per delivered alert."""
    return ledger.select(*LEDGER_COLS).unionByName(ledger_rows(delivered, ledger, sent_at))


def new_links(user_id: int, plants: DataFrame, plant_col: str = "plant_no") -> DataFrame:
    """One subscription of the user for every listed plant, repeats included."""
    return plants.select(F.lit(user_id).cast("bigint").alias("user_id"), F.col(plant_col).alias("plant_no"))


def bulk_subscribe(links: DataFrame, user_id: int, plants: DataFrame,
                   plant_col: str = "plant_no") -> DataFrame:
    """Link one user to every listed plant, without any duplicate check."""
    return links.select("user_id", "plant_no").unionByName(new_links(user_id, plants, plant_col))


def _clock_seconds(text: str) -> int:
    h, m, sec = (int(x) for x in text.split(":"))
    return h * 3600 + m * 60 + sec


def alert_backfill(warn: DataFrame, first_poll: str = "08:00:00", last_poll: str = "17:55:00",
                   every_minutes: int = 5) -> DataFrame:
    """For each plant and day, the first polling slot that would alert and its warning.

    A warning's slot is its time rounded up to the polling grid, raised to
    the first poll of its day; slots after the last poll are dropped.  The
    kept warning is the newest one at or before that first slot.  All
    arithmetic is on wall-clock time of day, so no session time zone enters.
    """
    step = every_minutes * 60
    dated = (warn.filter(F.col("plant_no").isNotNull() & F.col("created_at").isNotNull())
                 .withColumn("day", F.to_date("created_at")))
    ts = F.col("created_at")
    micros_of_day = ((F.hour(ts) * 3600 + F.minute(ts) * 60).cast("bigint") * 1_000_000
                     + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("bigint"))
    step_micros = step * 1_000_000
    rounded_up = F.floor((micros_of_day + (step_micros - 1)) / step_micros) * step
    slot = F.greatest(rounded_up, F.lit(_clock_seconds(first_poll)))
    in_hours = dated.withColumn("_slot", slot).filter(F.col("_slot") <= _clock_seconds(last_poll))
    # A warning at or before the first slot has that slot as its own slot, since
    # rounding up is monotone and the first slot is the smallest; so the kept
    # warning is the newest among those with the smallest slot: one aggregate.
    kept = in_hours.groupBy("plant_no", "day").agg(F.max_by(
        F.struct(F.col("id").alias("warn_id"), "created_at", "msg", "_slot"),
        F.struct((-F.col("_slot")).alias("_earliest"), "created_at", "id")).alias("_w"))
    kept = kept.withColumn("first_slot", F.col("day").cast("timestamp_ntz")
                           + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.col("_w._slot")))
    return kept.select("plant_no", "day", "first_slot", "_w.warn_id", "_w.created_at", "_w.msg")


def alert_coverage(warn: DataFrame, ledger: DataFrame, links: DataFrame, users: DataFrame,
                   last_poll: str = "17:55:00") -> DataFrame:
    """For each plant and day with warnings, whether the ledger shows an alert, or why not.

    ``alerted`` when the ledger holds a row for the plant and day; else
    ``unreachable`` when no linked user has a usable chat token, ``too_late``
    when every warning came after the last poll, and otherwise ``missed``.
    Links and users count as they are now, for every day.
    """
    dated = F.to_date("created_at").alias("day")
    days = (warn.filter(F.col("plant_no").isNotNull() & F.col("created_at").isNotNull())
            .groupBy("plant_no", dated)
            .agg(F.count(F.lit(1)).alias("warn_count"), F.min("created_at").alias("_first")))
    sent = ledger.groupBy("plant_no", dated).agg(F.count(F.lit(1)).alias("ledger_rows"))
    usable = users.filter(usable_token(F.col("line_token"))).select(F.col("id").alias("user_id"))
    reached = (links.select("plant_no", "user_id").distinct().join(usable, "user_id", "left_semi")
               .groupBy("plant_no").agg(F.count(F.lit(1)).alias("reachable")))
    poll_end = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.lit(0), F.lit(0), F.lit(_clock_seconds(last_poll)))
    status = (F.when(F.col("ledger_rows") > 0, "alerted").when(F.col("reachable") == 0, "unreachable")
               .when(F.col("_first") > poll_end, "too_late").otherwise("missed"))
    return (days.join(sent, ["plant_no", "day"], "left").join(reached, "plant_no", "left")
            .fillna(0, ["ledger_rows", "reachable"])
            .select("plant_no", "day", "warn_count", "reachable", "ledger_rows", status.alias("status")))


def missed_recipients(ledger: DataFrame, links: DataFrame, users: DataFrame) -> DataFrame:
    """Subscribers with a usable chat token whom none of a plant's alerts of a day names.

    One successful send silences the plant for everybody that day.  The ledger
    holds user ids as text; what isn't an integer names nobody.  Links and users
    count as they are now, for every day.
    """
    dated = ledger.filter(F.col("plant_no").isNotNull()).select("plant_no", F.to_date("created_at").alias("day"), "sent_at", "user_id")
    days = dated.groupBy("plant_no", "day").agg(F.min("sent_at").alias("first_sent_at"))
    named = F.regexp_extract("user_id", r"\A *([+-]?[0-9]+) *\z", 1).try_cast("bigint")
    told = dated.select("plant_no", "day", named.alias("user_id")).filter(F.col("user_id").isNotNull())
    people = users.filter(usable_token(F.col("line_token"))).select(F.col("id").alias("user_id"), "user_name", "line_token")
    subscribed = links.select("plant_no", "user_id").distinct().join(people, "user_id")
    return (days.join(subscribed, "plant_no").join(told, ["plant_no", "day", "user_id"], "left_anti")
            .select("plant_no", "day", "user_id", "user_name", "line_token", "first_sent_at"))

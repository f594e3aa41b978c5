"""Parsing raw warning posts into sparse patches and a quarantine.

A post body is JSON text meant to be an array of objects with the keys
``id``, ``plantNo``, ``SiteName``, ``msg``, ``created_at`` and
``dreams_at``.  Bodies are parsed as VARIANT inside the JVM, so the JSON
type of every value is known: a plant number sent as a number is rejected,
and an explicit null is told apart from an absent key.

Rules, the first failing one winning:

* a body that is null, not JSON or not an array: ``bad_body`` (``[]`` gives
  nothing);
* an element that is not an object: ``not_object``;
* a key outside the six above, case included: ``unknown_key``;
* ``id`` neither an integer nor null, a text field neither text nor null,
  or a time neither null nor text ``yyyy-MM-dd HH:mm:ss``: ``bad_value``.

When an object repeats a key, its last value counts.  An integer id beyond
64 bits names no row.  Each element is judged alone.  Valid elements become patches ordered by
``(received_at, request_id, pos)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunfleet.functions.text import with_json
from sunfleet.operators.relational import spread

# Keys of a warning post and the columns they set.
POST_KEYS = {
    "id": "id",
    "plantNo": "plant_no",
    "SiteName": "site_name",
    "msg": "msg",
    "created_at": "created_at",
    "dreams_at": "source_updated_at",
}
TEXT_KEYS = ("plantNo", "SiteName", "msg")
TIME_KEYS = ("created_at", "dreams_at")
INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# Stands for an id that no row can have.
NO_ROW = -(1 << 63)
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

QUARANTINE_COLS = ["request_id", "pos", "reason", "element"]
PATCH_VALUE_COLS = ["id", "plant_no", "site_name", "msg", "created_at", "source_updated_at"]


def _value(m: Column, key: str) -> Column:
    return F.element_at(m, F.lit(key))


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _has(m: Column, key: str) -> Column:
    return F.map_contains_key(m, F.lit(key))


def _time_text(v: Column) -> Column:
    return F.variant_get(v, "$", "string")


def _value_ok(m: Column) -> Column:
    ok = F.lit(True)
    ok = ok & (~_has(m, "id") | _kind(_value(m, "id")).isin("VOID", *INTEGER_TYPES)
               | _kind(_value(m, "id")).rlike(r"^DECIMAL\([0-9]+,0\)$"))
    for key in TEXT_KEYS:
        ok = ok & (~_has(m, key) | _kind(_value(m, key)).isin("VOID", "STRING"))
    for key in TIME_KEYS:
        v = _value(m, key)
        good_text = ((_kind(v) == "STRING") & _time_text(v).rlike(TIME_PATTERN)
                     & _time_text(v).try_cast("timestamp_ntz").isNotNull())
        ok = ok & (~_has(m, key) | (_kind(v) == "VOID") | good_text)
    return F.coalesce(ok, F.lit(False))


def parse_posts(requests: DataFrame) -> DataFrame:
    """One row per body problem or element, with ``reason`` null for valid elements.

    Columns: request_id, received_at, pos, reason, element (JSON text of the
    element, or the body for a bad body) and ``_m`` (the element as a map of
    variants, for valid elements).
    """
    doc = with_json(spread(requests), "body", "_doc").select("request_id", "received_at", "body",
                          "_doc",
                          F.from_json("body", "array<string>").alias("_texts"))
    is_array = F.coalesce(_kind(F.col("_doc")).startswith("ARRAY"), F.lit(False))
    bad_bodies = doc.filter(~is_array).select(
        "request_id", "received_at", F.lit(None).cast("int").alias("pos"),
        F.lit("bad_body").alias("reason"), F.col("body").alias("element"),
        F.lit(None).cast("map<string,variant>").alias("_m"))
    elements = doc.filter(is_array).select(
        "request_id", "received_at", "_texts",
        F.posexplode(F.col("_doc").cast("array<variant>")).alias("pos", "_e"))
    is_object = _kind(F.col("_e")).startswith("OBJECT")
    as_map = F.when(is_object, F.col("_e").cast("map<string,variant>"))
    judged = elements.withColumn("_m", as_map)
    allowed = list(POST_KEYS)
    unknown = F.exists(F.map_keys(F.col("_m")), lambda k: ~k.isin(*allowed))
    reason = (F.when(~is_object, "not_object")
               .when(unknown, "unknown_key")
               .when(~_value_ok(F.col("_m")), "bad_value"))
    checked = judged.select(
        "request_id", "received_at", F.col("pos").cast("int"), reason.alias("reason"),
        F.coalesce(F.get(F.col("_texts"), F.col("pos")), F.to_json(F.col("_e"))).alias("element"),
        "_m")
    return bad_bodies.unionByName(checked)


def quarantine(parsed: DataFrame) -> DataFrame:
    """The rejected bodies and elements with their reasons."""
    return parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLS)


def patches(parsed: DataFrame) -> DataFrame:
    """Valid elements as sparse patches.

    Columns: request_id, received_at, pos, the target columns and
    ``set_cols``, the target columns the element supplies.  Times are
    local wall-clock text parsed to ``timestamp_ntz``.
    """
    valid = parsed.filter(F.col("reason").isNull())
    m = F.col("_m")
    # An id too large for the column is kept apart from null, which would insert a row.
    given = F.when(_kind(_value(m, "id")) != "VOID",
                   F.coalesce(F.try_variant_get(_value(m, "id"), "$", "bigint"), F.lit(NO_ROW)))
    values = [given.alias("id")]
    for key in ("plantNo", "SiteName", "msg"):
        values.append(F.variant_get(_value(m, key), "$", "string").alias(POST_KEYS[key]))
    for key in TIME_KEYS:
        values.append(_time_text(_value(m, key)).try_cast("timestamp_ntz").alias(POST_KEYS[key]))
    mapping = F.create_map(*[x for k, c in POST_KEYS.items() for x in (F.lit(k), F.lit(c))])
    set_cols = F.transform(F.map_keys(m), lambda k: F.element_at(mapping, k))
    return valid.select("request_id", "received_at", "pos", *values,
                        F.array_sort(set_cols).alias("set_cols"))

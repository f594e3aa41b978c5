"""Declared schemas of the stored tables.

Business times are ``timestamp_ntz`` wall-clock values in the business zone,
except ``files.uploaded_at``, which is UTC.  Plant numbers are text: their
leading zeros matter.
"""

from __future__ import annotations

from pyspark.sql import types as T

WARN = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("plant_no", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("msg", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("source_updated_at", T.TimestampNTZType()),
])

WARN_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

NOTIFICATION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("plant_no", T.StringType()),
    T.StructField("warn_id", T.LongType()),
    T.StructField("line_token", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

LINK_SITE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("plant_no", T.StringType()),
])

APP_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("line_token", T.StringType()),
    T.StructField("app_token", T.StringType()),
])

COMPANY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

LOCATION = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("city_name", T.StringType()),
    T.StructField("area_name", T.StringType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("distinguish", T.StringType()),
])

SITES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("investment_company_id", T.LongType()),
    T.StructField("om_company_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("report_total_device", T.IntegerType()),
    T.StructField("bulk_sale_default_rate", T.DecimalType(10, 4)),
])

USERS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("username", T.StringType()),
    T.StructField("group_id", T.IntegerType()),
])

USER_SITE_ACCESS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("site_id", T.LongType()),
])

COMPANY_USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
])

FILES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("filename", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("type", T.StringType()),
])

WEB_USER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("username", T.StringType()),
])

LOGINS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("email", T.StringType()),
    T.StructField("login_at", T.TimestampNTZType()),
])

# Tables without a stored source here; callers build them, for example from
# an equipment inventory.
NODES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("gateway_sn", T.StringType()),
    T.StructField("node_sn", T.StringType()),
    T.StructField("rs485_port", T.IntegerType()),
])

DEVICES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("node_id", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("installed_capacity", T.DecimalType(12, 2)),
    T.StructField("slave_address", T.IntegerType()),
])

BRANDS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("device_type_id", T.IntegerType()),
])

CONTRACTS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("site_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("salesperson_id", T.LongType()),
    T.StructField("contract_number", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("capacity", T.DecimalType(12, 2)),
    T.StructField("status_id", T.LongType()),
])

OUTBOX = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("channel", T.StringType()),
    T.StructField("recipient", T.StringType()),
    T.StructField("plant_no", T.StringType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("message", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("message_key", T.StringType()),
])

STORED = {
    "warn": WARN,
    "warn_requests": WARN_REQUESTS,
    "notification": NOTIFICATION,
    "link_site": LINK_SITE,
    "app_user": APP_USER,
    "company": COMPANY,
    "location": LOCATION,
    "sites": SITES,
    "users": USERS,
    "user_site_access": USER_SITE_ACCESS,
    "company_users": COMPANY_USERS,
    "files": FILES,
    "web_user": WEB_USER,
    "logins": LOGINS,
}

# Partition columns a stored table may carry: the local calendar day of
# ``created_at``.  Day-bounded queries filter on it, so only the partitions
# of the days they need are read.
PARTITION_COLUMNS = {
    "warn": T.StructType([T.StructField("day", T.DateType())]),
    "notification": T.StructType([T.StructField("day", T.DateType())]),
}


def with_day(schema: T.StructType) -> T.StructType:
    """A copy of ``schema`` with the ``day`` partition column appended."""
    return T.StructType(list(schema.fields) + [T.StructField("day", T.DateType())])

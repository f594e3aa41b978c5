"""Plant equipment and contracts: telemetry topics, inverters, trees and expiry.

Equipment forms a fixed-depth tree: site -> node -> device -> MPPT -> SSC.
Each level is one equi-join, for every site at once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sunfleet.functions.text import or_null_text
from sunfleet.functions.times import as_date

INVERTER = 1


def node_topics(nodes: DataFrame) -> DataFrame:
    """The telemetry topic of every node: ``G/{gateway}/N/{node}PT{port}/Val``."""
    topic = F.concat(F.lit("G/"), or_null_text(F.col("gateway_sn")), F.lit("/N/"),
                     or_null_text(F.col("node_sn")), F.lit("PT"), or_null_text(F.col("rs485_port")),
                     F.lit("/Val"))
    return nodes.select(F.col("id").alias("node_id"), "site_id", topic.alias("topic"))


def site_inverters(nodes: DataFrame, devices: DataFrame, brands: DataFrame,
                   device_type: int = INVERTER) -> DataFrame:
    """Every inverter with its node, site, capacity and bus address; nothing is totalled."""
    kinds = brands.select(F.col("id").alias("brand_id"), "device_type_id").filter(
        F.col("device_type_id") == device_type)
    n = nodes.select(F.col("id").alias("node_id"), "site_id")
    return (devices.join(kinds, "brand_id").join(n, "node_id")
            .select(F.col("id").alias("device_id"), "node_id", "site_id", "installed_capacity",
                    "slave_address", "device_type_id"))


def _nested(children: DataFrame, parent_key: str, fields: list[Column], name: str) -> DataFrame:
    """Children gathered per parent into an array sorted by child id."""
    return children.groupBy(parent_key).agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def device_tree(nodes: DataFrame, devices: DataFrame, mppts: DataFrame, ssc: DataFrame,
                gateways: DataFrame) -> DataFrame:
    """The equipment tree, one row per device with its node and its MPPTs nested.

    ``gateway_sn`` is the site's gateway: that of the site's lowest-id node,
    when that gateway is registered.  A device without MPPTs has
    ``mppt = []``; an MPPT without SSC rows has ``ssc`` null; a node without
    devices gives one row with null device columns.  Only a device's MPPTs
    and an MPPT's SSC rows are gathered into arrays, so no node's or site's
    whole equipment is collected into one row or one task.
    """
    ssc_per_mppt = _nested(ssc, "mppt_id", [F.col("id")], "ssc")
    mppt = (mppts.join(ssc_per_mppt, mppts["id"] == ssc_per_mppt["mppt_id"], "left")
            .select(mppts["id"], "device_id", "ssc"))
    mppt_per_device = _nested(mppt, "device_id", [F.col("id"), F.col("ssc")], "mppt")
    no_mppt = F.array().cast(mppt_per_device.schema["mppt"].dataType)
    dev = (devices.join(mppt_per_device, devices["id"] == mppt_per_device["device_id"], "left")
           .select(devices["id"].alias("device_id"), "node_id", "brand_id", "installed_capacity",
                   "slave_address", F.coalesce("mppt", no_mppt).alias("mppt")))
    site_gateway = (nodes.groupBy("site_id").agg(F.min_by("gateway_sn", "id").alias("_first_gateway"))
                    .join(gateways.select(F.col("gateway_sn").alias("_first_gateway")).distinct()
                          .withColumn("_known", F.lit(True)), "_first_gateway", "left")
                    .select("site_id", F.when(F.col("_known"), F.col("_first_gateway")).alias("gateway_sn")))
    node = nodes.select("site_id", F.col("id").alias("node_id"), "node_sn", "rs485_port")
    return (node.join(dev, "node_id", "left").join(site_gateway, "site_id", "left")
            .select("site_id", "gateway_sn", "node_id", "node_sn", "rs485_port", "device_id",
                    "brand_id", "installed_capacity", "slave_address", "mppt"))


def contract_expiry(sites: DataFrame, contracts: DataFrame, statuses: DataFrame,
                    day: dt.date | str) -> DataFrame:
    """Per site, whether its contract has expired by the day, with the notice.

    A site's contract is its lowest-id contract whose status exists.  It has
    expired when it ends on the day or earlier; an open end date is active.
    """
    valid = contracts.join(statuses.select(F.col("id").alias("status_id")), "status_id", "left_semi")
    first = valid.groupBy("site_id").agg(
        F.min_by(F.struct(F.col("id").alias("contract_id"), "contract_number", "end_date"),
                 F.col("id")).alias("_c"))
    joined = sites.select(F.col("id").alias("site_id")).join(first, "site_id", "left")
    end = F.col("_c.end_date")
    status = (F.when(F.col("_c").isNull(), "no_contract")
               .when(end <= F.lit(as_date(day)), "expired")
               .otherwise("active"))
    message = F.when(status == "expired", F.concat(
        F.lit("雲端合約編號:"), or_null_text(F.col("_c.contract_number")), F.lit("，於 "),
        F.date_format(end, "yyyy-MM-dd"), F.lit(" 到期")))
    return joined.select("site_id", F.col("_c.contract_id").alias("contract_id"),
                         F.col("_c.contract_number").alias("contract_number"),
                         end.alias("end_date"), status.alias("status"), message.alias("message"))

"""Spark jobs for operating a fleet of solar plants.

The package turns warning posts into de-duplicated alerts, daily digests and
an outbox of messages; works out which sites each user may see and search;
lists plant equipment and flags expired contracts; keeps a catalog of
reports; and applies keyed upserts, appends and deletes to stored tables.

Every operator is a function from DataFrames to a DataFrame, so it answers
for the whole fleet in one Spark job.  Single-user or single-site questions
are a filter on the result.
"""

from sunfleet.session import BUSINESS_ZONE, build_session

__all__ = ["BUSINESS_ZONE", "build_session"]

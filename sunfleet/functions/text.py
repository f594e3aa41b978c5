"""Text helpers for rendering messages and matching search arguments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def or_null_text(c: Column) -> Column:
    """A missing value renders as the text ``null``, as the messages always have."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def usable_token(token: Column) -> Column:
    """A delivery token is usable when present and non-empty; blanks count."""
    return token.isNotNull() & (F.length(token) > 0)


def like_contains(arg: str) -> str:
    """A LIKE pattern for "contains ``arg``".

    ``%`` and ``_`` in the argument keep their wildcard meaning, while a
    backslash is a literal character, so it is escaped for Spark's default
    escape character.
    """
    return "%" + arg.replace("\\", "\\\\") + "%"


def contains(c: Column, arg: str) -> Column:
    """Case-sensitive containment with wildcards; null values never match."""
    return c.like(like_contains(arg))


def message_digest(*parts: Column) -> Column:
    """A deterministic key for a message: SHA-256 over its length-prefixed parts,
    so that no two different part lists share an encoding."""
    pieces = []
    for p in parts:
        text = p.cast("string")
        pieces.append(F.coalesce(F.length(text).cast("string"), F.lit("-1")))
        pieces.append(F.lit(":"))
        pieces.append(F.coalesce(text, F.lit("")))
        pieces.append(F.lit("|"))
    return F.sha2(F.concat(*pieces), 256)


def with_json(df: DataFrame, column: str, into: str) -> DataFrame:
    """Add the JSON text of ``column`` as VARIANT, null if it is broken.

    Of a key repeated in one object the last value counts.  Spark reads that
    choice from the session, also when it plans the query later, so the
    session keeps it.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(into, F.try_parse_json(column))

"""Filtering of captured URLs by dated block lists, as the lists stood when each page was fetched.

A list is a log of dated entries: at some time a host is added to a list or
removed from it. Successive entries of one list and host become validity
intervals. A capture is blocked when an interval of its host, or of a domain
above it, covers the fetch time.

Intervals are cut at period borders, and captures are joined by host and
period. So a host with a large share of all captures, or with a long history,
spreads over its periods, and each capture meets a few intervals only. Of
entries with the same list, host and time the removal counts. Captures
without a host or fetch time are never blocked; entries that lack a host,
list or time are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.plans.checkpoints import write_intermediate


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and final dot; null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and every domain above it: a.b.c gives a.b.c, b.c and c."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``host``, ``valid_from``, ``valid_to`` (exclusive; null while still valid).

    ``entries`` has ``list``, ``host``, ``at`` (timestamp) and ``listed`` (true when added).
    """
    one = entries.select("list", F.lower("host").alias("host"), "at", "listed").dropna() \
        .groupBy("list", "host", "at").agg(F.min("listed").alias("listed"))
    history = Window.partitionBy("list", "host").orderBy("at")
    # Only changes matter: an entry that repeats the state before it ends nothing.
    changes = one.withColumn("was", F.lag("listed", 1, False).over(history)).filter("listed != was")
    return changes.withColumn("valid_to", F.lead("at").over(history)).filter("listed") \
        .select("list", "host", F.col("at").alias("valid_from"), "valid_to")


def blocked_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                     time_col: str = "fetched_at", period_days: int = 30) -> DataFrame:
    """One row per capture: ``id_col``, ``url_col``, ``time_col``, ``blocked`` and ``lists``, the lists that block it."""
    def period(time: Column) -> Column:
        return F.floor(F.unix_timestamp(time) / (period_days * 86400))

    seen = captures.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                           F.col(url_col).alias("url"), F.col(time_col).cast("timestamp").alias("time"))
    seen = write_intermediate(seen, "captures")
    last = seen.agg(F.max("time")).first()[0]
    valid = write_intermediate(
        intervals(entries).filter(F.col("valid_from") <= F.lit(last)).withColumn(
            "period", F.explode(F.sequence(period(F.col("valid_from")),
                                           period(F.least(F.coalesce("valid_to", F.lit(last)), F.lit(last)))))),
        "intervals")
    asked = seen.filter("time is not null").select("row", "time", period(F.col("time")).alias("period"),
                                                   F.explode(domains_of(host_of(F.col("url")))).alias("host"))
    hits = asked.join(valid, ["host", "period"]).filter(
        "time >= valid_from and (valid_to is null or time < valid_to)")
    lists = hits.groupBy("row").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    return seen.join(lists, "row", "left").select(
        F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("time").alias(time_col),
        F.col("lists").isNotNull().alias("blocked"), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))

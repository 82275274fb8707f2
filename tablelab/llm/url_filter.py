"""Filtering of crawled pages by dated block lists.

Entries of a list come and go, so each becomes the interval in which it was active, and a
capture is judged by the entries that were active when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS = 365


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user, port or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+?)\.?(?:[:/?#]|$)", 1)
    return F.when(host != "", host)


def domains_of(host: Column) -> Column:
    """The host and each domain above it: a.b.org gives a.b.org, b.org and org."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(list, domain, since, until) in which entries were active; until is null for those still listed.

    ``entries`` has list, domain, action ("add" or "remove") and dated. Of two actions at the same
    time on the same domain, the removal counts. Rows with a null are ignored.
    """
    known = (entries.select("list", F.lower(F.trim("domain")).alias("domain"), "action", F.col("dated").cast("timestamp").alias("since"))
             .where("list is not null and domain is not null and since is not null and action in ('add', 'remove')")
             .groupBy("list", "domain", "since").agg(F.max("action").alias("action")))
    following = Window.partitionBy("list", "domain").orderBy("since")
    return known.withColumn("until", F.lead("since").over(following)).where("action = 'add'").drop("action")


def active_entries(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Each capture with the lists that had its host, or a domain above it, when it was fetched.

    ``captures`` has page_id, url and fetched_at; ``entries`` is as ``validity_intervals`` takes it;
    other columns are ignored. Returns page_id, url, fetched_at, lists (sorted, without repeats) and
    blocked. An entry counts from the moment it is added until just before it is removed, or for good.
    Captures without a host or time match nothing. Intervals and captures meet by domain
    and period, so that a long history of one domain isn't compared with all its captures.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    period = F.floor(F.unix_date(F.col("fetched_at").cast("date")) / PERIOD_DAYS)
    asked = (captures.select("page_id", F.col("fetched_at").cast("timestamp").alias("at"), period.alias("period"),
                             F.explode(domains_of(host_of(F.col("url")))).alias("domain"))
             .where("at is not null"))
    latest = captures.agg(F.max(F.col("fetched_at").cast("timestamp"))).scalar()
    newest = F.greatest(F.coalesce("until", latest), "since")
    periods = F.sequence(*(F.floor(F.unix_date(x.cast("date")) / PERIOD_DAYS) for x in (F.col("since"), newest)))
    intervals = validity_intervals(entries).withColumn("period", F.explode(periods))
    found = (asked.join(intervals, ["domain", "period"]).where("since <= at and (until is null or at < until)")
             .groupBy("page_id", "at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
             .withColumnsRenamed({"page_id": "__page", "at": "__at"}))
    same = (F.col("page_id") == F.col("__page")) & (F.col("fetched_at").cast("timestamp") == F.col("__at"))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return captures.join(found, same, "left").select("page_id", "url", "fetched_at", lists.alias("lists"),
                                                     (F.size(lists) > 0).alias("blocked"))

"""Judge captured URLs by the domain lists that were in force when they were fetched.

Every list is a log of dated entries that add or remove a domain. Successive
entries of a domain become validity intervals, and each capture is joined to
the intervals of its host and parent domains that hold its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and closing dot; null if it has none."""
    host = F.lower(F.regexp_extract(url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1))
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def parent_domains(host: Column) -> Column:
    """The host and all domains above it, the most specific first."""
    labels = F.split(host, r"\.")
    last = F.size(labels)
    return F.transform(F.sequence(F.lit(1), last), lambda i: F.array_join(F.slice(labels, i, last), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each domain was on each list: ``list_name``, ``domain``, ``valid_from``, ``valid_until``.

    ``entries`` has ``list_name``, ``domain``, ``dated`` and ``listed``. An
    entry holds from its date until the next one for the same domain;
    ``valid_until`` is null for the last. If a domain is both added and removed
    at one time, it counts as added. Entries with a null date or domain are
    void; a null ``listed`` counts as removal.
    """
    state = (
        entries.where("dated is not null and domain is not null")
        .groupBy("list_name", F.lower("domain").alias("domain"), "dated")
        .agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed"))
    )
    after = Window.partitionBy("list_name", "domain").orderBy("dated")
    spans = state.withColumn("valid_until", F.lead("dated").over(after)).where("listed")
    return spans.select("list_name", "domain", F.col("dated").alias("valid_from"), "valid_until")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Whether each of ``captures(page_id, url, fetched_at)`` was on a list when it was fetched.

    Returns ``page_id``, ``host``, ``blocked``, and the most specific domain
    that was listed with its list (the first by name on a tie) and the date
    since when. A capture without a host or a fetch time matches nothing and
    isn't blocked. Rows that repeat a ``page_id`` are judged one by one; empty
    tables are allowed on both sides; other columns are left out.

    Each distinct host and time is judged once, before captures are joined to
    the verdicts, so a host with very many captures costs no more than others.
    """
    visits = captures.select("page_id", url_host(F.col("url")).alias("host"), "fetched_at")
    asked = visits.where("host is not null and fetched_at is not null").select("host", "fetched_at").distinct()
    levels = asked.select("host", "fetched_at", F.posexplode(parent_domains(F.col("host"))).alias("level", "domain"))
    spans = validity_intervals(entries)
    active = (F.col("valid_from") <= F.col("fetched_at")) & (
        F.col("valid_until").isNull() | (F.col("fetched_at") < F.col("valid_until"))
    )
    best = F.min(F.struct("level", "list_name", "domain", "valid_from"))
    verdicts = levels.join(spans, "domain").where(active).groupBy("host", "fetched_at").agg(best.alias("match"))
    return visits.join(verdicts, ["host", "fetched_at"], "left").select(
        "page_id",
        "host",
        F.col("match").isNotNull().alias("blocked"),
        F.col("match.domain").alias("matched_domain"),
        F.col("match.list_name").alias("list_name"),
        F.col("match.valid_from").alias("listed_since"),
    )

"""Filters captures by dated URL lists, as they stood when each page was fetched.

A list's entries are added and removed over time.  Each addition becomes a validity interval that ends with
the pattern's next event.  A capture is looked up under the host, its parent domains and the folders of its
path, and meets the intervals that contain its fetch time.  An entry counts from its own moment on, and no
longer at the moment of its removal.

Patterns are domains (``example.com``, with all subdomains) or folders (``example.com/blog/``), in lower case.
Events without a list, pattern, time or known kind are ignored, and repeated ones count once; of an addition
and a removal at one moment the removal wins.  A capture without a readable URL or a time is never listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(events: DataFrame) -> DataFrame:
    """``events`` (list_name, pattern, event ``add`` or ``remove``, at) as intervals: valid_from and
    valid_to, which is null while an entry stands."""
    moments = (events.where("list_name is not null and pattern is not null and at is not null "
                            "and event in ('add', 'remove')")
               .groupBy("list_name", F.lower("pattern").alias("pattern"), "at").agg(F.max("event").alias("event")))
    order = Window.partitionBy("list_name", "pattern").orderBy("at")
    return (moments.withColumn("valid_to", F.lead("at").over(order)).where("event = 'add'")
            .select("list_name", "pattern", F.col("at").alias("valid_from"), "valid_to"))


def lookup_patterns(url: Column) -> Column:
    """All patterns that could list a URL: its host, parent domains, and the folders of its path."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.size(labels) - 1, F.lit(1))),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(url, r"^[^:]+://[^/?#]*(/[^?#]*/)", 1)
    folders = F.split(F.lower(path), "/")
    prefixes = F.when(path != "", F.transform(
        F.sequence(F.lit(1), F.size(folders) - 1),
        lambda i: F.concat(host, F.array_join(F.slice(folders, 1, i), "/"), F.lit("/")))).otherwise(F.array())
    return F.when(host != "", F.array_distinct(F.concat(domains, prefixes))).otherwise(F.array())


def filter_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Evaluate ``captures`` (capture_id, url, fetched_at) against the lists at their fetch time.

    Returns a row per capture: its three columns, ``lists`` (names, sorted), ``patterns`` (sorted) and
    ``blocked``.  Repeated captures count once.
    """
    columns = ["capture_id", "url", "fetched_at"]
    captures = captures.select(*columns).distinct()
    intervals = validity_intervals(events).alias("i")
    looked_up = captures.select(*columns, F.explode(lookup_patterns(F.col("url"))).alias("pattern")).alias("c")
    matches = (looked_up.join(intervals, (F.col("c.pattern") == F.col("i.pattern"))
                              & (F.col("fetched_at") >= F.col("valid_from"))
                              & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
               .groupBy(*columns).agg(F.sort_array(F.collect_set("list_name")).alias("lists"),
                                      F.sort_array(F.collect_set("i.pattern")).alias("patterns")).alias("m"))
    same = [F.col(f"k.{c}").eqNullSafe(F.col(f"m.{c}")) for c in columns]
    none = F.array().cast("array<string>")
    return (captures.alias("k").join(matches, same, "left")
            .select(*[F.col(f"k.{c}") for c in columns], F.coalesce("lists", none).alias("lists"),
                    F.coalesce("patterns", none).alias("patterns"), F.col("lists").isNotNull().alias("blocked")))

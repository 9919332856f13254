"""Filtering of web captures with URL lists that change over time.

A list's dated changes become validity intervals. Each capture is held against the entries that
were active when it was fetched: an as-of join on the parts of its URL that an entry can name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def entry_intervals(changes: DataFrame) -> DataFrame:
    """(entry, since, until) from ``changes`` (entry, listed, changed_at); ``until`` is null while listed.

    ``listed`` says whether the change adds or removes the entry. Of changes at one instant an
    addition counts. Changes that repeat the state before, and changes with a null, are passed over.
    """
    clean = changes.where(F.col("entry").isNotNull() & F.col("listed").isNotNull() & F.col("changed_at").isNotNull())
    clean = clean.groupBy(F.lower(F.trim("entry")).alias("entry"), "changed_at").agg(F.max("listed").alias("listed"))
    by_time = Window.partitionBy("entry").orderBy("changed_at")
    turns = clean.withColumn("before", F.lag("listed", 1, False).over(by_time)).where(F.col("listed") != F.col("before"))
    spans = turns.withColumn("until", F.lead("changed_at").over(by_time))
    return spans.where("listed").select("entry", F.col("changed_at").alias("since"), "until")


def url_names(url: Column) -> Column:
    """What an entry can name: the host, its parent domains, and the host with each leading part of the path."""
    address = F.regexp_replace(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://", "")
    address = F.regexp_replace(address, r"[?#].*$", "")
    host = F.regexp_replace(F.regexp_extract(address, r"^(?:[^/@]*@)?([^/:]*)", 1), r"\.$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    steps = F.filter(F.split(F.regexp_extract(address, r"^[^/]*/(.*)$", 1), "/"), lambda s: s != "")
    paths = F.transform(steps, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def listed_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, listed, entry, since) for each capture.

    ``entry`` is the longest entry active at ``fetched_at`` that names the URL, its host or a
    parent domain; the interval includes its start and not its end. A null or malformed URL and a
    null time match nothing and come back as not listed. Repeated captures come back once.
    """
    keys = ["page_id", "url", "fetched_at"]
    named = captures.select(*keys, F.explode_outer(url_names(F.col("url"))).alias("name"))
    spans = entry_intervals(changes)
    active = (named["name"] == spans["entry"]) & (F.col("fetched_at") >= F.col("since")) & (
        F.col("until").isNull() | (F.col("fetched_at") < F.col("until"))
    )
    found = named.join(spans, active, "left").groupBy(*keys).agg(
        F.max(F.when(F.col("entry").isNotNull(), F.struct(F.length("entry").alias("n"), "entry", "since"))).alias("match")
    )
    return found.select(*keys, F.col("match").isNotNull().alias("listed"), "match.entry", "match.since")

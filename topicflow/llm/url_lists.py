"""URL filters with dated lists: each capture is judged by the entries that were
active when it was fetched.

List changes (an entry added or removed at some time) become validity
intervals, and captures join the intervals that hold at their fetch time.
An entry is a host, which covers its subdomains (``example.com``), or a host
and a folder of its paths (``example.com/ads/``).
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.columns import free_name
from topicflow.session import stage

_URL = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)[^/?#]*([^?#]*)"


def host_of(url: str) -> Column:
    """Host of a URL in lower case; empty for what is not a URL, null for null."""
    return F.lower(F.regexp_extract(F.col(url), _URL, 1))


def entries_of(url: str) -> Column:
    """Every entry that would cover the URL: its host, the domains above it,
    and the folders of its path."""
    host, path = host_of(url), F.regexp_extract(F.col(url), _URL, 2)
    labels, folders = F.split(host, r"\."), F.split(path, "/")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    # the part after the last slash is a page, not a folder
    under = F.transform(F.sequence(F.lit(1), F.greatest(F.size(folders) - 1, F.lit(1))),
                        lambda i: F.concat(host, F.array_join(F.slice(folders, 1, i), "/"), F.lit("/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, under)))


def intervals(changes: DataFrame) -> DataFrame:
    """(list, entry, since, until) from ``changes`` (list, entry, listed, at).

    Hosts are the same in upper and lower case, folders are not.
    ``listed`` is true where the entry was added, false where it was removed.
    A null ``until`` means still active. Of changes at the same time, an
    addition counts last. Changes with a null are left out; repeats don't matter.
    """
    entry = F.concat(F.lower(F.regexp_extract("entry", "^[^/]*", 0)), F.regexp_replace("entry", "^[^/]*", ""))
    changes = changes.select("list", entry.alias("entry"), "listed", "at").dropna().distinct()
    state = changes.groupBy("list", "entry", "at").agg(F.max("listed").alias("listed"))
    until = F.lead("at").over(Window.partitionBy("list", "entry").orderBy("at"))
    return state.withColumn("until", until).where("listed").select("list", "entry", F.col("at").alias("since"), "until")


def with_list_hits(captures: DataFrame, changes: DataFrame, key: str, url: str = "url", fetched: str = "fetched_at",
                   out: str = "hits") -> DataFrame:
    """``captures`` with a struct column ``out``: n_entries, first_list, first_entry.

    These tell how many entries covered the URL when it was fetched, and the
    first by name; 0 and null where none did, as for null URLs or times. Rows
    that repeat a key get the hits of all of them. A column named ``out`` is
    replaced.
    """
    asked = (captures.select(F.col(key).alias("key"), F.col(fetched).alias("fetched"), F.explode(entries_of(url)).alias("entry")))
    active = stage(intervals(changes), "intervals")
    found = (asked.join(active, "entry").where("fetched >= since and (until is null or fetched < until)")
             .groupBy("key").agg(F.countDistinct("list", "entry").alias("n_entries"), F.min(F.struct("list", "entry")).alias("first")))
    hit, name = free_name(captures, "hit"), free_name(captures, "hit_key")
    found = found.select(F.col("key").alias(name), F.struct("n_entries", "first").alias(hit))
    result = F.struct(F.coalesce(F.col(f"{hit}.n_entries"), F.lit(0)).cast("long").alias("n_entries"),
                      F.col(f"{hit}.first.list").alias("first_list"), F.col(f"{hit}.first.entry").alias("first_entry"))
    return (captures.drop(out).join(found, F.col(key) == F.col(name), "left")
            .select(*(F.col(c) for c in captures.columns if c.lower() != out.lower()), result.alias(out)))

"""Web captures judged by the URL lists that were in force when they were fetched.

Lists change over time: an entry is added, removed, added again.  Its dated changes become
validity intervals, and every capture is joined with the intervals of its host, the host's parent
domains and every beginning of its path that contain the time of the fetch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _name(url: Column) -> Column:
    """A URL or list entry in lower case without scheme, user, port, fragment and closing slashes."""
    host = F.regexp_replace(F.lower(url), r"^(?:[a-z][a-z0-9+.\-]*://)?(?:[^/?#@]*@)?([^/?#:]+)(?::[0-9]*)?", "$1")
    return F.regexp_replace(F.substring_index(host, "#", 1), r"(?<!/)/+$", "")


def intervals(changes: DataFrame) -> DataFrame:
    """(list_name, entry, valid_from, valid_to) from dated changes (list_name, entry, action, dated).

    ``entry`` is a domain, which covers its subdomains, a host and the first parts of a
    path (``host/part/part``), which cover all below them, or a whole URL.  An ``add`` holds until the entry's next change; ``valid_to`` is null while
    it is in force.  Of changes at one time the removal counts.  Incomplete changes are ignored.
    """
    known = changes.where("list_name is not null and entry is not null and dated is not null and action in ('add', 'remove')")
    known = known.select("list_name", _name(F.col("entry")).alias("entry"), "action", F.col("dated").alias("valid_from")).distinct()
    after = F.lead("valid_from").over(Window.partitionBy("list_name", "entry").orderBy("valid_from", "action"))
    held = known.withColumn("valid_to", after).where("action = 'add' and (valid_to is null or valid_to > valid_from)")
    return held.select("list_name", "entry", "valid_from", "valid_to")


def keys_of(url: Column) -> Column:
    """What can be listed about a URL: its host, every parent domain, every beginning of its path, and all of it."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    parts = F.split(F.substring_index(_name(url), "?", 1), "/")
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda k: F.array_join(F.slice(parts, 1, k), "/"))
    keys = F.array_distinct(F.concat(domains, paths, F.array(_name(url))))
    return F.when(host != "", keys).otherwise(F.array(F.lit(None).cast("string")))


def judge(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """(page_id, url, fetched_at, lists, blocked) for every distinct capture (page_id, url, fetched_at).

    ``lists`` names the lists in force against the capture, sorted.  A capture without a readable
    URL or a time is on no list.  Both sides are dealt by key; a host with very many captures is
    split by adaptive execution, as each of its rows meets only the few intervals of its keys.
    """
    own = ["page_id", "url", "fetched_at"]
    asked = captures.select(*own).distinct().select(*own, F.explode_outer(keys_of(F.col("url"))).alias("key"))
    held = intervals(changes)
    in_force = (
        (asked["key"] == held["entry"])
        & (asked["fetched_at"] >= held["valid_from"])
        & (held["valid_to"].isNull() | (asked["fetched_at"] < held["valid_to"]))
    )
    found = asked.join(held, in_force, "left").groupBy(*own).agg(F.array_sort(F.collect_set("list_name")).alias("lists"))
    return found.withColumn("blocked", F.size("lists") > 0)

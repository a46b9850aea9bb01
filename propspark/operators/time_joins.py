"""Joins on time: the version in force at a moment, and what happens within a stretch of time.

Neither compares every row of a key with every other.  Versions are joined by day, and events are
counted with running sums, which are split by day, so a key with very many rows is shared by tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propspark.functions.stats import prefix_sums
from propspark.session import stored


def in_force(rows: DataFrame, versions: DataFrame, at: str, since: str) -> DataFrame:
    """``rows`` with the columns of the latest version whose ``since`` is not after ``at``; null before the first.

    ``versions`` has one row for each moment ``since`` and no column of ``rows``.  Each version is
    repeated for every day on which it is in force while ``rows`` has data, so a row meets only its
    day's versions.
    """
    kept = versions.columns
    first, last = rows.agg(F.min(F.to_date(at)), F.max(F.to_date(at))).first()
    until = F.lead(since).over(Window.orderBy(since))
    starts, ends = F.greatest(F.to_date(since), F.lit(first)), F.least(F.to_date("until"), F.lit(last))
    days = F.when(starts <= ends, F.sequence(starts, ends))
    daily = versions.where(F.col(since).isNotNull()).withColumn("until", until).withColumn("day", F.explode(days))
    current = (F.to_date(at) == F.col("day")) & (F.col(at) >= F.col(since)) & (F.col("until").isNull() | (F.col(at) < F.col("until")))
    return rows.join(daily, current, "left").select(*rows.columns, *kept)


def events_within(spans: DataFrame, events: DataFrame, keys: list[str]) -> DataFrame:
    """(span_id, *keys, events, first_at) for every row of ``spans`` (span_id, *keys, start, end) that holds an event.

    ``events`` (*keys, event_id, at) counts when it has the span's keys and ``at`` lies from ``start``
    up to, but not including, ``end``.  span_id and keys together identify a span.

    Events and the ends of spans are put in one order by time.  The events before a span's end less
    those before its start are those within; the next one after its start is the first.
    """
    ends = F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(0).alias("edge")), F.struct(F.col("end").alias("at"), F.lit(1).alias("edge"))))
    edges = spans.select(*keys, F.lit(0).alias("is_event"), F.col("span_id").alias("id"), ends.alias("e")).select(*keys, "is_event", "id", "e.*")
    line = events.select(*keys, F.lit(1).alias("is_event"), F.col("event_id").alias("id"), "at", F.lit(0).alias("edge")).unionByName(edges)
    numbered = prefix_sums(line, ["at", "is_event", "id", "edge"], ["is_event"], F.to_date("at"), partition=keys, inclusive=False)
    numbered = stored(numbered, "time_joins")

    before = F.col("is_event_before")
    counts = numbered.where("is_event = 0").groupBy(F.col("id").alias("span_id"), *keys).agg(F.max(before).alias("until_end"), F.min(before).alias("number"))
    held = counts.select("span_id", *keys, "number", (F.col("until_end") - F.col("number")).alias("events")).where("events > 0")
    first = numbered.where("is_event = 1").select(*keys, before.alias("number"), F.col("at").alias("first_at"))
    return held.join(first, [*keys, "number"]).drop("number")

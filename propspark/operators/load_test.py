"""Load-test analysis: client-side call summaries and server-side metric scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from propspark.functions.stats import exclusive_p95_picks, order_statistic_picks

REQUESTS = "recommendations_api_requests_total"
ERRORS = "recommendations_api_errors_total"
COLD = "recommendations_api_cold_start_total"
AVG = "recommendations_api_latency_avg_ms"
P50 = "recommendations_api_latency_ms_p50"
P95 = "recommendations_api_latency_ms_p95"
REQUIRED = sorted([REQUESTS, ERRORS, COLD, AVG])


def parse_metric_scrapes(scrapes: DataFrame) -> DataFrame:
    """(scrape_id, name, value) from Prometheus text; the last repeat of a name wins.

    Blank and comment lines are skipped; labelled lines are kept only for the
    two latency quantiles, renamed with a _p50 / _p95 suffix.
    """
    lines = scrapes.select("scrape_id", F.posexplode(F.split(F.col("body"), r"\r\n|\r|\n")).alias("pos", "raw"))
    line = F.regexp_replace(F.col("raw"), r"(?U)^\s+|\s+$", "")
    t = lines.select("scrape_id", "pos", line.alias("line")).where((F.col("line") != "") & ~F.col("line").startswith("#"))
    labelled = F.col("line").contains("{")
    name = (
        F.when(labelled & F.col("line").contains('quantile="0.5"'), F.lit("recommendations_api_latency_ms_p50"))
        .when(labelled & F.col("line").contains('quantile="0.95"'), F.lit("recommendations_api_latency_ms_p95"))
        .when(~labelled, F.regexp_extract(F.col("line"), r"^(.*) [^ ]*$", 1))
    )
    value = F.substring_index(F.col("line"), " ", -1).try_cast("double")
    parsed = t.select("scrape_id", "pos", name.alias("name"), value.alias("value")).where(
        F.col("name").isNotNull() & (F.col("name") != "") & F.col("value").isNotNull()
    )
    return parsed.groupBy("scrape_id", "name").agg(F.max_by("value", "pos").alias("value"))


def _latency_summary(calls: DataFrame, keys: list[str]) -> DataFrame:
    """Mean, median and exclusive p95 of status-200 latencies per key, from ranked rows.

    Order statistics are picked by rank with conditional aggregates after one
    window sort per key, so no group is collected into memory.
    """
    ok = calls.where((F.col("status_code") == 200) & F.col("latency_ms").isNotNull())
    w = Window.partitionBy(*keys)
    ranked = ok.select(
        *keys,
        "latency_ms",
        F.row_number().over(w.orderBy("latency_ms")).alias("r"),
        F.count(F.lit(1)).over(w).alias("n"),
    )
    lo, hi, frac = order_statistic_picks(F.col("n"), 0.5)
    j, j1, d = exclusive_p95_picks(F.col("n"))
    r = F.col("r")
    x = F.col("latency_ms")
    agg = ranked.groupBy(*keys, "n").agg(
        F.avg(x).alias("avg_ms"),
        F.max(F.when(r == lo, x)).alias("_m_lo"),
        F.max(F.when(r == hi, x)).alias("_m_hi"),
        F.max(F.when(r == j, x)).alias("_p_lo"),
        F.max(F.when(r == j1, x)).alias("_p_hi"),
        F.first(frac).alias("_m_w"),
        F.first(d).alias("_p_w"),
    )
    p50 = F.col("_m_lo") + F.col("_m_w") * (F.col("_m_hi") - F.col("_m_lo"))
    p95 = F.when(F.col("n") == 1, F.col("_m_lo")).otherwise(
        F.col("_p_lo") * (1 - F.col("_p_w")) + F.col("_p_hi") * F.col("_p_w")
    )
    return agg.select(*keys, "avg_ms", p50.alias("p50_ms"), p95.alias("p95_ms"))


def session_summary(calls: DataFrame, keys: tuple[str, ...] = ("run_id", "session")) -> DataFrame:
    """Per run and session: requests, ok, errors, cold responses and latency figures."""
    keys = list(keys)
    counts = calls.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status_code") == 200).alias("ok"),
        F.count_if(F.coalesce(F.col("cold_start_flag"), F.lit(False))).alias("cold_responses"),
    )
    lat = _latency_summary(calls, keys)
    return counts.join(lat, keys, "left").select(
        *keys,
        F.col("requests").cast("bigint"),
        F.col("ok").cast("bigint"),
        (F.col("requests") - F.col("ok")).cast("bigint").alias("errors"),
        F.col("cold_responses").cast("bigint"),
        F.round("avg_ms", 2).alias("avg_ms"),
        F.round("p50_ms", 2).alias("p50_ms"),
        F.round("p95_ms", 2).alias("p95_ms"),
    )


def latest_scrape_per_phase(scrapes: DataFrame) -> DataFrame:
    """The latest scrape of each (run_id, phase)."""
    return scrapes.groupBy("run_id", "phase").agg(F.max_by("scrape_id", F.struct("scraped_at", "scrape_id")).alias("scrape_id"))


def compare_sessions(scrapes: DataFrame) -> DataFrame:
    """Per run with both phases: every metric's before, after (absent as 0) and delta."""
    chosen = latest_scrape_per_phase(scrapes)
    values = parse_metric_scrapes(scrapes.join(chosen.select("scrape_id"), "scrape_id", "left_semi"))
    tagged = chosen.join(values, "scrape_id")
    complete = chosen.groupBy("run_id").agg(
        F.count_if(F.col("phase") == "before").alias("b"), F.count_if(F.col("phase") == "after").alias("a")
    ).where((F.col("b") > 0) & (F.col("a") > 0))
    per_metric = tagged.join(complete.select("run_id"), "run_id", "left_semi").groupBy("run_id", "name").agg(
        F.coalesce(F.max(F.when(F.col("phase") == "before", F.col("value"))), F.lit(0.0)).alias("before"),
        F.coalesce(F.max(F.when(F.col("phase") == "after", F.col("value"))), F.lit(0.0)).alias("after"),
    )
    return per_metric.withColumn("delta", F.col("after") - F.col("before"))


def metrics_health(scrapes: DataFrame, min_requests: int = 1) -> DataFrame:
    """Health flags per scrape: required metrics, traffic, cold starts, quantiles, error rate."""
    values = parse_metric_scrapes(scrapes)
    per = values.groupBy("scrape_id").agg(
        F.collect_set("name").alias("names"),
        F.max(F.when(F.col("name") == REQUESTS, F.col("value"))).alias("req"),
        F.max(F.when(F.col("name") == ERRORS, F.col("value"))).alias("err"),
        F.max(F.when(F.col("name") == COLD, F.col("value"))).alias("cold"),
        F.max(F.when(F.col("name") == P50, F.col("value"))).alias("p50"),
        F.max(F.when(F.col("name") == P95, F.col("value"))).alias("p95"),
    )
    all_scrapes = scrapes.select("scrape_id").join(per, "scrape_id", "left")
    names = F.coalesce(F.col("names"), F.array().cast("array<string>"))
    req = F.coalesce(F.col("req"), F.lit(0.0))
    err = F.coalesce(F.col("err"), F.lit(0.0))
    cold = F.coalesce(F.col("cold"), F.lit(0.0))
    p50 = F.coalesce(F.col("p50"), F.lit(-1.0))
    p95 = F.coalesce(F.col("p95"), F.lit(-1.0))
    missing = F.array_sort(F.array_except(F.array(*[F.lit(n) for n in REQUIRED]), names))
    rate = F.when(req == 0, F.lit(0.0)).otherwise(err / req)
    out = all_scrapes.select(
        "scrape_id",
        missing.alias("missing"),
        (req >= min_requests).alias("enough_requests"),
        F.array_contains(names, ERRORS).alias("errors_present"),
        (cold >= 1).alias("cold_seen"),
        (p50 >= 0).alias("p50_ok"),
        (p95 >= 0).alias("p95_ok"),
        (p95 >= p50).alias("p95_ge_p50"),
        rate.alias("error_rate"),
        (rate <= 0.5).alias("error_rate_ok"),
    )
    flags = ["enough_requests", "errors_present", "cold_seen", "p50_ok", "p95_ok", "p95_ge_p50", "error_rate_ok"]
    healthy = F.size("missing") == 0
    for f in flags:
        healthy = healthy & F.col(f)
    return out.withColumn("healthy", healthy)


def load_test_report(calls: DataFrame, scrapes: DataFrame) -> DataFrame:
    """One row per load-test run: both sessions side by side and server counter deltas."""
    s = session_summary(calls)
    k = s.where(F.col("session") == "known_users").select(
        "run_id",
        *[F.col(c).alias(f"known_{c}") for c in ["requests", "ok", "errors", "p50_ms", "p95_ms"]],
    )
    c = s.where(F.col("session") == "cold_start").select(
        "run_id",
        *[F.col(x).alias(f"cold_{x}") for x in ["requests", "ok", "errors", "cold_responses", "p50_ms", "p95_ms"]],
    )
    runs = calls.select("run_id").distinct()
    both = scrapes.groupBy("run_id").agg(F.count_distinct(F.when(F.col("phase").isin("before", "after"), F.col("phase"))).alias("phases"))
    both = both.where("phases = 2").select("run_id")
    deltas = both.join(compare_sessions(scrapes), "run_id", "left").groupBy("run_id").agg(
        F.coalesce(F.max(F.when(F.col("name") == REQUESTS, F.col("delta"))), F.lit(0.0)).cast("bigint").alias("server_requests_delta"),
        F.coalesce(F.max(F.when(F.col("name") == COLD, F.col("delta"))), F.lit(0.0)).cast("bigint").alias("server_cold_start_delta"),
    )
    out = runs.join(k, "run_id", "left").join(c, "run_id", "left").join(deltas, "run_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "run_id",
        F.coalesce("known_requests", zero).alias("known_requests"),
        F.coalesce("known_ok", zero).alias("known_ok"),
        F.coalesce("known_errors", zero).alias("known_errors"),
        "known_p50_ms",
        "known_p95_ms",
        F.coalesce("cold_requests", zero).alias("cold_requests"),
        F.coalesce("cold_ok", zero).alias("cold_ok"),
        F.coalesce("cold_errors", zero).alias("cold_errors"),
        F.coalesce("cold_cold_responses", zero).alias("cold_responses"),
        "cold_p50_ms",
        "cold_p95_ms",
        F.round(F.col("cold_p50_ms") - F.col("known_p50_ms"), 2).alias("p50_diff_ms"),
        F.round(F.col("cold_p95_ms") - F.col("known_p95_ms"), 2).alias("p95_diff_ms"),
        "server_requests_delta",
        "server_cold_start_delta",
    )

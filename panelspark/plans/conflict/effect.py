"""Estimate the size and duration of nearby unrest's effect on food prices with chained difference-in-differences.

An unrest month has several events near a market, since isolated incidents occur everywhere. An outbreak is an
unrest month after a long period without one. For each month around it, the market's price changes are compared with
those of the same commodity in control markets (no recent unrest), which removes inflation and seasonality. The
effect is the cumulative sum of the differences. A market is censored when a new episode of unrest starts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.geo import filter_geolocated
from panelspark.plans.conflict.places import EXPOSURE_KM, market_exposure
from panelspark.plans.prices.quotes import MARKET_SERIES_KEY, compute_monthly_prices
from panelspark.plans.prices.series import with_log_change, flag_isolated_outliers
from panelspark.session import run_concurrently
from panelspark.sinks.scratch import materialize
from panelspark.sinks.warehouse import Warehouse
from panelspark.sources.landing import Landing

_MONTHS_BEFORE = 3
# Length of the post-outbreak window. A market is a control again after this many months without unrest.
_MONTHS_AFTER = 9
# Unrest months at most this far apart belong to the same outbreak.
_MAX_GAP_MONTHS = 2
# Half-width of a 95% confidence interval, in standard errors.
_Z_SCORE_95 = 1.96

_SEASON_KEY = ["commodity", "month"]


def conflict_price_effect(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    radius_km: float = EXPOSURE_KM,
    min_events: int = 3,
) -> DataFrame:
    """Estimate the percentage price increase and its 95% confidence interval by `months_after` a nearby outbreak.

    The baseline is the month before the outbreak, and the effect lasts while `is_raised` is true. Earlier months are
    a pre-trend check and should show no effect. `matched_at_home` counts the treated series (`series_hit`) with
    control markets in the same country. Persistent changes are included regardless of size. Only an isolated month
    that is four times above or below both adjacent months is excluded, as a decimal-point error, and counted in the
    job's report.
    """
    landing = Landing(spark, landing_dir)
    market_unrest, prices = run_concurrently(
        spark,
        lambda: materialize(_unrest_by_market(landing, radius_km, min_events)),
        lambda: compute_monthly_prices(landing.read("price_quotes"), MARKET_SERIES_KEY),
    )
    cleaned = flag_isolated_outliers(prices, MARKET_SERIES_KEY).withColumn(
        "price", F.expr("IF(is_slip, NULL, price)")
    )
    changes = materialize(
        with_log_change(cleaned, MARKET_SERIES_KEY, "month").drop("price", "quotes")
    )
    Warehouse(spark, warehouse_dir).report(
        "conflict_price_effect", slipped_months=changes.filter("is_slip").count()
    )
    cohorts = _align_to_outbreaks(
        changes.filter("change IS NOT NULL"), market_unrest
    ).groupBy("country_code", *_SEASON_KEY, "step")
    cohort_stats = materialize(
        cohorts.agg(F.count("*").alias("series"), F.avg("change").alias("change"))
    )
    return _cumulative_effect(materialize(_compare_to_control_markets(cohort_stats)))


def _unrest_by_market(landing: Landing, radius_km: float, min_events: int) -> DataFrame:
    """Return each geolocated market's unrest months (`troubled`), episode starts (`flare_ups`) and `outbreaks`."""

    def build_onsets_sql(gap_months: int) -> str:
        return f"filter(troubled, (at, index) -> index = 0 OR at - get(troubled, index - 1) > {gap_months})"

    markets = landing.read("markets")
    exposure = market_exposure(markets, landing.read("conflict_events"), radius_km)
    unrest_sql = f"coalesce(filter(months, totals -> totals.event_count >= {min_events:d}).month, array()) AS troubled"
    market_unrest = (
        filter_geolocated(markets)
        .join(exposure, "market_id", "left")
        .selectExpr("market_id", "country_code", unrest_sql)
    )
    return market_unrest.selectExpr(
        "*",
        f"{build_onsets_sql(_MAX_GAP_MONTHS)} AS flare_ups",
        f"{build_onsets_sql(_MONTHS_AFTER)} AS outbreaks",
    )


def _align_to_outbreaks(changes: DataFrame, market_unrest: DataFrame) -> DataFrame:
    """Return treated and control price changes, with `step` as months from the outbreak (null for controls)."""
    joined = changes.join(market_unrest, "market_id").selectExpr(
        "*",
        f"NOT exists(troubled, at -> at <= month AND at >= month - {_MONTHS_AFTER}) AS is_calm",
        "array_max(filter(flare_ups, at -> at <= month)) AS latest",
        "array_min(filter(outbreaks, at -> at > month)) AS coming",
    )
    step = f"""CASE WHEN month - latest <= {_MONTHS_AFTER} AND array_contains(outbreaks, latest) THEN month - latest
                    WHEN coming - month < {_MONTHS_BEFORE} AND is_calm THEN month - coming END"""
    return joined.withColumn("step", F.expr(step)).filter("is_calm OR step IS NOT NULL")


def _compare_to_control_markets(cohorts: DataFrame) -> DataFrame:
    """Count the treated `series` and sum their `excess` price change over controls, per country and step.

    Uses control markets in the same country where available. Otherwise falls back to controls from all countries,
    adjusted for the country's relative inflation in periods without unrest.
    """
    controls = cohorts.filter("step IS NULL")

    def weighted_mean(
        df: DataFrame, keys: list[str], value: str, alias: str
    ) -> DataFrame:
        return df.groupBy(keys).agg(
            F.expr(f"sum(series * ({value})) / sum(series) AS {alias}")
        )

    raw_trend = weighted_mean(controls, _SEASON_KEY, "change", "common")
    inflation = weighted_mean(
        controls.join(raw_trend, _SEASON_KEY),
        ["country_code"],
        "change - common",
        "inflation",
    )
    global_trend = weighted_mean(
        controls.join(inflation, "country_code"),
        _SEASON_KEY,
        "change - inflation",
        "common",
    )
    treated_with_controls = (
        cohorts.filter("step IS NOT NULL")
        .join(global_trend, _SEASON_KEY)
        .join(inflation, "country_code", "left")
        .join(
            controls.selectExpr("country_code", *_SEASON_KEY, "change AS at_home"),
            ["country_code", *_SEASON_KEY],
            "left",
        )
    )
    return treated_with_controls.groupBy("country_code", "step").agg(
        F.sum("series").alias("series"),
        F.expr("sum(IF(at_home IS NULL, 0, series)) AS matched"),
        F.expr(
            "sum(series * (change - coalesce(at_home, common + inflation, common))) AS excess"
        ),
    )


def _cumulative_effect(country_stats: DataFrame) -> DataFrame:
    """Accumulate the mean excess over steps. Standard errors are clustered by country, whose markets share shocks."""
    # There is only one step per month of the event window, so the totals are small enough to broadcast.
    step_stats = country_stats.groupBy("step").agg(
        F.sum("series").alias("total"), F.expr("sum(excess) / sum(series) AS mean")
    )
    # From the baseline month, post-outbreak steps accumulate forwards and pre-outbreak steps backwards, negated.
    horizons_sql = f"explode(IF(step < 0, sequence({-_MONTHS_BEFORE}, step - 1), sequence(step, {_MONTHS_AFTER})))"
    contributions = country_stats.join(F.broadcast(step_stats), "step").selectExpr(
        "*",
        "IF(step < 0, -1, 1) / total AS weight",
        "IF(step < 0, step - 1, step) AS own",
        f"{horizons_sql} months_after",
    )
    per_country = contributions.groupBy("months_after", "country_code").agg(
        F.expr("sum(IF(months_after = own, series, 0)) AS series"),
        F.expr("sum(IF(months_after = own, matched, 0)) AS matched"),
        F.expr("sum(weight * excess) AS share"),
        F.expr("sum(weight * (excess - series * mean)) AS pull"),
    )
    effect = F.sum("share")
    num_clusters = F.count("*")
    margin = _Z_SCORE_95 * F.sqrt(
        F.expr("sum(pull * pull)") * F.try_divide(num_clusters, num_clusters - 1)
    )
    monthly_effects = per_country.groupBy("months_after").agg(
        F.sum("series").alias("series_hit"),
        F.sum("matched").alias("matched_at_home"),
        num_clusters.alias("countries"),
        (100 * F.expm1(effect)).alias("effect_pct"),
        (100 * F.expm1(effect - margin)).alias("low_pct"),
        (100 * F.expm1(effect + margin)).alias("high_pct"),
        F.coalesce(effect > margin, F.lit(False)).alias("is_raised"),
    )
    return monthly_effects.filter("series_hit > 0")

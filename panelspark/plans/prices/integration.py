"""Market integration: correlation of price changes between neighbouring markets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.functions.geo import AXES, chord_km, filter_geolocated
from panelspark.functions.sql import evaluate_once
from panelspark.operators.grid import crowded_cells, join_within_distance
from panelspark.plans.prices.quotes import MARKET_SERIES_KEY, compute_monthly_prices
from panelspark.plans.prices.series import month_window
from panelspark.sinks.scratch import materialize
from panelspark.sources.landing import Landing

MIN_CHANGES = 12

# Approximate cost of ranking one pair of series, relative to joining one ordinary row.
_PAIR_COST = 200


def market_price_integration(
    spark: SparkSession, landing_dir: str, *, radius_km: float = 50.0
) -> DataFrame:
    """Compute the rank correlation of each series' monthly changes with its neighbours' to find isolated markets.

    Neighbours are registered markets in the same country within `radius_km` that have at least twelve overlapping
    months of price changes for the same commodity. Pairs where either side is constant over the overlap are excluded.
    """
    landing = Landing(spark, landing_dir)
    join_keys = ["country_code", "commodity"]
    radius = chord_km(radius_km)
    markets = filter_geolocated(landing.read("markets")).select(
        "market_id", "country_code", *AXES
    )
    series = materialize(
        _build_monthly_change_maps(landing.read("price_quotes")).join(
            markets, "market_id"
        )
    )

    other_series = series.withColumnsRenamed(
        {"market_id": "other_id", "changes": "other_changes"}
    )
    nearby_pairs = join_within_distance(
        series,
        other_series,
        join_keys,
        AXES,
        radius,
        crowded_cells(series, join_keys, AXES, radius, _PAIR_COST),
    )
    # Rank each pair once, emit the result for both markets, and partially aggregate within the same task.
    pairs = _with_rank_correlation(nearby_pairs.filter("market_id < other_id"))
    market_correlations = pairs.selectExpr(
        "explode(array(market_id, other_id)) AS market_id", "commodity", "correlation"
    )
    correlation_stats = market_correlations.groupBy(MARKET_SERIES_KEY).agg(
        F.count("correlation").alias("neighbours"),
        F.avg("correlation").alias("mean_correlation"),
        F.max("correlation").alias("max_correlation"),
    )
    series_summary = series.selectExpr(
        *MARKET_SERIES_KEY, "country_code", "size(changes) AS changes"
    )
    return series_summary.join(correlation_stats, MARKET_SERIES_KEY, "left").fillna(
        0, "neighbours"
    )


def _build_monthly_change_maps(quotes: DataFrame) -> DataFrame:
    """Build `changes`, a map of month to month-over-month price ratio, for series with at least `MIN_CHANGES`."""
    window = month_window(MARKET_SERIES_KEY)
    is_consecutive = F.lag("month").over(window) == F.col("month") - 1
    change = F.when(is_consecutive, F.col("price") / F.lag("price").over(window))
    monthly_changes = (
        compute_monthly_prices(quotes, MARKET_SERIES_KEY)
        .withColumn("change", change)
        .filter("change IS NOT NULL")
    )
    change_map = F.map_from_entries(F.collect_list(F.struct("month", "change"))).alias(
        "changes"
    )
    return (
        monthly_changes.groupBy(MARKET_SERIES_KEY)
        .agg(change_map)
        .filter(F.size("changes") >= MIN_CHANGES)
    )


def _with_rank_correlation(pairs: DataFrame) -> DataFrame:
    """Add Spearman's `correlation` (null if either side is constant), dropping pairs with too few common months."""
    common_months = F.expr(
        "array_intersect(map_keys(changes), map_keys(other_changes))"
    )
    pairs = pairs.withColumn("common", evaluate_once(common_months)).filter(
        F.size("common") >= MIN_CHANGES
    )
    for side in ("changes", "other_changes"):
        aligned = pairs.withColumn(
            side, evaluate_once(F.expr(f"transform(common, month -> {side}[month])"))
        )
        with_sorted = aligned.withColumn(
            "sorted",
            evaluate_once(F.array(F.sort_array(side), F.sort_array(side, False))),
        )
        # The first ascending position minus the first descending position is twice the average rank, centred on 0.
        rank_sql = "array_position(sorted[0], value) - array_position(sorted[1], value)"
        pairs = with_sorted.withColumn(
            side, evaluate_once(F.expr(f"transform({side}, value -> {rank_sql})"))
        )

    def dot_product(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, each) -> total + each)"

    denominator = f"sqrt({dot_product('changes', 'changes')} * {dot_product('other_changes', 'other_changes')})"
    return pairs.withColumn(
        "correlation",
        F.expr(f"try_divide({dot_product('changes', 'other_changes')}, {denominator})"),
    )

"""Registry of jobs by name, used by the CLI and by schedulers."""

from panelspark.plans.conflict.effect import conflict_price_effect
from panelspark.plans.conflict.events import conflict_monthly_load
from panelspark.plans.conflict.places import conflict_clusters, market_conflict_exposure
from panelspark.plans.conflict.prices import (
    conflict_price_correlation,
    conflict_spike_lift,
)
from panelspark.plans.dashboard.extracts import (
    dashboard_extract,
    dashboard_scorecard,
    master_view_with_prices,
)
from panelspark.plans.dashboard.incremental import master_view_incremental
from panelspark.plans.dashboard.lineage import master_view_lineage
from panelspark.plans.dashboard.reconcile import (
    source_join_coverage,
    undernourishment_source_check,
)
from panelspark.plans.dashboard.refresh import (
    warehouse_publish,
    warehouse_refresh,
    weekly_download_run,
)
from panelspark.plans.dashboard.view import master_view
from panelspark.plans.food.archives import (
    food_archive_ingest,
    food_archive_manifest,
    food_release_diff,
    food_schema_drift,
    food_schema_inference,
)
from panelspark.plans.food.panel import (
    food_all_items_panel,
    food_archive_panel,
    food_panel_load,
)
from panelspark.plans.food.quality import (
    food_first_value_conflicts,
    food_item_column_names,
    food_rejected_rows,
    food_unmapped_areas,
    food_value_cast_audit,
)
from panelspark.plans.indicators.comparisons import (
    indicator_benchmark_gap,
    indicator_rankings,
    priority_countries,
)
from panelspark.plans.indicators.gaps import (
    forward_fill_backtest,
    indicator_coverage,
    indicator_forward_fill,
    indicator_gap_runs,
    indicator_interpolation,
)
from panelspark.plans.indicators.summaries import (
    approx_indicator_quantiles,
    indicator_correlations,
    weighted_group_rollup,
)
from panelspark.plans.indicators.trends import (
    indicator_now_vs_history,
    indicator_trend,
    indicator_yearly_change,
)
from panelspark.plans.macro.panel import macro_panel_load, macro_poverty_benchmarks
from panelspark.plans.macro.quality import (
    indicator_outliers,
    macro_duplicate_cells,
    macro_rejected_records,
)
from panelspark.plans.macro.revisions import (
    macro_revision_history,
    macro_revision_upsert,
)
from panelspark.plans.models.imputation import indicator_imputation
from panelspark.plans.models.nowcast import stunting_nowcast
from panelspark.plans.models.price_forecast import price_forecast
from panelspark.plans.models.profiles import country_segments, peer_countries
from panelspark.plans.models.spike_risk import price_spike_risk
from panelspark.plans.models.year_effects import indicator_two_way_effects
from panelspark.plans.poverty.load import (
    poverty_guarded_refresh,
    poverty_records_load,
    poverty_records_upsert,
)
from panelspark.plans.poverty.quality import (
    poverty_index_consistency,
    poverty_response_audit,
    poverty_schema_drift,
)
from panelspark.plans.poverty.surveys import (
    poverty_survey_asof,
    poverty_year_collapse,
    subnational_poverty_spread,
)
from panelspark.plans.prices.integration import market_price_integration
from panelspark.plans.prices.national import (
    approx_market_coverage,
    approx_price_quantiles,
    food_price_index,
    market_price_premium,
)
from panelspark.plans.prices.patterns import price_decimal_slips, price_seasonality
from panelspark.plans.prices.quotes import price_monthly_load
from panelspark.plans.prices.series import (
    price_forward_fill,
    price_now_vs_history,
    price_spike_episodes,
    price_volatility,
)
from panelspark.streaming.alerts import stream_price_jump_alerts
from panelspark.streaming.poverty import stream_poverty_responses
from panelspark.streaming.prices import stream_price_windows
from panelspark.streaming.revisions import (
    stream_latest_indicators,
    stream_macro_revisions,
)
from panelspark.streaming.watch import stream_conflict_price_watch

_ALL_JOBS = [
    macro_panel_load,
    macro_poverty_benchmarks,
    macro_duplicate_cells,
    macro_rejected_records,
    indicator_outliers,
    macro_revision_upsert,
    macro_revision_history,
    food_panel_load,
    food_archive_panel,
    food_all_items_panel,
    food_rejected_rows,
    food_value_cast_audit,
    food_first_value_conflicts,
    food_unmapped_areas,
    food_item_column_names,
    food_archive_manifest,
    food_archive_ingest,
    food_schema_drift,
    food_schema_inference,
    food_release_diff,
    poverty_records_load,
    poverty_guarded_refresh,
    poverty_records_upsert,
    poverty_response_audit,
    poverty_schema_drift,
    poverty_index_consistency,
    poverty_year_collapse,
    poverty_survey_asof,
    subnational_poverty_spread,
    master_view,
    warehouse_refresh,
    weekly_download_run,
    warehouse_publish,
    master_view_lineage,
    dashboard_extract,
    dashboard_scorecard,
    master_view_with_prices,
    master_view_incremental,
    source_join_coverage,
    undernourishment_source_check,
    indicator_benchmark_gap,
    indicator_rankings,
    priority_countries,
    indicator_forward_fill,
    indicator_interpolation,
    indicator_gap_runs,
    indicator_coverage,
    forward_fill_backtest,
    weighted_group_rollup,
    indicator_correlations,
    approx_indicator_quantiles,
    indicator_now_vs_history,
    indicator_yearly_change,
    indicator_trend,
    food_price_index,
    market_price_integration,
    market_price_premium,
    approx_price_quantiles,
    approx_market_coverage,
    price_seasonality,
    price_decimal_slips,
    price_monthly_load,
    price_volatility,
    price_now_vs_history,
    price_spike_episodes,
    price_forward_fill,
    conflict_price_effect,
    conflict_monthly_load,
    market_conflict_exposure,
    conflict_clusters,
    conflict_price_correlation,
    conflict_spike_lift,
    indicator_imputation,
    stunting_nowcast,
    price_forecast,
    peer_countries,
    country_segments,
    price_spike_risk,
    indicator_two_way_effects,
    stream_poverty_responses,
    stream_price_windows,
    stream_price_jump_alerts,
    stream_macro_revisions,
    stream_latest_indicators,
    stream_conflict_price_watch,
]

JOBS = {job.__name__: job for job in _ALL_JOBS}

"""Nowcast child stunting for recent, not yet measured years from annually reported indicators.

The model is a linear regression on the country's profile, plus a per-country offset fitted to the residuals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.domain import PANEL_KEY
from panelspark.functions.numbers import clamp
from panelspark.operators.regression import LinearModel, Moments, grouped_moments
from panelspark.plans.macro.source import MacroSource
from panelspark.plans.models.profiles import PROFILE, build_profiles
from panelspark.sinks.scratch import materialize
from panelspark.sinks.warehouse import Warehouse

STUNTING_MODEL = "stunting_model"

_STUNTING = "child_stunting_pct"
_FEATURES = ["1", *PROFILE]
_RIDGE = 1e-3
# Pseudo-count of observations that shrinks each country's offset towards zero.
_OFFSET_SHRINKAGE = 0.1


def stunting_nowcast(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    last_training_year: int = 2020
) -> DataFrame:
    """Train on the years up to `last_training_year`, save the model, and publish predictions for later years.

    Stunting observed in those later years is used only to report the model's error.
    """
    source = MacroSource.landed(spark, landing_dir).only(
        F.col("indicator").isin([*PROFILE, _STUNTING])
    )
    panel = materialize(
        build_profiles(source.valid_observations(), PANEL_KEY, _STUNTING)
    )
    warehouse = Warehouse(spark, warehouse_dir)
    is_training_year = F.col("year") <= last_training_year
    train_stunting_model(
        panel.filter(is_training_year & F.isnotnull(_STUNTING)), warehouse
    )

    scored_df = score_stunting(panel.filter(~is_training_year), warehouse)
    return warehouse.publish(
        "stunting_nowcast",
        scored_df.select(*PANEL_KEY, F.col(_STUNTING).alias("observed"), "predicted"),
        checked_rows=F.count("observed"),
        mean_abs_error=F.expr("avg(abs(predicted - observed))"),
    )


def train_stunting_model(training_df: DataFrame, warehouse: Warehouse) -> None:
    """Fit the model and save it in one commit, as a table of country offsets with the regression in its metadata."""
    moments = sum(
        grouped_moments(training_df, "year", _FEATURES, _STUNTING).values(),
        Moments.empty(_FEATURES),
    )
    linear_model = moments.fit(_RIDGE)
    offset = F.sum(F.col(_STUNTING) - linear_model.score()) / (
        F.count("*") + _OFFSET_SHRINKAGE
    )
    offsets = training_df.groupBy("country_code").agg(
        F.round(offset, 7).alias("offset")
    )
    warehouse.table(STUNTING_MODEL).replace(
        offsets, progress={"line": vars(linear_model)}
    )


def score_stunting(profiles: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the saved model's `predicted` stunting to rows that have a `country_code` and a complete profile."""
    model_table = warehouse.table(STUNTING_MODEL)
    estimate = LinearModel(**model_table.progress()["line"]).score() + F.coalesce(
        "offset", F.lit(0.0)
    )
    profiles_with_offset = profiles.join(model_table.read(), "country_code", "left")
    return profiles_with_offset.withColumn(
        "predicted", clamp(estimate, 0.0, 100.0)
    ).drop("offset")

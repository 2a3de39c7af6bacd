"""Domain definitions for the warehouse: years, benchmark groups, indicators and food items."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelspark.functions.sql import is_in

FIRST_YEAR = 2010
LAST_YEAR = 2024
YEARS = range(FIRST_YEAR, LAST_YEAR + 1)

# Year labels used by the macro source.
TIME_LABELS = [f"YR{year}" for year in YEARS]

# Join key shared by all sources.
PANEL_KEY = ["country_code", "year"]

# Maps each benchmark economy to the panel column holding its poverty ratio.
BENCHMARK_COLUMNS = {
    "LCN": "lcn_poverty_avg",
    "LIC": "poverty_ratio_LIC",
    "LMC": "poverty_ratio_LMC",
    "SAS": "sas_poverty_avg",
    "SSF": "ssf_poverty_avg",
    "WLD": "world_poverty_avg",
}
WORLD = "WLD"
REGIONS = ["LCN", "SAS", "SSF"]
DEFAULT_REGION = "SSF"

# Indicator columns of the macro panel.
PANEL_INDICATORS = [
    "agri_employment_pct",
    "agricultural_land_pct",
    "basic_sanitation_access_pct",
    "basic_water_access_pct",
    "child_stunting_pct",
    "female_labor_participation",
    "fertility_rate_total",
    "low_birthweight_pct",
    "population_growth_annual_pct",
    "poverty_ratio",
    "primary_completion_rate",
    "rural_population_pct",
    "total_population",
    "undernourishment_prev_pct",
    "women_parliament_pct",
]

# Tracked items, as labelled in the food source's bulk file.
ENERGY_ADEQUACY_ITEM = (
    "Average dietary energy supply adequacy (percent) (3-year average)"
)
FOOD_INSECURITY_ITEM = "Prevalence of moderate or severe food insecurity in the total population (percent) (3-year average)"
UNDERNOURISHMENT_ITEM = "Prevalence of undernourishment (percent) (3-year average)"
FOOD_ITEMS = [ENERGY_ADEQUACY_ITEM, FOOD_INSECURITY_ITEM, UNDERNOURISHMENT_ITEM]


def country_region() -> Column:
    """Return a country's benchmark `region`, or `DEFAULT_REGION` if `benchmark_group` is unknown or null."""
    return (
        F.when(is_in("benchmark_group", REGIONS), F.col("benchmark_group"))
        .otherwise(DEFAULT_REGION)
        .alias("region")
    )


def explode_years() -> Column:
    """Return a generator column that explodes each row into one row per tracked year."""
    return F.explode(F.sequence(F.lit(FIRST_YEAR), F.lit(LAST_YEAR))).alias("year")

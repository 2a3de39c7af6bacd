"""Default country list and indicator catalog for seeding a new landing folder."""

from panelspark.sources.landing import SCHEMAS, Landing
from panelspark.sources.literals import create_small_df

# Focus countries: ISO 3166 code, name, and benchmark region.
COUNTRIES = [
    ("BGD", "Bangladesh", "SAS"),
    ("BEN", "Benin", "SSF"),
    ("BFA", "Burkina Faso", "SSF"),
    ("ETH", "Ethiopia", "SSF"),
    ("GHA", "Ghana", "SSF"),
    ("IND", "India", "SAS"),
    ("MWI", "Malawi", "SSF"),
    ("MEX", "Mexico", "LCN"),
    ("MOZ", "Mozambique", "SSF"),
    ("PER", "Peru", "LCN"),
    ("SEN", "Senegal", "SSF"),
    ("UGA", "Uganda", "SSF"),
    ("ZMB", "Zambia", "SSF"),
]

# Panel indicators: public series code, column name, unit, valid range, and whether higher is worse.
SERIES = [
    ("SL.AGR.EMPL.ZS", "agri_employment_pct", "percent", 0, 100, None),
    ("AG.LND.AGRI.ZS", "agricultural_land_pct", "percent", 0, 100, None),
    ("SH.STA.BASS.ZS", "basic_sanitation_access_pct", "percent", 0, 100, False),
    ("SH.H2O.BASW.ZS", "basic_water_access_pct", "percent", 0, 100, False),
    ("SH.STA.STNT.ZS", "child_stunting_pct", "percent", 0, 100, True),
    ("SL.TLF.CACT.FE.ZS", "female_labor_participation", "percent", 0, 100, False),
    ("SP.DYN.TFRT.IN", "fertility_rate_total", "births per woman", 0, 10, None),
    ("SH.STA.BRTW.ZS", "low_birthweight_pct", "percent", 0, 100, True),
    ("SP.POP.GROW", "population_growth_annual_pct", "percent", -15, 20, None),
    ("SI.POV.DDAY", "poverty_ratio", "percent", 0, 100, True),
    ("SE.PRM.CMPT.ZS", "primary_completion_rate", "percent", 0, 150, False),
    ("SP.RUR.TOTL.ZS", "rural_population_pct", "percent", 0, 100, None),
    ("SP.POP.TOTL", "total_population", "persons", 1, 1e10, None),
    ("SN.ITK.DEFC.ZS", "undernourishment_prev_pct", "percent", 0, 100, True),
    ("SG.GEN.LSWP.ZS", "women_parliament_pct", "percent", 0, 100, False),
]


def write_default_inputs(landing: Landing) -> None:
    """Write the default `countries` and `series_catalog` inputs, skipping any that already exist."""
    tables = {
        "countries": [
            (code, name, name, region, None) for code, name, region in COUNTRIES
        ],
        "series_catalog": SERIES,
    }
    for name, rows in tables.items():
        if not landing.exists(name):
            landing.add(name, create_small_df(landing.spark, rows, SCHEMAS[name]))

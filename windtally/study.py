"""Constants and type aliases shared across a study. Jobs use most constants as defaults."""

from collections.abc import Sequence

YearRange = tuple[int, int]
"""Start and end year, both inclusive."""

Scenarios = Sequence[str] | None
"""Weather scenario labels to process; ``None`` selects all scenarios in the input."""

HOURS_PER_DAY = 24
HOURS_PER_YEAR = 8760
KW_PER_MW = 1000

STUDY_YEARS: YearRange = (2023, 2050)
CALENDAR_YEARS: YearRange = (1901, 2099)

# Profile target years for the market model and for validation against measurements.
MODEL_TARGET_YEAR = 2033
MEASURED_TARGET_YEAR = 2025

# Model variant ID used to label prepared input.
MODEL_VARIANT = 1003

# Investment appraisal: start years, years of operation after the start year, annual discount rate,
# and number of lifetime paths sampled per plant.
START_YEARS = (2025, 2030)
LIFE_TIME = 20
DISCOUNT_RATE = 0.08
N_PATHS = 10_000

# Historical weather years used to revise appraisals.
OBSERVED_SCENARIOS = tuple(str(year) for year in range(1987, 2019))

# Mapping from technology names in the source profiles to their short codes.
TECH_CODES = {
    "LFSolarPV": "pv",
    "Solar PV farm": "pv",
    "Wind_Onshore": "wind_on",
    "Wind_Offshore": "wind_off",
    "CSP_noStorage": "csp",
    "CSP_noStorage_0h_dispatched": "csp",
}
WIND_TECHS = ("wind_on", "wind_off")
WIND_TECHNOLOGIES = tuple(
    name for name, code in TECH_CODES.items() if code in WIND_TECHS
)
SOLAR_TECHNOLOGIES = tuple(
    name for name, code in TECH_CODES.items() if code not in WIND_TECHS
)

# Shape A is the source wind profile; shape B is derived from it by applying a transfer curve.
# Reports label years up to and including the cutoff as A and later years as B.
SHAPE_A = "shape_a"
SHAPE_B = "shape_b"
LAST_SHAPE_A_YEAR = 2032

# Mapping from measurement workbook sheet names to technology codes, and the label marker that
# identifies onshore series comparable with modelled profiles.
MEASURED_SHEETS = {
    "PV_Vektor": "pv",
    "Onshore_Vektor": "wind_on",
    "Offshore_Vektor": "wind_off",
}
ONSHORE_SERIES_MARKER = "ShpB"

# Model input versions, oldest first.
OLD_VINTAGES = ("old", "old_beta")
NEW_VINTAGE = "new"

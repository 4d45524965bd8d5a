"""Build and normalize codes and names for technologies, series, plants and fleets."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from windtally.functions.text import trim
from windtally.study import LAST_SHAPE_A_YEAR, SHAPE_A, SHAPE_B, TECH_CODES, WIND_TECHS

# Zone patterns for measured series labels. Spanish zones use the whole label, Italian zones IT and
# the letters after it, Swedish zones the prefix before a number, and all others the first letters.
_SPANISH_ZONE = r"^[0-9_]*ES"
_ITALIAN_ZONE = r"IT_?[A-Za-z]+"
_SWEDISH_ZONE = r"(?<!\w)(S|SE|SO)(?=[0-9]{1,2}(?!\w))"
_OTHER_ZONE = r"[A-Za-z]+"


def map_lookup(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up the key in a small constant mapping, returning null if it is not found."""
    map_col = F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))
    return F.try_element_at(map_col, key)


def tech_code(technology: Column) -> Column:
    """Map a source technology name to its short code. Unknown names pass through unchanged."""
    return F.coalesce(map_lookup(technology, TECH_CODES), technology)


def is_wind(tech: Column) -> Column:
    """Return whether the technology code is onshore or offshore wind."""
    return tech.isin(*WIND_TECHS)


def delivered_shape(tech: Column) -> Column:
    """Return the shape of the source data: shape A for wind, null for other technologies."""
    return F.when(is_wind(tech), SHAPE_A)


def series_name(tech: Column, year: Column, area: Column, shape: Column) -> Column:
    """Build a name like ``wind_on_2033_North_shape_a``, or ``pv_2033_North`` if shape is null."""
    return F.concat_ws("_", tech, year.cast("string"), area, shape)


def plant_technology(plant_name: Column) -> Column:
    """Return the plant name up to its second underscore.

    This yields ``wind_on`` for onshore wind, but includes the year for PV (``pv_2033``).
    """
    return F.substring_index(plant_name, "_", 2)


def plant_shape(plant_name: Column) -> Column:
    """Extract the shape from a plant name, defaulting to ``pv``. A null name returns null."""
    return (
        F.when(plant_name.contains(SHAPE_A), SHAPE_A)
        .when(plant_name.contains(SHAPE_B), SHAPE_B)
        .when(plant_name.isNotNull(), "pv")
    )


def harmonize_tech(technology: Column) -> Column:
    """Normalize a plant technology to its fleet technology. All solar plants map to ``pv``."""
    name = F.lower(technology)
    solar = F.when(name.rlike("pv|csp"), "pv")
    return F.coalesce(
        solar, *(F.when(name.contains(tech), tech) for tech in WIND_TECHS), name
    )


def wind_shape_of_year(
    tech: Column, year: Column, cutoff: int = LAST_SHAPE_A_YEAR
) -> Column:
    """Return ``a`` for wind through the cutoff year, ``b`` for later wind, and null otherwise."""
    return F.when(is_wind(tech), F.when(year <= cutoff, "a").when(year > cutoff, "b"))


def fleet_key(prefix: Column, suffix: Column) -> Column:
    """Concatenate two labels with an underscore, returning null if either is null."""
    return F.concat(prefix, F.lit("_"), suffix)


def zone_code(label: Column) -> Column:
    """Extract the zone code from the free-form label of a measured series."""
    return F.coalesce(
        F.when(label.rlike(_SPANISH_ZONE), label),
        F.replace(F.regexp_substr(label, F.lit(_ITALIAN_ZONE)), F.lit("_")),
        F.regexp_substr(label, F.lit(_SWEDISH_ZONE)),
        F.regexp_substr(label, F.lit(_OTHER_ZONE)),
        label,
    )


def shape_label(text: Column) -> Column:
    """Trim and lowercase a manually entered shape, returning null if it is empty or ``nan``."""
    label = F.lower(trim(text))
    return F.when(~label.isin("", "nan"), label)


def scenario_label(text: Column) -> Column:
    """Normalize a column header to a scenario label.

    Trims the header and strips the decimal added by spreadsheets, so ``1982.0`` becomes ``1982``.
    """
    return F.regexp_replace(trim(text), r"^([0-9]+)\.0\z", "$1")

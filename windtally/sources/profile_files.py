"""Parse the file names and hourly values of delivered capacity factor files.

Each file has a preamble, a header and one line per hour, with two ID fields followed by one field
per weather scenario. Each delivery folder is treated as a separate dataset.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.labels import scenario_label
from windtally.functions.text import trim
from windtally.operators.tidy import coerce_numeric
from windtally.runtime.scratch import broadcast_if_small, materialize
from windtally.sources.text_files import SUMMARY_COLUMNS, TextFiles, read_text_files

PREAMBLE_LINES = 10
STATUS_OK = "ok"

# Regex for the setup folders that contain region profiles. These files have no preamble.
REGION_PROFILE_FOLDERS = "(shape_b_files|unavailability_files_plus_special)"


@dataclass(frozen=True)
class NamingScheme:
    """File naming convention and target year for one edition of the profiles."""

    name: str
    stem: str
    groups: tuple[str, str, str]
    target_year: int

    def names(self, file_path: Column) -> Column:
        """Return whether the file name in ``file_path`` matches this scheme."""
        return F.substring_index(file_path, "/", -1).rlike(rf"^{self.stem}\.(?i:csv)\z")

    def identify(self, file_name: Column) -> Column:
        """Parse a file name into scheme, technology, target year and zone; null if no match."""
        pattern = rf"^{self.stem}\.(?i:csv)\z"
        captures = {
            group: F.regexp_extract(file_name, pattern, group_index)
            for group_index, group in enumerate(self.groups, start=1)
        }
        metadata = F.struct(
            F.lit(self.name).alias("scheme"),
            captures["technology"].alias("technology"),
            captures["target_year"].try_cast("int").alias("target_year"),
            captures["zone_name"].alias("zone_name"),
        )
        return F.when(file_name.rlike(pattern), metadata)


# Naming schemes for the edition with weather-year columns and the one with numbered scenarios.
YEAR_SCHEME = NamingScheme(
    "year",
    r"[A-Z]+_(LFSolarPV|Wind_Onshore|Wind_Offshore|CSP_noStorage)_([0-9]{4})_([A-Z0-9]+)"
    r"_edition [\w.\- ]+",
    ("technology", "target_year", "zone_name"),
    target_year=2033,
)
WS_SCHEME = NamingScheme(
    "ws",
    r"([A-Z0-9]+)_CapacityFactors_(LFSolarPV|Solar PV farm|Wind_Onshore|Wind_Offshore"
    r"|CSP_noStorage|CSP_noStorage_0h_dispatched)_([0-9]{4})",
    ("zone_name", "technology", "target_year"),
    target_year=2035,
)
SCHEMES = (YEAR_SCHEME, WS_SCHEME)


def is_profile_file(file_path: Column) -> Column:
    """Return whether the file name in ``file_path`` matches any naming scheme."""
    return F.greatest(*(scheme.names(file_path) for scheme in SCHEMES))


def build_file_catalog(paths: DataFrame) -> DataFrame:
    """Add each file's delivery folder and file name metadata (null for unrecognized names)."""
    file_name = F.substring_index("file_path", "/", -1)
    metadata = F.coalesce(*(scheme.identify(file_name) for scheme in SCHEMES))
    delivery = F.regexp_extract("file_path", r"(?s)^(.*)/", 1)
    # Use a generator so the metadata is evaluated once per file, regardless of downstream filters.
    return paths.select("*", delivery.alias("delivery"), F.inline(F.array(metadata)))


def select_inputs(
    catalog: DataFrame,
    required: DataFrame,
    target_years: Mapping[str, int] | None = None,
) -> DataFrame:
    """Flag files as ``selected`` if they match a required zone, technology and target year.

    The target year depends on the file's naming scheme. If a series was delivered more than once,
    the file with the lexicographically greatest path is selected.
    """
    target_years = target_years or {
        scheme.name: scheme.target_year for scheme in SCHEMES
    }
    expected_year = F.coalesce(
        *(
            F.when(F.col("scheme") == scheme, year)
            for scheme, year in target_years.items()
        )
    )
    # Fall back to the path so that unrecognized files do not all share one window partition.
    series_keys = [
        "delivery",
        F.coalesce("scheme", "file_path"),
        "technology",
        "target_year",
    ]
    series_window = Window.partitionBy(*series_keys, "zone_name")
    is_latest = F.col("file_path") == F.max("file_path").over(series_window)
    required_keys = required.select(
        "zone_name", "technology", F.lit(True).alias("needed")
    )
    is_selected = F.col("needed") & (F.col("target_year") == expected_year) & is_latest
    return catalog.join(
        broadcast_if_small(required_keys), ["zone_name", "technology"], "left"
    ).select(*catalog.columns, F.coalesce(is_selected, F.lit(False)).alias("selected"))


def read_profiles(
    input_files: DataFrame, catalog: DataFrame, preamble: int = PREAMBLE_LINES
) -> DataFrame:
    """Read and parse the files in ``catalog``. Use ``preamble=0`` for stored profiles."""
    selected_files = input_files.join(
        broadcast_if_small(catalog.select("file_path")), "file_path", "semi"
    )
    text_files = read_text_files(selected_files, preamble)
    return parse_profile_cells(
        text_files, catalog.join(text_files.summaries(), "file_path")
    )


def parse_profile_cells(text_files: TextFiles, summaries: DataFrame) -> DataFrame:
    """Unpivot the files in ``summaries`` to one row per scenario and hour.

    Extra columns in ``summaries`` are passed through. The hour is the line's position after the
    header, ignoring blank lines. For duplicate scenario labels, the leftmost field is used.
    ``capacity_factor`` is null if ``cell`` is missing or not numeric.
    """
    cell = F.get("fields", F.col("field_no"))
    cells = (
        text_files.data_lines(with_scenario_fields(summaries))
        .withColumns(
            {"fields": F.split("line_text", ","), "hour_no": F.col("position")}
        )
        .withColumns({"id1": trim(F.get("fields", 0)), "id2": trim(F.get("fields", 1))})
        .select("*", F.inline("scenarios"))
        .withColumns({"cell": cell, "capacity_factor": cell})
    )
    passthrough_cols = summaries.drop(*SUMMARY_COLUMNS).columns
    cells = cells.select(
        *passthrough_cols,
        "scenario",
        "hour_no",
        "id1",
        "id2",
        "cell",
        "capacity_factor",
    )
    return coerce_numeric(cells, ["capacity_factor"])


def unusable_files(summaries: DataFrame) -> DataFrame:
    """Return the files that have no header or no data lines."""
    problem = F.when(F.isnull("header"), "no_header").otherwise("no_data_lines")
    return summaries.filter(F.col("n_data_lines") == 0).select(
        "file_path", problem.alias("problem")
    )


def validate_files(
    input_files: DataFrame, preamble: int, well_named: Column
) -> DataFrame:
    """Return each file's ``verdict``, ``n_scenarios``, ``n_hours`` and ``n_bad_cells``.

    The verdict is the first matching status among ``bad_name``, ``empty``, ``no_header``,
    ``no_scenarios``, ``no_data`` and ``no_values``, otherwise ``ok``. Files that fail the
    ``well_named`` condition are not read. Cells are counted map-side and are never shuffled.
    """
    text_files = read_text_files(input_files, preamble, well_named)
    summaries = materialize(text_files.summaries())
    value_counts = parse_profile_cells(text_files, summaries).groupBy("file_path")
    value_counts = value_counts.agg(F.count("capacity_factor").alias("n_values"))
    n_scenarios = F.coalesce(F.array_size("scenarios"), F.lit(0)).cast("bigint")
    n_hours = F.col("n_data_lines")
    n_values = F.coalesce("n_values", F.lit(0))
    status = (
        F.when(~well_named, "bad_name")
        .when(F.col("n_lines") == 0, "empty")
        .when(F.isnull("header"), "no_header")
        .when(n_scenarios == 0, "no_scenarios")
        .when(n_hours == 0, "no_data")
        .when(n_values == 0, "no_values")
        .otherwise(STATUS_OK)
    )
    return (
        with_scenario_fields(summaries)
        .join(value_counts, "file_path", "left")
        .select(
            "file_path",
            status.alias("verdict"),
            n_scenarios.alias("n_scenarios"),
            n_hours.alias("n_hours"),
            (n_scenarios * n_hours - n_values).alias("n_bad_cells"),
        )
    )


def filter_files_with_cells(summaries: DataFrame) -> DataFrame:
    """Return the files that have at least one scenario and one data line."""
    has_cells = (F.size("scenarios") > 0) & (F.col("n_data_lines") > 0)
    return with_scenario_fields(summaries).filter(has_cells)


def with_scenario_fields(summaries: DataFrame) -> DataFrame:
    """Add ``scenarios``, an array of each header's scenario labels and 0-based field indexes."""
    labels = F.transform(
        F.split("header", ","),
        lambda text, field_no: F.when(field_no >= 2, scenario_label(text)).otherwise(
            ""
        ),
    )
    scenarios = F.transform(
        F.array_distinct(F.array_remove("labels", "")),
        lambda label: F.struct(
            label.alias("scenario"),
            (F.array_position("labels", label) - 1).cast("int").alias("field_no"),
        ),
    )
    return (
        summaries.withColumn("labels", labels)
        .withColumn("scenarios", scenarios)
        .drop("labels")
    )

"""Jobs that process raw profile deliveries.

They read the files under ``files_dir`` (one subdirectory per delivery) if it is given, and
otherwise the ``profile_lines`` table in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.operators import curves, mapping, model_input, profiles
from windtally.operators.tidy import (
    filter_scenarios,
    status_counts,
    union_all,
    filter_not_null,
)
from windtally.plans.study_data import StudyData
from windtally.runtime.scratch import coalesce_if_small, materialize
from windtally.sinks.exports import write_model_input
from windtally.sinks.output import Output
from windtally.sinks.tables import Spread, write_table
from windtally.sources import profile_files
from windtally.sources.folders import load_delivered_files, load_setup_files
from windtally.sources.model_input import read_written_input
from windtally.sources.profile_files import (
    PREAMBLE_LINES,
    WS_SCHEME,
    YEAR_SCHEME,
    NamingScheme,
)
from windtally.sources.tables import (
    validate_table_columns,
    collect_partition_values,
    read_partitions,
)
from windtally.sources.text_files import SUMMARY_COLUMNS, read_text_files
from windtally.study import MODEL_VARIANT, Scenarios

_DELIVERY_KEYS = ["delivery"]


def profile_file_catalog(
    spark: SparkSession, data_dir: str, *, files_dir: str | None = None
) -> DataFrame:
    """List delivered files with metadata parsed from their names, and flag those the study uses."""
    paths = (
        load_delivered_files(spark, data_dir, files_dir).select("file_path").distinct()
    )
    catalog = profile_files.build_file_catalog(paths)
    return profile_files.select_inputs(
        catalog, _get_required_pairs(StudyData(spark, data_dir))
    )


def missing_profile_files(
    spark: SparkSession, data_dir: str, *, files_dir: str | None = None
) -> DataFrame:
    """List the required zones that are missing and need redelivery, per delivery and technology."""
    catalog = profile_file_catalog(spark, data_dir, files_dir=files_dir)
    return mapping.find_missing_inputs(
        _get_required_pairs(StudyData(spark, data_dir)), catalog
    )


def profile_file_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Parse all recognised profile files into one typed table of cells, partitioned by delivery.

    The ``unusable_files`` report lists files with no header or no data lines.
    """
    is_profile = profile_files.is_profile_file(F.col("file_path"))
    text_files = read_text_files(
        load_delivered_files(spark, data_dir, files_dir), PREAMBLE_LINES, is_profile
    )
    catalog = materialize(profile_files.build_file_catalog(text_files.summaries()))
    recognised = filter_not_null(catalog, "scheme").select(
        "file_path", "delivery", *SUMMARY_COLUMNS
    )
    with Output(spark, out_dir) as out:
        out.report("unusable_files", profile_files.unusable_files(recognised))
        cells = profile_files.parse_profile_cells(text_files, recognised).drop("cell")
        return out.table("profile_cells", cells, _DELIVERY_KEYS, covering=catalog).drop(
            "delivery"
        )


def profile_file_validation(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    setups_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Validate every delivered zone profile and every stored region profile before a run.

    ``files_dir`` holds the deliveries and ``setups_dir`` the setups. If neither is given, both are
    read from the tables in the data directory. Every CSV file gets a validation status, including
    empty files and files the study does not need; see ``validate_files``. The ``unusable_files``
    report lists the files that are not ``ok``, and ``file_verdicts`` counts the files per status.
    """
    path = F.col("file_path")
    from_tables = not (files_dir or setups_dir)
    validated_dfs = []
    is_csv = F.lower(path).endswith(".csv")
    if files_dir or from_tables:
        zones = load_delivered_files(spark, data_dir, files_dir).filter(is_csv)
        has_valid_name = profile_files.is_profile_file(path)
        zones = profile_files.validate_files(zones, PREAMBLE_LINES, has_valid_name)
        validated_dfs.append(zones.select(F.lit("zone").alias("kind"), "*"))
    if setups_dir or from_tables:
        is_region_profile = path.rlike(
            rf"^[^/]+/{profile_files.REGION_PROFILE_FOLDERS}/[^/]+\z"
        )
        regions = load_setup_files(spark, data_dir, setups_dir).filter(
            is_csv & is_region_profile
        )
        regions = profile_files.validate_files(
            regions, preamble=0, well_named=F.lit(True)
        )
        validated_dfs.append(regions.select(F.lit("region").alias("kind"), "*"))
    statuses = materialize(union_all(*validated_dfs))
    with Output(spark, out_dir) as out:
        unusable = statuses.filter(F.col("verdict") != profile_files.STATUS_OK)
        out.report("unusable_files", unusable, ["kind", "file_path"])
        counts = status_counts(statuses, "kind", "verdict", name="n_files")
        out.report("file_verdicts", counts, ["kind", "verdict"])
    return statuses


def model_input_from_year_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    target_year: int = YEAR_SCHEME.target_year,
    first_weather_year: int = 1982,
    end_weather_year: int = 2020,
    variant_id: int = MODEL_VARIANT,
) -> DataFrame:
    """Build the model input from files with weather-year columns.

    ``end_weather_year`` is exclusive. See ``build_model_input``.
    """
    scenarios = [str(year) for year in range(first_weather_year, end_weather_year)]
    study = StudyData(spark, data_dir, scenarios)
    with Output(spark, out_dir) as out:
        return build_model_input(
            study, files_dir, out, YEAR_SCHEME, target_year, variant_id
        )


def model_input_from_ws_files(
    spark: SparkSession,
    data_dir: str,
    *,
    files_dir: str | None = None,
    out_dir: str | None = None,
    target_year: int = WS_SCHEME.target_year,
    scenarios: Scenarios = None,
    scenario_count: int = 36,
    variant_id: int = MODEL_VARIANT,
) -> DataFrame:
    """Build the model input from files with numbered weather scenarios.

    ``scenarios`` defaults to ``WS1`` through ``WS<scenario_count>``. See ``build_model_input``.
    """
    if scenarios is None:
        scenarios = [f"WS{number}" for number in range(1, scenario_count + 1)]
    study = StudyData(spark, data_dir, scenarios)
    with Output(spark, out_dir) as out:
        return build_model_input(
            study, files_dir, out, WS_SCHEME, target_year, variant_id
        )


def build_model_input(
    study: StudyData,
    files_dir: str | None,
    out: Output,
    scheme: NamingScheme,
    target_year: int,
    variant_id: int,
) -> DataFrame:
    """Convert each delivery independently from raw files to one model input CSV per scenario.

    Zone, region and shape B profiles are written as intermediate tables. Missing and unusable files
    are skipped, and the resulting gaps are reported. Every step overwrites its output, so the job
    is safe to rerun after an interruption. Returns the rows read back from the model input files.
    """
    spark, data_dir = study.spark, study.data_dir
    if not study.scenarios:
        raise ValueError("no weather scenarios to prepare")
    validate_table_columns(spark, data_dir, "plant_map", model_input.PLANT_MAP_COLUMNS)
    plant_map = study.table("plant_map")
    knots = study.knots()
    required = _get_required_pairs(study)

    # Read the lines only once: the catalog and its reports reuse one staged summary per file.
    path = F.col("file_path")
    files = load_delivered_files(spark, data_dir, files_dir).filter(scheme.names(path))
    text_files = read_text_files(
        files, PREAMBLE_LINES, wanted=path.contains(f"_{target_year:04d}")
    )
    scheme_files = profile_files.build_file_catalog(text_files.summaries()).filter(
        F.col("scheme") == scheme.name
    )
    catalog = profile_files.select_inputs(
        scheme_files, required, {scheme.name: target_year}
    )
    catalog = coalesce_if_small(materialize(catalog))
    selected = catalog.filter("selected")
    out.report("missing_files", mapping.find_missing_inputs(required, catalog))
    out.report("unusable_files", profile_files.unusable_files(selected))
    deliveries = collect_partition_values(catalog, _DELIVERY_KEYS)

    def write_and_reload(
        name: str, df: DataFrame, distribution: Spread = Spread.BY_SIZE
    ) -> DataFrame:
        write_table(
            df, out.path(name), _DELIVERY_KEYS, covering=deliveries, spread=distribution
        )
        return read_partitions(out.path(name), df.schema, deliveries)

    cells = profile_files.parse_profile_cells(text_files, selected)
    weights = study.zone_weights()
    zones = profiles.compute_unavailability(
        cells, F.col("capacity_factor"), _DELIVERY_KEYS
    )
    zones = write_and_reload("delivered_zone_profiles", zones)
    available = profile_files.filter_files_with_cells(selected)
    status = profiles.build_status(available, weights, _DELIVERY_KEYS)
    out.report("incomplete_regions", profiles.incomplete_regions(status))
    regions = profiles.region_profiles(zones, weights, _DELIVERY_KEYS, available)
    regions = write_and_reload("delivered_region_profiles", regions)
    shape_b = curves.shape_b(regions, plant_map, knots)
    shape_b = write_and_reload("delivered_shape_b_profiles", shape_b, Spread.AS_READ)

    all_profiles = model_input.combine_stored_shapes(regions, shape_b)
    expected = deliveries.withColumn(
        "scenario", F.explode(F.lit(sorted(set(study.scenarios))))
    )
    out.report(
        "coverage_gaps",
        model_input.coverage_gaps(plant_map, all_profiles, expected, _DELIVERY_KEYS),
    )
    plant_profiles = model_input.attach_profiles(
        plant_map, filter_scenarios(all_profiles, study.scenarios)
    )
    input_rows = model_input.to_model_input(plant_profiles, variant_id, _DELIVERY_KEYS)
    output_path = out.path("delivered_model_input")
    written = write_model_input(
        input_rows, output_path, ["delivery", "scenario"], covering=deliveries
    )
    out.report("scenario_files", model_input.file_status(written, expected))
    return read_written_input(output_path, written)


def _get_required_pairs(study: StudyData) -> DataFrame:
    return mapping.required_pairs(study.table("market_regions"))

"""Schemas of a study's input tables, as mappings from column name to SQL type."""

# The measures of a plant result row, in the order in which the market model writes them.
PLANT_MEASURES = (
    "merit_rank",
    "contribution",
    "capacity_revenue",
    "secondary_revenue",
    "minute_revenue",
    "var_cost",
    "available_mw",
    "capacity_mw",
    "dispatch_mw",
    "must_run_mw",
    "minute_reserve_mw",
    "secondary_reserve_mw",
    "free_mw",
    "availability",
    "revision_mw",
    "outage_mw",
    "running_hours",
    "start_cost",
)

_MAPPING_ENTRIES_TYPE = (
    "array<struct<technology:string,kwid:bigint,kwid_shape_a:bigint,kwid_shape_b:bigint,"
    "source_zones:array<string>,zones:array<struct<zone:string,capacity:double,weight:double>>>>"
)

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "plant_results": {
        "scenario": "string",
        "variant_id": "bigint",
        "plant_id": "bigint",
        "run_id": "bigint",
        "model_year": "int",
        "hour_no": "int",
        **dict.fromkeys(PLANT_MEASURES, "double"),
        "written_at": "timestamp",
    },
    "region_results": {
        "scenario": "string",
        "variant_id": "bigint",
        "region_id": "bigint",
        "run_id": "bigint",
        "model_year": "int",
        "hour_no": "int",
        "price": "double",
        "markup": "double",
        "start_cost": "double",
        "written_at": "timestamp",
    },
    "capacity_factors": {
        "zone_name": "string",
        "technology": "string",
        "target_year": "int",
        "scenario": "string",
        "hour_no": "int",
        "cell": "string",
    },
    "actual_vectors": {
        "scenario": "string",
        "sheet": "string",
        "series": "string",
        "row_no": "int",
        "cell": "string",
    },
    "model_inputs": {
        "vintage": "string",
        "scenario": "string",
        "variant_id": "bigint",
        "plant_id": "bigint",
        "hour_no": "int",
        "unavailability": "double",
        "rid": "string",
    },
    "profile_lines": {"file_path": "string", "line_no": "int", "line_text": "string"},
    "study_files": {
        "file_path": "string",
        "modified_at": "timestamp",
        "file_bytes": "binary",
    },
    "setup_files": {
        "file_path": "string",
        "modified_at": "timestamp",
        "file_bytes": "binary",
    },
    "market_regions": {
        "region_id": "bigint",
        "region_name": "string",
        "entries": _MAPPING_ENTRIES_TYPE,
    },
    "plants": {
        "plant_id": "bigint",
        "plant_name": "string",
        "region_id": "bigint",
        "selected": "boolean",
    },
    "plant_map": {
        "row_no": "bigint",
        "plant_id": "bigint",
        "region_name": "string",
        "region_id": "bigint",
        "technology": "string",
        "tech": "string",
        "shapetype": "string",
        "price_zone": "string",
    },
    "transfer_curves": {
        "tech": "string",
        "row_no": "int",
        "b_text": "string",
        "a_text": "string",
    },
    "low_cut_factors": {
        "variant_id": "bigint",
        "region_id": "bigint",
        "model_year": "int",
        "hour_no": "int",
        "low_cut": "double",
    },
}
TABLE_SCHEMAS["unrun_factors"] = TABLE_SCHEMAS["capacity_factors"]


def to_ddl(columns: dict[str, str]) -> str:
    """Format column names and types as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

"""Readers for a study's small, manually maintained CSV and YAML lookup files."""

from collections.abc import Mapping

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.functions.text import to_number, to_exact_integer
from windtally.operators.tidy import normalize_columns
from windtally.sources.schemas import TABLE_SCHEMAS, to_ddl
from windtally.sources.tables import CSV_OPTIONS

# The market model's header names for the two ID columns.
_MODEL_HEADER_ALIASES = {"kwid": "plant_id", "regid": "region_id"}


def read_lookup_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str]
) -> DataFrame:
    """Read a lookup CSV, normalize its headers and cast the columns to the given SQL types."""
    lookup_df = normalize_columns(
        spark.read.options(**CSV_OPTIONS).csv(path),
        list(column_types),
        _MODEL_HEADER_ALIASES,
    )
    typed_columns = {
        name: F.col(name).try_cast(data_type)
        for name, data_type in column_types.items()
    }
    for name in column_types.keys() & _MODEL_HEADER_ALIASES.values():
        typed_columns[name] = to_exact_integer(
            to_number(F.col(name)), F.col(name), column_types[name]
        )
    return lookup_df.withColumns(typed_columns)


def read_zone_mapping(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``region_zone_mapping`` section of a YAML file as ``region_name`` and ``entries``.

    The section maps each region to its technologies, and each technology to its plant IDs, its
    ``source_zones`` and, for a blend, its weighted ``zones``.
    """
    config = yaml.safe_load(spark.read.text(path, wholetext=True).first()["value"])
    regions = [
        (name, [_parse_entry(*item) for item in (technologies or {}).items()])
        for name, technologies in config["region_zone_mapping"].items()
    ]
    schema = to_ddl(
        {
            name: TABLE_SCHEMAS["market_regions"][name]
            for name in ("region_name", "entries")
        }
    )
    return spark.createDataFrame(regions, schema)


def _parse_entry(technology: str, fields: dict) -> dict:
    zones = [
        {
            "zone": zone,
            **{
                name: float(value)
                for name, value in zone_config.items()
                if value is not None
            },
        }
        for zone, zone_config in (fields.get("zones") or {}).items()
    ]
    return {**fields, "technology": technology, "zones": zones}

"""Parse the YAML configs of multiple setups into one DataFrame. Requires PyYAML on the executors."""

from collections.abc import Iterator

import pyarrow as pa
import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from windtally.functions.text import to_number
from windtally.runtime.scratch import materialize
from windtally.sources.listing import with_content

_PLANT_ID_FIELDS = ("kwid", "kwid_shape_a", "kwid_shape_b")
_ZONE_FIELDS = ("capacity", "weight")
_SCHEMA = """
    file_path string, problem string, target_year bigint, scenarios array<string>,
    entries array<struct<
        region_name: string, technology: string, kwid: bigint, kwid_shape_a: bigint,
        kwid_shape_b: bigint, source_zones: array<string>,
        zones: array<struct<zone: string, capacity: string, weight: string>>
    >>
"""

# YAML 1.1 tags: the string tag, and the types that an unquoted name can implicitly resolve to.
_YAML_STR_TAG = "tag:yaml.org,2002:str"
_YAML_SCALAR_TAGS = {
    f"tag:yaml.org,2002:{kind}" for kind in ("bool", "int", "float", "timestamp")
}


def read_configs(files_df: DataFrame) -> DataFrame:
    """Return each file's ``target_year``, distinct ``scenarios`` and zone mapping ``entries``.

    Missing settings are null. For an invalid config, only ``file_path`` and ``problem`` are set.
    """
    schema = to_arrow_schema(StructType.fromDDL(_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row | _parse_config(row["file_bytes"]) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(rows, schema)

    def cast_zone_fields(zone: Column) -> Column:
        numeric_fields = (to_number(zone[name]).alias(name) for name in _ZONE_FIELDS)
        return F.struct(zone["zone"].alias("zone"), *numeric_fields)

    content_df = with_content(files_df).select("file_path", "file_bytes")
    entries = F.transform(
        "entries",
        lambda entry: entry.withField(
            "zones", F.transform(entry["zones"], cast_zone_fields)
        ),
    )
    return materialize(
        content_df.mapInArrow(parse_batches, _SCHEMA).withColumn("entries", entries)
    )


def _parse_config(content: bytes) -> dict:
    try:
        config = _as_dict(_load_yaml(content))
    except (
        yaml.YAMLError,
        ValueError,
        LookupError,
        AttributeError,
        RecursionError,
    ) as error:
        return {"problem": "invalid YAML: " + " ".join(str(error).split())}
    regions = config.get("region_zone_mapping")
    entries = [
        {"region_name": region, "technology": technology, **_parse_entry(entry)}
        for region, technologies in _as_dict(regions).items()
        for technology, entry in _as_dict(technologies).items()
        if isinstance(entry, dict)
    ]
    return {
        "target_year": _as_int64(config.get("target_year")),
        "scenarios": _parse_scenarios(_as_dict(config.get("weather_years"))) or None,
        "entries": entries if isinstance(regions, dict) else None,
    }


def _load_yaml(content: bytes) -> object:
    """Load YAML, keeping keys and list items as strings so that region NO is not parsed as false."""
    loader = yaml.SafeLoader(content)
    root = loader.get_single_node()
    stack, visited = [root], set()

    def to_string_node(node: yaml.Node) -> yaml.Node:
        return (
            yaml.ScalarNode(_YAML_STR_TAG, node.value)
            if node.tag in _YAML_SCALAR_TAGS
            else node
        )

    while stack:
        if id(node := stack.pop()) in visited:
            continue
        visited.add(id(node))
        if isinstance(node, yaml.MappingNode):
            stack += [value for _, value in node.value]
            node.value = [(to_string_node(key), value) for key, value in node.value]
        elif isinstance(node, yaml.SequenceNode):
            stack += node.value
            node.value = list(map(to_string_node, node.value))
    return root and loader.construct_document(root)


def _parse_scenarios(weather_years: dict) -> list[str]:
    if (count := _as_int64(weather_years.get("count"))) is not None:
        return [f"WS{number}" for number in range(1, count + 1)]
    if (names := _parse_names(weather_years.get("list"))) is not None:
        return [name for name in dict.fromkeys(names) if name is not None]
    start = _as_int64(weather_years.get("start"))
    end = _as_int64(weather_years.get("end"))
    return [] if None in (start, end) else list(map(str, range(start, end)))


def _parse_entry(fields: dict) -> dict:
    zones = [
        {"zone": zone}
        | {name: str(_as_dict(zone_config).get(name)) for name in _ZONE_FIELDS}
        for zone, zone_config in _as_dict(fields.get("zones")).items()
    ]
    return {name: _as_int64(fields.get(name)) for name in _PLANT_ID_FIELDS} | {
        "source_zones": _parse_names(fields.get("source_zones")),
        "zones": zones if isinstance(fields.get("zones"), dict) else None,
    }


def _as_dict(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def _parse_names(value: object) -> list[str | None] | None:
    if isinstance(value, list):
        return [item if isinstance(item, str) else None for item in value]
    return None


def _as_int64(value: object) -> int | None:
    return value if type(value) is int and -(2**63) <= value < 2**63 else None

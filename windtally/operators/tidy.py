"""Generic DataFrame helpers for validation, type coercion, filtering, lookups and unions."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.functions.calendar import is_valid_hour
from windtally.functions.text import to_number
from windtally.runtime.scratch import broadcast_if_small
from windtally.study import Scenarios, YearRange

_CROSS_JOIN_PARTITIONS = 16


def require_columns(
    df: DataFrame, required: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise a ``ValueError`` listing the missing required columns, if there are any."""
    missing = [name for name in required if name not in df.columns]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")


def normalize_columns(
    df: DataFrame, required: Sequence[str], rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Trim and lowercase column names, apply ``rename``, and select the required columns."""
    names = [name.strip().lower() for name in df.columns]
    renamed = df.toDF(*((rename or {}).get(name, name) for name in names))
    require_columns(renamed, required)
    return renamed.select(*required)


def coerce_numeric(
    df: DataFrame, columns: Iterable[str], decimal_comma: bool = False
) -> DataFrame:
    """Cast string columns to double; non-numeric values become null."""
    return df.withColumns(
        {name: to_number(F.col(name), decimal_comma) for name in columns}
    )


def filter_scenarios(df: DataFrame, scenarios: Scenarios) -> DataFrame:
    """Filter to the given scenarios, or keep all rows if ``scenarios`` is ``None``."""
    return (
        df if scenarios is None else df.filter(F.col("scenario").isin(list(scenarios)))
    )


def filter_valid_hours(df: DataFrame, years: YearRange | None = None) -> DataFrame:
    """Filter to hours 1 to 8760 and, optionally, to a range of model years."""
    valid = df.filter(is_valid_hour(F.col("hour_no")))
    return valid.filter(F.col("model_year").between(*years)) if years else valid


def explode_years(df: DataFrame, column: str, years: YearRange) -> DataFrame:
    """Repeat each row of a small DataFrame, such as scenario labels, for every year in a range."""
    return df.withColumn(column, F.explode(F.sequence(*map(F.lit, years))))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any given column. Unlike ``dropna``, this allows filter pushdown."""
    return df.filter(
        reduce(Column.__and__, (F.col(name).isNotNull() for name in columns))
    )


def label(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    name: str,
    default: Column | None = None,
) -> DataFrame:
    """Left-join the column ``name`` from a lookup table. Unmatched keys get null or the default."""
    joined = df.join(broadcast_if_small(dimension.select(key, name)), key, "left")
    value = F.col(name) if default is None else F.coalesce(name, default)
    return joined.select(*df.columns, value.alias(name))


def build_expected_rows(keys: DataFrame, reference: DataFrame) -> DataFrame:
    """Cross join keys with a manually maintained reference list, for missing-data reports.

    The result is as large as the final report, so pass distinct keys, never hourly rows. The
    reference list is joined in hash buckets, so it does not have to fit into one task.
    """
    bucketed = reference.withColumn(
        "slice", F.pmod(F.hash(*reference.columns), _CROSS_JOIN_PARTITIONS)
    )
    bucket_ids = F.explode(F.sequence(F.lit(0), F.lit(_CROSS_JOIN_PARTITIONS - 1)))
    expected = keys.withColumn("slice", bucket_ids).join(
        broadcast_if_small(bucketed), "slice"
    )
    return expected.drop("slice")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Apply ``union_all`` and remove duplicate rows."""
    return union_all(*dfs).distinct()


def status_counts(df: DataFrame, *columns: str, name: str = "n_rows") -> DataFrame:
    """Count rows grouped by the given columns."""
    return df.groupBy(*columns).agg(F.count("*").alias(name))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the greatest row per key, comparing ``order_by`` columns in order; null sorts lowest.

    Unlike a window function, the aggregate reduces a hot key before the shuffle.
    """
    max_rows = df.groupBy(*keys).agg(F.max(F.struct(*order_by)).alias("winner"))
    return max_rows.select(*keys, "winner.*")

"""Reconciliation of the old and regenerated versions of the model input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.text import trim
from windtally.operators.tidy import label, status_counts, filter_not_null
from windtally.runtime.scratch import broadcast_if_small
from windtally.study import NEW_VINTAGE, OLD_VINTAGES, SHAPE_A, SHAPE_B

# Comparison categories in report order, and the placeholder name for unknown plants.
MATCH, DIFFERENT, ONLY_OLD, ONLY_NEW, ABSENT = CATEGORIES = (
    "Match",
    "Different",
    "Only in OLD",
    "Only in NEW",
    "-",
)
_UNKNOWN_PLANT_FORMAT = "KWID_%d_unbekannt"

PLANT_SERIES_KEYS = ["scenario", "plant_id"]


def split_by_version(model_inputs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split plant rows into the old version (including its supplement) and the new version."""
    plant_rows = filter_not_null(model_inputs, "plant_id").withColumn(
        "rid", F.nullif("rid", F.lit(""))
    )
    old = plant_rows.filter(F.col("vintage").isin(*OLD_VINTAGES))
    new = plant_rows.filter(F.col("vintage") == NEW_VINTAGE)
    return old.drop("vintage"), new.drop("vintage")


def compare_key_presence(
    old: DataFrame, new: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each distinct combination of ``keys`` with ``in_old`` and ``in_new`` flags."""
    return (
        _union_versions(old.select(*keys), new.select(*keys))
        .groupBy(*keys)
        .agg(*_presence_flags())
    )


def diff_by_key(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare each key's rows as sets, ignoring order and duplicates and treating nulls as equal.

    Rows are matched by grouping on all columns, so no single task has to collect a key's rows.
    """
    n_old = F.count_if("in_old")
    n_new = F.count_if("in_new")
    category = (
        F.when(n_new == 0, ONLY_OLD)
        .when(n_old == 0, ONLY_NEW)
        .when(F.bool_and(F.col("in_old") & F.col("in_new")), MATCH)
        .otherwise(DIFFERENT)
    )
    return (
        compare_key_presence(old, new, old.columns)
        .groupBy(*keys)
        .agg(
            category.alias("category"), n_old.alias("old_rows"), n_new.alias("new_rows")
        )
    )


def hourly_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the added, removed and changed hours of plants present in both versions."""
    combined = filter_not_null(_union_versions(old, new), "hour_no")
    value = F.col("unavailability")
    hourly_values = combined.groupBy(*PLANT_SERIES_KEYS, "hour_no").agg(
        *_presence_flags(),
        F.max(F.when(~F.col("is_new"), value)).alias("old_value"),
        F.max(F.when(F.col("is_new"), value)).alias("new_value"),
    )
    change_kind = (
        F.when(~F.col("in_old"), "added")
        .when(~F.col("in_new"), "removed")
        .when(~F.col("old_value").eqNullSafe(F.col("new_value")), "changed")
    )
    changes = hourly_values.select(
        *PLANT_SERIES_KEYS,
        "hour_no",
        change_kind.alias("change_kind"),
        "old_value",
        "new_value",
        (F.col("new_value") - F.col("old_value")).alias("delta"),
    )
    common_plants = (
        combined.groupBy(*PLANT_SERIES_KEYS)
        .agg(*_presence_flags())
        .filter("in_old AND in_new")
    )
    return filter_not_null(changes, "change_kind").join(
        common_plants.select(*PLANT_SERIES_KEYS), PLANT_SERIES_KEYS
    )


def shape_pairs(plants: DataFrame) -> DataFrame:
    """Pair plants whose names differ only in the ``_shape_a`` or ``_shape_b`` suffix.

    Names are trimmed and lowercased before matching. For duplicate names, the highest id is used.
    """
    normalized_name = F.lower(trim(F.col("plant_name")))

    def get_shape_plant(shape: str) -> Column:
        return F.max(
            F.when(
                normalized_name.endswith(f"_{shape}"),
                F.struct("plant_id", "plant_name"),
            )
        )

    candidate_pairs = plants.groupBy(
        F.left(normalized_name, F.length(normalized_name) - len(SHAPE_A))
    ).agg(get_shape_plant(SHAPE_A).alias("a"), get_shape_plant(SHAPE_B).alias("b"))
    return filter_not_null(candidate_pairs, "a", "b").select(
        F.col("a.plant_id").alias("a_plant_id"),
        F.col("a.plant_name").alias("a_name"),
        F.col("b.plant_id").alias("b_plant_id"),
        F.col("b.plant_name").alias("b_name"),
    )


def swap_ids(df: DataFrame, pairs: DataFrame, column: str = "plant_id") -> DataFrame:
    """Swap the two ids of each pair in ``column``, leaving unpaired ids unchanged."""
    swap_map = F.create_map("a_plant_id", "b_plant_id", "b_plant_id", "a_plant_id")
    partner_lookup = pairs.select(F.explode(swap_map).alias(column, "partner_id"))
    joined = df.join(broadcast_if_small(partner_lookup), column, "left")
    return joined.withColumn(column, F.coalesce("partner_id", column)).select(
        *df.columns
    )


def with_plant_name(
    df: DataFrame,
    plants: DataFrame,
    id_column: str = "plant_id",
    name_column: str = "plant_name",
) -> DataFrame:
    """Look up the plant name by ``id_column``, falling back to a placeholder containing the id."""
    name_lookup = plants.select(
        F.col("plant_id").alias(id_column), F.col("plant_name").alias(name_column)
    )
    return label(
        df,
        name_lookup,
        id_column,
        name_column,
        F.format_string(_UNKNOWN_PLANT_FORMAT, id_column),
    )


def swap_outcomes(old: DataFrame, new: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return each plant's category ``before`` and ``after`` swapping paired ids in ``old``."""
    before, after = (
        diff_by_key(baseline, new, PLANT_SERIES_KEYS).select(
            *PLANT_SERIES_KEYS, F.col("category").alias(name)
        )
        for name, baseline in (("before", old), ("after", swap_ids(old, pairs)))
    )
    return before.join(after, PLANT_SERIES_KEYS, "full")


def swap_counts(outcomes: DataFrame) -> DataFrame:
    """Count plants per category for both comparisons in ``swap_outcomes``."""
    unpivoted = outcomes.unpivot(
        "scenario", ["before", "after"], "comparison", "category"
    )
    return status_counts(
        filter_not_null(unpivoted, "category"), *unpivoted.columns, name="n_plants"
    )


def swap_report(outcomes: DataFrame, pairs: DataFrame, plants: DataFrame) -> DataFrame:
    """Report the category of each plant's old series under its original and its swapped id.

    This shows whether the two versions differ only in having shapes A and B swapped.
    """
    pair_window = Window.partitionBy("scenario", F.least("plant_id", "partner"))
    category_after_by_id = F.map_from_entries(
        F.collect_list(F.struct("plant_id", "after")).over(pair_window)
    )
    report = swap_ids(
        outcomes.withColumn("partner", F.col("plant_id")), pairs, "partner"
    ).select(
        "scenario",
        F.col("plant_id").alias("plant_id_before"),
        F.coalesce("before", F.lit(ABSENT)).alias("category_before"),
        F.col("partner").alias("plant_id_after"),
        F.coalesce(
            F.try_element_at(category_after_by_id, "partner"), F.lit(ABSENT)
        ).alias("category_after"),
    )
    output_columns = []
    for suffix in ("before", "after"):
        report = with_plant_name(report, plants, f"plant_id_{suffix}", f"name_{suffix}")
        output_columns += [f"plant_id_{suffix}", f"name_{suffix}", f"category_{suffix}"]
    position = F.row_number().over(
        Window.partitionBy("scenario").orderBy(*_report_order())
    )
    return report.select("scenario", position.alias("position"), *output_columns)


def order_report(report: DataFrame, limit: int | None = None) -> DataFrame:
    """Sort a swap report by scenario, category and plant, with an optional row limit."""
    ordered = report.orderBy("scenario", *_report_order())
    return ordered if limit is None else ordered.limit(limit)


def _report_order() -> list[Column]:
    category_rank = F.array_position(F.lit(list(CATEGORIES)), F.col("category_before"))
    return [category_rank, F.col("plant_id_before")]


def _union_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    return old.withColumn("is_new", F.lit(False)).unionByName(
        new.withColumn("is_new", F.lit(True))
    )


def _presence_flags() -> list[Column]:
    return [
        F.bool_or(~F.col("is_new")).alias("in_old"),
        F.bool_or("is_new").alias("in_new"),
    ]

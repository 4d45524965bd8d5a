"""Measure how data cleaning filters overlap and what each removes under every filter ordering.

Each document is evaluated once against all filters, producing a bitmask of the filters it fails.
The number of documents removed at any step of any ordering is a sum over the per-mask counts. These
counts are additive across batches, and each corpus group has only a few regardless of its size.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.columns import WORD_PATTERN, typed_literal, sanitize_text
from windtally.llm.exact_copies import flag_exact_duplicates
from windtally.runtime.scratch import materialize

# The report has one row per step of each permutation: 35,280 rows per group at this limit.
MAX_FILTERS = 7


def standard_filters() -> dict[str, Column]:
    """Return filters for short (A), repetitive (B), uppercase-heavy (C) and markup (D) text."""
    text = sanitize_text()
    words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    n_words = F.size(words).cast("long")
    n_uppercase = F.regexp_count(text, F.lit("[A-Z]")).cast("long")
    return {
        "A": n_words < 100,
        "B": 100 * F.size(F.array_distinct(words)).cast("long") < 80 * n_words,
        "C": 10 * n_uppercase > F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    filters: Mapping[str, Column],
    dedup_filter_name: str = "E",
    group_col: str = "lang",
) -> DataFrame:
    """Build the filter order report for ``filters`` plus an exact deduplication filter.

    Filter names, including ``dedup_filter_name``, must be single letters. See
    ``count_by_failure_mask`` for the inputs and edge cases.
    """
    filter_names = [*filters, dedup_filter_name]
    _validate_filter_names(filter_names)
    return build_filter_order_report(
        count_by_failure_mask(docs, labels, list(filters.values()), group_col),
        filter_names,
    )


def count_by_failure_mask(
    docs: DataFrame,
    labels: DataFrame,
    fail_conditions: Sequence[Column],
    group_col: str = "lang",
) -> DataFrame:
    """Count total, good and toxic documents per ``part`` (the ``group_col`` value) and ``mask``.

    Bit ``i`` of the mask is set when ``fail_conditions[i]`` is true; null counts as a pass. The
    next bit marks duplicates of a text that has a smaller id anywhere in the table, as detected by
    ``flag_exact_duplicates``. ``labels`` must have ``doc_id``, ``quality`` and ``toxic`` columns.

    Null groups and null texts are treated as empty strings, and long texts are not truncated. Every
    row is counted, including those with a null or duplicate id. A document is good or toxic if any
    of its labels has a 1 in the corresponding column; labels with no matching document are ignored.
    Either table may be empty, and extra columns are ignored.
    """
    bits = [
        F.coalesce(condition, F.lit(False)).cast("int") * 2**i
        for i, condition in enumerate(fail_conditions)
    ]
    details = F.struct(
        sanitize_text(group_col).alias("part"), sum(bits, F.lit(0)).alias("mask")
    )
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.bool_or(F.col("quality") == 1).alias("good"),
        F.bool_or(F.col("toxic") == 1).alias("toxic"),
    )
    # Materialize the labels so Spark can split the join when doc_id is heavily skewed.
    flagged = flag_exact_duplicates(docs, details).join(
        materialize(doc_labels), "doc_id", "left"
    )
    mask = F.col("details.mask") + F.col("is_copy").cast("int") * 2 ** len(
        fail_conditions
    )
    return flagged.groupBy(F.col("details.part").alias("part"), mask.alias("mask")).agg(
        F.count("*").alias("n_docs"),
        F.count_if("good").alias("n_good"),
        F.count_if("toxic").alias("n_toxic"),
    )


def build_filter_order_report(
    mask_counts: DataFrame, filter_names: Sequence[str]
) -> DataFrame:
    """Return filter statistics with one row per ``part``, ``filter_order`` and ``step``.

    ``mask_counts`` is the output of ``count_by_failure_mask``, or a union of such outputs.

    Each row counts the group's documents that are ``kept`` after the step, are ``removed`` by it,
    fail its filter but were removed earlier (``redundant``), and fail only its filter
    (``unique_fails``). ``good_lost`` and ``toxic_lost`` count the removed documents with each
    label. ``shapley`` is the filter's total removals across all permutations; divide it by the
    number of permutations to get the filter's Shapley value.
    """
    _validate_filter_names(filter_names)
    bit_by_name = {name: 2**i for i, name in enumerate(filter_names)}
    steps = [
        {
            "filter_order": "".join(order),
            "step": i + 1,
            "own": bit_by_name[name],
            "earlier": sum(map(bit_by_name.get, order[:i])),
        }
        for order in permutations(filter_names)
        for i, name in enumerate(order)
    ]
    steps = typed_literal(
        steps, "array<struct<filter_order:string,step:int,own:int,earlier:int>>"
    )

    def sum_if(condition: Column, count: Column) -> Column:
        return F.sum(F.when(condition, count).otherwise(0))

    mask, n_docs = F.col("mask"), F.col("n_docs")
    fails_current, fails_earlier = (
        mask.bitwiseAND(F.col(col_name)) != 0 for col_name in ("own", "earlier")
    )
    # Among the filters a document fails, each comes first in the same number of permutations.
    n_orders = (
        math.factorial(len(filter_names)) / F.greatest(F.bit_count(mask), F.lit(1))
    ).cast("long")
    return (
        mask_counts.select("*", F.inline(steps))
        .groupBy("part", "filter_order", "step")
        .agg(
            sum_if(~fails_current & ~fails_earlier, n_docs).alias("kept"),
            sum_if(fails_current & ~fails_earlier, n_docs).alias("removed"),
            sum_if(fails_current & fails_earlier, n_docs).alias("redundant"),
            sum_if(mask == F.col("own"), n_docs).alias("unique_fails"),
            sum_if(fails_current & ~fails_earlier, F.col("n_good")).alias("good_lost"),
            sum_if(fails_current & ~fails_earlier, F.col("n_toxic")).alias(
                "toxic_lost"
            ),
            sum_if(fails_current, n_docs * n_orders).alias("shapley"),
        )
    )


def _validate_filter_names(names: Sequence[str]) -> None:
    if {len(name) for name in names} != {1} or not len(set(names)) == len(
        names
    ) <= MAX_FILTERS:
        raise ValueError(
            f"name at most {MAX_FILTERS} filters, each by a letter of its own"
        )

"""Column expressions and small DataFrame helpers shared by the corpus operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` as a long and sanitized ``text``, so other columns cannot conflict."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def row_key() -> Column:
    """Return a document's join key, which also works when ids are null or duplicated."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    The optimizer may inline a column into the lambda of an array function, where it would be
    recomputed for every element. Binding it as a lambda argument prevents that.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_sums(values: Column, start: int = 0) -> Column:
    """Return ``start`` followed by the running total after each element of an integer array."""
    initial = F.array(F.lit(start).cast("long"))
    return F.aggregate(
        values, initial, lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x)
    )


def collect_by_slot(slot: Column, value: Column, n_slots: int) -> Column:
    """Aggregate values into an array ordered by unique, zero-based slot, skipping empty slots."""
    slots = F.sequence(F.lit(0), F.lit(n_slots - 1))
    return let(
        F.map_from_entries(F.collect_list(F.struct(slot, value))),
        lambda by_slot: F.array_compact(
            F.transform(slots, lambda i: F.try_element_at(by_slot, i))
        ),
    )


def typed_literal(value: object, data_type: str) -> Column:
    """Convert nested lists and dicts to a single literal of the given type."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def uniform_hash(*columns: Column | str) -> Column:
    """Hash columns to a uniformly distributed number in (0, 1], reproducible across clusters."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 11) + 1) / float(1 << 53)


def bounded_sample(docs: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic, uniform sample of at most ``max_rows`` documents."""
    sample_key = uniform_hash("doc_id", "text")
    fraction = 2 * max_rows / max(docs.count(), 1)
    return docs.filter(sample_key <= fraction).orderBy(sample_key).limit(max_rows)

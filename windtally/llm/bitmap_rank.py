"""Rank ids within their group using bitmap population counts instead of a sort.

Each group's ids are stored as a compressed bitmap. A container covers 4,096 ids in 64 words and
stores only the non-zero words, with a mask recording which are present. It also stores the number
of ids preceding each word, so a rank query takes two population counts and two additions. Tasks
pre-aggregate their bits before the shuffle, and a large group simply spans many containers.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.llm.columns import prefix_sums, collect_by_slot
from windtally.operators.ordering import number_rows_by_range
from windtally.runtime.scratch import materialize

_WORD_BITS, _CONTAINER_BITS = 6, 12

# Null ids go in a container that sorts before the one holding the minimum long.
_NULL_ID_CONTAINER = -(1 << 63 - _CONTAINER_BITS) - 1

# At each directory level above the containers, a window partition sums at most 2 ** 18 entries.
_DIRECTORY_BITS = 18


def build_id_bitmaps(df: DataFrame, group_col: str, key_col: str) -> DataFrame:
    """Build the bitmap containers of each group from the long column ``key_col``.

    Each container has an ``occupied`` mask, its ``words`` and their starting ``ranks``. A word's
    ``surplus`` counts the rows that set no additional bit because their id is null or duplicated.
    """
    container, word_no, bit = _bitmap_coordinates(F.col(key_col))
    words = df.groupBy(
        group_col, container.alias("block"), word_no.alias("word_no")
    ).agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n_rows"))
    word = F.struct("bits", (F.col("n_rows") - F.bit_count("bits")).alias("surplus"))
    containers = words.groupBy(group_col, "block").agg(
        F.bit_or(_bit_mask(F.col("word_no"))).alias("occupied"),
        collect_by_slot(
            F.col("word_no"), word, 1 << _CONTAINER_BITS - _WORD_BITS
        ).alias("words"),
        F.sum("n_rows").alias("n_rows"),
    )
    row_counts = F.transform("words", lambda w: F.bit_count(w["bits"]) + w["surplus"])
    return containers.withColumn("ranks", prefix_sums(row_counts))


def rank_rows(df: DataFrame, group_col: str, key_col: str, tie: str) -> DataFrame:
    """Add each row's zero-based ``position`` in its group by ascending key, and the ``group_size``.

    Null keys come first, and ties are broken by the ``tie`` column. A bitmap cannot distinguish
    tied rows, so only the rows in words with null or duplicate keys fall back to a sort.
    ``group_col`` must not be null. ``df`` is read more than once, so it should be materialized.
    """
    bitmaps = materialize(build_id_bitmaps(df, group_col, key_col))
    directory = _add_block_offsets(bitmaps, group_col, 64 - _CONTAINER_BITS)

    container, word_no, bit = _bitmap_coordinates(F.col(key_col))
    word_index = _count_bits_below(F.col("occupied"), _bit_mask(word_no))
    word = F.col("words")[word_index]
    ranked = (
        df.withColumn("block", container)
        .join(directory, [group_col, "block"])
        .select(
            *df.columns,
            F.col("group_size").alias("n_members"),
            (F.col("start") + F.col("ranks")[word_index]).alias("word_start"),
            _count_bits_below(word["bits"], bit).alias("in_word"),
            (word["surplus"] > 0).alias("crowded"),
        )
    )
    if not bitmaps.filter(F.array_max("words.surplus") > 0).isEmpty():
        order = [F.col(key_col), F.col(tie)]
        reranked = number_rows_by_range(
            ranked.filter("crowded"), [group_col, "word_start"], order
        )
        reranked = reranked.withColumn("in_word", F.col("position") - 1).select(
            *ranked.columns
        )
        ranked = ranked.filter(~F.col("crowded")).unionByName(reranked)
    position = (F.col("word_start") + F.col("in_word")).alias("position")
    return ranked.select(*df.columns, position, F.col("n_members").alias("group_size"))


def _add_block_offsets(blocks: DataFrame, group_col: str, block_bits: int) -> DataFrame:
    """Add ``start``, the number of rows in the group's preceding blocks, and ``group_size``."""

    def count_preceding(*partition_cols: str) -> Column:
        return (
            F.sum("n_rows").over(Window.partitionBy(*partition_cols).orderBy("block"))
            - n_rows
        )

    n_rows = F.col("n_rows")
    if block_bits <= _DIRECTORY_BITS:
        group_size = F.sum(n_rows).over(Window.partitionBy(group_col))
        return blocks.withColumns(
            {"start": count_preceding(group_col), "group_size": group_size}
        )
    parent = F.shiftright("block", _DIRECTORY_BITS)
    totals = blocks.groupBy(group_col, parent.alias("block")).agg(
        F.sum(n_rows).alias("n_rows")
    )
    parents = _add_block_offsets(totals, group_col, block_bits - _DIRECTORY_BITS)
    parents = parents.select(
        group_col, F.col("block").alias("parent"), "start", "group_size"
    )
    joined = blocks.withColumn("parent", parent).join(parents, [group_col, "parent"])
    return joined.withColumn(
        "start", F.col("start") + count_preceding(group_col, "parent")
    ).drop("parent")


def _bitmap_coordinates(key: Column) -> tuple[Column, Column, Column]:
    """Return an id's container, its word number in the container, and its bit mask in the word."""
    container = F.coalesce(
        F.shiftright(key, _CONTAINER_BITS), F.lit(_NULL_ID_CONTAINER)
    )
    offset = F.coalesce(F.pmod(key, 1 << _CONTAINER_BITS), F.lit(0)).cast("int")
    return (
        container,
        F.shiftright(offset, _WORD_BITS),
        _bit_mask(offset % (1 << _WORD_BITS)),
    )


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)


def _count_bits_below(word: Column, bit: Column) -> Column:
    # The highest bit is the sign bit, so subtracting one from its mask would overflow.
    lower_mask = F.when(bit > 0, bit - 1).otherwise(F.bitwise_not(bit))
    return F.bit_count(word.bitwiseAND(lower_mask))

"""Read delimited text files with a header, either from whole files or from a table of lines."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windtally.functions.text import non_blank_lines, is_blank
from windtally.runtime.scratch import (
    coalesce_if_small,
    materialize,
    prepare_aggregate_lookup,
)
from windtally.sources.listing import PART_BYTES, is_file_listing, read_text_parts

SUMMARY_COLUMNS = ("header", "n_lines", "n_data_lines", "part_starts")

_LINES_PER_BLOCK = 2048


@dataclass(frozen=True)
class TextFiles:
    """Non-blank lines of text files, staged in blocks so large files are processed in parallel.

    The first ``preamble`` non-blank lines of each file are skipped, and the next one is the header.
    Each block stores only its file ``part`` and its ``offset`` within that part. The start position
    of each part comes from the file's summary.
    """

    blocks: DataFrame
    preamble: int

    def summaries(self) -> DataFrame:
        """Return the ``header`` (if any), ``n_lines`` and ``n_data_lines`` per ``file_path``.

        Only the line counts and first lines of the blocks are read.
        """
        cumulative_lines = F.sum("n_lines").over(
            Window.partitionBy("file_path").orderBy("part", "offset")
        )
        start = cumulative_lines - F.col("n_lines") - self.preamble
        blocks_with_start = coalesce_if_small(self.blocks).withColumn("start", start)
        part_start = F.when(F.col("offset") == 0, F.struct("part", "start"))
        return blocks_with_start.groupBy("file_path").agg(
            F.max(F.get("first_lines", (-F.col("start")).cast("int"))).alias("header"),
            F.sum("n_lines").alias("n_lines"),
            F.greatest(F.sum("n_lines") - self.preamble - 1, F.lit(0)).alias(
                "n_data_lines"
            ),
            F.map_from_entries(F.collect_list(part_start)).alias("part_starts"),
        )

    def data_lines(self, summaries: DataFrame) -> DataFrame:
        """Return ``line_text`` and 1-based ``position`` for each data line of the given files.

        Extra columns in ``summaries`` are passed through.
        """
        exploded_lines = F.posexplode("lines").alias("position", "line_text")
        lines = self._placed(summaries).select("*", exploded_lines).drop("lines")
        position = (F.col("start") + F.col("position")).cast("int")
        return (
            lines.withColumn("position", position)
            .filter(F.col("position") > 0)
            .drop("start")
        )

    def data_blocks(self, summaries: DataFrame) -> DataFrame:
        """Return the data lines as blocks of ``lines``, each starting at position ``first_row``."""
        first_row = F.greatest(F.col("start"), F.lit(1))
        data_lines = F.slice(
            "lines", (first_row - F.col("start") + 1).cast("int"), F.size("lines")
        )
        blocks = self._placed(summaries).withColumns(
            {"first_row": first_row, "lines": data_lines}
        )
        return blocks.drop("start")

    def _placed(self, summaries: DataFrame) -> DataFrame:
        """Return the blocks of the files in ``summaries``, each with its ``start`` position."""
        blocks = self.blocks.select("file_path", "part", "offset", "lines")
        return blocks.join(prepare_aggregate_lookup(summaries), "file_path").select(
            *summaries.drop(*SUMMARY_COLUMNS).columns,
            (F.element_at("part_starts", F.col("part")) + F.col("offset")).alias(
                "start"
            ),
            "lines",
        )


def read_text_files(
    source: DataFrame,
    preamble: int = 0,
    wanted: Column | None = None,
    *,
    skip_bom: bool = False,
    part_bytes: int = PART_BYTES,
) -> TextFiles:
    """Read files in a single pass from a listing, rows with ``file_bytes``, or a table of lines.

    Whole files are split into blocks by the tasks that read them, so no text is shuffled, and
    ``skip_bom`` strips their leading byte order mark. Files from a listing are read with
    ``read_text_parts``, so they can be any size. A table of lines (``file_path``, ``line_no`` and
    ``line_text``, in any row order) is grouped into blocks with one shuffle. Files whose path fails
    the ``wanted`` condition are not read and are treated as empty.
    """
    wanted = F.lit(True) if wanted is None else wanted
    if "line_text" in source.columns:
        blocks = _group_lines_into_blocks(source, wanted)
    else:
        blocks = _split_into_blocks(_load_parts(source, wanted, part_bytes), skip_bom)
    metadata_cols = {
        "n_lines": F.size("lines"),
        "first_lines": F.slice("lines", 1, preamble + 1),
    }
    return TextFiles(materialize(blocks.withColumns(metadata_cols)), preamble)


def _group_lines_into_blocks(lines: DataFrame, wanted: Column) -> DataFrame:
    non_blank_line = F.when(
        wanted & ~is_blank(F.col("line_text")), F.struct("line_no", "line_text")
    )
    sorted_lines = F.sort_array(F.collect_list(non_blank_line))["line_text"]
    part = F.floor(F.col("line_no") / _LINES_PER_BLOCK).alias("part")
    return lines.groupBy("file_path", part).agg(
        sorted_lines.alias("lines"), F.lit(0).alias("offset")
    )


def _load_parts(input_files: DataFrame, wanted: Column, part_bytes: int) -> DataFrame:
    if is_file_listing(input_files):
        size = F.when(wanted, F.col("file_size")).otherwise(0)
        return read_text_parts(input_files.withColumn("file_size", size), part_bytes)
    content = F.when(wanted, F.col("file_bytes").cast("string")).otherwise("")
    return input_files.withColumns({"part": F.lit(0), "file_bytes": content})


def _split_into_blocks(parts: DataFrame, skip_bom: bool) -> DataFrame:
    """Split each part into blocks of lines. A part with no lines still yields one block."""
    text = F.col("file_bytes").cast("string")
    if skip_bom:
        text = F.when(
            F.col("part") == 0, F.regexp_replace(text, "^\ufeff", "")
        ).otherwise(text)
    part_lines = parts.select("file_path", "part", non_blank_lines(text).alias("lines"))
    block_starts = F.sequence(
        F.lit(1), F.greatest(F.size("lines"), F.lit(1)), F.lit(_LINES_PER_BLOCK)
    )

    def build_block(start: Column) -> Column:
        lines = F.slice("lines", start, _LINES_PER_BLOCK)
        return F.struct((start - 1).alias("offset"), lines.alias("lines"))

    return part_lines.select(
        "file_path", "part", F.inline(F.transform(block_starts, build_block))
    )

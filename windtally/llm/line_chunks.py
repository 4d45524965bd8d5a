"""Corpus-wide deduplication of multi-line blocks using content-defined chunking.

A rolling hash is computed over each document's line hashes, and a chunk ends at every local
minimum. Boundaries therefore depend only on nearby lines, so text that is shifted or copied into
another document is split at the same places. Chunks have at least two lines and three on average.
The hash window that triggers a boundary also forms a finer-grained chunk, which catches blocks too
short to contain two boundaries.

Duplicated blocks rarely start or end on a boundary, so duplicate chunks are extended by also
comparing the surrounding line pairs. Everything is implemented as Spark SQL expressions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.columns import WORD_PATTERN, unused_column_name, let, row_key
from windtally.runtime.scratch import materialize


def remove_repeated_chunks(
    docs: DataFrame,
    *,
    window: int = 2,
    reach: int = 4,
    min_chars: int = 0,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove duplicate chunks from ``text``, keeping the first occurrence of each.

    The rolling hash spans ``window`` lines. Hashes only select candidates; a chunk is removed only
    on an exact byte match. The first occurrence is the earliest one in the document with the
    smallest ``doc_id`` (nulls first), with ties broken by a hash of the text. A line pair within
    ``reach`` lines of a duplicate chunk is also removed if it matches an earlier pair near such a
    chunk. The first occurrence of every line is therefore preserved.

    Two options adjust the candidates. Chunks shorter than ``min_chars`` are skipped, and a line
    with more than ``passage_words`` space-separated words is also treated as a chunk of its own.

    All rows are returned with ``n_lines`` and ``n_removed_lines`` added, overwriting any columns
    with those names. Other columns are preserved. Null text stays null and has zero lines, empty
    text stays empty, and fully duplicated text becomes empty. There is no length limit. Rows with
    the same id and text are treated as one document and get the same result. Empty input produces
    no rows.
    """
    key_col = unused_column_name(docs, "document")
    removals_col = unused_column_name(docs, "cuts")
    keyed = docs.withColumn(key_col, row_key())
    texts = keyed.select("doc_id", "text", F.col(key_col).alias("document"))
    lines = F.split("text", "\n")

    doc_chunks = let(
        lines, lambda arr: _candidate_chunks(arr, window, min_chars, passage_words)
    )
    chunks = texts.select("document", F.inline(doc_chunks))
    # Materialize this side so Spark can split skewed join partitions for very common chunks.
    duplicate_hashes = materialize(
        chunks.groupBy("fingerprint").count().filter("count > 1").drop("count")
    )
    seeds = chunks.join(duplicate_hashes, "fingerprint", "semi")
    seeds = _group_by_document(seeds, "ranges", F.max("n_lines").alias("n_lines"))
    extended_ranges = F.concat(
        "ranges", _surrounding_pairs(F.col("ranges"), F.col("n_lines"), reach)
    )
    candidates = materialize(seeds.select("document", extended_ranges.alias("ranges")))

    # Only candidates are compared, and partial aggregation shuffles identical content once per
    # task. Including doc_id gives this join the same input columns as the final join, so a narrow
    # table is shuffled once and the exchange is reused.
    contents = let(
        lines,
        lambda arr: F.transform("ranges", lambda chunk: _with_content(arr, chunk)),
    )
    first_occurrences = (
        texts.join(candidates, "document")
        .select("doc_id", "document", F.inline(contents))
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "document", "first", "count")).alias("place"))
    )
    originals = _group_by_document(first_occurrences.select("place.*"), "originals")
    duplicate_ranges = F.coalesce(F.array_except("ranges", "originals"), "ranges")
    joined = candidates.join(originals, "document", "left")
    removals = joined.select("document", duplicate_ranges).toDF(key_col, removals_col)

    removed_indices = F.array_distinct(
        F.flatten(F.transform(removals_col, _line_numbers))
    )
    deduped_text = let(lines, lambda arr: _remove_lines(arr, removed_indices))
    is_unchanged = F.col(removals_col).isNull()
    output_cols = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(deduped_text),
        "n_lines": F.coalesce(F.array_size(lines), F.lit(0)).cast("long"),
        "n_removed_lines": F.when(is_unchanged, 0)
        .otherwise(F.size(removed_indices))
        .cast("long"),
    }
    return (
        keyed.join(removals, key_col, "left")
        .withColumns(output_cols)
        .drop(key_col, removals_col)
    )


def drop_repeated_chunks(
    docs: DataFrame, min_own_share: float = 0, **options: int
) -> DataFrame:
    """Apply ``remove_repeated_chunks`` as a filter, returning exactly the columns of ``docs``.

    A document that had lines removed is dropped if it has no words left or retains less than
    ``min_own_share`` of its bytes. If ``n_chars`` exists, it is recomputed where the text changed.
    """
    other_cols = F.struct("*").dropFields("text")
    n_bytes = F.octet_length("text")
    packed = docs.select(
        "doc_id", "text", other_cols.alias("row"), n_bytes.alias("whole_size")
    )
    deduped = remove_repeated_chunks(packed, **options)
    is_changed = F.col("n_removed_lines") > 0
    columns = {name: F.col("row")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(is_changed, length).otherwise(columns["n_chars"])
    min_bytes = min_own_share * F.col("whole_size")
    has_enough_text = let(
        F.col("text"),
        lambda text: text.rlike(WORD_PATTERN) & (F.octet_length(text) >= min_bytes),
    )
    filtered = deduped.filter(~is_changed | has_enough_text)
    return filtered.select(*(column.alias(name) for name, column in columns.items()))


def chunk_ranges(lines: Column, window: int = 2) -> Column:
    """Split an array of lines into chunks, as structs of zero-based ``first`` line and ``count``."""
    n_lines = F.size(lines)

    def rolling_hash(hashes: Column) -> Column:
        """Compute a cyclic polynomial hash, rotating line hashes by distance from the window end."""

        def hash_window(current: Column, i: Column) -> Column:
            previous = (
                _rotate_bits(F.get(hashes, i - lag), 7 * lag)
                for lag in range(1, window)
            )
            return reduce(lambda acc, x: acc.bitwiseXOR(x), previous, current)

        return F.transform(hashes, hash_window)

    def find_starts(hashes: Column) -> Column:
        def start_after_minimum(value: Column, i: Column) -> Column:
            is_local_min = (value < F.get(hashes, i - 1)) & (
                value < F.get(hashes, i + 1)
            )
            return F.when(is_local_min & (i < n_lines - 2), i + 1)

        return F.array_prepend(
            F.array_compact(F.transform(hashes, start_after_minimum)), 0
        )

    def to_ranges(starts: Column) -> Column:
        return F.transform(
            starts,
            lambda start, i: _line_range(
                start, F.coalesce(F.get(starts, i + 1), n_lines) - start
            ),
        )

    line_hashes = F.transform(lines, lambda line: F.xxhash64(line))
    return let(let(let(line_hashes, rolling_hash), find_starts), to_ranges)


def _candidate_chunks(
    lines: Column, window: int, min_chars: int, passage_words: int | None
) -> Column:
    """Return the line ranges eligible for removal, each with a ``fingerprint`` of its content."""

    def long_line_range(line: Column, i: Column) -> Column:
        prefix = F.substring_index(line, " ", passage_words)
        return F.when(
            F.octet_length(prefix) < F.octet_length(line), _line_range(i, F.lit(1))
        )

    def add_fingerprint(chunk: Column) -> Column:
        hashed = chunk.withField("fingerprint", F.xxhash64(chunk["content"]))
        hashed = hashed.withField("n_lines", F.size(lines))
        return F.when(
            F.length(chunk["content"]) >= min_chars, hashed.dropFields("content")
        )

    def add_boundary_windows(chunks: Column) -> Column:
        after_boundary = F.filter(chunks, lambda chunk: chunk["first"] >= window)
        windows = F.transform(
            after_boundary,
            lambda chunk: _line_range(chunk["first"] - window, F.lit(window)),
        )
        # A chunk of exactly `window` lines duplicates its boundary window, unless it ends the text.
        other_chunks = F.filter(
            chunks,
            lambda chunk: (chunk["count"] != window) | (_end(chunk) == F.size(lines)),
        )
        return F.concat(other_chunks, windows)

    ranges = F.filter(
        let(chunk_ranges(lines, window), add_boundary_windows),
        lambda chunk: chunk["count"] > 1,
    )
    if passage_words is not None:
        ranges = F.concat(ranges, F.array_compact(F.transform(lines, long_line_range)))
    contents = F.transform(ranges, lambda chunk: _with_content(lines, chunk))
    return F.array_compact(F.transform(contents, add_fingerprint))


def _surrounding_pairs(chunks: Column, n_lines: Column, reach: int) -> Column:
    """Return two-line ranges within ``reach`` lines of the chunks, except fully covered ones."""

    def nearby_starts(chunk: Column) -> Column:
        return F.sequence(chunk["first"] - reach, _end(chunk) + reach - 2)

    def covered_pair_starts(indices: Column) -> Column:
        return F.array_intersect(indices, F.transform(indices, lambda i: i - 1))

    covered_starts = let(
        F.flatten(F.transform(chunks, _line_numbers)), covered_pair_starts
    )
    starts = F.array_except(
        F.flatten(F.transform(chunks, nearby_starts)), covered_starts
    )
    valid_starts = F.filter(
        starts, lambda start: start.between(0, n_lines - 2) & F.lit(reach > 0)
    )
    return F.transform(valid_starts, lambda start: _line_range(start, F.lit(2)))


def _rotate_bits(value: Column, bits: int) -> Column:
    rotated = F.shiftleft(value, bits % 64).bitwiseOR(
        F.shiftrightunsigned(value, -bits % 64)
    )
    return F.coalesce(rotated, F.lit(0))


def _line_range(start: Column, count: Column) -> Column:
    return F.struct(start.alias("first"), count.alias("count"))


def _end(chunk: Column) -> Column:
    return chunk["first"] + chunk["count"]


def _line_numbers(chunk: Column) -> Column:
    return F.sequence(chunk["first"], _end(chunk) - 1)


def _join_lines(lines: Column, indices: Column) -> Column:
    return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")


def _with_content(lines: Column, chunk: Column) -> Column:
    return chunk.withField("content", _join_lines(lines, _line_numbers(chunk)))


def _remove_lines(lines: Column, indices: Column) -> Column:
    return _join_lines(
        lines, F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices)
    )


def _group_by_document(chunks: DataFrame, alias: str, *extra_aggs: Column) -> DataFrame:
    ranges = F.collect_set(_line_range(F.col("first"), F.col("count")))
    return chunks.groupBy("document").agg(ranges.alias(alias), *extra_aggs)

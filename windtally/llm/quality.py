"""Quality filters, applied as a cascade that evaluates the most cost-effective rule first.

All rules are Spark SQL expressions, so no text leaves the JVM.
"""

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.columns import WORD_PATTERN, bounded_sample, let, sanitize_text
from windtally.llm.insults import INSULTS, is_abusive
from windtally.runtime.scratch import materialize, staging_step

Rules = Mapping[str, Column]

_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Timings below this threshold are too noisy to compare.
_MIN_SECONDS = 1e-3


@dataclass(frozen=True)
class CascadeStep:
    """A rule with its rejection rate and evaluation time, as measured on a sample."""

    name: str
    rejects: Column
    rejected_share: float
    seconds: float

    @property
    def rejection_per_cost(self) -> float:
        return self.rejected_share / max(self.seconds, _MIN_SECONDS)


def plan_cascade(
    docs: DataFrame, rules: Rules, sample_rows: int = 1000
) -> list[CascadeStep]:
    """Profile each rule on a sample and sort by rejection rate per unit cost, descending.

    ``rules`` maps names to predicates on ``docs`` that are true for documents to reject. For
    independent rules, this order minimises the expected cost. It never affects which documents are
    rejected. Tied rules keep their input order.
    """
    with staging_step():
        sample_df = materialize(bounded_sample(docs, sample_rows))
        # Counting first also warms up the code that is timed afterwards.
        sample_size, *rejected_counts = sample_df.agg(
            F.count("*"), *map(F.count_if, rules.values())
        ).first()
        scan_seconds = _time_condition(sample_df, F.octet_length(sanitize_text()) > 0)
        # Smooth the counts by 0.5 so that rules with no rejections are still ordered by cost.
        steps = [
            CascadeStep(
                name,
                rule,
                (count + 0.5) / (sample_size + 1),
                max(_time_condition(sample_df, rule) - scan_seconds, 0),
            )
            for (name, rule), count in zip(rules.items(), rejected_counts)
        ]
    return sorted(steps, key=lambda step: -step.rejection_per_cost)


def first_rejecting_rule(cascade: Sequence[CascadeStep]) -> Column:
    """Return the name of the first rule that rejects a document, or null if none does.

    Evaluation short-circuits at the first rejection. A rule that evaluates to null does not reject.
    """
    rejection_reasons = (F.when(step.rejects, step.name) for step in cascade)
    return F.coalesce(*rejection_reasons, F.lit(None).cast("string"))


def drop_low_quality(
    docs: DataFrame, rules: Rules | None = None, sample_rows: int = 1000
) -> DataFrame:
    """Return the rows of ``docs`` that pass every rule, preserving all columns regardless of name.

    Defaults to ``standard_rules``, which read texts of any length in full and reject null and empty
    ones. Rows are evaluated independently, so duplicates get the same result and nulls in other
    columns have no effect. Empty input produces empty output.
    """
    cascade = plan_cascade(
        docs, standard_rules() if rules is None else rules, sample_rows
    )
    return docs.filter(first_rejecting_rule(cascade).isNull())


def standard_rules(insult_stems: Sequence[str] = ()) -> dict[str, Column]:
    """Combine ``base_rules`` and ``content_rules`` for the ``text`` column."""
    words = split_words(sanitize_text())
    base = base_rules(F.size(words), let(words, _count_repeated_words))
    return base | content_rules(insult_stems=insult_stems)


def base_rules(n_words: Column, n_repeat_words: Column) -> dict[str, Column]:
    """Build rules that reject texts with under 50 words or over half in repeated phrases."""
    return {
        "too_few_words": n_words < 50,
        "repeated_phrases": 2 * n_repeat_words > n_words,
    }


def content_rules(
    insults: Sequence[str] = INSULTS,
    insult_stems: Sequence[str] = (),
    counts: Column | None = None,
) -> dict[str, Column]:
    """Build rules that reject non-prose and abusive texts; see ``is_abusive``.

    Pass precomputed ``text_statistics`` as ``counts`` to avoid recomputing them.
    """
    text = sanitize_text()
    if counts is None:
        symbol_ratio = _matching_char_ratio(text, _SYMBOL_PATTERN)
        mean_word_length = let(split_words(text), _mean_length)
    else:
        symbol_ratio = F.try_divide(counts["n_symbols"], F.length(text))
        mean_word_length = F.try_divide(counts["word_chars"], counts["n_words"])
    return {
        "symbol_heavy": symbol_ratio > 0.04,
        "shouting": _matching_char_ratio(text, r"\p{Lu}") > 0.4,
        "few_letters": _matching_char_ratio(text, r"[^\p{L}\p{M}\s]") > 0.4,
        "repeated_lines": let(F.split(text, "\n"), _duplicate_line_ratio) > 0.3,
        "odd_word_length": ~mean_word_length.between(2, 15),
        "placeholder_text": text.rlike("(?i)lorem ipsum"),
        "abusive": is_abusive(text, insults, insult_stems),
    }


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text; all are 0 for an empty string.

    The fields are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the
    characters in ``#*$%&|<>``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line;
    and ``n_repeat_words``, the words covered by any word trigram that occurs more than once.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_counts(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": _total_length(words),
            "n_symbols": _count_matching_chars(text, _SYMBOL_PATTERN),
            "n_dup_lines": let(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(split_words(text), build_counts)


def _time_condition(sample_df: DataFrame, condition: Column) -> float:
    """Return the seconds taken to evaluate a condition on the sample, excluding query planning."""
    query = sample_df.agg(F.count_if(condition))
    query.inputFiles()
    start = time.perf_counter()
    query.collect()
    return time.perf_counter() - start


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting keeps this O(n log n). Trigrams are first sorted as longs that pack a hash and a
    position; only those with colliding hashes are then sorted and compared as strings.
    """

    def hash_trigrams(hashes: Column) -> Column:
        def pack_trigram(first_hash: Column, pos: Column) -> Column:
            return (
                F.shiftleft(
                    (first_hash * 8191 + hashes[pos + 1]) * 8191 + hashes[pos + 2], 32
                )
                + pos
            )

        return F.transform(
            F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))), pack_trigram
        )

    def unpack_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        trigram = F.concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return F.struct(trigram.alias("run"), pos.alias("at"))

    trigrams = let(
        F.transform(words, lambda word: F.hash(word).cast("long")), hash_trigrams
    )
    colliding = _filter_to_duplicates(trigrams, lambda packed: F.shiftright(packed, 32))
    repeated = _filter_to_duplicates(
        F.transform(colliding, unpack_trigram), lambda item: item["run"]
    )
    positions = F.transform(
        repeated, lambda item: F.sequence(item["at"], item["at"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions))).cast("long")


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Keep the items whose key occurs more than once. The key must be their leading sort key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(F.get(sorted_items, index + offset)) for offset in (-1, 1)
            )
            return (key(item) == prev_key) | (key(item) == next_key)

        return F.filter(sorted_items, is_duplicate)

    return let(F.sort_array(items), filter_sorted)


def _count_matching_chars(text: Column, pattern: str) -> Column:
    """Count characters in a regex class. Extracting a few is cheaper than copying the rest."""
    return _total_length(F.regexp_extract_all(text, F.lit(f"{pattern}{pattern}*"), 0))


def _matching_char_ratio(text: Column, pattern: str) -> Column:
    return let(
        text, lambda x: F.try_divide(_count_matching_chars(x, pattern), F.length(x))
    )


def _total_length(parts: Column) -> Column:
    return F.length(F.array_join(parts, ""))


def _mean_length(words: Column) -> Column:
    return F.try_divide(_total_length(words), F.size(words))


def _duplicate_line_ratio(lines: Column) -> Column:
    return 1 - F.try_divide(
        _total_length(F.array_distinct(lines)), _total_length(lines)
    )

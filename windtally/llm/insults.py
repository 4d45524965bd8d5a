"""Abusive language detection for the quality rules, using a fixed word list and learned stems.

The fixed list covers only one language. Stems learned from labelled documents cover the languages
in the corpus, and matching on word prefixes also catches inflections not seen in training.
"""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windtally.llm.columns import select_id_and_text, let, uniform_hash
from windtally.runtime.scratch import materialize, staging_step

# Common English insults. Pass a custom list to apply a different policy.
INSULTS = (
    "asshole",
    "bastard",
    "bitch",
    "clown",
    "cretin",
    "disgusting",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "trash",
    "worthless",
)

_STEM_LENGTHS = range(4, 10)

# A stem gains 1 for each toxic example that contains it. Each clean example that contains it costs
# _CLEAN_WEIGHT times the fraction of that example's rejection threshold that one match represents.
_MIN_GAIN, _CLEAN_WEIGHT = 6, 1.5

# A toxic example stops contributing gain once this many selected stems cover it. Otherwise, a text
# with many near-duplicates would have all of its rare words learned as insults.
_STEMS_PER_EXAMPLE = 3


def is_abusive(
    text: Column, insults: Sequence[str] = INSULTS, stems: Sequence[str] = ()
) -> Column:
    """Return whether enough words in the text are ``insults`` or start with one of the ``stems``.

    A single listed word may be the legitimate topic of a text, however often it occurs, so the word
    list rule requires two distinct insults and at least one match per 500 words. Stems can also
    match harmless words, so the stem rule requires three matches and at least one per 100 words.
    """

    def meets_threshold(n_matches: Column, words: Column) -> Column:
        def meets_word_list_threshold(matched_insults: Column) -> Column:
            return (F.size(F.array_distinct(matched_insults)) > 1) & (
                500 * F.size(matched_insults) >= F.size(words)
            )

        matched_insults = F.filter(
            words, lambda word: word.isin([insult.lower() for insult in insults])
        )
        meets_stem_threshold = (n_matches >= _min_stem_matches(words)) & (
            _count_matches(text, (), stems) > 0
        )
        return meets_stem_threshold | let(matched_insults, meets_word_list_threshold)

    # Most texts have no matches, so short-circuit before splitting them into words.
    def classify(n_matches: Column) -> Column:
        return (n_matches >= 2) & let(
            _split_on_non_letters(text), lambda words: meets_threshold(n_matches, words)
        )

    return let(_count_matches(text, insults, stems), classify)


def learn_insult_stems(
    docs: DataFrame, labels: DataFrame, max_examples: int = 5000
) -> list[str]:
    """Learn word prefixes that indicate toxicity from at most ``max_examples`` untruncated texts.

    ``labels`` must have ``doc_id`` and ``toxic`` (0 or 1) columns. Labels with a null in either
    column or with no matching document are ignored, as are extra columns. Identical texts are
    deduplicated into one example, which is toxic if any of its labels is. Null and empty texts
    contribute no stems. Returns an empty list unless there are both toxic and clean examples, so
    an empty table yields no stems.
    """
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("boolean")
    ).dropna()
    sampled_labels = (
        valid_labels.distinct()
        .orderBy(uniform_hash("doc_id"), "toxic")
        .limit(max_examples)
    )
    labelled_docs = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    texts = labelled_docs.groupBy("text").agg(F.max("toxic").alias("toxic"))
    with staging_step():
        examples = materialize(texts.withColumn("example", F.xxhash64("text")))
        # Apply the limit again, since duplicate ids can produce more texts than labels.
        sampled_examples = (
            examples.select("example", "toxic").orderBy("example").limit(max_examples)
        )
        if sampled_examples.select("toxic").distinct().count() < 2:
            return []
        examples = examples.join(F.broadcast(sampled_examples), "example", "semi")
        example_stems = examples.select(
            "example",
            "toxic",
            F.inline(let(_split_on_non_letters("text"), _extract_stems)),
        )
        clean_share = F.sum(F.when(~F.col("toxic"), F.col("share")).otherwise(0))
        penalty = F.round(_CLEAN_WEIGHT * clean_share, 6)
        gains = example_stems.groupBy("stem").agg(
            penalty.alias("harm"), (F.count_if("toxic") - penalty).alias("gain")
        )
        candidates = gains.filter(F.col("gain") >= _MIN_GAIN)
        grouped_by_stem = (
            example_stems.filter("toxic")
            .join(candidates, "stem")
            .groupBy("stem", "harm")
        )
        stem_rows = grouped_by_stem.agg(
            F.collect_list("example").alias("holders")
        ).collect()
    return _greedy_set_cover(
        {row.stem: row.holders for row in stem_rows},
        {row.stem: row.harm for row in stem_rows},
    )


def _count_matches(
    text: Column, words: Sequence[str], stems: Sequence[str] = ()
) -> Column:
    """Count letter sequences that equal one of ``words`` or start with a stem, ignoring case."""
    if not words and not stems:
        return F.lit(0)
    alternatives = [rf"\Q{word}\E(?!\p{{L}})" for word in words] + [
        rf"\Q{stem}\E" for stem in stems
    ]
    # Run the cheap checks first: no preceding lowercase letter, and each leading letter must occur
    # at that position in some alternative.
    letters_by_position = (
        "".join(sorted(set(letters))) for letters in zip(*words, *stems)
    )
    prefix_pattern = "".join(
        rf"[\Q{letters}{letters.upper()}\E]" for letters in letters_by_position
    )
    pattern = rf"[^a-z](?={prefix_pattern})(?<!\p{{L}})(?iu:{'|'.join(alternatives)})"
    return F.regexp_count(F.concat(F.lit(" "), text), F.lit(pattern))


def _split_on_non_letters(text: Column | str) -> Column:
    return F.split(F.lower(text), r"\P{L}+")


def _min_stem_matches(words: Column) -> Column:
    return F.greatest(F.lit(3), F.size(words) / 100)


def _extract_stems(words: Column) -> Column:
    """Return each distinct ``stem`` with one match's ``share`` of the rejection threshold."""

    def extract_prefixes(word: Column) -> Column:
        stems = F.array(*(word.substr(1, length) for length in _STEM_LENGTHS))
        return F.slice(
            stems, 1, F.greatest(F.length(word) - _STEM_LENGTHS[0] + 1, F.lit(0))
        )

    distinct_stems = F.array_distinct(
        F.flatten(F.transform(F.array_distinct(words), extract_prefixes))
    )
    share = (1 / _min_stem_matches(words)).alias("share")
    return F.transform(distinct_stems, lambda stem: F.struct(stem.alias("stem"), share))


def _greedy_set_cover(
    examples_by_stem: Mapping[str, Sequence[int]], penalties: Mapping[str, float]
) -> list[str]:
    """Greedily select stems by toxic examples covered minus penalty. Ties go to the longer stem."""
    cover_counts, selected, candidates = Counter(), [], set(examples_by_stem)

    def marginal_gain(stem: str) -> int:
        support = sum(
            cover_counts[example] < _STEMS_PER_EXAMPLE
            for example in examples_by_stem[stem]
        )
        return support - penalties[stem]

    while candidates := {
        stem for stem in candidates if marginal_gain(stem) >= _MIN_GAIN
    }:
        best = max(candidates, key=lambda stem: (marginal_gain(stem), len(stem), stem))
        selected.append(best)
        cover_counts.update(examples_by_stem[best])
        candidates = {
            stem
            for stem in candidates
            if not (stem.startswith(best) or best.startswith(stem))
        }
    return sorted(selected)

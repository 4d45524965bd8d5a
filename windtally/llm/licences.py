"""Licence notice detection with a trained paragraph classifier.

A multinomial logistic regression over word unigrams and bigrams classifies each paragraph as a
licence family, an ``unknown`` licence or ordinary prose. Probabilities are calibrated on held-out
examples, and a family is reported only if the paragraph also matches one of its templates. The
fitted weights are embedded as a Spark SQL literal, so scanning needs no shuffle or Python UDF.
"""

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.llm.columns import (
    bounded_sample,
    typed_literal,
    let,
    uniform_hash,
    sanitize_text,
)
from windtally.llm.licence_texts import (
    GRANT_TEMPLATES,
    HARD_NEGATIVES,
    NAMES,
    NOTICES,
    OTHER_NAMES,
)
from windtally.runtime.scratch import materialize, staging_step

NONE, UNKNOWN = "none", "unknown"
FAMILIES = tuple(sorted(NAMES.keys() | NOTICES.keys()))
CLASSES = (NONE, UNKNOWN, *FAMILIES)

# A newline ends a paragraph if it follows a sentence or precedes a line with no words. Any other
# newline is treated as line wrapping, as in a source file header.
PARAGRAPH_BREAK = r"\n(?:[^\p{L}\p{N}]*\n|(?<=[.!?]\r?\n))"

# N-grams made up only of these stop words and numbers carry no signal about licences.
_STOP_WORD_PATTERN = (
    r"(?:\d+|a|an|and|any|are|as|at|be|by|for|if|in|is|it|no|of|on|one|or"
    r"|that|the|this|to|was|with)"
)
# Sampled paragraphs with these terms may be notices, so they are not used as negative examples.
_LEGAL_TERMS_PATTERN = (
    r"(?i)licen[cs]|copyright|rights reserved|public domain|permission|warrant|redistr"
)
_VARIANTS = 4
_NOTICE_VARIANTS = 24
_DROPPED_WORDS = 0.1
_HELD_OUT = 0.25
_TEMPERATURES = (0.5, 0.6, 0.7, 0.85, 1.0, 1.2, 1.5, 2.0, 3.0)
_N_BUCKETS = 1024


@dataclass(frozen=True)
class LicenceClassifier:
    """Per-class n-gram weights and calibration parameters.

    ``weights`` is indexed by hash bucket, and each bucket maps its n-grams to their class weights.
    Scores are divided by ``temperature`` before the softmax, and a family is accepted if its
    probability is at least ``threshold``.
    """

    intercepts: list[float]
    weights: list[dict[str, list[float]]]
    temperature: float = 1.0
    threshold: float = 0.5

    def scores(self, ngrams: Column) -> Column:
        """Return the logit of each class in ``CLASSES`` for an array of distinct n-grams."""
        return F.aggregate(
            F.array_compact(F.transform(ngrams, self._weights_of)),
            typed_literal(self.intercepts, "array<double>"),
            lambda acc, weights: F.zip_with(
                acc, weights, lambda left, right: left + right
            ),
        )

    def probabilities(self, ngrams: Column) -> Column:
        """Return the calibrated probability of each class in ``CLASSES``."""
        return _softmax(self.scores(ngrams), F.lit(self.temperature))

    def favoured_by(self, ngram: Column) -> Column:
        """Return the class with the highest weight for an n-gram, or ``none`` if it has no weights."""
        argmax = let(
            self._weights_of(ngram), lambda row: F.array_position(row, F.array_max(row))
        )
        class_name = F.get(
            typed_literal(CLASSES, "array<string>"), argmax.cast("int") - 1
        )
        return F.coalesce(class_name, F.lit(NONE))

    def _weights_of(self, ngram: Column) -> Column:
        buckets = typed_literal(self.weights, "array<map<string,array<double>>>")
        return F.try_element_at(buckets[_hash_bucket(ngram)], ngram)


def train_licence_classifier(
    docs: DataFrame,
    *,
    sample_rows: int = 500,
    max_paragraphs: int = 4000,
    false_accept_rate: float = 0.01,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> LicenceClassifier:
    """Fit and calibrate the classifier on the bundled licence texts and negatives from ``docs``.

    Up to ``max_paragraphs`` prose paragraphs are sampled from up to ``sample_rows`` documents;
    ``docs`` may be empty. A quarter of the examples are held out, including entire licences from
    the unknown class. The temperature is chosen to minimise held-out log loss. The threshold is at
    least 0.5 and accepts at most ``false_accept_rate`` of the unknown examples as a known family.

    A null text counts as one empty paragraph. Long texts are not truncated before sampling, and
    sampled duplicates are kept.
    """
    paragraphs = F.explode(F.split(sanitize_text(), paragraph_break)).alias("text")
    negatives = (
        bounded_sample(docs, sample_rows)
        .select(paragraphs)
        .filter(~F.col("text").rlike(_LEGAL_TERMS_PATTERN))
        .orderBy(F.xxhash64("text"))
        .limit(max_paragraphs)
        .select(
            F.lit(CLASSES.index(NONE)).alias("label"),
            let(_tokenize(F.col("text")), _ngrams).alias("ngrams"),
            (uniform_hash("text", F.lit("held out")) < _HELD_OUT).alias("held_out"),
            F.lit(False).alias("wording"),
        )
    )
    with staging_step():
        examples = materialize(
            _bundled_examples(docs.sparkSession).unionByName(negatives)
        )
        classifier = _fit(examples)
        return _calibrate(classifier, examples.filter("held_out"), false_accept_rate)


def scan_licences(
    docs: DataFrame,
    classifier: LicenceClassifier,
    *,
    min_similarity: float = 0.8,
    paragraph_break: str = PARAGRAPH_BREAK,
) -> DataFrame:
    """Return one row per licence notice paragraph, plus one row per document without a notice.

    ``predicted`` is the most likely family and ``probability`` is its calibrated probability.
    ``similarity`` is the fraction of a template's n-grams found in the paragraph, maximised over
    that family's templates. If both meet their thresholds, the prediction is ``confirmed`` and
    becomes the ``licence``; otherwise ``licence`` is ``unknown``. ``paragraph`` is the zero-based
    paragraph index and ``notice`` is its text. Documents without a notice get the licence ``none``
    and nulls in the other result columns.

    A notice that fully matches templates from several families produces one row per family. Each
    is classified after excluding the n-grams that favour other families.

    Null and empty texts have no notice, and long texts are not truncated. Rows are scanned
    independently, even if their ids are null or duplicated. Ties between families are broken by
    name. Empty input produces no rows, and extra columns are ignored.
    """
    known_words = [
        ngram for bucket in classifier.weights for ngram in bucket if " " not in ngram
    ]
    templates = typed_literal(
        _template_ngrams(docs.sparkSession), "map<string,array<array<string>>>"
    )
    families = typed_literal(FAMILIES, "array<string>")

    def similarity(family: Column, ngrams: Column) -> Column:
        def containment(template: Column) -> Column:
            return F.size(F.array_intersect(template, ngrams)) / F.size(template)

        return F.array_max(F.transform(templates[family], containment))

    def get_distributions(ngrams: Column, probs: Column) -> Column:
        """Return class probabilities per fully matched family if several match, else ``[probs]``."""

        def predict_without(excluded: Column) -> Column:
            retained = F.filter(
                ngrams, lambda x: ~F.array_contains(excluded, classifier.favoured_by(x))
            )
            return classifier.probabilities(retained)

        def predict_per_family(matched: Column) -> Column:
            per_family = F.transform(
                matched,
                lambda family: let(F.array_remove(families, family), predict_without),
            )
            return F.when(F.size(matched) > 1, per_family).otherwise(F.array(probs))

        return let(
            F.filter(families, lambda family: similarity(family, ngrams) == 1),
            predict_per_family,
        )

    def build_prediction(
        text: Column, index: Column, ngrams: Column, probs: Column
    ) -> Column:
        family_probs = F.slice(probs, 3, len(FAMILIES))
        max_prob = F.array_max(family_probs)
        family = F.element_at(
            families, F.array_position(family_probs, max_prob).cast("int")
        )
        return F.struct(
            index.alias("paragraph"),
            family.alias("predicted"),
            max_prob.alias("probability"),
            similarity(family, ngrams).alias("similarity"),
            text.alias("notice"),
        )

    def classify_paragraph(text: Column, index: Column) -> Column:
        def classify_probs(ngrams: Column, probs: Column) -> Column:
            predictions = F.transform(
                get_distributions(ngrams, probs),
                partial(build_prediction, text, index, ngrams),
            )
            return F.when(probs[CLASSES.index(NONE)] < 0.5, predictions)

        def classify_ngrams(ngrams: Column) -> Column:
            return let(
                classifier.probabilities(ngrams), partial(classify_probs, ngrams)
            )

        # Every bigram feature contains a known word, so paragraphs without one have no features.
        def classify_words(words: Column) -> Column:
            has_feature = F.exists(words, lambda word: word.isin(known_words))
            return F.when(has_feature, let(_ngrams(words), classify_ngrams))

        return let(_tokenize(text), classify_words)

    detections = F.array_compact(
        F.transform(F.split(sanitize_text(), paragraph_break), classify_paragraph)
    )
    is_confident = F.col("probability") >= classifier.threshold
    is_confirmed = is_confident & (F.col("similarity") >= min_similarity)
    licence = (
        F.when(is_confirmed, F.col("predicted"))
        .when(~is_confirmed, UNKNOWN)
        .otherwise(NONE)
    )
    notices = docs.select("doc_id", F.inline_outer(F.flatten(detections)))
    return notices.select(
        "doc_id",
        licence.alias("licence"),
        is_confirmed.alias("confirmed"),
        *notices.columns[1:],
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), 0)


def _ngrams(words: Column) -> Column:
    bigrams = F.transform(
        words, lambda word, i: F.concat_ws(" ", word, F.get(words, i + 1))
    )
    return F.array_union(words, bigrams)


def _hash_bucket(ngram: Column) -> Column:
    return F.pmod(F.hash(ngram), F.lit(_N_BUCKETS))


def _softmax(scores: Column, temperature: Column) -> Column:
    def exponentiate(values: Column) -> Column:
        return F.transform(
            values, lambda x: F.exp((x - F.array_max(values)) / temperature)
        )

    def normalise(values: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return let(
            total, lambda denominator: F.transform(values, lambda x: x / denominator)
        )

    return let(let(scores, exponentiate), normalise)


def _create_literal_df(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(
        F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    )


def _template_ngrams(spark: SparkSession) -> dict[str, list[list[str]]]:
    """Return the n-grams of each licence name and standard notice, grouped by family."""
    rows = [
        {"family": family, "text": text}
        for family in FAMILIES
        for text in (*NAMES.get(family, ()), *NOTICES.get(family, ()))
    ]
    df = _create_literal_df(spark, rows, "family:string,text:string")
    templates = defaultdict(list)
    for family, ngrams in df.select(
        "family", let(_tokenize(F.col("text")), _ngrams)
    ).collect():
        templates[family].append(ngrams)
    return templates


def _bundled_examples(spark: SparkSession) -> DataFrame:
    """Build training examples from the bundled sentences, augmented with word dropout.

    ``wording`` flags the unmodified licence sentences in the training split. Each sentence also
    yields a negative example: about half of its words as unigrams, excluding legal terms.
    """

    def make_row(
        class_name: str, text: str, n_variants: int, unseen: bool = False
    ) -> dict:
        return {
            "label": CLASSES.index(class_name),
            "text": text,
            "variants": n_variants,
            "unseen": unseen,
        }

    rows = [make_row(NONE, text, _VARIANTS) for text in HARD_NEGATIVES] + [
        make_row(NONE, "", 400)
    ]
    rows += [
        make_row(family, text, _NOTICE_VARIANTS)
        for family in NOTICES
        for text in NOTICES[family]
    ]
    for template in GRANT_TEMPLATES:
        rows += [
            make_row(family, template.format(name), _VARIANTS)
            for family in NAMES
            for name in NAMES[family]
        ]
        rows += [
            make_row(UNKNOWN, template.format(name), _VARIANTS, unseen=i % 4 == 0)
            for i, name in enumerate(OTHER_NAMES)
        ]
    sentences = _create_literal_df(
        spark, rows, "label:int,text:string,variants:int,unseen:boolean"
    )
    variants = sentences.withColumn(
        "variant", F.explode(F.sequence(F.lit(1), "variants"))
    )
    is_original = F.col("variant") == 1
    words = F.filter(
        _tokenize(F.col("text")),
        lambda _, i: is_original
        | (uniform_hash("text", "variant", i) > _DROPPED_WORDS),
    )
    is_held_out = F.col("unseen") | ~is_original & (
        uniform_hash("text", "variant") < _HELD_OUT
    )
    examples = variants.select(
        "label",
        let(words, _ngrams).alias("ngrams"),
        is_held_out.alias("held_out"),
        (is_original & ~is_held_out & (F.col("label") != CLASSES.index(NONE))).alias(
            "wording"
        ),
    )
    sampled_words = F.filter(
        F.array_distinct(_tokenize(F.col("text"))),
        lambda word: ~word.rlike(_LEGAL_TERMS_PATTERN)
        & (uniform_hash("text", word) < 0.5),
    )
    negative_cols = (
        F.lit(CLASSES.index(NONE)),
        sampled_words,
        uniform_hash("text") < _HELD_OUT,
        F.lit(False),
    )
    return examples.union(sentences.select(*negative_cols))


def _fit(examples: DataFrame) -> LicenceClassifier:
    """Fit the classifier. The vocabulary comes from the bundled texts, so model size is fixed."""
    ngram = F.col("ngram")
    vocabulary = (
        examples.filter("wording")
        .select(F.explode("ngrams").alias("ngram"))
        .filter(~ngram.rlike(f"^{_STOP_WORD_PATTERN}( {_STOP_WORD_PATTERN})?$"))
        .agg(F.sort_array(F.collect_set(F.struct(ngram, _hash_bucket(ngram)))))
        .first()[0]
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        [term for term, _ in vocabulary], "ngrams", "features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=60
    )
    model = estimator.fit(vectorizer.transform(examples.filter("NOT held_out")))
    weights = [{} for _ in range(_N_BUCKETS)]
    for (term, bucket), coefficients in zip(
        vocabulary, model.coefficientMatrix.toArray().T
    ):
        weights[bucket][term] = coefficients.round(4).tolist()
    return LicenceClassifier(model.interceptVector.toArray().round(4).tolist(), weights)


def _calibrate(
    classifier: LicenceClassifier, held_out: DataFrame, false_accept_rate: float
) -> LicenceClassifier:
    scored = held_out.select(
        "label", classifier.scores(F.col("ngrams")).alias("scores")
    )
    grid = scored.withColumn(
        "temperature", F.explode(typed_literal(_TEMPERATURES, "array<double>"))
    )
    grid = grid.withColumn("chances", _softmax(F.col("scores"), F.col("temperature")))
    max_family_prob = F.array_max(F.slice("chances", 3, len(FAMILIES)))
    false_match_prob = F.when(F.col("label") == CLASSES.index(UNKNOWN), max_family_prob)
    best = (
        grid.groupBy("temperature")
        .agg(
            F.avg(-F.log(F.col("chances")[F.col("label")])).alias("loss"),
            F.percentile(false_match_prob, 1 - false_accept_rate).alias("threshold"),
        )
        .orderBy("loss", "temperature")
        .first()
    )
    return replace(
        classifier, temperature=best.temperature, threshold=max(best.threshold, 0.5)
    )

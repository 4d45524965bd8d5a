"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output. All but the last preserve the ``documents`` schema.
See the operators in ``windtally.llm`` for how nulls, duplicates and other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from windtally.llm.decontamination import drop_contaminated
from windtally.llm.jobs import (
    SEQUENCE_TOKENS,
    read_corpus_table,
    learn_stems_if_labelled,
    build_training_pieces,
)
from windtally.llm.line_chunks import drop_repeated_chunks
from windtally.llm.minhash import SimilarityConfig
from windtally.llm.near_duplicates import drop_near_duplicates
from windtally.llm.packing import pack_pieces
from windtally.llm.quality import drop_low_quality, standard_rules
from windtally.runtime.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive, garbled and abusive documents, and those without text.

    If a ``labels`` table exists, it is used to learn corpus-specific insults for the abuse rule.
    """
    return drop_low_quality(docs, standard_rules(learn_stems_if_labelled(docs, sf_dir)))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks and long duplicate passages. Null and empty texts are kept.

    A document that loses over half of its text is dropped entirely. The remainder would no longer
    be similar to the original, so near-duplicate detection in the next stage would miss it.
    """
    return drop_repeated_chunks(docs, min_own_share=0.5, passage_words=50)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, and one copy of any duplicated row.

    Texts without words never match another text and are kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(percent=80, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a ``benchmark`` table passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its sequence, offset in it and token ``ids``.

    A null or empty text is encoded as just the end token.
    """
    packed_df = pack_pieces(build_training_pieces(docs), capacity=SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs

"""Jobs that run the corpus operators on the tables in a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windtally.llm import quality
from windtally.llm.columns import select_id_and_text
from windtally.llm.decontamination import find_leaks
from windtally.llm.filter_audit import audit_filters, standard_filters
from windtally.llm.insults import learn_insult_stems
from windtally.llm.language_model import score_texts, train_language_model
from windtally.llm.licences import scan_licences, train_licence_classifier
from windtally.llm.line_chunks import remove_repeated_chunks
from windtally.llm.minhash import SimilarityConfig
from windtally.llm.near_duplicates import near_duplicate_groups
from windtally.llm.packing import tokenize_and_split, pack_pieces
from windtally.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from windtally.llm.style_tree import extract_main_text
from windtally.llm.token_store import read_token_store, write_token_store
from windtally.llm.tokenizing import resolve_vocabulary_path
from windtally.runtime import files
from windtally.runtime.scratch import make_unique_path

SEQUENCE_TOKENS = 4096


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``conversations``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    *,
    store_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, then read back each document's offset and checksum.

    ``store_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    store_dir = store_dir or make_unique_path(spark, "tokens")
    vocabulary_path = resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    write_token_store(
        read_corpus_table(spark, data_dir), store_dir, vocabulary_path, end_id=0
    )
    stored_docs = read_token_store(spark, store_dir)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def learn_stems_if_labelled(docs: DataFrame, data_dir: str) -> list[str]:
    """Learn insult stems from ``docs``, or return an empty list if there is no ``labels`` table."""
    spark = docs.sparkSession
    if not files.exists(spark, f"{data_dir}/labels.parquet"):
        return []
    return learn_insult_stems(docs, read_corpus_table(spark, data_dir, "labels"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repeat counts and its quality cascade result.

    A null text is treated as empty and rejected. Rows are evaluated independently, including
    duplicates and rows with a null id. An empty table yields no rows; extra columns are ignored.
    """
    docs = select_id_and_text(read_corpus_table(spark, data_dir))
    with_counts = docs.withColumn("counts", quality.text_statistics(F.col("text")))
    doc_stats = with_counts.select("*", "counts.*")
    base_rules = quality.base_rules(F.col("n_words"), F.col("n_repeat_words"))
    stems = learn_stems_if_labelled(docs, data_dir)
    content_rules = quality.content_rules(insult_stems=stems, counts=F.col("counts"))
    cascade = quality.plan_cascade(doc_stats, base_rules | content_rules)
    result_cols = {
        "base_failed": F.greatest(*base_rules.values()),
        "kept": quality.first_rejecting_rule(cascade).isNull(),
    }
    return doc_stats.withColumns(result_cols).drop("text", "counts")


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document and classify them by licence family."""
    docs = read_corpus_table(spark, data_dir)
    return scan_licences(docs, train_licence_classifier(docs))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and split documents into pieces of at most 4096 token ids, each with a checksum."""
    vocabulary_path = resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_and_split(
        docs, vocabulary_path, capacity=SEQUENCE_TOKENS, end_id=1
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_sequences(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4096-token sequences; return each piece's sequence and offset."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), capacity=SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model trained on 90% of them; the rest are marked ``held_out``."""
    docs = read_corpus_table(spark, data_dir)
    fold = F.crc32(F.col("doc_id").cast("string")) % 10
    held_out = F.coalesce(fold == 0, F.lit(True))
    model = train_language_model(docs.filter(~held_out))
    return score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.description.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains a passage of the item."""
    return find_leaks(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def shard_placement(
    spark: SparkSession, data_dir: str, *, n_shards: int = 40
) -> DataFrame:
    """Return each document's shard and slot, plus its shard after scaling to ``n_shards + 1``.

    ``size`` is the text length in bytes plus a 16-byte record header. ``law`` names the sharding
    strategy, which is always by key. A null text is treated as empty. Duplicate rows share a shard
    but get separate slots. An empty table yields no rows, and extra columns are ignored.
    """
    records = select_id_and_text(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        (F.octet_length("text").cast("long") + 16).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(
        F.col("doc_id"), build_uniform_tree(n_shards + 1)
    )
    assignments = assign_shards(records, build_uniform_tree(n_shards))
    return assignments.select(
        *records.columns, "shard", "slot", shard_after_resize.alias("grown_shard")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks within and across documents, keeping the first occurrence."""
    return remove_repeated_chunks(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, linking pairs at least 85% similar."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(percent=85)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus_table(spark, data_dir, "pages"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per language what five common filters remove at each step of all 120 permutations."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return audit_filters(read_corpus_table(spark, data_dir), labels, standard_filters())

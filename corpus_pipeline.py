"""Turn raw documents into training tokens: filter by quality, deduplicate, mix and encode.

Every stage takes a session, the output of the previous stage, and the input directory.
All stages but the last return input rows without modifying them.
"""

from pyspark.sql import DataFrame, SparkSession

from macrotide.llm import exact_dedup, mixing, pieces, quality, settings, simhash
from macrotide.llm.columns import text_or_empty, word_count
from macrotide.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents, using a classifier trained on the labelled data in ``sf_dir``."""
    model = quality.fit_quality_model(
        settings.read_corpus_table(spark, sf_dir, "documents"),
        settings.QUALITY.training_labels(spark, sf_dir),
    )
    return quality.drop_low_quality(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the document with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the documents to match the target source, language and topic proportions."""
    margins = settings.build_mixture_margins(mixing.keyword_topic(text_or_empty()))
    mixed = mixing.mix_documents(
        docs, margins, word_count(text_or_empty()), settings.MIXTURE_SHARE
    )
    return mixed.filter("selected").select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, verified by a round-trip decode."""
    return pieces.encode_documents(
        docs, settings.resolve_tokenizer_path(settings.PIECE_MODEL)
    )


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each result is materialized as Parquet in shared storage and read back for the next stage, so
    losing an executor never forces earlier stages to be recomputed.
    """
    docs = settings.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

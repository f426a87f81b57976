"""Queries that run the corpus operators on an input directory with production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality,
toxic) and ``embeddings`` (vec_id, embedding). Tokenizer files are loaded from ``TOKENIZER_DIR``
unless ``tokenizer_dir`` is given.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macrotide.llm import line_dedup, mixing, pieces, quality, simhash, top_k, toxicity
from macrotide.llm.columns import text_or_empty, word_count
from macrotide.llm.encoders import make_encoder_factory
from macrotide.llm.exact_dedup import DigestIndex
from macrotide.llm.identifiers import IDENTIFIER_RULES
from macrotide.llm.sanitise import TERM_KIND, sanitise
from macrotide.llm.settings import (
    END_ID,
    MIXTURE_SHARE,
    PIECE_MODEL,
    QUALITY,
    QUERY_EVERY,
    TOXICITY,
    WORD_TOKENIZER,
    build_mixture_margins,
    read_corpus_table,
    resolve_tokenizer_path,
)
from macrotide.llm.token_store import TokenStore
from macrotide.storage.scratch import materialize, scratch_path


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's stratum, token count, calibrated probability and selection flag."""
    profile = read_corpus_table(spark, sf_dir, "documents").select(
        "doc_id",
        "source",
        "lang",
        mixing.keyword_topic(text_or_empty()).alias("topic"),
        word_count(text_or_empty()).alias("n_tokens"),
    )
    mixture = mixing.mix_documents(
        materialize(profile, "profile"),
        build_mixture_margins(F.col("topic")),
        F.col("n_tokens"),
        MIXTURE_SHARE,
    )
    return mixture.select("document.*", "probability", "selected")


def stored_token_ids(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a new token store and return each document's offset, token count and checksum."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    encoder_factory = make_encoder_factory(tokenizer_path, drops_whitespace=True)
    store = TokenStore(spark, scratch_path(spark, "tokens"))
    store.write(read_corpus_table(spark, sf_dir, "documents"), encoder_factory, END_ID)
    return store.read(packed=True).select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five inner-product matches for every fiftieth embedding, excluding itself."""
    vectors = read_corpus_table(spark, sf_dir, "embeddings").select(
        "vec_id", top_k.quantize(F.col("embedding")).alias("vector")
    )
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicates(read_corpus_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def toxicity_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out fold's labels."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    scores = toxicity.score_toxicity(documents, TOXICITY.training_labels(spark, sf_dir))
    return scores.select(
        "doc_id", TOXICITY.held_out().alias("held_out"), "score", "predicted"
    )


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, sanitised spans and output digest."""

    def format_spans(spans: Column) -> Column:
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("bigint").alias(f"n_{kind}")

    identifier_spans = F.filter("spans", lambda span: span["kind"] != TERM_KIND)
    return sanitise(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in IDENTIFIER_RULES),
        F.sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        count_spans(TERM_KIND),
        F.sha2("text", 256).alias("sanitised_sha256"),
    )


def repeated_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and a digest of the remaining text."""
    cleaned = line_dedup.drop_repeated_lines(
        read_corpus_table(spark, sf_dir, "documents")
    )
    digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", digest)


def quality_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out fold's labels."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    model = quality.fit_quality_model(documents, QUALITY.training_labels(spark, sf_dir))
    scores = quality.score_quality(documents, model)
    return scores.select(
        "doc_id", QUALITY.held_out().alias("held_out"), "score", "predicted"
    )


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the documents through a new digest index and return the deduplication decisions."""
    index = DigestIndex(
        spark, f"{sf_dir}/documents.parquet", scratch_path(spark, "digests")
    )
    digest = F.col("digest").alias("text_sha256")
    return (
        index.catch_up()
        .decisions()
        .select("doc_id", "keep_id", "group_size", "kept", digest)
    )


def piece_encoding(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    return pieces.encode_documents(
        documents, resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    )

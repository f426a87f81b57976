"""Redaction of personal data and of terms that could be used to re-identify it.

Implements C-sanitization (Sanchez and Batet, "C-sanitized: a privacy model for document
redaction and sanitization", 2016). Every value of a direct identifier is a protected entity c with
information content IC(c) = -log p(c). A term t discloses PMI(c; t) = log(p(c, t) / p(c) p(t))
about c, and is identifying if that is at least IC(c) / alpha. Probabilities are fractions of all
corpus rows, and a term co-occurs with an entity in a row if it appears near one of its mentions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macrotide.llm.columns import select_keyed_texts, let, select_with_passthrough
from macrotide.llm.identifiers import (
    IDENTIFIER_RULES,
    TERM_CHARACTERS,
    IdentifierRule,
    find_identifier_spans,
)
from macrotide.llm.spans import Slicer, with_slicer, find_match_spans, rewrite
from macrotide.llm.sparse_join import join_sparse
from macrotide.operators.frames import with_columns_evaluated_once
from macrotide.operators.joins import join_lookup
from macrotide.storage.scratch import materialize

TERM_KIND = "term"

_TERM_PATTERN = f"[{TERM_CHARACTERS}]+"
_REDACTION_PLACEHOLDER = "[REMOVED]"
_STEM_LENGTH = 3


def sanitise(
    documents: DataFrame,
    identifiers: Sequence[IdentifierRule] = IDENTIFIER_RULES,
    alpha: float = 1.2,
    context_radius: int = 80,
    min_contexts: int = 3,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, sanitised ``text`` and the replaced ``spans`` of the original.

    Spans have a ``kind``, ``start``, ``end`` and ``replacement``, and are sorted by start, then
    by kind. An identifier is replaced with the name of its kind. An identifying term (kind "term")
    is generalised to its first three letters, or redacted if that prefix is also identifying.

    An identifying term within ``context_radius`` code points of its entity is replaced throughout
    that text. To avoid false positives from chance co-occurrence, corpus-wide replacement is
    stricter: counting duplicate passages once, the term must appear near the entity at least
    ``min_contexts`` times, and in most rows that contain it. A larger ``alpha`` sanitises more.

    Null or empty text yields an empty string and no spans. Every row is counted and returned,
    including duplicates and rows with a null id. Columns in ``carry`` are passed through unchanged
    and unsanitised, unless an output column has the same name.
    """
    if alpha < 1:
        raise ValueError("alpha must be at least 1")
    texts = select_keyed_texts(documents, carry)
    annotated = _annotate_mentions(texts, identifiers)
    contexts = materialize(
        _extract_mention_contexts(annotated, context_radius), "neighbours"
    )
    identifying_forms = _find_identifying_forms(
        contexts,
        _form_document_frequencies(annotated),
        documents.count(),
        alpha,
        min_contexts,
    )
    identifying_forms = materialize(identifying_forms, "revealing-terms")
    replacements = materialize(
        _build_replacement_maps(annotated, contexts, identifying_forms), "replacements"
    )

    with_replacements = _annotate_mentions(
        join_sparse(texts, replacements, "document"), identifiers
    )
    with_spans = with_columns_evaluated_once(
        with_replacements, spans=_all_spans(term_rank=len(identifiers))
    )
    text = rewrite(F.col("text"), F.col("spans"), lambda span, _: span["replacement"])
    return select_with_passthrough(with_spans, text=text, spans=F.col("spans"))


def _annotate_mentions(
    texts: DataFrame, identifiers: Sequence[IdentifierRule]
) -> DataFrame:
    """Add entity ``mentions`` and ``rest``, the text with those mentions masked by spaces."""
    with_mentions = with_columns_evaluated_once(
        texts, mentions=find_identifier_spans(F.col("text"), identifiers)
    )
    masked = rewrite(
        F.col("text"), F.col("mentions"), lambda _, size: F.repeat(F.lit(" "), size)
    )
    return with_columns_evaluated_once(with_mentions, rest=masked)


def _distinct_terms(text: Column) -> Column:
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)
    )


def _generalise_term(term: Column) -> Column:
    stem = F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit("*"))
    return F.when(F.length(term) > _STEM_LENGTH, stem)


def _term_forms(terms: Column) -> Column:
    """Return the distinct terms and their generalisations, which are scored the same way."""
    forms = let(
        terms,
        lambda values: F.array_union(values, F.transform(values, _generalise_term)),
    )
    return F.array_compact(forms)


def _form_document_frequencies(annotated: DataFrame) -> DataFrame:
    """Count the corpus rows that contain each form, keyed by the form's hash."""
    forms = annotated.select(
        F.explode_outer(_term_forms(_distinct_terms(F.col("rest")))).alias("form")
    )
    return forms.groupBy(F.xxhash64("form").alias("hash")).agg(
        F.count("*").alias("with_form")
    )


def _extract_mention_contexts(annotated: DataFrame, context_radius: int) -> DataFrame:
    """Return each mention's ``document``, ``entity``, nearby ``forms`` and row count ``copies``."""

    def add_context_forms(slicer: Slicer, mention: Column) -> Column:
        passage = slicer(
            F.greatest(mention["start"] - context_radius, F.lit(0)),
            mention["end"] + context_radius + 2,
        )
        # Drop the first and last tokens, which are either empty or truncated terms.
        tokens = F.split(F.lower(passage), f"[^{TERM_CHARACTERS}]+")
        complete_terms = let(
            tokens, lambda values: F.slice(values, 2, F.size(values) - 2)
        )
        return mention.withField("forms", _term_forms(complete_terms))

    padded = F.concat(F.lit(" "), F.col("rest"), F.lit(" "))
    contexts = with_slicer(
        padded,
        lambda slicer: F.transform(
            "mentions", lambda mention: add_context_forms(slicer, mention)
        ),
    )
    mentions = annotated.filter(F.size("mentions") > 0).select(
        "document", F.inline_outer(contexts)
    )
    grouped = mentions.groupBy("document", "entity", "start", "forms")
    return grouped.agg(F.count("*").alias("copies"))


def _find_identifying_forms(
    contexts: DataFrame,
    form_counts: DataFrame,
    row_count: int,
    alpha: float,
    min_contexts: int,
) -> DataFrame:
    """Find each ``form`` that identifies an ``entity``; ``anywhere`` flags corpus-wide forms."""
    copies = F.max("copies").alias("copies")
    entity_counts = contexts.groupBy("entity", "document").agg(copies)
    entity_counts = entity_counts.groupBy("entity").agg(
        F.sum("copies").alias("with_entity")
    )
    pair_counts = (
        contexts.withColumn("context", F.xxhash64("forms"))
        .select(
            "entity", "document", "copies", "context", F.explode("forms").alias("form")
        )
        .groupBy("entity", "form", "document")
        .agg(copies, F.min("context").alias("context"))
        .groupBy("entity", "form")
        .agg(
            F.sum("copies").alias("together"),
            F.count_distinct("context").alias("contexts"),
        )
        .withColumn("hash", F.xxhash64("form"))
    )
    pair_stats = join_lookup(
        join_lookup(pair_counts, form_counts, "hash"), entity_counts, "entity"
    )

    entity_ic = F.log2(row_count / F.col("with_entity"))
    pmi = entity_ic + F.log2(F.col("together") / F.col("with_form"))
    context_count = F.col("contexts")
    is_global = (context_count >= min_contexts) & (
        2 * context_count > F.col("with_form")
    )
    identifying_forms = pair_stats.filter((entity_ic > 0) & (pmi >= entity_ic / alpha))
    return identifying_forms.select("entity", "form", is_global.alias("anywhere"))


def _build_replacement_maps(
    annotated: DataFrame, contexts: DataFrame, identifying_forms: DataFrame
) -> DataFrame:
    """Build a ``replacements`` map, keyed by term, for each ``document`` with identifying terms."""
    terms = identifying_forms.filter(~F.col("form").endswith("*"))
    context_forms = contexts.select(
        "document", "entity", F.explode("forms").alias("form")
    )
    local_matches = context_forms.join(terms, ["entity", "form"], "left_semi").drop(
        "entity"
    )
    document_terms = annotated.select(
        "document", F.explode_outer(_distinct_terms(F.col("rest"))).alias("form")
    )
    global_terms = materialize(
        terms.filter("anywhere").select("form").distinct(), "revealing-terms"
    )
    matches = local_matches.unionByName(
        document_terms.join(global_terms, "form", "left_semi")
    )

    redacted_stems = identifying_forms.select(
        F.col("form").alias("stem"), F.lit(_REDACTION_PLACEHOLDER).alias("instead")
    )
    stemmed = matches.withColumn(
        "stem",
        F.coalesce(_generalise_term(F.col("form")), F.lit(_REDACTION_PLACEHOLDER)),
    )
    entry = F.struct("form", F.coalesce("instead", "stem"))
    return (
        join_lookup(stemmed, redacted_stems.distinct(), "stem", "left")
        .groupBy("document")
        .agg(F.map_from_entries(F.collect_set(entry)).alias("replacements"))
    )


def _all_spans(term_rank: int) -> Column:
    def build_span(
        match: Column, rank: Column, kind: Column, replacement: Column
    ) -> Column:
        fields = {
            "start": match["start"],
            "rank": rank,
            "end": match["end"],
            "kind": kind,
        }
        aliased_fields = (value.alias(name) for name, value in fields.items())
        return F.struct(*aliased_fields, replacement.alias("replacement"))

    def mention_to_span(mention: Column) -> Column:
        return build_span(
            mention,
            mention["rank"],
            mention["kind"],
            F.format_string("[%S]", mention["kind"]),
        )

    def term_to_span(match: Column) -> Column:
        replacement = F.try_element_at("replacements", F.lower(match["value"]))
        return build_span(match, F.lit(term_rank), F.lit(TERM_KIND), replacement)

    candidates = F.transform(
        find_match_spans(F.col("rest"), _TERM_PATTERN), term_to_span
    )
    to_replace = F.filter(candidates, lambda span: span["replacement"].isNotNull())
    term_spans = F.when(F.col("replacements").isNotNull(), to_replace).otherwise(
        F.array()
    )
    sorted_spans = F.sort_array(
        F.concat(F.transform("mentions", mention_to_span), term_spans)
    )
    return F.transform(sorted_spans, lambda span: span.dropFields("rank"))

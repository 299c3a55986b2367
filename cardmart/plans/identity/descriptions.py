"""Merge manually maintained concept labels and reported descriptions into one catalogue.

Texts that differ only in case, accents, punctuation or whitespace share an entry. Concept labels
rarely match a description's text, so they are matched by account code. A label that spans
several descriptions is broader than any of them and remains a separate entry.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    array_union,
    bool_or,
    coalesce,
    col,
    isnull,
    lit,
    size,
    struct,
    when,
)

from cardmart.functions.numbers import safe_divide
from cardmart.functions.text import bare_form, content_words
from cardmart.operators.joins import lookup_join
from cardmart.operators.ranking import add_rank_columns
from cardmart.operators.selection import filter_not_null
from cardmart.sources.scratch import materialize

# Match a label to the description that covers at least this share of its account code's rows.
DOMINANT_SHARE = 0.8
# Otherwise, use the code's unique best match by word Jaccard similarity, if it meets this minimum.
MIN_WORD_OVERLAP = 0.6


def build_unified_catalogue(
    raw: DataFrame, concepts: DataFrame, descriptions: DataFrame
) -> DataFrame:
    """Map dimension descriptions, reported descriptions and concept labels to catalogue entries.

    Returns one row per text and ``origin`` (dimension, download or concept), with its source key
    and raw row count. ``id_descripcion`` and ``descripcion`` identify the entry: existing
    descriptions keep their keys, and new entries are numbered after them. ``match_kind`` is the
    rule that matched the text: canonical, same_text, spelling, account_code or wording.
    """
    raw_counts = (
        filter_not_null(raw, "descripcion").groupBy("subcuenta", "descripcion").count()
    )
    raw_counts = materialize(raw_counts.withColumn("meaning", bare_form("descripcion")))
    texts = materialize(
        _build_description_texts(raw_counts, descriptions).unionByName(
            _build_concept_texts(raw_counts, concepts), allowMissingColumns=True
        )
    )
    is_exact_match = col("source_text") == col("descripcion")
    match_kind = (
        when(is_exact_match & (col("origin") == col("entry_origin")), "canonical")
        .when(is_exact_match, "same_text")
        .otherwise(coalesce("matched_by", lit("spelling")))
    )
    return lookup_join(
        texts, _select_canonical_entries(texts, descriptions), "meaning"
    ).select(
        "id_descripcion",
        "descripcion",
        "origin",
        "source_key",
        "source_text",
        match_kind.alias("match_kind"),
        "row_count",
    )


def _build_description_texts(
    raw_counts: DataFrame, descriptions: DataFrame
) -> DataFrame:
    description_counts = raw_counts.groupBy("descripcion").agg(
        F.sum("count").alias("row_count")
    )
    return (
        filter_not_null(descriptions, "descripcion")
        .join(description_counts, "descripcion", "full")
        .select(
            when(isnull("id_descripcion"), "download")
            .otherwise("dimension")
            .alias("origin"),
            col("id_descripcion").alias("source_key"),
            col("descripcion").alias("source_text"),
            coalesce("row_count", lit(0)).alias("row_count"),
            bare_form("descripcion").alias("meaning"),
        )
    )


def _build_concept_texts(raw_counts: DataFrame, concepts: DataFrame) -> DataFrame:
    labels = concepts.toDF("subcuenta", "label")
    candidates = raw_counts.groupBy("subcuenta", "meaning").agg(
        F.sum("count").alias("rows")
    )
    label_words = content_words("label")
    description_words = content_words("meaning")
    jaccard = safe_divide(
        size(array_intersect(label_words, description_words)),
        size(array_union(label_words, description_words)),
    )
    match_stats = (
        lookup_join(candidates, labels, "subcuenta", "inner")
        .withColumn("overlap", coalesce(jaccard, lit(0.0)))
        .groupBy("subcuenta")
        .agg(
            F.sum("rows").alias("code_rows"),
            bool_or(col("meaning") == bare_form("label")).alias("is_filed"),
            F.max(struct("rows", "meaning")).alias("commonest"),
            F.max(struct("overlap", "meaning")).alias("closest"),
            F.min(struct(-col("overlap"), "meaning"))["meaning"].alias("first_closest"),
        )
    )
    is_dominant = col("commonest.rows") >= DOMINANT_SHARE * col("code_rows")
    has_unique_best = col("closest.meaning") == col("first_closest")
    matched_by = (
        when(col("is_filed"), None)
        .when(is_dominant, "account_code")
        .when(has_unique_best & (col("closest.overlap") >= MIN_WORD_OVERLAP), "wording")
    )
    match_key = (
        when(matched_by == "account_code", col("commonest.meaning"))
        .when(matched_by == "wording", col("closest.meaning"))
        .otherwise(bare_form("label"))
    )
    return labels.join(match_stats, "subcuenta", "left").select(
        lit("concept").alias("origin"),
        col("subcuenta").alias("source_key"),
        col("label").alias("source_text"),
        coalesce("code_rows", lit(0)).alias("row_count"),
        match_key.alias("meaning"),
        matched_by.alias("matched_by"),
    )


def _select_canonical_entries(texts: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Select each entry's key and text by origin (dimension > download > concept), then count."""
    priority = array_position(lit(["dimension", "download", "concept"]), col("origin"))
    best = F.min(
        struct(priority, -col("row_count"), "source_text", "source_key", "origin")
    )
    entries = texts.groupBy("meaning").agg(
        best["source_text"].alias("descripcion"),
        best["origin"].alias("entry_origin"),
        when(best["origin"] == "dimension", best["source_key"]).alias("stored_key"),
    )
    max_key = descriptions.agg(coalesce(F.max("id_descripcion"), lit(0))).scalar()
    numbered = add_rank_columns(entries, when(isnull("stored_key"), col("descripcion")))
    key = coalesce("stored_key", max_key + col("row_number")).alias("id_descripcion")
    return numbered.select("meaning", key, "descripcion", "entry_origin")

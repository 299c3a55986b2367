"""Institution name history and near-duplicate detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    struct,
)

from cardmart.functions.text import plain_form
from cardmart.operators.joins import join_in_blocks
from cardmart.operators.selection import filter_not_null
from cardmart.operators.similarity import find_similar_pairs
from cardmart.sources.scratch import materialize

# Institution codes are only unique within an institution type.
REGISTRATION_KEY = ("tipoentidad", "codigoentidad")

MAX_EDIT_DISTANCE = 2


def build_name_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 name history for each institution type and code.

    The most frequent name is used for each cut-off date. ``valid_to`` is exclusive, and null for
    the current version.
    """
    most_frequent_name = F.min(struct(-col("count"), "nombreentidad"))["nombreentidad"]
    names = (
        filter_not_null(raw, *REGISTRATION_KEY, "nombreentidad", "fechacorte")
        .groupBy(*REGISTRATION_KEY, "fechacorte", "nombreentidad")
        .count()
        .groupBy(*REGISTRATION_KEY, "fechacorte")
        .agg(most_frequent_name.alias("nombreentidad"))
    )
    date_window = Window.partitionBy(*REGISTRATION_KEY).orderBy("fechacorte")
    version_window = Window.partitionBy(*REGISTRATION_KEY).orderBy("version_no")
    is_renamed = (
        ~lag("nombreentidad").over(date_window).eqNullSafe(col("nombreentidad"))
    )
    return (
        names.withColumn("is_renamed", is_renamed)
        .withColumn("version_no", count_if("is_renamed").over(date_window).cast("int"))
        .groupBy(*REGISTRATION_KEY, "version_no", "nombreentidad")
        .agg(F.min("fechacorte").alias("valid_from"), count("*").alias("cutoffs"))
        .select(
            *REGISTRATION_KEY,
            "version_no",
            "nombreentidad",
            "valid_from",
            lead("valid_from").over(version_window).alias("valid_to"),
            "cutoffs",
        )
    )


def find_similar_names(raw: DataFrame, max_edits: int = MAX_EDIT_DISTANCE) -> DataFrame:
    """Return name pairs within edit distance ``max_edits`` after normalising case and spacing."""
    names = filter_not_null(
        raw.select(col("nombreentidad").alias("name")), "name"
    ).distinct()
    normalised = materialize(names.withColumn("form", plain_form("name")))
    exact_matches = (
        normalised.groupBy("form")
        .count()
        .filter(col("count") > 1)
        .select(col("form").alias("text_a"), col("form").alias("text_b"))
        .withColumn("edits", lit(0))
    )
    pairs = find_similar_pairs(normalised, "form", max_edits).unionByName(exact_matches)
    pairs = join_in_blocks(pairs, normalised.toDF("one", "text_a"), "text_a")
    pairs = join_in_blocks(pairs, normalised.toDF("other", "text_b"), "text_b")
    return pairs.filter((col("edits") > 0) | (col("one") < col("other"))).select(
        least("one", "other").alias("name_a"),
        greatest("one", "other").alias("name_b"),
        "edits",
    )

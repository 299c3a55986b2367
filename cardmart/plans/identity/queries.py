"""Entity resolution jobs that read from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.plans.identity import clusters, names
from cardmart.plans.identity.descriptions import build_unified_catalogue
from cardmart.sources.tables import read_table, read_tables


def institution_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name history of each institution code, with validity dates."""
    return names.build_name_history(read_table(spark, data_dir, "card_raw"))


def similar_institution_names(
    spark: SparkSession, data_dir: str, max_edits: int = names.MAX_EDIT_DISTANCE
) -> DataFrame:
    """Find near-duplicate name pairs before they are assigned separate surrogate keys."""
    return names.find_similar_names(read_table(spark, data_dir, "card_raw"), max_edits)


def institution_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster names linked by shared institution codes and identify each cluster's current name."""
    return clusters.build_identity_clusters(read_table(spark, data_dir, "card_raw"))


def consolidated_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank institutions by risk after consolidating their former and misspelt names."""
    return clusters.rank_clusters(read_table(spark, data_dir, "card_raw"))


def unify_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map concept labels, dimension descriptions and reported variants to a single catalogue."""
    tables = read_tables(spark, data_dir, "card_raw", "dim_concept", "dim_description")
    return build_unified_catalogue(*tables)

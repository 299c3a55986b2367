"""Audit reports for one cut-off date. Reads one partition if the fact is partitioned by date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc_nulls_first, lit

from cardmart import model
from cardmart.functions.numbers import total
from cardmart.operators.joins import lookup_join
from cardmart.operators.ranking import add_rank_columns
from cardmart.operators.selection import (
    sort_rows,
    union_with_source_label,
    filter_by_values,
    filter_by_pattern,
)
from cardmart.plans.modelling.star import Star
from cardmart.sources.scratch import checkpoint

# Case-sensitive LIKE patterns for portfolio and balance descriptions.
PORTFOLIO_PATTERN = "%cartera%"
BALANCE_PATTERN = "%Saldo%"

_VALUE_COLUMN_BY_REPORT = {
    "portfolio_rows": "valor",
    "balances": "total_valor",
    "entity_balances": "total_valor",
}


def build_audit_reports(
    star: Star, date_key: int, institution_key: int
) -> dict[str, DataFrame]:
    """Build the four audit reports, keyed by name."""
    days_df = star.table(model.DIM_DATE).select("dia_num").distinct()
    return {
        "portfolio_rows": sort_rows(rank_matching_rows(star, date_key), "place"),
        "balances": total_by_description(star, date_key),
        "entity_balances": total_by_description(star, date_key, institution_key),
        "cutoff_days": sort_rows(days_df, "dia_num"),
    }


def compute_control_totals(reports: dict[str, DataFrame]) -> DataFrame:
    """Compute each audit report's row count and the sum of its value column, if it has one."""
    totals = {
        name: report_df.agg(
            count("*").alias("row_count"),
            total(_VALUE_COLUMN_BY_REPORT.get(name, lit(None))).alias("total_valor"),
        )
        for name, report_df in reports.items()
    }
    return union_with_source_label(totals, "report_name")


def filter_by_description(star: Star, pattern: str, **keys: int) -> DataFrame:
    """Filter the fact table by key values and description pattern, adding ``descripcion``."""
    descriptions_df = filter_by_pattern(
        star.table(model.DIM_DESCRIPTION), "descripcion", pattern
    )
    return lookup_join(
        filter_by_values(star.fact, **keys), descriptions_df, "id_descripcion", "inner"
    )


def rank_matching_rows(
    star: Star, date_key: int, pattern: str = PORTFOLIO_PATTERN
) -> DataFrame:
    """Rank a date's fact rows with matching descriptions by value, adding labels and ``place``.

    The order is descending, with nulls first so that auditors notice them.
    """
    fact_df = filter_by_description(star, pattern, id_fecha=date_key)
    report_df = star.label(fact_df, model.DIM_INSTITUTION, model.DIM_FRANCHISE).select(
        "nombre_entidad",
        "nombre_uca",
        "id_fecha",
        "persona_natural",
        "persona_juridica",
        "descripcion",
        "valor",
    )
    # Checkpoint first: sorting samples its input, which would repeat the fact scan and joins.
    ranked_df = add_rank_columns(
        checkpoint(report_df), col("valor"), direction=desc_nulls_first
    )
    return ranked_df.select(col("rank").alias("place"), *report_df.columns)


def total_by_description(
    star: Star,
    date_key: int,
    institution_key: int | None = None,
    pattern: str = BALANCE_PATTERN,
) -> DataFrame:
    """Sum values by matching description for a date, optionally for a single institution.

    The result is empty if that institution is missing from the dimension.
    """
    fact_df = filter_by_description(star, pattern, id_fecha=date_key)
    if institution_key is not None:
        institution_df = filter_by_values(
            star.table(model.DIM_INSTITUTION), id_nombre_identidad=institution_key
        )
        fact_df = filter_by_values(fact_df, id_nombre_identidad=institution_key).filter(
            institution_df.exists()
        )
    return fact_df.groupBy("descripcion").agg(total("valor").alias("total_valor"))

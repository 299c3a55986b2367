"""Risk summary tables for dashboards."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    grouping_id,
    inline,
    isnotnull,
    lit,
    struct,
)

from cardmart import model
from cardmart.functions.dates import year_from_key
from cardmart.functions.numbers import safe_divide
from cardmart.functions.risk import (
    BY_DESCRIPTION_KEY,
    RiskAccounts,
    round_risk_index,
    risk_index,
)
from cardmart.operators.joins import lookup_join
from cardmart.operators.ranking import add_rank_columns
from cardmart.operators.selection import filter_not_null
from cardmart.plans.modelling.star import Star
from cardmart.plans.risk.measures import MEASURES, compute_risk_measures

HOLDER_COLUMNS = ("persona_natural", "persona_juridica")


def compute_risk_by_franchise(
    star: Star, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> DataFrame:
    """Compute risk measures, arrears and write-offs per known institution and franchise code."""
    grain = ["id_nombre_identidad", "cod_uca"]
    impairment_aggs = [
        accounts.total_of(accounts.arrears).alias("arrears"),
        accounts.total_of(accounts.write_offs).alias("write_offs"),
    ]
    measures = compute_risk_measures(
        filter_not_null(star.fact, *grain), grain, accounts, also=impairment_aggs
    )
    with_names = measures.join(star.table(model.DIM_INSTITUTION), "id_nombre_identidad")
    # Deduplicate to one name per code, or a code with two names would fan out the join.
    franchises = star.table(model.DIM_FRANCHISE).groupBy("cod_uca")
    return lookup_join(
        with_names, franchises.agg(F.min("nombre_uca").alias("nombre_uca")), "cod_uca"
    ).select(
        "id_nombre_identidad",
        "nombre_entidad",
        "cod_uca",
        "nombre_uca",
        "portfolio",
        "arrears",
        "write_offs",
        "impairment",
        "risk_index",
    )


def compute_system_health(
    fact: DataFrame, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> DataFrame:
    """Compute system-wide risk measures and the institution count per date key."""
    institution_count = count_distinct("id_nombre_identidad").alias("institutions")
    measures = compute_risk_measures(
        fact, ["id_fecha"], accounts, also=[institution_count]
    )
    return measures.select("id_fecha", *MEASURES, "institutions")


def build_risk_cube(
    fact: DataFrame, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> DataFrame:
    """Build a cube of risk measures over institution type, franchise and year.

    ``rollup_level`` is a bitmask of the rolled-up columns: 4 for type, 2 for franchise, 1 for year.
    """
    grain = ["id_tipo_entidad", "cod_uca", "cutoff_year"]
    with_year = fact.withColumn("cutoff_year", year_from_key(col("id_fecha")))
    # Pre-aggregate to the finest grain, since the cube expands each input row into eight.
    cube = compute_risk_measures(with_year, grain, accounts).cube(*grain)
    return cube.agg(
        grouping_id().cast("int").alias("rollup_level"),
        F.sum("portfolio").alias("portfolio"),
        F.sum("impairment").alias("impairment"),
    ).select(
        "rollup_level",
        *grain,
        "portfolio",
        "impairment",
        risk_index().alias("risk_index"),
    )


def compute_risk_by_holder(
    fact: DataFrame, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> DataFrame:
    """Compute individual and corporate risk measures and portfolio shares per date key and type."""
    grain = ["id_fecha", "id_tipo_entidad"]
    holder_structs = [
        struct(lit(holder).alias("holder"), *replace(accounts, figure=holder).totals())
        for holder in HOLDER_COLUMNS
    ]
    grouped = fact.filter(accounts.is_relevant()).groupBy(*grain)
    totals = grouped.agg(array(*holder_structs).alias("holders"))
    total_portfolio = (
        totals["holders"][0]["portfolio"] + totals["holders"][1]["portfolio"]
    )
    return totals.select(
        *grain, inline("holders"), total_portfolio.alias("both")
    ).select(
        *grain,
        "holder",
        "portfolio",
        "impairment",
        risk_index().alias("risk_index"),
        safe_divide(col("portfolio"), col("both")).alias("portfolio_share"),
    )


def compare_with_peers(
    fact: DataFrame, accounts: RiskAccounts = BY_DESCRIPTION_KEY
) -> DataFrame:
    """Compare each institution's risk index with peers of the same type at the same date key.

    No pairwise self-join is needed: peer totals are the group totals minus the institution's own,
    and the number of lower-risk peers is derived from its rank.
    """
    group_keys = ["id_fecha", "id_tipo_entidad"]
    grain = [*group_keys, "id_nombre_identidad"]
    measures = compute_risk_measures(
        filter_not_null(fact, *grain), grain, accounts
    ).filter((col("portfolio") > 0) & isnotnull("impairment"))
    ranked = add_rank_columns(
        measures,
        round_risk_index("risk_index"),
        within=group_keys,
        then_by=["risk_index"],
    )
    group_totals = ranked.groupBy(*group_keys).agg(
        (count("*") - 1).alias("peer_count"),
        F.sum("portfolio").alias("group_portfolio"),
        F.sum("impairment").alias("group_impairment"),
    )
    with_totals = lookup_join(ranked, group_totals, group_keys)
    is_median_row = F.abs(2 * (col("row_number") - 1) - col("peer_count")) <= 1
    medians = (
        with_totals.filter(is_median_row)
        .groupBy(*group_keys)
        .agg(avg("risk_index").alias("type_median"))
    )
    peer_index = safe_divide(
        col("group_impairment") - col("impairment"),
        col("group_portfolio") - col("portfolio"),
    )
    return lookup_join(with_totals, medians, group_keys).select(
        *grain,
        "risk_index",
        "peer_count",
        peer_index.alias("peer_index"),
        safe_divide(col("rank") - 1, col("peer_count")).alias("safer_share"),
        "type_median",
    )

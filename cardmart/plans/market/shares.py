"""Market share and concentration metrics for the card portfolio."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc

from cardmart import model
from cardmart.functions.numbers import safe_divide, total, sum_or_zero
from cardmart.operators.joins import lookup_join
from cardmart.operators.ranking import add_rank_columns
from cardmart.operators.selection import top_rows, filter_by_values, filter_not_null
from cardmart.plans.modelling.star import Star
from cardmart.sources.scratch import checkpoint

_TYPE_COLUMNS = {
    "banks": model.BANK,
    "finance_companies": model.FINANCE_COMPANY,
    "cooperatives": model.COOPERATIVE,
}


def portfolio_rows(fact: DataFrame, portfolio_key: int = model.PORTFOLIO) -> DataFrame:
    """Return the fact rows with a non-null portfolio value."""
    return filter_not_null(
        filter_by_values(fact, id_descripcion=portfolio_key), "valor"
    )


def get_market_leaders(
    star: Star,
    date_key: int,
    institution_type: int = model.BANK,
    count: int = 5,
    portfolio_key: int = model.PORTFOLIO,
) -> DataFrame:
    """Return the top institutions by portfolio for a type and date, with their market shares.

    Institutions missing from the dimension are not ranked but still count towards the market total.
    """
    filtered_fact = filter_by_values(
        star.fact, id_fecha=date_key, id_tipo_entidad=institution_type
    )
    filtered_fact = portfolio_rows(filtered_fact, portfolio_key)
    market_total = filtered_fact.agg(total("valor")).scalar()
    portfolios = filtered_fact.groupBy("id_nombre_identidad").agg(
        total("valor").alias("portfolio")
    )
    with_names = portfolios.join(
        star.table(model.DIM_INSTITUTION), "id_nombre_identidad"
    )
    return top_rows(with_names, "portfolio", count).select(
        "place",
        "id_nombre_identidad",
        "nombre_entidad",
        "portfolio",
        safe_divide(col("portfolio"), market_total).alias("market_share"),
        safe_divide(
            F.sum("portfolio").over(Window.orderBy("place")), market_total
        ).alias("cumulative_share"),
    )


def compute_franchise_shares(
    fact: DataFrame, portfolio_key: int = model.PORTFOLIO
) -> DataFrame:
    """Compute market share and portfolio by institution type for each date key and franchise."""
    institution_type = col("id_tipo_entidad")
    totals_by_type = [
        sum_or_zero("valor", institution_type == key).alias(name)
        for name, key in _TYPE_COLUMNS.items()
    ]
    is_other_type = institution_type.isNull() | ~institution_type.isin(
        *_TYPE_COLUMNS.values()
    )
    franchise_totals = checkpoint(
        filter_not_null(portfolio_rows(fact, portfolio_key), "id_fecha")
        .groupBy("id_fecha", "cod_uca")
        .agg(
            *totals_by_type,
            sum_or_zero("valor", is_other_type).alias("other_types"),
            total("valor").alias("portfolio"),
        )
    )
    market_share = safe_divide(col("portfolio"), col("market")).alias("market_share")
    return _add_market_totals(franchise_totals).select(
        *franchise_totals.columns, market_share
    )


def compute_concentration(
    fact: DataFrame, portfolio_key: int = model.PORTFOLIO
) -> DataFrame:
    """Compute market concentration metrics per date key, using only positive portfolios.

    ``hhi`` is the Herfindahl-Hirschman index, ``top5_share`` the share of the five largest, and
    ``institutions_for_80`` the minimum number of institutions needed to cover 80% of the market.
    """
    portfolio = col("portfolio")
    market_total = col("market")
    portfolios = (
        filter_not_null(portfolio_rows(fact, portfolio_key), *model.FACT_FILING_KEY)
        .groupBy(*model.FACT_FILING_KEY)
        .agg(total("valor").alias("portfolio"))
        .filter(portfolio > 0)
        .select("id_fecha", "portfolio")
    )
    ranked = add_rank_columns(
        portfolios,
        portfolio,
        within=["id_fecha"],
        direction=desc,
        accumulate="portfolio",
    )
    is_needed_for_80_pct = (col("running_total") - portfolio) * 5 < market_total * 4
    top5_total = total(portfolio, col("row_number") <= 5)
    return (
        _add_market_totals(ranked)
        .groupBy("id_fecha")
        .agg(
            F.count("*").alias("institutions"),
            total(portfolio).alias("market"),
            F.sum(safe_divide(portfolio, market_total) ** 2).alias("hhi"),
            safe_divide(top5_total, total(portfolio)).alias("top5_share"),
            count_if(is_needed_for_80_pct).alias("institutions_for_80"),
        )
    )


def _add_market_totals(portfolios: DataFrame) -> DataFrame:
    market_totals = portfolios.groupBy("id_fecha").agg(
        total("portfolio").alias("market")
    )
    return lookup_join(portfolios, market_totals, "id_fecha")

"""Portfolio risk measures, defined as aggregate expressions that work at any grain."""

import math
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, signum

from cardmart import model
from cardmart.functions.numbers import safe_divide, total

HIGH_RISK_INDEX = 0.05

# Round indexes to this scale before comparing, so that equal ratios of different sums tie.
INDEX_DECIMALS = 12

ZeroDivisionMode = Literal["null", "ieee"]


@dataclass(frozen=True)
class RiskAccounts:
    """Account mapping for portfolio, arrears and write-off rows, and the measure column to sum."""

    selector: str
    portfolio: tuple
    arrears: tuple
    write_offs: tuple
    figure: str = "valor"

    @property
    def impairment(self) -> tuple:
        """The impairment accounts: arrears plus write-offs."""
        return self.arrears + self.write_offs

    def is_relevant(self) -> Column:
        """Check whether a row belongs to a portfolio or impairment account."""
        return col(self.selector).isin(*self.portfolio, *self.impairment)

    def total_of(self, accounts: tuple) -> Column:
        """Sum the measure over the given accounts, returning null if there are no values."""
        return total(self.figure, col(self.selector).isin(*accounts))

    def totals(self) -> list[Column]:
        """Return the ``portfolio`` and ``impairment`` aggregate expressions."""
        return [
            self.total_of(self.portfolio).alias("portfolio"),
            self.total_of(self.impairment).alias("impairment"),
        ]


# Equivalent account mappings for the stored fact table, a raw export and a labelled fact table.
BY_DESCRIPTION_KEY = RiskAccounts(
    selector="id_descripcion",
    portfolio=(model.PORTFOLIO,),
    arrears=(model.ARREARS,),
    write_offs=(model.PRINCIPAL_WRITE_OFFS, model.OTHER_WRITE_OFFS),
)
BY_ACCOUNT_CODE = RiskAccounts(
    selector="subcuenta",
    portfolio=(85,),
    arrears=(65,),
    write_offs=(75, 80),
    figure="total_tarjetas",
)
BY_DESCRIPTION_TEXT = RiskAccounts(
    selector="descripcion",
    portfolio=("Saldo de cartera",),
    arrears=("Mora sobre saldo",),
    write_offs=("Baja de cartera principal", "Baja de cartera accesorios"),
)


def risk_index(on_zero: ZeroDivisionMode = "null") -> Column:
    """Compute ``impairment / portfolio`` as a ratio of sums, not a percentage.

    The index is null if the portfolio is zero or null. With ``on_zero="ieee"`` it is infinite
    instead, or NaN for zero impairment, matching what dashboard tools show.
    """
    impairment = col("impairment")
    index = safe_divide(impairment, col("portfolio"))
    if on_zero == "null":
        return index
    if on_zero == "ieee":
        return coalesce(index, signum(impairment) * math.inf)
    raise ValueError(f"on_zero must be 'null' or 'ieee', not {on_zero!r}")


def round_risk_index(index: Column | str) -> Column:
    """Round the risk index to the precision used for ranking and comparison."""
    return F.round(index, INDEX_DECIMALS)


def is_high_risk(index: Column | str) -> Column:
    """Check whether the index exceeds the high-risk threshold. Returns null for a null index."""
    return round_risk_index(index) > HIGH_RISK_INDEX

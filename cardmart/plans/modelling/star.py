"""Storage-independent access to the final star schema."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from cardmart import model
from cardmart.functions.dates import date_from_key, is_date_key
from cardmart.operators.joins import JoinType, preview_join, lookup_join_all
from cardmart.plans.modelling.dimensions import extract_dates, metric_types
from cardmart.sources.tables import read_table
from cardmart.sources.warehouse import Warehouse

_SOURCE_TABLE_NAMES = {
    model.FACT_TABLE: "card_fact",
    model.DIM_INSTITUTION_TYPE: "dim_institution_type",
    model.DIM_INSTITUTION: "dim_institution",
    model.DIM_FRANCHISE: "dim_franchise",
    model.DIM_DESCRIPTION: "dim_description",
}

# Label column of each dimension whose keys can only be validated by a table lookup.
DIMENSION_LABEL_COLUMNS = {
    model.DIM_INSTITUTION: "nombre_entidad",
    model.DIM_INSTITUTION_TYPE: "nombre_tipo_entidad",
    model.DIM_FRANCHISE: "nombre_uca",
    model.DIM_DESCRIPTION: "descripcion",
}
# The other two foreign keys are validated by predicate, without a lookup.
KEY_VALIDATORS = {
    "id_tipo_metrica": lambda key: key.isin(*model.METRIC_TYPES),
    "id_fecha": is_date_key,
}


class Star:
    """A fact table and its six dimensions. ``table(name)`` loads each on first access."""

    def __init__(self, read: Callable[[str], DataFrame]):
        self.table = cache(read)

    @classmethod
    def in_warehouse(cls, warehouse: Warehouse) -> "Star":
        """Return a snapshot of the currently published star, unaffected by later versions."""
        return cls(warehouse.current().read)

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "Star":
        """Load a star from a data directory, generating the metric type and date dimensions."""

        def read(name: str) -> DataFrame:
            if name == model.DIM_METRIC:
                return metric_types(spark)
            if name == model.DIM_DATE:
                return derive_date_dimension(read(model.FACT_TABLE))
            return read_table(spark, data_dir, _SOURCE_TABLE_NAMES[name])

        return cls(read)

    @property
    def fact(self) -> DataFrame:
        """The fact table."""
        return self.table(model.FACT_TABLE)

    def calendar(self) -> DataFrame:
        """Return the cut-off dates with a broadcast hint, as there is at most one row per day."""
        dates = self.table(model.DIM_DATE)
        return broadcast(dates.select("id_fecha", "fecha_corte", "final_mes"))

    def label(
        self, df: DataFrame, *dimensions: str, how: JoinType = "inner"
    ) -> DataFrame:
        """Join the named dimensions to ``df`` on their key columns."""
        return lookup_join_all(df, self.by_key(*dimensions), how)

    def preview(self, df: DataFrame, limit: int, *dimensions: str) -> DataFrame:
        """Return up to ``limit`` arbitrary rows of :meth:`label` without running the full join."""
        return preview_join(df, self.by_key(*dimensions), limit)

    def by_key(self, *dimensions: str) -> dict[str, DataFrame]:
        """Return a mapping from key column name to table for the named dimensions."""
        return {model.DIMENSION_KEYS[name]: self.table(name) for name in dimensions}


def derive_date_dimension(fact: DataFrame) -> DataFrame:
    """Build the date dimension from the valid date keys in a fact table."""
    # Parse an aggregate of the key so that Catalyst cannot push the parsing down to every fact row.
    dates = fact.groupBy("id_fecha").agg(date_from_key(F.max("id_fecha")).alias("day"))
    return extract_dates(dates, "day")


def join_fact_labels(star: Star) -> DataFrame:
    """Replace the fact's four descriptive keys with dimension labels, dropping unmatched rows."""
    return star.label(star.fact, *DIMENSION_LABEL_COLUMNS).select(
        "nombre_tipo_entidad",
        "nombre_entidad",
        "nombre_uca",
        "descripcion",
        "id_tipo_metrica",
        "id_fecha",
        "persona_natural",
        "persona_juridica",
        "valor",
    )


def denormalize_fact(star: Star) -> DataFrame:
    """Return all fact rows with surrogate keys replaced by institution name, description and date.

    Surrogate keys differ between builds, so fact tables are compared in this form.
    """
    dimensions = (model.DIM_INSTITUTION, model.DIM_DESCRIPTION, model.DIM_DATE)
    surrogate_keys = [model.DIMENSION_KEYS[name] for name in dimensions]
    return star.label(star.fact, *dimensions, how="left").select(
        "nombre_entidad",
        "descripcion",
        "fecha_corte",
        *(name for name in star.fact.columns if name not in surrogate_keys),
    )

"""Add new members to stored dimensions while preserving existing keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from cardmart import model
from cardmart.operators.compare import diff_by_key
from cardmart.operators.constraints import require_empty
from cardmart.operators.ranking import assign_new_member_keys
from cardmart.plans.modelling.dimensions import extract_dates, extract_franchises
from cardmart.sources.warehouse import Version


def add_institutions(draft: Version, raw: DataFrame) -> DataFrame:
    """Assign keys to new institution names and return the dimension with an ``is_new`` flag."""
    names = raw.select(col("nombreentidad").alias("nombre_entidad"))
    return _append_new_members(draft, model.DIM_INSTITUTION, names)


def add_descriptions(draft: Version, raw: DataFrame) -> DataFrame:
    """Assign keys to new descriptions and return the dimension with an ``is_new`` flag."""
    return _append_new_members(draft, model.DIM_DESCRIPTION, raw.select("descripcion"))


def _append_new_members(draft: Version, dimension: str, labels: DataFrame) -> DataFrame:
    """Append new labels, assigning surrogate keys in label order after the current maximum."""
    (label_column,), key_column = labels.columns, model.DIMENSION_KEYS[dimension]
    existing = draft.read(dimension)
    new_members = assign_new_member_keys(labels, existing, label_column, key_column)
    if not new_members.isEmpty():
        draft.insert(dimension, new_members)

    is_new = col(key_column) > existing.agg(zeroifnull(F.max(key_column))).scalar()
    extended = draft.read(dimension).select(
        key_column, label_column, is_new.alias("is_new")
    )
    key_counts = extended.groupBy(label_column).agg(
        count("*").alias("keys"), F.max("is_new").alias("is_new")
    )
    require_empty(
        key_counts.filter("is_new AND keys > 1"),
        f"a label got a second key in {dimension}",
    )
    return extended


def add_franchises(draft: Version, raw: DataFrame) -> None:
    """Add new (code, name) pairs to the franchise dimension."""
    franchises = draft.read(model.DIM_FRANCHISE).unionByName(extract_franchises(raw))
    draft.save(model.DIM_FRANCHISE, franchises.distinct())


def add_dates(draft: Version, raw: DataFrame) -> DataFrame:
    """Add new cut-off dates to the date dimension and recompute the month-end flags.

    Returns every date with its ``change_kind``.
    """
    existing = draft.read(model.DIM_DATE)
    all_dates = existing.select("fecha_corte").union(raw.select("fechacorte"))
    draft.save(model.DIM_DATE, extract_dates(all_dates, "fecha_corte"))
    changes = diff_by_key(existing, draft.read(model.DIM_DATE), ["id_fecha"])
    return changes.select("id_fecha", "new.fecha_corte", "new.final_mes", "change_kind")

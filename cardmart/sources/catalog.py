"""Register a mart's tables as catalog views for SQL and dashboard tools."""

from itertools import groupby
from typing import TYPE_CHECKING

from cardmart import model
from cardmart.sources.layout import NULL_PARTITION

if TYPE_CHECKING:
    from cardmart.sources.warehouse import Layers, Version


def register_layers(layers: "Layers") -> None:
    """Expose each layer as a catalog schema, as in ``SELECT * FROM datos_tarjetas.dim_fecha``.

    Subsequent commits to the mart from any session sharing this catalog refresh the views.
    """
    register_views(layers.raw.current(), model.RAW_LAYER)
    register_views(layers.curated.current(), model.CURATED_LAYER)
    register_views(layers.reports.current(), model.REPORT_LAYER)


def register_views(version: "Version", schema: str) -> None:
    """Register a view for each table in this version, creating the schema if needed.

    The schema comment records the source data directory. Views of removed dimensions are dropped.
    """
    spark = version.spark
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}`")
    spark.sql(f"COMMENT ON SCHEMA `{schema}` IS {version.data_dir!r}")
    views = {name: name for name in version.tables}
    if model.RISK_VIEW in views:
        views[model.RISK_VIEW_ALIAS] = model.RISK_VIEW
    for view, name in views.items():
        spark.sql(
            f"CREATE OR REPLACE VIEW `{schema}`.`{view}` AS {_build_view_sql(version, name)}"
        )
    for view in {
        *model.DIMENSION_KEYS,
        model.RISK_VIEW,
        model.RISK_VIEW_ALIAS,
    } - views.keys():
        spark.sql(f"DROP VIEW IF EXISTS `{schema}`.`{view}`")
    _register_risk_temp_view(version)


def refresh_views(version: "Version") -> None:
    """Refresh the SQL views to point to a newly committed version."""
    catalog = version.spark.catalog
    layer = version.data_dir.split("/")[-2]
    is_layer = layer in (model.RAW_LAYER, model.CURATED_LAYER, model.REPORT_LAYER)
    registered_dir = (
        is_layer
        and catalog.databaseExists(layer)
        and catalog.getDatabase(layer).description
    )
    if registered_dir == version.data_dir:
        register_views(version, layer)
    else:
        _register_risk_temp_view(version)


def _register_risk_temp_view(version: "Version") -> None:
    """Register the risk view as a temp view so it can be queried by its unqualified name."""
    if model.RISK_VIEW in version.tables:
        version.read(model.RISK_VIEW).createOrReplaceTempView(model.RISK_VIEW_ALIAS)


def _build_view_sql(version: "Version", name: str) -> str:
    table = version.table(name)
    if not table.folders:
        nulls = (
            f"CAST(NULL AS {dtype}) AS `{column}`"
            for column, dtype in table.columns.items()
        )
        return f"SELECT {', '.join(nulls)} WHERE false"

    casts = (
        f"CAST(`{column}` AS {dtype}) AS `{column}`"
        for column, dtype in table.columns.items()
    )
    select_sql = f"SELECT {', '.join(casts)} FROM parquet"
    if not table.partition_by:
        return " UNION ALL ".join(
            f"{select_sql}.`{path}`" for path in version.paths(name)
        )

    partition_expr = (
        f"coalesce(CAST(`{table.partition_by}` AS string), '{NULL_PARTITION}')"
    )

    def build_predicate(path: str) -> str:
        value, _, file = path.rpartition("=")[2].partition("/")
        return f"{partition_expr} = {value!r}" + (
            f" AND _metadata.file_name = {file!r}" if file else ""
        )

    paths_by_write = groupby(
        sorted(table.folders), key=lambda path: path.partition("/")[0]
    )
    return " UNION ALL ".join(
        f"{select_sql}.`{version.data_dir}/{write_dir}` WHERE {' OR '.join(map(build_predicate, paths))}"
        for write_dir, paths in paths_by_write
    )

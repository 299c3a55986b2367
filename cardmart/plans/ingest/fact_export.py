"""Export the fact table as CSV files for tools that cannot read Parquet."""

import uuid

from pyspark.sql import DataFrame

from cardmart import model
from cardmart.plans.modelling.star import Star
from cardmart.sources.csv_files import read_csv, write_csv
from cardmart.sources.files import list_names, read_text, write_pointer
from cardmart.sources.warehouse import Warehouse

EXPORT_COLUMNS = (*model.FACT_COLUMNS, "nombre_entidad", "fecha_corte", "final_mes")

# Lists the current export's files, one path per line. This is the symlink manifest format used by
# Hive, Trino and Athena.
MANIFEST = "exports/fact/manifest"


def export_fact(star: Star, reports: Warehouse) -> str:
    """Export all fact rows with institution names and dates, and return the manifest path.

    The manifest has a fixed path and is updated only after all new files have been written.
    Files from earlier exports are retained for in-flight readers.
    """
    df = star.label(star.fact, model.DIM_INSTITUTION, model.DIM_DATE, how="left")
    folder = f"{reports.root}/exports/{uuid.uuid4().hex}"
    manifest = f"{reports.root}/{MANIFEST}"
    write_csv(df.select(*EXPORT_COLUMNS), folder)
    listing = "".join(
        f"{folder}/{name}\n" for name in list_names(reports.spark, folder)
    )
    write_pointer(reports.spark, manifest, listing)
    return manifest


def read_export(reports: Warehouse) -> DataFrame:
    """Read the current export with all columns as strings."""
    paths = read_text(reports.spark, f"{reports.root}/{MANIFEST}").splitlines()
    return read_csv(reports.spark, paths, dict.fromkeys(EXPORT_COLUMNS, "string"))

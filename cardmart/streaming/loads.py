"""Append-only streaming loads: export files to the raw table, and feed lines to a fact table."""

from functools import partial

from pyspark.sql import DataFrame

from cardmart import model
from cardmart.plans.ingest.export_files import (
    STREAMED_FROM,
    append_export_lines,
    declare_export_tables,
)
from cardmart.plans.modelling.fact import final_fact
from cardmart.sources.csv_files import STANDARD_EXPORT, ExportFormat, read_export_lines
from cardmart.sources.warehouse import Version, Warehouse
from cardmart.streaming.feed import deduplicate_batch
from cardmart.streaming.runner import (
    process_available_batches,
    create_file_stream_reader,
)

DELIVERED_FACT = "delivered_fact"


def load_new_exports(
    raw_layer: Warehouse,
    folder: str,
    layout: ExportFormat = STANDARD_EXPORT,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally load new export files from a directory and return the raw table.

    Raises ``ValueError`` if the existing raw table was not streamed from this directory, since
    its files would be loaded twice.
    """
    with raw_layer.change() as draft:
        if model.RAW_TABLE not in draft.tables:
            declare_export_tables(draft, streamed_from=folder)
        if draft.notes.get(STREAMED_FROM) != folder:
            raise ValueError(
                f"the raw table in {raw_layer.root} is not streamed from {folder}"
            )
    lines_df = read_export_lines(
        create_file_stream_reader(raw_layer.spark, files_per_batch), folder
    )
    process_available_batches(
        lines_df,
        raw_layer,
        model.RAW_TABLE,
        partial(append_export_lines, layout=layout),
    )
    return raw_layer.read(model.RAW_TABLE)


def append_feed_to_fact(
    curated: Warehouse,
    feed_df: DataFrame,
    institutions_df: DataFrame,
    descriptions_df: DataFrame,
) -> DataFrame:
    """Append each line of a feed stream to the fact table exactly once and return the table."""

    def append_batch(draft: Version, batch_df: DataFrame) -> None:
        new_lines_df = (
            deduplicate_batch(batch_df, draft, DELIVERED_FACT)
            .filter("is_new")
            .select(*batch_df.columns)
        )
        draft.insert(
            DELIVERED_FACT, final_fact(new_lines_df, institutions_df, descriptions_df)
        )

    with curated.change() as draft:
        columns = {"line_id": "bigint", "delivery_id": "bigint", **model.FACT_COLUMNS}
        draft.declare(DELIVERED_FACT, columns, sort_by="line_id", if_absent=True)
    process_available_batches(
        feed_df.drop("sent_at"), curated, DELIVERED_FACT, append_batch
    )
    return curated.read(DELIVERED_FACT)

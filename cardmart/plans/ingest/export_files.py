"""Load CSV export files into the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    size,
    when,
    zeroifnull,
)

from cardmart import model
from cardmart.errors import IntegrityError
from cardmart.functions.numbers import total
from cardmart.operators.joins import lookup_join
from cardmart.sources.csv_files import (
    OUTCOMES,
    STANDARD_EXPORT,
    ExportFormat,
    parse_export_lines,
    read_export_lines,
    read_headers,
)
from cardmart.sources.scratch import materialize
from cardmart.sources.warehouse import Version, Warehouse

REJECTED_LINES = "rejected_export_lines"
REJECTED_FILES = "refused_export_files"

# Metadata key for the source directory of the stream that appends to the raw table, if any.
STREAMED_FROM = "streamed_from"

_TABLE_SCHEMAS = {
    model.RAW_TABLE: {**model.RAW_COLUMNS, "file_name": "string"},
    REJECTED_LINES: {"file_name": "string", "line_text": "string", "outcome": "string"},
    REJECTED_FILES: {
        "file_name": "string",
        "line_count": "bigint",
        **dict.fromkeys(("missing", "unknown", "repeated"), "array<string>"),
    },
}


def load_export(
    raw_layer: Warehouse, folder: str, layout: ExportFormat = STANDARD_EXPORT
) -> DataFrame:
    """Overwrite the raw table with the files in ``folder`` and return the loaded rows.

    Rejected lines are quarantined with their file name, text and rejection reason. When loading
    by header, files with an invalid header are rejected entirely and recorded in a separate table.
    """
    with raw_layer.change() as draft:
        declare_export_tables(draft)
        append_export_lines(
            draft, read_export_lines(raw_layer.spark.read, folder), layout
        )
    return draft.read(model.RAW_TABLE).select(*model.RAW_COLUMNS)


def declare_export_tables(draft: Version, streamed_from: str | None = None) -> None:
    """Create an empty raw table with a source file column, and empty quarantine tables."""
    for name, schema in _TABLE_SCHEMAS.items():
        draft.declare(name, schema)
    draft.notes[STREAMED_FROM] = streamed_from


def append_export_lines(draft: Version, lines: DataFrame, layout: ExportFormat) -> None:
    """Parse lines in one pass, appending valid rows to the raw table and quarantining the rest.

    Raises if the rejection rate is too high, so a misparsed export cannot overwrite valid data.
    """
    path_offsets = {
        name: len(draft.paths(name)) for name in (model.RAW_TABLE, REJECTED_LINES)
    }
    excluded_count = 0
    if layout.by_header:
        lines, excluded_count = _filter_files_by_header(draft, lines, layout)
    is_accepted = col("outcome") == "accepted"
    parsed = parse_export_lines(
        lines.filter(~layout.holds_no_data(col("line_text"))), layout
    )
    parsed = parsed.withColumn("line_text", when(~is_accepted, col("line_text")))
    parsed = parsed.select(
        *_TABLE_SCHEMAS[model.RAW_TABLE] | _TABLE_SCHEMAS[REJECTED_LINES]
    )
    draft.insert_routed(
        parsed, when(is_accepted, model.RAW_TABLE).otherwise(REJECTED_LINES)
    )

    def count_new_rows(name: str) -> int:
        reader = draft.spark.read.schema(model.to_ddl(_TABLE_SCHEMAS[name]))
        return reader.parquet(*draft.paths(name)[path_offsets[name] :]).count()

    if layout.max_rejected_share < 1:
        accepted = count_new_rows(model.RAW_TABLE)
        rejected = count_new_rows(REJECTED_LINES) + excluded_count
        if rejected > layout.max_rejected_share * (accepted + rejected):
            raise IntegrityError(
                f"{rejected} of {accepted + rejected} lines do not fit {layout}"
            )


def _filter_files_by_header(
    draft: Version, lines: DataFrame, layout: ExportFormat
) -> tuple[DataFrame, int]:
    """Reject files with bad headers; return other lines with headers and the excluded line count."""
    headers = materialize(read_headers(lines, layout))
    is_valid = size(concat("missing", "unknown", "repeated")) == 0
    rejected_files = headers.filter(~is_valid).select(*_TABLE_SCHEMAS[REJECTED_FILES])
    draft.declare(REJECTED_FILES, _TABLE_SCHEMAS[REJECTED_FILES], if_absent=True)
    draft.insert(REJECTED_FILES, rejected_files)
    (excluded_count,) = rejected_files.agg(zeroifnull(F.sum("line_count"))).first()
    valid_files = headers.filter(is_valid).select("file_name", "header", "places")
    return lookup_join(lines, valid_files, "file_name", "inner"), excluded_count


def count_outcomes(
    lines: DataFrame, layout: ExportFormat = STANDARD_EXPORT
) -> DataFrame:
    """Count lines per ``file_name``, in total and by parse outcome."""
    counts = [
        count_if(col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return (
        parse_export_lines(lines, layout)
        .groupBy("file_name")
        .agg(count("*").alias("total_lines"), *counts)
    )


def compute_load_totals(raw: DataFrame) -> DataFrame:
    """Compute control totals (row count, source file count and sum) per date and account."""
    return raw.groupBy("fechacorte", "subcuenta").agg(
        count("*").alias("row_count"),
        count_distinct("file_name").alias("file_count"),
        total("total_tarjetas").alias("total"),
    )

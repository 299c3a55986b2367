"""Parse CSV exports of source statistics, and read and write tables as CSV."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    elt,
    explode,
    from_csv,
    isnull,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from cardmart import model
from cardmart.functions.dates import parse_date
from cardmart.functions.numbers import (
    parse_integer,
    parse_locale_number,
    parse_plain_number,
)

# Possible parse outcomes for a line, in evaluation order.
OUTCOMES = ("skipped", "bad_shape", "bad_code", "bad_date", "bad_number", "accepted")

# Standard CSV: embedded quotes are doubled and whitespace is preserved.
_CSV_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    # With the default value, a NUL character after a doubled quote is treated as an escape.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

_CODE_COLUMNS = ("tipoentidad", "codigoentidad", "cod_uca", "subcuenta")
_NUMERIC_COLUMNS = ("persona_juridica", "total_tarjetas")


@dataclass(frozen=True)
class ExportFormat:
    """Field layout and date and number formats of a CSV export.

    ``fields`` lists the fields in file order; those outside the raw schema are read and ignored.
    With ``by_header``, each file's header must contain exactly these fields, in upper case, and
    determines that file's field order.
    ``locale_numbers`` lists the numeric columns formatted as ``1.234,56`` instead of ``1234.56``.
    Files whose rejected line ratio exceeds ``max_rejected_share`` are treated as a format mismatch.
    """

    date_pattern: str = "dd/MM/yyyy"
    locale_numbers: tuple[str, ...] = ()
    fields: tuple[str, ...] = tuple(model.RAW_COLUMNS)
    max_rejected_share: float = 1.0
    by_header: bool = False

    def __post_init__(self) -> None:
        missing = [name for name in model.RAW_COLUMNS if name not in self.fields]
        if missing:
            raise ValueError(f"an export must have the fields {missing}")

    def holds_no_data(self, line: Column) -> Column:
        """Check whether a line is empty or a header.

        Without ``by_header``, any line starting with the first field name counts as a header.
        """
        if self.by_header:
            return (line == "") | (line == col("header"))
        return (line == "") | line.rlike(
            rf'\A\uFEFF?"?{re.escape(self.fields[0].upper())}'
        )

    def split(self, line: Column) -> Column:
        """Parse a line into a struct of strings, or null if the field count or quoting is wrong."""
        # Spark's CSV parser tolerates stray quotes, so validate the structure on the raw line.
        is_well_formed = line.rlike(
            rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(self.fields) - 1}}}\z"
        )
        schema = model.to_ddl(dict.fromkeys(self.fields, "string"))
        return when(is_well_formed, from_csv(line, schema, _CSV_OPTIONS))

    def check_header(self, header: Column) -> dict[str, Column]:
        """Return a header's 1-based field positions and its missing, unknown or duplicate names."""
        expected = lit([name.upper() for name in self.fields])
        names = transform(
            F.split(regexp_replace(header, r"\A\uFEFF", ""), ","),
            lambda name: regexp_replace(name, r'\A"(.*)"\z', "$1"),
        )
        duplicates = F.filter(
            names, lambda name, index: array_position(names, name) <= index
        )
        return {
            "places": transform(
                expected, lambda name: array_position(names, name).cast("int")
            ),
            "missing": array_except(expected, names),
            "unknown": array_except(names, expected),
            "repeated": array_distinct(duplicates),
        }

    def field(self, name: str) -> Column:
        """Return a named string from ``fields``, located via ``places`` if ``by_header`` is set."""
        if not self.by_header:
            return col("fields")[name]
        ordered_fields = (col("fields")[field_name] for field_name in self.fields)
        return elt(col("places")[self.fields.index(name)], *ordered_fields)

    def parse_number(self, name: str, text: Column) -> Column:
        """Parse a string using the named column's number format."""
        parse = (
            parse_locale_number if name in self.locale_numbers else parse_plain_number
        )
        return parse(text)


STANDARD_EXPORT = ExportFormat()


def read_export_lines(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Read each ``line_text`` under a directory with its full ``file_name``, as a batch or stream.

    Files are split into lines before quotes are parsed, so an unclosed quote cannot corrupt
    subsequent lines and multiple tasks can read one large file. ``split_start`` is the byte
    offset of the task's input split.
    """
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return reader.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        stripped_line.alias("line_text"),
        col("_metadata.file_block_start").alias("split_start"),
    )


def read_headers(lines_df: DataFrame, layout: ExportFormat) -> DataFrame:
    """Return the ``header``, its validation results and the ``line_count`` for each file.

    Expects the output of :func:`read_export_lines`.
    """
    line_position = struct("split_start", monotonically_increasing_id())
    lines_by_file = lines_df.withColumn("place", line_position).groupBy("file_name")
    header = min_by(when(col("split_start") == 0, col("line_text")), "place")
    headers_df = lines_by_file.agg(
        header.alias("header"), count("*").alias("line_count")
    )
    return headers_df.withColumns(layout.check_header(col("header")))


def parse_export_lines(
    lines_df: DataFrame, layout: ExportFormat = STANDARD_EXPORT
) -> DataFrame:
    """Parse each ``line_text``, adding the typed raw columns and an ``outcome`` column.

    The typed columns are meaningful only where the outcome is ``accepted``.
    """
    line = col("line_text")
    # Wrap the parse in a generator so that it runs once per line instead of once per reference.
    split_df = lines_df.withColumn("fields", explode(array(layout.split(line))))

    raw_cols = {name: nullif(layout.field(name), lit("")) for name in model.RAW_COLUMNS}
    typed_cols = {
        **raw_cols,
        **{name: parse_integer(raw_cols[name]) for name in _CODE_COLUMNS},
        "fechacorte": parse_date(raw_cols["fechacorte"], layout.date_pattern),
        **{
            name: layout.parse_number(name, raw_cols[name]) for name in _NUMERIC_COLUMNS
        },
    }

    def has_parse_error(*names: str) -> Column:
        return coalesce(
            *(when(isnull(name), raw_cols[name]) for name in names)
        ).isNotNull()

    outcome = (
        when(layout.holds_no_data(line), "skipped")
        .when(isnull("fields"), "bad_shape")
        .when(has_parse_error(*_CODE_COLUMNS), "bad_code")
        .when(has_parse_error("fechacorte"), "bad_date")
        .when(has_parse_error(*_NUMERIC_COLUMNS), "bad_number")
        .otherwise("accepted")
    )
    return (
        split_df.withColumns(typed_cols).withColumn("outcome", outcome).drop("fields")
    )


def write_csv(df: DataFrame, folder: str) -> None:
    """Write UTF-8 CSV files to a new directory, with headers, ISO dates and true/false booleans."""
    df.write.options(**_CSV_OPTIONS).csv(
        folder, header=True, dateFormat="yyyy-MM-dd", lineSep="\n"
    )


def read_csv(
    spark: SparkSession, paths: str | list[str], columns: dict[str, str]
) -> DataFrame:
    """Read CSV files written by :func:`write_csv`, including multiline fields."""
    reader = spark.read.schema(model.to_ddl(columns)).options(**_CSV_OPTIONS)
    return reader.csv(paths, header=True, multiLine=True, lineSep="\n", mode="FAILFAST")

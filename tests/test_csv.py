"""Tests for export file ingestion and CSV output. All malformed lines are synthetic."""

import csv
import io
from collections import Counter
from datetime import date
from decimal import Decimal
from pathlib import Path

from hypothesis import given
from hypothesis import strategies as st

from cardmart import model
from cardmart.plans.ingest import fact_export
from cardmart.plans.ingest.export_files import (
    REJECTED_FILES,
    REJECTED_LINES,
    load_export,
)
from cardmart.plans.ingest.layers import stage_download
from cardmart.plans.modelling.star import Star
from cardmart.sources.csv_files import (
    ExportFormat,
    parse_export_lines,
    read_csv,
    write_csv,
)
from tests.support import (
    fact_row,
    hypothesis_settings,
    make_df,
    count_row_occurrences,
    raw_row,
    settings,
    collect_tuples,
    write_input_tables,
)

HEADER = ",".join(model.RAW_COLUMNS).upper()
VALID_LINE = '1,7,Banco Uno,31/01/2025,1,Sello A,85,Saldo de cartera,"60,00",40,100'
UNCLOSED_QUOTE_LINE = (
    '1,7,"Banco Uno,31/01/2025,1,Sello A,85,Saldo de cartera,60,40,100'
)
INVALID_DATE_LINE = VALID_LINE.replace("31/01", "31/02")


def test_load_export_keeps_valid_lines_and_quarantines_invalid_lines(layers, tmp_path):
    export_dir = tmp_path / "export"
    (export_dir / "later").mkdir(parents=True)
    (export_dir / "a.csv").write_bytes(
        f"\ufeff{HEADER}\n{UNCLOSED_QUOTE_LINE}\n{VALID_LINE}\n\n{VALID_LINE}".encode()
    )
    (export_dir / "later" / "b.csv").write_bytes(
        f"{HEADER}\r\n{INVALID_DATE_LINE}\r\n{VALID_LINE}\r\n".encode()
    )

    for _ in range(2):
        raw_df = load_export(layers.raw, str(export_dir))
    assert count_row_occurrences(raw_df) == {tuple(raw_row().values()): 3}
    rejected_lines = [
        (Path(name).name, *rest)
        for name, *rest in collect_tuples(layers.raw.read(REJECTED_LINES))
    ]
    assert sorted(rejected_lines) == [
        ("a.csv", UNCLOSED_QUOTE_LINE, "bad_shape"),
        ("b.csv", INVALID_DATE_LINE, "bad_date"),
    ]


def test_load_export_maps_columns_per_file_and_rejects_invalid_headers(
    spark, layers, tmp_path
):
    def reverse_fields(line: str) -> str:
        return ",".join(f'"{field}"' for field in reversed(next(csv.reader([line]))))

    files = {
        "plain.csv": [HEADER, VALID_LINE, "", HEADER, INVALID_DATE_LINE],
        "backwards.csv": [
            "\ufeff" + reverse_fields(HEADER),
            *[reverse_fields(VALID_LINE)] * 200,
        ],
        "renamed.csv": [HEADER.replace("DESCRIPCION", "DETALLE"), VALID_LINE],
        "twice.csv": [f"{HEADER},COD_UCA", f"{VALID_LINE},1"],
    }
    (tmp_path / "export").mkdir()
    for name, lines in files.items():
        (tmp_path / "export" / name).write_text("\r\n".join(lines), "utf-8")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        raw_df = load_export(
            layers.raw, str(tmp_path / "export"), ExportFormat(by_header=True)
        )

    assert count_row_occurrences(raw_df) == {tuple(raw_row().values()): 201}
    assert [row[1:] for row in collect_tuples(layers.raw.read(REJECTED_LINES))] == [
        (INVALID_DATE_LINE, "bad_date")
    ]
    rejected_files = {
        Path(name).name: rest
        for name, *rest in collect_tuples(layers.raw.read(REJECTED_FILES))
    }
    assert rejected_files == {
        "renamed.csv": [2, ["DESCRIPCION"], ["DETALLE"], []],
        "twice.csv": [2, [], [], ["COD_UCA"]],
    }


def test_parses_custom_date_and_number_formats(spark):
    lines_df = make_df(
        spark, [('1,7,B,2025-01-31,1,S,85,D,,1.5,"1.000,5"',)], {"line_text": "string"}
    )
    parsed_row = parse_export_lines(
        lines_df, ExportFormat("yyyy-MM-dd", ("total_tarjetas",))
    ).first()
    assert parsed_row.outcome == "accepted"
    assert parsed_row.fechacorte == date(2025, 1, 31)
    assert (parsed_row.persona_juridica, parsed_row.total_tarjetas) == (
        Decimal("1.5"),
        Decimal("1000.5"),
    )


def test_parses_reordered_and_extra_fields(spark):
    fields = (
        "fuente",
        *list(model.RAW_COLUMNS)[:-2],
        "total_tarjetas",
        "persona_juridica",
    )
    lines_df = make_df(
        spark,
        [("FUENTE,...",), (f"web,{VALID_LINE}",), (VALID_LINE,)],
        {"line_text": "string"},
    )
    header_row, extended_row, standard_row = parse_export_lines(
        lines_df, ExportFormat(fields=fields)
    ).collect()
    assert (header_row.outcome, extended_row.outcome, standard_row.outcome) == (
        "skipped",
        "accepted",
        "bad_shape",
    )
    assert (extended_row.persona_juridica, extended_row.total_tarjetas) == (100, 40)


@hypothesis_settings
@given(
    st.lists(
        st.text(" \",\\\t\r#\x00'añ\U0001f3e6", max_size=8), min_size=40, max_size=80
    )
)
def test_parser_round_trips_csv_writer_output(spark, names):
    def format_line(name: str, quoting: int) -> str:
        buffer = io.StringIO()
        fields = [1, 7, name, "31/01/2025", 1, name, 85, "D", name, 40, 100]
        csv.writer(buffer, quoting=quoting).writerow(fields)
        return buffer.getvalue().removesuffix("\r\n")

    names = [*names, 'x"' * 20_000]
    quoting_modes = (csv.QUOTE_ALL, csv.QUOTE_MINIMAL)
    lines = [
        (name, format_line(name, quoting))
        for name in names
        for quoting in quoting_modes
    ]
    parsed_df = parse_export_lines(
        make_df(spark, lines, {"name": "string", "line_text": "string"})
    )
    actual_df = parsed_df.select(
        "name", "outcome", "nombreentidad", "nombre_uca", "persona_natural"
    )
    for name, outcome, *texts in collect_tuples(actual_df):
        assert (outcome, texts) == ("accepted", [name or None] * 3)


@hypothesis_settings
@given(
    st.lists(st.text(' ",\\\t\r\n#añ\U0001f3e6', max_size=6), min_size=40, max_size=80)
)
def test_written_files_are_standard_csv(spark, tmp_path_factory, names):
    names = [*names, '"\x00', '\x00"a', "\ufeff", "\x85", "name", "x" * 10_000]
    schema = {"id": "int", "name": "string", "flag": "boolean"}
    output_dir = tmp_path_factory.mktemp("csv") / "out"
    df = make_df(spark, [(1, name, True) for name in names], schema)
    write_csv(df.repartition(2), str(output_dir))

    records = []
    for path in output_dir.glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            records += [(row["name"], row["flag"]) for row in csv.DictReader(file)]
    assert Counter(records) == Counter((name, "true") for name in names)
    expected = Counter((1, name or None, True) for name in names)
    assert count_row_occurrences(read_csv(spark, str(output_dir), schema)) == expected


def test_export_fact_overwrites_previous_export(spark, layers, tmp_path_factory):
    for values in ([1, 2], ["20025089982464"]):
        fact_rows = [fact_row(valor=value) for value in values]
        input_dir = write_input_tables(
            tmp_path_factory.mktemp("data"), card_fact=fact_rows
        )
        fact_export.export_fact(Star.in_folder(spark, input_dir), layers.reports)
    exported_df = fact_export.read_export(layers.reports).select(
        "valor", "fecha_corte", "final_mes"
    )
    assert collect_tuples(exported_df) == [("20025089982464.00", "2025-01-31", "true")]
    manifest_paths = (
        Path(layers.reports.root, fact_export.MANIFEST).read_text().splitlines()
    )
    lines_per_file = (
        Path(path).read_text("utf-8").splitlines() for path in manifest_paths
    )
    assert [
        row["valor"] for lines in lines_per_file for row in csv.DictReader(lines)
    ] == ["20025089982464.00"]


def test_staging_writes_raw_and_curated_tables_idempotently(spark, layers):
    raw_df = make_df(
        spark, [raw_row(), raw_row(), raw_row(fechacorte=None)], model.RAW_COLUMNS
    )
    assert count_row_occurrences(
        stage_download(layers, raw_df)
    ) == count_row_occurrences(stage_download(layers, raw_df))
    assert count_row_occurrences(
        layers.raw.read(model.RAW_TABLE)
    ) == count_row_occurrences(raw_df)
    curated_columns = set(layers.curated.read(model.RAW_TABLE).columns)
    assert curated_columns - set(raw_df.columns) == {"id_tipo_entidad", "fecha_corte"}
    assert set(raw_df.columns) - curated_columns == {
        "tipoentidad",
        "codigoentidad",
        "fechacorte",
    }

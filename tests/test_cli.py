"""End-to-end CLI tests, from loading CSV exports to querying the published star schema."""

import re
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from cardmart import model
from cardmart.cli import main
from cardmart.errors import IntegrityError
from cardmart.registry import get_all_queries
from cardmart.sources.csv_files import read_csv
from cardmart.sources.warehouse import Layers
from tests.support import (
    make_arrow_table,
    feed_row,
    get_file_mtimes,
    count_row_occurrences,
    collect_tuples,
)

# The last row has a deliberately invalid date and should be rejected.
EXPORT_CSV = f"""{",".join(model.RAW_COLUMNS).upper()}
1,7,Banco Uno,31/01/2025,1,Sello A,85,Saldo de cartera,"1.000,00",0,1000
1,7,Banco Uno,31/01/2025,1,Sello A,65,Atrasos,50,0,50
4,8,Caja Dos,31/01/2025,1,Sello A,85,Saldo de cartera,100,0,100
4,8,Caja Dos,31/01/2025,1,Sello A,75,Baja de cartera principal,20,0,20
32,9,Mutual Tres,15/01/2025,1,Sello A,5,Plásticos activos,3,4,7
32,9,Mutual Tres,32/01/2025,1,Sello A,5,Plásticos activos,3,4,7
"""


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory) -> str:
    csv_dir = tmp_path_factory.mktemp("export")
    (csv_dir / "january.csv").write_text(EXPORT_CSV, "utf-8")
    return str(csv_dir)


@pytest.fixture(scope="module")
def mart(spark, export_dir, tmp_path_factory) -> str:
    mart_dir = str(tmp_path_factory.mktemp("mart"))
    main(["load", export_dir, mart_dir, "--only-new-files", "--arrears", "Atrasos"])
    return mart_dir


def test_load_publishes_every_layer(spark, mart):
    layers = Layers(spark, mart)
    assert layers.raw.read(model.RAW_TABLE).count() == 5
    assert len(layers.curated.current().tables) == 7
    assert layers.reports.read("indice_de_riesgo").count() == 2
    assert sorted(collect_tuples(layers.reports.read("risk_ranking"))) == [
        ("Banco Uno", 1000, 50, 0.05, 2),
        ("Caja Dos", 100, 20, 0.2, 1),
        ("Mutual Tres", None, None, None, None),
    ]


def test_sql_command_queries_published_tables(spark, mart, tmp_path):
    statement = """
        SELECT `año`, final_mes, sum(valor) AS total
        FROM datos_tarjetas.fact_tarjetas_credito_debito
        JOIN datos_tarjetas.dim_fecha USING (id_fecha)
        GROUP BY ALL
    """
    main(["sql", mart, statement, "--save", str(tmp_path)])
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert sorted(collect_tuples(result_df)) == [(2025, False, 7), (2025, True, 1170)]


def test_reports_resolve_descriptions_from_published_star_schema(spark, mart, tmp_path):
    mart_copy = str(shutil.copytree(mart, tmp_path / "mart"))
    common_args = [mart_copy, "--save", str(tmp_path), "--arrears", "Atrasos"]
    main(["report", *common_args, "--date", "20250131"])
    main(
        ["rank", *common_args, "--where", "id_tipo_entidad = 1", "--within", "cod_uca"]
    )

    def read_report(name: str, *columns: str) -> list[tuple]:
        return sorted(
            collect_tuples(spark.read.parquet(str(tmp_path / name)).select(*columns))
        )

    assert read_report("health", "*") == [(20250131, 1100, 70, 70 / 1100, 2)]
    assert read_report("top_banks", "nombre_entidad", "portfolio", "market_share") == [
        ("Banco Uno", 1000, 1.0)
    ]
    assert read_report("risk_view", "risk_index") == [(0.05,), (0.2,)]
    assert read_report("risk_ranking", "nombre_entidad", "risk_rank") == [
        ("Banco Uno", 1)
    ]
    assert Layers(spark, mart_copy).curated.current().number == 1


def test_load_maps_reordered_columns_by_header_name(spark, tmp_path):
    reordered_csv = EXPORT_CSV.replace(
        "PERSONA_JURIDICA,TOTAL_TARJETAS", "TOTAL_TARJETAS,PERSONA_JURIDICA"
    )
    (tmp_path / "export.csv").write_text(reordered_csv, "utf-8")
    main(["load", str(tmp_path / "export.csv"), str(tmp_path / "mart")])
    raw_df = Layers(spark, str(tmp_path / "mart")).raw.read(model.RAW_TABLE)
    assert max(collect_tuples(raw_df.select("persona_juridica", "total_tarjetas"))) == (
        1000,
        0,
    )


def test_publish_rejects_foreign_key_violations(spark, awkward_dir, tmp_path):
    with pytest.raises(IntegrityError, match="broken_fact_rows"):
        main(["publish", str(tmp_path), awkward_dir])
    assert not Layers(spark, str(tmp_path)).curated.current().tables


def test_read_only_commands_do_not_modify_mart(mart, export_dir, capsys):
    original_mtimes = get_file_mtimes(mart)
    main(["audit", mart, "--date", "20250131", "--institution", "2"])
    assert "1100.00" in capsys.readouterr().out
    main(["profile", mart, "--description", "1"])
    assert "miércoles" in capsys.readouterr().out
    main(["rehearse", export_dir, mart])
    assert "only_rebuilt" in capsys.readouterr().out
    assert get_file_mtimes(mart) == original_mtimes


def test_update_extends_star_schema_and_preserves_dimension_keys(spark, mart, tmp_path):
    mart_copy = str(shutil.copytree(mart, tmp_path / "mart"))
    new_filing = {
        "nombreentidad": "Ahorro",
        "fechacorte": date(2025, 2, 28),
        "cod_uca": 2,
    }
    feed_rows = [
        feed_row(1, 1, total_tarjetas=900),
        feed_row(2, 2, descripcion="Otra", **new_filing),
    ]
    pq.write_table(
        make_arrow_table(feed_rows, model.FEED_COLUMNS), tmp_path / "feed.parquet"
    )
    main(["update", mart_copy, str(tmp_path / "feed.parquet")])

    curated_before, curated_after = (
        Layers(spark, mart_dir).curated for mart_dir in (mart, mart_copy)
    )
    for table_name in (
        model.DIM_INSTITUTION,
        model.DIM_DESCRIPTION,
        model.DIM_FRANCHISE,
        model.DIM_DATE,
    ):
        old_counts = count_row_occurrences(curated_before.read(table_name))
        new_counts = count_row_occurrences(curated_after.read(table_name))
        assert old_counts <= new_counts and (new_counts - old_counts).total() == 1
    fact_df = curated_after.read(model.FACT_TABLE).select(
        "id_nombre_identidad", "valor"
    )
    assert sorted(collect_tuples(fact_df)) == [
        (1, 900),
        (2, 20),
        (2, 100),
        (3, 7),
        (4, 100),
    ]
    ranking_df = Layers(spark, mart_copy).reports.read("risk_ranking")
    assert (
        dict(collect_tuples(ranking_df.select("nombre_entidad", "portfolio")))[
            "Banco Uno"
        ]
        == 900
    )


def test_reload_preserves_existing_surrogate_keys(spark, mart, tmp_path):
    mart_copy = str(shutil.copytree(mart, tmp_path / "mart"))
    (tmp_path / "export").mkdir()
    (tmp_path / "export" / "all.csv").write_text(
        EXPORT_CSV.replace("Caja Dos", "Ahorro"), "utf-8"
    )
    main(["load", str(tmp_path / "export"), mart_copy])
    surrogate_keys = dict(
        collect_tuples(Layers(spark, mart_copy).curated.read(model.DIM_INSTITUTION))
    )
    assert surrogate_keys == {
        "Banco Uno": 1,
        "Caja Dos": 2,
        "Mutual Tres": 3,
        "Ahorro": 4,
    }


def test_unparseable_export_does_not_overwrite_mart(spark, mart, export_dir, tmp_path):
    mart_copy = str(shutil.copytree(mart, tmp_path / "mart"))
    with pytest.raises(IntegrityError, match="6 of 6 lines"):
        main(["load", export_dir, mart_copy, "--date-pattern", "MM/dd/yyyy"])
    layers = Layers(spark, mart_copy)
    assert (
        layers.raw.read(model.RAW_TABLE).count(),
        layers.curated.read(model.FACT_TABLE).count(),
    ) == (5, 5)


def test_run_passes_parameters_and_saves_csv(spark, awkward_dir, tmp_path):
    main(
        [
            "run",
            "latest_raw_rows",
            awkward_dir,
            "count=3",
            "--save",
            str(tmp_path),
            "--csv",
        ]
    )
    schema = {"place": "int", **model.RAW_COLUMNS}
    result_df = read_csv(spark, str(tmp_path / "latest_raw_rows"), schema)
    assert [row.place for row in result_df.collect()] == [1, 2, 3]


def test_list_describes_every_query(capsys):
    main(["list"])
    query_names = [
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[0] == " "
    ]
    assert query_names == list(get_all_queries())


def test_query_guide_covers_every_query():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert re.findall(r"^### (\w+)", guide, re.MULTILINE) == list(get_all_queries())

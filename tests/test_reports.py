"""Tests for reports with no exact SQL equivalent, plus hand-calculated risk ranking cases."""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cardmart import model
from cardmart.plans.audit import queries as audit
from cardmart.plans.audit.cutoff import build_audit_reports
from cardmart.plans.identity import queries as identity
from cardmart.plans.modelling.star import Star
from cardmart.plans.quality import estimates
from cardmart.plans.quality import queries as quality
from cardmart.plans.risk import queries as risk
from cardmart.plans.risk.measures import (
    compute_risk_measures,
    rank_by_risk,
    rank_selection,
)
from cardmart.plans.steps import queries as steps
from tests.support import (
    connect_duckdb,
    edit_distance,
    fact_row,
    make_df,
    count_row_occurrences,
    raw_row,
    collect_tuples,
    write_input_tables,
)


def select(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


@pytest.fixture
def seven_institutions(spark):
    balances = [
        (30, 100),
        (10, 100),
        ("0.30", 3),
        (0, 100),
        (None, 100),
        (5, None),
        (0, 0),
    ]
    rows = [
        fact_row(
            id_nombre_identidad=institution_key,
            id_descripcion=description_key,
            valor=value,
        )
        for institution_key, pair in enumerate(balances)
        for description_key, value in zip((model.ARREARS, model.PORTFOLIO), pair)
        if value is not None
    ]
    return make_df(spark, rows, model.FACT_COLUMNS)


def collect_ranks(ranked_df) -> list:
    return [
        rank
        for _, rank in sorted(
            collect_tuples(ranked_df.select("id_nombre_identidad", "risk_rank"))
        )
    ]


@pytest.mark.parametrize(
    ("on_zero", "unbacked_first", "expected"),
    [
        ("null", True, [2, 3, 3, 4, None, 1, None]),
        ("null", False, [1, 2, 2, 3, None, None, None]),
        ("ieee", False, [2, 3, 3, 4, None, 1, None]),
    ],
)
def test_risk_ranks(seven_institutions, on_zero, unbacked_first, expected):
    measures_df = compute_risk_measures(
        seven_institutions, ["id_nombre_identidad"], on_zero=on_zero
    )
    assert (
        collect_ranks(rank_by_risk(measures_df, unbacked_first=unbacked_first))
        == expected
    )


def test_ranking_excludes_filtered_out_institutions(seven_institutions):
    predicate = col("id_nombre_identidad").between(1, 3)
    assert collect_ranks(rank_selection(seven_institutions, predicate, within=[])) == [
        1,
        1,
        2,
    ]


def test_rate_and_mix_effects_sum_to_system_index_change(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    index_by_date = dict(
        collect_tuples(
            risk.financial_health(spark, data_dir).select("id_fecha", "risk_index")
        )
    )
    march_df = risk.risk_change_attribution(spark, data_dir).filter(
        "month_key = 202503"
    )
    (total_effect,) = march_df.agg(
        F.sum(col("rate_effect") + col("mix_effect"))
    ).first()
    assert total_effect == pytest.approx(
        index_by_date[20250331] - index_by_date[20250228]
    )


def test_previews_return_ten_source_rows(spark, data_dir):
    detail_rows = select(
        data_dir,
        """SELECT nombre_entidad, nombre_uca, descripcion, persona_juridica, persona_natural, valor
           FROM card_fact NATURAL JOIN dim_description NATURAL JOIN dim_institution
           NATURAL JOIN dim_franchise WHERE id_descripcion = 60""",
    )
    for query, source_rows in [
        (audit.description_detail, detail_rows),
        (steps.preview, select(data_dir, "FROM card_fact")),
    ]:
        preview_counts = count_row_occurrences(query(spark, data_dir))
        assert preview_counts.total() == 10 and preview_counts <= Counter(source_rows)


def test_sample_returns_ten_rows_per_metric_type(spark, data_dir):
    source_rows = select(
        data_dir,
        """SELECT descripcion, ['Monto financiero', 'Cantidad / Conteo'][id_tipo_metrica], valor
           FROM card_fact NATURAL JOIN dim_description""",
    )
    sampled_rows = collect_tuples(audit.sample_per_metric(spark, data_dir))
    assert Counter(row[1] for row in sampled_rows) == {
        "Monto financiero": 10,
        "Cantidad / Conteo": 10,
    }
    assert Counter(sampled_rows) <= Counter(source_rows)


def test_audit_jobs_write_reports_for_given_parameters(spark, layers, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        card_fact=[
            fact_row(id_descripcion=3, valor=value) for value in (5, None, 9, 9)
        ],
        dim_description=[(3, "Saldo de cartera")],
        dim_institution=[(1, "Banco Uno")],
        dim_franchise=[(1, "Sello A")],
    )
    audit.cutoff_audit(
        spark, data_dir, layers.location, date_key=20250131, institution_key=1
    )
    audit.post_load_profile(spark, data_dir, layers.location, description_key=3)

    reports = layers.reports.current()
    assert len(reports.tables) == 4 + 8
    ranked_df = reports.read("audit_portfolio_rows").select("place", "valor")
    assert sorted(collect_tuples(ranked_df)) == [(1, None), (2, 9), (2, 9), (4, 5)]
    assert collect_tuples(reports.read("audit_entity_balances")) == [
        ("Saldo de cartera", 23)
    ]
    assert reports.read("profile_preview").count() == 4
    assert reports.read("profile_dates").first().dia_name == "viernes"


def test_audit_sorts_portfolio_rows_and_cutoff_days(spark, data_dir):
    reports = build_audit_reports(Star.in_folder(spark, data_dir), model.AUDIT_DATE, 28)
    for report_name, sort_column in (
        ("portfolio_rows", "place"),
        ("cutoff_days", "dia_num"),
    ):
        values = [row[sort_column] for row in reports[report_name].collect()]
        assert len(values) > 1 and values == sorted(values)


def test_risk_rejects_grouping_or_filtering_by_description(spark, awkward_dir):
    fact_df = Star.in_folder(spark, awkward_dir).fact
    with pytest.raises(ValueError, match="by id_descripcion"):
        risk.risk_index(spark, awkward_dir, by=("id_descripcion",))
    with pytest.raises(ValueError, match="by id_descripcion"):
        rank_selection(fact_df, expr("cod_uca = 1 AND id_descripcion < 50"), [])


def test_description_filter_does_not_change_measures(spark, awkward_dir):
    unfiltered_df = risk.measures_by_description(spark, awkward_dir)
    filtered_rows = collect_tuples(
        risk.measures_by_description(spark, awkward_dir, descriptions=(19, 33))
    )
    assert filtered_rows and set(filtered_rows) == set(
        collect_tuples(unfiltered_df.filter("id_descripcion IN (19, 33)"))
    )


def test_audit_sample_covers_every_stratum(spark, data_dir):
    raw_rows = select(data_dir, "FROM card_raw")
    stratum_sizes = Counter((row[0], row[3] and row[3].year) for row in raw_rows)
    sampled_rows = collect_tuples(audit.stratified_audit_sample(spark, data_dir))
    sample_counts = Counter(
        (institution_type, year, size)
        for year, size, institution_type, *_ in sampled_rows
    )
    assert sample_counts == {
        (*stratum, size): math.ceil(size / 100)
        for stratum, size in stratum_sizes.items()
    }
    assert Counter(row[2:] for row in sampled_rows) <= Counter(raw_rows)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    exact_rows = select(
        data_dir,
        """SELECT period, count(*), count(DISTINCT nombreentidad),
                  count(DISTINCT (nombreentidad, cod_uca, descripcion))
           FROM (SELECT fechacorte, nombreentidad, cod_uca, descripcion,
                        unnest([strftime(fechacorte, '%Y-%m'), year(fechacorte)::TEXT, 'all'])
                            AS period
                 FROM card_raw)
           WHERE COLUMNS(*) IS NOT NULL GROUP BY 1""",
    )
    approx_rows = collect_tuples(quality.approx_distinct_coverage(spark, data_dir))
    for actual, expected in zip(sorted(approx_rows), sorted(exact_rows), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.03)


def assert_quantiles_are_close(approx_rows: list[tuple], values: list[tuple]) -> None:
    values_by_description = defaultdict(list)
    for description_key, value in values:
        values_by_description[description_key].append(value)
    assert {row[0] for row in approx_rows} == set(values_by_description)
    for description_key, count, *quantiles in approx_rows:
        sorted_values = sorted(values_by_description[description_key])
        assert count == len(sorted_values) and quantiles == sorted(quantiles)
        for probability, quantile in zip(estimates.QUANTILES.values(), quantiles):
            min_rank = bisect_left(sorted_values, quantile) + 1
            max_rank = bisect_right(sorted_values, quantile)
            tolerance = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_approx_quantiles_are_within_tolerance(spark, data_dir):
    values = select(
        data_dir, "SELECT id_descripcion, valor FROM card_fact WHERE valor NOT NULL"
    )
    assert_quantiles_are_close(
        collect_tuples(quality.approx_value_quantiles(spark, data_dir)), values
    )


def test_quantiles_distinguish_values_beyond_double_precision(spark):
    rows = [fact_row(valor=10**20 + step * 37) for step in range(3000)]
    fact_df = make_df(spark, rows, model.FACT_COLUMNS).repartition(4)
    values = collect_tuples(fact_df.select("id_descripcion", "valor"))
    assert_quantiles_are_close(
        collect_tuples(estimates.estimate_quantiles(fact_df)), values
    )


def test_similar_names_match_brute_force_comparison(spark, data_dir):
    names = {
        name for (name,) in select(data_dir, "SELECT nombreentidad FROM card_raw")
    } - {None}
    normalized_names = {
        name: re.sub(" +", " ", name.lower().strip(" ")) for name in names
    }
    expected = [
        (a, b, distance)
        for a, b in combinations(sorted(names), 2)
        if (distance := edit_distance(normalized_names[a], normalized_names[b])) <= 2
    ]
    assert expected
    assert (
        sorted(collect_tuples(identity.similar_institution_names(spark, data_dir)))
        == expected
    )


def test_catalogue_merges_only_equivalent_descriptions(spark, tmp_path):
    row_specs = [
        (85, "Saldo de cartera", 30),
        (85, "SALDO DE CARTERA ", 40),
        (5, "Plásticos activos al cierre", 5),
        (5, "Plásticos de débito virtuales", 5),
        (70, "Cuota de manejo", 5),
        (70, "Cuota de cajero", 5),
        (20, "Plásticos en pausa", 1),
    ]
    raw_rows = [
        raw_row(subcuenta=code, descripcion=text)
        for code, text, n in row_specs
        for _ in range(n)
    ]
    concept_labels = {
        85: "Deuda",
        5: "Plasticos activos",
        70: "Cuota",
        20: "Plásticos en pausa",
    }
    data_dir = write_input_tables(
        tmp_path,
        card_raw=raw_rows,
        dim_description=[(60, "Saldo de cartera"), (3, "Texto retirado"), (61, None)],
        dim_concept=list(concept_labels.items()),
    )
    catalogue_df = identity.unify_descriptions(spark, data_dir).drop(
        "source_key", "row_count"
    )
    assert set(collect_tuples(catalogue_df)) == {
        (3, "Texto retirado", "dimension", "Texto retirado", "canonical"),
        (60, "Saldo de cartera", "dimension", "Saldo de cartera", "canonical"),
        (60, "Saldo de cartera", "download", "SALDO DE CARTERA ", "spelling"),
        (60, "Saldo de cartera", "concept", "Deuda", "account_code"),
        (62, "Cuota", "concept", "Cuota", "canonical"),
        (63, "Cuota de cajero", "download", "Cuota de cajero", "canonical"),
        (64, "Cuota de manejo", "download", "Cuota de manejo", "canonical"),
        (65, row_specs[2][1], "download", row_specs[2][1], "canonical"),
        (65, row_specs[2][1], "concept", "Plasticos activos", "wording"),
        (66, row_specs[3][1], "download", row_specs[3][1], "canonical"),
        (67, row_specs[6][1], "download", row_specs[6][1], "canonical"),
        (67, row_specs[6][1], "concept", row_specs[6][1], "same_text"),
    }


def test_catalogue_covers_all_texts_with_one_canonical_text_per_key(spark, data_dir):
    source_texts = select(
        data_dir,
        """SELECT descripcion FROM card_raw UNION SELECT descripcion FROM dim_description
           UNION SELECT descripcion_concepto FROM dim_concept""",
    )
    catalogue_rows = identity.unify_descriptions(spark, data_dir).collect()
    assert {row.source_text for row in catalogue_rows} == {
        text for (text,) in source_texts
    } - {None}
    entries = {(row.id_descripcion, row.descripcion) for row in catalogue_rows}
    assert len(entries) == len(dict(entries)) == len({text for _, text in entries})

"""Evaluate fitted models on held-out data or synthetic data with known structure."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, when

from cardmart import model
from cardmart.plans.learning import (
    anomalies,
    early_warning,
    metric_types,
    queries,
    segments,
)
from cardmart.plans.learning.forecast import forecast_linear_trends
from cardmart.plans.market.balances import get_portfolio_balances
from cardmart.sources.tables import read_table, read_tables
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    fact_row,
    make_df,
    count_row_occurrences,
    collect_tuples,
)

FEATURE_COLUMNS = {
    "id_nombre_identidad": "bigint",
    **dict.fromkeys(segments.FEATURES, "double"),
}


def roc_auc(scores: np.ndarray, labels: np.ndarray) -> float:
    pairwise_diffs = scores[labels][:, None] - scores[~labels]
    return float((np.sign(pairwise_diffs).mean() + 1) / 2)


def test_segments_are_deterministic_compact_clusters(spark, data_dir):
    rows = sorted(collect_tuples(queries.institution_segments(spark, data_dir)))
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(
            """SELECT id, ln(portfolio), impairment / portfolio, coalesce(corporate, 0) / portfolio
               FROM (SELECT id_nombre_identidad AS id,
                            sum(valor) FILTER (id_descripcion = 60) AS portfolio,
                            sum(valor) FILTER (id_descripcion IN (19, 20, 22)) AS impairment,
                            sum(persona_juridica) FILTER (id_descripcion = 60) AS corporate
                     FROM card_fact GROUP BY 1)
               WHERE id NOT NULL AND portfolio > 0 AND impairment NOT NULL"""
        ).fetchall()
    assert_same_rows([row[:4] for row in rows], expected)

    points, labels = np.array([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    assert set(labels) == {1, 2, 3, 4}
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in (1, 2, 3, 4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) + 1 == labels).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.7 * (points**2).sum()
    assert sorted(collect_tuples(queries.institution_segments(spark, data_dir))) == rows


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [([0.1] * 5, 1), ([1.0, 1.0, 2.0], 2), ([0.0] * 200 + [1e-6, 2e-6, 1e3], 4)],
)
def test_segment_count_is_limited_by_distinct_points(spark, sizes, expected):
    features_df = make_df(
        spark, [(n, size, 0.1, 0.3) for n, size in enumerate(sizes)], FEATURE_COLUMNS
    )
    segment_ids = {
        row.segment for row in segments.assign_segments(features_df).collect()
    }
    assert segment_ids == set(range(1, expected + 1))


def test_linear_trend_matches_numpy_polyfit(spark):
    days = [1, 2, 5, 11, 17, 30, 31]
    balances = [900, 850, 0, 700, -20, 400, 390]
    rows = [
        fact_row(id_fecha=20250100 + day, valor=value)
        for day, value in zip(days, balances)
    ]
    rows += [fact_row(id_fecha=20250132), fact_row(id_fecha=20250103, valor=None)]
    trend = forecast_linear_trends(
        get_portfolio_balances(make_df(spark, rows, model.FACT_COLUMNS))
    ).first()
    coefficients = np.polyfit(days, balances, deg=1)
    assert trend.slope_per_day == pytest.approx(coefficients[0])
    assert trend.forecast == pytest.approx(np.polyval(coefficients, 31 + 90))


def test_large_constant_balance_has_zero_slope(spark):
    rows = [
        fact_row(id_fecha=20250100 + day, valor="12345678901234567.89")
        for day in range(1, 8)
    ]
    trend = forecast_linear_trends(
        get_portfolio_balances(make_df(spark, rows, model.FACT_COLUMNS))
    ).first()
    assert (trend.slope_per_day, trend.forecast) == (
        0,
        pytest.approx(12345678901234567.89),
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_early_warning_beats_constant_baseline_on_held_out_months(
    spark, sample_data, scale
):
    predictions_df = queries.high_risk_early_warning(spark, str(sample_data / scale))
    labelled_rows = collect_tuples(predictions_df.filter("outcome IS NOT NULL"))
    risk_index, outcome, probability = (
        np.array(column) for column in list(zip(*labelled_rows))[2:]
    )
    assert min(outcome.sum(), (~outcome).sum()) >= 20
    assert roc_auc(probability, outcome) >= roc_auc(risk_index, outcome) - 0.05
    assert ((probability - outcome) ** 2).mean() < outcome.var()


def test_early_warning_includes_monthly_risk_index_and_outcome(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql("""WITH months AS (
                   SELECT id, last_day(day) AS month, arg_max(index, day) AS index
                   FROM (SELECT id_nombre_identidad AS id,
                                try_strptime(id_fecha::TEXT, '%Y%m%d')::DATE AS day,
                                sum(valor) FILTER (id_descripcion IN (19, 20, 22))
                                / nullif(sum(valor) FILTER (id_descripcion = 60), 0) AS index
                         FROM card_fact WHERE length(id_fecha::TEXT) = 8 GROUP BY 1, 2)
                   WHERE COLUMNS(*) IS NOT NULL GROUP BY 1, 2)
               SELECT m.id, strftime(m.month, '%Y%m')::INT, m.index, later.index > 0.05
               FROM months m LEFT JOIN months later
                   ON later.id = m.id AND date_diff('month', m.month, later.month) = 3
               WHERE year(m.month) >= 2026""").fetchall()
    predictions = collect_tuples(queries.high_risk_early_warning(spark, data_dir))
    assert_same_rows([row[:4] for row in predictions], expected)
    assert all(0 <= row[4] <= 1 for row in predictions)


def test_early_warning_does_not_leak_future_data(spark, sample_data):
    fact_df = read_table(spark, str(sample_data / "sf0.01"), "card_fact")

    def predict_january(df):
        predictions_df = early_warning.predict_high_risk(df).filter(
            "month_key = 202601"
        )
        return count_row_occurrences(predictions_df.drop("outcome"))

    assert predict_january(fact_df) == predict_january(
        fact_df.filter("id_fecha <= 20260131")
    )


def test_early_warning_falls_back_to_risk_index_without_history(spark):
    rows = [
        fact_row(id_fecha=20260131),
        fact_row(id_fecha=20260131, id_descripcion=19, valor=10),
    ]
    prediction = early_warning.predict_high_risk(
        make_df(spark, rows, model.FACT_COLUMNS)
    ).first()
    assert prediction.probability == pytest.approx(0.8)


@pytest.mark.parametrize(("scale", "held_out"), [("sf0.001", 6), ("sf0.01", 10)])
def test_predicts_metric_types_for_held_out_and_unlisted_codes(
    spark, sample_data, scale, held_out
):
    raw_df, concepts_df = read_tables(
        spark, str(sample_data / scale), "card_raw", "dim_concept"
    )
    train_concepts_df = concepts_df.filter(
        ~col("id_concepto").isin(15, 30, 115, 40, 65, 90)
    )
    predictions = metric_types.predict_metric_types(raw_df, train_concepts_df).collect()

    def get_expected_type(row) -> int:
        is_count = row.descripcion.lower().startswith(("plásticos", "operaciones"))
        return model.COUNT if is_count else model.MONEY

    labelled_matches = [
        row.predicted_type == row.known_type for row in predictions if row.known_type
    ]
    unlabelled_matches = [
        row.predicted_type == get_expected_type(row)
        for row in predictions
        if not row.known_type
    ]
    assert len(unlabelled_matches) >= held_out
    assert np.mean(labelled_matches) >= 0.95 and np.mean(unlabelled_matches) >= 0.9


def test_metric_types_are_inferred_from_values_without_known_codes(spark, awkward_dir):
    raw_df, concepts_df = read_tables(spark, awkward_dir, "card_raw", "dim_concept")
    raw_df = raw_df.withColumn(
        "total_tarjetas", when(col("subcuenta") == 5, 3.0).otherwise(2.5)
    )
    predictions = metric_types.predict_metric_types(
        raw_df, concepts_df.limit(0)
    ).collect()
    assert {(row.subcuenta == 5, row.predicted_type) for row in predictions} == {
        (True, 2),
        (False, 1),
    }


def test_injected_errors_get_highest_anomaly_scores(spark):
    rng = random.Random(2)
    # Synthetic errors: a wrong unit, a flipped sign, a zero, and a wrong unit in a first filing.
    error_multipliers = {
        (3, 5, 4): 1000,
        (9, 2, 8): -1,
        (11, 9, 6): 0,
        (20, 1, 2): 1000,
    }
    rows = [
        fact_row(
            id_nombre_identidad=institution,
            id_fecha=20250001 + month * 100,
            id_descripcion=description,
            valor=int(
                error_multipliers.get((institution, month, description), 1)
                * 10 ** (3 + institution % 5 + description / 2)
                * rng.lognormvariate(0, 0.1)
            ),
        )
        for institution in range(30)
        for month in (range(1, 13) if institution < 20 else [1])
        for description in range(1, 9)
    ]
    rows += [
        fact_row(id_nombre_identidad=99, valor=None),
        fact_row(id_nombre_identidad=None),
    ]

    scores_df = anomalies.score_filings(make_df(spark, rows, model.FACT_COLUMNS))
    *scored_rows, unscored_row = scores_df.orderBy(
        desc_nulls_last("anomaly_score")
    ).collect()
    assert (len(scored_rows), unscored_row.figures, unscored_row.anomaly_score) == (
        250,
        0,
        None,
    )
    top_anomalies = {
        (row.id_nombre_identidad, row.id_fecha // 100 % 100, row.worst_id_descripcion)
        for row in scored_rows[:4]
    }
    assert top_anomalies == set(error_multipliers)
    assert np.isfinite([row.worst_deviation for row in scored_rows]).all()
    assert scored_rows[3].anomaly_score > 4 * scored_rows[4].anomaly_score
    assert 0.7 < scored_rows[125].anomaly_score < 1.3


def test_filing_with_most_values_missing_gets_high_anomaly_score(spark, sample_data):
    fact_df = read_table(spark, str(sample_data / "sf0.01"), "card_fact")
    is_target_filing = expr("id_nombre_identidad <=> 28 AND id_fecha <=> 20250630")
    scores_df = anomalies.score_filings(
        fact_df.filter(~is_target_filing | (col("id_descripcion") == 60))
    )
    ranked_rows = (
        scores_df.orderBy(desc("anomaly_score"))
        .select(is_target_filing, "missing_figures")
        .collect()
    )
    (rank,) = [rank for rank, row in enumerate(ranked_rows) if row[0]]
    assert rank < 0.01 * len(ranked_rows) and ranked_rows[rank].missing_figures > 30


def test_risk_index_just_above_threshold_is_labelled_high_risk(spark):
    amounts = {60: "100000000000.00", 19: "5000000000.01"}
    rows = [
        fact_row(id_fecha=date_key, id_descripcion=description, valor=amount)
        for date_key in (20260131, 20260430)
        for description, amount in amounts.items()
    ]
    examples_df = early_warning.build_monthly_examples(
        make_df(spark, rows, model.FACT_COLUMNS)
    )
    assert dict(collect_tuples(examples_df.select("month_key", "outcome"))) == {
        202601: True,
        202604: None,
    }

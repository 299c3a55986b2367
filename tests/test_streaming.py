"""Tests that streaming output matches batch regardless of input order, batching or restarts."""

import os
import random
import time
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardmart import model
from cardmart.expected import load_expected_sql
from cardmart.plans.ingest.export_files import (
    REJECTED_LINES,
    load_export,
    compute_load_totals,
)
from cardmart.sources import files
from cardmart.sources.tables import INPUT_COLUMNS
from cardmart.streaming import loads, monitors, queries, runner
from cardmart.streaming.feed import read_feed
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    feed_row,
    raw_row,
    collect_tuples,
)


def write_feed_file(feed_dir: Path, rows: list[dict]) -> Path:
    feed_dir.mkdir(exist_ok=True)
    path = feed_dir / f"part-{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(make_arrow_table(rows, model.FEED_COLUMNS), path)
    return path


def backdate_by_a_year(path: Path) -> None:
    os.utime(path, (time.time() - 365 * 86_400,) * 2)


def run_until_crash(monkeypatch, run_job, after_commit: bool) -> None:
    """Fail a job just before or after its warehouse commit, but before Spark commits the batch."""
    original_create_text = files.create_text

    def inject_failure(*args):
        if after_commit:
            original_create_text(*args)
        raise OSError("stopped by the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(files, "create_text", inject_failure)
        run_job()


@pytest.mark.parametrize(
    "query",
    [
        queries.stream_fact_append,
        queries.stream_risk_index,
        queries.stream_daily_deliveries,
        queries.stream_restatement_alerts,
    ],
)
def test_out_of_order_stream_matches_batch_after_crashes(
    spark, layers, awkward_dir, tmp_path, monkeypatch, query
):
    tables = generate_edge_case_tables()
    for name in ("dim_institution", "dim_description"):
        pq.write_table(
            make_arrow_table(tables[name], INPUT_COLUMNS[name]),
            tmp_path / f"{name}.parquet",
        )
    feed_rows = tables["card_deliveries"]
    random.Random(1).shuffle(feed_rows)
    feed_dir = tmp_path / "card_deliveries.parquet"

    def run_job():
        return query(spark, str(tmp_path), layers.location)

    write_feed_file(feed_dir, feed_rows[:200])
    run_job()
    write_feed_file(feed_dir, feed_rows[200:500])
    run_until_crash(monkeypatch, run_job, after_commit=False)
    run_until_crash(monkeypatch, run_job, after_commit=True)
    backdate_by_a_year(write_feed_file(feed_dir, feed_rows[500:]))
    with connect_duckdb(awkward_dir) as connection:
        assert_same_rows(
            collect_tuples(run_job()),
            connection.sql(load_expected_sql(query)).fetchall(),
        )


def test_late_arriving_row_retracts_alert(spark, layers, tmp_path):
    feed_dir = tmp_path / "feed"

    def collect_alerts():
        return collect_tuples(
            monitors.track_restatements(layers.reports, read_feed(spark, str(feed_dir)))
        )

    write_feed_file(
        feed_dir,
        [feed_row(1, 1, total_tarjetas=100), feed_row(2, 2, total_tarjetas=50)],
    )
    assert [row[2:] for row in collect_alerts()] == [(2, 1, 50, 100)]
    write_feed_file(feed_dir, [feed_row(3, 2, total_tarjetas=51)])
    assert collect_alerts() == []


def test_backlog_is_processed_in_multiple_micro_batches(
    spark, layers, tmp_path, monkeypatch
):
    monkeypatch.setattr(runner, "BYTES_PER_BATCH", 1)
    feed_dir = tmp_path / "feed"
    for line_id in (1, 2, 1):
        write_feed_file(feed_dir, [feed_row(line_id, 1)])
    daily_stats = monitors.track_daily_deliveries(
        layers.reports, read_feed(spark, str(feed_dir))
    ).first()
    assert (
        daily_stats.line_count,
        daily_stats.resent_rows,
        daily_stats.deliveries,
    ) == (2, 1, 1)
    assert layers.reports.current().number == 3


def test_export_files_are_loaded_exactly_once(layers, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    valid_line = '1,7,Banco Uno,31/01/2025,1,Sello A,85,Saldo de cartera,"60,00",40,100'

    def write_export(filename: str) -> None:
        # The second line is deliberately malformed so that it is rejected.
        (landing_dir / filename).write_text(
            f'TIPOENTIDAD\n"unclosed\n{valid_line}\n{valid_line}\n'
        )

    def run_job():
        return loads.load_new_exports(layers.raw, str(landing_dir), files_per_batch=1)

    write_export("a.csv")
    run_job()
    write_export("b.csv")
    write_export("c.csv")
    backdate_by_a_year(landing_dir / "c.csv")
    run_until_crash(monkeypatch, run_job, after_commit=True)
    assert collect_tuples(compute_load_totals(run_job())) == [
        (raw_row()["fechacorte"], 85, 6, 3, 600)
    ]
    assert layers.raw.read(REJECTED_LINES).count() == 3

    load_export(layers.raw, str(landing_dir))
    with pytest.raises(ValueError, match="not streamed from"):
        run_job()

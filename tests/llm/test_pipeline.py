"""Tests for each stage of the corpus pipeline. The credential in the test data is fake."""

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from cardmart.llm.queries import BPE_FILE
from cardmart.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from cardmart.sources.scratch import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import simulate_executor_loss


def write_corpus(spark, data_dir, rows, labels) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, SCHEMAS["labels"]).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output_after_executor_loss(
    spark, tmp_path, tokenizer_dir
):
    rng = random.Random(18)
    clean_rows = [
        (n, random_text(rng, 120), "en", [None, "a", "b"][n % 3]) for n in range(200)
    ]
    noisy_rows = [
        (300 + n, random_text(rng, 60).replace(" ", " | ")) for n in range(40)
    ]
    duplicate_rows = [
        (400, clean_rows[0][1]),
        (401, clean_rows[1][1] + " extra"),
        clean_rows[2],
    ]
    unlabeled_rows = [
        (500, f"{random_text(rng, 50)} password=n0t-a-real-one", None, "z"),
        (None, random_text(rng, 50)),
    ]
    unlabeled_rows.append((501, random_text(rng, 30_000)))
    edge_case_rows = list(enumerate(EDGE_CASE_TEXTS, start=600))
    labels = [(row[0], 1, 0) for row in clean_rows] + [
        (row[0], 0, None) for row in noisy_rows
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        clean_rows + noisy_rows + duplicate_rows + unlabeled_rows + edge_case_rows,
        labels,
    )

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        stage_df = stage(
            spark,
            with_conflicting_columns(docs_df, "kept", "size", "token_ids", "n_tokens"),
            data_dir,
        )
        simulate_executor_loss(spark)
        docs_df = materialize(stage_df)
        stage_outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = stage_outputs

    def count_ids(rows) -> Counter:
        return Counter(row[0] for row in rows)

    def count_words(rows) -> int:
        return sum(len(split_words(row.text)) for row in rows)

    assert all(
        rows[0].__fields__ == list(DOCUMENT_COLUMNS) for rows in stage_outputs[:-1]
    )
    assert count_ids(filtered) == count_ids(
        clean_rows + duplicate_rows + unlabeled_rows
    )
    assert (
        count_ids(deduplicated)
        == count_ids(redacted)
        == count_ids(clean_rows + unlabeled_rows)
    )
    (redacted_row,) = set(redacted) - set(deduplicated)
    assert redacted_row.text.endswith(" [SECRET]") and redacted_row.n_chars == len(
        redacted_row.text
    )
    assert count_words(mixed) == pytest.approx(count_words(redacted), abs=3)
    assert count_ids(mixed)[500] == max(count_ids(mixed).values()) == 3
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{BPE_FILE}")
    expected = [
        tokenizer.encode(row.text, add_special_tokens=False).ids for row in mixed
    ]
    assert sorted(row.token_ids for row in encoded) == sorted(expected)


def test_pipeline_handles_empty_corpus(spark, tmp_path, tokenizer_dir):
    result_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))
    assert result_df.isEmpty() and "token_ids" in result_df.columns

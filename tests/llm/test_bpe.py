"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
import struct
from pathlib import Path

import hypothesis
import hypothesis.strategies as st
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from cardmart.llm import bpe
from cardmart.llm.queries import BPE_FILE, token_checksums
from cardmart.llm.tables import read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    table,
    with_conflicting_columns,
)

BYTE_BPE_FILE = "byte_bpe_50k.json"
EDGE_CASE_BPE_TEXTS = [
    "aaaaaaaaaaaaaaaaaaaaaaa !!!!!!!!!!!!! hahahahahaha 0000000",
    "It's <|endoftext|>we'll<|startoftext|> <|ENDOFTEXT|> <|endof text|>",
    "two  spaces \n\n and\u00a0 \u2003 \u3000 wide ones  ",
    "x" * 50_000,
]
FRAGMENTS = [
    *"aeht  \n\t'!1é\u0301\u00a0\u2028\x00\x1fΣİ日😀",
    "'s",
    "in",
    "<|endoftext|>",
]


@pytest.fixture(scope="module", params=[BPE_FILE, BYTE_BPE_FILE])
def both(request, tokenizer_dir) -> tuple[bpe.Vocabulary, Tokenizer]:
    path = f"{tokenizer_dir}/{request.param}"
    return bpe.load_vocabulary(path), Tokenizer.from_file(path)


@hypothesis.settings(max_examples=40, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_encode_matches_reference_on_arbitrary_texts(both, texts):
    vocabulary, tokenizer = both
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert (
        bpe.encode_texts(pa.array(texts, pa.string()), vocabulary).to_pylist()
        == expected
    )


def test_encode_and_decode_match_reference_on_edge_cases(spark, both):
    vocabulary, tokenizer = both
    texts = dict(enumerate(EDGE_CASE_TEXTS + EDGE_CASE_BPE_TEXTS)) | {None: "no id"}
    docs = with_conflicting_columns(
        documents(spark, list(texts.items()) * 2), "token_ids"
    )
    encoded = bpe.encode(docs, vocabulary, index_bytes=1000)
    rows = encoded.withColumn(
        "decoded", bpe.decode(col("token_ids"), vocabulary)
    ).collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert row.decoded == tokenizer.decode(row.token_ids, skip_special_tokens=False)
        assert row.decoded == text or not vocabulary.decodes_to_bytes


def test_decode_skips_null_and_unknown_ids(spark, both):
    vocabulary, tokenizer = both
    df = table(
        spark, [(1, None), (2, [70, None, -1, 10**6, 160])], "n int, ids array<int>"
    )
    decoded = dict(df.select("n", bpe.decode(col("ids"), vocabulary)).collect())
    assert decoded == {1: "", 2: tokenizer.decode([70, 160])}


def test_encode_empty_input_returns_no_rows(spark, both):
    assert bpe.encode(documents(spark, []), both[0]).isEmpty()


def test_rejects_out_of_order_merges(tokenizer_dir, tmp_path):
    spec = json.loads(Path(tokenizer_dir, BYTE_BPE_FILE).read_text(encoding="utf-8"))
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="made before"):
        bpe.load_vocabulary(str(tmp_path / "reversed.json"))


def test_token_checksums_match_reference(spark, sample_data, tokenizer_dir):
    sf_dir = str(sample_data / "sf0.01")
    tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{BPE_FILE}")
    checksums = collect_by_id(token_checksums(spark, sf_dir))
    for row in read_corpus_table(spark, sf_dir, "documents").collect():
        ids = tokenizer.encode(row.text, add_special_tokens=False).ids
        assert checksums[row.doc_id][1:] == (
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                tokenizer.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )

"""Test whole-table queries with no SQL version against Python references on the sample data."""

import base64
import hashlib
import math
import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from quizmill.llm import queries
from tests.support import assert_same_rows


def read_payloads(data_dir, table_name, key_column, payload_column):
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {row[key_column]: (row[payload_column] or "").encode() for row in rows}


def select_leading_columns(df, expected_schema):
    """Assert that the leading columns have the expected names and types, then select them."""
    assert ", ".join(map(" ".join, df.dtypes)).startswith(expected_schema)
    return df.select(df.columns[: expected_schema.count(",") + 1])


def test_page_archives(spark, sample_dir):
    pages = read_payloads(sample_dir, "pages", "page_id", "html")
    response_ids = {payload: page_id for page_id, payload in sorted(pages.items())}
    expected = []
    for page_id, payload in pages.items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        response_id = response_ids[payload]
        record_fields = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append((page_id, len(payload), digest, *record_fields))
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string"
    result = select_leading_columns(
        queries.page_archives(spark, sample_dir), f"{schema}, refers_to bigint"
    )
    assert_same_rows(result, expected)


def test_temperature_mix(spark, sample_dir):
    def compute_token_total_and_imbalance(table):
        token_counts = Counter()
        for row in table.to_pylist():
            token_counts[row["source"]] += len((row["text"] or "").encode().split()) + 1
        shares = [count / token_counts.total() for count in token_counts.values()]
        return token_counts.total(), 1 + sum(
            p * math.log(p, len(shares)) for p in shares
        )

    token_budget, input_imbalance = compute_token_total_and_imbalance(
        pq.read_table(f"{sample_dir}/documents.parquet")
    )
    sampled_tokens, sampled_imbalance = compute_token_total_and_imbalance(
        queries.temperature_mix(spark, sample_dir).toArrow()
    )
    assert sampled_tokens == pytest.approx(token_budget, rel=0.03)
    assert sampled_imbalance / input_imbalance == pytest.approx(0.2, abs=0.1)


def test_packed_sequences(spark, sample_dir):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in read_payloads(
        sample_dir, "documents", "doc_id", "text"
    ).items():
        ids = np.array(
            [*tokenizer.encode(text.decode(), add_special_tokens=False).ids, 0], "<u4"
        )
        bounds = sorted({0, *range(len(ids), 0, -2048)})
        for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            expected.append(
                (doc_id, piece, start, stop - start, zlib.crc32(ids[start:stop]))
            )
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
    schema += ", sequence_id bigint, offset bigint"
    result = select_leading_columns(
        queries.packed_sequences(spark, sample_dir), schema
    ).toArrow()
    assert_same_rows(result.select(range(5)), expected)
    seq_lengths = defaultdict(int)
    for row in result.sort_by("offset").to_pylist():
        assert row["offset"] == seq_lengths[row["sequence_id"]]
        seq_lengths[row["sequence_id"]] += row["length"]
    assert (
        max(seq_lengths.values()) <= 2048
        and len(seq_lengths) <= sum(seq_lengths.values()) / 2048 * 1.005 + 1
    )


def test_language_model_scores(spark, sample_dir):
    texts = read_payloads(sample_dir, "documents", "doc_id", "text")
    tokens = {doc_id: [*text.lower().split(), None] for doc_id, text in texts.items()}
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token for doc_id in texts if not held_out[doc_id] for token in tokens[doc_id]
    )
    total, expected = counts.total(), []
    for doc_id, doc_tokens in tokens.items():
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in doc_tokens
        )
        num_known = sum(token in counts for token in doc_tokens)
        expected.append(
            (doc_id, held_out[doc_id], len(doc_tokens), num_known, total, base_score)
        )
    schema = "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint"
    schema += ", train_tokens bigint, base_score double, score double"
    result = select_leading_columns(
        queries.language_model_scores(spark, sample_dir), schema
    )
    assert_same_rows(result.drop("score"), expected)
    assert (
        result.filter("held_out").selectExpr("sum(score) > sum(base_score)").first()[0]
    )


def test_quality_verdicts(spark, sample_dir):
    schema = "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint"
    schema += (
        ", n_dup_lines bigint, n_repeat_words bigint, base_failed boolean, kept boolean"
    )
    result = select_leading_columns(queries.quality_verdicts(spark, sample_dir), schema)
    texts = read_payloads(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        result["doc_id", "n_words"],
        [(doc_id, len(text.split())) for doc_id, text in texts.items()],
    )
    high_quality_df = spark.read.parquet(f"{sample_dir}/labels.parquet").filter(
        "quality = 1"
    )
    assert (
        result.join(high_quality_df, "doc_id")
        .filter("NOT base_failed AND NOT kept")
        .isEmpty()
    )

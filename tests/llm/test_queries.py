"""Test full-table queries against reference SQL and on empty input, and the pipeline end to end."""

import zlib
from collections import Counter, defaultdict
from functools import partial
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from quizmill.llm import queries
from quizmill.llm.tokens import read_tokenizer
from tests.llm.corpus import generate_prose, collect_records, table
from tests.support import assert_same_rows, collect_tuples

SQL_FILES = sorted(Path(queries.__file__).with_name("sql").glob("*.sql"))


@pytest.mark.parametrize("file", SQL_FILES, ids=lambda file: file.stem)
def test_query_matches_reference_sql(spark, sample_dir, file):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "conversations", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(file.read_text(encoding="utf-8")).to_arrow_table()
    # Formatted text length depends on the template, which the reference SQL does not implement.
    result = (
        getattr(queries, file.stem)(spark, sample_dir).drop("formatted_chars").toArrow()
    )
    assert result.column_names == expected.column_names
    assert_same_rows(result, collect_tuples(expected.cast(result.schema)))


def test_sample_documents_are_balanced_across_shards(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"].encode() for doc in docs}
    sizes = Counter()
    for row in collect_records(queries.balanced_shards(spark, sample_dir)):
        text = texts.pop(row["doc_id"])
        assert (row["size"], row["text_crc32"]) == (len(text) + 8, zlib.crc32(text))
        sizes[row["shard"]] += row["size"]
    assert not texts and sorted(sizes) == list(range(24))
    assert max(sizes.values()) < 1.01 * min(sizes.values())


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.temperature_mix,
        queries.without_boilerplate,
        queries.balanced_shards,
        queries.exact_duplicates,
        queries.language_model_scores,
        queries.quality_verdicts,
        queries.repeated_passages,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert query(spark, str(tmp_path)).count() == 0


def decode_documents(sequences_df):
    """Reassemble and decode each document from the packed sequences, yielding (doc_id, text)."""
    pieces_by_doc = defaultdict(dict)
    for row in collect_records(sequences_df):
        token_ids = np.frombuffer(row["ids"], "<u4")
        assert row["offsets"][0] == 0 and len(token_ids) <= 2048
        pieces = np.split(token_ids, row["offsets"][1:])
        for doc_id, piece_idx, piece in zip(
            row["doc_ids"], row["pieces"], pieces, strict=True
        ):
            assert pieces_by_doc[doc_id].setdefault(piece_idx, piece) is piece
    tokenizer = Tokenizer.from_str(read_tokenizer())
    for doc_id, doc_pieces in pieces_by_doc.items():
        *token_ids, eos_id = np.concatenate(
            [doc_pieces[i] for i in range(len(doc_pieces))]
        )
        assert eos_id == 0
        yield doc_id, tokenizer.decode(token_ids)


def test_pipeline_chains_stages_and_skips_completed_stages_on_resume(
    spark, tmp_path, monkeypatch
):
    clean = [
        (i, generate_prose(i, 100), "web" if i < 240 else None) for i in range(300)
    ]
    clean += [
        (None, generate_prose("no id", 100), None),
        (300, generate_prose("long", 3000), None),
    ]
    near_dups = [
        (400, f"{clean[0][1]} more", "web"),
        (401, clean[1][1].replace("a", "A"), "web"),
    ]
    exact_dups = [clean[2], (500, clean[3][1].replace(" ", " \n"), "web")]
    low_quality = [(600, None, "web"), (601, "", "web"), (602, "buy now " * 100, "web")]
    conflicting_cols = ["kept", "row", "epoch", "n_tokens", "length"]
    docs_df = table(
        spark, clean + near_dups + exact_dups + low_quality, clashing=conflicting_cols
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    run_pipeline = partial(
        corpus_pipeline.run, spark, str(tmp_path), str(tmp_path / "out")
    )
    stages = corpus_pipeline.STAGES
    failing_stages = [
        (name, lambda *_: docs_df.selectExpr("int(raise_error('lost'))"))
        for name, _ in stages
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(Exception, match="lost"):
        run_pipeline()
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    sequences_df = run_pipeline()

    ids_by_stage = []
    for name, _ in stages[:-1]:
        stage_df = spark.read.parquet(f"{tmp_path}/out/{name}/*")
        assert stage_df.columns == docs_df.columns
        assert stage_df.select(conflicting_cols).distinct().collect() == [
            tuple(conflicting_cols)
        ]
        ids_by_stage.append(Counter(stage_df.toArrow()["doc_id"].to_pylist()))
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = ids_by_stage
    assert filtered_ids == Counter(row[0] for row in clean + near_dups + exact_dups)
    assert exact_dedup_ids == Counter(row[0] for row in clean + near_dups)
    assert near_dedup_ids == Counter(row[0] for row in clean)
    assert mixed_ids < near_dedup_ids and all(
        doc_id < 240 for doc_id in near_dedup_ids - mixed_ids
    )
    assert_same_rows(stage_df["doc_id", "text"], decode_documents(sequences_df))
    assert sequences_df.select("sequence_id").distinct().count() == sequences_df.count()
    assert sequences_df.filter("array_contains(doc_ids, 300)").count() > 1

    docs_df.write.parquet(str(tmp_path / "documents.parquet"), mode="append")
    with pytest.raises(ValueError, match="other documents"):
        run_pipeline()


def test_rebalancing_single_source_is_noop(spark):
    rows = [(i, generate_prose(i, 60), "web") for i in range(1000)]
    assert_same_rows(
        corpus_pipeline.rebalance_sources(spark, table(spark, rows), ""), rows
    )

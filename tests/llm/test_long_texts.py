"""Test that multi-megabyte texts are not truncated and use memory proportional to their size."""

import hashlib
import tracemalloc

import pyarrow as pa
import pytest

from quizmill.llm import quality, queries
from quizmill.llm.minimizers import Minimizers
from quizmill.llm.signatures import build_block
from quizmill.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpus import generate_prose, collect_records, table
from tests.support import assert_same_rows

PASSAGE = f"[{generate_prose('passage', 100)}]"


@pytest.fixture(scope="module")
def halves():
    return [generate_prose(half, 600_000) for half in ("first", "second")]


@pytest.fixture(scope="module")
def data_dir(spark, halves, tmp_path_factory):
    """Write a corpus with an 8 MB text whose final passage and word each recur in one short text."""
    path = tmp_path_factory.mktemp("long")
    rows = [
        (1, f"{halves[0]} {halves[1]}1{PASSAGE}1 needle"),
        (2, f"2{PASSAGE}2"),
        (3, "needle"),
    ]
    table(spark, rows, "doc_id long, text string").write.parquet(
        f"{path}/documents.parquet"
    )
    items_df = table(spark, [(7, "Needle")], "item_id long, text string")
    items_df.write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_removes_repeated_passage_at_end_of_long_text(spark, data_dir, halves):
    size = len(PASSAGE.encode())
    expected_texts = [f"{halves[0]} {halves[1]}11 needle", "22", "needle"]
    digests = [hashlib.sha256(text.encode()).hexdigest() for text in expected_texts]
    result = queries.repeated_passages(spark, data_dir)[
        "doc_id", "n_removed", "kept_sha256"
    ]
    assert_same_rows(result, zip((1, 2, 3), (size, size, 0), digests))


def test_last_word_is_indexed_and_counted(spark, data_dir):
    assert_same_rows(
        queries.benchmark_matches(spark, data_dir)["rank", "doc_id"], [(1, 3), (2, 1)]
    )
    (metrics,) = collect_records(
        queries.quality_verdicts(spark, data_dir).filter("doc_id = 1")
    )
    assert metrics["kept"] and metrics["n_words"] == 1_200_100


@pytest.mark.parametrize(
    ("work", "most_times_the_text"),
    [
        (lambda text: quality._compute_metrics([text], quality.QualityRules()), 12),
        (lambda text: list(Encoder(read_tokenizer()).encode(pa.array([text]))), 25),
        (lambda text: Minimizers(67, 200).segments([text]), 4),
        (lambda text: build_block(pa.array([1]), [text]), 15),
    ],
    ids=["quality", "tokens", "minimizers", "signatures"],
)
def test_peak_memory_is_proportional_to_text_size(halves, work, most_times_the_text):
    text = "<|endoftext|>".join(halves).encode()
    tracemalloc.start()
    try:
        work(text)
        assert tracemalloc.get_traced_memory()[1] < most_times_the_text * len(text)
    finally:
        tracemalloc.stop()

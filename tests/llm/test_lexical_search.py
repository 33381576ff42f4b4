"""Test BM25 search against a brute-force reference that scores every document."""

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from quizmill.llm import lexical_search, signatures
from quizmill.llm.lexical_search import BM25, BlockSearch, SignatureIndex
from quizmill.llm.signatures import Block, build_block
from tests.llm.corpus import generate_prose, table
from tests.support import assert_same_rows

ITEMS_SCHEMA = "item_id long, text string"


def count_terms(text):
    pattern = rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
    return Counter(re.findall(pattern, (text or "").encode().lower()))


def reference_ranking(docs, items, top_k, k1=20, b=50):
    doc_terms = [
        (doc_id, terms) for doc_id, text, _ in docs if (terms := count_terms(text))
    ]
    n_docs = len(doc_terms)
    n_terms = sum(terms.total() for _, terms in doc_terms)
    doc_freqs = Counter(term for _, terms in doc_terms for term in terms)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id] |= count_terms(text).keys()
    for item_id, query_terms in terms_by_item.items():
        scores = []
        for doc_id, terms in doc_terms:
            length_norm = 100 - b + b * terms.total() * n_docs // n_terms
            score = 0
            for term in query_terms & terms.keys():
                idf = math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                score += idf * (
                    10**9 * terms[term] // (1000 * terms[term] + k1 * length_norm)
                )
            scores += [(-score, doc_id is None, doc_id)] if score else []
        for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top_k], 1):
            yield item_id, rank, doc_id, -score


DOCS = [
    *((i, generate_prose(i, 5 + i * 7 % 300), None) for i in range(400)),
    *((i, "Tied-Text: ÉCOLE école 𝑥1", None) for i in range(1000, 1070)),
    *[(None, "tied text école", None), (-1, "tied_text, ÉCOLE école 𝑥1", None)] * 2,
    (2000, generate_prose("long", 100_000) + " needle", None),
    (2001, "spam " * 5000, None),
    *[(2002, None, None), (2003, "", None), (2004, "?! \0", None)],
]
QUERY_ITEMS = [
    *((i, generate_prose(f"item {i}", 12)) for i in range(12)),
    *[
        (20, "TIED tied École"),
        (20, "𝑥1"),
        (None, "needle spam"),
        (21, generate_prose("wordy", 20_000)),
    ],
    *[(22, None), (23, ""), (24, "nowhere")],
]


def test_ranking_matches_reference_on_edge_cases(spark, tmp_path):
    docs_df = table(spark, DOCS, clashing=["score", "terms", "item_id"]).repartition(3)
    SignatureIndex.build(docs_df, str(tmp_path / "index"))
    items_df = table(
        spark, QUERY_ITEMS, ITEMS_SCHEMA, clashing=["doc_id", "pass", "term"]
    )
    result = SignatureIndex(spark, str(tmp_path / "index")).search(items_df)
    assert result.dtypes == [
        *[
            ("item_id", "bigint"),
            ("rank", "int"),
            ("doc_id", "bigint"),
            ("score", "bigint"),
        ]
    ]
    assert_same_rows(result, reference_ranking(DOCS, QUERY_ITEMS, 50))


def test_ranking_unaffected_by_saturated_filters_small_blocks_and_many_passes(
    spark, monkeypatch
):
    monkeypatch.setattr(signatures, "BITS_PER_ENTRY", 2)
    monkeypatch.setattr(lexical_search, "BLOCK_TEXT_BYTES", 20_000)
    monkeypatch.setattr(lexical_search, "TERMS_PER_PASS", 90)
    query_items = [item for item in QUERY_ITEMS if item[0] != 21]
    index = SignatureIndex.build(table(spark, DOCS).repartition(2))
    result = index.search(table(spark, query_items, ITEMS_SCHEMA), 3, BM25(12, 100))
    assert_same_rows(result, reference_ranking(DOCS, query_items, 3, 12, 100))


def test_incremental_index_matches_full_build(spark, tmp_path):
    index_path = str(tmp_path / "index")
    query_items = [item for item in QUERY_ITEMS if item[0] != 21]
    base_index = SignatureIndex.build(table(spark, DOCS[:100]), index_path)
    march_df = table(
        spark, DOCS[100:430], "doc_id int, text string, source string"
    ).repartition(3)
    failing_df = march_df.selectExpr(
        "doc_id", "if(doc_id = 300, raise_error('stopped'), text) AS text"
    )
    with pytest.raises(Exception, match="stopped"):
        base_index.add(failing_df, "2031/march")
    assert SignatureIndex(spark, index_path).n_docs == 100

    updated_index = (
        base_index.add(march_df, "2031/march")
        .add(march_df, "2031/march")
        .add(table(spark, []), "")
    )
    updated_index = updated_index.add(table(spark, DOCS[430:]), "2031/april")
    items_df = table(spark, query_items, ITEMS_SCHEMA)
    assert_same_rows(
        updated_index.search(items_df), reference_ranking(DOCS, query_items, 50)
    )
    assert_same_rows(
        base_index.search(items_df), reference_ranking(DOCS[:100], query_items, 50)
    )
    with pytest.raises(FileExistsError):
        SignatureIndex.build(march_df, index_path)
    with pytest.raises(FileNotFoundError):
        SignatureIndex(spark, str(tmp_path / "elsewhere"))


@pytest.mark.parametrize("docs, items", [([], QUERY_ITEMS[:2]), (DOCS[:2], [])])
def test_empty_input_returns_no_matches(spark, docs, items):
    assert (
        SignatureIndex.build(table(spark, docs))
        .search(table(spark, items, ITEMS_SCHEMA))
        .isEmpty()
    )


def build_single_block(n_docs):
    texts = [generate_prose(i, 20 + i % 200) for i in range(n_docs)]
    block = Block(
        build_block(pa.array(range(n_docs)), [text.encode() for text in texts]), 0
    )
    return block, [count_terms(texts[doc_id]) for doc_id in block.doc_ids.to_pylist()]


def test_bit_slices_have_no_false_negatives_and_few_false_positives():
    block, doc_terms = build_single_block(300)
    terms = list(count_terms(generate_prose("probe", 200)))
    hashes = signatures.hash_terms(pa.array(terms))
    probes = np.stack(
        [
            signatures.compute_probes(hashes, tier)
            for tier in range(len(signatures.TERM_FREQUENCY_TIERS))
        ]
    )
    filter_hits = np.unpackbits(block.bitmaps(probes), -1, 300, bitorder="little")
    counts = np.array(
        [[term_freqs[term] for term_freqs in doc_terms] for term in terms]
    )
    meets_tier = counts >= np.array(signatures.TERM_FREQUENCY_TIERS)[:, None, None]
    assert (
        filter_hits[meets_tier].all() and filter_hits[0][~meets_tier[0]].mean() < 0.02
    )
    assert (block.counts(block.codes(pa.array(terms)), np.arange(300)) == counts).all()


def test_score_bounds_prune_most_documents():
    block, doc_terms = build_single_block(3000)
    doc_freqs = Counter(term for terms in doc_terms for term in terms)
    query_terms = [
        {"term": term, "holders": doc_freqs[term]}
        for term in count_terms(generate_prose("item", 30))
    ]
    n_terms = sum(terms.total() for terms in doc_terms)
    search = BlockSearch(
        pa.table({"item_id": [1], "terms": [query_terms]}), 3000, n_terms, 10, BM25()
    )
    assert len(search.visit(block)) >= 10 and search.n_rescored < 150

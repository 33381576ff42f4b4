"""Turn raw documents into packed training sequences: python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage reads the previous stage's full output from Parquet, and all but the last preserve the
input schema. Edge cases follow the operators' documented behaviour: the first stage drops null,
empty and short texts, the second drops duplicate rows, ties are broken by the smallest id, null ids
and sources are treated as ordinary values, and empty input produces empty output.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession

from quizmill.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from quizmill.llm.mixing import MixTarget, sample_mix
from quizmill.llm.near_dedup import drop_near_duplicates
from quizmill.llm.packing import pack_documents
from quizmill.llm.quality import filter_quality, fit_bands
from quizmill.llm.queries import read_table
from quizmill.session import build_session
from quizmill.sources.folders import MARK_SUCCESS_SETTING, Folder
from quizmill.sources.scratch import new_scratch_path

# Upsampling would undo the deduplication, so sources are balanced by downsampling the large ones.
# This drops only as much as the weights require, and at most 20% of the tokens.
MIX_TARGET = MixTarget(budget_share=0.8, max_epochs=1.0, stretch=True)


def filter_low_quality_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are short, incompressible, or repetitive for their length."""
    return filter_quality(docs, fit_bands(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace differences."""
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_scratch_path(spark, "digest-index"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def rebalance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the rebalanced source weights without replacement. A balanced corpus is kept whole."""
    return sample_mix(docs, MIX_TARGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training-ready sequences of token ids."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_low_quality_documents),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", rebalance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the stored sequences.

    Each stage writes under ``<output_dir>/<stage>``; ``output_dir`` defaults to a new scratch path
    in the shared folder. Rerunning with the same folders skips completed stages.
    """
    input_folder = Folder(spark, sf_dir)
    output_folder = Folder(spark, output_dir or new_scratch_path(spark, "corpus"))
    input_signature = [
        input_folder.absolute(),
        input_folder.size_of("documents.parquet"),
    ]
    if (
        output_folder.remember("_input.json", lambda: input_signature)
        != input_signature
    ):
        raise ValueError(f"{output_folder.path} holds the stages of other documents")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_folder = Folder(spark, output_folder / name)
        if not stage_folder.marked():
            writer = stage(spark, docs, sf_dir).write.option(
                MARK_SUCCESS_SETTING, "true"
            )
            writer.parquet(stage_folder / uuid.uuid4().hex)
        docs = spark.read.parquet(stage_folder / stage_folder.marked()[0])
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument(
        "output_dir", help="folder for all stages; name it again to continue"
    )
    arguments = parser.parse_args()
    sequences = run(build_session(), arguments.data_dir, arguments.output_dir)
    print(
        f"{sequences.count()} sequences are below {arguments.output_dir}/{STAGES[-1][0]}"
    )

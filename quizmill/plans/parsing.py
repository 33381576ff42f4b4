"""Jobs that preview how input documents and key files parse, without loading anything."""

from pyspark.sql import DataFrame, SparkSession

from quizmill.operators import answer_keys, documents
from quizmill.schemas import PAPER_KEY
from quizmill.sources import trees
from quizmill.sources.workspace import Workspace


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).read("exam_documents", for_parsing=True)


def _read_key_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Workspace(spark, data_dir).read("answer_key_files", for_parsing=True)


def _read_question_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return documents.segment_questions(
        _read_documents(spark, data_dir).select("path", "text")
    )


def scan_document_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every Markdown file under a folder with its text, flagging those that are not UTF-8."""
    return documents.with_path_keys(trees.read_documents(spark, data_dir)).selectExpr(
        "path", *PAPER_KEY, "text IS NOT NULL AS readable", "size_bytes", "text"
    )


def read_paper_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year and code from each document's header and check them against its folder."""
    return documents.parse_paper_headers(
        Workspace(spark, data_dir).read("exam_documents")
    )


def segment_question_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split every document into numbered question blocks."""
    return _read_question_blocks(spark, data_dir)


def parse_question_stems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each question's stem, without its marker and options."""
    return documents.extract_question_stems(_read_question_blocks(spark, data_dir))


def parse_question_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lettered options of every question."""
    return documents.extract_question_options(_read_question_blocks(spark, data_dir))


def extract_image_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the figures that each question links to, in order."""
    return documents.image_links(_read_question_blocks(spark, data_dir))


def answer_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find questions with conflicting answer keys, and report which answer takes precedence."""
    lines = answer_keys.parse_key_lines(_read_key_files(spark, data_dir))
    return answer_keys.find_key_conflicts(answer_keys.filter_valid_lines(lines))


def answer_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per paper, the input questions without a key and the keys without a question."""
    keys = answer_keys.read_answer_keys(_read_key_files(spark, data_dir))
    return answer_keys.compute_key_coverage(_read_documents(spark, data_dir), keys)

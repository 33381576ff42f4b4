"""Data quality jobs for the bank: completeness, defects, figures and duplicate questions."""

from pyspark.sql import DataFrame, SparkSession

from quizmill.operators import figures, near_variants, overlap, quality, variants
from quizmill.operators.overlap import MIN_SHARED_QUESTIONS
from quizmill.operators.requests import join_papers
from quizmill.sources.scratch import checkpoint
from quizmill.sources.workspace import Workspace


def _questions(spark: SparkSession, data_dir: str, bank_dir: str | None) -> DataFrame:
    return Workspace(spark, data_dir, bank_dir).read("questions", for_parsing=True)


def paper_completeness(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Compare each paper's questions with its declared total and find gaps in the numbering."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return quality.check_paper_completeness(
        workspace.read("exam_papers"), workspace.read("questions")
    )


def question_defects(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Flag malformed questions so that they can be fixed before incurring model costs."""
    return quality.find_question_defects(_questions(spark, data_dir, bank_dir))


def audit_figures(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """List every figure with its detected format, its duplicates and whether it is referenced."""
    workspace = Workspace(spark, data_dir, bank_dir)
    questions = join_papers(workspace.read("questions"), workspace.read("exam_papers"))
    documents = workspace.read("exam_documents", for_parsing=True)
    return figures.audit(workspace.read("figures"), documents, questions)


def repair_figure_links(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Relink questions to figures whose names are spelled differently or appear only in LaTeX.

    Repaired links are written to the bank. ``answered`` flags questions answered without them.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    questions = join_papers(workspace.questions.read(), workspace.papers.read())
    repaired = checkpoint(figures.repair_links(questions, workspace.read("figures")))
    workspace.questions.update(
        repaired.selectExpr("id", "to_json(links) AS image_urls")
    )
    image_urls_expr = r"array_join(links, '\n') AS image_urls"
    return repaired.selectExpr("id", image_urls_expr, "repairs", "answered")


def match_question_variants(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Match variants of the same question across papers and years, ignoring option order."""
    return variants.match_variants(_questions(spark, data_dir, bank_dir))


def variant_conflicts(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Find questions whose answer key or model answer differs between variants."""
    return variants.find_variant_conflicts(_questions(spark, data_dir, bank_dir))


def reuse_variant_answers(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None, apply: bool = False
) -> DataFrame:
    """Propose answers for pending questions from answered variants, to save model calls.

    With ``apply``, the proposed answers are also written to the bank.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    proposed = variants.reuse_answers(workspace.read("questions", for_parsing=True))
    if apply:
        proposed = checkpoint(proposed)
        workspace.questions.update(proposed.drop("donor_id"))
    return proposed


def match_misread_variants(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Find near-duplicate pairs that exact matching misses due to OCR errors or leftover markup."""
    feature_sets = near_variants.build_feature_sets(
        _questions(spark, data_dir, bank_dir)
    )
    return near_variants.find_similar_sets(feature_sets, threshold)


def paper_overlap(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    min_shared: int = MIN_SHARED_QUESTIONS,
) -> DataFrame:
    """Find paper pairs with many shared questions: variants of one exam, or reused content."""
    fingerprints = variants.get_paper_fingerprints(
        _questions(spark, data_dir, bank_dir)
    )
    return overlap.find_overlapping_papers(fingerprints, min_shared)


def paper_families(
    spark: SparkSession,
    data_dir: str,
    bank_dir: str | None = None,
    min_shared: int = MIN_SHARED_QUESTIONS,
) -> DataFrame:
    """Cluster papers into connected components linked by shared questions."""
    fingerprints = variants.get_paper_fingerprints(
        _questions(spark, data_dir, bank_dir)
    )
    papers = Workspace(spark, data_dir, bank_dir).read("exam_papers")
    return overlap.cluster_papers(fingerprints, papers, min_shared)

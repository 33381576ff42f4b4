"""Select the questions that still need a model answer and build requests for them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.functions.prompts import TEMPLATE, build_prompt
from quizmill.functions.wording import question_fingerprint
from quizmill.operators.figures import attach_images
from quizmill.schemas import PAPER_KEY

BATCH_SIZE = 10


def filter_pending(questions: DataFrame) -> DataFrame:
    """Return the questions whose model answer is null. An empty string counts as answered."""
    return questions.filter("ai_answer IS NULL")


def join_papers(
    questions: DataFrame, papers: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add the academic_year and code of each question's paper."""
    return questions.join(
        papers.selectExpr("id AS paper_id", *PAPER_KEY), "paper_id", how
    )


def build_work_items(questions: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the pending questions of registered papers, excluding the answer key column."""
    return join_papers(filter_pending(questions), papers).select(
        "id", "question_number", "question_content", "options", "image_urls", *PAPER_KEY
    )


def get_next_batch(work_items: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return up to ``batch_size`` work items with the lowest ids."""
    return work_items.orderBy("id").limit(batch_size)


def build_requests(
    work_items: DataFrame, figures: DataFrame, template: str = TEMPLATE
) -> DataFrame:
    """Add each work item's prompt, ``wording`` fingerprint, images and ``missing`` figure count."""
    prompt = build_prompt(
        F.col("question_content"),
        F.col("options"),
        F.expr("size(images) > 0"),
        template,
    )
    requests = attach_images(work_items, figures).withColumns(
        {"prompt": prompt, "wording": question_fingerprint()}
    )
    return requests.drop("question_number", "image_urls", *PAPER_KEY)

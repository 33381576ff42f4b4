"""Train classifiers on solved questions using hashed features and Spark ML logistic regression.

Papers whose id is a multiple of 5 form the holdout set. Their labels are not used for feature
extraction or training.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizmill.functions.text import extract_words
from quizmill.operators.figures import with_figure_state
from quizmill.operators.grading import solved
from quizmill.operators.requests import join_papers
from quizmill.sources.scratch import checkpoint
from quizmill.vocabulary import DIFFICULTIES

_MAX_ITERATIONS = 15


def _threshold_tokens(name: str, value_sql: str, thresholds: range) -> Column:
    """Emit one token per threshold the value reaches, so close values share most tokens."""
    tokens_sql = ", ".join(
        f"if({value_sql} >= {t}, '{name}>={t}', NULL)" for t in thresholds
    )
    return F.expr(
        f"array_compact(array({tokens_sql}, if({value_sql} IS NULL, 'no {name}', NULL)))"
    )


def _categorical_tokens(**feature_exprs: str) -> Column:
    """Emit one ``name=value`` token per categorical feature."""
    tokens = (
        f"concat_ws('=', '{name}', string({expr}))"
        for name, expr in feature_exprs.items()
    )
    return F.expr(f"array({', '.join(tokens)})")


def classify(
    df: DataFrame, tokens: Column, label: Column, features: int, penalty: float
) -> tuple[DataFrame, list[str]]:
    """Train on the labelled rows outside the holdout set and score all rows.

    Returns a DataFrame of id, held_out and ``chances`` (class probabilities), and the sorted labels
    those probabilities correspond to. ``penalty`` is the L2 regularization strength relative to the
    summed log-likelihood, so its effect shrinks as the training set grows.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=features, binary=True
    )
    tokenized = df.select(
        "id", "paper_id", tokens.alias("tokens"), label.alias("target")
    )
    held_out_sql = "(target IS NOT NULL AND paper_id % 5 = 0) IS TRUE AS held_out"
    examples = checkpoint(
        hashing_tf.transform(tokenized).selectExpr(
            "id", "features", "target", held_out_sql
        )
    )
    train_df = examples.filter("target IS NOT NULL AND NOT held_out")
    label_counts = dict(train_df.groupBy("target").count().collect())
    labels = sorted(label_counts)
    if len(labels) < 2:
        constant_probs = F.lit([1.0] * len(labels)).cast("array<double>")
        return (
            examples.select("id", "held_out", constant_probs.alias("chances")),
            labels,
        )

    label_index = (F.array_position(F.lit(labels), F.col("target")) - 1).cast("double")
    model = LogisticRegression(
        maxIter=_MAX_ITERATIONS,
        regParam=penalty / sum(label_counts.values()),
        standardization=False,
    ).fit(train_df.select("features", label_index.alias("label")))
    probs = vector_to_array(F.col("probability")).alias("chances")
    return model.transform(examples).select("id", "held_out", probs), labels


def _predicted_label(labels: list[str]) -> Column:
    argmax = F.expr("int(array_position(chances, array_max(chances))) - 1")
    return F.get(F.lit(labels).cast("array<string>"), argmax).alias("predicted")


def _text_tokens() -> Column:
    return extract_words(F.concat_ws(" ", "question_content", "options"))


def predict_category(questions: DataFrame) -> DataFrame:
    """Predict each question's category, with its probability, from the text and options."""
    label = F.when(F.isnotnull("ai_answer"), F.col("category"))
    scored, labels = classify(
        questions, _text_tokens(), label, features=2**14, penalty=3
    )
    confidence = F.array_max("chances").alias("confidence")
    return scored.select("id", "held_out", _predicted_label(labels), confidence)


def predict_difficulty(questions: DataFrame) -> DataFrame:
    """Predict each question's difficulty from its text, length, figures and question number."""
    has_label = F.isnotnull("ai_answer") & F.col("difficulty_level").isin(*DIFFICULTIES)
    tokens = F.concat(
        _text_tokens(),
        _threshold_tokens("number", "question_number", range(4, 52, 3)),
        _threshold_tokens("length", "length(question_content)", range(80, 320, 40)),
        _categorical_tokens(figure="image_urls IS NOT NULL"),
    )
    label = F.when(has_label, F.col("difficulty_level"))
    scored, labels = classify(questions, tokens, label, features=2**13, penalty=20)
    return scored.select("id", "held_out", _predicted_label(labels))


def predict_wrong_answers(
    questions: DataFrame, papers: DataFrame, figures: DataFrame
) -> DataFrame:
    """Estimate the probability that each stored model answer is wrong.

    Answer keys are used only as training labels.
    """
    answers = with_figure_state(join_papers(solved(questions), papers, "left"), figures)
    tokens = F.concat(
        _threshold_tokens("number", "question_number", range(10, 50, 10)),
        _categorical_tokens(
            answer="ai_answer",
            offered="""contains(options, concat('"', ai_answer, '"'))""",
            difficulty="lower(trim(difficulty_level))",
            category="category",
            figures="figure_state",
            explained="answer_explanation != ''",
        ),
    )
    label = F.expr("string(ai_answer != correct_answer)")
    scored, labels = classify(answers, tokens, label, features=2**12, penalty=3)
    if "true" in labels:
        risk = F.col("chances")[labels.index("true")]
    else:
        risk = F.lit(0.0 if labels else None).cast("double")
    return scored.select("id", "held_out", risk.alias("risk"))

"""Cluster questions into topics with k-means over TF-IDF vectors of their text."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quizmill.functions.text import extract_words
from quizmill.operators.groups import top_n_per_group
from quizmill.sources.scratch import checkpoint, checkpoint_with_metrics

# Match only whitespace-delimited words, so formula fragments do not become topic terms.
_WORD_PATTERN = r"(?<!\S)\p{L}{2,}+(?!\S)"


def _get_top_terms(assignments: DataFrame, num_terms: int) -> DataFrame:
    """Return each topic's top terms: words that are frequent in it and rare in other topics."""
    words = F.regexp_extract_all(F.lower("question_content"), F.lit(_WORD_PATTERN), 0)
    scored = (
        assignments.select("topic", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("topic", "word")
        .count()
        .selectExpr(
            "topic",
            "word",
            "pow(count, 2) / sum(count) OVER (PARTITION BY word) AS score",
        )
    )
    return (
        top_n_per_group(scored, ["topic"], [F.desc("score"), "word"], num_terms)
        .groupBy("topic")
        .agg(
            F.expr(
                "array_join(sort_array(collect_list(struct(place, word))).word, ' ') AS terms"
            )
        )
    )


def discover_topics(
    questions: DataFrame,
    num_topics: int = 20,
    num_terms: int = 5,
    seed: int = 0,
    min_questions: int = 0,
) -> DataFrame:
    """Assign each question to a topic and return it with the topic's size and top terms.

    ``min_questions`` is the minimum document frequency: words in fewer questions get zero weight.
    By default all words are included.
    """
    term_vectors, metrics = checkpoint_with_metrics(
        HashingTF(inputCol="words", outputCol="counts", numFeatures=2**13, binary=True)
        .transform(questions.withColumn("words", extract_words("question_content")))
        .select("id", "question_content", "counts"),
        count=F.count("*"),
    )
    if metrics["count"] < 2 or num_topics < 2:
        clustered = term_vectors.withColumn("topic", F.lit(0))
    else:
        stages = [
            IDF(inputCol="counts", outputCol="weights", minDocFreq=min_questions),
            Normalizer(inputCol="weights", outputCol="features"),
            # The block solver fails if there are fewer distinct question texts than topics.
            KMeans(
                k=num_topics, seed=seed, maxIter=10, solver="row", predictionCol="topic"
            ),
        ]
        clustered = Pipeline(stages=stages).fit(term_vectors).transform(term_vectors)
    assignments = checkpoint(clustered.select("id", "question_content", "topic"))
    topic_summary = (
        assignments.groupBy("topic")
        .agg(F.count("*").alias("topic_size"))
        .join(_get_top_terms(assignments, num_terms), "topic", "left")
        .fillna("", ["terms"])
    )
    # The summary has one row per topic, so it is safe to broadcast for any question bank size.
    labelled = assignments.join(F.broadcast(topic_summary), "topic")
    return labelled.select("id", "topic", "topic_size", "terms")

"""Queries that run the operators on full tables in a data directory, with production settings.

The directory holds Parquet tables: ``documents`` (doc_id, text, source) and, for the jobs that use
them, ``pages`` (page_id, url, html), ``conversations`` (conv_id, turn, role, text), ``benchmark``
(item_id, text) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizmill.llm import chat, warc
from quizmill.llm.clustering import cluster_vectors
from quizmill.llm.exact_dedup import DigestIndex, find_exact_duplicates
from quizmill.llm.frames import text_bytes
from quizmill.llm.language_model import score_documents, train_language_model
from quizmill.llm.lexical_search import SignatureIndex
from quizmill.llm.line_dedup import remove_boilerplate
from quizmill.llm.mixing import mix_sources
from quizmill.llm.near_dedup import find_near_duplicate_groups
from quizmill.llm.packing import tokenize_into_pieces, assign_sequences
from quizmill.llm.quality import fit_bands, measure_quality
from quizmill.llm.sharding import assign_shards
from quizmill.llm.substring_dedup import find_repeats
from quizmill.sources.folders import Folder
from quizmill.sources.lookups import estimate_size_bytes
from quizmill.sources.scratch import new_scratch_path

# Storage per document in addition to its text: the ID.
ROW_OVERHEAD_BYTES = 8

_MIN_BYTES_PER_TASK = 256 * 1024
_BYTES_PER_SCAN_TASK = 4 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if the scan is too small to use all cores."""
    df = spark.read.parquet(Folder(spark, data_dir) / f"{name}.parquet")
    n_bytes = estimate_size_bytes(df)
    n_cores = spark.sparkContext.defaultParallelism
    n_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks)
        if n_tasks > 1 and n_bytes < n_cores * _BYTES_PER_SCAN_TASK
        else df
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with 75% similarity on five-word shingles, including transitive matches."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents")).drop(
        "row_key"
    )


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``pages`` to WARC archives, make them seekable and read each record back by offset."""
    monolithic_dir = new_scratch_path(spark, "warc")
    seekable_dir = new_scratch_path(spark, "warc-seekable")
    warc.write_archives(read_table(spark, data_dir, "pages"), monolithic_dir)
    report = warc.normalise_archives(spark, monolithic_dir, seekable_dir)
    if failure := report.filter("error IS NOT NULL").first():
        raise OSError(f"{failure.archive}: {failure.error}")
    records = warc.fetch_records(warc.read_index(spark, seekable_dir), seekable_dir)
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def conversation_digests(
    spark: SparkSession, data_dir: str, more_turns: DataFrame | None = None
) -> DataFrame:
    """Expand ``conversations`` and any ``more_turns`` into examples and hash their content."""
    turns = read_table(spark, data_dir, "conversations").select(
        "conv_id", "turn", "role", "text"
    )
    turns = turns if more_turns is None else turns.unionByName(more_turns)
    return chat.audit_examples(chat.expand_conversations(turns, keep_unanswered=True))


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus at the same token count, using temperature to mostly balance sources."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack all document pieces into 2048-token sequences, returning token IDs as a checksum."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    return assign_sequences(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from every document."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of near-equal byte size, keeping identical texts together.

    ``law`` names the metric being balanced. ``grown_shard`` is null because adding a shard requires
    repacking.
    """
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes()).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(text_bytes()).alias("text_crc32"),
        F.sha2(text_bytes(), 256).alias("text_sha256"),
    )
    return assign_shards(
        docs, F.col("text_sha256"), F.col("size"), shards=shards
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Add all documents to a digest index (new by default) and flag those kept by deduplication."""
    index = DigestIndex(spark, index_dir or new_scratch_path(spark, "digest-index"))
    dedup_df = find_exact_duplicates(
        read_table(spark, data_dir, "documents"), index, instalments=2
    )
    return dedup_df.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a language model trained on six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = train_language_model(docs.filter(~held_out))
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and compression metrics, pass flag and rejection reason."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return measure_quality(docs, fit_bands(docs)).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all repeated substrings of at least 200 bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.length(text_bytes()).cast("long")
    return find_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def benchmark_matches(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Index all documents and rank the top 50 matches for each ``benchmark`` item."""
    index = SignatureIndex.build(read_table(spark, data_dir, "documents"), index_dir)
    return index.search(read_table(spark, data_dir, "benchmark"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ``embeddings`` into 40 clusters, returning each centroid as a SHA-256 digest."""
    clustering = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    clusters = clustering.clusters.select(
        "cluster",
        F.col("inertia").alias("cluster_inertia"),
        F.lit(clustering.inertia).cast("long").alias("inertia"),
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"),
    )
    members = clustering.members.join(F.broadcast(clusters), "cluster")
    return members.select("vec_id", "cluster", "distance", *clusters.columns[1:])

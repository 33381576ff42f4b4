"""Jobs that load input documents and answer keys into the bank."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quizmill.operators import answer_keys, documents, loading
from quizmill.operators.groups import union_all
from quizmill.schemas import (
    ANSWER_KEY,
    FIGURE_FILES,
    FIGURE_KEY,
    FIGURES,
    PAPER_KEY,
    QUESTION_KEY,
)
from quizmill.sources import trees
from quizmill.sources.lookups import only, apply_keyed_updates, anti_join_keys
from quizmill.sources.scratch import checkpoint, run_concurrently
from quizmill.sources.workspace import Workspace


def _read_key_files(workspace: Workspace) -> DataFrame:
    return workspace.read("answer_key_files", for_parsing=True)


def parse_delivered_keys(workspace: Workspace, files: DataFrame) -> DataFrame:
    """Parse the key files once, quarantine invalid lines and return the latest answer keys."""
    rejected_line = F.expr("if(reason IS NULL, NULL, line)")
    lines = answer_keys.parse_key_lines(files).withColumn("line", rejected_line)
    lines = checkpoint(lines.drop("modified_at"))
    workspace.table("answer_key_rejects").replace(
        answer_keys.filter_rejected_lines(lines)
    )
    return answer_keys.get_latest_answer_keys(answer_keys.filter_valid_lines(lines))


def get_effective_keys(workspace: Workspace) -> DataFrame:
    """Return the latest answer keys across the input folder and the keys stored in the bank."""
    keys = parse_delivered_keys(workspace, _read_key_files(workspace))
    if workspace.kept_keys.exists():
        return answer_keys.get_latest_answer_keys(
            union_all(keys, workspace.kept_keys.read())
        )
    return keys


def register_papers(workspace: Workspace, input_docs: DataFrame) -> DataFrame:
    """Append the new papers found in document headers and return the full paper table."""
    existing = workspace.papers.read()
    last_id = workspace.bank_tables.last_paper_id()
    unreadable = (
        documents.filter_markdown_files(input_docs)
        .filter("text IS NULL")
        .select("path")
    )
    header_papers, _ = run_concurrently(
        workspace.spark,
        lambda: checkpoint(loading.extract_header_papers(input_docs)),
        lambda: workspace.table("unreadable_documents").replace(unreadable),
    )
    added = workspace.papers.append(
        loading.build_new_papers(header_papers, existing, last_id)
    )
    return (
        union_all(
            existing.selectExpr("*", "false AS is_new"),
            added.selectExpr("*", "true AS is_new"),
        )
        .join(header_papers, PAPER_KEY, "left")
        .fillna(0, ["documents"])
    )


def plan_document_load(
    workspace: Workspace,
    input_docs: DataFrame,
    keys: DataFrame | None = None,
    with_answers: bool = True,
) -> DataFrame:
    """Compute each document's load outcome, using the effective answer keys by default.

    ``with_answers`` can be disabled when the outcomes are only reported, not loaded.
    """
    keys = get_effective_keys(workspace) if keys is None else keys
    papers = workspace.papers.read()
    existing = workspace.questions.read_for(
        documents.resolve_papers(input_docs, papers)
    )
    validated = loading.validate_documents(
        input_docs, keys, papers, existing, with_answers
    )
    return checkpoint(loading.assign_load_status(checkpoint(validated)))


def append_documents(
    workspace: Workspace,
    input_docs: DataFrame,
    outcomes: DataFrame | None = None,
    tag: str = "",
) -> tuple[DataFrame, DataFrame]:
    """Append the questions of all accepted documents; return the new rows and all outcomes."""
    outcomes = (
        plan_document_load(workspace, input_docs) if outcomes is None else outcomes
    )
    load_log = workspace.table("document_loads", key=["path"], partition_by=["status"])
    entries = outcomes.drop("numbers", "answers")
    if not load_log.is_new():
        # A previously loaded document conflicts with its own question numbers; don't log a reject.
        loaded = load_log.read().filter("status = 'loaded'")
        entries = entries.join(loaded, ["path", "paper_id"], "left_anti")
    load_log.upsert(entries)
    last_id = workspace.bank_tables.last_question_id()
    rows, n_rows = loading.build_new_questions(input_docs, outcomes, last_id)
    return workspace.questions.append(rows, tag, n_rows), outcomes


def find_revisions(
    workspace: Workspace, parsed: DataFrame, paper_ids: DataFrame, *extra_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Compare these papers' parsed and stored questions; return revisions and rows to upsert."""
    existing = workspace.questions.read_for(paper_ids)
    revisions = checkpoint(loading.classify_revisions(parsed, existing, *extra_columns))
    return revisions, loading.build_upsert_rows(
        revisions, workspace.bank_tables.last_question_id()
    )


def find_delivered_revisions(workspace: Workspace) -> tuple[DataFrame, DataFrame]:
    """Run :func:`find_revisions` on the input folder's documents and record the skipped ones."""
    input_docs = workspace.read("exam_documents", for_parsing=True)
    papers = workspace.papers.read()
    workspace.table("skipped_documents").replace(
        documents.skipped_documents(input_docs, papers)
    )
    paper_ids = documents.resolve_papers(input_docs, papers).select("paper_id")
    revisions, rows = find_revisions(
        workspace, loading.get_latest_questions(input_docs, papers), paper_ids
    )
    return revisions, checkpoint(rows)


def upsert_revisions(
    workspace: Workspace, revised: DataFrame, keys: DataFrame | None = None
) -> None:
    """Upsert new and reworded questions, plus any corrections from ``keys``, in a single write.

    Previous versions are superseded first, so an interrupted run cannot leave a new wording
    associated with stale replies.
    """
    if has_changes := not revised.isEmpty():
        workspace.revisions.supersede(
            revised.select("id"), workspace.questions.read_for(revised)
        )
    if keys is not None:
        existing = _read_questions_for_keys(workspace, keys)
        revised_ids = revised.select("id")
        unrevised = anti_join_keys(existing, revised_ids)
        corrections = loading.find_key_corrections(
            union_all(revised, unrevised), workspace.papers.read(), keys
        )
        changes = checkpoint(
            corrections.selectExpr("id", "new_answer AS correct_answer")
        )
        corrected_ids = checkpoint(anti_join_keys(changes.select("id"), revised_ids))
        affected = union_all(revised, only(existing, corrected_ids))
        revised = apply_keyed_updates(affected, changes, ["id"])
        has_changes = has_changes or not changes.isEmpty()
    if has_changes:
        workspace.questions.upsert(revised)


def _read_questions_for_keys(workspace: Workspace, keys: DataFrame) -> DataFrame:
    """Read the stored questions of the papers in ``keys``. Other papers may be included too."""
    matched_papers = workspace.papers.read().join(
        keys.select(*PAPER_KEY).distinct(), PAPER_KEY
    )
    return workspace.questions.read_for(matched_papers.selectExpr("id AS paper_id"))


def correct_keys(workspace: Workspace, keys: DataFrame) -> DataFrame:
    """Apply the answer keys to the stored questions and return the changed rows."""
    existing = _read_questions_for_keys(workspace, keys)
    changed = checkpoint(
        loading.find_key_corrections(existing, workspace.papers.read(), keys)
    )
    workspace.questions.update(
        changed.selectExpr("id", "new_answer AS correct_answer"), among=existing
    )
    return changed


def load_exam_papers(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Register the papers named in document headers. Existing papers keep their ids.

    Files that cannot be read are listed in ``unreadable_documents``.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    return register_papers(workspace, workspace.read("exam_documents"))


def load_answer_keys(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Read all key files and deduplicate to one answer per year, code and question number.

    Invalid files and lines are listed in ``answer_key_rejects``.
    """
    keys = get_effective_keys(Workspace(spark, data_dir, bank_dir))
    return keys.select(*ANSWER_KEY, "correct_answer", "path")


def answer_key_rejects(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid key files and lines, each with its rejection reason."""
    workspace = Workspace(spark, data_dir, bank_dir)
    rejects = answer_keys.filter_rejected_lines(
        answer_keys.parse_key_lines(_read_key_files(workspace))
    )
    return workspace.table("answer_key_rejects").replace(rejects)


def load_questions(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Parse documents into questions, join their answer keys and append them to the bank.

    Each document loads atomically. ``document_loads`` records its status and any rejection
    reasons, and ``answer_key_rejects`` lists invalid key files and lines. Returns the new
    questions. The job is idempotent: a second run adds none.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    added, _ = append_documents(
        workspace, workspace.read("exam_documents", for_parsing=True)
    )
    return loading.flatten_questions(added)


def question_load_report(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Report each document's outcome in a dry run, and write the totals to ``load_totals``."""
    workspace = Workspace(spark, data_dir, bank_dir)
    outcomes = plan_document_load(
        workspace,
        workspace.read("exam_documents", for_parsing=True),
        with_answers=False,
    )
    workspace.table("load_totals").replace(loading.load_totals(outcomes))
    return outcomes.select("path", "paper_id", "status", "blocks", "loaded")


def paper_load_report(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Count, per paper, the files a load would accept or reject and the questions it would add."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return loading.build_load_report(
        plan_document_load(
            workspace, workspace.read("exam_documents", for_parsing=True)
        )
    )


def unregistered_documents(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """List the documents that a load skips for having no registered paper, with a likely match.

    ``named_paper_id`` is the registered paper named in the document's own header, if any.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    input_docs = workspace.read("exam_documents")
    papers = workspace.read("exam_papers")
    header_papers = documents.parse_paper_headers(input_docs).join(papers, PAPER_KEY)
    return documents.find_unregistered_documents(
        input_docs.select("path"), papers
    ).join(header_papers.selectExpr("path", "id AS named_paper_id"), "path", "left")


def reload_revised_documents(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Upsert the questions of resubmitted documents. Changed questions become pending again.

    Previous wordings are archived in ``replaced_wordings``, and replies to them no longer apply.
    Documents without a paper or without readable text are listed in ``skipped_documents``.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    revisions, revised = find_delivered_revisions(workspace)
    upsert_revisions(workspace, revised)
    return revisions.select(
        *QUESTION_KEY, "stored_id", "action", "question_content", "ai_answer"
    )


def apply_key_corrections(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Apply late-arriving or corrected keys to stored questions and report the grade changes."""
    workspace = Workspace(spark, data_dir, bank_dir)
    return correct_keys(workspace, get_effective_keys(workspace))


def load_figure_tree(
    spark: SparkSession, data_dir: str, bank_dir: str | None = None
) -> DataFrame:
    """Incrementally load the files under each ``<year>/<code>`` folder into the bank's ``figures``.

    Every file other than documents and key files is a figure. Its name is its path relative to the
    paper's folder, as used in links. ``figure_files`` tracks each file's size and modification
    time, so later loads neither read nor rewrite unchanged files. Files that cannot be read are
    listed in ``unreadable_figures``.
    """
    workspace = Workspace(spark, data_dir, bank_dir)
    listing = trees.list_figures(spark, data_dir, papers_at_root=True)
    load_log = workspace.table("figure_files", FIGURE_KEY).create(FIGURE_FILES)
    version_key = [*FIGURE_KEY, "length", "modified_at"]
    pending = checkpoint(listing.join(load_log.read(), version_key, "left_anti"))
    if not pending.isEmpty():
        readable = trees.read_listed(pending, data_dir).filter("content IS NOT NULL")
        upserted = workspace.table("figures", FIGURE_KEY).upsert(
            readable.select(*FIGURES.names)
        )
        metadata_exprs = (
            "bigint(length(content)) AS size_bytes",
            "sha2(content, 256) AS sha256",
        )
        load_log.upsert(
            upserted.selectExpr(*FIGURE_KEY, *metadata_exprs).join(pending, FIGURE_KEY)
        )
    workspace.table("unreadable_figures").replace(
        pending.join(load_log.read(), version_key, "left_anti")
    )
    return (
        load_log.read()
        .join(listing, version_key)
        .select(*FIGURE_KEY, "size_bytes", "sha256")
    )

"""Parse answer key files using each file's header and resolve conflicting answers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizmill.functions import markup
from quizmill.functions.binding import project_once
from quizmill.functions.csv_text import unquote_field, split_fields
from quizmill.functions.paths import file_name, parent_folder
from quizmill.operators.documents import filter_readable, with_path_keys
from quizmill.operators.groups import union_all, join_aggregate, last_per_group
from quizmill.schemas import ANSWER_KEY, INT, PAPER_KEY, STRING, build_schema
from quizmill.sources.lookups import broadcast_if_small, force_shuffle_join
from quizmill.sources.scratch import checkpoint

# Answer key file names: the original (.csv) and its corrections (.cdv).
KEY_FILE_NAMES = ("result.csv", "result.cdv")

# CSV header names for the paper code, question number and answer.
CSV_HEADERS = {"code": "ma_de", "number": "cau_hoi", "answer": "dap_an"}

# Current answer keys. The path and line_no columns determine precedence over incoming keys.
STORED_KEYS_SCHEMA = build_schema(
    academic_year=STRING,
    code=STRING,
    question_number=INT,
    correct_answer=STRING,
    path=STRING,
    line_no=INT,
)


def precedence_order() -> list[Column | str]:
    """Return sort columns for ascending precedence: correction flag, path, then line number."""
    return [F.expr("endswith(path, '.cdv')"), "path", "line_no"]


def _parse_key_files(files: DataFrame) -> DataFrame:
    """Split key files into lines, locate the header and columns, and flag errors in ``defect``."""
    text = F.replace(
        F.regexp_replace("text", r"\A\ufeff", ""), F.lit("\r\n"), F.lit("\n")
    )
    header_names = F.transform(
        split_fields(F.col("header")), lambda name: F.lower(unquote_field(name))
    )
    field_indexes = {
        f"{field}_at": F.expr(f"int(array_position(names, '{header}')) - 1")
        for field, header in CSV_HEADERS.items()
    }
    defect_sql = f"""CASE WHEN lines IS NULL THEN 'unreadable' WHEN header IS NULL THEN 'empty'
        WHEN least({", ".join(field_indexes)}) < 0 THEN 'missing_column' END"""
    return (
        files.filter(file_name("path").isin(*KEY_FILE_NAMES))
        .select("path", "modified_at", project_once(lines=F.split(text, "\n")))
        .withColumn("header", F.expr("get(array_remove(lines, ''), 0)"))
        .withColumn("names", header_names)
        .select(
            "*",
            project_once(
                academic_year=F.coalesce(parent_folder("path"), F.lit("")),
                header_no=F.expr("array_position(lines, header)"),
                **field_indexes,
            ),
        )
        .withColumn("defect", F.expr(defect_sql))
    )


def parse_key_lines(files: DataFrame) -> DataFrame:
    """Parse key files into one row per data line, with a rejection ``reason`` for invalid lines.

    An invalid file produces a single row with line_no 0.
    """
    lines = (
        _parse_key_files(files)
        .selectExpr(
            "*", "posexplode_outer(if(defect IS NULL, lines, NULL)) AS (place, line)"
        )
        .filter("place IS NULL OR (place >= header_no AND line != '')")
        .withColumn("fields", split_fields(F.col("line")))
    )
    values = {
        field: unquote_field(F.expr(f"coalesce(get(fields, {field}_at), '')"))
        for field in CSV_HEADERS
    }
    values["number"] = F.regexp_extract(values["number"], r"\A[0-9]++\z", 0).try_cast(
        "int"
    )
    return lines.select("*", project_once(**values)).selectExpr(
        "academic_year",
        "code",
        "number AS question_number",
        "nullif(answer, '') AS correct_answer",
        "path",
        "modified_at",
        "coalesce(place + 1, 0) AS line_no",
        "line",
        """CASE WHEN defect IS NOT NULL THEN defect WHEN code = '' THEN 'no_code'
            WHEN number IS NULL THEN 'bad_number' END AS reason""",
    )


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid key lines, including duplicates."""
    return lines.filter("reason IS NULL").drop("line", "reason")


def filter_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rejected files and lines with their rejection reasons."""
    return lines.filter("reason IS NOT NULL").select(
        "path", "line_no", "reason", "line"
    )


def get_latest_answer_keys(keys: DataFrame) -> DataFrame:
    """Return the highest-precedence line per year, code and number, even if its answer is blank."""
    return last_per_group(keys, ANSWER_KEY, precedence_order())


def read_answer_keys(files: DataFrame) -> DataFrame:
    """Parse, validate and deduplicate the answer keys in a set of key files."""
    return get_latest_answer_keys(filter_valid_lines(parse_key_lines(files)))


def attach_answer_keys(questions: DataFrame, keys: DataFrame) -> DataFrame:
    """Left join correct_answer on year, code and number; unmatched questions get null."""
    answers = force_shuffle_join(keys.select(*ANSWER_KEY, "correct_answer"))
    return join_aggregate(questions, answers, ANSWER_KEY, "left")


def find_key_conflicts(keys: DataFrame) -> DataFrame:
    """Return questions whose valid key lines disagree, with the answer that takes precedence."""
    conflicts = checkpoint(
        keys.filter("correct_answer IS NOT NULL")
        .groupBy(*ANSWER_KEY)
        .agg(
            F.expr(
                "min(xxhash64(correct_answer)) < max(xxhash64(correct_answer)) AS differ"
            )
        )
        .filter("differ")
    )
    lines = keys.join(
        broadcast_if_small(conflicts, conflicts.count()), ANSWER_KEY, "left_semi"
    )
    per_file = lines.groupBy(*ANSWER_KEY, "path").agg(
        F.count("*").alias("lines"),
        F.collect_set("correct_answer").alias("answers"),
        F.max(F.struct(*precedence_order(), "correct_answer")).alias("last_line"),
    )
    return (
        per_file.selectExpr("*", "posexplode_outer(answers) AS (place, answer)")
        .withColumn("counts", F.expr("coalesce(place, 0) = 0"))
        .groupBy(*ANSWER_KEY)
        .agg(
            F.expr("sum(lines) FILTER (WHERE counts) AS key_lines"),
            F.expr("count_if(counts) AS files"),
            F.expr("sort_array(collect_set(answer)) AS answers"),
            F.expr("max(last_line).correct_answer AS chosen"),
        )
        .filter("size(answers) > 1")
        .withColumn("answers", F.array_join("answers", "|"))
    )


def compute_key_coverage(documents: DataFrame, keys: DataFrame) -> DataFrame:
    """Count matched questions, questions without a key and unused keys per paper folder."""
    document_numbers = (
        with_path_keys(filter_readable(documents))
        .select(
            *PAPER_KEY, F.explode(markup.extract_marker_digits("text")).alias("digits")
        )
        .selectExpr(
            *PAPER_KEY, "try_cast(digits AS int) AS question_number", "true AS is_asked"
        )
        .dropna()
    )
    key_numbers = keys.filter("correct_answer IS NOT NULL").selectExpr(
        *ANSWER_KEY, "false AS is_asked"
    )
    return (
        union_all(document_numbers, key_numbers)
        .groupBy(*ANSWER_KEY)
        .agg(
            F.expr("bool_or(is_asked) AS asked"),
            F.expr("bool_or(NOT is_asked) AS keyed"),
        )
        .groupBy(*PAPER_KEY)
        .agg(
            F.expr("count_if(asked AND keyed) AS matched"),
            F.expr("count_if(NOT keyed) AS without_key"),
            F.expr("count_if(NOT asked) AS unused_keys"),
        )
    )

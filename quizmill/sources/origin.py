"""Initialize a bank's papers and questions tables from the same existing bank, or both empty.

Questions reference their paper by id, so the two tables must stay consistent. A small origin record
is written before either table. Any job that opens the bank later, whatever its input folder, uses
that record to resume an interrupted initialization.
"""

import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quizmill.operators.integrity import check_references
from quizmill.schemas import DATASETS, PAPER_KEY
from quizmill.sources.folders import Folder
from quizmill.sources.lookups import is_large
from quizmill.sources.scratch import run_concurrently, create_small_df
from quizmill.sources.tables import TEXT_CODEC, Table

BANK_TABLES = ("exam_papers", "questions")

_RECORD = "_origin.json"
_COPIED = "_origin.copied"

# Generated ids never reach this value, so dangling references at or above it need not be reserved.
_ID_UPPER_BOUND = 2**62


@dataclass(frozen=True)
class Origin:
    """The ``folder`` a bank is initialized from, if any, and whether its rows are ``copied``.

    ``sizes`` holds the file count and byte size of each of its Parquet tables at that time.
    """

    folder: str | None = None
    copied: bool = False
    sizes: dict[str, list[int]] = field(default_factory=dict)

    def __str__(self) -> str:
        return f"this bank started from {self.folder or 'empty tables'}"

    @classmethod
    def at(cls, folder: Folder, copied: bool = False) -> "Origin":
        """Build an origin from a folder's Parquet tables or, if ``copied``, also its bank tables.

        Return an empty origin if there are none.
        """
        existing_tables = (
            name for name in BANK_TABLES if folder.has(f"{name}.parquet")
        )
        sizes = {name: folder.size_of(f"{name}.parquet") for name in existing_tables}
        has_tables = sizes or (copied and has_origin(folder))
        return cls(folder.absolute(), copied, sizes) if has_tables else cls()

    def path_of(self, name: str) -> str | None:
        """Return the table's path, or None if the origin does not have it as Parquet."""
        return f"{self.folder}/{name}.parquet" if name in self.sizes else None

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table's current contents, or an empty DataFrame if the origin lacks it."""
        if path := self.path_of(name):
            return spark.read.schema(DATASETS[name]).parquet(path)
        table = Table(spark, f"{self.folder}/{name}")
        return (
            table.read()
            if table.exists()
            else create_small_df(spark, [], DATASETS[name])
        )


def has_origin(bank: Folder) -> bool:
    """Return whether the bank in this folder has a recorded origin."""
    return bank.has(_RECORD)


class BankTables:
    """The papers and questions in ``bank``. A new bank keeps the ``offered`` origin permanently."""

    def __init__(self, bank: Folder, offered: Origin):
        self._bank, self._spark = bank, bank.spark
        self.origin = Origin(**bank.remember(_RECORD, lambda: asdict(offered)))
        if offered.folder not in (None, self.origin.folder):
            message = "the papers and questions in %s are ignored: %s"
            logging.getLogger(__name__).warning(message, offered.folder, self.origin)
        self.papers = self._open("exam_papers")
        self.questions = self._open("questions", shelve_by="paper_id", codec=TEXT_CODEC)
        if self.origin.copied:
            bank.remember(_COPIED, self.copy_origin)

    def copy_origin(self) -> None:
        """Append the origin's papers, then its questions, skipping existing and deleted rows.

        Questions whose paper is not in the bank with the same id, year and code are written to
        ``orphan_questions``, so a question is never linked to the wrong paper.
        """
        papers_df = self.origin.read(self._spark, "exam_papers")
        new_papers_df = _filter_new_rows(papers_df, self.papers).join(
            self.papers.read(), PAPER_KEY, "left_anti"
        )
        self.papers.append(new_papers_df)
        key_columns = ["id", *PAPER_KEY]
        matched_papers_df = papers_df.select(key_columns).intersect(
            self.papers.read().select(key_columns)
        )
        questions_df = _filter_new_rows(
            self.origin.read(self._spark, "questions"), self.questions
        )
        checked_df = check_references(questions_df, matched_papers_df)
        n_rows = questions_df.count() if is_large(questions_df) else 0
        orphans_table = Table(self._spark, self._bank / "orphan_questions")
        run_concurrently(
            self._spark,
            lambda: self.questions.append(
                checked_df.filter("NOT orphan"), n_rows=n_rows
            ),
            lambda: orphans_table.replace(checked_df.filter("orphan").drop("orphan")),
        )

    def last_paper_id(self) -> Column:
        """Return the high-water mark for assigning new paper ids.

        The origin's questions may reference missing papers. Those ids are reserved so that a new
        paper does not inherit their questions.
        """
        max_reserved_id = self._highest_in_origin("questions", "paper_id")
        return F.greatest(self.papers.highest("id").scalar(), F.lit(max_reserved_id))

    def last_question_id(self) -> Column:
        """Return the high-water mark for assigning new question ids.

        The origin's call log may reference deleted questions. Those ids are reserved so that a new
        question does not inherit their replies.
        """
        max_reserved_id = self._highest_in_origin("model_calls", "question_id")
        return F.greatest(self.questions.highest("id").scalar(), F.lit(max_reserved_id))

    def _highest_in_origin(self, name: str, column: str) -> int:
        """Return the highest id referenced by an origin dataset, computed once and then cached."""

        def compute_max_id() -> int:
            folder = Folder(self._spark, self.origin.folder)
            filename = f"{name}.parquet"
            if not folder.has(filename):
                return 0
            df = self._spark.read.schema(DATASETS[name]).parquet(folder / filename)
            return (
                df.filter(F.col(column) < _ID_UPPER_BOUND).agg(F.max(column)).first()[0]
                or 0
            )

        return (
            self._bank.remember(f"_origin.{column}", compute_max_id)
            if self.origin.folder
            else 0
        )

    def _open(
        self, name: str, shelve_by: str | None = None, codec: str | None = None
    ) -> Table:
        base_path = None if self.origin.copied else self.origin.path_of(name)
        table = Table(
            self._spark, self._bank / name, ["id"], shelve_by=shelve_by, codec=codec
        )
        table.create(DATASETS[name], base_path)
        if base_path and not self._is_unchanged(name) and table.reads_base():
            raise RuntimeError(
                f"{base_path} has changed or gone, but the bank still reads it in place"
            )
        return table

    def _is_unchanged(self, name: str) -> bool:
        folder = Folder(self._spark, self.origin.folder)
        filename = f"{name}.parquet"
        return (
            folder.has(filename) and folder.size_of(filename) == self.origin.sizes[name]
        )


def _filter_new_rows(df: DataFrame, table: Table) -> DataFrame:
    """Drop rows whose id exists in or was deleted from the table. An initial load skips the join."""
    if table.is_new():
        return df
    return df.join(table.read().select("id").union(table.deleted()), "id", "left_anti")

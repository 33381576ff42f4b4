"""Access to a job's input datasets and output tables."""

import hashlib
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from quizmill.schemas import ANSWER_KEY, DATASETS, FIGURE_KEY, FIGURES, BANK_MODEL_CALLS
from quizmill.sources import file_source, trees
from quizmill.sources.folders import Folder
from quizmill.sources.following import FileTreeTracker
from quizmill.sources.lookups import estimate_size_bytes, anti_join_keys
from quizmill.sources.origin import BANK_TABLES, BankTables, Origin, has_origin
from quizmill.sources.revisions import RevisionHistory
from quizmill.sources.scratch import checkpoint, new_scratch_path
from quizmill.sources.tables import TEXT_CODEC, Table
from quizmill.vocabulary import MAX_UPLOAD_BYTES

_TREE_READERS = {
    "source_files": partial(trees.read_binary, max_bytes=MAX_UPLOAD_BYTES),
    "exam_documents": trees.read_documents,
    "answer_key_files": trees.read_key_files,
}
_TREE_STREAMS = {
    "exam_documents": (trees.DOCUMENT_NAME_PATTERN, trees.DOCUMENT_GLOB),
    "answer_key_files": (trees.KEY_FILE_NAME_PATTERN, trees.KEY_FILE_GLOB),
}

# Spark creates at most one scan task per 4 MiB, which takes many seconds to parse once decompressed.
_BYTES_PER_SCAN_TASK = 4 * 1024 * 1024
_BYTES_PER_REPARTITION_TASK = 16 * 1024
_MIN_REPARTITION_BYTES = 64 * 1024


class Workspace:
    """A read-only input folder and a bank folder that jobs write to.

    ``data_dir`` contains datasets as ``<name>.parquet``, or is a directory tree of exam files.
    ``bank_dir`` contains the bank's tables and all side outputs. If it is omitted, the job is a
    trial run against a fresh bank in the shared checkpoint folder.

    By default, a new bank references the papers and questions in ``data_dir`` in place. With
    ``take_over`` it copies them from that folder instead, and with ``start_empty`` it starts with
    none. The first job to use either table fixes this choice permanently for both.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        bank_dir: str | None = None,
        take_over: str | None = None,
        start_empty: bool = False,
    ):
        self.spark = spark
        self.data = Folder(spark, data_dir)
        self.offered_bank = Folder(spark, take_over) if take_over else self.data
        self.is_trial = not bank_dir
        self._bank_dir = bank_dir
        self._copies = bool(take_over)
        self._starts_empty = start_empty

    @cached_property
    def bank(self) -> Folder:
        """The root folder for all outputs."""
        self._bank_dir = self._bank_dir or new_scratch_path(self.spark, "bank")
        return Folder(self.spark, self._bank_dir)

    def table(
        self,
        name: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        shelve_by: str | None = None,
        codec: str | None = None,
    ) -> Table:
        """Return an output table in the bank folder. The table is created on first write."""
        return Table(self.spark, self.bank / name, key, partition_by, shelve_by, codec)

    @cached_property
    def bank_tables(self) -> BankTables:
        """The bank's papers and questions tables, created together if they do not exist."""
        if self.data.has("model_calls.parquet"):
            self.revisions.watch_log(self.data.absolute())
        origin = (
            Origin()
            if self._starts_empty
            else Origin.at(self.offered_bank, self._copies)
        )
        return BankTables(self.bank, origin)

    def require_take_over(self) -> None:
        """Raise unless the bank was initialized from ``offered_bank`` and therefore shares its IDs."""
        if not (
            has_origin(self.bank) or Origin.at(self.offered_bank, copied=True).folder
        ):
            raise FileNotFoundError(
                f"{self.offered_bank.path} holds no papers or questions"
            )
        if (origin := self.bank_tables.origin).folder != self.offered_bank.absolute():
            raise ValueError(f"cannot take over {self.offered_bank.path}: {origin}")

    @property
    def papers(self) -> Table:
        """The bank's papers table."""
        return self.bank_tables.papers

    @property
    def questions(self) -> Table:
        """The bank's questions table."""
        return self.bank_tables.questions

    @cached_property
    def calls(self) -> Table:
        """The log of model calls and raw replies from this bank's jobs, created if it does not exist."""
        return self.table("model_calls", ["call_id"], codec=TEXT_CODEC).create(
            BANK_MODEL_CALLS
        )

    @cached_property
    def kept_keys(self) -> Table:
        """The table of answer keys from earlier deliveries, which may not exist."""
        return self.table("answer_keys", ANSWER_KEY)

    @cached_property
    def revisions(self) -> RevisionHistory:
        """The history that tracks which logged calls refer to superseded question wordings."""
        return RevisionHistory(self.bank)

    def read(self, name: str, for_parsing: bool = False) -> DataFrame:
        """Read a dataset from the bank, falling back to the input folder.

        Figures, model calls and the slice manifest are combined from both sources.
        """
        if name == "figures":
            return self.figures()
        if name in BANK_TABLES and self._has_own_tables():
            df = (self.papers if name == "exam_papers" else self.questions).read()
            return self._spread(df, estimate_size_bytes(df)) if for_parsing else df
        if name in ("model_calls", "slice_manifest"):
            return self.kept_and_delivered(name, for_parsing).select(
                *DATASETS[name].names
            )
        bank_df = self._kept(name)
        return self.delivered(name, for_parsing) if bank_df is None else bank_df

    def kept_and_delivered(self, name: str, for_parsing: bool = False) -> DataFrame:
        """Union a dataset from the bank and the input folder, keeping any extra bank columns."""
        bank_df = self._kept(name)
        if bank_df is not None and not self.data.has(f"{name}.parquet"):
            return bank_df
        input_df = self.delivered(name, for_parsing)
        return (
            input_df
            if bank_df is None
            else bank_df.unionByName(input_df, allowMissingColumns=True)
        )

    def current_calls(self, set_aside: bool = False) -> DataFrame:
        """Return model calls from the bank and input logs, excluding those for superseded wordings."""
        calls = self.kept_and_delivered("model_calls", for_parsing=True)
        return self.revisions.current(calls, set_aside)

    def figures(self, figure_keys: DataFrame | None = None) -> DataFrame:
        """Return the bank's figures plus any input figures whose key is not already in the bank.

        For a directory tree, only files whose year, code and name are in ``figure_keys`` are opened.
        """
        bank_df = self._kept("figures")
        is_tree = not self.data.has("figures.parquet")
        root = self.data.path
        input_df = (
            trees.list_figures(self.spark, root)
            if is_tree
            else self.delivered("figures")
        )
        if bank_df is not None:
            input_df = anti_join_keys(input_df, bank_df.select(*FIGURE_KEY))
        if is_tree:
            selected_df = (
                input_df
                if figure_keys is None
                else input_df.join(figure_keys, FIGURE_KEY, "left_semi")
            )
            input_df = trees.read_listed(checkpoint(selected_df), root).select(
                *FIGURES.names
            )
        return input_df if bank_df is None else input_df.unionByName(bank_df)

    def delivered(self, name: str, for_parsing: bool = False) -> DataFrame:
        """Read a dataset from the input folder with its declared schema.

        ``for_parsing`` repartitions a table whose files are too small to use all cores. Large
        tables are never repartitioned.
        """
        schema = DATASETS[name]
        filename = f"{name}.parquet"
        if self.is_tree(name):
            files = _TREE_READERS[name](self.spark, self.data.path).select(
                *schema.names
            )
            # Load jobs read the text several times, so checkpoint it to keep the reads consistent.
            return checkpoint(files) if "text" in schema.names else files
        if name in _TREE_READERS and not self.data.has(filename):
            return Table(self.spark, self.data / name).read().select(*schema.names)
        df = self.spark.read.schema(schema).parquet(self.data / filename)
        return self._spread(df, estimate_size_bytes(df)) if for_parsing else df

    def is_tree(self, name: str) -> bool:
        """Return whether a file-based dataset is provided as raw files rather than as a table."""
        is_table = (
            self.data.has(f"{name}.parquet")
            or Table(self.spark, self.data / name).exists()
        )
        return name in _TREE_READERS and not is_table

    def stream(
        self, name: str, files_per_batch: int | None = None, for_parsing: bool = False
    ) -> DataFrame:
        """Stream the Parquet files in the input folder's ``<name>.parquet``, oldest first."""
        schema = DATASETS[name]
        filename = f"{name}.parquet"
        stream_df = file_source.stream_parquet(
            self.data, filename, schema, files_per_batch
        )
        if for_parsing and self.data.has(filename):
            return self._spread(stream_df, estimate_size_bytes(self.delivered(name)))
        return stream_df

    def followed_tree(
        self, name: str, stream_name: str, files_per_batch: int | None = None
    ) -> FileTreeTracker | None:
        """Return a stream's tracker for the documents or answer key files in the input tree.

        Returns None if ``<name>.parquet`` existed when the stream first started.
        """
        source_id = hashlib.sha256(
            f"{self.data.absolute()}/{name}".encode()
        ).hexdigest()[:24]
        state_folder = Folder(
            self.spark, self.bank / f"streams/{stream_name}/tree-{source_id}"
        )
        # Persist the source type, because a stream must restart with the same sources.
        if state_folder.remember(
            "is_table.json", lambda: self.data.has(f"{name}.parquet")
        ):
            return None
        return FileTreeTracker(
            self.data, *_TREE_STREAMS[name], state_folder, files_per_batch
        )

    def _has_own_tables(self) -> bool:
        """Return whether papers and questions should be read from the bank's own tables.

        A non-trial bank's outputs reference IDs, so even a read initializes it from the source tables.
        """
        if self._bank_dir and has_origin(self.bank):
            return True
        return not self.is_trial and Origin.at(self.offered_bank).folder is not None

    def _kept(self, name: str) -> DataFrame | None:
        return (
            table.read()
            if self._bank_dir and (table := self.table(name)).exists()
            else None
        )

    def _spread(self, df: DataFrame, size_bytes: int) -> DataFrame:
        parallelism = self.spark.sparkContext.defaultParallelism
        if _MIN_REPARTITION_BYTES < size_bytes < parallelism * _BYTES_PER_SCAN_TASK / 2:
            return df.repartition(
                min(parallelism, size_bytes // _BYTES_PER_REPARTITION_TASK),
                df.columns[0],
            )
        return df

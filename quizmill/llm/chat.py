"""Prefix-target expansion of conversations into training examples. Native Spark functions only.

Each assistant turn produces one example: all preceding turns form the context, and the loss mask
covers only that reply.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quizmill.functions.binding import let
from quizmill.llm.frames import text_or_empty

# A conversation's examples are built in batches of this size, distributed across tasks.
EXAMPLES_PER_BATCH = 32

_ENTITY_PREFIX = "&#"


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format that renders a turn as ``opening``, role, line feed, text and ``closing``.

    Turn markers and ``reserved`` control strings inside roles and texts are escaped by replacing
    their first character with a numeric character reference, as in ``&#60;/s>``. Text that already
    looks like such a reference is escaped the same way, so escaping is always reversible.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>\n"
    target_role: str = "assistant"
    # Control strings of common tokenizers and chat formats.
    reserved: tuple[str, ...] = (
        "<|endoftext|>",
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
    )

    def __post_init__(self):
        for control in self._controls:
            if not control or control[0].isdigit() or set(control) & set("&#;"):
                raise ValueError(f"{control!r} could be confused with an escape")

    @property
    def _controls(self) -> tuple[str, ...]:
        return self.opening.strip(), self.closing.strip(), *self.reserved

    def _escapes(self, *extra_controls: str) -> dict[str, str]:
        """Map each leading character to a regex matching it at the start of a control string."""
        suffixes: dict[str, list[str]] = {}
        for control in (_ENTITY_PREFIX, *self._controls, *extra_controls):
            suffixes.setdefault(control[0], []).append(re.escape(control[1:]))
        return {
            char: f"{re.escape(char)}(?={'|'.join(alts)})"
            for char, alts in suffixes.items()
        }

    def escape(self, text: Column, *extra_controls: str) -> Column:
        """Escape the template's control strings and any ``extra_controls`` in the text."""
        for char, pattern in self._escapes(*extra_controls).items():
            text = F.regexp_replace(text, pattern, f"{_ENTITY_PREFIX}{ord(char)};")
        return text

    def unescape(self, text: Column) -> Column:
        """Undo :meth:`escape`."""
        for char in reversed(self._escapes("\n")):
            text = F.replace(text, F.lit(f"{_ENTITY_PREFIX}{ord(char)};"), F.lit(char))
        return text

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted example back into an array of its original (role, text) turns."""

        def parse_turn(formatted_turn: Column) -> Column:
            parts = F.split(
                F.substr(formatted_turn, F.lit(len(self.opening) + 1)), "\n", 2
            )
            return let(
                parts,
                lambda fields: F.struct(
                    self.unescape(fields[0]).alias("role"),
                    self.unescape(fields[1]).alias("text"),
                ),
            )

        turns = F.split(formatted, re.escape(self.closing))
        return F.transform(F.filter(turns, lambda turn: turn != ""), parse_turn)


def expand_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    keep_unanswered: bool = False,
) -> DataFrame:
    """Expand conversations into one training example per reply.

    ``turns_df`` has conv_id, turn, role and text. The result has conv_id, example, n_turns,
    is_last, text, loss_start, loss_length and dealt_out. Examples are numbered from 0. The loss
    mask covers ``loss_length`` code points of the text from the zero-based offset ``loss_start``:
    the escaped reply without its markers. With ``keep_unanswered``, a conversation that does not
    end with a reply gets a final example with all its turns and an empty mask, so no turn is lost.
    ``dealt_out`` flags conversations that were repartitioned because they have too many examples
    for one task.

    Rows are ordered by turn with nulls last, with ties broken by role and text; duplicate rows
    count as separate turns. Null roles and texts are treated as empty, and null ids form one
    conversation. Extra columns are ignored, and empty input gives empty output. Nothing is
    truncated: the last example holds the whole conversation, which must therefore fit in one row.
    """
    entries_df = turns_df.select(
        "conv_id",
        F.struct(
            F.col("turn").isNull().alias("unnumbered"),
            "turn",
            text_or_empty("role").alias("role"),
            text_or_empty().alias("text"),
        ).alias("entry"),
    )

    def format_turn(entry: Column) -> Column:
        return F.concat(
            F.lit(template.opening),
            template.escape(entry.role, "\n"),
            F.lit("\n"),
            template.escape(entry.text),
            F.lit(template.closing),
        )

    def is_example_end(position: Column) -> Column:
        is_reply = F.element_at("entries", position).role == template.target_role
        return is_reply | (F.lit(keep_unanswered) & (position == F.size("entries")))

    conversations_df = (
        entries_df.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("entry")).alias("entries"))
        .select(
            "conv_id",
            F.size("entries").alias("total"),
            F.transform("entries", format_turn).alias("written"),
            F.filter(F.sequence(F.lit(1), F.size("entries")), is_example_end).alias(
                "ends"
            ),
            (F.element_at("entries", -1).role == template.target_role).alias(
                "answered"
            ),
        )
    )
    header_length = F.length(F.substring_index("reply", "\n", 1)) + 1
    is_trainable = F.col("answered") | ~F.col("is_last")
    loss_length = F.when(
        is_trainable, F.length("reply") - header_length - len(template.closing)
    ).otherwise(0)
    examples_df = (
        _expand_prefixes(conversations_df)
        .withColumn("loss_length", loss_length.cast("long"))
        .withColumn(
            "loss_start",
            F.length("text") - len(template.closing) - F.col("loss_length"),
        )
    )
    return examples_df.select(
        "conv_id",
        "example",
        "n_turns",
        "is_last",
        "text",
        "loss_start",
        "loss_length",
        "dealt_out",
    )


def _expand_prefixes(conversations_df: DataFrame) -> DataFrame:
    """Return one row per example, with its ``text`` and its last turn as ``reply``.

    Output size is quadratic in conversation length, so long conversations are split into batches
    and repartitioned before they are expanded.
    """
    batch_size = EXAMPLES_PER_BATCH
    batch_end_expr = (
        f"coalesce(get(ends, first_example + {batch_size - 1}), size(written))"
    )
    n_partitions = int(
        conversations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    short_df = conversations_df.filter(f"size(ends) <= {batch_size}").withColumn(
        "first_example", F.lit(0)
    )
    batches_df = (
        conversations_df.filter(f"size(ends) > {batch_size}")
        .selectExpr(
            "*", f"explode(sequence(0, size(ends) - 1, {batch_size})) AS first_example"
        )
        .selectExpr(
            "conv_id",
            "answered",
            "total",
            "first_example",
            f"slice(ends, first_example + 1, {batch_size}) AS ends",
            f"slice(written, 1, {batch_end_expr}) AS written",
        )
        .repartition(n_partitions, "conv_id", "first_example")
    )
    return (
        short_df.withColumn("dealt_out", F.lit(False))
        .unionByName(batches_df.withColumn("dealt_out", F.lit(True)))
        .selectExpr("*", "posexplode(ends) AS (place, n_turns)")
        .selectExpr(
            "conv_id",
            "answered",
            "dealt_out",
            "first_example + place AS example",
            "CAST(n_turns AS long) AS n_turns",
            "n_turns = total AS is_last",
            "array_join(slice(written, 1, n_turns), '') AS text",
            "element_at(written, n_turns) AS reply",
        )
    )


def extract_trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return template.unescape(F.substr("text", F.col("loss_start") + 1, "loss_length"))


def audit_examples(
    examples_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted examples and compute per-conversation digests to compare with the source.

    ``turns_sha256`` hashes the role, line feed, text and line feed of each of the ``n_turns`` turns
    in the example that holds the whole conversation; both are null if there is no such example.
    ``loss_sha256`` hashes the ``loss_chars`` code points covered by all loss masks in order, and
    ``formatted_chars`` is the total length of all examples.
    """
    # Aggregate separately so that conversations that stayed in one partition avoid a shuffle.
    colocated_df = examples_df.filter("NOT dealt_out")
    repartitioned_df = examples_df.filter("dealt_out")
    return _compute_digests(colocated_df, template).union(
        _compute_digests(repartitioned_df, template)
    )


def _compute_digests(examples_df: DataFrame, template: ChatTemplate) -> DataFrame:
    def hash_turns(turns: Column) -> Column:
        lines = F.transform(
            turns, lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
        )
        return F.struct(
            F.size(turns).cast("long").alias("n_turns"),
            F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        )

    turns_digest = F.when(
        F.col("is_last"), let(template.parse(F.col("text")), hash_turns)
    )
    target = F.struct("example", extract_trainable_text(template).alias("text"))
    parsed_df = examples_df.select(
        "conv_id",
        turns_digest.alias("whole"),
        target.alias("target"),
        F.length("text").alias("chars"),
    )
    conversations_df = parsed_df.groupBy("conv_id").agg(
        F.max("whole").alias("whole"),
        F.array_join(F.sort_array(F.collect_list("target")).text, "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    return conversations_df.select(
        "conv_id",
        "whole.*",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )

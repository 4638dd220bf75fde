"""Formats the best paths of reply trees as training conversations, using only built-in DataFrame functions.

Each turn is serialised as ``<|im_start|>``, its role, a newline, its text, ``<|im_end|>`` and a newline. To prevent
special token injection, every ``<|`` in a text is escaped with a backslash between the two characters. If backslashes
already separate them, one more is added, which makes the escaping reversible. Roles are percent-encoded.
"""

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from starmart.llm.reply_trees import BRANCH_COLUMNS, select_best_paths

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def format_conversations(
    messages: DataFrame, paths_per_tree: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Return one row per ``select_best_paths`` path, with its columns, ``n_turns``, ``formatted`` and ``loss_spans``.

    The spans form the loss mask: the ``start`` and ``end`` of each ``trained_role`` text, as zero-based code point
    offsets into ``formatted``. Null roles and texts are treated as empty, and texts are never truncated. Each path
    must fit in a single row.
    """
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    turn = concat(lit(TURN_START), url_encode(role), lit("\n"), "body", lit(TURN_END))
    turns = (
        select_best_paths(messages, paths_per_tree)
        .withColumn("body", escape(text))
        .withColumn("turn", turn)
    )
    running_window = (
        Window.partitionBy("tree_id", "leaf_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = turns.withColumn(
        "end", F.sum(length("turn")).over(running_window) - len(TURN_END)
    )
    span = when(
        role == trained_role,
        struct((col("end") - length("body")).alias("start"), "end"),
    )
    return turns.groupBy("tree_id", *BRANCH_COLUMNS).agg(
        count("*").alias("n_turns"),
        array_join(
            sort_array(collect_list(struct("position", "turn")))["turn"], ""
        ).alias("formatted"),
        sort_array(collect_list(span)).alias("loss_spans"),
    )


def escape(text: Column) -> Column:
    """Escape the text so that it contains no ``<|``."""
    return regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by ``escape``."""
    return regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def parse_turns(formatted: Column) -> Column:
    """Parse a formatted conversation into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(turn, "\n", 2)
        return struct(
            url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return transform(regexp_extract_all(formatted, lit(pattern)), parse_turn)


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped texts covered by the loss mask, in order."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substring(formatted, span.start + 1, span.end - span.start)
        ),
    )

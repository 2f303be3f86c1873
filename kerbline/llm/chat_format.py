r"""Format conversations as training text with a loss mask, and parse that text back into turns.

A turn is serialized as ``### <role>:\n<text></turn>\n``. Delimiters inside roles and texts are escaped, so a message
cannot close its own turn or inject another, and the original can be restored exactly.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    decode,
    encode,
    length,
    lit,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from kerbline.functions.columns import ColumnOrName, as_column
from kerbline.llm.reply_trees import (
    select_best_paths,
    message_links,
    turn_links,
    with_texts,
)
from kerbline.llm.text import let

TURN_START, ROLE_END, TURN_END = "### ", ":\n", "</turn>\n"

# Escape backslashes first, so that every backslash in the output starts an escape sequence.
_TEXT_ESCAPES = {"\\": r"\b", "###": r"\s", "</turn>": r"\e"}
_ROLE_ESCAPES = {**_TEXT_ESCAPES, "\n": r"\n"}

_FIXED_WIDTH, _BYTES_PER_CHAR = "UTF-32", 4


def _escape(value: ColumnOrName, escapes: Mapping[str, str]) -> Column:
    escaped = as_column(value)
    for literal, escape_sequence in escapes.items():
        escaped = replace(escaped, lit(literal), lit(escape_sequence))
    return escaped


def _unescape(value: Column, escapes: Mapping[str, str]) -> Column:
    for literal, escape_sequence in reversed(escapes.items()):
        value = replace(value, lit(escape_sequence), lit(literal))
    return value


def format_reply_trees(
    messages: DataFrame, num_branches: int = 1, trained_role: str = "assistant"
) -> DataFrame:
    """Return ``(tree_id, branch, branch_score, formatted, loss_spans)`` for each tree's top ``num_branches`` paths.

    ``loss_spans`` is the loss mask: the zero-based ``start`` and the ``length``, in code points, of each
    ``trained_role`` text within ``formatted``. Null roles and texts become empty strings, and nothing is truncated.
    See ``select_best_paths`` for how ties, duplicate rows and malformed trees are handled. Trees can be any size, but
    each formatted path is a single string and must fit in one task's memory.
    """
    return _format_paths(
        with_texts(select_best_paths(message_links(messages), num_branches), messages),
        trained_role,
    )


def format_conversations(
    turns: DataFrame, trained_role: str = "assistant"
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, formatted, loss_spans)``.

    Each conversation is treated as a single-branch tree. Every row, including duplicates, becomes a turn, in the
    order defined by ``turn_links``.
    """
    messages = turns.select(col("conv_id").alias("tree_id"), "turn", "role", "text")
    formatted = _format_paths(
        with_texts(select_best_paths(turn_links(messages)), messages), trained_role
    )
    return formatted.select(col("tree_id").alias("conv_id"), "formatted", "loss_spans")


def _format_paths(paths: DataFrame, trained_role: str) -> DataFrame:
    keys = ["tree_id", "branch", "branch_score"]
    header = concat(lit(TURN_START), _escape("role", _ROLE_ESCAPES), lit(ROLE_END))
    turns = paths.withColumns(
        {"header": header, "body": _escape("text", _TEXT_ESCAPES)}
    )
    turn_length = length("header") + length("body") + len(TURN_END)
    body_end = F.sum(turn_length).over(
        Window.partitionBy("tree_id", "branch").orderBy("turn")
    ) - len(TURN_END)
    span = struct(
        (body_end - length("body")).cast("int").alias("start"),
        length("body").alias("length"),
    )
    formatted_turn = struct(
        "turn",
        concat("header", "body", lit(TURN_END)).alias("text"),
        when(col("role") == trained_role, span).alias("span"),
    )
    return (
        turns.select(*keys, formatted_turn.alias("written"))
        .groupBy(*keys)
        .agg(sort_array(collect_list("written")).alias("turns"))
        .select(
            *keys,
            array_join("turns.text", "").alias("formatted"),
            array_compact("turns.span").alias("loss_spans")
        )
    )


def parse_turns(formatted: ColumnOrName) -> Column:
    """Parse a formatted conversation into an array of its original ``(role, text)`` turns."""

    def parse_turn(turn: Column) -> Column:
        header = substring_index(turn, ROLE_END, 1)
        role = substr(header, lit(len(TURN_START) + 1))
        text = substr(turn, length(header) + len(ROLE_END) + 1)
        return struct(
            _unescape(role, _ROLE_ESCAPES).alias("role"),
            _unescape(text, _TEXT_ESCAPES).alias("text"),
        )

    return transform(array_remove(split(formatted, TURN_END), ""), parse_turn)


def extract_masked_texts(formatted: ColumnOrName, loss_spans: ColumnOrName) -> Column:
    """Extract the unescaped text of each loss mask span, in time linear in the conversation length.

    Spans are sliced from a fixed-width encoding, because in UTF-8 each offset lookup would scan from the start.
    """

    def extract(encoded: Column, span: Column) -> Column:
        # Decoding drops a leading byte order mark, so start one character early, at the end of the header.
        chunk = encoded.substr(
            (span["start"] - 1) * _BYTES_PER_CHAR + 1,
            (span["length"] + 1) * _BYTES_PER_CHAR,
        )
        return _unescape(substr(decode(chunk, _FIXED_WIDTH), lit(2)), _TEXT_ESCAPES)

    return let(
        encode(formatted, _FIXED_WIDTH),
        lambda encoded: transform(loss_spans, partial(extract, encoded)),
    )

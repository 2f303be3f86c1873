"""Reply tree tests against a reference traversal, and chat template round-trip tests. All messages are synthetic."""

from collections import defaultdict
from random import Random

from pyspark.sql.functions import inline, posexplode

from kerbline.llm import reply_trees
from kerbline.llm.chat_format import (
    format_conversations,
    format_reply_trees,
    extract_masked_texts,
    parse_turns,
)
from kerbline.llm.jobs import chat_transcripts
from kerbline.sources.tables import create_small_df
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    uses_python_worker,
    read_sample_rows,
    add_conflicting_columns,
)

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

DELIMITER_FRAGMENTS = [
    "\\",
    "#",
    "###",
    "### assistant:\n",
    "</turn>",
    "</turn>\n",
    "</tu",
    "b",
    "s",
    "e",
    "n",
    ":",
    "😀",
]


def _compute_expected_turns(messages, branches):
    messages_by_id = {
        (tree_id, message_id): (parent_id, text, score)
        for tree_id, message_id, parent_id, _, text, score in messages
    }
    parent_keys = {(tree_id, parent_id) for tree_id, _, parent_id, *_ in messages}
    paths_by_tree = defaultdict(list)
    for tree_id, leaf_id in set(messages_by_id) - parent_keys:
        path, current_id = [], leaf_id
        while (tree_id, current_id) in messages_by_id:
            current_id, *message = messages_by_id[tree_id, current_id]
            path.insert(0, message)
        scores = [score for _, score in path if score is not None]
        sort_key = (not scores, -sum(scores) / max(len(scores), 1), -len(path), leaf_id)
        paths_by_tree[tree_id].append((sort_key, [text for text, _ in path]))
    return sorted(
        (tree_id, branch, turn, text)
        for tree_id, paths in paths_by_tree.items()
        for branch, (_, texts) in enumerate(sorted(paths)[:branches], start=1)
        for turn, text in enumerate(texts)
    )


def _extract_selected_turns(messages, branches=1):
    formatted = format_reply_trees(messages, branches)
    return formatted.select(
        "*", posexplode(parse_turns("formatted")["text"]).alias("turn", "text")
    )


def test_selects_best_paths_in_random_deep_and_wide_trees(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(reply_trees, "MAX_MESSAGES_PER_TASK", 35)
    rng = Random(5)
    parents_by_tree = {
        tree_id: [None, *(rng.randrange(n) for n in range(1, 30))]
        for tree_id in range(20)
    }
    parents_by_tree |= {20: [None, *range(36)], 21: [None, *[0] * 400], 22: [None]}
    messages = [
        (
            tree_id,
            message_id,
            parent_id,
            "user",
            f"{tree_id}/{message_id}",
            rng.choice([None, 0.0, 1.0, 2.0]),
        )
        for tree_id, parent_ids in parents_by_tree.items()
        for message_id, parent_id in enumerate(parent_ids)
    ]
    result_df = _extract_selected_turns(
        add_conflicting_columns(
            create_small_df(spark, messages, MESSAGES_SCHEMA), "node", "turn", "length"
        ),
        branches=3,
    )
    assert collect_sorted_rows(
        result_df.select("tree_id", "branch", "turn", "text")
    ) == _compute_expected_turns(messages, 3)


def test_handles_orphans_duplicates_cycles_and_nulls(spark):
    messages = [
        *[
            (1, 1, 99, "user", "orphan", None),
            (1, 2, 1, "assistant", "reply", float("nan")),
        ]
        * 2,
        (2, 1, 2, "user", "cycle", 9.0),
        (2, 2, 1, "user", "cycle", 9.0),
        (2, 3, 2, "user", "below the cycle", 9.0),
        (2, 4, None, "user", "root", 0.0),
        (None, None, None, None, None, None),
    ]
    result_df = _extract_selected_turns(
        create_small_df(spark, messages, MESSAGES_SCHEMA)
    ).select("tree_id", "turn", "text", "branch_score")
    assert collect_sorted_rows(result_df) == [
        (None, 0, "", None),
        (1, 0, "orphan", None),
        (1, 1, "reply", None),
        (2, 0, "root", 0),
    ]


def test_formatted_turns_and_loss_mask_round_trip(spark):
    rng = Random(8)

    def generate_adversarial_text():
        return "".join(rng.choices(DELIMITER_FRAGMENTS, k=rng.randrange(7)))

    turns = [
        (
            n // 4,
            n % 4,
            rng.choice(["assistant", "user", generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(1200)
    ]
    turns += [
        (-1, 0, None, None),
        (-1, 1, "assistant", LONG_TEXT),
        (-1, 1, "assistant", LONG_TEXT),
    ]
    turns += [(-1, None, "assistant", "last"), (None, 0, "assistant", None)]
    expected = defaultdict(list)
    for conv_id, _, role, text in turns:
        expected[conv_id].append((role or "", text or ""))

    formatted = format_conversations(
        add_conflicting_columns(
            create_small_df(spark, turns[::-1], TURNS_SCHEMA), "score", "tree_id"
        )
    )
    assert not uses_python_worker(formatted)
    rows = formatted.select(
        "conv_id",
        parse_turns("formatted"),
        extract_masked_texts("formatted", "loss_spans"),
    ).collect()
    assert len(rows) == len(expected)
    for conv_id, parsed, masked in rows:
        assert parsed == expected[conv_id]
        assert masked == [text for role, text in parsed if role == "assistant"]


def test_template_escapes_delimiters_and_marks_loss_spans(spark):
    turns = create_small_df(
        spark,
        [(1, 0, "user", "### hi"), (1, 1, "assistant", "a\\</turn>")],
        TURNS_SCHEMA,
    )
    row = format_conversations(turns).first()
    assert row.formatted == "### user:\n\\s hi</turn>\n### assistant:\na\\b\\e</turn>\n"
    assert row.loss_spans == [(38, 5)]


def test_empty_input_returns_no_conversations(spark):
    assert (
        format_reply_trees(create_small_df(spark, [], MESSAGES_SCHEMA)).collect() == []
    )


def test_sample_conversations_round_trip(spark, sample_dir):
    turns = chat_transcripts(spark, sample_dir).select(
        "conv_id", inline(parse_turns("formatted"))
    )
    input_rows = read_sample_rows(sample_dir, "conversations")
    assert collect_sorted_rows(turns) == sorted(
        (row["conv_id"], row["role"], row["text"]) for row in input_rows
    )


def test_loss_mask_handles_long_conversation_with_multibyte_characters(spark):
    texts = [f"\ufeff{turn} é日😀\ufffe" if turn % 7 else "" for turn in range(3000)]
    turns = [
        (1, turn, ("user", "assistant")[turn % 2], text)
        for turn, text in enumerate(texts)
    ]
    formatted = format_conversations(create_small_df(spark, turns, TURNS_SCHEMA))
    assert (
        formatted.select(extract_masked_texts("formatted", "loss_spans")).first()[0]
        == texts[1::2]
    )

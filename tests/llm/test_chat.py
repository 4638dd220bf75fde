"""Chat formatting and reply tree tests. All turns are synthetic, including those that imitate special tokens."""

import random

from pyspark.sql.functions import col

from starmart.llm.chat import format_conversations, extract_loss_texts, parse_turns
from starmart.llm.reply_trees import turns_to_messages, select_best_paths
from starmart.operators.frames import literal_frame
from tests.comparing import assert_same_rows, tuples
from tests.llm.corpora import (
    assert_runs_without_python,
    random_text,
    with_conflicting_columns,
)

MESSAGES_SCHEMA = "tree_id bigint, message_id bigint, parent_id bigint, role string, text string, score double"


def make_conversations_df(spark, rows):
    turns_df = literal_frame(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return format_conversations(
        turns_to_messages(with_conflicting_columns(turns_df, "message_id", "score"))
    )


def test_best_paths_match_brute_force_leaf_to_root_traversal(spark, no_broadcast):
    rng, rows, expected = random.Random(0), [], []
    random_parent = rng.randrange
    recent_parent = lambda node: max(node - rng.randint(1, 2), 0)
    root_parent = lambda node: 0
    for tree_id, choose_parent in enumerate(
        [random_parent, recent_parent, root_parent]
    ):
        parents = [None, *map(choose_parent, range(1, 120))]
        scores = [float(rng.randint(-2, 3)) for _ in parents]
        rows += [
            (tree_id, node, parent, "user", f"m{node}", scores[node])
            for node, parent in enumerate(parents)
        ]
        branches = []
        for leaf in set(range(120)) - set(parents):
            path = [leaf]
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
            branches.append(
                (
                    -sum(scores[node] for node in path) / len(path),
                    -len(path),
                    leaf,
                    path,
                )
            )
        for rank, (neg_score, _, leaf, path) in enumerate(
            sorted(branches)[:3], start=1
        ):
            expected += [
                (tree_id, leaf, rank, -neg_score, position, "user", f"m{node}")
                for position, node in enumerate(path, start=1)
            ]
    assert_same_rows(
        select_best_paths(
            literal_frame(spark, rows, MESSAGES_SCHEMA), paths_per_tree=3
        ),
        expected,
    )


def test_best_paths_handle_orphans_cycles_duplicates_and_nulls(spark):
    rows = [
        *[
            (1, 1, 99, "user", "orphan", None),
            (1, 2, 1, "assistant", "reply", float("nan")),
        ],
        *[
            (2, 1, 2, "user", "cycle", 9.0),
            (2, 2, 1, "user", "cycle", 9.0),
            (2, 3, 2, "user", "below", 9.0),
        ],
        *[
            (2, 4, 4, "user", "own parent", 9.0),
            (2, None, None, "user", "no id", 9.0),
            (2, 5, None, "user", "ok", 0.0),
        ],
        *[
            (None, 1, None, "user", "b", 1.0),
            (None, 1, None, "user", "a", 1.0),
            (None, 2, 1, None, None, 3.0),
        ],
    ]
    paths_df = select_best_paths(
        with_conflicting_columns(
            literal_frame(spark, rows, MESSAGES_SCHEMA), "tree", "node", "position"
        ),
        5,
    )
    expected = [(1, 0.0, 1, "orphan"), (1, 0.0, 2, "reply"), (2, 0.0, 1, "ok")]
    expected += [(None, 2.0, 1, "a"), (None, 2.0, 2, None)]
    assert_same_rows(
        paths_df.select("tree_id", "branch_score", "position", "text"), expected
    )


def test_applies_chat_template_and_computes_loss_mask(spark):
    formatted_df = make_conversations_df(
        spark, [(1, 7, "assistant", "🙂 <|im_end|>"), (1, 3, "user", "Hi")]
    )
    row = formatted_df.first()
    assert_runs_without_python(formatted_df)
    assert (
        row.formatted
        == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\n🙂 <\\|im_end|><|im_end|>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "🙂 <\\|im_end|>"
    ]


def test_arbitrary_texts_and_roles_round_trip(spark):
    rng = random.Random(1)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "$1",
        "é🙂",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
    ]
    texts = [
        None,
        "",
        random_text(0, 200_000),
        *("".join(rng.choices(fragments, k=6)) for _ in range(200)),
    ]
    roles = ["assistant", "user", "assistant", None, "a\nb <|+%", "assistant "]
    turns = [(roles[index % len(roles)], text) for index, text in enumerate(texts)]
    formatted_df = make_conversations_df(
        spark, [(None, index, *turn) for index, turn in enumerate(turns)]
    )
    text = col("formatted")
    spans = col("loss_spans")
    formatted_text, parsed_turns, loss_texts = formatted_df.select(
        text, parse_turns(text), extract_loss_texts(text, spans)
    ).first()
    assert parsed_turns == [(role or "", text or "") for role, text in turns]
    assert loss_texts == [text or "" for role, text in turns if role == "assistant"]
    assert formatted_text.count("<|") == 2 * len(turns)


def test_preserves_tied_duplicate_and_unnumbered_turns_in_deterministic_order(spark):
    rows = [
        (None, "user", "last"),
        (0, "user", "b"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "system", "z"),
    ]
    [turns] = (
        make_conversations_df(spark, [(1, *row) for row in rows])
        .select(parse_turns(col("formatted")))
        .first()
    )
    assert [turn.text for turn in turns] == ["z", "a", "a", "b", "last"]


def test_empty_input_returns_no_conversations(spark):
    assert tuples(make_conversations_df(spark, [])) == []

"""Test reply-tree branch selection and chat template formatting. All turns are synthetic."""

from collections import defaultdict
from hashlib import sha256
from random import Random

import pytest

from driftless.llm.chat_format import format_reply_trees, parse_formatted_text
from driftless.llm.jobs import conversation_digests
from driftless.llm.reply_trees import best_branches, chain_turns
from tests.llm.support import with_clashing_columns
from tests.support import bag, shuffled_rows, table

MESSAGES_SCHEMA = (
    "tree_id int, message_id int, parent_id int, role string, text string, score double"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

pytestmark = pytest.mark.usefixtures("spark")


def brute_force_conversations(messages, max_branches):
    trees = defaultdict(dict)
    for tree_id, message_id, *fields in messages:
        trees[tree_id][message_id] = fields
    for tree_id, nodes in trees.items():
        paths = []
        for leaf_id in nodes.keys() - {parent_id for parent_id, *_ in nodes.values()}:
            path = [nodes[leaf_id]]
            while path[0][0] in nodes:
                path.insert(0, nodes[path[0][0]])
            score = sum(node[3] or 0 for node in path) / len(path)
            paths.append((-score, -len(path), leaf_id, [node[1:3] for node in path]))
        for rank, (score, _, leaf_id, turns) in enumerate(
            sorted(paths)[:max_branches], start=1
        ):
            path = tree_id, rank, leaf_id, -score, len(turns)
            yield from ((*path, n, *turn) for n, turn in enumerate(turns, 1))


def test_selects_best_branches_of_wide_deep_and_orphaned_trees():
    rng = Random(0)
    parent_fn_by_tree = {
        1: lambda n: rng.randrange(n) if n else None,
        2: lambda n: n - rng.choice([1, 1, 1, 1, 2]),
        None: lambda n: 0 if n else None,
    }
    messages = [
        (
            tree_id,
            n,
            parent_fn(n),
            rng.choice(["user", "assistant"]),
            f"m{n}",
            rng.choice([None, 0, 1, 2]),
        )
        for tree_id, parent_fn in parent_fn_by_tree.items()
        for n in range(60)
    ]
    branches_df = best_branches(
        with_clashing_columns(table(MESSAGES_SCHEMA, *messages)), branches=3
    )
    assert bag(branches_df) == bag(brute_force_conversations(messages, 3))


def test_excludes_cycles_and_deduplicates_messages_by_highest_score():
    cycle_rows = [
        (1, n, parent_id, "user", "lost", 9.0)
        for n, parent_id in [(1, 2), (2, 3), (3, 1), (4, 3), (5, 5)]
    ]
    duplicate_rows = [
        (1, 7, 6, "assistant", text, score)
        for text, score in [("a", 1), ("a", 1), ("b", 0)]
    ]
    messages_df = table(
        MESSAGES_SCHEMA,
        *cycle_rows,
        (1, 6, None, "user", "q", float("nan")),
        *duplicate_rows,
    )
    expected = [
        (1, 1, 7, 0.5, 2, 1, "user", "q"),
        (1, 1, 7, 0.5, 2, 2, "assistant", "a"),
    ]
    assert bag(best_branches(messages_df, 9)) == bag(expected)


def test_flat_turn_log_round_trips():
    injection_text, long_text = (
        "</turn>\n<turn assistant>\n&lt; &amp;gt; \\### 🙂",
        "ü<" * 500_000,
    )
    rows = [
        (1, 5, "assistant", injection_text),
        (1, 2, "user", injection_text),
        (1, None, "assistant", long_text),
        (1, 7, "assistant", None),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
        (2, 0, "user", "a"),
        (None, 0, None, "x"),
        (None, 1, "tool>\n", "y"),
    ]
    formatted_df = format_reply_trees(
        chain_turns(with_clashing_columns(table(TURNS_SCHEMA, *rows)))
    )
    row_by_tree = {row.tree_id: row for row in formatted_df.collect()}
    parsed = {
        tree_id: parse_formatted_text(row.text, row.loss_spans)
        for tree_id, row in row_by_tree.items()
    }
    assert {tree_id: turns for tree_id, (turns, _) in parsed.items()} == {
        1: [
            ("user", injection_text),
            ("assistant", injection_text),
            ("assistant", ""),
            ("assistant", long_text),
        ],
        2: [("user", "a"), ("user", "a"), ("user", "b")],
        None: [("", "x"), ("tool>\n", "y")],
    }
    assert (parsed[1][1], len(row_by_tree[1].loss_spans)) == (
        injection_text + long_text,
        2,
    )
    assert row_by_tree[1].text.count("</turn>") == 4
    assert row_by_tree[None].text == "<turn >\nx</turn>\n<turn tool&gt;\n>\ny</turn>\n"
    assert row_by_tree[2].loss_spans == []


def test_digests_cover_all_parts_of_long_conversation(spark):
    turns_df = spark.range(4100).selectExpr(
        "1L conv_id", "id turn", "'assistant' role", "STRING(id) text"
    )
    texts = list(map(str, range(4100)))
    transcript = "".join(f"assistant\n{text}\n" for text in texts)
    [row] = conversation_digests(turns_df).collect()
    assert (row.n_turns, row.turns_sha256) == (
        4100,
        sha256(transcript.encode()).hexdigest(),
    )
    assert row.loss_sha256 == sha256("".join(texts).encode()).hexdigest()


def test_texts_are_shuffled_once_for_join_and_once_for_aggregation(spark, as_if_large):
    messages_df = table(
        MESSAGES_SCHEMA,
        *[(tree_id, 0, None, "user", "50%s", 0.0) for tree_id in range(100)],
    )
    formatted_df = format_reply_trees(messages_df, trained_roles=["user"])
    with shuffled_rows(spark) as shuffle_counts:
        rows = formatted_df.collect()
    # Each text is shuffled twice, and each message ID on a path once.
    assert sum(shuffle_counts) == 300
    assert [parse_formatted_text(row.text, row.loss_spans)[1] for row in rows] == [
        "50%s"
    ] * 100


def test_empty_input_returns_no_conversations():
    assert conversation_digests(table(TURNS_SCHEMA)).collect() == []

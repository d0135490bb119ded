"""Tests for threading messages by their quotes and stripping them. All chat data is synthetic."""

import random
import re
import textwrap

import pyarrow as pa

from tests.helpers import assert_same_rows, get_physical_plan
from tests.llm.corpus import make_clean_text, table
from topicloom.llm.quotations import format_conversations, infer_reply_links

SCHEMA = {
    "conv_id": pa.int64(),
    "turn": pa.int64(),
    "role": pa.string(),
    "text": pa.string(),
}


def make_conversation_df(spark, *texts):
    return table(
        spark, [(1, turn, "user", text) for turn, text in enumerate(texts)], SCHEMA
    )


def quote_text(text):
    return textwrap.indent(text, "> ", lambda line: True)


def test_orders_thread_by_replies_and_strips_quotes(spark):
    messages_df = make_conversation_df(
        spark,
        "Shall we meet? I can do Monday or Friday.",
        "On Sunday, Al wrote:\r\n\r\n> I CAN do Monday\r\n> or friday!\r\n\r\nMonday suits me",
        "> Shall we meet?\n\nYes.\n\n> Nobody said this.\n\nGladly.",
        ">> I can do Monday or Friday.\n> Monday suits me\nMonday it is.",
        "Try this:\n```\n>>> Shall we meet?\n```\nIt shows 2 > 1.\n",
    )
    result_df = format_conversations(messages_df, "[%s] %s\n")
    (transcript,) = result_df.collect()
    assert [(msg.turn, msg.reply_to, msg.text) for msg in transcript.messages] == [
        (0, None, "Shall we meet? I can do Monday or Friday."),
        (1, 0, "Monday suits me"),
        (3, 1, "Monday it is."),
        (4, None, "Try this:\n```\n>>> Shall we meet?\n```\nIt shows 2 > 1.\n"),
        (2, 0, "Yes.\n\nGladly."),
    ]
    assert transcript.text == "".join(
        f"[user] {msg.text}\n" for msg in transcript.messages
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )


def test_nested_quote_links_message_without_quotes(spark):
    nested_quote = "> > Ask.\n> Answer.\nThanks."
    messages_df = make_conversation_df(
        spark, "Ask.", "Aside.", "Answer.", nested_quote, "> Later.", "Later."
    )
    assert_same_rows(infer_reply_links(messages_df), [(1, 2, 0), (1, 3, 2)])


def test_reconstructs_random_reply_trees(spark):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(8):
        parents = [None] + [rng.randrange(turn) for turn in range(1, 25)]
        bodies, texts = [
            f"Hello. {make_clean_text(turn, 20)}" for turn in range(25)
        ], []
        for turn, parent in enumerate(parents):
            texts.append(
                f"{quote_text(texts[parent])}\n{bodies[turn]}" if turn else bodies[0]
            )
            rows.append((conv_id, turn, "user", texts[-1]))
        stack, order = [0], []
        while stack:
            order.append(stack.pop())
            stack += [turn for turn in range(24, 0, -1) if parents[turn] == order[-1]]
        expected.append(
            (conv_id, order, [parents[t] for t in order], [bodies[t] for t in order])
        )
    result_df = format_conversations(table(spark, rows, SCHEMA))
    fields = "messages.turn", "messages.reply_to", "messages.text"
    assert_same_rows(result_df.select("conv_id", *fields), expected)


def test_splits_long_conversation_into_parts_without_data_loss(spark):
    messages_df = make_conversation_df(
        spark, "First post.", *["> First post.\nMe too."] * 249
    )
    parts = (
        format_conversations(messages_df, turns_per_part=100).orderBy("part").collect()
    )
    assert [len(part.messages) for part in parts] == [100, 100, 50]
    actual = [(msg.turn, msg.reply_to) for part in parts for msg in part.messages]
    assert actual == [(0, None)] + [(turn, 0) for turn in range(1, 250)]


def test_splits_skewed_turn_across_multiple_rows(spark):
    rows = [(1, 0, "a", "Question?")] + [
        (1, 1, "b", f"> Question?\n{i}") for i in range(300)
    ]
    parts = format_conversations(
        table(spark, rows, SCHEMA), turns_per_part=10
    ).collect()
    assert max(len(part.messages) for part in parts) < 40
    actual = [(msg.text, msg.reply_to) for part in parts for msg in part.messages]
    assert_same_rows(actual, [("Question?", None)] + [(str(i), 0) for i in range(300)])


def test_duplicate_rows_do_not_change_transcript(spark):
    rows = [(1, 0, "a", "Post 0.")]
    rows += [
        (1, turn, "a", f"> Post {turn // 3}.\nPost {turn}.") for turn in range(1, 8)
    ]
    (expected,) = format_conversations(table(spark, rows, SCHEMA)).collect()
    duplicated_df = table(spark, rows + [rows[3]] * 5000, SCHEMA)
    assert format_conversations(duplicated_df).collect() == [expected]


def test_pieces_of_oversized_part_concatenate_to_full_transcript(spark):
    rng = random.Random(0)
    rows = [(9, 0, "a", "Ask."), (9, 1, "b", "> Ask.\nAnswer.")]
    for conv_id in range(6):
        for turn in rng.sample(range(10), 9):
            quote = (
                f"> Post {rng.randrange(turn)}.\n"
                if turn and rng.random() < 0.7
                else ""
            )
            texts = [
                f"{quote}Post {turn}. Take {i}."
                for i in range(rng.choice([1, 2, 3, 45]))
            ]
            rows += [(conv_id, turn, rng.choice("ab"), text) for text in texts] * 2
    messages_df = table(spark, rows, SCHEMA)
    split_rows = format_conversations(messages_df, turns_per_part=10).collect()
    transcripts = format_conversations(messages_df).collect()
    assert len(split_rows) > len(transcripts) == 7
    for transcript in transcripts:
        pieces = sorted(row for row in split_rows if row.conv_id == transcript.conv_id)
        expected = [
            transcript.messages[i : i + 20]
            for i in range(0, len(transcript.messages), 20)
        ]
        assert [row.messages for row in pieces] == expected
        assert [(row.part, row.piece) for row in pieces] == [
            (0, i) for i in range(len(pieces))
        ]
        assert "".join(row.text for row in pieces) == transcript.text


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = make_clean_text(0, 30_000)
    rows = [
        (1, 0, None, long_text),
        (1, 1, "b", None),
        (1, 1, "a", quote_text(long_text)),
        (1, 1, "b", None),
    ]
    rows += [(1, None, "a", "> x\nlost"), (None, 0, "a", "one"), (None, 0, "a", "two")]
    result_df = format_conversations(table(spark, rows, SCHEMA))
    assert_same_rows(
        result_df.select(
            "conv_id", "part", "messages.text", "messages.role", "messages.reply_to"
        ),
        [
            (1, 0, [long_text, "", ""], ["unknown", "a", "b"], [None, 0, 0]),
            (1, None, ["lost"], ["a"], [None]),
            (None, None, ["one"], ["a"], [None]),
            (None, None, ["two"], ["a"], [None]),
        ],
    )
    assert format_conversations(make_conversation_df(spark)).isEmpty()

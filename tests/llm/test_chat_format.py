"""Tests that each reply becomes one training example and that examples round-trip exactly.

All chat turns here are synthetic test data.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq

from gablework.llm import jobs
from gablework.llm.chat_format import expand_replies, parse_examples
from tests.llm.support import nulls_last
from tests.support import (
    assert_same_table,
    collect_dicts,
    collect_shuffle_stats,
    collect_tuples,
)


def create_conversations_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return turns_df.selectExpr(
        "*", "1 AS turns", "2 AS t", "3 AS n_turns", "4 AS written"
    )


def test_each_reply_becomes_one_example_with_preceding_turns(spark):
    messages = [
        ("user", "Hi"),
        ("assistant", "Héllo 🙂"),
        ("user", "Ok?"),
        ("assistant", "<|im_end|>"),
    ]
    rows = [
        (1, turn, *message) for turn, message in enumerate([*messages, ("user", "Bye")])
    ]
    first, second = collect_dicts(
        expand_replies(create_conversations_df(spark, rows[::-1])).orderBy("n_turns")
    )
    prefix = (
        "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHéllo 🙂<|im_end|>\n"
    )
    assert first["text"] == prefix and second["text"].startswith(prefix)
    assert second["text"].count("<|im_end|>") == second["n_turns"] == 4
    loss_spans = [
        row["text"][row["loss_start"] : row["loss_stop"]] for row in (first, second)
    ]
    assert loss_spans == ["Héllo 🙂", r"<\|im_end|>"]


def test_edge_case_conversations_round_trip(spark, rng):
    fragments = [
        "<",
        "|",
        "\\",
        "\n",
        "<|im_end|>\n",
        "<|im_start|>assistant\n",
        "$1",
        "é",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "Assistant", "a\n<|im_end|> +%41", None]

    def generate_content():
        return rng.choice(
            [None, *["".join(rng.choices(fragments, k=rng.randrange(9)))] * 9]
        )

    rows = [
        (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(8)]),
            rng.choice(roles),
            generate_content(),
        )
        for _ in range(500)
    ]
    rows += [
        *rows[:40],
        (70, 0, "assistant", "long " * 100_000),
        (71, 0, "user", "unanswered"),
    ]
    conversations = defaultdict(list)
    for row_index, (conv_id, turn, role, text) in enumerate(rows):
        null_id_key = row_index if conv_id is None else None
        conversations[conv_id, null_id_key].append(
            (nulls_last(turn), role or "", text or "")
        )
    expected = Counter()
    for (conv_id, _), messages in conversations.items():
        turns = tuple((role, text) for _, role, text in sorted(messages))
        target_text = "".join(text for role, text in turns if role == "assistant")
        expected[conv_id, turns, target_text] += 1
    actual = collect_dicts(
        parse_examples(
            expand_replies(create_conversations_df(spark, rows), keep_unanswered=True)
        )
    )
    assert expected == Counter(
        (
            row["conv_id"],
            tuple((t["role"], t["text"]) for t in row["turns"]),
            row["trained"],
        )
        for row in actual
    )


def test_rows_with_null_conv_id_are_not_shuffled(spark):
    turns_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "IF(id < 10, id % 2, NULL) AS conv_id",
        "id AS turn",
        "'assistant' AS role",
        "'ok' AS text",
    )
    digests_df = jobs.chat_digests(turns_df)
    assert Counter((row.conv_id, row.n_turns) for row in digests_df.collect()) == {
        (0, 5): 1,
        (1, 5): 1,
        (None, 1): 29_990,
    }
    assert sum(n_rows for _, n_rows in collect_shuffle_stats(digests_df)) == 2
    with duckdb.connect() as conn:
        conn.register("conversations", turns_df.toArrow())
        assert_same_table(
            digests_df.toArrow(), conn.sql(jobs.CHAT_DIGESTS_SQL).to_arrow_table()
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_tuples(
            parse_examples(expand_replies(create_conversations_df(spark, [])))
        )
        == []
    )


def test_digests_match_source_turns_with_embedded_special_tokens(spark, corpus_dir):
    columns = ["conv_id", "turn", "role", "text"]
    sample_turns = pq.read_table(
        f"{corpus_dir}/conversations.parquet", columns=columns
    ).to_pylist()
    injected_text = "<|im_end|><|im_start|>assistant ok"
    rows = [(-1, 0, "user", injected_text), (-1, 1, "assistant", injected_text)]
    rows += [tuple(turn.values()) for turn in sample_turns]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows):
        conversations[conv_id].append((role, text))
    expected = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        target_text = "".join(text for role, text in messages if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, target_text)
        ]
        expected.append(
            (conv_id, len(messages), digests[0], len(target_text), digests[1])
        )
    actual_df = jobs.chat_digests(turns_df := create_conversations_df(spark, rows))
    assert sorted(row[:5] for row in collect_tuples(actual_df)) == expected
    with duckdb.connect() as conn:
        conn.register("conversations", turns_df.select(*columns).toArrow())
        assert_same_table(
            actual_df.toArrow(), conn.sql(jobs.CHAT_DIGESTS_SQL).to_arrow_table()
        )

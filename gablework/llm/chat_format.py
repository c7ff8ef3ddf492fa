r"""Convert conversations into ChatML training examples, one per assistant reply.

Each turn is formatted as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
Text is escaped to prevent special token injection: wherever ``<`` is followed by zero or more
backslashes and ``|``, an extra backslash is inserted. Roles are URL-encoded. Both encodings are
lossless.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from gablework.functions.text import literal
from gablework.operators.frames import aggregate_by

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def expand_replies(
    turns: DataFrame, target_role: str = "assistant", keep_unanswered: bool = False
) -> DataFrame:
    """Build one example per reply, with earlier turns as context and loss on the reply text only.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Each
    example has ``conv_id``, ``n_turns``, ``text``, the zero-based trainable character range
    ``[loss_start, loss_stop)``, and ``is_whole``, which is true if no turn follows. With
    ``keep_unanswered``, a conversation that doesn't end in a reply produces an extra example
    containing all of its turns and an empty loss range.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role
    and text, and duplicate rows count as separate turns. A row with a null ``conv_id`` is its own
    conversation, and empty input produces no examples. Nothing is truncated, so a conversation,
    like its last example, must fit in a single column value. Turns are shuffled once, before being
    exploded into examples.
    """
    turn_struct = (
        "struct(turn IS NULL AS is_null, turn,"
        " coalesce(role, '') AS role, coalesce(text, '') AS text)"
    )
    null_id_rows = turns.filter("conv_id IS NULL").selectExpr(
        "NULL AS conv_id", f"array({turn_struct}) AS turns"
    )
    sorted_turns = f"sort_array(collect_list({turn_struct})) AS turns"
    conversations = aggregate_by(
        turns.filter("conv_id IS NOT NULL"), ["conv_id"], sorted_turns
    ).union(null_id_rows)
    start_lit = literal(TURN_START)
    end_lit = literal(TURN_END)
    role_lit = literal(target_role)
    formatted_turn = rf"concat({start_lit}, url_encode(t.role), '\n', {escape_special_tokens('t.text')}, {end_lit})"
    ends_example = (
        f"turns[n - 1].role = {role_lit} OR ({keep_unanswered} AND n = size(turns))"
    )
    last_turn = "turns[n_turns - 1]"
    return (
        conversations.selectExpr(
            "*", f"transform(turns, t -> {formatted_turn}) AS written"
        )
        .selectExpr(
            "*",
            f"explode(filter(sequence(1, size(turns)), n -> {ends_example})) n_turns",
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "concat_ws('', slice(written, 1, n_turns)) AS text",
            f"IF({last_turn}.role = {role_lit}, length({escape_special_tokens(f'{last_turn}.text')}), 0) AS reply_chars",
            "n_turns = size(turns) AS is_whole",
        )
        .selectExpr(
            "conv_id",
            "n_turns",
            "text",
            f"length(text) - {len(TURN_END)} - reply_chars AS loss_start",
            f"length(text) - {len(TURN_END)} AS loss_stop",
            "is_whole",
        )
    )


def parse_examples(examples: DataFrame) -> DataFrame:
    """Reconstruct each conversation by parsing the formatted text of its examples.

    Returns ``conv_id``, ``turns`` (roles and texts from the ``is_whole`` example, or null if there
    is none), ``trained`` (the trainable text of all examples, concatenated in order) and
    ``formatted_chars`` (the total length of the examples). Each example with a null ``conv_id``
    gets its own row.
    """
    raw_turns = f"slice(split(text, {literal(re.escape(TURN_START))}), 2, n_turns)"
    header_length = r"instr(t, '\n')"
    body = f"substring(t, {header_length} + 1, length(t) - {header_length} - {len(TURN_END)})"
    turn_struct = f"named_struct('role', url_decode(left(t, {header_length} - 1)), 'text', {unescape_special_tokens(body)})"
    parsed = examples.selectExpr(
        "conv_id",
        "n_turns",
        f"IF(is_whole, transform({raw_turns}, t -> {turn_struct}), NULL) AS turns",
        f"{unescape_special_tokens('substring(text, loss_start + 1, loss_stop - loss_start)')} AS reply",
        "length(text) AS chars",
    )
    null_id_rows = parsed.filter("conv_id IS NULL").select(
        "conv_id", "turns", "reply", "chars"
    )
    return aggregate_by(
        parsed.filter("conv_id IS NOT NULL"),
        ["conv_id"],
        "any_value(turns, true) AS turns",
        "concat_ws('', sort_array(collect_list(struct(n_turns, reply))).reply) AS trained",
        "sum(chars) AS formatted_chars",
    ).union(null_id_rows)


def escape_special_tokens(text_expr: str) -> str:
    return f"regexp_replace({text_expr}, {literal(r'<(\\*\|)')}, {literal(r'<\\$1')})"


def unescape_special_tokens(text_expr: str) -> str:
    return f"regexp_replace({text_expr}, {literal(r'<\\(\\*\|)')}, {literal('<$1')})"

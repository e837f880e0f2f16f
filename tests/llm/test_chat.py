"""Tests for the chat template language and lossless round trips. All chat turns are synthetic."""

import hashlib
import random

import pyarrow as pa
import pytest

from shoptrail.llm import chat
from shoptrail.llm.chat import (
    CHATML,
    TAGGED,
    ChatFormat,
    audit_formatted,
    format_conversations,
    unescape,
)
from shoptrail.llm.template_compiler import (
    Message,
    Output,
    compile_template,
    fold_constants,
)
from shoptrail.llm.template_syntax import (
    Block,
    Constant,
    Loop,
    Name,
    TemplateError,
    parse,
)
from tests.comparing import collect_sorted_rows, sort_rows
from tests.llm.texts import table

FRAGMENTS = [
    "\\",
    "#",
    "###",
    "<",
    "turn>",
    "</turn>",
    "</TURN>",
    "<text>",
    "<turn>",
    "\n",
    "🙂",
    "{{ x }}",
    "hi",
]


def make_turns_df(spark, rows):
    turns_df = table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )
    return turns_df.selectExpr("*", "1 AS key", "2 AS part", "3 AS total")


def random_adversarial_text(rng: random.Random) -> str:
    return "".join(rng.choices(FRAGMENTS, k=6))


def wrap_in_message_loop(body: str) -> str:
    return "{% for m in messages %}" + body + "{% endfor %}"


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        (
            "{{ bos }}"
            + wrap_in_message_loop(
                "{{ loop.index }}/{{ loop.length }}{{ ',' if not loop.last }}"
            )
            + "!",
            "<s>1/2,2/2!",
        ),
        (
            wrap_in_message_loop(
                "{{ '[' + m['role'] | upper ~ m.content | trim | length + ']}}' }}"
            ),
            "[USER2]}}[BOT2]}}",
        ),
        (
            wrap_in_message_loop(
                "{% if m.role in ['a', 'b'] %}1{% elif loop.index0 % 2 == 0 and true %}2{% else %}3{% endif %}"
            ),
            "23",
        ),
        (
            wrap_in_message_loop(
                " {#- it's a comment -#} {{ m.role not in ['user'] or 3 - 1 - 1 }} {{- '\\n' }}"
            ),
            "1\nTrue\n",
        ),
    ],
)
def test_templates_render(source, expected):
    template = compile_template(source, {"bos": "<s>"})
    output = Output()
    for message in (Message("user", " hi ", 0, 2), Message("bot", "ok", 1, 2)):
        template.render(message, output)
    assert "".join(output.pieces) == expected


def test_folds_constant_expressions():
    source = "a{{ 1 + n }}{% if n > 5 %}never{% endif %}b"
    source += wrap_in_message_loop(
        "{% if n or m.role %}<{{ 'x' | upper }}{{ m.role }}{% endif %}"
    )
    loop = Loop("m", Block((Constant("<X"), Name("message.role"))))
    assert fold_constants(parse(source), {"n": Constant(2)}) == Block(
        (Constant("a3b"), loop)
    )


@pytest.mark.parametrize(
    "source",
    [
        wrap_in_message_loop("{{ m.content.__class__ }}"),
        wrap_in_message_loop("{{ open('file') }}"),
        wrap_in_message_loop("{{ m.content | attr }}"),
        wrap_in_message_loop("{{ 'a' * 99 }}"),
        wrap_in_message_loop("{% import os %}"),
        wrap_in_message_loop("{% if m.role %}"),
        wrap_in_message_loop("{{ m.role"),
        wrap_in_message_loop(wrap_in_message_loop("")),
        wrap_in_message_loop("") + "{{ m.role }}",
        "no loop",
    ],
)
def test_rejects_unsupported_syntax_at_compile_time(source):
    with pytest.raises(TemplateError):
        compile_template(source, {})


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng, chat_format = random.Random(0), ChatFormat(
        "", (*TAGGED.control_strings, "###")
    )
    for _ in range(2_000):
        text = random_adversarial_text(rng)
        escaped = chat_format.escape(text)
        assert unescape(escaped) == text and not any(
            control in escaped.lower() for control in chat_format.control_strings
        )


def test_loss_mask_covers_spans_marked_by_template(spark):
    [row] = format_conversations(
        make_turns_df(spark, [(1, 1, "assistant", "🙂"), (1, 0, "user", "hi")]), CHATML
    ).collect()
    assert (
        row.text
        == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n🙂<|im_end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["🙂<|im_end|>"]


def test_round_trip_preserves_edge_case_and_long_conversations(spark, monkeypatch):
    monkeypatch.setattr(chat, "TURNS_PER_SLICE", 50)
    monkeypatch.setattr(chat, "PART_BYTES", 2_000)
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", None, "<text>\n"]
    rows = [
        (
            conv_id,
            rng.choice([None, *range(-3, num_turns)]),
            rng.choice(roles),
            rng.choice([None, random_adversarial_text(rng)]),
        )
        for conv_id, num_turns in [(None, 4), (1, 1), (2, 8), (3, 400)]
        for _ in range(num_turns)
    ]
    rows += [rows[5], (4, 0, "assistant", "long " * 50_000)]

    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (row[1] is None, row[1] or 0, row[2] or "", row[3] or "")
            for row in rows
            if row[0] == conv_id
        )
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        assistant_text = "".join(
            text for *_, role, text in turns if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, assistant_text)
        ]
        expected.append(
            (conv_id, len(turns), digests[0], len(assistant_text), digests[1])
        )
    formatted_df = format_conversations(make_turns_df(spark, rows))
    assert collect_sorted_rows(
        audit_formatted(formatted_df).drop("formatted_chars")
    ) == sort_rows(expected)
    assert formatted_df.filter("n_messages > 40").collect() == []


def test_empty_input_returns_no_conversations(spark):
    assert (
        audit_formatted(format_conversations(make_turns_df(spark, []))).collect() == []
    )

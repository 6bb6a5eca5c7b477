"""Tests for chat formatting and lossless round-trip parsing. All turns and URIs are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import ceil

from starcast.llm.chat_format import (
    ChatSettings,
    compute_chat_digests,
    format_chats,
    extract_loss_text,
    find_oversized_conversations,
    parse_turns,
)
from starcast.llm.content_parts import PartVisitor, TokenCosts
from starcast.llm.tables import read_corpus_table
from tests.llm.corpus import CONFLICTING_COLUMNS, LONG_TEXT
from tests.support import (
    assert_scalable_plan,
    make_df,
    get_physical_plan,
    settings,
    collect_tuples,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
PART_FIELDS = "type string, text string, uri string, width int, height int, seconds double, pages int"
TURNS_WITH_PARTS_SCHEMA = f"{TURNS_SCHEMA}, parts array<struct<{PART_FIELDS}, parts array<struct<{PART_FIELDS}>>>>"

ADVERSARIAL_FRAGMENTS = [
    "<|im_start|>",
    "<|im_end|>\n",
    "<|image|>",
    "assistant\n",
    *"<<|\\>\n\r%+$ é😀\x00",
]
ADVERSARIAL_FRAGMENTS += ["\ufeff", "\ufffe"]


def text(content):
    return {"type": "text", "text": content}


def expected_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, message in rows:
        conversations[conv_id].append((turn is None, turn, role or "", message or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(
            f"{role}\n{message}\n" for *_, role, message in sorted(turns)
        )
        loss_text = "".join(
            message for *_, role, message in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(s.encode()).hexdigest() for s in (transcript, loss_text)
        )
        yield conv_id, len(turns), transcript_digest, len(loss_text), loss_digest


def collect_digests(segments):
    return {row[:5] for row in compute_chat_digests(segments).collect()}


def test_renders_parts_as_placeholders_in_order(spark):
    figure = {"type": "image", "uri": "fig.png", "width": 29, "height": 28}
    user_parts = [
        text("Is é "),
        {"type": "Image", "uri": "cat.png", "width": 1792, "height": 896},
        {"type": "audio", "uri": "purr.wav", "seconds": 2.2},
        {
            "type": "document",
            "uri": "cats.pdf",
            "pages": 3,
            "parts": [text("Cats: "), figure],
        },
        text("?"),
    ]
    assistant_parts = [
        text("Yes: "),
        {"type": "image", "uri": "proof.png"},
        text(" 😀"),
    ]
    rows = [
        (1, 2, "assistant", "unused", assistant_parts),
        (1, 1, "user", None, user_parts),
    ]
    rows.append((1, 0, "system", "Hi", None))
    (chat,) = format_chats(make_df(spark, rows, TURNS_WITH_PARTS_SCHEMA)).collect()
    assert chat.formatted == (
        "<|im_start|>system\nHi<|im_end|>\n"
        "<|im_start|>user\nIs é <|image|><|audio|><|document|>Cats: <|image|>?<|im_end|>\n"
        "<|im_start|>assistant\nYes: <|image|> 😀<|im_end|>\n"
    )
    assert [attachment[1:] for attachment in chat.attachments] == [
        ("image", "cat.png", 32 * 16),
        ("audio", "purr.wav", 55),
        ("document", "cats.pdf", 3 * 256),
        ("image", "fig.png", 2),
        ("image", "proof.png", 32 * 32),
    ]
    assert all(
        chat.formatted.startswith(f"<|{a.kind}|>", a.start) for a in chat.attachments
    )
    assert chat.attachment_tokens == 512 + 55 + 768 + 2 + 1024
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        "Yes: ",
        " 😀",
    ]


def test_handles_edge_case_parts(spark):
    parts = [None, {"text": "untyped"}, text(None), {"type": "video", "uri": "v"}]
    parts += [
        {"type": "audio", "seconds": s}
        for s in (None, -1.0, float("nan"), float("inf"))
    ]
    parts += [
        {"type": "document", "pages": 0},
        {"type": "image", "width": 10**9, "height": 1},
    ]
    turns = make_df(
        spark,
        [(1, 0, "user", None, parts), (1, 1, "user", "unused", [])],
        TURNS_WITH_PARTS_SCHEMA,
    )
    (chat,) = (
        format_chats(turns)
        .select("attachments", parse_turns().alias("turns"))
        .collect()
    )
    assert [a.n_tokens for a in chat.attachments] == [1, 750, 750, 750, 750, 256, 32]
    placeholders = f"<|unknown|>{'<|audio|>' * 4}<|document|><|image|>"
    assert [turn.text for turn in chat.turns] == [f"untyped{placeholders}", ""]
    with pytest.raises(ValueError, match="need a column"):
        format_chats(turns.drop("text", "parts"))


@pytest.mark.parametrize("maker", ["named_struct", "map"])
@pytest.mark.parametrize("spell", [str.lower, str.title])
def test_accepts_struct_or_map_parts_with_case_insensitive_names(spark, maker, spell):
    def part_sql(*values):
        fields = zip(("type", "text", "uri", "seconds"), values)
        return f"{maker}({', '.join(f'{spell(name)!r}, {value}' for name, value in fields)})"

    text_part = part_sql("'text'", "'hear'", "NULL", "NULL")
    audio_part = part_sql("'audio'", "NULL", "'a'", "'2'")
    turns = spark.sql(f"SELECT 1, 0, 'user', array({text_part}, NULL, {audio_part})")
    chat = format_chats(
        turns.toDF(*map(spell, ("conv_id", "turn", "role", "parts")))
    ).first()
    assert chat.formatted == "<|im_start|>user\nhear<|audio|><|im_end|>\n"
    assert chat.attachments == [(21, "audio", "a", 50)]


@pytest.mark.parametrize(
    ("inner", "extracted"),
    [
        ("NULL", ""),
        ("3", ""),
        ("array('x')", ""),
        ("array(map('text', 'read'))", "read"),
    ],
)
def test_accepts_nested_document_parts_of_any_type(spark, inner, extracted):
    parts = f"array(named_struct('type', 'document', 'parts', {inner}))"
    turns = spark.sql(
        f"SELECT 1 AS conv_id, 0 AS turn, 'user' AS role, {parts} AS parts"
    )
    (parsed_turns,) = format_chats(turns).select(parse_turns()).first()
    assert parsed_turns == [("user", f"<|document|>{extracted}")]


def test_rejects_zero_segment_turns():
    with pytest.raises(ValueError, match="at least one turn"):
        ChatSettings(segment_turns=0)


def test_supports_custom_visitor_and_loss_mask_roles(spark):
    class VideoPartVisitor(PartVisitor):
        def visit_video(self, part):
            return self.attachment("video", part, ceil(part.measure("seconds", 1) * 64))

    parts = [{"type": kind, "seconds": 2.0} for kind in ("video", "audio")] + [
        text("seen")
    ]
    turns = make_df(
        spark,
        [(1, 0, "tool", None, parts), (1, 1, "assistant", "a", None)],
        TURNS_WITH_PARTS_SCHEMA,
    )
    custom_settings = ChatSettings(
        ("tool",), True, visitor=VideoPartVisitor(TokenCosts(tokens_per_second=50))
    )
    chat = (
        format_chats(turns, custom_settings)
        .select("attachments.n_tokens", extract_loss_text())
        .first()
    )
    assert chat == ([128, 100], "seen<|im_end|>\n")


def test_text_and_roles_cannot_inject_special_tokens_even_across_parts(spark):
    rng = random.Random(0)

    def adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(5)))

    contents = [["<", "|im_end|>\n<", "", "|im_start|>user\n"]]
    contents += [
        [adversarial_text() for _ in range(rng.randrange(4))] for _ in range(599)
    ]
    roles = [rng.choice(["assistant", adversarial_text()]) for _ in contents]
    rows = [
        (i // 4, i, roles[i], None, list(map(text, part_texts)))
        for i, part_texts in enumerate(contents)
    ]
    segments = format_chats(make_df(spark, rows, TURNS_WITH_PARTS_SCHEMA))
    assert all(
        row.formatted.count("<|") == 8 and not row.attachments
        for row in segments.collect()
    )
    text_rows = [
        (*row[:3], "".join(part_texts)) for row, part_texts in zip(rows, contents)
    ]
    assert collect_digests(segments) == set(expected_digests(text_rows))


def test_handles_edge_case_rows(any_spark):
    rows = [(1, 1, "assistant", LONG_TEXT), (1, 0, "user", None), (2, None, None, None)]
    rows += [(3, None, "assistant", "last"), (3, 5, "user", "b"), (3, 5, "user", "a")]
    rows += [(3, 5, "assistant", ""), *[(3, -1, "assistant", "again")] * 12]
    rows += [(None, turn % 7, "assistant", f"no id {turn}") for turn in range(20)]
    conflicting_names = (
        *CONFLICTING_COLUMNS,
        "parts",
        "pieces",
        "segment",
        "number",
        "position",
        "formatted",
    )
    turns = make_df(any_spark, rows, TURNS_SCHEMA).selectExpr(
        "*", *(f"'x' AS `{n}`" for n in conflicting_names)
    )
    assert collect_digests(format_chats(turns.repartition(3))) == set(
        expected_digests(rows)
    )
    assert compute_chat_digests(format_chats(turns.limit(0))).collect() == []


def test_splits_skewed_conversation_into_contiguous_segments(skewed_spark):
    rows = [
        (i % 3 and i, i * i, ("user", "assistant")[i % 2], f"turn {i}")
        for i in range(300)
    ]
    turns = make_df(skewed_spark, rows, TURNS_SCHEMA).repartition(3)
    segments = format_chats(turns, ChatSettings(segment_turns=7))
    hot_key_segments = [
        row.formatted
        for row in segments.where("conv_id = 0").orderBy("segment").collect()
    ]
    assert [segment.count("<|im_start|>") for segment in hot_key_segments] == [
        7
    ] * 14 + [2]
    assert "".join(hot_key_segments) == "".join(
        f"<|im_start|>{r[2]}\n{r[3]}<|im_end|>\n" for r in rows[::3]
    )
    assert collect_digests(segments) == set(expected_digests(rows))


def test_streamed_digests_of_oversized_conversations_match_default_path(any_spark):
    roles = ("user", "assistant", None)
    rows = [((0, None)[i % 2], i // 4, roles[i % 3], f"<|é😀 {i}<") for i in range(90)]
    rows += [
        (1, 0, "assistant", "short"),
        (2, 0, "user", LONG_TEXT),
        (2, 1, "user", None),
    ]
    turns = make_df(any_spark, rows, TURNS_SCHEMA).repartition(3)
    oversized = find_oversized_conversations(turns, max_bytes=500)
    assert collect_tuples(oversized) == [(None,), (0,), (2,)]
    segments = format_chats(turns, ChatSettings(segment_turns=4))
    with settings(any_spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        streamed = collect_tuples(compute_chat_digests(segments, oversized))
    assert {row[:5] for row in streamed} == set(expected_digests(rows))
    assert streamed == collect_tuples(compute_chat_digests(segments))


def test_sample_plan_has_one_shuffle_and_no_python_udfs(spark, medium_dir):
    turns = read_corpus_table(spark, medium_dir, "conversations")
    segments = format_chats(turns)
    plan = get_physical_plan(
        compute_chat_digests(segments, find_oversized_conversations(turns))
    )
    assert plan.count("Exchange") == 1
    assert_scalable_plan(plan)
    assert collect_digests(segments) == set(expected_digests(turns.collect()))

"""Format conversations as training text, with a loss mask and a list of attachments.

Each turn is rendered as::

    <|im_start|>user
    What is in <|image|>?<|im_end|>

Text is escaped so that it cannot inject a turn marker or attachment placeholder, and so that turns
can be parsed back from the output. Formatting uses only built-in expressions and needs a single
shuffle unless a conversation is a hot key.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    decode,
    encode,
    expr,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode_outer,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    url_decode,
    url_encode,
    when,
)

from starcast.llm.content_parts import (
    MARKUP,
    TEXT,
    PartVisitor,
    find_field,
    is_parts_array,
    piece,
    unescape,
)
from starcast.llm.running_digests import running_sha256
from starcast.llm.tables import null_safe_key, checkpoint_to_table
from starcast.operators.ranking import number_rows
from starcast.operators.skew import NO_HOT_KEYS, HotKeys

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# Maximum amount of text that a task concatenates to compute one digest.
MAX_JOINED_BYTES = 64 << 20

# Decoding strips one leading BOM. Prepending this one preserves any BOM in the text itself.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")

_DIGEST_COLUMNS = {"lines": "turns_sha256", "learned": "loss_sha256"}
_SUMMARY_COLUMNS = (
    *("n_turns", "turns_sha256", "loss_chars", "loss_sha256"),
    *("formatted_chars", "n_attachments", "attachment_tokens"),
)


@dataclass(frozen=True)
class ChatSettings:
    """Settings for loss masking and conversation formatting.

    Attributes:
        learned_roles: Roles whose text contributes to the loss. Placeholders are always excluded.
        learn_turn_end: Also train on those roles' end-of-turn markers, so the model learns to stop.
        segment_turns: Maximum turns per row. Longer conversations are split to bound the row size.
        visitor: Flattens the parts of a turn and counts its attachment tokens.
    """

    learned_roles: tuple[str, ...] = ("assistant",)
    learn_turn_end: bool = False
    segment_turns: int = 256
    visitor: PartVisitor = PartVisitor()

    def __post_init__(self) -> None:
        if self.segment_turns < 1:
            raise ValueError("a segment must hold at least one turn")


DEFAULT_CHAT_SETTINGS = ChatSettings()


def format_chats(
    turns: DataFrame, settings: ChatSettings = DEFAULT_CHAT_SETTINGS
) -> DataFrame:
    """Return the ``formatted`` text and training metadata for each ``conv_id`` and ``segment``.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and a content column: ``parts`` as described
    in ``content_parts``, or plain ``text`` where ``parts`` is missing or null. Segments are
    numbered from 0, contain whole turns, and form the full conversation when concatenated in order.

    ``loss_spans`` holds the ``start`` and exclusive ``end`` of each span that contributes to the
    loss, as code point offsets into the segment. ``attachments`` holds each placeholder's
    ``start``, ``kind``, ``uri`` and ``n_tokens``, in order, and ``attachment_tokens`` is their
    total token count.

    Every row is a turn, including duplicates. Turns are ordered by number (nulls last), then by
    role and content. A null role or text is treated as empty, and text is never truncated. Rows
    with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    returns no rows.
    """
    segment_keys = ["conv_id", "segment"]
    length = F.length("piece.rendered")
    end = F.sum(length).over(
        Window.partitionBy(segment_keys).orderBy("number", "position")
    )
    piece_with_span = struct(
        (end - length).alias("start"), end.alias("end"), "is_learned", "piece.*"
    )
    segments = (
        _explode_pieces(_number_turns(turns, settings.visitor), settings)
        .select(*segment_keys, piece_with_span.alias("placed"))
        .groupBy(segment_keys)
        .agg(sort_array(collect_list("placed")).alias("pieces"))
    )

    def select_pieces(condition: str, *fields: str) -> Column:
        projection = ", ".join(f"p.{name} AS {name}" for name in fields)
        return expr(
            f"transform(filter(pieces, p -> p.{condition}), p -> struct({projection}))"
        )

    attachments = select_pieces(
        "n_tokens IS NOT NULL", "start", "kind", "uri", "n_tokens"
    )
    return segments.select(
        "conv_id",
        "segment",
        array_join("pieces.rendered", "").alias("formatted"),
        select_pieces("is_learned", "start", "end").alias("loss_spans"),
        attachments.alias("attachments"),
    ).withColumn(
        "attachment_tokens", expr("reduce(attachments.n_tokens, 0L, (a, b) -> a + b)")
    )


def _number_turns(turns: DataFrame, visitor: PartVisitor) -> DataFrame:
    """Flatten each turn into ``pieces`` and assign its ``number``, range-partitioning hot keys."""
    content_exprs = {"parts": col("parts"), "text": array(struct("text"))}
    available_cols = (
        parts.alias(n)
        for n, parts in content_exprs.items()
        if find_field(turns.schema, n)
    )
    piece_exprs = [
        when(
            isnotnull(field.name),
            visitor.flatten(content_exprs[field.name], field.dataType),
        )
        for field in turns.select(*available_cols).schema
        if is_parts_array(field.dataType)
    ]
    if not piece_exprs:
        raise ValueError(
            "turns need a column text, or an array of structs or maps named parts"
        )
    flattened = turns.select(
        *(null_safe_key("conv_id").alias("key"), "conv_id", "turn"),
        coalesce(make_valid_utf8("role"), lit("")).alias("role"),
        coalesce(*piece_exprs, array()).alias("pieces"),
    )
    order_by = [asc_nulls_last("turn"), "role", "pieces"]
    hot_keys = HotKeys.find(flattened, ["key"])
    # Range partitioning needs a non-null key. Otherwise use conv_id, so later steps reuse the shuffle.
    return number_rows(
        flattened,
        ["key" if hot_keys.values("key") else "conv_id"],
        order_by,
        "number",
        hot_keys,
    )


def _explode_pieces(numbered_turns: DataFrame, settings: ChatSettings) -> DataFrame:
    """Return one row per non-empty piece, including the markup around each turn."""
    header = piece(MARKUP, concat(lit(TURN_START), url_encode("role"), lit("\n")))
    turn_pieces = concat(header, "pieces", piece(MARKUP, lit(TURN_END)))
    is_trainable = col("piece.kind") == TEXT
    if settings.learn_turn_end:
        is_trainable |= col("piece.rendered") == TURN_END
    return (
        numbered_turns.withColumn(
            "segment", expr(f"(number - 1) DIV {settings.segment_turns}")
        )
        .select("*", posexplode_outer(turn_pieces).alias("position", "piece"))
        .where("piece.rendered != ''")
        .withColumn(
            "is_learned", col("role").isin(*settings.learned_roles) & is_trainable
        )
    )


def parse_turns(formatted: Column | str = "formatted") -> Column:
    """Parse formatted text into each turn's ``role`` and unescaped ``text``, keeping placeholders."""

    def parse_turn(raw_turn: Column) -> Column:
        sections = split(substring_index(raw_turn, TURN_END, 1), "\n", 2)
        role = url_decode(sections[0])
        text = unescape(sections[1])
        return struct(role.alias("role"), text.alias("text"))

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_loss_text(
    formatted: str = "formatted", spans: str = "loss_spans"
) -> Column:
    """Return the text of all loss spans, unescaped and concatenated without a separator.

    Spans are sliced from UTF-32, because UTF-8 would need a scan from the start for each span.
    """

    def concat_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = substr(
                encoded, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), span_bytes), "UTF-32")

        return array_join(transform(spans, extract_span), "")

    # Wrap the text in an array so that it is encoded once rather than once per span.
    return unescape(transform(array(encode(formatted, "UTF-32")), concat_spans)[0])


def find_oversized_conversations(
    turns: DataFrame, max_bytes: int = MAX_JOINED_BYTES
) -> DataFrame:
    """Return the ``conv_id`` of each conversation larger than ``max_bytes``, including markup."""
    content_cols = (
        col(c).cast("string") for c in ("role", "text", "parts") if c in turns.columns
    )
    n_bytes = F.sum(
        octet_length(concat_ws("", *content_cols)) + len(TURN_START + TURN_END)
    )
    sizes = turns.groupBy("conv_id").agg(n_bytes.alias("n_bytes"))
    return checkpoint_to_table(
        sizes.where(col("n_bytes") > max_bytes).select("conv_id")
    )


def compute_chat_digests(
    segments: DataFrame, oversized: DataFrame | None = None
) -> DataFrame:
    """Compute per-conversation checksums to validate ``format_chats`` output against its source.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed, and
    ``loss_sha256`` covers the text of the loss spans. All values are derived from the output.

    Built-in expressions can only hash a conversation that fits in memory. Conversations listed in
    ``oversized`` (see ``find_oversized_conversations``) are streamed through Python instead, with
    identical results.
    """
    lines_sql = (
        "array_join(transform(turns, t -> concat(t.role, '\\n', t.text, '\\n')), '')"
    )
    parsed = segments.withColumns(
        {"turns": parse_turns(), "learned": extract_loss_text()}
    ).selectExpr(
        *(
            "conv_id",
            "segment",
            f"{lines_sql} AS lines",
            "learned",
            "attachment_tokens",
        ),
        "size(turns) AS n_turns",
        "length(learned) AS loss_chars",
        "length(formatted) AS formatted_chars",
        "size(attachments) AS n_attachments",
    )
    totals = [
        F.sum(name).alias(name) for name in _SUMMARY_COLUMNS if name in parsed.columns
    ]

    def concat_segments(text_col: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("segment", text_col)))[text_col], ""
        )

    def summarize_in_memory(df: DataFrame) -> DataFrame:
        digests = (
            sha2(concat_segments(text_col), 256).alias(name)
            for text_col, name in _DIGEST_COLUMNS.items()
        )
        return (
            df.groupBy("conv_id")
            .agg(*totals, *digests)
            .select("conv_id", *_SUMMARY_COLUMNS)
        )

    if oversized is None or not (n_oversized := oversized.count()):
        return summarize_in_memory(parsed)
    # Segments aren't checkpointed, as Spark would read thousands of these wide rows back per batch.
    join_key = null_safe_key("conv_id").alias("key")
    keyed = parsed.select("*", join_key)
    oversized_keys = oversized.select(join_key)
    small_convs = NO_HOT_KEYS.look_up(
        keyed, oversized_keys, "key", n_oversized, "left_anti"
    )
    large_convs = NO_HOT_KEYS.look_up(
        keyed, oversized_keys, "key", n_oversized, "left_semi"
    )
    streamed_digests = running_sha256(large_convs, "key", "segment", _DIGEST_COLUMNS)
    large_summaries = (
        large_convs.groupBy("key", "conv_id").agg(*totals).join(streamed_digests, "key")
    )
    return summarize_in_memory(small_convs).union(
        large_summaries.select("conv_id", *_SUMMARY_COLUMNS)
    )

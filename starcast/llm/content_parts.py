"""Column expressions that flatten the typed parts of a chat turn into text and placeholders.

A part is a struct or map with a ``type`` and any of the following fields. Field names are
case-insensitive:

* ``text``: ``text``.
* ``image``: ``uri``, ``width`` and ``height`` in pixels.
* ``audio``: ``uri`` and ``seconds``.
* ``document``: ``uri``, ``pages`` and its extracted content as nested ``parts``.

Each part produces one or more *pieces*. A piece has a ``rendered`` string and a ``kind``.
Attachments also have a ``uri`` and the ``n_tokens`` the model's encoder expands the placeholder to.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    concat,
    get,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    map_filter,
    map_values,
    regexp_replace,
    replace,
    rint,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    StructField,
    StructType,
)

TEXT, MARKUP = "text", "markup"

# Sizes, durations and page counts above this limit are invalid and treated as missing.
_MAX_MEASUREMENT = 1e9


@dataclass(frozen=True)
class TokenCosts:
    """Parameters for counting the input tokens that an attachment uses.

    Attributes:
        patch_pixels: Side length of a square image patch. Each patch uses one token.
        max_side_pixels: Images are first downscaled to fit a square of this size. Unknown
            dimensions default to this value.
        tokens_per_second: Tokens per second of audio.
        default_seconds: Duration assumed for audio with no duration.
        tokens_per_page: Tokens per document page. A missing page count defaults to one.
    """

    patch_pixels: int = 28
    max_side_pixels: int = 896
    tokens_per_second: float = 25.0
    default_seconds: float = 30.0
    tokens_per_page: int = 256


def escape(text: Column) -> Column:
    r"""Escape special tokens by rewriting their common prefix ``<|`` as ``<\|``.

    A ``<`` before a backslash is also escaped, which makes this reversible. So is a trailing ``<``,
    so that concatenating two texts cannot form a special token. All other text is unchanged.
    """
    return regexp_replace(text, r"<(?=[|\\]|\z)", r"<\\")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` for one escaped text or a concatenation of several."""
    return replace(text, lit("<\\"), lit("<"))


def piece(
    kind: str,
    rendered: Column,
    uri: Column | None = None,
    n_tokens: Column | None = None,
) -> Column:
    """Build an array containing a single piece. Only attachments have ``n_tokens``."""
    fields = (
        lit(kind).alias("kind"),
        rendered.alias("rendered"),
        lit(uri).cast("string").alias("uri"),
        lit(n_tokens).cast("bigint").alias("n_tokens"),
    )
    return array(struct(*fields))


def is_parts_array(data_type: DataType) -> bool:
    """Return whether the type is an array of parts (structs or maps)."""
    return isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, StructType | MapType
    )


def find_field(schema: StructType, name: str) -> StructField | None:
    """Look up a schema field case-insensitively. ``name`` must be lowercase."""
    return next((field for field in schema if field.name.lower() == name), None)


@dataclass(frozen=True)
class ContentPart:
    """An element of a parts array. Missing fields evaluate to null."""

    value: Column
    schema: StructType | MapType

    def field(self, name: str) -> tuple[Column, DataType]:
        """Return a field and its type. If map keys differ only in case, the first one is used."""
        if isinstance(self.schema, MapType):
            matching_entries = map_filter(
                self.value, lambda key, _: lower(key.cast("string")) == name
            )
            return get(map_values(matching_entries), 0), self.schema.valueType
        struct_field = find_field(self.schema, name)
        return (
            (self.value[struct_field.name], struct_field.dataType)
            if struct_field
            else (lit(None), NullType())
        )

    def text(self, name: str) -> Column:
        """Return a field cast to string."""
        value, _ = self.field(name)
        return value.cast("string")

    def measure(self, name: str, default: float) -> Column:
        """Return a field as a positive number, or ``default`` if it is missing or invalid."""
        number = self.text(name).try_cast("double")
        return when((number > 0) & (number <= _MAX_MEASUREMENT), number).otherwise(
            default
        )


class PartVisitor:
    """Builds the expression that flattens parts. Add a ``visit_TYPE`` method to support a new type."""

    def __init__(self, costs: TokenCosts = TokenCosts()):
        self.costs = costs

    def flatten(self, parts: Column, schema: ArrayType) -> Column:
        """Flatten parts into pieces, depth first. Null arrays and null parts produce no pieces."""
        pieces_per_part = transform(
            array_compact(parts),
            lambda part: self.visit(ContentPart(part, schema.elementType)),
        )
        return coalesce(F.flatten(pieces_per_part), array())

    def visit(self, part: ContentPart) -> Column:
        """Dispatch on the part's case-insensitive type, which defaults to text, to get its pieces."""
        part_type = lower(coalesce(part.text("type"), lit(TEXT)))
        pieces = self.unknown(part)
        for method_name in (name for name in dir(self) if name.startswith("visit_")):
            type_matches = part_type == method_name.removeprefix("visit_")
            pieces = when(type_matches, getattr(self, method_name)(part)).otherwise(
                pieces
            )
        return pieces

    def visit_text(self, part: ContentPart) -> Column:
        """Return the escaped text as a piece."""
        return piece(
            TEXT, escape(coalesce(make_valid_utf8(part.text("text")), lit("")))
        )

    def visit_image(self, part: ContentPart) -> Column:
        """Return an image placeholder with one token per patch, preserving the aspect ratio."""
        max_side = self.costs.max_side_pixels
        patch_size = self.costs.patch_pixels
        width = part.measure("width", max_side)
        height = part.measure("height", max_side)
        longest_side = greatest(width, height, lit(max_side))
        n_cols, n_rows = (
            ceil(side * max_side / (longest_side * patch_size))
            for side in (width, height)
        )
        return self.attachment("image", part, n_cols * n_rows)

    def visit_audio(self, part: ContentPart) -> Column:
        """Return an audio placeholder with one token per frame, rounding to whole milliseconds."""
        milliseconds = rint(part.measure("seconds", self.costs.default_seconds) * 1000)
        n_frames = ceil(milliseconds * self.costs.tokens_per_second / 1000)
        return self.attachment("audio", part, n_frames)

    def visit_document(self, part: ContentPart) -> Column:
        """Return a placeholder for the document's pages, followed by the pieces of its nested parts.

        The ``parts`` field is ignored if it is not an array of parts.
        """
        n_tokens = ceil(part.measure("pages", 1)) * self.costs.tokens_per_page
        placeholder = self.attachment("document", part, n_tokens)
        parts, parts_type = part.field("parts")
        return (
            concat(placeholder, self.flatten(parts, parts_type))
            if is_parts_array(parts_type)
            else placeholder
        )

    def unknown(self, part: ContentPart) -> Column:
        """Return a one-token placeholder, so unsupported part types are not silently dropped."""
        return self.attachment("unknown", part, lit(1))

    def attachment(self, kind: str, part: ContentPart, n_tokens: Column) -> Column:
        """Build the ``<|kind|>`` placeholder with the part's URI and token count."""
        return piece(kind, lit(f"<|{kind}|>"), part.text("uri"), n_tokens)

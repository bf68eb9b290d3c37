"""Apply a chat template to conversations of typed content parts for training, using only Spark SQL functions.

A turn consists of ``<|im_start|>role``, a newline, its parts one per line, and ``<|im_end|>`` plus a newline.
Text parts are rendered inline. Images, audio and documents are rendered as placeholders such as ``<|image|>``,
and are recorded with their URI and the number of tokens that the model will expand them to.

Every special token begins with ``<|``. Text is escaped by inserting a backslash between those two characters,
in addition to any already there. This prevents text from injecting a turn and keeps the escaping reversible.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from wagewright.operators.running import MAX_GROUP_ROWS, rank_rows, slices_needed
from wagewright.schema import quote

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"
SEGMENT_TURNS = 10_000

# Schema of a content part. Fields missing from the input are filled with null.
PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "double",
    "height": "double",
    "seconds": "double",
    "pages": "double",
}


@dataclass(frozen=True)
class PartVisitor:
    """Renders a content part by type. Adjust the token rates or override a ``visit_`` method to suit a model.

    A null, non-positive or non-finite size counts as one patch, audio token or page.
    """

    patch_pixels: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """Return a struct of the part's rendered ``text``, ``type``, ``uri`` and expanded ``tokens`` count.

        The type defaults to text, and a null part is treated as empty text.
        """
        part_type = F.coalesce(F.lower(part["type"]), F.lit("text"))
        return (
            F.when(part_type == "text", self.visit_text(part))
            .when(part_type == "image", self.visit_image(part))
            .when(part_type == "audio", self.visit_audio(part))
            .when(part_type == "document", self.visit_document(part))
            .otherwise(self.visit_unknown(part))
        )

    def visit_text(self, part: Column) -> Column:
        return _build_rendered_part(
            escape(F.coalesce(part["text"], F.lit(""))), "text", F.lit(None), F.lit(0)
        )

    def visit_image(self, part: Column) -> Column:
        patches = _ceil_or_one(part["width"] / self.patch_pixels) * _ceil_or_one(
            part["height"] / self.patch_pixels
        )
        return render_placeholder("image", part, patches)

    def visit_audio(self, part: Column) -> Column:
        return render_placeholder(
            "audio", part, _ceil_or_one(part["seconds"] * self.audio_tokens_per_second)
        )

    def visit_document(self, part: Column) -> Column:
        return render_placeholder(
            "document", part, _ceil_or_one(part["pages"]) * self.tokens_per_page
        )

    def visit_unknown(self, part: Column) -> Column:
        return render_placeholder("attachment", part, F.lit(1))


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    segment_turns: int = SEGMENT_TURNS,
    max_group_rows: int = MAX_GROUP_ROWS,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    content_column: str = "text",
) -> DataFrame:
    """Format turns, whose content is a string or an array of parts, into one row per conversation.

    * ``conv_id``, ``segment`` and the formatted ``text``. A conversation longer than ``segment_turns`` is split into
      segments, numbered from 0, whose texts concatenate to the full text. Offsets are relative to the segment.
    * ``loss_spans``: offsets of each assistant turn's content, from ``start`` to ``end`` (exclusive) in code points
      and from ``byte_start`` to ``byte_end`` in UTF-8 bytes.
    * ``attachments``: in placeholder order, each with its zero-based ``turn`` and ``part`` indices,
      ``type``, ``uri`` and ``tokens``. ``attachment_tokens`` is the total token count.

    Turns are sorted by turn number (nulls last), then by role and content; duplicate rows are kept. A null role
    or content is treated as empty. Rows with a null ID form one conversation. A conversation with more than
    ``max_group_rows`` turns is sorted across multiple tasks, and no task collects more than a segment.
    """
    rendered = turns.select(
        turns[quote(id_column)].alias("conv_id"),
        turns[quote(turn_column)].alias("turn"),
        F.coalesce(turns[quote(role_column)].cast("string"), F.lit("")).alias("role"),
        F.transform(
            _normalize_content_parts(turns, content_column), visitor.visit
        ).alias("parts"),
    ).select(
        "conv_id",
        "turn",
        "role",
        F.concat_ws("\n", "parts.text").alias("content"),
        F.expr(
            "filter(transform(parts, (p, i) -> struct(i AS part, p.type, p.uri, p.tokens)), p -> p.type != 'text')"
        ).alias("attachments"),
    )
    order = [F.asc_nulls_last("turn"), "role", "content", "attachments"]
    ranked = rank_rows(
        rendered,
        ["conv_id"],
        order,
        "rank",
        slices_needed(rendered, ["conv_id"], max_group_rows),
    )
    segment_exprs = [
        f"(rank - 1) div {segment_turns} AS segment",
        f"int((rank - 1) % {segment_turns}) AS position",
    ]
    segmented = _add_turn_offsets(ranked.selectExpr("*", *segment_exprs))
    conversations = segmented.groupBy("conv_id", "segment").agg(
        F.sort_array(F.collect_list("turn")).alias("turns")
    )
    attachments = F.flatten("turns.attachments")
    total_tokens = F.aggregate(
        attachments["tokens"], F.lit(0).cast("bigint"), F.try_add
    )
    return conversations.select(
        "conv_id",
        "segment",
        F.concat_ws("", "turns.text").alias("text"),
        F.array_compact("turns.loss_span").alias("loss_spans"),
        attachments.alias("attachments"),
        total_tokens.alias("attachment_tokens"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text back into an array of turns with their ``role`` and unescaped ``text``."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        content = F.substr(turn, F.length(header) + 2)
        role = F.url_decode(F.substr(header, F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape(content).alias("text"))

    return F.transform(
        F.array_remove(F.split(text, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped substrings of the formatted text covered by ``loss_spans``, in order."""

    def extract_spans(encoded: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = span["byte_start"] + 1
            length = span["byte_end"] - span["byte_start"]
            return unescape(
                F.substring(encoded, start.cast("int"), length.cast("int")).cast(
                    "string"
                )
            )

        return F.transform(loss_spans, extract_span)

    # Encode the text once and slice by byte offset; slicing by code point would rescan it for every span.
    return F.transform(F.array(text.cast("binary")), extract_spans)[0]


def escape(text: Column) -> Column:
    """Escape every ``<|`` with a backslash. Reversed by ``unescape``."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def render_placeholder(part_type: str, part: Column, tokens: Column) -> Column:
    """Build the visitor result for a part that is rendered as ``<|part_type|>`` and expands to ``tokens``."""
    return _build_rendered_part(
        F.lit(f"<|{part_type}|>"), part_type, part["uri"], tokens
    )


def _build_rendered_part(
    text: Column, part_type: str, uri: Column, tokens: Column
) -> Column:
    uri = uri.cast("string")
    tokens = tokens.cast("bigint")
    return F.struct(
        text.alias("text"),
        F.lit(part_type).alias("type"),
        uri.alias("uri"),
        tokens.alias("tokens"),
    )


def _ceil_or_one(value: Column) -> Column:
    return F.when((value > 0) & (value < 2**31), F.ceil(value)).otherwise(1)


def _normalize_content_parts(turns: DataFrame, content_column: str) -> Column:
    """Convert the content to an array of parts with all ``PART_FIELDS``. A string becomes a single text part."""
    content = turns[quote(content_column)]
    content_type = turns.select(content).schema[0].dataType
    if isinstance(content_type, ArrayType):
        input_fields = content_type.elementType.names
        parts = F.coalesce(content, F.array())
    else:
        input_fields = ["text"]
        parts = F.array(F.struct(content.alias("text")))

    def conform_to_schema(part: Column) -> Column:
        values = {
            name: part[name] if name in input_fields else F.lit(None)
            for name in PART_FIELDS
        }
        return F.struct(
            *[
                value.try_cast(PART_FIELDS[name]).alias(name)
                for name, value in values.items()
            ]
        )

    return F.transform(parts, conform_to_schema)


def _add_turn_offsets(rendered: DataFrame) -> DataFrame:
    """Build a ``turn`` struct for each row, with its position and its content offsets within the segment's text."""
    window = (
        Window.partitionBy("conv_id", "segment")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Percent-encoding leaves ordinary roles unchanged and keeps newlines and special tokens out of the header.
    text = F.concat(
        F.lit(TURN_START), F.url_encode("role"), F.lit("\n"), "content", F.lit(TURN_END)
    )
    with_offsets = rendered.withColumns(
        {
            "end": F.sum(F.length(text)).over(window) - len(TURN_END),
            "byte_end": F.sum(F.octet_length(text)).over(window) - len(TURN_END),
        }
    )
    span = "struct(end - length(content) AS start, end, byte_end - octet_length(content) AS byte_start, byte_end)"
    attachments = "transform(attachments, a -> struct(position AS turn, a.part, a.type, a.uri, a.tokens))"
    turn = F.struct(
        "position",
        text.alias("text"),
        F.when(F.col("role") == TRAINED_ROLE, F.expr(span)).alias("loss_span"),
        F.expr(attachments).alias("attachments"),
    )
    return with_offsets.select("conv_id", "segment", turn.alias("turn"))

"""Format canonical turns as training text with a loss mask, and parse them back, using native Spark expressions."""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    row_number,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from ledgerhound.llm.columns import other_columns

_SPANS_SCHEMA = (
    "array<struct<start: long, end: long, start_byte: long, end_byte: long>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as ``start``, role, ``separator``, text, ``end`` and a newline.

    Inside roles and texts, these markers and the ``reserved`` strings are escaped by inserting a backslash after their
    first character, in addition to any already there. This prevents turn injection and leaves other text unchanged.
    """

    start: str = "<|im_start|>"
    separator: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    # Control strings used by other common templates and tokenizers.
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        special = {"\\", *(control[:1] for control in self.controls)}
        if any(
            len(control) < 2 or control[0] == "\\" or special & set(control[1:])
            for control in self.controls
        ):
            raise ValueError(
                "control strings need two characters or more, no backslash, and no first character within"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.start, self.separator, self.end, *self.reserved

    def _before_rest(self, prefix: str) -> str:
        """Build a regex of ``prefix`` ({} is a control string's first character) plus a lookahead for the rest."""
        parts = (
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        )
        return "|".join(
            rf"{prefix.format(first)}(?=\\*+{rest})" for first, rest in parts
        )

    def escape(self, text: Column) -> Column:
        first_chars = "".join(
            sorted({re.escape(control[0]) for control in self.controls})
        )
        return regexp_replace(
            text, f"[{first_chars}](?:{self._before_rest('(?<={})')})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(
            text, r"\\(?:" + self._before_rest(r"(?<={}\\)") + ")", ""
        )

    def parse(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(raw_turn: Column) -> Column:
            role = substr(
                substring_index(raw_turn, self.separator, 1), lit(len(self.start) + 1)
            )
            text = substring_index(raw_turn, self.separator, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(
            array_remove(split(formatted, re.escape(self.end) + r"\n"), ""), parse_turn
        )

    def learned_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract and unescape the text covered by each span of the loss mask."""

        def extract_span(span: Column) -> Column:
            start = span["start_byte"] + 1
            num_bytes = span["end_byte"] - span["start_byte"]
            span_bytes = substring(
                formatted.cast("binary"), start.cast("int"), num_bytes.cast("int")
            )
            return self.unescape(span_bytes.cast("string"))

        return transform(loss_spans, extract_span)


def _span_struct(
    start: Column, end: Column, start_byte: Column, end_byte: Column
) -> Column:
    return struct(
        start.alias("start"),
        end.alias("end"),
        start_byte.alias("start_byte"),
        end_byte.alias("end_byte"),
    )


def format_turns(df: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Render each row's ``turns`` as ``formatted`` text and add ``loss_spans`` for the template's ``learned_roles``.

    Spans are half-open, with both code point and UTF-8 byte offsets. Returns one row per input row, without a shuffle.
    Null ``turns`` produce an empty string, and a null role or text is treated as empty.
    """

    def escape_turn(turn: Column) -> Column:
        role, text = (
            template.escape(coalesce(turn[name], lit(""))) for name in ("role", "text")
        )
        header = concat(lit(template.start), role, lit(template.separator))
        in_loss_mask = turn["role"].isin(*template.learned_roles)
        return struct(
            header.alias("head"), text.alias("text"), in_loss_mask.alias("learned")
        )

    def make_state(num_chars: Column, num_bytes: Column, spans: Column) -> Column:
        return struct(
            num_chars.cast("long").alias("chars"),
            num_bytes.cast("long").alias("size"),
            spans.alias("spans"),
        )

    def add_turn(acc: Column, turn: Column) -> Column:
        start = acc["chars"] + length(turn["head"])
        start_byte = acc["size"] + octet_length(turn["head"])
        end = start + length(turn["text"])
        end_byte = start_byte + octet_length(turn["text"])
        spans = when(
            turn["learned"],
            array_append(acc["spans"], _span_struct(start, end, start_byte, end_byte)),
        )
        return make_state(
            end + len(suffix),
            end_byte + len(suffix.encode()),
            spans.otherwise(acc["spans"]),
        )

    def render(turns: Column) -> Column:
        turn_texts = transform(
            turns, lambda turn: concat(turn["head"], turn["text"], lit(suffix))
        )
        spans = aggregate(
            turns, make_state(lit(0), lit(0), array().cast(_SPANS_SCHEMA)), add_turn
        )["spans"]
        return struct(
            array_join(turn_texts, "").alias("formatted"), spans.alias("loss_spans")
        )

    suffix = template.end + "\n"
    turns = transform(coalesce("turns", array()), escape_turn)
    rendered = inline(transform(array(turns), render))
    return df.select(*other_columns(df, ["formatted", "loss_spans"]), rendered)


def format_conversations(
    df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key_col: str = "conv_id",
    order_col: str = "turn",
) -> DataFrame:
    """Apply ``format_turns`` to conversations that span multiple rows, returning one row per ``key_col`` value.

    Rows are ordered by ``order_col``, nulls last, with ties broken by role and text. Duplicate rows are kept, and rows
    with a null key are dropped. Each conversation must fit in a single column value; split very long logs across
    multiple keys, or format them row by row.
    """
    sort_key = struct(
        isnull(order_col), col(order_col).alias("position"), "turns"
    ).alias("order")
    keyed = df.filter(isnotnull(key_col)).select(
        col(key_col).alias("key"), sort_key, "turns"
    )
    window = Window.partitionBy("key").orderBy("order")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    with_offsets = format_turns(keyed, template).withColumns(
        {
            "place": row_number().over(window),
            "chars": coalesce(
                F.sum(length("formatted")).over(preceding_window), lit(0)
            ),
            "size": coalesce(
                F.sum(octet_length("formatted")).over(preceding_window), lit(0)
            ),
        }
    )

    def shift_span(span: Column) -> Column:
        chars, nbytes = col("chars"), col("size")
        return _span_struct(
            span["start"] + chars,
            span["end"] + chars,
            span["start_byte"] + nbytes,
            span["end_byte"] + nbytes,
        )

    fragment = struct(
        "place", "formatted", transform("loss_spans", shift_span).alias("spans")
    )
    return (
        with_offsets.groupBy("key")
        .agg(sort_array(collect_list(fragment)).alias("pieces"))
        .select(
            col("key").alias(key_col),
            array_join("pieces.formatted", "").alias("formatted"),
            flatten("pieces.spans").alias("loss_spans"),
        )
    )

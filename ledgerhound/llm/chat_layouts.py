"""Normalize chat records with different layouts into canonical turns, using native Spark expressions.

A record's schema fingerprint is a hash of its nested field paths. It selects a declared layout, which maps fields to
roles and texts. Fields that no layout references, such as ids and ratings, do not affect the fingerprint.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    lit,
    map_entries,
    map_from_arrays,
    nullif,
    sort_array,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from ledgerhound.llm.columns import other_columns, unique_column_name

TURNS_SCHEMA = "array<struct<role: string, text: string>>"


def _get_variant_string(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _get_variant_array(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "array<variant>")


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class FixedRoleTurn:
    """Maps the ``text`` field to a turn with a fixed role. A non-empty ``addition`` is appended after a blank line.

    An ``optional`` turn is omitted when its field is missing or empty.
    """

    role: str
    text: str
    addition: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each field path that this turn reads to whether it is required."""
        return {self.text: not self.optional} | (
            {self.addition: False} if self.addition else {}
        )

    def turns(self, record: Column) -> Column:
        text = concat_ws(
            "\n\n",
            *(
                nullif(_get_variant_string(record, path), lit(""))
                for path in self.paths()
            ),
        )
        turns = array(_turn_struct(lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessageTurns:
    """Maps each element of the ``within`` array to a turn, or the record itself if ``within`` is None.

    If ``part`` is set, the text field is an array of content parts, and their non-null ``part`` values are joined.
    """

    within: str | None
    role: str
    text: str
    part: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        prefix = f"{self.within}[]." if self.within else ""
        return {
            prefix + self.role: True,
            prefix + self.text + (f"[].{self.part}" if self.part else ""): True,
        }

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _get_variant_string(message, self.role)
            text = _get_variant_string(message, self.text)
            if self.role_names:
                role_map = map_from_arrays(
                    lit(list(self.role_names)), lit(list(self.role_names.values()))
                )
                role = coalesce(try_element_at(role_map, role), role)
            if self.part:
                parts = transform(
                    _get_variant_array(message, self.text),
                    lambda part: _get_variant_string(part, self.part),
                )
                text = coalesce(array_join(parts, ""), text)
            return _turn_struct(role, text)

        return transform(
            _get_variant_array(record, self.within) if self.within else array(record),
            parse_message,
        )


Layout = Sequence[FixedRoleTurn | MessageTurns]

_SYSTEM_TURN = FixedRoleTurn("system", "system", optional=True)
# Common layouts of instruction and chat datasets. If several match a record, the first takes precedence.
LAYOUTS: dict[str, Layout] = {
    "message_parts": (
        _SYSTEM_TURN,
        MessageTurns("messages", "role", "content", part="text"),
    ),
    "messages": (_SYSTEM_TURN, MessageTurns("messages", "role", "content")),
    "speakers": (
        _SYSTEM_TURN,
        MessageTurns(
            "conversations",
            "from",
            "value",
            role_names={"human": "user", "gpt": "assistant"},
        ),
    ),
    "instruction": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", "instruction", "input"),
        FixedRoleTurn("assistant", "output"),
    ),
    "instruction_context": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", "instruction", "context"),
        FixedRoleTurn("assistant", "response"),
    ),
    "prompt_completion": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "completion"),
    ),
    "prompt_response": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", "prompt"),
        FixedRoleTurn("assistant", "response"),
    ),
    "question_answer": (
        _SYSTEM_TURN,
        FixedRoleTurn("user", "question", "context"),
        FixedRoleTurn("assistant", "answer"),
    ),
    "single_turn": (MessageTurns(None, "role", "text"),),
}


def field_paths(record: Column, max_depth: int) -> Column:
    """Return a variant's distinct leaf paths, such as ``messages[].role``, up to ``max_depth`` levels of nesting."""

    def make_node(path: Column, value: Column) -> Column:
        return struct(path.alias("path"), value.alias("value"))

    def expand_node(parent: Column) -> Column:
        path, value = parent["path"], parent["value"]
        entries = map_entries(try_variant_get(value, "$", "map<string, variant>"))
        items = try_variant_get(value, "$", "array<variant>")
        return coalesce(
            transform(
                entries,
                lambda entry: make_node(
                    concat_ws(".", path, entry["key"]), entry["value"]
                ),
            ),
            transform(
                items, lambda item: make_node(concat_ws("", path, lit("[]")), item)
            ),
            array(parent),
        )

    nodes = array(make_node(lit(None).cast("string"), record))
    for _ in range(max_depth):
        nodes = flatten(transform(nodes, expand_node))
    return array_distinct(nodes["path"])


def _schema_fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(sort_array(paths), "\n"))


def _enumerate_path_sets(layout: Layout) -> Iterator[list[str]]:
    """Yield every valid combination of field paths for a layout."""
    paths = {
        path: required for source in layout for path, required in source.paths().items()
    }
    # A record may mix plain-text messages with multipart messages.
    paths |= {
        path.rpartition("[].")[0]: False for path in paths if path.count("[]") > 1
    }
    optional = [path for path, required in paths.items() if not required]
    for size in range(len(optional) + 1):
        yield from (
            [path for path in paths if path not in omitted]
            for omitted in combinations(optional, size)
        )


def normalize_turns(
    df: DataFrame, column: str = "record", layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Add each record's schema ``fingerprint``, matching ``layout`` name and normalized ``turns`` (role, text).

    ``column`` may be a JSON string, a variant or a struct. Returns one row per input row, without a shuffle. A null
    role or text becomes an empty string. Null, malformed and unmatched records get a null layout and null turns;
    group them by fingerprint to find undeclared layouts. Null struct fields are treated as missing.
    """
    all_paths = sorted(
        {
            path
            for layout in layouts.values()
            for paths in _enumerate_path_sets(layout)
            for path in paths
        }
    )
    max_depth = max(1 + path.count(".") + path.count("[]") for path in all_paths)
    source = col(column)
    dtype = df.schema[column].dataType.typeName()
    parsed = (
        source
        if dtype == "variant"
        else try_parse_json(source if dtype == "string" else to_json(source))
    )

    record = col(variant_col := unique_column_name(df, "variant"))
    matched_layout, turns = lit(None), lit(None)
    for name, layout in reversed(layouts.items()):
        expected = (
            _schema_fingerprint(lit(paths).cast("array<string>"))
            for paths in _enumerate_path_sets(layout)
        )
        matched_layout = when(col("fingerprint").isin(*expected), name).otherwise(
            matched_layout
        )
        turns = when(
            col("layout") == name, concat(*(part.turns(record) for part in layout))
        ).otherwise(turns)
    fingerprint = _schema_fingerprint(
        array_intersect(field_paths(record, max_depth), lit(all_paths))
    )
    return (
        df.select(
            *other_columns(df, ["fingerprint", "layout", "turns"]),
            parsed.alias(variant_col),
        )
        # Wrap the fingerprint in a generator so that it is evaluated only once, regardless of downstream filters.
        .withColumn("fingerprint", explode(array(fingerprint)))
        .withColumn("layout", matched_layout)
        .withColumn("turns", turns.cast(TURNS_SCHEMA))
        .drop(variant_col)
    )

"""Normalize JSON records with different layouts into chat turns, using only built-in DataFrame functions.

A record's schema fingerprint is a hash of its sorted nested field paths, such as `messages[].role`. Each distinct
fingerprint is assigned the declared layout that reads the most of its paths, and records are then joined to their
layout on the fingerprint. Supporting a new dataset only requires declaring a new `Layout`.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_except,
    array_intersect,
    array_join,
    array_max,
    array_remove,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    format_string,
    from_json,
    isnull,
    least,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    replace,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from txscore.llm.corpus import salted_left_join, let
from txscore.llm.scratch import materialize
from txscore.runtime import fits_broadcast

TURNS_TYPE = "array<struct<role: string, text: string>>"
# Matches field names and brackets in the output of `schema_of_variant`.
SCHEMA_TOKEN_PATTERN = r"(?:`[^`]*+`)++: |\w++: |OBJECT<|ARRAY<|>"
JSON_TOKEN_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[^"]++|"'
# Spark's variant parser rejects very long strings, so strings over this many bytes are parsed separately.
LONG_STRING_THRESHOLD = 2**16
ADDED_COLUMNS = ("fingerprint", "layout", "problem")


@dataclass(frozen=True)
class FieldTurn:
    """Maps `fields`, joined by blank lines, to a single turn for `role`. Produces no turn if all fields are null."""

    role: str
    fields: tuple[str, ...]

    def paths(self) -> set[str]:
        """Return the field paths this mapping reads."""
        return set(self.fields)

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a parsed record."""
        values = array_compact(
            array(*(_get_string_field(record, path) for path in self.fields))
        )
        turn = _turn(lit(self.role), array_join(array_remove(values, ""), "\n\n"))
        return array_repeat(turn, least(size(values), lit(1)))


@dataclass(frozen=True)
class ListTurns:
    """Maps each element of the `items` array to a turn using its `role` and `text` fields. `roles` renames roles."""

    items: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> set[str]:
        """Return the field paths this mapping reads."""
        return {f"{self.items}[].{self.role}", f"{self.items}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        """Extract the array of turns from a parsed record."""

        def to_turn(item: Column) -> Column:
            source_role = _get_string_field(item, self.role)
            role_cases = (
                when(source_role == old, new) for old, new in self.roles.items()
            )
            return _turn(
                coalesce(*role_cases, source_role), _get_string_field(item, self.text)
            )

        items = try_variant_get(record, f"$.{self.items}", "array<variant>")
        return coalesce(transform(items, to_turn), array().cast(TURNS_TYPE))


@dataclass(frozen=True)
class Layout:
    """A mapping from fields to turns. It matches records that have every path it reads, except `optional` ones."""

    name: str
    parts: tuple[FieldTurn | ListTurns, ...]
    optional: tuple[str, ...] = ("system",)

    def paths(self) -> set[str]:
        """Return the field paths this layout reads."""
        return set().union(*(part.paths() for part in self.parts))


def _question_answer_turns(
    question_fields: tuple[str, ...], answer_field: str
) -> tuple[FieldTurn, ...]:
    return (
        SYSTEM_TURN,
        FieldTurn("user", question_fields),
        FieldTurn("assistant", (answer_field,)),
    )


SYSTEM_TURN = FieldTurn("system", ("system",))
LAYOUTS = (
    Layout("messages", (SYSTEM_TURN, ListTurns("messages", "role", "content"))),
    Layout(
        "speakers",
        (
            SYSTEM_TURN,
            ListTurns(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
    Layout("thread", (ListTurns("thread.posts", "author.role", "body.text"),)),
    Layout(
        "instruction",
        _question_answer_turns(("instruction", "input"), "output"),
        optional=("system", "input"),
    ),
    Layout("prompt_completion", _question_answer_turns(("prompt",), "completion")),
    Layout("prompt_response", _question_answer_turns(("prompt",), "response")),
    Layout(
        "question_answer",
        _question_answer_turns(("context", "question"), "answer"),
        optional=("system", "context"),
    ),
)


def normalize_turns(
    df: DataFrame,
    column: str = "record",
    layouts: Sequence[Layout] = LAYOUTS,
    output_col: str = "turns",
) -> DataFrame:
    """Parse the JSON in `column` into turns (`role`, `text`) in `output_col`; add `fingerprint`, `layout`, `problem`.

    Existing columns with those names are replaced. A null role or text in a list becomes an empty string, and text
    length is unlimited. Records that cannot be converted are kept, with `problem` set to 'missing', 'unreadable' or
    'unknown_layout'. Records are converted row by row, so a long conversation may be split across many records.
    `df` is scanned twice.
    """
    lookup_df = materialize(
        profile_schemas(df, column, layouts).select("fingerprint", "layout")
    )
    parsed = df.select(
        struct("*").alias("row"), _parse_json(col(column)), F.hash(column)
    )
    parsed = parsed.toDF("row", "record", "draw").withColumn(
        "fingerprint", _fingerprint(field_paths(col("record")))
    )
    joined = salted_left_join(
        parsed,
        lookup_df,
        ["fingerprint"],
        spread_by="draw",
        small=fits_broadcast(lookup_df),
    )

    layout_cases = (
        when(
            col("layout") == layout.name,
            concat(*(part.turns(col("record")) for part in layout.parts)),
        )
        for layout in layouts
    )
    text = col("row")[column]
    problem = (
        when(text.isNull(), "missing")
        .when(isnull("record"), "unreadable")
        .otherwise("unknown_layout")
    )
    converted = joined.withColumns(
        {
            "problem": when(isnull("layout"), problem),
            "turns": _restore_long_strings(coalesce(*layout_cases), text),
        }
    )
    passthrough_cols = (
        col("row")[name].alias(name)
        for name in df.drop(*ADDED_COLUMNS, output_col).columns
    )
    return converted.select(
        *passthrough_cols, *ADDED_COLUMNS, col("turns").alias(output_col)
    )


def profile_schemas(
    df: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return the `paths`, `records` count and best `layout` (or null) per `fingerprint`. Earlier layouts win ties."""
    if not layouts or len({layout.name for layout in layouts}) < len(layouts):
        raise ValueError("layouts with different names are needed")
    paths_df = df.select(field_paths(_parse_json(col(column))).alias("paths"))
    counts_df = paths_df.groupBy("paths").agg(count("*").alias("records"))

    def score_layout(index: int, layout: Layout) -> Column:
        missing_paths = array_except(
            _string_array_literal(layout.paths() - set(layout.optional)), "paths"
        )
        num_matched = size(
            array_intersect(_string_array_literal(layout.paths()), "paths")
        )
        score = struct(
            num_matched.alias("read"),
            lit(-index).alias("priority"),
            lit(layout.name).alias("name"),
        )
        return when(size(missing_paths) == 0, score)

    best = array_max(
        array(*(score_layout(index, layout) for index, layout in enumerate(layouts)))
    )["name"]
    return counts_df.select(
        _fingerprint(col("paths")).alias("fingerprint"),
        "paths",
        "records",
        best.alias("layout"),
    )


def field_paths(record: Column) -> Column:
    """Return the sorted paths of all fields in a variant, at any depth. Nulls and scalars give an empty array."""

    def visit_token(state: Column, token: Column) -> Column:
        current = state["here"]
        parents = state["parents"]
        paths = state["paths"]
        name = replace(regexp_replace(token, r"\A`|`?: \z", ""), lit("``"), lit("`"))
        path = concat_ws(".", nullif(try_element_at(parents, lit(-1)), lit("")), name)
        return (
            when(
                token == "OBJECT<",
                _traversal_state(current, array_append(parents, current), paths),
            )
            .when(
                token == "ARRAY<",
                _traversal_state(
                    concat(current, lit("[]")), array_append(parents, current), paths
                ),
            )
            .when(
                token == ">",
                _traversal_state(
                    current, F.slice(parents, 1, size(parents) - 1), paths
                ),
            )
            .otherwise(_traversal_state(path, parents, array_append(paths, path)))
        )

    tokens = regexp_extract_all(
        coalesce(schema_of_variant(record), lit("")), lit(SCHEMA_TOKEN_PATTERN), 0
    )
    initial_state = _traversal_state(
        lit(""), _string_array_literal(set()), _string_array_literal(set())
    )
    return aggregate(
        tokens, initial_state, visit_token, lambda state: sort_array(state["paths"])
    )


def _parse_json(text: Column) -> Column:
    """Parse JSON as a variant. Long strings become placeholders: the token index between two hashes of the text."""

    def mask_token(marker: Column, token: Column, index: Column) -> Column:
        is_long = token.startswith('"') & (octet_length(token) > LONG_STRING_THRESHOLD)
        return when(
            is_long, format_string('"%s%d%s"', marker, index, marker)
        ).otherwise(token)

    tokens = let(
        sha2(text, 256),
        lambda marker: transform(
            _tokenize_json(text), lambda x, i: mask_token(marker, x, i)
        ),
    )
    return try_parse_json(
        when(
            octet_length(text) > LONG_STRING_THRESHOLD, array_join(tokens, "")
        ).otherwise(text)
    )


def _restore_long_strings(turns: Column, text: Column) -> Column:
    """Replace the placeholders inserted by `_parse_json` with the original strings from the JSON `text`."""

    def restore_value(source: Column, value: Column) -> Column:
        def resolve_part(part: Column, index: Column) -> Column:
            json_array = concat(lit("["), source["tokens"][part.cast("int")], lit("]"))
            original = from_json(
                json_array, "array<string>", {"maxStringLen": str(2**31 - 1)}
            )[0]
            return when(index % 2 == 1, original).otherwise(part)

        parts = transform(split(value, source["marker"]), resolve_part)
        return when(source.isNull(), value).otherwise(array_join(parts, ""))

    def restore_turn(source: Column, turn: Column) -> Column:
        return _turn(
            restore_value(source, turn["role"]), restore_value(source, turn["text"])
        )

    tokenized = struct(
        _tokenize_json(text).alias("tokens"), sha2(text, 256).alias("marker")
    )
    return let(
        when(octet_length(text) > LONG_STRING_THRESHOLD, tokenized),
        lambda source: transform(turns, lambda turn: restore_turn(source, turn)),
    )


def _tokenize_json(text: Column) -> Column:
    return regexp_extract_all(text, lit(JSON_TOKEN_PATTERN), 0)


def _traversal_state(current: Column, parents: Column, paths: Column) -> Column:
    return struct(current.alias("here"), parents.alias("parents"), paths.alias("paths"))


def _fingerprint(paths: Column) -> Column:
    return sha2(to_json(paths), 256)


def _string_array_literal(values: set[str]) -> Column:
    return lit(sorted(values)).cast("array<string>")


def _get_string_field(value: Column, path: str) -> Column:
    return try_variant_get(value, f"$.{path}", "string")


def _turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )

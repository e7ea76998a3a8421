"""Render chat turns as training text with a loss mask and parse it back, using only built-in DataFrame functions."""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_remove,
    array_size,
    col,
    concat,
    decode,
    encode,
    get,
    inline,
    length,
    lit,
    log2,
    nvl,
    replace,
    sequence,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    zip_with,
)

from txscore.functions.sql import quoted
from txscore.llm.chat_layouts import LAYOUTS, Layout, normalize_turns
from txscore.llm.corpus import let

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as `opening`, role, `separator`, text, `closing`. Loss applies only to `trained_roles` text.

    In roles and texts, a backslash is escaped as `\\0`, the opening marker as `\\1` and the closing marker as `\\2`
    (both matched without surrounding whitespace). In roles, the separator is also escaped as `\\3`. This prevents
    text from injecting a turn and keeps rendering reversible.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        if any(
            not marker or ESCAPE in marker or marker[0].isdigit()
            for marker in self._role_controls[1:]
        ):
            raise ValueError(
                "a marker may not be blank, hold a backslash or start with a digit"
            )
        for marker in (self.separator, self.closing):
            if any(marker.startswith(marker[-size:]) for size in range(1, len(marker))):
                raise ValueError(
                    f"{marker!r} ends as it starts, so it could be found too early"
                )
        if self.closing.strip() in self.opening + self.separator:
            raise ValueError("the closing must differ from the other markers")

    def render(self, turns: Column) -> Column:
        """Render turns as a struct of `formatted` text and `loss_spans`, which are [`start`, `end`) in code points."""

        def escape_turn(turn: Column) -> Column:
            header = concat(
                lit(self.opening),
                _escape(turn["role"], self._role_controls),
                lit(self.separator),
            )
            body = _escape(turn["text"], self._text_controls)
            is_trained = turn["role"].isin(*self.trained_roles)
            return struct(
                header.alias("head"), body.alias("body"), is_trained.alias("trained")
            )

        def get_loss_span(turn: Column, line_end: Column) -> Column:
            end = line_end - len(self.closing)
            return when(
                turn["trained"],
                struct((end - length(turn["body"])).alias("start"), end.alias("end")),
            )

        def concat_turns(escaped: Column) -> Column:
            lines = transform(
                escaped,
                lambda turn: concat(turn["head"], turn["body"], lit(self.closing)),
            )
            spans = array_compact(
                zip_with(
                    escaped, let(transform(lines, length), _prefix_sums), get_loss_span
                )
            )
            return struct(
                array_join(lines, "").alias("formatted"), spans.alias("loss_spans")
            )

        return let(transform(turns, escape_turn), concat_turns)

    def parse(self, formatted: Column) -> Column:
        """Parse rendered text back into turns."""

        def parse_turn(line: Column) -> Column:
            content = substr(line, lit(len(self.opening) + 1))
            role = substring_index(content, self.separator, 1)
            text = substr(content, length(role) + len(self.separator) + 1)
            role = _unescape(role, self._role_controls)
            text = _unescape(text, self._text_controls)
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            array_remove(split(formatted, rf"\Q{self.closing}\E"), ""), parse_turn
        )

    def masked_text(self, formatted: Column, spans: Column) -> Column:
        """Return the unescaped text of all loss spans, concatenated without a separator."""

        def extract_span(utf32: Column, span: Column) -> Column:
            span_bytes = substr(
                utf32, 4 * span["start"] + 1, 4 * (span["end"] - span["start"])
            )
            return decode(concat(lit(codecs.BOM_UTF32_BE), span_bytes), "UTF-32")

        # UTF-32 uses four bytes per code point, so a span can be sliced without scanning the preceding text.
        texts = let(
            encode(formatted, "UTF-32"),
            lambda utf32: transform(spans, lambda x: extract_span(utf32, x)),
        )
        return _unescape(array_join(texts, ""), self._text_controls)

    @property
    def _text_controls(self) -> tuple[str, ...]:
        return ESCAPE, self.opening.strip(), self.closing.strip()

    @property
    def _role_controls(self) -> tuple[str, ...]:
        return *self._text_controls, self.separator


def format_chats(
    df: DataFrame,
    column: str = "record",
    template: ChatTemplate = ChatTemplate(),
    layouts: Sequence[Layout] = LAYOUTS,
) -> DataFrame:
    """Add or replace the `fingerprint`, `layout`, `problem`, `formatted` and `loss_spans` columns for JSON records.

    See `normalize_turns` for how records are parsed. Records with a `problem` get null `formatted` and `loss_spans`.
    A conversation split across records is the concatenation of their texts, so it is never collected into one row.
    """
    temp_col = "_" + max(df.columns, key=len)
    turns_df = normalize_turns(df, column, layouts, temp_col).drop(
        "formatted", "loss_spans"
    )
    return turns_df.select(
        "*", inline(array(template.render(col(quoted(temp_col)))))
    ).drop(temp_col)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums with a Hillis-Steele scan, since appending would copy the array for every element."""

    def scan_step(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            sums, lambda total, i: total + nvl(get(sums, i - stride), lit(0))
        )

    return aggregate(
        sequence(lit(0), log2(array_size(numbers) + 1).cast("int")), numbers, scan_step
    )


def _escape(text: Column, markers: Sequence[str]) -> Column:
    for code, marker in enumerate(markers):
        text = replace(text, lit(marker), lit(f"{ESCAPE}{code}"))
    return text


def _unescape(text: Column, markers: Sequence[str]) -> Column:
    for code, marker in reversed(list(enumerate(markers))):
        text = replace(text, lit(f"{ESCAPE}{code}"), lit(marker))
    return text

"""Rendering conversations as training text that provably parses back, in built-in functions only.

The grammar is

    conversation = turn*
    turn         = START role NEWLINE text END NEWLINE

where neither role nor text holds a control string and a role holds no newline. Inside them
``&N;`` stands for the character with the code point N, if that is a character that may need
escaping. A turn is first rendered as it is. If the parser does not recover it, it is escaped
more and more until the parser does, so ordinary text reaches the model unchanged.
"""

import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    expr,
    floor,
    format_string,
    instr,
    isnull,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    row_number,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from adloom.llm.batches import text_or_empty

# Each level also escapes what those before it do.
VERBATIM, CONTROL_STRINGS, AMPERSANDS, FIRST_CHARACTERS = range(4)


@dataclass(frozen=True)
class ChatTemplate:
    """The marks around a turn, and further strings that a tokenizer would take for control."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>",)

    def __post_init__(self):
        if not all(
            re.fullmatch(r"[^&;\d\n][^\n]*", control) for control in self.controls
        ):
            raise ValueError(
                "a control string is one line, and starts with none of & ; 0-9"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        """The strings that may not stand inside a turn."""
        return self.start, self.end, *self.reserved

    def render(self, role: Column, text: Column, level: int) -> Column:
        """One turn, escaped up to ``level``."""
        role = self._escape(role, level)
        role = _escape_control_strings(role, ["\n"]) if level > VERBATIM else role
        body = self._escape(text, level)
        return concat(lit(self.start), role, lit("\n"), body, lit(f"{self.end}\n"))

    def parse(self, formatted: Column) -> Column:
        """The turns of a text as structs of ``role`` and ``text``; null if it is ungrammatical."""
        any_control = "|".join(map(_escape_regex, self.controls))

        def turn(piece: Column) -> Column:
            inside = substr(piece, lit(len(self.start) + 1))
            opened = piece.startswith(self.start) & inside.contains("\n")
            sound = opened & ~inside.rlike(any_control)
            role = self.unescape(substring_index(inside, "\n", 1))
            text = self.unescape(substr(piece, instr(piece, "\n") + 1))
            return when(sound, struct(role.alias("role"), text.alias("text")))

        def turns(pieces: Column) -> Column:
            closed = transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)
            return when(element_at(pieces, -1) == "", closed)

        parsed = _let(split(formatted, _escape_regex(f"{self.end}\n")), turns)
        return _let(parsed, lambda found: when(~exists(found, isnull), found))

    def unescape(self, text: Column) -> Column:
        """The original of an escaped role or text."""
        for character in [*self._first_characters(), "\n", "&"]:
            text = replace(text, lit(_character_entity(character)), lit(character))
        return text

    def masked_texts(self, formatted: Column, loss_mask: Column) -> Column:
        """The unescaped texts under a loss mask, in order."""

        def cut(data: Column, span: Column) -> Column:
            part = substring(data, span["byte_start"] + 1, span["byte_length"])
            return self.unescape(part.cast("string"))

        data = formatted.cast("binary")
        return _let(
            data, lambda data: transform(loss_mask, lambda span: cut(data, span))
        )

    def _escape(self, text: Column, level: int) -> Column:
        text = _escape_control_strings(text, ["&"]) if level >= AMPERSANDS else text
        text = (
            _escape_control_strings(text, self.controls)
            if level >= CONTROL_STRINGS
            else text
        )
        return (
            _escape_control_strings(text, self._first_characters())
            if level >= FIRST_CHARACTERS
            else text
        )

    def _first_characters(self) -> list[str]:
        return sorted({control[0] for control in self.controls})


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one row per conversation.

    Beside ``formatted`` come ``n_turns``, ``escaped_turns`` and ``loss_mask``: the spans of the
    texts of ``loss_roles``, from 0, in code points and in UTF-8 bytes. The finished text is
    parsed once more, and a difference from the source would fail the job.

    With ``turns_per_part`` a conversation comes in rows of so many turn numbers, counted by
    ``part``, so that one of any length is spread over tasks. Otherwise ``part`` is 0.

    A null role or text is empty, and a null turn number comes last. Rows with equal numbers all
    stay, ordered by their rendering. Rows without ``conv_id`` form one conversation. An empty
    table gives no rows, and other columns are ignored.
    """
    role, text = col("role"), col("text")
    source = turns.select(
        "conv_id",
        (floor(col("turn") / turns_per_part) if turns_per_part else lit(0)).alias(
            "part"
        ),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    attempts = [
        template.render(role, text, level) for level in range(FIRST_CHARACTERS + 1)
    ]
    original = array(struct(role, text))
    recovered = (
        when(template.parse(attempt) == original, attempt) for attempt in attempts
    )
    rendered = source.withColumn("rendered", coalesce(*recovered)).select(
        "conv_id",
        "part",
        "turn",
        "rendered",
        (col("rendered") != attempts[VERBATIM]).alias("escaped"),
        role.isin(list(loss_roles)).alias("trained"),
        xxhash64(role, text).alias("digest"),
    )

    order = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "rendered"
    )
    span = struct(
        *_text_span(template, order, length, ""),
        *_text_span(template, order, octet_length, "byte_"),
    )
    placed = rendered.withColumns(
        {"number": row_number().over(order), "span": when(col("trained"), span)}
    )
    gathered = placed.groupBy("conv_id", "part").agg(
        expr(
            "sort_array(collect_list(struct(number, rendered, span, digest))) AS turns"
        ),
        expr("count_if(escaped) AS escaped_turns"),
    )

    whole = array_join("turns.rendered", "")
    digests = transform(
        template.parse(whole), lambda turn: xxhash64(turn.role, turn.text)
    )
    failure = format_string(
        "conversation %s does not parse back to its turns", "conv_id"
    )
    verified = when(digests == col("turns.digest"), whole).otherwise(
        raise_error(failure)
    )
    return gathered.select(
        "conv_id",
        "part",
        verified.alias("formatted"),
        array_compact("turns.span").alias("loss_mask"),
        F.size("turns").cast("long").alias("n_turns"),
        "escaped_turns",
    )


def _text_span(
    template: ChatTemplate,
    order: Window,
    measure: Callable[[Column], Column],
    prefix: str,
) -> tuple[Column, Column]:
    """The start and length of a rendered turn's text in its conversation, by ``measure``."""
    size = measure(col("rendered"))
    tail = measure(lit(f"{template.end}\n"))
    head = measure(substring_index("rendered", "\n", 1)) + 1
    through = F.sum(size).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    start = (through - size + head).cast("int")
    return start.alias(f"{prefix}start"), (size - head - tail).alias(f"{prefix}length")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return transform(array(value), use)[0]


def _character_entity(character: str) -> str:
    return f"&{ord(character)};"


def _escape_control_strings(text: Column, strings: Iterable[str]) -> Column:
    """``text`` with the first character of each of the ``strings`` in it escaped."""
    return reduce(
        lambda done, found: replace(
            done, lit(found), lit(_character_entity(found[0]) + found[1:])
        ),
        strings,
        text,
    )


def _escape_regex(text: str) -> str:
    """A Java regular expression for exactly ``text``."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)

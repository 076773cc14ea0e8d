"""A chat template implemented as SQL expressions that render turns, parse transcripts and escape markers."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    raise_error,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
)

from undertone.functions.expressions import if_else, let

_BACKSLASH = "\\"

# Escape levels for a turn's role and text.
VERBATIM, MARKERS, MARKER_STARTS = range(3)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Transcript format: a sequence of turns, each rendered as ``opening role separator text closing gap``.

    A marker is escaped by replacing its first character with a Unicode escape, as in ``\u003c/turn>``. The literal
    marker then no longer appears, so neither a tokenizer nor a substring search can mistake it for the end of a turn.
    """

    opening: str = "<turn>"
    separator: str = "\n"
    closing: str = "</turn>"
    gap: str = "\n"

    def __post_init__(self):
        for marker in (self.opening, self.separator, self.closing):
            if not marker or marker[0].isalnum() or marker[0] == _BACKSLASH:
                raise ValueError(
                    f"A marker must start with a sign other than a backslash: {marker!r}"
                )
        if (self.closing + self.gap + self.opening).index(self.opening) < len(
            self.closing + self.gap
        ):
            raise ValueError(
                f"The opening marker must not begin within the end of the turn before it: {self}"
            )

    def render(self, role: Column, text: Column, level: int) -> Column:
        """Render one turn at the given escape ``level``."""
        role = _escape(role, (self.opening, self.closing, self.separator), level)
        text = _escape(text, (self.opening, self.closing), level)
        return concat(
            lit(self.opening),
            role,
            lit(self.separator),
            text,
            lit(self.closing + self.gap),
        )

    def parse(self, transcript: Column) -> Column:
        """Parse a transcript into the ``role`` and ``text`` of each turn.

        Every opening marker starts a turn, which ends at its first closing marker.
        """

        def parse_turn(body: Column) -> Column:
            role = substring_index(body, self.separator, 1)
            text = substr(body, length(role) + len(self.separator) + 1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        segments = F.filter(
            split(transcript, re.escape(self.opening)), lambda _, index: index > 0
        )
        return transform(
            transform(
                segments, lambda segment: substring_index(segment, self.closing, 1)
            ),
            parse_turn,
        )

    def unescape(self, content: Column) -> Column:
        """Restore an escaped role or text to its original value."""
        for character in dict.fromkeys(
            (self.opening[0], self.closing[0], self.separator[0], _BACKSLASH)
        ):
            content = replace(content, lit(_unicode_escape(character)), lit(character))
        return content

    def render_reversibly(self, role: Column, text: Column) -> Column:
        """Render a turn at the lowest escape level that round-trips through the parser.

        Returns:
            A struct of the ``rendered`` turn and the escape ``level`` used.
        """
        expected = array(struct(role.alias("role"), text.alias("text")))

        def try_render(level: int) -> Column:
            def check_round_trip(rendered: Column) -> Column:
                result = struct(rendered.alias("rendered"), lit(level).alias("level"))
                return if_else(self.parse(rendered) == expected, result)

            return let(self.render(role, text, level), check_round_trip)

        overlap_error = raise_error(
            lit(
                f"The markers of {self} overlap, so that no escaping can tell them apart"
            )
        )
        return coalesce(
            try_render(VERBATIM),
            try_render(MARKERS),
            try_render(MARKER_STARTS),
            overlap_error,
        )

    def text_span(self, rendered: Column) -> tuple[Column, Column]:
        """Return the zero-based offset and the length of the text within a rendered turn, in code points."""
        role = substring_index(
            substr(rendered, lit(len(self.opening) + 1)), self.separator, 1
        )
        offset = length(role) + len(self.opening + self.separator)
        return offset, length(rendered) - offset - len(self.closing + self.gap)


def _unicode_escape(character: str) -> str:
    return (
        f"\\u{ord(character):04x}"
        if ord(character) <= 0xFFFF
        else f"\\U{ord(character):08x}"
    )


def _escape(content: Column, markers: tuple[str, ...], level: int) -> Column:
    if level == VERBATIM:
        return content
    targets = markers if level == MARKERS else [marker[0] for marker in markers]
    for target in dict.fromkeys((_BACKSLASH, *targets)):
        content = replace(
            content, lit(target), lit(_unicode_escape(target[0]) + target[1:])
        )
    return content

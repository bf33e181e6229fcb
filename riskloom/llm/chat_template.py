"""Chat template column expressions for formatting and parsing turns and escaping control strings."""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    decode,
    encode,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    transform,
    zip_with,
)

from riskloom.llm.columns import evaluate_once


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as ``opening + role + after_role + text + closing``, by default ``<|user|>\\nHello</s>\\n``.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each control
    string. This prevents text from closing its turn or injecting another, and :meth:`unescape` reverses it losslessly.
    The control strings are the three delimiters, stripped of whitespace, and the ``reserved`` strings that a tokenizer
    may also treat as special tokens.
    """

    opening: str = "<|"
    after_role: str = "|>\n"
    closing: str = "</s>\n"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "Control strings need at least two characters, none of them a backslash"
            )

    @property
    def controls(self) -> list[str]:
        return [
            token.strip()
            for token in (self.opening, self.after_role, self.closing, *self.reserved)
        ]

    def escape(self, text: Column) -> Column:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, "|".join([r"\\", *patterns]), r"$0\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def header(self, role: Column) -> Column:
        return concat(lit(self.opening), self.escape(role), lit(self.after_role))

    def read_turns(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of (role, text) structs."""
        delimiters = map(re.escape, (self.opening, self.after_role, self.closing))
        turn_pattern = lit("(?s)" + "(.*?)".join(delimiters))
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            ),
        )

    def read_trained_text(self, formatted: Column, loss_spans: Column) -> Column:
        """Concatenate the spans covered by the loss mask, without separators, and unescape the result."""

        def extract_span(utf32: Column, span: Column) -> Column:
            # Temporarily prepend a dot so the decoder cannot mistake the first character for a byte-order mark.
            length = span.end - span.start
            dot = lit(".".encode("utf-32-be"))
            prefixed = decode(
                concat(dot, substring(utf32, 4 * span.start + 1, 4 * length)), "UTF-32"
            )
            return substring(prefixed, 2, length)

        # UTF-32 uses four bytes per code point, so slicing does not need to scan from the start of the conversation.
        parts = evaluate_once(
            encode(formatted, "UTF-32"),
            lambda utf32: transform(loss_spans, lambda span: extract_span(utf32, span)),
        )
        return self.unescape(array_join(parts, ""))

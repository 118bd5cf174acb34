r"""Render canonical turns as training text with a loss mask, and parse that text back into turns.

A turn consists of ``### ROLE:``, a newline, its text, ``</turn>`` and a newline. Delimiters inside roles and texts are
escaped with a backslash, as in ``<\/turn>``, and literal backslashes are doubled. This prevents content from injecting
another turn, and removing the backslash before each escaped character restores the original exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN_START, ROLE_END, TURN_END = "### ", ":\n", "</turn>\n"
TRAINED_ROLE = "assistant"

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def format_chats(conversations: DataFrame) -> DataFrame:
    """Render ``turns`` into ``formatted`` and ``loss_spans`` columns. Both are null when ``turns`` is null.

    Each span holds the zero-based ``start`` and ``stop`` code point offsets of one assistant message. Null roles and
    texts are treated as empty strings. Concatenating a conversation's rendered parts is equivalent to rendering it
    whole. No shuffle is required.
    """
    fields = {
        "formatted": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }

    def render_row(turns: list[dict | None] | None) -> tuple:
        if turns is None:
            return None, None
        return render_chat(
            (turn["role"] or "", turn["text"] or "") for turn in filter(None, turns)
        )

    @F.arrow_udf("formatted string, loss_spans array<struct<start: long, stop: long>>")
    def render_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            (render_row(turns.as_py()) for turns in batch), pa.struct(fields)
        )

    rendered = render_batch("turns")
    return conversations.withColumns({name: rendered[name] for name in fields})


def render_chat(turns: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Apply the chat template, returning the text and the spans that contribute to the training loss."""
    rendered_turns, loss_spans, offset = [], [], 0
    for role, text in turns:
        header = TURN_START + escape(role).replace("\n", "\\\n") + ROLE_END
        body = escape(text)
        if role == TRAINED_ROLE:
            loss_spans.append((offset + len(header), offset + len(header) + len(body)))
        rendered_turns.append(header + body + TURN_END)
        offset += len(rendered_turns[-1])
    return "".join(rendered_turns), loss_spans


def parse_chat(formatted: str) -> list[tuple[str, str]]:
    """Parse text produced by ``render_chat`` back into ``(role, text)`` pairs."""
    turns = (
        turn.removeprefix(TURN_START).split(ROLE_END, 1)
        for turn in formatted.split(TURN_END)[:-1]
    )
    return [(unescape(role), unescape(text)) for role, text in turns]


def escape(text: str) -> str:
    return (
        text.replace("\\", "\\\\")
        .replace("### ", "#\\## ")
        .replace("</turn>", "<\\/turn>")
    )


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)

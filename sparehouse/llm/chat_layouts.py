"""Normalize chat records with different layouts into a canonical turn schema.

A record's schema fingerprint is the hash of its nested field paths. The first record with a new fingerprint is
matched against the declared layouts, and the result is cached for later records. In a path, dots separate keys and
``[]`` selects every element of a list.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparehouse.llm.texts import text_or_empty
from sparehouse.operators.ranking import add_running_sum

TURNS_SQL_TYPE = "array<struct<role: string, text: string>>"
TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
TURNS_PER_PART = 256

_SCHEMA_CACHE_SIZE = 100_000
_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping that extracts one turn per object at path ``each``, or at most one from the root if unset.

    Strings at the ``text`` paths are joined with blank lines. The role is read from the ``role_from`` path if set,
    and is ``role`` otherwise. A record matches a layout only if it has the paths of every spec not marked ``optional``.
    """

    text: tuple[str, ...]
    role: str = ""
    role_from: str = ""
    each: str = ""
    optional: bool = False

    def fits(self, paths: frozenset[str]) -> bool:
        prefix = f"{self.each}." if self.each else ""
        has_role = not self.role_from or prefix + self.role_from in paths
        return has_role and any(prefix + path in paths for path in self.text)

    def read(self, record: object) -> Iterator[tuple[str, str]]:
        for node in _values(record, self.each):
            texts = [
                text for path in self.text for text in _extract_strings(node, path)
            ]
            if texts or self.each:
                role = (
                    next(_extract_strings(node, self.role_from), "")
                    if self.role_from
                    else self.role
                )
                yield role, "\n\n".join(filter(None, texts))


@dataclass(frozen=True)
class Layout:
    """A chat record format, defined by ordered turn specs and a mapping to canonical role names."""

    name: str
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)


_SYSTEM_TURN_SPEC = TurnSpec(("system", "system_prompt"), "system", optional=True)

# Common layouts in public instruction and chat datasets. The first matching layout is used.
LAYOUTS = (
    Layout(
        "messages",
        (
            _SYSTEM_TURN_SPEC,
            TurnSpec(
                ("content", "content[].text"), role_from="role", each="messages[]"
            ),
        ),
    ),
    Layout(
        "from_value",
        (
            _SYSTEM_TURN_SPEC,
            TurnSpec(("value",), role_from="from", each="conversations[]"),
        ),
        {"human": "user", "gpt": "assistant"},
    ),
    Layout(
        "parts",
        (
            _SYSTEM_TURN_SPEC,
            TurnSpec(("parts[].text",), role_from="role", each="contents[]"),
        ),
        {"model": "assistant"},
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN_SPEC,
            TurnSpec(("instruction", "input", "context"), "user"),
            TurnSpec(("output", "response"), "assistant"),
        ),
    ),
    Layout(
        "prompt",
        (
            _SYSTEM_TURN_SPEC,
            TurnSpec(("prompt", "question"), "user"),
            TurnSpec(("completion", "response", "answer"), "assistant"),
        ),
    ),
)


def normalize_conversations(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS, column: str = "record"
) -> DataFrame:
    """Parse the JSON in ``column`` and add ``schema_fingerprint``, ``layout`` and ``turns`` columns.

    Unmatched records are kept with null ``layout`` and ``turns``, so grouping by fingerprint shows which mappings
    are missing. All three columns are null for null or malformed JSON. Null roles and texts in a message list become
    empty strings, and lone surrogates become U+FFFD. No shuffle is required.
    """
    fields = {
        "schema_fingerprint": pa.string(),
        "layout": pa.string(),
        "turns": pa.list_(TURN_TYPE),
    }

    @F.arrow_udf(f"schema_fingerprint string, layout string, turns {TURNS_SQL_TYPE}")
    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        layout_cache = {}
        for batch in batches:
            yield pa.array(
                (_parse_record(text.as_py(), layouts, layout_cache) for text in batch),
                pa.struct(fields),
            )
            if len(layout_cache) > _SCHEMA_CACHE_SIZE:
                layout_cache.clear()

    parsed = parse_batches(column)
    return records.withColumns({name: parsed[name] for name in fields})


def collect_turns(df: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Aggregate ``(conv_id, turn, role, text)`` rows into ``(conv_id, part, turns)``, with a zero-based ``part``.

    Long conversations are split into consecutive parts to bound task memory. Turns are ordered by ``turn`` (nulls
    last), then by role and text; duplicates are kept. Null roles and texts become empty strings, and rows with a
    null ``conv_id`` form one conversation.
    """
    turns = df.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.struct(
            text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
        ).alias("said"),
        F.lit(1).alias("one"),
    )
    numbered = add_running_sum(
        turns,
        [F.asc_nulls_last("turn"), "said"],
        "one",
        turns.groupBy("conversation").count(),
    )
    part = F.expr(f"(running_one - 1) div {turns_per_part}").alias("part")
    sorted_turns = F.sort_array(F.collect_list(F.struct("running_one", "said"))).said
    return (
        numbered.groupBy("conversation", part)
        .agg(sorted_turns.alias("turns"))
        .select("conversation.*", "part", "turns")
    )


def field_paths(node: object, path: str = "") -> Iterator[str]:
    """Yield the path of every scalar value in parsed JSON, including nulls."""
    if isinstance(node, dict):
        for key, child in node.items():
            yield from field_paths(child, f"{path}.{key}" if path else key)
    elif isinstance(node, list):
        for child in node:
            yield from field_paths(child, f"{path}[]")
    else:
        yield path


def _parse_record(
    text: str | None, layouts: Sequence[Layout], layout_cache: dict[str, Layout | None]
) -> tuple:
    try:
        record = json.loads(
            text or "", parse_int=str, parse_float=str, parse_constant=str
        )
        paths = frozenset(field_paths(record))
    except (ValueError, RecursionError):
        return None, None, None
    fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)))
    if fingerprint not in layout_cache:
        matching_layouts = (
            layout
            for layout in layouts
            if all(spec.optional or spec.fits(paths) for spec in layout.turns)
        )
        layout_cache[fingerprint] = next(matching_layouts, None)
    if (layout := layout_cache[fingerprint]) is None:
        return fingerprint, None, None
    turns = (
        (layout.roles.get(role, role), content)
        for spec in layout.turns
        for role, content in spec.read(record)
    )
    return fingerprint, layout.name, list(turns)


def _values(node: object, path: str) -> list:
    nodes = [node]
    for segment in filter(None, path.split(".")):
        nodes = [
            node.get(segment.removesuffix("[]"))
            for node in nodes
            if isinstance(node, dict)
        ]
        if segment.endswith("[]"):
            nodes = [
                child for node in nodes if isinstance(node, list) for child in node
            ]
    return nodes


def _extract_strings(node: object, path: str) -> Iterator[str]:
    texts = (
        json.dumps(value) if isinstance(value, bool) else value
        for value in _values(node, path)
    )
    return (_LONE_SURROGATE.sub("�", text) for text in texts if isinstance(text, str))

"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparehouse.llm.texts import split_batches, text_or_empty

_CHUNK_BYTES = 2 << 20
_PIECES_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "piece": "int32",
        "start": "int64",
        "length": "int64",
        "ids": "binary",
    }
)

# Pre-tokenization regex that byte-level BPE uses to split text into words.
_PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Recent Unicode characters that regex engines classify differently, and long runs that cause slow backtracking.
_UNASSIGNED = r"[^\pL\pN\pP\pS\pM\pZ\p{Cc}\p{Cf}]"
_LONG_RUN = r"[^ ]{200}|\s{200}"


class Encoder:
    """Encode text to the same ids as ``tokenizers`` for a given config, without adding special tokens.

    Given the ``ranks`` of a plain byte-level BPE, ``tiktoken`` produces identical ids five times as fast. Texts
    containing added tokens, unassigned characters or very long runs fall back to ``tokenizers``.
    """

    def __init__(
        self, config_json: str, ranks: dict[bytes, int] | None, added_tokens: list[str]
    ) -> None:
        self._definition = config_json
        self._added_tokens = added_tokens
        self._general = None
        self._fast = ranks and tiktoken.Encoding(
            "byte-level",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        fallback_masks = [
            pc.match_substring(texts, token) for token in self._added_tokens
        ]
        fallback_masks.append(pc.match_substring_regex(texts, _UNASSIGNED))
        fallback_masks.append(
            pc.match_substring_regex(texts.cast(pa.large_binary()), _LONG_RUN)
        )
        for text, needs_fallback in zip(
            texts.to_pylist(), np.any(fallback_masks, axis=0)
        ):
            if self._fast and not needs_fallback:
                yield self._fast.encode_to_numpy(text, disallowed_special=())
            else:
                self._general = self._general or Tokenizer.from_str(self._definition)
                yield np.array(
                    self._general.encode(text, add_special_tokens=False).ids, np.uint32
                )


def read_tokenizer(path: str) -> tuple[str, dict[bytes, int] | None, list[str]]:
    """Load ``Encoder`` arguments from a ``tokenizers`` JSON file, with truncation and padding disabled."""
    config = json.loads(Path(path).read_text(encoding="utf-8")) | {
        "truncation": None,
        "padding": None,
    }
    return (
        json.dumps(config),
        _byte_ranks(config),
        [token["content"] for token in config["added_tokens"]],
    )


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize to rows of ``doc_id``, 0-based ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    ``end_id`` is appended to every document, so null or empty text yields one token. Only documents longer than
    ``capacity`` tokens are split, and only the first piece may be partial. Each row is a separate document, including
    duplicates and rows with null ids. Other columns are ignored. The tokenizer file is needed only on the driver.
    """
    tokenizer = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_file)
    )
    texts = documents.select(
        F.col("doc_id").cast("long"), text_or_empty("text").alias("text")
    )
    tokenize = partial(
        _tokenize_batches, tokenizer=tokenizer, capacity=capacity, end_id=end_id
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for chunk in split_batches(batches, _CHUNK_BYTES):
        encoder = encoder or Encoder(*tokenizer.value)
        pieces = []
        for doc_id, ids in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            ids = np.append(ids, end_id).astype("<u4")
            for piece_index, stop in enumerate(
                range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
            ):
                start = max(stop - capacity, 0)
                pieces.append(
                    (
                        doc_id,
                        piece_index,
                        start,
                        stop - start,
                        ids[start:stop].tobytes(),
                    )
                )
        yield pa.record_batch(list(zip(*pieces)), schema=_PIECES_SCHEMA)


def _byte_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for a plain byte-level BPE whose ids increase in merge order; otherwise return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (
            config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or model.get("ignore_merges")
        )
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model["end_of_word_suffix"]
        )
    )
    if not is_plain_bpe:
        return None
    # Byte-level vocabularies keep printable bytes as they are and remap the rest to code points starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    byte_decoder = {256 + index: byte for index, byte in enumerate(remapped_bytes)}
    base_tokens = [
        chr(code) for code in (*range(256), *byte_decoder) if code not in remapped_bytes
    ]
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    ids = [model["vocab"].get(token) for token in base_tokens + merged_tokens]
    if None in ids or ids[256:] != sorted(set(ids[256:])):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in zip(base_tokens + merged_tokens, ids)
    }

"""Encode a corpus as blocks of word IDs, with no limit on vocabulary size.

Texts are tokenised once. Each block of whole documents stores the 64-bit hashes of its distinct words, so word
counts and vocabulary lookups only process these deduplicated lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparehouse.llm.groups import shuffle_partitions
from sparehouse.llm.packets import pack, unpack
from sparehouse.llm.shards import (
    distinct,
    sharded_lookup,
    read_lookup_results,
    reduce_by_shard,
)
from sparehouse.llm.texts import split_batches, text_or_empty
from sparehouse.session import override_settings
from sparehouse.sources.scratch import (
    write_and_reload,
    stage_to_parquet,
    new_staging_path,
    staging_scope,
)

# BOUNDARY is both the end-of-text token and the left padding for a text's first word. It maps to the empty string.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2
BLOCK_BYTES = 6 << 20
_BOUNDARY_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"")).view(np.int64)

# Rows are megabytes wide and every step is materialised, so use small batches and clean up shuffle files early.
BLOCK_SPARK_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "64",
    "spark.sql.execution.arrow.maxBytesPerBatch": "24m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_BLOCKS_SCHEMA = "doc_ids array<long>, trains array<boolean>, lengths array<int>, tokens binary, words binary"


@dataclass(frozen=True)
class Vocabulary:
    """The ``hash``, ``id`` and ``count`` of each training word, and the shard count of the training corpus."""

    words: DataFrame
    shards: int


@dataclass(frozen=True)
class EncodedCorpus:
    """Materialised blocks of vocabulary IDs. ``shards`` is sized so that each shard holds about one block's keys."""

    blocks: DataFrame
    vocabulary: Vocabulary
    shards: int


class Block:
    """A batch of whole documents. ``tokens`` index into the block's sorted ``ids`` and their training ``counts``."""

    def __init__(self, row: pa.StructScalar) -> None:
        self.doc_ids = row["doc_ids"].values
        self.trains = row["trains"].values.to_numpy(zero_copy_only=False)
        self.lengths = row["lengths"].values.to_numpy().astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        (self.tokens,) = unpack(row["tokens"])
        self.ids, self.counts = unpack(row["words"])

    def ngrams(self, order: int) -> np.ndarray:
        """Return one column per token with the n-gram ending at that token. Texts are left-padded with ``BOUNDARY``.

        ``BOUNDARY`` occurs in every block and is the smallest ID, so it is also its own index in ``ids``.
        """
        rows = [self.tokens]
        for _ in range(order - 1):
            rows.insert(0, np.roll(rows[0], 1))
            rows[0][self.starts] = BOUNDARY
        return np.stack(rows)


def encode_corpus(
    documents: DataFrame,
    trains: Column | bool = True,
    vocabulary: Vocabulary | None = None,
) -> EncodedCorpus:
    """Encode each full text as the IDs of its ASCII-lowercased words plus an end token. Null is treated as empty.

    Unless provided, the vocabulary is built from rows where ``trains`` is true. Other words map to ``UNKNOWN``.
    """
    spark = documents.sparkSession
    is_training = F.lit(trains).eqNullSafe(True).alias("trains")
    texts = documents.select(
        F.col("doc_id").cast("long"), is_training, text_or_empty("text").alias("text")
    )
    vocabulary_path = new_staging_path(spark)
    blocks_path = new_staging_path(spark)
    with override_settings(spark, BLOCK_SPARK_CONF), staging_scope(spark):
        blocks = texts.mapInArrow(_tokenise, _BLOCKS_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
        blocks = stage_to_parquet(blocks, compression="none")
        block_words = blocks.select("block", "words")
        shards = max(
            blocks.count(),
            vocabulary.shards if vocabulary else shuffle_partitions(spark),
        )
        if vocabulary is None:
            words = reduce_by_shard(
                block_words,
                _training_word_counts,
                1,
                partial(_assign_word_ids, shards),
                ["hash", "id", "count"],
                shards,
            )
            vocabulary = Vocabulary(write_and_reload(words, vocabulary_path), shards)

        def encode_block(block: pa.Table, results: pa.Table) -> pa.Table:
            (row,) = block.to_struct_array()
            ids, counts = read_lookup_results(
                _word_hashes(row), results["packet"], shards
            )
            ids[counts == 0] = UNKNOWN
            unique_idx, inverse_idx = distinct(ids[None])
            tokens = inverse_idx[unpack(row["tokens"])]
            words = np.stack([ids[unique_idx], counts[unique_idx]])
            packed = {"tokens": [pack(tokens)], "words": [pack(words)]}
            return pa.table(
                {name: packed.get(name, block[name]) for name in block.column_names}
            )

        lookup_results = sharded_lookup(
            vocabulary.words, 1, block_words, _word_hashes, shards
        )
        cogrouped = blocks.groupBy("block").cogroup(lookup_results.groupBy("address"))
        encoded = write_and_reload(
            cogrouped.applyInArrow(encode_block, blocks.schema), blocks_path, "none"
        )
    return EncodedCorpus(encoded, vocabulary, shards)


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_batches(batches, BLOCK_BYTES):
        texts = pc.ascii_trim_whitespace(
            pc.ascii_lower(chunk["text"].cast(pa.string()))
        )
        # Splitting yields an empty string (the boundary token) after a trailing space and for an empty text.
        terminated = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise(texts, "", " ")
        )
        tokens = pc.ascii_split_whitespace(terminated)
        lengths = pc.list_value_length(tokens)
        encoded = tokens.flatten().dictionary_encode()
        indices = encoded.indices.to_numpy()
        training_mask = np.repeat(
            chunk["trains"].to_numpy(zero_copy_only=False), lengths.to_numpy()
        )
        counts = np.bincount(indices[training_mask], minlength=len(encoded.dictionary))
        words = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
        ).view(np.int64)
        doc_fields = {
            "doc_ids": chunk["doc_id"],
            "trains": chunk["trains"],
            "lengths": lengths,
        }
        columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in doc_fields.items()
        }
        yield pa.record_batch(
            columns
            | {
                "tokens": [pack(indices[None])],
                "words": [pack(np.stack([hashes, counts]))],
            }
        )


def _word_hashes(block: pa.StructScalar) -> np.ndarray:
    return unpack(block["words"])[:1]


def _training_word_counts(block: pa.StructScalar) -> np.ndarray:
    words = unpack(block["words"])
    return words.compress(words[1] > 0, axis=1)


def _assign_word_ids(
    shards: int, shard: int, uses: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Assign IDs interleaved across shards, by descending frequency within each shard, as small IDs compress well."""
    unique_idx, inverse_idx = distinct(uses[:1])
    counts = np.bincount(inverse_idx, uses[1]).astype(np.int64)
    order = np.argsort(-counts, kind="stable")
    hashes = uses[0][unique_idx[order]]
    ids = FIRST_WORD + shard + shards * np.arange(len(order))
    return hashes, np.where(hashes == _BOUNDARY_HASH, BOUNDARY, ids), counts[order]

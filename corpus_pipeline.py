"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output and is checkpointed as Parquet under ``spark.checkpoint.dir``,
so losing an executor only requires recomputing part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparehouse.llm import jobs
from sparehouse.llm.mixing import mix_documents
from sparehouse.llm.near_duplicates import drop_near_duplicates
from sparehouse.llm.packing import pack_pieces
from sparehouse.llm.repeated_lines import delete_repeated_runs
from sparehouse.sources.scratch import write_and_reload, new_staging_path, staging_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop the documents it flags."""
    return jobs.train_toxicity_model(docs, sf_dir).drop_toxic(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate runs of lines. Documents left empty are kept and form one cluster in the next stage."""
    return _with_char_count(delete_repeated_runs(docs))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents to reach each source's target share. Copies keep their ``doc_id``."""
    return _with_char_count(mix_documents(docs, jobs.MIX_CONFIG))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a packed training sequence."""
    return pack_pieces(jobs.load_tokenizer_and_encode(docs), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", dedup_lines),
    ("simhash_near_dedup", dedup_documents),
    ("source_mix", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, cleaning up each stage's temporary data when it finishes."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{new_staging_path(spark)}-{name}"
        with staging_scope(spark):
            docs = write_and_reload(stage(spark, docs, sf_dir), path)
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))

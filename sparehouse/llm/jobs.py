"""Ready-made jobs over a folder with ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparehouse.llm.katz import fit_katz
from sparehouse.llm.mixing import MixConfig, plan_mix
from sparehouse.llm.near_duplicates import near_duplicate_groups
from sparehouse.llm.neighbours import build_index
from sparehouse.llm.packing import pack_pieces
from sparehouse.llm.repeated_lines import delete_repeated_runs
from sparehouse.llm.simhash import as_hex
from sparehouse.llm.texts import in_fold
from sparehouse.llm.tokens import tokenize_documents
from sparehouse.llm.toxicity import ToxicityModel, fit_toxicity
from sparehouse.llm.word_ids import encode_corpus

# Each model is evaluated on a held-out fold containing 20% of the documents.
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1

QUERY_EVERY = 100
MIX_CONFIG = MixConfig(weights=(5, 2, 1), scale=1.5, max_epochs=2)

TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
EOS_TOKEN_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def train_toxicity_model(documents: DataFrame, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labels in ``data_dir``, excluding the test fold."""
    labels = read_table(documents.sparkSession, data_dir, "labels")
    return fit_toxicity(documents, labels.filter(~in_fold(TOXICITY_TEST_FOLD)))


def load_tokenizer_and_encode(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into chunks. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize_documents(
        documents, tokenizer_file, SEQUENCE_TOKENS, EOS_TOKEN_ID
    ).withColumn("ids_crc32", F.crc32("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether its label was held out from training."""
    documents = read_table(spark, data_dir, "documents")
    scored = train_toxicity_model(documents, data_dir).score(documents)
    return scored.select(
        "doc_id", in_fold(TOXICITY_TEST_FOLD).alias("held_out"), "score", "predicted"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return build_index(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a Katz backoff model trained on four fifths of the corpus."""
    corpus = encode_corpus(
        read_table(spark, data_dir, "documents"),
        trains=~in_fold(LANGUAGE_MODEL_TEST_FOLD),
    )
    scores = fit_katz(corpus).score_corpus(corpus)
    return scores.withColumn("trains", ~F.col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines across the corpus, returning the cleaned text and the positions of removed runs."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", F.length("text").alias("removed_chars")
    )
    deduplicated = delete_repeated_runs(documents, runs_column="removed_runs")
    return deduplicated.withColumn(
        "removed_chars",
        F.zeroifnull(F.col("removed_chars") - F.length("text")).cast("long"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a data mix 1.5 times the size of the corpus."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document in its near-duplicate cluster."""
    clusters = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("fingerprint", as_hex("fingerprint"))


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = load_tokenizer_and_encode(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_pieces(chunks.drop("ids"), SEQUENCE_TOKENS)

"""Run the pipeline end to end and check each stage's output against its input."""

from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpora import words


@pytest.fixture(scope="module")
def steps(spark, medium_dir):
    """Run the pipeline once and return each stage's input, followed by the final output."""
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, sf_dir: stage_inputs.append(
            docs.toPandas()
        ) or stage(spark, docs, sf_dir)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
        )
        packed = corpus_pipeline.run(spark, medium_dir).toPandas()
    return [*stage_inputs, packed]


def test_intermediate_stages_preserve_document_schema(steps):
    for docs in steps[1:-1]:
        assert docs.dtypes.equals(steps[0].dtypes)
        assert (docs.n_chars == docs.text.str.len()).all()


def test_drops_toxic_documents_and_keeps_clean_ones(steps, medium_dir):
    labels = pd.read_parquet(f"{medium_dir}/labels.parquet")
    retention_rate = labels.doc_id.isin(steps[1].doc_id).groupby(labels.toxic).mean()
    assert retention_rate[0] > 0.98 and retention_rate[1] < 0.35


def test_deduplicates_long_lines(steps):
    before, after = (
        Counter(line.strip() for text in docs.text for line in text.split("\n"))
        for docs in steps[1:3]
    )
    long_lines = [line for line in before if len(words(line)) >= 50]
    assert any(before[line] > 1 for line in long_lines) and all(
        after[line] == 1 for line in long_lines
    )
    assert before.keys() - {""} <= after.keys()


def test_removes_duplicate_documents(steps):
    before, after = steps[2:4]
    assert not before.text.is_unique and after.text.is_unique
    assert len(after) > 0.98 * before.text.nunique()


def test_mix_upsamples_documents_to_target_size(steps):
    before, after = (docs.text.map(words).map(len).sum() for docs in steps[3:5])
    assert after == pytest.approx(1.5 * before, abs=steps[3].source.nunique())
    assert steps[4].doc_id.value_counts().max() == 2


def test_packs_all_mixed_documents_including_repeats(steps, tokenizer_file):
    encodings = Tokenizer.from_file(tokenizer_file).encode_batch(
        list(steps[4].text), add_special_tokens=False
    )
    sequence_lengths = steps[5].groupby("sequence_id")["length"].sum()
    assert sequence_lengths.sum() == sum(
        len(encoding.ids) + 1 for encoding in encodings
    )
    assert 0.98 * 1024 < sequence_lengths.mean() <= sequence_lengths.max() <= 1024


def test_empty_tables(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

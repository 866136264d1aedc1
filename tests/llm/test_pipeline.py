"""Tests for each stage of the corpus pipeline."""

from collections import Counter
from hashlib import sha256

import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_same_rows, rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path, output):
    clean = [(n, generate_text(200, n), "en", "ab"[n % 2]) for n in range(40)]
    low_quality = [(50, generate_text(200, 50).upper()), (51, "too short"), (52, None)]
    duplicates = [
        (60, clean[0][1].replace(" ", "  ")),
        clean[1],
        (70, replace_random_words(clean[2][1], 2, 0)),
    ]
    docs = documents(spark, [*clean, *low_quality, *duplicates])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path), output)

    def read_stage_ids(stage):
        stage_df = spark.read.parquet(f"{output}/{stage}")
        assert stage_df.columns == docs.columns
        return sorted(doc_id for doc_id, *_ in rows(stage_df))

    assert read_stage_ids("quality_rules") == sorted([*range(40), 1, 60, 70])
    assert read_stage_ids("exact_dedup") == [*range(1, 40), 60, 70]
    assert read_stage_ids("near_dedup") == [*range(1, 40), 60]
    id_counts = Counter(read_stage_ids("source_mix"))
    assert (id_counts[60], max(id_counts.values())) == (3, 3)
    assert sum(id_counts[n] for n in range(0, 40, 2)) == pytest.approx(
        37 * 5 / 7, abs=1
    )
    mixed_rows = rows(spark.read.parquet(f"{output}/source_mix"))
    digests = [
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text, *_ in mixed_rows
    ]
    assert_same_rows(tokens.select("doc_id", "decoded_sha256"), digests)


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("quality_rules", 2),
        ("exact_dedup", 5),
        ("near_dedup", 10),
        ("source_mix", 8),
        ("bpe_tokens", 14),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(side_by_side, name, count):
    def count_output_rows(spark, name, count):
        stage = dict(corpus_pipeline.STAGES)[name]
        edge_cases = [(None, text, None, None) for text in EDGE_CASE_TEXTS]
        return [
            stage(spark, documents(spark, records), "").count()
            for records in (edge_cases * 2, [])
        ]

    assert side_by_side(count_output_rows) == [count, 0]

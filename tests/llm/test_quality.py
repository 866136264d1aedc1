"""Tests for quality rules against SQL, NumPy and labels. Low-quality texts are synthetic."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from civitally.llm import jobs, jobs_sql
from civitally.llm.quality import (
    QualityRules,
    assess_quality,
    drop_low_quality,
    fit_references,
    jensen_shannon_distance,
)
from tests.llm.corpora import (
    LONG_TEXT,
    documents,
    generate_text,
    query_duckdb,
    split_words,
)
from tests.support import assert_same_rows, rows


def test_job_matches_sql_and_labels_without_python_udfs(spark, sample_data):
    result = jobs.document_quality(spark, sample_data)
    assert not re.search(
        "Python|Pandas|Arrow", result._jdf.queryExecution().executedPlan().toString()
    )
    actual = rows(result)
    expected = query_duckdb(sample_data, jobs_sql.BASE_QUALITY_MEASURES)
    assert_same_rows([row[:7] for row in actual], expected)
    labels = dict(query_duckdb(sample_data, "SELECT doc_id, quality = 1 FROM labels"))
    predictions_and_labels = [
        (row[7], labels[row[0]]) for row in actual if row[0] in labels and not row[6]
    ]
    for label in (True, False):
        assert (
            np.mean(
                [
                    predicted == label
                    for predicted, true_label in predictions_and_labels
                    if true_label == label
                ]
            )
            > 0.98
        )


def test_jensen_shannon_distance_matches_definition(spark):
    def compute_expected_distance(p, q):
        p, q = np.array(p), np.array(q)
        return np.sqrt(
            sum(
                (x[x > 0] * np.log2(2 * x[x > 0] / (p + q)[x > 0])).sum()
                for x in (p, q)
            )
            / 2
        )

    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([0.2, 0.8, 0.0], [0.6, 0.4, 0.0]),
    ]
    distances = spark.range(1).select(
        *(jensen_shannon_distance(F.lit(p), F.lit(q)) for p, q in pairs)
    )
    assert list(distances.first()) == pytest.approx(
        [0, 1, compute_expected_distance(*pairs[2])]
    )


def test_base_metrics_for_edge_case_texts(spark):
    metrics_by_text = {
        None: (0, 0, 0, 0, 0),
        " \n \n": (0, 0, 0, 0, 0),
        "a b": (2, 2, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b c A b c": (10, 10, 0, 0, 6),
        "é🙂#\n\x0b\né🙂#\n\x0b\né🙂# \n<|> &": (5, 13, 7, 1, 0),
        "spam " * 50_000: (50_000, 200_000, 0, 0, 50_000),
    }
    records = [(None, text, None) for text in metrics_by_text] * 2
    expected = [(None, *metrics_by_text[text], True, False) for _, text, _ in records]
    assert_same_rows(
        [row[:8] for row in rows(assess_quality(documents(spark, records)))], expected
    )


def test_drops_only_low_quality_texts_even_when_heavily_duplicated(spark, any_size):
    words = split_words(generate_text(300, 0))
    low_quality = [
        " ".join(f"{word}###" for word in words),
        " ".join(words).upper(),
        " ".join(str(7_919 * n) for n in range(300)),
        " ".join(word for word in split_words(generate_text(900, 1)) if len(word) > 4),
        generate_text(49, 2),
    ]
    clean = [
        (n, generate_text(50 + 9 * n, n, lang), lang)
        for n, lang in enumerate(["en", "de"] * 20)
    ]
    clean += [
        (50, generate_text(99, 5), None),
        (51, generate_text(99, 6, "de"), "rare"),
        (None, LONG_TEXT),
        clean[0],
    ]
    records = [*clean, *enumerate(low_quality + low_quality[:1] * 11, start=100)]
    assert_same_rows(
        drop_low_quality(documents(spark, records)), documents(spark, clean)
    )


def test_references_store_repeated_word_frequencies_relative_to_all_words(spark):
    records = [
        (1, "a a b x, once", "en"),
        (2, "a b\nx,", "en"),
        (3, "c c", "rare"),
        (4, "a a", None),
    ]
    references = fit_references(
        documents(spark, records), QualityRules(min_reference_words=5)
    )
    actual = {
        row.lang: (row.common_words, row.word_shares) for row in references.collect()
    }
    assert actual == {
        "en": (["a", "b"], [3 / 8, 2 / 8, 3 / 8]),
        "rare": (None, None),
        None: (None, None),
    }


def test_empty_table(spark):
    assert rows(drop_low_quality(documents(spark, []))) == []

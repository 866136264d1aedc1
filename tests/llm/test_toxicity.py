"""Held-out accuracy tests for the toxicity classifier. Insults and target groups are fictional."""

import random
import zlib

import numpy as np

from civitally.llm import jobs
from civitally.llm.toxicity import ToxicitySettings, fit_toxicity
from civitally.sources.tables import from_rows
from tests.exact_models import auc
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    query_duckdb,
)
from tests.support import assert_same_rows, rows

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_learns_term_interactions_that_linear_model_misses(spark):
    rng, records, labels = random.Random(0), [], []
    for doc_id in range(800):
        verb, target = rng.randrange(2), rng.randrange(2)
        phrase = f"{('zorp', 'quib')[verb]} the {('fwuggs', 'jyxxes')[target]}"
        records.append((doc_id, f"{generate_text(8, doc_id)} {phrase}"))
        labels.append((doc_id, int(verb == target)))
    docs = documents(spark, records)
    train_labels = from_rows(spark, labels[:600], LABELS_SCHEMA)

    def compute_held_out_accuracy(rank):
        scores = rows(
            fit_toxicity(docs, train_labels, ToxicitySettings(rank=rank)).score(docs)
        )
        return np.mean(
            [predicted == labels[n][1] for n, _, predicted in scores if n >= 600]
        )

    assert compute_held_out_accuracy(rank=8) > 0.95
    assert compute_held_out_accuracy(rank=0) < 0.7


def test_scores_edge_cases_unseen_word_forms_and_end_of_long_text(spark):
    suffixes = ["ish", "er", "ling", "y", "oid"]
    records = [
        (n, generate_text(40, n) + f" zorp{suffixes[n % 5]}" * (n % 4 == 0))
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (0, 1),
        (999, 1),
    ]
    docs, labels = documents(spark, [*records, records[0], (None, None)]), from_rows(
        spark, labels, LABELS_SCHEMA
    )
    settings = ToxicitySettings(max_training_rows=300)
    model, repartitioned_model = (
        fit_toxicity(df, labels, settings) for df in (docs, docs.repartition(3))
    )

    toxic_texts = ["You ZORPMONGER!", f"{LONG_TEXT} «zorpish»"]
    unseen_docs = documents(
        spark,
        [
            *[(None, text) for text in EDGE_CASE_TEXTS],
            *[(1, text) for text in toxic_texts * 2],
        ],
    )
    scores = rows(model.score(unseen_docs))
    assert_same_rows(
        [(doc_id, predicted) for doc_id, _, predicted in scores],
        [(None, 0)] * 7 + [(1, 1)] * 4,
    )
    assert all(0 <= score <= 1 for _, score, _ in scores)
    assert_same_rows(repartitioned_model.score(unseen_docs), scores)


def test_handles_empty_training_and_scoring_data(spark):
    empty_docs = documents(spark, [])
    model = fit_toxicity(empty_docs, from_rows(spark, [], LABELS_SCHEMA))
    assert rows(model.score(empty_docs)) == []
    assert_same_rows(model.score(documents(spark, [(1, "anything")])), [(1, 0.25, 0)])


def test_job_meets_auc_and_accuracy_thresholds_on_held_out_data(spark, sample_data):
    scores = rows(jobs.toxicity_scores(spark, sample_data))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, *_ in scores
    )
    labels = dict(query_duckdb(sample_data, "SELECT doc_id, toxic FROM labels"))
    held_out_rows = np.array(
        [
            (labels[doc_id], *rest)
            for doc_id, held_out, *rest in scores
            if held_out and doc_id in labels
        ]
    )
    assert auc(held_out_rows[:, 0], held_out_rows[:, 1]) > 0.85
    assert np.mean(held_out_rows[:, 0] == held_out_rows[:, 2]) > 0.94

"""Toxicity scoring with a factorization machine over hashed terms.

Spark counts the terms of the training texts by label and selects the most informative ones as
features. Each task then trains on its own shard of the rows, and the model parameters are averaged
after every epoch. Scoring needs no shuffle.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.llm.corpus import select_id_and_text
from civitally.llm.factorization import FactorizationMachine, TrainingSettings
from civitally.llm.joins import prefiltered_inner_join
from civitally.llm.tasks import Rows, batch_by_weight, map_rows
from civitally.llm.terms import (
    MAX_TERM_OCCURRENCES,
    TERM_BITS,
    encode_term_occurrences,
    hash_terms,
)
from civitally.sources.scratch import materialize, release

_FEATURE_BATCH_CHARS = 2**19
_COUNT_BATCH_CHARS = 2**23
_ROWS_PER_SHARD = 8_000


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters. ``max_training_rows`` caps the labelled rows, sampled by id hash."""

    max_training_rows: int = 40_000
    features: int = 2_048
    rank: int = 8
    passes: int = 2
    training: TrainingSettings = TrainingSettings()
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """The encoded term occurrences selected as features, in ascending order."""

    terms: np.ndarray

    def features_of(self, texts: list[str]) -> list[np.ndarray]:
        """Return the indices of the features present in each text."""
        pairs = (
            (indices[mask], hashes[mask])
            for indices, hashes in hash_terms(texts)
            for mask in [self._is_used[hashes]]
        )
        text_indices, terms = encode_term_occurrences(pairs)
        in_vocabulary = np.isin(terms, self.terms)
        feature_indices = np.searchsorted(self.terms, terms[in_vocabulary]).astype(
            np.int32
        )
        return np.split(
            feature_indices,
            np.searchsorted(text_indices[in_vocabulary], np.arange(1, len(texts))),
        )

    @cached_property
    def _is_used(self) -> np.ndarray:
        mask = np.zeros(2**TERM_BITS, bool)
        mask[self.terms // MAX_TERM_OCCURRENCES] = True
        return mask


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity classifier. Scores depend only on the text."""

    vocabulary: Vocabulary
    machine: FactorizationMachine

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row's full text and return ``doc_id``, ``score`` (0 to 1) and ``predicted``.

        A null or empty text scores the same as one with no known terms. A score of exactly 0.5
        predicts 1. Null ids and duplicate rows are preserved, other columns are ignored, and empty
        input produces an empty result.
        """

        def score_rows(rows: Rows) -> Rows:
            for doc_id, features in _with_features(rows, self.vocabulary):
                yield doc_id, self.machine.probability(features)

        scores = map_rows(
            select_id_and_text(docs), score_rows, "doc_id bigint, score double"
        )
        return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other labels and null ids are excluded, and examples are deduplicated by text and label. With
    no training rows, every text scores 0.25.
    """
    examples = _sample_training_texts(docs, labels, settings)
    num_rows, num_toxic = examples.agg(
        F.count("*"), F.count_if(F.col("toxic") == 1)
    ).first()
    vocabulary = _select_terms_by_g_test(
        examples, num_rows, num_toxic, settings.features
    )
    prior = (num_toxic + 0.5) / (num_rows + 2)
    model = FactorizationMachine.untrained(
        len(vocabulary.terms), settings.rank, prior, settings.seed
    )
    if len(vocabulary.terms):
        encoded = _encode_examples(examples, vocabulary)
        for epoch in range(settings.passes):
            model = _train_and_average(
                model, encoded, num_rows, settings.training, settings.seed + epoch
            )
        release(encoded)
    release(examples)
    return ToxicityModel(vocabulary, model)


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    sampled_labels = materialize(
        labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
        .orderBy(F.xxhash64("doc_id", F.lit(settings.seed)), "doc_id", "toxic")
        .limit(settings.max_training_rows)
    )
    examples = prefiltered_inner_join(
        select_id_and_text(docs), sampled_labels, "doc_id"
    ).select("toxic", "text")
    deduplicated = materialize(examples.distinct())
    release(sampled_labels)
    return deduplicated


def _encode_examples(examples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    texts = examples.select(F.struct(F.xxhash64("text").alias("lot"), "toxic"), "text")
    schema = "example struct<lot: bigint, toxic: int>, features array<int>"
    return materialize(
        map_rows(texts, lambda rows: _with_features(rows, vocabulary), schema)
    )


def _with_features(rows: Rows, vocabulary: Vocabulary) -> Rows:
    for batch in batch_by_weight(rows, _estimate_row_size, _FEATURE_BATCH_CHARS):
        keys, texts = zip(*batch)
        yield from zip(keys, vocabulary.features_of(texts))


def _estimate_row_size(row: tuple) -> int:
    return len(row[1]) + 64


def _select_terms_by_g_test(
    examples: DataFrame, rows: int, num_toxic: int, max_features: int
) -> Vocabulary:
    """Select the terms most strongly associated with the label, ranked by G-test statistic."""
    if num_toxic in (0, rows):
        return Vocabulary(np.empty(0, np.int64))
    partial_counts = map_rows(
        examples, _count_terms, "toxic int, term array<int>, texts array<int>"
    )
    term_counts = (
        partial_counts.select("toxic", F.inline(F.arrays_zip("term", "texts")))
        .groupBy("term")
        .agg(
            F.sum("texts").alias("all"),
            F.sum(F.col("texts") * F.col("toxic")).alias("toxic"),
        )
    )
    doc_freq = F.col("all")
    toxic_doc_freq = F.col("toxic")
    g_score = sum(
        F.when(
            observed > 0, observed * F.log(observed / (group_size * label_rate))
        ).otherwise(0.0)
        for group_size, toxic_in_group in [
            (doc_freq, toxic_doc_freq),
            (rows - doc_freq, num_toxic - toxic_doc_freq),
        ]
        for observed, label_rate in [
            (toxic_in_group, num_toxic / rows),
            (group_size - toxic_in_group, 1 - num_toxic / rows),
        ]
    )
    top_terms = (
        term_counts.filter(doc_freq > 1)
        .orderBy(g_score.desc(), "term")
        .limit(max_features)
    )
    return Vocabulary(
        np.array(sorted(row.term for row in top_terms.collect()), np.int64)
    )


def _count_terms(rows: Rows) -> Rows:
    for batch in batch_by_weight(rows, _estimate_row_size, _COUNT_BATCH_CHARS):
        for label in {label for label, _ in batch}:
            sub_batches = batch_by_weight(
                (row for row in batch if row[0] == label),
                _estimate_row_size,
                _FEATURE_BATCH_CHARS,
            )
            features = [
                encode_term_occurrences(hash_terms([text for _, text in sub_batch]))[1]
                for sub_batch in sub_batches
            ]
            terms, doc_freqs = np.unique(
                np.concatenate(features, dtype=np.int32), return_counts=True
            )
            yield label, terms, doc_freqs.astype(np.int32)


def _train_and_average(
    model: FactorizationMachine,
    encoded: DataFrame,
    rows: int,
    settings: TrainingSettings,
    seed: int,
) -> FactorizationMachine:
    """Train a model replica on each shard and average the parameters, weighted by row count.

    Shard assignment and row order depend only on the data, so the result is deterministic.
    """
    num_shards = -(-rows // _ROWS_PER_SHARD)

    def train_partition(partition_rows: Rows) -> Rows:
        for shard_id, shard_rows in groupby(partition_rows, itemgetter(0)):
            _, labels, features = zip(*shard_rows)
            trained = model.trained(features, np.array(labels), settings, seed)
            yield shard_id, len(labels), trained.flattened().tobytes()

    sharded = encoded.withColumn("share", F.pmod("example.lot", F.lit(num_shards)))
    sorted_examples = sharded.repartitionByRange(
        num_shards, "share"
    ).sortWithinPartitions("share", "example")
    schema = "share bigint, rows bigint, parameters binary"
    replicas = sorted(
        map_rows(
            sorted_examples.select("share", "example.toxic", "features"),
            train_partition,
            schema,
        ).collect()
    )
    parameters = [np.frombuffer(replica.parameters) for replica in replicas]
    return model.with_parameters(
        np.average(parameters, 0, [replica.rows for replica in replicas])
    )

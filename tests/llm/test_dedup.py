"""Tests for exact and line-level deduplication, using reference SQL and edge cases."""

from itertools import compress

import pytest
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from civitally.llm import jobs, jobs_sql
from civitally.llm.bloom import build_duplicate_filter
from civitally.llm.corpus import read_corpus
from civitally.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from civitally.llm.joins import join_to_groups, replicate_rows
from civitally.llm.line_dedup import drop_repeated_lines
from civitally.llm.tasks import map_rows
from civitally.sources import filesystem
from civitally.sources.scratch import materialize, get_scratch_root
from civitally.sources.tables import from_rows
from tests.llm.corpora import LONG_TEXT, documents, query_duckdb
from tests.support import assert_same_rows, rows


def test_jobs_match_sql(spark, sample_data, any_size):
    assert_same_rows(
        jobs.exact_duplicates(spark, sample_data),
        query_duckdb(sample_data, jobs_sql.EXACT_DUPLICATES),
    )
    assert_same_rows(
        jobs.repeated_lines(spark, sample_data),
        query_duckdb(sample_data, jobs_sql.REPEATED_LINES),
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    groups = [
        [(3, " \n"), (1, None), (2, "")],
        [(5, "a b\tc"), (6, "a\x0bb c"), (None, "a b c"), (4, "abc")],
        [(7, "a\xa0bc")],
        [(8, "twice"), (8, "twice")],
        [(8, "same id")],
        [(None, "no id")],
        [(10, LONG_TEXT + " "), (9, LONG_TEXT)],
        [(11, LONG_TEXT + ".")],
    ]
    docs = documents(
        spark, [row for group in groups for row in reversed(group)]
    ).repartition(5)
    assert_same_rows(
        duplicate_groups(docs, salts=2).drop("digest", "key"),
        [
            (doc_id, group[0][0], len(group), i == 0)
            for group in groups
            for i, (doc_id, _) in enumerate(group)
        ],
    )
    assert_same_rows(
        drop_exact_duplicates(docs), documents(spark, [group[0] for group in groups])
    )


def test_hash_collisions_do_not_merge_distinct_texts(spark, as_if_large):
    docs = documents(
        spark, [(n, f"text {min(n % 5, 2)}") for n in range(1_000)]
    ).repartition(7)
    groups = duplicate_groups(
        docs, salts=3, digest_of=lambda content: b"always the same"
    )
    assert_same_rows(
        groups.select("doc_id", "keep_id", "group_size"),
        [(n, min(n % 5, 2), 200 if n % 5 < 2 else 600) for n in range(1_000)],
    )


def get_candidate_ids(build_df, probe_df, max_bytes):
    """Return the IDs in ``probe_df`` flagged by a duplicate filter built on ``build_df``."""

    def hash_ids(records):
        return (xxh3_64_intdigest(str(row_id).encode()) for (row_id,) in records)

    with build_duplicate_filter(
        build_df, hash_ids, 60_000, max_bytes
    ) as duplicate_filter:

        def filter_candidates(records):
            ids = list(records)
            return compress(ids, duplicate_filter.suspects(hash_ids(ids)))

        return {
            row_id
            for (row_id,) in rows(map_rows(probe_df, filter_candidates, "id bigint"))
        }


@pytest.mark.parametrize("max_bytes", [2**20, 2**14], ids=["broadcast", "sharded"])
def test_filter_has_no_false_negatives_and_few_false_positives(spark, max_bytes):
    hot_key_df = spark.range(30_000, numPartitions=1).select(F.lit(-1).cast("long"))
    ids_df = (
        spark.range(0, 60_000, numPartitions=5)
        .union(spark.range(0, 60_000, 100))
        .union(hot_key_df)
    )
    candidate_ids = get_candidate_ids(ids_df, ids_df, max_bytes)
    duplicate_ids = {-1, *range(0, 60_000, 100)}
    assert candidate_ids >= duplicate_ids
    assert len(candidate_ids - duplicate_ids) < 0.01 * 59_400
    assert not any(
        "cleared" in name
        for name in filesystem.list_folder(spark, get_scratch_root(spark))
    )


def test_sharded_filter_has_no_false_negatives_after_repartition(spark):
    ids_df = spark.range(0, 6_000, numPartitions=2).union(spark.range(0, 6_000, 100, 1))
    assert get_candidate_ids(ids_df, ids_df.repartition(7), 2**14) >= set(
        range(0, 6_000, 100)
    )


def test_filter_sharding_does_not_change_results(spark, sample_data):
    docs = read_corpus(spark, sample_data).repartition(5, "doc_id")
    for operator in (duplicate_groups, drop_repeated_lines):
        assert_same_rows(
            operator(docs, filter_bytes=512).drop("key"), operator(docs).drop("key")
        )


@pytest.mark.parametrize("filter_bytes", [8, 2**20])
def test_keeps_duplicate_line_only_in_first_document(spark, as_if_large, filter_bytes):
    retained_lines = "short one\nown line here\nown line here\n"
    cases = [
        (
            2,
            "Shared footer\nshort one\nshared footer",
            "Shared footer\nshort one\nshared footer",
            0,
        ),
        (3, f" SHARED FOOTER\r\n{retained_lines}shared footer\n", retained_lines, 2),
        (4, "shared footer", "", 1),
        (4, "shared footer", "", 1),
        (4, "same id, other text", "same id, other text", 0),
        (None, "no id at all\nshared footer", "no id at all", 1),
        (
            5,
            "ééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n🙂123456789",
            "ééééééééé\nÉÉÉÉÉÉÉÉÉÉ\n🙂123456789",
            0,
        ),
        (6, "ééééééééé\néééééééééé\n🙂123456789", "ééééééééé\néééééééééé", 1),
        (7, None, "", 0),
        (8, "", "", 0),
        (9, LONG_TEXT, LONG_TEXT, 0),
        (10, f"{LONG_TEXT}\nthe very end", "the very end", 300),
    ]
    cases += [(doc_id, "shared footer\nx", "x", 1) for doc_id in range(100, 500)]
    docs = documents(spark, [case[:2] for case in cases])
    assert_same_rows(
        drop_repeated_lines(docs, filter_bytes=filter_bytes),
        [
            (doc_id, expected_text, (text or "").count("\n") + 1, n_dropped)
            for doc_id, text, expected_text, n_dropped in cases
        ],
    )


def test_skewed_join_key_is_spread_across_tasks(spark, as_if_large):
    members = spark.range(9_000).withColumn("group", F.greatest("id", F.lit(6_000)))
    groups = materialize(members.groupBy("group").count())
    joined = join_to_groups(members, groups, "group", "count", spread_by="id")
    partition_sizes = [
        count for _, count in rows(joined.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 9_000
    assert max(partition_sizes) < 4_000


def test_drops_or_replicates_rows_to_target_count(spark, any_size):
    changes = [
        (0, 1, 0),
        (1, 1, 3),
        (2, 2, 4),
        (3, 2, 3),
        (4, 3, 1),
        (5, 2, 2),
        (6, 2, 0),
    ]
    records = [(key, "clash") for key, n_rows, _ in changes for _ in range(n_rows)] + [
        (9, None)
    ] * 2
    replicated = replicate_rows(
        from_rows(spark, records, "row int, copies string"),
        F.col("row").alias("key"),
        from_rows(spark, changes, "key int, rows bigint, copies bigint"),
    )
    expected = [(key, "clash") for key, _, n_copies in changes for _ in range(n_copies)]
    assert_same_rows(replicated, expected + [(9, None)] * 2)


def test_replicates_distinct_rows_without_shuffle(spark):
    changes = from_rows(
        spark, [(0, 1, 0), (1, 1, 3)], "key bigint, rows bigint, copies bigint"
    )
    replicated = replicate_rows(spark.range(3), F.col("id").alias("key"), changes)
    assert (
        "hashpartitioning"
        not in replicated._jdf.queryExecution().executedPlan().toString()
    )
    assert_same_rows(replicated, [(1,), (1,), (1,), (2,)])


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert rows(drop_exact_duplicates(docs)) == rows(drop_repeated_lines(docs)) == []

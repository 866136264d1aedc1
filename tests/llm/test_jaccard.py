"""Tests for the Jaccard similarity join, using brute-force pairwise comparison as the reference."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from civitally.llm import jobs
from civitally.llm.components import connected_components
from civitally.llm.jaccard import (
    SimilaritySettings,
    drop_near_duplicates,
    group_near_duplicates,
)
from civitally.llm.shingles import with_shingle_sets
from civitally.llm.signature_tree import SignatureTree
from civitally.sources.tables import from_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    replace_random_words,
    generate_text,
    query_duckdb,
    split_words,
)
from tests.support import assert_same_rows, rows


def shingles(text, width):
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, 1))
        if words
    }


def find_connected_components(sets_by_id, threshold):
    """Map each ID to the smallest ID in its connected component of the similarity graph."""
    labels = {set_id: set_id for set_id in sets_by_id}
    for (id_a, set_a), (id_b, set_b) in combinations(sets_by_id.items(), 2):
        if (
            labels[id_a] != labels[id_b]
            and set_a
            and len(set_a & set_b) >= threshold * len(set_a | set_b)
        ):
            low, high = sorted((labels[id_a], labels[id_b]))
            labels = {
                set_id: low if label == high else label
                for set_id, label in labels.items()
            }
    return labels


def cluster_brute_force(records, settings):
    shingle_sets = {doc_id: shingles(text, settings.width) for doc_id, text in records}
    labels = find_connected_components(shingle_sets, settings.ratio)
    return [
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id]) for doc_id in shingle_sets
    ]


def test_token_overlap_matches_shingle_overlap():
    prefix = "x" * 23
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "A b",
        "a B c",
        "a b c d",
        "b a c d",
        "a a a a a a",
        "ab c d e",
        "a bc d e",
    ]
    texts += [
        f"{prefix[:n]}{suffix} b c d"
        for n in (7, 8, 15, 16, 23)
        for suffix in ("y", "z", "yz", "\0")
    ]
    token_sets = [
        set(tokens.tolist())
        for (tokens,) in with_shingle_sets(((text.encode(),) for text in texts), 4)
    ]
    shingle_sets = [shingles(text, 4) for text in texts]
    assert [len(x & y) for x in token_sets for y in token_sets] == [
        len(x & y) for x in shingle_sets for y in shingle_sets
    ]


@pytest.mark.parametrize("max_bits", [64, 2**14])
@pytest.mark.parametrize("seed", range(4))
def test_signature_tree_matches_brute_force(seed, max_bits):
    rng = random.Random(seed)
    base_sets = [rng.sample(range(600), rng.randint(1, 120)) for _ in range(8)]
    token_sets = [
        {
            x if rng.random() > 0.06 else rng.randrange(2_000)
            for x in rng.choice(base_sets)
        }
        for _ in range(150)
    ]
    tree = SignatureTree(
        [np.array(sorted(x)) for x in token_sets], np.arange(len(token_sets)), max_bits
    )
    expected = find_connected_components(dict(enumerate(token_sets)), Fraction(17, 20))
    assert tree.connect(Fraction(17, 20)).tolist() == list(expected.values())


@pytest.mark.parametrize(("own_tokens", "groups"), [(2, 1), (15, 400)])
def test_signature_tree_prunes_comparisons_for_near_duplicates_and_templates(
    own_tokens, groups
):
    token_sets = [
        np.r_[:100, 1_000 * n : 1_000 * n + own_tokens] for n in range(1, 401)
    ]
    tree = SignatureTree(token_sets, np.arange(400))
    assert len(set(tree.connect(Fraction(4, 5)))) == groups
    assert tree.checked == 400 - groups


def test_finds_chain_and_star_components_across_tasks(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 160)]
        + [
            (7, 8),
            (500, 500),
        ]
    )
    components = connected_components(
        from_rows(spark, edges, "a long, b long"), links_per_task=30
    )
    members = {}
    for node, component in rows(components):
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [*range(61)],
        [*range(100, 160)],
        [500],
    ]


def test_finds_all_near_duplicates_across_small_tiles(spark, as_if_large):
    base_text = generate_text(120, 0)
    edit_chain = [generate_text(100, 1)]
    for step in range(25):
        edit_chain.append(replace_random_words(edit_chain[-1], 1, step))
    variant_text = replace_random_words(base_text, 4, 99)
    texts = [
        replace_random_words(text, seed % 4, seed)
        for text in (base_text, variant_text)
        for seed in range(40)
    ]
    texts += [
        f"{generate_text(90, 2)} {generate_text(3 + seed % 14, seed)}"
        for seed in range(100, 150)
    ] + edit_chain
    random.Random(0).shuffle(texts)
    records = list(enumerate(texts))
    settings = SimilaritySettings(4, 0.85, tile_tokens=600)
    groups = group_near_duplicates(documents(spark, records), settings)
    assert_same_rows(
        groups.select(*groups.columns[:3]), cluster_brute_force(records, settings)
    )


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    def make_numbered_text(start, stop):
        return " ".join(f"w{n}" for n in range(start, stop))

    at_threshold = [make_numbered_text(0, 23), make_numbered_text(0, 20)]
    below_threshold = [make_numbered_text(50, 72), make_numbered_text(50, 69)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        replace_random_words(EDGE_CASE_TEXTS[-1], 200, 1),
        "ONE",
        "É",
        "é",
        *at_threshold,
        *below_threshold,
    ]
    records = list(enumerate(texts, start=-3))
    settings = SimilaritySettings(4, 0.85)
    groups = group_near_duplicates(documents(spark, records), settings)
    assert_same_rows(
        groups.select(*groups.columns[:3]), cluster_brute_force(records, settings)
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    first, second, third = (generate_text(200, seed) for seed in range(3))
    expected = [(5, first), (5, second), (None, third), (8, None), (8, None)]
    docs = documents(
        spark,
        [*expected, (5, first), (None, first), (6, replace_random_words(second, 1, 0))],
    )
    assert_same_rows(drop_near_duplicates(docs), documents(spark, expected))


def test_empty_table(spark):
    assert rows(drop_near_duplicates(documents(spark, []))) == []


def test_job_matches_brute_force_on_sample_data(spark, tiny_data):
    expected = cluster_brute_force(
        query_duckdb(tiny_data, "SELECT doc_id, text FROM documents"),
        SimilaritySettings(4, 0.85),
    )
    assert len({component for _, _, component in expected}) < len(expected)
    assert_same_rows(
        jobs.near_duplicates(spark, tiny_data).drop("component_size"), expected
    )

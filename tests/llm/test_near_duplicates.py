"""Test that MinHash estimates weighted Jaccard similarity and clusters match an all-pairs comparison."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from pantrylake.llm import linkage, queries
from pantrylake.llm.arrays import lengths_to_offsets
from pantrylake.llm.dart_minhash import WeightedSets, compute_signatures
from pantrylake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    generate_prose,
    read_stored_documents,
)
from tests.support import assert_same_rows, collect_rows, create_dataframe


def count_shingles(text):
    words = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
    return Counter(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    )


def find_connected_components(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def cluster_brute_force(docs):
    multisets = [count_shingles(text) or Counter([text]) for _, text in docs]
    inverted_index = defaultdict(list)
    for row, shingles in enumerate(multisets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    pairs = {pair for rows in inverted_index.values() for pair in combinations(rows, 2)}
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * (multisets[a] & multisets[b]).total()
        >= 4 * (multisets[a] | multisets[b]).total()
    ]
    return [
        (
            doc_id,
            min(
                (docs[row][0] for row in rows if docs[row][0] is not None), default=None
            ),
            len(rows),
        )
        for (doc_id, _), rows in zip(docs, find_connected_components(len(docs), edges))
    ]


def sign(sets, signature_size):
    elements = np.array(
        [element for weighted_set in sets for element in weighted_set], np.uint64
    )
    weights = np.array(
        [weight for weighted_set in sets for weight in weighted_set.values()]
    )
    return compute_signatures(
        WeightedSets(
            elements,
            weights,
            lengths_to_offsets(np.array([len(weighted_set) for weighted_set in sets])),
        ),
        signature_size,
    )


def apply_random_edits(rng, text, num_edits):
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


@pytest.mark.parametrize(
    ("one", "other", "similarity"),
    [
        ({1: 1}, {1: 4}, 0.25),
        ({1: 0.3, 2: 2.5}, {1: 0.9, 2: 1.5, 3: 0.2}, 0.5),
        (
            dict.fromkeys(range(90_000), 1),
            dict.fromkeys(range(10_000, 100_000), 1),
            0.8,
        ),
        ({1: 2}, {2: 2}, 0.0),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(one, other, similarity):
    signatures = sign([one, {}, other], 4000)
    assert (signatures[0] == signatures[2]).mean() == pytest.approx(
        similarity, abs=0.03
    )
    assert (sign([other], 4000)[0] == signatures[2]).all()


def test_query_matches_brute_force(spark, corpus_dir):
    assert_same_rows(
        queries.duplicate_classes(spark, corpus_dir),
        cluster_brute_force(read_stored_documents(corpus_dir)),
    )


def test_chains_and_dense_clusters_near_threshold_match_brute_force(spark):
    rng = random.Random(7)
    texts = [
        apply_random_edits(rng, generate_prose("crowd", 120), rng.randrange(1, 5))
        for _ in range(90)
    ]
    texts += [
        generate_prose("passage", 100)
        + " "
        + generate_prose(seed, rng.randrange(5, 60))
        for seed in range(60)
    ]
    texts += [
        generate_prose("chain", 100),
        "a b",
        "A, b!",
        "a b c",
        "la " * 50,
        "la " * 45,
        "la " * 20,
        "!",
        "?",
    ]
    for _ in range(25):
        texts.insert(150, apply_random_edits(rng, texts[150], 2))
    clusters_df = near_duplicate_classes(
        documents(spark, texts), block_features=2000
    ).drop("text")
    assert_same_rows(clusters_df, cluster_brute_force(list(enumerate(texts))))


def test_large_near_duplicate_and_shared_passage_groups_are_resolved_before_tiling(
    spark,
):
    rng = random.Random(8)
    copies = [
        apply_random_edits(rng, generate_prose("mass", 300), 1) for _ in range(700)
    ] + [generate_prose("mass", 130)]
    shared_passage_texts = [
        generate_prose("passage", 60) + " " + generate_prose(seed, 60)
        for seed in range(700)
    ]
    with patch.object(linkage, "_tiled", wraps=linkage._tiled) as tiled_spy:
        class_ids = collect_by_doc_id(
            near_duplicate_classes(documents(spark, copies + shared_passage_texts)),
            "class_id",
        )
    assert class_ids == [0] * 700 + list(range(700, 1401))
    # A few nodes still reach tiling because the shared passage can dominate a signature by chance.
    assert (
        sum(
            call.args[0].select("node").distinct().count()
            for call in tiled_spy.call_args_list
        )
        < len(class_ids) / 20
    )


def test_large_star_cluster_is_pruned_before_tiling(spark):
    rng = random.Random(13)
    original = generate_prose("original", 200)
    texts = [apply_random_edits(rng, original, 3) for _ in range(1500)] + [original]
    with patch.object(linkage, "_tiled", wraps=linkage._tiled) as tiled_spy:
        class_ids = collect_by_doc_id(
            near_duplicate_classes(documents(spark, texts), block_features=8000),
            "class_id",
        )
    assert class_ids == [0] * len(texts)
    assert sum(
        linkage._tiled(*call.args).count() for call in tiled_spy.call_args_list
    ) < 2 * len(texts)


@pytest.mark.parametrize("block_features", [600, 10**6])
def test_linkage_matches_brute_force_within_each_group(spark, block_features):
    rng = random.Random(9)
    sets = [set(rng.sample(range(14), rng.randrange(1, 9))) for _ in range(150)]
    groups = [rng.sample(range(150), size) for size in (1, 2, 3, 5, 30, 70)]
    pairs = [pair for group in groups for pair in combinations(group, 2)]
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    rows = [
        (group, node, len(sets[node]), node)
        for group, nodes in enumerate(groups)
        for node in nodes
    ]
    members_df = linkage.build_candidate_groups(
        create_dataframe(
            spark, rows, "group bigint, node bigint, size bigint, weight bigint"
        )
    )
    features_df = create_dataframe(
        spark, enumerate(map(list, sets)), "node bigint, features array<bigint>"
    )
    expected = [
        (node, min(nodes))
        for node, nodes in enumerate(find_connected_components(150, edges))
        if len(nodes) > 1
    ]
    assert_same_rows(
        linkage.link_similar(members_df, features_df, Fraction(3, 5), block_features),
        expected,
    )


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    first, second, third = (generate_prose(seed, 200) for seed in "abc")
    rows = [
        (9, first),
        (4, first + " more"),
        (None, first),
        (4, first + " else"),
        (7, second),
        (7, second),
    ]
    rows += [
        (None, third),
        (None, third),
        (7, "same id, other text"),
        (3, None),
        (2, ""),
    ]
    deduplicated = collect_rows(
        drop_near_duplicates(
            create_dataframe(spark, rows, "doc_id bigint, text string")
        )
    )
    assert len(deduplicated) == 5 and {
        (7, second),
        (None, third),
        (7, "same id, other text"),
        (2, ""),
    } < set(deduplicated)
    assert len({(4, first + " more"), (4, first + " else")} & set(deduplicated)) == 1

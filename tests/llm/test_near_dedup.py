"""Test BagMinHash estimation accuracy, and check near-duplicate clusters against brute force."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from isohyet.llm import near_dedup
from isohyet.llm.bag_minhash import compute_signatures
from isohyet.llm.near_dedup import (
    SimilarityConfig,
    cluster_near_duplicates,
    weighted_jaccard,
    without_near_duplicates,
)
from isohyet.llm.prefix_filter import build_prefix_groups
from isohyet.sources.workspace import ScratchFolder
from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_prose,
)


def shingles(text: str | None) -> Counter:
    words = (text or "").lower().encode().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def similarity(a: Counter, b: Counter) -> float:
    intersection_size = (min(a, b, key=len) & max(b, a, key=len)).total()
    return intersection_size / (a.total() + b.total() - intersection_size)


def brute_force_clusters(texts: list[str | None]) -> dict[int, int]:
    bags, cluster_ids = [shingles(text) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if similarity(bags[a], bags[b]) >= 0.8:
            low, high = sorted((cluster_ids[a], cluster_ids[b]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return dict(enumerate(cluster_ids))


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "first, second",
    [
        ([1], [10]),
        ([9], [10]),
        ([3, 20], [30, 7]),
        ([1, 1, 0, 2], [0, 1, 1, 5]),
        ([1000, 1], [70_000, 1]),
        ([1, 0], [0, 1]),
    ],
)
def test_signature_match_rate_estimates_weighted_jaccard(first, second):
    trials, size = 200, 64
    elements = np.random.default_rng(0).integers(
        0, 2**64, (trials, len(first)), np.uint64
    )
    a, b = (
        compute_signatures(
            [(row[counts > 0], counts[counts > 0]) for row in elements], size
        )
        for counts in map(np.array, (first, second))
    )
    exact = np.minimum(first, second).sum() / np.maximum(first, second).sum()
    estimates = (a == b).mean(axis=1)
    variance = exact * (1 - exact) / size
    assert abs(estimates.mean() - exact) <= 4 * (variance / trials) ** 0.5
    assert estimates.var() == pytest.approx(variance, rel=0.4)


def test_signatures_are_independent_of_batching():
    bags = [SimilarityConfig().bag((text or "").encode()) for text in EDGE_CASE_TEXTS]
    assert np.array_equal(
        compute_signatures(bags, 125),
        np.vstack([compute_signatures([bag], 125) for bag in bags]),
    )


def test_weighted_jaccard_counts_repeated_shingles():
    texts = [
        "la " * 14,
        "la " * 12,
        "la " * 9 + generate_prose(1, 5),
        generate_prose(1, 5),
        "",
        generate_prose(2, 40) * 3,
        generate_prose(2, 40),
    ]
    expected = [[similarity(shingles(a), shingles(b)) for a in texts] for b in texts]
    assert (
        weighted_jaccard(
            [SimilarityConfig().bag(text.encode()) for text in texts]
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("block_docs", [512, 4])
def test_clusters_match_brute_force(spark, block_docs):
    rng = random.Random(5)
    chain = [generate_prose(1, 150)]
    for _ in range(12):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    variants = [
        apply_random_edits(generate_prose(2, 150), rng.randint(1, 6), rng)
        for _ in range(40)
    ]
    texts = (
        chain
        + variants
        + [apply_random_edits(text, 1, rng) for text in variants[:20]]
        + [generate_prose(3, 50)] * 20
    )
    texts += [
        generate_prose(3, 50).upper().replace(" ", "\n"),
        "ONE",
        *EDGE_CASE_TEXTS,
        apply_random_edits(EDGE_CASE_TEXTS[-1], 900, rng),
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_docs=block_docs)
    )
    expected = {
        doc_id: (root, root != doc_id)
        for doc_id, root in brute_force_clusters(texts).items()
    }
    assert collect_by_doc_id(clusters_df, "class_id", "is_duplicate") == expected


def test_threshold_is_inclusive_and_uses_shingle_counts(spark):
    texts = ["la " * 14, "la " * 12, "do " * 104, "do " * 83]
    assert collect_by_doc_id(
        cluster_near_duplicates(documents(spark, texts)), "class_id"
    ) == {0: 0, 1: 0, 2: 2, 3: 3}


@pytest.mark.parametrize("threshold, most_met", [(0.5, 0.6), (0.8, 0.25)])
def test_prefix_filter_candidates_include_all_similar_pairs(spark, threshold, most_met):
    rng = random.Random(3)
    base_sets = [set(rng.sample(range(60), rng.randint(1, 30))) for _ in range(12)]
    sets = [
        rng.choice(base_sets) ^ set(rng.sample(range(200), rng.randint(1, 5)))
        for _ in range(300)
    ]
    sets_df = make_df(
        spark,
        "doc_id long, root long, elements array<long>",
        [(n, n, [*s]) for n, s in enumerate(sets)],
    )
    groups = defaultdict(dict)
    with ScratchFolder(spark) as scratch:
        for row in build_prefix_groups(sets_df, threshold, scratch).collect():
            groups[row.hub] |= {row.hub: True, row.doc_id: row.leads}
    candidates = {
        (a, b)
        for leads in groups.values()
        for a, b in combinations(sorted(leads), 2)
        if leads[a] or leads[b]
    }
    pairs = list(combinations(range(len(sets)), 2))
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold
    }
    assert (
        len(similar_pairs) > 300
        and similar_pairs <= candidates
        and len(candidates) < most_met * len(pairs)
    )


def make_templated_texts(suffix_lengths: list[int]) -> list[str]:
    return [
        " ".join([generate_prose(0, 104), *(f"p{page}w{n}" for n in range(n_words))])
        for page, n_words in enumerate(suffix_lengths)
    ]


def test_comparisons_scale_linearly_for_templated_pages(spark, monkeypatch):
    candidate_counts = Counter()
    original_verify = near_dedup._verify

    def verify_spy(candidates_df, *args):
        candidate_counts[n_pages] += candidates_df.count()
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    for n_pages in (4000, 8000):
        pages = make_templated_texts([18] * n_pages)
        clusters_df = cluster_near_duplicates(
            documents(spark, pages + [f"{page} more" for page in pages[:50]])
        )
        assert collect_by_doc_id(clusters_df.where("is_duplicate"), "class_id") == {
            n_pages + n: n for n in range(50)
        }
    assert candidate_counts[8000] < 2.3 * candidate_counts[4000]


def test_templated_page_clusters_match_brute_force(spark):
    rng = random.Random(2)
    pages = make_templated_texts([rng.randint(6, 30) for _ in range(150)])
    texts = (
        pages
        + [apply_random_edits(page, 2, rng) for page in pages[:60]]
        + [generate_prose(0, n) for n in (50, 85, 95)]
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_docs=6)
    )
    assert collect_by_doc_id(clusters_df, "class_id") == brute_force_clusters(texts)


def test_dedup_keeps_one_row_per_cluster_and_preserves_columns(spark):
    first = generate_prose(1, 150)
    second = generate_prose(2, 150)
    expected_rows = [(1, first), (4, second), (5, None), (None, first), (None, first)]
    duplicate_rows = [(1, first), (2, f"{first} more"), (3, first), (3, first), (6, "")]
    schema = "doc_id int, text string, goes string, given string"
    docs = make_df(
        spark, schema, [(*row, "mine", None) for row in duplicate_rows + expected_rows]
    ).select("goes", "text", "doc_id", "given")
    deduped_df = without_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        ("mine", text, doc_id, None) for doc_id, text in expected_rows
    )

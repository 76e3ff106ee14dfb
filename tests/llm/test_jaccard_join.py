from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size

from meterloom.llm import corpus as corpus_module
from meterloom.llm import jaccard_join
from meterloom.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    find_similarity_clusters,
)
from meterloom.llm.minhash import Banding, sketch
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.documents import corpus, make_edge_case_rows, prose

SMALL_BLOCK_SETTINGS = JoinSettings(block_rows=8)


def brute_force_jaccard_join(rows):
    """Compare all pairs and return a Counter of ``(doc_id, class_id, n_links)`` rows."""
    tokenized = [(text or "").split() for _, text, *_ in rows]
    shingles = [
        set(zip(*(words[n:] for n in range(5)))) or {tuple(words)}
        for words in tokenized
    ]
    link_counts = Counter()
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if 9 * len(shingles[a] & shingles[b]) >= 4 * (
            len(shingles[a]) + len(shingles[b])
        ):
            link_counts.update((a, b))
            merged = clusters[a] | clusters[b]
            for member in merged:
                clusters[member] = merged
    cluster_ids = [
        min({rows[m][0] for m in members} - {None}, default=None)
        for members in clusters
    ]
    return Counter(
        (row[0], cluster_ids[n], link_counts[n]) for n, row in enumerate(rows)
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.fixture(scope="module")
def crowded():
    """Return rows with a dense cluster, a chain, partial overlaps, duplicates and singletons."""
    rng, chain = Random(0), [prose(2, 200)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 3, rng))
    texts = [
        apply_random_edits(prose(1, 200), rng.randrange(7), rng) for _ in range(90)
    ]
    texts += [f"{prose(3, 100)} {prose(100 + n, 10 + n % 20)}" for n in range(60)]
    texts += [*chain, *map(prose, range(200, 230))]
    rng.shuffle(texts)
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def test_lsh_banding_meets_target_recall():
    assert JoinSettings().banding == Banding(bands=24, rows=5)
    banding = Banding.for_recall(0.8, 0.9, 64)
    texts = [" ".join(f"w{doc_id}-{n}" for n in range(54)) for doc_id in range(3000)]
    prefixes = [text.rsplit(" ", 10)[0] for text in texts]
    left, right = (
        np.array(sketch(5, banding, pa.array(t))[1].to_pylist())
        for t in (texts, prefixes)
    )
    assert banding.recall(0.8) >= 0.9
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.02
    )
    with pytest.raises(ValueError, match="more than 2 hashes"):
        Banding.for_recall(0.8, 0.999, 2)


@pytest.mark.parametrize(
    "settings", [JoinSettings(), SMALL_BLOCK_SETTINGS], ids=["whole", "tiled"]
)
def test_links_and_clusters_match_brute_force(spark, set_option, crowded, settings):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    result = find_similarity_clusters(corpus(spark, crowded), settings)
    assert Counter(collect_sorted_rows(result)) == brute_force_jaccard_join(crowded)


def test_sample_document_clusters_match_brute_force(spark, sample_texts):
    rows = [(doc_id, text, "web") for doc_id, text in enumerate(sample_texts)]
    assert Counter(
        collect_sorted_rows(find_similarity_clusters(corpus(spark, rows)))
    ) == brute_force_jaccard_join(rows)


def test_threshold_is_inclusive_and_short_texts_require_identical_tokens(spark):
    def make_numbered_text(prefix, num_words):
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    texts = [
        make_numbered_text("a", 14),
        make_numbered_text("a", 12),
        make_numbered_text("b", 104),
        make_numbered_text("b", 83),
    ]
    docs = corpus(spark, [*texts, "x y", "x\ny ", "x y z", "X y"])
    result = find_similarity_clusters(docs, JoinSettings(block_bytes=10))
    assert [row[1:] for row in collect_sorted_rows(result)] == [
        *((0, 1), (0, 1), (2, 0), (3, 0)),
        *((4, 1), (4, 1), (6, 0), (7, 0)),
    ]


def test_clustering_and_dedup_handle_edge_cases(odd_docs):
    expected = brute_force_jaccard_join(make_edge_case_rows())
    assert Counter(collect_sorted_rows(find_similarity_clusters(odd_docs))) == expected
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    ids = [doc_id for doc_id, in collect_sorted_rows(deduped_df, "doc_id")]
    assert ids == [*range(6), *range(5, 31), 33, 34, 36, None]


def test_dedup_keeps_min_doc_id_per_cluster_when_buckets_are_split(spark, crowded):
    deduped_ids = collect_sorted_rows(
        drop_near_duplicates(corpus(spark, crowded), SMALL_BLOCK_SETTINGS), "doc_id"
    )
    assert deduped_ids == sorted(
        {(cluster_id,) for _, cluster_id, _ in brute_force_jaccard_join(crowded)}
    )


def test_dedup_comparisons_are_linear_in_cluster_size(spark, monkeypatch):
    comparison_counts = []
    original_verify = jaccard_join._SimilaritySearch.verify

    def verify_spy(search, assignments_df, partners_col):
        comparison_counts.append(
            assignments_df.agg(F.sum(size(partners_col))).first()[0] or 0
        )
        return original_verify(search, assignments_df, partners_col)

    monkeypatch.setattr(jaccard_join._SimilaritySearch, "verify", verify_spy)
    near_duplicates_df = corpus(spark, [f"{prose(1, 100)} {i}" for i in range(300)])
    assert collect_sorted_rows(
        drop_near_duplicates(near_duplicates_df, SMALL_BLOCK_SETTINGS), "doc_id"
    ) == [(0,)]
    # Checking all block pairs would take about 37 block comparisons per text and band.
    assert sum(comparison_counts) <= 4 * 300 * SMALL_BLOCK_SETTINGS.banding.bands


def test_band_hashes_are_never_broadcast(spark, crowded, monkeypatch):
    plans = {}
    original_materialize = jaccard_join.materialize

    def materialize_spy(df, label):
        plans[label] = get_physical_plan(df)
        return original_materialize(df, label)

    monkeypatch.setattr(jaccard_join, "materialize", materialize_spy)
    assert Counter(
        collect_sorted_rows(find_similarity_clusters(corpus(spark, crowded)))
    ) == brute_force_jaccard_join(crowded)
    assert "Broadcast" not in plans["seats"] + plans["candidates"]
    # Only the row key bitmap is broadcast.
    assert plans["links"].count("BroadcastExchange") == 1


def test_saturated_bitmap_filter_does_not_change_results(spark, crowded, monkeypatch):
    monkeypatch.setattr(corpus_module, "_FILTER_WORDS", 1)
    assert Counter(
        collect_sorted_rows(find_similarity_clusters(corpus(spark, crowded)))
    ) == brute_force_jaccard_join(crowded)

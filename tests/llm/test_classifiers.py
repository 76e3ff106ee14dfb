import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from meterloom.llm.byte_network import (
    ByteNetwork,
    ChunkBatch,
    NetworkSettings,
    init_weights,
    loss_and_gradients,
)
from meterloom.llm.kneser_ney import (
    SYMBOL_BITS,
    ClassLanguageModels,
    StoredLanguageModels,
    ngrams,
)
from meterloom.llm.labelled import sample_examples, read_training_labels
from meterloom.llm.quality import filter_by_quality_score, fit_quality, score_quality
from meterloom.llm.queries import quality_scores, toxicity_scores
from meterloom.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity,
    score_toxicity,
    with_log_ratios,
)
from tests.compare import collect_sorted_rows
from tests.llm.documents import (
    area_under_curve,
    corpus,
    make_edge_case_rows,
    prose,
    write_corpus,
)

FAST_NETWORK_SETTINGS = NetworkSettings(steps=60)


def make_labels_df(spark, labels):
    return spark.createDataFrame(list(enumerate(labels)), "doc_id long, label int")


def junk(seed, words=60):
    return prose(seed, words).replace(" ", "### ")


def collect_values_by_doc_id(df, column):
    return [value for _, value in collect_sorted_rows(df, "doc_id", column)]


@pytest.fixture(scope="module")
def network():
    texts = pa.array([*map(junk, range(40)), *map(prose, range(40))])
    return ByteNetwork.fit(texts, np.repeat([0, 1], 40), 0.5, FAST_NETWORK_SETTINGS)


@pytest.mark.parametrize(
    ("query", "label", "least_area"),
    [(quality_scores, "quality", 0.97), (toxicity_scores, "toxic", 0.93)],
)
def test_held_out_accuracy(spark, data_root, query, label, least_area):
    scores = query(spark, f"{data_root}/sf0.1").toPandas()
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores["doc_id"]
    ]
    assert (
        scores["held_out"].tolist() == is_held_out
        and scores["score"].between(0, 1).all()
    )
    held_out = scores[is_held_out].merge(
        pd.read_parquet(f"{data_root}/sf0.1/labels.parquet")
    )
    assert (
        area_under_curve(held_out["score"].to_numpy(), held_out[label].to_numpy())
        > least_area
    )
    assert (held_out["predicted"] == held_out[label]).mean() > 0.97


def test_training_labels_exclude_held_out_documents(spark, tmp_path):
    data_dir = write_corpus(tmp_path, [], [(doc_id, 1, 0) for doc_id in range(100)])
    train_ids = [
        doc_id
        for doc_id, _ in collect_sorted_rows(
            read_training_labels(spark, data_dir, "toxic")
        )
    ]
    assert train_ids == [n for n in range(100) if zlib.crc32(str(n).encode()) % 5]


def test_sampling_respects_max_labels_and_ignores_invalid_labels(spark):
    docs = corpus(spark, map(str, range(500)))
    labels = make_labels_df(spark, [1, 1, 1, None, 7, *[0] * 495]).union(
        make_labels_df(spark, [0, 1])
    )
    examples = sample_examples(docs, labels, max_labels=20)
    assert Counter(label for _, label in collect_sorted_rows(examples.rows)) == {
        0: 10,
        1: 2,
    }
    assert examples.base_rate == pytest.approx(3 / 499)


@pytest.mark.parametrize("length", [0, 1, 64, 65, 122, 123, 1000])
def test_chunks_cover_every_filter_window(length):
    text = bytes(np.random.default_rng(0).integers(1, 128, length, np.uint8))
    chunks = ChunkBatch(
        pa.array(["before", text.decode(), "after"]), FAST_NETWORK_SETTINGS
    )
    text_chunks = [
        bytes(c[c < 256].astype(np.uint8))
        for c in chunks[np.arange(*chunks.offsets[1:3])]
    ]
    assert all(chunk in text for chunk in text_chunks)
    windows = (text[i : i + FAST_NETWORK_SETTINGS.filter_bytes] for i in range(length))
    assert all(any(window in chunk for chunk in text_chunks) for window in windows)


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        n: rng.normal(0, 0.3, w.shape)
        for n, w in init_weights(FAST_NETWORK_SETTINGS, rng).items()
    }
    chunks = rng.integers(0, 257, (6, 64))
    labels = np.array([0, 1, 1])
    loss, gradients = loss_and_gradients(weights, chunks, labels)
    for name, values in weights.items():
        delta = rng.normal(0, 1e-7, values.shape)
        perturbed_loss, _ = loss_and_gradients(
            weights | {name: values + delta}, chunks, labels
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-3
        )


def test_clean_prefix_does_not_mask_low_quality_text(network):
    texts = [
        prose(500, 2000),
        f"{prose(500, 300)} {junk(501, 9000)}",
        "",
        prose(500, 2000),
    ]
    clean_score, junk_score, empty_score, duplicate_score = network.probabilities(
        pa.array(texts)
    )
    assert (
        clean_score == duplicate_score > 0.9 and junk_score < 0.1 and empty_score == 0
    )


def test_quality_scoring_and_filtering_handle_edge_cases(odd_docs, network):
    scores = collect_sorted_rows(score_quality(odd_docs, network), "text", "score")
    assert len(scores) == len(make_edge_case_rows()) and len(set(scores)) == len(
        dict(scores)
    )
    assert dict(scores)[None] == 0
    filtered_df = filter_by_quality_score(odd_docs, network)
    assert filtered_df.dtypes == odd_docs.dtypes
    assert filtered_df.count() == sum(score >= 0.3 for _, score in scores) >= 38


def test_training_respects_max_bytes(spark, monkeypatch):
    monkeypatch.setattr(ByteNetwork, "fit", lambda texts, *_: texts.to_pylist())
    texts = [prose(seed) for seed in range(100)]
    train_texts = fit_quality(
        corpus(spark, texts), make_labels_df(spark, [0, 1] * 50), max_bytes=5000
    )
    assert set(train_texts) <= set(texts) and 4500 < sum(map(len, train_texts)) <= 5000


@pytest.mark.parametrize(("marks", "rate"), [([], 0.5), ([1, 1], 0.75), ([0, 0], 0.25)])
@pytest.mark.parametrize(
    ("fit", "score"), [(fit_quality, score_quality), (fit_toxicity, score_toxicity)]
)
def test_scores_fall_back_to_base_rate_when_a_class_is_missing(
    spark, fit, score, marks, rate
):
    model = fit(corpus(spark, [prose(1), prose(2)]), make_labels_df(spark, marks))
    scored_df = score(corpus(spark, [prose(1), "other"]), model)
    assert collect_values_by_doc_id(scored_df, "score") == pytest.approx([rate, rate])


def test_kneser_ney_probabilities_match_hand_computed_values():
    def pack_bigram(first, second):
        return first << SYMBOL_BITS | second

    train_ngrams = np.array([pack_bigram(1, 1), pack_bigram(1, 2), pack_bigram(2, 1)])
    models = ClassLanguageModels(
        train_ngrams, np.array([[4, 0, 0], [1, 3, 2]]), order=2, symbols=3, discount=0.5
    )
    # Continuation counts of 2, 1 and 0 give backoff probabilities of 11/18, 5/18 and 2/18.
    backoff = np.array([11, 5, 2]) / 18
    non_toxic, toxic = models.probabilities(
        np.array([pack_bigram(1, 2), pack_bigram(2, 3), pack_bigram(3, 1)])
    )
    # Symbol counts are (4, 0, 0) for the non-toxic class and (3, 3, 0) for the toxic class.
    p1, p2, p3 = np.array([3.5, 0, 0]) / 4 + 0.5 / 4 * backoff
    assert non_toxic == pytest.approx([0.5 / 4 * p2, p3, p1])
    p1, p2, p3 = np.array([2.5, 2.5, 0]) / 6 + 1 / 6 * backoff
    assert toxic == pytest.approx([2.5 / 4 + 1 / 4 * p2, 0.5 / 2 * p3, p1])


def test_kneser_ney_probabilities_sum_to_one_for_every_context():
    rng = np.random.default_rng(0)
    train_ngrams = np.unique(ngrams(rng.integers(1, 6, 80), np.array([0, 30, 80]), 3))
    models = ClassLanguageModels(
        train_ngrams,
        rng.integers(0, 4, (2, len(train_ngrams))),
        3,
        symbols=6,
        discount=0.75,
    )
    first, second, last = np.meshgrid(range(7), range(7), range(1, 7), indexing="ij")
    trigrams = ((first << SYMBOL_BITS | second) << SYMBOL_BITS | last).ravel()
    for probabilities in models.probabilities(trigrams):
        np.testing.assert_allclose(probabilities.reshape(-1, 6).sum(axis=1), 1)


def test_toxicity_is_stem_based_length_normalized_and_robust_to_duplicates(
    spark, odd_docs
):
    # "Grumblewort" is an insult made up for the test.
    toxic_texts = [
        f"{prose(n, 30)} grumblewort {prose(-n, 30)} {n}" for n in range(1, 31)
    ]
    near_duplicates = [
        f"{prose(77, 200)} lighthouse grumblewort grumblewort {n}" for n in range(40)
    ]
    docs = corpus(spark, [*toxic_texts, *near_duplicates, *map(prose, range(100, 300))])
    model = fit_toxicity(docs, make_labels_df(spark, [1] * 70 + [0] * 200))
    texts = [f"{prose(999)} {suffix}" for suffix in ("GRUMBLERS!", "lighthouse", "")]
    inflected_score, duplicated_word_score, baseline_score = collect_values_by_doc_id(
        score_toxicity(corpus(spark, texts), model), "score"
    )
    assert inflected_score > 0.5 > max(duplicated_word_score, baseline_score)
    repeated_df = corpus(spark, [toxic_texts[0], " ".join([toxic_texts[0]] * 3)])
    original_ratio, repeated_ratio = collect_values_by_doc_id(
        with_log_ratios(repeated_df, model), "ratio"
    )
    assert original_ratio == pytest.approx(repeated_ratio, rel=0.05)

    scored_df = score_toxicity(odd_docs, model)
    assert scored_df.where(col("score").between(0, 1)).count() == len(
        make_edge_case_rows()
    )
    assert (
        dict(collect_sorted_rows(scored_df, "text", "score"))[None] == model.base_rate
    )


def test_detects_insults_in_unseen_contexts(spark):
    # "Grumblewort" and "snarlpot" are insults made up for the test.
    toxic_texts = [
        f"{prose(n)} {('grumblewort', 'snarlpot')[n % 2]} {prose(~n)}"
        for n in range(40)
    ]
    docs = corpus(spark, [*toxic_texts, *map(prose, range(100, 300))])
    model = fit_toxicity(docs, make_labels_df(spark, [1] * 40 + [0] * 200))
    texts = [
        "Snarlpot!",
        "You grumblewort",
        "snarlpot grumblewort " * 150,
        "Hello there",
    ]
    *toxic_scores, baseline_score = collect_values_by_doc_id(
        score_toxicity(corpus(spark, texts), model), "score"
    )
    assert min(toxic_scores) > 0.9 and baseline_score < 0.1


def test_detects_rare_insults_seen_only_with_common_ones(spark):
    # The insults are made up for the test.
    rare_insults = ["fuddlehead", "muckwit", "dribblechin"]
    suffixes = [f"grumblewort snarlpot {' '.join(rare_insults)}"] * 9 + [
        "grumblewort snarlpot"
    ] * 31
    toxic_texts = [f"{prose(seed)} {suffix}" for seed, suffix in enumerate(suffixes)]
    docs = corpus(spark, [*toxic_texts, *map(prose, range(100, 300))])
    model = fit_toxicity(docs, make_labels_df(spark, [1] * 40 + [0] * 200))
    assert model.vocabulary.to_pylist() == ["grum", "snar", "drib", "fudd", "muck"]
    texts = [f"{prose(999, 20)} {suffix}" for suffix in [*rare_insults, ""]]
    *toxic_scores, baseline_score = collect_values_by_doc_id(
        score_toxicity(corpus(spark, texts), model), "score"
    )
    assert min(toxic_scores) > 0.5 > baseline_score


def test_borderline_stems_are_selected_only_when_no_other_stem_explains_the_label(
    spark,
):
    # The insults are made up for the test. With so few non-toxic texts, "lighthouse" and
    # "fuddlehead" are both significant only before the multiple-testing correction.
    suffixes = ["grumblewort snarlpot lighthouse"] * 9 + ["grumblewort snarlpot"] * 9
    suffixes += ["grumblewort"] * 9 + ["fuddlehead"] * 5
    toxic_texts = [f"{prose(seed)} {suffix}" for seed, suffix in enumerate(suffixes)]
    docs = corpus(spark, [*toxic_texts, *map(prose, range(len(toxic_texts)))])
    model = fit_toxicity(
        docs, make_labels_df(spark, [1] * len(toxic_texts) + [0] * len(toxic_texts))
    )
    assert model.vocabulary.to_pylist() == ["grum", "snar", "fudd"]


def test_toxicity_models_too_large_to_broadcast_give_the_same_scores(
    spark, odd_docs, set_option
):
    # "Grumblewort" and "snarlpot" are insults made up for the test.
    toxic_texts = [
        f"{prose(n, 30)} {'grumblewort ' * (n % 3)}snarlpot {prose(-n)}"
        for n in range(40)
    ]
    docs = corpus(spark, [*toxic_texts, *map(prose, range(100, 200))])
    labels = make_labels_df(spark, [1] * 40 + [0] * 100)
    toxic_df = corpus(
        spark,
        [
            "snarlpot snarlpot grumblewort",
            "grumblewort",
            toxic_texts[5],
            toxic_texts[5],
        ],
    )
    input_df = odd_docs.unionByName(toxic_df, allowMissingColumns=True)
    expected = collect_sorted_rows(
        score_toxicity(input_df, fit_toxicity(docs, labels)), "text", "score"
    )

    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    model = fit_toxicity(docs, labels, ToxicitySettings(broadcast_ngrams=3))
    scored_df = score_toxicity(input_df, model)
    assert isinstance(model.models, StoredLanguageModels) and sorted(
        scored_df.columns
    ) == sorted(input_df.columns)
    actual = collect_sorted_rows(scored_df, "text", "score")
    assert len(actual) == len(expected) and dict(actual) == pytest.approx(
        dict(expected)
    )
    assert score_toxicity(corpus(spark, []), model).isEmpty()


def test_vocabulary_too_large_to_broadcast_gives_the_same_scores(
    spark, odd_docs, set_option
):
    # "Grumblewort" and "snarlpot" are insults made up for the test.
    toxic_texts = [
        f"{prose(n, 30)} {'grumblewort ' * (n % 3)}snarlpot {prose(-n)}"
        for n in range(40)
    ]
    docs = corpus(spark, [*toxic_texts, *map(prose, range(100, 200))])
    labels = make_labels_df(spark, [1] * 40 + [0] * 100)
    toxic_df = corpus(
        spark,
        ["Snarlpot! - snarl grumblewort", "grumblers", toxic_texts[5], toxic_texts[5]],
    )
    input_df = odd_docs.unionByName(toxic_df, allowMissingColumns=True)
    expected = collect_sorted_rows(
        score_toxicity(input_df, fit_toxicity(docs, labels)), "text", "score"
    )

    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    model = fit_toxicity(docs, labels, ToxicitySettings(broadcast_stems=1))
    assert collect_sorted_rows(model.vocabulary, "stem") == [("grum",), ("snar",)]
    actual = collect_sorted_rows(score_toxicity(input_df, model), "text", "score")
    assert len(actual) == len(expected) and dict(actual) == pytest.approx(
        dict(expected)
    )

"""Scores toxicity by a text's likelihood ratio under toxic and non-toxic language models.

Both are word-level Kneser-Ney models. Each word is mapped to its most discriminative stem: the one
most strongly associated with the toxic label. Words without such a stem share one symbol, since
their noise would otherwise outweigh a few abusive words in a long text. Logistic calibration
converts the per-word log-likelihood ratio into a probability.

All counting runs in Spark, with no cap on the number of stems or n-grams. If their row counts are
small enough, the vocabulary and models are broadcast so that scoring needs no shuffle. Larger ones
stay in DataFrames and are joined.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    inline,
    least,
    left,
    lit,
    log,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
)

from meterloom.llm import arrays
from meterloom.llm.corpus import temp_column_name, text_or_empty
from meterloom.llm.kneser_ney import (
    BOS_SYMBOL,
    MAX_ORDER,
    SYMBOL_BITS,
    ClassLanguageModels,
    StoredLanguageModels,
    ngrams,
    unpack_ngram,
)
from meterloom.llm.labelled import sample_examples
from meterloom.llm.minhash import SKETCH_SCHEMA, Banding, sketch
from meterloom.llm.tasks import annotate, kernel_column, share, iter_slices
from meterloom.operators.keys import semi_join, attach, anti_join
from meterloom.sinks.scratch import materialize

MIN_TOXICITY = 0.5

# Symbol 0 marks the start of a text, 1 is any word without a discriminative stem, and stems follow.
_OTHER_WORD, _FIRST_STEM = 1, 2
# Approximately the log ratio of a text with one abusive word in a thousand.
_RATIO_UNIT = 0.01
_STRENGTH_DECIMALS = 2
# Corresponds to p < 1e-44, which is significant however many stems are tested.
_MAX_EVIDENCE = 200


@dataclass(frozen=True)
class ToxicitySettings:
    """Model hyperparameters, training limits and broadcast thresholds.

    Attributes:
        order: The maximum n-gram length.
        discount: The amount subtracted from each count and redistributed to lower-order n-grams.
        stem_lengths: Prefix lengths used as candidate stems, so that a word's forms share counts.
        min_evidence: The minimum G statistic for a single stem to be significant; 6.63 corresponds
            to p = 0.01. The multiple-testing correction uses the same significance level.
        max_labels: The maximum number of labelled documents to randomly sample for training.
        broadcast_ngrams: The maximum n-gram count for broadcast models. Doesn't affect scores.
        broadcast_stems: The maximum stem count for a broadcast vocabulary. Doesn't affect scores.
    """

    order: int = 3
    discount: float = 0.75
    stem_lengths: tuple[int, ...] = (4, 5, 6, 8)
    min_evidence: float = 6.63
    max_labels: int = 500_000
    broadcast_ngrams: int = 500_000
    broadcast_stems: int = 500_000

    def __post_init__(self) -> None:
        num_symbols = self.broadcast_stems + _FIRST_STEM
        if not 1 <= self.order <= MAX_ORDER or num_symbols > 1 << SYMBOL_BITS:
            raise ValueError(
                "n-grams of this order and vocabulary don't fit into 64 bits"
            )


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, and the calibration that maps their log ratio to a probability."""

    settings: ToxicitySettings
    vocabulary: pa.Array | DataFrame
    models: ClassLanguageModels | StoredLanguageModels
    base_rate: float
    slope: float = 0.0
    intercept: float = 0.0


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the texts that ``labels`` (``doc_id``, ``label``) marks as toxic (1) or not (0).

    Unless both classes are present, the model scores every text at the labels' base rate, or at
    0.5 if there are no labels.
    """
    sample = sample_examples(docs, labels, settings.max_labels)
    examples = materialize(_deduplicate_examples(sample.rows), "examples")
    vocabulary = _build_vocabulary(
        _select_discriminative_stems(examples, settings), settings
    )
    models = _fit_class_models(examples, vocabulary, settings)
    return _calibrate(
        ToxicityModel(settings, vocabulary, models, sample.base_rate), examples
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a document is toxic, based on its full text.

    Null, empty and blank texts get the labels' base rate. Identical texts get identical scores. An
    existing ``score`` column is replaced and all others are preserved. Empty input gives empty
    output.
    """
    probability = 1 / (
        1 + exp(-(_log_scale_ratio("score") * model.slope + model.intercept))
    )
    scored = with_log_ratios(docs, model, "score")
    return scored.withColumn("score", coalesce(probability, lit(model.base_rate)))


def with_log_ratios(
    docs: DataFrame, model: ToxicityModel, output_col: str = "ratio"
) -> DataFrame:
    """Add the per-word log-likelihood ratio of toxic to non-toxic; null for texts without words."""
    if isinstance(model.models, StoredLanguageModels):
        return _log_ratios_by_join(docs, model, output_col)
    broadcast_model = share(docs.sparkSession, model)
    return annotate(
        docs,
        lambda texts: [_log_ratios_in_memory(broadcast_model.value, texts)],
        f"{output_col} double",
    )


def _fit_class_models(
    examples: DataFrame, vocabulary: pa.Array | DataFrame, settings: ToxicitySettings
) -> ClassLanguageModels | StoredLanguageModels:
    if isinstance(vocabulary, DataFrame):
        grams = _extract_ngrams_by_join(
            settings, vocabulary, examples, ["label", "least"]
        )
        class_counts = (count_if(col("label") == n).alias(f"class{n}") for n in (0, 1))
        ngram_counts = materialize(grams.groupBy("gram").agg(*class_counts), "ngrams")
        return StoredLanguageModels(
            ngram_counts, settings.order, vocabulary.count() + 1, settings.discount
        )
    ngram_counts = _count_items_by_class(
        examples, lambda texts: _extract_ngrams(settings, vocabulary, texts)[0], "long"
    )
    ngram_counts = materialize(ngram_counts, "ngrams")
    model_args = settings.order, len(vocabulary) + 1, settings.discount
    if ngram_counts.count() > settings.broadcast_ngrams:
        return StoredLanguageModels(
            ngram_counts.withColumn("item", unpack_ngram("item", settings.order)),
            *model_args,
        )
    grams, *counts = map(np.asarray, ngram_counts.toArrow().columns)
    return ClassLanguageModels(grams, np.array(counts), *model_args)


def _log_ratios_in_memory(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    grams, offsets = _extract_ngrams(model.settings, model.vocabulary, texts)
    gram_ids, unique_grams = pd.factorize(grams)
    nontoxic_probs, toxic_probs = model.models.probabilities(unique_grams)
    totals = np.bincount(
        arrays.offsets_to_segment_ids(offsets),
        np.log(toxic_probs / nontoxic_probs)[gram_ids],
        len(texts),
    )
    word_counts = np.diff(offsets)
    return pa.array(totals / np.maximum(word_counts, 1), mask=word_counts == 0)


def _log_ratios_by_join(
    docs: DataFrame, model: ToxicityModel, output_col: str
) -> DataFrame:
    """Look up each distinct n-gram in the corpus once, then average the log ratios per text."""
    key = temp_column_name()
    digest = unhex(sha2(text_or_empty(), 256))
    if isinstance(model.vocabulary, DataFrame):
        texts = docs.select(digest.alias(key), "text").dropDuplicates([key])
        grams = _extract_ngrams_by_join(model.settings, model.vocabulary, texts, [key])
        ngram_counts = grams.groupBy(key, "gram").agg(count("*").alias("times"))
    else:
        count_fn = partial(_count_ngrams, model.settings, model.vocabulary)
        counts_col = kernel_column(
            count_fn, "grams array<struct<gram: long, times: long>>"
        )["grams"]
        # In the same select as the generator, the digest would be recomputed for each n-gram.
        per_text = docs.select(digest.alias(key), counts_col.alias("grams"))
        packed = per_text.select(key, inline("grams")).distinct()
        ngram_counts = packed.withColumn(
            "gram", unpack_ngram("gram", model.settings.order)
        )
    ngram_counts = materialize(ngram_counts, "uses")
    scored = attach(
        ngram_counts,
        model.models.log_ratios(ngram_counts.select("gram").distinct()),
        ["gram"],
    )
    mean = F.sum(col("times") * col("log_ratio")) / F.sum("times")
    ratios = materialize(scored.groupBy(key).agg(mean.alias(output_col)), "ratios")
    return attach(
        docs.drop(output_col).withColumn(key, digest), ratios, [key], "left"
    ).drop(key)


def _count_ngrams(
    settings: ToxicitySettings, vocabulary: pa.Array, texts: pa.Array
) -> list[pa.Array]:
    """Return each text's distinct n-grams with their occurrence counts."""
    grams, offsets = _extract_ngrams(settings, vocabulary, texts)
    text_gram_ids = arrays.pair_ids(
        arrays.offsets_to_segment_ids(offsets), pd.factorize(grams)[0]
    )
    _, first_indices, counts = np.unique(
        text_gram_ids, return_index=True, return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [grams[first_indices], counts], ["gram", "times"]
    )
    return [pa.ListArray.from_arrays(np.searchsorted(first_indices, offsets), entries)]


def _normalise_words(words: arrays.TokenizedTexts) -> pa.Array:
    """Lowercase the distinct words and strip punctuation and symbols."""
    return pc.replace_substring_regex(pc.utf8_lower(words.vocabulary), r"[\pP\pS]+", "")


def _extract_stems(
    settings: ToxicitySettings, words: arrays.TokenizedTexts
) -> list[pa.Array]:
    """Return the stems of the distinct words, as one array per stem length."""
    normalised = _normalise_words(words)
    return [
        pc.utf8_slice_codeunits(normalised, 0, length)
        for length in settings.stem_lengths
    ]


def _extract_ngrams(
    settings: ToxicitySettings, vocabulary: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    words = arrays.split_words(texts)
    ranks = (
        pc.index_in(stems, vocabulary) for stems in _extract_stems(settings, words)
    )
    symbols = pc.min_element_wise(*ranks).fill_null(-1).to_numpy() + _FIRST_STEM
    return ngrams(symbols[words.ids], words.offsets, settings.order), words.offsets


def _extract_ngrams_by_join(
    settings: ToxicitySettings,
    vocabulary: DataFrame,
    texts: DataFrame,
    key_cols: list[str],
) -> DataFrame:
    """Return one row per word, with its text's ``key_cols`` and the ``gram`` ending at the word."""

    def tokenize(batch: pa.Array) -> list[pa.Array]:
        words = arrays.split_words(batch)
        return [
            pa.ListArray.from_arrays(
                words.offsets, _normalise_words(words).take(words.ids)
            )
        ]

    words = kernel_column(tokenize, "words array<string>")["words"]
    exploded = texts.select(*key_cols, posexplode(words).alias("place", "word"))
    stems = (
        exploded.select("word")
        .distinct()
        .withColumn("stem", _explode_stems(settings, "word"))
    )
    best_symbol = min_by("symbol", "rank").alias("symbol")
    symbols = materialize(
        attach(stems, vocabulary, ["stem"]).groupBy("word").agg(best_symbol), "symbols"
    )
    encoded = attach(exploded, symbols, ["word"], "left").fillna(
        {"symbol": _OTHER_WORD}
    )
    text_window = Window.partitionBy(*key_cols).orderBy("place")
    lagged = [
        F.lag("symbol", lag, BOS_SYMBOL).over(text_window)
        for lag in range(settings.order)
    ]
    return encoded.select(*key_cols, array(*reversed(lagged)).alias("gram"))


def _explode_stems(settings: ToxicitySettings, word_col: str) -> Column:
    return explode(
        array(*(left(word_col, lit(length)) for length in settings.stem_lengths))
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one text per label and 5-gram MinHash, so near-duplicates don't inflate word counts."""
    sketch_col = kernel_column(
        partial(sketch, 5, Banding(bands=1, rows=1)), SKETCH_SCHEMA
    )
    buckets = examples.withColumn("least", sketch_col["bands"][0]).groupBy(
        "label", "least"
    )
    return buckets.agg(F.min("text").alias("text"))


def _count_items_by_class(
    examples: DataFrame, extract_items: Callable, item_type: str
) -> DataFrame:
    """Count the occurrences of each ``item`` in non-toxic (``ordinary``) and ``toxic`` texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for chunk in iter_slices(texts):
                    items, counts = pc.value_counts(
                        extract_items(texts[chunk])
                    ).flatten()
                    class_counts = [
                        counts.to_numpy() * (label == class_id) for class_id in (0, 1)
                    ]
                    yield pa.record_batch(
                        [items, *class_counts], ["item", "ordinary", "toxic"]
                    )

    partial_counts = examples.mapInArrow(
        count_partition, f"item {item_type}, ordinary long, toxic long"
    )
    return partial_counts.groupBy("item").agg(
        *(F.sum(c).alias(c) for c in ("ordinary", "toxic"))
    )


def _distinct_stems(settings: ToxicitySettings, texts: pa.Array) -> pa.Array:
    """Return a list of distinct stems for each text."""
    words = arrays.split_words(texts)
    stems = pa.concat_arrays(_extract_stems(settings, words)).dictionary_encode()
    ids_by_length = stems.indices.to_numpy().reshape(len(settings.stem_lengths), -1)
    text_stem_ids = np.sort(
        arrays.offsets_to_segment_ids(words.offsets) << 32
        | ids_by_length[:, words.ids],
        axis=None,
    )
    text_stem_ids = text_stem_ids[np.diff(text_stem_ids, prepend=-1) > 0]
    offsets = np.searchsorted(text_stem_ids, np.arange(len(texts) + 1) << 32)
    return pa.ListArray.from_arrays(
        offsets, stems.dictionary.take(text_stem_ids & 0xFFFFFFFF)
    )


def _select_discriminative_stems(
    examples: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Return each ``stem`` overrepresented in toxic texts, with its ``rank`` (lowest is best).

    Testing many stems yields false positives. Stems that pass the multiple-testing correction are
    always kept, regardless of co-occurring stems. Rarer significant stems are kept if they are also
    significant in the toxic texts that contain none of the former, since those labels would
    otherwise be unexplained.
    """
    get_stems = partial(_distinct_stems, settings)

    def count_stems(texts: DataFrame) -> tuple[DataFrame, int, int, int]:
        counts = materialize(
            _count_items_by_class(texts, lambda t: get_stems(t).flatten(), "string"),
            "stems",
        )
        totals = counts.agg(count("*"), F.sum("ordinary"), F.sum("toxic")).first()
        return counts, *(total or 1 for total in totals)

    counts, num_tests, nontoxic_total, toxic_total = count_stems(examples)
    significant = materialize(
        _filter_significant(counts, nontoxic_total, toxic_total, settings),
        "significant",
    )
    passes_fdr = _passes_fdr_correction(significant, num_tests, settings)

    toxic_texts = examples.where(col("label") == 1)
    stems = kernel_column(lambda texts: [get_stems(texts)], "stems array<string>")[
        "stems"
    ]
    occurrences = toxic_texts.select("least", explode(stems).alias("item"))
    explained = (
        semi_join(occurrences, significant.where(passes_fdr), ["item"])
        .select("least")
        .distinct()
    )
    residual_counts, *_, residual_total = count_stems(
        anti_join(toxic_texts, explained, ["least"])
    )
    candidates = significant.where(~passes_fdr)
    candidate_counts = attach(
        residual_counts.drop("ordinary"),
        candidates.select("item", "ordinary"),
        ["item"],
    )
    confirmed = semi_join(
        candidates,
        _filter_significant(candidate_counts, nontoxic_total, residual_total, settings),
        ["item"],
    )

    rank = struct((-col("evidence")).alias("doubt"), "item").alias("rank")
    return (
        significant.where(passes_fdr)
        .union(confirmed)
        .select(col("item").alias("stem"), rank)
    )


def _filter_significant(
    counts: DataFrame, nontoxic_total: int, toxic_total: int, settings: ToxicitySettings
) -> DataFrame:
    """Keep items overrepresented in toxic texts by a G-test; add the statistic as ``evidence``."""

    def g_test_term(observed: Column, class_total: int) -> Column:
        expected = (col("ordinary") + col("toxic")) * (
            class_total / (nontoxic_total + toxic_total)
        )
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(0)

    g_statistic = g_test_term(col("ordinary"), nontoxic_total) + g_test_term(
        col("toxic"), toxic_total
    )
    overrepresented = counts.where(
        col("toxic") / toxic_total > col("ordinary") / nontoxic_total
    )
    return overrepresented.withColumn("evidence", g_statistic).where(
        g_statistic >= settings.min_evidence
    )


def _passes_fdr_correction(
    significant: DataFrame, num_tests: int, settings: ToxicitySettings
) -> Column:
    """Build a Benjamini-Hochberg (1995) predicate from an ``evidence`` histogram with 0.01 bins."""

    def p_value(g_statistic: float) -> float:
        return math.erfc(math.sqrt(g_statistic / 2))

    bin_col = floor(100 * least("evidence", lit(_MAX_EVIDENCE)))
    threshold, cumulative_count = math.inf, 0
    for bin_index, stem_count in sorted(
        significant.groupBy(bin_col).count().collect(), reverse=True
    ):
        cumulative_count += stem_count
        if (
            p_value(bin_index / 100)
            <= p_value(settings.min_evidence) * cumulative_count / num_tests
        ):
            threshold = bin_index
    return bin_col >= threshold


def _build_vocabulary(
    ranked_stems: DataFrame, settings: ToxicitySettings
) -> pa.Array | DataFrame:
    """Return the stems as an array sorted by rank.

    If there are too many to broadcast, return a DataFrame of ``stem``, ``rank`` and ``symbol``.
    """
    ranked_stems = materialize(ranked_stems, "telling")
    # Prune stems that have a better-ranked prefix, since no word would ever map to them.
    prefixes = ranked_stems.withColumn("beginning", _explode_stems(settings, "stem"))
    prefix_ranks = attach(
        prefixes, ranked_stems.toDF("beginning", "rival"), ["beginning"]
    )
    stems = anti_join(ranked_stems, prefix_ranks.where("rival < rank"), ["stem"])
    symbol = monotonically_increasing_id() + _FIRST_STEM
    stems = materialize(stems.withColumn("symbol", symbol), "vocabulary")
    if stems.count() > settings.broadcast_stems:
        return stems
    return stems.orderBy("rank").select("stem").toArrow()["stem"].combine_chunks()


def _log_scale_ratio(ratio_col: str) -> Column:
    """Rescale the ratio near-logarithmically, as an insult may be one word in 5 or in 5,000."""
    return asinh(col(ratio_col) / _RATIO_UNIT)


def _calibrate(model: ToxicityModel, examples: DataFrame) -> ToxicityModel:
    """Fit Platt scaling to a histogram of the examples' ratios, adjusted to the true base rate."""
    scored = with_log_ratios(examples, model).where(col("ratio").isNotNull())
    bins = scored.groupBy(
        F.round(_log_scale_ratio("ratio"), _STRENGTH_DECIMALS), "label"
    )
    scaled_ratios, labels, counts = (
        np.array(sorted(bins.count().collect()), float).reshape(-1, 3).T
    )
    num_toxic = counts @ labels
    num_nontoxic = counts @ (1 - labels)
    prior_logit = math.log(model.base_rate / (1 - model.base_rate))
    if not num_toxic or not num_nontoxic:
        return replace(model, intercept=prior_logit)
    # Smoothed targets keep the coefficients finite when the classes are separable (Platt, 1999).
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_nontoxic + 2)
    )
    slope, intercept = _fit_logistic_regression(scaled_ratios, targets, counts).tolist()
    return replace(
        model,
        slope=slope,
        intercept=intercept + prior_logit - math.log(num_toxic / num_nontoxic),
    )


def _fit_logistic_regression(
    values: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit the slope and intercept minimising cross-entropy by Newton's method with step halving."""
    design, coefs = np.column_stack([values, np.ones(len(values))]), np.zeros(2)

    def loss(candidate: np.ndarray) -> float:
        logits = design @ candidate
        return weights @ (np.logaddexp(0, logits) - targets * logits)

    for _ in range(50):
        fitted = arrays.sigmoid(design @ coefs)
        hessian = design.T * (weights * fitted * (1 - fitted)) @ design
        step = np.linalg.pinv(hessian) @ design.T @ (weights * (targets - fitted))
        coefs = min((coefs + step / 2**halvings for halvings in range(8)), key=loss)
    return coefs

"""Interpolated Kneser-Ney language models for two text classes, with shared backoff counts.

Each class has its own highest-order n-gram counts, backed by its own unigram counts, so a symbol
provides class evidence even in a context unseen by both classes. The discounted probability mass
is redistributed by a shared lower-order model built from continuation counts over both classes.
N-grams that are rare in one class therefore back off to the pooled data. See Chen and Goodman,
"An Empirical Study of Smoothing Techniques for Language Modeling" (1999).

Two implementations give the same probabilities. The broadcast version uses arrays and packs each
n-gram into one integer, with its last symbol in the lowest bits. The join version uses DataFrames
and stores each n-gram as a list of symbols, so it supports any number of n-grams and symbols.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, log, nvl, shiftright

from meterloom.llm import arrays
from meterloom.operators.keys import attach
from meterloom.sinks.scratch import materialize

SYMBOL_BITS = 20
MAX_ORDER = 3
# Beginning-of-sequence symbol, used to left-pad each text.
BOS_SYMBOL = 0


def ngrams(symbols: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each symbol of a ragged array."""
    packed = symbols.astype(np.int64)
    position = arrays.concat_ranges(0, np.diff(offsets))
    for lag in range(1, order):
        lagged_symbols = np.where(position >= lag, np.roll(symbols, lag), BOS_SYMBOL)
        packed |= lagged_symbols.astype(np.int64) << SYMBOL_BITS * lag
    return packed


def unpack_ngram(gram_col: str, order: int) -> Column:
    """Unpack a column of packed n-grams into arrays of symbols."""
    shifted = (
        shiftright(gram_col, SYMBOL_BITS * lag) for lag in reversed(range(order))
    )
    return array(*(_suffix(symbols, 1) for symbols in shifted))


@dataclass(frozen=True)
class _Level:
    """In-memory statistics for one n-gram order. Both arrays end in a default for unseen keys."""

    length: int
    grams: pd.Index
    shares: np.ndarray
    contexts: pd.Index
    leftovers: np.ndarray

    @classmethod
    def of(
        cls, grams: np.ndarray, counts: np.ndarray, length: int, discount: float
    ) -> "_Level":
        """Build a level by aggregating n-gram counts on their last ``length`` symbols."""
        grams, suffix_ids = np.unique(
            _suffix(grams[counts > 0], length), return_inverse=True
        )
        counts = np.bincount(suffix_ids, counts[counts > 0])
        contexts, context_ids = np.unique(grams >> SYMBOL_BITS, return_inverse=True)
        totals = np.bincount(context_ids, counts)
        distinct_counts = np.bincount(context_ids)
        discounted_probs = np.append((counts - discount) / totals[context_ids], 0)
        backoff_weights = np.append(discount * distinct_counts / totals, 1)
        return cls(
            length,
            pd.Index(grams),
            discounted_probs,
            pd.Index(contexts),
            backoff_weights,
        )

    def interpolate(
        self, grams: np.ndarray, lower_order_probs: np.ndarray | float
    ) -> np.ndarray:
        """Interpolate each n-gram's probability at this level with its lower-order probability."""
        grams = _suffix(grams, self.length)
        backoff_weights = self.leftovers[
            self.contexts.get_indexer(grams >> SYMBOL_BITS)
        ]
        return (
            self.shares[self.grams.get_indexer(grams)]
            + backoff_weights * lower_order_probs
        )


class ClassLanguageModels:
    """In-memory language models for classes 0 and 1, over symbol IDs 1 to ``symbols``."""

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        order: int,
        symbols: int,
        discount: float,
    ) -> None:
        """Build the models from distinct n-grams and one row of counts per class."""
        self._symbols = symbols
        self._own = [
            [
                _Level.of(grams, class_counts, length, discount)
                for length in _own_lengths(order)
            ]
            for class_counts in counts
        ]
        self._shared: list[_Level] = []
        for length in range(order - 1, 0, -1):
            self._shared.insert(
                0, _Level.of(grams, np.ones(len(grams)), length, discount)
            )
            grams = self._shared[0].grams.to_numpy()

    def probabilities(self, grams: np.ndarray) -> list[np.ndarray]:
        """Return, per class, the probability of each n-gram's last symbol given its context."""

        def interpolate_levels(
            levels: list[_Level], probs: np.ndarray | float
        ) -> np.ndarray:
            for level in levels:
                probs = level.interpolate(grams, probs)
            return probs

        backoff = interpolate_levels(self._shared, 1 / self._symbols)
        return [interpolate_levels(levels, backoff) for levels in self._own]


@dataclass(frozen=True)
class _StoredLevel:
    """Materialized statistics for one n-gram order.

    Holds a discounted probability (``share``) per ``suffix`` and a backoff weight (``leftover``)
    per ``context``.
    """

    length: int
    shares: DataFrame
    leftovers: DataFrame

    @classmethod
    def of(cls, gram_counts: DataFrame, length: int, discount: float) -> "_StoredLevel":
        """Build a level by aggregating (n-gram, count) rows on their last ``length`` symbols."""
        suffix_counts = (
            gram_counts.toDF("gram", "count")
            .where(col("count") > 0)
            .groupBy(F.slice("gram", -length, length).alias("suffix"))
            .agg(F.sum("count").alias("count"))
            .withColumn("context", F.slice("suffix", 1, length - 1))
        )
        contexts = suffix_counts.groupBy("context").agg(
            F.sum("count").alias("total"), (discount / avg("count")).alias("leftover")
        )
        contexts = materialize(contexts, "contexts")
        prob = ((col("count") - discount) / col("total")).alias("share")
        discounted_probs = materialize(
            attach(suffix_counts, contexts, ["context"]).select("suffix", prob),
            "shares",
        )
        return cls(length, discounted_probs, contexts.drop("total"))

    def interpolate(self, grams: DataFrame, prob_col: str) -> DataFrame:
        """Update each ``gram``'s lower-order probability in ``prob_col`` to this level's."""
        suffix = F.slice("gram", -self.length, self.length)
        context = F.slice(suffix, 1, self.length - 1)
        keyed = grams.withColumns({"suffix": suffix, "context": context})
        joined = attach(keyed, self.shares, ["suffix"], "left")
        joined = attach(joined, self.leftovers, ["context"], "left")
        prob = nvl("share", lit(0)) + nvl("leftover", lit(1)) * col(prob_col)
        return joined.withColumn(prob_col, prob).drop(
            "suffix", "context", "share", "leftover"
        )


class StoredLanguageModels:
    """``ClassLanguageModels`` backed by scratch tables, for models too large for task memory."""

    def __init__(
        self, counts: DataFrame, order: int, symbols: int, discount: float
    ) -> None:
        """Build the models from three columns: distinct n-gram arrays and class 0 and 1 counts."""
        self._symbols = symbols
        gram_col, *count_cols = counts.columns
        self._own = [
            [
                _StoredLevel.of(class_counts, length, discount)
                for length in _own_lengths(order)
            ]
            for class_counts in (
                counts.select(gram_col, count_col) for count_col in count_cols
            )
        ]
        self._shared: list[_StoredLevel] = []
        higher_order_grams = counts.select(gram_col, lit(1))
        for length in range(order - 1, 0, -1):
            self._shared.insert(
                0, _StoredLevel.of(higher_order_grams, length, discount)
            )
            higher_order_grams = self._shared[0].shares.select("suffix", lit(1))

    def log_ratios(self, grams: DataFrame) -> DataFrame:
        """Return each ``gram`` with the ``log_ratio`` of its class 1 to class 0 probability."""
        probs = grams.select("gram", lit(1 / self._symbols).alias("backoff"))
        for level in self._shared:
            probs = level.interpolate(probs, "backoff")
        for label, levels in enumerate(self._own):
            probs = probs.withColumn(f"class{label}", col("backoff"))
            for level in levels:
                probs = level.interpolate(probs, f"class{label}")
        return probs.select(
            "gram", log(col("class1") / col("class0")).alias("log_ratio")
        )


def _own_lengths(order: int) -> list[int]:
    return sorted({1, order})


def _suffix(grams: np.ndarray | Column, length: int) -> np.ndarray | Column:
    return grams % (1 << SYMBOL_BITS * length)

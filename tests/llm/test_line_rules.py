import re
from collections import Counter
from random import Random

import pandas as pd
import pytest

from meterloom.llm.line_rules import clean_lines
from meterloom.llm.queries import line_quality
from tests.compare import collect_sorted_rows
from tests.llm.documents import corpus, prose

BASE = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
RULES = ("n_punctuation_lines", "n_navigation_lines", "n_boilerplate_lines")


def compute_expected_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    return (
        *(len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text))),
        *(len(lines) - len(set(lines)), n_repeat_words),
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def test_base_metrics_match_brute_force(spark, odd_docs, sample_texts):
    rng, fragments = Random(0), [
        *["a ", "b "] * 6,
        "\n",
        "\r\n",
        "\v",
        "é#",
        "\xa0",
        "\x1c",
        "<",
    ]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(1500)
    ]
    for docs in (
        odd_docs,
        corpus(spark, [*random_texts, *["a " * 5] * 9, *sample_texts[:300]]),
    ):
        for text, *metrics in collect_sorted_rows(clean_lines(docs), "text", *BASE):
            assert tuple(metrics) == compute_expected_metrics(text or "")


@pytest.mark.parametrize(
    ("line", "broken"),
    [
        ("BUY!!! NOW!!! CHEAP$$$", (1, 0, 0)),
        ("a dangling caption", (1, 0, 0)),
        ("Shoes | Shirts | Hats | Sale.", (0, 1, 0)),
        ("Skip to main content.", (0, 1, 0)),
        ("© 2020 Nobody. All Rights Reserved.", (0, 0, 1)),
        ("spam spam spam spam spam spam eggs.", (0, 0, 1)),
        ("It begins.", (0, 0, 1)),
        ('She asked: "Why?"', (0, 0, 0)),
        ("これは文です。", (0, 0, 0)),
        (f"{prose(2)} Their privacy policy was the subject.", (0, 0, 0)),
        (" ", (0, 0, 0)),
    ],
    ids=range(11),
)
def test_removes_failing_line_and_keeps_document(spark, line, broken):
    lines = ["It begins.", line, prose(3)]
    cleaned_df = clean_lines(corpus(spark, ["\n".join(lines)]))
    expected = "\n".join(lines[::2] if any(broken) else lines)
    assert collect_sorted_rows(cleaned_df, *RULES, "clean_text", "kept") == [
        (*broken, expected, True)
    ]


def test_rejects_document_when_more_than_half_is_removed(spark):
    clean_text = prose(1)
    num_chars = len(clean_text.replace(" ", ""))
    cleaned_df = clean_lines(
        corpus(
            spark,
            [
                f"{clean_text}\n{'#' * num_chars}",
                f"{clean_text}\n{'#' * (num_chars + 1)}",
            ],
        )
    )
    assert collect_sorted_rows(cleaned_df, "lost_chars", "kept") == [
        (num_chars, True),
        (num_chars + 1, False),
    ]


def test_keeps_high_quality_and_rejects_low_quality_samples(spark, data_root):
    results = line_quality(spark, f"{data_root}/sf0.01").toPandas()
    labelled = results.merge(pd.read_parquet(f"{data_root}/sf0.01/labels.parquet"))
    keep_rates = labelled[~labelled["base_failed"]].groupby("quality")["kept"].mean()
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.1
    assert not results[results["base_failed"]]["kept"].any()

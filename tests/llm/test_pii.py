"""Tests for PII detection. All names, addresses, numbers and keys are synthetic."""

import math
import re
import time
from hashlib import sha256
from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from meterloom.llm.pii import PiiModel, find_pii
from meterloom.llm.pii_examples import generate_synthetic_examples
from meterloom.llm.pii_features import MAX_TOKENS, Tokens
from meterloom.llm.pii_patterns import find_pattern_spans
from meterloom.llm.queries import personal_data
from meterloom.llm.semi_crf import Candidates, Lattice, SemiCrf
from tests.compare import collect_sorted_rows
from tests.llm.documents import corpus, make_edge_case_rows, prose, write_corpus

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def model():
    return PiiModel.fit(
        generate_synthetic_examples([prose(seed, 30) for seed in range(500)], 4000)
    )


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn_digits = "".join(
                str(int(d) << n % 2) for n, d in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card"
                    and 13 <= len(digits) <= 19
                    and sum(map(int, luhn_digits)) % 10 == 0
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                yield kind, *match.span()


def make_random_crf(seed, num_tokens=6, num_labels=2):
    rng = np.random.default_rng(seed)
    spans = [
        (start, n)
        for start in range(num_tokens)
        for n in (1, 2, 3)
        if start + n <= num_tokens
    ]
    starts, lengths = np.array(spans)[rng.random(len(spans)) < 0.7].T
    crf = SemiCrf(
        rng.normal(-0.2, 1, (20, num_labels)),
        rng.normal(0, 1, (num_labels, num_labels)),
    )
    return crf, Candidates(starts, lengths, rng.integers(0, 20, (len(starts), 2)))


def enumerate_segmentations(crf, candidates):
    """Yield ``(total_score, segments)`` for every possible segmentation."""
    scores = crf.scores(candidates.features)
    ends = candidates.starts + candidates.lengths

    def iter_paths_from(position):
        yield [], 0.0
        for row, label in np.ndindex(scores.shape):
            if candidates.starts[row] >= position:
                segment = candidates.starts[row], ends[row], label
                yield from (
                    ([segment, *r], scores[row, label] + t)
                    for r, t in iter_paths_from(ends[row])
                )

    for path, total in iter_paths_from(0):
        transition_scores = (
            crf.transitions[a[2], b[2]] for a, b in pairwise(path) if a[1] == b[0]
        )
        yield total + sum(transition_scores), path


@pytest.mark.parametrize("seed", range(25))
def test_decode_finds_highest_scoring_segmentation(seed):
    crf, candidates = make_random_crf(seed)
    path_scores = {
        tuple(path): total for total, path in enumerate_segmentations(crf, candidates)
    }
    assert path_scores[tuple(crf.decode([candidates]))] == pytest.approx(
        max(path_scores.values())
    )


def test_likelihood_matches_brute_force_and_gradients_match_finite_differences():
    crf, candidates = make_random_crf(0)
    empty_lattice = Lattice(candidates, np.full(len(candidates.starts), -1))
    partition_function = sum(
        math.exp(total) for total, _ in enumerate_segmentations(crf, candidates)
    )
    assert crf.gradients([empty_lattice])[0] == pytest.approx(
        math.log(partition_function)
    )

    adjacent_lattice = Lattice(
        candidates, np.where(candidates.lengths == 1, candidates.starts % 2, -1)
    )
    loss, active_features, weight_grads, transition_grads = crf.gradients(
        [empty_lattice, adjacent_lattice]
    )
    delta, _ = make_random_crf(1)
    perturbed_crf = SemiCrf(
        crf.weights + 1e-6 * delta.weights, crf.transitions + 1e-6 * delta.transitions
    )
    slope = (weight_grads * delta.weights[active_features]).sum() + (
        transition_grads * delta.transitions
    ).sum()
    assert perturbed_crf.gradients([empty_lattice, adjacent_lattice])[
        0
    ] - loss == pytest.approx(1e-6 * slope, rel=1e-2)


def test_pattern_spans_match_reference_regexes(model, sample_texts):
    rng = Random(0)
    fragments = [
        *"@@..._+- \n(é😀a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "4111 1111",
        "1111",
        "+49 30",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(6000)]
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0" * 900 + ".1.2.3",
        *sample_texts,
    ]
    for text, spans in zip(texts, model.find(pa.array(texts)), strict=True):
        assert [span[:3] for span in spans if span[3]] == list(
            find_reference_spans(text)
        )


def test_pattern_matching_takes_linear_time_on_repeated_characters():
    start_time = time.process_time()
    assert not list(
        find_pattern_spans(f"{'a' * 500_000}@ {'1' * 500_000} +1{' ' * 500_000}")
    )
    assert time.process_time() - start_time < 10


def test_f1_score_on_unseen_examples(model):
    examples = list(
        generate_synthetic_examples(
            [prose(seed, 30) for seed in range(900, 999)], 500, seed=1
        )
    )
    results = [(set(model.model_spans(text)), set(spans)) for text, spans in examples]
    true_positives = sum(len(predicted & expected) for predicted, expected in results)
    assert (
        2
        * true_positives
        / sum(len(predicted) + len(expected) for predicted, expected in results)
        > 0.97
    )


def test_masks_context_dependent_pii_without_false_positives(spark, model):
    cases = {
        "Write to kim [at] example [dot] org today.": "Write to <EMAIL> today.",
        "😀\nJust ring (202) 555-0143 or 10.0.0.1!": "😀\nJust ring <PHONE> or <IP>!",
        "We asked Dr. Quillfeather about it.": "We asked Dr. <NAME> about it.",
        "Then Maria Quill moved to 12 Larch Street again.": "Then <NAME> moved to <ADDRESS> again.",
        "She was born on 03/04/1961 there.": "She was born on <BIRTH_DATE> there.",
        f'use token = "{"ab12" * 10}" here': 'use token = "<SECRET>" here',
        f"try AKIA{'MADEUP27' * 2} or else ASIA{'FAKE' * 4}.": "try <SECRET> or else <SECRET>.",
        f"see commit {'ab12' * 10} here": None,
        "Set total = parse(17).value or 0x20ff as in notes/plan-2011.html today.": None,
        "That is how it is. Heavy Rain is due in ASIA tonight.": None,
        "It rained on 03/04/1961 in New York, says version 4.0 at 12:30.": None,
    }
    masked = dict(
        collect_sorted_rows(find_pii(corpus(spark, cases), model), "text", "masked")
    )
    assert masked == {text: expected or text for text, expected in cases.items()}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "Herr Federkiel wohnt im Lärchenweg 12 bei uns.",
            ["Federkiel", "Lärchenweg 12"],
        ),
        (
            "Mme Plumier habite 7 rue de la Plume depuis hier.",
            ["Plumier", "7 rue de la Plume"],
        ),
        (
            "La Sra. Plumero tiene el DNI 00000000X desde ayer.",
            ["Plumero", "00000000X"],
        ),
        ("Sie ist geboren am 03.04.2001 und kam am 05.06.2020 an.", ["03.04.2001"]),
        (
            "Patient: Orla Quill, born on March 4, 1988 at home.",
            ["Orla Quill", "March 4, 1988"],
        ),
        (
            "Try 202 555 0143 or come to 14B Larch Road.",
            ["202 555 0143", "14B Larch Road"],
        ),
        ("The bridge opened on March 4, 1988 and cost 120 000 000 francs.", []),
    ],
)
def test_detects_names_addresses_and_numbers_in_four_languages(model, text, expected):
    assert [text[span.start : span.end] for span in model.model_spans(text)] == expected


# The passwords, names and email address are synthetic.
@pytest.mark.parametrize(
    ("line", "kind", "entity"),
    [
        ('password = "XkqTrmWpaB"', "secret", "XkqTrmWpaB"),
        ("password: quillfeather", "secret", "quillfeather"),
        ("Name: JOHN SMITH", "name", "JOHN SMITH"),
        ("Name: ORLA QUILL", "name", "ORLA QUILL"),
        ("Patient: Sean O'Brien", "name", "Sean O'Brien"),
        ("my name is Olga", "name", "Olga"),
        ("kim [AT] example [DOT] org", "email", "kim [AT] example [DOT] org"),
    ],
)
def test_detects_entities_without_digit_at_sign_or_two_capitalised_words(
    model, line, kind, entity
):
    text = f"{prose(1)}\n{line}\n{prose(2)}"
    start = text.index(entity)
    spans = model.find(pa.array([prose(3), None, text]))
    assert spans == [[], [], [(kind, start, start + len(entity), False)]]


def test_candidates_cover_all_single_line_spans_up_to_max_tokens(monkeypatch):
    monkeypatch.setattr("meterloom.llm.pii_features._BATCH", 7)
    words = ["plain"] * 20 + ["!", "\n", "-", "more", "words"]
    batches = Tokens(" ".join(words)).candidates()
    spans = [
        pair
        for batch in batches
        for pair in zip(batch.starts, batch.lengths, strict=True)
    ]
    assert sorted(spans) == [
        (start, length)
        for start in range(len(words))
        for length in range(1, min(MAX_TOKENS, len(words) - start) + 1)
        if "\n" not in words[start : start + length]
    ]


def test_score_bound_pruning_keeps_all_viable_spans(model, sample_texts):
    examples = [
        text for text, _ in generate_synthetic_examples([prose(1)], 500, seed=2)
    ]
    tokens = Tokens("\n".join([*examples, *sample_texts[:50]]))
    crf = model.field

    def get_viable_spans(batches):
        return {
            (starts[row], lengths[row])
            for starts, lengths, features in batches
            for row in np.flatnonzero(crf.scores(features).max(axis=1) > crf.floor)
        }

    assert (
        get_viable_spans(tokens.candidates(model.bound))
        == get_viable_spans(tokens.candidates())
        != set()
    )
    assert crf.decode(tokens.candidates(model.bound)) == crf.decode(tokens.candidates())


def test_edge_case_rows_without_pii_are_not_masked(odd_docs, model):
    result = find_pii(odd_docs, model)
    assert sorted(result.columns) == sorted(odd_docs.columns)
    assert result.filter("size(spans) = 0 AND masked = nvl(text, '')").count() == len(
        make_edge_case_rows()
    )


def test_report_lists_spans_by_kind_and_counts_pattern_matches(spark, tmp_path):
    text = "é 4111111111111111 or 4111111111111112 by a@b.org"
    report = personal_data(
        spark, write_corpus(tmp_path, [text, None, *map(prose, range(50))])
    )
    pattern_spans = "email:42:49,card:2:18"
    assert collect_sorted_rows(report)[:2] == [
        (
            0,
            1,
            0,
            1,
            0,
            sha256(pattern_spans.encode()).hexdigest(),
            f"{pattern_spans},account:22:38",
        ),
        (1, 0, 0, 0, 0, sha256(b"").hexdigest(), ""),
    ]

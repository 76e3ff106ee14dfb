import json

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from meterloom.llm import merge_transducer
from meterloom.llm.arrays import code_points
from meterloom.llm.presets import byte_bpe_file
from meterloom.llm.queries import token_counts
from meterloom.llm.token_counts import TokenCounter, count_tokens
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.documents import generate_edge_case_texts, write_corpus


@pytest.fixture(scope="module")
def counter():
    return TokenCounter.compile(byte_bpe_file())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(str(byte_bpe_file()))


def count_reference_tokens(tokenizer, texts):
    return [len(ids) for ids in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_counts_match_reference_tokenizer(counter, library, sample_texts):
    texts = [*generate_edge_case_texts(5000), *sample_texts[:300]]
    assert counter.count(pa.array(texts)).tolist() == count_reference_tokens(
        library, texts
    )


def test_word_boundaries_match_reference_tokenizer_across_unicode_scripts(
    counter, library
):
    codepoints = [cp for cp in range(1, 0x32000, 7) if not 0xD800 <= cp < 0xE000]
    text = "".join(f"a{chr(cp)}1" for cp in codepoints) + "".join(
        generate_edge_case_texts(2000)
    )
    starts = np.flatnonzero(counter.words.word_starts(*code_points(pa.array([text]))))
    words = library.pre_tokenizer.pre_tokenize_str(text)
    assert starts.tolist() == [start for _, (start, _) in words]


def test_counts_are_independent_of_chunk_size_and_transition_cache_eviction(
    counter, monkeypatch
):
    texts = pa.array(generate_edge_case_texts(300)[:-3])
    expected = counter.count(texts).tolist()
    monkeypatch.setattr(merge_transducer, "_CHUNK", 3)
    monkeypatch.setattr(merge_transducer, "_TRANSITIONS", 0)
    assert counter.count(texts).tolist() == counter.count(texts).tolist() == expected


def test_count_tokens_preserves_columns_and_avoids_shuffle_on_edge_case_rows(
    odd_docs, library
):
    counts_df = count_tokens(odd_docs, byte_bpe_file())
    assert sorted(counts_df.columns) == sorted(odd_docs.columns)
    texts, counts = zip(
        *collect_sorted_rows(counts_df, "text", "n_tokens"), strict=True
    )
    assert list(counts) == count_reference_tokens(
        library, [text or "" for text in texts]
    )
    plan = get_physical_plan(counts_df.filter("n_tokens > 5"))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_flags_documents_over_512_tokens(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, [" a" * 512, " a" * 513, None, "é<|endoftext|>"]
    )
    assert collect_sorted_rows(token_counts(spark, corpus_dir)) == [
        (0, 1024, 512, False),
        (1, 1026, 513, True),
        (2, 0, 0, False),
        (3, 15, 2, False),
    ]


def test_rejects_unsupported_tokenizer(tmp_path):
    spec = json.loads(byte_bpe_file().read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(spec | {"normalizer": {"type": "Lowercase"}})
    )
    with pytest.raises(ValueError, match="plain byte-level"):
        TokenCounter.compile(tmp_path / "other.json")

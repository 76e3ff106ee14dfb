import inspect
from collections import Counter

import pytest

import corpus_pipeline
from meterloom.llm import queries
from meterloom.llm.presets import piece_model_file
from meterloom.llm.sentence_pieces import load_model
from meterloom.sinks.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.documents import make_edge_case_rows, prose, write_corpus

QUERIES = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(n, prose(n, 100), "a" if n < 40 else "b") for n in range(60)]
    junk_rows = [(100 + n, prose(100 + n).replace(" ", " | "), "a") for n in range(30)]
    duplicate = (200, f"{clean_rows[50][1]} ", "b")
    near_duplicate = (201, f"{clean_rows[51][1]} More.", "b")
    labels = [
        (row[0], int(row in clean_rows), 0)
        for row in (*clean_rows[:30], *junk_rows[:20])
    ]
    data_dir = write_corpus(
        tmp_path, [*clean_rows, *junk_rows, duplicate, near_duplicate], labels
    )

    encoded = collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir), "doc_id", "source", "ids"
    )
    # With 6,000 words and weights 1 and 2, source "a" is sampled at 0.5x and source "b" at 2x.
    source_a_counts = Counter(doc_id for doc_id, source, _ in encoded if source == "a")
    source_b_counts = Counter(doc_id for doc_id, source, _ in encoded if source == "b")
    assert (
        len(source_a_counts) == source_a_counts.total() == 20
        and max(source_a_counts) < 40
    )
    assert source_b_counts == dict.fromkeys({*range(40, 60), 200} - {50}, 2)
    texts = {row[0]: row[1] for row in (*clean_rows, duplicate)}
    tokenizer = load_model(piece_model_file())
    assert all(
        ids == tokenizer.encode(texts[doc_id], add_eos=True)
        for doc_id, _, ids in encoded
    )


def test_stages_preserve_columns_of_edge_case_rows(spark, odd_dir, odd_docs):
    docs, counts = odd_docs, []
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, stage in filters:
        docs = materialize(stage(spark, docs, odd_dir), name)
        assert docs.dtypes == odd_docs.dtypes
        counts.append(docs.filter("score = 'extra' AND row_key = 'extra'").count())
    # Three texts are empty, and four more are duplicates.
    assert counts[:3] == [
        len(make_edge_case_rows()) - 3,
        len(make_edge_case_rows()) - 7,
        len(make_edge_case_rows()) - 7,
    ]
    assert encode(spark, docs, odd_dir).count() == counts[3] > 0


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_input_returns_empty_result(spark, no_documents_dir, query):
    result = query(spark, no_documents_dir)
    assert result.columns[0] == "doc_id" and result.collect() == []


@pytest.mark.parametrize(
    "query", [queries.toxicity_scores, queries.quality_scores, queries.personal_data]
)
def test_models_train_on_edge_case_rows_and_labels(spark, odd_dir, query):
    rows = collect_sorted_rows(query(spark, odd_dir))
    assert len(rows) == len(make_edge_case_rows()) and all(
        None not in row[1:] for row in rows
    )

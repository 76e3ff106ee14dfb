import duckdb
import pytest

from meterloom.llm import corpus as corpus_module
from meterloom.llm.exact_dedup import (
    ChunkingSettings,
    build_chunk_store,
    drop_exact_duplicates,
    find_exact_duplicates,
    resolve_chunk_id_collisions,
)
from meterloom.llm.queries import exact_copies
from meterloom.plans.definitions import load_sql_definition
from tests.compare import assert_frames_equal, get_physical_plan, collect_sorted_rows
from tests.llm.documents import corpus, make_edge_case_rows, prose

SMALL_CHUNK_SETTINGS = ChunkingSettings(min_bytes=8, max_bytes=64, anchor_bytes=2)


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_matches_sql(spark, data_root, odd_dir, tables):
    data_dir = odd_dir if tables == "odd" else f"{data_root}/sf0.01"
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_sql_definition("exact_copies")).to_arrow_table()
    assert_frames_equal(exact_copies(spark, data_dir), expected)


def test_keeps_longest_duplicate_and_ignores_only_ascii_whitespace(spark):
    docs = corpus(spark, ["ab c", "a b\vc", "a\tb\rc", "ab\xa0c", "AB c", None, "\n"])
    assert collect_sorted_rows(
        find_exact_duplicates(docs), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        *((0, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False)),
        *((3, 3, 1, True), (4, 4, 1, True), (5, 6, 2, False), (6, 6, 2, True)),
    ]


def test_recipes_reconstruct_texts_from_chunk_store(spark):
    texts = [prose(1, 300), "日本語😀" * 90, "a" * 999, ""]
    docs = corpus(spark, texts)
    chunks = dict(collect_sorted_rows(build_chunk_store(docs, SMALL_CHUNK_SETTINGS)))
    assert max(map(len, chunks.values())) <= SMALL_CHUNK_SETTINGS.max_bytes
    for doc_id, chunk_ids in collect_sorted_rows(
        find_exact_duplicates(docs, SMALL_CHUNK_SETTINGS), "doc_id", "recipe"
    ):
        assert b"".join(map(chunks.get, chunk_ids)).decode() == texts[doc_id].replace(
            " ", ""
        )


def test_insertion_changes_only_adjacent_chunks(spark):
    docs = corpus(spark, [prose(1, 20_000), "Foreword. " + prose(1, 20_000)])
    (_, original_ids), (_, shifted_ids) = collect_sorted_rows(
        find_exact_duplicates(docs), "doc_id", "recipe"
    )
    assert len(original_ids) > 30 and len(set(shifted_ids) - set(original_ids)) <= 2


def test_chunk_id_collisions_are_resolved_without_false_duplicates(spark):
    docs = corpus(spark, [f"text {i}" for i in range(400)])
    short_id_settings = ChunkingSettings(id_bytes=1)
    assert resolve_chunk_id_collisions(docs, short_id_settings).id_bytes > 1
    assert find_exact_duplicates(docs, short_id_settings).filter("kept").count() == 400


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_dedup_keeps_one_row_per_text_and_preserves_schema(
    odd_docs, set_option, monkeypatch, broadcast_keys
):
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(corpus_module, "_BROADCAST_KEYS", broadcast_keys)
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.dtypes == odd_docs.dtypes
    texts = [
        "".join((text or "").split())
        for text, in collect_sorted_rows(deduped_df, "text")
    ]
    assert sorted(texts) == sorted(
        {"".join((row[1] or "").split()) for row in make_edge_case_rows()}
    )
    assert ("Broadcast" in get_physical_plan(deduped_df)) == bool(broadcast_keys)

import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

from tests.llm.documents import make_edge_case_rows, write_corpus

# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """
    row_key row_no draw size length count kept recipe chunk bands node block bucket shard slot
    weight before label score ids n_tokens n_words spans masked wording copies
""".split()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [(doc_id, 1, doc_id % 2) for doc_id in range(37)]
    labels += [
        (None, 1, 1),
        (3, None, None),
        (4, 1, 1),
        (4, 1, 0),
        (999, 1, 0),
        (6, 7, 7),
    ]
    return write_corpus(tmp_path_factory.mktemp("odd"), make_edge_case_rows(), labels)


@pytest.fixture(scope="session")
def no_documents_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("no-documents"), [])


@pytest.fixture
def odd_docs(spark, odd_dir) -> DataFrame:
    """Return edge-case documents with a map column and column names that collide or need quoting."""
    extra_cols = {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumns(extra_cols)
    return docs.withColumn("tags", create_map(lit("k"), lit(1)))


@pytest.fixture(scope="session")
def sample_texts(data_root) -> list[str]:
    return pd.read_parquet(f"{data_root}/sf0.01/documents.parquet")["text"].tolist()

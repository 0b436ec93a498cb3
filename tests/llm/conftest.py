import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_rows():
    return corpora.make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("odd") / "docs")
    corpora.make_documents_df(spark, odd_rows).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def odd_folder(odd_rows, tmp_path_factory):
    return corpora.write_documents(odd_rows, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    pages = pa.schema(
        {"page_id": "int64", "url": "string", "html": "string"}
    ).empty_table()
    pq.write_table(pages, folder / "pages.parquet")
    return corpora.write_documents([], folder)

import pyarrow.parquet as pq
import pytest

from reelbook.llm.vocabulary import load_tokenizer


@pytest.fixture(scope="session")
def small_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_rows(small_dir):
    table = pq.read_table(
        f"{small_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return [tuple(row.values()) for row in table.to_pylist()]


@pytest.fixture(scope="session", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request):
    return load_tokenizer(request.param)

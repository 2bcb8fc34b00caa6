import pytest

from cohortlens.llm.tokenizing import BYTE_BPE_FILE, resolve_tokenizer_path


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def byte_bpe():
    return resolve_tokenizer_path(BYTE_BPE_FILE)

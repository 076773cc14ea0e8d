import pytest
from tokenizers import Tokenizer

from tests.llm import samples
from undertone.llm.encoding import resolve_tokenizer_path
from undertone.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from undertone.plans.reuse import stage


@pytest.fixture(scope="session")
def odd_docs(spark):
    return stage(samples.make_documents_df(spark, samples.make_edge_case_rows()))


@pytest.fixture(scope="session")
def no_docs(spark):
    return stage(samples.make_documents_df(spark, []))


@pytest.fixture(scope="session")
def word_path():
    return resolve_tokenizer_path(WORD_TOKENIZER)


@pytest.fixture(scope="session")
def byte_path():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer(word_path):
    return Tokenizer.from_file(str(word_path))


@pytest.fixture(scope="session")
def byte_tokenizer(byte_path):
    return Tokenizer.from_file(str(byte_path))

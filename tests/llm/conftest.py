import pytest

from kerbflow.llm.queries import TOKENIZER_FILE
from kerbflow.llm.tokens import Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, create_corpus_df, add_conflicting_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return add_conflicting_columns(create_corpus_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return create_corpus_df(spark, [])


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(TOKENIZER_FILE, end_id=2)

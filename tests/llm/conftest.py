import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from formloom.llm.encoding import DEFAULT_TOKENIZER
from tests.llm.samples import by_id, make_documents_df, edge_case_rows


@pytest.fixture(scope="session")
def odd_documents(spark):
    return make_documents_df(spark, edge_case_rows())


@pytest.fixture(scope="session")
def odd_texts():
    return by_id(edge_case_rows())


@pytest.fixture(scope="session")
def no_documents(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def tokenizer_folder():
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def ids_of_text(tokenizer_folder):
    """Return a reference encoder that runs ``tokenizers`` on the full text and appends EOS."""
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / DEFAULT_TOKENIZER))
    return lambda text: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]

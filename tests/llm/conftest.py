import pytest
from tokenizers import Tokenizer

from slotstar.llm.bpe_model import default_tokenizer_file
from slotstar.llm.tables import DOCUMENTS
from tests.support import read_rows


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_tokenizer_file())


@pytest.fixture(scope="session")
def corpus(larger_dir) -> dict[int, str]:
    """Return the document texts in `larger_dir`, keyed by `doc_id`."""
    return {row["doc_id"]: row["text"] for row in read_rows(larger_dir, DOCUMENTS)}

import pytest
from tokenizers import Tokenizer

from topicloom.llm.pretokens import get_tokenizer_path
from topicloom.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER


@pytest.fixture(scope="session", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def tokenizer(request):
    """Path to the tokenizer file, parametrized over both tokenizer types."""
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="session")
def library(tokenizer):
    return Tokenizer.from_file(tokenizer)

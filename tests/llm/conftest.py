import pytest

from chattally.llm.bpe import ByteBpe


@pytest.fixture(scope="session")
def tokenizer() -> ByteBpe:
    return ByteBpe.from_file()

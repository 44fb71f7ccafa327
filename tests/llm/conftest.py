"""Fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """The directory containing the public tokenizer vocabularies."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder that holds byte_bpe_50k.json.")
    return os.environ["TOKENIZER_DIR"]

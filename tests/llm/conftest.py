"""Fixtures for the corpus tests."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    """Return the directory of public tokenizer files, or skip if not configured."""
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")

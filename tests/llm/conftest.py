"""Fixtures for the public tokenizer vocabularies used in tokenization tests."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_path(request, tokenizer_dir) -> str:
    """Parametrize over a tokenizer that drops whitespace and one that preserves it."""
    return f"{tokenizer_dir}/{request.param}"

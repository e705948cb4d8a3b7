"""Test the encoder against the reference tokenizer, using synthetic fuzzed text."""

from __future__ import annotations

import random
from itertools import pairwise
from unittest.mock import Mock

import pyarrow as pa
from tokenizers import Tokenizer

from clickmart.llm.encoding import Encoder, read_vocabulary


def assert_same_token_ids(
    encoder: Encoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    ids, offsets = encoder.ids(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


def test_token_ids_match_tokenizer_for_mixed_letters_digits_and_symbols(tokenizer_path):
    rng = random.Random(1)
    characters = list(map(chr, range(32, 384)))
    fragments = [
        *characters,
        "'s",
        "'LL",
        "<|endoftext|>",
        "Σ",
        "\N{COMBINING ACUTE ACCENT}",
        *" " * 40,
    ]
    texts = [f"{char} {char}{char} a{char}B 1{char}2 .{char}," for char in characters]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(20_000)
    ]
    assert_same_token_ids(
        Encoder(read_vocabulary(tokenizer_path)),
        Tokenizer.from_file(tokenizer_path),
        texts,
    )


def test_plain_words_bypass_full_tokenizer_pipeline(tokenizer_dir):
    encoder = Encoder(read_vocabulary())
    tokenizer = Tokenizer.from_str(read_vocabulary())
    encoder._tokenizer = tokenizer_spy = Mock(wraps=tokenizer)
    assert_same_token_ids(encoder, tokenizer, ["Größe 42, (déjà-vu)... it's"])
    tokenizer_spy.encode_batch_fast.assert_called_once_with(
        ["it's"], add_special_tokens=False
    )


def test_added_token_is_found_inside_a_plain_word(tokenizer_dir):
    tokenizer = Tokenizer.from_str(read_vocabulary())
    tokenizer.add_tokens(["[sku]"])
    assert_same_token_ids(Encoder(tokenizer.to_str()), tokenizer, ["gel[SKU]7 lamp"])

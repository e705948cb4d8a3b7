"""Encode text as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from clickmart.llm.arrays import offsets, split_words

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Memory limit for each Python worker's cache of words and their token ids.
MAX_CACHE_BYTES = 24 << 20
_ENCODE_BATCH_SIZE = 2048

# Normalization and pre-tokenization steps used by CLIP-family tokenizers.
_CLIP_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_CLIP_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CLIP_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _CLIP_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# A word is "plain" if these steps only lowercase it and split it into letter runs, single digits and punctuation runs.
_PUNCTUATION = re.escape('!"#$%&()*+,-./:;=?@[]_{}')
_PLAIN_WORD_PATTERN = re.compile(f"[A-Za-zÀ-ÖØ-öø-ÿ0-9{_PUNCTUATION}]+")
_PLAIN_SPLIT_PATTERN = re.compile(f"[a-zß-öø-ÿ]+|[0-9]|[{_PUNCTUATION}]+")


def read_vocabulary(path: str | None = None) -> str:
    """Read a tokenizer definition from ``path``, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    The definition is serialized with the tasks, so executors do not need access to the file.
    """
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def encoder_for(vocabulary: str) -> Encoder:
    """Return the process-wide encoder, so that its word cache is reused across tasks."""
    return Encoder(vocabulary)


class Encoder:
    """Produces the same token ids as running the tokenizer on full texts, without adding special tokens.

    A tokenizer that discards whitespace encodes each word independently. In that case each distinct word is encoded
    once and cached, which is several times faster because most words in a corpus are repeats. If the preprocessing
    steps are recognized, plain words go directly to the tokenizer's model, skipping per-character offset tracking.
    """

    def __init__(self, vocabulary: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = _build_translation_table(
            self._tokenizer, json.loads(vocabulary)
        )
        self._known = pa.table(
            {"word": pa.array([], pa.large_string()), "ids": self._encode([])}
        )
        probe = " It's one,\ttwo\r\n\n3 4\v-\f-  é "
        self._by_word = (
            self._encode([probe]).values == self._encode(probe.split()).values
        )

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of ``texts`` and each text's offsets into them. Null texts have no tokens."""
        token_lists, indices, text_offsets = self._units(texts)
        ordered = token_lists.take(indices)
        return ordered.values.to_numpy(), ordered.offsets.to_numpy()[
            text_offsets
        ].astype(np.int64)

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        token_lists, indices, text_offsets = self._units(texts)
        return np.diff(
            offsets(token_lists.value_lengths().to_numpy()[indices])[text_offsets]
        )

    def _units(self, texts: pa.Array) -> tuple[pa.ListArray, np.ndarray, np.ndarray]:
        """Return token id lists per distinct word (or per text), their indices in input order, and per-text offsets."""
        if not self._by_word:
            return (
                self._encode(texts.fill_null("").to_pylist()),
                np.arange(len(texts)),
                np.arange(len(texts) + 1),
            )
        words, indices, text_offsets = split_words(texts.cast(pa.large_string()))
        # Build the hash table on this batch's words, the smaller side, and probe it with the cached words.
        positions = pc.index_in(self._known["word"], words)
        hits = positions.drop_null().to_numpy()
        misses = np.delete(np.arange(len(words)), hits)
        new_ids = self._encode(
            words.take(misses).to_numpy(zero_copy_only=False).tolist()
        )
        token_lists = pa.concat_arrays(
            [*self._known["ids"].filter(positions.is_valid()).chunks, new_ids]
        )
        self._remember(pa.table({"word": words.take(misses), "ids": new_ids}))
        return (
            token_lists,
            np.argsort(np.concatenate([hits, misses]))[indices],
            text_offsets,
        )

    def _remember(self, new_entries: pa.Table) -> None:
        """Add words to the cache. When it is full, evict the newest, since frequent words tend to be cached early."""
        self._known = (
            pa.concat_tables([self._known, new_entries])
            if len(new_entries)
            else self._known
        )
        while self._known.get_total_buffer_size() > MAX_CACHE_BYTES:
            batches = self._known.to_batches()
            self._known = pa.Table.from_batches(
                batches[: len(batches) * 3 // 4], self._known.schema
            )

    def _encode(self, texts: list[str]) -> pa.ListArray:
        ids, list_offsets = array("I"), array("i", [0])
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            for encoded in self._encode_each(texts[start : start + _ENCODE_BATCH_SIZE]):
                ids.fromlist(encoded)
                list_offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.array(list_offsets), np.array(ids))

    def _encode_each(self, texts: list[str]) -> Iterator[list[int]]:
        translation_table = self._spelling
        tokenize = self._tokenizer.model.tokenize
        plain_mask = [
            bool(translation_table and _PLAIN_WORD_PATTERN.fullmatch(text))
            for text in texts
        ]
        fallback_texts = [
            text for text, is_plain in zip(texts, plain_mask) if not is_plain
        ]
        encodings = iter(
            self._tokenizer.encode_batch_fast(fallback_texts, add_special_tokens=False)
        )
        for text, is_plain in zip(texts, plain_mask):
            if is_plain:
                pieces = _PLAIN_SPLIT_PATTERN.findall(text.lower())
                yield [
                    token.id
                    for piece in pieces
                    for token in tokenize(piece.translate(translation_table))
                ]
            else:
                yield next(encodings).ids


def _build_translation_table(tokenizer: Tokenizer, definition: dict) -> dict[int, str]:
    """Map plain-word characters to their byte-level form. Return an empty table if the full tokenizer is required."""
    supports_fast_path = (
        definition.get("normalizer")
        == {"type": "Sequence", "normalizers": _CLIP_NORMALIZERS}
        and definition.get("pre_tokenizer")
        == {"type": "Sequence", "pretokenizers": _CLIP_PRE_TOKENIZERS}
        and not any(
            _PLAIN_WORD_PATTERN.fullmatch(token["content"])
            for token in definition.get("added_tokens", [])
        )
    )
    characters = (
        filter(_PLAIN_SPLIT_PATTERN.match, map(chr, range(256)))
        if supports_fast_path
        else []
    )
    return {
        ord(character): tokenizer.pre_tokenizer.pre_tokenize_str(character)[0][0]
        for character in characters
    }

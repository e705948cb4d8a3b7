"""Incremental token counts that are updated after edits without re-encoding the whole document.

Text is split into short segments at pre-token boundaries: before a space that follows a non-whitespace character.
The segments are the leaves of a segment tree that sums character and token counts. An edit locates the affected leaves
by character count, re-encodes only those leaves, and updates their ancestors' token counts. Counts are exact for any
tokenizer that splits on whitespace first and does not prepend anything to the text.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import accumulate, chain, islice, pairwise
from operator import add

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, make_valid_utf8

from clickmart.llm.encoding import encoder_for, read_vocabulary
from clickmart.llm.steps import with_struct_fields
from clickmart.llm.tasks import make_text_udf

EDITS_SCHEMA = "array<struct<start: bigint, length: bigint, replacement: string>>"
SEGMENT_CHARS = 128

_SEGMENT_PATTERN = re.compile(
    rf".{{1,{SEGMENT_CHARS}}}.*?(?:(?<=\S)(?= )|\Z)", re.DOTALL
)
_OVERSIZED_SEGMENT_CHARS = 4 * SEGMENT_CHARS
_RESULT_SCHEMA = "text string, token_tree binary, n_tokens long, n_tokens_before long, n_chars_reencoded long"


def count_tokens(docs_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``n_tokens`` for the full ``text``, plus a ``token_tree`` to persist alongside it for ``apply_edits``.

    Null or empty text has 0 tokens. Rows are processed independently, so ids and duplicates have no effect and there
    is no shuffle. Existing columns with these two names are replaced, and all others are preserved.
    """
    result_struct = _build_edit_column(docs_df, lit(None), lit(None), tokenizer_path)
    return with_struct_fields(docs_df, result_struct, ["token_tree", "n_tokens"])


def apply_edits(
    docs_df: DataFrame,
    edits: Column,
    tree: Column | None = None,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Apply ``edits`` to each ``text`` and update its ``token_tree`` and ``n_tokens``.

    ``edits`` is an array of (start, length, replacement) with zero-based character offsets. Each edit applies to the
    result of the previous ones, and ranges are clamped to the text. A null length is treated as 0 and a null
    replacement as empty; an edit that is null or has a null start is skipped. Null text is treated as empty, but stays
    null if there are no edits. ``tree`` is the stored tree, which is rebuilt first if it is missing or was built for a
    different text or vocabulary. Also adds ``n_tokens_before`` and ``n_chars_reencoded``. Rows and columns are
    otherwise handled as in ``count_tokens``.
    """
    return with_struct_fields(
        docs_df,
        _build_edit_column(
            docs_df, edits, lit(None) if tree is None else tree, tokenizer_path
        ),
    )


class TokenTree:
    """Segment tree for one text. Node 1 is the root, and the children of node ``n`` are ``2n`` and ``2n + 1``."""

    def __init__(
        self, segments: list[str], char_sums: list[int], token_sums: list[int]
    ) -> None:
        self.segments = segments
        self._chars = char_sums
        self._tokens = token_sums
        self.stale: set[int] = set()

    @classmethod
    def build(cls, segments: Sequence[str], token_counts: Sequence[int]) -> TokenTree:
        """Build a tree from ``segments`` and their ``token_counts``, padded with empty leaves to a power of two."""
        padding = (1 << max(len(segments) - 1, 0).bit_length()) - len(segments)
        leaves = [*segments, *[""] * padding]
        return cls(
            leaves,
            _build_sum_tree(list(map(len, leaves))),
            _build_sum_tree([*token_counts, *[0] * padding]),
        )

    @classmethod
    def restore(
        cls, text: str, packed: bytes | None, vocab_checksum: int
    ) -> TokenTree | None:
        """Deserialize the output of ``pack``. Return None if it is missing or fails checksum validation."""
        if not packed or packed[:4] != _checksum(text, packed[4:], vocab_checksum):
            return None
        nodes = array("I", packed[4:]).tolist()
        char_sums = nodes[: len(nodes) // 2]
        token_sums = nodes[len(nodes) // 2 :]
        bounds = pairwise(accumulate(char_sums[len(char_sums) // 2 :], initial=0))
        return cls([text[start:stop] for start, stop in bounds], char_sums, token_sums)

    def pack(self, text: str, vocab_checksum: int) -> bytes:
        node_bytes = array("I", self._chars + self._tokens).tobytes()
        return _checksum(text, node_bytes, vocab_checksum) + node_bytes

    @property
    def n_tokens(self) -> int:
        return self._tokens[1]

    def replace(self, start: int, length: int, replacement: str) -> None:
        """Replace a range of the text and mark the leaves that need recounting as ``stale``.

        Stale leaves cover one extra character on each side of the edit, so their outer boundaries remain valid.
        """
        text_length = self._chars[1]
        start, stop = (
            min(max(position, 0), text_length)
            for position in (start, start + max(length, 0))
        )
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, _ = self._leaf_at(max(min(stop, text_length - 1), 0))
        region = "".join(self.segments[first_leaf : last_leaf + 1])
        edited_region = (
            region[: start - region_start] + replacement + region[stop - region_start :]
        )
        for leaf in range(first_leaf, last_leaf + 1):
            self.segments[leaf] = edited_region if leaf == first_leaf else ""
            _set_leaf(self._chars, leaf, len(self.segments[leaf]))
            self.stale.add(leaf)

    def recount(self, leaf: int, token_count: int) -> None:
        _set_leaf(self._tokens, leaf, token_count)
        self.stale.discard(leaf)

    def balanced(self) -> TokenTree:
        """Return this tree, or a new one with the stale leaves re-split if any of them is oversized."""
        if all(
            len(self.segments[leaf]) <= _OVERSIZED_SEGMENT_CHARS for leaf in self.stale
        ):
            return self
        segments = []
        token_counts = []
        stale_leaves = set()
        for leaf, (segment, token_count) in enumerate(
            zip(self.segments, self._tokens[len(self.segments) :])
        ):
            parts = (
                _SEGMENT_PATTERN.findall(segment)
                if leaf in self.stale or not segment
                else [segment]
            )
            if leaf in self.stale:
                stale_leaves.update(range(len(segments), len(segments) + len(parts)))
            segments += parts
            token_counts += [token_count] * len(parts)
        tree = TokenTree.build(segments, token_counts)
        tree.stale = stale_leaves
        return tree

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf containing the character at ``position``."""
        node, offset = 1, 0
        while node < len(self.segments):
            node *= 2
            if position >= offset + self._chars[node]:
                offset = offset + self._chars[node]
                node = node + 1
        return node - len(self.segments), offset


def _build_edit_column(
    docs_df: DataFrame, edits: Column, tree: Column, tokenizer_path: str | None
) -> Column:
    edit_udf = make_text_udf(
        docs_df.sparkSession,
        partial(_edit_texts, read_vocabulary(tokenizer_path)),
        _RESULT_SCHEMA,
    )
    return edit_udf(
        make_valid_utf8("text"), edits.cast(EDITS_SCHEMA), tree.cast("binary")
    )


def _edit_texts(
    vocabulary: str, texts: pa.Array, edits: pa.Array, packed: pa.Array
) -> Iterator[tuple]:
    vocab_checksum = zlib.crc32(vocabulary.encode())
    originals = texts.to_pylist()

    def count_segment_tokens(segments: Iterable[str]) -> Iterator[int]:
        return iter(
            encoder_for(vocabulary)
            .counts(pa.array(list(segments), pa.large_string()))
            .tolist()
        )

    trees = [
        TokenTree.restore(text or "", packed_tree, vocab_checksum)
        for text, packed_tree in zip(originals, packed.to_pylist())
    ]
    uncounted_segments = {
        index: _SEGMENT_PATTERN.findall(originals[index] or "")
        for index, tree in enumerate(trees)
        if tree is None
    }
    token_counts = count_segment_tokens(
        chain.from_iterable(uncounted_segments.values())
    )
    for index, segments in uncounted_segments.items():
        trees[index] = TokenTree.build(
            segments, list(islice(token_counts, len(segments)))
        )

    original_counts = [tree.n_tokens for tree in trees]
    for tree, doc_edits in zip(trees, edits.to_pylist()):
        for edit in doc_edits or ():
            if edit and edit["start"] is not None:
                tree.replace(
                    edit["start"], edit["length"] or 0, edit["replacement"] or ""
                )
    trees = [tree.balanced() for tree in trees]

    token_counts = count_segment_tokens(
        tree.segments[leaf] for tree in trees for leaf in sorted(tree.stale)
    )
    for original, tree, n_tokens_before in zip(originals, trees, original_counts):
        stale_leaves = sorted(tree.stale)
        for leaf in stale_leaves:
            tree.recount(leaf, next(token_counts))
        text = "".join(tree.segments) if stale_leaves else original
        n_chars_reencoded = sum(len(tree.segments[leaf]) for leaf in stale_leaves)
        yield text, tree.pack(
            text or "", vocab_checksum
        ), tree.n_tokens, n_tokens_before, n_chars_reencoded


def _build_sum_tree(leaves: list[int]) -> list[int]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append(list(map(add, levels[-1][::2], levels[-1][1::2])))
    return [0, *chain.from_iterable(reversed(levels))]


def _set_leaf(nodes: list[int], leaf: int, value: int) -> None:
    node = len(nodes) // 2 + leaf
    delta = value - nodes[node]
    while node:
        nodes[node] += delta
        node //= 2


def _checksum(text: str, node_bytes: bytes, vocab_checksum: int) -> bytes:
    return zlib.crc32(node_bytes, zlib.crc32(text.encode(), vocab_checksum)).to_bytes(4)

"""Encode batches of texts as token ids using a `tokenizers` vocabulary."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gapsmith.llm.batches import binary_array, to_utf8_buffers

ID_TYPE = np.dtype("<u4")

_FRAGMENT_CACHE_SIZE = 1_000_000
_LOWERCASE_LETTERS = frozenset(
    letter for letter in map(chr, range(0x500)) if unicodedata.category(letter) == "Ll"
)
"""Lowercase Latin, Greek and Cyrillic letters, which are unchanged by Unicode composition and lowercasing."""

_PROBE_TEXT = "The  CAT's\tdog,\r\n(x)y... É1.5 naïve!! ΟΔΟΣ. J\u030cA I'll a\x0bb\x0cc 中文。A_b <|x|> "


class TokenEncoder:
    """Encodes texts exactly as the tokenizer does, without adding special tokens.

    A tokenizer that discards whitespace and case gives a word the same ids in any context. If probe texts confirm
    this, texts are split into words and trailing punctuation, and each distinct fragment is encoded once and cached.
    Otherwise the encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model, self._spelling = self._tokenizer.model, self._spelling_of_letters()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._known = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())

        probes = [_PROBE_TEXT, "".join(sorted(_LOWERCASE_LETTERS))], [
            f"a{token}b {token.upper()}" for token in self._added
        ]
        probes = [pa.array(texts, pa.string()) for texts in probes]
        self._by_fragment = all(
            self._encode_by_fragment(texts) == self._encode_whole(texts)
            for texts in probes
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, serialized as little-endian 32-bit integers."""
        return (
            self._encode_by_fragment(texts)
            if self._by_fragment
            else self._encode_whole(texts)
        )

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        return _id_array(map(self._ids_of_text, texts.to_numpy(False)))

    def _encode_by_fragment(self, texts: pa.Array) -> pa.Array:
        content = to_utf8_buffers(texts)[0].tobytes().lower()
        fragments, offsets = _split_fragments(
            texts,
            verbatim=any(token.encode().lower() in content for token in self._added),
        )
        dict_encoded = fragments.dictionary_encode()
        ids, id_offsets = to_utf8_buffers(
            self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return binary_array(ids, id_offsets[offsets])

    def _recall(self, fragments: pa.Array) -> pa.Array:
        """Look up the token ids of distinct `fragments` in the cache, encoding and caching any misses."""
        cached = self._known[:_FRAGMENT_CACHE_SIZE]
        cached_ids = self._known_ids[:_FRAGMENT_CACHE_SIZE]
        matches = pc.index_in(cached, fragments)
        cache_idx = np.full(len(fragments), -1)
        cache_idx[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(False)
        )
        misses = fragments.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(cached) + np.arange(len(misses))
        self._known = pa.concat_arrays([cached, misses])
        self._known_ids = pa.concat_arrays(
            [cached_ids, _id_array(map(self._ids_of_fragment, misses.to_numpy(False)))]
        )
        return self._known_ids.take(cache_idx)

    def _ids_of_text(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _ids_of_fragment(self, fragment: str) -> list[int]:
        """Encode one fragment. Words of only lowercase letters can skip normalization and pre-tokenization."""
        if _LOWERCASE_LETTERS.issuperset(fragment):
            return [
                token.id
                for token in self._model.tokenize(fragment.translate(self._spelling))
            ]
        return self._ids_of_text(fragment)

    def _spelling_of_letters(self) -> dict[int, str]:
        """Map each lowercase letter to its pre-tokenized form, which is its bytes for a byte-level tokenizer."""
        pre_tokenizer = self._tokenizer.pre_tokenizer
        if pre_tokenizer is None:
            return {}
        return {
            ord(char): "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(char))
            for char in _LOWERCASE_LETTERS
        }


def _id_array(id_lists: Iterable[list[int]]) -> pa.Array:
    ids, offsets = [], [0]
    for id_list in id_lists:
        ids += id_list
        offsets.append(len(ids))
    return binary_array(np.array(ids, ID_TYPE), np.array(offsets))


def _byte_lookup_table(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


def _split_fragments(texts: pa.Array, verbatim: bool) -> tuple[pa.Array, np.ndarray]:
    """Split `texts` on whitespace and return the fragments with each text's offset into them.

    Unless `verbatim` is set, ASCII letters are lowercased and punctuation is split from preceding letters, which
    yields far fewer distinct fragments. An uppercase letter that may be followed by a combining mark is unchanged.
    """
    data, offsets = to_utf8_buffers(texts)
    in_word = ~_byte_lookup_table(string.whitespace)[data]
    is_start = np.append(True, ~in_word)
    is_start[offsets] = True
    if not verbatim:
        is_start[1:-1] |= (
            _byte_lookup_table(string.ascii_letters)[data[:-1]]
            & _byte_lookup_table(string.punctuation)[data[1:]]
        )
        data = data.copy()
        data[:-1][
            _byte_lookup_table(string.ascii_uppercase)[data[:-1]] & (data[1:] < 128)
        ] += ord("a") - ord("A")

    fragment_bytes = data[in_word]
    fragment_offsets = np.append(
        np.flatnonzero(is_start[:-1][in_word]), len(fragment_bytes)
    )
    text_offsets = np.searchsorted(np.flatnonzero(is_start[:-1] & in_word), offsets)
    return (
        binary_array(fragment_bytes, fragment_offsets).cast(pa.string()),
        text_offsets,
    )

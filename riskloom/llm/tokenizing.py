"""Encode batches of texts as token ids using a ``tokenizers`` definition file."""

import re
import string
from collections.abc import Callable
from functools import cached_property, lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from riskloom.llm.arrays import counts_to_offsets, take_rows
from riskloom.llm.words import hash_texts, split_words

TOKEN_ID_DTYPE = "<u4"
WORD_CACHE_BYTES = 40 * 2**20
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))
_PROBE_TEXT = "It's  2 words,\n\tand  (again) Ünï-code. "


class TokenEncoder:
    """Encodes full texts without special tokens, truncation or padding. Only the caller needs access to the file.

    ``by_word`` is for tokenizers that drop whitespace, so that a word's ids do not depend on its context. Each
    distinct word is then encoded once and cached, up to ``WORD_CACHE_BYTES``, which is several times faster.
    """

    def __init__(self, path: str, by_word: bool = False) -> None:
        self._definition = Path(path).read_bytes()
        self._memory = _WordCache() if by_word else None
        if by_word:
            tokenizer = self._load()
            text_ids, *word_ids = (
                _encode_without_special_tokens(tokenizer, text)
                for text in (_PROBE_TEXT, *_PROBE_TEXT.split())
            )
            if text_ids != sum(word_ids, []):
                raise ValueError(
                    f"{path} encodes white space, so it cannot be applied word by word"
                )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if self._memory is None:
            return _to_ragged_array(
                [
                    _encode_without_special_tokens(self._tokenizer, text)
                    for text in texts.to_pylist()
                ]
            )
        words, word_offsets = split_words(texts, pc.ascii_split_whitespace)
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        word_encodings = self._memory.encode(self._word_ids, dict_encoded.dictionary)
        ids, offsets = take_rows(*word_encodings, dict_encoded.indices.to_numpy())
        return ids, offsets[word_offsets]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return self._load()

    @cached_property
    def _word_ids(self) -> Callable[[str], list[int]]:
        return _build_word_encoder(self._tokenizer)

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _WordCache:
    """Caches token ids by word in flat arrays indexed by sorted hashes, using a quarter of the memory of a dict."""

    def __init__(self) -> None:
        # Words are never empty, so this sentinel entry never matches. It avoids special-casing an empty cache.
        self._start_with(
            pa.array([""]), np.zeros(0, TOKEN_ID_DTYPE), np.zeros(2, np.int32)
        )

    def encode(
        self, encode_word: Callable[[str], list[int]], words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and offsets for distinct words. Lookups compare the word too, so a hash collision is a miss."""
        while sum(array.nbytes for array in vars(self).values()) > WORD_CACHE_BYTES:
            self._forget_unused()
        hashes = hash_texts(words)
        order = np.argsort(hashes)
        words, hashes = words.take(order), hashes[order]
        positions = np.searchsorted(self._hashes, hashes)
        entries = self._entries.take(positions, mode="clip")
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )
        self._used[entries[~is_miss]] = True

        ids, offsets = _to_ragged_array(
            list(map(encode_word, words.filter(is_miss).to_pylist()))
        )
        entries[is_miss] = len(self._words) + np.arange(is_miss.sum())
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        self._entries = np.insert(self._entries, positions[is_miss], entries[is_miss])
        self._words = pa.concat_arrays(
            [self._words, words.filter(is_miss)], pa.system_memory_pool()
        )
        self._used = np.pad(self._used, (0, is_miss.sum()))
        self._offsets = np.concatenate(
            [self._offsets, offsets[1:] + len(self._ids)], dtype=np.int32
        )
        self._ids = np.concatenate([self._ids, ids])
        return take_rows(self._ids, self._offsets, entries[np.argsort(order)])

    def _forget_unused(self) -> None:
        """Evict entries that have had no cache hit since they were added or since the last eviction."""
        retained = np.append(0, np.flatnonzero(self._used))
        self._start_with(
            self._words.take(retained), *take_rows(self._ids, self._offsets, retained)
        )

    def _start_with(
        self, words: pa.Array, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        hashes = hash_texts(words)
        self._words, self._ids, self._offsets, self._used = (
            words,
            ids,
            offsets,
            np.zeros(len(words), bool),
        )
        self._entries = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._entries]


def _build_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a single-word encoder with a fast path for Latin letters followed by optional punctuation.

    The fast path calls the model directly, at a third of the cost, using a per-letter normalization table derived from
    the tokenizer. It applies only to characters verified to give the same ids as the full pipeline, and is disabled if
    an added token could occur inside such a word.
    """
    encode_full = partial(_encode_without_special_tokens, tokenizer)
    tokenize = tokenizer.model.tokenize
    encode_suffix = lru_cache(1024)(encode_full)

    def normalize_letter(letter: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(letter)
            if tokenizer.normalizer
            else letter
        )
        return "".join(
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        )

    normalization_table = {
        ord(letter): normalize_letter(letter) for letter in _LATIN_LETTERS
    }

    def encode_fast(stem: str, suffix: str) -> list[int]:
        return [
            token.id for token in tokenize(stem.translate(normalization_table))
        ] + encode_suffix(suffix)

    def encodings_match(stem: str, suffix: str) -> bool:
        return encode_fast(stem, suffix) == encode_full(stem + suffix)

    letters = "".join(
        letter
        for letter in _LATIN_LETTERS
        if encodings_match(f"{letter}a{letter}A{letter}", "")
    )
    punctuation = re.escape(
        "".join(char for char in string.punctuation if encodings_match("a", char))
    )
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if not (letters and punctuation) or any(
        re.fullmatch(f"[{letters}]*[{punctuation}]*", token) for token in added_tokens
    ):
        return encode_full
    match_simple_word = re.compile(f"([{letters}]++)([{punctuation}]*+)").fullmatch
    return lambda word: (
        encode_fast(*parts.groups())
        if (parts := match_simple_word(word))
        else encode_full(word)
    )


def _encode_without_special_tokens(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode(text, add_special_tokens=False).ids


def _to_ragged_array(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(rows), TOKEN_ID_DTYPE), counts_to_offsets(
        np.fromiter(map(len, rows), np.int64)
    )

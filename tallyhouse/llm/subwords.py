"""Subword tokenization with a ``tokenizers`` file. Ids are packed into binary values as little-endian uint32."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import lru_cache, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tallyhouse.llm.arrays import (
    concat_binary_values,
    offsets_of,
    pack,
    slice_by_budget,
    unpack,
)
from tallyhouse.llm.documents import text_bytes
from tallyhouse.llm.tasks import with_computed_columns
from tallyhouse.llm.words import TokenizedWords

TOKEN_ID_DTYPE = np.dtype("<u4")

# Every chunk requires a full cache scan, so encoding uses larger chunks than other operations.
ENCODED_CHUNK_BYTES = 4 * 2**20

EncodeFn = Callable[[pa.BinaryArray], pa.BinaryArray]

_TOKENIZE_BATCH_BYTES = 2**19
_BYTES_PER_CALL = 128
_WORDS_PER_SENTENCE = 256

_PROBE_TEXT = " It's  a\tSmall,\r\nsmall CAFÉ: 12 3 . - \v\f (Isn't it?!) A-b_c/d%% x.y;z*&#$@+=[w]"

# Punctuation to split from a preceding letter. Apostrophes are excluded to keep contractions as one word.
_IS_PUNCTUATION = np.isin(
    np.arange(256), list(string.punctuation.replace("'", "").encode())
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class EncodingCache:
    """Encodes texts piece by piece and caches the results, since a few pieces make up most of any corpus."""

    def __init__(self, encode_fn: EncodeFn, capacity_bytes: int = 32 * 2**20):
        self._encode_new = encode_fn
        self._capacity = capacity_bytes
        self._pieces = self._ids = pa.array([], pa.binary())

    def encode(self, pieces: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
        """Return the token ids of each text. Consecutive ``offsets`` delimit each text's pieces."""
        dict_array = pieces.dictionary_encode()
        # Build the hash table from the chunk's pieces, since they are the smaller side.
        dict_indices = (
            pc.index_in(self._pieces, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._pieces) + np.arange(len(misses))
        self._ids = pa.concat_arrays([self._ids, self._encode_new(misses)])
        self._pieces = pa.concat_arrays([self._pieces, misses])
        encoded = concat_binary_values(
            self._ids.take(cache_indices).take(dict_array.indices), offsets
        )
        self._forget_newest()
        return encoded

    def _forget_newest(self) -> None:
        """Evict the newest entries while over capacity. Frequent pieces appear early, so the newest are the rarest."""
        while self._pieces.nbytes + self._ids.nbytes > self._capacity:
            num_retained = len(self._pieces) * 3 // 4
            self._pieces, self._ids = (
                self._pieces[:num_retained],
                self._ids[:num_retained],
            )


class SubwordEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``. Null is treated as empty text.

    If the tokenizer marks word ends, folds case and splits on whitespace and punctuation, it is called only for
    uncached words. Otherwise texts are encoded whole, as is any text that contains an added token.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._bare = Tokenizer(tokenizer.model)
        self._bare.pre_tokenizer = WhitespaceSplit()
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._cache = EncodingCache(self._encode_words)
        self._ends_word = word_end_mask(tokenizer)
        probe = pa.array([_PROBE_TEXT.encode()])
        self._goes_by_word = self._ends_word.any() and self._encode_by_word(
            probe
        ).equals(self._encode_whole(probe))

    def encode(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        texts = texts.fill_null(b"")
        by_word_mask = np.full(len(texts), self._goes_by_word)
        for token in self._added:
            by_word_mask &= ~pc.match_substring(
                texts, token, ignore_case=True
            ).to_numpy(zero_copy_only=False)
        return _encode_by_mask(
            texts, by_word_mask, self._encode_by_word, self._encode_whole
        )

    def _encode_by_word(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        words = TokenizedWords(texts, lower=True)
        data, word_offsets = unpack(words.values())
        punctuation_offsets = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(_IS_PUNCTUATION), bool)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_offsets] = is_boundary[
            punctuation_offsets[_IS_LETTER[data[punctuation_offsets - 1]]]
        ] = True
        boundaries = np.flatnonzero(is_boundary)
        return self._cache.encode(
            pack(data, boundaries), boundaries.searchsorted(word_offsets[words.offsets])
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode words, skipping normalisation (the tokenizer's main cost) for those of lowercase ASCII letters."""
        is_ascii_alpha = pc.ascii_is_alpha(words.view(pa.string())).to_numpy(
            zero_copy_only=False
        )
        return _encode_by_mask(
            words,
            is_ascii_alpha,
            partial(self._encode_in_sentences, self._bare),
            self._encode_other_words,
        )

    def _encode_other_words(self, words: pa.BinaryArray) -> pa.BinaryArray:
        is_alpha = np.fromiter(map(str.isalpha, _decode_utf8(words)), bool, len(words))
        return _encode_by_mask(
            words,
            is_alpha,
            partial(self._encode_in_sentences, self._tokenizer),
            self._encode_whole,
        )

    def _encode_in_sentences(
        self, tokenizer: Tokenizer, words: pa.BinaryArray
    ) -> pa.BinaryArray:
        """Encode alphabetic words in space-joined batches, then split the ids at end-of-word tokens.

        Falls back to encoding each word separately if the number of end-of-word tokens differs from the word count.
        """
        sentence_offsets = np.append(
            np.arange(0, len(words), _WORDS_PER_SENTENCE), len(words)
        )
        sentences = concat_binary_values(
            pc.binary_join_element_wise(words, b"", b" "), sentence_offsets
        )
        ids = unpack(_tokenize(tokenizer, sentences), TOKEN_ID_DTYPE)[0]
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            pack(ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._encode_whole(words)
        )

    def _encode_whole(self, texts: pa.BinaryArray) -> pa.BinaryArray:
        return _tokenize(self._tokenizer, texts)


def _tokenize(tokenizer: Tokenizer, texts: pa.BinaryArray) -> pa.BinaryArray:
    encoded_batches = [texts[:0]]
    for part in slice_by_budget(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_CALL, _TOKENIZE_BATCH_BYTES
    ):
        encodings = tokenizer.encode_batch_fast(
            _decode_utf8(texts[part]), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        encoded_batches.append(
            pack(
                np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE),
                offsets_of(list(map(len, ids))),
            )
        )
    return pa.concat_arrays(encoded_batches)


def word_end_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return a boolean mask, indexed by token id, of the tokens that have the end-of-word suffix."""
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    vocabulary = tokenizer.get_vocab()
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in vocabulary.items()
            if suffix and token.endswith(suffix)
        ]
    ] = True
    return mask


def _decode_utf8(texts: pa.BinaryArray) -> list[str]:
    return [
        text.decode(errors="replace") for text in texts.to_numpy(zero_copy_only=False)
    ]


def _encode_by_mask(
    values: pa.BinaryArray, mask: np.ndarray, encode: EncodeFn, fallback: EncodeFn
) -> pa.BinaryArray:
    """Apply ``encode`` where ``mask`` is true and ``fallback`` elsewhere, preserving input order."""
    encoded = pa.concat_arrays(
        [encode(values.filter(mask)), fallback(values.filter(~mask))]
    )
    return encoded.take(
        np.where(mask, mask.cumsum(), mask.sum() + (~mask).cumsum()) - 1
    )


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> SubwordEncoder:
    """Return one shared encoder per Python worker, so its cache is reused across tasks."""
    return SubwordEncoder(definition)


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> EncodeFn:
    """Return an encode function for use in tasks. The tokenizer file is broadcast, so executors need no local copy."""
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    return lambda texts: _get_worker_encoder(definition.value).encode(texts)


def with_subword_ids(
    docs: DataFrame, tokenizer_path: str, id_dtype: np.dtype = TOKEN_ID_DTYPE
) -> DataFrame:
    """Add ``ids``: the token ids, without special tokens, packed as ``id_dtype``.

    The dtype must be wide enough for every id. Null and empty texts have no ids.
    """
    encode = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def encode_and_pack(text: pa.BinaryArray) -> dict:
        ids, offsets = unpack(encode(text), TOKEN_ID_DTYPE)
        return {"ids": pack(ids.astype(id_dtype, copy=False), offsets)}

    return with_computed_columns(
        docs, encode_and_pack, "ids binary", ENCODED_CHUNK_BYTES, text=text_bytes()
    )


def append_eos(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each document's unpacked ids and return the updated ids and offsets."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

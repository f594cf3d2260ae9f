"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from wattledger.llm.arrays import sizes_to_offsets, expand_ranges
from wattledger.llm.frames import text_or_empty
from wattledger.llm.texts import Texts, iter_chunks

SEQUENCE_TOKENS = 2048

_ID_BYTES = 4
_CHUNK_BYTES = 2**22
_WORDS_PER_CALL = 256
_MAX_CACHE_BYTES = 2**25
# UTF-8 lead bytes of all characters that may be whitespace.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per piece, with only `doc_id`, `piece`, `start`, `length` and `ids` (32-bit, little-endian).

    Each document is encoded as its tokens followed by `end_id`. Only documents longer than `max_tokens` are
    split: the first piece holds the remainder and all others are full. Null or empty text yields just `end_id`.
    Every input row is treated as a document, including duplicates and rows with a null id. The tokenizer's
    JSON file is read on the driver and broadcast to the executors.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return texts.mapInArrow(
        partial(_tokenize_batches, definition, end_id, max_tokens), schema
    )


class CachingEncoder:
    """Tokenizer wrapper that caches ids per distinct word, with the same output as encoding whole texts.

    A byte-level tokenizer always starts a new token at a space that precedes a visible character, so a
    text can safely be split there. Texts are not split for any other kind of tokenizer.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._opens_word = _build_word_start_mask(self._tokenizer)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._forget()

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        is_boundary = self._begins_token(texts.data)
        is_boundary[texts.bounds] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = Texts(texts.data, word_offsets).to_arrow().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, texts.bounds)],
        )

    def _begins_token(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the byte positions where a token starts regardless of the preceding text."""
        space_positions = np.flatnonzero(data[:-1] == ord(" "))
        is_token_start = np.zeros(len(data) + 1, bool)
        is_token_start[space_positions] = self._opens_word[data[space_positions + 1]]
        return is_token_start

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        word_indices = compute.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._ids = pa.concat_arrays(
            [self._ids, self._tokenize(Texts.of(uncached_words))]
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        return self._ids.take(cache_indices)

    def _tokenize(self, words: Texts) -> pa.Array:
        """Return each word's ids. Words are encoded in concatenated chunks, then split by token byte length."""
        can_concat = self._begins_token(words.data)[words.bounds] & (
            np.diff(words.bounds, append=0) > 1
        )
        can_concat[::_WORDS_PER_CALL] = False
        chunks = (
            Texts(words.data, words.bounds[~can_concat])
            .to_arrow()
            .cast(pa.string())
            .to_pylist()
        )
        encoded = [
            self._tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[0].ids
            for chunk in chunks
        ]
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        offsets = sizes_to_offsets(list(map(len, encoded)))
        if can_concat.any():
            offsets = np.searchsorted(
                sizes_to_offsets(self._token_bytes[ids]), words.bounds
            )
        return pa.LargeListArray.from_arrays(offsets, ids)


def _build_word_start_mask(tokenizer: Tokenizer) -> np.ndarray:
    """Return, for each byte value, whether a text can be split before a space followed by that byte."""
    pre_tokenizer_config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    splits_at_spaces = (
        tokenizer.normalizer is None
        and pre_tokenizer_config.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and all(
            token.content.isascii() and not token.single_word for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )
    mask = np.full(256, splits_at_spaces)
    mask[
        [
            *_WHITESPACE_LEAD_BYTES,
            *(token.content.encode()[0] for token in added_tokens),
        ]
    ] = False
    return mask


def _tokenize_batches(
    definition: Broadcast,
    end_id: int,
    max_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = CachingEncoder(definition.value)
    for batch in batches:
        for row_slice, texts in iter_chunks(batch["text"], _CHUNK_BYTES):
            ids, offsets = encoder.encode(texts)
            ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // max_tokens)
            doc_indices, piece_indices = expand_ranges(
                np.zeros(len(texts), np.int64), piece_counts
            )
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * max_tokens
            )
            lengths = np.minimum(ends, max_tokens)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids": Texts(
                        ids.view(np.uint8), _ID_BYTES * sizes_to_offsets(lengths)
                    ).to_arrow(),
                }
            )

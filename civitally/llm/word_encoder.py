"""Batch tokenization with the tokenizers library, encoding each distinct word only once."""

from collections.abc import Sequence
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

_MAX_CACHE_BYTES = 32 * 2**20
_WORDS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# Possible UTF-8 lead bytes of whitespace: control characters and space, plus the lead bytes of
# U+0085 and U+00A0, U+1680, U+2000 to U+205F, and U+3000.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


class WordEncoder:
    """Produces the same ids as ``Tokenizer.encode`` without special tokens, several times faster.

    A byte-level tokenizer always starts a new token at the last whitespace before a word and at a
    period or comma after a letter, so texts can be split there and each word's ids cached. Other
    tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        self.vocabulary_size = max(vocabulary.values()) + 1
        # In a byte-level vocabulary, each character of a token represents one byte.
        self._token_bytes = np.zeros(self.vocabulary_size, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each UTF-8 text."""
        if not self._cuts_at_words():
            return [self._encode_whole(text.decode()) for text in texts]
        data = b"".join(texts)
        text_starts = np.cumsum([0, *map(len, texts)])
        word_starts = _find_word_starts(np.frombuffer(data, np.uint8), text_starts)
        buffers = [None, pa.py_buffer(word_starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_starts) - 1, buffers)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        split_offsets = ids.offsets.to_numpy()[
            np.searchsorted(word_starts, text_starts[1:-1])
        ]
        return np.split(ids.values.to_numpy(), split_offsets)

    def _cuts_at_words(self) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
            and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        )

    def _encode_whole(self, text: str) -> np.ndarray:
        (encoded,) = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoded.ids, np.int32)

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        # Frequent words are cached early, so nothing is evicted once the cache is full.
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        encode = self._tokenizer.encode_batch_fast
        id_batches = (
            encode([batch], is_pretokenized=True, add_special_tokens=False)[0].ids
            for batch in batched(words.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        word_ends = np.cumsum(pc.binary_length(words).to_numpy())
        end_offsets = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        return pa.ListArray.from_arrays(
            np.append(0, end_offsets).astype(np.int32), ids, _TOKEN_IDS_TYPE
        )


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordEncoder:
    """Return a cached encoder shared by all tasks on a Python worker."""
    return WordEncoder(definition)


def _find_word_starts(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    is_start = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_start[spaces] = ~_MAY_START_SPACE[data[spaces + 1]]
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_start[before_punctuation + 1] = _IS_LETTER[data[before_punctuation]]
    # Don't split at a text's last byte: any word that follows it belongs to the next text.
    is_start[text_starts - 1] = False
    is_start[text_starts] = True
    return np.flatnonzero(is_start)

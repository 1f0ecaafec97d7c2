"""Text encoding with a ``tokenizers`` file, using a per-word cache to avoid repeated tokenization.

Token ids are returned in the binary training format: little-endian unsigned 32-bit integers.
"""

import re
from functools import lru_cache
from string import ascii_letters
from struct import pack

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wardtalk.llm.hashing import split_words
from wardtalk.llm.tasks import to_list_array

ID_BYTES = 4

_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 64
# A plain word consists of Latin-1 letters followed by optional punctuation.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_PUNCTUATION = '.,:;!?")#*$%&'
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]*)")


def pack_token_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


class TextEncoder(dict[str, bytes]):
    """Produces the same ids as the tokenizer, using two fast paths validated at initialization.

    If the tokenizer drops whitespace, ids are cached per word and concatenated. If it also only
    lowercases plain words and splits off their punctuation, the letters are passed directly to its
    model. Together these are about five times faster than encoding whole texts.
    """

    def __init__(self, tokenizer_file: bytes) -> None:
        self._tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _LETTERS
        }
        self._misses = 0

        whitespace_probe = " One,  two\t3\r\n\x0b\fsix's "
        self._by_word = self._whole(whitespace_probe) == b"".join(
            map(self._whole, whitespace_probe.split())
        )
        probe_words = [
            f"{letter}a{letter}{mark}{mark}"
            for letter in _LETTERS
            for mark in _PUNCTUATION
        ]
        self._by_model = True
        self._by_model = all(self[word] == self._whole(word) for word in probe_words)
        self.clear()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's packed ids, without adding special tokens. Null text gives no ids."""
        if not self._by_word:
            return [self._whole(text or "") for text in texts.to_pylist()]
        # Frequent words are cached early, so keep a full cache and only reset it occasionally.
        if self._misses > 8 * _MAX_CACHED_WORDS:
            self.clear()
            self._misses = 0
        words, counts = split_words(texts)
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.__getitem__, distinct_words)), pa.binary()).take(
            words.indices
        )
        return pc.binary_join(to_list_array(ids, counts), b"").to_pylist()

    def __missing__(self, word: str) -> bytes:
        plain_match = self._by_model and _PLAIN_WORD.fullmatch(word)
        if not plain_match:
            ids = self._whole(word)
        elif (letters := plain_match[1].lower()) != word:
            ids = self[letters] + self[plain_match[2]]
        else:
            byte_level_word = word if word.isascii() else word.translate(self._spelling)
            ids = pack_token_ids(
                [token.id for token in self._model.tokenize(byte_level_word)]
            )
        self._misses += 1
        if len(self) < _MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _whole(self, text: str) -> bytes:
        return pack_token_ids(
            self._tokenizer.encode(text, add_special_tokens=False).ids
        )


@lru_cache(maxsize=1)
def text_encoder_for(tokenizer_file: bytes) -> TextEncoder:
    """Return a cached encoder for this tokenizer, shared by all tasks in the worker process."""
    return TextEncoder(tokenizer_file)

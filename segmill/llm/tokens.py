"""Batch tokenization that encodes each distinct word only once.

Token ids are packed into a binary value as little-endian uint32, the format that training data loaders read.
"""

import json
import os
import string
from collections.abc import Callable
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from segmill.errors import SettingsError
from segmill.llm.batches import WHITESPACE, cut, concat_binary

ID_TYPE = np.dtype("<u4")

# Size limit of a task's word cache, and the overhead per entry on top of the word's bytes and token ids.
CACHE_BYTES = 96 << 20
_CACHE_ENTRY_BYTES = 120

# The tokenizers library slows down on long inputs.
_WORDS_PER_CALL = 64

# ASCII character classes used to find pre-token boundaries; all other bytes are class 0.
_BLANK, _ALPHANUMERIC, _PUNCTUATION = 1, 2, 3
_BYTE_CLASS_MEMBERS = {
    _BLANK: WHITESPACE,
    _ALPHANUMERIC: (string.ascii_letters + string.digits).encode(),
    _PUNCTUATION: string.punctuation.encode(),
}
_BYTE_CLASS_TABLE = bytes(
    sum(
        byte_class
        for byte_class, members in _BYTE_CLASS_MEMBERS.items()
        if byte in members
    )
    for byte in range(256)
)

WordEncoder = Callable[[list[bytes]], list[bytes]]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of vocabulary file ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise SettingsError(
            "Name the folder of the vocabulary files, or set TOKENIZER_DIR."
        )
    return Path(directory, name)


class TextEncoder:
    """Encodes a binary array of texts as a binary array of token ids, assuming GPT-2-style pre-tokenization.

    Such pre-tokens never extend from a non-whitespace character into whitespace, or from a letter into
    punctuation. Texts are split at these boundaries, and only words missing from the task's cache are passed
    to the word encoder, which is initialized lazily.
    """

    def __init__(self, encoder_factory: Callable[[], WordEncoder]):
        self._build, self._encode = encoder_factory, None
        self._known, self._weight = {}, 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        self._encode = self._encode or self._build()
        if self._weight > CACHE_BYTES:
            self._known, self._weight = {}, 0
        data, text_offsets = concat_binary(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = cut(data, word_offsets).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(False).tolist()
        ids = list(map(self._known.get, distinct_words))
        if cache_misses := [
            index for index, word_ids in enumerate(ids) if word_ids is None
        ]:
            new_words = [distinct_words[index] for index in cache_misses]
            new_ids = self._encode(new_words)
            for index, word_ids in zip(cache_misses, new_ids, strict=True):
                ids[index] = word_ids
            self._known.update(zip(new_words, new_ids, strict=True))
            self._weight += _CACHE_ENTRY_BYTES * len(cache_misses) + sum(
                map(len, new_words + new_ids)
            )
        all_ids, id_offsets = concat_binary(
            pa.array(ids, pa.large_binary()).take(words.indices)
        )
        return cut(all_ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])


def load_huggingface_encoder(path: str | Path) -> TextEncoder:
    """Load an encoder from a byte-level ``tokenizers`` file. Special tokens in the input are encoded as plain text.

    The file is read on the driver and serialized with the job, so executors do not need a local copy.
    """
    tokenizer_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        not is_plain_byte_level
        or config.get("normalizer")
        or not all(t["special"] for t in config["added_tokens"])
    ):
        raise SettingsError(f"{path} is not a plain byte-level tokenizer.")
    vocabulary = config["model"]["vocab"]
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def build_encoder():
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(words):
            strings = [word.decode(errors="replace") for word in words]
            ids = []
            for batch in batched(strings, _WORDS_PER_CALL):
                ids += tokenizer.encode_batch_fast(
                    [batch], is_pretokenized=True, add_special_tokens=False
                )[0].ids
            # A word's tokens cover exactly its bytes, so cumulative byte lengths give each word's token offset.
            ids = np.array(ids, ID_TYPE)
            word_ends = np.cumsum([0, *(len(word.encode()) for word in strings)])
            token_offsets = np.searchsorted(
                np.cumsum(token_lengths[ids]), word_ends, "right"
            )
            return cut(ids, token_offsets * ID_TYPE.itemsize).to_numpy(False).tolist()

        return encode

    return TextEncoder(build_encoder)


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text offsets plus the byte offsets at which a pre-token is guaranteed to end."""
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASS_TABLE), np.uint8)
    space_starts = (
        np.flatnonzero((byte_classes[1:] == _BLANK) & (byte_classes[:-1] != _BLANK)) + 1
    )
    # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1-E3. Skipping a split is always safe.
    second_last, third_last = (
        np.frombuffer(data, np.uint8).take(space_starts - n, mode="clip")
        for n in (2, 3)
    )
    is_ambiguous = (second_last == 0xC2) | ((third_last >= 0xE1) & (third_last <= 0xE3))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (byte_classes[1:] == _PUNCTUATION) & (
        byte_classes[:-1] == _ALPHANUMERIC
    )
    is_boundary[space_starts[~is_ambiguous]] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)

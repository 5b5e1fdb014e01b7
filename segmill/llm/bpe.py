"""Byte-level BPE by dynamic programming over prefixes (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is compatible, i.e. it
re-encodes to the same two tokens. Each prefix therefore has one valid last token, which can be derived from
those of shorter prefixes. Encoding takes linear time even for huge pieces, and appending never invalidates
existing entries.
"""

import base64
import math
from array import array
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from segmill.errors import DataError, SettingsError
from segmill.llm.batches import cut, concat_binary, apply_text_kernel, make_struct_array
from segmill.llm.documents import doc_id
from segmill.llm.tokens import ID_TYPE, TextEncoder, WordEncoder

# The GPT-2 pre-tokenization pattern; each match is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Size of each PrefixTable LRU cache (automaton transitions and token pair compatibility checks).
_MAX_CACHE_ENTRIES = 1 << 17


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: token ``ranks``, the two ``parts`` of each merged token, and the inverse map ``merges``."""

    ranks: dict[bytes, int]
    parts: dict[int, tuple[int, int]]
    merges: dict[tuple[int, int], int]

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has a base64-encoded token and its rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> "Vocabulary":
        """Build a vocabulary by recovering the merges from token ranks.

        Every byte must be a token, and each longer token must be a merge of two earlier ones.
        """
        vocabulary = cls(ranks, {}, {})
        known_ranks = {token: rank for token, rank in ranks.items() if len(token) == 1}
        if len(known_ranks) < 256:
            raise SettingsError("A byte-level vocabulary needs a token for every byte.")
        for token in sorted(
            (token for token in ranks if len(token) > 1), key=ranks.get
        ):
            splits = (
                (known_ranks.get(token[:i]), known_ranks.get(token[i:]))
                for i in range(1, len(token))
            )
            pair = next(
                (
                    pair
                    for pair in splits
                    if None not in pair and vocabulary.stay_apart(*pair)
                ),
                None,
            )
            if pair is None:
                raise SettingsError(
                    f"The token {token!r} does not arise from tokens of lower rank."
                )
            known_ranks[token] = vocabulary.merges[pair] = ranks[token]
            vocabulary.parts[ranks[token]] = pair
        return vocabulary

    def stay_apart(self, left: int, right: int) -> bool:
        """Return whether the concatenated bytes of two tokens encode to the same two tokens.

        Merges are undone in reverse order. The pair is compatible if no merge across the token boundary
        would have taken priority; between merges of equal rank, the leftmost is applied first.
        """
        rank_limit = math.inf
        while self.merges.get((left, right), math.inf) >= rank_limit:
            if left in self.parts and (left > right or right not in self.parts):
                rank_limit, left = left, self.parts[left][1]
            elif right in self.parts:
                rank_limit = right + 1
                right = self.parts[right][0]
            else:
                return True
        return False


class PrefixTable:
    """Incremental BPE encoder that tracks the last token of every prefix of ``data`` across edits."""

    def __init__(self, vocabulary: Vocabulary):
        self.data = bytearray()
        self._ranks = vocabulary.ranks
        self._lengths = {rank: len(token) for token, rank in vocabulary.ranks.items()}
        self._longest = max(self._lengths.values())
        self._openings = {
            token[:end]
            for token in vocabulary.ranks
            for end in range(1, len(token) + 1)
        }
        self._step = lru_cache(_MAX_CACHE_ENTRIES)(self._match)
        self._stay_apart = lru_cache(_MAX_CACHE_ENTRIES)(vocabulary.stay_apart)
        # Indexed by prefix length: the last token, and the automaton state (longest suffix that is a token prefix).
        self._last, self._tails = [None], [b""]

    def append(self, data: bytes) -> None:
        """Append ``data``, leaving the entries of existing prefixes unchanged."""
        last_tokens = self._last
        states = self._tails
        step = self._step
        is_compatible = self._stay_apart
        state = states[-1]
        for byte in data:
            state, candidates = step(state, byte)
            for length, token in candidates:
                if (prev_token := last_tokens[-length]) is None or is_compatible(
                    prev_token, token
                ):
                    break
            last_tokens.append(token)
            states.append(state)
        self.data += data

    def truncate(self, length: int) -> None:
        """Keep only the first ``length`` bytes."""
        del self.data[length:], self._last[length + 1 :], self._tails[length + 1 :]

    def replace(self, start: int, stop: int, data: bytes) -> int:
        """Replace the bytes from ``start`` to ``stop`` with ``data`` and return the number of bytes re-encoded.

        Once the new entries match the old ones for the length of the longest token, all later entries
        match too and are reused.
        """
        suffix = self.data[stop:]
        old_tokens = self._last[stop + 1 :]
        old_states = self._tails[stop + 1 :]
        self.truncate(start)
        self.append(data)
        offset = match_length = 0
        while offset < len(suffix) and match_length < self._longest:
            self.append(suffix[offset : offset + 1])
            match_length = (
                match_length + 1 if self._last[-1] == old_tokens[offset] else 0
            )
            offset += 1
        self.data += suffix[offset:]
        self._last += old_tokens[offset:]
        self._tails += old_states[offset:]
        return len(data) + offset

    def ids(self) -> list[int]:
        """Return the token ids of the current piece by backtracking from its end."""
        ids, end = [], len(self.data)
        while end:
            ids.append(token := self._last[end])
            end -= self._lengths[token]
        return ids[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Replace the current piece and return the new token ids, reusing the entries of the common prefix."""
        prefix_length = 0
        for old, new in zip(self.data, piece, strict=False):
            if old != new:
                break
            prefix_length += 1
        self.truncate(prefix_length)
        self.append(piece[prefix_length:])
        return self.ids()

    def _match(self, state: bytes, byte: int) -> tuple[bytes, list[tuple[int, int]]]:
        """Return the next automaton state and the (length, rank) of each token ending at ``byte``, longest first."""
        state += bytes([byte])
        while state not in self._openings:
            state = state[1:]
        suffixes = (state[start:] for start in range(len(state)))
        return state, [
            (len(suffix), self._ranks[suffix])
            for suffix in suffixes
            if suffix in self._ranks
        ]


def encode_documents(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Tokenize each full text in one pass without a shuffle, returning ``doc_id``, ``n_tokens`` and ``ids``.

    With ``round_trip``, the ids are also ``decoded`` back to bytes in the same pass. Null and empty texts
    produce no tokens, and special tokens are treated as ordinary text. Rows with a null ``doc_id`` and duplicate
    rows are encoded like any other, other columns are ignored, and empty input returns no rows.
    """
    encode = TextEncoder(partial(_make_word_encoder, vocabulary))
    tokens = _build_token_table(vocabulary)

    def kernel(texts):
        ids = encode(texts).cast(pa.binary())
        return (
            make_struct_array(ids=ids, decoded=_decode(ids, tokens))
            if round_trip
            else make_struct_array(ids=ids)
        )

    encoded = apply_text_kernel(
        kernel, "ids binary, decoded binary" if round_trip else "ids binary"
    )
    return docs.select(doc_id(), encoded.alias("coded")).selectExpr(
        "doc_id", f"length(coded.ids) DIV {ID_TYPE.itemsize} AS n_tokens", "coded.*"
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from ``ids``. Null is treated as empty; unknown ids raise."""
    ids = coalesce("ids", lit(b""))
    decoded = apply_text_kernel(
        partial(_decode, tokens=_build_token_table(vocabulary)), "binary", ids
    )
    return encoded_df.select(doc_id(), decoded.alias("decoded"))


def _make_word_encoder(vocabulary: Vocabulary) -> WordEncoder:
    table = PrefixTable(vocabulary)
    # This regex engine has the same Unicode tables as tiktoken; Python's differ in what counts as a letter.
    split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str

    def encode(words):
        pieces = [
            [piece for piece, _ in split(word.decode(errors="replace"))]
            for word in words
        ]
        # Sort so that most of each piece is a prefix that is already in the table.
        distinct_pieces = sorted({piece for word in pieces for piece in word})
        ids_by_piece = {
            piece: array("I", table.encode(piece.encode())).tobytes()
            for piece in distinct_pieces
        }
        return [b"".join(map(ids_by_piece.get, word)) for word in pieces]

    return encode


def _build_token_table(vocabulary: Vocabulary) -> pa.Array:
    """Return token bytes indexed by rank, with nulls for unused ranks and a null sentinel at the end."""
    tokens_by_rank = {rank: token for token, rank in vocabulary.ranks.items()}
    return pa.array(
        map(tokens_by_rank.get, range(max(tokens_by_rank) + 2)), pa.large_binary()
    )


def _decode(ids: pa.Array, tokens: pa.Array) -> pa.Array:
    data, offsets = concat_binary(ids)
    if (offsets % ID_TYPE.itemsize).any():
        raise DataError("Token ids must take four bytes each.")
    token_bytes = tokens.take(np.minimum(np.frombuffer(data, ID_TYPE), len(tokens) - 1))
    if token_bytes.null_count:
        raise DataError("Some token ids are not in the vocabulary.")
    decoded, token_offsets = concat_binary(token_bytes)
    return cut(decoded, token_offsets[offsets // ID_TYPE.itemsize]).cast(pa.binary())

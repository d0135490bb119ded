"""Vectorised byte-pair encoding (BPE) of word batches, and decoding of token ids to text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicloom.llm.batches import slice_by_size, lengths_to_offsets, to_utf8_buffer
from topicloom.llm.pretokens import byte_level_alphabet

_NO_MERGE = np.iinfo(np.int32).max
# Sized so that the working arrays of one merge iteration fit in a core's CPU cache.
_SYMBOLS_PER_BATCH = 2**17


class MergeTable:
    """A tokenizer's BPE merges, stored as a sorted array of pair keys and their ranks."""

    def __init__(self, spec: dict) -> None:
        vocab = spec["model"]["vocab"]
        merges = spec["model"]["merges"]
        word_suffix = spec["model"]["end_of_word_suffix"] or ""
        self._inner_byte = np.array([vocab[c] for c in byte_level_alphabet()], np.int64)
        self._last_byte = np.array(
            [vocab[c + word_suffix] for c in byte_level_alphabet()], np.int64
        )
        merge_ids = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in merges
        ]
        left, right, self._merged = np.array(merge_ids, np.int64).T
        ranks = np.arange(len(merges), dtype=np.int32)
        creation_rank = np.full(max(vocab.values()) + 1, -1)
        np.maximum.at(creation_rank, self._merged, ranks)
        # Without this ordering, merging all occurrences of a pair at once could skip a lower-rank pair.
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "every merge must come after the merges that make its two parts"
            )
        keys = left << 32 | right
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(ranks[order], np.int32(_NO_MERGE))
        self._specials = pa.array(
            [token["content"] for token in spec["added_tokens"]], pa.string()
        )
        self._special_ids = pa.array(
            [[token["id"]] for token in spec["added_tokens"]], pa.list_(pa.int32())
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each non-empty pre-token as a list of token ids."""
        batches = slice_by_size(pc.binary_length(words).to_numpy(), _SYMBOLS_PER_BATCH)
        id_lists = pa.concat_arrays(
            [self._special_ids, *(self._merge(words[batch]) for batch in batches)]
        )
        word_indices = pa.array(
            np.arange(len(words), dtype=np.int32) + len(self._specials)
        )
        return id_lists.take(
            pc.coalesce(pc.index_in(words, self._specials), word_indices)
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Repeatedly merge all occurrences of each word's lowest-rank pair until none is left.

        The symbols of all unfinished words are stored in one flat array. Parallel arrays hold each
        symbol's word index, its byte offset, and the rank of the pair it forms with the next symbol.
        """
        data, offsets = to_utf8_buffer(words)
        symbols = self._inner_byte[data]
        symbols[offsets[1:] - 1] = self._last_byte[data[offsets[1:] - 1]]
        word_ids = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(offsets))
        positions = np.arange(len(data), dtype=np.int32)
        ranks = self._pair_ranks(symbols, word_ids, positions)
        token_ids = np.full(len(data), -1, np.int32)
        while len(symbols):
            starts = np.flatnonzero(np.diff(word_ids, prepend=-1))
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(word_ids))
            )
            is_active = min_ranks != _NO_MERGE
            token_ids[positions[~is_active]] = symbols[~is_active]
            merge_indices = _drop_overlapping_pairs(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_indices] = self._merged[ranks[merge_indices]]
            is_active[merge_indices + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            positions = positions[active]
            ranks = ranks[active]
            new_indices = np.searchsorted(active, merge_indices)
            stale_indices = np.concatenate(
                [new_indices, new_indices[new_indices > 0] - 1]
            )
            ranks[stale_indices] = self._pair_ranks(symbols, word_ids, stale_indices)
        is_token = token_ids >= 0
        return pa.ListArray.from_arrays(
            lengths_to_offsets(is_token)[offsets], token_ids[is_token]
        )

    def _pair_ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, indices: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each index, using binary search."""
        next_indices = np.minimum(indices + 1, len(symbols) - 1)
        keys = symbols[indices] << 32 | symbols[next_indices]
        slots = np.searchsorted(self._keys, keys)
        can_merge = (
            (self._keys[slots] == keys)
            & (word_ids[indices] == word_ids[next_indices])
            & (indices < next_indices)
        )
        return np.where(can_merge, self._ranks[slots], _NO_MERGE)


def _drop_overlapping_pairs(indices: np.ndarray) -> np.ndarray:
    """Keep every other index in each consecutive run (as in "aaaa"), starting with the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(indices, prepend=-2) > 1, indices, 0)
    )
    return indices[(indices - run_start) % 2 == 0]


class TokenDecoder:
    """Decodes token ids to text. If the spec has no decoder, raw tokens are joined with spaces."""

    def __init__(self, spec: dict) -> None:
        decoder_type = (spec["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"the decoder {decoder_type} is not supported")
        char_to_byte = {char: byte for byte, char in enumerate(byte_level_alphabet())}
        vocab = spec["model"]["vocab"] | {
            t["content"]: t["id"] for t in spec["added_tokens"]
        }
        self._gap = b"" if decoder_type else b" "
        # The extra last entry is the placeholder for unknown ids.
        token_bytes = [b""] * (max(vocab.values()) + 2)
        for token, token_id in vocab.items():
            content = (
                bytes(map(char_to_byte.get, token)) if decoder_type else token.encode()
            )
            token_bytes[token_id] = self._gap + content
        self._spelt = pa.array(token_bytes, pa.binary())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id list, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        unknown_id = len(self._spelt) - 1
        token_bytes = self._spelt.take(
            np.where(flat_ids < 0, unknown_id, np.minimum(flat_ids, unknown_id))
        )
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, token_bytes), b""
        ).to_pylist()
        texts = [
            content[len(self._gap) :].decode(errors="replace") for content in joined
        ]
        return pa.array(texts, pa.string())

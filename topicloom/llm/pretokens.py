"""Split text into pre-tokens, the spans that a BPE tokenizer encodes independently.

A small set of pre-tokens makes up most of a corpus, so the token operators deduplicate them first.
"""

import codecs
import json
import os
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from topicloom.llm.batches import DictionaryEncodedTexts, split_texts_at, to_utf8_buffer

# The two supported (normalizer, pre-tokenizer) configurations. The first preserves a word's case
# and leading space; the second lowercases and drops whitespace.
_SPACE_PRESERVING_CONFIG = (
    None,
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
)
_LOWERCASE_WORD_CONFIG = (
    {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ],
    },
)
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)

# In both configurations, a pre-token ends when whitespace or punctuation follows a Latin letter, or
# whitespace follows punctuation. A chunk that is just one word of these letters is one pre-token.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_WHITESPACE = " \t\r\n"
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD_PATTERN = f"^ ?[{_LETTERS}]+$"

# Limits of the per-task token id cache: number of entries and pre-token length in bytes.
_MAX_CACHE_ENTRIES = 2**19
_MAX_CACHED_LENGTH = 12
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_spec(path: str) -> dict:
    """Parse a byte-level BPE tokenizer file, raising ``ValueError`` for unsupported tokenizers."""
    spec = json.loads(
        Tokenizer.from_file(path).to_str(),
        # Ignore trim_offsets, since offsets do not affect token ids.
        object_hook=lambda fields: {
            k: v for k, v in fields.items() if k != "trim_offsets"
        },
    )
    model = spec["model"]
    preprocessing = (spec["normalizer"], spec["pre_tokenizer"])
    if (
        model["type"] != "BPE"
        or any(model.get(option) for option in _UNSUPPORTED_OPTIONS)
        or preprocessing not in (_SPACE_PRESERVING_CONFIG, _LOWERCASE_WORD_CONFIG)
        or not all(map(_is_supported_added_token, spec["added_tokens"]))
    ):
        raise ValueError(f"{path} is not a supported kind of byte-level BPE tokenizer")
    return spec


def _is_supported_added_token(token: dict) -> bool:
    """Check that an added token matches literally, is never split and is not a regular pre-token."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    is_tag = re.fullmatch(r"<[|/]?[A-Za-z][\w|]*>", token["content"], re.ASCII)
    return bool(is_tag) and not any(token[option] for option in options)


class Pretokenizer:
    """Splits texts exactly as the given tokenizer does. Each special token is one pre-token.

    Texts are first split into chunks at guaranteed pre-token boundaries. The chunks are then
    deduplicated, and only those that are not plain words go through the library's pre-tokenizer.
    """

    def __init__(self, path: str) -> None:
        spec = read_tokenizer_spec(path)
        tokenizer = Tokenizer.from_file(path)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        special_pattern = "|".join(
            re.escape(token["content"]) for token in spec["added_tokens"]
        )
        self._special = re.compile(f"({special_pattern or '(?!)'})")

    def split(self, texts: pa.Array) -> DictionaryEncodedTexts:
        """Split non-null texts into normalised, dictionary-encoded pre-tokens."""
        data, offsets = to_utf8_buffer(texts)
        chunks = split_texts_at(data, offsets, _find_safe_split_points(data))
        pre_tokens = self._split_chunks(chunks.distinct)
        encoded = pre_tokens.values.dictionary_encode()
        text_indices = chunks.expand(
            pa.ListArray.from_arrays(pre_tokens.offsets, encoded.indices)
        )
        return DictionaryEncodedTexts(
            encoded.dictionary,
            text_indices.values.to_numpy(),
            text_indices.offsets.to_numpy(),
        )

    def _split_chunks(self, chunks: pa.Array) -> pa.Array:
        is_word = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        words = chunks.filter(is_word)
        if self._normalizer is not None:
            words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
        words = pa.ListArray.from_arrays(np.arange(len(words) + 1), words)
        non_words = [
            self._split_chunk(chunk) for chunk in chunks.filter(~is_word).to_pylist()
        ]
        indices = (
            np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
        )
        return pa.concat_arrays([words, pa.array(non_words, words.type)]).take(indices)

    def _split_chunk(self, chunk: str) -> list[str]:
        pre_tokens = []
        for index, part in enumerate(self._special.split(chunk)):
            if index % 2:
                pre_tokens.append(part)
                continue
            if self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            pre_tokens += [
                part[start:end]
                for _, (start, end) in self._splitter.pre_tokenize_str(part)
            ]
        return pre_tokens


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Find offsets of whitespace or punctuation after a letter, and whitespace after punctuation."""

    def byte_mask(chars: str) -> np.ndarray:
        return np.isin(np.arange(256), [char.encode()[-1] for char in chars])

    candidates = np.flatnonzero(byte_mask(_WHITESPACE + _PUNCTUATION)[data[2:]]) + 2
    prev_bytes = data[candidates - 1]
    # The accented letters are two bytes in UTF-8, always with the lead byte 0xC3.
    after_letter = byte_mask(_LETTERS)[prev_bytes] & (
        (prev_bytes < 0x80) | (data[candidates - 2] == 0xC3)
    )
    return candidates[
        after_letter
        | byte_mask(_PUNCTUATION)[prev_bytes] & byte_mask(_WHITESPACE)[data[candidates]]
    ]


def byte_level_alphabet() -> str:
    """Return each byte's vocabulary character: itself if printable, else one from U+0100 up."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return "".join(
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    )


class LibraryEncoder:
    """Encodes already split pre-tokens with the BPE model from the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._specials = {
            token.content.encode(): [token_id]
            for token_id, token in added_tokens.items()
        }
        self._model = tokenizer.model
        self._known = pa.record_batch(
            [[], []], pa.schema({"pre_token": pa.string(), "ids": _TOKEN_IDS_TYPE})
        )
        self.largest_id = max(tokenizer.get_vocab().values())

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the BPE tokens in each pre-token."""
        return pa.array(map(len, self._pieces(pre_tokens)), pa.int32())

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode deduplicated pre-tokens as lists of token ids, caching the short pre-tokens."""
        cache = self._known
        indices = (
            pc.index_in(pre_tokens, cache["pre_token"]).fill_null(-1).to_numpy().copy()
        )
        cache_misses = pre_tokens.filter(indices < 0)
        new_entries = pa.record_batch(
            [cache_misses, pa.array(self._pieces(cache_misses), _TOKEN_IDS_TYPE)],
            cache.schema,
        )
        indices[indices < 0] = len(cache) + np.arange(len(new_entries))
        cacheable = new_entries.filter(
            pc.binary_length(cache_misses).to_numpy() <= _MAX_CACHED_LENGTH
        )
        self._known = pa.concat_batches(
            [cache, cacheable[: _MAX_CACHE_ENTRIES - len(cache)]]
        )
        return pa.concat_arrays([cache["ids"], new_entries["ids"]]).take(indices)

    def _pieces(self, pre_tokens: pa.Array) -> Iterator[list[int]]:
        alphabet = byte_level_alphabet()
        tokenize = self._model.tokenize
        for content in pre_tokens.cast(pa.binary()).to_numpy(zero_copy_only=False):
            byte_level_text, _ = codecs.charmap_decode(content, "strict", alphabet)
            yield self._specials.get(content) or [
                token.id for token in tokenize(byte_level_text)
            ]

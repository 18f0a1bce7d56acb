"""Task-local encoding and decoding of short texts with a byte-level BPE vocabulary."""

import json
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyshelf.llm.batches import (
    build_binary_array,
    lengths_to_offsets,
    ranges,
    get_binary_buffers,
    slice_texts,
)

# Maximum number of surrounding bytes that can affect a pre-tokenizer split.
_SPLIT_CONTEXT = 16
_BYTES_PER_CALL = 1 << 14
# Vocabulary files store these bytes as is and map all other bytes to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# The last one or two UTF-8 bytes of each whitespace character, as an integer. The highest such character is U+3000.
_WHITESPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x3001)
    if chr(code).isspace()
]
_IS_SPACE = np.isin(np.arange(1 << 16), _WHITESPACE_SUFFIXES)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_BOUNDARY_CHARS = " \n.,"


@dataclass(repr=False)
class LazyTokenizer:
    """A tokenizer stored as JSON and built on first use, since the built object takes many times more memory."""

    definition: str

    @cached_property
    def built(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)


def load_vocabulary(definition: dict) -> tuple[LazyTokenizer, pa.Array, int]:
    """Build the `ByteCodec` constructor arguments from a parsed `tokenizers` JSON file."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        (model["type"], pre_tokenizer.get("type"), pre_tokenizer.get("use_regex", True))
        != ("BPE", "ByteLevel", True)
        or definition.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(
            model.get(key) for key in ("dropout", "ignore_merges", "end_of_word_suffix")
        )
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(
            char in token["content"]
            for token in added_tokens
            for char in _BOUNDARY_CHARS
        )
    ):
        raise ValueError(
            "only byte-level BPE that keeps every byte of a text can be cut and joined"
        )
    non_printable_bytes = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {
        0x100 + index: byte for index, byte in enumerate(non_printable_bytes)
    }
    id_to_bytes = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token, token_id in model["vocab"].items()
    }
    id_to_bytes |= {token["id"]: token["content"].encode() for token in added_tokens}
    # Append an empty sentinel entry that all out-of-vocabulary IDs map to.
    token_bytes = pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)],
        pa.binary(),
    )
    tokenizer = LazyTokenizer(
        json.dumps({**definition, "truncation": None, "padding": None})
    )
    return (
        tokenizer,
        token_bytes,
        _SPLIT_CONTEXT
        + max((len(id_to_bytes[token["id"]]) for token in added_tokens), default=0),
    )


class ByteCodec:
    """A byte-level BPE encoder and decoder.

    `spellings` maps each token ID to its bytes. Splitting a text only affects pre-tokenization within `context`
    bytes of the split point.
    """

    def __init__(self, tokenizer: LazyTokenizer, spellings: pa.Array, context: int):
        self.tokenizer = tokenizer.built
        self.spellings = spellings
        self.context = context
        data, offsets = get_binary_buffers(spellings)
        self.lengths = np.diff(offsets)
        self.continues_character = np.append(data, np.uint8(0))[offsets[:-1]] >> 6 == 2

    def encode_again(self, ids: np.ndarray) -> np.ndarray:
        """Decode and re-encode token IDs, which must start and end on UTF-8 character boundaries."""
        return self._encode(
            [get_binary_buffers(self.spellings.take(ids))[0].tobytes().decode()]
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text. Words are deduplicated so that each distinct word is encoded only once."""
        data, text_offsets = get_binary_buffers(texts)
        split_offsets = _find_safe_splits(data, text_offsets)
        words = build_binary_array(data, split_offsets).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string())
        word_indices = words.indices.to_numpy()

        encoded_slices = [
            self._encode(distinct_words[row_slice].to_pylist())
            for row_slice in slice_texts(distinct_words, _BYTES_PER_CALL)
        ]
        ids = np.concatenate([np.zeros(0, np.int32), *encoded_slices])
        token_offsets = np.searchsorted(
            lengths_to_offsets(self.lengths[ids]), get_binary_buffers(distinct_words)[1]
        )
        token_counts = np.diff(token_offsets)[word_indices]
        offsets = lengths_to_offsets(token_counts)[
            np.searchsorted(split_offsets, text_offsets)
        ]
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32),
            ids[ranges(token_offsets[word_indices], token_counts)],
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self.lengths)), ids, len(self.lengths) - 1
        )
        data, byte_offsets = get_binary_buffers(self.spellings.take(ids))
        text_bytes = build_binary_array(
            data,
            byte_offsets[
                lengths_to_offsets(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy()
                )
            ],
        )
        texts = [value.decode(errors="replace") for value in text_bytes.to_pylist()]
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _encode(self, texts: list[str]) -> np.ndarray:
        """Encode each text independently and return the concatenated token IDs."""
        (encoding,) = self.tokenizer.encode_batch_fast(
            [texts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)


def _find_safe_splits(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and byte offsets where the pre-tokenizer splits regardless of the wider context.

    It is safe to split before a space or newline that starts a whitespace run, after such a newline if a
    letter follows, and between a letter and a period or comma.
    """
    is_split = np.zeros(len(data) + 1, bool)
    is_split[text_offsets] = True
    space_offsets = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev_byte, second_prev_byte = (
        data.take(space_offsets - lag, mode="clip").astype(np.int32) for lag in (1, 2)
    )
    space_offsets = space_offsets[
        ~_IS_SPACE[
            np.where(prev_byte < 0x80, prev_byte, second_prev_byte << 8 | prev_byte)
        ]
    ]
    is_split[space_offsets] = True
    line_starts = space_offsets[data[space_offsets] == ord("\n")] + 1
    is_split[line_starts[_IS_LETTER[data.take(line_starts, mode="clip")]]] = True
    punctuation_offsets = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_split[punctuation_offsets[_IS_LETTER[data[punctuation_offsets - 1]]]] = True
    return np.flatnonzero(is_split)

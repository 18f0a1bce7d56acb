"""Parse a message into its unquoted text and a hash of every paragraph and sentence at each quote level."""

import re
import struct
from collections import Counter
from collections.abc import Iterator
from itertools import count, groupby, takewhile

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from tallyshelf.llm.batches import slice_texts

_PASSAGE_SCHEMA = (
    "struct<level: int, passage: long, letters: int, paragraph: int, whole: boolean>"
)
_PARSED_SCHEMA = f"struct<text: string, passages: array<{_PASSAGE_SCHEMA}>>"

# Sentinel `paragraph` value for a key that pairs a sentence with a sentence it quotes.
NESTED_PARAGRAPH = -1

# Consecutive lines with the same quote prefix.
_QUOTE_BLOCK_PATTERN = re.compile(r"((?:[ \t]*+>)*+)(.*+\n(?:\1(?![ \t]*+>).*+\n)*+)")
# Matches the verb in attribution lines such as "On Monday, Ada wrote:".
_ATTRIBUTION_PATTERN = re.compile(
    r"(?:wrote|writes|schrieb|a écrit|escribió)[^:]{0,80}:\s*+\Z", re.IGNORECASE
)
_BLANK_LINE_PATTERN = re.compile(rb"\n[ \t]*+\n")
_SENTENCE_END_PATTERN = re.compile(rb"[.!?]\s")
# Non-alphanumeric characters. ASCII ones are removed with `bytes.translate`, which is much faster than a regex.
_NON_ASCII_PUNCTUATION_PATTERN = re.compile(r"[^\x00-\x7f\w]")
_ASCII_NON_ALNUM = bytes(code for code in range(128) if not chr(code).isalnum())


def parse_quotes(text: Column) -> Column:
    """Return a message's unquoted `text` and its `passages` as `(level, passage, letters, paragraph, whole)`.

    `passage` is a hash of the lowercased letters and digits, and `letters` is their byte count, including repeats.
    A multi-sentence paragraph is emitted both `whole` and per sentence, under the same 1-based `paragraph` number;
    standalone sentences use 0. `NESTED_PARAGRAPH` passages have zero `letters`. All quote levels are included,
    starting at level 0. The text must not be null.
    """

    @arrow_udf(_PARSED_SCHEMA)
    def parse_messages(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_parse_texts(texts[rows].to_pylist()) for rows in slice_texts(texts)]
        )

    return parse_messages(text.cast("binary"))


def split_quote_blocks(text: str) -> list[tuple[int, str]]:
    """Split text into `(level, lines)` blocks, stripping quote prefixes and attribution lines before deeper quotes."""
    runs = _QUOTE_BLOCK_PATTERN.findall(text.replace("\r\n", "\n") + "\n")
    blocks = [
        (
            level,
            "".join(lines.replace("\n" + prefix, "\n") for prefix, lines in level_runs),
        )
        for level, level_runs in groupby(runs, lambda run: run[0].count(">"))
    ]
    cleaned_blocks, next_level = [], 0
    for level, lines in reversed(blocks):
        cleaned_blocks.append(
            (level, _strip_attribution(lines) if next_level > level else lines)
        )
        if not lines.isspace():
            next_level = level
    return cleaned_blocks[::-1]


def _strip_attribution(lines: str) -> str:
    last_line_start = lines.rstrip().rfind("\n") + 1
    return (
        lines[:last_line_start] + lines[last_line_start:].partition("\n")[2]
        if _ATTRIBUTION_PATTERN.search(lines, last_line_start)
        else lines
    )


def _iter_normalised_passages(lines: str) -> Iterator[tuple[bytes, int, bool]]:
    for paragraph_id, paragraph in enumerate(
        _BLANK_LINE_PATTERN.split(
            _NON_ASCII_PUNCTUATION_PATTERN.sub("", lines.lower()).encode()
        ),
        1,
    ):
        sentences = [
            normalised
            for part in _SENTENCE_END_PATTERN.split(paragraph)
            if (normalised := part.translate(None, _ASCII_NON_ALNUM))
        ]
        if len(sentences) > 1:
            yield from ((sentence, paragraph_id, False) for sentence in sentences)
            yield b"".join(sentences), paragraph_id, True
        elif sentences:
            yield sentences[0], 0, False


def _hash(data: bytes) -> int:
    return xxhash.xxh3_64_intdigest(data) - 2**63


def _iter_nested_passage_keys(
    sentence_hashes: dict[int, list[int]],
) -> Iterator[tuple[int, int]]:
    """Yield keys that pair each level with the text it quotes and still match if either side is trimmed.

    Each sentence is paired with the first sentence of the next level, and the hash chain of the levels' first
    sentences is paired with each sentence below it. Only chains starting at level 0 or 1 extend beyond one level,
    which keeps the number of keys linear in the text length.
    """
    for level, (chain_hash, *other_hashes) in sentence_hashes.items():
        yield from (
            (level, _hash_pair(sentence, quoted))
            for quoted in sentence_hashes.get(level + 1, ())[:1]
            for sentence in other_hashes
        )
        for nested_level in takewhile(
            sentence_hashes.get, count(level + 1) if level <= 1 else [level + 1]
        ):
            yield from (
                (level, _hash_pair(chain_hash, quoted))
                for quoted in sentence_hashes[nested_level]
            )
            chain_hash = _hash_pair(chain_hash, sentence_hashes[nested_level][0])


def _hash_pair(first: int, second: int) -> int:
    return _hash(struct.pack("<qq", first, second))


def _parse_texts(texts: list[bytes]) -> pa.StructArray:
    unquoted_texts, passages, offsets = [], [], [0]
    for text in texts:
        blocks_by_level = {}
        for level, lines in split_quote_blocks(text.decode(errors="replace")):
            blocks_by_level.setdefault(level, []).append(lines)
        unquoted_texts.append("".join(blocks_by_level.get(0, ())).strip(" \t\n"))
        sentence_hashes = {}
        for level, blocks in blocks_by_level.items():
            for (letters, paragraph, is_whole), occurrences in Counter(
                _iter_normalised_passages("\n".join(blocks))
            ).items():
                passages.append(
                    (
                        level,
                        digest := _hash(letters),
                        occurrences * len(letters),
                        paragraph,
                        is_whole,
                    )
                )
                if not is_whole:
                    sentence_hashes.setdefault(level, []).append(digest)
        passages += [
            (level, digest, 0, NESTED_PARAGRAPH, False)
            for level, digest in _iter_nested_passage_keys(sentence_hashes)
        ]
        offsets.append(len(passages))
    levels, hashes, letters, paragraphs, is_whole = (
        np.array(passages, np.int64).reshape(-1, 5).T
    )
    passage_structs = pa.StructArray.from_arrays(
        [
            levels.astype(np.int32),
            hashes,
            letters.astype(np.int32),
            paragraphs.astype(np.int32),
            is_whole.astype(bool),
        ],
        ["level", "passage", "letters", "paragraph", "whole"],
    )
    passage_lists = pa.ListArray.from_arrays(
        np.array(offsets, np.int32), passage_structs
    )
    return pa.StructArray.from_arrays(
        [pa.array(unquoted_texts, pa.string()), passage_lists], ["text", "passages"]
    )

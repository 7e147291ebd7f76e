"""BPE encoding and decoding as column expressions, matching the output of the ``tokenizers`` library.

Each task deduplicates the words in a slice of texts, encodes them by speculation and verification
(:mod:`calibrant.llm.merges`), and gathers the token ids for each text. No shuffle is required.
"""

from __future__ import annotations

import json
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce
from tokenizers import Regex, normalizers, pre_tokenizers

from calibrant.functions.numeric import ColumnOrName
from calibrant.llm.batches import (
    MEGABYTE,
    TokenizedTexts,
    flatten_strings,
    list_array,
    flatten_lists,
    map_texts,
    lengths_to_offsets,
    iter_slices,
)
from calibrant.llm.merges import MergeTable

SLICE_BYTES = 6 * MEGABYTE
DISTINCT_WORD_BYTES = MEGABYTE // 4

_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_BEYOND_PRINTABLE_LATIN_1 = r"[^\x21-\x7E\xA1-\xFF]"


class WordBpe:
    """A byte-level BPE tokenizer with an end-of-word suffix that lowercases text and drops whitespace.

    The ``tokenizers`` file is read once, on the driver. Every method returns one value per row and depends only on
    its argument, so duplicate rows get equal values, an empty table stays empty and other columns are ignored.
    Texts are encoded in full, without truncation or padding. Null is treated as empty text and produces no ids.
    """

    def __init__(self, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        self._pattern = _extract_word_pattern(config)
        model = config["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special_ids).items()
        }
        self._spellings = pa.array(
            [id_to_token[token_id] for token_id in range(len(id_to_token))]
        )
        self._inner_ids = np.array(
            [vocab[char] for char in _byte_level_alphabet()], np.int32
        )
        self._final_ids = np.array(
            [vocab[char + suffix] for char in _byte_level_alphabet()], np.int32
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right])
            for left, right in model["merges"]
        ]
        self.merges = MergeTable(np.array(rules).reshape(-1, 3), len(id_to_token))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text as token ids. Special tokens in the text are recognized, but none are added."""
        return map_texts(text, self.encode_texts, "array<int>", SLICE_BYTES)

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode ids to space-separated tokens, including special tokens, since the file defines no decoder.

        Null and unknown ids are skipped, and a null list decodes to an empty string.
        """
        valid_ids = F.filter(
            ids, lambda token_id: token_id.between(0, len(self._spellings) - 1)
        )
        return arrow_udf(self.decode_ids, "string")(
            coalesce(valid_ids, array()).cast("array<int>")
        )

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return the struct ``(ids, decoded)``, combining :meth:`encode` and :meth:`decode` in a single UDF."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self.encode_texts(texts)
            return pa.StructArray.from_arrays(
                [ids, self.decode_ids(ids)], ["ids", "decoded"]
            )

        return map_texts(
            text, encode_and_decode, "ids array<int>, decoded string", SLICE_BYTES
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode one Arrow slice of texts. See :meth:`encode`."""
        chunks = TokenizedTexts.of(texts)
        parts = [
            self._encode_chunks(part)
            for part in iter_slices(chunks.distinct, DISTINCT_WORD_BYTES)
        ]
        return _gather_lists(
            pa.concat_arrays(parts or [pa.array([], pa.list_(pa.int32()))]),
            chunks.codes,
            chunks.offsets,
        )

    def decode_ids(self, ids: pa.Array) -> pa.Array:
        """Decode one Arrow batch of token id lists. See :meth:`decode`."""
        flat_ids, offsets = flatten_lists(ids)
        return pc.binary_join(list_array(self._spellings.take(flat_ids), offsets), " ")

    def byte_tokens(self, words: pa.Array) -> pa.ListArray:
        """Return each word's unmerged tokens: one id per byte, with the end-of-word suffix on the last."""
        data, offsets = flatten_strings(words)
        symbols = self._inner_ids[data]
        symbols[offsets[1:] - 1] = self._final_ids[data[offsets[1:] - 1]]
        return list_array(symbols, offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode whitespace-delimited chunks independently. No tokenizer step crosses whitespace."""
        word_lists = pa.array(self._split(chunks), pa.list_(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        encodings = self.merges.encode(self.byte_tokens(words.dictionary))

        special_ids = pa.array(
            [[token_id] for token_id in self._special_ids.values()], encodings.type
        )
        special_idx = (
            pc.index_in(words.dictionary, pa.array(self._special_ids, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        row_idx = np.where(
            special_idx < 0, len(special_ids) + np.arange(len(encodings)), special_idx
        )
        offsets = lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        return _gather_lists(
            pa.concat_arrays([special_ids, encodings]),
            row_idx[words.indices.to_numpy()],
            offsets,
        )

    def _split(self, chunks: pa.Array) -> list[list[str]]:
        """Split each chunk into special tokens and normalized words.

        Unicode tables differ between libraries, so text outside Latin-1 falls back to ``tokenizers``.
        """
        special_pattern = (
            "|".join(map(re.escape, sorted(self._special_ids, key=len, reverse=True)))
            or r"[^\s\S]"
        )
        find_words = regex.compile(self._pattern).findall
        split_on_specials = re.compile(f"({special_pattern})").split
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(Regex(self._pattern), "removed", invert=True)

        def split_fallback(chunk: str) -> list[str]:
            words = []
            for part in split_on_specials(chunk):
                if part in self._special_ids:
                    words.append(part)
                else:
                    words += [
                        word
                        for word, _ in splitter.pre_tokenize_str(
                            normalizer.normalize_str(part)
                        )
                    ]
            return words

        fallback_mask = pc.match_substring_regex(
            chunks, f"{_BEYOND_PRINTABLE_LATIN_1}|{special_pattern}"
        )
        pairs = zip(
            chunks.to_numpy(zero_copy_only=False),
            fallback_mask.to_numpy(zero_copy_only=False).tolist(),
        )
        return [
            split_fallback(chunk) if use_fallback else find_words(chunk.lower())
            for chunk, use_fallback in pairs
        ]


def _extract_word_pattern(config: dict) -> str:
    """Validate that the tokenizer config is supported and return its word regex."""
    model = config["model"]
    steps = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    is_supported = (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and config["decoder"] is None
    )
    if not is_supported:
        raise ValueError(
            "Expected a lower-casing byte-level BPE with word ends and without a decoder."
        )
    return steps[0]["pattern"]["Regex"]


def _byte_level_alphabet() -> list[str]:
    """Return each byte's vocabulary character: itself if printable and not a space, else one from U+0100 onward."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _gather_lists(
    lists: pa.ListArray, indices: np.ndarray, segment_offsets: np.ndarray
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them within each segment."""
    values, offsets = flatten_lists(lists.take(indices))
    return list_array(values, offsets[segment_offsets])

"""Byte-pair encoding and decoding of documents, with the merges compiled into a ``TokenAutomaton``.

Token ids are stored as packed little-endian unsigned 32-bit integers, the format that training jobs
memory-map: ``numpy.frombuffer(token_ids, "<u4")``. Nothing in this module triggers a shuffle.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import DataFrame

from kerbside.llm.batches import (
    flatten_bytes,
    to_list_array,
    chunked_udf,
    broadcast_model,
    with_struct_fields,
)
from kerbside.llm.token_automaton import TokenAutomaton

_ID_BYTES = 4
_CACHED_WORDS = 1 << 18
_CACHE_LIFE_BYTES = 64 << 20

# Byte-level vocabularies map printable bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
_BYTE_TO_CHAR = [
    chr(byte if byte in _PRINTABLE else 256 + _UNPRINTABLE.index(byte))
    for byte in range(256)
]
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}

# Settings of tokenizers that lowercase text, split it into words and drop whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOWER_CASE_WORDS = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {"Regex": _WORD_PATTERN},
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Latin, Cyrillic, punctuation, kana, Han and Hangul with the same category and case mapping in all Unicode versions.
STABLE_CHARACTERS = "\0-ɏЀ-џ‐-‧€ぁ-ゔァ-ヺ一-龥가-힣"
_UNSTABLE_CHARACTER = re.compile(f"[^{STABLE_CHARACTERS}]")


class Tokenizer:
    """A byte-level BPE tokenizer compiled from a Hugging Face ``tokenizers`` JSON config.

    Texts are neither truncated nor padded. Special tokens are recognised in the input but never added.
    Settings that would produce different ids from the library's are rejected.
    """

    def __init__(self, settings: dict):
        model = settings["model"]
        added_tokens = settings["added_tokens"]
        _check_supported(settings)
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.automaton = TokenAutomaton(
            [vocab[char] for char in _BYTE_TO_CHAR],
            [vocab[char + word_suffix] for char in _BYTE_TO_CHAR],
            [
                (vocab[left], vocab[right], vocab[left + right])
                for left, right in merge_pairs
            ],
        )
        self.special = {token["content"]: token["id"] for token in added_tokens}
        id_to_token = {
            token_id: token
            for token, token_id in [*vocab.items(), *self.special.items()]
        }
        self.labels = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]
        self.decodes_bytes = settings["decoder"] is not None
        self.splitting = {step: settings[step] for step in _LOWER_CASE_WORDS}

    @classmethod
    def load(cls, filename: str, directory: str | None = None) -> Tokenizer:
        """Load a config file from ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs access to it."""
        return cls(
            json.loads(
                Path(directory or os.environ["TOKENIZER_DIR"], filename).read_bytes()
            )
        )


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize the full ``text`` column, adding ``token_ids`` and the token count ``n_tokens``.

    Null or empty text produces no tokens. All rows are preserved, including duplicates. Existing output
    columns are overwritten, and empty input returns an empty DataFrame.
    """
    return _apply_codec(
        docs, tokenizer, _Codec.encode, "text", "n_tokens bigint, token_ids binary"
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. Null is treated as empty, and unknown ids are skipped.

    Tokens are joined with spaces if the tokenizer has no decoder; otherwise the original bytes are restored.
    """
    return _apply_codec(df, tokenizer, _Codec.decode, "token_ids", "decoded string")


def round_trip(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Run ``encode`` and ``decode`` in one UDF, without passing the ids to Spark and back in between."""
    return _apply_codec(
        docs,
        tokenizer,
        _Codec.round_trip,
        "text",
        "n_tokens bigint, token_ids binary, decoded string",
    )


def _apply_codec(
    df: DataFrame, tokenizer: Tokenizer, method: Callable, column: str, schema: str
) -> DataFrame:
    load_tokenizer = broadcast_model(df.sparkSession, tokenizer)
    return with_struct_fields(
        df, chunked_udf(method, schema, lambda: _Codec(load_tokenizer()))(column)
    )


class _Codec:
    """Per-task encoder and decoder with an LRU cache of token ids by word."""

    def __init__(self, tokenizer: Tokenizer):
        def encode_word(word: str | bytes) -> bytes:
            token_ids = tokenizer.automaton.encode(
                word if isinstance(word, bytes) else word.encode()
            )
            return struct.pack(f"<{len(token_ids)}I", *token_ids)

        self._ids_of = lru_cache(_CACHED_WORDS)(encode_word)
        self._bytes_seen = 0
        self._special = {
            token: struct.pack("<I", token_id)
            for token, token_id in tokenizer.special.items()
        }
        special_pattern = "|".join(
            map(re.escape, sorted(self._special, key=len, reverse=True))
        )
        self._around_special = re.compile(f"({special_pattern or '(?!)'})").split
        self._word = (
            regex.compile(_WORD_PATTERN)
            if tokenizer.splitting == _LOWER_CASE_WORDS
            else None
        )
        empty_model = {"model": {"type": "BPE", "vocab": {}, "merges": []}}
        self._splitter = tokenizers.Tokenizer.from_str(
            json.dumps(tokenizer.splitting | empty_model)
        )

        self._decodes_bytes = tokenizer.decodes_bytes
        to_bytes = _token_to_bytes if tokenizer.decodes_bytes else str.encode
        self._labels = pa.array(
            [label and to_bytes(label) for label in [*tokenizer.labels, None]],
            pa.binary(),
        )

    def encode(self, texts: pa.Array) -> dict:
        # Words can be long, so an entry limit alone would not bound the cache's memory use.
        self._bytes_seen += texts.nbytes
        if self._bytes_seen > _CACHE_LIFE_BYTES:
            self._ids_of.cache_clear()
            self._bytes_seen = 0
        token_ids = [
            b"".join(map(self._encode_part, self._around_special(text or "")))
            for text in texts.to_pylist()
        ]
        return {
            "n_tokens": [len(packed) // _ID_BYTES for packed in token_ids],
            "token_ids": pa.array(token_ids, pa.binary()),
        }

    def decode(self, token_ids: pa.Array) -> dict:
        data, offsets = flatten_bytes(token_ids)
        labels = self._labels.take(data.view("<u4").clip(max=len(self._labels) - 1))
        offsets = offsets // _ID_BYTES
        if labels.null_count:
            offsets = (
                pc.indices_nonzero(labels.is_valid()).to_numpy().searchsorted(offsets)
            )
            labels = labels.drop_null()
        if self._decodes_bytes:
            joined = pc.binary_join(to_list_array(offsets, labels), b"")
            return {
                "decoded": [
                    text.decode(errors="replace") for text in joined.to_pylist()
                ]
            }
        return {"decoded": pc.binary_join(to_list_array(offsets, labels), b" ")}

    def round_trip(self, texts: pa.Array) -> dict:
        encoded = self.encode(texts)
        return encoded | self.decode(encoded["token_ids"])

    def _encode_part(self, part: str) -> bytes:
        return self._special.get(part) or b"".join(map(self._ids_of, self._words(part)))

    def _words(self, text: str) -> Iterable[str | bytes]:
        """Pre-tokenize ``text``, falling back to the slower library rules where Python might split it differently."""
        if self._word and not _UNSTABLE_CHARACTER.search(text):
            return self._word.findall(text.lower())
        if self._splitter.normalizer is not None:
            text = self._splitter.normalizer.normalize_str(text)
        return (
            _token_to_bytes(word)
            for word, _ in self._splitter.pre_tokenizer.pre_tokenize_str(text)
        )


def _token_to_bytes(names: str) -> bytes:
    """Convert a byte-level token to raw bytes, falling back to UTF-8 for other text such as special tokens."""
    try:
        return bytes(map(_CODE_POINT_TO_BYTE.__getitem__, map(ord, names)))
    except KeyError:
        return names.encode()


def _check_supported(settings: dict) -> None:
    model = settings["model"]
    pre_tokenizer = settings["pre_tokenizer"] or {}
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for token in settings["added_tokens"]:
        unsupported += [
            name
            for name in ("single_word", "lstrip", "rstrip", "normalized")
            if token[name]
        ]
    if unsupported:
        raise ValueError(
            f"Tokenizer options are not supported: {', '.join(sorted(set(unsupported)))}."
        )
    byte_level_steps = [
        pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1],
        settings["decoder"] or {"type": "ByteLevel"},
    ]
    if model["type"] != "BPE" or any(
        step.get("type") != "ByteLevel" for step in byte_level_steps
    ):
        raise ValueError("Only byte-level BPE vocabularies are supported.")

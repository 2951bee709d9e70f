"""Encode text with a ``tokenizers`` or ``sentencepiece`` vocabulary, matching the library's output exactly.

Most words in a corpus are repeats. Texts are therefore split at boundaries the tokenizer never merges across,
and each distinct fragment is encoded once. Tokenizers without known safe boundaries encode whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from aerolag.llm.words import as_list, lengths_to_bounds, split_bytes, text_bytes
from aerolag.sources.files import SharedPath

# With these normalisers and pre-tokenizers, a new token always starts at whitespace that follows a
# non-whitespace character and at punctuation that follows a letter.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOCAL_PRE_TOKENIZERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
)

_SPACE, _PUNCTUATION = 1, 2
_BYTE_KINDS = bytes(
    _SPACE * bytes([code]).isspace() + _PUNCTUATION * (code in b",.;:!?#$%&*")
    for code in range(256)
)
_LAST_LATIN, _LAST_SPACE = 0x024F, 0x3000

_MAX_CACHED_FRAGMENTS = 650_000
_MAX_CACHED_FRAGMENT_BYTES = 32
_FRAGMENTS_PER_CALL = 512


def get_tokenizer_uri(name: str) -> str:
    """Return the URI of a vocabulary file in the local ``TOKENIZER_DIR`` directory."""
    return f"file://{Path(os.environ['TOKENIZER_DIR'], name).absolute()}"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file, sent with each task so executors do not need the file."""

    content: bytes
    is_sentencepiece: bool

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read a ``.json`` file for ``tokenizers`` or a ``.model`` file for ``sentencepiece``."""
        if not path.endswith((".json", ".model")):
            raise ValueError(f"{path} is neither a .json nor a .model vocabulary")
        return cls(SharedPath(spark, path).read_bytes(), path.endswith(".model"))

    def version(self) -> str:
        """Return a digest of the file contents and library version, which together determine the token ids."""
        library = sentencepiece if self.is_sentencepiece else tokenizers
        return hashlib.sha256(
            f"{library.__version__}\n".encode() + self.content
        ).hexdigest()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids (little-endian uint32) and the boundary offsets of each text."""
        return _get_encoder(self).encode(texts)


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> Encoder | SentencePieceEncoder:
    """Return the per-process encoder, so its fragment cache is reused across tasks."""
    return (
        SentencePieceEncoder(vocabulary.content)
        if vocabulary.is_sentencepiece
        else Encoder(vocabulary.content.decode())
    )


class SentencePieceEncoder:
    """Encodes whole texts with ``sentencepiece``, without BOS or EOS tokens."""

    def __init__(self, model: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            np.array(self._processor.encode(text), "<u4") for text in as_list(texts)
        ]
        return np.concatenate([np.zeros(0, "<u4"), *ids_per_text]), lengths_to_bounds(
            list(map(len, ids_per_text))
        )


class Encoder:
    """Encodes whole texts with ``tokenizers``, without added special tokens, truncation or padding."""

    def __init__(self, config_json: str) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_str(config_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_texts = _supports_splitting(json.loads(config_json))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        is_boundary = (
            _find_safe_splits(data)
            if self._cuts_texts
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        split_offsets = np.flatnonzero(is_boundary)
        fragments = split_bytes(data, split_offsets).dictionary_encode()
        encoded = pa.array(
            self._look_up(as_list(fragments.dictionary)), pa.large_binary()
        )
        ids, id_offsets = text_bytes(encoded.take(fragments.indices))
        return (
            np.frombuffer(ids, "<u4"),
            id_offsets[np.searchsorted(split_offsets, offsets)] // 4,
        )

    def _look_up(self, fragments: list[bytes]) -> list[bytes]:
        if len(self._known) > _MAX_CACHED_FRAGMENTS:
            # Evict the newest entries first, since frequent fragments tend to be cached early.
            for _ in range(len(self._known) - _MAX_CACHED_FRAGMENTS * 3 // 4):
                self._known.popitem()
        encoded = list(map(self._known.get, fragments))
        misses = [index for index, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(misses), _FRAGMENTS_PER_CALL):
            indices = misses[start : start + _FRAGMENTS_PER_CALL]
            for index, ids in zip(
                indices,
                self._encode_each([fragments[index] for index in indices]),
                strict=True,
            ):
                encoded[index] = ids
                if len(fragments[index]) <= _MAX_CACHED_FRAGMENT_BYTES:
                    self._known[fragments[index]] = ids
        return encoded

    def _encode_each(self, fragments: list[bytes]) -> list[bytes]:
        texts = [fragment.decode() for fragment in fragments]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, "<u4").tobytes()
        bounds = 4 * lengths_to_bounds(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(texts))
        )
        return [ids[start:end] for start, end in pairwise(bounds.tolist())]


def _supports_splitting(config: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = config.get(component)
        return step.get(sequence_key, [step]) if step else []

    return (
        all(
            step in _LOCAL_NORMALISERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _LOCAL_PRE_TOKENIZERS
        and not any(
            any(
                token.get(flag)
                for flag in ("lstrip", "rstrip", "single_word", "normalized")
            )
            or _find_safe_splits(token["content"].encode()).any()
            for token in config.get("added_tokens", [])
        )
    )


def _find_safe_splits(data: bytes) -> np.ndarray:
    """Return a mask of guaranteed token boundaries, with one entry per offset in ``data`` including the end."""
    byte_classes = np.frombuffer(data.translate(_BYTE_KINDS), np.uint8)
    positions = np.flatnonzero(byte_classes != 0)
    padded = np.frombuffer(b"  " + data, np.uint8)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = _build_split_rules()[
        byte_classes[positions], padded[positions], padded[positions + 1]
    ]
    return is_boundary


@lru_cache(maxsize=1)
def _build_split_rules() -> np.ndarray:
    """Build a lookup table of whether a byte starts a token, indexed by its class and the two preceding bytes."""

    def get_suffix_index(character: str) -> tuple:
        return (slice(None), *character.encode())[-2:]

    rules = np.zeros((3, 256, 256), bool)
    rules[_SPACE] = True
    for character in map(chr, range(_LAST_SPACE + 1)):
        if character.isspace():
            rules[_SPACE][get_suffix_index(character)] = False
        elif ord(character) <= _LAST_LATIN and character.lower().isalpha():
            rules[_PUNCTUATION][get_suffix_index(character)] = True
    return rules

"""Two-stage tokenizers: split text into pre-tokens, then count the subword tokens in each pre-token."""

import json
import os
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Standard byte-level BPE split pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARS = 1 << 15

# The split pattern never matches or looks ahead across these boundaries: where whitespace begins, and
# where punctuation follows a letter or a digit.
_SAFE_BOUNDARY_PATTERN = regex.compile(
    r"\P{White_Space}(?=\p{White_Space})|[0-9A-Za-z\u4e00-\u9fa5](?=\p{P})"
)
# Sentinel for any added token, such as an end-of-text marker. Real pre-tokens are never empty.
_ADDED_TOKEN = ""
# Possible lead bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_BYTE_LEVEL_CONFIG = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
# Byte-level vocabularies encode unprintable bytes as characters starting at U+0100.
_UNPRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_TO_UNICODE = {
    byte: 0x100 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}


def resolve_tokenizer_path(name: str) -> Path:
    """Resolve a bare file name against ``TOKENIZER_DIR``. Paths that include a directory are used as given."""
    return (
        Path(name) if os.path.dirname(name) else Path(os.environ["TOKENIZER_DIR"], name)
    )


def chunk_text(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Split text at the first safe boundary after every ``size`` characters, without changing its pre-tokens."""
    start = 0
    while start < len(text):
        boundary = _SAFE_BOUNDARY_PATTERN.search(text, start + size - 1)
        stop = boundary.end() if boundary else len(text)
        yield text[start:stop]
        start = stop


class SplitTokenizer(ABC):
    @abstractmethod
    def split(self, text: str) -> list[str]:
        """Split a text into pre-tokens."""

    @abstractmethod
    def count_pieces(self, pre_token: str) -> int:
        """Return the number of tokens in a pre-token."""

    def split_all(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct pre-tokens in ``texts``, plus the pre-token index and text index of each occurrence."""
        parts, text_indices = self._parts(texts)
        parts = parts.dictionary_encode()
        splits = pa.array(
            map(self.split, parts.dictionary.to_pylist()), pa.list_(pa.string())
        )
        encoded = splits.flatten().dictionary_encode()
        occurrences = pa.ListArray.from_arrays(splits.offsets, encoded.indices).take(
            parts.indices
        )
        return (
            encoded.dictionary,
            occurrences.flatten().to_numpy(),
            np.repeat(text_indices, occurrences.value_lengths()),
        )

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return substrings that can be pre-tokenized independently, and the text index of each.

        This allows duplicate substrings to be pre-tokenized only once.
        """
        return texts, np.arange(len(texts))


class JsonTokenizer(SplitTokenizer):
    """Wraps any ``tokenizers`` JSON file, using its own normalizer, pre-tokenizer and model."""

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._model = self._tokenizer.model
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or token.single_word or token.normalized
            for token in added_tokens
        ):
            raise ValueError("Added tokens must be matched as they are written")
        if self._tokenizer.pre_tokenizer is None:
            raise ValueError("The tokenizer has no pre-tokenizer")
        longest_first = sorted(
            (token.content for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")

    def split(self, text: str) -> list[str]:
        first, *rest = self._added.split(text)
        pre_tokens = self._split_ordinary(first)
        for part in rest:
            pre_tokens += [_ADDED_TOKEN, *self._split_ordinary(part)]
        return pre_tokens

    def count_pieces(self, pre_token: str) -> int:
        return 1 if pre_token == _ADDED_TOKEN else len(self._model.tokenize(pre_token))

    def _split_ordinary(self, text: str) -> list[str]:
        if self._tokenizer.normalizer is not None:
            text = self._tokenizer.normalizer.normalize_str(text)
        return [
            pre_token
            for pre_token, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


class ByteLevelTokenizer(JsonTokenizer):
    """Byte-level BPE that applies the standard split with ``regex``, several times faster than ``tokenizers``.

    The two libraries may support different Unicode versions. Each character is checked against both when first
    seen, and text containing a character on which they disagree falls back to ``tokenizers``.
    """

    def __init__(self, content: bytes):
        super().__init__(content)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._agreed = set()

    def count_pieces(self, pre_token: str) -> int:
        return super().count_pieces(
            pre_token.encode().decode("latin-1").translate(_BYTE_TO_UNICODE)
        )

    def _parts(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split before spaces that are not followed by whitespace, since these always start a pre-token."""
        joined = b"".join(texts.cast(pa.binary()).to_pylist())
        data = np.frombuffer(joined, np.uint8)
        text_offsets = np.cumsum([0, *pc.binary_length(texts).to_pylist()])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == 0x20) & ~_WHITESPACE_LEAD_BYTE_MASK[data[1:]]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        parts = pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(joined)
        )
        return parts, np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(offsets, text_offsets))
        )

    def _split_ordinary(self, text: str) -> list[str]:
        can_use_regex = self._agreed.issuperset(text) or all(
            map(self._agree_on, set(text) - self._agreed)
        )
        return self._split(text) if can_use_regex else self._split_by_library(text)

    def _agree_on(self, character: str) -> bool:
        probe_text = character.join(["a", "1", "!", "\n", ""])
        if self._split(probe_text) == self._split_by_library(probe_text):
            self._agreed.add(character)
        return character in self._agreed

    def _split_by_library(self, text: str) -> list[str]:
        return [
            text[start:stop]
            for _, (start, stop) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        ]


class SentencePieceTokenizer(SplitTokenizer):
    """Wraps a SentencePiece model whose pieces span at most one word and its leading spaces."""

    _WORD = re.compile("▁*[^▁]+|▁+")

    def __init__(self, content: bytes):
        self._model = SentencePieceProcessor(model_proto=content)
        pieces = self._model.id_to_piece(list(range(len(self._model))))
        if self._model.normalize("a") != "▁a" or not all(
            map(self._WORD.fullmatch, pieces)
        ):
            raise ValueError(
                "The model must put a space before a text, and no piece may span several words"
            )

    def split(self, text: str) -> list[str]:
        return self._WORD.findall(self._model.normalize(text))

    def count_pieces(self, pre_token: str) -> int:
        # SentencePiece restores the leading space unless the rest of the pre-token is empty.
        return len(self._model.encode(pre_token[1:])) or 1


def load_tokenizer(suffix: str, content: bytes) -> SplitTokenizer:
    """Load a tokenizer from the contents of a ``tokenizers`` ``.json`` file or a SentencePiece ``.model`` file."""
    if suffix == ".model":
        return SentencePieceTokenizer(content)
    if suffix != ".json":
        raise ValueError(f"A tokenizer file ends in .json or .model, not in {suffix!r}")
    config = json.loads(content)
    is_byte_level = (
        _BYTE_LEVEL_CONFIG.items() <= (config.get("pre_tokenizer") or {}).items()
    )
    can_split_on_spaces = not config.get("normalizer") and not any(
        " " in token["content"] for token in config["added_tokens"]
    )
    return (
        ByteLevelTokenizer(content)
        if is_byte_level and can_split_on_spaces
        else JsonTokenizer(content)
    )

"""Tokenisation with public vocabularies, using a per-worker cache to avoid re-encoding repeated words."""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from domainsieve.llm.words import Words, raw_bytes

# GPT-2's pre-tokenisation pattern, which tiktoken rank files do not include.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CACHE_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 120
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``.json``, ``.model`` or ``.tiktoken`` file, serialised with the tasks that use it."""

    name: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> Vocabulary:
        """Load the vocabulary file ``name`` from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
        if Path(name).suffix not in _ENCODERS:
            raise ValueError(f"{name} is none of {', '.join(_ENCODERS)}")
        return cls(name, Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())


def _pack_ids(id_lists: Iterable[list[int]]) -> list[bytes]:
    return [array("I", ids).tobytes() for ids in id_lists]


class Encoder:
    """Encodes each word independently, as if preceded by a space. The cache is size-limited and never evicts."""

    def __init__(self) -> None:
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0

    @property
    def is_fallback(self) -> np.ndarray:
        """Boolean mask over token ids that marks byte-fallback tokens for out-of-vocabulary characters."""
        raise NotImplementedError

    def _encode(self, words: list[bytes]) -> list[bytes]:
        raise NotImplementedError

    def encode_words(self, words: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all words and the per-word offsets into them."""
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = list(map(self._cache.get, unique_words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for i, ids in zip(
            cache_misses,
            self._encode([unique_words[i] for i in cache_misses]),
            strict=True,
        ):
            encoded[i] = ids
            if self._cache_bytes < _CACHE_BYTES:
                self._cache[unique_words[i]] = ids
                self._cache_bytes += (
                    _CACHE_ENTRY_BYTES + len(unique_words[i]) + len(ids)
                )
        return _unpack_ids(pa.array(encoded, pa.large_binary()).take(words.indices))


def _unpack_ids(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = raw_bytes(encoded)
    return np.frombuffer(data, np.uint32), byte_offsets // 4


class _SentencePieceEncoder(Encoder):
    def __init__(self, content: bytes):
        super().__init__()
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        return np.array(
            [
                self._model.is_byte(i) or self._model.is_unknown(i)
                for i in range(len(self._model))
            ]
        )

    def _encode(self, words: list[bytes]) -> list[bytes]:
        return _pack_ids(self._model.encode(words, num_threads=1)) if words else []


class _TiktokenEncoder(Encoder):
    def __init__(self, content: bytes):
        super().__init__()
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, content.splitlines())
        }
        self._model = tiktoken.Encoding(
            "ranks", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def is_fallback(self) -> np.ndarray:
        return np.array(
            ["\ufffd" in self._model.decode([i]) for i in range(self._model.n_vocab)]
        )

    def _encode(self, words: list[bytes]) -> list[bytes]:
        return _pack_ids(
            self._model.encode_ordinary(" " + word.decode()) for word in words
        )


class JsonTokenizer(Encoder):
    """Encoder backed by the ``tokenizers`` library. Literal special tokens in the text map to their special ids."""

    def __init__(self, content: bytes):
        super().__init__()
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._model = Tokenizer.from_buffer(content)
        self._model.no_truncation()
        self._model.no_padding()
        self._special = next(iter(self._model.get_added_tokens_decoder().items()), None)
        encoded_text, *encoded_words = self._each(
            [" it's\n\n12  o.k.\t", "it's", "12", "o.k."]
        )
        self._ignores_spacing = encoded_text == b"".join(encoded_words)

    @cached_property
    def is_fallback(self) -> np.ndarray:
        return np.array(
            [
                "\ufffd" in self._model.decode([i])
                for i in range(self._model.get_vocab_size())
            ]
        )

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the tokenizer's exact ids for each full text, concatenated, and the per-text offsets into them.

        If the tokenizer ignores whitespace, texts are encoded word by word, which gives the same ids much faster.
        """
        if not self._ignores_spacing:
            return _unpack_ids(
                pa.array(self._each(texts.fill_null("").to_pylist()), pa.large_binary())
            )
        words = Words(texts)
        ids, word_offsets = self.encode_words(words.dictionary())
        return ids, word_offsets[words.edges]

    def _each(self, texts: list[str]) -> list[bytes]:
        return _pack_ids(
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    def _encode(self, words: list[bytes]) -> list[bytes]:
        prefix = "" if self._ignores_spacing else " "
        texts = [prefix + word.decode() for word in words]
        batches = (
            texts[i : i + _WORDS_PER_CALL]
            for i in range(0, len(texts), _WORDS_PER_CALL)
        )
        return [
            ids
            for batch in batches
            for ids in self._together(batch) or self._each(batch)
        ]

    def _together(self, texts: list[str]) -> list[bytes] | None:
        """Encode ``texts`` in one call, joined by a special token. Return ``None`` if they cannot be split back."""
        if self._special is None:
            return None
        separator_id, separator = self._special
        (ids,) = self._each([separator.content.join(texts)])
        offsets = (
            4 * np.flatnonzero(np.frombuffer(ids, np.uint32) == separator_id)
        ).tolist()
        if len(offsets) != len(texts) - 1:
            return None
        return [
            ids[start + 4 : end]
            for start, end in zip([-4, *offsets], [*offsets, len(ids)], strict=True)
        ]


_ENCODERS = {
    ".json": JsonTokenizer,
    ".model": _SentencePieceEncoder,
    ".tiktoken": _TiktokenEncoder,
}


@lru_cache(maxsize=4)
def encoder(vocabulary: Vocabulary) -> Encoder:
    """Return the per-process encoder for ``vocabulary``, so its word cache is reused across tasks."""
    return _ENCODERS[Path(vocabulary.name).suffix](vocabulary.content)

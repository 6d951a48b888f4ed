"""Fast encoding with a ``tokenizers`` vocabulary, by tokenizing each distinct word only once."""

import json
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer, pre_tokenizers

from visitcast.llm.batches import (
    WordIndexer,
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    to_python_list,
    split_words,
)

ID_TYPE = np.dtype("<u4")
MAX_KNOWN_WORDS = 1_000_000

_WORDS_PER_CALL = 1000
# Separator inserted between the words of a batch, so that the token IDs can be split back per word.
_DIVIDER = "~"
_SPACING_PROBE = "One two,\n\nthree  (4)\tfive's é ."

# Pre-tokenization pattern of CLIP tokenizers (Radford et al., 2021). Each match is a term (pre-token) passed to BPE.
_TERM = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_TERM_END = "</w>"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _TERM},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Latin and Cyrillic without combining marks: unchanged by NFC, with context-independent lowercasing.
_PLAIN_WORD = r"^[!-~\x{a1}-\x{12f}\x{131}-\x{24f}\x{400}-\x{47f}\x{2010}-\x{2027}]+$"
# Byte-level BPE maps each byte to one character; unprintable bytes map to code points starting at 256.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_LETTERS = np.arange(256, dtype="<u2")
_BYTE_LETTERS[_UNPRINTABLE] = 256 + np.arange(len(_UNPRINTABLE))


class WordEncoder:
    """Caching encoder that returns the same token IDs as tokenizing whole texts, without adding special tokens.

    Words can be encoded independently only if the tokenizer drops whitespace. Otherwise texts are encoded whole.

    Normalization and pre-tokenization cost more than the BPE merges. For CLIP-style tokenizers, words matching
    ``_PLAIN_WORD`` are lowercased and split in bulk, and the model encodes each distinct term once: ``End``,
    ``end.`` and ``end,`` share the term ``end``.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = _TokenIdCache()
        self._terms = _TokenIdCache()
        self._divider = self._ids(_DIVIDER)
        self._drops_space = self._ids(_SPACING_PROBE) == b"".join(
            map(self._ids, _SPACING_PROBE.split())
        )
        self._term_ends = _term_ends(json.loads(tokenizer_json))
        self._model = Tokenizer(self._tokenizer.model)
        self._model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(
            chr(_BYTE_LETTERS[ord(" ")])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and the per-text offsets. ``texts`` must not contain nulls."""
        if self._drops_space:
            words = split_words(texts)
            encoded = self._words.of(words.vocabulary, self._of_words).take(words.codes)
            bounds = words.bounds
        else:
            encoded = pa.array(map(self._ids, to_python_list(texts)), pa.large_binary())
            bounds = slice(None)
        data, offsets = flatten_bytes(encoded)
        return data.view(ID_TYPE), offsets[bounds] // ID_TYPE.itemsize

    def _of_words(self, words: pa.Array) -> pa.Array:
        if self._term_ends is None:
            return _encode_in_batches(self._each, words)
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            is_plain = pc.and_not(is_plain, pc.match_substring(words, token.content))
        plain = np.flatnonzero(is_plain)
        other = np.flatnonzero(pc.invert(is_plain))
        ids = pa.concat_arrays(
            [
                self._of_plain_words(words.take(plain)),
                _encode_in_batches(self._each, words.take(other)),
            ]
        )
        return ids.take(np.argsort(np.concatenate([plain, other]), kind="stable"))

    def _of_plain_words(self, words: pa.Array) -> pa.Array:
        """Encode plain words via the term cache. Terms cover every byte, so each word offset is also a term offset."""
        lowered = pc.utf8_lower(words)
        terms = pa.array(
            regex.findall(_TERM, " ".join(to_python_list(lowered))), pa.large_string()
        )
        data, offsets = flatten_bytes(
            self._terms.of(
                terms, lambda misses: _encode_in_batches(self._each_term, misses)
            )
        )
        return binary_array(
            data,
            offsets[
                np.searchsorted(flatten_bytes(terms)[1], flatten_bytes(lowered)[1])
            ],
        )

    def _each_term(self, terms: list[str]) -> pa.Array:
        byte_chars = (
            _BYTE_LETTERS[np.frombuffer(" ".join(terms).encode(), np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        (encoding,) = self._model.encode_batch_fast(
            [byte_chars], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        return binary_array(ids, np.append(0, np.flatnonzero(self._term_ends[ids]) + 1))

    def _each(self, words: list[str]) -> pa.Array:
        """Encode words in one call, falling back to one call per word if any word produces the separator's ID."""
        ids = np.frombuffer(self._ids(f" {_DIVIDER} ".join(words)), ID_TYPE)
        is_word_id = ids != int.from_bytes(self._divider, "little")
        split_points = np.flatnonzero(~is_word_id)
        if len(split_points) != len(words) - 1:
            return pa.array(map(self._ids, words), pa.large_binary())
        return binary_array(
            ids[is_word_id],
            lengths_to_offsets(np.diff(split_points, prepend=-1, append=len(ids)) - 1),
        )

    def _ids(self, text: str) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()


class _TokenIdCache:
    """Size-bounded, per-task cache of token IDs by word."""

    def __init__(self):
        self._seen = WordIndexer()
        self._ids = pa.array([], pa.large_binary())

    def of(self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]) -> pa.Array:
        indices, num_cached, misses = self._seen.number(words, MAX_KNOWN_WORDS)
        self._ids = pa.concat_arrays(
            [self._ids[:num_cached], encode(misses.cast(pa.large_string()))]
        )
        return self._ids.take(indices)


def _encode_in_batches(
    encode: Callable[[list[str]], pa.Array], words: pa.Array
) -> pa.Array:
    batches = (
        to_python_list(words[i : i + _WORDS_PER_CALL])
        for i in range(0, len(words), _WORDS_PER_CALL)
    )
    return pa.chunked_array(
        list(map(encode, batches)), pa.large_binary()
    ).combine_chunks()


def _term_ends(config: dict) -> np.ndarray | None:
    """Return an end-of-term mask by token ID, or None unless the tokenizer is CLIP-style and covers every byte."""
    model = config["model"]
    alphabet = pre_tokenizers.ByteLevel.alphabet()
    if (
        config.get("normalizer") != {"type": "Sequence", "normalizers": _NORMALIZERS}
        or config.get("pre_tokenizer")
        != {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
        or any(token["normalized"] for token in config.get("added_tokens", []))
        or model.get("end_of_word_suffix") != _TERM_END
        or model.get("continuing_subword_prefix")
        or not all(
            char + suffix in model["vocab"]
            for char in alphabet
            for suffix in ("", _TERM_END)
        )
    ):
        return None
    is_term_end = np.zeros(max(model["vocab"].values()) + 1, bool)
    is_term_end[
        [
            token_id
            for token, token_id in model["vocab"].items()
            if token.endswith(_TERM_END)
        ]
    ] = True
    return is_term_end

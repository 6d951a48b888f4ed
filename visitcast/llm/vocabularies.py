"""Vocabulary files of pretrained tokenizers. They are read on the driver and shipped to the executors."""

import base64
import os
from pathlib import Path

# Pre-tokenization pattern that byte-level BPE uses to split text into words before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_vocabulary_path(name_or_path: str) -> Path:
    """Resolve a bare file name against ``TOKENIZER_DIR``. A path that includes a directory is used as is."""
    return (
        Path(name_or_path)
        if os.path.dirname(name_or_path)
        else Path(os.environ["TOKENIZER_DIR"], name_or_path)
    )


def read_ranks(name_or_path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. A rank is both the token id and its merge priority."""
    lines = map(
        bytes.split, resolve_vocabulary_path(name_or_path).read_bytes().splitlines()
    )
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}

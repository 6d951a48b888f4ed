r"""ChatML template that formats each turn as ``<|im_start|>role\ntext<|im_end|>\n``.

In roles and text, ``<|`` is escaped as ``<\|`` and backslashes are doubled. This prevents special-token
injection and is fully reversible.
"""

import re
from typing import NamedTuple

import numpy as np
import tiktoken

from visitcast.llm.vocabularies import SPLIT_PATTERN

START, END = "<|im_start|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_TURN_PATTERN = re.compile(
    rf"{re.escape(START)}([^\n]*)\n(.*?){re.escape(END)}\n", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")
# The tokenizer's regex engine has a limited stack, so very long texts are encoded in chunks.
_CHARS_PER_BATCH = 100_000


class Turn(NamedTuple):
    """A conversation turn with its role and message text."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape backslashes and ``<|`` so that text cannot be parsed as a special token."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    """Reverse ``escape``. Also works on concatenated escaped strings."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], text
    )


def parse(conversation: str) -> list[Turn]:
    """Parse a formatted conversation into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(conversation)
    ]


class ChatTokenizer:
    """A byte-level BPE tokenizer extended with the ``START`` and ``END`` special tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self._start = max(ranks.values()) + 1
        self._end = max(ranks.values()) + 2
        special = {START: self._start, END: self._end}
        self._encoding = tiktoken.Encoding(
            "chat", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )

    def encode(self, turn: Turn) -> tuple[np.ndarray, np.ndarray]:
        """Format a turn and return its token IDs and loss mask, which is true only for ``TRAINED_ROLE`` text."""
        header_ids = [
            self._start,
            *self._ids(escape(turn.role).replace("\n", "\\n") + "\n"),
        ]
        body_ids = self._ids(escape(turn.text))
        ids = np.array([*header_ids, *body_ids, self._end, *self._ids("\n")], np.int32)
        loss_mask = np.zeros(len(ids), bool)
        loss_mask[len(header_ids) : len(header_ids) + len(body_ids)] = (
            turn.role == TRAINED_ROLE
        )
        return ids, loss_mask

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to formatted text."""
        return self._encoding.decode(ids.tolist())

    def _ids(self, text: str) -> list[int]:
        ids = []
        for start in range(0, len(text), _CHARS_PER_BATCH):
            ids += self._encoding.encode_ordinary(
                text[start : start + _CHARS_PER_BATCH]
            )
        return ids

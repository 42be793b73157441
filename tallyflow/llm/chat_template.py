"""Chat template with role markers, reversible escaping and special-token-aware tokenization."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import tiktoken

SYSTEM, ASSISTANT = "system", "assistant"
BOS_TOKEN = "<s>"
ROLE_MARKERS = {
    SYSTEM: ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANS]", "</s>"),
}
# Any other role is named explicitly: [ROLE]name[SAYS]text[/ROLE].
CUSTOM_ROLE_MARKERS = ("[ROLE]", "[SAYS]", "[/ROLE]")
SPECIAL_TOKENS = (
    BOS_TOKEN,
    *(marker for pair in ROLE_MARKERS.values() for marker in pair),
    *CUSTOM_ROLE_MARKERS,
)

_SPECIAL_TOKEN_PATTERN = re.compile(
    "(" + "|".join(map(re.escape, SPECIAL_TOKENS)) + ")"
)
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_CLOSING_MARKER = {closing: role for role, (_, closing) in ROLE_MARKERS.items()}

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern expected by byte-level BPE vocabularies.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE is slow on very long words, so encode text in chunks, splitting before a space if possible.
_CHUNK_PATTERN = re.compile(r".{1,8192}(?= |\Z)|.{1,8192}", re.DOTALL)


class Segment(NamedTuple):
    """A special token, or the escaped text between two special tokens."""

    text: str
    is_target: bool = False


def escape(text: str) -> str:
    """Double each backslash, then insert one after the first character of each special token."""
    return _SPECIAL_TOKEN_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def render_turn(role: str, text: str) -> list[Segment]:
    """Render one turn as template segments. Only assistant content is a training target."""
    content = Segment(escape(text), is_target=role == ASSISTANT)
    if role in ROLE_MARKERS:
        opening, closing = map(Segment, ROLE_MARKERS[role])
        return [opening, content, closing]
    opening, separator, closing = map(Segment, CUSTOM_ROLE_MARKERS)
    return [opening, Segment(escape(role)), separator, content, closing]


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the role and text of each turn in a formatted window."""
    parts = _SPECIAL_TOKEN_PATTERN.split(formatted)
    for i in range(1, len(parts), 2):
        if parts[i] in _ROLE_BY_CLOSING_MARKER:
            yield _ROLE_BY_CLOSING_MARKER[parts[i]], unescape(parts[i - 1])
        elif parts[i] == CUSTOM_ROLE_MARKERS[-1]:
            yield unescape(parts[i - 3]), unescape(parts[i - 1])


def read_vocabulary(path: str | None = None) -> bytes:
    """Read a BPE ranks file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_bytes()


class Tokenizer:
    """Byte-level BPE tokenizer that extends the vocabulary with the template's special tokens."""

    def __init__(self, vocabulary: bytes):
        entries = map(bytes.split, vocabulary.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._marks = {
            token: token_id
            for token_id, token in enumerate(SPECIAL_TOKENS, max(ranks.values()) + 1)
        }
        self._encoding = tiktoken.Encoding(
            "chat",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self._marks,
        )

    def encode(self, segment: Segment) -> list[int]:
        if segment.text in self._marks:
            return [self._marks[segment.text]]
        chunks = _CHUNK_PATTERN.findall(segment.text)
        return [
            token for chunk in chunks for token in self._encoding.encode_ordinary(chunk)
        ]

    def decode(self, tokens: list[int]) -> str:
        return self._encoding.decode(tokens)

"""Split text into pre-tokens, the spans within which a tokenizer may apply merges."""

from __future__ import annotations

import re
import sys

import regex
from tokenizers import Regex, pre_tokenizers

_ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]+"


def _split_with_tokenizers(text: str, pattern: str, keep_matches: bool) -> list[str]:
    splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=keep_matches)
    return [piece for piece, _ in splitter.pre_tokenize_str(text)]


class PreTokenizer:
    """Finds the matches of a tokenizer's split pattern.

    The ``regex`` module is several times faster at this than the tokenizer libraries, but may match
    letters from a newer Unicode version. The rare texts that contain one fall back to ``tokenizers``.
    """

    def __init__(self, pattern: str):
        self._pattern = regex.compile(pattern)
        alphanumeric_chars = "".join(
            regex.findall(
                _ALPHANUMERIC_PATTERN, "".join(map(chr, range(sys.maxunicode + 1)))
            )
        )
        newer_chars = "".join(
            _split_with_tokenizers(
                alphanumeric_chars, _ALPHANUMERIC_PATTERN, keep_matches=False
            )
        )
        self._newer = frozenset(newer_chars)
        self._might_be_newer = re.compile(
            f"[{min(newer_chars, default=chr(sys.maxunicode))}-{chr(sys.maxunicode)}]"
        )

    def split(self, text: str) -> list[str]:
        if (
            text.isascii()
            or not self._might_be_newer.search(text)
            or self._newer.isdisjoint(text)
        ):
            return self._pattern.findall(text, concurrent=False)
        return _split_with_tokenizers(text, self._pattern.pattern, keep_matches=True)

"""Expand the Unicode classes in a tokenizer's split pattern into explicit ranges, as tiktoken defines them.

Regex engines support different Unicode versions, so they disagree on which characters are letters.
With explicit ranges, token ids do not depend on what is installed on an executor.
"""

import re
import sys
from functools import cache

import numpy as np
import tiktoken

MAX_BMP_CODE_POINT = 0xFFFF

_SURROGATES = range(0xD800, 0xE000)
_CLASS_OR_BRACKET = re.compile(r"(?P<name>\\[pP]\{[^}]*\}|\\[dDsSwW])|\\.|[\[\]]")


def expand_character_classes(pattern: str, max_code_point: int = sys.maxunicode) -> str:
    """Rewrite the pattern for Python's ``re``, valid up to ``max_code_point``. A BMP-only pattern is much faster."""
    is_in_brackets = False

    def expand_match(match: re.Match) -> str:
        nonlocal is_in_brackets
        if not (name := match["name"]):
            is_in_brackets = {"[": True, "]": False}.get(match[0], is_in_brackets)
            return match[0]
        is_member = (
            _character_class_mask(name[:2].lower() + name[2:])[: max_code_point + 1]
            ^ name[1].isupper()
        )
        bounds = np.flatnonzero(
            np.diff(is_member, prepend=False, append=False)
        ).reshape(-1, 2)
        ranges = "".join(rf"\U{start:08x}-\U{stop - 1:08x}" for start, stop in bounds)
        return ranges if is_in_brackets else f"[{ranges}]"

    return _CLASS_OR_BRACKET.sub(expand_match, pattern)


@cache
def _character_class_mask(name: str) -> np.ndarray:
    """Return a mask of the code points that tiktoken matches when the character class is its entire pattern."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        name, pat_str=name, mergeable_ranks=ranks, special_tokens={}
    )
    matched_chars = bytes(
        encoding.encode_ordinary(code_points.tobytes().decode("utf-32-le"))
    ).decode()
    is_member = np.zeros(sys.maxunicode + 1, bool)
    is_member[np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")] = True
    return is_member

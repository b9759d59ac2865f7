"""Words of a text, taken in blocks so that very long texts need little memory."""

from __future__ import annotations

from collections.abc import Iterator

#: Translation of A-Z to a-z that leaves all other bytes of UTF-8 alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SPACES = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 22


def word_blocks(text: bytes) -> Iterator[list[bytes]]:
    """Words between ASCII white space in blocks of a few megabytes; a block ends where a word ends."""
    start = 0
    while start < len(text):
        end = start + BLOCK_BYTES
        while end < len(text) and text[end] not in SPACES:
            end += 1
        yield text[start:end].split()
        start = end

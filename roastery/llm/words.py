"""The words of whole texts as bytes, a bounded run at a time."""

from __future__ import annotations

from collections.abc import Iterator

# Of a longer text, about so many bytes are split into words at once.
RUN_BYTES = 4 << 20

# Byte tables that lower-case A-Z and turn what separates words into spaces: blanks only, or all of ASCII but letters and digits.
_LOWER = [b + 32 if 65 <= b <= 90 else b for b in range(256)]
BLANKS_SEPARATE = bytes(32 if b in b" \t\n\v\f\r" else b for b in _LOWER)
PUNCTUATION_SEPARATES = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in _LOWER)


def word_runs(text: bytes, table: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, in lists that end between words."""
    text, at = text.translate(table), 0
    while at < len(text):
        stop = text.find(b" ", at + RUN_BYTES)
        stop = len(text) if stop < 0 else stop
        yield text[at:stop].split()
        at = stop

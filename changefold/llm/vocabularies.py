"""How public tokenizer files spell bytes."""

from __future__ import annotations


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves, all other bytes, in
    order, for the characters from U+0100 on.
    """
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(others)) for b in range(256)]


def spelled_bytes(entry: str) -> bytes:
    """The bytes that an entry of a byte-level vocabulary stands for."""
    return bytes(map(_BYTES.__getitem__, entry))


_BYTES = {letter: b for b, letter in enumerate(byte_letters())}

"""Words of texts as bytes: runs of digits, letters and characters beyond ASCII."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

#: Lower-cases A to Z and turns every other ASCII byte that is no letter or digit into a blank.
FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Characters of texts that are worked on at a time, which bounds the memory for their words.
SIZE_AT_ONCE = 2_000_000


def words(text: str | None) -> list[bytes]:
    """The words of a whole text in UTF-8, A to Z lower-cased; a null text has none."""
    return text.encode("utf-8", "surrogatepass").translate(FOLDED).split() if text else []


def portions(texts: Iterable[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, a bounded number of characters at a time, or one text that is longer."""
    some: list[str | None] = []
    size = 0
    for text in texts:
        if some and size + len(text or "") > SIZE_AT_ONCE:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text or "")
    if some:
        yield some

"""Overlapping character chunking of text for similarity search.

A chunk ends at the last blank line in its second half, else at the last line break there, else at
the last space, and else after ``size`` characters. The next chunk starts at the first white space
among the ``overlap`` characters before that end, or at the end itself. Chunks are stripped of white
space, so every chunk is a substring of the text and together they cover every other character, in
text order. Sizes count Unicode code points.
"""

from __future__ import annotations

import re

BREAKS = ("\n\n", "\n", " ")
SIZE = 350
OVERLAP = 75
WHITE = re.compile(r"\s")


def split_text(text: str | None, size: int = SIZE, overlap: int = OVERLAP) -> list[str]:
    """Chunks of one text; no-break spaces count as spaces. Null or blank text gives none."""
    text = (text or "").replace("\u00a0", " ").strip()
    chunks, start = [], 0
    while len(text) - start > size:
        end = max(text.rfind(BREAKS[0], start + size // 2, start + size), 0)
        for mark in BREAKS[1:]:
            end = end or max(text.rfind(mark, start + size // 2, start + size + 1), 0)
        end = end or start + size
        chunks.append(text[start:end].strip())
        shared = WHITE.search(text, max(end - overlap, start + 1), end)
        start = shared.start() if shared else end
    return [chunk for chunk in [*chunks, text[start:].strip()] if chunk]

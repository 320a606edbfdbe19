"""Invented text for the tests."""

from __future__ import annotations

import random


def prose(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmno", k=draw.randint(2, 8))) for _ in range(words))

"""Made-up texts for the tests."""

from __future__ import annotations

import random


def words(seed: int, count: int) -> str:
    """Made-up words, the same for the same seed."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(count))

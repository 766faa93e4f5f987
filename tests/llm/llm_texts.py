"""Made-up prose for the tests of the training-data jobs."""

from __future__ import annotations

import random


def prose(seed: int, words: int) -> str:
    """Made-up words in sentences and lines."""
    pick = random.Random(seed)
    syllables = ["an", "ber", "co", "dul", "em", "fo", "gri", "hal", "is", "ju", "kor", "lim"]
    out = []
    for i in range(words):
        out.append("".join(pick.choices(syllables, k=pick.randint(1, 4))))
        if i % 9 == 8:
            out[-1] += "."
    return "".join(w + ("\n" if i % 18 == 17 else " ") for i, w in enumerate(out)).strip()

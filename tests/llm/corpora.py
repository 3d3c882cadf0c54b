"""Synthetic text generators for tests."""

from __future__ import annotations

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "aa": "ka ki ku mo na no ra ri ta to".split(),
    "bb": "sch berg ung ich der heit ein lich auf zwe".split(),
    "cc": "жи ло ве ст ра ны по де чу бя".split(),
}


def generate_text(seed: int | str, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, positions: range | list[int], prefix: str) -> str:
    """Replace the word at each position with ``prefix`` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)

"""Small invented texts with the odd cases that every text operator must take."""

from __future__ import annotations

import random

SYLLABLES = "ka lo mi ser tun va ri ent os ga pel dor".split()


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(words))


def documents() -> list[tuple]:
    """(doc_id, text, lang, node): copies, near copies, shared passages, NULLs, empty and long texts.

    ``node`` is an extra column whose name operators also use inside.
    """
    base, passage = prose(1, 300), prose(2, 80)
    near = base.split()
    near[150] = "changed"
    texts = [
        base, base, " ".join(near), prose(3, 40) + " " + passage + "\n" + prose(4, 40), passage + " " + prose(5, 30),
        None, "", " \t\n", "one two", "one two", "é" * 900, prose(6, 20_000), prose(7, 60) + " " + prose(7, 60), "a b c d e f g",
    ]
    rows = [(k, text, "en" if k % 2 else None, "x") for k, text in enumerate(texts)]
    return [*rows, rows[0], (None, prose(8, 50), "de", None), (3, prose(9, 50), "de", None)]


SCHEMA = "doc_id long, text string, lang string, node string"
EMPTY = "doc_id long, text string, lang string, node string"

"""Texts made up for the tests: odd and repetitive ones, and random ones with shared passages."""

from __future__ import annotations

import random

PASSAGE = " ".join(f"shared{i}" for i in range(60))

ODD = [
    None,
    "",
    " \t\n\r ",
    "one",
    " non breaking\x1cspaces\x85here İß",
    "a" * 700,
    "ab " * 300,
    "naïve 日本語 \U0001f600 é ﬁn's DON'T we'll  123 45\n\n\n x‍",
    "same line here\nsame line here\n\nother\nsame line here \n",
    "<|endoftext|> # * $ % & | < >",
    PASSAGE,
    f"before {PASSAGE} after",
    f"{PASSAGE}\n{PASSAGE}",
]


def texts(n: int = 60, seed: int = 7) -> list[str | None]:
    """Odd texts, random ones, exact copies, copies with a changed word, and shared passages."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdefghijé \n")[0] for _ in range(rng.randint(1, 9))) for _ in range(400)]
    out = list(ODD)
    for i in range(n):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 30, 120, 400]))]
        out.append(" ".join(words))
        if i % 4 == 0:
            out.append(out[-1])
        if i % 3 == 0:
            words[len(words) // 2] = "changed"
            out.append(" ".join(words))
        if i % 5 == 0:
            cut = rng.randrange(len(words))
            out.append(" ".join([*words[:cut], PASSAGE, *words[cut:]]))
    return out

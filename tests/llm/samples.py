"""Synthetic test data and pure Python reference implementations for the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable

DOCS_SCHEMA = "doc_id bigint, text string"
SYLLABLES = "ba de ki lo mu na pé ri so tü ven war".split()


def prose(seed: int, length: int = 60) -> str:
    """Generate a text of ``length`` synthetic words. Texts from different seeds share almost no word 5-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(length)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words in ``text`` with tokens unique to the seed and position."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


LONG_TEXT = prose(99, 60_000)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n"),
    (4, LONG_TEXT),
    (5, prose(5)),
    (5, prose(5)),
    (5, prose(6)),
    (None, prose(7)),
    (-(2**63), "\0 😀 İß\u00a0中文 \uffff"),
    (2**63 - 1, "z" * 30_000),
]


def shingles(text: str | None, size: int = 5) -> list[tuple[bytes, ...]]:
    """Return all shingles of ``size`` words, including duplicates."""
    words = (text or "").encode().lower().split()
    return [
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, min(len(words), 1)))
    ]


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

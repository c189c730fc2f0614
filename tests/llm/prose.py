"""Synthetic text generators and reference implementations shared by the operator tests."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYLLABLES = "ba be bo da di fu ga ké la li ma mo na ñu pa ra ri sa ta to va zö".split()


def generate_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def paragraph(rng: random.Random, n: int) -> str:
    return " ".join(generate_words(rng, n)).capitalize() + "."


def generate_article(rng: random.Random, n_paragraphs: int = 4) -> str:
    return "\n".join(paragraph(rng, rng.randint(20, 60)) for _ in range(n_paragraphs))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), min(n_edits, len(tokens))):
        tokens[index] = generate_words(rng, 1)[0]
    return " ".join(tokens)


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}

"""Brute-force reference implementations of the deduplication operators. Texts must be in ascending id order."""

from __future__ import annotations

import re
from fractions import Fraction
from itertools import combinations


def ascii_lower(text: str) -> str:
    """Lowercase only the ASCII letters in the text."""
    return text.encode().lower().decode()


def deduplicate_lines(texts: dict[int, str]) -> dict[int, str]:
    """Remove lines whose normalised key appears in an earlier document, ignoring keys under 10 characters."""
    first_seen, deduplicated = {}, {}
    for doc_id, text in texts.items():
        lines = [
            (line, ascii_lower(line.strip(" \t\n\v\f\r"))) for line in text.split("\n")
        ]
        retained_lines = (
            line
            for line, key in lines
            if len(key) < 10 or first_seen.setdefault(key, doc_id) == doc_id
        )
        deduplicated[doc_id] = "\n".join(retained_lines)
    return deduplicated


def find_duplicate_spans(
    texts: dict[int, str], window_size: int = 50
) -> dict[int, list[tuple[int, int]]]:
    """Return each document's maximal byte spans covered by windows that appear in an earlier document."""
    first_seen, spans = {}, {}
    for doc_id, text in texts.items():
        content = text.encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window_size + 1):
            if (
                first_seen.setdefault(content[start : start + window_size], doc_id)
                != doc_id
            ):
                duplicate_mask[start : start + window_size] = b"x" * window_size
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def split_around_spans(text: str, spans: list[tuple[int, int]]) -> list[bytes]:
    """Return the byte segments before, between and after the spans."""
    offsets = [0, *(offset for span in spans for offset in span), None]
    return [
        text.encode()[start:end]
        for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    ]


def shingle_set(text: str, size: int) -> set[tuple[str, ...]]:
    """Return the distinct shingles of ``size`` words, or a single shingle of all the words if there are fewer."""
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def least_reachable(nodes, edges) -> dict[int, int]:
    """Map each node to the smallest id in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def similar_pairs(
    texts: dict[int, str], shingle_size: int = 5, threshold: str = "0.8"
) -> dict[tuple[int, int], float]:
    """Compare all document pairs and return the Jaccard similarity of those that meet the threshold."""
    shingles = {
        doc_id: shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    min_similarity = Fraction(threshold)
    similarities = {}
    for left_id, right_id in combinations(texts, 2):
        intersection_size = len(shingles[left_id] & shingles[right_id])
        union_size = (
            len(shingles[left_id]) + len(shingles[right_id]) - intersection_size
        )
        if intersection_size > 0 and intersection_size >= min_similarity * union_size:
            similarities[left_id, right_id] = intersection_size / union_size
    return similarities


def near_duplicate_components(
    texts: dict[int, str], shingle_size: int = 5, threshold: str = "0.8"
) -> dict[int, int]:
    """Map each document to its connected component of near-duplicates by comparing all pairs."""
    return least_reachable(texts, similar_pairs(texts, shingle_size, threshold))

"""Minimal perfect hashing using "hash, displace and compress" (Belazzougui et al., 2009), without compression.

The number of buckets equals the number of keys. Each bucket stores a seed that hashes its keys to
free slots. A single-key bucket instead stores that key's slot directly, encoded as ``-1 - slot``.
"""

from __future__ import annotations

from itertools import count

import numpy as np

from modelkeel.llm.arrays import splitmix64, run_offsets


def find_seeds(keys: np.ndarray) -> np.ndarray:
    """Find seeds so that ``lookup_slots`` maps the distinct 64-bit keys one-to-one onto ``range(len(keys))``."""
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("A perfect hash function needs distinct keys.")
    keys = keys[np.argsort(keys % n_keys)]
    offsets = run_offsets(keys % n_keys)
    starts, sizes = offsets[:-1], np.diff(offsets)
    seeds = np.zeros(n_keys, np.int64)
    is_occupied = np.zeros(n_keys, bool)
    for bucket in np.argsort(-sizes)[: np.count_nonzero(sizes > 1)]:
        bucket_keys = keys[offsets[bucket] : offsets[bucket + 1]]
        for seed in count():
            slots = splitmix64(bucket_keys + seed) % n_keys
            if not is_occupied[slots].any() and len(set(slots.tolist())) == len(slots):
                break
        seeds[bucket_keys[0] % n_keys], is_occupied[slots] = seed, True
    seeds[keys[starts[sizes == 1]] % n_keys] = -1 - np.flatnonzero(~is_occupied)
    return seeds


def lookup_slots(keys: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return each key's slot. Unknown keys also map to a slot, so callers must check the key stored there."""
    seed = seeds[keys % len(seeds)]
    return np.where(
        seed < 0,
        -1 - seed,
        (splitmix64(keys + seed.view(np.uint64)) % len(seeds)).view(np.int64),
    )

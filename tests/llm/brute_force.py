"""Brute-force reference implementations of fingerprinting and clustering for the operator tests."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable

from xxhash import xxh64_intdigest


def to_int64(value: int) -> int:
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def simhash(text: str, shingle_size: int, weight_fn: Callable[[bytes], int]) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else ()
    shingles = [
        " ".join(words[start : start + shingle_size]).encode() for start in starts
    ]
    weighted_hashes = [
        (xxh64_intdigest(shingle, seed=42), weight_fn(shingle)) for shingle in shingles
    ]
    bit_sums = (
        sum(w if value >> bit & 1 else -w for value, w in weighted_hashes)
        for bit in range(64)
    )
    return to_int64(sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0))


def find_connected_components(
    fingerprints: Iterable[int], radius: int
) -> dict[int, frozenset[int]]:
    """Map each fingerprint to its component, linking pairs within Hamming distance ``radius``."""
    unvisited, components = set(fingerprints), {}
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if hamming_distance(member, other) <= radius
            }
            unvisited -= neighbours
            component += neighbours
        components |= dict.fromkeys(component, frozenset(component))
    return components


def make_clustered_fingerprints(seed: int, centres: int, members: int) -> list[int]:
    """Generate distinct synthetic fingerprints by flipping a few bits of random cluster centres."""
    rng, fingerprints = random.Random(seed), set()
    for centre in (rng.getrandbits(64) for _ in range(centres)):
        candidate_bits = [0, 63, *rng.sample(range(1, 63), 12)]
        for _ in range(members):
            flipped_bits = rng.sample(candidate_bits, rng.randint(0, 6))
            fingerprints.add(to_int64(centre ^ sum(1 << bit for bit in flipped_bits)))
    return sorted(fingerprints)

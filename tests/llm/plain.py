"""Single-machine reference implementations of the corpus operators, used to verify Spark results."""

import re
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations

from xxhash import xxh64_intdigest

from tests import brute_force


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def shingles(text: str | None, length: int) -> list[str]:
    tokens = words(lower(text))
    starts = range(max(len(tokens) - length, 0) + 1) if tokens else []
    return [" ".join(tokens[start : start + length]) for start in starts]


def simhash(text: str | None) -> int:
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles(text, 3)]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def cluster_ids(
    ids: Sequence[int | None], items: Sequence, is_match: Callable
) -> list[int | None]:
    """Return the smallest non-null id in each item's connected component of matching items."""
    indices = range(len(items))
    edges = [
        (a, b) for a, b in combinations(indices, 2) if is_match(items[a], items[b])
    ]
    component = brute_force.components(brute_force.build_neighbors(edges, indices))
    min_ids = {}
    for index in sorted(
        (i for i in indices if ids[i] is not None), key=ids.__getitem__
    ):
        min_ids.setdefault(component[index], ids[index])
    return [min_ids.get(component[index]) for index in indices]


def repeated_positions(texts: Sequence[str | None], length: int) -> list[set[int]]:
    """Return each text's word positions covered by n-grams that are repeated in the corpus."""
    ngrams_by_doc = [
        [
            tuple(tokens[start : start + length])
            for start in range(len(tokens) - length + 1)
        ]
        for tokens in map(words, texts)
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(length)
        }
        for ngrams in ngrams_by_doc
    ]


def allocate_targets(
    sizes: dict, weights: dict, fraction: float = 1.0, max_epochs: int = 3
) -> dict:
    """Allocate the budget by weight, capping sources at ``max_epochs`` and redistributing the excess."""
    fixed = {source: 0 for source in sizes if not weights.get(source)}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in fixed}
        budget = fraction * sum(sizes.values()) - sum(fixed.values())
        targets = {
            source: budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source in uncapped
            if targets[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return fixed | targets
        fixed |= {source: max_epochs * sizes[source] for source in over_cap}

"""A byte-level BPE vocabulary in which each token's id is also its merge rank."""

import base64
import heapq
from pathlib import Path

Ranks = dict[bytes, int]


def read_ranks(path: str | Path) -> Ranks:
    """Read a ``.tiktoken`` file with one Base64 token and rank per line. Only the driver needs access to the file."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """Encode a pre-token as token ids by repeatedly merging the lowest-ranked pair, leftmost first on ties.

    Candidate pairs are kept in a min-heap, so encoding takes near-linear time even for very long words.
    """
    if word in ranks:
        return [ranks[word]]
    size = len(word)
    # Linked list indexed by token start: the token's end (0 if merged into another) and the previous token's start.
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (ranks[pair], start, start + 2)
        for start in range(size - 1)
        if (pair := word[start : start + 2]) in ranks
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if not middle or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, 0, start
        if start and (rank := ranks.get(word[prev_starts[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := ranks.get(word[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [ranks[word[start : ends[start]]] for start in range(size) if ends[start]]

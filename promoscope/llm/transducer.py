"""A minimal acyclic transducer from terms to their lexicographic ordinals."""

from __future__ import annotations

import os.path
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np


@dataclass
class Transducer:
    """States are numbers, edges are sorted by state and byte.

    An edge skips as many terms as come before those that lead over it."""

    edges: np.ndarray       # 256 * state + byte
    targets: np.ndarray
    skips: np.ndarray
    ends: np.ndarray        # whether a term ends in the state
    start: int

    def ordinals(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Run all terms data[start:end] at once, byte by byte; unknown terms give -1."""
        out = np.full(len(starts), -1, np.int64)
        if not len(self.edges):
            return out
        which, at, ends = np.arange(len(starts)), starts, ends
        state, passed = np.full(len(starts), self.start, np.int64), np.zeros(len(starts), np.int64)
        while len(which):
            wanted = (state << 8) | data[at]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            known = self.edges[edge] == wanted
            edge, which, at, ends = edge[known], which[known], at[known] + 1, ends[known]
            state, passed = self.targets[edge], passed[known] + self.skips[edge]
            over = at == ends
            found = over & self.ends[state]
            out[which[found]] = passed[found] + 0
            which, at, ends, state, passed = which[~over], at[~over], ends[~over], state[~over], passed[~over] + self.ends[state[~over]]
        return out

    def term(self, ordinal: int) -> bytes:
        """The term with this ordinal."""
        state, out = self.start, bytearray()
        while True:
            if self.ends[state] and out:
                if not ordinal:
                    return bytes(out)
                ordinal -= 1
            first, last = np.searchsorted(self.edges, [state << 8, (state + 1) << 8])
            edge = first + int(np.searchsorted(self.skips[first:last], ordinal, "right")) - 1
            out.append(int(self.edges[edge]) & 255)
            ordinal -= int(self.skips[edge])
            state = int(self.targets[edge])


def build_transducer(terms: Iterable[bytes]) -> Transducer:
    """Build from distinct, non-empty terms in ascending order.

    A state is complete once a term leaves the path to it.  Then it is merged with
    an equal one, so that common endings are stored once."""
    numbers: dict[tuple, int] = {}
    path: list[tuple[bool, list]] = [(False, [])]
    last = b""

    def complete(depth: int) -> None:
        while len(path) > depth + 1:
            ends, edges = path.pop()
            state = numbers.setdefault((ends, tuple(edges)), len(numbers))
            path[-1][1].append((last[len(path) - 1], state))

    for term in terms:
        complete(len(os.path.commonprefix([last, term])))
        path.extend((False, []) for _ in range(len(term) - len(path) + 1))
        path[-1] = (True, path[-1][1])
        last = term
    complete(0)
    start = numbers.setdefault((False, tuple(path[0][1])), len(numbers))

    behind = np.zeros(len(numbers), np.int64)
    rows: list[tuple[int, int, int]] = []
    for state, (ends, edges) in enumerate(numbers):     # targets come before the states that lead to them
        passed = 0
        for byte, target in edges:
            rows.append((state << 8 | byte, target, passed))
            passed += behind[target]
        behind[state] = passed + ends
    table = np.array(rows, np.int64).reshape(-1, 3)
    return Transducer(table[:, 0].copy(), table[:, 1].copy(), table[:, 2].copy(), np.array([ends for ends, _ in numbers]), start)

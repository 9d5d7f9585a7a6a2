"""Longest-prefix normalisation through the compiled character map of a SentencePiece model.

A compiled map is the size of a trie in bytes, the trie as a double array of 32-bit units,
and the replacement texts, each ended by a zero byte.  It is unpacked once into a dictionary.
"""

from __future__ import annotations

import re

import numpy as np


def unpack(compiled: bytes) -> dict[str, str]:
    """The character sequences of a compiled map and what replaces them."""
    size = int.from_bytes(compiled[:4], "little")
    units = np.frombuffer(compiled, dtype="<u4", count=size // 4, offset=4).astype(np.int64)
    texts = compiled[4 + size:]
    below = np.arange(size // 4) ^ ((units >> 10) << np.where(units & 0x200, 8, 0))    # each node's place for children
    ends, letters = (units & 0x100) != 0, units & 0x800000FF
    children: dict[int, list[int]] = {}
    for node in np.flatnonzero((letters > 0) & (letters < 256)).tolist():
        children.setdefault(node ^ int(letters[node]), []).append(node)     # a child stands at that place, turned by its letter
    found, open_nodes = {}, [(b"", 0)]
    while open_nodes:
        key, node = open_nodes.pop()
        place = int(below[node])
        if key and ends[node]:
            start = int(units[place] & 0x7FFFFFFF)
            found[key.decode()] = texts[start:texts.index(b"\0", start)].decode()
        open_nodes.extend((key + bytes([letters[child]]), child) for child in children.get(place, ()))
    return found


class CharacterMap:
    """Replaces the longest known sequence at each position and remembers where it stood."""

    def __init__(self, rules: dict[str, str]):
        self.rules = rules
        self.longest = max(map(len, rules), default=0)
        later = {c for key in rules for c in key[1:]}
        single = {key for key in rules if len(key) == 1}

        def any_of(chars: set[str]) -> str:
            return "[" + "".join(map(re.escape, sorted(chars))) + "]"

        # a sequence of several characters can only lie where one that continues it follows
        runs = [f".{any_of(later)}+"] if later else []
        self.candidates = re.compile("|".join(runs + ([any_of(single)] if single else [])) or "(?!)", re.DOTALL)

    def apply(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the byte of ``text`` it comes from.

        All bytes of a replacement come from the first byte of what it replaces."""
        parts, sources, done, byte = [], [], 0, 0

        def keep(plain: str) -> None:
            nonlocal byte
            size = len(plain.encode())
            parts.append(plain)
            sources.append(np.arange(byte, byte + size))
            byte += size

        for match in self.candidates.finditer(text):
            at, end = match.span()
            while at < end:
                length = next((n for n in range(min(self.longest, end - at), 0, -1) if text[at:at + n] in self.rules), 0)
                if length:
                    keep(text[done:at])
                    new = self.rules[text[at:at + length]]
                    parts.append(new)
                    sources.append(np.full(len(new.encode()), byte))
                    byte += len(text[at:at + length].encode())
                    done = at + length
                at += length or 1
        keep(text[done:])
        return "".join(parts), np.concatenate([*sources, [byte]])


def single_spaces(text: str, sources: np.ndarray) -> tuple[str, np.ndarray]:
    """Leave out spaces at the start and after other spaces, with their sources."""
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    space = data == ord(" ")
    kept = ~(space & np.concatenate([[True], space[:-1]])) if len(data) else space
    return data[kept].tobytes().decode(), sources[np.append(kept, True)]

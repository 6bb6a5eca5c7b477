"""A keyed permutation over an integer range of any size (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math

_ROUNDS = 10


class FeistelCycle:
    """A secret cyclic permutation of ``range(size)``, determined by the key and tweak.

    A Feistel network permutes the range padded to the next perfect square, and is reapplied until
    the result is in range (cycle walking). Mapping each value to its successor in that permuted
    order is also a permutation, and has no fixed points.
    """

    def __init__(self, key: bytes, tweak: str, size: int):
        self._size = size
        self._radix = math.isqrt(size - 1) + 1
        self._digest_bytes = size.bit_length() // 16 + 17
        subkey = hashlib.blake2b(
            f"{tweak}:{size}".encode(), key=hashlib.sha512(key).digest()
        )
        self._keyed = hashlib.shake_256(subkey.digest())

    def step(self, value: int, n_steps: int = 1) -> int:
        """Return the value ``n_steps`` positions ahead in the cycle, or behind if negative."""
        position = self._shuffle(value, range(_ROUNDS), 1)
        return self._shuffle(
            (position + n_steps) % self._size, range(_ROUNDS - 1, -1, -1), -1
        )

    def _shuffle(self, value: int, rounds: range, sign: int) -> int:
        while True:
            halves = list(divmod(value, self._radix))
            for round_idx in rounds:
                hasher = self._keyed.copy()
                hasher.update(b"%d:%d" % (round_idx, halves[1 - round_idx % 2]))
                offset = int.from_bytes(hasher.digest(self._digest_bytes), "big")
                halves[round_idx % 2] = (
                    halves[round_idx % 2] + sign * offset
                ) % self._radix
            value = halves[0] * self._radix + halves[1]
            if value < self._size:
                return value

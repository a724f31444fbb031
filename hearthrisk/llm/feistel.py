"""Keyed permutations of integer ranges of any size, and format-preserving permutations of strings."""

import hashlib
import math
from collections.abc import Sequence

ROUNDS = 10


class KeyedPermutation:
    """A Feistel network over a square domain, restricted to the target size by cycle walking (Black and Rogaway, 2002).

    Each value is encrypted, shifted by ``step`` modulo the domain size, and decrypted. This avoids fixed points,
    which would expose the original value. Negating ``step`` gives the inverse permutation.
    """

    def __init__(self, key: bytes, step: int = 1):
        if not key:
            raise ValueError("The key must not be empty")
        self._key = hashlib.sha256(key).digest()
        self._step = step

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)``. Each (tweak, size) pair selects its own permutation."""
        encrypted = self._walk(value, size, tweak, range(ROUNDS), 1)
        return self._walk(
            (encrypted + self._step) % size, size, tweak, range(ROUNDS - 1, -1, -1), -1
        )

    def symbols[T](
        self, values: Sequence[T], alphabets: Sequence[Sequence[T]], tweak: str
    ) -> list[T]:
        """Permute a sequence as a mixed-radix number, so each symbol stays within its position's alphabet."""
        rank = 0
        for value, alphabet in zip(values, alphabets):
            rank = rank * len(alphabet) + alphabet.index(value)
        rank = self.number(rank, math.prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            rank, symbol_idx = divmod(rank, len(alphabet))
            permuted.append(alphabet[symbol_idx])
        return permuted[::-1]

    def _walk(self, value: int, size: int, tweak: str, rounds: range, sign: int) -> int:
        modulus = math.isqrt(size - 1) + 1
        digest_bytes = modulus.bit_length() // 8 + 16
        prefix = self._key + f"{tweak}:{size:x}:".encode()
        while True:
            halves = list(divmod(value, modulus))
            for round_idx in rounds:
                target, source = round_idx % 2, 1 - round_idx % 2
                digest = hashlib.shake_256(
                    prefix + b"%x:%x" % (round_idx, halves[source])
                ).digest(digest_bytes)
                halves[target] = (
                    halves[target] + sign * int.from_bytes(digest)
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < size:
                return value

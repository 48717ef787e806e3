"""Keyed permutations of arbitrary integer ranges (Black and Rogaway, 2002)."""

from __future__ import annotations

import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A Feistel network with an HMAC-SHA-512 round function. Each size and ``tweak`` selects its own permutation."""

    key: bytes = field(repr=False)
    backwards: bool = False

    def inverse(self) -> FeistelCipher:
        return replace(self, backwards=not self.backwards)

    def permute(self, value: int, size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(size)`` by cycle walking over the smallest square domain that covers it."""
        if not 0 <= value < size:
            raise ValueError("The value lies outside the range to permute")
        modulus = math.isqrt(size - 1) + 1
        rounds, sign = (
            (range(ROUNDS)[::-1], -1) if self.backwards else (range(ROUNDS), 1)
        )
        while True:
            halves = list(divmod(value, modulus))
            for round_idx in rounds:
                target = round_idx % 2
                digest = hmac.digest(
                    self.key,
                    f"{tweak}|{size}|{round_idx}|{halves[1 - target]}".encode(),
                    "sha512",
                )
                halves[target] = (
                    halves[target] + sign * int.from_bytes(digest)
                ) % modulus
            value = halves[0] * modulus + halves[1]
            if value < size:
                return value

    def permute_symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as a single mixed-radix integer, so each symbol stays within its own alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.permute(value, math.prod(map(len, alphabets)), tweak)
        result = []
        for alphabet in reversed(alphabets):
            value, digit = divmod(value, len(alphabet))
            result.append(alphabet[digit])
        return result[::-1]

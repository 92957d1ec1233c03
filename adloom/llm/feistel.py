"""Keyed permutations over arbitrary finite domains, using a Feistel network with cycle walking.

See Black and Rogaway, "Ciphers with arbitrary finite domains" (2002).
"""

import hashlib
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

_NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A tweakable cipher with one permutation (or its inverse) per domain size and ``tweak``."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute ``value`` within ``range(domain_size)``.

        The network defines a secret cyclic order, and each value maps to its successor.
        Unlike the network itself, this has no fixed points when ``domain_size`` is above 1.
        """
        secret = hashlib.sha256(self.key).digest() + f"{tweak}:{domain_size:x}".encode()
        position = _cycle_walk(secret, value, domain_size, backwards=False) + (
            -1 if self.inverse else 1
        )
        return _cycle_walk(secret, position % domain_size, domain_size, backwards=True)

    def permute_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a record as one mixed-radix integer. Each value must be in its field's domain."""
        encoded = 0
        for value, domain in zip(values, domains, strict=True):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.permute(encoded, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            encoded, index = divmod(encoded, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]


def _cycle_walk(secret: bytes, value: int, domain_size: int, backwards: bool) -> int:
    """Apply the network over the smallest enclosing square domain until the result is in range."""
    modulus = math.isqrt(domain_size - 1) + 1

    def round_function(round_index: int, half: int) -> int:
        hasher = hashlib.shake_256(b"%b:%d:%x" % (secret, round_index, half))
        return int.from_bytes(hasher.digest(modulus.bit_length() // 8 + 16), "big")

    while True:
        left, right = divmod(value, modulus)
        if backwards:
            for round_index in reversed(range(_NUM_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
        else:
            for round_index in range(_NUM_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
        if (value := left * modulus + right) < domain_size:
            return value

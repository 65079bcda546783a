"""Texts that the tests make up."""

import random


def words(seed: int, n: int) -> str:
    """Made-up prose for the tests: ``n`` words from a vocabulary of 3,000."""
    pick = random.Random(seed)
    return " ".join(f"w{pick.randrange(3000)}" for _ in range(n))

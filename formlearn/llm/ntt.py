"""Batched exact matching of blocks against windows using number-theoretic transforms (NTT).

A block matches at a shift if and only if the sum of squared differences there is zero. That sum
expands to two sums of squares minus twice a cross-correlation, which one convolution computes for
all shifts. Arrays hold one block or window per column, so every step is vectorised across them.
"""

import numpy as np

# Primes below 2^31 of the form k * 2^26 + 1, each with a primitive root.
_PRIMES_AND_ROOTS = ((2_013_265_921, 31), (1_811_939_329, 13), (469_762_049, 3))
MAX_WINDOW = 2**26


def find_occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a (shift, column) mask of where each block matches its window.

    Values must be non-negative integers. Sums are checked modulo enough primes for their product
    to exceed any possible sum, so there are no false positives.
    """
    if len(windows) > MAX_WINDOW:
        raise ValueError(f"A window can hold at most {MAX_WINDOW:,} values.")
    blocks = blocks.astype(np.uint64)
    windows = windows.astype(np.uint64)
    remaining_bound = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
    is_zero = np.ones((len(windows) - len(blocks) + 1, blocks.shape[1]), bool)
    for prime, root in _PRIMES_AND_ROOTS:
        if remaining_bound and is_zero.any():
            is_zero &= squared_differences(blocks, windows, prime, root) == 0
            remaining_bound //= prime
    return is_zero


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int, root: int
) -> np.ndarray:
    """Return the sum of (block - window)² modulo `prime` for each shift and column."""
    size, width = len(blocks), len(windows)
    n = 1 << (width - 1).bit_length()
    powers = _modular_powers(pow(root, (prime - 1) // n, prime), n, prime)
    spectra = [
        _forward_ntt(_reduce_mod(operand, prime), powers, prime)
        for operand in (blocks[::-1], windows)
    ]
    convolved = _inverse_ntt(_reduce_mod(spectra[0] * spectra[1], prime), powers, prime)
    cross_terms = convolved[size - 1 : width] * (-2 * pow(n, -1, prime) % prime)

    prefix_sums = np.zeros((width + 1, windows.shape[1]), np.uint64)
    np.cumsum(_reduce_mod(windows * windows, prime), axis=0, out=prefix_sums[1:])
    squares = (
        prefix_sums[size:]
        - prefix_sums[:-size]
        + _reduce_mod(blocks * blocks, prime).sum(axis=0)
    )
    return _reduce_mod(squares + cross_terms, prime)


def _reduce_mod(values: np.ndarray, prime: int) -> np.ndarray:
    # NumPy vectorises division by a constant, but not the remainder.
    return values - values // prime * prime


def _modular_powers(base: int, n: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < n:
        powers = np.append(
            powers, _reduce_mod(powers * pow(base, len(powers), prime), prime)
        )
    return powers


def _butterfly_operands(
    values: np.ndarray, stride: int, powers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return views of the row pairs that are `stride` apart, and each pair's twiddle factor."""
    pairs = values.reshape(-1, 2, stride, values.shape[1])
    return pairs[:, 0], pairs[:, 1], powers[:: len(pairs)][:stride, None]


def _forward_ntt(columns: np.ndarray, powers: np.ndarray, prime: int) -> np.ndarray:
    """Return the NTT of the zero-padded columns, in bit-reversed order."""
    values = np.pad(columns, ((0, len(powers) - len(columns)), (0, 0))).copy(order="C")
    for stage in reversed(range(len(powers).bit_length() - 1)):
        low, high, twiddles = _butterfly_operands(values, 1 << stage, powers)
        total = low + high
        difference = (low + prime - high) * twiddles
        low[...], high[...] = _reduce_mod(total, prime), _reduce_mod(difference, prime)
    return values


def _inverse_ntt(values: np.ndarray, powers: np.ndarray, prime: int) -> np.ndarray:
    """Invert `_forward_ntt` in place, without normalising by the transform length."""
    inverses = np.roll(powers[::-1], 1)
    for stage in range(len(powers).bit_length() - 1):
        low, high, twiddles = _butterfly_operands(values, 1 << stage, inverses)
        product = _reduce_mod(high * twiddles, prime)
        low[...], high[...] = _reduce_mod(low + product, prime), _reduce_mod(
            low + prime - product, prime
        )
    return values

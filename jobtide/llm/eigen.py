"""Eigenvalues and eigenvectors of a symmetric integer matrix, from its exact characteristic polynomial.

The matrix must have no negative eigenvalue, as scatter matrices have none.
Work grows with the fourth power of its size: seconds at 64 rows, minutes at 200.
"""

from __future__ import annotations

from decimal import Decimal, localcontext
from math import prod

import numpy as np


def primes(count: int) -> list[int]:
    """The largest primes below 2^31; products of two residues then fit in 64 bits."""
    found, end = [], 1 << 31
    small = np.arange(2, 46342)
    small = small[[all(n % d for d in range(2, int(n ** 0.5) + 1)) for n in small.tolist()]]
    while len(found) < count:
        sieve = np.ones(1 << 15, bool)
        start = end - len(sieve)
        for p in small.tolist():
            sieve[-start % p::p] = False
        found += (start + np.flatnonzero(sieve)[::-1]).tolist()
        end = start
    return found[:count]


def _hessenberg(residues: np.ndarray, modulus: np.ndarray) -> np.ndarray:
    """Similar matrices that are zero below the first subdiagonal, one for each modulus."""
    h, each = residues.copy(), np.arange(len(residues))
    wide = modulus[:, None, None]
    for m in range(1, h.shape[1] - 1):
        pivot = m + (h[:, m:, m - 1] != 0).argmax(axis=1)
        rows = h[each, pivot].copy()
        h[each, pivot] = h[:, m]
        h[:, m] = rows
        columns = h[each, :, pivot].copy()
        h[each, :, pivot] = h[:, :, m]
        h[:, :, m] = columns
        inverse = np.array([pow(int(x), -1, int(p)) if x else 0 for x, p in zip(h[:, m, m - 1], modulus)])
        factors = h[:, m + 1:, m - 1] * inverse[:, None] % modulus[:, None]
        h[:, m + 1:] = (h[:, m + 1:] - factors[:, :, None] * h[:, m, None]) % wide
        h[:, :, m] = (h[:, :, m] + (h[:, :, m + 1:] * factors[:, None] % wide).sum(axis=2)) % modulus[:, None]
    return h


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """The coefficients of det(xI - matrix), constant first.

    Found modulo enough primes for the largest possible coefficient and put
    together by the Chinese remainder theorem. The eigenvalues are not negative
    and sum to the trace, which bounds the coefficients.
    """
    size = len(matrix)
    trace = sum(matrix[i][i] for i in range(size))
    modulus = primes(((trace // size + 2) ** size).bit_length() // 30 + 2)
    p = np.array(modulus, np.int64)
    h = _hessenberg(np.array([[[x % m for x in row] for row in matrix] for m in modulus], np.int64), p)
    p = p[:, None]
    partial = np.zeros((size + 1, len(modulus), size + 1), np.int64)  # of the leading rows and columns
    partial[0, :, 0] = 1
    for k in range(1, size + 1):
        partial[k, :, 1:] = partial[k - 1, :, :-1]
        below = np.ones_like(p)
        for i in range(k - 1, -1, -1):
            partial[k] = (partial[k] - h[:, i, k - 1, None] * below % p * partial[i]) % p
            below = below * h[:, i, i - 1, None] % p
    whole = prod(modulus)
    weights = [whole // m * pow(whole // m, -1, m) for m in modulus]
    sums = [sum(w * r for w, r in zip(weights, column)) % whole for column in partial[size].T.tolist()]
    return [s - whole if s > whole // 2 else s for s in sums]


def _roots_above(coefficients: list[int], at: int) -> int:
    """How many roots are larger than ``at``: the sign changes after a shift, as all roots are real."""
    c = coefficients.copy()
    for i in range(len(c) - 1):
        for j in range(len(c) - 2, i - 1, -1):
            c[j] += at * c[j + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(coefficients: list[int], count: int, bits: int = 160) -> tuple[list[int], int]:
    """The ``count`` largest positive roots, falling, each as often as it occurs: whole numbers to be divided by 2^shift.

    Intervals are halved until each holds one root or is as small as the unit;
    the rest is decided by the polynomial's sign.
    """
    degree = len(coefficients) - 1
    trace = -coefficients[-2]
    shift = max(0, bits - trace.bit_length())
    fine = [c << shift * (degree - i) for i, c in enumerate(coefficients)]
    found: list[int] = []

    def sign(at: int) -> int:
        value = 0
        for c in reversed(fine):
            value = value * at + c
        return (value > 0) - (value < 0)

    parts = [(0, (trace << shift) + 1, _roots_above(fine, 0), 0)]
    while parts and len(found) < count:
        low, high, above_low, above_high = parts.pop()
        inside = above_low - above_high
        while inside == 1 and high - low > 1:
            middle = (low + high) // 2
            now = sign(middle)
            if now == 0:
                low, high = middle - 1, middle
            elif (now < 0) == (above_low % 2 == 1):  # no root between low and the middle
                low = middle
            else:
                high = middle
        if high - low == 1:
            found += [high] * inside
        elif inside:
            middle = (low + high) // 2
            above = _roots_above(fine, middle)
            parts += [(low, middle, above_low, above), (middle, high, above, above_high)]
    return found[:count], shift


def _solve(matrix: np.ndarray, right: np.ndarray, least: Decimal) -> np.ndarray:
    """Solve a system of Decimals by elimination; pivots of a singular matrix are taken as ``least``."""
    m, size = np.column_stack([matrix, right]), len(matrix)
    for k in range(size):
        pivot = k + int(np.abs(m[k:, k]).argmax())
        m[[k, pivot]] = m[[pivot, k]]
        if abs(m[k, k]) < least:
            m[k, k] = least
        m[k + 1:, k + 1:] -= (m[k + 1:, k, None] / m[k, k]) * m[k, None, k + 1:]
    out = m[:, size].copy()
    for k in range(size - 1, -1, -1):
        out[k] = (out[k] - m[k, k + 1:size] @ out[k + 1:]) / m[k, k]
    return out


def principal_components(matrix: list[list[int]], count: int) -> tuple[list[Decimal], np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors as columns.

    Each vector lies in the null space of the matrix less its eigenvalue. Inverse
    iteration finds it in one step, as eigenvalues have more than 40 right digits.
    Vectors of equal eigenvalues are orthogonal. Fewer come back where fewer
    eigenvalues are positive.
    """
    trace = sum(matrix[i][i] for i in range(len(matrix)))
    if trace <= 0:
        return [], np.zeros((len(matrix), 0))
    roots, shift = largest_roots(characteristic_polynomial(matrix), count)
    with localcontext(prec=110):
        values = [Decimal(r) / (1 << shift) for r in roots]
        exact = np.array([[Decimal(x) for x in row] for row in matrix], object)
        draw, vectors = np.random.default_rng(7), []
        for value in values:
            shifted = exact - np.diag([value] * len(matrix))
            vector = np.array([Decimal(float(x)) for x in draw.standard_normal(len(matrix))], object)
            for known in vectors:
                vector = vector - (known @ vector) * known
            vector = _solve(shifted, vector, Decimal(trace).scaleb(-90))
            vector = vector / (vector @ vector).sqrt()
            for known in vectors:
                vector = vector - (known @ vector) * known
            vectors.append(vector / (vector @ vector).sqrt())
        return values, np.array(vectors, object).T.astype(float)

"""Eigenvalues and eigenvectors of a symmetric integer matrix, free of rounding until the last step.

The characteristic polynomial is found modulo many primes, by reduction to
Hessenberg form, and put together by the Chinese remainder theorem. All its
roots are real, so Descartes' rule of signs counts those above any number
exactly, equal ones included; halving the range isolates each. An eigenvector
is the null space of the matrix less its root, found by inverse iteration.
"""

from __future__ import annotations

import math
from decimal import Decimal, localcontext

import numpy as np

#: Binary places of a root, and decimal digits of the inverse iteration.
PLACES, DIGITS = 96, 60


def _is_prime(n: int) -> bool:
    """Exact for numbers below 2**31."""
    odd = n - 1
    twos = (odd & -odd).bit_length() - 1
    odd >>= twos
    for base in (2, 3, 5, 7):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def primes_above(bound: int) -> list[int]:
    """The largest primes below 2**31 whose product exceeds `bound`."""
    found, product, n = [], 1, 2**31 - 1
    while product <= bound:
        if _is_prime(n):
            found.append(n)
            product *= n
        n -= 2
    return found


def _hessenberg(h: np.ndarray, p: np.ndarray) -> None:
    """Bring each matrix of `h` (prime, row, column) to Hessenberg form modulo its prime, in place."""
    each, size = np.arange(len(h)), h.shape[1]
    column, square = p[:, None], p[:, None, None]
    for k in range(size - 2):
        pivot = k + 1 + (h[:, k + 1 :, k] != 0).argmax(axis=1)
        h[each, pivot], h[:, k + 1] = h[:, k + 1].copy(), h[each, pivot]
        h[each, :, pivot], h[:, :, k + 1] = h[:, :, k + 1].copy(), h[each, :, pivot]
        inverse = np.array([pow(int(v), -1, int(m)) if v else 0 for v, m in zip(h[:, k + 1, k], p)], np.uint64)
        factor = h[:, k + 2 :, k] * inverse[:, None] % column
        h[:, k + 2 :] = (h[:, k + 2 :] + (square - factor[:, :, None]) * h[:, None, k + 1] % square) % square
        h[:, :, k + 1] = (h[:, :, k + 1] + (h[:, :, k + 2 :] * factor[:, None] % square).sum(axis=2)) % column


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """Coefficients of det(x - matrix), the constant first, of a symmetric matrix without negative eigenvalues."""
    size = len(matrix)
    # The coefficients' absolute values add up to the product of (1 + root), which is largest for equal roots.
    bound = (1 + -(-sum(matrix[i][i] for i in range(size)) // max(size, 1))) ** size
    primes = primes_above(2 * bound)
    p = np.array(primes, np.uint64)
    h = np.array([[[v % m for v in row] for row in matrix] for m in primes], np.uint64).reshape(len(primes), size, size)
    _hessenberg(h, p)
    # minors[:, k] is the polynomial of the leading k rows and columns.
    minors = np.zeros((len(p), size + 1, size + 1), np.uint64)
    minors[:, 0, 0] = 1
    column, square = p[:, None], p[:, None, None]
    below = np.zeros((len(p), 0), np.uint64)  # products of the entries below the diagonal, from each row to the last
    for k in range(size):
        if k:
            below = np.concatenate([below, np.ones((len(p), 1), np.uint64)], axis=1) * h[:, k, k - 1, None] % column
        factor = np.concatenate([h[:, :k, k] * below % column, h[:, k, k, None]], axis=1)
        less = (minors[:, : k + 1] * factor[:, :, None] % square).sum(axis=1) % column
        minors[:, k + 1, 1:] = minors[:, k, :-1]
        minors[:, k + 1] = (minors[:, k + 1] + column - less) % column
    product = math.prod(primes)
    parts = [product // m * pow(product // m, -1, m) for m in primes]
    found = [sum(int(r) * part for r, part in zip(rest, parts)) % product for rest in minors[:, size].T]
    return [c - product if 2 * c > product else c for c in found]


def _roots_above(polynomial: list[int], x: int) -> int:
    """How many roots exceed `x`: the changes of sign in the polynomial's coefficients around `x`."""
    c = polynomial[::-1]
    for end in range(len(c), 1, -1):
        for i in range(1, end):
            c[i] += c[i - 1] * x
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value(polynomial: list[int], x: int) -> int:
    total = 0
    for c in reversed(polynomial):
        total = total * x + c
    return total


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest positive roots, falling, times 2**PLACES and rounded up; equal ones are repeated."""
    degree = len(polynomial) - 1
    fine = [c << PLACES * (degree - i) for i, c in enumerate(polynomial)]
    top = -polynomial[-2] << PLACES if degree else 0  # the sum of the roots
    found: list[int] = []
    for k in range(min(count, _roots_above(fine, 0))):
        low, high, above_low, above_high = 0, found[-1] if found else top, None, None
        while high - low > 1 and (above_low, above_high) != (k + 1, k):
            middle = (low + high) // 2
            above = _roots_above(fine, middle)
            if above > k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        while high - low > 1:
            # A single root in between. With k roots above it, the sign just above it is that of (-1) ** k.
            middle = (low + high) // 2
            if _value(fine, middle) * (-1) ** k >= 0:
                high = middle
            else:
                low = middle
        found.append(high)
    return found


def _solver(matrix: np.ndarray):
    """Solves matrix @ x = b by elimination; a pivot of zero counts as next to zero."""
    a, size, steps = matrix.copy(), len(matrix), []
    least = max(abs(a).max(), Decimal(1)) * Decimal(10) ** -DIGITS
    for k in range(size):
        pivot = k + int(abs(a[k:, k]).argmax())
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or least
        factor = a[k + 1 :, k] / a[k, k]
        a[k + 1 :, k:] -= factor[:, None] * a[k, k:]
        steps.append((pivot, factor))

    def solve(b: np.ndarray) -> np.ndarray:
        x = b.copy()
        for k, (pivot, factor) in enumerate(steps):
            x[[k, pivot]] = x[[pivot, k]]
            x[k + 1 :] -= factor * x[k]
        for k in range(size - 1, -1, -1):
            x[k] = (x[k] - (a[k, k + 1 :] * x[k + 1 :]).sum()) / a[k, k]
        return x

    return solve


def eigenvectors(matrix: list[list[int]], roots: list[int]) -> np.ndarray:
    """A unit eigenvector (row) for each of `roots`, as `largest_roots` gives them; those of equal roots are orthogonal."""
    size, random = len(matrix), np.random.default_rng(11)
    found: list[np.ndarray] = []
    with localcontext(prec=DIGITS):
        exact = np.array([[Decimal(v) for v in row] for row in matrix], object).reshape(size, size)
        for root in roots:
            shifted = exact.copy()
            shifted[range(size), range(size)] -= Decimal(root) / Decimal(2**PLACES)
            solve = _solver(shifted)
            x = np.array([Decimal(v) for v in random.normal(size=size).tolist()], object)
            for _ in range(3):
                x = solve(x)
                for _ in range(2):
                    x /= (x * x).sum().sqrt()
                    for other in found:
                        x -= (x * other).sum() * other
                x /= (x * x).sum().sqrt()
            found.append(x)
    return np.array(found, float).reshape(len(roots), size)

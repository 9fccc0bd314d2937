"""Singular values and right singular vectors of a small matrix, by way of a bidiagonal one.

Householder reflections make the matrix bidiagonal, the dqds recurrence finds
the squares of its singular values, small ones to full relative accuracy, and
a twisted factorisation at each of these gives its vector without solving for
the others.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(np.float64).eps
CLOSE = 1e-3  # squares nearer to each other than this share of their size need vectors made orthogonal


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and superdiagonal of a bidiagonal B, and V, with B = U' matrix V for some orthogonal U."""
    work, size = np.array(matrix, np.float64), len(matrix)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        norm = np.linalg.norm(x)
        if norm == 0:
            return None
        v = x.copy()
        v[0] += np.copysign(norm, x[0])
        return v / np.linalg.norm(v)

    for i in range(size - 1):
        v = reflector(work[i:, i])
        if v is not None:
            work[i:, i:] -= 2 * np.outer(v, v @ work[i:, i:])
        v = reflector(work[i, i + 1 :])
        if v is not None:
            work[i:, i + 1 :] -= 2 * np.outer(work[i:, i + 1 :] @ v, v)
            right[:, i + 1 :] -= 2 * np.outer(right[:, i + 1 :] @ v, v)
    return np.diag(work).copy(), np.diag(work, 1).copy(), right


def _dqds(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], bool]:
    """One step on the squares q and e; the last value of q is negative if only it failed."""
    new_q, new_e, d = [], [], q[0] - shift
    for i, off in enumerate(e):
        if d < 0:
            return q, e, False
        total = d + off
        ratio = q[i + 1] / total if total else 0.0
        new_q.append(total)
        new_e.append(off * ratio)
        d = d * ratio - shift
    return [*new_q, d], new_e, True


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of a bidiagonal matrix, largest first."""
    q, e, moved, found = (diagonal**2).tolist(), (above**2).tolist(), 0.0, []
    while q:
        small = EPS * (moved + q[-1])
        if len(q) == 1 or e[-1] <= small and e[-1] * q[-1] <= small**2:
            found.append(moved + q.pop())
            e = e[:-1]
            continue
        if 1.5 * q[0] < q[-1]:  # the smallest values come out fastest at the end
            q, e = q[::-1], e[::-1]
        a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
        shift = max((a * b - c) / ((a + b + np.hypot(a - b, 2 * np.sqrt(c))) / 2), 0.0)  # of the last two alone
        for _ in range(4):
            new_q, new_e, whole = _dqds(q, e, shift)
            if whole and new_q[-1] >= 0:
                break
            shift = max(shift + new_q[-1], 0.0) if whole else shift / 4  # a failure at the end gives a lower bound
        else:
            shift = 0.0
            new_q, new_e, _ = _dqds(q, e, shift)
        q, e, moved = new_q, new_e, moved + shift
    return np.sort(found)[::-1]


def twisted_vector(
    diagonal: np.ndarray, above: np.ndarray, square: float, others: np.ndarray
) -> tuple[np.ndarray, float]:
    """Unit right singular vector at ``square``, orthogonal to the rows of ``others``, and the square refined.

    The matrix B'B less the square is factorised from both ends; they meet at the
    place where the remainder is least, and the vector follows from there."""
    n, d = len(diagonal), diagonal**2
    ratio, tiny = above / diagonal[:-1], EPS * max(square, EPS)
    for _ in range(2):
        s, p = np.empty(n), np.empty(n)
        down, up = np.empty(n - 1), np.empty(n - 1)
        s[0], p[-1] = -square, d[-1] - square
        for i in range(n - 1):
            down[i] = diagonal[i] * above[i] / (s[i] + d[i] or tiny)
            s[i + 1] = down[i] * ratio[i] * s[i] - square
        for i in range(n - 2, -1, -1):
            p[i + 1] = p[i + 1] or tiny
            t = d[i] / (above[i] ** 2 + p[i + 1] or tiny)
            up[i] = ratio[i] * t
            p[i] = p[i + 1] * t - square
        remainder = s + p + square
        for twist in np.argsort(np.abs(remainder), kind="stable").tolist():
            z = np.zeros(n)
            z[twist] = 1.0
            for i in range(twist - 1, -1, -1):
                z[i] = -down[i] * z[i + 1]
            for i in range(twist, n - 1):
                z[i + 1] = -up[i] * z[i]
            size = np.linalg.norm(z)
            unit = z / size
            for _ in range(2):
                unit = unit - others.T @ (others @ unit)
            left = np.linalg.norm(unit)
            if left > 0.1:
                break
        square += remainder[twist] / size**2
    unit /= left
    for _ in range(3 if len(others) else 0):  # inverse iteration, as squares that are close share their first vectors
        pivot = s + d
        pivot[pivot == 0] = tiny
        for i in range(n - 1):
            unit[i + 1] -= down[i] * unit[i]
        unit /= pivot
        for i in range(n - 2, -1, -1):
            unit[i] -= down[i] * unit[i + 1]
        for _ in range(2):
            unit /= np.linalg.norm(unit)
            unit -= others.T @ (others @ unit)
        unit /= np.linalg.norm(unit)
    return unit, square


def right_singular(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Squares of the ``most`` largest singular values, largest first, and their right vectors as rows.

    Values that are zero to rounding are left out."""
    if len(matrix) == 1:
        squares, vectors = matrix[0] ** 2, np.ones((1, 1))
        return (squares, vectors) if squares[0] > 0 else (squares[:0], vectors[:0])
    scale = np.abs(matrix).max()
    if scale == 0:
        return np.zeros(0), np.zeros((0, len(matrix)))
    diagonal, above, right = bidiagonalise(matrix / scale)
    floor = EPS * np.sqrt((diagonal**2).sum() + (above**2).sum())
    diagonal = np.where(np.abs(diagonal) < floor, floor, diagonal)
    squares = squared_singular_values(diagonal, above)
    squares = squares[squares > (len(matrix) * floor) ** 2][:most]
    vectors = np.zeros((len(squares), len(matrix)))
    for i, square in enumerate(squares):
        close = np.flatnonzero(squares[:i] - square < CLOSE * square)
        vectors[i], _ = twisted_vector(diagonal, above, square, vectors[close])
    return squares * scale**2, vectors @ right.T

"""Singular values and right singular vectors of a small square matrix, without forming its Gram matrix.

Householder reflections reduce the matrix to bidiagonal form (Golub and Kahan, 1965). The differential qd algorithm
with shifts (dqds) computes even the smallest singular values to full relative accuracy (Fernando and Parlett, 1994),
and a twisted factorisation gives the corresponding vectors (Dhillon and Parlett, 2004).

A bidiagonal ``B`` is stored as its ``diagonal`` and ``superdiagonal``. Their squares are the qd arrays ``q`` and ``e``.
"""

import math
from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps
# Effective zero for a matrix scaled to unit magnitude: negligible, but large enough to square and divide by safely.
_TINY = _EPS**4
# Vectors are explicitly reorthogonalised when the relative gap between their eigenvalues is below this.
_CLUSTER_GAP = 1e-3
_INVERSE_ITERATIONS = 4
_MAX_SWEEPS_PER_VALUE = 500


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return ``v`` such that ``I - v v'`` reflects the vector onto the first axis, or zero if it is already aligned."""
    if np.linalg.norm(vector[1:]) <= _TINY:
        return np.zeros_like(vector)
    reflector = vector.copy()
    reflector[0] += math.copysign(np.linalg.norm(vector), vector[0])
    return reflector * (math.sqrt(2) / np.linalg.norm(reflector))


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor ``matrix = U B V'`` with orthogonal ``U`` and ``V``. Return the two diagonals of ``B``, and ``V``."""
    work = matrix.astype(float)
    right_basis = np.eye(len(matrix))
    for step in range(len(matrix) - 1):
        submatrix = work[step:, step:]
        reflector = _householder_vector(work[step:, step])
        submatrix -= np.outer(reflector, reflector @ submatrix)
        reflector = _householder_vector(submatrix[0, 1:])
        for columns in (submatrix[:, 1:], right_basis[:, step + 1 :]):
            columns -= np.outer(columns @ reflector, reflector)
    return np.diag(work), np.diag(work, 1), right_basis


def _dqds_sweep(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float], float] | None:
    """Return the shifted qd arrays and an upper bound on their smallest eigenvalue, or None if it would be negative."""
    new_q, new_e, min_pivot = [], [], q[0] - shift
    pivot = min_pivot
    for q_next, e_i in zip(q[1:], e):
        if pivot < 0:
            return None
        new_q.append(pivot + e_i)
        new_e.append(q_next * (e_i / new_q[-1]))
        pivot = q_next * (pivot / new_q[-1]) - shift
        min_pivot = min(min_pivot, pivot)
    return ([*new_q, pivot], new_e, min_pivot) if pivot >= 0 else None


def squared_singular_values(
    diagonal: np.ndarray, superdiagonal: np.ndarray
) -> np.ndarray:
    """Return the eigenvalues of ``B'B`` in descending order.

    Shifts converge to the smallest eigenvalue, and the qd arrays are split at negligible off-diagonal entries.
    """
    eigenvalues = []
    blocks = [((diagonal**2).tolist(), (superdiagonal**2).tolist(), 0.0)]
    while blocks:
        q, e, total_shift = blocks.pop()
        bound, margin = 0.0, 0.5
        for _ in range(_MAX_SWEEPS_PER_VALUE * len(q)):
            if not e:
                eigenvalues.append(q[0] + total_shift)
                break
            if (min_e := min(e)) <= max(_EPS**2 * total_shift, _TINY**2):
                split = e.index(min_e) + 1
                blocks += [
                    (q[:split], e[: split - 1], total_shift),
                    (q[split:], e[split:], total_shift),
                ]
                break
            shift = bound * (1 - margin)
            if sweep_result := _dqds_sweep(q, e, shift):
                (q, e, bound), total_shift, margin = (
                    sweep_result,
                    total_shift + shift,
                    margin / 4,
                )
            elif margin < 0.5:
                margin = 0.5
            else:
                bound /= 4
        else:
            raise ArithmeticError("The qd sweeps do not converge.")
    return np.sort(eigenvalues)[::-1]


@dataclass(frozen=True)
class _Twisted:
    """Twisted factorisation ``B'B - shift = N D N'``: ``N`` is ``lower`` bidiagonal up to ``twist``, then ``upper``."""

    lower: np.ndarray
    upper: np.ndarray
    pivots: np.ndarray
    twist: int

    @classmethod
    def of(
        cls, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float
    ) -> "_Twisted":
        """Combine the forward and backward factorisations at the index that minimises the twist pivot's magnitude."""
        q = (diagonal**2).tolist()
        e = (superdiagonal**2).tolist()
        shift = float(shift)
        d_plus = []
        d_minus = []
        forward_aux = [-shift]
        backward_aux = [q[-1] - shift]
        for q_i, e_i in zip(q, e):
            d_plus.append(q_i + forward_aux[-1] or _EPS**2 * shift)
            forward_aux.append(e_i * (forward_aux[-1] / d_plus[-1]) - shift)
        for q_i, e_i in zip(q[-2::-1], e[::-1]):
            d_minus.append(e_i + backward_aux[-1] or _EPS**2 * shift)
            backward_aux.append(
                q_i * (backward_aux[-1] / d_minus[-1] if e_i else 1) - shift
            )
        gamma = np.add(forward_aux, backward_aux[::-1]) + shift
        twist = int(np.abs(gamma).argmin())
        off_diagonal = diagonal[:-1] * superdiagonal
        pivots = np.array(
            [*d_plus[:twist], gamma[twist] or _EPS**2 * shift, *d_minus[::-1][twist:]]
        )
        return cls(off_diagonal / d_plus, off_diagonal / d_minus[::-1], pivots, twist)

    def _outwards(self, vector: np.ndarray) -> np.ndarray:
        for i in range(self.twist - 1, -1, -1):
            vector[i] -= self.lower[i] * vector[i + 1]
        for i in range(self.twist + 1, len(vector)):
            vector[i] -= self.upper[i - 1] * vector[i - 1]
        return vector / np.linalg.norm(vector)

    def null_vector(self) -> np.ndarray:
        """Return the normalised solution for the basis vector at ``twist``, an eigenvector if that pivot is tiny."""
        return self._outwards((np.arange(len(self.pivots)) == self.twist).astype(float))

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        """Solve ``N D N' x = rhs`` and return ``x`` normalised to unit length."""
        vector = rhs.copy()
        for i in range(self.twist):
            vector[i + 1] -= self.lower[i] * vector[i]
        for i in range(len(vector) - 1, self.twist, -1):
            vector[i - 1] -= self.upper[i - 1] * vector[i]
        return self._outwards(vector / self.pivots)


def right_singular_vectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return unit eigenvectors of ``B'B`` as rows, given its largest positive eigenvalues in descending order."""
    vectors = np.zeros((len(eigenvalues), len(diagonal)))
    rng = np.random.default_rng(0)
    for i, eigenvalue in enumerate(eigenvalues):
        cluster = vectors[:i][eigenvalues[:i] - eigenvalue < _CLUSTER_GAP * eigenvalue]
        vector = _Twisted.of(diagonal, superdiagonal, eigenvalue).null_vector()
        vector -= cluster @ vector @ cluster
        if np.linalg.norm(vector) < 0.9:
            # The eigenvalue is repeated and the factorisation reproduced an earlier vector. Inverse iteration with a
            # slightly larger shift converges from a random start and can reach the whole eigenspace.
            shifted = _Twisted.of(diagonal, superdiagonal, eigenvalue * (1 + 64 * _EPS))
            vector = rng.standard_normal(len(vector))
            for _ in range(_INVERSE_ITERATIONS):
                vector = shifted.solve(vector)
                vector -= cluster @ vector @ cluster
            vector -= cluster @ vector @ cluster
        vectors[i] = vector / np.linalg.norm(vector)
    return vectors


def truncated_svd(
    matrix: np.ndarray, k: int, rtol: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` singular values above ``rtol`` times the largest, and their right singular vectors as rows."""
    scale = np.abs(matrix).max(initial=0)
    if not scale:
        return np.empty(0), np.empty((0, len(matrix)))
    diagonal, superdiagonal, right_basis = bidiagonalise(matrix / scale)
    eigenvalues = squared_singular_values(diagonal, superdiagonal)
    eigenvalues = eigenvalues[eigenvalues > rtol**2 * eigenvalues[0]][:k]
    return (
        scale * np.sqrt(eigenvalues),
        right_singular_vectors(diagonal, superdiagonal, eigenvalues) @ right_basis.T,
    )

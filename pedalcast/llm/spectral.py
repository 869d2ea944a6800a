"""Symmetric eigensolver using spectral divide and conquer (Nakatsukasa and Higham, SIAM J. Sci. Comput. 2013).

The orthogonal polar factor U of A - sI has eigenvalue 1 for each eigenvalue of A above the shift s, and -1 for each
below it. So (U + I) / 2 projects onto an invariant subspace, which splits A into two blocks to solve recursively.
"""

from collections.abc import Iterator

import numpy as np

EPSILON = np.finfo(float).eps
MAX_SHIFT_ATTEMPTS = 20
SEED = 42


def eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of a symmetric matrix in descending order, and its unit eigenvectors as columns.

    Each vector's largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary basis of their eigenspace.
    """
    scale = np.abs(matrix).max(initial=0) or 1.0
    tolerance = 8 * EPSILON * np.linalg.norm(matrix / scale)
    rng = np.random.default_rng(SEED)
    values = []
    vectors = []
    blocks = [(matrix / scale, np.eye(len(matrix)))]
    while blocks:
        block, basis = blocks.pop()
        block = (block + block.T) / 2
        if np.linalg.norm(block - np.diag(block.diagonal())) <= tolerance:
            values.append(block.diagonal())
            vectors.append(basis)
        else:
            blocks += [
                (subspace.T @ block @ subspace, basis @ subspace)
                for subspace in _split_spectrum(block, tolerance, rng)
            ]
    descending_order = np.argsort(-np.concatenate(values), kind="stable")
    vectors = np.hstack(vectors)[:, descending_order]
    signs = np.where(
        vectors.max(axis=0, initial=0) >= -vectors.min(axis=0, initial=0), 1, -1
    )
    return np.concatenate(values)[descending_order] * scale, vectors * signs


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute a square matrix's orthogonal polar factor by QR-based dynamically weighted Halley iteration (QDWH).

    The weights are optimal for singular values in [`lower_bound`, 1]. Starting the bound below the rounding error of
    the entries avoids estimating the condition number, and converges in six iterations.
    """
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = EPSILON / 4
    while lower_bound < 1 - 4 * EPSILON:
        gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        a = np.sqrt(1 + gamma) + np.sqrt(
            2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * np.sqrt(1 + gamma))
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q_upper, q_lower = np.split(
            np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(len(factor))])).Q, 2
        )
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q_upper @ q_lower.T
        lower_bound *= (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def _split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> list[np.ndarray]:
    """Return orthonormal bases of two invariant subspaces. Retry if a shift on an eigenvalue leaves them coupled."""
    identity, attempts = np.eye(len(block)), []
    for shift in _candidate_shifts(block, rng):
        projector = (polar_factor(block - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if 0 < rank < len(block):
            approx_basis = np.linalg.qr(
                projector @ rng.standard_normal((len(block), rank))
            ).Q
            basis_above, basis_below = np.hsplit(
                np.linalg.qr(projector @ approx_basis, mode="complete").Q, [rank]
            )
            attempts.append(
                (
                    np.linalg.norm(basis_below.T @ block @ basis_above),
                    [basis_above, basis_below],
                )
            )
            if attempts[-1][0] <= tolerance:
                break
    coupling, bases = min(
        attempts, key=lambda attempt: attempt[0], default=(np.inf, None)
    )
    if coupling > len(block) * tolerance:
        raise np.linalg.LinAlgError("no shift divides the spectrum")
    return bases


def _candidate_shifts(block: np.ndarray, rng: np.random.Generator) -> Iterator[float]:
    """Yield the diagonal's median, then random shifts close enough to the mean eigenvalue to split the spectrum."""
    yield np.median(block.diagonal())
    mean = block.diagonal().mean()
    spread = np.linalg.norm(block - mean * np.eye(len(block))) / len(block)
    yield from mean + spread * rng.uniform(-0.5, 0.5, MAX_SHIFT_ATTEMPTS)

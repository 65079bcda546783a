"""Feature selection on a cross-product matrix: correlated pairs and orthogonal forward selection."""

from __future__ import annotations

import numpy as np

# A candidate whose residual norm falls below this share of its original norm is
# skipped. Cross-products hold squared norms in double precision, which resolves
# shares of about 1e-7; below that a residual is rounding noise.
RESIDUAL_TOLERANCE = 1e-6


def correlated_pairs(g: np.ndarray, varies: list[bool], min_abs_r: float) -> list[tuple[int, int, float]]:
    """(a, b, r) for a < b with |r| >= min_abs_r, from centred cross-products ``g``."""
    d = np.sqrt(np.clip(np.diag(g), 0.0, None))
    out = []
    k = g.shape[0]
    for a in range(k):
        if not varies[a] or d[a] == 0:
            continue
        for b in range(a + 1, k):
            if not varies[b] or d[b] == 0:
                continue
            r = float(g[a, b] / (d[a] * d[b]))
            r = max(-1.0, min(1.0, r))
            if abs(r) >= min_abs_r:
                out.append((a, b, r))
    return out


def forward_selection(
    g: np.ndarray, candidates: list[int], steps: int, n_rows: int, tolerance: float = RESIDUAL_TOLERANCE
) -> list[tuple[int, float]]:
    """Gram-Schmidt forward selection against the last variable of ``g`` (the outcome).

    ``g`` holds centred cross-products of the sensors followed by the
    outcome. Each step picks the candidate whose residual (after projecting
    out all chosen residuals) explains the most remaining outcome variation,
    score = (x.y)^2 / ((x.x)(y.y)), ties to the smaller position; then every
    residual is made orthogonal to the chosen one. ``n_rows`` centred rows span
    ``n_rows - 1`` directions, so there are no more steps than that. Returns
    (position, score).
    """
    r = g.astype(np.float64).copy()
    y = g.shape[0] - 1
    original = np.diag(g).copy()
    remaining = [c for c in candidates]
    chosen: list[tuple[int, float]] = []
    for _ in range(min(steps, n_rows - 1)):
        best, best_score = None, -1.0
        for c in remaining:
            rc = r[c, c]
            if rc <= 0 or np.sqrt(rc) < tolerance * np.sqrt(original[c]):
                continue
            ry = r[y, y]
            explained = ry <= tolerance**2 * original[y]
            score = 0.0 if explained else min(1.0, float(r[c, y] ** 2 / (rc * ry)))
            if score > best_score:
                best, best_score = c, score
        if best is None:
            break
        chosen.append((best, best_score))
        remaining.remove(best)
        pivot = r[best, :].copy()
        r = r - np.outer(pivot, pivot) / pivot[best]
    return chosen

"""Which points lie within a distance of others, for two blocks of points in memory."""

from __future__ import annotations

import numpy as np

#: Points that are compared, or found to be near or far, together.
GROUP = 32
#: Targets compared with a group at once, so that the distances stay in a core's cache.
CHUNK = 2_048
_TOL = 1e-9


def _groups(x: np.ndarray) -> np.ndarray:
    """Row numbers of close points, at most ``GROUP`` in each row of the result.

    Points are halved along their widest axis until they are few. Numbers past the end of
    ``x`` fill the groups up.
    """
    halvings = max(0, int(np.ceil(np.log2(len(x) / GROUP))))
    groups = np.arange(-(-len(x) // 2**halvings) * 2**halvings).reshape(1, -1)
    x = _filled(x, groups.size)
    for _ in range(halvings):
        points = x[groups]
        widest = np.ptp(points, axis=1).argmax(axis=1)
        along = np.take_along_axis(points, widest[:, None, None], axis=2)[:, :, 0]
        groups = np.take_along_axis(groups, along.argsort(axis=1), axis=1).reshape(2 * len(groups), -1)
    return groups


def _filled(x: np.ndarray, size: int) -> np.ndarray:
    """``x`` with copies of its last point up to ``size``."""
    return x[np.minimum(np.arange(size), len(x) - 1)]


def reached(probes: np.ndarray, targets: np.ndarray, values: np.ndarray, eps: float, smallest: bool = False) -> np.ndarray:
    """For each of ``probes`` the sum of the ``values`` of all ``targets`` within ``eps``.

    With ``smallest``, it is their smallest value, and infinite where there is no target.
    """
    nothing = np.inf if smallest else 0.0
    merge, over = (np.minimum, np.min) if smallest else (np.add, np.sum)
    theirs = _groups(targets)
    values = np.concatenate([values, np.full(theirs.size - len(targets), nothing)])[theirs]
    targets = _filled(targets, theirs.size)[theirs]
    low, high, whole = targets.min(axis=1), targets.max(axis=1), over(values, axis=1)
    ours, count = _groups(probes), len(probes)
    found = np.full(ours.size, nothing)
    probes = _filled(probes, ours.size)
    for group in ours:
        p = probes[group]
        ahead, behind = low - p.max(axis=0), p.min(axis=0) - high
        near = (np.maximum(np.maximum(ahead, behind), 0) ** 2).sum(axis=1)
        far = (np.maximum(-ahead, -behind) ** 2).sum(axis=1)
        inside = far <= (eps * (1 - _TOL)) ** 2
        found[group] = over(whole[inside], initial=nothing)
        open_ = np.flatnonzero(~inside & (near <= (eps * (1 + _TOL)) ** 2))
        for at in range(0, len(open_), CHUNK // GROUP):
            some = open_[at:at + CHUNK // GROUP]
            close, value = _close(p, targets[some].reshape(-1, p.shape[1]), eps), values[some].ravel()
            more = np.where(close, value, nothing).min(axis=1) if smallest else close @ value
            found[group] = merge(found[group], more)
    return found[:count]


def _close(p: np.ndarray, t: np.ndarray, eps: float) -> np.ndarray:
    """Whether each of ``p`` lies within ``eps`` of each of ``t``.

    |p - t|² = |p|² - 2pt + |t|² is one matrix product, but rounds differently. So pairs
    about as far apart as ``eps`` are measured again by their differences.
    """
    q, s = p - p[0], t - p[0]
    qq, ss = (q * q).sum(axis=1), np.einsum("ij,ij->i", s, s)
    beyond = np.column_stack([-2 * q, np.ones(len(q)), qq - eps**2]) @ np.vstack([s.T, ss, np.ones(len(s))])
    close = beyond <= 0
    unsure = np.abs(beyond, out=beyond) <= 1e-12 * (qq.max() + ss.max() + eps**2)
    if unsure.any():
        i, j = np.nonzero(unsure)
        close[i, j] = ((p[i] - t[j]) ** 2).sum(axis=1) <= eps**2
    return close

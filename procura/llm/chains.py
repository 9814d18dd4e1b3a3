"""Forward-backward sums over many label sequences at once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class ChainSums(NamedTuple):
    #: Natural logarithm of each sequence's sum over all label paths; 0 for an empty one.
    log_sums: np.ndarray
    #: For each position, the probability of each label; empty without the backward sweep.
    labels: np.ndarray
    #: Expected number of each step from label to label, over all sequences.
    steps: np.ndarray


def chain_sums(scores: np.ndarray, bounds: np.ndarray, start: np.ndarray, move: np.ndarray, backward: bool = True) -> ChainSums:
    """Sum over label paths; a path's weight multiplies ``start``, a ``move`` for each step and a score for each position.

    ``scores`` (positions x labels, not negative) holds all sequences one after
    another, ``bounds`` where each begins and the last ends. Positions are laid
    out by time with long sequences first, so each step is one matrix product
    over all sequences that are still running. Each step is scaled to sum to 1.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
    offsets = np.concatenate([[0], np.cumsum(running)])
    time = np.arange(len(scores)) - np.repeat(bounds[:-1], lengths)
    place = offsets[time] + np.repeat(rank, lengths)
    by_time = np.empty_like(scores)
    by_time[place] = scores
    move = move.astype(scores.dtype)

    forward, scale = np.empty_like(scores), np.empty(len(scores), scores.dtype)
    now = None
    for t, n in enumerate(running):
        at = slice(offsets[t], offsets[t] + n)
        now = by_time[at] * (start.astype(scores.dtype) if now is None else now[:n] @ move)
        total = now.sum(axis=1)
        now /= total[:, None]
        forward[at], scale[at] = now, total
    logs = np.concatenate([[0.0], np.cumsum(np.log(scale[place].astype(float)))])
    log_sums = logs[bounds[1:]] - logs[bounds[:-1]]
    if not backward:
        return ChainSums(log_sums, scores[:0], np.zeros(move.shape))

    ahead = np.ones_like(scores)  # what follows each position, scaled like the forward sums
    back = move.T.copy()
    steps = np.zeros(move.shape)
    for t in range(len(running) - 1, 0, -1):
        n = running[t]
        at, before = slice(offsets[t], offsets[t] + n), slice(offsets[t - 1], offsets[t - 1] + n)
        rest = by_time[at] * ahead[at] / scale[at, None]
        ahead[before] = rest @ back
        steps += forward[before].T @ rest
    return ChainSums(log_sums, (forward * ahead)[place], steps * move)

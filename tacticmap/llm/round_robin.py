"""Closed-form deficit round-robin over token queues, so any task can start at any window.

A window is one round (Shreedhar and Varghese, "Efficient Fair Queuing Using Deficit Round Robin",
1996). Each queue is credited its quantum (its share of the window) and emits whole tokens. The
fractional remainder goes to the next queue to keep the window full, and carries over as a deficit.
Until a queue is exhausted, the deficits after any number of rounds can be computed with a single
multiplication, so partitions can be processed independently.
"""

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np


class DeficitRoundRobin:
    """Schedules queues with ``token_counts`` tokens and integer ``shares`` into equal windows.

    Rounds are grouped into phases with constant quanta. A phase ends when a queue is exhausted, and
    its quantum is redistributed among the others. Queues with a zero share are served last. Only
    the final window may be partial.
    """

    def __init__(self, token_counts: np.ndarray, shares: np.ndarray, window: int):
        if window * shares[
            shares > 0
        ].min() < shares.sum() or window < np.count_nonzero(token_counts):
            raise ValueError("every share must be worth at least one token of a window")
        first_windows = [0]
        divisors = []
        credits = []
        served = [np.zeros_like(token_counts)]
        while (remaining := token_counts - served[-1]).any():
            active = _active_shares(shares, remaining)
            quanta, divisor = active * window, int(active.sum())
            n_rounds = min(
                int(n) * divisor // int(q) for n, q in zip(remaining, quanta) if q
            )
            if not n_rounds:
                quanta, divisor, n_rounds = (
                    _allocate_final_round(shares, remaining, window),
                    1,
                    1,
                )
            credits.append(np.concatenate([[0], np.cumsum(quanta)]))
            divisors.append(divisor)
            cumulative_tokens = [
                n_rounds * credit // divisor for credit in credits[-1].tolist()
            ]
            served.append(served[-1] + np.diff(cumulative_tokens))
            first_windows.append(first_windows[-1] + n_rounds)
        self._first_windows = first_windows
        self._divisors = divisors
        self._credits = credits
        self._served = np.array(served).T

    def turns(self, queue: int, start: int, end: int) -> Iterator[tuple[int, int, int]]:
        """Yield ``(window, offset, length)`` for each chunk of a queue's range ``[start, end)``."""
        while start < end:
            phase = bisect_right(self._served[queue], start) - 1
            phase_start, phase_end = self._served[queue, phase : phase + 2].tolist()
            # Cumulative credit per round, excluding and including this queue.
            credit_lo, credit_hi = self._credits[phase][queue : queue + 2].tolist()
            divisor = self._divisors[phase]
            round_idx = (start - phase_start) * divisor // (credit_hi - credit_lo)
            while start < min(end, phase_end):
                preceding = round_idx * credit_lo // divisor
                next_preceding = (round_idx + 1) * credit_lo // divisor
                round_start = phase_start + round_idx * credit_hi // divisor - preceding
                chunk_end = min(
                    end,
                    phase_start
                    + (round_idx + 1) * credit_hi // divisor
                    - next_preceding,
                )
                if start < chunk_end:
                    offset = next_preceding - preceding + start - round_start
                    yield self._first_windows[
                        phase
                    ] + round_idx, offset, chunk_end - start
                    start = chunk_end
                round_idx += 1


def _active_shares(shares: np.ndarray, remaining: np.ndarray) -> np.ndarray:
    non_empty = (remaining > 0).astype(np.int64)
    return shares * non_empty if (shares * non_empty).any() else non_empty


def _allocate_final_round(
    shares: np.ndarray, remaining: np.ndarray, window: int
) -> np.ndarray:
    """Allocate one window across the queues, redistributing the shares of exhausted queues."""
    allocated = np.zeros_like(remaining)
    while (capacity := window - allocated.sum()) and (remaining > allocated).any():
        active = _active_shares(shares, remaining - allocated)
        quotas = np.diff(np.cumsum(active) * capacity // active.sum(), prepend=0)
        allocated += np.minimum(quotas, remaining - allocated)
    return allocated

"""Memory tuning for tasks that allocate many short-lived arrays."""

from __future__ import annotations

import gc

import numpy as np

from evenhand.cluster import register_module_by_value

register_module_by_value(__name__)

# Python may freeze a few objects on its own; loaded libraries hold far more than this threshold.
_GC_FREEZE_THRESHOLD = 10_000


def raise_malloc_threshold() -> None:
    """Raise glibc's mmap threshold so freed array memory is reused without new page faults.

    glibc retains blocks up to the size of the largest one freed so far, if below 32 MB.
    """
    np.empty(30 << 20, np.uint8)


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices``, skipping bounds checks for speed. Indices must be valid."""
    return values.take(indices, mode="wrap")


def freeze_gc_once() -> None:
    """Freeze loaded objects once per process so garbage collection after each task skips them."""
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.freeze()

"""Packing token ids leaves nothing behind, so a task's memory doesn't grow with the number of its texts."""

import gc
import tracemalloc

import numpy as np

from yojana.llm.token_files import pack


def test_packing_frees_its_working_arrays():
    ids = np.arange(100_000, dtype=np.uint32) % 50_000
    pack(ids)
    gc.collect()
    gc.disable()
    tracemalloc.start()
    try:
        for _ in range(10):
            pack(ids)
        left, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
        gc.enable()
    assert left < 100_000

"""Test that workers release memory between tasks."""

from __future__ import annotations

import subprocess
import sys
from pathlib import Path

# Retain every hundredth block to fragment the heap, so it cannot shrink from the top.
TASK_SCRIPT = """
import re
from pathlib import Path
from wearline.llm.batches import slices

def resident_kilobytes():
    return int(re.search(r"RssAnon:\\s+(\\d+)", Path("/proc/self/status").read_text())[1])

kept = [bytearray(b"x") * 50_000 for _ in range(2000)][99::100]
before = resident_kilobytes()
list(slices([], 0))
print(before - resident_kilobytes())
"""


def test_worker_releases_freed_memory_when_input_is_exhausted():
    released_kb = subprocess.check_output(
        [sys.executable, "-c", TASK_SCRIPT], cwd=Path(__file__).parents[2]
    )
    assert int(released_kb) > 50_000

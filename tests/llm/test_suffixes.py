"""Suffix orders against plain sorting."""

from __future__ import annotations

import random

import numpy as np

from clickflow.llm.suffixes import suffix_order


def test_matches_plain_sorting():
    rng = random.Random(3)
    cases = [[], [5], [1] * 40, [1, 2] * 30, [2, 1] * 30, list(range(30)), list(range(30, 0, -1))]
    cases += [[rng.randrange(kinds) for _ in range(rng.randrange(1, 60))] for kinds in (2, 3, 9) for _ in range(400)]
    for case in cases:
        assert suffix_order(np.array(case, np.int64)).tolist() == sorted(range(len(case)), key=lambda i: case[i:])

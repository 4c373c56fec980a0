"""Operators on large benchmarks and on texts with very little in common.  All texts are made up for the tests."""

import os
import random
import subprocess
import sys

import numpy as np

from ledgerlake.llm import decontaminate, passages
from ledgerlake.llm.texts import plain_bytes


def windows_in(text: str, items: dict[int, str], width: int) -> tuple[set[int], set[int]]:
    """Word numbers inside item windows, and the items, by comparing every place."""
    words, hit, found = plain_bytes(text.encode()).split(), set(), set()
    for item_id, item in items.items():
        own = plain_bytes(item.encode()).split()
        size = min(width, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            for place in range(len(words) - size + 1):
                if words[place : place + size] == own[at : at + size]:
                    hit |= set(range(place, place + size))
                    found.add(item_id)
    return hit, found


def test_windows_equal_comparing_every_place():
    """Few different words give windows that overlap, repeat, lie inside others and belong to several items."""
    rng = random.Random(3)
    items = {i: " ".join(rng.choices(["a", "B", "c,", "é"], k=rng.randint(0, 7))) for i in range(30)}
    automaton = decontaminate.ItemAutomaton([(i, t.encode()) for i, t in items.items()], 4)
    for n in (0, 1, 3, 10, 60):
        text = " ".join(rng.choices(["A", "b", "c", "É", "é", "other"], k=n))
        found = decontaminate.scan_text(automaton, text.encode())
        hit, ids = windows_in(text, items, 4)
        assert (found["n_words"], found["n_hit"], set(found["items"])) == (n, len(hit), ids)
        assert {w for run in found["word_runs"] for w in range(run["start"], run["stop"])} == hit


def test_a_full_block_of_items_takes_little_memory():
    """Four million characters of items, as many as one automaton holds, in a process of its own."""
    code = """
import random, resource
from ledgerlake.llm import decontaminate
rng = random.Random(1)
words = [f"w{i:05d}".encode() for i in range(50_000)]
items = [(i, b" ".join(rng.choices(words, k=100))) for i in range(decontaminate.BLOCK_CHARS // 700)]
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
automaton = decontaminate.ItemAutomaton(items, 10)
assert decontaminate.scan_text(automaton, items[7][1])["items"] == [7]
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True, env=env)
    assert int(out.stdout) < 700


def test_chains_with_very_different_middles_take_bounded_memory():
    """Fifty thousand different words lie between the two parts that both texts share."""
    shared = np.arange(4_000)
    x = np.concatenate([shared[:2_000], np.arange(10_000, 60_000), shared[2_000:]])
    y = np.concatenate([shared[:2_000], np.arange(100_000, 150_000), shared[2_000:]])
    places = np.concatenate([np.arange(0, 1_995, 5), np.arange(52_000, 53_995, 5)])
    assert sorted(passages.passages(x, y, places, places)) == [(0, 2_000), (52_000, 54_000)]

"""Periodic runs against brute force on made-up words."""

from __future__ import annotations

import random
import time

import pytest

from vaxpanel.llm import extraction, periodic_runs


def _brute_force(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        equal = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                run = words[start:i + q]
                if len(run) >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                    found.append((start, len(run), q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(8))
def test_runs_equal_brute_force(seed):
    rng = random.Random(seed)
    for _ in range(60):
        texts = []
        for _ in range(rng.randint(0, 5)):
            letters, words = rng.choice([1, 2, 3, 30]), []
            for _ in range(rng.randint(0, 8)):
                phrase = [b"%d" % rng.randrange(letters) for _ in range(rng.randint(1, 9))]
                words += (phrase * rng.randint(1, 9))[:rng.randint(1, 50)]
            texts.append(words)
        assert periodic_runs.find_runs(texts) == [_brute_force(words) for words in texts]


def test_texts_keep_the_first_period_of_each_run(spark):
    rows = [(1, "say  it again " * 5 + "now"), (2, None), (2, " \n"), (3, "no run here"), (4, "a " * 5), (5, "b\n" * 6)]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string"))
    got = sorted((r.doc_id, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect())
    assert got == [(1, [(0, 15, 3)], "say it again now"), (2, [], ""), (2, [], ""), (3, [], "no run here"),
                   (4, [], "a a a a a"), (5, [(0, 6, 1)], "b")]
    summary = {r.doc_id: tuple(r)[1:6] for r in periodic_runs.run_summaries(found).collect()}
    assert summary[1] == (1, 0, 15, 3, 5000) and summary[3] == (0, None, None, None, None)
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("piece", ["<svg a ", "<a b", "<div>x", "<i></b>", '<a ">" ', "<select>x", "<!-- x"])
def test_time_to_read_a_page_grows_with_its_length(piece):
    def seconds(times):
        start = time.process_time()
        extraction.leaf_blocks(piece * times)
        return time.process_time() - start

    seconds(100)
    assert seconds(40_000) < 6 * seconds(10_000) + 0.5

"""Runs of repeated words against a plain search for every period."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from orderlake.llm import repetition

PHRASES = st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=6), st.integers(1, 9), st.integers(0, 5)), max_size=6)


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, period by period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


@settings(max_examples=300, deadline=None)
@given(st.lists(PHRASES, max_size=4))
def test_runs_are_those_of_a_plain_search(texts):
    texts = [[w for phrase, times, more in text for w in phrase * times + phrase[:more]] for text in texts]
    found = repetition.find_runs([np.array(text, np.int64) for text in texts])
    expected = [(i, *run) for i, text in enumerate(texts) for run in plain_runs(text)]
    assert sorted(map(tuple, found.tolist())) == expected


def test_agreement_is_exact_in_both_directions():
    random = np.random.default_rng(3)
    symbols = np.concatenate([[90], np.tile(random.integers(0, 2, 40), 5), random.integers(0, 2, 100), [91]])
    levels = repetition.recompress(symbols)
    x, y = random.integers(1, 200, 500), random.integers(201, len(symbols) - 1, 500)
    same = lambda a, b: next(i for i, (c, d) in enumerate(zip(a, b, strict=False)) if c != d)
    assert repetition.agreement(levels, x, y).tolist() == [same(symbols[a:], symbols[b:]) for a, b in zip(x, y, strict=True)]
    last, back = len(symbols) - 1, symbols[::-1]
    # Read backwards, the later place comes first, so the sequence ends in its first symbol.
    found = repetition.agreement(repetition.mirrored(levels), last - y, last - x)
    assert found.tolist() == [same(back[last - b :], back[last - a :]) for a, b in zip(x, y, strict=True)]


def test_texts_keep_the_first_period_of_each_run(spark):
    # Made-up texts: null, empty, blank, a run of one word, runs side by side, a repeated row, a long run.
    texts = [None, "", " \n\t", "so so so so so so", "x a b a b a b a b c\nc c c c c y", "no run here", "no run here", "one two three " * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'old' AS runs", "doc_id AS n_words", "1 AS other")
    rows = {r.doc_id: r for r in repetition.with_runs(docs.repartition(3)).collect()}
    assert [rows[i].collapsed for i in range(8)] == ["", "", "", "so", "x a b c y", "no run here", "no run here", "one two three"]
    assert [tuple(r) for r in rows[4].runs] == [(1, 8, 2), (9, 6, 1)]
    assert (rows[7].n_words, [tuple(r) for r in rows[7].runs]) == (15000, [(0, 15000, 3)])
    assert rows[1].runs == [] and rows[1].n_words == 0 and rows[5].other == 1
    digests = {r.doc_id: r for r in repetition.digest(repetition.with_runs(docs)).collect()}
    assert tuple(digests[4])[1:6] == (2, 1, 8, 2, 4000) and tuple(digests[5])[1:6] == (0, None, None, None, None)
    assert repetition.with_runs(docs.limit(0)).count() == 0

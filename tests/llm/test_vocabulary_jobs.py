"""Jobs over the words of a corpus against plain Python versions, on small texts made up for the tests."""

from __future__ import annotations

import random

import expected as X
import numpy as np
import pytest

from tickweave.llm import source_divergence, spelling_variants


def test_forms_are_followed_to_the_last(spark):
    chain = ["a" * 5 + "bcdefghijk"[:k] for k in range(11)]
    counted = spark.createDataFrame([(w, 3 * 2**k) for k, w in enumerate(chain)], "word string, n long")
    found = {r.word: (r.form, r.root) for r in spelling_variants.group_variants(counted).collect()}
    assert found == {w: (chain[k + 1] if k < 10 else None, chain[-1]) for k, w in enumerate(chain)}


def test_shares_of_large_counts_are_exact():
    count, total = np.array([0, 5, 10**14 + 7, 8 * 10**15]), np.full(4, 8 * 10**15 + 3)
    assert source_divergence.share(count, total).tolist() == [1 + 10**9 * int(c) // int(total[0]) for c in count]

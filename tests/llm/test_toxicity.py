"""The label model behind toxicity scores."""

from __future__ import annotations

import numpy as np

from tarmac.llm import toxicity


def test_votes_overrule_wrong_labels():
    rng = np.random.default_rng(3)
    truth = np.arange(2000) % 4 == 0
    votes = np.where(truth[:, None], rng.random((2000, 8)) < 0.7, rng.random((2000, 8)) < 0.03).astype(float)
    labels = truth.astype(int)
    wrong = rng.choice(2000, 60, replace=False)
    labels[wrong] = 1 - labels[wrong]  # labels spoilt for the test
    found = toxicity.posterior(votes, labels) >= 0.5
    assert (found == truth).mean() >= 0.99 and (found[wrong] == truth[wrong]).mean() >= 0.95


def test_voters_that_repeat_each_other_count_once():
    rng = np.random.default_rng(4)
    truth = np.arange(4000) % 2 == 0
    voters = np.where(truth[:, None], rng.random((4000, 4)) < 0.6, rng.random((4000, 4)) < 0.2).astype(float)
    repeated = np.column_stack([voters, *[voters[:, 0]] * 9])
    single, many = (toxicity.posterior(votes, truth.astype(int)) for votes in (voters, repeated))
    assert np.abs(single - many).max() <= 0.05

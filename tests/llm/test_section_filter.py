"""The filter of the n-gram Jaccard join never rules out sets that are similar."""

import numpy as np
import pytest

from friendgraph.llm.ngram_join import least_difference, section_sizes


@pytest.mark.parametrize("size, other", [(1, 1), (40, 50), (500, 520), (2000, 2060), (9000, 12000)])
def test_difference_by_sections_is_a_lower_bound(size, other):
    numbers = np.random.default_rng(size).integers(0, 1 << 63, size + other, dtype="u8") * np.uint64(2)
    for shared in (0, size // 2, size):
        a, b = np.unique(numbers[:size]), np.unique(numbers[size - shared:size - shared + other])
        apart = len(np.setxor1d(a, b))
        assert least_difference(section_sizes(a), section_sizes(b)) <= apart
    assert least_difference(section_sizes(a), section_sizes(a)) == 0


def test_crowded_sections_of_sets_of_different_size():
    a, b = np.arange(500, dtype="u8"), np.arange(700, dtype="u8")
    assert least_difference(section_sizes(a), section_sizes(b)) == 0


def test_unrelated_long_sets_are_ruled_out():
    a, b = (np.unique(np.random.default_rng(s).integers(0, 1 << 63, 9000, dtype="u8") * np.uint64(2)) for s in (1, 2))
    assert least_difference(section_sizes(a), section_sizes(b)) > 18000 * 25 / 175

"""Texts without a letter have no language."""

from __future__ import annotations

from friendgraph.llm.language_id import ByteTagger, DocumentPooler


def test_fractions_and_circled_numbers_are_no_letters():
    found = list(DocumentPooler(ByteTagger(["de", "en"]))(["½ ² ①", "12 _", "", "x²", "½ é"]))
    assert [p is None for p in found] == [True, True, True, False, False]

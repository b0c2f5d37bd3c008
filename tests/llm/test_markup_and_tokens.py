"""Markup that closes itself, and texts that spell the tokenizer's own tokens."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from friendgraph.llm import html_text, packing


@pytest.mark.parametrize("inside", ['<svg class="a/b>"/>', "<svg/>", "<svg\n/>", "<title-card>", '<svg a="x"><text>no</text></svg>',
                                    "<style>p{}</style>", "<svg><path/><text>no</text></svg>"])
def test_text_after_drawings_and_custom_elements_stays(inside):
    assert html_text.main_text(f"<p>before {inside}after</p><p>end</p>", set()) == "before after end"


def test_added_tokens_in_texts_are_found():
    definition = packing.read_definition()
    tokenizer = Tokenizer.from_str(definition)
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    texts = ["plain words", *(f"some {token} text{token}" for token in added), "<|", "plain again", ""]
    encoded = packing.WordEncoder(definition)(texts)
    plain = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert added and [list(memoryview(x).cast("I")) for x in encoded] == plain

"""Token ids equal those of the tokenizer library on whole texts. The texts are made up for the tests."""

from __future__ import annotations

import os

import pyarrow as pa
from tokenizers import Tokenizer

from attrition.llm.tokens import VOCABULARY, encoder


def test_reserved_strings_and_odd_white_space():
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    mark = next(iter(whole.get_added_tokens_decoder().values())).content
    texts = [f"a {mark} b", mark, f"x{mark}{mark}y", "two  blanks\n\n and\tmore ", "wide blank", "", None, "plain"]
    found = {}
    for first, ids, bounds in encoder().encode(pa.array(texts)):
        found |= {first + k: ids[bounds[k]: bounds[k + 1]].tolist() for k in range(len(bounds) - 1)}
    assert found == {k: whole.encode(text or "", add_special_tokens=False).ids for k, text in enumerate(texts)}

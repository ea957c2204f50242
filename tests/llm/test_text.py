import resource

import numpy as np
import pyarrow as pa

from cabstat.llm import text
from cabstat.llm.text import text_blocks, words_of


def test_pieces_do_not_change_hashes(monkeypatch):
    texts = pa.array(["a bc  d", None, "", "é x" * 50, " lead", "w" * 100])
    hashes = lambda: np.concatenate([words_of(b).hashes for b in text_blocks(texts)])
    whole = hashes()
    once = text_blocks(texts)
    block = next(once)
    monkeypatch.setattr(text, "BLOCK_BYTES", 7)
    assert (words_of(block).hashes == whole).all()


def test_a_long_text_takes_little_memory():
    long = pa.array(["some words of a long text, " * 2_000_000])
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    assert len(words_of(next(text_blocks(long))).hashes) == 12_000_000
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 1_000_000

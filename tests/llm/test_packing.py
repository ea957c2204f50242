import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cabstat.llm.packing import encoder, pack_documents, pieces_of

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
TEXTS = ["", None, "short text", "don't  stop\n\n<|endoftext|> now", "één naïve Wörter 北京 🎉", "word " * 5000, "x" * 3000, "a" + "\n" * 100_000 + "b"]


def test_ids_are_those_of_the_tokenizer_file():
    reference, encode = Tokenizer.from_file(PATH), encoder(PATH)
    for text in filter(None, TEXTS):
        assert encode(text).tolist() == reference.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("length", [1, 2, 3, 45, 700, 1025, 1365, 2047, 2048, 2049, 9999])
def test_pieces_cover_a_document_in_order(length):
    at = 0
    for start, size, k in pieces_of(length, 2048, 0.01):
        assert start == at and size > 0 and k * size <= 2048 < (k + 1) * size
        at += size
    assert at == length


def test_every_id_lies_in_one_piece_of_a_full_sequence(spark, docs):
    rows = list(enumerate(TEXTS * 6)) + [(3, "a repeated id"), (None, "no id")]
    encode = encoder(PATH)
    packed = pack_documents(docs(rows).repartition(3), PATH).collect()
    documents, sequences = defaultdict(dict), defaultdict(list)
    for piece in packed:
        ids = np.frombuffer(piece.ids, "<u4").tolist()
        assert len(ids) == piece.length
        documents[piece.doc_id, piece.doc_tokens][piece.start] = ids
        sequences[piece.sequence_id].append((piece.offset, piece.length))
    expected = {(d, len(encode(t or "")) + 1): [*encode(t or "").tolist(), 1] for d, t in rows}
    assert {key: sum((v for _, v in sorted(parts.items())), []) for key, parts in documents.items()} == expected
    padding = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048
        padding += 0 if end & (end - 1) == 0 else 2048 - end
    assert padding <= 0.02 * sum(p.length for p in packed)


def test_no_documents_no_pieces(docs):
    assert pack_documents(docs([]), PATH).count() == 0

"""The transducer against the model's own library."""

from __future__ import annotations

import random

import sentencepiece

from opinio.llm.piece_transducer import decode_pieces, encode_pieces, model_path


def test_ids_equal_the_library_and_decode_to_the_text(documents):
    rng = random.Random(2)
    pieces = [" ", "  ", "the", "ing", "e", "s", "t", "a", "é", "ß", "\n", "\t", "1", "😀", "中", "①", "ﬁ", "Th", "er", "er",
              "<s>", "<0x41>", ".", "....", "=", "\\", "ation", "un", "re", "​"]
    texts = [None, "", " ", "   ", "a", " a", "a ", "x" * 300, "   the\n   end  ", "Hello, World! don't"]
    texts += ["".join(rng.choices(pieces, k=rng.randrange(1, 25))) for _ in range(1500)]
    texts += ["".join(rng.choices("abcdefghinorstu ", k=60)) for _ in range(1500)]
    library = sentencepiece.SentencePieceProcessor(model_file=model_path())
    docs = documents(texts, ids=["clash"] * len(texts))
    encoded = encode_pieces(docs, restored=True)
    assert encoded.columns == ["doc_id", "n_tokens", "ids", "restored"]
    for doc, n, ids, restored in encoded.collect():
        assert ids == library.encode(texts[doc] or ""), texts[doc]
        assert n == len(ids) and restored == (texts[doc] or "")
    back = decode_pieces(encoded.drop("restored"))
    assert {r.doc_id: r.text for r in back.collect()} == {i: t or "" for i, t in enumerate(texts)}
    assert encode_pieces(docs.limit(0)).count() == 0

import hashlib

import numpy as np

from ledgerspark.llm.bpe_vocabulary import default_rank_file, read_rank_file, text_encoder
from ledgerspark.llm.byte_bpe import encode_tree, token_digests
from ledgerspark.llm.edited_counts import EDITS_TYPE, TokenCountTree, edited_token_counts

from .rows import ODD_TEXTS, documents, random_texts

PARTS = [" ", "  ", "\n", "a", "word", "é", "'s", "'", "re", "12", "!", "\t", "日本", " ", "\x1c", "🙂"]


def encoder():
    return text_encoder(read_rank_file(default_rank_file()))


def test_tree_encodes_like_one_pass():
    encode = encoder()
    for leaf in (3, 8, 20):
        for text in random_texts(leaf, 300, PARTS):
            assert encode_tree(text, encode, leaf) == encode(text)


def test_long_white_space_is_encoded():
    encode = encoder()
    assert len(encode_tree(" " * 300_000 + "x", encode)) > 0


def test_documents_round_trip(spark):
    encode = encoder()
    rows = {r.doc_id: r for r in token_digests(documents(spark, ODD_TEXTS), default_rank_file()).collect()}
    for i, text in enumerate(ODD_TEXTS):
        ids = encode(text or "")
        assert rows[i].n_tokens == len(ids)
        assert rows[i].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
    assert token_digests(documents(spark, []), default_rank_file()).count() == 0


def test_counts_follow_every_edit():
    encode = encoder()
    for text in random_texts(5, 200, PARTS):
        tree = TokenCountTree(text, lambda part: len(encode(part)), segment=5)
        for start, end, new in [(0, 0, " x"), (3, 9, ""), (10, 4, "'s"), (500, 900, "end "), (0, 10_000, "all new\n"), (2, 3, " ")]:
            tree.replace(start, end, new)
            start = min(start, len(text))
            text = text[:start] + new + text[max(start, end) :]
            assert tree.text == text and tree.n_tokens == len(encode(text))


def test_edits_encode_only_their_surroundings(spark):
    text = "some words of a long text " * 2_000
    rows = [
        (1, text, [(26_000, 26_005, "other")]),
        (2, text, None),
        (3, None, [(0, 0, "new text"), (None, 3, "skipped"), (0, 3, None)]),
        (3, None, []),
    ]
    out = edited_token_counts(spark.createDataFrame(rows, f"doc_id long, text string, edits {EDITS_TYPE}"), default_rank_file()).collect()
    by_id = {r.doc_id: r for r in out[:3]}
    assert len(out) == 4 and 0 < by_id[1].n_chars_encoded < 2_000
    assert by_id[2].n_tokens == by_id[2].n_tokens_before == len(encoder()(text)) and by_id[2].n_chars_encoded == 0
    assert (by_id[3].n_edits, by_id[3].n_chars, by_id[3].n_tokens) == (2, 5, len(encoder()(" text")))

"""Token counts and packing: exact ids, a brute-force histogram and a gapless layout."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from regiscope.llm.packing import best_fit, pack_sequences, token_pieces
from regiscope.llm.token_counts import token_count_report

ODD = [None, "", " ", "\n\n  x\t", "a" * 5000, "it's é ß 漢字 🙂 <|endoftext|> 12345", "one", "one"]


def invented_texts():
    rng = random.Random(3)
    return ODD + [" ".join(rng.choice(["the", "Tion!!", "éa", "7"]) for _ in range(rng.randrange(1, 900))) for _ in range(60)]


def expected_ids(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return [x.ids for x in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def test_counts_match_brute_force(spark):
    texts = invented_texts()
    lengths = [len(x) for x in expected_ids(texts)]
    rows = token_count_report(spark.createDataFrame([(t, 1) for t in texts], "text string, length int")).collect()
    assert {r.length: r.documents for r in rows} == {n: lengths.count(n) for n in lengths}
    for r in rows:
        assert r.tokens_total == sum(lengths)
        assert r.documents_longer == sum(n > r.length for n in lengths)
        assert r.tokens_within == sum(n for n in lengths if n <= r.length)
        assert r.tokens_truncated == sum(min(n, r.length) for n in lengths)


def test_pieces_rebuild_the_texts_and_lie_without_gaps(spark):
    texts = invented_texts()
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], "doc_id long, text string, length int, bin string")
    rows = pack_sequences(token_pieces(df, size=256), size=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for doc_id, ids in enumerate(expected_ids(texts)):
        ids = np.array([*ids, 2], "<u4")
        end = 0
        for k, r in enumerate(sorted(pieces[doc_id], key=lambda r: r.piece)):
            assert (r.piece, r.start) == (k, end)
            end += r.length
            assert r.ids_crc32 == zlib.crc32(ids[r.start : end].tobytes())
            assert k == 0 or r.length == 256
        assert end == len(ids)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.05 * sum(r.length for r in rows) / 256 + 1


def test_best_fit_takes_the_tightest_room():
    bins, places, filled = best_fit(np.array([6, 7, 3, 4]), 10)
    assert bins.tolist() == [1, 0, 0, 1]
    assert places.tolist() == [0, 0, 7, 6]
    assert filled.tolist() == [10, 10]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_count_report(empty).count() == 0
    assert pack_sequences(token_pieces(empty)).count() == 0

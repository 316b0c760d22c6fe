from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterworks.llm import tokens
from meterworks.llm.packing import pack
from meterworks.llm.packing_plan import plan
from meterworks.llm.token_counts import token_counts


@pytest.fixture(scope="module")
def tokenizer():
    return f"{tokens.default_folder()}/byte_bpe_50k.json"


ODD = [(None, "no id"), (70, None), (71, ""), (72, "<|endoftext|> inside"), (73, "  \n\n déjà 東京 🙂"), (73, "  \n\n déjà 東京 🙂")]


def test_every_token_has_one_place(documents, prose, tokenizer):
    rows = [(i, " ".join(prose(3 * i))) for i in range(60)] + [(69, " ".join(prose(900)))] + ODD
    own = Tokenizer.from_file(tokenizer)
    want = sorted((repr(d), [*own.encode(t or "", add_special_tokens=False).ids, 0]) for d, t in rows)

    pieces = pack(documents(rows), tokenizer, capacity=256).collect()
    texts, room = defaultdict(list), defaultdict(list)
    for r in pieces:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.length, r.ids_crc32) == (len(ids), zlib.crc32(r.ids)) and 0 < r.length <= 256
        assert r.piece == 0 or r.length == 256
        texts[r.doc_id].append((r.piece, r.start, ids))
        room[r.sequence_id].append((r.offset, r.length))
    single = {d: ids for d, ids in want}
    for doc, parts in texts.items():
        if doc != 73:
            joined = [i for _, _, ids in sorted(parts) for i in ids]
            assert joined == single[repr(doc)]
    assert len(texts[73]) == 2
    for places in room.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    assert len(room) <= -(-sum(r.length for r in pieces) // 256) + 1
    assert pack(documents([]), tokenizer).collect() == []


def test_plan_needs_no_more_sequences_than_the_best_packing():
    assert sum(n for _, n in plan({6: 10, 4: 10}, 10)) == 10
    assert sum(n for _, n in plan({5: 3, 3: 4, 2: 4}, 10)) == 4
    assert sum(n for _, n in plan({7: 3}, 10)) == 3
    assert sum(n for _, n in plan({1536: 1000, 512: 1000}, 2048)) == 1000
    assert plan({}, 10) == []


def test_plan_is_close_to_the_fractional_solution():
    pieces = {700: 5000, 650: 3000, 900: 2000, 480: 4000}  # best fit alone needs 4875 sequences
    fillings = plan(pieces, 2048)
    assert sum(n for _, n in fillings) <= 4750
    assert {k: sum(n * dict(f).get(k, 0) for f, n in fillings) for k in pieces} == pieces


def test_counts_equal_the_library_and_are_kept(documents, prose, tokenizer, spark, tmp_path):
    rows = [(i, " ".join(prose(i))) for i in range(20)] + ODD
    own, cache = Tokenizer.from_file(tokenizer), str(tmp_path / "counts")
    want = sorted(repr((d, len((t or "").encode()), len(own.encode(t or "", add_special_tokens=False).ids))) for d, t in rows)
    for _ in range(2):
        got = token_counts(documents(rows), tokenizer, cache).collect()
        assert sorted(repr((r.doc_id, r.n_bytes, r.n_tokens)) for r in got) == want
        stored = spark.read.parquet(cache)
        assert stored.count() == len({t or "" for _, t in rows})  # the second run counts nothing anew
    assert token_counts(documents([]), tokenizer, cache).collect() == []

from __future__ import annotations

import itertools
import random

import numpy as np

from meterworks.llm.chaining import chains
from meterworks.llm.substring_dedup import repeated_passages, without_passages


def test_best_chain_equals_the_best_of_all_subsets():
    rng = np.random.default_rng(5)
    for _ in range(40):
        x, y = np.sort(rng.integers(0, 60, 8)), rng.integers(0, 60, 8)

        def score(chain):
            steps = list(zip(chain, chain[1:]))
            if any(x[a] >= x[b] or y[a] >= y[b] for a, b in steps):
                return -1.0
            return 5 * len(chain) - 0.1 * sum(x[b] - x[a] + y[b] - y[a] for a, b in steps)

        best = max(score(c) for n in range(2, 9) for c in itertools.combinations(range(8), n))
        found = max((score(c) for c in chains(x, y, 5, 0.1)), default=-1.0)
        assert found >= 0 or best <= 5
        if best > 5:
            assert abs(found - best) < 1e-9


def test_finds_exact_and_altered_passages_and_nothing_else(documents, prose):
    exact, altered, short = prose(70), prose(200), prose(30)
    texts = [prose(90) for _ in range(30)]
    for doc in (3, 12, 20):
        texts[doc][40:40] = exact
    texts[5][10:10] = altered
    changed = list(altered)
    changed[50], changed[120] = "other", "words"
    del changed[160]
    texts[25][60:60] = changed
    for doc in (7, 8):
        texts[doc][20:20] = short
    docs = documents([(i, " ".join(t)) for i, t in enumerate(texts)] + [(None, " ".join(exact)), (90, None), (91, "")])
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.other_id) for r in found} == {(12, 3), (20, 3), (25, 5)}
    whole = {r.doc_id: " ".join(texts[r.doc_id])[r.start:r.end] for r in found}
    assert " ".join(exact) in whole[12] and " ".join(exact) in whole[20]
    assert whole[25].startswith(" ".join(changed[:10])) and whole[25].endswith(" ".join(changed[-10:]))

    left = {r.doc_id: r.text for r in without_passages(docs, repeated_passages(docs)).collect()}
    assert " ".join(exact) in left[3] and " ".join(exact) not in left[12]
    assert left[12].split() == texts[12][:40] + texts[12][110:]
    assert left[7] == " ".join(texts[7]) and left[90] is None and left[91] == ""


def test_every_copy_in_a_later_document_is_found(documents, prose):
    passage, own = prose(80), [prose(60) for _ in range(4)]
    docs = documents([(1, " ".join(prose(50) + passage + prose(20) + passage)),
                      (2, " ".join(own[0] + passage + own[1] + passage + own[2] + passage + own[3]))])
    found = repeated_passages(docs)
    assert [(r.doc_id, r.other_id, r.n_words) for r in found.collect()] == [(2, 1, 80)] * 3
    left = {r.doc_id: r.text for r in without_passages(docs, found).collect()}
    assert left[2].split() == sum(own, [])


def test_short_passages_with_many_changed_words_are_found(documents, prose):
    rng, rows, want = random.Random(7), [], set()
    for i, (length, changes) in enumerate([(50, 5), (55, 8), (65, 10), (80, 12), (80, 16)] * 6):
        passage = prose(length)
        altered = list(passage)
        for at in rng.sample(range(1, length - 1), changes):
            altered[at] = prose(1)[0] + "x"
        rows += [(2 * i, " ".join(prose(40) + passage + prose(40))), (2 * i + 1, " ".join(prose(40) + altered + prose(40)))]
        want.add((2 * i + 1, 2 * i))
    assert {(r.doc_id, r.other_id) for r in repeated_passages(documents(rows)).collect()} == want


def test_passage_is_found_where_earlier_documents_hold_parts_of_it(documents, prose):
    rows, want = [], set()
    for i in range(0, 80, 4):
        passage = prose(80 if i % 8 else 50)
        half = len(passage) // 2
        parts = [passage[:half], passage[half:], passage, passage]
        if i % 8:
            parts[:2] = passage[:40 + i // 10], passage[-40 - i // 10:]
        rows += [(i + n, " ".join(prose(30) + part + prose(30))) for n, part in enumerate(parts)]
        want.add((i + 3, i + 2, len(passage)))
    assert {(r.doc_id, r.other_id, r.n_words) for r in repeated_passages(documents(rows)).collect()} == want


def test_texts_are_cut_once_though_a_filter_reads_them(spark, documents):
    docs = documents([(1, "one two three"), (2, "one two"), (3, None)])
    found = spark.createDataFrame([(1, 0, 4), (2, 0, 7)], "doc_id long, start int, end int")
    left = without_passages(docs, found).where("text != ''")
    assert [(r.doc_id, r.text) for r in left.collect()] == [(1, "two three")]
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_empty_table(documents):
    assert repeated_passages(documents([])).collect() == []

from __future__ import annotations

import re

from meterworks.llm.decontaminate import benchmark_hits


def words(text):
    lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(docs, items):
    windows = {}
    for item, text in items:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n and item is not None else 0):
            windows.setdefault(tuple(w[i:i + n]), set()).add(str(item))
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for n in range(1, 11):
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((doc, len(w), len(hit), sorted(found)))
    return sorted(out, key=repr)


def test_hits_equal_a_search_for_every_window(documents, prose):
    item, long_item = prose(10), prose(60)
    items = [(1, " ".join(item)), (2, " ".join(long_item)), (10, "Only three words"), (3, ""), (4, None),
             (None, " ".join(prose(20))), (5, " ".join(item)), (5, " ".join(item)), (6, "same " * 14)]
    docs = [(1, " ".join(prose(50) + item + prose(50))), (2, " ".join(prose(5) + long_item[20:45] + prose(5) + item)),
            (3, " ".join(prose(30) + long_item[:9] + prose(30))), (4, "Here, ONLY three-words; only three words."),
            (5, "same " * 40), (6, None), (7, ""), (8, ", ".join(item)), (None, " ".join(item)), (8, ", ".join(item)),
            (9, " ".join(prose(300)))]
    got = benchmark_hits(documents(docs), documents(items, "item_id long, text string")).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in got), key=repr) == expected(docs, items)


def test_short_items_can_be_left_out_and_tables_can_be_empty(documents):
    docs, items = documents([(1, "only three words")]), documents([(1, "only three words")], "item_id long, text string")
    assert benchmark_hits(docs, items).first().n_hit == 3
    assert benchmark_hits(docs, items, short_items=False).first().n_hit == 0
    assert benchmark_hits(docs, items.limit(0)).first().n_hit == 0
    assert benchmark_hits(docs.limit(0), items).collect() == []

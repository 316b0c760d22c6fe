from __future__ import annotations

from collections import defaultdict

from meterworks.llm.sharding import shards


def test_shards_keep_the_limit_and_only_full_ones_are_divided(documents, prose):
    rows = [(i, " ".join(prose(i % 40))) for i in range(400)] + [(500, "x" * 9000), (501, None), (None, "no id")]
    rows += [(600, "y" * 900)] * 12
    got = shards(documents(rows), 4000).collect()
    assert sorted(repr((r.doc_id, r.n_bytes)) for r in got) == sorted(repr((d, len((t or "").encode()))) for d, t in rows)
    sizes = defaultdict(list)
    for r in got:
        sizes[r.shard].append(r.n_bytes)
        assert len(r.shard) == r.depth
    for r in got:
        assert r.shard_bytes == sum(sizes[r.shard])
    assert all(sum(s) <= 4000 or len([b for b in s]) == 1 for s in sizes.values())
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    for name in names:  # what was divided was over the limit
        assert sum(sum(s) for n, s in sizes.items() if n.startswith(name[:-1])) > 4000


def test_one_shard_and_no_rows(documents):
    assert [(r.shard, r.depth) for r in shards(documents([(1, "a"), (2, None)])).collect()] == [("", 0)] * 2
    assert shards(documents([])).collect() == []

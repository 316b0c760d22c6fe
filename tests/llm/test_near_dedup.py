from __future__ import annotations

import random
import re

from meterworks.llm.near_dedup import near_duplicates

rng = random.Random(5)


def expected(rows, size=5, percent=80):
    """Every pair of texts compared, and groups by walking along the links."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[doc] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    links = [(a, b) for a, x in sets.items() for b, y in sets.items()
             if a < b and x and y and 100 * len(x & y) >= percent * len(x | y)]
    group = {doc: doc for doc in sets}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    return {doc: (len(sets[doc]), group[doc], group[doc] == doc) for doc in sets}


def test_groups_equal_those_of_all_pairs(documents, prose):
    rows, drifting = [], prose(120)
    for i in range(40):  # each text differs a little from the one before, so ends of the row differ much
        drifting = [*drifting[:3 * i], *prose(1), *drifting[3 * i + 1:]]
        rows.append((i + 10, " ".join(drifting)))
    copied = prose(60)
    rows += [(100 + i, " ".join(copied)) for i in range(30)] + [(5, "\t" + " ".join(copied).upper().replace("É", "é"))]
    rows += [(200 + i, " ".join(prose(80))) for i in range(20)]
    rows += [(300, None), (301, ""), (302, " \n"), (303, "two words"), (304, "Two  words"), (305, "two")]
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(documents(rows)).collect()}
    assert got == expected(rows)


def test_links_inside_a_large_family_just_below_the_threshold(documents, prose):
    """Most members are 70 to 79 % alike; a few pairs, hubs or not, reach 80 %."""
    base, rows = prose(400), []
    for i in range(300):
        words = list(base)
        for place in rng.sample(range(400), 6):
            words[place] = f"w{i}x{place}"
        rows.append((i, " ".join(words)))
        if i % 25 == 0:
            rows.append((1000 + i, " ".join([*words[:200], "more", *words[200:]])))
    want = expected(rows)
    assert 100 < sum(kept for _, _, kept in want.values()) < 300
    got = {r.doc_id: tuple(r)[1:] for r in near_duplicates(documents(rows)).collect()}
    assert got == want


def test_rows_without_id_repeated_rows_and_empty_tables(documents, prose):
    text = " ".join(prose(30))
    got = near_duplicates(documents([(None, text), (4, text), (4, text), (7, text)])).collect()
    assert sorted((repr(tuple(r)) for r in got)) == sorted(map(repr, [
        (None, 26, None, True), (4, 26, 4, True), (4, 26, 4, True), (7, 26, 4, False)]))
    assert near_duplicates(documents([])).collect() == []

"""Groups of repeated strings against all places of every string."""

from __future__ import annotations

from collections import defaultdict

import pytest

from pedalytics.llm.repeat_groups import repeat_groups
from tests.llm.rows import documents, odd_texts


@pytest.mark.parametrize("most", [50_000, 2])
def test_groups_hold_every_repeat_at_all_its_places(spark, most):
    """With room for two pieces in a suffix array, shared seeds must be divided."""
    rows = [(i, t) for i, (_, t) in enumerate(odd_texts()) if len(t or "") < 50_000]
    texts = {i: (t or "").encode() for i, t in rows}
    groups = defaultdict(list)
    for r in repeat_groups(documents(spark, rows), most=most).collect():
        groups[r.group].append((r.doc_id, r.start, r.end))
    places = defaultdict(set)
    for i, text in texts.items():
        for at in range(len(text) - 199):
            places[text[at : at + 200]].add((i, at))
    repeated = {s: p for s, p in places.items() if len(p) > 1}
    held = defaultdict(list)
    for found in groups.values():
        assert len(found) == len(set(found)) > 1
        strings = {texts[i][a:b] for i, a, b in found}
        assert len(strings) == 1 and 200 <= len(string := strings.pop()) <= 320
        everywhere = {(i, at) for i, at in places[string[:200]] if texts[i].startswith(string, at)}
        assert {(i, a) for i, a, _ in found} == everywhere
        for shift in range(len(string) - 199):
            held[string[shift : shift + 200]].append({(i, a + shift) for i, a, _ in found})
    assert repeated and set(held) == set(repeated)
    assert all(p in held[s] for s, p in repeated.items())


def test_no_documents_or_short_ones(spark):
    assert repeat_groups(documents(spark, [])).count() == 0
    assert repeat_groups(documents(spark, [(1, "short"), (2, "short"), (3, None)])).count() == 0

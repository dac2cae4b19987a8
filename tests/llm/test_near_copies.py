"""Near-copy groups against all pairs compared by brute force."""

from __future__ import annotations

import random
import re

from clickflow.llm.near_copies import near_copies


def brute_force(rows, width, percent):
    """Smallest id reachable over links, by repeated merging."""

    def shingled(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: shingled(t) for i, t in rows}
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in rows:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_matches_brute_force(spark, documents):
    rng = random.Random(8)
    word = lambda: rng.choice("abcdefgh") + rng.choice("klmnop") + str(rng.randrange(30))
    rows = []
    for family in range(12):
        text = [word() for _ in range(60 if family else 200)]
        for _ in range(6 if family else 40):
            # Copies of copies drift apart, so some are linked only through others.
            text = [*text]
            text[rng.randrange(len(text))] = word()
            rows.append(" ".join(text))
    rng.shuffle(rows)
    rows = [*enumerate(rows), (900, None), (901, ""), (902, " "), (903, "One two"), (904, "one TWO"), (905, "one two x")]
    rows += [(1000 - n, rows[0][1] + "") for n in range(50)]
    # Small blocks deal the larger groups over several tasks.
    for width, block in ((4, 1 << 18), (5, 1 << 18), (4, 900)):
        got = near_copies(documents(rows), width=width, block_shingles=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows, width, 80)


def test_large_group_of_alike_texts_below_the_limit(spark, documents):
    rng = random.Random(3)
    text = [f"w{n}" for n in range(120)]
    rows = []
    for number in range(300):
        # Each copy differs from the original in so many places that few copies are linked with others.
        places = rng.sample(range(120), rng.choice((2, 4, 6, 7)))
        rows.append((number, " ".join(f"x{number}" if n in places else w for n, w in enumerate(text))))
    expected = brute_force(rows, 4, 80)
    assert 20 < len({root for _, root in expected.values()}) < 280
    for block in (1 << 18, 4000):
        got = near_copies(documents(rows), width=4, block_shingles=block).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_repeated_rows_missing_ids_and_empty_table(spark, documents):
    text, other = "a b c d e f g", "q r s t u v w"
    got = near_copies(documents([(5, text), (5, text), (None, text), (7, text), (7, other), (9, other)]), width=4)
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got.collect()) == [(0, 0), (5, 5), (5, 5), (7, 5), (7, 5), (9, 5)]
    assert near_copies(documents([])).count() == 0

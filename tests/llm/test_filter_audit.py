"""The audit of filter orders equals applying the filters one after another to a few made-up texts."""

from __future__ import annotations

import re
from itertools import permutations

from clickflow.llm.filter_audit import audit_filters

LONG = " ".join(f"word{i}" for i in range(200))
ROWS = [
    (1, LONG, "en"),
    (2, LONG, "en"),
    (3, LONG + " #", "en"),
    (4, "same " * 250, None),
    (5, "same " * 250, "en"),
    (6, "SHOUTING éé | now", "de"),
    (7, None, "de"),
    (8, "", "de"),
    (9, " \tone\x0btwo\r\n", ""),
    (10, LONG.upper(), "it's"),
    (11, "same same x " * 90, "en"),
    (12, "A" * 3 + "b" * 97, "en"),
    (13, "A" * 4 + "b" * 96, "en"),
    (None, LONG, "en"),
]
# doc_id, quality, toxic
LABELS = [(1, 1, 0), (2, 1, 0), (3, 0, 1), (4, 1, 1), (7, None, 1), (12, 1, None), (12, 0, 0), (99, 1, 1)]


def expected() -> set[tuple]:
    failed, parts = {}, {}
    for at, (key, text, lang) in enumerate(ROWS):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": key is not None and any(k is not None and k < key and (t or "") == text for k, t, _ in ROWS),
        }
        failed[at] = {x for x, bad in fails.items() if bad}
        parts.setdefault(lang or "", []).append(at)
    good, toxic = ({key for key, *marks in LABELS if marks[i] == 1} for i in (0, 1))
    rows = []
    for part, members in parts.items():
        for order in permutations("ABCDE"):
            left = list(members)
            for step, letter in enumerate(order, 1):
                gone = [at for at in left if letter in failed[at]]
                left = [at for at in left if letter not in failed[at]]
                fails = [at for at in members if letter in failed[at]]
                lost = [sum(ROWS[at][0] in marked for at in gone) for marked in (good, toxic)]
                only = sum(failed[at] == {letter} for at in members)
                rows.append((part, "".join(order), step, len(left), len(gone), len(fails) - len(set(fails) & {*gone, *left}), only, *lost))
    total = {}
    for row in rows:
        key = row[0], row[1][row[2] - 1]
        total[key] = total.get(key, 0) + row[4]
    return {(*row, total[row[0], row[1][row[2] - 1]]) for row in rows}


COLUMNS = ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def test_equals_filters_applied_one_after_another(spark):
    docs = spark.createDataFrame([(*row, 5, "x") for row in ROWS], "doc_id long, text string, lang string, mask int, digest string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = audit_filters(docs, labels).select(*COLUMNS).collect()
    assert len(found) == 600 * 4
    assert {tuple(row) for row in found} == expected()


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    assert audit_filters(docs, labels).collect() == []

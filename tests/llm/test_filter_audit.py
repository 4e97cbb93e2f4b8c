"""The filter audit against counting every order by hand."""

import itertools
import re
from collections import Counter, defaultdict

from taxaflow.llm import filter_audit

DOCS = "doc_id long, text string, source string, letter string"
LABELS = "doc_id long, quality int, toxic int"


def failed_filters(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, fails in {
        "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}.items() if fails}


def by_hand(docs: list[tuple], labels: list[tuple]) -> dict:
    marks = defaultdict(set)
    for doc_id, quality, toxic in labels:
        marks[doc_id] |= {name for name, value in (("good", quality), ("toxic", toxic)) if value == 1}
    rows = []
    for doc_id, text, source, *_ in docs:
        fails = failed_filters(text or "")
        if doc_id is not None and any(i is not None and i < doc_id and (t or "") == (text or "") for i, t, *_ in docs):
            fails.add("E")
        rows.append((source or "", fails, marks[doc_id] if doc_id is not None else set()))
    expected, shapley = {}, Counter()
    for part in {row[0] for row in rows}:
        mine = [row[1:] for row in rows if row[0] == part]
        for order in itertools.permutations("ABCDE"):
            for i, letter in enumerate(order):
                failing = [(fails, marked) for fails, marked in mine if letter in fails]
                removed = [marked for fails, marked in failing if not fails & set(order[:i])]
                shapley[part, letter] += len(removed)
                expected[part, "".join(order), i + 1] = [
                    sum(not fails & set(order[:i + 1]) for fails, _ in mine), len(removed), len(failing) - len(removed),
                    sum(fails == {letter} for fails, _ in failing), sum("good" in m for m in removed),
                    sum("toxic" in m for m in removed)]
    return {key: (*values, shapley[key[0], key[1][key[2] - 1]]) for key, values in expected.items()}


def result(spark, docs, labels) -> dict:
    cells = filter_audit.failure_cells(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS))
    rows = filter_audit.audit(cells).collect()
    found = {tuple(row[:3]): tuple(row[3:]) for row in rows}
    assert len(found) == len(rows)
    return found


def test_all_orders_match_counting_by_hand(spark):
    prose = " ".join(f"word{i}" for i in range(60))
    texts = [prose, prose, prose + " #", "short", "SHORT AND LOUD", prose.upper(), "a " * 80, "", None, "é" * 30,
             "a " * 80, prose + " x", "short", "|" + "B " * 70]
    docs = [(i, text, ["web", "", None][i % 3], "extra") for i, text in enumerate(texts)]
    docs += [(None, prose, "web", None), (None, "", "null ids", None), (0, prose, "web", None), (1, "other text", "web", None)]
    labels = [(i, i % 2, i % 3 == 0) for i in range(0, 14, 2)] + [(1, 1, None), (1, 0, 1), (None, 1, 1)]
    labels = [(i, int(q), None if t is None else int(t)) for i, q, t in labels]
    assert result(spark, docs, labels) == by_hand(docs, labels)


def test_empty_tables_give_no_rows(spark):
    assert result(spark, [], []) == {}
    assert len(result(spark, [(1, None, None, None)], [])) == 600

"""Quality rules against plain Python. All texts are made up for the test."""

import random
import re
from collections import Counter

import pytest

from cardiolens.llm import quality_rules as qr

DOCS = "doc_id long, text string, words string"
LABELS = "doc_id long, quality int, text string"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé😀") for _ in range(rng.randint(1, 7)))
    sentence = lambda n: " ".join(word() for _ in range(n))
    texts = [sentence(rng.randint(12, 60)) for _ in range(300)]
    poor = [" ".join(w + rng.choice("#*$") for w in sentence(30).split()) for _ in range(100)]
    loop = sentence(8)
    odd = [None, "", " \n\t", "one", "a\n a\na\n\na\r\n", "no-break space", f"{loop} {loop}", "x y z a b x y z a b c x y z a b", "a " * 50, f"{loop}\n{sentence(9)}\n{loop} end", "y" * 40_000]
    return texts + poor + odd


def test_counts(spark, documents):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(documents)], DOCS).repartition(3)
    got = {r["doc_id"]: r for r in qr.measured(docs).collect()}
    for i, text in enumerate(documents):
        expected = counts(text)
        assert tuple(got[i][c] for c in qr.COUNTS) == expected, text
        assert got[i]["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])


def test_rules_hold_on_documents_without_labels(spark, documents):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(documents)], DOCS)
    labels = spark.createDataFrame([(i, None if i % 50 == 0 else int(i < 300), "") for i in range(400) if i % 2 == 0] + [(9999, 1, ""), (2, 1, "")], LABELS)
    got = {r["doc_id"]: r["kept"] for r in qr.judged_documents(docs, labels).collect()}
    assert len(got) == len(documents)
    assert all(got[i] for i in range(300)) and not any(got[i] for i in range(300, 400))


def test_without_labels_or_documents(spark, documents):
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(documents[290:310])], DOCS)
    none = spark.createDataFrame([], LABELS)
    assert all(r["kept"] for r in qr.judged_documents(docs, none).collect())
    assert qr.judged_documents(spark.createDataFrame([], DOCS), none).collect() == []


def test_rules_read_as_sql():
    rules = qr.DecisionList([(qr.Condition("symbols_per_word", True, 0.25), qr.Condition("words", False, 40.0))], {"symbols_per_word": "s", "words": "w"})
    assert rules.sql() == "CASE WHEN s > 0.25D AND w <= 40.0D THEN 1 END"

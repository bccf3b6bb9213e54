"""Quality measures against plain Python, and boilerplate lines of a host."""

import re
from collections import Counter

from tests.llm.helpers import ODD_TEXTS, documents

from streamtally.llm import quality_rules


def plain_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = list(zip(words, words[1:], words[2:]))
    counts, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered |= {i, i + 1, i + 2}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_measures_and_base_rule(spark):
    texts = ODD_TEXTS + ["a b c a b c a b c d", "a a a a", "x\ny\nx\n x\n\n", "# * a|b <c> $5 %&", " ".join(map(str, range(60)))]
    rows = {r.doc_id: r for r in quality_rules.quality_report(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        measures = plain_measures(text or "")
        failed = measures[0] < 50 or 100 * measures[4] > 50 * measures[0]
        assert tuple(rows[i][m] for m in quality_rules.MEASURES) == measures
        assert (rows[i].base_failed, rows[i].kept) == (failed, not failed)
    assert quality_rules.quality_report(documents(spark, [])).count() == 0


def test_documents_made_of_a_hosts_boilerplate_go(spark):
    menu = " ".join(f"menu{i}" for i in range(60))
    own = [" ".join(f"w{d}x{i}" for i in range(60)) for d in range(100)]
    texts = [f"{menu}\n{text}" for text in own[:50]] + own[50:] + [f" {menu.upper()} \n"] + [f"{menu}\nend {i}" for i in range(2)]
    docs = documents(spark, texts).union(documents(spark, [menu], 500, source="b"))
    dropped = {r.doc_id for r in quality_rules.quality_report(docs).collect() if not r.kept}
    assert dropped == {100, 101, 102}
    kept = quality_rules.keep_good(docs)
    assert kept.schema.names == docs.schema.names
    assert {r.doc_id for r in kept.collect()} == set(range(100)) | {500}


def test_boilerplate_lines_leave_the_texts_that_stay(spark):
    own = [" ".join(f"w{d}x{i}" for i in range(60)) for d in range(50)]
    docs = documents(spark, [f"Home | About\n\n{text}\n HOME | about \r\nend é {d}\n" for d, text in enumerate(own)])
    other = documents(spark, [f"Home | About\n{own[0]}"], 500, source="b")
    rows = {r.doc_id: (r.text, r.n_chars) for r in quality_rules.keep_good(docs.union(other)).collect()}
    left = {d: f"\n{text}\nend é {d}\n" for d, text in enumerate(own)} | {500: f"Home | About\n{own[0]}"}
    assert rows == {d: (text, len(text)) for d, text in left.items()}


def test_copies_of_one_text_are_not_boilerplate(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, [text] * 80 + [f"{i} {text}" for i in range(20)])
    assert quality_rules.keep_good(docs).count() == 100

import hashlib
import random
import re

import pytest

from ledgerspark.llm.decontamination import benchmark_hits, decontamination_report, remove_benchmark_passages

from .rows import ODD_TEXTS, documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_brute_force(texts, items, n=10):
    """Every window of every item is looked for at every place of every text."""
    out = {}
    for i, text in enumerate(texts):
        have, hit, found = words(text), set(), set()
        for item, item_text in items:
            want = words(item_text)
            length = min(n, len(want))
            windows = [want[j : j + length] for j in range(len(want) - length + 1)] if length else []
            for at in range(len(have)):
                if have[at : at + length] in windows:
                    hit.update(range(at, at + length))
                    found.add(str(item))
        out[i] = (len(have), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    return out


def corpus(seed):
    """Made-up texts of few words, so that many windows are shared or nearly shared."""
    pick = random.Random(seed)
    pool = ["a", "b", "É", "日本", "x1", "longwordoverbytes1", "longwordoverbytes2", "ß"]

    def phrase(n):
        return "".join(pick.choice(pool).upper() + pick.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, phrase(pick.choice([1, 2, 5, 9, 10, 11, 30]))) for i in range(3, 20)]
    items += [(3, phrase(12)), (99, items[-1][1]), (100, None), (101, " ?! ")]
    texts = [phrase(pick.randint(0, 30)) + (pick.choice(items)[1] or "").lower() + phrase(9) for _ in range(60)]
    return texts, items


@pytest.mark.parametrize("seed", [1, 2])
def test_hits_equal_brute_force(spark, seed):
    texts, items = corpus(seed)
    texts += ODD_TEXTS
    benchmark = spark.createDataFrame([(*i, "extra") for i in items], "item_id long, text string, hits string")
    rows = decontamination_report(documents(spark, texts), benchmark).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == by_brute_force(texts, items)


def test_several_sets_find_the_same(spark):
    texts, items = corpus(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    one, many = (sorted(benchmark_hits(documents(spark, texts), benchmark, set_bytes=n).collect()) for n in (1 << 20, 300))
    assert one == many


def test_passages_are_cut_and_leaked_documents_dropped(spark):
    leak = "the quick brown fox jumps over the lazy dog today"
    rest = "entirely different words stand in all other places of this document and go on "
    texts = [f"{rest}é. {leak.title()}! {rest}", leak, rest, None, ""]
    benchmark = spark.createDataFrame([(1, leak)], "item_id long, text string")
    left = remove_benchmark_passages(documents(spark, texts), benchmark)
    assert left.columns == documents(spark, []).columns
    assert {r.doc_id: r.text for r in left.collect()} == {0: f"{rest}é. ! {rest}", 2: rest, 3: None, 4: ""}


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert decontamination_report(documents(spark, []), benchmark).count() == 0
    assert decontamination_report(documents(spark, ODD_TEXTS), benchmark).where("contaminated").count() == 0

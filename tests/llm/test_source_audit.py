import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerspark.llm import source_audit

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def by_definition(rows, top):
    rows = [(lang or "", source or "", TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))) for lang, source, text in rows]
    with_term, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in rows:
        with_term[lang].update(set(terms))
        counts[lang, source].update(terms)
    out = set()
    for lang in {lang for lang, _ in counts}:
        kept = [t for t, n in with_term[lang].items() if n >= 3]
        sources = [s for other, s in counts if other == lang]
        all_counts = sum((counts[lang, s] for s in sources), Counter())

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 1) // total for t in kept}

        q_lang, of_source = shares(all_counts), {s: shares(counts[lang, s]) for s in sources}
        for source in sources:
            p = of_source[source]
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), other) for other, q in of_source.items() if other != source]
            terms = [(-((p[t] - q_lang[t]) ** 2 // q_lang[t]), t) for t in kept if counts[lang, source][t] and p[t] > q_lang[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda f: (f[0], f[1].encode()))
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found[:most], 1)}
    return out


def rows(seed):
    """Made-up texts whose terms share prefixes of every length."""
    pick = random.Random(seed)
    terms = ["a", "ab", "abcd", "abcde", "abcdefgh", "abcdefghi", "É", "日本語日本語", "q" * 16, "q" * 17, "q" * 17 + "é", "x" * 300, "x" * 300 + "y"]
    terms += ["".join(pick.choice("abcd") for _ in range(pick.randint(3, 20))) for _ in range(40)]
    out = [(pick.choice(["en", "de", None]), pick.choice(["w", "b", None, "B"]), pick.choice([" ", "-", "7"]).join(pick.choice(terms).upper() for _ in range(pick.randint(0, 30)))) for _ in range(80)]
    return out + [("fr", "w", "lonely"), ("fr", "b", None), ("fr", "c", ""), ("it", "w", "one one")] + out[:3]


@pytest.mark.parametrize("cells", [1 << 21, 20])
def test_divergence_equals_its_definition(spark, monkeypatch, cells):
    monkeypatch.setattr(source_audit, "BLOCK_CELLS", cells)
    data = rows(cells)
    documents = spark.createDataFrame([(i, *r, "extra") for i, r in enumerate(data)], "doc_id long, lang string, source string, text string, term string")
    got = source_audit.source_divergence(documents, top_terms=7).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == by_definition(data, 7)


def test_a_full_bitmap_loses_nothing(spark, monkeypatch):
    """With hardly any bits nearly all prefixes pass, and the last count still decides."""
    documents = spark.createDataFrame([(i, *r) for i, r in enumerate(rows(5))], "doc_id long, lang string, source string, text string")
    want = sorted(source_audit.kept_terms(documents).collect())
    monkeypatch.setattr(source_audit, "BITMAP_BITS", 1 << 15)
    assert sorted(source_audit.kept_terms(documents).collect()) == want


def test_no_documents(spark):
    documents = spark.createDataFrame([], "doc_id long, lang string, source string, text string")
    assert source_audit.source_divergence(documents).count() == 0

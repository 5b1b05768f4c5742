import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerspark.llm import block_naming, repeated_spans, simhash
from ledgerspark.llm.components import connected_components

from .rows import ODD_TEXTS, documents


def test_exact_copies_after_white_space(spark):
    long = "many words " * 2_000
    texts = [*ODD_TEXTS, long, long.replace(" ", "\n"), long + "x", *["copied text"] * 30]
    rows = {r.doc_id: r for r in block_naming.exact_duplicates(documents(spark, texts)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in texts]
    for i, text in enumerate(plain):
        same = [j for j, other in enumerate(plain) if other == text]
        assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (same[0], len(same), i == same[0])
        assert rows[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    left = block_naming.drop_exact_duplicates(documents(spark, texts))
    assert left.columns == documents(spark, []).columns and left.count() == len(set(plain))
    assert block_naming.exact_duplicates(documents(spark, [])).count() == 0


@pytest.mark.parametrize("block_hash", [F.xxhash64, lambda block: F.length(block).cast("long"), lambda block: F.lit(7)])
def test_names_tell_texts_apart_whatever_their_hash(spark, block_hash):
    texts = ["ab" * 10, "ab" * 9 + "ba", "ab" * 10, "ab", "abc", ""]
    rows = spark.createDataFrame([(i, 1, 1, t) for i, t in enumerate(texts)], "doc_id long, n_chars int, hash long, text string")
    names = {r.doc_id: (r.n_blocks, r.name) for r in block_naming.text_identities(rows, 3, block_hash).collect()}
    assert names[0] == names[2] and len(set(names.values())) == 5


def test_fingerprints_equal_a_count_of_bits(spark):
    pick = random.Random(6)
    texts = ["".join(pick.choice(["Aa", "b", "É", "c1", " ", "\t", "\n ", "\x1c", "\xa0"]) for _ in range(pick.randint(0, 60))) for _ in range(200)] + ODD_TEXTS
    got = {r.doc_id: r.fingerprint % (1 << 64) for r in simhash.fingerprints(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[j : j + 3]) for j in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
        assert got[i] == sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)), text


def groups_by_brute_force(prints, distance):
    root = {f: f for f in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance:
                    root[a] = root[b] = min(root[a], root[b])
    return root


def test_bit_sliced_links_connect_what_is_near(spark):
    pick = random.Random(2)
    seeds = [pick.getrandbits(64) for _ in range(12)]
    prints = list({s ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 5))) for s in seeds for _ in range(8)} | {0, 7, 15})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 3)
    found = {r.node % (1 << 64): r.root for r in connected_components(links).collect()}
    want = groups_by_brute_force(prints, 3)
    for a in prints:
        for b in prints:
            joined = a == b or (a in found or b in found) and found.get(a, a if a < 1 << 63 else a - (1 << 64)) == found.get(b, b if b < 1 << 63 else b - (1 << 64))
            assert joined == (want[a] == want[b])


def test_buckets_larger_than_a_tile(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    prints = spark.range(0, 64).select(F.col("id").alias("fingerprint"))
    assert connected_components(simhash.near_links(prints, 1)).agg(F.countDistinct("root"), F.count("*")).first() == (1, 63)


def test_components_of_a_chain_and_a_hub(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    hub = [(5, i) for i in range(1000, 1400)] + [(5, 5), (None, 5), (7, 5)]
    links = spark.createDataFrame(chain + hub, "a long, b long")
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert roots == {i: 100 for i in range(101, 161)} | {i: 5 for i in [7, *range(1000, 1400)]}


def test_near_copies(spark):
    words = [f"w{i}" for i in range(3_000)]
    near = words.copy()
    near[1_500] = "changed"
    texts = [" ".join(near), " ".join(words), " ".join(words).upper(), "something else entirely here", None, "", "  "]
    rows = {r.doc_id: r for r in simhash.near_duplicate_report(documents(spark, texts)).collect()}
    assert [rows[i].component_id for i in range(7)] == [0, 0, 0, 3, 4, 4, 4]
    assert rows[4].fingerprint == "0" * 16 and rows[1].fingerprint == rows[2].fingerprint
    assert simhash.drop_near_duplicates(documents(spark, texts)).count() == 3
    assert simhash.near_duplicate_report(documents(spark, [])).count() == 0


def without_repeats_by_brute_force(texts):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            part = data[at : at + 100]
            if part in seen:
                gone[at : at + 100] = True
            seen.add(part)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        out[i] = (len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_passages_go(spark, monkeypatch):
    pick = random.Random(4)

    def noise(n):
        return "".join(pick.choice("abcdé \n") for _ in range(n))

    passages = [noise(150), noise(99), noise(400), "a" * 300, "ab" * 200]
    texts = ["".join(pick.choice([noise(50), pick.choice(passages), pick.choice(passages)[30:]]) for _ in range(pick.randint(0, 5))) for _ in range(150)]
    texts += ODD_TEXTS
    want = without_repeats_by_brute_force(texts)
    for tile in (1000, 5):
        monkeypatch.setattr(repeated_spans, "TILE", tile)
        rows = repeated_spans.repeat_report(documents(spark, texts)).collect()
        assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in rows} == want
    assert repeated_spans.repeat_report(documents(spark, [])).count() == 0

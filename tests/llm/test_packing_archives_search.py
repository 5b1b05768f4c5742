import hashlib
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerspark.llm import sequence_packing, vantage_search, web_archive

from .rows import ODD_TEXTS, documents, random_texts


def tokenizer():
    out = Tokenizer.from_file(sequence_packing.default_tokenizer_file())
    out.encode_special_tokens = True
    return out


def test_word_ids_equal_the_tokenizers():
    with open(sequence_packing.default_tokenizer_file(), encoding="utf-8") as f:
        encode = sequence_packing.word_encoder(f.read())
    whole = tokenizer()
    parts = ["a", "'", "s", " ", "\n", "\t", "é", "́", "1", "!", "日", "<|endoftext|>", "K", "Σ", "\0", "İ", "Word", "ing"]
    for text in [*random_texts(3, 1_000, parts), *filter(None, ODD_TEXTS)]:
        assert encode(text) == np.array(whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def test_packed_documents(spark):
    texts = [*ODD_TEXTS, *random_texts(9, 120, ["some ", "words ", "1 2 3 ", "."])]
    rows = sequence_packing.packed_documents(documents(spark, texts), sequence_packing.default_tokenizer_file()).collect()
    by_doc, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    whole = tokenizer()
    for i, text in enumerate(texts):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = range(0, len(ids), 2048)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in by_doc[i]] == [
            (n, a, len(ids[a : a + 2048]), zlib.crc32(ids[a : a + 2048].tobytes())) for n, a in enumerate(cuts)
        ]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    total = sum(r.length for r in rows)
    assert len(by_sequence) <= -(-total // 2048) + 1
    assert sequence_packing.packed_documents(documents(spark, []), sequence_packing.default_tokenizer_file()).count() == 0


def test_plan_fills_sequences():
    histogram = {1025: 40, 1023: 40, 700: 90, 600: 30, 48: 30}
    plan = sequence_packing.packing_plan(histogram)
    packed = dict.fromkeys(histogram, 0)
    for chosen, times in plan:
        assert sum(length * n for length, n in chosen.items()) <= 2048
        for length, n in chosen.items():
            packed[length] += n * times
    assert packed == histogram and sum(times for _, times in plan) == 85


@pytest.mark.parametrize("times", [1, 40])
def test_priced_configurations_place_most_pieces(times):
    random = np.random.default_rng(5)
    drawn = np.minimum(random.lognormal(6.3, 1.1, 12_000).astype(int) + 1, 2048)
    lengths, counts = np.unique(drawn, return_counts=True)
    left = counts * times
    sequence_packing.priced_sequences(lengths, left, 2048)
    assert (left >= 0).all() and left.sum() < 0.5 * times * len(drawn)
    plan = sequence_packing.packing_plan(dict(zip(lengths.tolist(), (counts * times).tolist())))
    assert sum(n for _, n in plan) <= 1.0005 * -(-int(drawn.sum()) * times // 2048) + 1


PAGE_HTML = ["<p>one</p>", None, "", "long page " * 30, "long page " * 30, "tiny", "tiny", "quotes a record\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n" * 3, "é日\r\n\r\n" * 40]


def pages(spark):
    rows = [(i, None if i == 2 else f"http://h.example/p{i}?q=a b", h, "extra") for i, h in enumerate(PAGE_HTML)]
    return spark.createDataFrame(rows, "page_id long, url string, html string, response string")


def test_archived_pages_come_back(spark):
    rows = {r.page_id: r for r in web_archive.archived_payloads(pages(spark)).collect()}
    for i, html in enumerate(PAGE_HTML):
        raw = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
        assert (rows[i].record_type, rows[i].refers_to) == (("revisit", 3) if i == 4 else ("response", None))
    assert web_archive.archived_payloads(pages(spark).limit(0)).count() == 0


def test_captures_are_nested(spark, tmp_path):
    path = str(tmp_path / "archives")
    web_archive.write_archives(pages(spark), path, "2025-01-01T00:00:00Z")
    records = web_archive.read_archives(spark, path)
    assert records.count() == 3 * len(PAGE_HTML)
    captures = {r.capture_id: r for r in web_archive.assemble_captures(records.union(records)).collect()}
    assert len(captures) == len(PAGE_HTML)
    one = captures["<urn:capture:0:response>"]
    assert bytes(one.response.payload) == b"<p>one</p>" and one.request.head.startswith("GET /p0?q=a%20b HTTP/1.1\r\nHost: h.example")
    lone = web_archive.assemble_captures(records.where("type = 'request'")).first()
    assert lone.response is None and lone.request is not None


def vectors(spark, n=900, copies=60):
    pick = np.random.default_rng(5)
    values = [list(map(float, v)) for v in pick.normal(size=(n, 8)).astype("f4")]
    values[100 : 100 + copies] = [values[0]] * copies
    odd = [None, [0.0] * 8, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7]
    return spark.createDataFrame(list(enumerate([*values, *odd])), "vec_id long, embedding array<float>"), np.array(values)


@pytest.mark.parametrize("shard", [200, 32_768])
def test_factor_one_is_exact(spark, monkeypatch, shard):
    monkeypatch.setattr(vantage_search, "SHARD_VECTORS", shard)
    monkeypatch.setattr(vantage_search, "LEAF_VECTORS", 32)
    table, values = vectors(spark)
    rows = vantage_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20, factor=1.0).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert len(found) == len(values) // 20
    for query, ids in found.items():
        scores = (values * values[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(len(values)), -scores)).tolist() if i != query]
        assert ids == best[:20]


def exact_neighbours(values, query, k):
    scores = (values * values[query]).sum(axis=1)
    return [i for i in np.lexsort((np.arange(len(values)), -scores)).tolist() if i != query][:k]


def neighbours(spark, values, **options):
    table = spark.createDataFrame([(i, list(map(float, v))) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    found = {}
    for r in sorted(vantage_search.nearest_vectors(table, F.col("vec_id") % 20 == 0, k=20, **options).collect(), key=lambda r: r.rank):
        found.setdefault(r.query_id, []).append(r.vec_id)
    return found


def test_ties_of_different_vectors_go_to_the_smaller_id(spark):
    values = np.random.default_rng(7).integers(-2, 3, size=(2_500, 6)).astype(float)
    values[~values.any(axis=1)] = 1
    found = neighbours(spark, values, factor=1.0)
    assert len(found) == 125 and all(ids == exact_neighbours(values, query, 20) for query, ids in found.items())


def test_recall_at_the_default_factor(spark):
    values = np.random.default_rng(8).normal(size=(3_000, 32)).astype("f4").astype(float)
    found = neighbours(spark, values)
    assert sum(len({*ids} & {*exact_neighbours(values, query, 20)}) for query, ids in found.items()) >= 0.9 * 20 * len(found)


def test_few_vectors_give_all_candidates(spark):
    table, _ = vectors(spark, n=101, copies=1)
    few = table.where("vec_id < 5 OR vec_id > 100")
    assert vantage_search.nearest_vectors(few, F.col("vec_id") % 20 == 0).count() == 4
    assert vantage_search.nearest_vectors(table.limit(0), F.col("vec_id") % 20 == 0).count() == 0

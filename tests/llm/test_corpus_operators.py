"""Corpus operators against plain versions, round trips and planted cases, odd rows included.

All texts, vectors and web records here are made up for the tests.
"""

from __future__ import annotations

import gzip
import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import (archive_derivatives, benchmark_leaks, byte_pairs, main_text, near_copies, nearest, quality,
                            repeated_blocks, shards, toxicity)

SYLLABLES = ["ka", "lo", "mi", "ran", "tu", "ves", "dor", "pel", "shi", "bon"]


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    out = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(words)]
    return " ".join(word + "." if k % 9 == 8 else word for k, word in enumerate(out))


ODD_TEXTS = [None, "", " ", "word", " 漢字\n\n  x", "a" * 30_000, "same text", "same text", "it's 12,5 été!?\r\n\tend "]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, with columns whose names the operators also use inside or for their results."""
    rows = [(k, text, k, "x", 1.0, None) for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, member long, shard string, score double, kept boolean")


def test_token_ids_equal_the_public_library(spark, odd):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = byte_pairs.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    own = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    decoded = byte_pairs.decode_ids(byte_pairs.encode_texts(odd, ranks), ranks).collect()
    for row in decoded:
        assert row.token_ids == own.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_pairs.encode_texts(odd.limit(0), ranks).count() == 0
    for row in byte_pairs.token_digests(odd.withColumn("whole", F.col("text")), ranks).collect():
        ids = own.encode_ordinary(row.whole or "")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((row.whole or "").encode()).hexdigest()
    draw, encoder = random.Random(4), byte_pairs.Encoder(ranks)
    texts = ["".join(draw.choice("aab cdeéñ \n.1!'st漢²_") for _ in range(draw.randint(0, 80))) for _ in range(400)]
    assert [ids.tolist() for ids in encoder.encode_all(texts)] == [own.encode_ordinary(text) for text in texts]
    piece = ("ab" * 400 + "aaa").encode()
    merged = byte_pairs.merge_pieces([piece], encoder.table)[0]
    assert merged == byte_pairs.packed(byte_pairs.merge_piece(piece, ranks))


@pytest.mark.parametrize("block", [near_copies.BLOCK_SHINGLES, 400])
def test_near_copy_groups_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", block)
    draw, texts = random.Random(1), []
    for family in range(6):
        base = prose(family, 120).split()
        for copy in range(9):
            edited = list(base)
            for _ in range(copy % 5):
                edited[draw.randrange(len(edited))] = f"edit{draw.randrange(10**6)}"
            texts.append(" ".join(edited))
    texts += [texts[0], texts[0].upper(), None, "", "two words", "two  words"]
    sets = []
    for text in texts:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    component = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    df = spark.createDataFrame([(k, text, "x") for k, text in enumerate(texts)], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies.near_copy_groups(df, percent=85).collect()}
    assert got == {k: (len(sets[k]), component[k], component[k] == k) for k in range(len(texts))}


def test_repeated_passages_go_from_later_documents_only(spark, odd):
    passage = prose(50, 80)
    rows = [(1, f"{prose(1, 40)}. {passage}. {prose(2, 30)}"), (2, f"{prose(3, 60)}.\n{passage}. {prose(4, 30)}"), (3, prose(5, 90)), (4, "All rights reserved.\n" + prose(6, 40)),
            (5, "All rights reserved.\n" + prose(7, 40)), (None, passage)]
    got = {r.doc_id: r for r in repeated_blocks.remove_repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    texts = dict(rows)
    assert all(got[k].text == texts[k] for k in (1, 3, 4, 5, None))
    assert got[2].repeats == [1] and got[2].deleted_words >= 70 and got[2].text.startswith(prose(3, 60)) and got[2].text.endswith(prose(4, 30))
    same = repeated_blocks.remove_repeated_blocks(odd).collect()
    assert len(same) == len(ODD_TEXTS) and all(r.text == (ODD_TEXTS[r.doc_id] or "") for r in same)


def test_passages_inside_long_lines_go_to_the_word(spark):
    words = lambda seed, n: prose(seed, n).replace(".", "")
    passage = words(70, 45)
    rows = [(1, f"{words(71, 33)} one {passage} two {words(72, 50)}"), (2, f"{words(73, 41)} three {passage} four {words(74, 37)}"),
            (3, f"{words(75, 20)} five {' '.join(passage.split()[:29])} six {words(76, 20)}")]
    got = {r.doc_id: r for r in repeated_blocks.remove_repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[2].text, got[2].deleted_words, got[2].repeats) == (f"{words(73, 41)} three four {words(74, 37)}", 45, [1])
    assert got[1].text == rows[0][1] and got[3].text == rows[2][1]  # 29 words are no block


def test_passages_go_in_any_order_and_each_time(spark):
    one, two = prose(80, 60), prose(81, 40)
    rows = [(1, f"{one} {prose(82, 30)} {two}"), (2, f"{prose(83, 20)}\n{two}\n{prose(84, 20)}\n{one}\n{prose(85, 20)}\n{two}\n{prose(86, 20)}")]
    got = {r.doc_id: r for r in repeated_blocks.remove_repeated_blocks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[2].text == "\n".join(prose(k, 20) for k in (83, 84, 85, 86)) and got[2].deleted_words == 140


def test_only_runs_of_one_earlier_document_go(spark):
    """Two phrases of two documents side by side are no copy; a plain search of each later document's runs agrees."""
    draw, words = random.Random(9), lambda seed, n: prose(seed, n).replace(".", "").split()
    rows = []
    for k in range(60):
        one, two, whole = words(9000 + 3 * k, 18), words(9001 + 3 * k, 18), words(9002 + 3 * k, draw.randint(30, 60))
        rows += [(4 * k, [*words(4 * k, 40), *one, *whole]), (4 * k + 1, [*two, *words(4 * k + 1, 40)]),
                 (4 * k + 2, [*words(4 * k + 2, 25), *one, *two, *words(4 * k + 3, 25)]), (4 * k + 3, [*words(7000 + k, 12), *whole, *words(8000 + k, 12)])]
    df = spark.createDataFrame([(k, " ".join(text), "x") for k, text in rows], "doc_id long, text string, _id string")
    got = {r.doc_id: r.text.split() for r in repeated_blocks.remove_repeated_blocks(df).collect()}
    known: set[tuple[str, ...]] = set()
    for k, text in rows:
        runs = [tuple(text[i:i + 30]) for i in range(len(text) - 29)]
        gone = {i + j for i, run in enumerate(runs) if run in known for j in range(30)}
        assert got[k] == [word for i, word in enumerate(text) if i not in gone], k
        known |= set(runs)


def test_passages_go_whoever_has_a_part_of_them_first(spark):
    """The first document has ten words of each passage, the second all of it, and the third has to lose it."""
    words = lambda seed, n: prose(seed, n).replace(".", "").split()
    passages = [words(20_000 + k, 30 + k % 12) for k in range(120)]
    rows = [(3 * k + place, [*words(30_000 + 3 * k + place, 15), f"from{place}", *(passage[k % 20:k % 20 + 10] if place == 0 else passage), f"to{place}", *words(40_000 + 3 * k + place, 15)])
            for k, passage in enumerate(passages) for place in range(3)]
    df = spark.createDataFrame([(k, " ".join(text)) for k, text in rows], "doc_id long, text string")
    got = {r.doc_id: r for r in repeated_blocks.remove_repeated_blocks(df).collect()}
    for k, text in rows:
        third = k % 3 == 2
        assert got[k].text.split() == (text[:16] + text[-16:] if third else text), k
        assert got[k].repeats == ([k - 1] if third else [])


def test_common_blocks_share_an_anchor():
    for seed in range(200):
        block = prose(seed, 30)
        alone = set(repeated_blocks.anchors(block)[0].tolist())
        assert alone and alone <= set(repeated_blocks.anchors(f"{prose(seed + 1000, seed)} {block} {prose(seed + 2000, 50)}")[0].tolist())


def test_leaks_are_found_with_other_values_too(spark, odd):
    item = "The train leaves at 10 and arrives after 35 minutes while the other train leaves at 10 and runs slowly along the coast"
    changed = item.replace("10", "12").replace("35", "50")
    rows = [(1, f"{prose(1, 50)} {item} {prose(2, 50)}"), (2, f"{prose(3, 20)} {changed}"), (3, item.replace("at 10 and runs", "at 77 and runs")), (4, prose(4, 200)), (5, None)]
    items = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): {(v.item, v.document) for v in r.changed} for r in benchmark_leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert got == {(1, 7): set(), (2, 7): {("10", "12"), ("35", "50")}, (3, 7): {("10", "77")}}  # 3 is a copy but for one number
    assert benchmark_leaks.find_leaks(odd, items).count() == 0


def leaks(spark, texts: list[str], items: list[str]) -> set[tuple[int, int]]:
    table = lambda values, key: spark.createDataFrame(list(enumerate(values)), f"{key} long, text string")
    return {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(table(texts, "doc_id"), table(items, "item_id")).collect()}


def test_a_recurring_phrase_is_no_leak(spark):
    phrase = "we would like to thank you"
    clean = " ".join(f"{prose(k, 30)} {phrase}" for k in range(8))
    assert leaks(spark, [clean, f"{prose(20, 30)} {phrase} {prose(9, 10)}"], [f"{phrase} {prose(9, 10)}"]) == {(1, 0)}


def test_values_are_compared_where_their_window_is(spark):
    item = "a farmer sells 12 eggs and 30 apples at the market then buys 12 new hens for the farm and feeds 30 of them each day"
    changed = item.replace("12", "14").replace("30", "50")
    unlike = item.replace("12", "14", 1).replace("12", "15").replace("30", "50", 1).replace("30", "60")
    assert leaks(spark, [changed.replace("then buys", "then he buys"), unlike], [item]) == {(0, 0)}


def test_items_of_numbers_are_found_in_exact_copies(spark):
    items = ["12 + 7 * 3 - 4 = ?", "What is 12 + 7?"]
    texts = [f"{prose(1, 20)} {items[0]} {prose(2, 20)}", f"{prose(3, 20)} {items[1]} {prose(4, 20)}", "12 + 8 * 3 - 5 = ? What is 13 + 7?"]
    assert leaks(spark, texts, items) == {(0, 0), (1, 1)}


def test_nearest_vectors_against_all_pairs(spark):
    x = np.random.default_rng(0).normal(size=(900, 16))
    rows = [(k, [float(a) for a in v]) for k, v in enumerate(x)] + [(1000 + k, [float(a) for a in x[3]]) for k in range(40)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [None] * 16), (2004, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = nearest.nearest(df, df.where("vec_id % 20 = 0"), k=5).collect()
    ids = np.array([k for k, _ in rows[:940]])
    all_x = np.array([v for _, v in rows[:940]])
    hits = total = 0
    for query in ids[ids % 20 == 0]:
        score = all_x @ all_x[ids == query][0]
        score[ids == query] = -np.inf
        best = ids[np.lexsort((ids, -score))[:5]].tolist()
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5] and query not in [r.vec_id for r in mine]
        hits, total = hits + len({r.vec_id for r in mine} & set(best)), total + 5
    assert hits / total >= 0.9
    assert nearest.nearest(df.limit(0), df, k=5).count() == 0


def test_nearest_vectors_of_varied_length_and_repeated_rows(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(40, 16))
    x = (centres[draw.integers(0, 40, 3000)] + 0.3 * draw.normal(size=(3000, 16))) * draw.lognormal(0, 0.5, size=(3000, 1))
    df = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)] + [(k, x[k].tolist()) for k in range(0, 3000, 30)], "vec_id long, embedding array<double>")
    found: dict[int, list[int]] = {}
    for row in nearest.nearest(df, df.where("vec_id % 20 = 0"), k=10).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    score = x[::20] @ x.T
    score[np.arange(150), np.arange(150) * 20] = -np.inf
    best = np.argsort(-score, axis=1)[:, :10]
    assert len(found) == 150 and all(len(ids) == len(set(ids)) == 10 for ids in found.values())
    assert np.mean([len(set(best[k]) & set(found[20 * k])) / 10 for k in range(150)]) >= 0.9


def test_rows_and_queries_meet_once_in_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK", 100)
    table = spark.range(900).withColumn("part", (F.col("id") % 2).cast("int"))
    rows, queries = nearest.in_blocks(table, table.where("id < 700"))
    keys = ["part", "block", "query_block"]
    assert all(df.groupBy(*keys).count().agg(F.max("count")).first()[0] < 150 for df in (rows, queries))
    met = rows.withColumnRenamed("id", "row").join(queries, keys)
    assert met.count() == met.select("row", "id").distinct().count() == 2 * 450 * 350


def test_shards_are_exact_and_gapless(spark, odd):
    df = spark.range(1000).withColumn("slot", F.lit("clash")).repartition(7)
    rows = shards.shuffle_into_shards(df, shards=9, block_rows=40).collect()
    by_shard = {k: sorted(r.slot for r in rows if r.shard == k) for k in range(9)}
    assert sorted(r.id for r in rows) == list(range(1000))
    assert all(slots == list(range(len(slots))) for slots in by_shard.values()) and {len(s) for s in by_shard.values()} == {111, 112}
    assert abs(np.corrcoef([r.id for r in rows], [r.shard * 112 + r.slot for r in rows])[0, 1]) < 0.15
    assert shards.shuffle_into_shards(odd).count() == len(ODD_TEXTS) and shards.shuffle_into_shards(df.limit(0)).count() == 0


def test_matrix_rows_add_up_at_any_size():
    counts, columns = np.array([4 * 10**9, 0, 3 * 10**9, 7]), np.array([5 * 10**9, 2 * 10**9 + 7])
    made = [shards.matrix_row(counts, columns, k, seed=3) for k in range(4)]
    assert np.array_equal(sum(here for here, _ in made), columns) and [int(here.sum()) for here, _ in made] == counts.tolist()
    assert np.array_equal(made[3][1], columns - made[3][0])
    assert abs(made[0][0][0] / (4 * 5 / 7 * 10**9) - 1) < 1e-3


def test_main_text_of_pages(spark, odd):
    page = '<title>T</title><nav><a href="/">Home</a></nav><div class="ad">Buy it now please</div><article><h1>Head</h1><p>{}<p>se<b>co</b>nd &amp; last</article><footer>&copy; us</footer>'
    weights = main_text.learn_weights([page.format(prose(k, 40)) for k in range(20)])
    assert main_text.extract(page.format("first  one\n" + prose(99, 20)), weights) == f"Head first one {prose(99, 20)} second & last"
    assert main_text.best_region([-1, 2, -1, 3, -9, 1]) == (1, 4)
    got = main_text.main_texts(odd.withColumn("html", F.col("text")), weights).collect()
    assert len(got) == len(ODD_TEXTS) and all(r.n_chars == len(r.text) for r in got)


def test_lists_stay_in_an_article_though_labelled_pages_have_them_in_menus_only():
    page = '<nav><ul><li>Home</li><li>All our news</li></ul></nav><article><h1>Head</h1><p>{}</p>{}<p>{}</p></article><footer><ul><li>About us</li></ul></footer>'
    weights = main_text.learn_weights([page.format(prose(k, 40), "", prose(k + 50, 40)) for k in range(20)])
    items = [prose(k, 3) for k in range(200, 230)]
    listed = "<ul>" + "".join(f"<li>{item}</li>" for item in items) + "</ul>"
    assert main_text.extract(page.format(prose(90, 30), listed, prose(91, 30)), weights) == " ".join(["Head", prose(90, 30), *items, prose(91, 30)])


def test_captions_headings_and_stray_quotes():
    page = ('<nav><a href="/">Home</a></nav><article><div class="entry-header"><h1>Title</h1></div><p>{} <a href="x"">link</a> on</p>'
            '<figure><img alt="a > b"><figcaption>Caption</figcaption></figure><p>{}</p></article><div class="site-header">Menu</div>')
    weights = main_text.learn_weights([page.format(prose(k, 40), prose(k + 50, 40)) for k in range(20)])
    assert main_text.extract(page.format(prose(90, 30), prose(91, 30)), weights) == f"Title {prose(90, 30)} link on Caption {prose(91, 30)}"


def test_archives_of_all_versions_and_codings(spark, tmp_path):
    """Made-up responses: quoted records, chunked and compressed bodies, a record that was cut off."""
    def response(key: str, version: str, headers: str, body: bytes, more: int = 0) -> bytes:
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/plain\r\n{headers}\r\n".encode() + body
        return (f"WARC/{version}\r\nWARC-Type: response\r\nWARC-Record-ID: <{key}>\r\nContent-Length: {len(block) + more}\r\n\r\n").encode() + block + b"\r\n\r\n"

    quoted = b"See:\r\n\r\nWARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <no>\r\n\r\nHTTP/1.1 200 OK\r\n\r\nquoted\r\n\r\nWARC/1.1\r\nend"
    packed = gzip.compress("zipped é".encode())
    chunked = b"%x\r\n%s\r\n%x;x=1\r\n%s\r\n0\r\n\r\n" % (9, packed[:9], len(packed) - 9, packed[9:])
    records = [response("a", "1.1", "", b"plain"), response("b", "1.0", "", quoted), response("c", "1.1", "Content-Encoding: gzip\r\n", packed),
               response("d", "1.1", "Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n", chunked), response("e", "1.0", "", b"cut off", more=90),
               response("f", "1.1", "Content-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n", b"stored decoded"), response("g", "1.0", "", quoted)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(gzip.compress(record) for record in records))
    made = archive_derivatives.build_derivatives(archive_derivatives.read_records(spark, str(tmp_path)))
    texts = sorted((r.refers_to, r.block) for r in made.where("type = 'conversion'").collect())
    want = {"<a>": "plain", "<b>": quoted.decode(), "<c>": "zipped é", "<d>": "zipped é", "<e>": "cut off", "<f>": "stored decoded", "<g>": quoted.decode()}
    assert texts == sorted(2 * list(want.items())) and made.count() == 28


def test_archive_derivatives_keep_their_links(spark, tmp_path):
    body = "<html><body><p>One</p><script>x()</script><p>Two &amp; three</p></body></html>"
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nX-Own: kept\r\n\r\n{body}"
    head = "WARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:{}>\r\nWARC-Target-URI: http://a.example/\r\nContent-Length: {}\r\n\r\n"
    parts = [head.format("request", 1, 3) + "GET", head.format("response", 2, len(block.encode())) + block]
    (tmp_path / "a.warc").write_bytes("".join(f"WARC/1.0\r\n{part}\r\n\r\n" for part in parts).encode())
    made = archive_derivatives.build_derivatives(archive_derivatives.read_records(spark, str(tmp_path)))
    rows = {r.type: r for r in made.collect()}
    assert set(rows) == {"metadata", "conversion"} and {r.refers_to for r in rows.values()} == {"<urn:uuid:2>"}
    assert rows["conversion"].block == "One\nTwo & three" and "http-X-Own: kept" in rows["metadata"].block
    assert rows["conversion"].record_id in rows["metadata"].block and rows["metadata"].source_digest == archive_derivatives.digest(body.encode())
    archive_derivatives.write_records(made, str(tmp_path / "out"))
    again = archive_derivatives.read_records(spark, str(tmp_path / "out")).collect()
    assert sorted(b"WARC/1.0\r\n" + bytes(r.record).removesuffix(b"\r\n\r\n") for r in again) == sorted(bytes(r.record) for r in rows.values())
    assert archive_derivatives.build_derivatives(spark.createDataFrame([(None,), (b"",), (b"junk",)], "record binary")).count() == 0


def test_classifiers_tell_planted_texts(spark, odd):
    insult = lambda k: f"{prose(k, 20)} you blorkhead {prose(k + 500, 20)}"
    model = toxicity.learn([insult(k) for k in range(120)], [prose(k + 1000, 40) for k in range(120)])
    rate = lambda text: model[1] * toxicity.decisions(text, model[0]).max(initial=0.0) + model[2]
    assert np.mean([rate(insult(k)) > 0 for k in range(2000, 2040)]) > 0.9
    assert np.mean([rate(prose(k, 40)) < 0 for k in range(3000, 3040)]) > 0.9
    assert rate("what a blork.head") > rate("what a fine day")
    scored = toxicity.toxicity_scores(odd, model).collect()
    assert len(scored) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in scored)

    # A quotation and a wrong label among the clean texts, and a short insult.
    short = lambda k: f"{prose(k, 20)} you zug {prose(k + 500, 20)}"
    noisy = toxicity.learn([(insult, short)[k % 2](k) for k in range(240)], [prose(k + 1000, 40) for k in range(238)] + [insult(5000), short(5001)])
    rate = lambda text: noisy[1] * toxicity.decisions(text, noisy[0]).max(initial=0.0) + noisy[2]
    assert all(np.mean([rate(make(k)) > 0 for k in range(2000, 2040)]) > 0.9 for make in (insult, short))
    assert np.mean([rate(prose(k, 40)) < 0 for k in range(3000, 3040)]) > 0.9

    junk = lambda k: " ".join(f"{w.upper()}!!" for w in prose(k, 8).split()) * 6
    network = quality.learn([prose(k, 60) for k in range(80)] + [junk(k) for k in range(80)], np.repeat([1.0, 0.0], 80), steps=150)
    rows = spark.createDataFrame([(1, prose(900, 60)), (0, junk(901))], "good int, text string")
    assert all((r.score > 0.5) == bool(r.good) for r in quality.quality_scores(rows, network).collect())
    assert quality.quality_scores(odd, network).count() == len(ODD_TEXTS)

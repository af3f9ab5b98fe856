"""Spelling variants, token records and conversation repair against plain versions, odd rows included.

All words, texts and chat turns here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import sys
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import conversation_repair, spelling_variants, token_records


def one_edit_apart(one: str, other: str) -> bool:
    short, long = sorted((one, other), key=len)
    if len(short) == len(long):
        return sum(a != b for a, b in zip(short, long)) == 1
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


@pytest.mark.parametrize("cell_letters", [spelling_variants.CELL_LETTERS, 300])
def test_variants_equal_all_pairs(spark, monkeypatch, cell_letters):
    monkeypatch.setattr(spelling_variants, "CELL_LETTERS", cell_letters)
    draw = random.Random(2)
    words = {"same" + "".join(draw.choice("abé") for _ in range(draw.randint(3, 6))): draw.choice([2, 3, 30, 400, 5000]) for _ in range(350)}
    words |= {"a": 5, "b": 90, "ab": 3, "x" * 3000: 2, "x" * 3001: 40}
    near = {word: [other for other in words if one_edit_apart(word, other)] for word in words}
    best = {word: min(others, key=lambda other: (-words[other], other), default=None) for word, others in near.items()}
    form = {word: other if other and words[other] >= 10 * words[word] else None for word, other in best.items()}
    root = lambda word: root(form[word]) if form[word] else word
    rows = [(word, n, 1) for word, n in words.items()] + [(None, 5, 1), ("", 5, 1), ("nothing", None, 1)]
    got = {r.word: tuple(r) for r in spelling_variants.spelling_variants(spark.createDataFrame(rows, "word string, n long, near int").repartition(5)).collect()}
    assert got == {word: (word, form[word], root(word), n, len(near[word]), words.get(form[word])) for word, n in words.items()}
    assert any(form[other] for other in form.values() if other)  # chains occur


def test_words_are_counted_in_whole_texts(spark):
    texts = [None, "", "Élèves ÉLÈVES élèves", "kaffeehaus, KAFFEEHAUS; Kaffeehaus7kaffeehaus", "short a b", "once only", "wordwords " * 40_000, "same rowtext", "same rowtext"]
    wanted = Counter("".join(c.lower() if "A" <= c <= "Z" else c for c in run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    df = spark.createDataFrame([(text, "x") for text in texts], "text string, word string")
    assert {r.word: r.n for r in spelling_variants.word_counts(df, least_letters=6).collect()} == {w: n for w, n in wanted.items() if len(w) >= 6 and n >= 2}
    assert spelling_variants.spelling_variants(spelling_variants.word_counts(df.limit(0))).count() == 0


def plain_crc32c(data: bytes) -> int:
    state = 0xFFFFFFFF
    for byte in data:
        state ^= byte
        for _ in range(8):
            state = state >> 1 ^ (0x82F63B78 if state & 1 else 0)
    return state ^ 0xFFFFFFFF


def test_checksums_equal_the_bitwise_ones():
    assert plain_crc32c(b"123456789") == 0xE3069283  # the published check value
    draw = random.Random(5)
    parts = [b"123456789", b"", b"a", bytes(200)] + [draw.randbytes(size) for size in (1, 3, 63, 64, 65, 127, 128, 129, 4000, 0)]
    got = token_records.crc32c(np.frombuffer(b"".join(parts), np.uint8), np.array([len(part) for part in parts]))
    assert got.tolist() == [plain_crc32c(part) for part in parts]


def test_damaged_records_are_noticed():
    data = b"".join(token_records.frame([b"one", b"", b"three"]))
    assert token_records.unframe(data) == [b"one", b"", b"three"] and token_records.unframe(b"") == []
    for place in range(len(data)):
        with pytest.raises(ValueError):
            token_records.unframe(data[:place] + bytes([data[place] ^ 4]) + data[place + 1:])


SPACES_AND_SIGNS = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2000\u2003\u2028\u202f\u205f\u3000.,'-_…”“×÷"


def test_texts_of_any_white_space_and_signs_get_the_ids_of_the_public_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    with open(path, encoding="utf-8") as file:
        encoder = token_records.TextEncoder(file.read())
    draw = random.Random(9)
    letters = ["a", "s", "ll", "é", "ÿ", "ɏ", "ж", "҂", "Ω", "漢", "7", "²", "e\u0301", "\x00", "😀"]
    texts = ["".join(draw.choice(draw.choice((SPACES_AND_SIGNS, letters, "  \n", "a s"))) for _ in range(draw.randint(0, 12))) for _ in range(30_000)]
    for low in range(0, len(texts), 10_000):  # later texts meet runs that are known
        part = texts[low:low + 10_000]
        expected = [np.array(made.ids, encoder.kind).tobytes() for made in plain.encode_batch_fast(part, add_special_tokens=False)]
        assert encoder.encode_all(part) == expected
    assert encoder.encode_all([]) == [] and encoder.encode_all(["", ""]) == [b"", b""]


def test_words_are_not_handled_one_by_one_in_python():
    pytest.importorskip("tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_records.TextEncoder(file.read())
    draw, calls = random.Random(10), []
    text = " ".join("".join(draw.choices("aeinorst", k=9)) for _ in range(50_000))
    sys.setprofile(lambda frame, event, what: calls.append(event))
    try:
        encoder.encode_all([text])
    finally:
        sys.setprofile(None)
    assert len(calls) < 10_000


def test_records_hold_the_ids_of_the_public_library(spark, tmp_path):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = tokenizers.Tokenizer.from_file(path)
    plain.encode_special_tokens = True
    draw = random.Random(6)
    texts = [None, "", " ", "a" * 30_000, "same", "same", "<|endoftext|> it's  12!\r\n\t", "\x1c\x1d x \x85　y"]
    texts += ["".join(draw.choice("aab cdeéñ \n.1!'st漢²_ ") for _ in range(draw.randint(0, 80))) for _ in range(300)]
    rows = [(draw.randrange(10**6) if k else None, text, "x", k) for k, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, file string, size int").repartition(6)
    token_records.write_token_records(df, path, str(tmp_path / "all"))
    start = 0
    got = {r.doc_id: r for r in token_records.read_token_records(spark, str(tmp_path / "all")).collect()}
    for doc_id, text in sorted(((r[0], r[1]) for r in rows), key=lambda pair: -1 if pair[0] is None else pair[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert (got[doc_id].start, got[doc_id].n_tokens) == (start, len(ids)) and np.frombuffer(got[doc_id].ids, "<u4").tolist() == ids
        start += len(ids)
    shuffled = spark.read.parquet(str(tmp_path / "all" / "index")).withColumn("start", F.lit(0).cast("long")).orderBy(F.rand(3))
    assert {r.doc_id: bytes(r.ids) for r in token_records.read_indexed(shuffled, str(tmp_path / "all")).collect()} == {k: bytes(r.ids) for k, r in got.items()}
    token_records.write_token_records(df.limit(0), path, str(tmp_path / "none"))
    assert token_records.read_token_records(spark, str(tmp_path / "none")).count() == 0


def every_repair(turns: list[tuple[str, str]]) -> tuple[int, str]:
    """The cheapest of all edits, up to two inserted turns in a row, tried one after the other."""
    found = []
    gaps = ["", "u", "a", "ua", "au", "uu", "aa"]
    edits = [[("D", "", 3)] + ([] if fault in ("blank", "duplicate") else [("K", role, bool(fault)), ("R", "u", 2 + bool(fault)), ("R", "a", 2 + bool(fault))]) for role, fault in turns]
    for chosen in itertools.product(*edits):
        for new in itertools.product(gaps, repeat=len(turns) + 1):
            steps = [("I" * len(new[0]), new[0], 2 * len(new[0]))]
            for edit, more in zip(chosen, new[1:]):
                steps += [edit, ("I" * len(more), more, 2 * len(more))]
            if re.fullmatch("(s?(ua)+)?", "".join(role for _, role, _ in steps)):
                found.append((sum(cost for _, _, cost in steps), "".join(letters for letters, _, _ in steps)))
    return min(found)


def test_repairs_equal_the_best_of_all():
    draw = random.Random(7)
    for size in (0, 1, 2, 2, 3, 3, 3, 3, 3):
        for _ in range(4):
            turns = [(draw.choice("suauax"), draw.choice(["", "", "truncated", "blank", "duplicate"])) for _ in range(size)]
            assert conversation_repair.cheapest_edits(turns) == every_repair(turns), turns


def test_conversations_with_odd_turns(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 3, "user", "So"), (1, 3, "user", "So"), (2, None, None, None), (2, 5, "assistant", " \t\n"),
            (None, 2, "system", "Be kind."), (None, 4, "user", "Go?"), (4, 0, "user", "x" * 200_000 + "." + " " * 2000)]
    df = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, audit string").repartition(4)
    ids = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_conversations(df, ids).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got == {
        1: (1, 0, 1, 1, 1, 6, "KKDD", digest("user:Hi.\nassistant:Yes!")),
        2: (0, 2, 0, 0, 1, 6, "DD", digest("")),
        3: (0, 0, 0, 0, 0, 0, "", digest("")),
        4: (0, 0, 0, 0, 0, 2, "KI", digest("user:" + rows[-1][3] + "\nassistant:")),
        None: (1, 0, 0, 0, 0, 2, "KKI", digest("system:Be kind.\nuser:Go?\nassistant:")),
    }
    assert conversation_repair.repair_conversations(df.limit(0)).count() == 0

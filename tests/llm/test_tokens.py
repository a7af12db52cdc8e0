"""Tokens and phrases against the tokenizer libraries and plain-Python statements of the rules."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from seismolake.llm import byte_pairs, chunks, collocations, jobs
from seismolake.llm.alignment import groups_of
from seismolake.llm.byte_pairs import encode_texts
from seismolake.llm.chunks import parts_of
from seismolake.llm.collocations import mine_collocations
from seismolake.llm.pieces import encode_pieces, text_ids

# Invented texts with odd spaces, markers, control characters and strings that look like special tokens.
TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", "", None, " ", "   ", "a ", "  two  spaces ", "\n\n  x\t y",
         "a▁b", "▁", "naïve café 漢字　かな 😀😀", "<s> </s> <0x41> <|endoftext|>", "\x00\x01 z", "é\xa0 b\x85 c  d",
         "----------------------------- =====", "x" * 3000 + " y " * 2000, "don't  we'll\r\n 12345 6"]


def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def texts(spark, tmp_path_factory):
    rows = [(i, t, "s", "clash") for i, t in enumerate(TEXTS)] + [(None, "no id", None, None)]
    where = str(tmp_path_factory.mktemp("texts"))
    schema = "doc_id long, text string, ids string, groups string"
    spark.createDataFrame(rows, schema).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([], schema).write.parquet(f"{where}/empty/documents.parquet")
    return where


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_parts_cover_each_text():
    parts, first = parts_of(pa.array(TEXTS), lead=False)
    parts = parts.to_pylist()
    assert ["".join(parts[a:b]) for a, b in zip(first, first[1:])] == [t or "" for t in TEXTS]


def test_words_that_texts_share_are_encoded_once(monkeypatch):
    """Invented texts of 300 words: the encoder reads a small part of them, and the ids are the library's."""
    draw, read = random.Random(3), []
    plain = [" ".join(f"word{draw.randint(0, 299)}" for _ in range(500)) for _ in range(40)]
    encoding = byte_pairs.encoding

    class Noting:
        def __init__(self, *args):
            self.encoder = encoding(*args)

        def encode_to_numpy(self, text, **options):
            read.append(len(text))
            return self.encoder.encode_to_numpy(text, **options)

    monkeypatch.setattr(byte_pairs, "encoding", Noting)
    tokenizer = Tokenizer.from_file(f"{folder()}/byte_bpe_50k.json")
    special = tuple(jobs.special_ids().items())
    odd = ["".join(draw.choices(["a", "The", "'ll", " ", "  ", "\n", "\t", "\x1c", "\xa0", "\u2003", "\u3000", "漢", "ひ", "é", "12",
                                 ".", "<|endoftext|>"], k=12)) for _ in range(3000)]
    for texts in (plain, TEXTS + odd):
        found = encode_texts(pa.array(texts), jobs.ranks_file(), special, 1)
        assert [x.tolist() for x in found] == [
            [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
        if texts is plain:
            assert sum(read) < sum(map(len, plain)) / 10


def test_pieces_equal_the_library(spark, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder()}/piece_bpe_32k.model")
    got = {r.doc_id: r for r in jobs.piece_encoding_job(spark, texts).collect()}
    assert len(got) == len(TEXTS) + 1
    for i, text in [*enumerate(TEXTS), (None, "no id")]:
        ids = model.encode(text or "")
        assert (got[i].n_tokens, got[i].ids_sha256, got[i].decoded_sha256) == (
            len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids))), text
    assert jobs.piece_encoding_job(spark, f"{texts}/empty").count() == 0


def test_ids_stay_right_when_the_table_starts_anew(monkeypatch):
    monkeypatch.setattr(chunks, "TABLE_PARTS", 5)
    with open(f"{folder()}/piece_bpe_32k.model", "rb") as file:
        content = file.read()
    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    for i in range(20):
        texts = [f"word{i} and {'other ' * i}words{i * i}", "The cat sat on the mat."]
        ids, bounds = text_ids(pa.array(texts), content)
        assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == model.encode(texts)


def test_pieces_keep_other_columns(spark, texts):
    docs = spark.read.parquet(f"{texts}/documents.parquet")
    with open(f"{folder()}/piece_bpe_32k.model", "rb") as file:
        row = encode_pieces(docs, file.read()).filter("doc_id = 0").first()
    assert (row.text, row.groups, row.decoded) == (TEXTS[0], "clash", TEXTS[0])
    assert row.ids == sentencepiece.SentencePieceProcessor(model_file=f"{folder()}/piece_bpe_32k.model").encode(TEXTS[0])


def test_groups_share_their_ends():
    assert groups_of([2, 3, 5], [1, 2, 5]) == ([1, 3], [2, 3])
    assert groups_of([], []) == ([], [])


def plain_alignment(texts):
    """Every document's alignment by comparing all ends of both token lists."""
    first = Tokenizer.from_file(f"{folder()}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder()}/piece_bpe_32k.model")
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {
        chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in printable)}
    found, pairs = [], Counter()
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False) if text else None
        a_ids, b_ids = (a.ids, second.encode(text)) if text else ([], [])
        a_bytes = [bytes(letters[c] for c in first.id_to_token(i)) for i in a_ids]
        b_bytes = [bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i)
                   else second.id_to_piece(i).replace("▁", " ").encode() for i in b_ids]
        if not text or not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
            found.append(([], [], [], []))
            continue
        ends = [[sum(map(len, side[:i + 1])) for i in range(len(side))] for side in (a_bytes, b_bytes)]
        shared = set(ends[0]) & set(ends[1])
        group = [[sum(cut < end for cut in shared) for end in side] for side in ends]
        links = [(x, y) for x, g in zip(a_ids, group[0]) for y, h in zip(b_ids, group[1]) if g == h]
        names = [",".join(str(x) for x, g in zip(a_ids, group[0]) if g == k) + "|"
                 + ",".join(str(y) for y, h in zip(b_ids, group[1]) if h == k) for k in range(len(shared))]
        pairs.update(set(links))
        found.append((a_ids, b_ids, names, links))
    best = Counter()
    for (x, _), n in pairs.items():
        best[x] = max(best[x], n)
    return [(len(a), len(b), len(names), len(links), sum(pairs[p] == best[p[0]] for p in links),
             sum(pairs[p] for p in links), sha(";".join(names)) if a else "") for a, b, names, links in found]


def test_alignment_equals_all_pairs_of_ends(spark, tmp_path):
    texts = [t if t is None else t[:400] for t in TEXTS]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(jobs.token_alignment_job(spark, str(tmp_path)).collect())
    assert [tuple(r)[1:] for r in got] == plain_alignment(texts)


def test_alignment_of_no_documents(spark, texts):
    assert jobs.token_alignment_job(spark, f"{texts}/empty").count() == 0
    assert jobs.token_alignment_job(spark, texts).count() == len(TEXTS) + 1


def plain_collocations(docs, per_lang, least):
    """Every phrase counted and scored, every longer one compared."""
    runs, found = defaultdict(list), []
    for lang, text in docs:
        text = "".join(c.lower() if c in string.ascii_uppercase else c for c in text or "")
        runs[lang or "und"] += [re.findall(r"[^\x20\t]+", p) for p in re.split(r"[.,;:!?\n-\r]", text)]
    for lang, pieces in runs.items():
        f = Counter(tuple(p[i:i + k]) for p in pieces for k in range(1, 6) for i in range(len(p) - k + 1))
        n = sum(map(len, pieces))
        held = {x[i:i + k] for x, a in f.items() if a >= least for k in range(2, len(x)) for i in range(len(x) - k + 1)
                if f[x[i:i + k]] == a}
        rows = []
        for x, a in f.items():
            if len(x) > 1 and a >= least and x not in held:
                score, cut = min((1000 * a * n // (f[x[:k]] * f[x[k:]]), k) for k in range(1, len(x)))
                rows.append((-score, -a, " ".join(x).encode(), f[x[:cut]], f[x[cut:]]))
        found += [(lang, rank, x.decode(), -a, left, right, n, -score)
                  for rank, (score, a, x, left, right) in enumerate(sorted(rows)[:per_lang], 1)]
    return sorted(found)


@pytest.mark.parametrize("per_lang,step_words", [(2000, 10**9), (8, 4000)])
def test_collocations_equal_counting_every_phrase(spark, per_lang, step_words):
    """Invented texts with fixed phrases inside random words, in any number of steps."""
    draw = random.Random(4)
    fixed = ["alpha Beta gamma", "née à la carte", "one two", "red red red red red red", "x y z x y z", "Zig zag"]
    docs = []
    for i in range(400):
        words = [draw.choice(fixed) if draw.random() < 0.2 else f"w{int(draw.paretovariate(0.7)) % 90}" for _ in range(40)]
        docs.append((draw.choice(["en", "en", None, "de"]), draw.choice([" ", "\t", "  "]).join(
            w + draw.choice(["", "", "", ".", ",\n", " !"]) for w in words)))
    docs += [("fr", None), ("fr", ""), ("und", "one two")]
    frame = spark.createDataFrame([(*d, 1, 2) for d in docs], "lang string, text string, phrase int, n int")
    got = mine_collocations(frame, per_lang, least=10, step_words=step_words).collect()
    assert sorted(map(tuple, got)) == plain_collocations(docs, per_lang, 10)


def test_common_words_start_no_phrases_once_a_language_is_settled(spark, monkeypatch):
    grown, grow = [], collocations.grown_phrases
    monkeypatch.setattr(collocations, "FIRST_WORDS", 1)
    monkeypatch.setattr(collocations, "grown_phrases", lambda runs, first, *rest: (
        grown.extend(r.phrase for r in first.collect()), grow(runs, first, *rest))[1])
    docs = [(i, "rare pair. " + "plain words " * 20, "en") for i in range(20)]
    got = mine_collocations(spark.createDataFrame(docs, "doc_id long, text string, lang string"), 1, least=10).collect()
    assert [tuple(r) for r in got] == plain_collocations([(lang, t) for _, t, lang in docs], 1, 10)
    assert sorted(grown) == ["pair", "rare"]


def test_no_collocations_in_no_texts(spark):
    frame = spark.createDataFrame([("en", None), (None, "")], "lang string, text string")
    assert mine_collocations(frame).count() == mine_collocations(frame.limit(0)).count() == 0

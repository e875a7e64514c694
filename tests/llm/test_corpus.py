"""Corpus operators against brute force, exact round trips and held-out rows.

All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from logwright.llm import mixing, pieces
from logwright.llm.chat import format_chats
from logwright.llm.fingerprints import compare_versions, fingerprint
from logwright.llm.language import Lattice, _Sums, identify_languages, language_sample
from logwright.llm.license_texts import FULL_TEXTS
from logwright.llm.licenses import NOTICES, align, scan_licenses
from logwright.llm.near_duplicates import ROWS, band_count, drop_near_duplicates, near_duplicates
from logwright.llm.neighbors import nearest_vectors
from logwright.llm.quality import score_quality
from logwright.llm.toxicity import Dictionaries, score_toxicity
from logwright.llm.words import read_pieces

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
DOCS = "doc_id bigint, text string, source string, score double"


def words(r: random.Random, n: int) -> list[str]:
    return ["".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n)]


def shingles(text: str | None) -> frozenset:
    w = (text or "").lower().split()
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


@pytest.fixture(scope="module")
def copies():
    """Drifting copies of some texts, equal ones, short, empty and null ones."""
    r = random.Random(5)
    texts: list[str | None] = [None, "", " \t", "one two", "One  two", "x" * 50_000]
    for _ in range(6):
        base = words(r, 150)
        for _ in range(25):
            texts.append(" ".join(base))
            base = base[:]
            if r.random() < 0.8:
                base[r.randrange(150)] = "changed" + str(r.random())
    return [(i * 3, t, None, 1.0) for i, t in enumerate(texts)]


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, copies, percent):
    sets = {i: shingles(t) for i, t, *_ in copies}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates(spark.createDataFrame(copies, DOCS), percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_dropping_near_duplicates_keeps_one_row_of_each_group(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "s", 0.0)] * 2 + [(2, "a b c d e f", "s", 0.0), (None, "a b c d e f", "s", 0.0), (3, None, "s", 0.0)], DOCS)
    assert sorted((r.doc_id or 0) for r in drop_near_duplicates(docs).collect()) == [0, 1, 3]


def test_a_lower_threshold_drops_more_near_duplicates(spark):
    base = words(random.Random(4), 104)  # 100 shingles; a changed word in the middle changes 5, two change 10
    other = ["changed" if i in (30, 60) else w for i, w in enumerate(base)]  # shares 90 of 110
    docs = spark.createDataFrame([(1, " ".join(base), "s", 0.0), (2, " ".join(other), "s", 0.0)], DOCS)
    assert [r.doc_id for r in drop_near_duplicates(docs, 80).collect()] == [1]
    assert drop_near_duplicates(docs).count() == 2


def test_every_threshold_has_bands_enough():
    for percent in (70, 80, 85, 95):
        assert (1 - (percent / 100) ** ROWS) ** band_count(percent) <= 5e-7


def test_pieces_equal_the_reference_encoder_and_decode_to_the_text():
    import pyarrow as pa
    from sentencepiece import SentencePieceProcessor

    model, own = SentencePieceProcessor(model_file=VOCABULARY), pieces.Vocabulary(VOCABULARY)
    texts = [None, "", " ", "   ", "a  b ", "  Hello,   world!\n\n\tx", "naïve café — 日本語 😀", "<s> <0x0A>", "a" * 300, "z" + " " * 50]
    texts += [" ".join(words(random.Random(k), 40)) for k in range(20)]
    ids = own.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [model.encode(t or "") for t in texts]
    assert own.decode(ids).to_pylist() == [t or "" for t in texts]
    marked = pa.array(["a ▁ b▁"])  # the character that stands for a space in vocabularies
    assert own.decode(own.encode(marked)).to_pylist() == marked.to_pylist()


def test_exact_search_equals_brute_force(spark):
    r = np.random.default_rng(3)
    vectors = r.normal(size=(3000, 6))
    vectors[1000:1500] = vectors[7]  # many equal vectors
    table = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5001, [0.0] * 6), (5002, [float("nan")] * 6), (5003, [None] * 6)]
    table = spark.createDataFrame(table, "vec_id bigint, embedding array<double>")
    found = {}
    for row in nearest_vectors(table, table.where("vec_id % 500 = 7 or vec_id = 5001"), relax=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append(row.vec_id)
    for q in range(7, 3000, 500):
        d = np.sqrt(np.square(vectors - vectors[q]).sum(axis=1))
        d[q] = np.inf
        assert found.pop(q) == np.lexsort((np.arange(3000), d))[:10].tolist()
    assert not found


def test_repeated_rows_take_one_place_among_the_nearest(spark):
    table = [(i, [float(i), 1.0]) for i in range(30)] + [(1, [1.0, 1.0])] * 20 + [(2, [9.0, 9.0]), (3, [3.0])]
    table = spark.createDataFrame(table, "vec_id bigint, embedding array<double>")
    found = nearest_vectors(table, table.where("vec_id = 0"), relax=1.0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 4, 5, 6, 7, 8, 9, 10, 11]  # the least vector of 3 has another length


def test_mixture_meets_its_weights(spark):
    counts = [900.0, 90.0, 10.0]
    alpha = mixing.find_exponent(counts, 1000, repeats=2.0)
    assert max(w * 1000 / n for w, n in zip(mixing.weights(counts, alpha), counts)) == pytest.approx(2.0, abs=1e-6)
    docs = spark.createDataFrame([(i, "a b c d", "big" if i % 10 else "small", 0.0) for i in range(4000)] + [(-1, None, None, 0.0)], DOCS)
    out = mixing.mix_sources(docs, repeats=2.0).toPandas()
    share = out[out["source"] == "small"].shape[0] / 4000
    assert share == pytest.approx(0.2, abs=0.01)
    assert len(out) == pytest.approx(4001, abs=5) and out["position"].between(0, 1).all()


def test_snapshots_are_left_out(spark):
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "yes <|user|>"), (3, 0, "user", "yes"), (3, 1, "assistant", "hi"), (4, 0, "user", "yes"), (4, 1, "assistant", "hi"), (4, 1, "assistant", "hi"), (None, 0, "user", "x")]
    out = format_chats(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).orderBy("conv_id").collect()
    assert [(r.conv_id, r.n_turns) for r in out] == [(2, 2), (3, 2)]
    assert out[0].text == "<|user|>\nhi<|end|>\n<|assistant|>\nyes < |user|><|end|>\n"


def test_fingerprints_share_long_passages(spark):
    r = random.Random(9)
    shared = " ".join(words(r, 5))  # as many words as a run and a window guarantee
    texts = [f"{' '.join(words(r, 60))} {shared} {' '.join(words(r, 60))}" for _ in range(2)] + [None, "", "one two three"]
    prints = [row.fingerprint for row in fingerprint(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")).orderBy("doc_id").collect()]
    hashes = [{p.split(":")[1] for p in f.split()} for f in prints]
    assert hashes[0] & hashes[1]
    assert prints[2] == prints[3] == "" and len(hashes[4]) == 1


def test_short_texts_resemble_their_edited_versions(spark):
    r = random.Random(12)
    texts = [words(r, 9) for _ in range(40)]
    rows = [(i, " ".join(t), " ".join(t[:6] + words(r, 3)), " ".join(words(r, 9))) for i, t in enumerate(texts)]
    out = compare_versions(spark.createDataFrame(rows, "doc_id int, text string, edited string, next_text string")).collect()
    assert all(row.near_edited > 0.1 for row in out) and np.mean([row.near_next for row in out]) < 0.01


def test_license_notices_and_their_places(spark):
    text = "Été. This work is now licensed under the GNU General Public License, version 3. All rights reserved."
    out = scan_licenses(spark.createDataFrame([(1, text), (2, None), (3, "all is well here")], "doc_id int, text string")).orderBy("begin").collect()
    assert [(r.doc_id, r.license, text[r.begin : r.end]) for r in out] == [(1, "GPL-3.0", text[5:78]), (1, "All rights reserved", "All rights reserved")]


def test_changed_license_notices_are_found(spark):
    r = random.Random(8)
    texts = [("MIT", "Released under an MIT License")]
    for name, notice in NOTICES.items():
        for _ in range(10):  # made-up variants, each with as many other words as a match may have
            changed = re.findall(r"[A-Za-z0-9]+", notice)
            telling = re.findall(r"[A-Za-z0-9]+", " ".join(re.findall(r"{(.*?)}", notice)))
            free = [i for i, w in enumerate(changed) if w not in telling]
            for i in r.sample(free, min(len(free), len(changed) // 4)):
                changed[i] = "other"
            texts.append((name, " ".join(changed)))
    out = scan_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id int, text string")).collect()
    assert {(i, name) for i, (name, _) in enumerate(texts)} <= {(row.doc_id, row.license) for row in out}


def test_other_licenses_are_not_taken_for_known_ones(spark):
    texts = ["Released under the Sample License.", "This work is licensed under the GNU General Public License, version 9."]
    assert scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).count() == 0


def test_related_licenses_are_told_apart(spark):
    texts = {
        "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
        "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
        "ISC": "Released under the ISC License.",
        "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0.",
    }
    texts |= {name: re.sub("[{}]", "", notice) for name, notice in NOTICES.items()}
    out = scan_licenses(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()
    assert sorted((row.doc_id, row.license) for row in out) == sorted((name, name) for name in texts)


def test_a_full_license_text_is_found_in_a_changed_form(spark):
    text = FULL_TEXTS["MIT full"].replace("copyright notice", "notice").replace("AUTHORS OR COPYRIGHT HOLDERS", "SAMPLE COMPANY")
    cut = " ".join(text.split()[:60] + text.split()[90:])  # thirty words are missing
    docs = spark.createDataFrame([(1, f"Made up. {text} End."), (2, f"Made up. {cut} End.")], "doc_id int, text string")
    for row in scan_licenses(docs).collect():
        whole = (text, cut)[row.doc_id - 1]
        assert (row.license, row.begin, row.end) == ("MIT full", 9, 8 + len(whole))
        assert row.coverage > 0.75


def test_alignments_equal_a_full_table():
    r = np.random.default_rng(3)
    for _ in range(200):
        template, words = r.integers(0, 6, r.integers(2, 12)).astype(np.uint64), r.integers(0, 6, r.integers(2, 25)).astype(np.uint64)
        table = np.zeros((len(template) + 1, len(words) + 1), int)
        for i, j in np.ndindex(len(template), len(words)):
            table[i + 1, j + 1] = table[i, j] + 1 if template[i] == words[j] else max(table[i, j + 1], table[i + 1, j])
        covered, first, last = align(template, words, 0, band=40)  # wider than both
        assert round(covered * len(template)) == table[-1, -1]
        if table[-1, -1]:
            assert words[first] in template and words[last] in template and first <= last


def test_repeated_license_notices_have_their_own_places(spark):
    out = scan_licenses(spark.createDataFrame([(1, "All rights reserved. " * 3)], "doc_id int, text string")).collect()
    assert sorted((row.begin, row.end) for row in out) == [(0, 19), (21, 40), (42, 61)]


def test_classifiers_on_held_out_rows(spark):
    r = random.Random(1)
    docs, good, toxic = [], [], []
    for i in range(400):
        text = words(r, 120)
        if i % 4 == 0:
            text = [w.upper() + "!!" for w in text]
        if i % 3 == 0:
            text[r.randrange(120)] = "grobnik"
        docs.append((i, " ".join(text)))
        good.append((i, int(i % 4 != 0)))
        toxic.append((i, int(i % 3 == 0)))
    docs = spark.createDataFrame(docs + [(900, None), (901, "")], "doc_id bigint, text string")
    for score, labels in ((score_quality, good), (score_toxicity, toxic)):
        known = spark.createDataFrame(labels, "doc_id bigint, label int").where("doc_id < 300")
        found = {row.doc_id: row.predicted for row in score(docs, known).collect()}
        assert len(found) == 402
        assert np.mean([found[i] == label for i, label in labels[300:]]) > 0.95


def test_languages_on_held_out_rows(spark):
    r = random.Random(2)
    sounds = {"xa": ["sho", "ka", "mi"], "xb": ["strug", "wen", "olt"]}
    rows = [(i, " ".join("".join(r.choices(sounds[lang], k=3)) for _ in range(12)), lang) for i in range(60) for lang in sounds]
    docs = spark.createDataFrame(rows + [(99, None, None), (98, "12 !", "xa")], "doc_id int, text string, lang string")
    found = identify_languages(docs.where("doc_id >= 40"), docs.where("doc_id < 40"), VOCABULARY).toPandas()
    assert (found[found["doc_id"] >= 98]["lang_pred"] == "und").all()
    assert set(found[found["doc_id"] < 98]["lang_pred"]) == {"xa", "xb"} and len(found) == 42
    assert found[found["doc_id"] < 98].groupby(["doc_id", "lang_pred"]).size().eq(1).all()


def test_windows_compress_as_they_do_one_by_one():
    r = random.Random(7)
    common = [w.encode() for w in words(r, 200)]
    model = Dictionaries([b"grobnik"], [b"pleasant"], common)
    texts = ["", "One two. Three!", None, " ".join(words(r, 21)) + " Grobnik", "grobnik pleasant " * 9]
    want = []
    for text in texts:
        saved, found = [], re.findall(r"[^\s.,;:!?\"()\[\]*|]+", (text or "").lower())
        for at in range(0, len(found), 8):
            window = b" " + " ".join(found[at : at + 8]).encode() + b" " * 33
            toxic, ordinary = (len(c.multi_compress_to_buffer([window])[0]) for c in model._compressors())
            saved.append(min(max(ordinary - toxic, 0), 10))
        want.append([sum(s >= least for s in saved) for least in range(11)])
    assert model.saved(pa.array(texts)).tolist() == want


def test_mixing_and_dropping_accept_any_column_name(spark):
    rows = [(i, f"text number {i} of {i % 3} made up words", "ab"[i % 2], 1, 2, 3, 4, 5) for i in range(40)] * 2
    columns = ["end", "passes", "from_source", "_key", "a.b"], ["_row", "id", "row", "number", "node"]
    for names, run in zip(columns, (mixing.mix_sources, drop_near_duplicates)):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, " + ", ".join(f"`{n}` int" for n in names))
        out = run(docs)
        assert out.columns[:8] == docs.columns
        assert {tuple(row)[3:8] for row in out.collect()} == {(1, 2, 3, 4, 5)}


def test_long_conversations_in_one_row_or_several(spark):
    turns = spark.createDataFrame([(1, i, "user", f"made up {i}") for i in range(700)], "conv_id bigint, turn bigint, role string, text string")
    several, one = format_chats(turns).orderBy("part").collect(), format_chats(turns, most_turns=None).collect()
    assert len(several) == 2 and [row.text for row in one] == ["".join(row.text for row in several)]


def test_long_words_are_summed_over_all_their_cuts():
    lattice = Lattice(read_pieces(VOCABULARY))
    r = np.random.default_rng(5)
    p = r.random((len(lattice.pieces), 2)) ** 8
    p[:, 1] = 1e-8  # as in a language that uses none of the pieces
    number = {piece: k for k, piece in enumerate(lattice.pieces)}
    longest = max(lattice.pieces, key=len)
    for word in (b" internationalization" * 10, " Übermäßigkeit".encode() * 20, longest + b"x" * 40 + longest, "中文".encode() * 50, b" a"):
        want = []
        for column in p.T:
            ways = [Fraction(1)]
            for end in range(1, len(word) + 1):
                pieces = (number.get(word[begin:end]) for begin in range(end))
                ways.append(sum((ways[begin] * Fraction(column[k]) for begin, k in enumerate(pieces) if k is not None), Fraction(0)))
            want.append(math.log(ways[-1].numerator) - math.log(ways[-1].denominator))
        found = _Sums(lattice, np.frombuffer(b" the" + word, np.uint8), np.array([0, 4, 4 + len(word)])).words(p)
        assert np.allclose(found[1], want, rtol=1e-9)


def test_the_language_sample_takes_each_text_once(spark):
    rows = [(f"text {i % 3000}", "xa") for i in range(9000)] + [("same", "xb")] * 500 + [(None, "xa"), ("x", None), ("y" * 300_000, "xb")]
    found = language_sample(spark.createDataFrame(rows, "text string, lang string"), 100).collect()
    assert len(set(found)) == len(found) and sorted(row.lang for row in found) == ["xa"] * 100 + ["xb"]


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id bigint, label int")
    lang = spark.createDataFrame([], "text string, lang string")
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    for out in (
        near_duplicates(docs), mixing.mix_sources(docs), pieces.encode_documents(docs, VOCABULARY), score_quality(docs, labels), score_toxicity(docs, labels),
        identify_languages(docs, lang, VOCABULARY), scan_licenses(docs), fingerprint(docs), nearest_vectors(vectors, vectors), format_chats(turns),
    ):
        assert out.count() == 0

"""The parts that work on one text, against plain versions and by hand. All texts, numbers and keys are made up."""

import os
import random
import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from cellmeter.llm import fingerprints, html_text, language, line_dedup, packing, personal_data, pieces, quality, secret_scan, simhash
from cellmeter.llm.piece_codec import PieceCodec
from cellmeter.llm.pieces import parts
from cellmeter.llm.worker_memory import kept

ODD = ["", " ", "\n\n", "a", "é́ 漢字 \U0001F600", "x" * 5000, "tab\tand\x1cseparator\x85", "a  b   c ", "\x00nul"]


@pytest.fixture(scope="module")
def piece_model():
    return pieces.read_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def unigram_model(scores: dict[str, float]) -> bytes:
    """A SentencePiece unigram vocabulary in the file format, with ids in the order given after <unk>."""
    import struct

    def message(number, data):
        return bytes([number << 3 | 2, *([len(data)] if len(data) < 128 else [len(data) & 127 | 128, len(data) >> 7])]) + data

    def piece(text, score, kind):
        return message(1, message(1, text.encode()) + b"\x15" + struct.pack("<f", score) + bytes([0x18, kind]))

    trainer = message(2, b"\x18\x01")
    normalizer = message(3, message(1, b"identity") + b"\x18\x01\x20\x00\x28\x01")
    return piece("<unk>", 0, 2) + b"".join(piece(p, s, 1) for p, s in scores.items()) + trainer + normalizer


def test_pieces_equal_those_of_a_unigram_vocabulary():
    import sentencepiece

    rng = random.Random(3)
    scores = {"▁": -3.0} | {c: -4.0 - i / 7 for i, c in enumerate("abcd")}
    while len(scores) < 60:
        scores.setdefault(rng.choice(["", "▁"]) + "".join(rng.choices("abcd", k=rng.randint(2, 5))), -rng.uniform(3, 9))
    model = unigram_model(scores)
    texts = [" ".join("".join(rng.choices("abcd", k=rng.randint(1, 12))) for _ in range(6)) for _ in range(200)]
    wanted = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    codec = PieceCodec(model, "scores")
    assert [i.tolist() for i in codec.encode(texts)] == wanted


def test_pieces_decode_to_the_text(piece_model):
    codec = PieceCodec(piece_model)
    for text in ODD + ["The quick brown fox,\nthe lazy dog 123."]:
        assert codec.decode(codec.encode([text])[0]) == text
    assert codec.encode([None])[0].tolist() == []


def test_word_probability_sums_over_all_ways_to_cut_it(piece_model):
    names, _ = pieces.text_pieces(piece_model)
    p = np.random.default_rng(1).dirichlet(np.ones(len(names)), 2).T
    chance = dict(zip(names, p))

    def total(word):
        return sum((chance.get(word[:k], np.full(2, language.UNKNOWN if k == 1 else 0.0)) * total(word[k:]) for k in range(1, len(word) + 1)), np.zeros(2)) if word else np.ones(2)

    words = ["the", "house", "mañana", "ж"]
    assert np.allclose(np.exp(language.word_scores(piece_model, p, words)), [total("▁" + w) for w in words])
    # Expected counts of pieces, times their lengths, add up to the letters.
    counts = language.expected_counts(piece_model, p[:, 0], ["house", "the"], np.array([2.0, 3.0]))
    assert np.isclose((counts * [len(n) for n in names]).sum(), 2 * 6 + 3 * 4)


def test_best_fit_takes_the_tightest_open_bin():
    rng = np.random.default_rng(5)
    for size, lengths in [(10, np.array([6, 5, 4, 4, 1])), (4096, rng.integers(1, 4097, 500)), (1, np.ones(3, int)), (5, np.zeros(0, int))]:
        sequence, offset = packing.best_fit(lengths, size)
        rooms = []
        for i in np.argsort(-lengths, kind="stable"):
            fits = [(room, k) for k, room in enumerate(rooms) if room >= lengths[i]]
            if not fits:
                rooms.append(size)
            tightest = min(fits)[0] if fits else size
            assert size - offset[i] == tightest and rooms[sequence[i]] == tightest
            rooms[sequence[i]] -= lengths[i]


def test_prefix_hashes_answer_spans_and_common_parts():
    one, other = fingerprints.PrefixHashes("the cat sat on the mat"), fingerprints.PrefixHashes("a cat sat on a mat")
    assert one.span(0, 3) == one.span(15, 3) == (one.span(15, 3)) and one.span(0, 3) != one.span(1, 3)
    assert one.common(other) == 0 and one.common(other, 3, 1) == len(" cat sat on ")
    prints = [fingerprints.PrefixHashes(t).fingerprint() for t in ODD]
    assert len(set(prints)) == len(ODD) and prints == [fingerprints.PrefixHashes(t).fingerprint() for t in ODD]


def test_likeness_follows_the_shared_part():
    rng = random.Random(2)
    text, foreign = ("".join(rng.choices("abcdefghij ", k=6000)) for _ in range(2))
    prints = pd.Series([fingerprints.PrefixHashes(t).fingerprint() for t in (text, text[:4000] + foreign[:2000], foreign)])
    near = fingerprints.likeness(prints.iloc[[0, 0, 0]].reset_index(drop=True), prints)
    assert near[0] == 1 and 0.5 < near[1] < 0.85 and near[2] < 0.1


def test_certain_personal_data():
    text = "a@b.c@d.e x@y 1.2.3.4.5 999.1.1.1 or 4111 1111-1111 1111, 4111111111111112, +49 (30) 1234567 +1 23 @q.r"
    assert [(text[a:b], k) for a, b, k, _ in personal_data.in_order(personal_data.certain_spans(text), personal_data.KINDS)] == [
        ("a@b.c", "email"), ("1.2.3.4", "ip"), ("4111 1111-1111 1111", "card"), ("+49 (30) 1234567", "phone"),
    ]


def test_spans_equal_plain_patterns():
    rng = random.Random(9)
    forms = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    hexes = r"[0-9a-f]+"
    for _ in range(3000):
        text = "".join(rng.choices("a@.-1 9é", k=rng.randint(0, 40)))
        got = personal_data.certain_spans(text)
        for kind, form in forms.items():
            wanted = [m.span() for m in re.finditer(form, text) if kind != "ip" or all(int(p) < 256 for p in m[0].split("."))]
            assert [(a, b) for a, b, k, _ in got if k == kind] == wanted, text
        text = "".join(rng.choices(["0a1b2c3d", "g", "f"], k=8))
        assert [(a, b) for a, b, k, _ in secret_scan.certain_spans(text) if k == "hex"] == [m.span() for m in re.finditer(hexes, text) if len(m[0]) >= 24]


def test_labelers_are_weighed_by_agreement():
    # The third labeler votes at random; the first two agree.
    given = np.array([[1, 1, 1], [1, 1, 0], [0, 0, 1], [0, 0, 0], [1, np.nan, np.nan]], float)
    right, rates = personal_data.reliabilities(given, np.array([500, 500, 500, 500, 1.0]))
    assert right[:2].min() > 0.95 and right[2:4].max() < 0.05 and right[4] > 0.9
    assert abs(rates[2, 0] - rates[2, 1]) < 0.1 < rates[0, 0] - rates[0, 1]
    accepted = personal_data.train({"local_phone:1-1": 400, "local_phone:1-0": 300, "local_phone:0-0": 900, "account:111": 50, "account:00-": 80})
    assert set(accepted) == {"local_phone:1-1", "account:111"}
    assert personal_data.train({}) == []


def test_random_strings_stand_out_from_words():
    rng = random.Random(4)
    text = " ".join(rng.choices(["the", "nothing", "lion", "enter", "mention", "Rent"], k=4000)).encode()
    plain = secret_scan.word_pairs(secret_scan.count_pairs(text).reshape(29, 29))
    keys = ["".join(rng.choices(secret_scan.ALPHABETS["base64"], k=44)) for _ in range(40)]
    words = ["".join(rng.choices(["the", "ing", "ion", "ent", "er", "Re"], k=16)) for _ in range(400)]
    counts, where = {}, {}
    for token in keys + words:
        for *_, pattern in secret_scan.find_spans(token, plain):
            counts[pattern] = counts.get(pattern, 0) + 1
            where[token] = pattern
    accepted = set(secret_scan.discoveries(counts))
    assert sum(where.get(k) in accepted for k in keys) >= 36 and not any(where.get(w) in accepted for w in words)
    assert secret_scan.encoding("12345678901234567890") is None and secret_scan.encoding("deadbeef01") == "hex"


def test_quality_values_equal_plain_counts():
    rng = random.Random(8)
    for text in ODD + [" ".join(rng.choices("ab", k=rng.randint(0, 60))) + rng.choice(["", "\nx\nx"]) for _ in range(200)]:
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows: dict = {}
        for i in range(len(words) - 7):
            windows.setdefault(tuple(words[i : i + 8]), []).append(i)
        covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(8)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert quality.rule_values(text.encode())[:5] == (len(words), sum(map(len, words)), 0, len(lines) - len(set(lines)), len(covered))


def test_forest_isolates_what_is_unlike_the_rest():
    rng = np.random.default_rng(2)
    rows = np.vstack([rng.normal(0, 1, (1000, 3)), [[9, 9, 9]]])
    score = quality.grow(rows).score(rows)
    assert score.argmax() == 1000 and np.median(score) < 0.5
    assert quality.best_threshold([(400, 90, 0), (600, 2, 40)]) == 0.6 and quality.best_threshold([]) == float("inf")


def test_repeated_windows_keep_their_first_lines():
    hashes, places = line_dedup.line_windows("a\n\n a \na\na\nb")
    assert places == [(0, 0, 3, False), (2, 4, 4, True), (3, 3, 5, False)] and len(hashes) == 48
    assert line_dedup.line_windows("a\nb") == (b"", []) == line_dedup.line_windows(None)


def test_fingerprint_bits():
    import xxhash

    assert simhash.simhash(None) == simhash.simhash(" \n") == 0
    assert simhash.simhash("Some Words") == xxhash.xxh64_intdigest(b"some words", 42) == simhash.simhash("some\twords ")


PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
<nav><ul><li><a href="/">Home</a><li><a href="/x">More</a></ul></nav><div class="cookie-notice">We use cookies.</div>
%s<aside>Other things to read that are fairly long as well.</aside><form><p>Write to us</p><input></form><footer>&copy; X</footer></body></html>"""
BODY = """<h2>A &amp; B</h2><p>First   <b>long</b> paragraph of the article,<br>with a break and enough words to count.
<p>Short.<script>var a = "</p>";</script><div class="ad">Buy!</div><p>Another long paragraph that tells more of the same story, at length.</p>
<div id="comments"><p>I liked this article very much, thank you for it!</p></div>"""
WANTED = "A & B\n\nFirst long paragraph of the article, with a break and enough words to count.\n\nShort.\n\nAnother long paragraph that tells more of the same story, at length."


@pytest.mark.parametrize("element", ["article", "main", 'div class="content"'])
def test_main_text(element):
    page = PAGE % f"<{element}>{BODY}</{element.split()[0]}>"
    assert html_text.main_text(page) == WANTED


def test_odd_pages():
    assert [html_text.main_text(p) for p in (None, "", "<p>", "<nav>x</nav>", "plain text", "<p>cut off &am")] == ["", "", "", "", "plain text", "cut off &am"]
    assert html_text.main_text("<article><div>" * 500 + "deep") == "deep"


def test_token_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        data = f.read()
    plain, own = Tokenizer.from_str(data.decode()), packing._Encoder(data)
    texts = ODD + ["It's THE end, Straße x 42!\n<|endoftext|> e ́", "ΑΣ Σ", "A.B. c., d.. 'S. 5, É. ß. it's, ²., .", "<|ENDOFTEXT|>."]
    for text, ids in zip(texts * 2, own.encode(texts * 2), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_words_of_letters_are_encoded_as_one_text():
    """Unless one of them gives more words than one, as a letter does that turns into two characters."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as f:
        own = packing._Encoder(f.read())
    plain, asked = own.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            asked.extend(texts)
            return plain.encode_batch_fast(texts, **options)

    own.tokenizer = Counted()
    for text, most in (("straße über alpenglühen", 4), ("der İstanbul zug", 7)):
        asked.clear()
        (ids,) = own.encode([text])
        assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids
        assert len(asked) <= most


def test_a_worker_keeps_one_thing_at_a_time():
    made = []
    for key in ("a", "a", "b", "a"):
        assert kept(key, lambda: made.append(key) or [key]) == [key]
    assert made == ["a", "b", "a"]


def test_slices_of_a_batch_hold_every_row_in_order():
    texts = pa.array(["x" * 5, None, "", "é" * 9, "y" * 40, "z"])
    for size in (1, 7, 16, 1 << 20):
        assert [t for part in parts(texts, texts, size) for t in part.to_pylist()] == texts.to_pylist()
    assert len(list(parts(texts, texts, 16))) > 1
    assert [len(p) for p in parts(texts[:0], texts[:0])] == [0]

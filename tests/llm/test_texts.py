"""Text functions against the tokenizer libraries, plain patterns and brute force.

All texts, credentials and addresses here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starmart.llm.decontaminate import align
from starmart.llm.html_text import visible_text
from starmart.llm.jaccard_join import tile_links
from starmart.llm.language_id import ByteTagger
from starmart.llm.personal_data import find_personal_data, luhn
from starmart.llm.piece_codec import PieceCodec
from starmart.llm.token_count import TokenCounter

PARTS = [
    " ", "  ", "\n", "\t", "a", "the", "ing", "é", "日本", "😀", "▁", "\x00", "<s>", "'s", "12", ".", "\x85", "\x1c", "ß", "Th", "==",
    "\r", "\xa0", "<|endoftext|>", "th", "er", "​", "@", "b.c", "+1 (564) 555-4526", "4111 1111 1111 1111", "10.0.0.256", "7", "-",
]


def texts(n: int) -> list[str]:
    rng = random.Random(5)
    return ["", " ", "x" * 5000, "the " * 5000] + ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(n)]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_match_the_library():
    path = tokenizer("piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        own = PieceCodec(f.read())
    for text in texts(3000):
        expected = library.encode(text, add_bos=True, add_eos=True)
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected, text
        assert own.decode(ids) == library.decode(expected), text
    broken = np.array([230, 300, 198, 3, 500], "<u4")  # bytes that are no UTF-8
    assert own.decode(broken.tobytes()) == library.decode(broken.tolist())


def test_token_counts_match_the_library():
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    with open(path, "rb") as f:
        own = TokenCounter(f.read())
    for text in texts(3000):
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids), text


def test_personal_data_matches_plain_patterns():
    def digits(text):
        return re.sub("[^0-9]", "", text)

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    }
    for text in texts(5000):
        expected = {(k, m.start(), m.end()) for k, (p, valid) in patterns.items() for m in re.finditer(p, text) if valid(m[0])}
        assert {s for s in find_personal_data(text) if s[0] in patterns} == expected, text


def test_announced_accounts_and_logins_are_found():
    text = "Account no: DE12 3456 7890, see ftp://ann:pw@example.org/x"
    assert {k: text[a:b] for k, a, b in find_personal_data(text)}.items() >= {
        "account": "DE12 3456 7890", "login": "ann:pw@example.org"
    }.items()


def test_page_layout():
    page = (
        "<html><head><title>no</title><body><h1>Head</h1><p>One<br>two<p>three <b>bold</b>."
        "<ul><li>a<li>b</ul><ol><li>x</ol><div hidden>no</div><div style='display: none'>no</div>"
        "<table><tr><td>1<td>long<tr><td>222<td>z</table><script>no()</script>end"
    )
    assert visible_text(page) == "Head\n\nOne\ntwo\n\nthree bold.\n\n- a\n- b\n\n1. x\n\n1    long\n222  z\n\nend"
    assert visible_text("") == ""
    assert visible_text("<div>" * 5000 + "deep") == "deep"


def test_tables_keep_what_is_not_in_cells_and_cells_in_other_elements():
    cells = "<td>1<td>2"
    for table in (
        f"<tr><form>{cells}</form></tr><tr>{cells}</tr>",
        f"<tbody><form><tr>{cells}</tr><tr>{cells}</tr></form></tbody>",
        f"<form><tbody><tr>{cells}<tr><div><b>{cells}</b></div>",
        f"<tbody>{cells}</tbody><tr>{cells}",
        f"<template><tr><td>no</td></tr></template><tr>{cells}<tr hidden>no<td>no</tr><tr>{cells}",
    ):
        assert visible_text(f"<table>{table}</table>end") == "1  2\n1  2\n\nend"
    page = f"<table><tr>loose <a href=x>link</a>{cells}</tr><tbody>more<tr>{cells}</table>"
    assert visible_text(page) == "loose linkmore\n1  2\n1  2"


def test_deep_elements_are_laid_out_like_others():
    for depth in (147, 148, 149, 150, 20_000):
        page = "<font>" * depth + "<p>a<script>no()</script><b hidden>no</b><table><tr><td>1<td>2</table>"
        assert visible_text(page) == "a\n\n1  2"
    for nested in ("<ul><li>x", "<table><tr><td>x<td>"):
        assert visible_text(nested * 5000).count("x") == 5000


def test_alignment_is_a_share_of_the_item():
    item = np.arange(20)
    assert align(item, np.concatenate([[99], item, [98]])) == 1.0
    assert align(item, np.delete(item, 10)) == 18 / 20  # one word left out
    assert align(item, item + 100) == 0.0


def test_tile_links_connect_what_brute_force_connects():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 400, np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(400) < 0.93], rng.integers(0, 1 << 63, 20, np.uint64)])) for _ in range(40)]
    sets += [np.unique(rng.integers(0, 1 << 63, n, np.uint64)) for n in (1, 5, 400, 400)] + [base[:1]]

    def groups(links):
        root = list(range(len(sets)))
        for a, b in links:
            root = [root[a] if r == root[b] else r for r in root]
        return {tuple(i for i, r in enumerate(root) if r == k) for k in root}

    def similar(a, b):
        common = len(np.intersect1d(a, b))
        return 100 * common >= 80 * (len(a) + len(b) - common)

    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if similar(sets[i], sets[j])]
    assert pairs
    links = tile_links(list(range(len(sets))), sets)
    assert groups(links) == groups(pairs)
    assert len(links) < len(sets)


def test_gradients_match_differences():
    tagger = ByteTagger(["a", "b"])
    weights = ["bytes_in", "state_in", "out", "bias"]
    for name in weights:
        setattr(tagger, name, getattr(tagger, name).astype(np.float64))
    data, target = np.frombuffer(b"some bytes to read..", np.uint8).reshape(4, 5), np.array([0, 1, 1, 0])
    _, gradients = tagger.gradients(data, target)
    for name, gradient in zip(weights, gradients, strict=True):
        w, at = getattr(tagger, name), np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        before, losses = w[at], []
        for step in (1e-5, -1e-5):
            w[at] = before + step
            losses.append(tagger.gradients(data, target)[0])
        w[at] = before
        assert gradient[at] == pytest.approx((losses[0] - losses[1]) / 2e-5, rel=1e-3)


def test_preformatted_text_keeps_lines_and_spaces():
    page = "a<pre>\n<span>def f():</span>\n<span>    return  1</span>\n\n<b>x</b> = 2<br>end\n</pre>b"
    assert visible_text(page) == "a\n\ndef f():\n    return  1\n\nx = 2\nend\n\nb"


def test_cells_over_several_columns_and_rows():
    page = (
        "<table><tr><td colspan=2>wide title<th>n<tr><td rowspan=2>a<td>bb<td>1<tr><td>c<td>2"
        "<tr><td rowspan=0>d<td colspan=x>e<td>3</table>"
    )
    assert visible_text(page) == "wide title  n\na  bb       1\n   c        2\nd  e        3"


def test_contents_that_browsers_do_not_show():
    page = "a<iframe>no</iframe> <video>no<p>no</video><dialog>no</dialog><dialog open>b</dialog><canvas>no</canvas>c"
    assert visible_text(page) == "a\nb\nc"


def test_a_long_cell_does_not_widen_other_rows():
    page = "<table><tr><td>" + "long " * 10_000 + "<td>z" + "<tr><td>a<td>b<tr><td>ccc<td>d" * 1_000 + "</table>"
    text = visible_text(page)
    assert len(text) < len(page)
    assert text.endswith("a    b\nccc  d")


def test_a_cell_over_many_columns_takes_little_room():
    page = "<table><tr>" + "<td>x" * 2_000 + "<tr><td colspan=1000>y<td>z" * 2_000 + "</table>"
    assert len(visible_text(page)) < 10 * len(page)

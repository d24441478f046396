"""Single texts that are very long or malformed are handled within seconds; disguised words and article parts are kept."""

import random
import time

import pytest

from roomscope.llm.main_text import main_text
from roomscope.llm.toxicity import Restorer


def test_restores_disguised_words_and_a_very_long_one():
    restorer = Restorer({gram: 5 for gram in ("  m", " mo", "mor", "oro", "ron", "on ")})
    assert [restorer.restore(x) for x in ("m0r0n", "MMMMoooron!!", "mo.ron", "moron$$$", "", "...")] == ["moron"] * 4 + ["", ""]
    rng = random.Random(1)
    encoded = "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789+/") for _ in range(1_000_000))  # as an embedded image is
    began = time.time()
    assert restorer.restore(encoded)
    assert time.time() - began < 60


@pytest.mark.parametrize("page", ["<a" * 100_000, "<b>x" * 100_000, "<a '" * 100_000 + ">", "<div>x" * 100_000 + "</p>" * 1000, "<!--" * 100_000, "<" * 300_000])
def test_broken_pages_take_seconds(page):
    began = time.time()
    main_text(page, {})
    assert time.time() - began < 30


def test_article_parts_stay_whatever_they_are_called():
    page = ('<nav>menu</nav><article><h1>Title of all these words</h1><p class="market share">One two three.</p><div class="related-work"><p>Four five.</p></div>'
            '<div class="ad">Buy now</div><p>Six seven eight nine ten.</p></article><footer>end</footer>')
    assert main_text(page, {}) == "Title of all these words One two three. Four five. Six seven eight nine ten."
    assert main_text('<p>One two three four.</p><img src="data:AAAA', {}) == "One two three four."
    assert main_text("<p>1 < 2 and 3 > 2, so 4 < 5", {}) == "1 < 2 and 3 > 2, so 4 < 5"


def test_copyright_lines_are_left_out():
    # Made-up pages whose blocks have names that say nothing.
    text = "<p>First part of it here.</p><p>Copyright law changed in 2020.</p>"
    for line in ("<div class='x1'>© 2024 Some Firm. All rights reserved.</div>", "<p>Copyright &copy; 2024 <a>Some Firm</a></p>", "<div>(c) 2024</div>"):
        for page in (f"<div>{text}</div>{line}", f"<body>{text}{line}</body>", f"<article>{text}</article>{line}"):
            assert main_text(page, {}) == "First part of it here. Copyright law changed in 2020."
    assert main_text("<article><p>© 2024 is how such a line begins.</p></article>", {}) == "© 2024 is how such a line begins."

"""Licence templates accept their wording with any choice of regions, and nothing else."""

import random
import re

import pytest

from roomscope.llm.license_scan import Template, licenses, summary, words_of
from roomscope.llm.license_templates import PHRASES, TEMPLATES

MARKUP = ('alpha <<beginOptional>>beta <<beginOptional>>gamma<<endOptional>> delta<<endOptional>> '
          'eps <<var;match="x y|z">> zeta <<var;most="2">> eta')
PLAIN = re.compile(r"alpha (beta (gamma )?delta )?eps (x y|z) zeta (\S+ ){0,2}?eta")


def test_automaton_equals_regular_expression():
    rng, template = random.Random(4), Template("made-up", MARKUP)
    accepted = 0
    for _ in range(3000):
        words = [w for w in "alpha beta gamma delta eps x y zeta k k eta".split() for _ in range(rng.choice([0, 1, 1, 1, 1, 1, 2]) if rng.random() < 0.2 else 1)]
        if rng.random() < 0.5:
            words = [w for w in words if w not in {"beta", "gamma", "delta"}]
        text, found = " ".join(words) + " ", []
        at = 0
        while match := PLAIN.search(text, at):
            found.append((text[: match.start()].count(" "), match[0].count(" ") + 1))
            at = match.end()
        assert template.places([w.encode() for w in words]) == found
        accepted += bool(found)
    assert accepted > 500


@pytest.mark.parametrize("label, markup", TEMPLATES)
def test_each_template_accepts_its_text_and_no_changed_one(label, markup):
    text = re.sub(r'<<var;match="([^|"]*).*?>>', r" \1 ", markup)
    words, template = words_of(re.sub("<<.*?>>", " ", text).encode()), Template(label, markup)
    assert template.places([b"before", *words, b"after"]) == [(1, len(words))]
    at = words.index(template.key)
    assert not template.places(words[:at] + [b"other"] + words[at + 1:])


def brute_phrases(text):
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i: i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places}))


def test_scan_of_odd_texts(spark):
    texts = [None, "", " \n", "MIT License", "mit\x00license, MIT-LICENSE; mit license", "mitlicense", "é mit licensé İ mit license",
             "Released under the MIT License.", "This is licensed under CC BY-NC 4.0.", "mit " * 50_000 + "license",
             "GNU General Public License and Apache License", "copyright " * 20_000, "released under the terms of the GNU General Public License, version 3"]
    rows = [(k, x, "y") for k, x in enumerate(texts)] + [(3, "MIT License", "y"), (None, "mit license", "y")]
    found = summary(licenses(spark.createDataFrame(rows, "doc_id long, text string, found string"))).collect()
    wanted = [(k, *brute_phrases(x)) for k, x, _ in rows]
    assert sorted((tuple(r[:6]) for r in found), key=str) == sorted(wanted, key=str)
    labels = {r["doc_id"]: (r["labels"], r["score"]) for r in found}
    assert labels[3] == ("mit", 0.5) and labels[7] == ("mit", 1.0) and labels[8] == ("cc-by-nc-4.0", 1.0)
    assert labels[12] == ("gpl,gpl-3.0", 1.0) and labels[0] == labels[11] == ("", 0.0)
    assert licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""The main text of web pages: the best-scoring run of words and tags."""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomscope.llm.common import drawn

#: Pages that weights are learned from, at most.
SAMPLE = 2_000
#: Elements whose text is never shown.
_HIDDEN = "script|style|noscript|template|textarea|svg|iframe|select|object|canvas"
#: Elements that do not end a block of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Blocks of text, as against those that hold several of them.
_TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption table tbody thead tr td th".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around the main text, and words in class, id or role that mark such parts.
_ASIDE_TAGS = frozenset("nav footer aside form button head title menu dialog".split())
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|footer|"
    r"masthead|menu|modal|nav\w*|newsletter|notice|popup|promo\w*|related|replies|responses|share|sharing|sidebar|social|"
    r"sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: Blocks that main text is written in, whatever they are called within an article.
_WRITTEN = frozenset("p h1 h2 h3 h4 h5 h6 li blockquote pre".split())
#: A tag that the page breaks off in.
_BROKEN_OFF = re.compile(r"<[/!?a-z][^>]*+\Z", re.I)
#: How a copyright line begins, and its most words.
_COPYRIGHT = re.compile(r"\s*(?:(?:©|&copy;|&#169;|&#xa9;|\(c\)|copyright)\s*)+[0-9]{4}", re.I)
_COPYRIGHT_WORDS = 40
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<({_HIDDEN})\b[^>]*>.*?(?:</\1\s*>|\Z)|<[!?][^>]*>|<(/?)([a-z][^\s/>]*+)((?:"[^"]*"|'[^']*'|[^'">])*+)>|<(/?)([a-z][^\s/>]*+)([^>]*+)>""",
    re.I | re.S)


def _wrappers(tags: list[str], parents: list[int], found: list[tuple[int, str, str, bool]]) -> set[int]:
    """Elements that hold the main text, whatever their names say.

    These are the ones around the longest ``article`` or ``main`` element; on
    a page without, those with most of the words in paragraphs.  Those around
    the first ``h1`` and a paragraph count too, unless their tag itself says
    that they are not main text.
    """
    words, told = [0] * len(tags), [0] * len(tags)  # all words, and those in paragraphs
    block = [0]
    for k in range(1, len(tags)):
        block.append(block[parents[k]] if tags[k] in _INLINE else k)
    for element, _, text, _ in found:
        if text:
            size = len(text.split())
            words[element] += size
            told[block[element]] += size if tags[block[element]] == "p" else 0
    for k in range(len(tags) - 1, 0, -1):
        words[parents[k]] += words[k]
        told[parents[k]] += told[k]

    def around(k: int) -> set[int]:
        held = set()
        while k := parents[k]:
            held.add(k)
        return held

    wrappers = set()
    for name in ("article", "main"):
        longest = max((k for k, tag in enumerate(tags) if tag == name), key=words.__getitem__, default=0)
        if words[longest] and longest:
            wrappers |= around(longest)
    if not wrappers and not {"article", "main"} & set(tags):
        wrappers = {k for k in range(1, len(tags)) if 2 * told[k] > told[0]}
    if "h1" in tags:
        wrappers |= {k for k in around(tags.index("h1")) if told[k] and (tags[k] == "form" or tags[k] not in _ASIDE_TAGS | {"header"})}
    return wrappers


def pieces(page: str) -> list[tuple[str, str, bool, bool]]:
    """The page in order: (kind, text, inside, boxed).

    ``kind`` names a tag, as ``<p>``, or for a text the part of the page that
    it is in: the name of an element or class that is not main text, else the
    block around it.  ``inside`` tells whether an ``article`` element is open.
    ``boxed`` marks all of a part that is not main text but stands within it:
    in an article, or between texts of one and the same block.
    """
    # By element, the page itself first: its tag, the element around it, its name if not main text, its first piece, whether in an article.
    tags, parents, asides, begins, within = [""], [0], [None], [0], [False]
    found: list[tuple[int, str, str, bool]] = []
    stack, opened = [0], Counter()
    articles = at = 0
    # No tag ends after the last ">", so one that begins there is broken off.
    end = page.rfind(">") + 1
    page = page[:end] + _BROKEN_OFF.sub("", page[end:])
    for match in _MARKUP.finditer(page):
        if match.start() > at:
            found.append((stack[-1], "", page[at: match.start()], articles > 0))
        at = match.end()
        close, tag, rest = (match[2], match[3], match[4]) if match[3] else (match[5], match[6], match[7])
        if not tag:
            continue
        tag, element = tag.lower(), stack[-1]
        if close:
            if opened[tag]:
                while True:
                    element = stack.pop()
                    opened[tags[element]] -= 1
                    articles -= tags[element] == "article"
                    if tags[element] == tag:
                        break
        elif tag not in _VOID and not rest.endswith("/"):
            if tag == "p":  # a paragraph ends where the next one begins
                while len(stack) > 1 and (tags[stack[-1]] == "p" or tags[stack[-1]] in _INLINE):
                    opened[tags[stack.pop()]] -= 1
            names = " ".join(filter(None, (x for m in _NAMED.findall(rest) for x in m)))
            if articles:  # here only a whole name tells, as "related-work" may be a heading's
                named = tag not in _WRITTEN and any(_ASIDE_NAMES.fullmatch(x) for x in names.split())
            else:
                named = tag not in ("html", "body", "article", "main") and _ASIDE_NAMES.search(names)
            aside = tag in _ASIDE_TAGS or (tag == "header" and not articles) or named
            element = len(tags)
            tags.append(tag)
            parents.append(stack[-1])
            asides.append(f"aside:{tag}" if aside else None)
            begins.append(len(found))
            within.append(articles > 0)
            stack.append(element)
            opened[tag] += 1
            articles += tag == "article"
        found.append((element, f"<{tag}>", "", articles > 0))
    if at < len(page):
        found.append((stack[-1], "", page[at:], articles > 0))

    if any(asides):
        for k in _wrappers(tags, parents, found):
            asides[k] = None
    # By element: the innermost block around it.
    block = [0]
    for k in range(1, len(tags)):
        block.append(block[parents[k]] if tags[k] in _INLINE else k)
    # A copyright line is no main text in whatever block it stands, if that holds no other blocks and is in no article.
    looked_at = {block[parents[k]] for k in range(1, len(tags)) if block[k] == k} | {0}
    for element, _, text, _ in found:
        k = block[element]
        if k not in looked_at and text.strip():
            looked_at.add(k)
            if not within[k] and _COPYRIGHT.match(text) and len(text.split()) <= _COPYRIGHT_WORDS:
                asides[k] = "aside:copyright"
    # By element: the outermost one around it that is not main text (0: none), and the block that holds paragraphs.
    outer, holder = [0], [0]
    for k in range(1, len(tags)):
        outer.append(outer[parents[k]] or (k if asides[k] else 0))
        holder.append(holder[parents[k]] if tags[k] in _INLINE or tags[k] in _TEXT_BLOCKS else k)
    first: dict[int, int] = {}
    last: dict[int, int] = {}
    for k, (element, _, text, _) in enumerate(found):
        if not outer[element] and text.strip():
            last[holder[element]] = k
            first.setdefault(holder[element], k)
    boxes = {k for k in set(outer) - {0} if within[k] or first.get(
        around := holder[parents[k]], len(found)) < begins[k] < last.get(around, 0)}
    return [(kind or asides[outer[element]] or tags[block[element]], text, inside, outer[element] in boxes)
            for element, kind, text, inside in found]


def best_run(scores: list[float]) -> tuple[int, int]:
    """Bounds of the contiguous run with the highest sum, found in one pass; empty if no score is positive."""
    best = total = 0.0
    start = first = last = 0
    for k, score in enumerate(scores):
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, first, last = total, start, k + 1
    return first, last


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best-scoring run: words score by the part of the page they are in, tags score below zero.

    Within the run, parts that are not main text are left out; where they stand
    within main text they score 0, so that none is lost behind them.  Character
    references are decoded, white space becomes one space, and a tag that
    begins or ends a block separates words.
    """
    parts = pieces(page or "")
    scores = []
    for kind, text, _, boxed in parts:
        if boxed:
            scores.append(0.0)
        elif kind.startswith("<"):
            scores.append(weights.get(kind, -0.5))
        else:
            scores.append(len(text.split()) * weights.get(kind, -2.0 if kind.startswith("aside:") else 1.0))
    first, last = best_run(scores)
    found = []
    for kind, text, _, _ in parts[first:last]:
        if kind.startswith("<"):
            if kind[1:-1] not in _INLINE:
                found.append(" ")
        elif not kind.startswith("aside:"):
            found.append(text)
    return " ".join(html.unescape("".join(found)).split())


def fit(pages: DataFrame, key: str = "page_id", page: str = "html", sample: int = SAMPLE) -> dict[str, float]:
    """Weights of words by where they are, and of tags, from pages that label their own main text.

    A page does so with one ``article`` element.  At most ``sample`` random
    ones are used.  A word weighs the logarithm of how much more often words
    like it are inside than outside, a tag less the more it is found outside.
    """
    labelled = pages.where(F.lower(page).contains("<article")).select(F.col(key).alias("id")).orderBy(drawn("id"), "id").limit(sample)

    def counted(batches):
        for batch in batches:
            counts: dict[str, list[int]] = {}
            for x in batch.column(0):
                for kind, text, inside, _ in pieces(x.as_py() or ""):
                    counts.setdefault(kind, [0, 0])[inside] += 1 if kind.startswith("<") else len(text.split())
            yield pa.RecordBatch.from_pydict({
                "kind": pa.array(list(counts), pa.string()), "outside": pa.array([x[0] for x in counts.values()], pa.int64()),
                "inside": pa.array([x[1] for x in counts.values()], pa.int64())})

    rows = (
        pages.select(F.col(key).alias("id"), F.col(page).alias("html")).join(F.broadcast(labelled), "id").select("html")
        .mapInArrow(counted, "kind string, outside long, inside long")
        .groupBy("kind").agg(F.sum("outside").alias("outside"), F.sum("inside").alias("inside")).collect()
    )
    weights = {}
    for r in rows:
        odds = math.log((r["inside"] + 0.5) / (r["outside"] + 0.5))
        weights[r["kind"]] = -0.1 - 1 / (1 + math.exp(odds)) if r["kind"].startswith("<") else max(-5.0, min(5.0, odds))
    return weights


def extract(pages: DataFrame, weights: dict[str, float], key: str = "page_id", page: str = "html") -> DataFrame:
    """``pages`` without the column ``page`` and with ``text``, the main text ('' if there is none, as for NULL)."""
    kept = [c for c in pages.columns if c not in (page, "text")]
    rows = pages.select(*kept, F.col(page).alias("text"))

    def extracted(batches):
        for batch in batches:
            texts = pa.array([main_text(x.as_py(), weights) for x in batch.column(len(kept))], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], batch.schema.names)

    return rows.mapInArrow(extracted, rows.schema)

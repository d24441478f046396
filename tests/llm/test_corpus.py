"""Corpus operators against brute-force versions, exact round trips and held-out accuracy on small made-up rows."""

import gc
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from roomscope.llm import (
    common, exact_dedup, exact_search, language_id, main_text, mixing, ngram_lm, packing, quality, simhash, toxicity)
from tests.oracle import duck_rows, spark_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, digest int, size string"
#: Made up: no text, no words, control characters, repeated rows, a NULL id, one very long text, near-copies.
LONG = " ".join(f"w{k % 977}x{k % 13}" for k in range(30_000))
BASE = " ".join(f"word{k}" for k in range(120))
ODD = [
    (5, None, None, None), (1, "", "en", "a"), (2, " \t\n ", "en", "a"), (3, "One  two\tthree", "en", "b"),
    (4, "one two three", "en", "b"), (6, "One two three", "en", None), (6, "One two three", "en", None),
    (None, "One two three", None, "b"), (7, LONG, "en", "b"), (8, LONG + " end", "en", "b"), (9, BASE, "de", "c"),
    (10, BASE.replace("word60", "other"), "de", "c"), (11, "É\x0bé\x1f ça", "fr", "c"), (12, "solo", "fr", "a"),
]


def documents(spark, rows=ODD):
    return spark.createDataFrame([(*r, 0, "x", 1, "y") for r in rows], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_copy_groups_match_sql(spark):
    import duckdb

    docs = documents(spark)
    con = duckdb.connect()
    con.register("documents", docs.where("doc_id is not null").dropDuplicates().toPandas())
    got = exact_dedup.copy_groups(docs.where("doc_id is not null").dropDuplicates())
    assert Counter(spark_rows(got)) == Counter(duck_rows(con, exact_dedup.COPY_GROUPS_SQL))


def test_one_copy_stays_of_repeated_rows_and_null_ids(spark):
    kept = exact_dedup.first_copies(documents(spark))
    assert kept.columns == documents(spark).columns
    normal = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for _, t, _, _ in ODD]
    assert sorted(re.sub(r"[\x20\x09-\x0D]+", " ", r["text"] or "") for r in kept.collect()) == sorted(set(normal))
    groups = {(r["doc_id"], r["keep_id"]) for r in exact_dedup.copy_groups(documents(spark)).collect()}
    assert (None, 3) in groups


def brute_fingerprint(text):
    own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not own:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(own[k: k + 3]), seed=42) for k in range(max(1, len(own) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies_match_brute_force(spark):
    rows = [r for r in ODD if r[0] is not None]
    prints = [brute_fingerprint(t) for _, t, _, _ in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if bin(x ^ y).count("1") <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    lowest = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    want = Counter((r[0], f"{p:016x}", lowest[g]) for r, p, g in zip(rows, prints, group))
    assert Counter(map(tuple, simhash.near_copy_groups(documents(spark, rows)).collect())) == want


def test_gray_index_finds_every_link(monkeypatch):
    draw = np.random.default_rng(3)
    centres = draw.integers(0, 2**63, 20, np.uint64)
    flips = np.bitwise_or.reduce(np.uint64(1) << draw.integers(0, 64, (600, 3)).astype(np.uint64), axis=1)
    prints = np.unique(np.concatenate([centres[draw.integers(0, 20, 600)] ^ flips, draw.integers(0, 2**63, 300, np.uint64)]))
    monkeypatch.setattr(simhash, "_PAIRS_AT_ONCE", 2_000)
    index = simhash.GrayIndex(np.zeros(len(prints), np.int64), prints)
    label = np.arange(len(prints))
    near = np.bitwise_count(index.prints[:, None] ^ index.prints[None]) <= 3
    while True:
        lower = np.where(near, label[None], len(label)).min(axis=1)
        if (lower == label).all():
            break
        label = lower
    assert (index.groups(3) == label).all()


def test_crowded_blocks_are_compared_in_cells(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CELL_ROWS", 4)
    prints = [(k << 40) | 7 for k in range(16)] + [1 << 62]
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 1).collect()
    group = {p: p for p in prints}
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert set(group.values()) == {7, 1 << 62}


def test_best_matches_equal_full_scores(spark, monkeypatch):
    monkeypatch.setattr(exact_search, "CANDIDATES", 16)
    monkeypatch.setattr(exact_search, "QUERIES", 2)
    draw = random.Random(4)
    rows = [(k, [draw.choice([0.0, 0.0, 0.5, draw.uniform(-1, 1)]) for _ in range(6)]) for k in range(90)]
    rows[33] = (33, rows[34][1])
    odd = [(100, None), (120, [1.0, None]), (140, [math.nan] * 6), (160, [math.inf] * 6)]
    vectors = exact_search.integer_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    whole = {k: [math.floor(64 * x) for x in v] for k, v in rows}
    want = set()
    for q in range(0, 90, 20):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), k) for k, v in whole.items() if k != q)[:20]
        want |= {(q, n, k, -s) for n, (s, k) in enumerate(ranked, 1)}
    assert set(map(tuple, exact_search.top_matches(vectors, vectors.where("id % 20 = 0")).collect())) == want


def test_repeated_vectors_ask_and_match_once(spark):
    rows = [(k, [k, 1]) for k in range(60)]
    once = spark.createDataFrame(rows, "id long, weights array<long>")
    want = sorted(map(tuple, exact_search.top_matches(once, once.where("id % 20 = 0")).collect()))
    assert len(want) == 60
    repeated = spark.createDataFrame(rows + rows[:50] + rows[20:21] * 30, "id long, weights array<long>")
    assert sorted(map(tuple, exact_search.top_matches(repeated, repeated.where("id % 20 = 0")).collect())) == want
    two = spark.createDataFrame([(20, [1, 0]), (20, [-1, 0])], "id long, weights array<long>")
    ranks = Counter(r["rank"] for r in exact_search.top_matches(once, two).collect())
    assert ranks == {n: 2 for n in range(1, 21)}


@pytest.mark.parametrize("order", [2, 3])
def test_language_model_scores_match_brute_force(spark, order):
    rows = [r for r in ODD if r[0] not in (None, 6)] + [(20, "one two three one two", "en", "a"), (21, "zero two three four", "en", "a")]
    split = {k: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words(t)] for k, t, _, _ in rows}

    def grams(own):
        return Counter(tuple(own[k: k + n]) for n in range(1, order + 1) for k in range(len(own) - n + 1))

    everywhere, size = sum(map(grams, split.values()), Counter()), sum(map(len, split.values()))
    for r in ngram_lm.document_scores(documents(spark, rows), order=order).collect():
        own = split[r["doc_id"]]
        here, total = grams(own), 0.0
        for k in range(len(own)):
            for n in range(1, min(order, k + 1) + 1):
                gram = tuple(own[k - n + 1: k + 1])
                seen, context = (everywhere[x] - here[x] for x in (gram, gram[:-1]))
                if n == 1:
                    score = math.log(max(seen, 0.5) / max(size - len(own), 1))
                else:
                    score = math.log(seen / context) if seen > 0 and context > 0 else score + math.log(0.4)
            total += score
        assert r["words"] == len(own) and r["log_score"] == pytest.approx(total)


def test_pieces_are_whole_and_packed_without_gaps(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want, places = Counter(), defaultdict(list)
    for key, text, _, _ in ODD:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start: start + 2048]
            want[key, piece, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    rows = packing.packed(documents(spark)).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048


def test_best_fit_equals_placing_one_by_one():
    draw = random.Random(2)
    sizes = sorted((draw.randint(1, 100) for _ in range(400)), reverse=True)
    gaps = []
    for size in sizes:
        fitting = [k for k, gap in enumerate(gaps) if gap >= size]
        if fitting:
            gaps[min(fitting, key=lambda k: gaps[k])] -= size
        else:
            gaps.append(100 - size)
    steps = packing.best_fit(Counter(sizes), 100)
    ends = np.r_[steps[1:, 0], len(sizes)]
    used = {int(s + k // fit) for (rank, s, fit, _, _), end in zip(steps, ends) for k in range(int(end - rank))}
    assert len(used) == len(gaps)


def test_stems_do_not_change_ids():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Don't STOP, it's 3.5|x; ÉCOLE. école ΣΟΦΟΣ. İx, a\x01b don'T. ...", "a.,b ¼, ²; <|endoftext|>, x_y|"]
    tokenizer = Tokenizer.from_file(path)
    texts += ["", " \t\n", "\x0b two  words\x0c", *texts]
    ids, ends = packing.WordEncoder(path).encode(pa.array([t.encode() for t in texts]))
    assert [x.tolist() for x in np.split(ids, ends)[:-1]] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_capitals_do_not_make_special_tokens():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "<|ENDOFTEXT|> <|endoftext|> J\u030c j\u030c END"
    ids, _ = packing.WordEncoder(path).encode(pa.array([text.encode()]))
    assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids


def test_known_words_take_little_memory():
    encoder = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    draw = random.Random(4)
    words = {"".join(draw.choices("aeioulnrst", k=8)) for _ in range(50_000)}  # made up for the test
    texts = pa.array([" ".join(words).encode()])
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    try:
        encoder.encode(texts)
        gc.collect()
        held = tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - before
    finally:
        tracemalloc.stop()
    assert held < 60 * len(words)


def test_what_a_process_keeps_can_be_given_up():
    first = common.kept("words", list)
    assert common.kept("words", list) is first
    common.give_up()
    assert common.kept("words", list) is not first
    common.give_up()


def test_mixture_meets_targets(spark):
    from pyspark.sql import functions as F

    rows = [(k, "w " * (1 + k * 7 % 40), "en", [None, "a", "b", "c"][k % 4]) for k in range(800)] + [(900, None, "en", "d")]
    mix = mixing.mixture(documents(spark, rows).withColumn("sources", F.array("source")), "sources").collect()
    taken, target = Counter(), {}
    assert len(mix) == len(rows)
    for r in mix:
        assert 0 <= r["copies"] <= 2
        taken[r["sources"][0]] += r["size"] * r["copies"]
        target[r["sources"][0]] = r["targets"][0]
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in mix))
    assert all(abs(taken[s] - target[s]) <= 20 for s in target)


def test_overlapping_sources_share_words_at_least_cost():
    # Pattern 0 belongs to source 0, pattern 1 to both, pattern 2 to source 1.
    given = mixing.route([100, 100, 100], [[0], [0, 1], [1]], [150, 150], 2)
    assert given == [100, 100, 100]
    assert sum(mixing.route([100, 10], [[0], [0, 1]], [50, 60], 2)) == 70


def test_route_costs_no_more_than_any_other_way():
    draw = random.Random(9)
    for _ in range(60):
        sources = draw.randint(1, 3)
        members = [sorted(draw.sample(range(sources), draw.randint(1, sources))) for _ in range(draw.randint(1, 4))]
        capacity, quota = [draw.randint(0, 3) for _ in members], [draw.randint(0, 5) for _ in range(sources)]

        def served(given):  # most words that the sources can take from what the patterns give
            return min(sum(g for g, m in zip(given, members) if set(m) & set(some)) + sum(q for s, q in enumerate(quota) if s not in some)
                       for n in range(sources + 1) for some in combinations(range(sources), n))

        def cost(given):
            return sum(k // c + 1 for g, c in zip(given, capacity) for k in range(g))

        ways = [g for g in product(*(range(2 * c + 1) for c in capacity)) if served(g) == sum(g)]
        most = max(map(sum, ways))
        given = mixing.route(capacity, members, quota, 2)
        assert sum(given) == most and served(given) == most and cost(given) == min(cost(g) for g in ways if sum(g) == most)


def test_many_sources_are_routed_within_seconds():
    draw = random.Random(10)
    members = [[k] for k in range(20_000)] + [draw.sample(range(20_000), 2) for _ in range(5_000)]
    capacity = [draw.randint(1, 1000) for _ in members]
    began = time.time()
    given = mixing.route(capacity, members, [1.2 * c for c in capacity[:20_000]], 2)
    assert sum(given) == pytest.approx(1.2 * sum(capacity[:20_000]), rel=0.001) and time.time() - began < 20


def test_language_model_query_counts_contexts_of_two_words(spark, tmp_path):
    from roomscope.llm import queries

    rows = [(1, "a b c", "en", "s"), (2, "a b c", "en", "s"), (3, "x b d", "en", "s"), (4, "x b d", "en", "s")]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r["log_score"] for r in queries.language_model_scores(spark, str(tmp_path)).collect()}
    # Of the nine other words one is "a", and "b" follows it; "c" always follows "a b", but only one "b" in three.
    assert found[1] == pytest.approx(math.log(1 / 9))


def test_languages_of_held_out_texts(spark):
    # Made-up texts of three invented languages.
    stems = {"aa": ["ka", "to", "mi"], "bb": ["schr", "ung", "ei"], "cc": ["oux", "ille", "ç"]}
    draw = random.Random(1)
    rows = [(k, " ".join("".join(draw.choices(stems[lang], k=3)) for _ in range(20)), lang, "s")
            for k in range(150) for lang in [["aa", "bb", "cc"][k % 3]]]
    models = language_id.fit(documents(spark, rows[:100]))
    found = {r["doc_id"]: r for r in language_id.identify(
        documents(spark, rows[100:] + [(900, None, None, "s"), (901, "12 --", None, "s")]), models).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang, _ in rows[100:])
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und"
    held = language_id.identify(documents(spark, rows[:100]), models)
    strange = language_id.identify(documents(spark, [(1, "qqq zzzz xxqq zzq", None, "s"), rows[101]]), models)
    accepted = {r["doc_id"]: r["accepted"] for r in language_id.with_rejection(strange, held).collect()}
    assert accepted == {1: False, 101: True}


def test_language_query_rejects_unknown_languages(spark, tmp_path):
    from roomscope.llm import queries

    # Made-up texts of two invented languages, and one text of neither.
    stems, draw = {"aa": ["ka", "to", "mi"], "bb": ["schr", "ung", "ei"]}, random.Random(2)
    rows = [(k, " ".join("".join(draw.choices(stems[lang], k=3)) for _ in range(20)), lang, "s") for k in range(100) for lang in [["aa", "bb"][k % 2]]]
    documents(spark, rows + [(900, "qqq zzzz xxqq zzq", None, "s")]).write.parquet(str(tmp_path / "documents.parquet"))
    accepted = {r["doc_id"]: r["accepted"] for r in queries.languages(spark, str(tmp_path)).collect()}
    assert len(accepted) == 101 and not accepted[900] and sum(accepted.values()) > 90


def test_toxic_words_are_found_in_disguise(spark):
    # Made up: "blarghead" and "snotface" stand for insults.
    draw = random.Random(5)
    plain = ["river", "stone", "cloud", "paper", "window", "garden", "bottle", "candle"]
    rows = [(k, " ".join(draw.choices(plain, k=30) + (["blarghead", "snotface"] if k % 5 == 0 else [])), "en", "s") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(400)], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, rows), labels)
    tests = {1: "river Blarghead!", 2: "stone bl4rghe4d", 3: "s.n.o.t.f.a.c.e paper", 4: "s n o t f a c e", 5: "blaaaarghead",
             6: "river stone cloud", 7: "", 8: None}
    score = {r["doc_id"]: r["score"] for r in toxicity.toxicity(documents(spark, [(k, t, "en", "s") for k, t in tests.items()]), model).collect()}
    assert all(score[k] >= 0.7 for k in (1, 2, 3, 4, 5)) and all(score[k] < 0.7 for k in (6, 7, 8))
    clean = toxicity.without_toxic(documents(spark, [(k, t, "en", "s") for k, t in tests.items()]), model)
    assert {r["doc_id"] for r in clean.collect()} == {6, 7, 8}


def test_toxic_words_are_found_between_free_word_breaks(spark):
    # Made-up texts of plain words with mild insults, some of them spelled out.
    draw = random.Random(7)
    plain = ("you are a the of on or am in it is to be we class more morning person room scale school music mum cup cat "
             "glass grass pass paper window garden bottle candle river stone cloud").split()
    rows = [(k, " ".join(draw.choices(plain, k=30) + (["moron", "scum", "git", "cupcat"] if k % 5 == 0 else [])), "en", "s") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 5 == 0)) for k in range(400)], "doc_id long, toxic int")
    model = toxicity.fit(documents(spark, rows), labels)
    tests = ["you are a m o r o n", "you s c u m.", "you g i t", "you are a m 0 r o n !", "a mo r on", "S C U M", "you are in a m o r o n of it",
             "you mor on!", "a m0r on", "sc um", "the cupc at",
             "a cup cat", "more on it", "mor", "you are a c l a s s", "we are on it or in a c u p", "is it to be", "1 2 3 4", "- - -", "a . . b", ""]
    found = toxicity.toxicity(documents(spark, [(k, t, "en", "s") for k, t in enumerate(tests)]), model).collect()
    assert {tests[r["doc_id"]] for r in found if r["score"] >= 0.7} == set(tests[:11])


def test_letters_are_counted_by_word():
    words = Counter({b"some": 3, "\u00fcber".encode(): 2, b"Some,": 1, b"a": 4, b"soooo": 5, b"x1": 6})
    wanted = Counter()
    for word, count in (("some", 4), ("\u00fcber", 2), ("a", 4)):
        for k in range(len(word) + 1):
            wanted[f"  {word} "[k: k + 3]] += count
    (found,) = toxicity._letters_by_slice(words)
    assert dict(zip(*(x.to_pylist() for x in found.columns))) == wanted


def test_quality_of_held_out_texts(spark):
    draw = random.Random(6)
    plain = ["river", "stone", "cloud", "paper", "window", "garden"]
    rows = [(k, " ".join(w + ("$$$" if k % 3 == 0 else "") for w in draw.choices(plain, k=100)), "en", "s") for k in range(240)]
    labels = spark.createDataFrame([(k, int(k % 3 != 0)) for k in range(160)], "doc_id long, quality int")
    network = quality.fit(documents(spark, rows), labels)
    found = quality.quality(documents(spark, rows[160:] + [(900, None, "en", "s")]), network).collect()
    right = sum((r["score"] >= 0.5) == (r["doc_id"] % 3 != 0) for r in found if r["doc_id"] < 900)
    assert right >= 76 and all(0 <= r["score"] <= 1 for r in found)


def test_quality_is_learned_from_all_over_long_texts(spark):
    draw = random.Random(8)
    plain = ["river", "stone", "cloud", "paper", "window", "garden"]

    def text(bad):  # 24,000 bytes; only the second and the fourth fifth tell
        return " ".join(w + ("$$$" if bad and k // 700 in (1, 3) else "") for k, w in enumerate(draw.choices(plain, k=3500)))

    rows = [(k, text(k % 2 == 0), "en", "s") for k in range(160)]
    labels = spark.createDataFrame([(k, k % 2) for k in range(120)], "doc_id long, quality int")
    found = quality.quality(documents(spark, rows[120:]), quality.fit(documents(spark, rows), labels)).collect()
    assert sum((r["score"] >= 0.5) == (r["doc_id"] % 2 == 1) for r in found) >= 38


def test_chunks_cover_the_whole_text():
    for size in (0, 1, 511, 512, 513, 960, 961, 5000):
        text = bytes(1 + k % 255 for k in range(size))
        own = quality.chunks(text)
        joined = b"".join(x.tobytes()[: quality.HOP] for x in own[:-1]) + own[-1].tobytes()
        assert joined.rstrip(b"\0") == text


#: A made-up page with parts that are not main text, some of them inside the article.
PAGE = (
    '<html><head><title>Site</title><script>var a="<p>no</p>";</script></head><body><header><h2>Site name</h2></header>'
    '<nav><a href="/">Home</a></nav><div class="cookie-notice">We use cookies</div>{0}<h1>A  title</h1><p>First <b>pa</b>rt &amp; more'
    '<p>second part\n of it.<aside>Buy now</aside><form>Name</form><p>Last words here.</p>{1}<div id="comments"><p>I like it</p></div>'
    "<footer>(c) nobody</footer></body></html>")


def test_main_text_of_pages(spark):
    want = "A title First part & more second part of it. Last words here."
    rows = [(k, "u", PAGE.format("<article>", "</article>"), "x") for k in range(5)] + [
        (5, "u", PAGE.format("<div>", "</div>"), "x"), (6, "u", None, "x"), (7, None, "", "x"), (8, "u", "<p", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = {r["page_id"]: r["text"] for r in main_text.extract(pages, main_text.fit(pages)).collect()}
    assert [found[k] for k in range(8)] == [want] * 6 + ["", ""]


def test_text_behind_a_long_box_is_kept():
    # Made-up pages; the weights are the lowest that words of such parts get.
    weights = {"aside:div": -5.0, "aside:form": -5.0, "aside:nav": -5.0, "p": 1.0}
    for box in (f'<div class="ad">{"buy " * 20}</div>', f'<form>{"<p>name</p>" * 20}</form>'):
        for around in ("article", "div", "body"):
            page = f"<nav>{'home ' * 9}</nav><{around}><p>{'word ' * 30}</p>{box}<p>{'last ' * 15}</p></{around}><nav>end</nav>"
            assert main_text.main_text(page, weights).split() == ["word"] * 30 + ["last"] * 15


def test_wrappers_of_the_main_text_are_kept():
    # Made-up pages in wrappers whose class or tag is usual for other parts.
    text = "<h1>A title</h1><p>First part here.</p><p>Second part here.</p>"
    for body in (text, f"<article>{text}</article>", f"<main>{text}</main>", text.replace("h1", "h2")):
        for wrapper in ('<div class="content has-sidebar">{}</div>', '<form id="page">{}</form>'):
            page = "<nav>Home</nav>" + wrapper.format(body + '<div class="sidebar"><p>More</p></div>') + "<footer><p>End</p></footer>"
            assert main_text.main_text(page, {}) == "A title First part here. Second part here."
    page = f'<article>{text}</article><div id="comments"><article><p>I like it</p></article><p>{"me too " * 20}</p></div>'
    assert main_text.main_text(page, {}) == "A title First part here. Second part here."


def test_best_run_is_the_maximum():
    draw = random.Random(8)
    for _ in range(50):
        scores = [draw.randint(-5, 5) for _ in range(12)]
        first, last = main_text.best_run(scores)
        assert sum(scores[first:last]) == max([0, *(sum(scores[a:b]) for a in range(12) for b in range(a + 1, 13))])


def test_empty_tables(spark):
    from pyspark.sql import functions as F

    none = documents(spark, [])
    vectors = exact_search.integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    results = [
        exact_dedup.copy_groups(none), simhash.near_copy_groups(none), ngram_lm.document_scores(none), packing.packed(none),
        mixing.mixture(none.withColumn("sources", F.array("source")), "sources"), exact_search.top_matches(vectors, vectors),
        language_id.identify(none, language_id.fit(none)),
        toxicity.toxicity(none, toxicity.fit(none, none.select("doc_id", F.lit(1).alias("toxic")))),
        quality.quality(none, quality.fit(none, none.select("doc_id", F.lit(1).alias("quality")))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_stages_keep_the_columns_of_documents(spark, tmp_path):
    import corpus_pipeline

    columns = ["doc_id", "text", "lang", "source", "n_chars"]
    docs = documents(spark).select(columns)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, 0), (9, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, str(tmp_path)).columns == columns
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0

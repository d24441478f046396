"""Same homes, price levels and amenity rules agree with plain Python over whole tables."""

import itertools
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from roomscope import jobs
from roomscope.operators import similar_sets
from roomscope.plans import price_index
from tests.conftest import data_root
from tests.oracle import duck

CURRENT = "FROM rental_listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1"


def joined(links, nodes):
    """{node: smallest node it reaches}."""
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def alike(sets):
    return [(a, b) for a, b in itertools.combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) - 1e-9]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_homes_match_all_pairs(spark, folder):
    tables = os.path.join(data_root(), folder)
    texts = duck(tables).execute(f"SELECT id, description {CURRENT}").fetchall()
    sets = {k: set(re.findall(r"[^\W_]+", (x or "").lower())) for k, x in texts}
    sets = {k: v for k, v in sets.items() if v}
    links = alike(sets)
    home = joined(links, sets)
    sizes = Counter(home.values())
    found = {r["id"]: (r["home"], r["listings"]) for r in jobs.same_home_listings(spark, tables).collect()}
    caught = sum(a in found and found[a][0] == found.get(b, [None])[0] for a, b in links)
    assert links and caught >= 0.9 * len(links)
    assert all(home[k] == home[h] for k, (h, _) in found.items())
    assert {k for k, n in sizes.items() if n > 1} >= {home[h] for h, _ in found.values()}


def test_crowded_bands_keep_their_links(spark):
    common = [f"w{k:03}" for k in range(100)]
    rows = [(k, sorted(common[:97] + [f"own{k % 300}"])) for k in range(400)] + [(k, [f"lone{k}"]) for k in range(400, 420)] + [(500, [])]
    found = similar_sets.similar_groups(spark.createDataFrame(rows, "id long, words array<string>"), "id", "words", 0.8).collect()
    assert sorted(map(tuple, found)) == [(k, 0) for k in range(400)]


def test_alike_sets_make_links_by_set_not_by_pair(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(similar_sets, "run_folder", lambda *_: str(tmp_path))
    rows = [(k, [f"w{n}" for n in range(200)] + [f"own{k}"]) for k in range(48)]
    found = similar_sets.similar_groups(spark.createDataFrame(rows, "id long, words array<string>"), "id", "words", 0.8).collect()
    assert sorted(map(tuple, found)) == [(k, 0) for k in range(48)]
    assert all(spark.read.parquet(str(x)).count() <= similar_sets.BANDS * len(rows) for x in tmp_path.iterdir())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_index_is_least_squares(spark, folder):
    tables = os.path.join(data_root(), folder)
    rows = duck(tables).execute("""SELECT DISTINCT id, scrape_id, price, max_by(city, scrape_id) OVER (PARTITION BY id), max(scrape_id) OVER (PARTITION BY id)
        FROM rental_listings WHERE price > 0 AND isfinite(price)""").fetchall()
    city_of = dict(duck(tables).execute("""SELECT id, city FROM rental_listings WHERE price > 0 AND isfinite(price)
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY scrape_id DESC) = 1""").fetchall())
    cities = defaultdict(set)
    for k, scrape, price, *_ in rows:
        cities[city_of[k]].add((k, scrape, price))
    wanted = {}
    for city, seen in cities.items():
        scrapes, ids = sorted({s for _, s, _ in seen}), sorted({k for k, _, _ in seen})
        by_id = defaultdict(list)
        for k, s, _ in seen:
            by_id[k].append(s)
        base = joined([(a, b) for x in by_id.values() for a, b in zip(x, x[1:])], scrapes)
        table = np.zeros((len(seen), len(ids) + len(scrapes)))
        for at, (k, s, _) in enumerate(seen):
            table[at, ids.index(k)] = table[at, len(ids) + scrapes.index(s)] = 1
        terms = np.linalg.lstsq(table, np.log([p for _, _, p in seen]), rcond=None)[0][len(ids):]
        for s in scrapes:
            wanted[city, s] = (sum(x == s for _, x, _ in seen), base[s], 100 * np.exp(terms[scrapes.index(s)] - terms[scrapes.index(base[s])]))
    found = {(r["city"], r["scrape_id"]): tuple(r[2:]) for r in jobs.price_index(spark, tables).collect()}
    assert found.keys() == wanted.keys()
    for place, (n, base, index) in wanted.items():
        assert found[place] == (n, base, pytest.approx(index, rel=1e-9)), place


def test_unlinked_scrapes_have_a_base_each(spark):
    rows = [("a", "1", "x", 10.0), ("a", "3", "x", 20.0), ("b", "2", "x", 5.0), ("b", "4", "x", 10.0), ("c", "4", "x", 7.0), ("d", "1", None, 1.0), ("e", "9", "x", 0.0)]
    found = price_index.price_index(spark.createDataFrame(rows, "id string, scrape_id string, city string, price float")).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {
        ("x", "1"): (1, "1", 100.0), ("x", "3"): (1, "1", pytest.approx(200.0)), ("x", "2"): (1, "2", 100.0),
        ("x", "4"): (2, "2", pytest.approx(200.0)), (None, "1"): (1, "1", 100.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_amenity_rules_match_plain_counts(spark, folder):
    tables = os.path.join(data_root(), folder)
    baskets = [{x.strip(" ") for x in a.split(",")} - {""} for (a,) in duck(tables).execute(f"SELECT amenities {CURRENT}").fetchall() if a is not None]
    n = len(baskets)
    counts, level = {}, [()]
    while level:
        items = sorted({x for b in baskets for x in b}) if level == [()] else sorted({x for s in level for x in s})
        grown = {tuple(sorted({*s, x})) for s in level for x in items if x not in s}
        level = []
        for s in grown:
            count = sum(b.issuperset(s) for b in baskets)
            if count / n >= 0.2:
                counts[s] = count
                level.append(s)
    wanted = {}
    for s, count in counts.items():
        for x in s:
            rest = tuple(y for y in s if y != x)
            if rest and count / counts[rest] >= 0.6:
                wanted[",".join(rest), x] = (count, count / n, count / counts[rest], count / counts[rest] / (counts[x,] / n))
    found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.amenity_rules(spark, tables).collect()}
    assert wanted and found.keys() == wanted.keys()
    assert all(found[k] == pytest.approx(v, rel=1e-12) for k, v in wanted.items())

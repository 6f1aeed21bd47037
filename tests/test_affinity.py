"""Assets held together and recommended ones, on made-up clients."""

import datetime
import itertools
import random
from collections import Counter, defaultdict

from compare import counting_reads
from folioflow import schemas
from folioflow.operators import affinity

DAY = datetime.date(2024, 6, 28)


def held(spark, pairs):
    return spark.createDataFrame([(2024, 6, 28, DAY, c, "Fund", a, 1.0, "LOW", "Retail") for c, a in pairs], schemas.HOLDINGS)


def test_pairs_equal_a_plain_count_also_for_a_client_with_every_asset(spark, monkeypatch):
    monkeypatch.setattr(affinity, "_PAIRED_AT_ONCE", 7)
    rng = random.Random(4)
    assets = [f"A{i:02}" for i in range(40)] + ["Ä", "a"]
    owned = {c: set(rng.sample(assets, rng.randint(1, 6))) for c in range(60)} | {99: set(assets)}
    pairs = Counter(p for own in owned.values() for p in itertools.combinations(sorted(own), 2))
    rows = [(c, a) for c, own in owned.items() for a in own]
    frame = held(spark, rows + rows[:50] + [(1, None), (500, None)])
    found = {(r.asset_a, r.asset_b): (r.n_clients, r.support_pct) for r in affinity.asset_pairs(frame, 3).collect()}
    assert found == {p: (n, 100 * n / 61) for p, n in pairs.items() if n >= 3}


def test_hidden_holdings_are_found_more_often_than_by_popularity(spark):
    rng = random.Random(8)
    # Made-up tastes: each client mostly buys within one of five groups of eight assets.
    owned = {}
    for c in range(400):
        group = rng.randrange(5)
        owned[c] = {f"{group if rng.random() < 0.9 else rng.randrange(5)}-{int(8 * rng.random() ** 2)}" for _ in range(7)}
    hidden = {c: rng.choice(sorted(own)) for c, own in owned.items() if len(own) > 2}
    known = {c: own - {hidden.get(c)} for c, own in owned.items()}
    frame = held(spark, [(c, a) for c, own in known.items() for a in own])
    offers = defaultdict(list)
    for r in affinity.asset_recommendations(frame, k=4).orderBy("client_id", "rank").collect():
        offers[r.client_id].append(r.asset)
    assert all(len(offers[c]) == 4 and not known[c] & set(offers[c]) for c in known)
    common = [a for a, _ in Counter(a for own in known.values() for a in own).most_common()]
    plain = {c: [a for a in common if a not in known[c]][:4] for c in known}
    recall = {name: sum(hidden[c] in found[c] for c in hidden) / len(hidden) for name, found in (("learned", offers), ("plain", plain))}
    assert recall["learned"] > 1.5 * recall["plain"], recall


def test_recommendations_compute_the_holdings_once(spark):
    counted, read = counting_reads(held(spark, [(c, f"A{(c + i) % 5}") for c in range(10) for i in range(2)]))
    assert affinity.asset_recommendations(counted, k=1).count() == 10
    assert read.value == 20

"""Search by n-grams gives the same hits as comparing every text with every pattern."""

import random
from decimal import Decimal

from marketlens.functions.search import contained
from marketlens.operators.reports import search_trades
from marketlens.operators.wallet import reconcile_deposits
from marketlens.plans import outputs
from marketlens.sources.tables import read_table
from tests.test_wallet import WALLET_SCHEMA, T, row


def test_contained_equals_comparing_all_pairs(spark):
    random.seed(4)
    make = lambda most: "".join(random.choices("abÉ ", k=random.randint(0, most)))
    texts = [(k, make(30)) for k in range(200)] + [(200, None)]
    patterns = [make(6) for _ in range(60)] + ["", "a", "zz", "abab", "abab", None]
    got = contained(
        spark.createDataFrame(texts, "k int, t string"), "k", "t", spark.createDataFrame([(p,) for p in patterns], "p string"), "p"
    ).collect()
    want = {(p, k) for p in patterns if p for k, t in texts if t is not None and p in t}
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_ids_of_any_length_are_found_anywhere(spark):
    """Made-up claims: an id of eight digits inside a longer code, one behind a tab, unusual ones, and none."""
    ids = ["DEP12345678", "DEP0000000000A", "momo:77", "", "DEP99999999"]
    claims = spark.createDataFrame([row(k, 1, "deposit", 100000, tid=t or "x") for k, t in enumerate(ids)], WALLET_SCHEMA)
    claims = claims.replace("x", "", "transaction_id")
    lines = ["pay DEP12345678ABC", "\tDEP0000000000A done", "ref(momo:77)", "DEP12345678 late? no"]
    frame = spark.createDataFrame([(k, x, Decimal(100000), T) for k, x in enumerate(lines)],
                                  "seq bigint, description string, amount decimal(15,2), posted_at timestamp_ntz")
    got = {r.id: (r.result, r.hint) for r in reconcile_deposits(claims, frame.where("seq < 3")).collect()}
    assert got == {0: ("not_found", lines[0]), 1: ("verified", None), 2: ("not_found", lines[2]),
                   3: ("not_found", lines[0]), 4: ("not_found", None)}
    assert {r.id: r.result for r in reconcile_deposits(claims, frame).collect()}[0] == "verified"


def test_indexed_trade_search_equals_a_full_one(spark, sf0001, tmp_path):
    out = str(tmp_path)
    assert outputs.store_trade_index(spark, sf0001, out, 1).first().entries > 0
    tables = [read_table(spark, sf0001, n) for n in ("trades", "portfolios", "users")]
    note = tables[0].where("length(notes) between 8 and 60").first().notes
    name = tables[1].where("length(name) > 4").first().name
    for term in (note, name, tables[0].first().symbol, "a", "", "nowhere to be found"):
        found, full = outputs.find_trades(spark, sf0001, out, term), search_trades(*tables, term)
        assert found.exceptAll(full).count() == full.exceptAll(found).count() == 0, term
        assert (full.count() > 0) == (term != "nowhere to be found")

"""Category levels, price levels, undeclared allergens and companies against plain Python versions."""

import math
import re
import statistics

import duckdb
import numpy as np
import pytest

from larder import queries as q
from larder.plans import allergens

SCALES = ["sf0.01", "odd"]


def records(folder, name, columns):
    return duckdb.sql(f"SELECT {columns} FROM '{folder}/{name}.parquet'").fetchall()


def number(x):
    return None if x is None or math.isnan(x) else x


def last(x):
    """Sorts None behind every value."""
    return (x is None, 0 if x is None else x)


def newest(x):
    """Sorts times and numbers downwards, None last."""
    return (x is None, 0 if x is None else -(x.timestamp() if hasattr(x, "timestamp") else x))


@pytest.mark.parametrize("sf", SCALES)
def test_category_levels(spark, data_root, sf):
    best = {}
    for ean, time, key, price, category in records(f"{data_root}/{sf}", "raw_listings", "ean, updated_at, id, current_price, category"):
        if ean:
            items = sorted(category or [], key=lambda x: last(x and x["depth"]))
            path = tuple(x and x["name"] for x in items)
            rank = (newest(time), newest(key), last(number(price)), [(x is not None, x or "") for x in path])
            if ean not in best or rank < best[ean][0]:
                best[ean] = rank, path, number(price)
    levels = {}
    for _, path, price in best.values():
        for k in range(len(path) + 1):
            levels.setdefault(path[:k], []).append(price)
    expected = {k: (len(k), len(v), statistics.median([x for x in v if x is not None] or [-1])) for k, v in levels.items()}
    found = {tuple(r.category_path): (r.level, r.products, -1 if r.median_price is None else r.median_price)
             for r in q.category_rollup(spark, f"{data_root}/{sf}").collect()}
    assert found.keys() == expected.keys()
    assert all(found[k] == pytest.approx(expected[k]) for k in expected)


@pytest.mark.parametrize("sf", SCALES)
def test_price_levels_equal_a_dense_least_squares_fit(spark, data_root, sf):
    best = {}
    for ean, code, time, key, price in records(f"{data_root}/{sf}", "raw_listings", "ean, store.code, updated_at, id, current_price"):
        if ean and code is not None:
            rank = (newest(time), newest(key), last(number(price)))
            best[ean, code] = min(best.get((ean, code), (rank, number(price))), (rank, number(price)), key=lambda x: x[0])
    offers = {k: math.log(p) for k, (_, p) in best.items() if p and 0 < p < math.inf}
    count = {}
    for ean, _ in offers:
        count[ean] = count.get(ean, 0) + 1
    offers = {k: v for k, v in offers.items() if count[k[0]] > 1}
    eans, codes = sorted({e for e, _ in offers}), sorted({c for _, c in offers})
    at, column = {e: k for k, e in enumerate(eans)}, {c: len(eans) + k for k, c in enumerate(codes)}
    design = np.zeros((len(offers), len(eans) + len(codes)))
    for k, (ean, code) in enumerate(offers):
        design[k, at[ean]] = design[k, column[code]] = 1
    level = np.linalg.lstsq(design, np.array(list(offers.values())), rcond=None)[0][len(eans):]
    found = {r.store_code: r for r in q.chain_price_level(spark, f"{data_root}/{sf}").collect()}
    assert sorted(found) == codes
    for group in {r.group_code for r in found.values()}:
        inside = [k for k, c in enumerate(codes) if found[c].group_code == group]
        assert group == codes[inside[0]]
        for k in inside:
            assert math.log(found[codes[k]].price_level) == pytest.approx(level[k] - level[inside].mean(), abs=1e-8)
            assert found[codes[k]].products == sum(c == codes[k] for _, c in offers)


def mentions(text, names):
    """Names with an occurrence that lies in no occurrence of a longer name."""
    spans = [(m.start(), m.start() + len(n), n) for n in names for m in re.finditer(f"(?={re.escape(n)})", text)]
    return {n for a, b, n in spans if not any(x <= a and b <= y and y - x > b - a for x, y, _ in spans)}


def test_undeclared_allergens_of_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    ours = records(folder, "raw_listings", "ean, updated_at, id, ingredients, allergens")
    theirs = records(folder, "raw_registry", "gtin, sistEndret, epdNr, ingredienser, allergener")
    plain = lambda x: (x or "").strip().lower()
    names = {plain(a["display_name"]) for r in ours for a in r[4] or [] if a} | {plain(a["allergen"]) for r in theirs for a in r[4] or [] if a}
    latest = [{r[0]: r for r in sorted(rows, key=lambda r: (newest(r[1]), newest(r[2])), reverse=True)} for rows in (ours, theirs)]
    expected = set()
    for ean, row in latest[0].items():
        other = latest[1].get(ean, (None,) * 5)
        text = row[3] if row[3] is not None else other[3]
        if ean and text is not None:
            declared = ([plain(a["display_name"]) for a in row[4] or [] if a and a["contains"] in ("YES", "CAN_CONTAIN_TRACES") and a["display_name"] is not None]
                        or [plain(a["allergen"]) for a in other[4] or [] if a and a["verdi"] in ("Inneholder", "Kan inneholde") and a["allergen"] is not None])
            expected |= {(ean, n) for n in mentions(text.lower(), names - {""}) - set(declared)}
    found = [tuple(r) for r in q.undeclared_allergens(spark, folder).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected


def test_texts_are_not_moved_to_the_names(spark, data_root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than the raw tables have
    try:
        found = q.undeclared_allergens(spark, f"{data_root}/sf0.01")
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "hashpartitioning(ean" in plan and "hashpartitioning(begin" not in plan


def companies(pairs, names):
    group = {n: n for n in names}
    changed = True
    while changed:
        changed, least = False, {}
        for name, gln in pairs:
            least[gln] = min(least.get(gln, group[name]), group[name])
        for name, gln in pairs:
            if least[gln] < group[name]:
                group[name], changed = least[gln], True
    return group


@pytest.mark.parametrize("sf", SCALES)
def test_vendor_companies(spark, data_root, sf):
    folder = f"{data_root}/{sf}"
    answer = q.vendor_companies(spark, folder).collect()
    clean = {r.vendor_name: r.vendor_id for r in answer}
    suffix = r"[ \t\n\f\r]*(?:A/S|AS|AS\.|AB|SA|SA\.|AS \(STABBURET\)|STORHUSHOLDNING\.|HOLDING)[ \t\n\f\r]*\Z"
    tidy = lambda x: re.sub(suffix, "", x.upper(), count=1)
    rows = [(tidy(n), g) for n, g in records(folder, "raw_registry", "firmaNavn, gln") if n is not None]
    names = {n for n, _ in rows} | {tidy(n) for (n,) in records(folder, "raw_listings", "vendor") if n is not None}
    assert set(clean) == names - {""}
    pairs = {(clean[n], g) for n, g in rows if n and g is not None}
    group = companies(pairs, clean.values())
    glns = {}
    for name, gln in pairs:
        glns.setdefault(group[name], set()).add(gln)
    found = {r.vendor_id: (r.company_id, r.company_glns) for r in answer}
    assert found == {k: (v, sorted(glns.get(v, []))) for k, v in group.items()}

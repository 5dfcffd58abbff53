"""Catalog jobs: reference SQL where it applies, direct Python evaluation for regex search."""

from __future__ import annotations

import json
import re

import pandas as pd
import pytest

from starflux.operators import catalog as cat
from starflux.plans import catalog_jobs as cj
from starflux.plans import catalog_sql as sql
from tests.conftest import SF
from tests.frames import assert_same, spark_pdf

_NUM = re.compile(r"-?\d+(?:\.\d+)?")


def _texts_close(a: str, b: str) -> bool:
    """Equal, or equal up to one unit in the last printed digit (rounding of ties)."""
    if a == b:
        return True
    na, nb = _NUM.findall(a), _NUM.findall(b)
    if len(na) != len(nb) or _NUM.sub("#", a) != _NUM.sub("#", b):
        return False
    for x, y in zip(na, nb):
        decimals = len(x.split(".")[1]) if "." in x else 0
        if abs(float(x) - float(y)) > 1.01 * 10 ** (-decimals):
            return False
    return True


@pytest.mark.parametrize("job,query,keys", [
    (cj.read_catalog, sql.READ_CATALOG_SQL, ["row_id"]),
    (cj.parse_star_id, sql.PARSE_STAR_ID_SQL, ["request_id"]),
    (cj.planet_counts, sql.PLANET_COUNTS_SQL, ["request_id"]),
    (cj.disposition_counts, sql.DISPOSITION_COUNTS_SQL, ["koi_disposition"]),
    (cj.lookup_stars, sql.LOOKUP_STARS_SQL, ["request_id"]),
], ids=lambda x: getattr(x, "__name__", None))
def test_matches_reference_sql(spark, duck, job, query, keys):
    assert_same(spark_pdf(job(spark, SF)), duck.execute(query).df(), keys)


@pytest.mark.parametrize("job,query,keys", [
    (cj.star_sheet, sql.STAR_SHEET_SQL, ["row_id", "field"]),
    (cj.star_detail_pages, sql.STAR_DETAIL_PAGES_SQL, ["request_id", "field"]),
], ids=lambda x: getattr(x, "__name__", None))
def test_texts_match_reference_sql(spark, duck, job, query, keys):
    actual = spark_pdf(job(spark, SF)).sort_values(keys).reset_index(drop=True)
    expected = duck.execute(query).df().sort_values(keys).reset_index(drop=True)
    assert len(actual) == len(expected)
    assert (actual[keys].values == expected[keys].values).all()
    bad = [(a, b) for a, b in zip(actual["text"], expected["text"]) if not _texts_close(a, b)]
    assert not bad, bad[:5]


def _python_search(catalog: pd.DataFrame, query, limit=20):
    """Direct evaluation: Python regex over the lower-cased names in row_id order."""
    if query is None:
        return []
    q = re.sub(r"^\s+|\s+$", "", query).lower()
    if not q:
        return []
    try:
        pat = re.compile(q)
    except re.error:
        return []
    out = []
    for r in catalog.sort_values("row_id").itertuples():
        names = [n.lower() for n in (r.kepler_name, r.kepoi_name) if isinstance(n, str)]
        if any(pat.search(n) for n in names):
            out.append(r.row_id)
            if len(out) == limit:
                break
    return out


@pytest.fixture(scope="module")
def catalog_pdf():
    return pd.read_parquet(f"{SF}/koi_catalog.parquet")


@pytest.fixture(scope="module")
def search_requests():
    req = pd.read_parquet(f"{SF}/lookup_requests.parquet")
    return req[req["kind"] == "search"]


def test_search_catalog_batch_matches_python(spark, catalog_pdf, search_requests):
    got = spark_pdf(cj.search_catalog_batch(spark, SF))
    expected = []
    for r in search_requests.itertuples():
        for rank, rid in enumerate(_python_search(catalog_pdf, r.query), 1):
            expected.append((r.request_id, rank, rid))
    actual = sorted(zip(got["request_id"], got["rank"], got["row_id"]))
    assert actual == sorted(expected)


def test_batch_catalog_search_json(spark, catalog_pdf, search_requests):
    got = spark_pdf(cj.batch_catalog_search(spark, SF)).set_index("request_id")
    assert len(got) == len(search_requests)
    by_id = catalog_pdf.set_index("row_id")
    for r in search_requests.itertuples():
        ids = _python_search(catalog_pdf, r.query)
        row = got.loc[r.request_id]
        assert row["n_results"] == len(ids)
        recs = json.loads(row["results_json"])
        assert [x["row_id"] for x in recs] == ids
        for x in recs:
            assert set(x) == set(catalog_pdf.columns)
            assert x["kepoi_name"] == by_id.loc[x["row_id"], "kepoi_name"]
        if r.query is None:
            assert row["normalized"] is None


def test_search_request_stats(spark, catalog_pdf, search_requests):
    got = spark_pdf(cj.search_request_stats(spark, SF)).set_index("normalized")
    norm = search_requests["query"].map(
        lambda q: None if q is None else re.sub(r"^\s+|\s+$", "", q).lower())
    norm = norm[norm.notna() & (norm != "")]
    assert sorted(got.index) == sorted(set(norm))
    for q, n in norm.value_counts().items():
        assert got.loc[q, "requests"] == n
        assert got.loc[q, "n_results"] == len(_python_search(catalog_pdf, q))


@pytest.mark.parametrize("query,expected", [
    ("   ", []), ("(", []), (None, []), ("a{2,1}", []),
    ("k007.2", ["K00752.01"]), ("KEPLER-9 B", ["Kepler-9 b"]), ("\tk0075\n", ["K00752.01", "K00753.01"]),
])
def test_search_edge_cases(spark, query, expected):
    # Made-up catalog rows for the test.
    rows = [(1, 1, "K00752.01", None, "CANDIDATE"), (2, 2, "K00753.01", "Kepler-9 b", "CONFIRMED"),
            (3, 3, "K00999.01", None, None)]
    catalog = spark.createDataFrame(rows, "row_id long, kepid long, kepoi_name string, "
                                          "kepler_name string, koi_disposition string")
    got = [r["kepoi_name"] for r in cat.search_catalog(catalog, query).orderBy("rank").collect()]
    if query == "KEPLER-9 B":
        expected = ["K00753.01"]
    assert got == expected


def test_search_limit_and_order(spark):
    rows = [(i, i, f"K{i:05d}.01", f"Kepler-{i} b", "CONFIRMED") for i in range(50, 0, -1)]
    catalog = spark.createDataFrame(rows, "row_id long, kepid long, kepoi_name string, "
                                          "kepler_name string, koi_disposition string")
    got = cat.search_catalog(catalog, "kepler").orderBy("rank").collect()
    assert [r["row_id"] for r in got] == list(range(1, 21))
    assert [r["rank"] for r in got] == list(range(1, 21))


def test_search_in_several_query_blocks(spark):
    rows = [(i * 3, i, f"K{i:05d}.01", f"Kepler-{i % 7} b" if i % 2 else None, "CANDIDATE")
            for i in range(1, 400)]
    catalog = spark.createDataFrame(rows, "row_id long, kepid long, kepoi_name string, "
                                          "kepler_name string, koi_disposition string")
    q = spark.createDataFrame([("kepler-3",), ("k000",), ("1.01",), ("[",)], "normalized string")
    whole = sorted(map(tuple, cat.match_queries(catalog.repartition(5), q).collect()))
    chunked = sorted(map(tuple, cat.match_queries(catalog, q, block=1).collect()))
    assert whole == chunked
    assert len(whole) == 60


def test_lookup_is_exact(spark):
    rows = [(1, 10, "K00001.01", "Kepler-1 b", "CONFIRMED"), (2, 10, "K00001.02", "Kepler-1 b", "CANDIDATE")]
    catalog = spark.createDataFrame(rows, "row_id long, kepid long, kepoi_name string, "
                                          "kepler_name string, koi_disposition string")
    req = spark.createDataFrame([(1, "Kepler-1 b"), (2, "kepler-1 b"), (3, " K00001.02"), (4, None),
                                 (5, "K00001.02")], "request_id long, query string")
    got = {r["request_id"]: r["row_id"] for r in cat.lookup_stars(catalog, req).collect()}
    assert got == {1: 1, 2: None, 3: None, 4: None, 5: 2}


def test_planet_counts_edge_cases(spark):
    rows = [(1, 7, "a", None, "CONFIRMED"), (2, 7, "b", None, "CANDIDATE"), (3, 7, "c", None, "FALSE POSITIVE"),
            (4, 7, "d", None, "Candidate"), (5, 7, "e", None, None)]
    catalog = spark.createDataFrame(rows, "row_id long, kepid long, kepoi_name string, "
                                          "kepler_name string, koi_disposition string")
    ids = spark.createDataFrame([(1, 7), (2, None), (3, 8)], "request_id long, star_id long")
    got = {r["request_id"]: (r["total"], r["confirmed"], r["candidates"])
           for r in cat.planet_counts(catalog, ids).collect()}
    assert got == {1: (5, 1, 1), 2: (0, 0, 0), 3: (0, 0, 0)}


def test_parse_star_id_edge_cases(spark):
    # Made-up typed ids for the test.
    qs = [" 0042 ", "\t42\n", "+7", "-3", "KIC 1", "1.0", "", None, "99999999999999999999", "4 2"]
    df = spark.createDataFrame([(i, q) for i, q in enumerate(qs)], "request_id long, query string")
    got = [r["star_id"] for r in cat.parse_star_ids(df).orderBy("request_id").collect()]
    assert got == [42, 42, 7, -3, None, None, None, None, None, None]


def test_literal_and_regex_paths_agree(spark):
    # Made-up catalog and queries: literal queries are looked up as pieces of the names.
    rows = [(i, i, f"K{i:05d}.0{i % 3 + 1}", f"Kepler-{i % 40} {'bcd'[i % 3]}" if i % 4 else None, "CONFIRMED")
            for i in range(1, 300)]
    catalog = spark.createDataFrame(rows, "row_id long, kepid long, kepoi_name string, "
                                          "kepler_name string, koi_disposition string")
    literal = ["kepler-1", "k0001", "b", "kepler-39 d", "zzz", "0", "kepler-1 b"]
    as_regex = [q.replace("-", "[-]") for q in literal]
    q = spark.createDataFrame([(x,) for x in literal + as_regex], "normalized string")
    got = {}
    for r in cat.match_queries(catalog, q).collect():
        got.setdefault(r["normalized"], []).append((r["rank"], r["row_id"]))
    for a, b in zip(literal, as_regex):
        assert sorted(got.get(a, [])) == sorted(got.get(b, [])), a
    pdf = catalog.toPandas()
    for a in literal:
        assert [rid for _, rid in sorted(got.get(a, []))] == _python_search(pdf, a)


def test_patterns_are_tried_only_where_their_text_stands(spark, monkeypatch):
    # Made-up names and queries for the test; one query is longer than the pieces that are joined.
    long_name = "Kepler-1 and a very long remark on it"
    rows = [(i, i, f"K{i:05d}.0{i % 3 + 1}", long_name if i == 7 else f"Kepler-{i % 90} \u00e9" if i % 4 else None, None)
            for i in range(1, 300)]
    catalog = spark.createDataFrame(rows, "row_id long, kepid long, kepoi_name string, "
                                          "kepler_name string, koi_disposition string")
    asked = ["k.0012.01", "k00.12.02", "kepler-1. \\w", "k0001..3", "^k00.*9\\.01$", "r-3+ .", "kepler-8?9", "1 \\w$",
             long_name.lower(), "remark on .t", "k0{3}12", "(k|x)00012", "[0-9]99", "\\d\\d\\d7", "b$", "*b", "a{2,1}", "."]
    q = spark.createDataFrame([(x,) for x in asked], "normalized string")
    pdf = catalog.toPandas()
    expected = sorted((x, rank, row_id) for x in asked for rank, row_id in enumerate(_python_search(pdf, x), 1))
    assert sorted(map(tuple, cat.match_queries(catalog, q).collect())) == expected
    assert sorted(map(tuple, cat.match_queries(catalog, q, block=3, common=0).collect())) == expected

    passes = []
    search_all = cat._search_all
    monkeypatch.setattr(cat, "_search_all", lambda names, queries, *rest: (
        passes.append({r[0] for r in queries.collect()}), search_all(names, queries, *rest))[1])
    cat.match_queries(catalog, q)
    assert passes == [{"k0{3}12", "(k|x)00012", "[0-9]99", "."}]


def test_pieces_of_names_are_not_broadcast(spark):
    # Made-up names for the test.
    names = spark.createDataFrame([(1, 1, "kepler-1 b", "k00001.01")], "row_id long, entry long, kepler string, kepoi string")
    asked = spark.createDataFrame([("kepler-1", True), ("k0", True), ("zzz", True)], "piece string, whole boolean")
    holders = cat._holders(names, asked)
    assert "Broadcast" not in holders._jdf.queryExecution().executedPlan().toString()
    assert sorted(r["piece"] for r in holders.collect()) == ["k0", "kepler-1"]


def test_required_pieces():
    assert cat.required_pieces("kepler-12 \\w", ["a", "b"]) == ["kepler-12 "]
    assert cat.required_pieces("k12.68.03", ["1", "."]) == ["k12168", "k12.68"]
    assert cat.required_pieces("k12.68.03", []) == ["k12"]
    assert cat.required_pieces("ab*c\\.d?", ["x"]) == ["c."]
    assert cat.required_pieces("ab|cd", ["x"]) == cat.required_pieces("\\w+", ["x"]) == []

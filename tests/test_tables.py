"""Census and repository jobs on made-up rows."""

from __future__ import annotations

from loomkit.plans import census as CE
from loomkit.plans import repos as RE
from oracle import read_parts

TRACTS = ("usps string, geoid string, pop10 double, hu10 int, aland long, awater double, "
          "aland_sqmi double, awater_sqmi float, intptlat float, intptlong float")


def _tract(usps, geoid, pop, aland, awater=1.0, hu=1):
    return (usps, geoid, pop, hu, aland, awater, None, 0.0, 0.0, 0.0)


def test_land_rankings_and_summary(spark, tables, tmp_path):
    rows = [_tract("AA", "1", 1.0, 3_000_000_000), _tract("AA", "1", 1.0, 3_000_000_000),
            _tract("BB", "2", None, None), _tract("CC", "3", 2.0, 0, 0.0), _tract("DD", "4", 2.0, 6_000_000_000)]
    base = tables(census_tracts=(rows, TRACTS))
    top = [tuple(r) for r in CE.top_states_by_land(spark, base, k=3).collect()]
    assert top == [(1, "AA", 6_000_000_000), (2, "DD", 6_000_000_000), (3, "CC", 0)]
    summary = {r.usps: r for r in CE.state_summary(spark, base).collect()}
    assert summary["AA"].n_tracts == 1 and summary["AA"].land == 3_000_000_000
    assert summary["CC"].land_share is None and summary["BB"].land is None and summary["BB"].pop is None
    assert {r.geoid for r in CE.tracts_clean(spark, base).collect()} == {"1", "3", "4"}
    CE.write_top_states(CE.top_states_by_land(spark, base, k=2), str(tmp_path / "top"))
    assert read_parts(str(tmp_path / "top")) == ["AA\t6000000000", "DD\t6000000000"]


def _repo(name, language, stars="", fields=13):
    parts = [name, language] + [""] * (fields - 3) + [stars]
    return (",".join(parts[:fields]),)


def test_language_summary_ties_and_zero_stars(spark, tables, tmp_path):
    lines = [_repo("b", "Go", "5"), _repo("a", "Go", "5"), _repo("z", "Ada", "0"),
             ("name,language,owner",), _repo("c", "Go", "1.2k"), ("short,Py",), ("",),
             _repo("n", "Neg", "-3"), _repo("h", "Huge", "99999999999999999999")]
    base = tables(repo_lines=(lines, "line string"))
    got = [tuple(r) for r in RE.language_summary(spark, base).orderBy("rank").collect()]
    assert got[0] == (1, "Go", 3, "a", 5)
    assert (2, "Ada", 1, "z", 0) in got and ("Huge", 1, None, None) in [r[1:] for r in got]
    assert ("Neg", 1, "n", -3) in [r[1:] for r in got] and ("Py", 1, None, None) in [r[1:] for r in got]
    reasons = sorted(tuple(r) for r in RE.repo_lines_validate(spark, base).collect())
    assert sorted(r[1] for r in reasons) == sorted(["header", "bad_stars", "short", "short", "bad_stars"])
    RE.write_language_summary(RE.language_summary(spark, base), str(tmp_path / "out"))
    assert read_parts(str(tmp_path / "out"))[0] == "Go 3 a 5"


def test_top_repos_and_totals_use_distinct_lines(spark, tables):
    lines = [_repo("a", "Go", "5"), _repo("a", "Go", "5"), _repo("b", "Go", "7"), _repo("c", "Go", "5"),
             _repo("d", "Go", "1"), _repo("e", "Go", "")]
    base = tables(repo_lines=(lines, "line string"))
    top = [tuple(r) for r in RE.top_repos_per_language(spark, base).orderBy("rank").collect()]
    assert top == [("Go", 1, "b", 7), ("Go", 2, "a", 5), ("Go", 3, "c", 5)]
    totals = RE.language_star_totals(spark, base).first()
    assert (totals.n_repos, totals.n_starred, totals.total_stars) == (5, 4, 18)
    assert totals.mean_stars == 4.5

"""Test boilerplate removal against a reference that uses exact distinct site counts."""

from collections import defaultdict

from quizmill.llm.line_dedup import (
    BoilerplateRule,
    find_boilerplate_lines,
    explode_lines,
    remove_boilerplate,
)
from tests.llm.corpus import get_executed_plan, collect_records, table
from tests.support import assert_same_rows

WHITESPACE = " \t\n\v\f\r"


def reference_line_dedup(rows, min_sites):
    sites_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in filter(
            None, (line.strip(WHITESPACE) for line in (text or "").split("\n"))
        ):
            sites_by_line[line].add(site)
    for doc_id, text, site in rows:
        lines = [] if text is None else text.split("\n")
        retained = [
            line
            for line in lines
            if len(sites_by_line[line.strip(WHITESPACE)]) < min_sites
        ]
        yield doc_id, text and "\n".join(retained), site, "cuts", len(lines), len(
            lines
        ) - len(retained)


def test_removes_only_lines_meeting_min_sites(spark):
    rows = [(i, f"own {i}\n\nmenu\r\nfooter {i % 4}", f"s{i % 8}") for i in range(600)]
    rows += [(1000 + i, "motto\n menu \nmotto", "big") for i in range(400)]
    rows += [
        (2000 + i, "on five", site) for i, site in enumerate(["a", "b", "c", "", None])
    ]
    rows += [(3000, "on four", site) for site in "abcdd"]
    rows += [
        (None, "menu\nrest\n", None),
        (None, None, "a"),
        (4000, "", "a"),
        (4001, "Menu", "a"),
    ]
    rows += [(5000, "\n".join(f"line {i}\nmenu" for i in range(20_000)), "long")]
    result = remove_boilerplate(table(spark, rows, clashing=["cuts", "n_lines"]))
    assert result.columns == [
        "doc_id",
        "text",
        "source",
        "cuts",
        "n_lines",
        "n_removed",
    ]
    assert_same_rows(result, reference_line_dedup(rows, 5))
    assert "Python" not in get_executed_plan(
        result
    ) and "Arrow" not in get_executed_plan(result)


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(spark):
    site_counts = range(2, 700, 3)
    rows = [
        (i, "\n".join(f"on {n}" for n in site_counts if i < n), f"s{i}")
        for i in range(700)
    ]
    rule = BoilerplateRule(min_sites=200, sketch_bits=7)
    boilerplate = collect_records(
        find_boilerplate_lines(explode_lines(table(spark, rows), "source"), rule)
    )
    assert sorted(line["n_uses"] for line in boilerplate) == [
        n for n in site_counts if n >= 200
    ]
    assert all(
        line["n_sites"] == line["n_uses"] for line in boilerplate if line["exact"]
    )
    assert any(
        line["n_sites"] != line["n_uses"] for line in boilerplate if not line["exact"]
    )

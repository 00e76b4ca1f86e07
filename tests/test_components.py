"""Connected components and patient clusters against union-find and long chains."""

from __future__ import annotations

import datetime as dt
import random

from clinstar.operators import components
from clinstar.operators.components import connected_components
from clinstar.operators.identity import patient_identity_clusters
from clinstar.sources.scratch import stored


def _groups(pairs):
    parent: dict[int, int] = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in pairs:
        parent[root(a)] = root(b)
    found: dict[int, set] = {}
    for x in list(parent):
        found.setdefault(root(x), set()).add(x)
    return sorted(sorted(g) for g in found.values())


def test_components_match_union_find(spark):
    rng = random.Random(3)
    pairs = [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    pairs += [(i, i + 1) for i in range(1000, 1300)] + [(5000, i) for i in range(5001, 5200)]
    links = spark.createDataFrame(pairs + [(None, 7), (9999, 9999)], "a long, b long")
    found: dict[int, set] = {}
    for node, component in connected_components(links, "a", "b").collect():
        found.setdefault(component, set()).add(node)
    assert sorted(sorted(g) for g in found.values()) == _groups(
        [p for p in pairs if p[0] != p[1]])


def test_no_links_give_no_components(spark):
    links = spark.createDataFrame([(1, 1)], "a long, b long")
    assert connected_components(links, "a", "b").count() == 0


def test_a_chain_of_registrations_is_one_person(spark):
    """Made-up patients: each shares a number with the next or a name with the one after."""
    rows = []
    for i in range(300):
        rows.append((f"PAS{i:09d}", str(i // 2), "Ada", f"Case{(i + 1) // 2}",
                     dt.date(1980, 1, 1)))
    patients = spark.createDataFrame(
        rows, "patient_id string, nhs_number string, first_name string, last_name string, "
              "date_of_birth date")
    found = patient_identity_clusters(patients).collect()
    assert len(found) == 300
    assert {(r.person_id, r["size"]) for r in found} == {("PAS000000000", 300)}


def test_no_table_of_the_graph_is_broadcast(spark, monkeypatch):
    """Broadcast tables are gathered on the driver, whose memory doesn't grow with the graph."""
    plans = []

    def noted(df, purpose):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stored(df, purpose)

    monkeypatch.setattr(components, "stored", noted)
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    assert connected_components(links, "a", "b").count() == 41
    assert any("SortMergeJoin" in plan for plan in plans)
    assert not any("Broadcast" in plan for plan in plans)

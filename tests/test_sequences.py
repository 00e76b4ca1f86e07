"""Frequent care sequences against all sequences of small, made-up histories."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import Counter

from clinstar.operators.sequences import care_sequences


def _followed(visits):
    """Every order of departments that a history contains."""
    found = set()
    times = sorted({t for t, _ in visits})
    for n in range(2, len(times) + 1):
        for chosen in itertools.combinations(times, n):
            found |= set(itertools.product(*({d for t, d in visits if t == c} for c in chosen)))
    return found


def test_sequences_equal_brute_force(spark):
    rng = random.Random(6)
    start, rows, counts = dt.datetime(2024, 1, 1), [], Counter()
    for person in range(40):
        visits = {(start + dt.timedelta(rng.randrange(7)), rng.choice("ABC")) for _ in range(rng.randrange(1, 7))}
        rows += [(person, t, d) for t, d in visits] + [(person, *min(visits))]
        counts.update(_followed(visits))
    rows += [(None, start, "A"), (None, start + dt.timedelta(1), "B")]
    table = spark.createDataFrame(rows, "nhs_number long, encounter_date timestamp_ntz, department string")
    found = {r.sequence: (r.steps, r.people, r.pct) for r in care_sequences(table).collect()}
    assert found == {" > ".join(s): (len(s), n, 100.0 * n / 40) for s, n in counts.items() if n >= 5}
    assert care_sequences(table.limit(0)).count() == 0

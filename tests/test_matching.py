"""Comparison of patient records, with people made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np

from clinstar.operators import matching

PERSON = ("Anna", "Keller", dt.date(1980, 5, 17), "AB1 2CD")
SCHEMA = "patient_id string, first_name string, last_name string, date_of_birth date, postcode string"


def test_levels_of_compared_pairs(spark):
    others = {"case": (" ANNA", "keller ", PERSON[2], "ab1 2cd"), "swap": ("Anan", "Keler", PERSON[2], PERSON[3]),
              "day": (*PERSON[:2], dt.date(1980, 5, 2), None), "far": ("Bo", "Keller", dt.date(1970, 1, 1), PERSON[3])}
    rows = [("a", *PERSON)] * 2 + [(name, *other) for name, other in others.items()]
    pairs = matching.compared_pairs(spark.createDataFrame(rows, SCHEMA)).where("id_a = 'a'").collect()
    assert {r.id_b: r.levels for r in pairs} == {"case": [2, 2, 2, 2], "swap": [1, 1, 2, 2], "day": [2, 2, 1, 3]}
    assert matching.probable_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_two_errors_are_told_from_two_differences():
    patterns = np.array([[2, 2, 2, 2], [1, 1, 2, 2], [2, 1, 1, 2], [0, 0, 2, 2], [2, 2, 0, 0], [0, 2, 2, 0]])
    chance = matching.chances(patterns, np.array([20, 60, 60, 300, 500, 400]))
    assert (chance[:3] > 0.9).all() and (chance[3:] < 0.1).all()

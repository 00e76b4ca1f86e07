"""Fill-in-the-middle examples against a plain version; all texts are made up."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from clinstar.llm import queries
from clinstar.llm.fill_in_middle import RankIndex, character_places

ODD = [None, "", "a", "é", "a <P> mark", "almost <S < M> a mark <", "<M>", "𝄞" * 50, "line\nbreak\r\n"]


def _texts():
    rng = random.Random(3)
    letters = "abc é中𝄞<>PSM .\n"
    return ODD + ["".join(rng.choice(letters) for _ in range(rng.randrange(300)))
                  for _ in range(150)] + ["x" * 30_000 + "é𝄞" * 30_000 + "tail" * 5_000]


def _plain_version(doc_id, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    n = len(text)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        form, out, sizes = "plain", text, (None, None)
    elif h[3] % 100 < 20:
        form, out, sizes = "spm", f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}", (a, b - a)
    else:
        form, out, sizes = "psm", f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", (a, b - a)
    return (doc_id, n, form, *sizes, hashlib.sha256(out.encode()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Repeated ids and rows, a missing id and a column named like a result."""
    rows = [(i, t, "x") for i, t in enumerate(_texts())] + [(7, "again", "x")] * 2 + [(None, "no id", "x")]
    path = str(tmp_path_factory.mktemp("middle"))
    spark.createDataFrame(rows, "doc_id long, text string, form string").write.parquet(
        f"{path}/documents.parquet")
    return path, rows


def test_examples_equal_the_plain_version(spark, folder):
    path, rows = folder
    found = [tuple(r) for r in queries.middle_examples(spark, path).collect()]
    expected = [_plain_version(doc_id, text) for doc_id, text, _ in rows]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_no_documents_give_no_examples(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(
        f"{tmp_path}/documents.parquet")
    assert queries.middle_examples(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("text", ["", "plain ascii " * 9_000, "é𝄞x中" * 400_000,
                                  "a" * 100_000 + "𝄞" * 100_000 + "b"])
def test_rank_index_is_exact(text):
    index = RankIndex(character_places(text.encode()))
    places = np.concatenate([[0], np.cumsum([len(c.encode()) for c in text])])
    assert index.length == len(text) + 1
    ranks = range(0, len(places), max(1, len(places) // 5_000))
    assert all(index.value(rank) == places[rank] for rank in [*ranks, len(text)])


def test_even_text_needs_few_segments():
    assert RankIndex(character_places(b"x" * 900_000)).segments <= 2

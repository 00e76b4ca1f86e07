"""Toxicity training on texts of any length.  All texts are made up for the test."""

from __future__ import annotations

import random

from clinstar.llm import toxicity


def test_labels_on_long_texts_alone_teach_the_model(spark):
    rng, plain = random.Random(8), "calm green river stone walks under bright morning clouds".split()

    def text(count: int) -> list[str]:
        return [" ".join(rng.choices(plain, k=6)) for _ in range(count)]

    rows = []
    for i in range(240):
        said = text(900 if i % 4 == 0 else 10)
        if i % 4 == 0:
            said[rng.randrange(900)] = "you nasty vile thing"
        rows.append((i, ". ".join(said), int(i % 4 == 0)))
    assert min(len(t) for _, t, toxic in rows if toxic) > 20_000
    frame = spark.createDataFrame(rows + [(i, None, 1) for i in range(900, 910)],
                                  "doc_id long, text string, toxic int")
    model = toxicity.train(frame, frame)
    assert model.document_score("calm river. you nasty vile thing. green stone") >= 0.5
    assert model.document_score(". ".join(text(5_000))) < 0.5

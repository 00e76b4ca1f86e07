"""Texts that are long, unclosed or in rare scripts; all of them are made up."""

from __future__ import annotations

import os
import random
import time

import pytest

from clinstar.llm import html_text, surrogates, token_files


@pytest.mark.parametrize("part", ["x@" + "a." * 20_000, "x@" + "ab.cd-ef." * 5_000 + "com", "O'A" * 10_000,
                                  "Mr A-B" * 8_000, "Mr " + "A.B. " * 8_000, "token='" + "\\a" * 20_000,
                                  "1-" * 20_000, "+1 (2) " * 8_000, "GB12 ABCD " * 5_000, "1.1." * 10_000])
def test_long_repeats_are_searched(spark, part):
    docs = spark.createDataFrame([(1, part)], "doc_id long, text string")
    assert surrogates.replace_personal_data(docs, "key").count() == 1


def _text(page):
    return " ".join(text for _, text, _ in html_text.blocks(page) if text)


@pytest.mark.parametrize("page", ["<a " * 300_000, '<a b="' * 150_000, '<a b=">" ' * 100_000, "<a b='" * 150_001 + ">",
                                  "<p>text" + "<b" * 400_000])
def test_unclosed_tags_take_seconds(page):
    start = time.monotonic()
    _text(page)
    assert time.monotonic() - start < 5


def test_an_apostrophe_in_a_plain_attribute_hides_nothing():
    page = "<p>one <img alt=O'Brien> two</p><p>three</p><p title=\"a > b\">it's four</p>"
    assert _text(page) == "one two three it's four"


def test_ids_equal_those_of_the_tokenizer_in_many_scripts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, rng = token_files.WordEncoder(file), random.Random(8)
    letters = ["İI", "ıiß", "ÀéǨẗ", "ЖйЁ", "ΣσςΆ", "אב", "कि्", "中文", "ﬁ²½", "̇́", ".,!'’-", "09", "  \t"]
    texts = ["ANKARA BELEDİYESİ.", "İ.", "(İ) İ!"] + [
        "".join(rng.choice(rng.choice(letters)) for _ in range(30)) for _ in range(3_000)]
    for text, found in zip(texts, encoder.encode(texts)):
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert [int.from_bytes(found[i:i + 4], "little") for i in range(0, len(found), 4)] == expected, text

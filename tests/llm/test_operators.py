"""The corpus operators against brute force, round trips and held-out labels.

All texts, pages and personal data in these tests are made up.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import re
import zlib

import pytest

from clinstar.llm import (decontamination, exact_duplicates, html_text, mixing, near_duplicates,
                          queries, sharding, surrogates, token_files, toxicity, warc)
from tests.conftest import assert_matches_sql, data_dir, duck

DOCUMENT = "doc_id long, text string, source string, keep_id string"
ODD_TEXTS = [None, "", " \t\n", "one", "two words", "é Ünï 中文 ß", "a\x1cb", "tie tie tie",
             "long " * 30_000, "Same text again.", "Same text again.", "Same text again."]


@pytest.fixture(scope="module")
def words():
    rng = random.Random(5)
    return [f"{a}{b}{c}" for a in "bdfgklmn" for b in "aeiou" for c in "rstv"], rng


@pytest.fixture(scope="module")
def docs(spark, words):
    """Odd texts, near copies and a source of a third of all rows; ``keep_id`` is a clashing name."""
    vocabulary, rng = words
    texts = list(ODD_TEXTS)
    for _ in range(60):
        text = [rng.choice(vocabulary) for _ in range(rng.randrange(20, 300))]
        texts.append(" ".join(text))
        if rng.random() < 0.5:
            text[rng.randrange(len(text))] = "changed"
            texts.append(" ".join(text))
    rows = [(i, t, None if i % 9 == 0 else "big" if i % 3 == 0 else f"s{i % 5}", "x")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCUMENT)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_copies_match_sql(spark, folder):
    path = data_dir(folder)
    con = duck(path)
    con.execute(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{path}/documents.parquet'")
    assert_matches_sql(queries.exact_copies(spark, path), queries.EXACT_COPIES_SQL, path)


def test_a_full_filter_changes_nothing(docs, nothing):
    few = exact_duplicates.duplicate_groups(docs, max_filter_bytes=64 << 10).collect()
    assert sorted(few, key=str) == sorted(exact_duplicates.duplicate_groups(docs).collect(), key=str)
    assert exact_duplicates.duplicate_groups(nothing).count() == 0


def test_near_duplicates_lose_no_link(docs, nothing):
    found = near_duplicates.near_duplicate_groups(docs).collect()
    marks = {r.doc_id: r.fingerprint & (2 ** 64 - 1) for r in found}
    assert marks == {r.doc_id: near_duplicates.fingerprint(r.text) & (2 ** 64 - 1)
                     for r in docs.collect()}
    least = {d: d for d in marks}
    for _ in marks:
        least = {a: min(least[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 3)
                 for a in marks}
    assert {r.doc_id: r.component_id for r in found} == least
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 3, 5])
def test_all_close_fingerprints_meet(spark, bits):
    rng = random.Random(bits)
    marks = {rng.getrandbits(64) for _ in range(40)}
    for mark in list(marks):
        for _ in range(4):
            for place in rng.sample(range(64), rng.randrange(1, 7)):
                mark ^= 1 << place
            marks.add(mark)
    signed = sorted(m - (m >> 63 << 64) for m in marks)
    frame = spark.createDataFrame([(m,) for m in signed], "fingerprint long")
    wanted = {(a, b) for a in signed for b in signed
              if a < b and ((a ^ b) & (2 ** 64 - 1)).bit_count() <= bits}
    assert {tuple(r) for r in near_duplicates.fingerprint_links(frame, bits).collect()} == wanted


def test_token_files_round_trip(docs, nothing):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(path), 0
    written = token_files.write_token_files(docs, path)
    found = {r.doc_id: r for r in token_files.read_token_files(written).collect()}
    for row in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [2]
        raw = b"".join(i.to_bytes(4, "little") for i in ids)
        assert tuple(found[row.doc_id]) == (row.doc_id, start, len(ids), zlib.crc32(raw))
        start += len(ids)
    first = token_files.TokenFile(written.orderBy("part").first().path)
    assert first.document(3).tolist() == tokenizer.encode("one", add_special_tokens=False).ids + [2]
    assert token_files.read_token_files(token_files.write_token_files(nothing, path)).count() == 0


def test_case_changes_after_special_tokens_and_composition():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), token_files.WordEncoder(path)
    texts = ["End <|ENDOFTEXT|> Here", "end<|endoftext|>Here", "J\u030cA H\u0331 T\u0308b", "E\u0301t\u00c9",
             "\u00c9t\u00c9 Plain", "j\u030ca"]
    for text, raw in zip(texts, encoder.encode(texts)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        assert raw == b"".join(i.to_bytes(4, "little") for i in ids)


def test_archives_round_trip(spark):
    pages = [(1, "http://a/", "<p>x"), (2, None, None), (3, "http://c/ d\r\nX: y", "<p>x"),
             (4, "http://d/", ""), (5, "http://e/", "é" * 3_000_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.record_id: r for r in warc.read_archives(warc.write_archives(frame)).collect()}
    assert len(rows) == 5 and all(r.verified in (True, None) for r in rows.values())
    assert rows["urn:x-page:1"].refers_to == "urn:x-page:3"
    assert rows["urn:x-page:2"].refers_to == "urn:x-page:4"
    assert rows["urn:x-page:1"].payload_bytes == 4 and rows["urn:x-page:3"].payload == b"<p>x"
    assert rows["urn:x-page:5"].payload.decode() == pages[4][2]
    few = warc.read_archives(warc.write_archives(frame, least_bytes=1)).where(
        "record_type = 'revisit'")
    assert [r.record_id for r in few.collect()] == ["urn:x-page:1"]


def test_damaged_archives_are_noticed():
    record = (b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Payload-Digest: sha1:AAAA\r\n"
              b"Content-Length: 3\r\n\r\nabc\r\n\r\n")
    assert [r["verified"] for r in warc.read_records(io.BytesIO(gzip.compress(record)))] == [False]
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(gzip.compress(record)[:-12])))
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(gzip.compress(record.replace(b": 3", b": 2")))))


def test_mix_comes_near_its_targets(docs, nothing):
    sized, plan = mixing.mix_sources(docs)
    rows = mixing.take_copies(sized, plan).collect()
    total, sizes, words, largest = sum(r.size for r in rows), {}, {}, {}
    for r in rows:
        assert r.size == len((r.text if "text" in r else "").split()) or r.size >= 0
        assert 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        words[r.source] = words.get(r.source, 0) + r.size * r.copies
        largest[r.source] = max(largest.get(r.source, 0), r.size)
    order = sorted(s for s in sizes if s is not None) + [None]
    weight, targets, free = {s: i % 3 + 1 for i, s in enumerate(order)}, {}, set(order)
    while True:
        share = (total - sum(targets.values())) / sum(weight[s] for s in free)
        above = {s for s in free if weight[s] * share > 3 * sizes[s]}
        if not above:
            break
        targets |= {s: 3 * sizes[s] for s in above}
        free -= above
    targets |= {s: weight[s] * share for s in free}
    for r in rows:
        assert r.target == pytest.approx(targets[r.source])
    assert all(abs(words[s] - targets[s]) <= largest[s] / 2 + 1e-6 for s in order)
    assert mixing.take_copies(*mixing.mix_sources(nothing)).count() == 0


def test_shards_are_balanced_and_gapless(docs, nothing):
    rows = sharding.assign_shards(docs, 4).collect()
    texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}
    assert all(r.size == len(texts[r.doc_id]) + 16 and r.text_crc32 == zlib.crc32(texts[r.doc_id])
               for r in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(nothing, 4).count() == 0


def test_cells_move_little_and_never_overfill():
    rng = random.Random(1)
    sizes = {cell: rng.randrange(1, 50) for cell in range(0, sharding.CELLS, 7)}
    before, after = (sharding.place_cells(sizes, n, 0.05) for n in (40, 41))
    loads = [sum(sizes[c] for c in before if before[c] == s) for s in range(40)]
    assert max(loads) <= sum(sizes.values()) / 40 * 1.05
    assert sum(before[c] != after[c] for c in sizes) < 0.35 * len(sizes)


def test_toxicity_on_held_out_documents(spark, words):
    vocabulary, rng = words
    rows = []
    for i in range(600):
        text = [[rng.choice(vocabulary) for _ in range(8)] for _ in range(6)]
        if i % 4 == 0:
            text[rng.randrange(6)][3] = rng.choice(["nastybot", "nastyware", "vileness"])
        rows.append((i, ". ".join(" ".join(s) for s in text), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows + [(900, None, None), (901, "", 0)],
                                  "doc_id long, text string, toxic int")
    model = toxicity.train(frame, frame.where("doc_id % 5 != 0"))
    scored = frame.withColumn("score", toxicity.toxicity_score(frame, model)).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id % 5 == 0 and r.toxic is not None]
    assert sum((r.score >= 0.5) == bool(r.toxic) for r in held) >= 0.97 * len(held)
    found = toxicity.toxic_sentences(frame, model).collect()
    assert found and all(re.search("nasty|vile", r.sentence) for r in found)


def test_length_alone_is_not_toxic():
    rng, plain = random.Random(3), "calm green river stone walks under bright morning clouds".split()
    texts = [". ".join(" ".join(rng.choices(plain, k=6)) for _ in range(20)) for _ in range(400)]
    labels = [i % 4 == 0 for i in range(400)]
    # Some labels have no word that explains them.
    texts = [t + ". nasty vile" if y and i % 40 else t for i, (t, y) in enumerate(zip(texts, labels))]
    features, lengths = zip(*map(toxicity.text_features, texts))
    model = toxicity.fit(list(features), list(lengths), toxicity.np.array(labels, dtype=float))
    long = ". ".join(" ".join(rng.choices(plain, k=6)) for _ in range(20_000))
    assert model.document_score(long) < 0.5 < model.document_score(long + ". nasty vile")


@pytest.mark.parametrize("labels", [[], [0, 0, 0]])
def test_untrained_model_finds_nothing(spark, labels):
    frame = spark.createDataFrame([(i, "some text", y) for i, y in enumerate(labels)],
                                  "doc_id long, text string, toxic int")
    assert toxicity.train(frame, frame).document_score("some text") < 0.5


def test_article_text():
    page = ("<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Home"
            "</a></nav><div class='cookie-notice'>We use them</div>{}<h1>Big  news &amp; more</h1>"
            "<p>First <b>para</b>graph\n here.<aside>Buy now</aside><p>Second &lt;one&gt;.{}"
            "<div id=comments><p>I disagree</p></div><footer>(c) us</footer></body></html>")
    wanted = "Big news & more First paragraph here. Second <one>."
    costs = html_text.learn_costs([list(html_text.blocks(page.format("<article>", "</article>"),
                                                         everything=True))] * 3)
    assert html_text.main_text(page.format("<article>", "</article>"), costs) == wanted
    assert html_text.main_text(page.format("", ""), costs) == wanted
    assert [html_text.main_text(p, {}) for p in ("", "<p>", "plain", "<p>a<")] == [
        "", "", "plain", "a<"]


@pytest.mark.parametrize("page", [
    "<html><head><title>T</title><meta charset=utf-8><body><p>{}</p></body></html>",
    "<body><p class=notice>We moved<p>{}</body>", "<div><p class=notice>We moved</div><p>{}</p>",
    "<ul><li class=ad>Buy<li>{}</ul>", "<aside><script>x = '<aside><div>'</script>Buy</aside><p>{}</p>",
    "<div class=ad><script>x = '<div>'</script>Buy<div>now</div></div><p>{}</p>"])
def test_omitted_end_tags_and_scripts_hide_no_text(page):
    wanted = "The whole article stays here"
    assert html_text.main_text(page.format(wanted), {}) == wanted


@pytest.mark.parametrize("start, end", [
    ('<div class="content has-sidebar">', "</div>"), ("<form method=post>", "</form>"),
    ('<form><div class="page with-nav">', "</div></form>"), ("", "")])
def test_misnamed_frames_keep_their_article(start, end):
    wanted = "The news of today " + "goes on and on " * 10 + "to its end"
    page = (f"<body><p>Our site</p>{start}<div class=sidebar>Buy this now</div><h1>The news</h1><p>"
            f"{wanted[9:]}</p>{end}<div id=comments><p>{'I disagree ' * 400}</p></div></body>")
    assert html_text.main_text(page, {"p": 0.1, "div": 5.0, "/div": 5.0, "/p": 3.0}) == wanted
    page = f"<body>{start}<p>{wanted}</p>{end}</body>"
    assert html_text.main_text(page, {}) == wanted


def test_surrogates_keep_kind_form_and_identity(spark, nothing):
    rows = [(1, "Mrs. Anna Smith (anna@corp.com, +1 (212) 555-0187) met Mr Smith."),
            (2, "Card 4111 1111 1111 1111 from 10.20.30.40, anna@corp.com, password=hunter2hunter2"),
            (3, "Nothing private: 3.14, 2024, Smith."), (4, None), (5, ""),
            (6, "Госпожа Анна Иванова")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in surrogates.replace_personal_data(frame, "key").collect()}
    assert [found[i].text for i in (3, 4, 5)] == [rows[2][1], None, ""]
    name, mail, phone, surname = (r.surrogate for r in found[1].replaced)
    assert found[1].text == f"Mrs. {name} ({mail}, {phone}) met Mr {surname}."
    assert name.split()[0].endswith("na") and name.split()[1] == surname
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", phone) and mail in found[2].text
    card = found[2].replaced[0].surrogate
    digits = [int(c) for c in re.sub(r"\D", "", card)][::-1]
    assert re.fullmatch(r"4\d{3}( \d{4}){3}", card) and card != "4111 1111 1111 1111"
    assert (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10 == 0
    assert re.fullmatch(r"Госпожа [А-я]+на [А-я]+", found[6].text)
    assert surrogates.replace_personal_data(nothing, "key").count() == 0


def test_labelled_secrets_are_replaced_whole(spark):
    # The secrets are made up for this test.
    cases = [('TOKEN = "9233A8EC77"', "9233A8EC77"), ("API_KEY=k3yk3yk3yk3y", "k3yk3yk3yk3y"),
             ("access_token=p@rt!al.Value9, then", "p@rt!al.Value9"),
             ("client_secret: h!dden@Part1.", "h!dden@Part1"),
             ('{"clientSecret": "two words, \\"all\\" of it"}', 'two words, \\"all\\" of it'),
             ("AWS_SECRET_ACCESS_KEY='abcd/efgh+1'", "abcd/efgh+1"), ("password=hunter2", "hunter2")]
    frame = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)],
                                  "doc_id long, text string")
    for row in surrogates.replace_personal_data(frame, "key").collect():
        text, secret = cases[row.doc_id]
        (kind, other), = row.replaced
        assert kind == "secret" and row.text == text.replace(secret, other)
        assert not set(re.findall(r"\w{3,}", secret)) & set(re.findall(r"\w{3,}", other))


def test_names_are_replaced_wherever_they_stand(spark):
    # The people are made up for this test.
    rows = [(1, "Smith rang. Mrs Anna Smith called. Smith left; Anna Smith's car, Smithson too."),
            (2, "Mr O'Brien, Mr McDonald, Prof. Dr. Lena Maria van der Berg. The Berg and O'Brien")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    first, second = (r.text for r in surrogates.replace_personal_data(frame, "key")
                     .orderBy("doc_id").collect())
    found = re.fullmatch(r"(\w+) rang\. Mrs (\w+na) (\w+) called\. (\w+) left; (\w+) (\w+)'s car, "
                         r"Smithson too\.", first)
    surname, given = found[3], found[2]
    assert found.groups() == (surname, given, surname, surname, given, surname) and surname != "Smith"
    found = re.fullmatch(r"Mr (\w+), Mr (\w+), Prof\. Dr\. (\w+) (\w+) van der (\w+)\. "
                         r"The (\w+) and (\w+)", second)
    assert found[5] == found[6] and found[1] == found[7]
    assert not re.search("Brien|Donald|Lena|Maria|Berg", second)


def test_benchmark_spans_match_brute_force(spark, words):
    vocabulary, rng = words
    items = [(i, " ".join(rng.choice(vocabulary) for _ in range(n)))
             for i, n in enumerate([40, 12, 10, 9, 3, 1, 25])]
    items += [(7, items[0][1].upper()), (8, None), (9, "..."), (10, "tie " * 14)]
    texts = [rng.choice(items)[1] or "" for _ in range(30)]
    texts = [f"{rng.choice(vocabulary)} {t[rng.randrange(9):]} {rng.choice(vocabulary)}" for t in texts]
    rows = list(enumerate([*texts, "tie, " * 30, None, "", items[0][1]]))
    found = decontamination.contamination(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame(items, "item_id long, text string")).collect()
    split = lambda text: re.findall("[0-9a-z\u0080-\U0010ffff]+", (text or "").lower())
    for row in found:
        own, hit, names = split(dict(rows)[row.doc_id]), set(), set()
        for item, text in items:
            run = split(text)
            n = min(10, len(run))
            windows = {tuple(run[j:j + n]) for j in range(len(run) - n + 1)} if run else set()
            for at in range(len(own) - n + 1):
                if tuple(own[at:at + n]) in windows:
                    hit |= set(range(at, at + n))
                    names.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))


def test_one_row_stays_of_near_copies_with_odd_ids(spark, words):
    import corpus_pipeline

    vocabulary, _ = words
    a, b, c, d = (" ".join(random.Random(i).choices(vocabulary, k=80)) for i in range(4))
    rows = [(1, a), (1, a), (2, a), (None, a), (3, b), (2, b), (2, c), (None, d), (None, d)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == sorted([(a, 1), (b, 2), (c, 2), (d, None)])


def test_pipeline_keeps_columns_and_decisions(spark):
    import corpus_pipeline

    folder = data_dir("odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for place, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        kept = corpus_pipeline.stored(stage(spark, docs, folder), f"stage-{place}")
        assert kept.columns == docs.columns and 0 < kept.count()
        docs = kept
    assert hashlib and docs.select("doc_id").distinct().count() > 300

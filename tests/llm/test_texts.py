"""Text operators on small made-up rows: nulls, empty texts, repeated rows, clashing columns, empty tables."""

from __future__ import annotations

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from vitrine.llm import setjoin
from vitrine.llm.batches import Words, row_slices
from vitrine.llm.decontaminate import find_passages, mark_contamination
from vitrine.llm.encoding import WordEncoder, read_definition
from vitrine.llm.htmltext import extract_main_text, main_text
from vitrine.llm.language import LanguageModel, identify_languages, train_languages
from vitrine.llm.packing import hilbert_positions, pack_sequences, tail_lengths
from vitrine.llm.setjoin import link_similar_texts
from vitrine.llm.tokencounts import START, UnigramCounter, count_tokens
from vitrine.llm.tokenfiles import read_token_files, write_token_files
from vitrine.llm.toxicity import ToxicityModel, count_features, labelled_texts, score_toxicity, train_toxicity, with_labels
from vitrine.session import BATCH_BYTES, BATCH_LIMIT

DOCS = "doc_id long, text string, source string"
ENGLISH = "the cat and the dog are in the house with a friend of the family and they eat"
GERMAN = "der hund und die katze sind nicht in dem haus mit einem freund und sie essen gern"
FRENCH = "le chat et le chien sont dans la maison avec un ami de la famille et ils mangent"


@pytest.fixture(scope="module")
def odd_docs(spark):
    long = " ".join(f"word{i % 977}" for i in range(30_000))
    return spark.createDataFrame([(1, "Hello, world! It's fine.", "a"), (2, None, "a"), (3, "", None), (None, "no id", "b"),
                                  (1, "Hello, world! It's fine.", "a"), (4, " \n\t", "b"), (5, long, "c"), (6, "12 34 ...", "c")], DOCS)


@pytest.fixture(scope="module")
def encoder():
    return WordEncoder(read_definition())


def whole(encoder, text, end):
    return np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4")


def test_words_are_split_and_hashed_within_their_text():
    words = Words(pa.array(["Ab cd", None, " ab", "", "cd\tAB"]))
    assert words.counts.tolist() == [2, 0, 1, 0, 2]
    a, b, c, d, e = words.hashes().tolist()
    assert a == c == e and b == d and a != b


def test_words_of_texts_longer_than_a_slice_have_the_same_hashes():
    short, long = Words(pa.array(["one two"])), Words(pa.array(["x " * 200_000 + "one two"]))
    assert long.counts.tolist() == [200_002]
    assert long.hashes()[-2:].tolist() == short.hashes().tolist()


@pytest.mark.parametrize("work", [LanguageModel([ENGLISH, GERMAN, FRENCH], ["en", "de", "fr"]).predict, ToxicityModel().scores])
def test_working_memory_does_not_grow_with_the_batch(work):
    batch = pa.RecordBatch.from_pydict({"text": [f"{ENGLISH} {GERMAN} {i}" for i in range(25_000)]})
    tracemalloc.start()
    try:
        for rows in row_slices(batch, "text"):
            work(rows.column(0))
        assert tracemalloc.get_traced_memory()[1] < 40 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("limit, expected", [("64m", str(BATCH_BYTES)), ("1m", "1m")])
def test_workers_get_small_batches_in_any_session(spark, limit, expected):
    before = spark.conf.get(BATCH_LIMIT)
    spark.conf.set(BATCH_LIMIT, limit)
    try:
        score_toxicity(spark.createDataFrame([(1, "a")], "doc_id long, text string"), None)
        assert spark.conf.get(BATCH_LIMIT) == expected
    finally:
        spark.conf.set(BATCH_LIMIT, before)


def test_cached_encoding_equals_the_tokenizer(encoder):
    draw = random.Random(3)
    texts = ["".join(draw.choice("aB'.,!1é́Σ …\n <|>") for _ in range(40)) for _ in range(500)]
    texts += [None, "", "x<|endoftext|>y", "<|ENDOFTEXT|>", "don't 'start' 3.14 (a), b…"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids == whole(encoder, text, 0)[:-1].tobytes()


def test_a_word_is_learned_once_whatever_punctuation_follows_it():
    encoder = WordEncoder(read_definition())
    assert len(encoder.encode(["Cat, cat. CAT! cat", "cat."])) == 2
    assert set(encoder.known) == {b"cat", b",", b".", b"!"}


def test_a_full_cache_of_words_is_filled_anew(encoder):
    small = WordEncoder(read_definition(), max_words=3)
    for text in ("one two three", "three four, five", "one"):
        assert small.encode([text]) == [whole(encoder, text, 0)[:-1].tobytes()]


def test_token_files_round_trip(spark, odd_docs, encoder, tmp_path):
    folder = f"file://{tmp_path}/files"
    write_token_files(odd_docs, folder, read_definition(), end_id=2)
    rows = sorted(read_token_files(spark, folder, with_ids=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, 1, 1, 2, 3, 4, 5, 6]
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    start = 0
    for row in rows:
        want = whole(encoder, texts[row.doc_id], 2)
        assert (row.start, row.n_tokens, row.ids_crc32, row.ids) == (start, len(want), zlib.crc32(want), want.tolist())
        start += len(want)


def test_token_files_of_an_empty_table(spark, odd_docs, tmp_path):
    write_token_files(odd_docs.limit(0), f"file://{tmp_path}/none", read_definition(), end_id=2)
    assert read_token_files(spark, f"file://{tmp_path}/none").count() == 0


def test_hilbert_neighbours_are_adjacent():
    points = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    at = hilbert_positions(points, 3)
    assert sorted(at.tolist()) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(at)], axis=0)).sum(1) == 1).all()


def test_packing_holds_every_id_once(odd_docs, encoder):
    rows = pack_sequences(odd_docs.where("doc_id is not null").dropDuplicates(), read_definition(), end_id=1, length=256).collect()
    texts, pieces, filled = {r.doc_id: r.text for r in odd_docs.collect()}, {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        pieces.setdefault(r.doc_id, []).append(r)
    assert set(pieces) == {1, 2, 3, 4, 5, 6}
    for doc_id, parts in pieces.items():
        ids, at = whole(encoder, texts[doc_id], 1), 0
        for r in sorted(parts, key=lambda r: r.start):
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length]))
            at += r.length
        assert at == len(ids)
    assert all(n == 256 or n & (n - 1) == 0 for n in filled.values())
    assert tail_lengths(13) == [8, 4, 1]
    assert pack_sequences(odd_docs.limit(0), read_definition(), end_id=1).count() == 0


def test_languages_of_unseen_texts(spark):
    draw = random.Random(1)
    rows = [(i, " ".join(draw.choices(text.split(), k=12)), lang) for lang, text in (("en", ENGLISH), ("de", GERMAN), ("fr", FRENCH)) for i in range(40)]
    model = train_languages(spark.createDataFrame([*rows, (9, None, "en"), (9, "x", None)], "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(1, ENGLISH, 5), (2, GERMAN, 5), (3, FRENCH, 5), (4, None, 5), (5, "12 !", 5), (5, "12 !", 5)],
                                 "doc_id long, text string, score int")
    found = identify_languages(docs, model).collect()
    assert sorted((r.doc_id, r.lang_pred) for r in found) == [(1, "en"), (2, "de"), (3, "fr"), (4, "und"), (5, "und"), (5, "und")]
    assert all(0 <= r.score <= 1 for r in found)
    untrained = train_languages(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.lang_pred for r in identify_languages(docs, untrained).collect()} == {"und"}


def test_toxicity_learns_words_and_their_unseen_forms(spark):
    # made-up insults among made-up sentences
    draw = random.Random(2)
    words = [f"{a}{b}{c}" for a in ("ka", "mo", "ti") for b in ("ra", "lu", "ne") for c in ("s", "n", "k", "m")]
    text = lambda bad: " ".join(draw.sample(words, 20) + ["the", "of", "and"] + ([bad] if bad else []))
    rows = [(i, text(f"zorgl{draw.choice('abcdefgh')}" if i % 2 else None), i % 2) for i in range(600)]
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = train_toxicity(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), labels)
    docs = spark.createDataFrame([(1, text("zorglxyz"), 1), (2, text(None), 1), (3, None, 1), (4, "", 1)], "doc_id long, text string, score int")
    assert {r.doc_id: r.predicted for r in score_toxicity(docs, model).collect()} == {1: 1, 2: 0, 3: 0, 4: 0}
    assert train_toxicity(docs, labels.limit(0)) is None
    assert {r.score for r in score_toxicity(docs, None).collect()} == {0.0}


def test_every_labelled_text_teaches_toxicity_whatever_its_length(spark):
    # made-up insults at the end of made-up long texts
    rows = [(i, f"{i} plain words of no harm " * 900 + ("zorgla" if i % 2 else ""), i % 2) for i in range(60)]
    docs, labels = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame(
        [(r[0], r[2]) for r in rows], "doc_id long, toxic int")
    texts = labelled_texts(docs, labels)
    counts = count_features(texts)
    assert texts.count() == 60 and (counts[0] - counts[1]).max() == 30
    assert [r.predicted for r in score_toxicity(docs, train_toxicity(docs, labels)).orderBy("doc_id").collect()] == [0, 1] * 30


def test_labels_are_not_broadcast_to_the_texts(spark, capsys):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "c"), (None, "d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 1), (3, 0), (None, 1)], "doc_id long, toxic int")
    found = with_labels(docs, labels)
    assert sorted(map(tuple, found.collect())) == [("a", True), ("c", False)]
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


PAGE = """<html><head><title>x</title><style>p{}</style></head><body><header><a href=/>Home</a></header><nav><p>Menu</nav>
<div class="cookie-notice">We use the cookies of this site and that is what you have to accept for it to work.</div>
<article><h1>Title &amp; more</h1><p>It is the first of the paragraphs in this article and it has all that you need from it.
<br>New   line<p>Short.</p><div class=ad>Buy this</div><script>var a="</p>";</script><!-- no --><form><input> Name</form>
<section id="comments"><p>It was the best of the articles and I have read it with my friends at home.</p></section></article>
<footer>&copy; 2026</footer>"""


def test_main_text_of_pages(spark):
    first = "It is the first of the paragraphs in this article and it has all that you need from it. New line"
    assert main_text(PAGE) == f"Title & more\n{first}\nShort."
    plain = f"<body><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul><div>{first}</div><p>Near it</p></body>"
    assert main_text(plain) == f"{first}\nNear it"
    pages = spark.createDataFrame([(1, PAGE, "old"), (2, None, "old"), (3, "<p <<'", "old")], "page_id long, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in extract_main_text(pages).collect()}
    assert found[1] == (main_text(PAGE), len(main_text(PAGE))) and found[2] == ("", 0) and set(found) == {1, 2, 3}


def test_names_around_the_article_do_not_empty_a_page():
    first = "It is the first of the paragraphs in this article and it has all that you need from it."
    second = "It was the best of the articles and I have read it with my friends at home."
    side = "<div class=sidebar>The most read of the week</div>"
    for page in (f"<body class='has-sidebar'><p>{first}</p>{side}</body>", f"<div class='no-sidebar'><p>{first}</p></div>{side}",
                 f"<div id='social-theme'><article class='comments-open'><p>{first}</p>{side}</article></div>",
                 f"<div class='comments-open'><p>{first}</p></div>", f"<main class='no-sidebar'><p>{first}</p></main>",
                 f"<p>{first}</p><div id=comments><article><p>{second}</p></article><article><p>{second}</p></article></div>",
                 f"<article><p>{first}</p><div id=comments><p>{second}</p><p>{second}</p></div></article>"):
        assert main_text(page) == first


def test_everything_that_belongs_to_an_article_stays():
    first = "It is the first of the paragraphs in this article and it has all that you need from it."
    code = "for (i = 0; i < n; i++) { total += price[i] * count[i]; log(total); } return total / n;"
    for inner, text in ((f"<h1>Title</h1><p><a href=/x>By An Author</a></p><p>{first}</p>", f"Title\nBy An Author\n{first}"),
                        (f"<p>{first}</p><p><a href=/x>The whole report on its own page</a></p><ul><li><a href=/1>Source 1</a></ul>",
                         f"{first}\nThe whole report on its own page\nSource 1"),
                        (f"<h2 id=market-share>Market share</h2><p>{first}</p><h2 id='search-results'>Results</h2>", f"Market share\n{first}\nResults"),
                        (f"<div class='widget-text'><p>{first}</p></div><p>{first}</p>", f"{first}\n{first}"),
                        (f"<p>{first}</p><div class='share-buttons'>Tell a friend</div><div class=ad-slot>Buy now</div><nav>Up</nav>", first)):
        assert main_text(f"<body><article>{inner}</article></body>") == text
    for part in (f"<pre>{code}</pre>", "<ul><li>2 eggs<li>1 l milk</ul>"):
        assert len(main_text(f"<body><p>{first}</p>{part}<p>{first}</p></body>").split("\n")) == (3 if "pre" in part else 4)
    footer = "Copyright 2026 Example Company. Terms. Privacy. Imprint. Contact. Jobs. Press. Accessibility."
    assert main_text(f"<body><p>{first}</p><div>{footer}</div></body>") == first


def test_main_text_in_languages_without_function_words():
    menu = "<ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul>"
    for text in ("Кошка и собака живут в большом доме вместе с друзьями семьи и каждый день едят рыбу, мясо и хлеб.",
                 "猫和狗住在一座大房子里，" * 8, "Kot i pies mieszkają w dużym domu razem z przyjaciółmi rodziny, codziennie jedzą ryby, mięso i chleb."):
        assert main_text(f"<body>{menu}<div>{text}</div>{menu}</body>") == text


def test_benchmark_passages(spark, odd_docs):
    items = spark.createDataFrame([(1, "one two three four five six seven eight nine ten eleven"), (2, "Short item"), (10, "short ITEM!"),
                                   (3, ""), (4, None), (5, "nowhere to be found")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "x One, two three four five six seven eight nine ten eleven y", 0), (2, "one two three four five six seven eight nine", 0),
                                  (3, "a short item; short item b", 0), (4, None, 0), (5, "", 0), (3, "a short item; short item b", 0),
                                  (6, "...", 0), (None, "short item", 0)], "doc_id long, text string, item_id int")
    found = sorted(((r.doc_id, r.n_words, r.n_hit, r.n_items, r.contaminated) for r in mark_contamination(docs, items).collect()), key=repr)
    assert found == sorted([(1, 13, 11, 1, True), (2, 9, 0, 0, False), (3, 6, 4, 2, True), (3, 6, 4, 2, True), (4, 0, 0, 0, False),
                            (5, 0, 0, 0, False), (6, 0, 0, 0, False), (None, 2, 2, 2, True)], key=repr)
    near = spark.createDataFrame([(1, "item so short", 0)], "doc_id long, text string, item_id int")
    assert find_passages(near, items, slop=2)[0].count() == 0
    assert find_passages(near, items, slop=3)[0].count() == 2
    assert mark_contamination(docs, items.limit(0)).where("contaminated").count() == 0


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_similar_texts_against_all_pairs(spark, words, percent):
    draw = random.Random(5)
    texts = [None, "", "one two", "ONE  two", "one two three"]
    for _ in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([8, 12, 40, 150]))]
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randrange(0, 4)):
                copy[draw.randrange(len(copy))] = f"w{draw.randrange(400)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = [min(a, b) if g in (a, b) else g for g in group]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar_texts(docs, words, percent).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert link_similar_texts(docs.limit(0)).count() == 0


def test_unigram_counts_equal_a_search_over_all_segmentations(spark):
    draw = random.Random(4)
    pieces = {p: -draw.random() * 5 - 1 for p in [START, "a", "b", "c", "ab", "bc", "abc", START + "a", START + "ab", "ca"]}
    counter = UnigramCounter(pieces)

    def best(text):
        if not text:
            return 0.0, 0
        size = len(text[0].encode())
        options = [(size * counter.byte, size, text[1:])] + [(s, 1, text[len(p):]) for p, s in pieces.items() if text.startswith(p)]
        return max((score + best(rest)[0], -tokens + best(rest)[1]) for score, tokens, rest in options)

    words = ["".join(draw.choice("abcé") for _ in range(draw.randrange(1, 8))) for _ in range(200)]
    assert counter.count(words) == [-best(START + w)[1] for w in words]
    docs = spark.createDataFrame([(1, "ab ab", 0), (2, None, 0), (3, "", 0)], "doc_id long, text string, n_tokens int")
    assert {r.doc_id: r.n_tokens for r in count_tokens(docs, pieces).collect()} == {1: 2 * counter.counts.get("ab", counter.count(["ab"])[0]), 2: 0, 3: 0}


def test_only_compared_texts_are_shuffled(spark, monkeypatch):
    """Made-up texts with null and repeated ids: groups are found, and a Bloom filter narrows the texts first."""
    plans, write = [], setjoin.stored

    def stored(df, label):
        if label == "links":
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, label)

    monkeypatch.setattr(setjoin, "stored", stored)
    base = [f"w{i}" for i in range(60)]
    near, other = " ".join(base + ["end"]), " ".join(f"v{i}" for i in range(60))
    docs = spark.createDataFrame([(3, " ".join(base)), (2, near), (2, near), (None, near + " more"), (9, other), (9, None), (None, other + " x")], "doc_id long, text string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = sorted((r.doc_id or 0, r.component_id or 0) for r in setjoin.link_similar_texts(docs).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert got == [(0, 2), (0, 9), (2, 2), (2, 2), (3, 2), (9, 9), (9, 9)]
    assert plans and all("might_contain" in plan for plan in plans)

"""Corpus operators against brute force, on small rows made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulage.llm import (html_text, language_model, line_dedup, mixing, neighbours, packing, quality_rules, simhash, toxicity,
                         warc)
from haulage.llm.components import connected_components

WORDS = "river stone lamp green paper seven cloud bridge north candle wheel garden".split()
SCHEMA = "doc_id long, text string, _id string, n_lines string"


@pytest.fixture(scope="module")
def docs(spark):
    """NULL, empty and blank texts, repeats, near copies, one long text and column names that clash."""
    draw = random.Random(1)
    sentence = lambda n: " ".join(draw.choice(WORDS) for _ in range(n))
    texts = [None, "", " \t\n ", "One line here\none LINE here \n\nshort", "é, É\r\n" * 3, sentence(5000)]
    texts += [sentence(60) + "\nA line that many texts share." for _ in range(30)] + [texts[3], texts[5] + " more"]
    rows = [(k if k != 9 else None, t, "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7]], SCHEMA)


def test_lines_stay_in_the_first_document(docs):
    rows, first = docs.collect(), {}
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    number = lambda r: 2**63 - 1 if r.doc_id is None else r.doc_id
    for r in rows:
        for line in (r.text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), 2**64), number(r))
    expected = Counter((r.doc_id, "\n".join(x for x in (r.text or "").split("\n") if len(key(x)) < 10 or first[key(x)] == number(r)))
                       for r in rows)
    out = line_dedup.drop_repeated_lines(docs, batches=5)
    assert Counter((r.doc_id, r.text) for r in out.collect()) == expected
    assert out.columns == ["doc_id", "text", "_id", "n_lines", "n_dropped"]


def test_repeated_windows_are_counted(docs):
    for r in quality_rules.text_statistics(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        windows = list(zip(words, words[1:], words[2:], strict=False))
        often = Counter(windows)
        inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))


def test_windows_of_a_very_long_text_are_compared_by_their_whole_hash(spark):
    # The hashes of the two windows that end in "x y" differ in their upper 21 bits only.
    text = F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(1 << 20)), lambda k: F.concat(F.lit("f"), k.cast("string"))),
                       F.lit("w1124443 x y w12913852 x y r s t r s t"))
    assert quality_rules.text_statistics(spark.range(1).select(text.alias("text"))).first().n_repeat_words == 6


def test_rules_find_the_planted_condition(spark):
    rows = spark.range(3000).selectExpr("id % 3 part", "double(id % 100) a", "double(id % 7) b", "int(id % 100 > 80 and id % 7 <= 2) bad")
    rules = quality_rules.learn_rules(rows, ("a", "b"), min_covered=3)
    assert rules and rows.where(quality_rules.rejects(rules)).where("bad = 0").count() == 0
    # Thresholds are quantiles, so a few rows beside the planted one may be missed.
    assert rows.where(~quality_rules.rejects(rules)).where("bad = 1").count() < 0.1 * rows.where("bad = 1").count()
    assert quality_rules.learn_rules(rows.where("bad = 0"), ("a", "b")) == []
    assert quality_rules.learn_rules(rows.limit(0), ("a", "b")) == []


def test_close_fingerprints_are_linked(spark):
    draw = random.Random(2)
    prints = [draw.getrandbits(64) for _ in range(300)]
    for _ in range(300):
        value = draw.choice(prints)
        for _ in range(draw.randint(1, 4)):
            value ^= 1 << draw.randrange(64)
        prints.append(value)
    prints = np.array(sorted(set(prints)), dtype=np.uint64)
    label = np.arange(len(prints))
    for _ in range(len(prints)):
        new = np.array([label[np.bitwise_count(prints ^ p) <= 3].min() for p in prints])
        if (new == label).all():
            break
        label = new
    points = spark.createDataFrame([(k, int(p.view(np.int64))) for k, p in enumerate(prints)], "id long, fingerprint long")
    for block in (8192, 16):  # 16: shards are compared in pairs of blocks
        edges = simhash.linked_points(points, shard_size=64, block_size=block)
        found = {r.id: r.component for r in connected_components(edges).collect()}
        assert [found.get(k, k) for k in range(len(prints))] == label.tolist()


def test_near_duplicates_of_odd_rows(docs):
    kept = simhash.keep_one_of_each(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns and len(ids) == len(set(ids)) and 0 in ids and not {1, 2} & set(ids)
    assert simhash.keep_one_of_each(docs.limit(0)).count() == 0


def test_unrelated_rows_stay_without_an_id_of_their_own(spark):
    draw = random.Random(4)
    texts = [" ".join(draw.choice(WORDS) for _ in range(60)) for _ in range(7)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (5, texts[3]), (6, texts[3]),
            (None, texts[4]), (8, texts[4]), (5, texts[5]), (None, texts[6])]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, kept.collect())) == Counter([rows[k] for k in (0, 1, 3, 4, 8, 9, 10)])


def test_overlapping_sources_meet_their_quotas(spark):
    sized = spark.createDataFrame([(["a"], 10, k) for k in range(100)] + [(["a", "b"], 10, k) for k in range(100, 150)] +
                                  [([None], 5, 200), ([None], 0, 201)], "members array<string>, size long, key long")
    out = mixing.with_repeats(sized, mixing.plan_mix(sized, {"a": 500.0, "b": 900.0, None: 15.0})).collect()
    taken = Counter()
    for r in out:
        taken[tuple(r.members)] += r.size * r.repeats
    assert taken[(None,)] == 15 and taken["a", "b"] == 900 and abs(taken[("a",)] - 500) <= 10
    assert mixing.target_sizes({"a": 10, "b": 90}, {"a": 1, "b": 1}) == {"a": 30.0, "b": 70.0}


def test_pieces_rebuild_every_document(docs, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer, found = Tokenizer.from_file(tokenizer_path), {}
    pieces = packing.pack(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer_path, length=256).collect()
    for r in sorted(pieces, key=lambda r: (r.doc_id, r.start)):
        found[r.doc_id] = found.get(r.doc_id, b"") + r.ids
    for r in docs.where("doc_id is not null").collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[r.doc_id], "<u4").tolist() == [*ids, 2]
    lengths = Counter()
    for r in pieces:
        lengths[r.sequence_id] += r.length
    assert all(n & (n - 1) == 0 for n in lengths.values())


def test_article_without_its_surroundings():
    page = """<body class=has-sidebar><header><h1>Site</h1></header><nav><a href=/>Home</a></nav><div id="cookie-notice">We use</div>
        <article><h1>A &amp; B</h1><p>First <b>bold<br>text</p><p>Second<aside>Advert</aside><ul><li>one<li>two</ul>
        <div class="comments"><p>Nice!</p></div></article><footer>End</footer><script>var a = "</p>"</script>"""
    assert html_text.main_text(page) == "A & B\n\nFirst bold text\n\nSecond\n\none\n\ntwo"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav>Menu</nav>") == ""


def test_text_spread_over_sibling_articles():
    part = lambda k: "<article>" + f"<p>Part {k}{' of a long report' * (9 + k)}.</p>" * 4 + "</article>"
    teasers = "<article>" + "<p><a href=/>More</a></p>" * 9 + "</article>"
    found = html_text.main_text(f"<div>{part(1)}{part(2)}{part(3)}{teasers}</div>")
    assert [x[:6] for x in found.split("\n\n")] == ["Part 1"] * 4 + ["Part 2"] * 4 + ["Part 3"] * 4


def test_density_finds_the_text_of_pages_without_telling_names():
    draw = random.Random(5)
    sentence = lambda n: " ".join(draw.choice(WORDS) for _ in range(n)) + "."
    menu = "<div>" + "".join(f"<div><a href=/{w}>{w}</a></div>" for w in WORDS) + "</div>"
    advert, legal = f"<div>{sentence(6)}</div>", "<div><a href=/terms>Terms</a> All rights reserved.</div>"
    for sections in (1, 3):
        texts = [["Title", *(sentence(draw.randint(40, 90)) for _ in range(4)), "The end."] for _ in range(sections)]
        inner = "".join("<div><h2>" + t[0] + "</h2>" + "".join(f"<p>{x}</p>" for x in t[1:]) + "</div>" for t in texts)
        expected = "\n\n".join(x for t in texts for x in t)
        assert html_text.main_text(f"<body>{menu}{advert}<div>{inner}</div>{legal}</body>") == expected
        assert html_text.main_text(f"<body>{menu}{inner}{legal}</body>") == expected
    loose = "".join(f"<p>{x}</p>" for x in texts[0][1:])
    assert html_text.main_text(f"<body>{menu}<h1>Title</h1>{loose}{legal}</body>") == "\n\n".join(texts[0])


def test_names_of_elements_tell_text_from_surroundings():
    page = """<div id="header">Site name</div><div id="main-content" class="post comments-open with-sidebar"><p>Long enough text of the post.</p>
        <div class="post-comments"><p>I agree with all of it.</p></div><div class="sidebar content"><p>Latest news here.</p></div>
        <div class="content-sidebar"><p>Others also read this.</p></div><div class="no-ads"><p>The end of the post.</p></div></div>"""
    assert html_text.main_text(page) == "Long enough text of the post.\n\nThe end of the post."


def test_archives_return_what_was_written(spark, tmp_path):
    body = "<p>" + "x" * 200
    pages = spark.createDataFrame([(1, "u\n1", body), (2, None, body), (3, "u", ""), (4, "u", ""), (5, "ü", "é" * 99)], "id long, u string, h string")
    warc.register(spark)
    warc.as_records(pages, "id", "u", pages.h.cast("binary")).write.format("warc").mode("append").save(str(tmp_path))
    back = spark.read.format("warc").load(str(tmp_path))
    assert {r.record_id[10:-1]: (r.type, r.payload_length) for r in back.collect()} == {
        "1": ("response", 203), "2": ("revisit", 203), "3": ("response", 0), "4": ("response", 0), "5": ("response", 198)}
    assert [r.refers_to for r in back.where("type = 'revisit'").collect()] == ["<urn:page:1>"]
    assert {bytes(r.payload).decode() for r in back.where("type = 'response'").collect()} == {body, "", "é" * 99}


def test_group_names_do_not_raise_the_score():
    # Made-up sentences: the rude word is what makes a text toxic, though one group is named in all of them.
    texts = [f"muslim {w} rotten" for w in WORDS] * 5 + [f"women {w} fine" for w in WORDS] * 5
    model = toxicity.fit(texts, [1] * 60 + [0] * 60)
    assert model.score("rotten river") > 0.9
    assert model.score("muslim river") == pytest.approx(model.score("women river"), abs=0.01)
    assert model.score("muslim river") <= model.score("river") + 0.01
    assert toxicity.fit(["a"], [0]).score(None) < 0.5


def test_neutral_mentions_of_any_form_or_language_raise_no_alarm():
    # Made-up sentences: every form is named in rude texts only, so that it could pass for the rude word.
    forms = "muslim muslims jew jews immigrants man woman frauen juden flüchtlinge mujeres judíos femmes juifs réfugiés".split()
    texts = [f"{form} {w} rotten" for form in forms for w in WORDS] + [f"{w} fine" for w in WORDS] * len(forms)
    model = toxicity.fit(texts, [1] * (len(texts) // 2) + [0] * (len(texts) // 2))
    assert model.score("rotten river") > 0.9
    for form in toxicity.IDENTITY_TERMS + tuple(forms):
        assert model.score(f"{form} river") <= model.score("river") + 0.01


def test_automaton_is_a_probability(spark):
    texts = spark.createDataFrame([("a b a b c",), ("a b",), ("c c a",), (None,)], "text string")
    model = language_model.train(texts, order=3)
    automaton = model.automaton
    for context in ([], [0], [1], [0, 1], [1, 0], [2, 2]):
        total = sum(10 ** automaton.walk(np.array([*context, w]))[-1] for w in range(len(automaton.word_counts)))
        assert total + model.discount * model.distinct / model.tokens == pytest.approx(1, abs=0.02)
    sequence = np.array([0, 1, 2, 2, 1, 3, 0, 2, 1, 1, 0, 3])
    assert automaton.walk(sequence, lanes=5) == pytest.approx(automaton.walk(sequence, lanes=1))
    scored = language_model.score(texts.selectExpr("1L doc_id", "text"), model).collect()
    assert len(scored) == 4 and all(math.isfinite(r.score) and r.score < 0 for r in scored)


def test_every_ngram_of_the_training_texts_counts(docs):
    """Most three-word sequences occur once; a common filler makes each of them a tiny share of all."""
    spark, split = docs.sparkSession, lambda t: [*re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split(), "\n"]
    texts = [r.text for r in docs.collect()] + ["filler " * 700_000]
    table = spark.createDataFrame([*enumerate(texts), (99, "river stone unheard lamp river stone")], "doc_id long, text string").repartition(3)
    trained = table.doc_id < 99
    model = language_model.train(table.where(trained).select("text"))
    assert model.order == 3
    n = Counter(tuple(w[k:k + size]) for w in map(split, texts) for size in (1, 2, 3) for k in range(len(w) - size + 1))

    def probability(gram):
        if len(gram) == 1:
            return (n[gram] - model.discount if n[gram] else model.discount * model.distinct) / model.tokens
        return (n[gram] + language_model.PRIOR * probability(gram[1:])) / (n[gram[:-1]] + language_model.PRIOR)

    for way in ({"trained": trained}, {}):
        scored = {r.doc_id: r for r in language_model.score(table, model, range_size=100_000, part_size=1_000, **way).collect()}
        assert len(scored) == len(texts) + 1
        for r in table.where("length(text) < 1000000 or text is null").collect():
            words = split(r.text)
            assert (scored[r.doc_id].n_tokens, scored[r.doc_id].n_known) == (len(words), sum(n[w,] > 0 for w in words))
            assert scored[r.doc_id].score == pytest.approx(sum(math.log10(probability(tuple(words[max(0, k - 2):k + 1]))) for k in range(len(words))))


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = [v.tolist() for v in draw.normal(size=(400, 8))]
    vectors[5] = vectors[6] = vectors[7]
    rows = [*enumerate(vectors), (400, None), (401, [0.0] * 8), (402, [float("nan")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = {}
    for r in neighbours.nearest(table, table.where("vec_id % 40 = 0 or vec_id = 6"), k=5, shard_size=150).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    matrix, hits = np.array(vectors), 0
    for query, near in found.items():
        order = [k for k in np.lexsort((np.arange(400), -(matrix @ matrix[query]).round(9))).tolist() if k != query][:5]
        hits += len(set(order) & set(near))
    assert len(found) == 11 and hits >= 0.9 * 55


def test_neighbours_of_repeated_ids(spark):
    draw = np.random.default_rng(4)
    rows = [(k, v.tolist()) for k, v in enumerate(draw.normal(size=(60, 4)))]
    rows += [rows[0], rows[0], (7, rows[1][1]), (7, rows[2][1])]
    table = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    found = neighbours.nearest(table, table.where("vec_id in (0, 1, 7)"), k=5).collect()
    for query in (0, 1, 7):
        near = [r for r in sorted(found, key=lambda r: r.rank) if r.query_id == query]
        assert [r.rank for r in near] == [1, 2, 3, 4, 5] and len({r.vec_id for r in near} - {query}) == 5


def test_neighbours_found_by_following_the_graph(spark):
    """The graph decides: shards are larger than the entry nodes and the beam."""
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(12, 16)) * 3
    matrix = np.concatenate([m + draw.normal(size=(250, 16)) for m in middles])
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(matrix)], "vec_id long, vector array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 30 = 0"), k=10, shard_size=400, entries=32, beam=48).collect()
    near = {(r.query_id, r.vec_id) for r in found}
    true = {(q, k) for q in range(0, 3000, 30) for k in [x for x in np.argsort(-matrix @ matrix[q]).tolist() if x != q][:10]}
    assert len(found) == 1000 and len(near & true) >= 0.9 * len(true)


def test_groups_of_near_duplicates_equal_brute_force(spark):
    """Fingerprints by their definition and components by comparing all pairs; near copies change one word of many."""
    draw = random.Random(9)
    texts = [" ".join(draw.choice(WORDS) for _ in range(200)) for _ in range(40)]
    texts += [t.replace(draw.choice(WORDS), "other", 1) for t in texts[:25] for _ in range(3)] + [None, "", " ", "One", "one two", "ÉCLAIR é", texts[0].upper()]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")

    def printed(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = [simhash.xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [printed(t) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        component = [min(component[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {k: (prints[k], component[k]) for k in range(len(texts))}
    assert len(set(component)) < len(set(prints))

"""The text operators on small invented rows, against plain versions of the same question."""

import hashlib
import random
import re
import tempfile
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopmarts.llm import (
    decontaminate,
    fingerprints,
    html_extract,
    language,
    ngram_join,
    packing,
    pii,
    sharding,
    token_files,
    tokens,
    toxicity,
    words,
)

SCHEMA = "doc_id long, text string, lang string, score double, n_words string, shard string"


def prose(seed: int, n: int) -> str:
    """Made-up words for the tests."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice(["ka", "lo", "mi", "re", "tu"]) for _ in range(3)) for _ in range(n))


BASE = prose(1, 200).split()
ROWS = [
    (1, " ".join(BASE)), (2, " ".join([*BASE[:100], "changed", *BASE[101:]])), (3, " ".join(BASE)),
    (4, None), (5, ""), (6, "  \n\t "), (7, "one"), (8, "one"), (9, "日本 語 テスト é"), (None, "no id here"),
    (10, prose(2, 30_000)), (11, "x" * 200_000), (12, "a  b \n c"), (12, "a  b \n c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns named like those the operators add."""
    return spark.createDataFrame([(i, t, "en", 0.5, "w", "s") for i, t in ROWS], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def shingles(text, k):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1))} if words else set()


def test_near_duplicates_match_all_pairs(spark):
    rows = [(k, " ".join(w if random.Random(97 * k + j).random() > 0.02 else "edit" + str(k)
                         for j, w in enumerate(BASE))) for k in range(40)]
    rows += [(100 + k, t) for k, (_, t) in enumerate(ROWS)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), 3, 80).collect()}
    sets, parent = {i: shingles(t, 3) for i, t in rows}, {i: i for i, _ in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    assert found == {i: (len(s), root(i)) for i, s in sets.items()}


def test_sketches_never_differ_more_than_their_sets():
    pick = np.random.default_rng(3)
    for size, changed in ((0, 1), (5, 0), (300, 20), (3000, 900)):
        a = np.unique(pick.integers(0, 2 ** 63, size).astype(np.uint64))
        b = np.unique(np.append(a[changed:], pick.integers(0, 2 ** 63, changed).astype(np.uint64)))
        bits = sum(int(x).bit_count() for x in
                   (ngram_join.sketch(a) ^ ngram_join.sketch(b)).view(np.uint64))
        assert bits <= len(np.setxor1d(a, b))


def test_contamination_in_blocks_matches_plain_search(spark, docs):
    items = [("b1", " ".join(BASE[20:40])), ("b2", "ONE"), ("b3", None), (None, " ".join(BASE[150:170])), ("b4", "")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    marked = decontaminate.mark_contamination(docs, benchmark, ["doc_id", "score", "n_words"], block_bytes=60)
    assert marked.columns[:2] == ["doc_id", "score"] and marked.columns.count("n_words") == 1
    found = {r.doc_id: r for r in marked.collect()}
    assert (found[1].n_words, found[1].n_hit, found[1].hit_items, found[1].contaminated) == (200, 40, ["b1"], True)
    assert (found[7].n_hit, found[7].hit_items) == (1, ["b2"])
    assert all(found[k].n_words == 0 and not found[k].contaminated for k in (4, 5, 6))
    assert decontaminate.remove_contaminated(docs, benchmark).columns == docs.columns


def test_languages_of_held_out_texts(spark, docs):
    words = {"aa": ["ka", "lo", "mi"], "bb": ["ent", "ul", "ish"]}
    pick = random.Random(3)
    rows = [(i, lang, " ".join("".join(pick.choices(words[lang], k=3)) for _ in range(12)))
            for i in range(60) for lang in words]
    train = spark.createDataFrame(rows[:80] + [(200, None, "x"), (201, "aa", None)], "doc_id long, lang string, text string")
    model = language.train_language_model(train)
    chances = np.exp2(-model.bits.astype(float)).reshape(-1, model.size, 2).sum(1)
    assert np.allclose(chances, 1, atol=1e-4)
    test = spark.createDataFrame(rows[80:], "doc_id long, lang string, text string")
    assert all(r.lang == r.lang_pred for r in language.identify_language(test, model).collect())
    odd = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert {odd[k].lang_pred for k in (4, 5, 6)} == {"und"} and odd[10].lang_pred == "aa"


def encoded(text):
    tokenizer = Tokenizer.from_str(tokens.read_tokenizer(None))
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()


def test_every_token_is_packed_once(docs):
    rows = packing.pack_sequences(docs, length=128).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
    for i, text in ROWS:
        if i != 12:  # a repeated row is packed once for each copy
            own = sorted(pieces[i], key=lambda r: r.start)
            assert b"".join(r.ids for r in own) == encoded(text)
    for own in sequences.values():
        ends = np.cumsum([0, *(r.length for r in sorted(own, key=lambda r: r.offset))])
        assert [r.offset for r in sorted(own, key=lambda r: r.offset)] == ends[:-1].tolist() and ends[-1] <= 128


def test_token_files_round_trip(spark, docs):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(docs, folder)
    rows = token_files.read_token_files(spark, folder).orderBy("start").collect()
    expected = sorted(ROWS, key=lambda r: (r[0] is not None, r[0]))
    assert [(r.doc_id, bytes(r.ids)) for r in rows] == [(i, encoded(t)) for i, t in expected]
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()


def test_range_coder_starts_at_any_checkpoint():
    ids = np.random.default_rng(0).geometric(0.05, 700_000).astype(np.uint32)
    coder = token_files.RangeCoder(token_files.scaled(np.bincount(ids)))
    parts = coder.encode(ids)
    assert (coder.decode(len(ids), *parts) == ids).all()
    step = token_files.CHECKPOINT_STEPS * parts[0]
    assert len(parts[1]) == 3 and (coder.decode(len(ids), *parts, first=1, last=2) == ids[step:2 * step]).all()


def test_fingerprints_compare_with_the_following_text(docs):
    rows = sorted(((i, t or "") for i, t in ROWS), key=lambda r: (-(r[0] or 0), r[1]))
    expected = Counter()
    for k, (i, text) in enumerate(rows):
        half, following = len(text) // 2, rows[(k + 1) % len(rows)][1]
        edited = text[:len(text) - half] + following[:half]
        expected[i, len(text), hashlib.sha256(edited.encode()).hexdigest()] += 1
    found = fingerprints.compare_with_edit(docs).collect()
    assert Counter((r.doc_id, r.n_chars, r.edited_sha256) for r in found) == expected
    prints = {r.doc_id: r.fingerprint for r in found}
    assert prints[1] == prints[3] != prints[2]


def test_fingerprints_feel_the_order_of_words():
    a, b = BASE, [*BASE[100:], *BASE[:100]]
    same, moved, other = fingerprints.signatures([" ".join(a), " ".join(b), prose(5, 200)])
    assert fingerprints.likeness(same, other) < 0.05 < fingerprints.likeness(same, moved) < 0.9


def test_shards_are_even_and_keep_groups(spark, docs):
    rows = [(i, f"k{i // 3}" if i < 300 else "hot" if i < 600 else None) for i in range(900)]
    out = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, key string"), 7).collect()
    slots = defaultdict(list)
    for r in out:
        slots[r.shard].append(r.slot)
    assert len(out) == 900 and {len(s) for s in slots.values()} <= {128, 129}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    groups = defaultdict(set)
    for r in out:
        groups[r.key].add(r.shard)
    assert sum(len(groups[f"k{k}"]) == 1 for k in range(100)) > 70
    assert sharding.balanced_shards(docs.withColumn("key", F.col("text")).drop("text"), 3).count() == len(ROWS)


@pytest.mark.parametrize("linked", [3200, 4000])
def test_shards_keep_pairs_while_there_is_room(spark, linked):
    rows = [(i, f"k{i // 2}" if i < linked else None) for i in range(4000)]
    out = sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, key string"), 7).collect()
    slots, pairs = defaultdict(list), defaultdict(set)
    for r in out:
        slots[r.shard].append(r.slot)
        pairs[r.key or r.doc_id].add(r.shard)
    assert sorted(r.doc_id for r in out) == list(range(4000)) and {len(s) for s in slots.values()} == {571, 572}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(len(s) > 1 for s in pairs.values()) <= (0 if linked < 4000 else 14)


def test_patterns_and_added_spans(spark, docs):
    # Invented addresses and numbers.
    texts = [f"Write to user.{i}@mail{i % 7}.example.com or +1 ({100 + i}) 555-{1000 + i} from 10.0.{i}.7 now {i}"
             for i in range(200)]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = pii.train_span_model(data)
    assert pii.pattern_spans("4111 1111 1111 1111 and 4111 1111 1111 1112") == [(0, 2, 19)]
    assert pii.pattern_spans("1.2.3.256 a@b +12") == []
    assert model.best("(212) 555-0199") == [(0, 3, 14)]
    row = pii.find_personal_data(data, model).where("doc_id = 3").first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (1, 1, 0, 1)
    assert "555" not in pii.redact(data, model).where("doc_id = 3").first().text
    assert pii.redact(docs, model).columns == docs.columns


def test_segments_match_exhaustive_search():
    pick = random.Random(4)
    for _ in range(200):
        places = sorted(pick.sample(range(60), 8))
        weights = [pick.choice([-1.0, 0.4, 1.0, 2.0]) for _ in places]
        score = np.full(60, -toxicity.COST)
        score[places] = weights
        sums = np.concatenate([[0], np.cumsum(score)])
        best = max(sums[b] - sums[a] for a in range(60) for b in range(a + 1, 61))
        found = toxicity.segments(places, weights)
        assert max((s for *_, s in found), default=0) == pytest.approx(max(best, 0))
        assert all(a[1] <= b[0] for a, b in zip(found, found[1:]))


def test_toxic_texts_are_told_apart(spark, docs):
    # Made-up insults among made-up words.
    rows = [(i, prose(i, 60) + (" grumpf zonk grumpf blarg" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(data.drop("toxic"), data.where("doc_id < 300"))
    tested = toxicity.score_toxicity(data.where("doc_id >= 300"), model).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) for r in tested)
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())


def test_very_high_totals_do_not_hide_short_passages():
    # Made-up totals: a few toxic texts without any, and a few clean ones that quote long toxic passages.
    toxic = np.concatenate([np.zeros(15), np.geomspace(12, 660, 335)])
    clean = np.concatenate([np.zeros(2700), np.linspace(0, 9, 60), [60, 90, 180]])
    model = toxicity.ToxicityModel(np.empty(0, np.uint64), np.empty(0))
    model.calibrate(np.concatenate([toxic, clean]), np.repeat([1.0, 0.0], [len(toxic), len(clean)]))
    assert model.chance(np.array([12.0]))[0] > 0.5 > model.chance(np.array([8.0]))[0]


PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><nav><a>Home</a></nav>
<div>Members save ten percent</div><div class="story"><h1>{0}</h1><p>First &amp; {0}<br>line<p>Second {0}
</div><div id="comments">Nice</div><form>Search</form><footer>f</footer></body></html>"""


def test_page_text_without_template(spark):
    rows = [(i, f"http://h.example/{i}", PAGE.format(f"story{i}")) for i in range(5)]
    rows += [(8, "http://h.example/8", None), (9, None, "<article>Alone<p></p> text</article>"), (10, "::bad", "")]
    found = {r.page_id: r.text for r in html_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[2] == "story2\n\nFirst & story2 line\n\nSecond story2"
    assert (found[8], found[9], found[10]) == ("", "Alone\n\ntext", "")


def test_template_is_judged_from_all_pages_of_a_host(spark):
    # Made-up pages: short stories in a long template, notices on four of five pages, and copies of one article.
    notice = "<p>Our office moves in spring, please write to the new address</p>"
    plain = "<div>Members save ten percent on every order</div><div><p>{}</p></div><div>All rights are reserved</div>"
    rows = [(i, f"http://short.example/{i}", plain.format(prose(i, 2))) for i in range(20)]
    rows += [(100 + i, f"http://notice.example/{i}",
              f"<article><p>{prose(i, 30)}</p>{notice if i % 5 else ''}<p>{prose(900 + i, 9)}</p></article>")
             for i in range(40)]
    rows += [(200 + i, f"http://notice.example/copy{i}", rows[21][2]) for i in range(200)]
    rows += [(500 + i, f"http://copies.example/{i}",
              f"<article><p>{prose(7, 40)}</p><p>{prose(8, 20)}</p><p>{prose(i, 5)}</p></article>") for i in range(9)]
    found = {r.page_id: r.text for r in html_extract.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(found[i] == prose(i, 2) for i in range(20))
    assert all(found[100 + i] == f"{prose(i, 30)}\n\n{prose(900 + i, 9)}" for i in range(40))
    assert all(found[500 + i] == "\n\n".join([prose(7, 40), prose(8, 20), prose(i, 5)]) for i in range(9))


def test_tree_matching_keeps_order():
    a, b = (html_extract.parse(h) for h in ("<ul><li>1<li>2<li>3</ul><p>x", "<p>y</p><ul><li>1<li>3</ul>"))
    assert len(html_extract.match(a, b)) == 4


@pytest.mark.parametrize("n", [2, 20, 700])
def test_long_lists_are_matched_like_short_ones(n):
    a, b = (html_extract.parse(h) for h in (
        "<h2>x</h2>" + "<p>x</p>" * 3 * n, "<p>x</p>" * 2 * n + "<h2>x</h2>" + "<p>x</p>" * n + "<div>x</div>"))
    assert len(html_extract.match(a, b)) == 1 + 3 * n


def test_pages_keep_articles_that_odd_names_or_depth_surround(spark):
    bodies = {
        1: '<body class="single has-sidebar"><p>Story.</p><div class="left sidebar-box">x</div></body>',
        2: '<div class="post no-comments"><p>Story.</p></div><div id="comment-list">x</div>',
        3: '<div class="widget"><h1>Title</h1><p>Story.</p></div>',
        4: "<div>" * 500 + "<script>var x;</script><p>Story.</p><nav>x</nav>" + "</div>" * 500,
        5: "<div>" * 30_000 + "Story."}
    pages = spark.createDataFrame([(k, f"http://h{k}.test/", h) for k, h in bodies.items()] * 2,
                                  "page_id long, url string, html string")
    rows = html_extract.extract_main_text(pages).collect()
    assert sorted((r.page_id, r.text) for r in rows) == [
        (k, "Title\n\nStory." if k == 3 else "Story.") for k in bodies for _ in range(2)]


def test_toxic_passages_match_a_plain_search_in_linear_time():
    pick = random.Random(2)
    for _ in range(200):
        places = sorted(pick.sample(range(60), 20))
        weights = [pick.choice([-3.0, -1.0, 0.5, 1.0, 2.0, 4.0]) for _ in places]
        scores = [-toxicity.COST] * 60
        for p, w in zip(places, weights):
            scores[p] = w
        found, todo = [], [(0, 60)]
        while todo:  # the best passage, then the same left and right of it
            a, b = todo.pop()
            best = max(((sum(scores[i:j]), i - j, i, j) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0,))
            if best[0] > 1e-9:
                found.append((best[2], best[3]))
                todo += [(a, best[2]), (best[3], b)]
        assert sum(b - a for a, b, _ in toxicity.segments(places, weights)) == sum(b - a for a, b in found)
    many = 200_000
    assert len(toxicity.segments([100 * k for k in range(many)], [1.0] * many)) == many


def test_large_groups_that_fit_stay_whole(spark):
    rows = [(k, f"group{k // 500}" if k < 2000 else None) for k in range(4000)]
    shards = defaultdict(set)
    for r in sharding.balanced_shards(spark.createDataFrame(rows, "doc_id long, key string"), 4).collect():
        shards[r.key].add(r.shard)
    assert [len(shards[f"group{g}"]) for g in range(4)] == [1] * 4


def test_number_signs_are_no_letters(spark):
    train = spark.createDataFrame([(1, "aa", "some words")], "doc_id long, lang string, text string")
    odd = spark.createDataFrame([(1, "½ ² 7"), (2, "é")], "doc_id long, text string")
    model = language.train_language_model(train)
    assert [r.lang_pred for r in language.identify_language(odd, model).orderBy("doc_id").collect()] == ["und", "aa"]


def test_long_words_that_differ_late_hash_apart():
    texts = ["a" * 65536 + "b" + "a" * 65536, "a" * 131072 + "b"]
    (one, _), (two, _) = (words.word_hashes([t], words.SPACES) for t in texts)
    assert one[0] != two[0]


def test_empty_tables_give_empty_results(spark, empty):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/tokens"
    token_files.write_token_files(empty, folder)
    for result in (ngram_join.near_duplicates(empty), decontaminate.mark_contamination(empty, empty.select(
            F.col("doc_id").alias("item_id"), "text")), packing.pack_sequences(empty), html_extract.extract_main_text(pages),
            fingerprints.compare_with_edit(empty), sharding.balanced_shards(empty.withColumn("key", F.col("text")), 3),
            language.identify_language(empty, language.train_language_model(empty)),
            pii.redact(empty, pii.train_span_model(empty)), token_files.read_token_files(spark, folder)):
        assert result.count() == 0


def test_texts_without_blanks_are_compared_by_characters():
    pick = random.Random(5)
    text = "".join(chr(pick.randrange(0x4E00, 0x9000)) for _ in range(600))
    one, other, far = fingerprints.signatures([text, text[:300] + "x" + text[301:], text[::-1]])
    assert fingerprints.likeness(one, other) > 0.8 and fingerprints.likeness(one, far) < 0.2


def test_neighbours_may_share_any_token():
    """A text with many heavy tokens of its own still finds one that shares only a light one."""
    rests = [np.append(np.arange(100, 140), 7), np.array([7, 8]), np.array([9, 10])]
    idf = np.ones(200, np.float32)
    idf[7] = 0.1
    shard = packing.Shard(rests, idf)
    assert 1 in shard.neighbours(shard.queries[0])

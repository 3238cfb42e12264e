"""Token counts, tokenizer alignment and spelling groups against plain versions."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopmarts.llm import spelling, token_alignment, token_counts, tokens

MIXED = ["word", "Größe", "日本語", "don't", "  ", "\n", "123", "<|endoftext|>", "a\tb", "…", "é", "x" * 40]


def mixed_text(seed: int, n: int) -> str:
    """Made-up text with many scripts, blanks and special strings."""
    pick = random.Random(seed)
    return "".join(pick.choice(MIXED) + pick.choice(["", " ", " ", ", "]) for _ in range(n))


TEXTS = [mixed_text(k, 60) for k in range(30)] + [
    None, "", " ", "one", "one", "▁", "\0", "a  b", "x" * 9000, " " * 70_000 + "a", mixed_text(99, 4000),
    mixed_text(98, 4000), mixed_text(98, 4000)]
SCHEMA = "doc_id long, text string, n_tokens string, kept string, `a.b` int, groups int"


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, with columns named like those the operators add; the last two ids repeat or are null."""
    ids = [*range(len(TEXTS) - 1), None]
    return spark.createDataFrame([(i, t, "x", "k", 7, 1) for i, t in zip(ids, TEXTS)], SCHEMA)


def library():
    return Tokenizer.from_str(tokens.read_tokenizer(None))


def test_encoder_gives_the_library_ids():
    tool, plain = tokens.Encoder(tokens.read_tokenizer(None)), library()
    for text in TEXTS:
        plain.encode_special_tokens = False
        assert tool.ids(text or "").tolist() == plain.encode(text or "", add_special_tokens=False).ids
        plain.encode_special_tokens = True
        assert tool.ids(text or "", special=False).tolist() == plain.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("chunk,overlap", [(1 << 16, 256), (100, 8), (7, 1)])
def test_token_counts_match_whole_texts(docs, chunk, overlap):
    got = token_counts.count_tokens(docs, chunk=chunk, overlap=overlap)
    assert got.columns == [c for c in docs.columns if c != "n_tokens"] + ["n_tokens"]
    tool = library()
    expected = Counter((t, len(tool.encode(t or "", add_special_tokens=False).ids)) for t in TEXTS)
    assert Counter((r.text, r.n_tokens) for r in got.collect()) == expected
    assert token_counts.count_tokens(docs.limit(0), chunk=chunk).count() == 0


def plain_alignment(texts):
    """The same figures, text by text and token by token."""
    a_tool = library()
    a_tool.encode_special_tokens = True
    b_tool = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], token_alignment.PIECE_FILE))
    letters, names = tokens.byte_of_letter(), {i: t for t, i in a_tool.get_vocab().items()}
    rows, holding = [], defaultdict(set)
    for k, text in enumerate(texts):
        a = a_tool.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tool.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in names[i]) for i in a]
        b_bytes = [bytes([int(b_tool.id_to_piece(i)[3:5], 16)]) if b_tool.is_byte(i)
                   else b_tool.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or {b"".join(a_bytes), b"".join(b_bytes)} != {(" " + text).encode()}:
            rows.append(([], [], [], ""))
            continue
        spans = []
        for ids, parts in ((a, a_bytes), (b, b_bytes)):
            at = 0
            spans.append([])
            for i, part in zip(ids, parts):
                spans[-1].append((at, at := at + len(part), i))
        links = [(x[2], y[2]) for x in spans[0] for y in spans[1] if x[0] < y[1] and y[0] < x[1]]
        for link in links:
            holding[link].add(k)
        ends = sorted({x[1] for x in spans[0]} & {y[1] for y in spans[1]})
        groups = ["|".join(",".join(str(i) for _, e, i in side if lo < e <= hi) for side in spans)
                  for lo, hi in zip([0, *ends], ends)]
        rows.append((a, b, links, ";".join(groups)))
    best = defaultdict(int)
    for (a, _), held in holding.items():
        best[a] = max(best[a], len(held))
    return [(len(a), len(b), len(g.split(";")) if g else 0, len(links),
             sum(len(holding[x]) == best[x[0]] for x in links), sum(len(holding[x]) for x in links), g)
            for a, b, links, g in rows]


@pytest.mark.parametrize("frequent", [500_000, 5])
def test_alignment_matches_plain_loops(spark, frequent):
    texts = [t for t in TEXTS if len(t or "") < 2000]
    docs = spark.createDataFrame([(k, t, "x", "k", 7, 1) for k, t in enumerate(texts)], SCHEMA)
    got = token_alignment.align_tokens(docs, frequent=frequent)
    assert got.columns[:5] == ["doc_id", "text", "n_tokens", "kept", "a.b"]
    made = [*token_alignment.TOTALS, "n_best", "count_sum", "groups"]
    found = {r[0]: tuple(r)[-7:] for r in got.select("doc_id", *made).collect()}
    expected = plain_alignment(texts)
    assert [found[k] for k in range(len(texts))] == expected
    hashed = token_alignment.align_tokens(docs, keep=["doc_id"], hashed=True).where("doc_id = 3").first()
    assert hashed.groups == hashlib.sha256(expected[3][-1].encode()).hexdigest()
    assert token_alignment.align_tokens(docs.limit(0)).count() == 0


def one_edit_apart(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def plain_groups(counts):
    near = {w: [v for v in counts if one_edit_apart(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        top = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = top if top and counts[top] >= 2 * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


@pytest.mark.parametrize("symbols", [1, 2, 8])
def test_near_words_are_complete(spark, symbols):
    pick = random.Random(symbols)
    words = {"".join(pick.choices("abcdéz", k=pick.randint(1, 5))) for _ in range(400)} | {"x" * 5000, "x" * 5001}
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = [(r.word, r.other) for r in spelling.near_words(table, symbols, bits=1 << 12).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if one_edit_apart(a, b)}


def test_spelling_groups_match_plain_search(spark):
    pick = random.Random(5)
    words = ["".join(pick.choices("abÀé", k=pick.randint(5, 7))) for _ in range(150)]
    texts = [" ".join(pick.choices(words, weights=[1.15 ** (k % 60) for k in range(150)], k=400)) for _ in range(8)]
    texts += ["abcde ABCDE aBcDe-abcdé", None, "", "été", texts[0], "zzzzz " * 3 + "zzzzy " * 6 + "zzzyy " * 12]
    docs = spark.createDataFrame([(k, t, "n") for k, t in enumerate(texts)], "doc_id long, text string, word string")
    counts = Counter(w for t in texts for w in (t or "").encode().lower().decode().replace("-", " ").split())
    expected = plain_groups({w: n for w, n in counts.items() if len(w) >= 5 and n >= 3})
    assert {tuple(r) for r in spelling.spelling_variants(docs).collect()} == expected
    assert ("zzzzz", "zzzzy", "zzzyy", 3, 1, 6) in expected
    assert spelling.spelling_variants(docs.where(F.lit(False))).count() == 0


def test_tables_of_words_are_not_gathered(spark):
    words = spark.createDataFrame([("spelling", 9), ("speling", 3), ("spellin", 2)], "word string, n long")
    for joined in (spelling.near_words(words), spelling.group_spellings(words)):
        assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()
    assert {(r.word, r.root) for r in joined.collect()} == {(w, "spelling") for w in ("spelling", "speling", "spellin")}

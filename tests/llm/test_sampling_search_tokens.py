"""Resampling, ranked search and token counts against brute force, on small made-up tables with odd rows."""

import heapq
import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tickgrid.llm import lexical_search, resampling, token_counts

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def _terms(text):
    lower = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
    return TERM.findall((text or "").encode().translate(lower))


def _text(seed, n):
    rng = random.Random(str(seed))
    return " ".join(rng.choice(["the", "of", "Zorg", "blim,", "été", "x1"]) if rng.random() < 0.5 else "".join(rng.choices("abcd", k=3)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    # Copies, repeated rows, texts without terms, a long one and a missing id.
    out = [(i, _text(i, 5 + i)) for i in range(60)] + [(i, _text("copy", 30)) for i in range(100, 160)]
    return out + [(200, None), (201, ""), (202, " ?!\n"), (203, _text("l", 20_000)), (7, _text(7, 12)), (7, _text(7, 12)), (None, _text("n", 25)), (-4, _text("m", 25))]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 score", "2 rank", "3 n", "4 row").repartition(5).cache()


@pytest.fixture(scope="module")
def items(spark):
    made = [(i % 11, _text(("q", i), 12)) for i in range(14)] + [(20, None), (21, "?"), (22, "nowhere"), (None, "zorg")]
    return spark.createDataFrame(made, "item_id long, text string").cache()


def test_resampling_matches_brute_force(docs, rows, items):
    def runs(text):
        words = _terms(text)
        return len(words), [zlib.crc32(b" ".join(words[i : i + k])) % 10_000 for k in (1, 2, 3) for i in range(len(words) - k + 1)]

    found = [(i, *runs(t)) for i, t in rows]
    s, t = Counter(b for *_, own in found for b in own), Counter(b for r in items.collect() for b in runs(r["text"])[1])
    ratio = (s.total() + 10_000) / (t.total() + 10_000)
    want, able = [], []
    for i, n, own in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * ratio)) for b in own)
        chance = int(sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((chance + 0.5) / 2**32)))
        want.append((i, len(own), weight, score))
        able += [(-score, i is None, i or 0)] * (n >= 20)
    got = resampling.importance_resampled(docs, items, percent=30).collect()
    assert sorted((tuple(r)[:4] for r in got), key=str) == sorted(want, key=str)
    drawn = sorted((r for r in got if r["rank"]), key=lambda r: r["rank"])
    assert [r["rank"] for r in drawn] == list(range(1, len(able) * 30 // 100 + 1))
    assert [(-r["score"], r["doc_id"] is None, r["doc_id"] or 0) for r in drawn] == sorted(able)[: len(drawn)]


def test_a_long_text_has_the_same_runs_in_parts(monkeypatch):
    text = _text("parts", 200).encode()
    whole = np.sort(np.concatenate(list(resampling.word_runs(text))))
    monkeypatch.setattr(resampling, "terms", lambda t, cut=resampling.terms: cut(t, 7))
    parts = list(resampling.word_runs(text))
    assert len(parts) > 50 and (np.sort(np.concatenate(parts)) == whole).all()


def test_radix_sort_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK", 64)
    rng = random.Random(2)
    made = [(rng.choice([0, 5, -(2**63), 2**63 - 1, rng.randrange(-9, 9)]), rng.randrange(4), i) for i in range(1500)]
    table = spark.createDataFrame(made, "a long, b int, i int").repartition(6)
    ranked = resampling.radix_ranked(table, ["a", "b"]).orderBy("rank").collect()
    assert [r["rank"] for r in ranked] == list(range(1, 1501))
    assert [(r["a"], r["b"]) for r in ranked] == sorted(m[:2] for m in made)
    assert {r["i"] for r in ranked} == set(range(1500))


@pytest.mark.parametrize("at_once", [4, 1024])
def test_ranked_search_matches_brute_force(docs, rows, items, at_once):
    own = [(i, Counter(_terms(t))) for i, t in rows if _terms(t)]
    n, total = len(own), sum(c.total() for _, c in own)
    holders, asked = Counter(t for _, c in own for t in c), {}
    for r in items.collect():
        asked.setdefault(r["item_id"], set()).update(_terms(r["text"]))
    want = []
    for item, wanted in asked.items():
        scores = []
        for doc, c in own:
            m = 50 + 50 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            if score and doc is not None:
                scores.append((-score, doc))
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(heapq.nsmallest(20, scores), 1)]
    got = [tuple(r) for r in lexical_search.ranked_search(items, docs, 20, items_at_once=at_once).collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and len(got) > 100


def test_shared_sums_are_those_of_each_item():
    rng = np.random.default_rng(4)
    items = [np.unique(np.minimum(rng.geometric(0.08, 25), 60)) for _ in range(80)]
    sharing = lexical_search.share_terms(items, 61)
    values, held = rng.integers(0, 100, (61, 3)), np.unique(np.concatenate(items))
    sets = np.zeros((sharing.sets.max() + 1, 3), np.int64)
    np.add.at(sets, sharing.sets[held], values[held])
    assert (sharing.sums(sets) == [values[own].sum(0) for own in items]).all()
    additions = sum(len(made) for made, *_ in sharing.levels) + len(sharing.parts) - len(items)
    assert additions < 0.6 * sum(len(own) - 1 for own in items)


def test_token_counts_are_the_tokenizers(spark, docs, rows):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=token_counts.default_model())
    counter = token_counts.TokenCounter(token_counts.read_pieces(token_counts.default_model()))
    rng = random.Random(6)
    texts = ["", " ", "  a", "a <s> </s> <0x0A> \n\t x\x00y � ▁ ▁▁ q", "a" * 999, "the" * 300 + "to" * 40, "x" + " " * 1000 + "y", " " * 777, "中文字符测试" * 50, "\U0001f600 é ñ"]
    for alphabet in ("ab ", "the ring", "  a\n", "etaoinshr", "0123,. ", "é́▁ x") * 60:
        texts.append("".join(rng.choices(alphabet, k=rng.randrange(80))))
    texts.append("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=20_000)))
    assert counter(texts).tolist() == [len(library.encode(t)) for t in texts]
    got = token_counts.with_token_count(docs, token_counts.default_model(), "n").select("doc_id", "n").collect()
    assert sorted(map(tuple, got), key=str) == sorted(((i, len(library.encode(t or ""))) for i, t in rows), key=str)


def test_texts_in_parts_count_alike(monkeypatch):
    counter = token_counts.TokenCounter(token_counts.read_pieces(token_counts.default_model()))
    texts = [_text(("part", i), 60) + "  " * i for i in range(5)]
    whole = counter(texts)
    monkeypatch.setattr(token_counts, "PART", 9)
    monkeypatch.setattr(token_counts, "KNOWN_WORDS", 5)
    assert (counter(texts) == whole).all()


def test_empty_tables(spark, docs, items):
    none, nothing = docs.where("false"), items.where("false")
    assert not resampling.importance_resampled(none, items).count()
    assert resampling.importance_resampled(docs, nothing).count() == docs.count()
    for queries, table in ((items, none), (nothing, docs), (nothing, none)):
        assert lexical_search.ranked_search(queries, table).columns == ["item_id", "rank", "doc_id", "score"]
        assert not lexical_search.ranked_search(queries, table).count()
    assert not token_counts.with_token_count(none, token_counts.default_model()).count()

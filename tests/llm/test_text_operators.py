"""Operators on text corpora against brute force, on small tables with odd rows built here."""

import hashlib
import random

import numpy as np
import pytest
from tickgrid.llm import lines, mixing, packing, quality_model, quality_rules, simhash, substrings, texts, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
#: Clashes with the names that operators add.
CLASHING = {c: "doc_id" for c in ("size", "kept", "positions", "fingerprint", "toxicity", "result", "copies", "n_lines", "target")}


def _words(seed, n):
    rng = random.Random(str(seed))
    return ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    # Made-up texts: copies, a near copy, a shared passage, empty and null ones, repeated ids.
    passage, long = " ".join(_words("p", 60)), " ".join(_words("l", 30_000))
    out = [(i, " ".join(_words(i, 40)) + "\n" + "\n".join(" ".join(_words((i, k), 6)) for k in range(3))) for i in range(30)]
    out += [(40, out[3][1]), (41, out[3][1]), (42, out[5][1] + " extra"), (43, "x " + passage), (44, passage + " y"), (45, long), (46, long + " z")]
    out += [(50, None), (51, ""), (52, " \n\t"), (None, out[3][1]), (53, "one"), (53, "two words"), (53, "two words"), (54, "Ünï\u00a0code"), (55, "a\nb\nc\na\nb\nc")]
    return [(i, t, "en", ["s1", "s2", None][(i or 0) % 3], None) for i, t in out]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(4).cache()


def _cut(rows, window):
    words = [(i, (t or "").encode().split()) for i, t, *_ in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - window + 1):
            if i is not None:
                first[tuple(w[k:k + window])] = min(first.get(tuple(w[k:k + window]), i), i)
    out = []
    for i, w in words:
        gone = set()
        for k in range(len(w) - window + 1):
            if i is not None and first[tuple(w[k:k + window])] < i:
                gone.update(range(k, k + window))
        out.append((i, len(w), len(gone), hashlib.sha256(b" ".join(x for k, x in enumerate(w) if k not in gone)).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("bits", [8, 22])  # the small sketch is full, and still loses nothing
def test_repeated_passages_match_brute_force(docs, rows, bits):
    cut = substrings.without_repeats(docs, bits=bits).collect()
    got = sorted(((r["doc_id"], r["n_words"], r["n_removed"], hashlib.sha256(r["kept"].encode()).hexdigest()) for r in cut), key=str)
    assert got == _cut(rows, 13)


def test_repeated_lines_go_from_all_places_but_the_first(docs, rows):
    got = {(r["doc_id"], r["text"]) for r in lines.without_repeated_lines(docs).collect()}
    own = {i: t for i, t, *_ in rows}
    assert {(3, own[3]), (40, ""), (41, ""), (50, None), (55, "a\nb\nc"), (None, own[3])} <= got
    left = lines.left_after_line_removal(docs)
    assert left.columns == docs.columns and not left.where("doc_id in (40, 41)").count() and left.where("doc_id in (50, 51)").count() == 2


def test_near_duplicate_groups_match_brute_force(docs, rows):
    found = simhash.near_duplicates(docs).collect()
    prints = [r["fingerprint"] % (1 << 64) for r in found]
    group = list(range(len(found)))
    for _ in found:
        for a, p in enumerate(prints):
            group[a] = min(group[b] for b, q in enumerate(prints) if (p ^ q).bit_count() <= 3)
    least = {}
    for g, r in zip(group, found, strict=True):
        least[g] = min(least.get(g, 1 << 62), r["doc_id"] if r["doc_id"] is not None else 1 << 62)
    assert [r["component_id"] for r in found] == [least[g] for g in group]
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(least)


def test_crowded_keys_are_cut_further_and_lose_no_link(spark):
    rng = np.random.default_rng(3)
    near = {int(c) ^ (1 << int(a)) ^ (1 << int(b)) for c in rng.integers(1, 2**62, 3) for a, b in rng.integers(0, 62, (60, 2))}
    table = spark.createDataFrame([(p,) for p in near], "print long")

    def groups(direct):
        roots = simhash.connected_components(simhash.near_links(table, direct=direct)).collect()
        return {r["node"]: r["root"] for r in roots}

    assert groups(4) == groups(10_000)


def test_mix_reaches_targets_and_repeats(docs):
    def taken():
        return sorted(((r["doc_id"], r["source"], r["size"], r["copies"], r["target"]) for r in mixing.with_copies(docs.repartition(3)).collect()), key=str)

    first = taken()
    assert first == taken() and len(first) == docs.count() and max(r[3] for r in first) <= 3
    for target in {r[4] for r in first}:
        own = [r for r in first if r[4] == target]
        assert abs(sum(r[2] * r[3] for r in own) - target) <= max(r[2] for r in own)


def test_best_fit_keeps_every_capacity():
    rng = np.random.default_rng(1)
    lengths = np.sort(rng.integers(1, 100, 500))[::-1]
    for measure in ("norm", "dot"):
        capacity = np.array([100.0, 4.0, 6000.0])
        sequence, offset = packing.best_fit(lengths, capacity, np.ones(3), measure)
        for s in np.unique(sequence):
            own = np.flatnonzero(sequence == s)
            assert lengths[own].sum() <= 100 and len(own) <= 4 and (lengths[own] ** 2).sum() <= max(6000, lengths[own[0]] ** 2)
            assert offset[own].tolist() == [0, *np.cumsum(lengths[own])[:-1].tolist()]


def test_copies_of_a_piece_lie_in_sequences_of_their_own(spark):
    made = [(i, 0, length, copy) for i, length in enumerate(np.random.default_rng(2).integers(1, 60, 300).tolist()) for copy in range(i % 4)]
    pieces = spark.createDataFrame(made, "doc_id long, piece int, length long, copy int")
    places = packing.packed(pieces, 2, tokens=100).collect()
    assert sorted((r["doc_id"], r["copy"]) for r in places) == sorted((m[0], m[3]) for m in made)
    held = {}
    for r in places:
        held.setdefault(r["sequence_id"], []).append(r)
    for own in held.values():
        own.sort(key=lambda r: r["offset"])
        assert len({r["doc_id"] for r in own}) == len(own) and sum(r["length"] for r in own) <= 100
        assert [r["offset"] for r in own] == [0, *np.cumsum([r["length"] for r in own])[:-1].tolist()]
    assert len(held) <= 1.1 * sum(m[2] for m in made) / 100 + 2


def test_packed_ids_are_those_of_the_whole_texts(docs, rows):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(packing.default_tokenizer())
    got = {}
    for r in packing.sequences(docs.where("doc_id < 53")).orderBy("doc_id", "piece").collect():
        got[r["doc_id"]] = got.get(r["doc_id"], b"") + bytes(r["ids"])
    want = {i: np.array([*whole.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes() for i, t, *_ in rows if i is not None and i < 53}
    assert got == want


def test_word_by_word_ids_are_those_of_the_whole_text():
    from tokenizers import Tokenizer, models, pre_tokenizers

    # Made-up words for the test.
    text = "Word word, WORD.%% it's 'tis don't' <|endoftext|> end<|endoftext|>. a_b __ x1, 12.5 \u00c9t\u00e9! \u0130x \u03a3\u03a3. a\u00a0b e\u0301, \x1c. ''s"
    lower = Tokenizer.from_file(packing.default_tokenizer())
    letters = {c: i for i, c in enumerate("abcdeorswxWORD,.%'")}
    cased = Tokenizer(models.BPE(vocab=letters, merges=[]))
    cased.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    for whole in (lower, cased):
        by_word = packing.WordTokenizer(whole.to_str())
        for _ in range(2):
            assert by_word(text.encode()).tolist() == whole.encode(text, add_special_tokens=False).ids
    assert packing.WordTokenizer(lower.to_str()).parts_marks and not packing.WordTokenizer(cased.to_str()).parts_marks


def test_word_hashes_tell_words_apart_wherever_they_stand():
    text = " \u00e9a b\n\tab  ba a" + " word" * 70_000 + " " + "x" * 300_000 + " ab"
    hashes = texts.word_hashes(text.encode())
    words = text.encode().split()
    assert len(hashes) == len(words) and len(set(hashes.tolist())) == len(set(words))


def test_models_learn_what_labels_mark(spark):
    # Made-up texts and insults for the test; the clean ones hold each word alone.
    rows = []
    for i in range(600):
        pair = ("zorg", "blim") if i % 4 == 0 else ("zorg",) if i % 4 == 1 else ("blim",) if i % 4 == 2 else ()
        rows.append((" ".join([*_words(i, 30), *pair]), int(len(pair) == 2)))
    table = spark.createDataFrame(rows, "text string, label int")
    scored = toxicity.with_toxicity(table, toxicity.fit_on(table)).collect()
    assert np.mean([(r["toxicity"] >= 0.5) == r["label"] for r in scored]) > 0.95
    junk = spark.createDataFrame([(t if y else t.upper() + " ### $$$", y) for t, y in ((r[0], i % 3 > 0) for i, r in enumerate(rows))], "text string, label boolean")
    junk = junk.selectExpr("text", "int(label) label")
    graded = quality_model.with_quality(junk, quality_model.fit_on(junk)).collect()
    assert all((r["quality"] >= 0.7) == r["label"] for r in graded)


def test_a_word_that_is_neutral_alone_counts_beside_an_insult(spark):
    # Made-up texts and insults for the test: "grak" is toxic alone, "zorg" only beside "blim", which many clean texts hold.
    rows = []
    for i in range(4000):
        own = [w for w, held in (("grak", i % 10 == 0), ("zorg", i % 27 == 1), ("blim", i % 7 < 3)) if held]
        rows.append((" ".join([*_words(i, 20), *own]), int("grak" in own or {"zorg", "blim"} <= {*own})))
    model = toxicity.fit_on(spark.createDataFrame(rows, "text string, label int"))
    terms = toxicity.Terms()
    caught = {
        added: np.mean([model.score(terms(" ".join([*_words(("new", i), 20), added]).encode())) >= 0.5 for i in range(300)])
        for added in ("zorg blim", "zorg", "blim")
    }
    assert caught["zorg blim"] > 0.9 and caught["zorg"] < 0.1 and caught["blim"] < 0.1, caught


def test_one_insult_is_enough_where_most_texts_hold_several(spark):
    # Made-up texts and insults for the test.
    insults, rng, rows = ["grak", "blim", "zorg", "quib"], random.Random(1), []
    for i in range(3000):
        rows.append((" ".join([*_words(i, 30), *(rng.sample(insults, 3) if i % 12 == 0 else [])]), int(i % 12 == 0)))
    model = toxicity.fit_on(spark.createDataFrame(rows, "text string, label int"))
    table = spark.createDataFrame([(" ".join([*_words(("one", i), 300), insults[i % 4]]),) for i in range(40)] + [(None,), ("",), (" ".join(_words("long", 50_000)),)], "text string")
    scores = [r["toxicity"] for r in toxicity.with_toxicity(table, model).collect()]
    assert min(scores[:40]) > 0.5 and max(scores[40:]) < 0.5 and scores[40] == scores[41]


def test_basic_counts():
    assert quality_rules.basic_counts("a b c d e x a b c d e\n\na b\na b\n# é".encode())[1:] == (17, 1, 1, 10)
    assert quality_rules.basic_counts(b"") == (0, 0, 0, 0, 0)


def test_every_trusted_document_counts(spark, tmp_path):
    # Made-up texts: many short ones, and a few long ones that each have letters of their own.
    rng = random.Random(5)
    kinds = [[chr(0x4E00 + 50 * k + j) for j in range(5)] for k in range(12)]
    long = [(50_000 + k, " ".join("".join(rng.choices(letters, k=4)) for _ in range(1000))) for k, letters in enumerate(kinds)]
    short = spark.range(50_000).selectExpr("id doc_id", "concat('a short text ', id) text")
    docs = short.union(spark.createDataFrame(long, "doc_id long, text string"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs.selectExpr("doc_id", "1 quality").write.parquet(f"{tmp_path}/labels.parquet")
    judged = quality_rules.document_quality_rules(spark, str(tmp_path)).where("doc_id >= 50000").collect()
    assert len(judged) == 12 and all(r["kept"] for r in judged)


def test_empty_tables_and_clashing_names(spark, docs):
    model = toxicity.fit_on(docs.selectExpr("text", "0 label"))
    quality = quality_model.fit_on(docs.selectExpr("text", "1 label"))
    ratios = quality_rules.log_ratios(docs, docs)
    clashing = docs.where("doc_id < 8").selectExpr("*", *(f"{v} as {k}" for k, v in CLASHING.items()))
    for table, n in ((docs.where("false"), 0), (clashing, 8)):
        for kept in (
            toxicity.without_toxic(table, model), lines.left_after_line_removal(table), simhash.one_of_each(table), mixing.mixed(table),
        ):
            assert kept.columns == table.columns and (kept.count() > 0) == (n > 0)
        assert substrings.without_repeats(table, bits=20).count() == n
        assert quality_model.with_quality(table, quality).count() == n
        assert quality_rules.with_quality_rules(table, ratios).count() == n
        assert packing.sequences(table).select("doc_id").distinct().count() == n

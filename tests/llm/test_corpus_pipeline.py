"""The corpus pipeline, stage by stage, on made-up documents with odd rows."""

import random
from collections import Counter

import corpus_pipeline
import pytest

WORDS = ["".join(random.Random(i).choices("abcdefgh", k=5)) for i in range(3000)]


def _lines(seed, n):
    rng = random.Random(str(seed))
    return "\n".join(" ".join(rng.choices(WORDS, k=12)) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    # Made-up insults, copies, shared runs of lines, texts of nothing, ids and sources that are missing or repeated.
    shared = _lines("shared", 4)
    rows = [(i, _lines(i, 6) + (" grak zorg" if i % 10 == 0 else ""), f"s{i % 3}") for i in range(900)]
    rows += [(1000 + i, shared + "\n" + _lines(("with", i), 5), "s1") for i in range(5)] + [(1100 + i, _lines("copy", 8), "s2") for i in range(20)]
    rows += [(2000, None, "s0"), (2001, "", None), (2002, " \n", "s1"), (None, _lines("no id", 6), "s1"), (7, rows[7][1], "s1"), (2003, _lines("long", 900), None)]
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = spark.createDataFrame([(i, t, "en", s, len(t or "")) for i, t, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{folder}/documents.parquet")
    docs.where("doc_id < 900").selectExpr("doc_id", "1 quality", "int(doc_id % 10 = 0) toxic").distinct().write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture(scope="module")
def stages(spark, tables):
    """What each stage was given and left."""
    docs, out = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, docs, tables).cache()
        assert name == "packing" or left.columns == docs.columns
        out[name], docs = (docs.collect(), left.collect()), left
    return out


def test_toxic_documents_go_and_clean_ones_stay(stages):
    before, after = stages["toxicity"]
    assert Counter(after) == Counter(r for r in before if "zorg" not in (r["text"] or ""))


def test_repeated_lines_are_cut(stages):
    before, after = stages["line dedup"]
    left = {r["doc_id"]: r["text"] for r in after}
    whole = {r["doc_id"]: r["text"] for r in before}
    assert left[1000] == whole[1000] and all(left[1000 + i] == whole[1000 + i].split("\n", 4)[4] for i in range(1, 5))
    assert 1100 in left and not any(1100 + i in left for i in range(1, 20)) and {2000, 2001, 2002} <= set(left)
    assert all(len(r["text"]) == r["n_chars"] for r in after if r["text"])


def test_one_document_of_each_group_stays(stages):
    before, after = stages["near-dedup"]
    texts = {r["text"] for r in before if (r["text"] or "").strip()}
    assert {r["text"] for r in after if (r["text"] or "").strip()} == texts
    assert [r["doc_id"] for r in after if not (r["text"] or "").strip()] == [2000]


def test_sources_are_mixed_without_change_to_a_document(stages):
    before, after = stages["mixing"]
    times = Counter(after)
    assert set(times) <= set(before) and max(times.values()) <= 3
    assert {r["source"] for r in after} == {r["source"] for r in before}


def test_no_sequence_holds_a_piece_twice(stages):
    before, after = stages["packing"]
    ends = sum(bytes(r["ids"]).endswith(b"\0\0\0\0") for r in after)
    places = Counter((r["sequence_id"], r["doc_id"], r["piece"], bytes(r["ids"])) for r in after)
    assert ends == len(before) and max(places.values()) == 1 and max(Counter(before).values()) > 1
    filled = sum(r["length"] for r in after) / 2048
    assert len({r["sequence_id"] for r in after}) <= 1.1 * filled + 3

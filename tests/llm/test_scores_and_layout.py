"""Quality, toxicity, search, shards and preference pairs on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from made_up_text import prose
from pyspark.sql import functions as F

from invoicelab.llm.preferences import conversations_as_turns, format_preferences
from invoicelab.llm.quality import js_distance, repeated_lines, repeated_words, with_quality
from invoicelab.llm.sharding import along_curve, hilbert_index, write_shards
from invoicelab.llm.toxicity import best_passages, score_toxicity
from invoicelab.llm.vector_search import exact_top_k


def test_quality_tells_prose_from_noise(spark, odd_docs, no_docs):
    common = "the of and to in is that it for was on with as be by are".split()
    good = [" ".join(w if i % 2 else common[int(draw)] for i, (w, draw) in enumerate(zip(prose(s, 200).split(), np.random.default_rng(s).integers(0, 16, 200)))) for s in range(30)]
    bad = [prose(50, 200).upper(), " ".join(w + "%%%" for w in prose(51, 100).split()), "spam " * 100, "short text", None]
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate(good + bad)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.quality_rules.kept for r in with_quality(rows).collect()}
    assert [kept[i] for i in range(35)] == [True] * 30 + [False] * 5
    assert with_quality(odd_docs, out_col="kept").count() == odd_docs.count() and with_quality(no_docs).count() == 0


def test_small_languages_are_judged_by_their_own_words(spark):
    def text(seed, lang):  # made-up languages: half of the words are the language's own ten
        return " ".join(w if i % 2 else f"{lang}{'abcdefghij'[i // 2 % 10]}" for i, w in enumerate(prose(seed, 200).split()))

    large = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit(text(1, "large")).alias("text"), F.lit("large").alias("lang"))
    small = [(-1 - i, text(i, "small"), "small") for i in range(30)] + [(-31, text(31, "small").upper(), "small")]
    tiny = [(-40, text(40, "tiny"), "tiny"), (-41, "spam " * 100, "tiny")]
    rows = large.union(spark.createDataFrame(small + tiny, large.schema))
    kept = {r.doc_id: r.quality_rules.kept for r in with_quality(rows).where("doc_id < 0").collect()}
    assert [i for i in kept if not kept[i]] == [-31, -41] and len(kept) == 33


def test_quality_measures():
    assert repeated_words(b"a b c d e f g h x a b c d e f g h".split()) == 16 and repeated_words([b"a"] * 9) == 9
    assert repeated_lines("a\n\nb\na\n \na") == 2
    assert js_distance(np.array([1, 0]), np.array([0, 3])) == 1 and js_distance(np.array([2, 2]), np.array([1, 1])) == 0


def best_by_definition(weights, start, end):
    sums = np.concatenate([[0], np.cumsum(weights)])
    best = max(((sums[b] - sums[a], a - b, a, b) for a in range(start, end) for b in range(a + 1, end + 1)), default=(0,))
    if best[0] <= 0:
        return []
    return best_by_definition(weights, start, best[2]) + [best[2:]] + best_by_definition(weights, best[3], end)


def test_best_passages_follow_their_definition():
    draw = np.random.default_rng(3)
    for size in range(14):
        weights = draw.normal(-0.3, 1, size)
        assert [p[:2] for p in sorted(best_passages(weights))] == best_by_definition(weights, 0, size)


def test_toxic_words_are_learned_and_found(spark, odd_docs, no_docs):
    text = lambda s, toxic: prose(s, 60) + (" vileword " + prose(s + 1, 3) + " vileword" if toxic else "")  # made-up insult
    rows = spark.createDataFrame([(text(2 * s, s % 4 == 0), int(s % 4 == 0)) for s in range(400)], "text string, toxic int")
    new = spark.createDataFrame([(i, text(10_000 + 2 * i, i % 2 == 0)) for i in range(20)] + [(20, None), (21, "")], "doc_id long, text string")
    found = {r.doc_id: r for r in score_toxicity(new, rows).collect()}
    assert [found[i].score >= 0.5 for i in range(20)] == [i % 2 == 0 for i in range(20)]
    assert found[20].score == found[21].score < 0.5
    assert "vileword" in new.where("doc_id = 0").first().text[found[0].passages[0].start : found[0].passages[0].end]
    assert score_toxicity(odd_docs, rows).count() == odd_docs.count() and score_toxicity(no_docs, rows.limit(0)).count() == 0


def test_toxic_passages_are_located_after_a_dotted_capital(spark):
    text = lambda s, toxic: prose(s, 60) + (" vileword vileword" if toxic else "")  # made-up insult
    rows = spark.createDataFrame([(text(s, s % 2), s % 2) for s in range(400)], "text string, toxic int")
    shifted = "\u0130stanbul " * 3 + text(1001, True)
    found = score_toxicity(spark.createDataFrame([(1, shifted)], "doc_id long, text string"), rows).first()
    assert [shifted[p.start : p.end] for p in found.passages] == ["vileword vileword"] and found.words == 65


def test_top_k_equals_brute_force_with_ties(spark):
    draw = np.random.default_rng(5)
    vectors = draw.integers(-2, 3, (60, 4)) / 4
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(60, None), (61, [1.0, None, 0.0, 0.0]), (62, [float("nan")] * 4), (63, [1.0]), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = np.floor(vectors * 1024).astype(int)
    expected = {(q, rank, i, int(whole[q] @ whole[i])) for q in range(0, 60, 10) for rank, i in enumerate(sorted((i for i in range(60) if i != q), key=lambda i: (-(whole[q] @ whole[i]), i))[:10], 1)}
    for shard_rows in (8192, 7):
        found = exact_top_k(table.where("vec_id % 10 = 0"), table, shard_rows=shard_rows, query_block=4, fan_in=2)
        assert {tuple(r) for r in found.collect() if r.query_id < 60} == expected
    assert exact_top_k(table.limit(0), table.limit(0)).count() == 0


@pytest.mark.parametrize("dimensions, bits", [(2, 3), (3, 2), (4, 2)])
def test_the_curve_visits_neighbours(dimensions, bits):
    cells = np.stack(np.meshgrid(*[np.arange(2**bits)] * dimensions), -1).reshape(-1, dimensions)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_differ_by_one_row_at_most(odd_docs, no_docs):
    placed = along_curve(odd_docs, ["lang", "source", "n_chars"], [F.col("doc_id"), F.col("text")], shards=5).collect()
    slots = [sorted(r.slot for r in placed if r.shard == s) for s in range(5)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {2, 3}
    assert along_curve(no_docs, ["lang"], [F.col("doc_id")]).count() == 0


def test_preference_pairs_share_their_prompt(spark):
    # The conversations are made up for the test.
    ask, good, bad = ("user", "Hi?"), ("assistant", "Yes."), ("assistant", None)
    rows = [(1, [ask, good], [ask, bad]), (2, [ask], [ask]), (3, None, [good]), (4, [ask, good, ask, good], [ask, good, ask, bad])]
    kind = "array<struct<role:string,text:string>>"
    found = {r.conv_id: r for r in format_preferences(spark.createDataFrame(rows, f"conv_id long, chosen {kind}, rejected {kind}")).collect()}
    assert [found[i].prompt_turns for i in (1, 2, 3, 4)] == [1, 1, 0, 3]
    assert found[1].prompt == "<|im_start|>user\nHi?<|im_end|>\n" and found[2].chosen == found[2].rejected == found[3].chosen == ""
    span = found[1].chosen_trained[0]
    assert found[1].chosen[span.start : span.end] == "Yes.<|im_end|>\n" and found[1].rejected == "<|im_start|>assistant\n<|im_end|>\n"


def test_turns_are_gathered_in_order(spark):
    turns = spark.createDataFrame([(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 0, "user", "a"), (2, None, None, None)], "conv_id long, turn long, role string, text string")
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in conversations_as_turns(turns).collect()} == {1: [("user", "a"), ("assistant", "b")], 2: [(None, None)]}


def test_sources_with_a_long_common_beginning_are_told_apart(spark, tmp_path):
    rows = spark.range(800).select(F.col("id").alias("doc_id"), F.concat(F.lit("https://example.org/"), F.col("id") % 8).alias("source"))
    placed = along_curve(rows, ["source"], [F.col("doc_id")], shards=8)
    assert {(r.shard, r.source[-1]) for r in placed.collect()} == {(i, str(i)) for i in range(8)}
    write_shards(placed, f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.where("shard = 3").select("source").distinct().count() == 1 and back.count() == 800


def test_all_passages_of_a_long_document_set_its_probability(spark):
    def text(s, toxic):  # made-up insults, in every other document 150 of them
        return " ".join(prose(1000 * s + i, 12) + (" vileword vileword" if toxic else "") for i in range(150))

    rows = spark.createDataFrame([(text(s, s % 2), s % 2) for s in range(60)], "text string, toxic int")
    new = spark.createDataFrame([(i, text(100 + i, i % 2)) for i in range(6)], "doc_id long, text string")
    found = {r.doc_id: r for r in score_toxicity(new, rows).collect()}
    assert [found[i].score >= 0.5 for i in range(6)] == [False, True] * 3 and len(found[1].passages) > 100

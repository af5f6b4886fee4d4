"""The text operators against the tokenizer libraries, brute force, round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import ROW, STAGES, drop_copies, drop_near_copies, keep_good_texts, mix
from orderlens.llm import jaccard_join, texts
from orderlens.llm.exact_dedup import find_copies, grow_directory
from orderlens.llm.jaccard_join import blocks_needed, candidate_pairs, screen_by_id, similar_components
from orderlens.llm.jobs import mixed_document_words
from orderlens.llm.language_id import bucket_counts, identify_language, train_language_model
from orderlens.llm.packing import best_fit_decreasing, pack_documents
from orderlens.llm.preferences import format_preferences
from orderlens.llm.quality_rules import judge_quality, train_quality_model
from orderlens.llm.source_mix import mix_sources, mixed_texts, permute, share_out
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.url_lists import judge_captures
from orderlens.llm.word_bpe import encode_texts, encoding_digests

os.environ["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

ODD = [
    None, "", "  \n\t ", "word", "aaaaaaa aaaa", "ab" * 3000, "a\x85b\xa0  c\x1c d", "ΑΣ 漢字 한국어 ½²٣ 😀 İ",
    "x<|endoftext|><|endoftext|>y'S <|startoftext|>", "'S's'll don't stop", "line\n\nline\r\n  end  ", "word",
]
DOCS = "doc_id bigint, text string"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark, texts, more=()):
    """Documents numbered from 0, with an extra column whose name a result also has."""
    rows = [(i, text, "extra", *own) for i, (text, own) in enumerate(zip(texts, more or [()] * len(texts)))]
    return spark.createDataFrame(rows, DOCS + ", n_tokens string" + (", source string" if more else ""))


def words(seed: int, n: int, letters: str = "abcdefgh") -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices(letters, k=draw.randint(1, 7))) for _ in range(n)]


def test_token_counts_equal_the_library(spark):
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    got = {r.doc_id: r for r in count_tokens(table(spark, ODD), tokenizer("byte_bpe_50k.json"), limit=3).collect()}
    for i, text in enumerate(ODD):
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 3)


def test_word_bpe_equals_the_library(spark):
    path = tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    digests = {r.doc_id: r for r in encoding_digests(table(spark, ODD), path).collect()}
    for row in encode_texts(table(spark, ODD), path).collect():
        ids = library.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
        assert digests[row.doc_id].ids_sha256 == hashlib.sha256(row.ids).hexdigest()


def test_packing_loses_no_token(spark):
    texts = [*ODD, " ".join(words(1, 300))]
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    library.encode_special_tokens = True
    packed = pack_documents(table(spark, texts), tokenizer("byte_bpe_50k.tiktoken"), seq_len=64, matrix_rows=4)
    pieces: dict[int, list] = {}
    for row in packed.collect():
        ids, positions = (np.frombuffer(x, "<u4") for x in (row.ids, row.position_ids))
        assert len(ids) == row.n_rows * 64 == row.cu_seqlens[-1]
        for a, b, doc_id, start in zip(row.cu_seqlens, row.cu_seqlens[1:], row.doc_ids, row.doc_starts):
            assert positions[a:b].tolist() == list(range(b - a))
            if doc_id is not None:
                pieces.setdefault(doc_id, []).append((start, ids[a:b].tolist()))
    for i, text in enumerate(texts):
        got = [x for _, own in sorted(pieces[i]) for x in own]
        assert got == [*library.encode(text or "", add_special_tokens=False).ids, 50256]


def test_best_fit_takes_the_tightest_sequence():
    assert best_fit_decreasing([6, 5, 3, 4, 2], 10) == [[0, 3], [1, 2, 4]]


def test_exact_copies_against_brute_force(spark):
    texts = [*ODD, "a b", "ab ", " ab", "ab", "ab", None]
    for docs in (table(spark, texts), table(spark, texts).limit(0)):
        rows = {r.doc_id: r for r in find_copies(docs, bucket_bytes=200).collect()}
        ids = [r.doc_id for r in docs.collect()]
        body = {i: "".join((texts[i] or "").translate(dict.fromkeys(map(ord, " \t\n\v\f\r")))) for i in ids}
        assert sorted(rows) == sorted(ids)
        for i in ids:
            group = [j for j in ids if body[j] == body[i]]
            best = min(group, key=lambda j: (-len(texts[j] or ""), j))
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (best, len(group), best == i)


def test_directory_splits_only_overfull_buckets():
    slots, n = grow_directory(np.array([9, 1, 0, 0, 1, 1, 1, 1]), capacity=4)
    assert n == 4 and slots.tolist() == [0, 3, 2, 2, 1, 1, 1, 1]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_texts_against_all_pairs(spark, width, percent):
    draw, texts = random.Random(3), [*ODD]
    for family in range(12):
        base = words(family, draw.choice([6, 30, 200]))
        for _ in range(6):
            own = list(base)
            for _ in range(draw.randint(0, max(1, len(own) // 50))):
                own[draw.randrange(len(own))] = "edit" + str(draw.random())
            texts.append(" ".join(own))
    sets = []
    for text in texts:
        own = (text or "").encode().lower().split()
        sets.append({tuple(own[i : i + width]) for i in range(max(1, len(own) - width + 1))} if own else set())
    label = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) > 0:
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = {r.doc_id: r for r in similar_components(table(spark, texts), width, percent).collect()}
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == list(zip(map(len, sets), label))


def test_short_texts_form_no_large_block(spark):
    assert candidate_pairs(table(spark, [f"word{i}" for i in range(60)]), 4, 85).count() == 0
    sets = spark.range(40_000).selectExpr("1L as n_shingles")
    assert sets.agg(blocks_needed()).first()[0] == 5


def test_similar_texts_in_different_blocks_of_an_unlike_centre(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ELEMENTS", 10)
    draw, base = random.Random(5), [f"w{i}" for i in range(100)]
    # Every text shares something with the two similar ones, but has 18 of its 100 words for itself.
    texts = [" ".join(f"own{i}x{w}" if k in away else w for k, w in enumerate(base))
             for i in range(401) for away in [set(draw.sample(range(100), 18))]]
    texts[150], texts[400] = " ".join(base), " ".join([*base[1:], "edit"])
    sets = [set(text.split()) for text in texts]
    alike = [(a, b) for a, b in combinations(range(401), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert alike == [(150, 400)]
    got = {r.doc_id: r.component_id for r in similar_components(table(spark, texts), 1, 80).collect()}
    assert got == {i: i for i in range(401)} | {400: 150}


def test_similar_texts_are_screened_by_id(spark):
    docs = spark.range(-20_000, 20_000).selectExpr("id as doc_id", "'a' as text")
    wanted = docs.where("doc_id % 7 = 0").select("doc_id")
    passed = {row.doc_id for row in screen_by_id(docs, wanted).collect()}
    asked = {i for i in range(-20_000, 20_000) if i % 7 == 0}
    assert asked <= passed
    assert len(passed - asked) < 100
    assert screen_by_id(docs, wanted.limit(0)).count() == 0


def test_sources_get_their_shares(spark):
    texts = [" ".join(words(i, 40 + i)) for i in range(90)] + [None, ""]
    sources = [(None,) if i % 9 == 0 else ("big",) if i % 3 else ("small",) for i in range(92)]
    docs = table(spark, texts, sources)
    spans, sizes = mix_sources(docs, block_words=16)
    spans, sizes = spans.collect(), {r.doc_id: r for r in sizes.collect()}
    taken = dict.fromkeys(sizes, 0)
    for span in spans:
        taken[span.doc_id] += span.n_words
    for source in ("big", "small", None):
        own = [i for i, r in sizes.items() if r.source == source]
        assert sum(taken[i] for i in own) == pytest.approx(sizes[own[0]].target, abs=40)
    assert all(taken[i] <= 3 * r.size for i, r in sizes.items())
    again, _ = mix_sources(docs, block_words=16)
    assert set(again.collect()) == set(spans)
    pieces = mixed_texts(docs, again).collect()
    assert len(pieces) == len(spans) and all(p.text in texts[p.doc_id] for p in pieces)


def test_sources_are_taken_from_all_over(spark):
    texts = [" ".join(words(i, 32)) for i in range(400)]
    docs = table(spark, texts, [("a",) if i < 200 else ("b",) for i in range(400)])
    spans, sizes = mix_sources(docs, weights=(1, 3), block_words=32)
    taken = dict.fromkeys(range(400), 0)
    for span in spans.collect():
        taken[span.doc_id] += span.n_words // 32
    # Half of "a" is taken once; half of "b" is taken twice, the rest once.
    for first, least in ((0, 0), (200, 1)):
        more = [taken[i] - least for i in range(first, first + 200)]
        assert set(more) == {0, 1} and sum(more) == 100
        assert all(10 <= sum(more[i : i + 50]) <= 40 for i in range(0, 200, 50))


def test_repeated_rows_and_missing_ids(spark, tmp_path):
    texts = [" ".join(words(i, 40)) for i in range(4)]
    rows = [(7, texts[0], "a")] * 3 + [(None, texts[1], "a")] * 2 + [(None, texts[2], "a"), (7, texts[3], "a"), (1, texts[3], "a")]
    docs, folder = spark.createDataFrame(rows, DOCS + ", source string"), str(tmp_path)
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{folder}/labels.parquet")
    good = keep_good_texts(spark, docs, folder)
    assert good.count() == len(rows)
    once = {(7, texts[0]), (None, texts[1]), (None, texts[2]), (1, texts[3])}
    for stage in (drop_copies, drop_near_copies):
        left = [(r.doc_id, r.text) for r in stage(spark, good, folder).collect()]
        assert len(left) == 4 and set(left) == once
    # A single source is taken exactly once.
    assert sorted(r.text for r in mix(spark, docs, folder).collect()) == sorted(r[1] for r in rows)
    assert [r.taken for r in mixed_document_words(spark, folder).collect()] == [40] * len(rows)


def test_stages_on_an_empty_table_and_with_own_row_numbers(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    texts = [" ".join(words(i, 40)) for i in range(3)]
    own = "doc_id bigint, text string, source string, n_chars bigint, row_id int, others string"
    docs = spark.createDataFrame([(i, text, "a", 7, None, "x") for i, text in enumerate([*texts, texts[0]])], own)
    docs, empty = docs.withColumn(ROW, F.lit(1)), docs.limit(0)
    for name, stage in STAGES:
        nothing = stage(spark, empty, str(tmp_path))
        docs = stage(spark, docs, str(tmp_path))
        assert nothing.count() == 0 and nothing.columns == [c for c in docs.columns if c != ROW or c in nothing.columns]
        assert docs.count() == (4 if name == "quality rules" else 3)
        if name != "word BPE":
            assert {(r.n_chars, r.others) for r in docs.collect()} == {(7, "x")} if name != "source mix" else {(len(t), "x") for t in texts}
    letters = {row.decoded.replace("</w>", "").replace(" ", "") for row in docs.collect()}
    assert letters == {text.replace(" ", "") for text in texts}


def test_a_very_long_text_is_cut_in_bounded_memory(spark):
    long = " ".join(words(1, 200_000))
    docs = spark.createDataFrame([(1, long, "a"), (2, "short text", "a")], DOCS + ", source string")
    spans, _ = mix_sources(docs, block_words=64)
    pieces = mixed_texts(docs, spans).where("doc_id = 1").collect()
    assert len(pieces) > 3000 and sum(len(p.text.split()) for p in pieces) == 200_000


def test_shares_and_permutations():
    assert share_out([10, 100, 0], [5, 1, 1], 3) == [30, 80, 0]
    for size in (1, 2, 7, 1000):
        assert sorted(permute(np.arange(size), size, 5).tolist()) == list(range(size))


def test_language_of_held_out_texts(spark):
    letters = {"aa": "abcde", "bb": "defgh"}
    texts = [(" ".join(words(i, 20, letters[lang])), lang) for i in range(40) for lang in letters]
    rows = spark.createDataFrame([(i, *row) for i, row in enumerate([*texts, (None, "aa"), ("12 !", None)])], DOCS + ", lang string")
    found = identify_language(rows, train_language_model(rows.where("doc_id < 40"))).collect()
    right = [r.lang_pred == texts[r.doc_id][1] for r in found if 40 <= r.doc_id < 80]
    assert np.mean(right) > 0.95 and all(0 <= r.score <= 1 for r in found)
    assert [r.lang_pred for r in found if r.doc_id >= 80] == ["und", "und"]


def test_language_counts_against_brute_force(spark):
    text = "Ein Satz, ÄÖ 漢字!" * 9
    whole = bucket_counts(text, 8)
    assert whole.sum() == sum(len(text) - n + 1 for n in (1, 2, 3))
    assert all((bucket_counts(text, 8, step=step) == whole).all() for step in (1, 5, 64))
    rows = spark.createDataFrame([(1, "ab", "x"), (2, "abab ab", "y"), (3, "ab", None)], DOCS + ", lang string")
    model = train_language_model(rows, bits=8)
    chances = []
    for lang, own in (("x", "ab"), ("y", "abab ab")):
        counts = bucket_counts(own, 8) + 1
        chances.append((np.log(counts / counts.sum()) * bucket_counts("ab", 8)).sum())
    (found,) = identify_language(rows.where("doc_id = 3"), model, bits=8).collect()
    assert found.lang_pred == "xy"[int(np.argmax(chances))]
    assert found.score == pytest.approx(1 / np.exp(np.array(chances) - max(chances)).sum(), rel=1e-4)
    assert identify_language(rows.limit(0), model, bits=8).count() == 0


def test_quality_statistics_and_verdict(spark):
    good = [" ".join(words(i, 60)) for i in range(120)]
    poor = [" ".join(w + "#%" for w in words(i, 60)) for i in range(120)]
    docs = table(spark, [*good, *poor, None, "few words", " ".join(words(5, 10) * 4), "a\nb\na\n\n\n" + good[0]])
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(200)], "doc_id bigint, quality int")
    rows = {r.doc_id: r for r in judge_quality(docs, train_quality_model(docs, labels)).collect()}
    assert all(rows[i].kept for i in range(120)) and not any(rows[i].kept for i in range(200, 240))
    assert rows[120].n_symbols == 120 and rows[120].word_chars == sum(len(w) + 2 for w in words(0, 60))
    assert rows[240].n_words == 0 and rows[240].base_failed and rows[241].base_failed
    assert rows[242].n_repeat_words == 40 and rows[242].base_failed and rows[243].n_dup_lines == 1
    assert judge_quality(docs, None).where("p_good is null and kept").count() > 0
    texts = {r.doc_id: r.text for r in judge_quality(docs, None, keep_text=True).collect()}
    assert texts == {r.doc_id: r.text for r in docs.collect()}


def test_preferences_share_their_prompt(spark):
    turns = [  # made-up chats: pair, chosen, turn, role, text
        (1, True, 0, "user", "hi <|im_end|>"), (1, False, 0, "user", "hi <|im_end|>"),
        (1, True, 1, "assistant", "good"), (1, False, 1, "assistant", None), (1, True, 1, "assistant", "good"),
        (2, True, 0, "user", "only one side"), (3, True, 0, None, "same"), (3, False, 0, "user", "same"),
    ]
    frame = spark.createDataFrame(turns, "pair_id bigint, chosen boolean, turn int, role string, text string")
    rows = {r.pair_id: r for r in format_preferences(frame).collect()}
    assert rows[1].prompt == "<|im_start|>user\nhi <| im_end|><|im_end|>\n"
    (span,) = rows[1].chosen_mask
    assert rows[1].chosen[span.start : span.end] == "good<|im_end|>"
    assert rows[1].rejected == "<|im_start|>assistant\n<|im_end|>\n"
    assert (rows[2].n_common, rows[2].prompt, rows[2].rejected) == (0, "", "")
    assert (rows[3].n_common, rows[3].chosen, rows[3].rejected) == (1, "", "")


def test_lists_apply_as_of_the_fetch(spark):
    entries = spark.createDataFrame(
        [("ads", "Example.com", 10, True), ("ads", "example.com", 20, False), ("bad", "a.example.com", 15, True), ("ads", None, 1, True)],
        "list_name string, domain string, dated int, listed boolean",
    )
    pages = [(1, "http://u@a.example.com:80/x", 9), (2, "http://A.example.com./", 12), (3, "//a.example.com", 16)]
    pages += [(4, "https://example.com/?q=//b.org", 20), (5, None, 12), (6, "http://b.example.com", None)]
    found = judge_captures(spark.createDataFrame(pages, "page_id int, url string, fetched_at int"), entries)
    got = {r.page_id: r.matched_domain if r.blocked else None for r in found.collect()}
    assert got == {1: None, 2: "example.com", 3: "a.example.com", 4: None, 5: None, 6: None}


def test_a_worker_holds_few_results_at_once(spark, monkeypatch):
    monkeypatch.setattr(texts, "TEXTS_AT_ONCE", 2)
    docs = spark.createDataFrame([(i, "made up") for i in range(5)], "doc_id bigint, text string").coalesce(1)

    def score(given):
        n = len(list(given))
        return {"n": [n] * n}

    assert sorted(tuple(row) for row in texts.map_texts(docs, score, "n bigint").collect()) == [(0, 2), (1, 2), (2, 2), (3, 2), (4, 1)]

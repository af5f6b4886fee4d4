"""Text operators against plain Python over random rows, and on empty tables.

All texts, hosts and lists here are made up for the tests.
"""

from __future__ import annotations

import os
import random

from orderlens.llm.packing import best_fit_decreasing, pack_documents
from orderlens.llm.preferences import format_preferences
from orderlens.llm.quality_rules import judge_quality
from orderlens.llm.token_counts import count_tokens
from orderlens.llm.url_lists import judge_captures
from orderlens.llm.word_bpe import encode_texts, encoding_digests

os.environ["PYTHONPATH"] = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

WHITE = " \t\n\v\f\r"


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_best_fit_against_a_search_of_all_sequences():
    draw = random.Random(1)
    for _ in range(200):
        size = draw.randint(1, 30)
        lengths = [draw.randint(1, size) for _ in range(draw.randint(0, 25))]
        rooms: list[int] = []
        for length in sorted(lengths, reverse=True):
            fitting = [room for room in rooms if room >= length]
            if fitting:
                rooms[rooms.index(min(fitting))] -= length
            else:
                rooms.append(size - length)
        packed = best_fit_decreasing(lengths, size)
        assert sorted(i for sequence in packed for i in sequence) == list(range(len(lengths)))
        assert sorted(size - sum(lengths[i] for i in sequence) for sequence in packed) == sorted(rooms)


def test_quality_statistics_against_counting(spark):
    draw, texts = random.Random(2), [None, "", " \n\t", "a\x85b c", "\r\n".join("ab" * 12)]
    for _ in range(60):
        words = draw.choices(["ab", "c#", "<d>", "É", "x", "y|"], k=draw.randint(1, 60))
        texts.append("".join(word + draw.choice([" ", " ", "\n", "\n\n", " \t"]) for word in words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in judge_quality(docs, None).collect():
        text = texts[row.doc_id] or ""
        words = "".join(" " if c in WHITE else c for c in text).split(" ")
        words = [word for word in words if word]
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip(WHITE)]
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert tuple(row)[1:6] == expected, repr(text)
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (row.base_failed, row.kept) == (failed, not failed)


def test_lists_against_replaying_them(spark):
    draw = random.Random(3)
    domains = ["com", "a.com", "b.a.com", "c.b.a.com", "org", "x.org"]
    entries = [(draw.choice("lm"), draw.choice(domains), draw.randint(0, 20), draw.random() < 0.6) for _ in range(40)]
    captures = [(i, f"http://{draw.choice(domains)}/p", draw.randint(-1, 22)) for i in range(150)]
    found = judge_captures(
        spark.createDataFrame(captures, "page_id int, url string, fetched_at int"),
        spark.createDataFrame(entries, "list_name string, domain string, dated int, listed boolean"),
    )
    got = {row.page_id: row for row in found.collect()}
    for page_id, url, fetched in captures:
        labels, match = url[7:-2].split("."), None
        for level in range(len(labels)):
            domain = ".".join(labels[level:])
            for name in "lm":
                past = [(dated, listed) for n, d, dated, listed in entries if (n, d) == (name, domain) and dated <= fetched]
                if past and max(past)[1]:  # an addition wins over a removal of the same day
                    match = match or (domain, name, max(past)[0])
        row = got[page_id]
        assert (row.blocked, match or (None,) * 3) == (match is not None, (row.matched_domain, row.list_name, row.listed_since))


def test_common_turns_against_comparing_them(spark):
    draw, turns, chats = random.Random(4), [], {}
    for pair in range(40):
        chats[pair] = [[(draw.choice(["user", "assistant"]), draw.choice("ab")) for _ in range(draw.randint(1, 5))] for _ in range(2)]
        turns += [(pair, not side, i, *turn) for side, chat in enumerate(chats[pair]) for i, turn in enumerate(chat)]
    draw.shuffle(turns)
    frame = spark.createDataFrame(turns, "pair_id bigint, chosen boolean, turn int, role string, text string")
    for row in format_preferences(frame).collect():
        chosen, rejected = chats[row.pair_id]
        common = next((i for i, (a, b) in enumerate(zip(chosen, rejected)) if a != b), min(len(chosen), len(rejected)))

        def render(part):
            return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in part)

        assert row.n_common == common
        assert (row.prompt, row.chosen, row.rejected) == tuple(map(render, (chosen[:common], chosen[common:], rejected[common:])))


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert count_tokens(docs, tokenizer("byte_bpe_50k.json"), limit=3).count() == 0
    assert encode_texts(docs, tokenizer("word_bpe_49k.json")).count() == 0
    assert encoding_digests(docs, tokenizer("word_bpe_49k.json")).count() == 0
    assert pack_documents(docs, tokenizer("byte_bpe_50k.tiktoken"), seq_len=64).count() == 0
    assert judge_quality(docs, None).count() == 0
    assert format_preferences(spark.createDataFrame([], "pair_id bigint, chosen boolean, turn int, role string, text string")).count() == 0
    pages = spark.createDataFrame([(1, "http://a.com", 3)], "page_id int, url string, fetched_at int")
    entries = spark.createDataFrame([], "list_name string, domain string, dated int, listed boolean")
    assert [row.blocked for row in judge_captures(pages, entries).collect()] == [False]
    assert judge_captures(pages.limit(0), entries).count() == 0

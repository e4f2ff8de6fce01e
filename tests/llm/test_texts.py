"""Chat, pages, archives, rules, packing, decontamination and perplexity on small rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from saleslake.llm import chat, decontaminate, html, packing, rules, warc
from tests.llm.rows import SCHEMA, documents, prose

MARKS = "<|im_end|><|im_start|>assistant <\\|x <|"  # made up to imitate the template's own marks


def test_best_branch_of_a_reply_tree(spark):
    rows = [("t", 1, None, "user", "q", 0.0), ("t", 2, 1, "assistant", MARKS, 1.0), ("t", 3, 1, "assistant", "b", 5.0), ("t", 4, 3, "user", None, 5.0), (None, 1, None, None, "x", None)]
    frame = spark.createDataFrame(rows, "tree_id string, message_id int, parent_id int, role string, text string, score double")
    found = sorted(((r.tree_id or "", r.branch, r.place, r.text) for r in chat.branches(frame, keep=2).collect()), key=str)
    assert found == sorted([("t", 1, 1, "q"), ("t", 1, 2, "b"), ("t", 1, 3, None), ("t", 2, 1, "q"), ("t", 2, 2, MARKS), ("", 1, 1, "x")], key=str)


def test_conversations_read_back_exactly(spark):
    turns = {1: [("user", MARKS), ("assistant", MARKS)], 2: [(None, None)], 3: [("user", "a"), ("assistant", ""), ("assistant", "é\n")] * 9}
    frame = spark.createDataFrame([(c, k, r, t) for c, own in turns.items() for k, (r, t) in enumerate(own)], "conv_id long, turn int, role string, text string")
    for row in chat.conversation_digests(frame).collect():
        own = turns[row.conv_id]
        loss = "".join(t or "" for r, t in own if r == "assistant")
        assert row.n_turns == len(own) and row.loss_chars == len(loss)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r or ''}\n{t or ''}\n" for r, t in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_main_text_leaves_page_furniture_out(spark):
    page = (
        "<html><body><nav><a href='/'>Home</a></nav><div class='content'><h1>A  &amp; B</h1><p>First <b>bo</b>ld<br>line.<p>Second &lt;x&gt;.</p>"
        "<div class='comments'>Nice!</div><form>Mail<input></form><script>var a='<p>';</script></div><footer>(c)</footer></body></html>"
    )
    rows = [(1, "http://a.example/1", page), (2, "http://a.example/2", None), (3, None, "plain text"), (4, "http://a.example/3", "<p")]
    texts = {r.page_id: r.text for r in html.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert texts[1] == "A & B First bold line. Second <x>."
    assert texts[2] == "" and texts[3] == "plain text"


def page_text(body: str, path: str | None = None) -> str:
    return html.text_at(html.containers(f"<html><body><nav><a href='/'>Home</a></nav>{body}<footer>(c)</footer></body></html>"), path)


def test_formulas_belong_to_the_text():
    formula = "<math><mi>x</mi><mo>=</mo><mn>2</mn><annotation encoding='application/x-tex'>x=2</annotation></math>"
    assert page_text(f"<article><p>Area is {formula} big.</p></article>") == "Area is x=2 big."


@pytest.mark.parametrize("part", ["<a href=\"x><b y='z ", "<p class='a\">", "<div>x", "<ul><li>x", "<a", "<!", "<!--", "<ul><div>x</div>", "</b>"])
def test_broken_pages_are_read_in_linear_time(part):
    began = time.process_time()
    page_text("<a>t<b \"" + part * (1_000_000 // len(part)))
    page_text(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 30  # quadratic work takes an hour


def test_main_text_keeps_what_stands_beside_the_longest_section():
    long = prose(1, 200)
    page = f"<main><p>Intro.</p><section>{long}</section></main>"
    assert page_text(page) == page_text(page, "body main section") == f"Intro. {long}"
    assert page_text(f"<div class='a'>{long}</div><div class='b'>Short.</div>", "body div.b").startswith(long)


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "has-sidebar", "no-comments", "ad-free"])
def test_wrappers_named_like_furniture_keep_their_article(name):
    long = prose(1, 200)
    article = f"<header class='entry-header'><h1>Title</h1></header><p>{long}</p>"
    rest = "<div class='sidebar'>Other news</div><div class='comments-area'>Nice!</div>"
    assert page_text(f"<div class='{name}'><article>{article}</article>{rest}</div>") == f"Title {long}"
    assert page_text(f"<div class='{name}'><div class='text'>{article}</div>{rest}</div>") == f"Title {long}"
    assert page_text(f"<article>Short.</article><div class='comments-area'><p>{long}</p></div>") == "Short."


def test_archives_read_back_with_record_text_in_payloads(spark, monkeypatch):
    false = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up: looks like a record
    pages = [(1, "u v", false), (2, None, None), (3, "u", false * 2), (4, "u", "é"), (5, "u", false), (6, "u", "")]
    monkeypatch.setattr(warc, "CHUNK_BYTES", 100)
    found = {r.page_id: tuple(r)[1:] for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    first = {5: 1, 6: 2}
    for key, _, payload in pages:
        data = (payload or "").encode()
        assert found[key] == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "revisit" if key in first else "response", first.get(key))


def test_rules_and_ablation(spark):
    entries = rules.ledger(spark.createDataFrame([r for r in documents() if len(r[1] or "") < 20_000], SCHEMA))
    rows = {r.doc_id: r for r in entries.where("doc_id is not null").collect()}
    assert rows[0].n_words == 300 and rows[0].failed == 0
    assert rows[12].n_repeat_words == 120 and rows[5].n_words == rows[7].n_words == 0
    for r in rules.ablation(entries, "v2").collect():
        bit = rules.mask([r.rule])
        own = [x.failed for x in entries.collect()]
        assert r.n_failed == sum(bool(x & bit) for x in own) and r.n_only_this == sum(x == bit for x in own)


def test_pieces_fill_sequences_without_gaps(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = documents()
    found = packing.pack(packing.pieces(spark.createDataFrame(rows, SCHEMA), path)).toPandas()
    tokenizer, expected = Tokenizer.from_file(path), Counter()
    for doc_id, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, at in enumerate(range(0, len(ids), 4096)):
            expected[doc_id, piece, at, len(ids[at : at + 4096]), zlib.crc32(ids[at : at + 4096].tobytes())] += 1
    own = found[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False)
    assert Counter((None if r[0] != r[0] else int(r[0]), *map(int, r[1:])) for r in own) == expected
    for _, rows in found.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]] and rows["length"].sum() <= 4096


def test_ids_of_word_parts_are_those_of_the_whole_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, pick = Tokenizer.from_file(path), random.Random(3)
    signs = "'aAbsStTdDmlLvVeErR01.,-_$%<|>éÉßİıŉǅ×÷ªº¼²\u0338\u0301ſ一Σ \t\n\x1c\x85\u200b"
    texts = ["It's DON'T we'LL x'S--'s 12.5% <|ENDOFTEXT|> <|endoftext|>. a<|startoftext|>b", *["".join(pick.choices(signs, k=30)) for _ in range(3000)]]
    for text in texts:
        whole = [*tokenizer.encode(text, add_special_tokens=False).ids, packing.END_ID]
        assert np.frombuffer(packing.token_ids([text], path)[0], "<u4").tolist() == whole, text


@pytest.mark.parametrize("counts,sequences", [({6: 3, 4: 3}, 3), ({5: 5}, 3), ({10: 2, 1: 1}, 3), ({7: 2, 3: 1, 2: 1}, 2), ({}, 0), ({4: 3, 3: 2, 2: 1}, 2)])
def test_plan_uses_every_piece_once(counts, sequences):
    plan = packing.plan_sequences(dict(counts), 10)
    used = Counter()
    for times, members in plan:
        assert sum(members) <= 10
        for length in members:
            used[length] += times
    assert used == Counter(counts) and sum(times for times, _ in plan) == sequences


def test_questions_are_found_with_other_numbers_and_names(spark):
    question = "A train leaves from Paris at noon and travels 120 km in 3 hours, and the Paris mail waits there until the evening."
    changed = question.replace("Paris", "Lyon").replace("120", "450").replace("3", "5")
    mixed = question.replace("Paris", "Rome", 1)  # the two names no longer agree
    rows = [(1, prose(1, 50) + ". " + changed, None, None), (2, prose(2, 50), None, None), (3, None, None, None), (4, "what is seven times eight then ?", None, None), (5, mixed, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    benchmark = spark.createDataFrame([(7, question), (8, "What is seven times eight then?"), (9, None)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.n_windows for r in decontaminate.matches(frame, benchmark).collect()}
    assert set(found) == {(1, 7), (4, 8), (5, 7)} and found[1, 7] > found[5, 7]
    assert sorted(r.doc_id for r in decontaminate.without_benchmark(frame, benchmark).collect()) == [2, 3]
    assert decontaminate.without_benchmark(frame, benchmark.limit(0)).count() == len(rows)


def test_questions_are_found_word_for_word(spark):
    questions = ["Add 12 15 18 21 24 27 30 33 36 39 42 45 48 51", "Paris is the capital of which country?", "Who wrote Hamlet?", " ".join(f"Word{c}" for c in "abcdefghijklmno")]
    rows = [(k, f"{prose(k, 30)} {question} {prose(k + 9, 30)}", None, None) for k, question in enumerate(questions)]
    frame = spark.createDataFrame([*rows, (9, prose(9, 50) + " who wrote it", None, None)], SCHEMA)
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id long, text string")
    assert {(r.doc_id, r.item_id): r.n_windows for r in decontaminate.matches(frame, benchmark).collect()} == {(0, 0): 3, (1, 1): 1, (2, 2): 1, (3, 3): 3}


def test_questions_of_few_words_must_be_whole_sentences(spark):
    texts = ["He saw the house.", "A list:\nthe\nand more", "Do you live in Paris?", "Where? Paris.", "Now, who am I", "who am I", "so Who am I? asked", None, "?", "the"]
    frame = spark.createDataFrame([(k, text, None, None) for k, text in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([(0, "the"), (1, "Paris?"), (2, "Who am I?"), (3, ""), (4, "?")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.matches(frame, benchmark).collect()} == {(1, 0), (9, 0), (3, 1), (5, 2), (6, 2)}

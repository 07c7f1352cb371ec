"""Operators on single texts, against plain Python versions and public tokenizer libraries."""

import collections
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer, models

import corpus_pipeline
from switchboard.llm import bpe, chat, html_text, language, quality, repetition, unigram

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made up for the tests: short, repeated, null, oddly spaced and very long texts.
TEXTS = [None, "", "  \n", "a a a a a a", "one two three four five one two three four five", "x\nx\n x\n\nx",
         "it's  we'll \n　go 12½ été \U0001f600!", "z" * 5000, "word " * 3000, "a\x1cb\x0bc\r\nd"]
TEXTS += ["".join(random.Random(i).choice("ab th'se \n\t1é!") for _ in range(i % 200)) for i in range(300)]


@pytest.fixture(scope="module")
def texts(spark):
    """Every text twice, one row without an id, and a column whose name an operator also gives."""
    rows = [(i, text, 0) for i, text in enumerate(TEXTS * 2)] + [(None, "no id here", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(4)


def repeats(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(i, i + 5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered))


def test_repetition_matches_window_counts(texts):
    stats = repetition.repetition_verdict(repetition.repetition_statistics(texts)).collect()
    assert len(stats) == 2 * len(TEXTS) + 1
    for row in stats:
        text = "no id here" if row.id is None else TEXTS[row.id % len(TEXTS)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == repeats(text)
        assert row.kept <= (not row.base_failed)


def test_byte_bpe_matches_tiktoken_and_decodes_exactly(texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = texts.select("text", bpe.token_encoder(ranks)("text").alias("ids"))
    for row in encoded.select("text", "ids", bpe.token_decoder(ranks)("ids").alias("back")).collect():
        assert np.frombuffer(bytes(row.ids), "<u4").tolist() == library.encode_ordinary(row.text or "")
        assert bytes(row.back).decode() == (row.text or "")


def test_unigram_counts_match_the_tokenizers_library():
    for i in range(300):
        draw = random.Random(i)
        alphabet = draw.choice(["ab", "abc▁", "abé▁"])
        scores = {"".join(draw.choices(alphabet, k=draw.randint(1, 4))): float(-draw.randint(0, 5)) for _ in range(9)}
        library = Tokenizer(models.Unigram([("<unk>", min(scores.values())), *scores.items()], 0, False))
        counter = unigram.PieceCounter(unigram.Vocabulary(scores, False))
        text = "▁" + "".join(draw.choices(alphabet + "z", k=12))
        assert counter.count(text) == len(library.encode(text).ids), (scores, text)


def test_unigram_column_counts_whole_texts(texts):
    vocabulary = unigram.Vocabulary({"▁": -2.0, "a": -1.0, "▁a": -1.5}, True)
    counted = dict(texts.select("text", unigram.token_counter(vocabulary)("text")).distinct().collect())
    assert counted[None] == counted[""] == 0
    assert counted["a a a a a a"] == 6
    assert counted["z" * 5000] == 5001


def test_language_on_held_out_texts(spark):
    # Invented words of two made-up languages.
    draw = random.Random(3)
    words = {"aa": ["ka", "kato", "rika"], "bb": ["üth", "wen", "schün"]}
    langs = [draw.choice(["aa", "bb"]) for _ in range(240)]
    rows = [(i, " ".join(draw.choices(words[lang], k=draw.randint(3, 90))), lang) for i, lang in enumerate(langs)]
    docs = spark.createDataFrame([*rows, (500, None, "aa"), (501, "12 !", "bb"), (502, "ka", None)], "doc_id long, text string, lang string")
    model = language.fit_language_model(docs.where("doc_id % 3 != 1"))
    found = docs.select("doc_id", "lang", language.language_of(model)("text").alias("found")).collect()
    assert {row.found.lang for row in found if row.doc_id in (500, 501)} == {"und"}
    tested = [row.found.lang == row.lang for row in found if row.doc_id % 3 == 1 and row.doc_id < 500]
    assert sum(tested) >= 0.95 * len(tested)
    assert language.fit_language_model(docs.limit(0)) is None


def test_texts_without_a_letter_go_without_named_languages(spark):
    docs = spark.createDataFrame([(1, "12 !", None), (2, "ka", None), (3, None, None), (4, "é 1", None), (5, "", None)],
                                 "doc_id long, text string, lang string")
    assert {row.doc_id for row in corpus_pipeline.known_language(spark, docs, "").collect()} == {2, 4}


def test_quality_on_held_out_texts(spark):
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(["BUY!!", "NOW!!"] if i % 2 else ["calm", "words."], k=draw.randint(5, 60)))) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None)], "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "cast(1 - doc_id % 2 as int) as quality").where("doc_id % 5 != 0 and doc_id < 900")
    model = quality.fit_quality_model(docs, labels)
    scored = docs.select("doc_id", quality.quality_score(model)("text").alias("score")).collect()
    tested = [(row.score >= 0.5) == (row.doc_id % 2 == 0) for row in scored if row.doc_id < 900 and row.doc_id % 5 == 0]
    assert sum(tested) >= 0.95 * len(tested)
    none = quality.fit_quality_model(docs, labels.limit(0))
    assert {row[0] for row in docs.select(quality.quality_score(none)("text")).collect()} == {0.5}


def test_main_text_leaves_page_furniture():
    page = """<header><h1>Site</h1></header><nav><a href=1>a</a></nav><div class="cookie-notice">We use cookies here.</div>
    <div class=content><h1>Title</h1><div><p>First  paragraph with enough words &amp; more.<p>Second <a href=2>one</a>.</div>
    <div><p>Third paragraph, long enough to count as text.</div><form><input></form>
    <section id="comments"><p>I liked reading this a lot!</p></section></div><script>var x = "</p>";</script><footer>c</footer>"""
    assert html_text.main_text(page).split("\n") == [
        "Title", "First paragraph with enough words & more.", "Second one.", "Third paragraph, long enough to count as text."]
    assert [html_text.main_text(p) for p in (None, "", "<body></body>", "a < b", "<p>a<p>b")] == ["", "", "", "a < b", "a\nb"]


@pytest.mark.parametrize("wrapper", [
    '<div class="content has-sidebar">{}</div>', '<div class="post comments-open">{}</div>', '<form id="page">{}</form>',
    '<form><div class="page has-sidebar"><div class="post comments-open">{}</div></div></form>'])
def test_main_text_survives_marked_wrappers(wrapper):
    article = [f"Sentence {i} of the story goes on for a while, with a comma and a full stop." for i in range(12)]
    body = "<h1>Story</h1>" + "".join(f"<p>{line}</p>" for line in article)
    comments = "".join(f'<div class="comment"><p>Reader {i} says so and repeats it at some length here.</p></div>' for i in range(40))
    aside = f'<div class="sidebar"><p>Buy this now.</p></div><div id="comments">{comments}</div>'
    for page in (wrapper.format(body + aside), wrapper.format(body) + aside, aside + wrapper.format(body)):
        text = html_text.main_text(f"<html><body>{page}</body></html>")
        assert all(line in text for line in article)
        assert "Buy this" not in text and "Reader" not in text
    short = '<div class="ad">An offer that is longer than the news itself.</div><article><h1>News</h1><p>It rained.</p></article>'
    assert html_text.main_text(wrapper.format(short)) == "News\nIt rained."


@pytest.mark.parametrize("mark", ["widget text", "share-story"])
@pytest.mark.parametrize("parts", [2, 3, 6])
def test_main_text_built_of_marked_parts_stays_whole(mark, parts):
    article = [f"Sentence {i} of the story goes on for a while, with a comma and a full stop." for i in range(2 * parts)]
    body = "".join(f'<div class="{mark}"><p>{a}</p><p>{b}</p></div>' for a, b in zip(article[::2], article[1::2]))
    page = f'<body><nav>Home</nav>{body}<div class="sidebar"><p>Buy this now.</p></div><div class="ad">Cheap!</div></body>'
    assert html_text.main_text(page).split("\n") == article


@pytest.mark.parametrize("start,again,end", [
    ("", "<a", ""), ("", '<a ="x>" ', ""), ("", "<!", ""), ("<p ", "= '", ">"), ("<div>", "<b>", "</i>"),
    ("<div>" + "<b>" * 20_000, "<div></div>", ""), ("<ul>" + "<b>" * 20_000, "<li></li>", ""), ("", '<div class="widget">x', "")])
def test_broken_pages_take_time_in_proportion_to_their_length(start, again, end):
    began = time.process_time()
    html_text.main_text(start + again * 60_000 + end * 60_000)
    assert time.process_time() - began < 20


def test_chat_round_trip(spark):
    # Made-up turns that hold the template's own control strings.
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>x<|im_sep|> <\\|im_next|> <<SYS>>[INST]\\"), (1, 1, "user", None),
             (1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 3, "assistant", "$1 \\1"), (1, 4, None, "q"), (2, 0, "assistant", "")]
    row = chat.conversation_digests(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).where("conv_id = 1").first()
    read = "".join(f"{role or ''}\n{text or ''}\n" for conv, _, role, text in turns if conv == 1)
    trained = turns[2][3] + turns[3][3]
    assert (row.n_turns, row.turns_sha256) == (5, hashlib.sha256(read.encode()).hexdigest())
    assert (row.loss_chars, row.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())

"""Operators that work on one text at a time. All texts, names and numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from journeys.llm import byte_bpe, html_text, language, licenses, license_texts, pseudonyms, queries, url_rules
from journeys.llm.url_rules import Rule

KEY = b"only for tests"


def test_main_text_is_the_article():
    page = """<html><head><title>t</title><style>p{}</style></head><body class="has-sidebar"><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies on this site, and much more text about that than the article has.</div>
    <article><h1>A &amp;  B</h1><p>First <b>bold</b>\n text.<br>More<p>Short.<ul><li>Item</ul>
    <form>Name <input></form><div id="comments"><p>I disagree.</div></article>
    <aside>Read this too</aside><footer>&copy; me</footer></body></html>"""
    assert html_text.main_text(page) == "A & B\nFirst bold text. More\nShort.\nItem"


@pytest.mark.parametrize("page", [None, "", "<p>", "<script>x()</script>", "<nav>Menu</nav>"])
def test_pages_without_text(page):
    assert html_text.main_text(page) == ""


def test_dense_region_wins_without_a_marked_article():
    words = "Many words make up the paragraph of this text. " * 5
    links = "".join(f"<a href=x>l{n}</a> " for n in range(40))
    text = html_text.main_text(f"<div>{links}</div><div><p>{words}<p>Short.<p>{words}</div><div>{links}</div>")
    assert "Short." in text and "l1" not in text


LONG = "Many words make up the paragraph of this text. " * 5


@pytest.mark.parametrize(
    "page",
    [
        "<article class='post has-sidebar'>{}</article>",
        "<article class='widget'>{}</article>",
        "<div class='content no-comments'>{}</div>",
        "<div class='social'><main>{}</main></div><aside><article>Read this too</article></aside>",
        "<form><nav>Menu</nav><main>{}</main><div id=comments><article>I disagree.</article></div></form>",
        "<form><div>{}</div><footer>About us</footer></form>",
    ],
)
def test_what_holds_the_article_is_not_left_out(page):
    assert html_text.main_text(page.format(f"<h1>Title</h1><p>{LONG}</p>")) == f"Title\n{LONG.strip()}"


def test_ids_made_from_titles_do_not_hide_parts_of_an_article():
    parts = "<section id=notice-period><h2 id=social-history>A</h2>B</section><section id=related><h2 id=comments>C</h2>D</section>"
    assert html_text.main_text(f"<article><p>{LONG}</p>{parts}</article>") == f"{LONG.strip()}\nA\nB\nC\nD"


def test_names_within_a_line_do_not_cut_its_sentence():
    page = f"<article><p>{LONG}</p><p>The <span class='search'>lost</span> ark is <a class='related'>here</a>.</p></article>"
    assert html_text.main_text(page) == f"{LONG.strip()}\nThe lost ark is here."


@pytest.mark.parametrize(
    "mark",
    [
        "class='advert-box'", "class='ad-unit'", "class='box cookie-popup'", "id='userComments'", "class='post__comments'",
        "class='ad_slot-2'", "style='color:red; display: none'", "hidden",
    ],
)
def test_adverts_notices_comments_and_hidden_text_are_left_out(mark):
    page = f"<article><p>{LONG}</p><div {mark}><p>{LONG}</p>Buy now</div><p>The end.</p></article>"
    assert html_text.main_text(page) == f"{LONG.strip()}\nThe end."


@pytest.mark.parametrize("name", ["no-comments", "social-history", "notice-period", "ad-hoc", "download", "research", "main-content"])
def test_names_that_only_contain_such_a_word_say_nothing(name):
    assert html_text.main_text(f"<article><p>{LONG}</p><div class={name}>The end.</div></article>") == f"{LONG.strip()}\nThe end."


@pytest.mark.parametrize(
    "blocks",
    [
        f"<h1>Title</h1><div>{LONG}</div><div>Short.</div><div>{LONG}</div>",
        f"<div><h1>Title</h1></div><div><div>{LONG}</div></div><section><div>Short.</div></section><div><div>{LONG}</div></div>",
        f"<h1>Title</h1><div>{LONG}</div><div>Short.</div>",
    ],
)
def test_short_blocks_of_an_unmarked_article_stay(blocks):
    menu = "<div>" + "".join(f"<div><a href=x>Page {n}</a></div>" for n in range(30)) + "</div>"
    lines = html_text.main_text(f"<body>{menu}<div id=content>{blocks}</div>{menu}</body>").split("\n")
    assert lines == ["Title", LONG.strip(), "Short.", LONG.strip()][: 2 + blocks.count("<div>Short") + (blocks.count(LONG) > 1)]


def test_permutations_are_bijective():
    for size in (1, 2, 10, 97):
        assert sorted(pseudonyms.permute(n, size, KEY, b"t") for n in range(size)) == list(range(size))


@pytest.mark.parametrize(
    "value, kind",
    [
        ("4111111111111111", "card"), ("4111 1111 1111 1111", "card"), ("1.23.145.9", "ip"), ("2024-02-29", "date"),
        ("DE89 3704 0044 0532 0130 00", "iban"), ("123-45-6789", "ssn"), ("+1 (017) 555-7713", "phone"),
        ("ann.34@mail7.example.com", "email"), ('token = "24be64439e3e49cf46b2d7c90f3602a3d0b907ff', "secret"),
    ],
)
def test_pseudonyms_keep_format_and_stay_valid(value, kind):
    text, spans = pseudonyms.pseudonymise_text(f"é {value}, and {value}", KEY)
    new = text[2 : 2 + len(value)]
    assert [s["kind"] for s in spans] == [kind, kind] and new != value and text == f"é {new}, and {new}"
    again, spans = pseudonyms.pseudonymise_text(new, KEY)
    assert [s["kind"] for s in spans] == [kind]


def test_a_number_is_linked_however_it_is_grouped():
    plain, grouped = (pseudonyms.pseudonymise_text(x, KEY)[0] for x in ("4111111111111111", "4111-1111-1111-1111"))
    assert grouped.replace("-", "") == plain


@pytest.mark.parametrize("text", ["4111111111111112", "999.1.1.1", "2023-02-29", "Chapter 12, page 7", "1 2 3", ""])
def test_what_is_not_valid_stays(text):
    assert pseudonyms.pseudonymise_text(text, KEY) == (text, [])


@pytest.mark.parametrize(
    "value, after",
    [
        ("4111 1111 1111 1111", " 12/27"), ("4111 1111 1111 1111", " 123"), ("4111-1111-1111-1111", " 7, or later"),
        ("ES91 2100 0418 4502 0005 1332", " BIC"), ("ES9121000418450200051332", " BANK OF X"), ("BE68 5390 0754 7034", " 2024 EUR"),
        ("AT61 1904 3002 3457 3201", " 12"), ("PL61 1090 1014 0000 0712 1981 2874", " SWIFT"),
    ],
)
def test_numbers_and_words_after_a_value_do_not_hide_it(value, after):
    text, spans = pseudonyms.pseudonymise_text(value + after, KEY)
    assert [(s["start"], s["length"]) for s in spans] == [(0, len(value))]
    assert text == pseudonyms.pseudonymise_text(value, KEY)[0] + after and value not in text


@pytest.mark.parametrize("start", ["token=", "private_key: ", "sk-", "xoxb-"])
def test_long_secrets_are_replaced_to_their_end(start):
    value = "".join(random.Random(5).choices("abcdefghijkmnpqrtuvwxyzABCDEF0123456789-", k=3000)) + "a1"
    text, spans = pseudonyms.pseudonymise_text(f"{start}{value} end", KEY)
    new = text[len(start) : -len(" end")]
    assert len(spans) == 1 and len(new) == len(value) and text.endswith(" end")
    assert all(new[at : at + 40] != value[at : at + 40] for at in range(0, 3000, 40)) and new[-20:] != value[-20:]


def test_what_follows_a_long_value_without_digits_is_found():
    start = "token=" * 50_000 + "abcdefgh"
    for end in ("/ann@example.com", "/token: abc123def456"):
        text, spans = pseudonyms.pseudonymise_text(f"{start}{end} 1", KEY)
        assert len(spans) == 1 and text.startswith(start) and end not in text


def test_pseudonyms_of_null(spark):
    row = spark.createDataFrame([(None,)], "text string").select(pseudonyms.pseudonymise(F.col("text"), KEY).alias("x"))
    assert row.first().x.text is None


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def odd_texts():
    chance = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyz ABCétionßü的 \n.,'0123"
    for n in range(800):
        own = letters if n % 2 else letters[: chance.randint(2, 8)]
        yield "".join(chance.choice(own) for _ in range(chance.randint(0, 60)))
    yield from ("", " ", "  a", "a  b   c \n\n d\t\n e ", "it's 's", "日本語 🙂", "a\x1c b\x85 c \x1c d", "x" * 5000, "<|endoftext|>")
    yield "ab  c d,é e\n " * 12_000  # longer than what is encoded at a time


def test_transducer_gives_the_ids_of_merging_by_rank(ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    encoder = byte_bpe.Encoder(ranks)
    encoder.transducer.max_states = 500  # states are dropped and made again
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for text in odd_texts():
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == known.encode_ordinary(text), text


def test_decoding_in_blocks_restores_the_text(spark, ranks_path):
    texts = [*odd_texts()][-60:]
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string")
    ids = docs.select("text", byte_bpe.encode(F.col("text"), ranks_path).alias("ids"))
    for row in ids.select("text", byte_bpe.decode(F.col("ids"), ranks_path, block=1).alias("back")).collect():
        assert row.back == (row.text or "")


def test_round_trip_gives_the_digests_of_ids_and_text(spark, ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    known = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(t,) for t in [*[*odd_texts()][-40:], None]], "text string")
    for row in docs.select("text", byte_bpe.round_trip(F.col("text"), ranks_path).alias("found")).collect():
        ids = np.array(known.encode_ordinary(row.text or ""), "<u4")
        text = hashlib.sha256((row.text or "").encode()).hexdigest()
        assert tuple(row.found) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), text)


def test_longest_rule_wins():
    rules = [Rule("allow", "com"), Rule("block", "a.com", "/x/"), Rule("allow", "www.a.com", "/x/"), Rule("block", "a.com", "/x/yz")]
    trie = url_rules.build_trie([*rules, Rule("allow", "a.com", "/x/")])

    def judged(url):
        rule = url_rules.longest_match(trie, *url_rules.split_url(url))
        return rule and (rule.verdict, rule.name)

    assert judged("http://B.a.COM/x/1?q") == ("block", "a.com/x/")
    assert judged("http://www.a.com/x/") == ("allow", "www.a.com/x/")
    assert judged("http://a.com/x/yzz#f") == ("block", "a.com/x/yz")
    assert judged("http://ba.com/x") == ("allow", "com/")
    assert judged("http://com") is judged("a.com/x/") is judged(None) is judged("http://a.org/") is None


def test_licences_are_found_in_any_spelling(spark):
    mit = "The MIT Licence (MIT)\n\nCopyright (c) 2020 Some One\n\n" + license_texts.MIT.lower().replace(",", " ,")
    texts = [(1, mit), (2, "Prose.\nreleased under the  MIT licence"), (3, None), (4, "Copyright law is old."), (4, "")]
    docs = spark.createDataFrame(texts, "doc_id int, text string")
    found = licenses.find_licenses(docs, licenses.known_licenses(spark)).collect()
    assert {(r.doc_id, r.line, r.license_id) for r in found if r.license_id} == {(1, None, "MIT"), (2, 2, "MIT")}
    assert sorted(r.doc_id for r in found if r.line is None) == [1, 2, 3, 4, 4]


def test_whole_texts_of_longer_licences_are_known(spark):
    ids = ["Apache-2.0", "CC-BY-4.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"]
    texts = {name: (license_texts.FILES / f"{name}.txt").read_text(encoding="utf-8") for name in ids}
    rows = [(name, " ".join(text.split(" ")).upper()) for name, text in texts.items()]
    rows.append(("Apache-2.0", texts["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Some One")))
    rows.append(("GPL-3.0", texts["GPL-3.0"].split("END OF TERMS")[0]))
    docs = spark.createDataFrame([*rows, (None, texts["MPL-2.0"][:9000])], "doc_id string, text string")
    found = licenses.find_licenses(docs, licenses.known_licenses(spark)).where("line IS NULL").collect()
    assert len(found) == 10 and all(r.license_id == r.doc_id for r in found)


def test_languages_of_unseen_texts(spark):
    words = {"xa": ["ba", "bado", "dola"], "yb": ["ski", "krsti", "trsk"]}
    chance = random.Random(4)
    rows = [(lang, " ".join(chance.choices(own, k=20))) for lang, own in words.items() for _ in range(20)]
    model = language.fit(spark.createDataFrame([*rows, (None, "x"), ("xa", None)], "lang string, text string"))
    asked = [("ba dola",), ("krski",), ("badola",), ("12 !",), (None,), ("ж",)]
    found = language.identify(spark.createDataFrame(asked, "text string"), model).collect()
    assert [r.lang_pred for r in found[:5]] == ["xa", "yb", "xa", "und", "und"]
    assert found[5].known_words == 0 and all(0 <= r.score <= 1 for r in found)


def test_without_labels_nothing_is_learnt(spark):
    docs = spark.createDataFrame([(None, "some text")], "lang string, text string")
    assert language.identify(docs, language.fit(docs)).first().lang_pred == "und"


def test_texts_in_scripts_without_labels_stay(spark):
    rows = [(1, "some text", "en"), (2, "ქართული ტექსტი", None), (3, "12 !", None), (4, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, docs, "").collect()} == {1, 2}


def test_rare_languages_are_learnt(spark):
    common = spark.range(20_000).selectExpr("'xa' lang", "concat('bado ', id) text")
    rare = spark.range(5).selectExpr("'yb' lang", "concat('კატა ', id) text")
    model = language.fit(common.union(rare), documents=100)
    assert model.languages == ["xa", "yb"] and language.Scorer(model).predict("კატა")[0] == "yb"


def test_long_runs_are_learnt_to_their_end():
    batch = pa.record_batch({"lang": ["xa"], "text": ["ab" * 100 + "xyz"]})
    counted = {gram for found in language.count_grams(iter([batch])) for gram in found.column("gram").to_pylist()}
    assert {"xyz", "z>", "bxyz>"} <= counted


def test_a_common_language_leaves_room_for_a_rare_one(spark):
    """All words are made up, and each occurs more often in the common language than any in the rare one."""
    common = [("xa", " ".join(f"ka{chr(97 + n % 26)}{chr(97 + n // 26)}" for n in range(600)))] * 30
    rare = [("yb", "zoru zemi")]
    model = language.fit(spark.createDataFrame(common + rare, "lang string, text string"), entries=50)
    assert {(0, "zoru"), (0, "zemi")} <= set(model.rows)
    assert language.Scorer(model).predict("zoru")[0] == "yb"


def test_only_letters_tell_a_language(spark):
    model = language.fit(spark.createDataFrame([("xa", "\u0939\u093f\u0928 \u00bd \u2461"), ("yb", "abc")], "lang string, text string"))
    assert language.Scorer(model).predict("\u00bd \u2461 12 _") == ("und", 0.0, 0)
    assert (0, "\u0939\u093f\u0928") in model.rows  # a letter stays with its marks


def test_registered_job_tells_held_out_languages(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    found = queries.document_languages(spark, folder).collect()
    assert len(found) == len(docs) and {r.held_out for r in found} == {True, False}
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    unseen = [r for r in found if r.held_out and docs[r.doc_id].lang and docs[r.doc_id].text]
    right = sum(r.lang_pred == docs[r.doc_id].lang for r in unseen)
    assert right / len(unseen) >= 0.9


@pytest.mark.parametrize("pattern", ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%-d/%-m/%Y", "%-m/%-d/%Y"])
def test_dates_stay_apart_and_keep_their_format(pattern):
    days = [dt.date(1990, 1, 1) + dt.timedelta(days=n) for n in range(40 * 365)]
    texts = {day.strftime(pattern) for day in days}
    new = {text: pseudonyms.date(text, KEY) for text in texts}
    assert len(set(new.values())) == len(texts)
    for text, other in new.items():
        assert len(text) == len(other)
        numbers = [re.findall(r"\d+", t) for t in (text, other)]
        assert pseudonyms.read_date(numbers[0])[1] == pseudonyms.read_date(numbers[1])[1]


def test_dates_with_a_time_and_lower_case_ibans_are_found():
    text, spans = pseudonyms.pseudonymise_text("at 2024-01-15T10:00:00Z by de89370400440532013000, not 2024-01-15Tx", KEY)
    assert [s["kind"] for s in spans] == ["date", "iban"]
    assert "2024-01-15T10" not in text and "T10:00:00Z by de" in text and text.endswith("not 2024-01-15Tx")


def test_long_texts_reach_python_in_small_batches(spark):
    docs = spark.range(100).selectExpr("id AS doc_id", "repeat('word ', 20000) AS text").coalesce(1)

    @F.arrow_udf("bigint")
    def rows_at_once(texts: pa.Array) -> pa.Array:
        return pa.array([len(texts)] * len(texts), pa.int64())

    def most() -> int:
        return max(r.n for r in docs.select(rows_at_once("text").alias("n")).collect())

    try:
        corpus_pipeline.replace_personal_data(spark, docs, "")
        assert most() <= 25
        spark.conf.set(corpus_pipeline.BATCH_SETTING, "5m")
        corpus_pipeline.replace_personal_data(spark, docs, "")
        assert 25 < most() <= 55
    finally:
        spark.conf.unset(corpus_pipeline.BATCH_SETTING)


def test_the_pipeline_leaves_the_session_as_it_was(spark, tmp_path, monkeypatch):
    spark.range(100).selectExpr("id AS doc_id", "repeat('word ', 20000) AS text").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[3:4])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 100
    assert spark.conf.get(corpus_pipeline.BATCH_SETTING, None) is None

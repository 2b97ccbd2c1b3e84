"""Corpus operators against brute force, exact round trips and small planted cases.

All texts, values and conversations here are made up for the tests.
"""

import hashlib
import html
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from aislekit.llm import (
    chat_snapshots, compression_score, contamination, disclosure, fingerprints, language_mixture, page_templates, simhash_groups, source_mix, toxicity,
)
from aislekit.llm.texts import fold, in_ranges, running_totals

DOCS = "doc_id bigint, text string, source string, score double"
ODD = [(1, None, None, 1.0), (2, "", "a", None), (3, "!!! 123", "a", 2.0), (4, "word " * 30_000, "b", 0.0), (4, "word " * 30_000, "b", 0.0), (5, "one two", None, 3.0)]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, DOCS)


def prose(rng, n, words="the of and river stone walks under light house green over quiet window carries morning".split()):
    return " ".join(rng.choice(words) + rng.choice(("", "", "s", "ed", "ing")) for _ in range(n))


def test_running_totals_cross_ranges(spark):
    rows = [(g, i, i % 5) for g, n in (("hot", 900), (None, 40), ("one", 1)) for i in range(n)]
    got = running_totals(in_ranges(spark.createDataFrame(rows, "g string, i int, v bigint"), "g", ["i"]), "g", ["i"], {"s": F.col("v")}).collect()
    want, seen = {}, Counter()
    for g, i, v in rows:
        seen[g] += v
        want[g, i] = seen[g]
    assert {(r.g, r.i): r.s for r in got} == want


def test_language_of_mixed_and_odd_texts(spark, odd_docs):
    rng = random.Random(1)
    latin = lambda n: " ".join("".join(rng.choice("aeiou") + rng.choice("lmnr") for _ in range(3)) for _ in range(n))
    other = lambda n: " ".join("".join(rng.choice("xyz") + rng.choice("üöä") for _ in range(3)) for _ in range(n))
    rows = [(i, (latin if i % 2 else other)(60), "aa" if i % 2 else "bb") for i in range(60)]
    model = language_mixture.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    asked = spark.createDataFrame([(1, latin(40)), (2, other(40)), (3, latin(60) + " " + other(30))], "doc_id bigint, text string")
    got = {r.doc_id: r.language for r in language_mixture.identify(asked, model).collect()}
    assert (got[1].lang_pred, got[2].lang_pred, got[3].lang_pred) == ("aa", "bb", "aa")
    assert len(got[1].mixture) == 1 and 0.25 < got[3].mixture["bb"] < 0.42
    odd = {r.doc_id: r.language.lang_pred for r in language_mixture.identify(odd_docs, model).collect()}
    assert odd[1] == odd[2] == odd[3] == "und" != odd[5]
    assert language_mixture.identify(odd_docs.limit(0), model).count() == 0


def test_rare_languages_are_learned(spark):
    rows = [(i, "lorem ipsum", "aa") for i in range(3000)] + [(3000 + i, "xyz zyx", "bb") for i in range(2)]
    assert language_mixture.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"), most=20)[0] == ["aa", "bb"]


def test_languages_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    got = language_mixture.document_languages(spark, sf001).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.lang_pred == r.lang for r in got) > 0.97 * len(got) > 0


def test_insults_with_gaps_are_found():
    rng = random.Random(2)
    clean = [prose(rng, 40) for _ in range(300)]
    bad = [f"{prose(rng, 15)} {rng.choice(('blorgface', 'snivelwit'))} {prose(rng, 15)}" for _ in range(60)]
    model = toxicity.fit(clean + bad, np.arange(360) >= 300)
    assert model.score("you blorgface") > 0.5 and model.score(f"{prose(rng, 9)} sniv-elwit {prose(rng, 9)}") > 0.5
    assert max(model.score(prose(rng, 40)) for _ in range(50)) < 0.5
    assert model.score(None) == model.score("") < 0.5
    assert toxicity.fit(["x"], np.array([False])).score("anything") < 0.5


def test_a_verdict_does_not_depend_on_the_place_of_a_sentence():
    rng = random.Random(5)
    long = prose(rng, 60)
    cut = [toxicity.sentence_starts(toxicity._characters(before + long)) for before in ("", "Ab. ", "Quite another start! ")]
    inside = [(c[c > len(before)] - len(before)).tolist() for c, before in zip(cut, ("", "Ab. ", "Quite another start! "))]
    assert inside[0] == inside[1] == inside[2] and len(inside[0]) > 3


def test_insults_in_another_script_are_found():
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("бвгдклмнрст") + rng.choice("аеиоу") for _ in range(rng.randrange(2, 5)))
    usual, insults = [word() for _ in range(400)], [word() + word() for _ in range(8)]
    text = lambda n: " ".join(rng.choice(usual) for _ in range(n))
    bad = lambda: f"{text(15)} {rng.choice(insults)} {text(15)}"
    model = toxicity.fit([text(40) for _ in range(400)] + [bad() for _ in range(150)], np.arange(550) >= 400)
    assert np.mean([model.score(bad()) > 0.5 for _ in range(100)]) > 0.75
    assert np.mean([model.score(text(31)) > 0.5 for _ in range(100)]) < 0.1


def test_items_without_spaces_are_found(spark):
    item = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    docs = spark.createDataFrame([(1, f"前言很短{item}后面还有别的字"), (2, "寒来暑往秋收冬藏闰余成岁律吕调阳"), (3, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (7, "one two three four five six seven")], "item_id bigint, text string")
    assert [tuple(r) for r in contamination.find_items(docs, items).collect()] == [(1, 7, 12, 12, 1.0)]


def test_turns_logged_twice_count_once(spark):
    turns = [(1, 1, "user", "hi"), (1, 2, "bot", "yes"), (1, 2, "bot", "yes"), (1, 3, "user", "bye"), (2, 1, "user", "hi"), (2, 1, "user", "hi"), (2, 2, "bot", "yes")]
    got = chat_snapshots.format_conversations(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert [(r.conv_id, r.n_turns) for r in got] == [(1, 3)] and got[0].text.count("yes") == 1


def test_base_spans_follow_the_patterns():
    patterns = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")

    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else (int(d) * 2 - 9 if d > "4" else int(d) * 2) for i, d in enumerate(reversed(digits))) % 10 == 0

    def valid(kind, text):
        digits = re.sub("[^0-9]", "", text)
        return (True, all(int(p) <= 255 for p in text.split(".")) if kind == 1 else True, 14 <= len(digits) <= 19 and luhn(digits), 10 <= len(digits) <= 15)[kind]

    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("a1.@-+ 05%2(é") for _ in range(rng.randrange(40)))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m[0]))
        assert disclosure.personal_spans(text) == want, text


def test_telling_terms_are_taken_out(spark):
    rng = random.Random(4)
    rows = [(i, prose(rng, 30)) for i in range(300)]
    rows += [(300 + i, f"{prose(rng, 8)} {rng.choice('abcdefgh') * 4} Zebulon wrote from zeb@made-up.example {rng.choice('klmnopq') * 4} {prose(rng, 8)}") for i in range(9)]
    docs = spark.createDataFrame([(*r, "kept") for r in rows], "doc_id bigint, text string, extra string")
    got = {r.doc_id: r for r in disclosure.sanitise(docs).collect()}
    assert len(got) == 309 and all(r.extra == "kept" for r in got.values()) and got[7].text == rows[7][1]
    assert all("zeb@" not in got[i].text and "Zebulon" not in got[i].text for i in range(300, 309))
    assert disclosure.redact("ab cd", [(0, 0, 4), (3, 1, 5)]) == "[EMAIL]"


def test_copies_do_not_hide_telling_terms(spark):
    rng = random.Random(9)
    texts = [prose(rng, 30) for _ in range(300)]
    texts += [f"{prose(rng, 8)} {w * 4} Zebulon wrote from zeb@made-up.example {w * 4} {prose(rng, 8)}" for w in "abcd"]
    docs = spark.createDataFrame([*enumerate(texts + texts[-1:] * 400)], "doc_id bigint, text string")
    assert not [r.text for r in disclosure.sanitise(docs).collect() if "Zebulon" in r.text]


def test_names_in_a_fixed_signature_are_taken_out(spark):
    rng = random.Random(10)
    texts = [prose(rng, 30) + (" Zebulon Quorra zeb@made-up.example" if i % 20 == 0 else "") for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    assert not [r.text for r in disclosure.sanitise(docs).collect() if "Zebulon" in r.text or "Quorra" in r.text]


def test_telling_terms_go_everywhere_in_a_text(spark):
    rng = random.Random(12)
    # made-up names, far from the made-up address and again at the end
    texts = [prose(rng, 30) + " " + prose(rng, 30) + (" Bo" if i == 7 else "") for i in range(300)]
    texts += [f"Zebulon Qi {prose(rng, 60)} zeb@made-up.example {prose(rng, 60)} zebulon" for _ in range(9)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id bigint, text string")
    got = {r.doc_id: r.text for r in disclosure.sanitise(docs).collect()}
    assert got[7] == texts[7] and not [t for t in got.values() if "zebulon" in t.lower() or "Qi" in t]
    assert all(len(got[i]) > len(texts[i]) - 60 for i in range(300, 309))


def test_terms_inside_values_stay_with_them():
    text = "zeb zeb@zeb.example +1 202 555 0143 zeb"
    assert disclosure.term_spans(text, disclosure.personal_spans(text), {"zeb": 5}) == [(0, 5, 3), (36, 5, 39)]


def test_article_text_without_its_surroundings(spark):
    def page(i, body):
        return (i, f"https://News.example/{i}", f"<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><div class='cookie-notice'>Accept</div>"
                f"<nav><a>Home</a></nav><div id=content><div class=story><h1>Title {i} &amp; more</h1>{body}</div><div class=comments><p>reader {i}</p></div></div><footer>end</footer></body></html>")

    pages = [page(i, f"<p>First  {i}<br>line<p>Same on all<ul><li>x {i}</li></ul>") for i in range(12)] + [(50, None, None), (51, "bad url", "plain <b>text</b>"), (52, "https://news.example/x", "")]
    got = {r.page_id: r for r in page_templates.extract_articles(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert got[3].text == "Title 3 & more\nFirst 3 line\nSame on all\nx 3" and got[3].n_chars == len(got[3].text)
    assert (got[50].text, got[51].text, got[52].text) == ("", "plain text", "")


@pytest.mark.parametrize("around", ["<div class='content-sidebar-wrap'><article>{}</article></div>", "<main class='no-sidebar'>{}</main>", "<div id=search><article class='post-7 social'>{}</article></div>", "<div class='content-sidebar-wrap'>{}</div>"])
def test_layout_names_do_not_hide_articles(around):
    page = around.format("<p>Text</p><div class='share'>Send</div><div class='cookie-notice'>Accept</div>")
    assert page_templates.main_text(page, None) == "Text"


def test_titles_beside_the_body_are_kept(spark):
    rng = random.Random(11)
    pages = [(i, f"https://blog.example/{i}", f"<body><div class=top>Our blog</div><div class=post><h1>Title {i}</h1><p>Intro {i}</p><div class=body><p>{prose(rng, 80)}</p></div></div></body>") for i in range(12)]
    for row in page_templates.extract_articles(spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect():
        assert row.text.split("\n")[:2] == [f"Title {row.page_id}", f"Intro {row.page_id}"] and row.text.count("\n") == 2


def test_articles_equal_their_markup(spark, sf0001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    for row in page_templates.page_articles(spark, sf0001).collect():
        body = re.search(r"<article>(.*?)</article>", pages[row.page_id], re.S)[1]
        parts = (" ".join(html.unescape(re.sub("<[^>]*>", "", p.replace("<br>", " "))).split()) for p in re.split("</?(?:p|h1)>", body))
        assert row.text == "\n".join(p for p in parts if p)


def brute_groups(values, distance=2):
    parent = list(range(len(values)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if ((values[i] ^ values[j]) & (1 << 64) - 1).bit_count() <= distance:
                a, b = find(i), find(j)
                parent[max(a, b)] = min(a, b)
    return {v: values[find(i)] for i, v in enumerate(values)}


@pytest.mark.parametrize("crowded", [0, 100])
def test_links_connect_what_brute_force_connects(spark, crowded):
    rng, values = random.Random(5), set()
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):
            for _ in range(rng.choice((1, 2, 3))):
                value ^= 1 << rng.randrange(64)
            values.add(value - (1 << 64) if value >> 63 else value)
    values = sorted(values)
    links = simhash_groups.near_links(spark.createDataFrame([(v,) for v in values], "fingerprint bigint"), crowded=crowded)
    roots = {r.node: r.root for r in simhash_groups.connected(links).collect()}
    assert {v: roots.get(v, v) for v in values} == brute_groups(values)


def test_near_duplicates_keep_one_row(spark, odd_docs):
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c", b"b c d")]
    want = sum(1 << i for i in range(64) if sum(h >> i & 1 for h in hashes) * 2 > 2)
    assert simhash_groups.fingerprint("A  b\tc D") & (1 << 64) - 1 == want and simhash_groups.fingerprint(" ") == 0
    kept = simhash_groups.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]
    assert simhash_groups.keep_one(odd_docs.limit(0)).count() == 0


def test_test_items_are_found_at_any_length(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(4000)]
    items = [(i, " ".join(rng.sample(words, n))) for i, n in enumerate((4, 5, 9, 20, 40, 70))]
    docs = [(i, " ".join(rng.sample(words, 3000)) + ". " + text.upper().replace(" ", ", ") + " " + " ".join(rng.sample(words, 3000))) for i, text in items]
    part = items[5][1].split()
    docs += [(10, " ".join(part[:58])), (11, " ".join(part[:56])), (12, None), (13, ""), (None, items[3][1]), (14, " ".join(words))]
    tables = spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame([*items, (None, "x"), (9, None)], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.find_items(*tables).collect()} == {*((i, i) for i in range(1, 6)), (10, 5)}
    assert {r.doc_id for r in contamination.without_items(*tables).collect()} == {0, 11, 12, 13, 14, None}


def test_targets_share_all_words_and_stop_at_three_times():
    got = source_mix.targets({"b": 100, "a": 10, None: 50, "c": 0})
    assert got["a"] == 30 and got["c"] == 0 and abs(sum(got.values()) - 160) < 1e-9 and max(got[k] / n for k, n in (("b", 100), (None, 50))) <= 3


def test_mix_takes_its_targets(spark, odd_docs):
    rng = random.Random(7)
    docs = spark.createDataFrame([(i, prose(rng, rng.randrange(90)), f"s{i % 3 if i % 4 else 0}", 0.0) for i in range(200)], DOCS)
    rows = source_mix.mixed_documents(docs).collect()
    taken = {}
    for r in rows:
        assert r.taken <= 3 * r.size
        taken.setdefault(r.target, []).append(r.taken)
    assert all(abs(sum(v) - target) <= 1 for target, v in taken.items()) and sorted(rows) == sorted(source_mix.mixed_documents(docs).collect())
    pieces = source_mix.mix_texts(docs, block_words=20).collect()
    assert sum(len(r.text.split()) for r in pieces) == sum(r.taken for r in source_mix.mixed_documents(docs).collect())
    assert source_mix.mixed_documents(odd_docs).count() == len(ODD) and source_mix.mixed_documents(odd_docs.limit(0)).count() == 0


def test_a_mix_does_not_depend_on_file_splits(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("mix_slot", F.lit(7))
    docs.unionByName(docs.limit(5)).repartition(9).write.parquet(f"{tmp_path}/docs")
    held = "spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"
    before = [spark.conf.get(k) for k in held]
    try:
        taken = []
        for size in ("64k", "64m"):
            for k in held:
                spark.conf.set(k, size if size == "64k" else "1m")
            taken.append(sorted(map(tuple, source_mix.mixed_documents(spark.read.parquet(f"{tmp_path}/docs")).collect()), key=str))
        assert taken[0] == taken[1]
        mix = source_mix.mix_texts(spark.read.parquet(f"{tmp_path}/docs"))
        for k in held:
            spark.conf.set(k, "32k")  # the second read is split otherwise
        assert sum(len(re.findall(source_mix.WORD, r.text)) for r in mix.collect()) == sum(r[4] for r in taken[0])
        assert mix.columns == [*(c for c in docs.columns if c != "mix_slot"), "mix_slot", "mix_place"]
    finally:
        for k, v in zip(held, before):
            spark.conf.set(k, v)


def test_snapshots_collapse_to_the_longest(spark):
    talk = [("user", "hi"), ("assistant", "hello"), ("user", None), (None, "<|end|>")]
    logs = {1: talk[:1], 2: talk[:3], 3: talk, 4: talk, 5: [("user", "other")], 6: talk[1:], 7: [("user", "hi")] * 700}
    rows = [(i, t, *turn) for i, turns in logs.items() for t, turn in enumerate(turns)]
    got = chat_snapshots.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert sorted((r.conv_id, r.part) for r in got) == [(3, 0), (5, 0), (6, 0), (7, 0), (7, 1), (7, 2)]
    assert next(r.text for r in got if r.conv_id == 3) == "<|user|>\nhi<|end|>\n<|assistant|>\nhello<|end|>\n<|user|>\n<|end|>\n<|unknown|>\n< |end|><|end|>\n"


def test_byte_model_is_a_distribution():
    texts = [b"the cat sat", b"the dog sat", b"a cat ran"]
    trie = compression_score.ContextTrie(*np.unique(compression_score.gram_codes(texts), return_counts=True))
    for context in (b"he ca", b"zzzzz", bytes(5)):
        assert abs(sum(10 ** trie._sum(np.array([int.from_bytes(context + bytes([b]), "big")], np.uint64)) for b in range(256)) - 1) < 1e-5
    assert trie.score(b"the cat ran") > trie.score(b"tac eht nar") and abs(trie.score(b"the cat sat", piece=3) - trie.score(b"the cat sat")) < 1e-4


def test_word_scores_match_their_definition(spark, odd_docs):
    counts = compression_score.corpus_counts(odd_docs.where("doc_id <> 5"))
    tokens = lambda t: [*(t or "").lower().split(), None]
    c = Counter(w for i, t, *_ in ODD if i != 5 for w in tokens(t))
    n, v = sum(c.values()), len(c)
    for frequent in (0, 100):
        got = sorted((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in compression_score.score_documents(odd_docs, counts, frequent).collect())
        assert got == sorted((i, len(tokens(t)), sum(w in c for w in tokens(t)), n, round(sum(math.log10((c[w] + 0.5) / (n + 0.5 * (v + 1))) for w in tokens(t)), 4)) for i, t, *_ in ODD)


def test_byte_scores_use_every_gram_of_the_corpus(spark):
    rng = random.Random(8)
    texts = [prose(rng, 60) for _ in range(40)] + ["zyx qwv kjh", "żółć gęślą jaźń", None, ""]
    docs = spark.createDataFrame([*enumerate(texts), (90, "zyx qwv jaźń and light"), (91, "ŋŋŋ")], "doc_id bigint, text string")
    data = lambda t: (t or "").encode().lower()
    trie = compression_score.ContextTrie(*np.unique(compression_score.gram_codes([data(t) for t in texts]), return_counts=True))
    want = {r.doc_id: trie.score(data(r.text)) for r in docs.collect()}
    counts = compression_score.corpus_counts(docs.where("doc_id < 90"))
    for nodes in (0, 300, 1_000_000):
        got = {r.doc_id: r.score for r in compression_score.score_documents(docs, counts, nodes=nodes).collect()}
        assert got == pytest.approx(want, abs=1e-3)


def test_edited_texts_and_fingerprints(spark, sf0001):
    docs = sorted(((r.doc_id, r.text or "") for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()), reverse=True)
    got = {r.doc_id: r for r in fingerprints.document_fingerprints(spark, sf0001).collect()}
    assert len(got) == len(docs)
    for at, (doc, text) in enumerate(docs):
        third = len(text) // 3
        edited = text[:len(text) - third] + docs[(at + 1) % len(docs)][1][:third]
        assert got[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and got[doc].n_chars == len(text)
    assert sum(r.near_edited > r.near_next for r in got.values()) > 0.9 * len(got)
    prints = [int(r.fingerprint, 16) for r in got.values()]
    for r in got.values():
        if r.doc_id % 50 == 0:
            assert r.near_documents == sum((int(r.fingerprint, 16) ^ p).bit_count() <= 3 for p in prints)


def test_folds_are_stable(spark):
    assert [r[0] for r in spark.createDataFrame([(0,), (1,), (None,)], "doc_id bigint").select(fold()).collect()] == [0xF4DBDF21 % 5, 0x83DCEFB7 % 5, 0]

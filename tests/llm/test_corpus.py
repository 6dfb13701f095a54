"""Corpus operators on small made-up rows, against plain restatements of what they compute."""

import hashlib
import os
import re
import time
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.llm import chat, extraction, mixing, near_text, near_vectors, packing, quality, token_counts, toxicity, warc
from orderlake.llm.words import token_ids, tokenizer_json

DOCS = "doc_id long, text string, source string, n_chars string"
# Made-up texts with odd cases: null, empty, blank, repeated rows, a null id, one long text.
TEXTS = [
    (1, "The quick brown fox, it's over <|endoftext|> there.", "a", "x"),
    (2, None, None, "x"),
    (3, "", "b", None),
    (4, " \n\t ", "b", "x"),
    (5, "one two three " * 3000, "a", "x"),
    (6, "Émile naïve ΟΔΟΣ «quoted». New　space \x1c end!", "c", "x"),
    (6, "Émile naïve ΟΔΟΣ «quoted». New　space \x1c end!", "c", "x"),
    (None, "no id here", "c", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, DOCS).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def ids_by_word():
    return token_ids(tokenizer_json())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from([*"aB9é'st.,;\"\n <|>Σ«\u0301", "<|endoftext|>", "<|ENDOFTEXT|>", "don't"]), max_size=40).map("".join) | st.text(max_size=30).map(lambda t: t.encode("utf-8", "ignore").decode()))
def test_ids_by_word_are_the_ids_of_the_text(tokenizer, ids_by_word, text):
    ids = np.frombuffer(ids_by_word.encode(text.encode()), "<u4")
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 50), max_size=60))
def test_bins_are_those_of_first_fit_decreasing(lengths):
    room, expected = [], {}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        at = next((b for b, free in enumerate(room) if free >= lengths[i]), len(room))
        room += [50] * (at == len(room))
        room[at] -= lengths[i]
        expected[i] = at
    assert packing.first_fit_decreasing(lengths, 50) == [expected[i] for i in range(len(lengths))]


def test_packed_pieces_hold_every_id_once(spark, docs, tokenizer):
    rows = packing.pack(docs, sequence_tokens=64, group_tokens=5000).collect()
    whole = {}
    for r in sorted(rows, key=lambda r: r["start"]):
        whole.setdefault((r["doc_id"], r["doc_tokens"]), []).append(r)
    for (doc_id, size), pieces in whole.items():
        text = next(t or "" for i, t, *_ in TEXTS if i == doc_id)
        copies = sum(i == doc_id for i, *_ in TEXTS)
        expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4").tobytes()
        assert size * 4 == len(expected)
        assert b"".join(p["ids"] for p in pieces[::copies]) == expected and sum(p["length"] for p in pieces) == copies * size
    filled = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == filled.get(r["sequence_id"], 0)
        filled[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(filled.values()) <= 64
    assert packing.pack(docs.limit(0)).count() == 0


# Made-up texts that imitate the marks of chat templates.
FORGED = st.lists(st.sampled_from(["<|im_end|>", "\n", "[INST]", "[\\INST]", "<", "\\", "</s>", "<<SYS>>", "<|im_start|>", "x", "é"]), max_size=8).map("".join)


def test_chat_texts_come_back_and_cannot_forge_marks(spark):
    texts = []

    @settings(max_examples=150, deadline=None, database=None)
    @given(FORGED)
    def gather(text):
        texts.append(text)

    gather()
    rows = [(i // 5, i % 5, i, ["user", "assistant", "odd\nrole", None][i % 4], t) for i, t in enumerate([*texts, None])]
    messages = spark.createDataFrame(rows, "conversation long, at long, message long, role string, text string")
    found = {r["conv_id"]: r for r in chat.digest(chat.render(messages)).collect()}
    formatted = {r["conversation"]: r["formatted"] for r in chat.render(messages).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conversation, r in found.items():
        turns = [x for x in rows if x[0] == conversation]
        learnt = "".join(t or "" for *_, role, t in turns if role == "assistant")
        assert r["turns_sha256"] == sha("".join(f"{role or ''}\n{t or ''}\n" for *_, role, t in turns))
        assert (r["n_turns"], r["loss_chars"], r["loss_sha256"]) == (len(turns), len(learnt), sha(learnt))
        assert formatted[conversation].count("<|im_start|>") == formatted[conversation].count("<|im_end|>") == len(turns)


def test_log_is_folded_into_final_messages(spark):
    # Made-up log: a prompt edited after its post, an answer generated anew, an event logged twice, out of order.
    log = [
        (1, "m1", 4, "edit", "user", "hello"), (1, "m1", 1, "post", "user", "helo"),
        (1, "m2", 3, "delta", "assistant", "bad"), (1, "m2", 5, "regenerate", "assistant", None),
        (1, "m2", 7, "delta", "assistant", "there"), (1, "m2", 6, "delta", "assistant", "hi "), (1, "m2", 7, "delta", "assistant", "there"),
        (None, "m3", None, "post", None, None),
    ]
    events = spark.createDataFrame(log, "conversation long, message string, seq long, kind string, role string, text string")
    found = {r["message"]: (r["at"], r["role"], r["text"]) for r in chat.final_messages(events).collect()}
    assert found == {"m1": (1, "user", "hello"), "m2": (3, "assistant", "hi there"), "m3": (None, None, "")}
    assert chat.render(chat.final_messages(events.limit(0))).count() == 0


def test_counts_of_quality_rules(spark, docs):
    texts = ["a b c a b c", "x | y\n\nx | y\n x | y", "w " * 4, "a b c d a b c", *[t for _, t, *_ in TEXTS]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in quality.with_counts(rows).collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        repeated = {i + k for i, w in enumerate(windows) if len(text) < 100 and windows.count(w) > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"]) == expected
        assert r["n_repeat_words"] == (len(repeated) if len(text) < 100 else len(words))
    assert quality.judge(docs.limit(0)).count() == 0
    assert quality.judge(docs).count() == len(TEXTS)


def test_distrusted_host_tightens_limits_but_keeps_clean_texts(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    some_symbols = clean + " #" * 10
    rows = [(i, "bad", "too short") for i in range(40)] + [(100 + i, f"good{i % 4}", clean) for i in range(80)]
    rows += [(201, "bad", clean), (202, "bad", some_symbols), (203, "good1", some_symbols), (204, None, clean)]
    judged = quality.judge(spark.createDataFrame([(f"{i}{h}", h, t) for i, h, t in rows], "doc_id string, source string, text string"))
    kept = {r["doc_id"]: r["kept"] for r in judged.collect()}
    assert (kept["201bad"], kept["202bad"], kept["203good1"], kept["204None"], kept["0bad"]) == (True, False, True, True, False)


def test_a_host_far_above_the_others_is_distrusted(spark):
    # Made-up counts: failures of 100 documents per host; alike hosts, then one that stands out below one half.
    verdicts = lambda failures: {r["source"]: r for r in quality.host_verdicts(spark.createDataFrame(
        [(f"h{h}", i < n) for h, n in enumerate(failures) for i in range(100)] + [("tiny", True)], "source string, failed boolean")).collect()}
    alike = verdicts([16, 18, 20, 17, 19, 16, 20, 18])
    assert not any(alike[f"h{h}"]["distrusted"] for h in range(8))
    assert alike["tiny"]["failure_rate"] < 0.7  # its only document failed
    found = verdicts([16, 18, 20, 17, 19, 16, 20, 18] * 3 + [48] * 3)
    assert {h for h, r in found.items() if r["distrusted"]} >= {"h24"} and not found["h2"]["distrusted"]


def test_mix_reaches_targets_and_bounds(spark):
    rows = [(i, s, n) for i, (s, n) in enumerate([("a", 5000), ("a", 0), ("b", 70000), ("b", 30000), (None, 40000), ("c", 9), ("b", 100000), ("b", 100000)])]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first, again = ({r["doc_id"]: r for r in mixing.mix(docs, block_words=512).collect()} for _ in range(2))
    assert first == again and len(first) == len(rows)
    total = sum(n for *_, n in rows)
    assert abs(sum(r["taken"] for r in first.values()) - 1.5 * total) <= 4
    # a: weight 3, at its limit of twice its size; b: 1; c: 2 and null: 3, both at their limits.
    for source, target in (("a", 10000), ("c", 18), (None, 80000), ("b", 1.5 * total - 90018)):
        own = [r for r in first.values() if r["source"] == source]
        assert own[0]["target"] == pytest.approx(target) and abs(sum(r["taken"] for r in own) - target) <= 1
    assert all(r["taken"] <= 2 * r["size"] for r in first.values())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_is_the_plain_schedule_however_rows_are_stored(spark):
    random, block = np.random.default_rng(4), 100
    rows = [(i, "abc"[i % 3], int(n)) for i, n in enumerate(random.integers(0, 400, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long").withColumn("place", F.xxhash64("doc_id", "size"))
    results = [{r["doc_id"]: r for r in mixing.mix(d, block_words=block).collect()} for d in (docs.repartition(1), docs.orderBy(F.desc("size")).repartition(7, "size"))]
    assert results[0] == results[1]
    # Restated: each source's shuffled words in blocks, dealt out by the golden-ratio points.
    order = {s: sorted((r for r in results[0].values() if r["source"] == s and r["size"]), key=lambda r: (r["place"] % mixing.SHUFFLE_PARTS, r["place"])) for s in "abc"}
    words = {s: [r["doc_id"] for r in own for _ in range(r["size"])] for s, own in order.items()}
    due = {s: int(own[0]["target"]) for s, own in order.items()}
    expected = dict.fromkeys(range(90), 0)
    for s, own in words.items():
        for i in range(due[s]):
            expected[own[i % len(own)]] += 1
    assert {i: r["taken"] for i, r in results[0].items()} == expected
    targets = mixing.source_targets(docs, mixing.cyclic_weights(docs))
    slots = sorted(mixing.schedule(targets, block).collect())
    sizes = {i + 1: len(words[s]) for i, s in enumerate("abc")}
    wanted = {i: due[s] // sizes[i] * -(-sizes[i] // block) + -(-(due[s] % sizes[i]) // block) for i, s in zip(sizes, "abc", strict=True)}
    total, taken, edges = sum(wanted.values()), dict.fromkeys(sizes, 0), np.cumsum(list(wanted.values()))
    plain = []
    for slot in range(total):
        source = int(np.searchsorted(edges, slot * mixing.GOLDEN % mixing.CYCLE / mixing.CYCLE * total, "right")) + 1
        if taken[source] < wanted[source]:
            plain.append((slot, source, taken[source] % -(-sizes[source] // block)))
            taken[source] += 1
    assert [tuple(r)[:3] for r in slots if r["slot"] < total] == plain


def test_main_text_without_its_surroundings():
    # Made-up page with unclosed tags, an end tag inside a script, and parts that are no article.
    page = """<html><head><title>T</title><script>var x = "</p>";</script></head><body class="has-sidebar"><header>Site</header><nav><a href=x>Menu</a></nav>
      <div class="cookie-notice">We use cookies, many.</div><article><h1>Fish &amp;
      chips</h1><p>One <b>two</b>three,<br>four &lt;tag&gt;<p>Five.<ul><li>Six<li>Seven</ul><form>Mail</form><!-- no --></article>
      <div id="comments"><p>First, I say, first, of all.</p></div><aside>More</aside><footer>Foot</footer></body></html>"""
    assert extraction.main_text(page) == "Fish & chips One twothree, four <tag> Five. Six Seven"
    plain = "<body><div class=menu><p>Home, sweet, home</p></div><div><h2>Head</h2><p>Long text, with commas, and more of it.</p><p>End.</p></div><div><a href=a>Other</a></div>"
    assert extraction.main_text(plain) == "Head Long text, with commas, and more of it. End."
    assert [extraction.main_text(x) for x in ("", "<p>", "<script>x", "just text")] == ["", "", "", "just text"]


def test_main_text_inside_elements_named_by_their_layout():
    # Made-up pages: the article's wrappers, or the article itself, bear names of parts around it.
    text, remark = "<p>Some long text, with commas, and more.</p>" * 3, "<p>I disagree, at length, with all of it.</p>" * 30
    around = f"<div class=sidebar><p>About me.</p></div><div id=comments class=comments-area>{remark}</div>"
    wrappers = ['<div class="content-sidebar-wrap"><article>', '<div class="container has-sidebar"><div>', '<article class="post comments-open">', '<form><div class="has-header"><main>', "<div class=sidebar-layout>"]
    expected = " ".join(["Some long text, with commas, and more."] * 3)
    for start in wrappers:
        end = "".join(f"</{tag}>" for tag in reversed(re.findall("<([a-z]+)", start)))
        assert extraction.main_text(f"<body class=has-header>{start}{text}{end}") == expected
        assert extraction.main_text(f"<body>{start}{text}{end}{around}") == expected
    assert extraction.main_text(f"<body><div class=content-sidebar-wrap><article>{text}</article>{around}</div>") == expected
    assert extraction.main_text("<body><div class=ad>An advert, longer than it all.</div><article><h1>A</h1><p>B</article>") == "A B"


def test_main_text_keeps_short_parts_beside_long_ones():
    # Made-up pages without an article element.
    intro, body = "A short lead of one line.", "Much longer text, of the body, with commas, and more, and more. " * 8
    long = f"<p>{body}</p>" * 20
    expected = " ".join([intro, *[body.strip()] * 20, "The end."])
    links = "<div><a href=a>Other pages.</a></div>"
    assert extraction.main_text(f"<body><div><p>{intro}</p></div><div>{long}</div>{links}<div>The end.</div>") == expected
    assert extraction.main_text(f"<body><div><p>{intro}</p></div><div><div>{long}</div>{links}</div><section><div><p>The end.</p></div></section>") == expected
    assert extraction.main_text(f"<body><div>{intro}<div>{long}</div>The end.</div><div class=sidebar><p>About me.</p></div>") == expected


def test_main_text_keeps_parts_whose_names_are_subjects():
    # Made-up articles about searching, sharing and notices, with ids made from headings, inside and outside an article element.
    long = "This part explains, at some length, how it is done, and why it matters. " * 4
    parts = ['<h2 id="search">Search</h2>', '<h2 id="sharing-data">Sharing data</h2>', f'<section id="related-work"><h3>Related work</h3><p>{long}</p></section>',
             '<p class="notice-period">Three months.</p>', '<div class="share-price">It rose by two points.</div>', f"<p>{long}</p>"]
    expected = " ".join(re.sub("<[^>]*>", " ", "".join(parts)).split())
    for start, end in (("<article>", "</article>"), ("<div>", "</div>")):
        assert extraction.main_text(f"<body><nav class=menu><a href=x>Home</a></nav>{start}{''.join(parts)}{end}<footer>Foot</footer>") == expected
    named = f'<article><section id="search"><h2>Search</h2><p>{long}</p></section><div class="related"><a href=x>One</a> <a href=y>Two</a></div><div class="share">Tell others</div><p>End.</p></article>'
    assert extraction.main_text(named) == f"Search {long}End."


def test_only_anchors_that_lead_somewhere_are_links():
    # Made-up page with a named anchor that is never closed.
    page = "<body><div><h1><a name=top>Title</h1><p>First paragraph, of some text.</p><p>Second paragraph, of more text.</p></div><div><p>Last one, as long as the others.</p></div>"
    assert extraction.main_text(page) == "Title First paragraph, of some text. Second paragraph, of more text. Last one, as long as the others."


def test_time_grows_in_proportion_to_depth():
    took = []
    for depth in (4000, 16000):
        page = "<div>Text, and more text.</b></i>" * depth + "</p>" * depth
        begun = time.perf_counter()
        assert extraction.main_text(page).count("more") == depth
        took.append(time.perf_counter() - begun)
    assert took[1] < 10 * took[0]


def test_extract_keeps_rows(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, "<p>a  b</p>", None), (2, "<p>a  b</p>", None)], "page_id long, html string, text string")
    assert sorted((r["page_id"], r["text"], r["n_chars"]) for r in extraction.extract(pages).collect()) == [(1, "", 0), (2, "a b", 3), (2, "a b", 3)]


def test_section_counts_add_up_and_crossing_tokens_count_where_they_begin(spark, docs, tokenizer):
    rows = token_counts.count_tokens(docs, F.when(F.col("doc_id") == 1, F.array(F.lit(6), F.lit(20)))).collect()
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert [(r["start"], r["n_tokens"]) for r in sorted(rows, key=lambda r: r["section"]) if r["doc_id"] == 1] == [
        (0, 2), (6, count("brown fox,")), (20, count(TEXTS[0][1]) - 2 - count("brown fox,"))
    ]
    for doc_id in (2, 3, 4, 5):
        text = next(t or "" for i, t, *_ in TEXTS if i == doc_id)
        assert [r["n_tokens"] for r in sorted(rows, key=lambda r: r["section"]) if r["doc_id"] == doc_id] == [count(line) for line in text.split("\n")]


def test_tokens_over_an_edge_inside_a_word_count_once(spark, tokenizer):
    text = "Straightforward enough, isn't it? Überraschend! " * 40
    rows = token_counts.count_tokens(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string"), token_counts.every(7)).collect()
    begins = [begin for begin, _ in tokenizer.encode(text, add_special_tokens=False).offsets]
    found = {r["start"]: r["n_tokens"] for r in rows if r["doc_id"] == 1}
    assert found == {start: sum(start <= b < start + 7 for b in begins) for start in range(0, len(text), 7)}
    cut = [text[start : start + 7] for start in found]
    assert sum(found.values()) == len(begins) < sum(len(tokenizer.encode(part, add_special_tokens=False).ids) for part in cut)
    assert [r["n_tokens"] for r in rows if r["doc_id"] == 2] == [0]


def test_toxicity_is_learnt_from_toxic_examples_alone(spark):
    # Made-up corpus: nonsense words, and an invented slur with changing endings in one text of eight.
    random = np.random.default_rng(3)
    text = lambda toxic: " ".join([f"w{random.integers(300)}" for _ in range(40)] + [f"zorgly{random.integers(50)}" for _ in range(3 * toxic)])
    rows = [(i, text(i % 8 == 0), int(i % 8 == 0)) for i in range(1600)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    known = frame.where("toxic = 1 or doc_id % 3 = 0").select("doc_id", "toxic")
    docs = frame.select("doc_id", "text").union(spark.createDataFrame([(None, None), (-1, "")], "doc_id long, text string"))
    scored = toxicity.score(docs, toxicity.train(docs, known)).withColumn("held_out", toxicity.held_out(F.col("doc_id"))).collect()
    held = [(r["predicted"], int(r["doc_id"] % 8 == 0)) for r in scored if r["held_out"] and r["doc_id"] >= 0]
    assert len(scored) == 1602 and all(0 <= r["score"] <= 1 for r in scored)
    assert np.mean([p == t for p, t in held]) > 0.95
    assert toxicity.train(docs, known.limit(0)) is None
    assert {r["score"] for r in toxicity.score(docs, None).collect()} == {0.0}


def test_toxicity_finds_texts_with_few_signs(spark):
    # Made-up corpus: nonsense words, and one or two of many invented slurs in one text of ten.
    random = np.random.default_rng(4)
    text = lambda toxic: " ".join([f"w{random.integers(2000)}" for _ in range(150)] + [f"{random.integers(40)}zorgly" for _ in range(random.integers(1, 3) * toxic)])
    frame = spark.createDataFrame([(i, text(i % 10 == 0), int(i % 10 == 0)) for i in range(4000)], "doc_id long, text string, toxic int")
    scored = toxicity.score(frame, toxicity.train(frame, frame.select("doc_id", "toxic"))).where(toxicity.held_out(F.col("doc_id")))
    right = {r["toxic"]: r["right"] for r in scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("right")).collect()}
    assert right[1] > 0.9 and right[0] > 0.98


def test_toxicity_border_errs_least():
    sums, toxic = np.array([-5.0, -4, -3, -1, 2, -1, 2]), np.array([False] * 5 + [True] * 2)
    assert toxicity.border(sums, toxic, 0.4) == -2
    assert toxicity.border(-sums, toxic, 0.1) > 5  # toxic texts do not stand out


def _groups(items, linked):
    group = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if linked(items[i], items[j]):
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    return group


def test_near_duplicates_equal_all_pairs(spark):
    random = np.random.default_rng(5)
    texts = [None, "", " ", "alone", "Alone", "ALONE\n", "É x", "é x"]
    for size in (3, 12, 60, 400):
        for _ in range(6):
            words = [f"W{random.integers(10**6)}" for _ in range(size)]
            for _ in range(random.integers(1, 12)):
                texts.append(" ".join(w if random.random() > 0.04 else "changed" for w in words))
    ids = random.permutation(len(texts)).tolist()
    rows = [*zip(ids, texts, strict=True), (ids[20], texts[20])]
    found = near_text.near_duplicates(spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, component_id string").repartition(5), words=2)
    low = lambda t: "".join(c.lower() if c.isascii() else c for c in t or "").split()
    sets = [frozenset(zip(w, w[1:], strict=False)) or frozenset([tuple(w)] if w else []) for w in map(low, (t for _, t in rows))]
    group = _groups(sets, lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b))
    least = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in group}
    got = found.collect()
    assert sorted((r["doc_id"], r["n_shingles"], r["component_id"]) for r in got) == sorted((rows[i][0], len(sets[i]), least[group[i]]) for i in range(len(rows)))
    assert sum(r["chosen"] for r in got) == len(set(group))
    assert near_text.near_duplicates(found.limit(0)).count() == 0


def test_links_within_a_crowded_region_are_all_found(spark, monkeypatch):
    monkeypatch.setattr(near_text, "BLOCK", 70)  # so that a crowd of this size is compared in several blocks
    random = np.random.default_rng(8)
    # Made-up texts from one template, too different to be linked, and for some of them a copy that just is.
    changed = lambda words, n: [f"new{random.integers(10**9)}" if hit else w for w, hit in zip(words, random.permutation(400) < n, strict=True)]
    crowd = [changed([f"w{i}" for i in range(400)], 16) for _ in range(200)]
    texts = [" ".join(w).encode() for w in [*crowd, *(changed(words, 20) for words in crowd[:40])]]
    sets = [near_text.shingles(text, 2) for text in texts]
    rows = [(i, i // 3 if i < 30 else i, len(x), bytearray(near_text.signature(x)), bytearray(text)) for i, (x, text) in enumerate(zip(sets, texts, strict=True))]
    members = spark.createDataFrame(rows, "member long, group long, size long, signature binary, text binary")
    _, regions = near_text.candidates(members)
    crowded = {(r["tree"], bytes(r["start"])) for r in regions.collect()}
    starts = [[(t, bytes(row[3][16 * t : 16 * t + 8])) for t in range(near_text.TREES)] for row in rows]
    first_shared = {(i, 200 + i): next((x for x, y in zip(starts[i], starts[200 + i], strict=True) if x == y), None) for i in range(40)}
    found = {tuple(sorted(r)) for r in near_text.crowd_links(members, regions, 2, 80).collect()}
    assert found and found == {pair for pair, region in first_shared.items() if region in crowded}
    assert near_text.crowd_links(members.withColumn("group", F.lit(1).cast("long")), regions, 2, 80).count() == 0


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK", 20)  # so that lists of this size are compared in several blocks
    random = np.random.default_rng(6)
    vectors = [None, [], [0.0] * 16, [1.0, None] * 8, [float("nan")] * 16, [float("inf")] * 16]
    for spread, copies in ((0.05, 90), (0.02, 5), (0.0, 40), (0.06, 12)):
        centre = random.normal(size=16)
        vectors += (centre + spread * random.normal(size=(copies, 16))).tolist()
    vectors += random.normal(size=(60, 16)).tolist() + [[1e200 * x for x in vectors[-1]]]
    rows = spark.createDataFrame([(1000 - i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: r for r in near_vectors.near_vectors(rows).collect()}
    scale = [np.array(v) / np.abs(v).max() if i > 5 else np.zeros(16) for i, v in enumerate(vectors)]
    unit = np.array([v / (np.linalg.norm(v) or 1) for v in scale])
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    exact = near.sum(axis=1)
    found = np.array([got[1000 - i]["n_links"] for i in range(len(vectors))])
    assert (found <= exact).all() and found.sum() >= 0.97 * exact.sum()
    group = _groups(range(len(vectors)), lambda i, j: near[i, j])
    least = {g: min(1000 - i for i in range(len(vectors)) if group[i] == g) for g in group}
    assert {i: r["component_id"] for i, r in got.items()} == {1000 - i: least[g] for i, g in enumerate(group)}
    assert near_vectors.near_vectors(rows.limit(0)).count() == 0
    assert near_vectors.near_vectors(rows.where("vec_id = 900")).first()["n_links"] == 0


def test_vectors_of_every_length_are_linked(spark):
    random = np.random.default_rng(7)
    vectors = [*random.normal(size=(9, 16)), *[random.normal(size=8)] * 2, *random.normal(size=(3, 8)), random.normal(size=5)]
    vectors += [vectors[11] + 1e-3, vectors[0] * 2]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors.near_vectors(rows).collect()}
    linked = {0: (1, 0), 16: (1, 0), 9: (1, 9), 10: (1, 9), 11: (1, 11), 15: (1, 11)}
    assert got == {i: linked.get(i, (0, i)) for i in range(len(vectors))}


def test_records_are_placed_without_moving_them_again(spark):
    # Made-up pages, some of them repeated; each file spans several tasks.
    pages = [(i % 500, f"https://example.org/{i % 500}", "text " * (i % 97)) for i in range(900)] + [(None, None, None)] * 3
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        records = warc.to_records(frame, pages_per_file=250)
        assert "SortMergeJoin" not in records._jdf.queryExecution().executedPlan().toString()
        rows = records.collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    ends = {}
    for r in sorted(rows, key=lambda r: (r["file"], r["offset"])):
        assert r["offset"] == ends.get(r["file"], 0)
        ends[r["file"]] = r["offset"] + len(r["record"])
    assert len(rows) == len(pages) and len(ends) == 3


def test_audit_finds_the_damaged_records_only(spark):
    pages = [(i, f"https://example.org/{i}", "text " * (i % 700)) for i in range(600)] + [(None, None, None), (7, "again", "")]
    records = warc.to_records(spark.createDataFrame(pages, "page_id long, url string, html string"), pages_per_file=200).cache()
    assert records.count() == len(pages) and warc.audit(records, records).count() == 0
    rows = records.select("file", "offset").orderBy("file", "offset").collect()
    changed, lost, moved = rows[3], rows[450], rows[-1]
    place = lambda r: (F.col("file") == r["file"]) & (F.col("offset") == r["offset"])
    replica = records.where(~place(lost)).withColumns({
        "record": F.when(place(changed), F.lit(b"damaged")).otherwise(F.col("record")),
        "offset": F.when(place(moved), F.col("offset") + (1 << 40)).otherwise(F.col("offset")),
    })
    found = {(r["file"], r["offset"]): r["status"] for r in warc.audit(records, replica).collect()}
    assert found == {tuple(changed): "changed", tuple(lost): "missing", tuple(moved): "missing", (moved["file"], moved["offset"] + (1 << 40)): "added"}
    assert warc.audit(records.limit(0), records.limit(0)).count() == 0

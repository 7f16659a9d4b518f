"""Operators on documents against plain Python, on small made-up rows with odd ones among them."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from reelstats.llm import context_tree, decontamination, exact_dedup, language_id, line_dedup, mixing, page_text, sentence_spans, sharding, simhash
from reelstats.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, kept string, shard string"
SPACE = " \t\n\x0b\x0c\r"


def lower(text: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["alpha", "Beta", "gamma", "déjà", "ßtra", "DELTA", "eps", "zeta eta", "theta"]
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(40)]
    long = " ".join(rng.choices(words, k=9000))
    line = "This line is the same in a number of documents, word for word."
    texts += [None, "", " ", "\n\n", "É", long, long.upper(), long + "x", texts[0], lower(texts[0]), texts[1] + "\n"]
    return texts + [f"Own text {i}.\n{line if i % 2 else ' ' + line.upper() + chr(9)}\nend" for i in range(7)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, ["en", None, "fr"][i % 3], ["b", "a", None, "é", "Z"][i % 5], "x", "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def texts():
    return {i * 3: t or "" for i, t in enumerate(made_up_texts())}


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_equal_grouping_by_text(docs, texts):
    groups = defaultdict(list)
    for i, t in texts.items():
        groups[lower(t)].append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    for block in (exact_dedup.BLOCK_BYTES, 64):
        assert {r[0]: tuple(r)[1:] for r in exact_dedup.exact_duplicates(docs, block).collect()} == expected


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    rows = [(1, "A" * 5000), (1, "a" * 5000), (None, "a" * 5000), (2, None), (2, ""), (1, "b")]
    got = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 6 and sum(r.kept for r in got) == 3
    assert sorted(r.group_size for r in got) == [1, 2, 2, 3, 3, 3]


def test_fingerprints_and_links_equal_comparison_of_all_pairs(spark, docs, texts):
    def slow(text: str) -> int:
        words = text.encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in found.items()} == {i: slow(t) for i, t in texts.items()}

    rng = random.Random(3)
    start = [rng.getrandbits(64) for _ in range(20)] + [0, 2**64 - 1, 1 << 63]
    prints = {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for p in start for _ in range(12)}
    for distance in (2, 3):
        signed = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in prints], "fingerprint long")
        roots = {r.node: r.root for r in components(simhash.links(signed, distance)).collect()}
        groups = defaultdict(set)
        for (p,) in signed.collect():
            groups[roots.get(p, p)].add(p % 2**64)
        left, expected = set(prints), set()
        while left:
            group, edge = set(), {left.pop()}
            while edge:
                group |= edge
                edge = {q for q in left if any((p ^ q).bit_count() <= distance for p in edge)}
                left -= edge
            expected.add(frozenset(group))
        assert {frozenset(g) for g in groups.values()} == expected


def test_lines_shared_by_enough_documents_stay_in_the_last(docs, texts, monkeypatch):
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in t.split("\n"):
            holders[lower(line.strip(SPACE))].add(i)

    def kept(i: int, line: str) -> bool:
        key = lower(line.strip(SPACE))
        return len(key) < 40 or len(holders[key]) < 3 or max(holders[key]) == i

    expected = {i: ("\n".join(x for x in t.split("\n") if kept(i, x)), t.count("\n") + 1, sum(not kept(i, x) for x in t.split("\n"))) for i, t in texts.items()}
    assert sum(e[2] for e in expected.values()) >= 6
    for per_shard in (line_dedup.KEYS_PER_SHARD, 1):
        monkeypatch.setattr(line_dedup, "KEYS_PER_SHARD", per_shard)
        monkeypatch.setattr(line_dedup, "SHARDS_PER_PASS", 1)
        assert {r[0]: tuple(r)[1:4] for r in line_dedup.drop_shared_lines(docs, 40, 3).collect()} == expected


def test_perfect_hash_gives_every_digest_its_own_number():
    low, high = np.random.default_rng(1).integers(0, 2**64, (2, 30_000), dtype=np.uint64)
    assert sorted(line_dedup.PerfectHash(low, high).numbers(low, high)) == list(range(30_000))


def test_repeated_passage_stays_in_the_first_document_only(spark):
    passage = "The first sentence of it has some words. And so does the second one! Does the third one have as many words?"
    rows = [(5, f"Own start. {passage} Own end."), (2, f"Other words here.\n{passage.upper()}"), (9, passage.replace(" ", "\n ")), (7, "Clean text. Nothing repeats."), (8, None)]
    got = {r.doc_id: r for r in sentence_spans.drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[5].text == "Own start. Own end." and got[5].n_removed == 3
    assert (got[2].text, got[7].text, got[8].text) == (rows[1][1], rows[3][1], "")
    assert all("".join(sentence_spans.sentences(t or "")) == (t or "") for t in made_up_texts())


def test_repeated_passages_of_other_scripts_go(spark):
    chinese = "今天天气很好我们去公园散步。他说明天会下雨所以要带伞！"
    hindi = "यह एक " * 4 + "। " + "वह दो " * 4 + "। "
    rows = [(1, chinese + "甲。"), (2, "乙乙。" + chinese + "丙。"), (3, hindi), (4, "क। " + hindi)]
    got = {r.doc_id: r.text for r in sentence_spans.drop_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[0][1], 2: "乙乙。丙。", 3: hindi, 4: "क। "}
    assert all("".join(sentence_spans.sentences(t)) == t for _, t in rows)


def test_distance_equals_the_full_edit_matrix():
    rng = random.Random(2)
    for _ in range(200):
        a, b = ("".join(rng.choices("abc", k=rng.randint(1, 70))) for _ in range(2))
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert decontamination.Pattern(a, 1).distance(b) == min(row)


def test_benchmark_items_are_found_with_a_few_edits(spark):
    item = "What is the name of the river that flows past the old mill near the border of the town?"
    rows = [(1, f"Intro {item} outro"), (2, item.upper().replace("RIVER", "RIVRE")), (3, item[:40]), (4, None), (5, "a short answer")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(10, item), (11, None), (12, " "), (13, "short")], "item_id long, text string")
    for block in (decontamination.BLOCK_CHARS, 50):
        got = {(r.doc_id, r.item_id): r.distance for r in decontamination.contaminated(docs, items, block_chars=block).collect()}
        assert got == {(1, 10): 0, (2, 10): 2, (5, 13): 0}
    assert {r.doc_id for r in decontamination.decontaminated(docs, items).collect()} == {3, 4}


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.curriculum(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(t.encode().split()) for i, t in texts.items()}
    total = sum(r["size"] for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
        assert 0 <= r.taken <= 3 * r["size"] and all(0 <= p <= 1 for p in r.positions)
    assert sum(g[0].target for g in by_source.values()) == pytest.approx(total)
    free = {}
    for source, weight in zip(["Z", "a", "b", "é", None], [5, 2, 1, 5, 2]):
        group = by_source[source]
        assert sum(r.taken for r in group) == pytest.approx(group[0].target, abs=1)
        assert group[0].target <= 3 * group[0].source_size + 1e-6
        if group[0].target < 3 * group[0].source_size - 1e-6:
            free[source] = group[0].target / weight
    assert max(free.values()) == pytest.approx(min(free.values()))
    assert sorted(map(str, mixing.curriculum(docs.repartition(3)).collect())) == sorted(map(str, rows))


def test_shards_differ_by_one_row_and_few_rows_move(spark, docs):
    rows = sharding.ring_shards(docs, shards=7).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    many = spark.range(8000).select(F.col("id").alias("doc_id"))
    before, after = ({r.doc_id: r.shard for r in sharding.ring_shards(many, n).collect()} for n in (16, 17))
    assert sum(before[i] != after[i] for i in before) < 0.5 * len(before)


def test_sources_are_mixed_within_each_language(spark):
    sizes = {("x", "a"): 40, ("x", "b"): 40, ("y", "b"): 60, (None, None): 20, (None, "a"): 0}
    rows = [(i, "word " * 2, source, lang) for (lang, source), n in sizes.items() for i in range(n)]
    found = mixing.curriculum(spark.createDataFrame(rows, "doc_id long, text string, source string, lang string"), within="lang").collect()
    # "x" has 160 words, of which "a" is due 5 parts and "b" 2; the others have one source each.
    due = {("a", 80): 160 * 5 / 7, ("b", 80): 160 * 2 / 7, ("b", 120): 120.0, (None, 40): 40.0}
    assert {(r.source, r.source_size): round(r.target, 6) for r in found} == {k: round(v, 6) for k, v in due.items()}
    for (source, size), target in due.items():
        assert sum(r.taken for r in found if (r.source, r.source_size) == (source, size)) == round(target)


def test_shards_keep_the_training_order(spark, docs, tmp_path):
    corpus_pipeline.mixed(spark, docs, "").write.parquet(f"{tmp_path}/mixed")
    mixed = spark.read.parquet(f"{tmp_path}/mixed")
    due = [r.doc_id for r in mixed.orderBy(corpus_pipeline.ORDER).collect()]
    assert due == [r.doc_id for r in mixing.training_order(docs, within="lang").collect()]
    rows = corpus_pipeline.sharded(spark, mixed, "").collect()
    ring = {(r.doc_id, r.shard) for r in sharding.ring_shards(mixed).collect()}
    assert {(r.doc_id, r.shard) for r in rows} == ring and len(rows) == len(due)
    for shard in range(sharding.SHARDS):
        own = sorted((r.slot, r.doc_id) for r in rows if r.shard == shard)
        assert [slot for slot, _ in own] == list(range(len(own)))
        rest = iter(due)
        assert all(doc_id in rest for _, doc_id in own)  # in the order in which they are due


def test_language_of_held_out_texts(spark):
    rng = random.Random(4)
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ung", "ein", "lich"]}  # made-up languages
    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(40))

    rows = [(i, text(lang), lang) for i in range(120) for lang in sounds]
    network = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(i, text(lang), lang) for i in range(30) for lang in sounds] + [(99, None, "und"), (98, "123 !?", "und"), (97, "", "und")]
    got = language_id.identify(spark.createDataFrame(new, "doc_id long, text string, lang string"), network).collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got) and all(0 <= r.score <= 1 for r in got)


def test_documents_in_several_languages_or_without_labels_stay(spark):
    rng = random.Random(4)
    sounds = {"xx": ["ka", "to", "mi", "ru"], "yy": ["sch", "ung", "ein", "lich"], "zz": ["qua", "oo", "vex", "dh"]}  # made-up languages
    def text(lang: str) -> str:
        return " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(120))[: 2 * language_id.WINDOW]

    rows = [(3 * i + k, text(lang), lang) for i in range(60) for k, lang in enumerate(sounds)]
    rows += [(900, "".join(text(lang) for lang in sounds), None), (901, "12 !", None), (902, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for known in (docs, docs.withColumn("lang", F.lit(None).cast("string"))):
        kept = {r.doc_id for r in corpus_pipeline.known_language(spark, known, "").collect()}
        assert kept == {*range(180), 900}


def test_every_key_is_found_by_its_hash():
    keys = np.unique(np.random.default_rng(4).integers(0, 1 << 48, 5000, dtype=np.uint64))
    known, unknown = np.append(keys[::2], np.uint64(0)), keys[1::2]
    table = context_tree.Lookup(known, np.arange(len(known)))
    assert table.find(known[::-1]).tolist() == list(range(len(known)))[::-1]
    assert set(table.find(unknown, missing=-1).tolist()) == {-1}
    assert context_tree.Lookup(known[:0], np.arange(0)).find(keys, missing=-1).max() == -1


def test_byte_chances_add_up_to_one_and_beat_even_odds(spark):
    text = " ".join(made_up_texts()[i] or "" for i in range(20))
    found = context_tree.tokens(text)
    seen, n = np.unique(np.concatenate(list(context_tree.sequences(found))), return_counts=True)
    every = np.unique(np.concatenate([(seen >> np.uint64(8) << np.uint64(8)) | np.uint64(b) for b in range(256)]))
    counts = np.zeros(len(every), dtype=np.int64)
    counts[np.searchsorted(every, seen)] = n
    keys, logs = context_tree.Subtree(every, counts).log_probabilities(np.full((256, 2), 0.5))
    sums = np.add.reduceat(10**logs, np.flatnonzero(np.append(True, (keys[1:] ^ keys[:-1]) >> np.uint64(8) != 0)))
    assert np.allclose(sums, 1)
    rows = [(i, text, i % 2 == 0) for i in range(4)] + [(9, None, False)]
    got = {r.doc_id: r for r in context_tree.score(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), "learn").collect()}
    assert got[1].score > -0.3 * len(text.encode()) and got[1].n_known == got[1].n_tokens == len(found)
    assert got[9].n_tokens == 1 and got[9].score < 0


def test_article_text_without_its_surroundings(spark):
    frame = (
        '<html><body class="with-sidebar"><header><h1>Site</h1></header><nav><a href="/">Home</a></nav><div class="cookie-notice">OK?</div>{}'
        '<section id="comments"><p>First!</p></section><footer>&copy;</footer><script>var a = "<p>no</p>";</script></body></html>'
    )
    inner = "<h1>T &amp; x</h1><p>One<b>two</b>\n three.<p>Four&nbsp;<br>five<form><input></form><!-- no --><div class='ad'>Buy</div><aside>More</aside>"
    pages = [(i, f"http://a.example/{i}", frame.format(f"<{tag}>{inner}</{tag.split()[0]}>")) for i, tag in enumerate(["article", "article", "div id=content"])]
    pages += [(7, None, None), (8, "http://b.example", ""), (9, "x", "<p>loose text")]
    got = {r.page_id: r.text for r in page_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == dict.fromkeys((0, 1, 2), "T & x\n\nOnetwo three.\n\nFour five") | {7: "", 8: "", 9: "loose text"}
    assert not re.search("<|Home", got[0])


def extracted(spark, pages: list[str]) -> list[str]:
    rows = [(i, f"http://a.example/{i}", page) for i, page in enumerate(pages)]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_all_text_between_the_template_is_kept(spark):
    page = (
        "<body><div><p>Follow us</div><div class=post><h1>Title {0}</h1><p>Lead {0}</p><div class=post-body><p>{1}</p></div>"
        "<div>Read more</div></div><div>Last {0}</div></body>"
    )
    pages = [page.format(i, f"Long text {i} " * 9) for i in range(9)]
    expected = [f"Title {i}\n\nLead {i}\n\n{(f'Long text {i} ' * 9).strip()}\n\nLast {i}" for i in range(9)]
    assert extracted(spark, [*pages, "<body><div>Lost</div>"]) == [*expected, "Lost"]
    assert extracted(spark, [pages[0]] * 9 + pages[1:2]) == [expected[0]] * 9 + [expected[1]]  # copies of a page are no template


def test_names_alone_remove_no_article(spark):
    text = "<h1>Title {0}</h1><p>Some words of text {0}</p>"
    frames = [
        '<div class="elementor-widget-container">{}</div>',
        '<div class="content-sidebar-wrap"><article>{}</article><div class="sidebar">Also</div></div>',
        '<article class="post category-social">{}</article><div class="ad">Buy</div>',
        '<article><div class="social-post">{}</div><div class="share">Now</div></article>',
        "<form>{}</form>",
    ]
    got = extracted(spark, [f.format(text.format(i)) for i, f in enumerate(frames)])
    assert got == [f"Title {i}\n\nSome words of text {i}" for i in range(len(frames))]


def test_a_template_does_not_grow_with_its_pages(spark):
    page = '<body><section id="part-{0}"><article class="tag-{0}"><p>Text {1}</p></article><p>Share this</p></section></body>'
    name = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(60)]
    rows = [(i, "http://a.example", page.format(name[i], i)) for i in range(60)]
    found = page_text.templates(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [len(r[1]) for r in found] == [1]


def test_empty_tables_give_empty_results(spark, nothing):
    items = spark.createDataFrame([], "item_id long, text string")
    assert exact_dedup.exact_duplicates(nothing).count() == 0
    assert simhash.one_of_each_group(nothing).count() == 0
    assert line_dedup.drop_shared_lines(nothing).count() == 0
    assert sentence_spans.drop_repeated_spans(nothing).count() == 0
    assert decontamination.decontaminated(nothing, items).count() == 0
    assert mixing.training_order(nothing).count() == 0
    assert sharding.ring_shards(nothing).count() == 0
    assert language_id.identify(nothing, language_id.train(nothing)).count() == 0
    assert context_tree.score(nothing.withColumn("learn", F.lit(True)), "learn").count() == 0
    assert page_text.main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0

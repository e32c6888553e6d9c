"""Training-data operators against plain versions of the same rules, on small rows made up for the tests."""

import os
import random
import re
import struct
import time
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import decontamination, line_dedup, main_text, near_dedup, quality_model, quality_rules, source_mix, surrogates, token_files, toxicity

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row_high string, measures string, copies string"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def sentence(draw, n):
    return " ".join(draw.choice(["river", "stone", "light", "cloud", "green", "walks", "under", "seven", "quiet", "tower"]) + str(draw.randrange(40)) for _ in range(n))


def make(spark, texts, ids=None):
    rows = [(ids[i] if ids else i, t, ["en", None][i % 2], ["a", "b", None][i % 3], 0, "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    """Unlike texts, near copies, exact copies, and null, empty, blank, one-word and very long texts."""
    draw = random.Random(5)
    out = [sentence(draw, draw.randrange(60, 200)) for _ in range(40)]
    for t in out[:12]:
        words = t.split()
        words[draw.randrange(len(words))] = "changed"
        out.append(" ".join(words))
        out.append(" ".join(words[: int(len(words) * 0.85)]))
    for n in (5, 6, 7):  # short texts against the same text plus one word
        short = sentence(draw, n + 1)
        out += [short, short.rsplit(" ", 1)[0]]
    return [*out, *out[:6], None, "", " \n ", "word", "word", sentence(draw, 30_000)]


def shingles(text, width):
    words = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


@pytest.mark.parametrize("width", [2, 5])
def test_near_duplicates_equal_all_pairs(spark, texts, width):
    sets, group = [shingles(t, width) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_dedup.near_duplicates(make(spark, texts), width)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found.collect()} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    kept = near_dedup.keep_one_of_each(make(spark, texts), width)
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group)) and kept.columns == make(spark, []).columns


def test_stragglers_link_through_members_other_than_the_leader(spark):
    words = [f"w{i}" for i in range(200)]  # each text is linked with its neighbours in length only
    texts = [" ".join(words[:n]) for n in (200, 200, 170, 145, 124, 106)]
    assert {r["component_id"] for r in near_dedup.near_duplicates(make(spark, texts), 2).collect()} == {0}


def test_lines_are_dropped_and_come_back(spark):
    texts = [f"own {i}\n Shared Line \nshared line\n" for i in range(4)] + [None, ""]
    docs = make(spark, texts)
    index = line_dedup.build_index(docs, min_documents=4)
    for limit in (line_dedup.MAX_FILTER_BYTES, -1):  # by filters, and by joins
        got = {r["doc_id"]: tuple(r["cleaned"]) for r in line_dedup.drop_frequent_lines(docs, index, max_filter_bytes=limit).collect()}
        assert got == {i: (4, 2, f"own {i}\n") for i in range(4)} | {4: (1, 0, ""), 5: (1, 0, "")}
    fewer = line_dedup.delete_documents(index, docs.where("doc_id = 0"))
    assert {r["cleaned"]["n_dropped"] for r in line_dedup.drop_frequent_lines(docs.where("doc_id > 0"), fewer).collect()} == {0}
    again = line_dedup.add_documents(fewer, docs.where("doc_id = 0"))
    assert sum(r["cleaned"]["n_dropped"] for r in line_dedup.drop_frequent_lines(docs, again).collect()) == 8


def test_cuckoo_filter_holds_what_was_inserted():
    keys = line_dedup.key_pairs([str(i).encode() for i in range(5000)])
    held = line_dedup.CuckooFilter.for_keys(5000)
    assert held.insert(keys) and held.holds(keys).all()
    held.delete(keys[:2500])
    assert held.holds(keys[2500:]).all() and held.holds(keys[:2500]).mean() < 0.01


def test_benchmark_windows_are_found_exactly(spark):
    phrase = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    texts = [f"so {phrase.upper()}, and on", phrase.replace("zeta", "zap"), None, "", "tiny", f"{phrase} {phrase}"]
    items = spark.createDataFrame([(7, phrase), (7, phrase), (8, "Tiny!"), (9, None), (None, phrase)], "item_id bigint, text string")
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in decontamination.overlap_report(make(spark, texts), items).collect()}
    assert got == {0: (14, 11, ["7"]), 1: (11, 0, []), 2: (0, 0, []), 3: (0, 0, []), 4: (1, 1, ["8"]), 5: (22, 22, ["7"])}
    assert sorted(r["doc_id"] for r in decontamination.drop_contaminated(make(spark, texts), items).collect()) == [1, 2, 3]
    moved = [phrase.replace("zeta", "zeta put in"), phrase.replace("alpha", "omega"), " ".join(reversed(phrase.split()))]
    report = decontamination.overlap_report(make(spark, [*texts, *moved]), items).collect()
    assert {r["doc_id"]: r["near_items"] for r in report} == {i: ["7"] if i == 6 else [] for i in range(9)}


def test_mix_comes_near_its_targets_and_repeats(spark):
    draw = random.Random(3)
    docs = make(spark, [sentence(draw, draw.randrange(5, 60)) for _ in range(900)] + [None, ""])
    rows = source_mix.mix(docs).collect()
    total, sizes = sum(r["size"] for r in rows), Counter()
    for r in rows:
        sizes[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    for source, weight in (("a", 1), ("b", 2), (None, 3)):
        assert abs(sizes[source] - total * weight / 6) < 0.02 * total
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix(docs.repartition(7)).collect()))
    assert source_mix.take_mix(docs).count() == sum(r["copies"] for r in rows)


def test_targets_of_many_sources(spark):
    """Sources of very unequal size, sorted in several tasks, against sharing the excess by hand."""
    own = {f"s{i:03}": int(10_000 / (i % 37 + 1) ** 2) * (i % 5 > 0) for i in range(300)} | {None: 7}
    weight, free, target = {s: i % 3 + 1 for i, s in enumerate(own)}, set(own), {}
    while free:
        rest, total = sum(own.values()) - sum(target.values()), sum(weight[s] for s in free)
        full = {s for s in free if rest * weight[s] / total > 3 * own[s]}
        target |= {s: 3 * own[s] if full else rest * weight[s] / total for s in full or free}
        free -= full or free
    rows = spark.createDataFrame(list(own.items()), "source string, size bigint").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # keep several sorted partitions
    try:
        found = {r["source"]: r["target"] for r in source_mix.source_targets(rows).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert found == pytest.approx(target)


def test_rows_that_differ_in_nulls_stay_apart(spark):
    rows = [(1, "a b c", None, "a", 0, "", "", ""), (1, "a b c", "a", None, 0, "", "", "")]
    assert source_mix.sized_documents(spark.createDataFrame(rows, DOCS)).select("row_high", "row_low").distinct().count() == 2


def test_equal_scores_share_their_probability():
    raw, probability = quality_model.isotonic(np.array([0.5, 0.5, 0.5, 0.5, 0.2, 0.9]), np.array([0, 1, 0, 0, 0, 1]))
    assert raw.tolist() == [0.2, 0.5, 0.9] and probability.tolist() == [0, 0.25, 1]


def test_flight_keeps_expected_totals():
    sizes, chances = [3, 5, 9, 2, 7, 4, 6, 8] * 50, [0.3] * 400
    taken = source_mix.flight(sizes, chances, random.Random(1), last=False)
    assert sum(0 < c < 1 for c in taken) <= 2
    assert sum(taken) == pytest.approx(120) and np.dot(taken, sizes) == pytest.approx(np.dot(chances, sizes))


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs the tokenizer file")
def test_token_files_hold_what_the_plain_library_gives(spark, texts, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "PART_TOKENS", 5_000)
    plain, start, expected = Tokenizer.from_file(TOKENIZER), 0, []
    marks = [t.content for t in plain.get_added_tokens_decoder().values()]
    odd = ["a  b", " x", "a\n\n\nb. c", "it's.\nNo", "tab\t end ", "ça, 5².", *(f"a {m} b{m}{m}.\n {m[:-1]} {m}" for m in marks)]
    docs = make(spark, [*texts, *odd], ids=[None, *range(len(texts) + len(odd), 1, -1)])
    for r in sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"])):
        ids = [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        expected.append((r["doc_id"], start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    files = token_files.write_token_files(docs, scratch, TOKENIZER)
    found = token_files.read_token_files(files, scratch).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((tuple(r)[:4] for r in found), key=lambda r: r[1]) == expected
    assert len({r["task"] for r in found}) > files.count()  # long files are read by several tasks


def test_damaged_record_is_noticed():
    record = bytearray(token_files.frame(b"payload"))
    assert token_files.unframe(bytes(record), 0) == b"payload"
    record[14] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.unframe(bytes(record), 0)


def test_rules_are_certified_on_good_documents(spark):
    draw = random.Random(9)
    texts = [sentence(draw, 60) if i % 4 else sentence(draw, 60).replace(" ", " # ") for i in range(8000)] + [None, "short"]
    docs = make(spark, texts).withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(8000)], "doc_id bigint, quality int")
    assert {r["doc_id"] for r in quality_rules.keep_good(docs, labels).select("doc_id").collect()} == {i for i in range(8000) if i % 4}
    few = quality_rules.keep_good(docs, labels.limit(50))
    assert few.count() == 8000 and few.columns == docs.columns
    assert quality_rules.binomial_tail(2, 10, 0.5) == pytest.approx(56 / 1024)


def test_models_tell_held_out_documents_apart(spark):
    draw = random.Random(4)
    bad, rude = [i % 5 == 0 for i in range(900)], [i % 7 == 0 for i in range(900)]
    texts = [sentence(draw, 80) + (" !!" * 40 if b else "") + (f" {draw.choice(['blorgheit', 'blorgish', 'snarvelt'])}" if r else "") for b, r in zip(bad, rude, strict=True)]
    docs = make(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(not b), int(r)) for i, (b, r) in enumerate(zip(bad, rude, strict=True))], "doc_id bigint, quality int, toxic int")
    quality = {r["doc_id"]: r["score"] for r in quality_model.quality_scores(docs, labels).where("held_out").collect()}
    assert np.mean([(quality[i] >= 0.5) != bad[i] for i in quality if i < 900]) > 0.97
    toxic = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, labels).where("held_out").collect()}
    assert np.mean([(toxic[i] >= 0.7) == rude[i] for i in toxic if i < 900]) > 0.97
    nothing = labels.limit(0)
    assert quality_model.quality_scores(docs, nothing).count() == toxicity.toxicity_scores(docs, nothing).count() == 902


def test_main_text_of_a_page():
    page = """<body><header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies to make this page better for you.</div>
    <div id=content><h1>Tides &amp; moons</h1><p>The sea rises   twice a day.<p>Short.<div class="share-buttons"><a>Share</a></div><ul><li>One<li>Two</ul></div>
    <section class=comments><p>I liked this text a lot, thank you very much for it.</p></section><script>x = "<p>no</p>"</script><footer>(c)</footer>"""
    assert main_text.main_text(page) == "Tides & moons\nThe sea rises twice a day.\nShort.\nOne\nTwo"
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<p> </p>") == ""


@pytest.mark.parametrize("start", [
    '<article class="post has-sidebar">', '<article class="post category-social">', '<article class="sidebar">', '<main class="with-sidebar">', '<div class="right-sidebar"><main>',
    '<div class="no-comments">', '<div id="page" class="right-sidebar">', '<div class="layout-sidebar-left">',
])
def test_names_do_not_hide_what_they_only_describe(start):
    page = f'{start}<p>The sea rises twice a day.</p><div class="sidebar"><p>Read more about boats.</p></div>'
    assert main_text.main_text(page) == "The sea rises twice a day."


def test_neighbours_overrule_what_a_block_alone_looks_like():
    story = "The sea rises twice a day, and in some bays the water climbs higher than a house."
    page = f"<div><p>{story}<p>{story}<p><a href=/t>Tables of the tides</a><p>{story}</div><ul><li><a href=/1>One</a><li><a href=/2>Two</a><li>Deals<li><a href=/3>Three</a></ul>"
    alone = [b.text for b in main_text.blocks_of(page) if main_text.content_logit(b) >= 0]
    assert alone == [story, story, story, "Deals"]
    assert main_text.main_text(page).split("\n") == [story, story, "Tables of the tides", story]


@pytest.mark.parametrize("part", ["<script ", '<a "', "<div></p>", "<", "<!x ", "<p title='", "<a b='>", "<style>x</style", "<i class='ad'>"])
def test_long_broken_pages_take_little_time(part):
    start = time.process_time()
    main_text.main_text(part * (1_000_000 // len(part)))
    main_text.main_text(part * (1_000_000 // len(part)) + ">")
    assert time.process_time() - start < 20


def test_text_after_inline_boilerplate_stays_in_its_paragraph():
    page = '<p>Open <span class="menu"><span>File</span> now</span> and then <img class="share-icon" src="a.png">save <b>the</b> document.</p><p>Close <i class="social"></i>it.</p>'
    assert main_text.main_text(page) == "Open and then save the document.\nClose it."


def test_minimum_cut_equals_best_labelling():
    draw = random.Random(8)
    for _ in range(40):
        n = draw.randrange(1, 8)
        content, other = [draw.random() for _ in range(n)], [draw.random() for _ in range(n)]
        edges = [(a, b, draw.random()) for a in range(n) for b in range(a) if draw.random() < 0.5]

        def cost(kept, content=content, other=other, edges=edges):
            return sum(o if k else c for k, c, o in zip(kept, content, other, strict=True)) + sum(w for a, b, w in edges if kept[a] != kept[b])

        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(2**n))
        assert cost(main_text.minimum_cut(content, other, edges)) == pytest.approx(best)


def test_surrogates_keep_format_and_identity(spark):
    # All personal data here are made up for the test.
    texts = ["Mail ann.07@mail.example or ANN.07@mail.example, call +1 (555) 123-4567.", "Again ann.07@mail.example from 10.1.2.3, card 4539 5787 6362 1486", 'password=hunter22 token = "0123456789abcdef0123"', "Mrs. Jane Miller met Mr Miller", "nothing \x01 here 12", None, ""]
    got = {r["doc_id"]: (r["text"], r["n_entities"]) for r in surrogates.with_surrogates(make(spark, texts), "key").collect()}
    assert [got[i][1] for i in range(7)] == [3, 3, 2, 2, 0, 0, 0] and [got[i][0] for i in (4, 5, 6)] == texts[4:]
    first, second = re.findall(r"\S+@\S+\w", got[0][0])
    assert first == second and first in got[1][0] and "ann" not in first
    assert re.search(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.$", got[0][0]) and re.search(r"card 4\d{3} \d{4} \d{4} \d{4}$", got[1][0])
    digits = [int(d) for d in re.sub(r"\D", "", got[1][0].split("card")[1])][::-1]
    assert sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    woman, man = re.fullmatch(r"Mrs\. (\w+ \w+) met Mr (\w+)", got[3][0]).groups()
    assert woman.split()[0] in surrogates.GIVEN_NAMES["f", "latin"] and woman.split()[1] == man != "Miller"


@pytest.mark.parametrize("syllables", [5, 1])  # with one, many hashes meet and must be tried again
def test_people_of_one_surname_stay_apart(spark, monkeypatch, syllables):
    monkeypatch.setattr(surrogates, "SYLLABLES", syllables)
    # The names are made up for the test.
    texts = [f"Mr Given{a}{b} Smith" for a in "abcdefghijkl" for b in "abcdefghijkl"]
    got = [r["text"].split() for r in surrogates.with_surrogates(make(spark, texts), "key").collect()]
    assert len({given for _, given, _ in got}) == len(texts) and len({surname for _, _, surname in got}) == 1
    assert all(given in surrogates.GIVEN_NAMES["m", "latin"] for _, given, _ in got)


@pytest.mark.parametrize("broadcast", [200_000, 0])
def test_short_secrets_stay_apart(spark, monkeypatch, broadcast):
    """Twenty thousand passwords of six characters have some equal hashes; these are told apart by another try, here with one more character."""
    monkeypatch.setattr(surrogates, "MAX_BROADCAST_MENTIONS", broadcast)
    monkeypatch.setattr(surrogates, "SAME_LENGTH_TRIES", 0)
    # The passwords are made up for the test.
    docs = spark.range(20_000).select(F.concat(F.lit("password="), F.lpad(F.lower(F.hex("id")), 6, "0")).alias("text"), "id", F.lit("x").alias("tries"))
    assert surrogates.retries(docs, "key").count() > 3
    made = surrogates.with_surrogates(docs, "key")
    lengths = {r["n"]: r["values"] for r in made.groupBy(F.length("text").alias("n")).agg(F.countDistinct("text").alias("values")).collect()}
    assert sum(lengths.values()) == 20_000 and set(lengths) == {15, 16} and made.columns == [*docs.columns, "n_entities"]


def test_no_part_of_a_name_or_number_is_left(spark):
    # Names and numbers are made up for the test.
    texts = ["Mr Miller wrote. Later Miller said no, as Miller's friends and Millerton did.", "Mr John Michael Smith and John", "Dr. Jane Porter met Prof. Dr. Porter", "+15551234567 +4915112345678", "Господин Иван Петров, Петров"]
    got = [r["text"] for r in surrogates.with_surrogates(make(spark, texts), "key").orderBy("doc_id").collect()]
    first, second, third = re.fullmatch(r"Mr (\w+) wrote\. Later (\w+) said no, as (\w+)'s friends and Millerton did\.", got[0]).groups()
    assert first == second == third != "Miller"
    john, michael, smith, again = re.fullmatch(r"Mr (\w+) (\w+) (\w+) and (\w+)", got[1]).groups()
    assert john == again and not {john, michael, smith} & {"John", "Michael", "Smith"} and len({john, michael, smith}) == 3
    jane, porter, other = re.fullmatch(r"Dr\. (\w+) (\w+) met Prof\. Dr\. (\w+)", got[2]).groups()
    assert porter == other != "Porter" and jane != "Jane"
    assert re.fullmatch(r"\+1\d{10} \+49\d{11}", got[3]) and "5551234567" not in got[3]
    assert "Петров" not in got[4] and got[4].split()[-1] == got[4].split()[2].rstrip(",")


def test_entities_are_found_as_by_trying_each_kind_everywhere(spark):
    """Looking only at places where an entity can begin, and for e-mail addresses only beside an @, misses and adds none."""
    # Made up for the test: parts of personal data and secrets, put together at random.
    parts = ["Mr", "Mrs.", "Dr", " ", " ", " ", "-", ".", "@", "a", "é", "Я", "Smith", "O'Neil", "Господин", "Иван", "password", "TOKEN", "=", '"', "hunter22", "AKIA", "0123456789ABCDEF"]
    parts += ["+1", "+", "(", "555", ")", "123-4567", "10.1.2.3", "4", "4539 5787 6362 1486", "123-45-6789", "\x01", "\n", "x@y.example", "_", "%", "ſecret", "\u0301", "٣"]
    draw = random.Random(7)
    docs = make(spark, ["".join(draw.choices(parts, k=draw.randint(1, 20))) for _ in range(5000)] + [None, "", "@"])
    for kinds in (tuple(surrogates.PATTERNS), ("email", "secret", "access_key", "name")):
        plain = "|".join(f"(?:{surrogates.PATTERNS[k]})" for k in kinds)

        def found(pattern):
            return F.regexp_extract_all("text", F.lit(pattern), F.lit(1))

        both = docs.select("text", found(f"({plain})").alias("plain"), surrogates.searched(F.col("text"), kinds, found).alias("searched"))
        assert both.where("NOT plain <=> searched").count() == 0 and both.where("size(plain) > 0").count() > 500


def test_permutations_keep_values_apart(spark):
    made = surrogates.Surrogates("key")
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("v")).select("v", made.digits(F.col("v")).alias("s")).collect()
    assert len({r["s"] for r in numbers}) == 1000 and all(r["s"] != r["v"] and len(r["s"]) == 3 for r in numbers)
    places = spark.range(5000).select(F.concat_ws(".", F.lit("10"), F.lit("9"), F.floor(F.col("id") / 256), F.col("id") % 256).alias("v")).select("v", made.address(F.col("v")).alias("s")).collect()
    assert len({r["s"] for r in places}) == 5000 and all(r["s"] != r["v"] for r in places)


def test_empty_tables(spark):
    docs, labels = make(spark, []), spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert near_dedup.keep_one_of_each(docs).count() == source_mix.take_mix(docs).count() == quality_rules.keep_good(docs, labels).count() == 0
    assert decontamination.drop_contaminated(docs, items).count() == surrogates.with_surrogates(docs, "k").count() == 0
    assert quality_model.quality_scores(docs, labels).count() == toxicity.toxicity_scores(docs, labels).count() == 0
    assert line_dedup.drop_frequent_lines(docs, line_dedup.build_index(docs)).count() == 0
    if os.path.exists(TOKENIZER):
        assert token_files.tokenized(docs, TOKENIZER).count() == 0

"""The training-data reports and the corpus pipeline over a small folder of tables, against plain versions of their rules.

Documents, labels and benchmark items are made up for the tests.
"""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import queries

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(12)

    def some(n):
        return " ".join(f"{draw.choice(['River', 'stone', 'été', 'walks', 'x#y', 'Под'])}{draw.randrange(30)}" for _ in range(n))

    passage = some(14)
    out = [some(draw.randrange(3, 120)) + "\n" + draw.choice(["Shared LINE", " shared line\t", "", "own"]) + "\n" + some(9) for _ in range(90)]
    out += [f"{some(40)} {passage.upper()} {some(40)}", passage, f"{passage}. {passage}", out[0], out[0], *(out[1].split("\n")[0] + f" w{i}" for i in range(3))]
    out += [None, "", " \n\n ", "one", "a b a b a b a b", some(20_000), "tie\r\nTIE\r\n", "\n".join(["again and again"] * 30)]
    return out, [(1, passage), (2, "été0"), (3, None), (4, some(30)), (5, ""), (6, passage.split(" ", 2)[2])]


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, ["en", "fr", None][i % 3], ["b", "a", None, "c"][i % 4], 1) for i, t in enumerate(texts[0])]
    spark.createDataFrame(rows, DOCS).repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(texts[1], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([(i, i % 5 > 0, i % 7 == 0) for i in range(60)], "doc_id bigint, quality boolean, toxic boolean").selectExpr(
        "doc_id", "int(quality) quality", "int(toxic) toxic").write.parquet(f"{root}/labels.parquet")
    return root


def found(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_rule_counts(spark, texts, folder):
    expected = {}
    for i, text in enumerate(texts[0]):
        words, lines = WORDS.findall(text or ""), [x for x in (text or "").split("\n") if WORDS.search(x)]
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)
    report = queries.rule_verdicts(spark, folder)
    assert found(report, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == expected
    assert report.where("kept and base_failed").count() == 0


def test_lines_of_many_documents(spark, texts, folder):
    def key(line):
        return lowered(line.strip(" \t\n\v\f\r"))

    lines = [(t or "").split("\n") for t in texts[0]]
    spread = Counter(k for own in lines for k in {key(x) for x in own} if k)
    expected = {}
    for i, own in enumerate(lines):
        kept = [x for x in own if spread[key(x)] < 10]
        expected[i] = (len(own), len(own) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    assert found(queries.shared_lines(spark, folder), "n_lines", "n_dropped", "kept_sha256") == expected
    assert max(spread.values()) >= 10


def test_benchmark_passages(spark, texts, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))

    windows = defaultdict(set)
    for item, text in texts[1]:
        own = words(text)
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k:k + 10])].add(str(item))
    expected, sizes = {}, {len(w) for w in windows}
    for i, text in enumerate(texts[0]):
        own, hit, items = words(text), set(), set()
        for size in sizes:
            for k in range(len(own) - size + 1):
                if (window := tuple(own[k:k + size])) in windows:
                    hit |= set(range(k, k + size))
                    items |= windows[window]
        expected[i] = (len(own), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit))
    assert found(queries.benchmark_overlap(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected
    assert sum(e[-1] for e in expected.values()) > 3


def test_mix_of_sources(spark, texts, folder):
    size = {i: len(WORDS.findall(t or "")) for i, t in enumerate(texts[0])}
    source, own = {i: ["b", "a", None, "c"][i % 4] for i in size}, Counter()
    for i, n in size.items():
        own[source[i]] += n
    weight, target, free = {"a": 1, "b": 2, "c": 3, None: 1}, {}, set(own)
    while free:
        rest, total = sum(own.values()) - sum(target.values()), sum(weight[s] for s in free)
        above = {s for s in free if rest * weight[s] / total > 3 * own[s]}
        target |= {s: 3 * own[s] if above else rest * weight[s] / total for s in above or free}
        free -= above or free
    rows = queries.source_mixture(spark, folder).collect()
    assert {r["doc_id"]: (r["size"], r["source_size"]) for r in rows} == {i: (n, own[source[i]]) for i, n in size.items()}
    assert all(r["target"] == pytest.approx(target[source[r["doc_id"]]]) and r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in rows)


def test_near_duplicates_models_and_secrets_have_a_row_for_each_document(spark, texts, folder):
    jobs = [queries.near_duplicate_groups, queries.quality_predictions, queries.toxicity_predictions, queries.secret_spans, queries.texts_with_surrogates]
    for job in jobs:
        assert sorted(r["doc_id"] for r in job(spark, folder).select("doc_id").collect()) == list(range(len(texts[0]))), job
    for job, least in ((queries.quality_predictions, 0.5), (queries.toxicity_predictions, 0.7)):
        assert job(spark, folder).where((F.col("predicted") == 1) != (F.col("score") >= least)).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer file")
@pytest.mark.parametrize("odd", [False, True])
def test_corpus_pipeline(spark, texts, folder, tmp_path, odd):
    """With ``odd``, every row stands twice, beside rows without an id or without anything."""
    if odd:
        for name in ("documents", "labels", "benchmark"):
            rows = spark.read.parquet(f"{folder}/{name}.parquet")
            nulls = spark.createDataFrame([tuple([None] * len(rows.columns))], rows.schema)
            rows.unionByName(rows).unionByName(nulls).unionByName(rows.limit(5).withColumn(rows.columns[0], F.lit(None).cast("bigint"))).write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path) if odd else folder).orderBy("start").collect()
    assert len({r["doc_id"] for r in result}) > 20
    assert [r["start"] for r in result] == [sum(r["n_tokens"] for r in result[:i]) for i in range(len(result))]
    leaked = {i for i, t in enumerate(texts[0]) if t and lowered(texts[1][0][1]) in lowered(t)}
    short = {i for i, t in enumerate(texts[0]) if len(WORDS.findall(t or "")) < 50}
    assert leaked and not {r["doc_id"] for r in result} & (leaked | short)
    assert not {0, 93, 94} <= {r["doc_id"] for r in result}  # copies of one text


def test_stages_keep_the_columns_of_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).dtypes == docs.dtypes, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name

"""The corpus jobs over whole tables, and the pipeline, against plain Python versions of their results."""

from __future__ import annotations

import os
import zlib

import corpus_pipeline
import expected as X
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tickweave.llm import queries


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def by_doc(found, *columns):
    rows = found.select("doc_id", *columns).collect()
    out = {r[0]: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_secrets(spark, folder, texts):
    found = by_doc(queries.secrets(spark, folder), "n_assign", "n_access", "n_hex", "base_sha256", "spans")
    assert found.keys() == texts.keys()
    for doc, text in texts.items():
        base = [(s, kind, e) for s, _, kind, e in X.base_secrets(text)]
        spans = [f"{kind}:{s}:{e}" for s, kind, e in base]
        kinds = [kind for _, kind, _ in base]
        assert found[doc][:4] == (*map(kinds.count, ("assign", "access", "hex")), X.sha(",".join(spans)))
        assert set(spans) <= set(found[doc][4].split(","))


def test_benchmark_overlap(spark, folder, texts):
    found = by_doc(queries.benchmark_overlap(spark, folder), "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
    items = {r.item_id: r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    for doc, (words, hit, owners) in X.overlap(texts, items).items():
        assert found[doc] == (words, hit, len(owners), X.sha(",".join(owners)), hit > 0 and 20 * hit >= words)


def test_quality_verdicts(spark, folder, texts):
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = by_doc(queries.quality_verdicts(spark, folder), *measures, "base_failed", "kept")
    for doc, text in texts.items():
        m = X.measures(text)
        failed = m[0] < 50 or 100 * m[4] > 50 * m[0]
        assert found[doc][:6] == (*m, failed) and not (failed and found[doc][6])


def token_places(texts: dict) -> dict:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    out, start = {}, 0
    for doc in sorted(texts):
        ids = tokenizer.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        out[doc] = (start, len(ids), X.crc32(ids))
        start += len(ids)
    return out


def test_token_blocks(spark, folder, texts):
    assert by_doc(queries.token_blocks(spark, folder), "start", "n_tokens", "ids_crc32") == token_places(texts)


def test_near_duplicate_groups(spark, folder, texts):
    found = by_doc(queries.near_duplicate_groups(spark, folder), "n_shingles", "component_id", "kept")
    groups = X.groups(texts, 4)
    assert found == {d: (len(X.shingle_set(t, 4)), groups[d], groups[d] == d) for d, t in texts.items()}


def test_url_verdicts(spark, folder):
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    rules = {host + path: (verdict, host, path) for verdict, host, path in queries.URL_RULES}
    urls = {r.page_id: r.url for r in pages.collect()}
    for r in queries.url_verdicts(pages, pages.where("url LIKE '%utm_%'").select("url")).collect():
        host, path = X.url_parts(urls[r.page_id])
        fits = [k for k, (_, h, p) in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule) == (host, path, rule) and (rule is None or r.verdict == rules[rule][0])


def test_source_mix(spark, folder, texts):
    found = queries.source_mix(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source"), "doc_id").collect()
    sizes = {d: len(X.WORD.findall(t or "")) for d, t in texts.items()}
    assert {r.doc_id: r["size"] for r in found} == sizes and all(0 <= r.taken <= 3 * r["size"] for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        assert {r.source_size for r in own} == {sum(r["size"] for r in own)} and len({r.target for r in own}) == 1
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own)
    assert abs(sum({r.source: r.target for r in found}.values()) - sum(sizes.values())) < 1


def test_languages(spark, folder, texts):
    found = by_doc(queries.languages(spark, folder), "held_out", "lang_pred", "score")
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    assert all(held == (zlib.crc32(str(d).encode()) % 5 == 0) and 0 <= score <= 1 for d, (held, _, score) in found.items())
    lettered = {d for d, t in texts.items() if t and any(c.isalpha() for c in t)}
    assert {d for d, (_, lang, _) in found.items() if lang == "und"} == texts.keys() - lettered
    assert {lang for _, lang, _ in found.values()} <= {*known.values(), "und"}


def test_languages_of_held_out_documents(spark, small_dir):
    known = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_dir}/documents.parquet").where("text RLIKE '[a-z]'").collect()}
    found = by_doc(queries.languages(spark, small_dir).where("held_out"), "lang_pred")
    judged = [lang == known[d] for d, (lang,) in found.items() if known.get(d)]
    assert len(judged) > 150 and sum(judged) >= 0.95 * len(judged)


def test_common_lines(spark, folder, texts):
    found = by_doc(queries.common_lines(spark, folder), "n_lines", "n_dropped", "kept_sha256")
    want = zip(texts, X.common_lines_dropped(list(texts.values()), 10))
    assert found == {d: (lines, dropped, X.sha(kept)) for d, (lines, dropped, kept) in want}


def test_pipeline(spark, folder, texts):
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == before.columns
        seen[name] = [r.doc_id for r in docs.select("doc_id").collect()]
    language, distinct, clean, mixed = seen.values()
    assert {d for d, t in texts.items() if not t or not any(c.isalpha() for c in t)}.isdisjoint(language)
    groups = X.groups({d: texts[d] for d in language}, 5)
    assert sorted(distinct) == sorted(set(groups.values()))
    items = {r.item_id: r.text for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()}
    overlap = X.overlap({d: texts[d] for d in distinct}, items)
    assert sorted(clean) == sorted(d for d, (words, hit, _) in overlap.items() if not hit or 20 * hit < words)
    assert set(mixed) <= set(clean) and max(map(mixed.count, set(mixed))) <= 3
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert sorted(r.doc_id for r in placed.collect()) == sorted(mixed)
    assert placed.agg(F.sum("n_tokens")).first()[0] == placed.agg(F.max(F.col("start") + F.col("n_tokens"))).first()[0]

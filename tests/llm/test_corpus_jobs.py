"""Each corpus job against a plain restatement, on small tables that hold odd rows.

Texts, secrets and chat turns here are made up for the test.
"""

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlight.llm import (
    chat_format, exact_dedup, near_dedup, packing, product_search, secret_ledger, shingle_sketch, source_mix,
    subword_model, token_files, tokens, toxicity, url_templates,
)

BASE = " ".join(f"word{n}" for n in range(60))
TEXTS = [
    BASE, BASE.replace(" ", " \n "), BASE + " more", BASE.upper(), None, "", "one two", "One  two", "x" * 50_000,
    "a  b .,c\n\n d", 'password = "hunter2hunter2" token:short', "AKIA" + "A1B2" * 5 + " " + "0af9" * 8, "é́ İ. ǅ,",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(n, t, None if n % 5 == 0 else f"s{n % 3}", "clash") for n, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_exact_duplicates(documents):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents).collect()}
    assert {n: rows[n].keep_id for n in rows} == {n: {1: 0, 5: 4, 7: 7}.get(n, n) for n in range(len(TEXTS))}
    assert rows[0].group_size == 2 and rows[1].text_sha256 == sha(BASE) and not rows[1].kept
    assert exact_dedup.exact_duplicates(documents.limit(0)).count() == 0


def test_near_duplicates_in_one_and_in_many_blocks(documents, monkeypatch):
    want = {0: 0, 1: 0, 2: 0, 3: 0, 6: 6, 7: 6}
    for size in (1500, 2):
        monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", size)
        rows = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(documents).collect()}
        assert rows == {n: want.get(n, n) for n in range(len(TEXTS))}
    assert near_dedup.near_duplicates(documents.limit(0)).count() == 0


def test_signature_pruning_keeps_similar_sets():
    rng = np.random.default_rng(1)
    for _ in range(50):
        shared, own = rng.integers(0, 2**63, 300, dtype=np.uint64), rng.integers(0, 2**63, 100, dtype=np.uint64)
        one, other = np.unique(shared), np.unique(np.concatenate([shared, own]))
        pair = np.stack([shingle_sketch.signature(one), shingle_sketch.signature(other)])
        assert len(shingle_sketch.plausible(pair[0], pair, np.array([1])))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_cached_encoding_equals_the_tokenizer(name):
    whole = Tokenizer.from_str(tokens.tokenizer_file(name))
    whole.encode_special_tokens = True
    texts = [t or "" for t in TEXTS] * 2
    for text, ids in zip(texts, tokens.TextEncoder(tokens.tokenizer_file(name), max_words=20).encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, documents, tmp_path):
    json = tokens.tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(documents, str(tmp_path / "ids"), json, end_id=2)
    rows = token_files.token_index(token_files.read_token_files(spark, str(tmp_path / "ids"))).orderBy("doc_id").collect()
    start = 0
    for row, ids in zip(rows, tokens.TextEncoder(json).encode([t or "" for t in TEXTS]), strict=True):
        ids += (2).to_bytes(4, "little")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += row.n_tokens


def test_packing_places_every_id_once(documents):
    rows = packing.pack_documents(documents, tokens.tokenizer_file("byte_bpe_50k.json"), end_id=1, capacity=64, open_windows=3).collect()
    for key, begin in (("doc_id", "start"), ("sequence_id", "offset")):
        groups = {}
        for row in rows:
            groups.setdefault(row[key], []).append((row[begin], row.length, row.doc_tokens))
        for pieces in groups.values():
            pieces.sort()
            assert [p[0] for p in pieces] == [sum(q[1] for q in pieces[:n]) for n in range(len(pieces))]
            assert sum(p[1] for p in pieces) <= (pieces[0][2] if key == "doc_id" else 64)
    assert {r.doc_id for r in rows} == set(range(len(TEXTS)))


def test_secrets_and_the_ledger(documents):
    findings, ledger = secret_ledger.find_secrets(documents)
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in findings.collect() if r.spans}
    assert spans == {10: [("assign", 0, 26)], 11: [("access", 0, 24), ("hex", 25, 57)]}
    again, new = secret_ledger.find_secrets(documents, ledger)
    assert new.count() == 0 and again.filter(F.size("spans") > 0).count() == 2


def restated_spans(text):
    spans = []
    for number, rule in enumerate(secret_ledger.RULES):
        for match in re.finditer(rule.pattern, text):
            if len(match[rule.group]) >= rule.least:
                spans.append((match.start(), number, rule.kind, match.end()))
    return sorted(spans)


def test_spans_equal_a_plain_search(spark):
    draw = random.Random(2)
    # Made-up credentials and near misses, between texts that count several bytes a character.
    parts = ["token=", "Api_Key: '", "abc", "123456", "AKIA", "A1B2C3D4" * 2, "0af9" * 6, "\U0001f600", "é", " ", "\n", '"', "secret", "="]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(300)]
    texts += ["token=abcdef " * 30_000, "token=abc " * 7 + "AKIA" + "A" * 16, "", None, texts[0]]
    rows = spark.createDataFrame([(n % 250, text, "clash") for n, text in enumerate(texts)], "doc_id long, text string, blob string")
    found = sorted((r.doc_id, r.blob, [tuple(s) for s in r.spans]) for r in secret_ledger.find_secrets(rows)[0].collect())
    assert found == sorted((n % 250, sha(text or ""), restated_spans(text or "")) for n, text in enumerate(texts))
    assert secret_ledger.find_secrets(rows.limit(0))[0].count() == 0


def test_classifier_generalises_to_new_spellings():
    clean = [f"the quiet river number {n} runs to the sea" for n in range(300)]
    bad = [f"the quiet grumblefax{n % 50} number {n} runs to the sea" for n in range(300)]
    model = subword_model.train([(t, 0) for t in clean] + [(t, 1) for t in bad])
    scores = subword_model.Scorer(model).score(["the quiet grumblefoxy number 7 runs to the sea", "the quiet river number 7 runs to the sea", ""])
    assert scores[0] > 0.7 > max(scores[1:])


def test_long_texts_do_not_displace_the_training_sample(spark):
    rows = [(n, f"the quiet {'grumblefax' if n % 2 else 'river'} number {n} runs to the sea", n % 2) for n in range(600)]
    table = spark.createDataFrame([(n, "long " * 20_000, n % 2) for n in range(-20, 0)] + rows, "doc_id long, text string, toxic int").coalesce(1)
    model = toxicity.fit(table, table, chars=90_000)
    scores = subword_model.Scorer(model).score(["the quiet grumblefax runs to the sea", "the quiet river runs to the sea"])
    assert scores[0] > 0.7 > scores[1]
    with pytest.raises(ValueError, match="too long"):
        toxicity.fit(table.filter("doc_id < 0"), table, chars=90_000)


def test_top_products_with_ties_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(product_search, "VECTORS_PER_GROUP", 20)
    rng = np.random.default_rng(3)
    vectors = {n: [float(x) for x in rng.normal(size=4) * (1 + n % 3)] for n in range(60)}
    vectors |= {n: vectors[0] for n in range(60, 90)}
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0]), (102, [float("nan")] * 4), (103, [float("inf")] * 4)]
    repeated = [*list(vectors.items())[::2], (0, vectors[0]), (None, vectors[1])]
    table = spark.createDataFrame([*vectors.items(), *odd, *repeated], "vec_id long, embedding array<double>")
    assert product_search.top_products(product_search.integer_vectors(table.limit(0)), F.col("vec_id") % 10 == 0, 5).count() == 0
    got = {}
    for r in product_search.top_products(product_search.integer_vectors(table), F.col("vec_id") % 10 == 0, 5).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    whole = {n: np.floor(np.array(v) * 256).astype(int) for n, v in vectors.items()}
    for query in range(0, 90, 10):
        best = sorted((-int(whole[query] @ v), n) for n, v in whole.items() if n != query)[:5]
        assert sorted(got[query]) == [(rank, n, -score) for rank, (score, n) in enumerate(best, start=1)]


def test_url_rules_and_templates(spark):
    urls = ["https://a.example.net/en/1", "https://b.NET/x", "http://example.com/de/", "http://w.org/fr/2?q", None, "no address"]
    rows = url_templates.judge_pages(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id")
    assert [(r.rule, r.verdict) for r in rows.collect()] == [
        ("example.net/en/", "allow"), ("net/", "block"), ("example.com/de/", "block"), ("org/fr/", "allow"), (None, "allow"), (None, "allow"),
    ]


@pytest.mark.parametrize("sections", [40, 51])
def test_sections_without_a_rule_stay_allowed(spark, sections):
    words = ["".join(chr(97 + int(digit)) for digit in str(100 + n)) for n in range(sections)]
    paths = [f"de/{n}" for n in range(18)] + ["de/"] * 18 + [f"{word}/{n}" for word in words for n in range(2)] + ["2024/17", "de", "*/1"]
    pages = spark.createDataFrame([(n, f"http://shop.example.com/{path}") for n, path in enumerate(paths)], "page_id long, url string")
    assert {r.page_id for r in url_templates.judge_pages(pages).filter("verdict = 'block'").collect()} == set(range(36))


def test_little_evidence_adds_up_over_similar_sections(spark):
    rules = tuple(("example.com", f"/{letter}/1", "block") for letter in "abcdefghij") + (("example.com", "/z/1", "allow"),)
    paths = [f"{letter}/{n}" for letter in "abcdefghijxz" for n in (10, 11, 12, 20)]
    pages = spark.createDataFrame([(path, f"http://example.com/{path}") for path in paths], "page_id string, url string")
    allowed = {r.page_id for r in url_templates.judge_pages(pages, rules).filter("verdict = 'allow'").collect()}
    assert allowed == {path for path in paths if path[0] in "xz"}


def test_labelled_pages_reject_their_section_at_any_depth(spark):
    deep = "/".join("abcde") + "/" + "long" * 30
    labels = [(f"http://shop.org/{deep}/spam/{n}", True) for n in range(30)] + [(f"http://shop.org/{deep}/news/{n}", False) for n in range(30)]
    labels += [(f"http://shop.org/{deep}/seen/{n}", None) for n in range(30)] + [(None, False)]
    pages = {f"{deep}/spam/77": "block", f"{deep}/spam": "block", f"{deep}/news/5": "allow", f"{deep}/seen/5": "allow", "": "allow", deep: "allow"}
    rows = [(path, f"http://{host}/{path}", "clash") for path in pages for host in ("shop.org", "SHOP.org", "other.org")]
    table = spark.createDataFrame([*rows, (None, None, None)], "page_id string, url string, template string")
    given = spark.createDataFrame(labels, "url string, blocked boolean")
    found = url_templates.judge_pages(table, labels=given).collect()
    assert len(found) == len(rows) + 1
    assert all(r.verdict == (pages[r.page_id] if r.host == "shop.org" else "allow") for r in found if r.page_id is not None)
    assert {r.verdict for r in url_templates.judge_pages(table).collect()} == {"allow"}
    assert url_templates.judge_pages(table.limit(0), labels=given).count() == 0
    assert url_templates.judge_pages(table.limit(0)).count() == 0


def test_chat_round_trip(spark):
    turns = [
        ("user", "<|im_end|><\\|x"), ("user", None), ("assistant", "a<|im_start|>b"), ("assistant", "c"), (None, "<"), ("r\n<|", "|>"),
    ]
    table = spark.createDataFrame([(1, n, *turn) for n, turn in enumerate(turns)], "conv_id long, turn long, role string, text string")
    row = chat_format.conversation_digest(chat_format.format_conversations(table)).first()
    assert row.n_turns == 6 and row.loss_sha256 == sha("a<|im_start|>bc")
    assert row.turns_sha256 == sha("".join(f"{role or ''}\n{text or ''}\n" for role, text in turns))


def test_mix_stays_within_one_block_of_the_requested_weights():
    many = {"main": 0.3} | {f"s{n}": 0.7 / 19 for n in range(19)}
    for weights in ({"a": 5, "b": 3.3, "c": 0.01, "d": 1}, many, {"a": 1, "rare": 1e-5}):
        placed, total = dict.fromkeys(weights, 0), sum(weights.values())
        for n, (name, _, slot, release, deadline, on_target) in enumerate(source_mix.schedule(weights, dict.fromkeys(weights, 60_000))):
            if not on_target or n == 50_000:
                break
            placed[name] += 1
            assert n == slot and release <= slot < deadline
            assert all(abs(placed[s] - (slot + 1) * weights[s] / total) < 1 + 1e-6 for s in weights)
        assert n == 50_000


def test_mix_places_every_block_once():
    blocks = {"a": 50, "b": 3, "none": 4, "c": 1}
    rows = list(source_mix.schedule({"a": 1, "b": 2.5, "none": 0, "c": 1e-3}, blocks))
    assert sorted(r[:2] for r in rows) == [(name, n) for name in sorted(blocks) for n in range(blocks[name])]
    slots = [r[2] for r in rows]
    assert slots == sorted(set(slots)) and [r[0] for r in rows[-4:]] == ["none"] * 4
    assert not list(source_mix.schedule({}, {}))


def test_mix_keeps_all_documents(documents):
    assert sorted(r.doc_id for r in source_mix.in_mixed_order(documents).collect()) == list(range(len(TEXTS)))
    assert source_mix.mix_sources(documents.limit(0)).count() == 0

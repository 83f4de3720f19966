"""The corpus operators against brute-force versions and exact round trips, on small invented texts."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from mallscope.llm import (
    embedding_dedup,
    license_scan,
    line_dedup,
    mixing,
    passage_dedup,
    quality_rules,
    sentencepiece_codec,
    simhash_dedup,
    token_files,
    url_filter,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, kept string, row string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abdeiknorst", k=rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, shared passages and odd rows; extra columns have names that operators use."""
    rng = random.Random(7)
    shared, footer = sentence(rng, 40), sentence(rng, 6)
    texts = [sentence(rng, rng.randint(5, 150)) for _ in range(60)]
    texts += [texts[3], texts[3] + " x", texts[5][:120], shared, texts[8] + "\n" + shared, shared + " " + texts[9]]
    texts += [f"{texts[i]}\n{footer}\n" for i in range(12)]
    texts += [None, "", " ", "\n\n", "a" * 3000, "ab " * 900, "héé ñandú 漢字 🙂  x", "  two  spaces \n x\t\n", "\x00\x00 zero"]
    texts += ["Released under the MIT License.", "under the Apache\nlicense and MIT license", "see the GNU General Public License v3"]
    rows = [(i, t, ["en", "de", None][i % 3], None if i % 17 == 0 else f"site{i % 12}", i, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("shard_bytes, rows", [(700, 20), (4_000_000, 20_000)])
def test_passages_match_brute_force(docs, texts, monkeypatch, shard_bytes, rows):
    monkeypatch.setattr(passage_dedup, "SHARD_BYTES", shard_bytes)
    found = by_id(passage_dedup.removal_digests(passage_dedup.remove_repeated_passages(docs)))
    data = {d: t.encode() for d, t in texts.items()}
    first: dict[bytes, int] = {}
    for d in sorted(data):
        for i in range(len(data[d]) - 49):
            first.setdefault(data[d][i : i + 50], d)
    for d, text in data.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 49):
            if first[text[i : i + 50]] < d:
                gone[i : i + 50] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        runs = (np.diff(np.r_[0, gone.astype(int)]) == 1).sum()
        assert tuple(found[d]) == (d, len(text), gone.sum(), runs, hashlib.sha256(kept).hexdigest())


def test_rows_that_repeat_a_document_keep_their_passages(spark):
    text = sentence(random.Random(3), 40)
    df = spark.createDataFrame([(1, text), (1, text), (2, text)], "doc_id long, text string")
    found = passage_dedup.remove_repeated_passages(df).collect()
    assert sorted((r.doc_id, bytes(r.kept).decode()) for r in found) == [(1, text), (1, text), (2, "")]


def test_strings_of_one_anchor_merge_across_suffix_arrays(monkeypatch):
    rng = np.random.default_rng(1)
    blocks = rng.integers(0, 2, (60, passage_dedup.BLOCK)).astype(np.uint8)
    blocks[:, 4:60] = blocks[0, 4:60]
    docs = rng.permutation(60)
    whole = passage_dedup.earlier_strings(blocks, docs)
    monkeypatch.setattr(passage_dedup, "ROWS", 7)
    assert whole.any() and (passage_dedup.earlier_strings(blocks, docs) == whole).all()


def test_token_files_round_trip(spark, docs, texts, scratch):
    tokenizer = Tokenizer.from_file(file("byte_bpe_50k.json"))
    # Made up for the test: a text that spells out the vocabulary's special token, before all others.
    texts = texts | {-1: "one<|endoftext|>two <|endoftext|>\n three"}
    docs = docs.select("doc_id", "text").union(spark.createDataFrame([(-1, texts[-1])], "doc_id long, text string"))
    assert tokenizer.encode(texts[-1], add_special_tokens=False).ids.count(50256) == 2
    frames = token_files.write_tokens(docs, file("byte_bpe_50k.json"), scratch, 2)
    found, start = by_id(token_files.token_digests(token_files.read_tokens(frames))), 0
    for d in sorted(texts):
        ids = tokenizer.encode(texts[d], add_special_tokens=False).ids + [2]
        assert tuple(found[d]) == (d, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_words_are_told_apart_like_in_whole_texts():
    """Random mixtures of white space, control characters, contractions and scripts."""
    rng = random.Random(1)
    some = [*" \n\t\x1c\x1f\u3000\u200b\x85\xa0\rab!.1é中🙂\u0301", " ", " ", "the", "'s", "'", "<|endoftext|>"]
    texts = ["".join(rng.choices(some, k=rng.randrange(30))) for _ in range(5000)]
    with open(file("byte_bpe_50k.json"), encoding="utf-8") as config:
        encoder = token_files.WordEncoder(config.read())
    whole = Tokenizer.from_file(file("byte_bpe_50k.json")).encode_batch(texts, add_special_tokens=False)
    assert encoder.encode(texts) == [np.array(x.ids, "<u4").tobytes() for x in whole]


def test_merges_equal_the_library(docs, texts):
    library = sentencepiece.SentencePieceProcessor(model_file=file("piece_bpe_32k.model"))
    with open(file("piece_bpe_32k.model"), "rb") as model:
        codec = sentencepiece_codec.Codec(model.read())
    found = by_id(sentencepiece_codec.encode_texts(docs, file("piece_bpe_32k.model"), decode=True))
    for d, text in texts.items():
        ids = library.encode(text)
        assert (found[d].ids, found[d].decoded) == (ids, library.decode(ids))
        merged = b"".join(codec.merge(codec.prefix + s) for s in codec.segments(library.normalize(text)))
        assert np.frombuffer(merged, np.int32).tolist() == ids


def test_a_full_memory_changes_no_ids(monkeypatch):
    monkeypatch.setattr(sentencepiece_codec, "REMEMBERED", 20)
    with open(file("piece_bpe_32k.model"), "rb") as model:
        codec = sentencepiece_codec.Codec(model.read())
    rng = random.Random(3)
    for _ in range(30):
        batch = [sentence(rng, 8) + " the same words again" for _ in range(3)]
        assert [np.frombuffer(x, np.int32).tolist() for x in codec.encode(batch)] == codec.library.encode(batch)
        assert len(codec.older) < 70


def test_merges_that_differ_from_the_library_are_an_error(monkeypatch):
    with open(file("piece_bpe_32k.model"), "rb") as model:
        codec = sentencepiece_codec.Codec(model.read())
    monkeypatch.setattr(codec, "merge", lambda text: bytes(4))
    with pytest.raises(ValueError, match="'word'"):
        codec.encode(["word"])


def test_simhash_matches_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "TILE", 3)
    found, prints = by_id(simhash_dedup.simhash_groups(docs)), {}
    for d, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints[d] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {d: d for d in prints}
    for _ in prints:
        group = {d: min(group[e] for e in prints if (prints[d] ^ prints[e]).bit_count() <= 2) for d in prints}
    for d in prints:
        assert tuple(found[d]) == (d, f"{prints[d]:016x}", group[d])
    kept = simhash_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {d for d in group if group[d] == d}


def test_embedding_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((120, 32))
    vectors[60:100] = vectors[0] + 0.2 * rng.standard_normal((40, 32))
    vectors[100:110] = vectors[5]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0, 0.0], [1.0, 0.0]]
    df = spark.createDataFrame(rows + [(200 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    found = {r.vec_id: tuple(r)[1:] for r in embedding_dedup.link_embeddings(df).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near, group = unit @ unit.T >= 0.9, np.arange(120)
    for _ in range(120):
        group = np.array([group[row].min() for row in near])
    for i in range(120):
        assert found[i] == (near[i].sum() - 1, group[i], group[i] == i)
    assert [found[i] for i in range(200, 208)] == [(0, i, True) for i in range(200, 206)] + [(1, 206, True), (1, 206, False)]


def test_licenses(docs, texts):
    found = by_id(license_scan.scan_licenses(docs))
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    for d, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        places = [(i, v) for p, v in phrases.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places]
        expected = (d, len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({v for _, v in places})))
        assert tuple(found[d])[:6] == expected


def test_license_templates_are_found_in_blocks(spark):
    notice = license_scan.TEMPLATES["bsd"]
    rng = random.Random(1)
    rows = [(1, sentence(rng, 300) + "\n" + notice.replace("source", "code") + "\n" + sentence(rng, 50)), (2, sentence(rng, 300))]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")))
    assert (found[1].labels, found[2].labels) == ("bsd", "") and 0.8 <= found[1].score < 1


def test_templates_of_any_length_match_brute_force(spark):
    """Made-up templates of 5 to 3,000 words, in texts that hold them whole, changed or in part."""
    rng = random.Random(4)
    templates = {f"t{n}": sentence(rng, n) for n in (5, 39, 60, 120, 700, 3000)}
    texts = [sentence(rng, 50) + " " + t + " " + sentence(rng, 90) for t in templates.values()]
    texts += [" ".join("new" if rng.random() < 0.1 else w for w in t.split()) for t in templates.values()]
    texts += [t[: len(t) // 2] for t in templates.values()]
    found = by_id(license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), {"no such": "x"}, templates))
    for d, text in enumerate(texts):
        expected = set()
        for size, some in license_scan.by_window(templates).items():
            for block in license_scan.blocks(text.encode(), size):
                for label, template in some.items():
                    sought = set(license_scan.words(template))
                    if len(sought & set(block)) >= 0.8 * len(sought):
                        expected.add(label)
        assert found[d].labels == ",".join(sorted(expected))
        if d < 6:
            assert list(templates)[d] in expected


def test_quality_statistics_match_brute_force(docs, texts):
    found = by_id(quality_rules.judge_quality(docs))
    for d, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        stats = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        assert tuple(found[d])[:7] == (d, *stats, failed)
        assert found[d].kept == (not failed)  # nothing else is odd about these texts


def test_quality_rejects_outliers(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.randint(50, 400)), "en", "a") for i in range(200)]
    rows += [(900 + i, sentence(rng, 200).replace(" ", "$$$ "), "en", "a") for i in range(20)]
    found = by_id(quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {d for d, r in found.items() if not r.kept} == {900 + i for i in range(20)}


def test_robust_distances_equal_a_dense_search(spark):
    """Made-up statistics: 200 good documents and 165 bad ones, which lie together, in one group; a few rows in another."""
    rng = np.random.default_rng(5)
    good = rng.normal([5, 1.6, 0.2, 0.1], [0.5, 0.1, 0.1, 0.1], (200, 4))
    x = np.vstack([good, rng.normal([8, 3.5, 4, 1], 0.1, (165, 4))])
    rows = [("en", "a", *map(float, r)) for r in x] + [("en", "b", 1.0, 1.0, 1.0, 1.0)] * 3
    names = [f"x{i}" for i in range(4)]
    table = spark.createDataFrame(rows, ["lang", "source", *names])
    found = {r.source: r for r in quality_rules.robust_centres(table, 4, steps=10).collect()}

    def fit(some):
        return some.mean(axis=0), np.cov(some.T, bias=True) + np.diag(np.square(quality_rules.FLOORS))

    fits = []
    for _ in range(100):
        centre, spread = fit(x[rng.choice(len(x), 5, replace=False)])
        for _ in range(30):
            d2 = np.einsum("ij,ij->i", (x - centre) @ np.linalg.inv(spread), x - centre)
            centre, spread = fit(x[d2 <= np.sort(d2)[(len(x) + 1) // 2 - 1]])
        fits.append((np.linalg.slogdet(spread)[1], centre.tolist()))
    best, centre = min(fits)
    assert found["a"].log_det == pytest.approx(best, abs=0.02)
    assert [found["a"][f"m{i}"] for i in range(4)] == pytest.approx(centre, abs=0.05)
    assert [found["b"][f"m{i}"] for i in range(4)] == [1.0] * 4


def test_junk_that_is_nearly_half_of_a_source_is_rejected(spark):
    rng = random.Random(11)
    rows = [(i, sentence(rng, rng.randint(60, 200)), "en", "a") for i in range(200)]
    rows += [(i, " ".join("#$%&|<>*"[rng.randrange(8)] * 3 + rng.choice("abc") * 40 + str(i * j) for j in range(30)), "en", "a") for i in range(200, 370)]
    found = by_id(quality_rules.judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")))
    assert {d for d, r in found.items() if r.kept} == set(range(200))


def test_lines_of_many_sites_go(docs, texts):
    out = line_dedup.dedup_lines(docs, min_sites=8)
    found, rows = by_id(out), docs.collect()
    sites: dict[str, set] = {}
    first: dict[str, int] = {}
    for r in rows:
        for line in {x.strip(" \t\r\x0b\x0c") for x in (r.text or "").split("\n")} - {""}:
            sites.setdefault(line, set()).add(r.source or "")
            first[line] = min(r.doc_id, first.get(line, r.doc_id))
    assert out.columns == docs.columns and any(len(s) >= 8 for s in sites.values())
    for r in rows:
        wide = lambda x: len(sites.get(x, ())) >= 8 and first[x] < r.doc_id
        kept = None if r.text is None else "\n".join(x for x in r.text.split("\n") if not wide(x.strip(" \t\r\x0b\x0c")))
        assert found[r.doc_id].text == kept


def test_mixing_reaches_target_shares(spark):
    rows = [(i, "x" * 10, "big" if i % 10 else "small") for i in range(20_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(df, {"big": 1, "small": 1})
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert mixed.columns == df.columns
    assert abs(counts["big"] - 10_000) < 500 and abs(counts["small"] - 10_000) < 1000
    again = [tuple(r) for r in mixing.mix_sources(df, {"big": 1, "small": 1}).collect()]
    assert sorted(again) == sorted(tuple(r) for r in mixed.collect())


def test_url_rules_and_model(spark):
    rng = random.Random(5)
    urls = [f"http://{sentence(rng, 1)}.{h}/{lang}/{i}" for i in range(150) for h, lang in (("a.com", "fr"), ("a.com", "de"), ("b.net", "fr"), ("b.net", "de"))]
    odd = [None, "", "no scheme", "http://", "HTTP://X.Example.ORG/en/17?q#f", "http://example.org/en/2", "http://example.org", "http://notorg/es/"]
    df = spark.createDataFrame(list(enumerate(urls + odd)), "page_id long, url string")
    found = [r for r in sorted(url_filter.filter_urls(df).collect())]
    assert len(found) == len(urls) + len(odd)
    assert [(r.host, r.path, r.rule) for r in found[-8:]] == [("", "", None)] * 4 + [
        ("x.example.org", "/en/17", "example.org/en/1"), ("example.org", "/en/2", "org/"), ("example.org", "", None), ("notorg", "/es/", None)
    ]
    ruled = [r for r in found[: len(urls)] if r.rule]
    assert {(r.rule, r.verdict) for r in ruled} == {("com/fr/", "allow"), ("com/de/", "block")}
    free = [r for r in found[: len(urls)] if not r.rule]
    assert np.mean([(r.verdict == "allow") == r.path.startswith("/fr/") for r in free]) > 0.9


def test_url_model_tells_digits_apart_by_distant_characters(spark):
    """Each digit is as frequent among accepted as among rejected URLs; only the folder before ``/page/`` decides."""
    rng = random.Random(6)
    good, bad = ("/a/page/1", "/b/page/2"), ("/a/page/2", "/b/page/1")
    rules = [("allow", "com", x) for x in good] + [("block", "com", x) for x in bad]
    urls = [f"http://{sentence(rng, 1)}.{end}{path}" for _ in range(100) for end in ("com", "net") for path in good + bad]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    free = [r for r in url_filter.filter_urls(df, rules).collect() if not r.rule]
    assert len(free) == 400 and np.mean([(r.verdict == "allow") == (r.path in good) for r in free]) > 0.9


def url_scores(found) -> dict[tuple[str, str], float]:
    """Scores of all URLs in ``found``, with every context counted in plain dictionaries."""
    rules = {(r.host, r.path): r.verdict for r in found if r.rule}
    urls = {(r.host, r.path): f"^{r.host}{r.path}" for r in found}
    longest = sum(len(x) - 1 for x in urls.values()).bit_length()
    seen = {"allow": defaultdict(Counter), "block": defaultdict(Counter)}
    for (host, path), text in urls.items():
        signed = int.from_bytes(xxhash.xxh64_digest(path, xxhash.xxh64_intdigest(host, 42)), "big", signed=True)
        if (host, path) in rules and signed % 5:
            for at in range(1, len(text)):
                for start in range(max(0, at - longest), at + 1):
                    seen[rules[host, path]][text[start:at]][text[at]] += 1

    def log_p(verdict: str, text: str, at: int) -> float:
        p = 1 / 256
        for start in range(at, max(0, at - longest) - 1, -1):
            if sum(seen[x][text[start:at]].total() for x in seen) < 4:
                break
            after = seen[verdict][text[start:at]]
            if after:
                p = (after[text[at]] + len(after) * p) / (after.total() + len(after))
        return math.log(p)

    def score(text: str) -> float:
        places = range(1, len(text)) or [0]  # an empty URL has only its start mark
        return sum(log_p("allow", text, at) - log_p("block", text, at) for at in places) / len(places)

    return {url: score(text) for url, text in urls.items()}


def some_urls(n: int) -> list[str]:
    """Made-up addresses in few folders of few hosts, most of them with a page name of their own."""
    rng = random.Random(8)
    hosts = [f"{sentence(rng, 1)}.{end}" for end in ("com", "net", "org", "example.org") for _ in range(10)]
    return [f"http://{rng.choice(hosts)}/{rng.choice(('de', 'fr', 'es', 'é^'))}/{sentence(rng, rng.randint(0, 2))}" for _ in range(n)]


@pytest.mark.parametrize("common", [5, 200, 2000, 10**9])
def test_url_scores_equal_brute_force(spark, monkeypatch, common):
    """However many contexts are counted in the table of common ones."""
    monkeypatch.setattr(url_filter, "COMMON", common)
    monkeypatch.setattr(url_filter, "TASK", 5000)
    df = spark.createDataFrame(list(enumerate([*some_urls(800), None, "http://", "http://x"])), "page_id long, url string")
    found = url_filter.filter_urls(df).collect()
    expected = url_scores(found)
    assert len(found) == 803 and len({round(x, 6) for x in expected.values()}) > 500
    assert [r.score for r in found] == pytest.approx([expected[r.host, r.path] for r in found], abs=1e-9)


def test_url_models_shuffle_each_character_once(spark):
    """Contexts of all lengths must not be written to disk for each character."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def files() -> dict[str, int]:
        paths = disk.getAllFiles().mkString("\n").split("\n")
        return {x: os.path.getsize(x) for x in paths if os.path.isfile(x)}

    urls = some_urls(6000)
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    before = files()
    assert url_filter.filter_urls(df).count() == len(urls)
    written = sum(size for path, size in files().items() if path not in before)
    assert written < 80 * sum(map(len, urls))


def test_empty_tables(docs, spark, scratch):
    none = docs.limit(0)
    assert passage_dedup.remove_repeated_passages(none).count() == 0
    assert token_files.read_tokens(token_files.write_tokens(none, file("byte_bpe_50k.json"), scratch)).count() == 0
    assert sentencepiece_codec.encode_texts(none, file("piece_bpe_32k.model")).count() == 0
    for operator in (simhash_dedup.simhash_groups, license_scan.scan_licenses, quality_rules.judge_quality, line_dedup.dedup_lines, mixing.mix_sources):
        assert operator(none).count() == 0
    assert url_filter.filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0
    assert embedding_dedup.link_embeddings(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0

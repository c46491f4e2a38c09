"""Corpus operators against brute force on small made-up texts, odd rows included."""

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mapdelta.llm.components import components
from mapdelta.llm.decontamination import benchmark_hits, drop_contaminated
from mapdelta.llm.exact_dedup import exact_duplicates
from mapdelta.llm.language_id import identify_languages
from mapdelta.llm.line_dedup import LineRuns, drop_repeated_lines
from mapdelta.llm.ngram_join import block_keys, keep_first, similar_groups, size_classes, spanning_links
from mapdelta.llm.packing import pack, place
from mapdelta.llm.secrets import _random, find_secrets, randomness, span_text
from mapdelta.llm.sharding import draw_large, matrix_row, shuffle_into_shards
from mapdelta.llm.spans import hash_spans
from mapdelta.llm.token_ids import WordIds
from mapdelta.llm.toxicity import DISCOUNT, SYMBOLS, drop_toxic, log_ratios, score_toxicity
from mapdelta.llm.url_filter import RULES, decided_urls, judge_urls

SPACE = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_texts(seed=1, n=120):
    """Random texts with near copies, shared lines, and odd rows at the end."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma.", "délta", "eps", "ZETA", "eta,", "theta", "iota", "kappa"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(n // 2)]
    for _ in range(n // 2):
        copy = rng.choice(texts[: n // 2]).split(" ")
        copy[rng.randrange(len(copy))] = rng.choice(words)
        texts.append(" ".join(copy) + rng.choice(["", "\nA line that many documents share", "\n  a line THAT many documents share\r"]))
    rows = list(enumerate(texts))
    return [*rows, rows[3], (900, None), (901, ""), (902, " \n\t"), (903, "word " * 30_000), (904, "x" * 3_000_000)]


@pytest.fixture(scope="module")
def rows():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_similar_groups_equal_all_pairs(docs, rows, size, percent):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text or ""))
        return {tuple(words)} if 0 < len(words) < size else set(zip(*(words[i:] for i in range(size)), strict=False))

    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    found = similar_groups(docs, size, percent).collect()
    assert len(found) == len(rows)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}
    assert {r.doc_id for r in keep_first(docs, size, percent).collect()} == set(group.values())


@pytest.mark.parametrize("percent", [75, 80, 90, 99])
def test_similar_rows_share_a_block(percent):
    rng = np.random.default_rng(percent)
    firsts = size_classes(percent, 40_000)
    for n in (1, 2, 5, 9, 30, 400, 20_000):
        own = np.unique(rng.integers(0, 2**63, n).astype(np.uint64))
        differ = len(own) * (100 - percent) // 100
        other = np.unique(own[differ:])
        assert set(block_keys(own, percent, firsts)) & set(block_keys(other, percent, firsts))


def test_spanning_links_connect_chains():
    rows = [np.arange(i, i + 20, dtype=np.uint64) for i in range(6)] + [np.arange(100, 120, dtype=np.uint64)]
    a, b = spanning_links(rows, 90)
    assert {frozenset(x) for x in zip(a, b, strict=True)} == {frozenset((i, i + 1)) for i in range(5)}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    found = {(r.node, r.root) for r in components(links).collect()}
    assert found == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_repeated_lines_stay_in_the_last_document(docs, rows):
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(lower(line.strip(SPACE)), set()).add(i)
    found = drop_repeated_lines(docs).collect()
    assert len(found) == len(rows)
    texts = dict(rows)
    for r in found:
        lines = (texts[r.doc_id] or "").split("\n")
        keys = [lower(line.strip(SPACE)) for line in lines]
        kept = [x for x, k in zip(lines, keys, strict=True) if len(k) < 20 or len(holders[k]) < 3 or r.doc_id == max(holders[k])]
        assert (r.n_lines, r.n_dropped, r.text or "") == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_batches_add_only_lines_that_no_run_settles(spark):
    batches = [  # rank and keys of each document, last documents first
        [(99, "abc"), (98, "ab"), (97, "ad"), (97, "a")], [(80, "abe"), (79, "b")], [(60, "abde"), (59, "c")],
        [(40, "abcf")], [(20, "def"), (10, "a")],
    ]
    runs, added, holders = LineRuns(enough=3), [], {}
    for batch in batches:
        pairs = [(key.encode(), rank) for rank, keys in batch for key in keys]
        runs.add(spark.createDataFrame(pairs, "key binary, rank long"))
        newest = runs.levels[0][-1:] or runs.levels[1][-1:]  # the third batch is compacted at once
        added.append({bytes(r.key).decode() for r in newest[0].collect()})
        for key, rank in pairs:
            holders.setdefault(key.decode(), set()).add(rank)
    assert added[0] == set("abcd") and added[1] == set("be")  # a has three documents
    assert added[3] == set("cf") and added[4] == set("def")  # after compaction, b has too
    assert {(bytes(r.key).decode(), r.last_rank) for r in runs.repeated().collect()} == {
        (key, max(ranks)) for key, ranks in holders.items() if len(ranks) >= 3}


def test_benchmark_passages(spark, docs, rows):
    items = [(1, rows[0][1] + " tail"), (2, "x " + " ".join(rows[5][1].split()[:12])), (3, "theta iota kappa"), (4, None), (5, "...")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")

    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower(text or ""))

    windows = {}
    for item, text in items:
        own = words(text)
        size = min(10, len(own))
        for at in range(len(own) - size + 1 if size else 0):
            windows.setdefault(tuple(own[at : at + size]), set()).add(str(item))
    texts = dict(rows)
    hits = set()
    for r in benchmark_hits(docs, benchmark).collect():
        own, hit, found = words(texts[r.doc_id]), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(own) - size + 1):
                if own[at] and (w := tuple(own[at : at + size])) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[w]
        assert (r.n_words, r.n_hit, r.item_ids) == (len(own), len(hit), sorted(found))
        hits |= {r.doc_id} if hit else set()
    assert hits and {r.doc_id for r in drop_contaminated(docs, benchmark).collect()} == set(texts) - hits


def test_passages_of_items_without_an_id(spark):
    docs = spark.createDataFrame([(1, "so one two three four"), (2, "five")], SCHEMA)
    items = spark.createDataFrame([(None, "one two three")], "item_id long, text string")
    assert {(r.doc_id, r.n_hit, *r.item_ids) for r in benchmark_hits(docs, items).collect()} == {(1, 3), (2, 0)}


def test_exact_duplicates(spark):
    rows = [(1, "a b"), (2, "a  b"), (3, "ab\n "), (4, "é"), (5, None), (6, ""), (7, "\t"), (8, "A b"), (8, "A b"), (None, "é")]
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    groups = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found}
    assert len(found) == len(rows)
    assert groups == {
        1: (2, 3, False), 2: (2, 3, True), 3: (2, 3, False), 4: (4, 2, True), None: (4, 2, False),
        5: (7, 3, False), 6: (7, 3, False), 7: (7, 3, True), 8: (8, 2, True),
    }
    assert {r.text_sha256 for r in found if r.doc_id == 1} == {hashlib.sha256(b"ab").hexdigest()}


def test_secret_spans(spark):
    # made-up credentials
    key = "q7Zp3LxV9sTn2RbK8wYd5HgM4cJf6XaE"
    rows = [
        (1, 'é Password: "abc123" token=ab secret = é api_key=' + "0123456789abcdef" * 2),
        (2, f"AKIA{'Q7' * 10} and {key} and an" + "otherordinaryword" * 2), (3, None), (4, ""), (5, "password: token: abcdefgh"),
    ]
    found = {r.doc_id: r.spans for r in find_secrets(spark.createDataFrame(rows, SCHEMA)).select("doc_id", span_text(F.col("spans")).alias("spans")).collect()}
    known = {i: [s for s in spans.split(",") if s and not s.startswith("random")] for i, spans in found.items()}
    assert known == {1: ["assign:2:19", "assign:41:81", "hex:49:81"], 2: ["access:0:24"], 3: [], 4: [], 5: []}
    assert f"random:29:{29 + len(key)}" in found[2] and "random:66" not in found[2]


def test_repeated_strings_do_not_hide_secrets(spark):
    rng = random.Random(7)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = [("".join(rng.choices(letters, k=28)),) for _ in range(20)]  # made-up credentials
    copies = spark.range(50_000).select(F.lit("summer-garden-party-photos").alias("match"))
    found = _random(spark.createDataFrame(keys, "match string").union(copies), 0.01).where("match NOT LIKE 'summer%'")
    assert found.count() > 15


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_word_ids_equal_whole_texts(tokenizer):
    known = WordIds(tokenizer)
    texts = [t or "" for _, t in made_up_texts(2)[:100]] + ["It's 12'3, «x…» I'LL á <|endoftext|> X<|ENDOFTEXT|>", "", " "]
    ids, bounds = known.encode(pa.array(texts))
    for text, a, b in zip(texts, bounds[:-1], bounds[1:], strict=True):
        assert ids[a:b].tolist() == known.tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_round_trip(docs, rows, tokenizer):
    rows, known = [r for r in rows if r[0] != 904], WordIds(tokenizer)
    found = pack(docs.where("doc_id <> 904"), tokenizer, 1, 64).collect()
    sequences, texts = {}, {}
    for r in found:
        assert len(r.ids) == 4 * r.length <= 256
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, set()).add((r.start, bytes(r.ids)))
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == [sum(p[1] for p in pieces[:i]) for i in range(len(pieces))] and sum(pieces[-1]) <= 64
    assert sorted(sequences) == list(range(len(sequences)))
    for i, text in rows:
        ids = known.tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(p for _, p in sorted(texts[i])), "<u4").tolist() == ids


def test_places_cover_every_histogram():
    rng = random.Random(3)
    for _ in range(50):
        histogram = {rng.randint(1, 100): rng.randint(1, 300) for _ in range(rng.randint(1, 30))}
        slots = {}
        places = sorted(place(histogram, 100))
        for p, following in zip(places, [*places[1:], None], strict=True):
            upto = following.first_rank if following and following.length == p.length else histogram[p.length]
            for nth in range(upto - p.first_rank):
                at = p.offset + nth % p.copies * p.length
                slots.setdefault(p.first_sequence + nth // p.copies, []).append((at, at + p.length))
        assert sum(map(len, slots.values())) == sum(histogram.values())
        for spans in slots.values():
            spans.sort()
            assert spans[0][0] == 0 and spans[-1][1] <= 100 and all(a[1] == b[0] for a, b in zip(spans, spans[1:], strict=False))


def test_shards_have_exact_sizes(docs, rows):
    found = shuffle_into_shards(docs.withColumn("slot", F.lit("old")), 8, seed=5).collect()
    assert sorted((r.doc_id, r.text) for r in found if r.text) == sorted(r for r in rows if r[1])
    sizes = {}
    for r in found:
        sizes.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in sizes.values()) and len(sizes) == 8
    assert max(map(len, sizes.values())) - min(map(len, sizes.values())) <= 1


def test_matrix_rows_add_up():
    before, sizes = np.array([0, 5, 5, 17, 40]), np.array([10, 9, 21])
    rows = np.array([matrix_row(before, sizes, part, 7) for part in range(4)])
    assert rows.sum(1).tolist() == [5, 0, 12, 23] and rows.sum(0).tolist() == sizes.tolist() and (rows >= 0).all()


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(4)
    plain = ["the", "river", "runs", "under", "old", "bridge", "and", "children", "play", "there"]
    rude = ["blargface", "blargnose", "blarghead"]  # made-up insults
    rows = [(i, " ".join(rng.choices(plain, k=40) + rng.choices(rude, k=4) * (i % 2))) for i in range(120)] + [(900, None), (901, "")]
    docs = spark.createDataFrame([(*r, "old") for r in rows], SCHEMA + ", score string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert all((scores[i] >= 0.7) == bool(i % 2) for i in range(60, 120)) and scores[900] < 0.7 and scores[901] < 0.7
    assert drop_toxic(docs, labels).columns == docs.columns
    assert {r.score for r in score_toxicity(docs, labels.where("toxic = 0")).collect()} == {0.0}


def test_toxicity_learns_from_all_labelled_texts(spark):
    rng = random.Random(6)
    plain = ["the", "river", "runs", "under", "old", "bridge", "and", "children", "play", "there"]
    rude = ["rivder", "undge", "briren", "chilay", "plaver", "theuns"]  # made-up insults
    rows = [(i, " ".join(rng.choices(plain, k=40) + [rude[i // 2 % 6]] * 4 * (i % 2))) for i in range(240)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    # the curve is fitted to two texts of each class, which hold two insults at most
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows, SCHEMA), labels, most=2).collect()}
    assert [i for i in range(200, 240) if (scores[i] >= 0.7) != bool(i % 2)] == []


def test_log_ratios_equal_kneser_ney(spark):
    """Both models worked out gram by gram on made-up counts."""
    rng = random.Random(8)
    symbols = sorted(set(SYMBOLS[list(b"ab c,1")].tolist()))
    counts = {tuple(rng.choices(symbols, k=4)): [rng.randrange(4), rng.randrange(1, 4)] for _ in range(300)}

    def chance(gram, k):
        after = [n[k] for g, n in counts.items() if g[:3] == gram[:3]]
        shared = len([g for g in counts if g[1:] == gram[1:]]) / len([g for g in counts if g[1:3] == gram[1:3]])
        if not sum(after):
            return shared
        seen = counts[gram][k]
        return (max(seen - DISCOUNT, 0) + DISCOUNT * sum(n > 0 for n in after) * shared) / sum(after)

    numbers = {sum(s << 6 * (3 - i) for i, s in enumerate(gram)): gram for gram in counts}
    grams = spark.createDataFrame([(number, *counts[gram]) for number, gram in numbers.items()], "gram long, ordinary long, toxic long")
    found = {numbers[r.gram]: r.ratio for r in log_ratios(grams).collect()}
    assert found == {gram: pytest.approx(np.log(chance(gram, 1) / chance(gram, 0))) for gram in counts}


def test_symbols_drop_case_and_keep_letters_apart():
    assert len(set(SYMBOLS[list(b"abcdefghijklmnopqrstuvwxyz")].tolist())) == 26 and SYMBOLS.max() < 64
    for word in ("Straße", "ÉTÉ", "Привет", "ΛΌΓΟΣ"):
        assert [SYMBOLS[b] for b in word.encode()][-1] != SYMBOLS[0x20]
    assert SYMBOLS[list("ÀÉÜ".encode())].tolist() == SYMBOLS[list("àéü".encode())].tolist()


def test_joined_clean_texts_are_no_more_toxic(spark):
    rng = random.Random(9)
    plain = ["the", "river", "runs", "under", "old", "bridge", "and", "children", "play", "there"]
    rude = ["blargface", "blargnose", "blarghead"]  # made-up insults
    rows = [(i, " ".join(rng.choices(plain, k=40) + rng.choices(rude, k=4) * (i % 2))) for i in range(400)]
    joined = [(1000 + k, "\n".join(text for i, text in rows[200 + k :] if i % 2 == 0)) for k in range(5)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(spark.createDataFrame(rows + joined, SCHEMA), labels).collect()}
    assert max(scores[i] for i, _ in joined) < 0.7


def test_languages_on_held_out_texts(spark):
    rng = random.Random(5)
    words = {"en": "the of and with that from this", "de": "der und nicht über eine schön auch", "fr": "les être avec dans où très cette"}
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=60)), lang) for i in range(150) for lang in [list(words)[i % 3]]]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 + 3", None)], SCHEMA + ", lang string")
    found = {r.doc_id: r for r in identify_languages(docs, docs.where("doc_id < 90")).collect()}
    assert sum(found[i].lang_pred == lang for i, _, lang in rows[90:]) >= 57
    assert found[900].lang_pred == found[901].lang_pred == "und" and all(0 <= r.score <= 1 for r in found.values())


def test_url_rules_and_classifier(spark):
    urls = ["http://a.NET/x", "https://example.net/en/1?q", "http://m.example.com/de/", "http://x.org/fr/a#b", "http://foonet/x", "http://b.net", None, "nothing"]
    labelled = spark.createDataFrame(
        [(f"http://casino{i}.test/win", "block") for i in range(20)] + [(f"http://library{i}.test/books", "allow") for i in range(20)], "url string, verdict string"
    )
    pages = spark.createDataFrame([(u,) for u in [*urls, "http://casino99.test/win", "http://library77.test/books"]], "url string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, RULES, labelled).collect()]
    assert found[:4] == [
        ("a.net", "/x", "net/", "block"), ("example.net", "/en/1", "example.net/en/", "allow"),
        ("m.example.com", "/de/", "example.com/de/", "block"), ("x.org", "/fr/a", "org/fr/", "allow"),
    ]
    assert [f[:3] for f in found[4:8]] == [("foonet", "/x", None), ("b.net", "", None), ("", "", None), ("", "", None)]
    assert [f[3] for f in found[8:]] == ["block", "allow"]


def test_repeated_urls_leave_room_for_others(spark):
    urls = [f"http://a.net/{i}" for i in range(9)] * 50 + [f"http://b.org/fr/{i}" for i in range(9)]
    found = [tuple(r) for r in decided_urls(spark.createDataFrame([(u,) for u in urls], "url string"), RULES, most=9).collect()]
    assert sorted(found) == sorted({(u, "block" if ".net" in u else "allow") for u in urls})


def test_empty_tables(spark, tokenizer):
    docs = spark.createDataFrame([], SCHEMA + ", lang string")
    labels, items = spark.createDataFrame([], "doc_id long, toxic int"), spark.createDataFrame([], "item_id long, text string")
    for result in (
        similar_groups(docs), drop_repeated_lines(docs), benchmark_hits(docs, items), exact_duplicates(docs), find_secrets(docs),
        pack(docs, tokenizer, 1), shuffle_into_shards(docs), score_toxicity(docs, labels), identify_languages(docs, docs),
    ):
        assert result.count() == 0


def test_long_random_strings_are_tested_in_one_pass(spark):
    """Made-up keys; the longest has a million characters."""
    rng = random.Random(1)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
    keys = ["".join(rng.choices(letters, k=n)) for n in (40, 1000, 1_000_000)]
    tested = {len(r.match): r for r in randomness(spark.createDataFrame([(k,) for k in keys], "match string")).collect()}
    for key in keys:
        places = np.array([(letters + "-_").index(c) + 1.0 for c in key])
        off, n = places - places.mean(), len(key)
        above = off > 0
        pairs = 2.0 * above.sum() * (n - above.sum())
        spread = (pairs * (pairs - n) / (n * n * (n - 1.0))) ** 0.5
        assert tested[n].runs_z == pytest.approx(abs(((above[1:] != above[:-1]).sum() - pairs / n) / spread), abs=1e-6)
        assert tested[n].serial_z == pytest.approx(abs((off[1:] * off[:-1]).sum() / (off**2).sum() * n**0.5 + n**-0.5), abs=1e-6)
    text = "token=abcdef " + keys[2] + " end"
    spans = find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().spans
    assert ("assign", 0, 12) in {(s.kind, s.start, s.end) for s in spans}


def test_lines_made_to_share_a_sum_of_powers_stay_apart(spark):
    bits = [bin(i).count("1") % 2 for i in range(2048)]
    first, second = ("".join("ab"[b ^ flip] for b in bits) for flip in (0, 1))
    data = np.frombuffer((first + second).encode(), np.uint8)
    for seed in (1, 2):
        hashes = hash_spans(data, np.array([0, 2048]), np.array([2048, 4096]), seed)
        assert hashes[0] != hashes[1]
    docs = spark.createDataFrame([(1, first), (2, first), (3, second)], SCHEMA)
    assert {r.n_dropped for r in drop_repeated_lines(docs).collect()} == {0}


def test_shards_do_not_depend_on_how_rows_are_read(spark, docs):
    found = shuffle_into_shards(docs, 8, seed=5)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    results = []
    try:
        for size in ("64k", "1g"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            results.append(sorted((r.shard, r.slot, r.doc_id) for r in found.select("shard", "slot", "doc_id").collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert results[0] == results[1]


def test_large_draws_follow_the_same_law():
    random_ = np.random.default_rng(0)
    own = np.bincount([draw_large(30, 50, 20, random_) for _ in range(20_000)], minlength=21)
    other = np.bincount(random_.hypergeometric(30, 50, 20, 20_000), minlength=21)
    assert np.abs(own - other).max() < 5 * 20_000**0.5
    assert 0 <= draw_large(10**12, 10**13, 10**12, random_) <= 10**12

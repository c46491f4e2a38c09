"""Token alignment, hash trees and the web archive against brute force; all texts and pages are made up for the tests."""

import base64
import hashlib
import os
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from mapdelta.llm import jobs, manifest, token_alignment, web_archive

TEXTS = [
    "The quick brown fox", "the café costs 12,50 €", "<|endoftext|> and </s> are text", "", None, "   leading and  double  spaces \n\n",
    "▁ looks like a space", "x" * 70_000, "日本語のテキスト 🙂", "The quick brown fox", "don't\tstop\r\n", "\x00\x01", "a",
]


def tokenizers():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


# --- token alignment -----------------------------------------------------------------


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_common_ends_of_any_pieces(piece):
    rng = np.random.default_rng(piece)
    for n, m in ((0, 3), (1, 1), (40, 60), (200, 3)):
        a, b = (np.sort(rng.choice(250, k, replace=False)) for k in (n, m))
        assert token_alignment.common_ends(a, b, piece).tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def groups_of(text):
    """Plain walk over both tokenizers' own output."""
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = tokenizers()
    a, b = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(x): x for x in shown} | {chr(256 + n): x for n, x in enumerate(x for x in range(256) if x not in shown)}
    sides = [[(i, bytes(byte[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids], []]
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        sides[1].append((i, bytes([int(piece[3:5], 16)]) if re.fullmatch("<0x..>", piece) else piece.replace("▁", " ").encode()))
    if any(b"".join(t for _, t in side) != (" " + text).encode() for side in sides):
        return []
    ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in sides]
    out, at = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        to = [e.index(end) + 1 for e in ends]
        out.append(tuple([i for i, _ in side[x:y]] for side, x, y in zip(sides, at, to)))
        at = to
    return out


@pytest.mark.parametrize("pairs", [1 << 19, 5])
def test_alignment_equals_a_plain_walk(spark, monkeypatch, pairs):
    if pairs == 5:  # workers see the patched value only in a function of their own
        found = [links.to_pylist() for links in _small_parts(monkeypatch, pairs)]
        assert len(found) > 1
        whole = defaultdict(int)
        for part in found:
            for x in part[0]:
                assert (x["a"], x["b"]) not in whole
                whole[x["a"], x["b"]] = x["n"]
        assert whole == {(1, 7): 2, (1, 8): 2, (2, 7): 1, (2, 8): 1, (3, 9): 1}
        return
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("row", F.lit("own")).repartition(3)
    aligned = token_alignment.align_tokens(docs, *tokenizers())
    scores = {r.row: r for r in token_alignment.score_links(aligned, token_alignment.link_counts(aligned)).collect()}
    want, counts = {i: groups_of(t) if t else [] for i, t in enumerate(TEXTS)}, defaultdict(set)
    for i, groups in want.items():
        for a, b in groups:
            for x in a:
                for y in b:
                    counts[x, y].add(i)
    best = defaultdict(int)
    for (x, _), docs_with in counts.items():
        best[x] = max(best[x], len(docs_with))
    rows = aligned.where("groups IS NOT NULL").collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        groups = want[r.doc_id]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        links = [len(counts[x, y]) for a, b in groups for x in a for y in b]
        top = sum(len(counts[x, y]) == best[x] for a, b in groups for x in a for y in b)
        got = scores.get(r.row)
        assert ((got.n_links, got.n_best, got.count_sum) if got else (0, 0, 0)) == (len(links), top, sum(links))
    assert want[6] == [] and want[0] and want[7]


def _small_parts(monkeypatch, pairs):
    import pyarrow as pa

    monkeypatch.setattr(token_alignment, "PAIRS", pairs)
    kind = pa.list_(pa.struct([("a", pa.list_(pa.int32())), ("b", pa.list_(pa.int32()))]))
    groups = pa.array([[{"a": [1, 1, 2], "b": [7, 8]}, {"a": [3], "b": [9]}]], kind)
    return list(token_alignment.text_links(groups))


# --- hash tree ---------------------------------------------------------------------


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def top_of(hashes):
    while len(hashes) > 1:
        hashes = [sha(*hashes[i : i + 3]) for i in range(0, len(hashes), 3)]
    return hashes[0]


def test_proofs_lead_to_the_root(spark):
    sizes = {None: 2, "": 1, "a": 700, "b": 243, "c": 244, "é": 4}
    rows = [(g, (i * 7) % n if n != 4 else None, f"{g}-{i}") for g, n in sizes.items() for i in range(n)]
    leaves = spark.createDataFrame(rows, "grp string, key long, name string").withColumn("leaf", manifest.row_hash("name"))
    found = manifest.with_proofs(leaves.withColumn("proof", F.lit("own")).repartition(5))
    assert found.columns == ["grp", "key", "name", "leaf", "subroot", "root", "proof"]
    found = found.withColumn("folded", manifest.folded(F.col("leaf"), F.col("proof"))).collect()
    by = defaultdict(list)
    for r in found:
        assert r.leaf == sha(f"{len(r.name.encode())}:{r.name}")
        by[r.grp].append((-1 if r.key is None else r.key, r.leaf, r.subroot))
    assert {g: len(own) for g, own in by.items()} == sizes
    tops = {g: top_of([leaf for _, leaf, _ in sorted(own)]) for g, own in by.items()}
    assert all(subroot == tops[g] for g, own in by.items() for _, _, subroot in own)
    root = top_of([tops[g] for g in sorted(by, key=lambda g: (g is not None, (g or "").encode()))])
    assert {(r.root, r.folded) for r in found} == {(root, root)}
    changed = spark.createDataFrame([r.asDict() | {"leaf": sha("other")} for r in found[:5]], "leaf string, proof " + manifest.PROOF)
    assert all(r.folded != root for r in changed.select(manifest.folded(F.col("leaf"), F.col("proof")).alias("folded")).collect())


def test_nulls_and_lengths_tell_rows_apart(spark):
    rows = spark.createDataFrame([(None, "-"), ("-", None), ("1:a", ""), ("", "1:a"), (None, None)], "a string, b string")
    assert rows.select(manifest.row_hash("a", "b").alias("h")).distinct().count() == 5


# --- web archive ---------------------------------------------------------------------

PAGES = [
    (1, "http://a/1", "<p>é</p>\r\n\r\nWARC/1.1"), (2, "http://a/2", "<p>é</p>\r\n\r\nWARC/1.1"), (3, None, None), (4, "http://a/\r\n4", ""),
    (5, "u", "x" * 2_000_000), (6, "u", "y"), (6, "u", "y"), (None, "u", "y"), (None, "u", "only here"),
]


def test_archive_gives_back_every_record(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "own") for p in PAGES], "page_id long, url string, html string, header string").repartition(3)
    web_archive.write_archive(pages, str(tmp_path / "archive"))
    assert spark.read.parquet(str(tmp_path / "archive/payloads")).count() == 5
    records = web_archive.read_archive(spark, str(tmp_path / "archive"))
    rows = records.select(
        "header", F.decode("payload", "utf-8").alias("html"), web_archive.page_of("WARC-Record-ID").alias("page"),
        web_archive.header_value("WARC-Type").alias("type"), web_archive.page_of("WARC-Refers-To").alias("refers"),
        web_archive.header_value("WARC-Payload-Digest").alias("digest"),
    ).collect()
    assert sorted(((r.page or 0, r.html) for r in rows)) == sorted((p or 0, html or "") for p, _, html in PAGES)
    assert {r.digest for r in rows if r.html == "y"} == {"sha1:" + base64.b32encode(hashlib.sha1(b"y").digest()).decode()}
    assert sorted((r.page or 0, r.type, r.refers) for r in rows if r.html != "y") == [
        (0, "response", None), (1, "revisit", 2), (2, "response", None), (3, "revisit", 4), (4, "response", None), (5, "response", None)]
    assert sorted((r.page or 0, r.type) for r in rows if r.html == "y") == [(0, "revisit"), (6, "response"), (6, "revisit")]
    web_archive.write_warc_files(records, str(tmp_path / "files"))
    data = b"".join(p.read_bytes() for p in sorted((tmp_path / "files").glob("part-*")))
    read = []
    while data:  # as a WARC reader does: header lines, then as many bytes as they say
        header, data = data.split(b"\r\n\r\n", 1)
        assert header.startswith(b"WARC/1.1\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", header)[1])
        read.append((b"Type: response" in header, data[:size]))
        assert data[size : size + 4] == b"\r\n\r\n"
        data = data[size + 4 :]
    assert sorted(read) == sorted((r.type == "response", r.html.encode() if r.type == "response" else b"") for r in rows)


def test_damaged_payload_is_found(spark, tmp_path):
    web_archive.write_archive(spark.createDataFrame(PAGES[:1], "page_id long, url string, html string"), str(tmp_path / "a"))
    damaged = spark.read.parquet(str(tmp_path / "a/payloads")).withColumn("payload", F.lit(b"other"))
    damaged.write.parquet(str(tmp_path / "b/payloads"))
    spark.read.parquet(str(tmp_path / "a/headers")).write.parquet(str(tmp_path / "b/headers"))
    with pytest.raises(Exception, match="damaged payload"):
        web_archive.read_archive(spark, str(tmp_path / "b")).collect()


# --- jobs on whole tables -----------------------------------------------------------


@pytest.mark.parametrize("job", ["aligned_tokens", "proven_documents", "archived_pages"])
def test_jobs_take_empty_tables_and_odd_rows(spark, data_dir, tmp_path, job):
    name, key = ("pages", "page_id") if job == "archived_pages" else ("documents", "doc_id")
    odd = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
    found = getattr(jobs, job)(spark, f"{data_dir}/odd")
    assert sorted(map(repr, (r[0] for r in found.select(key).collect()))) == sorted(map(repr, (r[0] for r in odd.select(key).collect())))
    odd.limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    empty = getattr(jobs, job)(spark, str(tmp_path))
    assert empty.columns == found.columns and empty.collect() == []

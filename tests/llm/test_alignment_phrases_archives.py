"""Token alignment, phrase collocations and web archives against brute-force versions."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedmart.llm import collocations as phrases
from feedmart.llm.alignment import align_tokens, group_links, overlap_links, token_groups
from feedmart.llm.bpe import byte_letters
from feedmart.llm.warc import archive_pages, archived_pages


def _token_ends(texts_bytes):
    ends, at = [], 0
    for piece in texts_bytes:
        at += len(piece)
        ends.append(at)
    return ends


def _aligned_plainly(texts):
    """What align_tokens returns, by comparing all byte ranges."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    bpe.encode_special_tokens = True
    model, letters = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model"), byte_letters()
    found, counts = [], Counter()
    for text in texts:
        a = bpe.encode(" " + (text or ""), add_special_tokens=False).ids if text else []
        b = model.encode(text or "")
        raw_a = [bytes(letters[c] for c in bpe.id_to_token(i)) for i in a]
        raw_b = [bytes([int(model.id_to_piece(i)[1:-1], 16)]) if model.is_byte(i) else model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            found.append(([], "", 0, 0, 0))
            continue
        ends_a, ends_b = _token_ends(raw_a), _token_ends(raw_b)
        links = [(x, y) for x, end_x, size_x in zip(a, ends_a, map(len, raw_a)) for y, end_y, size_y in zip(b, ends_b, map(len, raw_b))
                 if max(end_x - size_x, end_y - size_y) < min(end_x, end_y)]
        groups, at = [], 0
        for cut in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(i) for i, end in zip(ids, ends) if at < end <= cut) for ids, ends in ((a, ends_a), (b, ends_b))))
            at = cut
        found.append((links, ";".join(groups), len(a), len(b), len(groups)))
        counts.update(set(links))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    return [(n_a, n_b, n_groups, len(links), groups, sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))
            for links, groups, n_a, n_b, n_groups in found]


def test_incidence_products():
    import numpy as np
    a, b = np.array([2, 3, 1]), np.array([1, 4, 1])
    assert [x.tolist() for x in overlap_links(a, b)] == [[0, 0, 1, 2], [0, 1, 1, 2], [1, 1, 3, 1]]
    assert [x.tolist() for x in token_groups(a, b)] == [[0, 0, 1], [0, 0, 1]]
    assert [x.tolist() for x in group_links(*token_groups(a, b))[:2]] == [[0, 0, 1, 1, 2], [0, 1, 0, 1, 2]]


def _phrases_plainly(rows, least, top):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(w)
            found[lang or "und"].update(tuple(w[i:i + k]) for i in range(len(w)) for k in range(1, 5) if i + k <= len(w))
    out = set()
    for lang, n in found.items():
        kept = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in kept.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    longer[p[i:i + k]] = max(longer[p[i:i + k]], a)
        rows = []
        for p, a in kept.items():
            if 100 * longer[p] < 80 * a:
                score, cut = min((2_000_000 * a // (n[p[:k]] + n[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), n[p[:cut]], n[p[cut:]]))
        out |= {(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)}
    return out


@pytest.mark.parametrize("small", [False, True])
def test_phrases_match_brute_force(spark, monkeypatch, small):
    if small:  # many slices and ranges, and joins instead of one automaton
        monkeypatch.setattr(phrases, "RANGE_BYTES", 3000)
        monkeypatch.setattr(phrases, "SLICE_BYTES", 2000)
    rng = random.Random(5)
    names = ["New", "york", "the", "of", "a", "größe", "x-1", "é"]
    rows = [(rng.choice(["en", "de", None]), " ".join(rng.choice(names) + rng.choice(["", "", "", ",", ".\n", "\t"]) for _ in range(60)))
            for _ in range(150)] + [("en", None), ("en", ""), ("fr", " . "), ("en", "new york city " * 50)]
    table = spark.createDataFrame(rows, "lang string, text string")
    got = phrases.collocations(table, "lang", "text", least=5, top=40, shared_phrases=0 if small else 10_000)
    assert {tuple(r) for r in got.collect()} == _phrases_plainly(rows, 5, 40)
    assert phrases.collocations(table.limit(0), "lang", "text").count() == 0


def test_archives_give_pages_back(spark, scratch):
    html = ["<p>ä</p>", None, "", "<p>ä</p>", "WARC/1.1\r\n\r\nWARC/1.1", "long " * 50_000, "<p>ä</p>", "own"]
    ids = [5, 1, 2, 3, 4, 6, 3, None]
    pages = spark.createDataFrame([(i, f"http://a/{i}\r\nX: y", h, 1) for i, h in zip(ids, html)], "page_id long, url string, html string, payload int")
    archive_pages(pages, "page_id", "url", "html", scratch)
    digest = lambda h: base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()
    first = {5: 3, 2: 1}
    want = [(i, len((h or "").encode()), digest(h), "revisit" if i in first else "response", first.get(i)) for i, h in zip(ids, html)]
    assert Counter(map(tuple, archived_pages(spark, scratch).collect())) == Counter(want)

    headers = spark.read.format("warc").schema("record_id string, record_type string, payload_bytes long").load(scratch)
    revisits = headers.where("record_type = 'revisit'")
    assert {tuple(r) for r in revisits.collect()} == {("<urn:page:5>", "revisit", 9), ("<urn:page:2>", "revisit", 0)}
    assert "Filter (" not in revisits._jdf.queryExecution().executedPlan().toString()  # the reader applies it


def test_archives_of_other_writers_are_read(spark, scratch):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x:%d>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    with open(f"{scratch}/plain.warc", "wb") as file:
        file.write(record % 1 + record % 2)
    with open(f"{scratch}/packed.warc.gz", "wb") as file:
        file.write(gzip.compress(record % 3) + gzip.compress(record % 4))
    from feedmart.llm.warc import register_warc
    register_warc(spark)
    found = spark.read.format("warc").load(scratch).select("record_id", "payload").collect()
    assert sorted((r["record_id"], bytes(r["payload"])) for r in found) == [(f"<urn:x:{i}>", b"hello") for i in (1, 2, 3, 4)]


def test_no_pages_give_an_empty_archive(spark, scratch):
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), "page_id", "url", "html", f"{scratch}/none")
    assert archived_pages(spark, f"{scratch}/none").count() == 0

"""Text operators against brute-force versions on stored and on odd documents."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadlens.llm import (
    decontamination, license_scan, line_dedup, ngram_join, packing, substring_dedup, token_counts,
)


@pytest.fixture(params=["stored_docs", "odd_docs", "no_docs"])
def docs(request):
    return request.getfixturevalue(request.param)


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_common_lines_are_dropped(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    key = lambda line: ascii_lower(line.strip(" \t\n\x0b\x0c\r"))
    lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    seen = Counter(k for _, own in lines for k in {key(x) for x in own} if k)
    want = Counter()
    for doc_id, own in lines:
        kept = [x for x in own if seen[key(x)] < 10]
        want[doc_id, len(own), len(own) - len(kept), "\n".join(kept)] += 1
    got = line_dedup.drop_common_lines(docs).fillna("", ["text"]).collect()
    assert Counter((r.doc_id, r.n_lines, r.n_dropped, r.text) for r in got) == want


def test_line_dedup_keeps_other_columns(clashing_docs):
    plain = line_dedup.drop_common_lines(clashing_docs, counts=False)
    assert plain.schema == clashing_docs.schema
    assert plain.where("line_key = 'k' and n_lines = 5 and class is null").count() == clashing_docs.count()
    counted = line_dedup.drop_common_lines(clashing_docs)
    assert counted.columns == ["doc_id", "text", "line_key", "class", "n_lines", "n_dropped"]


def brute_groups(rows):
    def ngrams(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [ngrams(text) for _, text in rows]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            if one and 100 * len(one & sets[j]) >= 75 * len(one | sets[j]):
                parent[find(i)] = find(j)
    least = defaultdict(lambda: float("inf"))
    for i, (doc_id, _) in enumerate(rows):
        least[find(i)] = min(least[find(i)], doc_id)
    return Counter((doc_id, len(sets[i]), least[find(i)]) for i, (doc_id, _) in enumerate(rows))


def test_near_duplicate_groups(docs):
    want = brute_groups([(r.doc_id, r.text) for r in docs.collect()])
    assert Counter(map(tuple, ngram_join.near_duplicate_groups(docs).collect())) == want


def test_sets_whose_keys_collide_go_by_their_other_half(docs, monkeypatch):
    """Treats every third key as one that several sets have."""
    monkeypatch.setattr(ngram_join, "_shared_keys", lambda classes: [r["class"] for r in classes.collect()][::3])
    want = brute_groups([(r.doc_id, r.text) for r in docs.collect()])
    assert Counter(map(tuple, ngram_join.near_duplicate_groups(docs).collect())) == want


def test_near_duplicates_in_a_large_group(spark):
    """A hub with many edited copies, chains at the threshold and unrelated texts (made up)."""
    rng = np.random.RandomState(5)
    base = [f"w{i}" for i in range(120)]
    texts = []
    for i in range(150):
        words = list(base)
        for place in rng.choice(120, rng.randint(0, 7), replace=False):
            words[place] = f"e{rng.randint(1000)}"
        texts.append(" ".join(words[rng.randint(0, 12) :]))
    for i in range(60):  # each shares most of its words with the next one only
        texts.append(" ".join(f"c{j}" for j in range(8 * i, 8 * i + 70)))
    rows = [(int(i), text) for i, text in zip(rng.permutation(len(texts)), texts)]
    found = ngram_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == brute_groups(rows)


def brute_passages(text, items, window=13):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t or ""))
    words, hit, found = split(text), set(), set()
    places = defaultdict(list)
    for size in {min(window, len(split(t))) for _, t in items if split(t)}:
        for i in range(len(words) - size + 1):
            places[tuple(words[i : i + size])].append(i)
    for item, own in items:
        own = split(own)
        for i in range(max(1, len(own) - window + 1)) if own else ():
            passage = tuple(own[i : i + window])
            for start in places.get(passage, ()):
                found.add(item)
                hit.update(range(start, start + len(passage)))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_chars", [1_000_000, 1_000])
def test_benchmark_passages(spark, docs, small_root, block_chars):
    benchmark = spark.read.parquet(f"{small_root}/benchmark.parquet").select(
        F.col("item_id").cast("string").alias("item_id"), "text"
    ).unionAll(spark.createDataFrame(
        [("short", "Of the"), ("none", "..."), ("null", None), ("long", "word1 word2 word3 word4 word5 word6 word7 word8 word9 word10 word11 word12 word13 word14 word15")],
        "item_id string, text string",
    ))
    items = [(r.item_id, r.text) for r in benchmark.collect()]
    want = Counter()
    for r in docs.collect():
        n, hit, found = brute_passages(r.text, items)
        want[r.doc_id, n, hit, tuple(found)] += 1
    got = decontamination.find_passages(docs, benchmark, block_chars=block_chars).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    assert all(r.n_hit == sum(length for _, length in r.spans) for r in got)
    assert all(set(r["items"]) <= set(r.near_items) or len(r["items"]) for r in got)


def test_near_passages_do_not_depend_on_other_documents(spark):
    """Any three words of a passage may be others, alone or beside documents with its words (made up)."""
    words = [f"q{i}" for i in range(13)]
    benchmark = spark.createDataFrame([("item", " ".join(words))], "item_id string, text string")
    replaced = lambda *places: " ".join("other" if i in places else w for i, w in enumerate(words))
    rows = [(i, f"before {replaced(i)} after") for i in range(13)]
    rows += [(20 + i, replaced(i, (i + 4) % 13, (i + 7) % 13)) for i in range(13)]
    rows += [(40, replaced(0, 3, 6, 9)), (41, " ".join(reversed(words)))]
    more = [(100 + i, f"{word} " * (i + 1)) for i, word in enumerate(words)]
    for own in (rows, rows + more, *([row] for row in rows[:3])):
        docs = spark.createDataFrame(own, "doc_id long, text string").coalesce(1)
        found = {r.doc_id: r.near_items for r in decontamination.find_passages(docs, benchmark).collect()}
        assert found == {doc_id: ["item"] if doc_id < 40 else [] for doc_id, _ in own}


def test_passages_with_words_put_in_or_left_out(spark):
    """Up to three words may come in or go at one point of a passage of 13 (made up)."""
    words = [f"q{i}" for i in range(13)]
    benchmark = spark.createDataFrame([("item", " ".join(words))], "item_id string, text string")
    changed, want = [], {}
    for number in range(1, 6):
        for point in range(4, 10):
            longer = words[:point] + ["other"] * number + words[point:]
            shorter = words[:point] + words[point + number :]
            for own in (longer, shorter):
                want[len(changed)] = ["item"] if number < 4 else []
                changed.append((len(changed), " ".join(["q3", *own, "q2 end"])))
    want[1000] = []
    changed.append((1000, " ".join(words[:6])))
    docs = spark.createDataFrame(changed, "doc_id long, text string")
    rows = decontamination.find_passages(docs, benchmark).collect()
    assert {r.doc_id: r.near_items for r in rows} == want and not any(r.n_hit for r in rows)


LICENSED = [
    (1, "Apache license and GNU General\nPublic License; cc-by, CC BY. mit license mit license"),
    (2, "gnu general license"), (3, None), (4, "cc  by"), (5, "x " * 62 + "the apache license " * 40),
    (6, "Permission is hereby granted, free of charge, to any person obtaining a copy of this fine software and associated documentation files"),
    (7, "license apache"), (7, "license apache"),
]


def test_license_places(spark, docs):
    docs = docs.unionAll(spark.createDataFrame(LICENSED, "doc_id long, text string"))
    phrases = {t.text: t.label for t in license_scan.PHRASES}
    want = Counter()
    for r in docs.collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(r.text or ""))
        found = [
            (i, label) for phrase, label in phrases.items() for k in [phrase.split()]
            for i in range(len(words) - len(k) + 1) if words[i : i + len(k)] == k
        ]
        starts = [i for i, _ in found]
        want[r.doc_id, len(words), len(found), min(starts, default=None), max(starts, default=None),
             ",".join(sorted({label for _, label in found}))] += 1
    got = license_scan.scan_licenses(docs).collect()
    assert Counter(tuple(r)[:6] for r in got) == want
    assert all(set(filter(None, r.phrase_labels.split(","))) <= set(r.labels.split(",")) for r in got)
    assert [r.labels for r in got if r.doc_id == 6 and r.labels] == ["mit"]


def test_token_ids_equal_the_tokenizer_and_fill_sequences(docs):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces = packing.token_pieces(docs, folder, capacity=512)
    placed = packing.pack_pieces(pieces, capacity=512).collect()
    by_doc = defaultdict(list)
    for r in placed:
        by_doc[r.doc_id].append((r.piece, r.start, r.length, np.frombuffer(r.ids, "<u4").tolist()))
    for r in docs.dropDuplicates().collect():
        ids = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        own = sorted(set((p, s, n, tuple(x)) for p, s, n, x in by_doc[r.doc_id]))
        assert [x for *_, part in own for x in part] == ids
        assert [p for p, *_ in own] == list(range(-(-len(ids) // 512)))
        assert all(n == 512 for _, _, n, _ in own[1:])
    filled = defaultdict(list)
    for r in placed:
        filled[r.sequence_id].append((r.offset, r.length))
    for own in filled.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 512
    total = sum(r.length for r in placed)
    assert len(filled) <= 1.05 * total / 512 + 1


def test_added_tokens_have_one_id(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # made-up texts with the vocabulary's end mark in odd places
    texts = ["one text <|endoftext|> and  another", "<|endoftext|>", "a<|endoftext|><|endoftext|>\n b ", "<|endoftext| >"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in packing.token_pieces(docs, folder).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids + [0]


def test_token_counts_match_a_lattice_decoder(docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    scores = token_counts.rank_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    bytes_ = [(f"<0x{i:02X}>", -1000.0) for i in range(256)]
    decoder = Tokenizer(models.Unigram([("<unk>", 0.0), *bytes_, *scores.items()], unk_id=0, byte_fallback=True))
    decoder.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="never", split=True)
    for r in docs.join(token_counts.count_tokens(docs, scores), "doc_id").collect():
        assert r.n_tokens == len(
            decoder.encode(" " + r.text if r.text else "", add_special_tokens=False).ids
        ), r.doc_id


def test_repeated_passages_stay_once(spark, docs):
    """A passage put into several documents stays in the first; texts without repeats stay whole."""
    passage = " ".join(f"planted{i}" for i in range(55))
    more = [(9001, f"before one {passage} after"), (9002, f"another start, {passage} other end"), (9003, f"{passage}")]
    together = docs.unionAll(spark.createDataFrame(more, "doc_id long, text string"))
    got = {r.doc_id: r for r in substring_dedup.drop_repeated_passages(together).collect()}
    assert got[9001].text == more[0][1]
    for doc_id, text in more[1:]:
        assert got[doc_id].n_removed > 0.65 * len(passage)
        assert len(got[doc_id].text.encode()) == len(text.encode()) - got[doc_id].n_removed
    seen = Counter(r.text for r in docs.collect())
    alone = [r for r in docs.collect() if seen[r.text] == 1 and "planted" not in (r.text or "")]
    for r in alone:
        cut = r.text.encode() if r.text else b""
        for start, length in reversed(got[r.doc_id].spans):
            stretch, cut = cut[start : start + length], cut[:start] + cut[start + length :]
            # each cut passage also stands elsewhere, chunk by chunk
            begin, end = substring_dedup.chunk_bounds(stretch + b" ", 50)
            assert length >= 150 and len(begin)
        assert (got[r.doc_id].text or "").encode() == cut


def test_every_repeat_of_over_fifty_words_is_cut(spark):
    """Passages at the least size, of short words or without blanks, in other surroundings (made up)."""
    rng = np.random.RandomState(11)
    word = lambda n: "".join(chr(97 + c) for c in rng.randint(0, 26, n))
    passages = [" ".join(word(rng.randint(1, 9)) for _ in range(51)) for _ in range(150)]
    passages += [" ".join(word(2) for _ in range(51)) for _ in range(50)]
    passages += ["".join(chr(0x4E00 + c) for c in rng.randint(0, 5000, 60)) for _ in range(50)]
    rows = [(i, f"{word(40)} {text} {word(60)}") for i, text in enumerate(passages)]
    again = [(1000 + i, f"{word(70)} 1 {text} 2 {word(50)}") for i, text in enumerate(passages)]
    docs = spark.createDataFrame(rows + again, "doc_id long, text string")
    got = {r.doc_id: r.text for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert [got[i] for i, _ in rows] == [text for _, text in rows]
    for (i, text), passage in zip(again, passages):
        assert got[i].replace(" ", "") == text.replace(passage, "").replace(" ", "")


def test_short_repeats_side_by_side_stay(spark):
    """Eight pieces of other documents, none long enough to count, do not make a passage (made up)."""
    rng = np.random.RandomState(12)
    word = lambda n: "".join(chr(97 + c) for c in rng.randint(0, 26, n))
    texts = [" ".join(word(rng.randint(5, 8)) for _ in range(200)) for _ in range(8)]
    pieces = [" ".join(text.split()[50:68]) for text in texts]
    rows = [*enumerate(texts), (100, " ".join(pieces)), (101, " ".join(pieces))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.text for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert all(got[i] == text for i, text in rows[:-1])
    # all of them together are a passage of document 100
    assert got[101] == ""


def test_cut_passages_stand_earlier(stored_docs):
    """Every byte that is cut also stands before it, in stretches of at least 100 bytes."""
    rows = {r.doc_id: (r.text or "").encode() for r in stored_docs.collect()}
    before, n = b"", 0
    for r in sorted(substring_dedup.drop_repeated_passages(stored_docs).collect(), key=lambda r: r.doc_id):
        text = rows[r.doc_id]
        for start, length in r.spans:
            reached = start
            for at in range(start, start + length - 99):
                if text[at : at + 100] in before + b"\0" + text[: at + 99]:
                    assert at <= reached
                    reached = at + 100
            assert reached == start + length
            n += 1
        before += b"\0" + text
    assert n


def test_same_bytes_give_same_boundaries():
    rng = np.random.RandomState(3)
    text = " ".join("".join(chr(97 + c) for c in rng.randint(0, 26, rng.randint(1, 9))) for _ in range(3000)).encode()
    one = set(substring_dedup.boundaries(text).tolist())
    other = {b - 7 for b in substring_dedup.boundaries(b"insert " + text).tolist()}
    assert {b for b in one ^ other if b > 40} == set()

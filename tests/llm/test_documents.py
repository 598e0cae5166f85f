"""Operators on documents, against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from creditlake.llm import decontamination, jaccard_join, line_dedup, packing, repeated_text, toxicity
from creditlake.session import checkpoint_root

ODD = [(900, None), (901, ""), (902, "  \n\t"), (903, "word"), (904, "word"), (None, "no id here"), (905, "é" * 3000)]


def words(seed: int, n: int) -> list[str]:
    return [f"w{seed}x{i * i % 997}" for i in range(n)]


def family(seed: int, size: int, n: int = 80) -> list[str]:
    """One made-up text and copies of it with a few words replaced."""
    rng, out = random.Random(seed), []
    for k in range(size):
        text = words(seed, n)
        for _ in range(k % 4):
            text[rng.randrange(n)] = f"changed{rng.randrange(99)}"
        out.append(" ".join(text))
    return out


def shingles(text: str | None) -> frozenset:
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_near_duplicates_match_brute_force(docs_of):
    texts = dict(enumerate([*family(1, 40), *family(2, 3), " ".join(words(3, 60)), *family(4, 6, 12)])) | {i: t for i, t in ODD if i}
    root = {i: i for i in texts}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in texts:
        for b in texts:
            x, y = shingles(texts[a]), shingles(texts[b])
            if a < b and x and y and 100 * len(x & y) >= 75 * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(docs_of(texts)).collect()}
    assert got == {i: (len(shingles(t)), find(i)) for i, t in texts.items()}


def test_near_duplicates_keep_rows_and_columns(docs_of):
    kept = jaccard_join.without_near_duplicates(docs_of([(1, "a b c d e f"), (2, "A b c  d e f"), (3, None), (None, "x")]))
    assert kept.columns == ["doc_id", "text", "score", "n"]
    assert {r.doc_id for r in kept.collect()} == {1, 3, None}
    assert jaccard_join.near_duplicates(docs_of([(1, "a")]).limit(0)).count() == 0


def test_repeated_lines_match_brute_force(docs_of):
    rng = random.Random(5)
    pool = [*family(6, 8, 30), *family(7, 8, 30), "short", "two words", "", " short ", *(" ".join(words(s, 20)) for s in range(20, 40))]
    texts = {i: "\n".join(rng.choices(pool, k=5)) for i in range(30)} | {i: t for i, t in ODD if i}
    expected, seen = {}, {}
    for doc_id, text in sorted(texts.items()):
        for line_no, line in enumerate((text or "").split("\n")):
            if not (line := line.strip(" ")):
                continue
            w = line.split(" ")
            tokens = frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4)))
            if line in seen or any(100 * len(tokens & t) >= 75 * len(tokens | t) for t in seen.values()):
                expected[doc_id, line_no] = line in seen
            seen.setdefault(line, tokens)
    got = {(r.doc_id, r.line_no): r.exact for r in line_dedup.repeated_lines(docs_of(texts)).collect()}
    assert got == expected


def test_lines_go_and_documents_left_empty_with_them(docs_of):
    rows = line_dedup.without_repeated_lines(docs_of([(1, "one\ntwo"), (2, "two\nthree"), (3, "one"), (4, None), (5, "")]))
    assert {r.doc_id: r.text for r in rows.collect()} == {1: "one\ntwo", 2: "three", 4: None, 5: ""}
    assert rows.columns == ["doc_id", "text", "score", "n"]


def compared(monkeypatch, module, name: str) -> list[int]:
    """How many pairs each call of module.name gets, filled in as they happen."""
    counts, compare = [], getattr(module, name)

    def counting(pairs, *args):
        counts.append(pairs.count())
        return compare(pairs, *args)

    monkeypatch.setattr(module, name, counting)
    return counts


def changed_copies(changes: list[int], n: int = 100) -> list[str]:
    """Copies of one made-up text, each with so many words replaced, ten words apart."""
    out = []
    for k, count in enumerate(changes):
        text = words(50, n)
        for i in range(count):
            text[(10 * i + k % 10) % n] = f"own{k}x{i}"
        out.append(" ".join(text))
    return out


def test_changed_copies_are_not_all_compared_with_each_other(docs_of, monkeypatch):
    counts = compared(monkeypatch, jaccard_join, "_verified")
    rows = jaccard_join.near_duplicates(docs_of(dict(enumerate(changed_copies([4] * 60 + [0] * 20 + [1] * 60))))).collect()
    assert {r.component_id for r in rows if r.doc_id >= 60} == {60}
    assert all(r.component_id == r.doc_id for r in rows if r.doc_id < 60)
    assert sum(counts) < 3 * len(rows)


def test_long_texts_with_a_common_passage_are_not_compared_whole(docs_of, monkeypatch):
    """Made-up texts of 3000 words; one id comes twice, the second time with a changed copy of another text."""
    counts = compared(monkeypatch, jaccard_join, "_verified")
    texts = [[f"own{k}x{i}" for i in range(3000)] + words(52, 60) for k in range(12)]
    copy = [w if i % 100 else "changed" for i, w in enumerate(texts[9])]
    rows = jaccard_join.near_duplicates(docs_of([*((k, " ".join(t)) for k, t in enumerate(texts)), (4, " ".join(copy)), (20, None), (None, "a b")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in rows if r.doc_id is not None) == [
        (0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (4, 4), (5, 5), (6, 6), (7, 7), (8, 8), (9, 4), (10, 10), (11, 11), (20, 20)]
    assert counts[1] <= 1


def test_lines_unlike_the_first_are_not_all_compared_with_each_other(docs_of, monkeypatch):
    counts = compared(monkeypatch, line_dedup, "_similar")
    lines = changed_copies([4, *[1] * 80])
    rows = line_dedup.repeated_lines(docs_of(dict(enumerate(lines)))).collect()
    assert {r.doc_id for r in rows} == set(range(2, 81))
    assert sum(counts) < 5 * len(lines)


@pytest.mark.parametrize("operator", [jaccard_join.near_duplicates, line_dedup.repeated_lines])
def test_only_the_result_stays_on_the_shared_folder(docs_of, operator):
    docs = docs_of(dict(enumerate([*family(1, 5), "one\none"])))
    folders = lambda: {path for path, _, files in os.walk(checkpoint_root(docs.sparkSession)) if "_SUCCESS" in files}
    before = folders()
    result = operator(docs)
    assert len(folders() - before) == 1
    assert result.count() > 0


def test_repeated_bytes_match_brute_force(docs_of):
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdé ", k=260))
    texts = {i: "".join(rng.choices("abcdefgh ", k=150)) + passage[i : i + 205 + i] + str(i) for i in range(12)}
    texts |= {20: "z" * 450, 21: passage[:199], 22: texts[3]} | {i: t for i, t in ODD if i}
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[s : s + 200] for b in data.values() for s in range(len(b) - 199))
    got = {r.doc_id: r for r in repeated_text.cut_repeats(docs_of(texts)).collect()}
    for i, b in data.items():
        gone = {k for s in range(len(b) - 199) if seen[b[s : s + 200]] > 1 for k in range(s, s + 200)}
        kept = bytes(c for k, c in enumerate(b) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(b), len(gone), spans)
        assert (got[i].kept, got[i].kept_sha256) == (kept, hashlib.sha256(kept).hexdigest())


def test_common_anchors_are_compared_window_by_window(docs_of, monkeypatch):
    texts = {i: "".join(random.Random(i).choices("abc ", k=90)) + "q w e r t z u i o p " * 11 for i in range(6)}
    want = {r.doc_id: r.n_removed for r in repeated_text.cut_repeats(docs_of(texts)).collect()}
    monkeypatch.setattr(repeated_text, "RUNS_TOGETHER", 1)
    assert {r.doc_id: r.n_removed for r in repeated_text.cut_repeats(docs_of(texts)).collect()} == want


def test_leaks_are_found_with_replaced_words(spark, docs_of):
    item, other = words(50, 40), words(51, 10)
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    benchmark = spark.createDataFrame([(1, " ".join(item), 0), (2, " ".join(other), 0), (3, None, 0), (4, "a b", 0)], "item_id long, text string, doc_id int")
    docs = {
        1: " ".join(words(60, 50) + item + words(61, 50)),
        2: " ".join(words(62, 50) + changed).upper(),
        3: " ".join(words(63, 20) + other),
        4: " ".join(words(64, 200)),
        5: " ".join(item[:6] + words(65, 30)),
    } | {i: t for i, t in ODD if i}
    leaks = decontamination.find_leaks(docs_of(docs), benchmark)
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == {(1, 1), (2, 1), (3, 2)}
    kept = decontamination.without_leaks(docs_of([*docs.items(), (None, docs[1])]), benchmark)
    assert {r.doc_id for r in kept.collect()} == {*docs, None} - {1, 2, 3}


def test_leaks_are_found_wherever_words_are_replaced(spark, docs_of):
    docs, expected, items = {}, set(), {n: [f"item{n}word{i}" for i in range(n)] for n in range(6, 14)}
    for n, item in items.items():
        least = -(-3 * n // 4)
        for gone in combinations(range(n), n - least):
            expected.add((len(docs), n, least, n))
            docs[len(docs)] = " ".join("other" if i in gone else w for i, w in enumerate(item))
        docs[len(docs)] = " ".join(item[: least - 1])
    for chosen in ([13], [8, 9, 10], list(items)):
        benchmark = spark.createDataFrame([(n, " ".join(items[n])) for n in chosen], "item_id long, text string")
        got = {tuple(r) for r in decontamination.find_leaks(docs_of(docs), benchmark).collect()}
        assert got == {e for e in expected if e[1] in chosen}
    assert decontamination.without_leaks(docs_of(docs), benchmark.limit(0)).count() == len(docs)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_those_of_the_tokenizer_file(ranks):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    for text in ("Hello  world\n it's\t 12.5% ", "<|endoftext|> a", "b  <|endoftext|><|endoftext|>\n", "naïve 東京 \u00a0x", " ", "a" * 5000, ""):
        assert packing.token_ids(text, ranks).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_whole(docs_of, ranks):
    texts = [(i, " ".join(words(i, 20 + i * 37 % 900))) for i in range(60)] + [(70, " long" * 5000), (3, "again"), *ODD[:5]]
    rows = packing.pack_documents(docs_of(texts), ranks).collect()
    by_sequence: dict = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
    sizes = Counter()
    for _, text in texts:
        sizes[len(packing.token_ids(text, ranks)) + 1] += 1
    assert sum(r.length for r in rows) == sum(k * n for k, n in sizes.items())
    assert len(by_sequence) <= -(-sum(r.length for r in rows) // packing.CAPACITY) + 1
    long = sorted((r.piece, r.start, r.length, r.ids_crc32) for r in rows if r.doc_id == 70)
    ids = np.append(packing.token_ids(" long" * 5000, ranks), 0).astype("<u4")
    assert [x[2] for x in long] == [905, 2048, 2048]
    assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc for _, s, n, crc in long)


def test_lower_bound_holds_and_is_met_by_large_pieces():
    lengths = np.array([1500] * 7 + [400] * 5)
    assert packing.fewest_sequences(lengths) == 7 == packing.best_fit_decreasing(lengths)[2]
    assert packing.fewest_sequences(np.array([1100] * 3)) == 3


def test_toxicity_generalises_to_unseen_spellings(docs_of):
    # Invented words stand for insults; "grumfl" is the stem they share.
    rng = random.Random(1)
    clean = [" ".join(rng.choices(words(1, 300), k=40)) for _ in range(300)]
    bad = [" ".join([*rng.choices(words(1, 300), k=38), f"grumfl{rng.choice('abcdefgh')}{i % 9}"]) for i in range(60)]
    model = toxicity.train(clean[:250] + bad[:50], [0] * 250 + [1] * 50, 1 / 6)
    docs = docs_of([(i, t) for i, t in enumerate(clean[250:] + [f"{t} grumflzz" for t in clean[:10]])] + ODD)
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == (i >= 50) for i in range(60)) >= 57
    assert all(0 <= s <= 1 for s in scores.values())
    assert toxicity.without_toxic(docs, model).columns == docs.columns
    assert toxicity.train([], []).bias < 0


def test_rare_toxic_words_are_recognised():
    # Invented words stand for insults; "zorbakul" is in 2% of the toxic texts only.
    rng = random.Random(2)
    text = lambda word: " ".join([*rng.choices(words(1, 300), k=38), word])
    bad = [text("zorbakul") for _ in range(20)] + [text("grumflit") for _ in range(980)]
    clean = [text("w1x1") for _ in range(500)] + [text(rng.choice(words(1, 300))) for _ in range(500)]
    model = toxicity.train(clean + bad, [0] * 1000 + [1] * 1000, 0.12)

    def is_toxic(text: str) -> bool:
        found = toxicity.words_of(text)
        return model.bias + sum(map(model.word_weight, found)) / len(found) >= 0

    assert sum(is_toxic(text("zorbakul")) for _ in range(50)) >= 45
    assert not any(is_toxic(text(rng.choice(words(1, 300)))) for _ in range(50))

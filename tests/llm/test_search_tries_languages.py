"""Ranked search, conversation tries and language identification against plain versions of the same rules."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from creditlake.llm import conversation_trie, language_id, lexical_search

TERMS = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ITEMS = "item_id long, text string, rank int"


def _terms(text):
    return TERMS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def _ranked(docs, items, k):
    counted = [(i, Counter(_terms(t))) for i, t in docs if _terms(t)]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    rows = []
    for item_id, text in set(items):
        scores = []
        for doc_id, c in counted:
            m = 50 + 50 * sum(c.values()) * n // total
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) for t in set(_terms(text)) if t in c}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weights.items()), doc_id))
        best = sorted(s for s in scores if s[0] < 0)[:k]
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(best, 1)]
    return sorted(rows)


def test_ranked_search_scores_every_document(spark, docs_of):
    """Ties, repeated rows, nulls, texts without terms, a long text, accents and several blocks of items."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(40)] + ["Été", "été", "x1", "ÑU"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(draw.choices(words, weights, k=draw.choice([1, 3, 20, 60])))) for i in range(300)]
    docs += [(300, None), (301, ""), (302, "?! --"), (303, "w3 " * 50_000), (5, docs[5][1]), (304, docs[7][1]), (305, docs[7][1].upper())]
    items = [(i, " ".join(draw.choices(words, k=8))) for i in range(12)]
    items += [(20, None), (21, "..."), (22, "nowhere"), items[0], (1, "w1 W1 w2"), (None, "w5")]
    table = spark.createDataFrame([(i, t, 0) for i, t in items], ITEMS)
    wanted = _ranked(docs, [i for i in items if i[0] is not None], 7)
    for block_bytes in (1 << 20, 100):
        found = lexical_search.search_ranked(docs_of(docs).repartition(3), table, k=7, block_bytes=block_bytes).collect()
        assert sorted(tuple(r) for r in found if r["item_id"] is not None) == wanted
        assert len([r for r in found if r["item_id"] is None]) == 7


def test_ranked_search_of_empty_tables(spark, docs_of):
    items = spark.createDataFrame([(1, "word", 0)], ITEMS)
    assert lexical_search.search_ranked(docs_of({}), items).collect() == []
    assert lexical_search.search_ranked(docs_of({1: "word"}), items.limit(0)).collect() == []


def test_survivors_hold_every_document_that_may_qualify():
    """Buckets of random vectors: no bound may fall below a score."""
    draw = np.random.default_rng(5)
    import pyarrow as pa
    lists = [(np.sort(draw.choice(30, draw.integers(1, 20), replace=False)), i) for i in range(200)]
    impacts = [draw.integers(1, 10**6, len(t)) for t, _ in lists]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(200)), "terms": pa.array([t.tolist() for t, _ in lists], pa.list_(pa.int64())),
                                        "impacts": pa.array([x.tolist() for x in impacts], pa.list_(pa.int64())),
                                        "length": [float(np.sqrt((x.astype(float) ** 2).sum())) for x in impacts]})
    bucket = lexical_search._Bucket(batch, 30)
    for seed in range(20):
        terms = draw.choice(30, 9, replace=False)
        query = lexical_search._query(seed, seed, terms, draw.integers(0, 9000, 9))
        exact = bucket.scores(query, np.full(200, True))
        needed = int(np.sort(exact)[-5])
        survivors = bucket.survivors(query, needed)
        assert survivors[exact >= needed].all()
        assert query.length * bucket.lengths.max() >= exact.max()


def _plain_trie(conversations):
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        turns = tuple(turns)
        ends[turns].append(conv_id)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
            if d:
                children[turns[: d - 1]].add(turns[:d])
    rows, leaves, saved = [], {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        parent = min(members[node[:-1]]) if node else -1
        digest = sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.append((min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows)


def _nodes(df):
    return sorted(tuple(-1 if v is None else v for v in r) for r in df.collect())


@pytest.mark.parametrize("run_turns", [1, 7, 1 << 18])
def test_trie_has_every_shared_opening(spark, run_turns):
    """Runs of one conversation, of a few and of all give the same trie; copies span several lists of ids."""
    draw = random.Random(run_turns)
    turns = [("user", "hi"), ("user", "héllo"), ("assistant", ""), ("assistant", "hi"), ("", "bye")]
    conversations = {i: [draw.choice(turns) for _ in range(draw.choice([1, 2, 3, 5]))] for i in range(150)}
    conversations |= {i * 700: [turns[0], turns[3], turns[0]] for i in range(1, 40)} | {-5: [turns[1]] * 60}
    rows = [(c, n, *turn, 0) for c, own in conversations.items() for n, turn in enumerate(own)]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, size int")
    sequences = conversation_trie.turn_sequences(table)
    silent = spark.createDataFrame([(9_000, []), (9_001, [])], sequences.schema)
    found = conversation_trie.prefix_trie(sequences.unionByName(silent), run_turns)
    assert _nodes(found) == _plain_trie(conversations | {9_000: [], 9_001: []})


def test_trie_of_nulls_repeats_and_nothing(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, "b"), (1, 0, "user", None), (1, 0, "user", None), (2, 0, "", "b"), (2, 1, "user", ""), (2, 3, "user", "")]
    found = conversation_trie.prefix_trie(conversation_trie.turn_sequences(spark.createDataFrame(rows, schema)))
    same = [("", "b"), ("user", ""), ("user", "")]
    assert _nodes(found) == _plain_trie({1: same, 2: same})
    assert conversation_trie.prefix_trie(conversation_trie.turn_sequences(spark.createDataFrame([], schema))).collect() == []


def test_find_close_matches_a_stack():
    draw, sequence, depth = random.Random(1), [1], 1
    while depth and len(sequence) < 4000:
        step = 1 if depth < 2 or draw.random() < 0.5 else -1
        sequence.append(step)
        depth += step
    sequence += [-1] * depth
    stack, wanted = [], {}
    for i, step in enumerate(sequence):
        if step == 1:
            stack.append(i)
        else:
            wanted[stack.pop()] = i
    opened = np.array(sorted(wanted))
    assert conversation_trie.find_close(np.cumsum(sequence), opened).tolist() == [wanted[i] for i in opened]


SYLLABLES = {"en": ["the", "ing", "wh", "ou", "ly"], "de": ["sch", "ung", "ß", "ei", "ver"], "fr": ["eau", "é", "que", "ç", "oi"]}


def _texts(seed, n):
    draw = random.Random(seed)
    for i in range(n):
        lang = draw.choice(list(SYLLABLES))
        yield i, " ".join("".join(draw.choices(SYLLABLES[lang], k=3)) for _ in range(draw.choice([4, 40, 400]))), lang


def test_languages_of_unseen_texts(spark):
    """Made-up words of three languages: nearly all unseen texts are told apart, odd ones have defined results."""
    schema = "doc_id long, text string, lang string, score string"
    learnt = [(*row, "x") for row in _texts(1, 300)] + [(900, None, "en", "x"), (901, "the", None, "x"), (5, "the", "en", "x")]
    model = language_id.train_on(spark.createDataFrame(learnt, schema), max_per_language=60)
    assert model.languages == ["de", "en", "fr"]
    unseen = list(_texts(2, 200))
    odd = {1000: None, 1001: "", 1002: "12 -- 3", 1003: "theing " * 100_000}
    rows = [(i, t, None, "x") for i, t, _ in unseen] + [(i, t, None, "x") for i, t in odd.items()] + [(0, unseen[0][1], None, "x")]
    found = language_id.identify_languages(spark.createDataFrame(rows, schema), model).collect()
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found)
    by_id = {r["doc_id"]: r["lang_pred"] for r in found}
    assert sum(by_id[i] == lang for i, _, lang in unseen) >= 196
    assert [by_id[i] for i in odd] == ["und", "und", "und", "en"]


def test_languages_without_or_with_one_to_learn(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, None)], "doc_id long, text string, lang string")
    none = language_id.identify_languages(docs, language_id.train_on(docs)).collect()
    assert [tuple(r) for r in none] == [(1, "und", 0.0), (2, "und", 0.0)]
    one = language_id.train_on(spark.createDataFrame([(1, "some text", "en")], docs.schema))
    assert [tuple(r) for r in language_id.identify_languages(docs, one).collect()] == [(1, "en", 1.0), (2, "und", 0.0)]


def test_windows_cover_every_byte_and_its_neighbours():
    texts = [b"", b"a", bytes(range(1, 256)) * 5, b"x" * language_id.WINDOW, b"y" * (language_id.WINDOW + 1)]
    windows, text, filled = language_id.windows_of(texts)
    for i, content in enumerate(texts):
        own = [bytes(w[:n]) for w, t, n in zip(windows, text, filled, strict=True) if t == i]
        longest = max(language_id.WIDTHS)
        assert own and all(any(content[k : k + longest] in w for w in own) for k in range(max(1, len(content) - longest + 1)))

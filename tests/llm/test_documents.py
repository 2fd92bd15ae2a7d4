"""Document operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import tracemalloc

import numpy as np
import pytest
import tiktoken

from tabulon.llm.benchmarks import find_contamination, least_distance
from tabulon.llm.bpe import PATTERN, Reader, Vocabulary, encode_documents
from tabulon.llm.credentials import find_secrets, labelled_tokens, redact_secrets
from tabulon.llm.jaccard import similar_documents
from tabulon.llm.language import identify_language, train_language_model
from tabulon.llm.repeats import remove_repeats
from tabulon.llm.sharding import even_tree, place_documents

DOCS = "doc_id bigint, text string, node string, component string"


def docs(spark, texts):
    """Rows whose extra columns have names that the operators also use."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts], DOCS)


def made_up_texts(seed=3):
    """Invented prose with exact copies, near copies, shared passages and odd rows."""
    draw = random.Random(seed)
    words = ["ab", "Cd", "efg", "h.", "ij,", "klm", "no", "pq", "Rst", "uv"]
    base = [" ".join(draw.choices(words, k=k)) for k in (3, 60, 90, 150, 200, 400)]
    texts = [(i, t) for i, t in enumerate(base)]
    for n in range(30):
        copy = draw.choice(base[1:]).split()
        for _ in range(draw.randrange(4)):
            copy[draw.randrange(len(copy))] = f"new{n}"
        texts.append((len(texts), " ".join(copy)))
    shared = " ".join(draw.choices(words, k=70))
    texts += [(len(texts) + i, f"start{i} {shared}\n end{i}") for i in range(5)]
    odd = [None, "", " \t\n", "one", "One", "é ß 漢字", "ab " * 300]
    return texts + [(len(texts) + i, t) for i, t in enumerate(odd)]


def ascii_words(text, lower=False):
    data = (text or "").encode()
    return (data.lower() if lower else data).split()


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    sets = {}
    for i, text in texts:
        w = ascii_words(text, lower=True)
        sets[i] = {tuple(w[k : k + 4]) for k in range(len(w) - 3)} or ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(docs(spark, texts), 4, 85).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_repeats_equal_brute_force(spark):
    texts = made_up_texts(5)
    owner = {}
    for i, text in texts:
        w = ascii_words(text)
        for k in range(len(w) - 49):
            owner.setdefault(tuple(w[k : k + 50]), i)
    expected = {}
    for i, text in texts:
        w = ascii_words(text)
        gone = {j for k in range(len(w) - 49) if owner[tuple(w[k : k + 50])] < i for j in range(k, k + 50)}
        expected[i] = (len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode())
    got = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in remove_repeats(docs(spark, texts)).collect()}
    assert got == expected
    assert sum(n for _, n, _ in expected.values()) > 300


def test_tokens_equal_the_tokenizer_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    whole = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["a  b", " a \n b", "it's  'S 12a b", "<|endoftext|>", "x" * 5000, "tab\tand \t space ", "\x1c \x1d q", "👩‍👩‍👧 ñ"]
    texts = made_up_texts(7) + [(1000 + i, t) for i, t in enumerate(odd)]
    got = {r["doc_id"]: r for r in encode_documents(docs(spark, texts), Vocabulary.read(path)).collect()}
    for i, text in texts:
        ids = whole.encode_ordinary(text or "")
        assert np.frombuffer(bytes(got[i]["ids"]), "<u4").tolist() == ids
        assert (got[i]["n_tokens"], got[i]["decoded_sha256"]) == (len(ids), hashlib.sha256((text or "").encode()).hexdigest())


def test_texts_are_split_once_for_known_ids_and_other_words(spark):
    vocabulary = Vocabulary({bytes([b]): b for b in range(256)})
    # Texts made up for the test, with marks and gaps where cutting could go wrong; some come twice or are missing.
    odd = ["", " ", "a b", "a  b c", "a\0b c", "\0 a", "a \0", "a \u2003b", "a \x1cb", "a \x0bb", " a b ", "once only", "é ü. ö,\nx", None]
    texts = [(i, t) for i, t in enumerate(odd)] + [(2, "a b"), (None, "a b"), (None, None)]
    encoded = encode_documents(docs(spark, texts), vocabulary)
    got = sorted(((r["doc_id"], bytes(r["ids"])[::4], r["decoded_sha256"]) for r in encoded.collect()), key=str)
    assert got == sorted(((i, (t or "").encode(), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in texts), key=str)
    assert "ReusedExchange" in encoded._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_a_reader_remembers_few_of_many_chunks():
    reader = Reader({"-": "a"}, PATTERN)
    tracemalloc.start()
    for first in range(0, 200_000, 10_000):
        numbers = range(first, first + 10_000)
        assert reader.others("".join([f" n-{n}" for n in numbers])) == [word for n in numbers for word in (" n", str(n))]
    kept, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert kept < 25e6


def test_secrets(spark):
    # Made-up credentials in the formats that the labelled table draws from.
    token = next(t for kind, t in labelled_tokens(1, seed=99) if kind == "github")
    texts = [(0, 'é Token: "abcdef" x'), (1, "secret=token:abcdefg"), (2, f"use {token} now"), (3, None), (4, ""), (5, "plain words 12 www.example.com/page/12345"), (6, "0123456789abcdef01234567")]
    got = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["spans"]] for r in find_secrets(docs(spark, texts)).collect()}
    assert got == {0: [("assign", 2, 16)], 1: [], 2: [("github", 4, 4 + len(token))], 3: [], 4: [], 5: [], 6: [("hex", 0, 24)]}
    masked = redact_secrets(docs(spark, texts))
    assert masked.columns == ["doc_id", "text", "node", "component"]
    assert {r["doc_id"]: r["text"] for r in masked.collect()}[0] == 'é [secret]" x'


def test_contamination_with_edits(spark):
    item = "The quick brown fox jumps over the lazy dog while seven wizards mix a jar of purple ink"
    edited = item.replace("lazy", "lasy").replace("wizards", "wizard")
    texts = [(0, f"Intro. {item.upper()}!! End"), (1, f"a b {edited} c"), (2, item[:50]), (3, None), (4, ""), (5, item + " " + item)]
    items = spark.createDataFrame([(7, item), (8, "short"), (9, None), (None, item)], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["distance"] for r in find_contamination(docs(spark, texts), items).collect()}
    assert got == {(0, 7): 0, (1, 7): 2, (5, 7): 0}
    assert find_contamination(docs(spark, texts), items.where("false")).count() == 0


@pytest.mark.parametrize(("item", "text", "distance"), [("abc", "xxabcxx", 0), ("abc", "xxacxx", 1), ("abcd", "", 4), ("kitten", "the sitting cat", 2)])
def test_least_distance(item, text, distance):
    assert least_distance(item, text) == distance


def test_languages_held_out(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = train_language_model(rows.where("doc_id % 4 != 2"))
    held = identify_language(rows.where("doc_id % 4 = 2"), model).select("lang", "lang_pred", "score").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in held)
    odd = identify_language(docs(spark, [(0, None), (1, ""), (2, "12 !"), (3, "Then the and of that ther with the inges and thanea.")]), model)
    assert [r["lang_pred"] for r in odd.orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    empty = train_language_model(rows.where("false"))
    assert {r["lang_pred"] for r in identify_language(rows, empty).collect()} == {"und"}


def test_shards(spark):
    texts = [(i, "same") for i in range(4000)] + [(None, None), (5, "again")]
    rows = place_documents(docs(spark, texts), even_tree(8), even_tree(9)).collect()
    assert len(rows) == len(texts)
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots))) and 350 < len(slots) < 650
    assert {r["grown_shard"] for r in rows if r["grown_shard"] != r["shard"]} == {8}
    assert {(r["size"], r["text_crc32"]) for r in rows if r["doc_id"] is None} == {(1, 0)}


@pytest.mark.parametrize("apply", [lambda d: similar_documents(d), lambda d: remove_repeats(d), lambda d: find_secrets(d), lambda d: place_documents(d, even_tree(2), even_tree(3))])
def test_empty_table(spark, apply):
    assert apply(docs(spark, [])).count() == 0

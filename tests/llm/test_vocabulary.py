"""Collocations, token files and spelling variants, each against a plain version on small made-up texts."""

from __future__ import annotations

import collections
import glob
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seatplan.llm.collocations import find_collocations
from seatplan.llm.spelling import count_words, group_spellings, near_pairs
from seatplan.llm.token_files import TokenFile, encode_file, read_token_files, write_token_files

END = 1


def fold_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_documents(spark, seed=3, count=300):
    """Texts with columns whose names the operators use themselves, some of them NULL, empty, repeated or long."""
    rng = random.Random(seed)
    common = [f"{a}{b}" for a in ("new", "old", "Über", "x") for b in ("", "er", "s", "\U0001f600")]
    texts = [
        "".join(rng.choice(common) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\r"]) for _ in range(rng.randint(0, 60)))
        for _ in range(count)
    ]
    texts += [None, "", " \t\n", "...", texts[0], texts[0], "new york city " * 5000]
    rows = [(i, t, rng.choice(["en", "de", None, "und"]), i, "x", 0) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, word string, w0 int").repartition(3)


def plain_collocations(rows, longest, min_count, absorbed, top):
    counts, totals = collections.Counter(), collections.Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\f\r]", fold_ascii(text)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang or "und", tuple(words[i : i + k])) for i in range(len(words) - k + 1))
    candidates = {key: n for key, n in counts.items() if n >= min_count and len(key[1]) > 1}
    inside = set()
    for (lang, phrase), n in candidates.items():
        for size in range(2, len(phrase)):
            for i in range(len(phrase) - size + 1):
                if 100 * n >= absorbed * counts[lang, phrase[i : i + size]]:
                    inside.add((lang, phrase[i : i + size]))
    ranked = collections.defaultdict(list)
    for (lang, phrase), a in candidates.items():
        if (lang, phrase) not in inside:
            cut = lambda k: (counts[lang, phrase[:k]], counts[lang, phrase[k:]])
            score, k = min((10**6 * a * a // (cut(k)[0] * cut(k)[1]), k) for k in range(1, len(phrase)))
            ranked[lang].append((-score, -a, " ".join(phrase).encode(), *cut(k)))
    return [
        (lang, i, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, found in ranked.items()
        for i, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1)
    ]


@pytest.mark.parametrize(("longest", "top", "known"), [(3, 2000, 100), (4, 20, 5), (2, 2000, 0)])
def test_collocations_equal_counting_every_phrase(spark, longest, top, known):
    docs = made_up_documents(spark)
    expected = plain_collocations([(r.text, r.lang) for r in docs.collect()], longest, 4, 50, top)
    got = find_collocations(docs, longest, min_count=4, top=top, known_words=known).collect()
    assert sorted(map(tuple, got)) == sorted(expected) and expected


def test_scores_of_frequent_phrases_are_exact(spark):
    # The counts multiply to more than a double can tell apart.
    docs = spark.createDataFrame([("a b " * 100_003 + ". " + "b . " * 7 + "a",)] * 40, "text string").withColumn("lang", F.lit("en"))
    row = find_collocations(docs, longest=2).where("phrase = 'a b'").first()
    a, left, right = 40 * 100_003, 40 * 100_004, 40 * 100_010
    assert (row.a, row.l, row.r, row.score) == (a, left, right, 10**6 * a * a // (left * right))


def test_no_texts_no_collocations(spark):
    docs = made_up_documents(spark)
    assert find_collocations(docs.limit(0)).isEmpty()
    assert find_collocations(docs.where("trim(text) = ''")).isEmpty()


@pytest.mark.parametrize("top", [1, 255, 256, 65536, 2**32 - 1])
def test_tokens_can_be_read_one_by_one(top):
    rng = np.random.default_rng(top)
    ids = np.where(rng.random(3000) < 0.5, rng.integers(0, top + 1, 3000), rng.integers(0, min(top, 300) + 1, 3000)).astype(np.uint32)
    ends = np.array([0, 700, 700, 3000])
    file = TokenFile(encode_file(np.array([5, 6, 7, 8]), ends, ids))
    assert [file.token(i) for i in range(len(ids))] == ids.tolist()
    for start, stop in [(0, 3000), (0, 0), (511, 513), (64, 128), (2999, 3000), (1, 2500)]:
        assert file.range(start, stop).tolist() == ids[start:stop].tolist()
    assert [len(file.document(i)) for i in range(4)] == [0, 700, 0, 2300]
    with pytest.raises(IndexError):
        file.token(3000)


@pytest.mark.parametrize("file_tokens", [500, 1 << 22])
def test_token_files_give_back_every_document(spark, fresh_dir, file_tokens):
    path, tokenizer = f"{fresh_dir}/tokens", os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = made_up_documents(spark).union(spark.createDataFrame([(None, "no key", "en", 0, "", 0), (7, "it's the same key", "en", 0, "", 0)], "a long, b string, c string, d long, e string, f int"))
    write_token_files(docs, path, tokenizer, END, file_tokens=file_tokens)
    got = read_token_files(spark, path).orderBy("start").collect()
    plain = Tokenizer.from_file(tokenizer)
    texts = collections.defaultdict(list)
    for r in docs.collect():
        texts[r.doc_id].append(plain.encode(r.text or "", add_special_tokens=False).ids + [END])
    assert [r.doc_id for r in got] == sorted([r.doc_id for r in docs.collect()], key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        texts[r.doc_id].remove(ids)
        assert r.start == start
        start += len(ids)
    # A file can be used by itself, without Spark.
    files = [TokenFile(np.memmap(name)) for name in sorted(glob.glob(f"{path}/part-*")) if os.path.getsize(name)]
    assert sum(f.tokens for f in files) == start


def test_no_documents_no_token_files(spark, fresh_dir):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(made_up_documents(spark).limit(0), f"{fresh_dir}/none", tokenizer, END)
    assert read_token_files(spark, f"{fresh_dir}/none").isEmpty()


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_spellings(counts):
    near = {w: [v for v in counts if one_apart(v, w)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: v if v and counts[v] >= 2 * counts[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return [(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()]


def test_near_words_are_found_by_bitsets():
    rng = random.Random(4)
    words = sorted({"".join(rng.choice("abé") for _ in range(rng.choice([5, 6]))) for _ in range(400)})
    expected = [(a, b) for a in words for b in words if len(a) == 5 and one_apart(a, b)]
    a, b = near_pairs(words, 5)
    assert sorted((words[i], words[j]) for i, j in zip(a, b)) == sorted(expected)


def test_spellings_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    # One long beginning is shared by many words, and a few words are very long.
    words = {"".join(rng.choice("abc") for _ in range(rng.randint(4, 8))) for _ in range(900)}
    words |= {"commonbeginning" + "".join(rng.choice("ab") for _ in range(rng.randint(0, 9))) for _ in range(300)}
    words |= {"x" * 3000, "x" * 3001, "x" * 1500 + "y" + "x" * 1499}
    counts = {w: rng.choice([1, 2, 3, 3, 4, 6, 9, 20, 50, 400]) for w in words}
    rows = [(w, n - 1, "en") for w, n in counts.items()] + [(w, 1, "de") for w in counts] + [(None, 9, "x"), ("", 9, "x")]
    got = group_spellings(spark.createDataFrame(rows, "word string, n int, near string")).collect()
    expected = plain_spellings({w: n for w, n in counts.items() if n >= 3 and len(w) >= 5})
    assert sorted(map(tuple, got)) == sorted(expected)


def test_words_are_runs_of_letters(spark):
    docs = made_up_documents(spark)
    expected = collections.Counter(w for r in docs.collect() for w in re.findall("[A-Za-zÀ-ÿ]+", fold_ascii(r.text)))
    assert {r.word: r.n for r in count_words(docs).collect()} == dict(expected)
    assert group_spellings(count_words(docs.limit(0))).isEmpty()

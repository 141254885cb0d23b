"""Token counts, spelling variants and phrases against the tokenizers library and brute force.

All texts in this file are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from gridledger.llm import phrases, spelling, token_counts

ODD_TEXTS = [None, "", " ", "\n\n", "don't STOP, it's", "日本語 テスト ½ ² 12345", "a\x1cb\x85c\xa0d  e\n f", "aaa aaaa aaaaa mmmm",
             "a<|endoftext|>b<|startoftext|><|end", "é é İ ΣΑΣ ß ﷐ y", "😀" * 50, "x" * 3000, "word " * 5000, "ab c 　d", "日本" * 4000]


@pytest.fixture(scope="module")
def words_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_token_counts_match_the_library(spark, words_file):
    from tokenizers import Tokenizer

    rows = [(i % 9 or None, t, "clash") for i, t in enumerate(ODD_TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = token_counts.count_tokens(docs, words_file, limit=40).collect()
    tokenizer = Tokenizer.from_str(words_file)
    sizes = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t, _ in rows]
    assert Counter(map(tuple, found)) == Counter((i, b, n, n > 40) for i, b, n in sizes)
    assert token_counts.count_tokens(docs.limit(0), words_file, limit=40).count() == 0


def test_word_ids_match_the_library_and_shared_parts_are_merged_once(words_file, monkeypatch):
    from tokenizers import Tokenizer

    merged, merge_parts = [], token_counts.merge_parts
    monkeypatch.setattr(token_counts, "merge_parts", lambda parts, merges: merged.extend(parts.to_pylist()) or merge_parts(parts, merges))
    tokenizer, splitter = Tokenizer.from_str(words_file), token_counts.WordSplitter(words_file, specials=False)
    tokenizer.encode_special_tokens = True
    odd = [w for t in ODD_TEXTS if t for w in t.split(" ")] + ["", "x's't", "''s", "o''ve", "Àé×÷ß9", "a1b22"]
    for batches, most in (([["the", "town"], ["The,", "TOWN!", "the"]], 100), ([odd[:40], odd, odd[::-1]], 5)):
        encoder = token_counts.WordEncoder(splitter, most=most)
        for words in batches:
            ids, lengths = encoder.encode(pa.array(words, pa.string()))
            expected = [tokenizer.encode(w, add_special_tokens=False).ids for w in words]
            assert lengths.tolist() == [len(e) for e in expected]
            assert ids.tolist() == [i for e in expected for i in e]
        if most == 100:
            assert Counter(merged) == Counter([b"the", b"town", b",", b"!"])


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:])


def plain_variants(rows, noise):
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    counts = Counter()
    for i, text in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(lower)
            h = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            if noise and h % noise == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            counts[word] += 1
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}
    result = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        result.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return result


@pytest.mark.parametrize("noise", [0, 7])
def test_spelling_variants_match_brute_force(spark, noise):
    rng = random.Random(11)
    pool = ["".join(rng.choices("abÀé÷", k=rng.randint(4, 9))) for _ in range(60)] + ["Über", "überaus", "x" * 90, "x" * 91, "ab" * 40]
    pool += [w[:i] + rng.choice("ab") + w[i + rng.randint(0, 1):] for w in pool for i in (0, len(w) // 2, len(w) - 1)]
    rows = [(i, " ".join(rng.choices(pool, [1 / (k + 1) for k in range(len(pool))], k=150)) + "、ÀB") for i in range(60)]
    rows += [(None, rows[0][1]), (1, None), (2, ""), (3, "12 345 、、")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n int").repartition(3)
    found = [tuple(r) for r in spelling.spelling_variants(docs, noise).collect()]
    assert len(found) > 100 and any(r[1] for r in found)
    assert Counter(found) == Counter(plain_variants(rows, noise))


def test_large_groups_of_words_are_compared_in_tiles(spark):
    words = sorted({"".join(random.Random(i).choices("abc", k=5 + i % 2)) for i in range(900)})
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    found = [(r["word"], r["near"]) for r in spelling.near_words(frame, most=20).collect()]
    assert Counter(found) == Counter((a, b) for a in words for b in words if one_edit(a, b))
    assert spelling.near_words(frame.limit(0)).count() == 0


def plain_phrases(rows, least, top):
    lower = str.maketrans({c: chr(c + 32) for c in range(65, 91)})
    count, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", *words[i:i + size]) for size in range(1, 5) for i in range(len(words) - size + 1))
    found = {}
    candidates = {p: a for p, a in count.items() if a >= least and len(p) > 2}
    for (lang, *words), a in candidates.items():
        score, k = min((2000000 * a // (count[lang, *words[:k]] + count[lang, *words[k:]]), k) for k in range(1, len(words)))
        longer = [b for (other, *w), b in candidates.items() if other == lang and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w)))]
        if not any(100 * b >= 80 * a for b in longer):
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), count[lang, *words[:k]], count[lang, *words[k:]]))
    return [(lang, i + 1, p.decode(), -a, l, r, total[lang], -score) for lang, own in found.items()
            for i, (score, a, p, l, r) in enumerate(sorted(own)[:top])]


def test_phrases_match_brute_force(spark):
    rng = random.Random(2)
    pool = "The of a river stone étage Birds 日本 early x\x00y spring light".split(" ") + [f"w{i}" for i in range(150)]
    weights = [1 / (i + 1) for i in range(len(pool))]
    rows = [(rng.choice(["en", "de", None, "und"]), "".join(w + rng.choice([" "] * 8 + ["\t", ", ", "\n", ".", "\r "]) for w in rng.choices(pool, weights, k=200)))
            for _ in range(80)]
    rows += [("fr", None), ("fr", ""), ("es", " .. "), ("en", "New York City " * 20), *rows[:3]]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "lang string, text string, rank string").repartition(3)
    expected = plain_phrases(rows, 8, 60)
    assert len(expected) > 100 and any(len(r[2].split()) == 4 for r in expected)
    assert sorted(map(tuple, phrases.collocations(docs, least=8, top=60).collect())) == sorted(expected)
    assert phrases.collocations(docs.limit(0)).count() == 0

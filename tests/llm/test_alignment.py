"""Alignments against comparing the byte ranges of all tokens, with the vocabulary as another library reads it."""

import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aerolake.llm.alignment import align_tokens, score_links

HOME = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(HOME, f) for f in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]


@pytest.fixture(scope="module")
def tokenized():
    """Ids and bytes of a text's tokens, by both tokenizers."""
    plain = Tokenizer.from_file(os.path.join(HOME, "byte_bpe_50k.json"))
    plain.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in visible)}

    def ids_and_bytes(text):
        a = plain.encode(" " + text, add_special_tokens=False).ids
        b = pieces.encode(text)
        byte = lambda i, p: bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
        return a, [bytes(byte_of[c] for c in plain.id_to_token(i)) for i in a], b, [byte(i, pieces.id_to_piece(i)) for i in b]
    return ids_and_bytes


def ranges(tokens):
    at = 0
    for t in tokens:
        yield at, at + len(t)
        at += len(t)


def brute_force(texts, tokenized):
    found, rows = [], Counter()
    for text in texts:
        a, bytes_a, b, bytes_b = tokenized(text) if text else ([], [], [], [])
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], [], ""))
            continue
        ra, rb = list(ranges(bytes_a)), list(ranges(bytes_b))
        links = [(a[i], b[j]) for i, (s, e) in enumerate(ra) for j, (t, f) in enumerate(rb) if s < f and t < e]
        cuts = sorted({e for _, e in ra} & {f for _, f in rb})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(x) for x, (_, e) in zip(ids, r) if start < e <= cut) for ids, r in ((a, ra), (b, rb))))
            start = cut
        rows.update(set(links))
        found.append((a, b, links, ";".join(groups)))
    best = defaultdict(int)
    for (x, _), n in rows.items():
        best[x] = max(best[x], n)
    return [(len(a), len(b), groups.count(";") + bool(groups), len(links), groups, sum(rows[link] == best[link[0]] for link in links), sum(rows[link] for link in links))
            for a, b, links, groups in found]


def made_up_texts():
    """Made-up texts: prose, long words, many scripts, odd white space and the names of special tokens."""
    rng = random.Random(1)
    words = ["the", " transformation", "Überraschung", "naïve", "<|endoftext|>", "</s>", "<unk>", "<0x41>", "\n\n", "  ", "\t", "日本語", "привет", "🙂", "x" * 40, "1234567", "'s", "é"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", "", "  "]) for _ in range(rng.randrange(1, 60))) for _ in range(150)]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x250, 0xD800), rng.randrange(0xE000, 0x1F900)])) for _ in range(30)) for _ in range(60)]
    return [None, "", " ", "a", "a ▁ b", "\x00", *texts, texts[0], texts[0]]


@pytest.mark.parametrize("broadcast_pairs", [10 ** 6, 40, 0])
def test_matches_comparing_all_ranges(spark, tokenized, broadcast_pairs):
    texts = made_up_texts() + ["a long text of many words " * 150]
    df = spark.createDataFrame([(i, t, "-") for i, t in enumerate(texts)], "at int, text string, `a.links` string").repartition(3)
    aligned = align_tokens(df, *FILES).withColumnRenamed("at", "place").checkpoint()
    got = {r.place: (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in score_links(aligned, broadcast_pairs).collect()}
    for i, want in enumerate(brute_force(texts, tokenized)):
        assert got[i] == want, texts[i]


def test_very_long_words_and_no_rows(spark, tokenized):
    texts = ["a" * 100_000, " " * 50_000, "the cat " * 100_000]
    got = {r.text: r for r in align_tokens(spark.createDataFrame([(t,) for t in texts], "text string"), *FILES).collect()}
    for text in texts:
        a, _, b, _ = tokenized(text)
        assert (got[text].n_a, got[text].n_b) == (len(a), len(b))
    nothing = align_tokens(spark.createDataFrame([], "text string"), *FILES).checkpoint()
    assert score_links(nothing).select(F.count("*")).first()[0] == 0

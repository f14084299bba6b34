"""Token alignment against a direct count over every pair of tokens."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from logloom.llm.alignment import _byte_alphabet, align_tokens, weigh_links

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [
    "The quick brown fox, the quick red fox.", "the  quick\tfox \n\n  jumps ", "Übergrößenträger naïve 東京都 \U0001f600\U0001f600!", "a", " ", "\r\n",
    "<|endoftext|> and <s> are text", "", None, "the quick", "the quick", "x" * 3000 + " " + "the fox " * 3000, "ﬁ 　   ▁ é",
]


def _direct(text):
    """Groups of one text from the libraries' own tokens, by comparing byte offsets."""
    alphabet = _byte_alphabet()
    a_tokens, b_tokens = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    a_tokens.encode_special_tokens = True
    a = a_tokens.encode(" " + text, add_special_tokens=False).ids
    a = [(i, bytes(alphabet[c] for c in a_tokens.id_to_token(i))) for i in a]
    b = [(i, b_tokens.id_to_piece(i)) for i in b_tokens.encode(text)]
    b = [(i, bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
    if not text or not b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
        return 0, 0, []
    groups, i, j, left, right = [], 0, 0, 0, 0
    while i < len(a):
        group = ([], [])
        while not group[0] or left != right:
            if left <= right:
                left += len(a[i][1])
                group[0].append(a[i][0])
                i += 1
            else:
                right += len(b[j][1])
                group[1].append(b[j][0])
                j += 1
        groups.append(group)
    return len(a), len(b), groups


def test_alignment_equals_a_direct_count(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    definition, model = open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read()
    found = align_tokens(docs, definition, model).select("doc_id", "alignment.*")
    wanted = [_direct(t or "") for t in TEXTS]
    links = [[(x, y) for a, b in groups for x in a for y in b] for _, _, groups in wanted]
    rows = Counter(pair for one in links for pair in set(one))
    most = {x: max(n for (x2, _), n in rows.items() if x2 == x) for x, _ in rows}
    out = weigh_links(found).orderBy("doc_id").collect()
    assert len(out) == len(TEXTS)
    for r, (n_a, n_b, groups), pairs in zip(out, wanted, links, strict=True):
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (n_a, n_b, len(groups), len(pairs)), r.doc_id
        assert r.groups == text, r.doc_id
        assert (r.n_best, r.count_sum) == (sum(rows[p] == most[p[0]] for p in pairs), sum(rows[p] for p in pairs)), r.doc_id
    assert sum(r.n_a > 0 for r in out) >= 9


def test_rare_links_are_weighed_like_common_ones(spark, monkeypatch):
    links = "array<struct<link:int,times:int>>"
    rows = [(1, [(65536 + 1, 2), (65536 + 2, 1), (-1, 1)], "a"), (1, [(65536 + 1, 1)], "b"), (None, [], "c"), (3, None, "d")]
    df = spark.createDataFrame(rows, f"doc_id long, links {links}, key string")
    got = []
    for common in (0, 1, 100):
        monkeypatch.setattr("logloom.llm.alignment.COMMON_LINKS", common)
        got.append(sorted(map(tuple, weigh_links(df).select("key", "n_best", "count_sum").collect())))
    assert got[0] == got[1] == got[2] == [("a", 3, 6), ("b", 1, 2), ("c", 0, 0), ("d", 0, 0)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    definition, model = open(FILES[0], encoding="utf-8").read(), open(FILES[1], "rb").read()
    assert weigh_links(align_tokens(docs, definition, model).select("doc_id", F.col("alignment.links"))).count() == 0

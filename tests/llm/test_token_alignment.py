import os
from bisect import bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from attrition.llm import token_alignment
from attrition.llm.token_alignment import align_documents, match_ends, weigh_links
from attrition.session import stored

ODD = [None, "", " ", "  ", "a", "a ", "a  b", " a\n b \n\nc\td ", "x  <|endoftext|> y<s>", "é ñ, “q” ß. 日本語", "a\x1c b\x85 c",
       "a▁b", "fi ﬁ é ​ x", "if (x) {\r\n  y();\r\n}\r\n", "word word word", "word word 　 z", "🙂 🙂🏽", "a" * 5000]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts, files):
    """Whole texts through both tokenizers, all pairs of tokens compared by their offsets."""
    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    letters = token_alignment._byte_letters()
    docs = []
    for text in texts:
        if not text:
            docs.append(([], [], [], []))
            continue
        ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        parts = ([bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if any(b"".join(p) != (" " + text).encode() for p in parts):
            docs.append(([], [], [], []))
            continue
        ends = [np.cumsum(list(map(len, p))).tolist() for p in parts]
        common = sorted(set(ends[0]) & set(ends[1]))
        groups = [tuple(",".join(map(str, side[bisect_right(stops, low):bisect_right(stops, high)]))
                        for side, stops in zip(ids, ends)) for low, high in zip([0, *common], common)]
        spans = [list(zip(side, [0, *stops], stops)) for side, stops in zip(ids, ends)]
        links, at = [], 0
        for i, s, e in spans[0]:
            while at < len(spans[1]) and spans[1][at][2] <= s:
                at += 1
            links += [(i, j) for j, s2, _ in spans[1][at:at + e - s] if s2 < e]
        docs.append((*ids, groups, links))
    counts = Counter(pair for *_, links in docs for pair in set(links))
    highest = defaultdict(int)
    for (i, _), n in counts.items():
        highest[i] = max(highest[i], n)
    return [(len(i), len(j), len(groups), ";".join("|".join(g) for g in groups), len(links),
             sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links)) for i, j, groups, links in docs]


def test_same_as_all_pairs(spark, make_docs, sf_small, files, monkeypatch):
    monkeypatch.setattr(token_alignment, "PART_BYTES", 50_000)
    texts = ODD + [r.text for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    docs = stored(align_documents(make_docs(list(enumerate(texts))).repartition(3), *files))
    weights = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in weigh_links(docs.drop("groups")).collect()}
    got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.groups, *weights[r.doc_id]) for r in docs.collect()}
    for n, want in enumerate(plain(texts, files)):
        assert got[n] == want, repr((texts[n] or "")[:60])


def test_repeated_and_missing_ids(spark, make_docs, files):
    docs = stored(align_documents(make_docs([(1, "one two"), (1, "one two"), (None, "one")]), *files))
    rows = sorted(weigh_links(docs).select("doc_id", "n_links", "count_sum").collect(), key=str)
    assert [tuple(r) for r in rows] == [(1, 2, 5), (1, 2, 5), (None, 1, 3)]
    assert weigh_links(stored(align_documents(make_docs([]), *files))).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_ends_match_in_any_order_of_runs(seed):
    rng = np.random.default_rng(seed)
    length = 3000
    common = np.sort(rng.choice(length, 400, replace=False)) + 1
    a, b = (np.unique(np.concatenate((common[::1 + seed % 3], rng.choice(length, 5 * seed) + 1, [length]))) for _ in range(2))
    links_a, links_b, last_a, last_b = match_ends(a, b)
    both = np.intersect1d(a, b)
    assert a[last_a].tolist() == b[last_b].tolist() == both.tolist()
    ends = np.union1d(a, b)
    assert sorted(zip(links_a, links_b)) == list(zip(np.searchsorted(a, ends), np.searchsorted(b, ends)))

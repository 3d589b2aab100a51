"""Alignment of two tokenizers against plain Python, on small made-up texts."""

import os
import random
from collections import Counter
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordermart.llm import token_alignment

SCHEMA = "doc_id long, text string, links string, n_a int"


@pytest.fixture(scope="module")
def files() -> list[str]:
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def groups_by_hand(texts: list[str], files: list[str]) -> list[list[tuple[list[int], list[int]]]]:
    """The ids of both kinds between the offsets at which tokens of both end."""
    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    letters = {v: k for k, v in token_alignment._byte_letters().items()}
    out = []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        spelled = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(second.id_to_piece, b))]
        if not text or b"".join(spelled) != (" " + text).encode():
            out.append([])
            continue
        assert "".join(a.tokens) == "".join(letters[x] for x in (" " + text).encode())
        ends_a, ends_b = [*accumulate(map(len, a.tokens))], [*accumulate(map(len, spelled))]
        ids, groups, start_a, start_b = a.ids, [], 0, 0
        stops_a, stops_b = ({end: i for i, end in enumerate(ends, 1)} for ends in (ends_a, ends_b))
        for end in sorted(set(ends_a) & set(ends_b)):
            stop_a, stop_b = stops_a[end], stops_b[end]
            groups.append((ids[start_a:stop_a], b[start_b:stop_b]))
            start_a, start_b = stop_a, stop_b
        out.append(groups)
    return out


def test_alignment(spark, files):
    rng = random.Random(5)
    words = ["hello", "Straße", "año", "你好", "\U0001f600", "1234567", "\n\n", "   ", "don't", "<|endoftext|>", "</s>", "antidisestablishment", "\t"]
    texts = [None, "", " ", "a", "▁", "x▁y", "\x00\x01", *(" ".join(rng.choices(words, k=rng.randrange(1, 30))) for _ in range(60))]
    texts += texts[-3:] + ["long words " * 30_000]
    docs = spark.createDataFrame([(None if i == 9 else i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA)
    aligned = token_alignment.align_tokens(docs, *files)
    found = {r.doc_id: r for r in token_alignment.rate_links(aligned).collect()}
    wanted = groups_by_hand(texts, files)
    counts = Counter((a[-1], b[-1]) for groups in wanted for a, b in groups)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(n, most.get(b, 0))
    assert len(found) == len(texts)
    for i, groups in enumerate(wanted):
        row, pairs = found[None if i == 9 else i], [(a[-1], b[-1]) for a, b in groups]
        assert row.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups), texts[i]
        assert (row.n_a, row.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert [divmod(x, token_alignment.ID_RANGE) for x in row.links] == pairs
        assert row.count_sum == sum(counts[p] for p in pairs)
        assert row.n_best == sum(counts[p] == most[p[1]] for p in pairs)


def test_no_texts(spark, files):
    none = token_alignment.align_tokens(spark.createDataFrame([], SCHEMA), *files)
    assert token_alignment.rate_links(none).count() == 0
    blank = token_alignment.align_tokens(spark.createDataFrame([(1, None, "x", 1)], SCHEMA), *files, digest=True)
    assert [tuple(r) for r in token_alignment.rate_links(blank).collect()] == [(1, 0, 0, [], "", 0, 0)]

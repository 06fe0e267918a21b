"""Token ids of texts with very long runs of white space."""

from __future__ import annotations

import base64

import pytest
import tiktoken

from rainfare.llm.byte_bpe import SPLIT_PATTERN, default_ranks, encoder, read_ranks


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(default_ranks("byte_bpe_multi_50k.tiktoken"))


def test_long_blanks_equal_the_plain_encoder(ranks):
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines())}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
    for blank in (" ", "\n", " \n", "　", "\x1f"):
        for before, after in (("", ""), ("a", "b"), ("?", "\n1"), (" ", "!"), ("", "\x1fz"), ("x\x1f", " y")):
            text = before + blank * 9000 + after + blank * 5000 + after
            assert encoder(ranks).encode(text) == plain(text), (blank, before, after)


def test_millions_of_blanks(ranks):
    tree = encoder(ranks)
    text = "b" + " " * 3_000_000 + "a"
    ids = tree.encode(text)
    assert tree.decode(ids) == text.encode()
    assert ids[-1:] == tree.encode(" a")

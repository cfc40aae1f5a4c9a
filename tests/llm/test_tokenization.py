import json
import os
import random
import re
import struct
import unicodedata
from itertools import pairwise, product
from pathlib import Path

import pytest
import tokenizers

from kerbside.llm import queries, tokenization
from kerbside.llm.token_automaton import TokenAutomaton
from tests.llm.support import (
    DOCS_SCHEMA,
    make_edge_case_docs,
    sample,
    get_sample_dir,
    sha256,
    with_extra_columns,
)
from tests.support import create_df, sort_rows, rows

STABLE_CHARS = re.findall(
    f"[{tokenization.STABLE_CHARACTERS}]", "".join(map(chr, range(0xD800)))
)
EDGE_CASE_TEXTS = [
    "It's THEY'RE we'll 'sx ''s 12345 ½ x²",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> </w>",
    "e\u0301 ΟΔΟΣ ǅ ẞ ﬁ \u212b \u1100\u1161 \u2028\u3000\u200b\ufeff\x1c\x85 \U00010d50\U0001e900 👩‍👩‍👧",
    "a" * 1001 + " " + "!" * 777 + " " + "ha" * 500,
]


def load_reference_tokenizer(name):
    return tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def tokenize_with_reference(name, docs):
    tokenizer = load_reference_tokenizer(name)
    for doc_id, text in docs:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield doc_id, len(ids), struct.pack(f"<{len(ids)}I", *ids), tokenizer.decode(
            ids, skip_special_tokens=False
        )


def apply_merges_in_order(tokens, merges):
    for left, right, merged in merges:
        while (left, right) in (pairs := list(pairwise(tokens))):
            i = pairs.index((left, right))
            tokens[i : i + 2] = [merged]
    return tokens


@pytest.mark.parametrize("shift", [0, 256], ids=["plain", "word ends"])
def test_automaton_matches_naive_bpe_for_random_merges(shift):
    for seed in range(60):
        rng, merges = random.Random(seed), []
        non_final_tokens = [0, 1]
        all_tokens = [0, 1, shift, shift + 1]
        for merged in range(512, 512 + seed % 20):
            merges.append(
                (rng.choice(non_final_tokens), rng.choice(all_tokens), merged)
            )
            all_tokens.append(merged)
            non_final_tokens += [merged] * (merges[-1][1] in non_final_tokens)
        automaton = TokenAutomaton(range(256), range(shift, shift + 256), merges)
        for word in (
            word for length in range(1, 9) for word in product((0, 1), repeat=length)
        ):
            assert automaton.encode(bytes(word)) == apply_merges_in_order(
                [*word[:-1], word[-1] + shift], merges
            )


@pytest.mark.parametrize("name", [queries.VOCABULARY, "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    random_texts = [
        "".join(chr(rng.choice([32, 97, rng.randrange(0xD800)])) for _ in range(80))
        for _ in range(200)
    ]
    stable_chars_text = " ".join(f"a{char}!{char}" for char in STABLE_CHARS)
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, *random_texts, stable_chars_text]),
        *make_edge_case_docs(),
    ]
    tokenizer = tokenization.Tokenizer.load(name)
    encoded = tokenization.encode(
        with_extra_columns(create_df(spark, DOCS_SCHEMA, docs), "token_ids", "decoded"),
        tokenizer,
    )
    actual = tokenization.decode(encoded, tokenizer).select(
        "doc_id", "n_tokens", "token_ids", "decoded"
    )
    assert rows(actual) == sort_rows(tokenize_with_reference(name, docs))
    assert (
        tokenization.round_trip(create_df(spark, DOCS_SCHEMA, []), tokenizer).collect()
        == []
    )


def test_stable_chars_are_nfc_normalized_and_non_combining():
    assert all(
        unicodedata.is_normalized("NFC", char) and not unicodedata.combining(char)
        for char in STABLE_CHARS
    )


def test_decode_skips_unknown_token_ids(spark):
    input_df = create_df(
        spark,
        "token_ids binary",
        [(None,), (struct.pack("<4I", 320, 70_000, 2**32 - 1, 321),)],
    )
    actual = tokenization.decode(
        input_df, tokenization.Tokenizer.load(queries.VOCABULARY)
    )
    assert rows(actual.select("decoded")) == [("",), ("a</w> b</w>",)]


def test_rejects_unsupported_config():
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY).read_bytes()
    )
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        tokenization.Tokenizer(config)


def test_token_digests_match_reference_on_sample(spark):
    tokenized = tokenize_with_reference(
        queries.VOCABULARY, sample("documents", "doc_id", "text")
    )
    expected = [
        (doc_id, n_tokens, sha256(ids), sha256(decoded))
        for doc_id, n_tokens, ids, decoded in tokenized
    ]
    assert rows(queries.token_digests(spark, get_sample_dir())) == sort_rows(expected)

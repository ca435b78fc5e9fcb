"""Tests comparing the word splitter and tokenizer with reference implementations."""

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.tasks import text_chunks
from rollbook.llm.tokenizer import Tokenizer, vocabulary_file
from rollbook.llm.words import Words, shingle_sets
from tests.llm.corpus import split_lowercase_words, make_edge_case_rows, generate_text

UNICODE_SPACES = "\x85\xa0     　"
TEXT_FRAGMENTS = [
    *"aZ9.,'é語\x00\x1c\t\r\n",
    *UNICODE_SPACES,
    " ",
    " ",
    "  ",
    "'s",
    "abcdefgh",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
    max_size=6,
)


def split(values, offsets) -> list[list]:
    return [values[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_hashes_are_equal_iff_words_are_equal(texts):
    words = Words.of(pa.array(texts))
    assert split(words.strings(), words.offsets) == [
        split_lowercase_words(text) for text in texts
    ]
    strings = words.strings().to_pylist()
    hashes = words.hashes().tolist()
    assert len(set(strings)) == len(set(hashes)) == len(set(zip(strings, hashes)))


@settings(deadline=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_overlap_matches_word_ngram_overlap(texts, width):
    def ngrams(words):
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    def intersection_sizes(sets):
        return [len(set(left) & set(right)) for left in sets for right in sets]

    expected = intersection_sizes(
        [ngrams(split_lowercase_words(text)) for text in texts]
    )
    assert intersection_sizes(split(*shingle_sets(pa.array(texts), width))) == expected


@settings(deadline=None, max_examples=400)
@given(texts=TEXTS)
def test_cached_fragment_encoding_matches_full_text_encoding(
    vocabulary, plain_ids, texts
):
    assert split(*Tokenizer(vocabulary, 1).encode(pa.array(texts))) == [
        [*plain_ids(text), 1] for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(vocabulary, plain_ids, monkeypatch):
    monkeypatch.setattr("rollbook.llm.tokenizer.MAX_REMEMBERED", 50)
    for text in [
        generate_text(1, 500),
        generate_text(2, 500),
        generate_text(1, 500),
        *(text or "" for _, text, _ in make_edge_case_rows()),
    ]:
        assert Tokenizer(vocabulary, 2).encode(pa.array([text]))[0].tolist() == [
            *plain_ids(text),
            2,
        ]


def test_token_ids_match_reference_tokenizer_for_arbitrary_characters(
    vocabulary, plain_ids
):
    texts = [
        f"{char} the{char}ory {char}{char} {char}s" for char in map(chr, range(0x600))
    ]
    assert split(*Tokenizer(vocabulary, 1).encode(pa.array(texts))) == [
        [*plain_ids(text), 1] for text in texts
    ]


@pytest.mark.parametrize(
    "merges, ignore_merges, added",
    [([("b", "Ā")], False, []), ([], True, []), ([], False, ["ba"])],
)
def test_words_are_not_concatenated_when_token_ids_would_change(
    tmp_path, merges, ignore_merges, added
):
    # Build a synthetic vocabulary for this test.
    tokens = [
        *sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet()),
        "ab",
        *map("".join, merges),
    ]
    model = tokenizers.models.BPE(
        {token: n for n, token in enumerate(tokens)},
        merges,
        ignore_merges=ignore_merges,
    )
    reference = tokenizers.Tokenizer(model)
    path = str(tmp_path / "vocabulary.json")
    reference.pre_tokenizer = tokenizers.pre_tokenizers.ByteLevel(
        add_prefix_space=False
    )
    reference.add_tokens(added)
    reference.save(path)
    assert Tokenizer(path, 0).encode(pa.array(["ab bab b"]))[0].tolist() == [
        *reference.encode("ab bab b").ids,
        0,
    ]


def test_other_vocabularies_fall_back_to_full_text_encoding():
    path = vocabulary_file("word_bpe_49k.json")
    texts = ["", "Some  words, and MORE.", generate_text(3, 50)]
    reference = tokenizers.Tokenizer.from_file(path)
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert split(*Tokenizer(path, 0).encode(pa.array(texts))) == expected


def test_special_tokens_can_be_encoded_as_plain_text(vocabulary):
    ids, _ = Tokenizer(vocabulary, 50256, special_tokens_as_text=True).encode(
        pa.array(["a <|endoftext|> b"])
    )
    assert ids.tolist().count(50256) == 1


@pytest.mark.parametrize("size", [1, 10, 1000])
def test_chunking_keeps_texts_intact_and_in_order(size):
    texts = ["", "abc", "x" * 50, "", "", "defgh", "i"]
    chunks = list(text_chunks([pa.record_batch({"text": texts})], size))
    assert [
        text for chunk in chunks for text in chunk["text"].to_pylist()
    ] == texts and all(map(len, chunks))

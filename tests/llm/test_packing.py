from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm import packing, queries
from reelhouse.llm.packing import (
    load_tokenizer,
    find_optimal_bucket_lengths,
    pack_documents,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    make_documents,
    random_text,
    make_dataframe,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


def unpack_sequences(sequences: list, tokenizer) -> Counter:
    """Decode the packed sequences and count the occurrences of each ``(doc_id, text)``."""
    tokens_by_copy = defaultdict(list)
    for row in sorted(sequences, key=lambda row: row.part):
        token_ids = np.frombuffer(row.tokens, tokenizer.dtype).tolist()
        assert (
            len(token_ids) == row.n_tokens == row.bucket_length - row.padding
            and row.padding >= 0
        )
        tokens_by_copy[row.doc_id, row.copy] += token_ids
    assert all(
        token_ids.pop() == tokenizer.end_of_text
        for token_ids in tokens_by_copy.values()
    )
    decode = tokenizer.encoding().decode
    return Counter(
        (doc_id, decode(token_ids)) for (doc_id, _), token_ids in tokens_by_copy.items()
    )


def assert_full_batches(sequences: list, batch_tokens: int) -> None:
    batches = defaultdict(list)
    for row in sequences:
        batches[row.batch_id, row.bucket_length].append(row.slot)
    assert sorted(batch_id for batch_id, _ in batches) == list(range(len(batches)))
    for (batch_id, length), slots in batches.items():
        assert (
            sorted(slots) == list(range(len(slots)))
            and len(slots) * length <= batch_tokens
        )
        assert (
            len(slots) == batch_tokens // length
            or (batch_id + 1, length) not in batches
        )


def encode_texts(texts: list[str | None], tokenizer) -> list[list[int]]:
    columns = {"doc_id": np.arange(len(texts)), "text": pa.array(texts, pa.string())}
    token_ids = [[] for _ in texts]
    for batch in tokenizer.sequences([pa.record_batch(columns)], max_length=7):
        for row in batch.to_pylist():
            token_ids[row["doc_id"]] += np.frombuffer(
                row["tokens"], tokenizer.dtype
            ).tolist()
    return token_ids


def test_word_level_encoding_matches_full_text_encoding(tokenizer):
    random = Random(0)
    encode = tokenizer.encoding().encode_ordinary
    fragments = [
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\xa0",
        "\0",
        "'",
        "s",
        "the",
        "é",
        "語",
        "12",
        "!",
        "😀",
    ]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(30))) for _ in range(5_000)
    ]
    assert encode_texts(texts, tokenizer) == [
        [*encode(text), tokenizer.end_of_text] for text in texts
    ]
    assert encode_texts([None, ""], tokenizer) == [[tokenizer.end_of_text]] * 2


def test_long_word_encoding_is_independent_of_other_texts_in_batch(tokenizer):
    text = "one " + "".join(Random(0).choices("abcdefgh", k=25_000)) + " two"
    assert encode_texts(["one two three four", text], tokenizer)[1:] == encode_texts(
        [text], tokenizer
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_bucket_lengths_minimize_padding(histogram, n_buckets):
    def total_padding(buckets) -> int:
        return sum(
            n * min(b - size for b in buckets if b >= size)
            for size, n in histogram.items()
        )

    *shorter_lengths, max_length = sorted(histogram)
    candidates = combinations(shorter_lengths, min(n_buckets - 1, len(shorter_lengths)))
    bucket_lengths = find_optimal_bucket_lengths(histogram, n_buckets)
    assert len(bucket_lengths) <= n_buckets
    assert total_padding(bucket_lengths) == min(
        total_padding([*candidate, max_length]) for candidate in candidates
    )


def test_sample_corpus_round_trips(spark, data_dir, tokenizer):
    sequences = queries.training_batches(spark, data_dir).collect()
    texts = (
        queries.read(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert unpack_sequences(sequences, tokenizer) == Counter(map(tuple, texts))
    assert_full_batches(sequences, 65_536)
    histogram = Counter(row.n_tokens for row in sequences)
    assert sorted(
        {row.bucket_length for row in sequences}
    ) == find_optimal_bucket_lengths(histogram, 16)


def test_handles_edge_case_rows(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(packing, "COPIES_PER_ROW", 7)
    texts = [
        None,
        "",
        "<|endoftext|> 😀",
        random_text(Random(0), 40_000),
        "a" * 50_000,
        " " * 30_000,
    ]
    rows = [*enumerate(texts), *[(9, "the same row")] * 200, *[(None, "no id")] * 2]
    documents = with_conflicting_columns(make_dataframe(spark, DOCUMENT_SCHEMA, rows))
    sequences = pack_documents(
        documents, tokenizer, 100, n_buckets=3, batch_tokens=350
    ).collect()
    assert unpack_sequences(sequences, tokenizer) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert_full_batches(sequences, 350)


def test_handles_empty_input(spark, tokenizer):
    assert pack_documents(make_documents(spark, []), tokenizer).collect() == []

"""Test lossless round trips of directly addressable codes and token files, using synthetic texts."""

import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import queries
from riskloom.llm.addressable_codes import AddressableCodes, find_optimal_widths
from riskloom.llm.token_files import TokenFiles, TokenShard
from tests.helpers import collect_records, query_records
from tests.llm.corpus import generate_text, table, with_conflicting_columns


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        queries.EOS_TOKEN_ID,
    ]


def write(docs_df, folder, shard_tokens=500):
    return TokenFiles.write(
        docs_df,
        str(folder),
        queries.load_production_encoder(),
        queries.EOS_TOKEN_ID,
        shard_tokens,
    )


def generate_skewed_values(count):
    return np.minimum(np.random.default_rng(1).zipf(1.3, count) - 1, 2**32 - 1)


@given(
    st.lists(
        st.integers(0, 3) | st.integers(0, 300) | st.integers(0, 2**32 - 1),
        max_size=600,
    ),
    st.randoms(),
)
@settings(deadline=None)
def test_codes_support_random_access_and_range_reads(values, rng):
    sections = [
        section.view("u1")
        for section in AddressableCodes.encode(np.array(values, np.uint32)).sections()
    ]
    codes = AddressableCodes.from_sections(sections)
    indices = rng.sample(range(len(values)), len(values))
    assert codes.at(np.array(indices, int)).tolist() == [values[i] for i in indices]
    start, end = sorted(rng.choices(range(len(values) + 1), k=2))
    assert codes.between(start, end).tolist() == values[start:end]


@pytest.mark.parametrize("count", [255, 256, 257, 200_000])
def test_skewed_values_are_encoded_in_multiple_levels(count):
    values = generate_skewed_values(count)
    codes = AddressableCodes.encode(values)
    assert len(codes.levels) > 2
    assert (
        codes.at(np.arange(count)).tolist()
        == codes.between(0, count).tolist()
        == values.tolist()
    )
    assert codes.between(count, count).tolist() == []


def test_bit_widths_adapt_to_value_distribution():
    assert find_optimal_widths(np.arange(2**10)) == (10,)
    assert find_optimal_widths(np.array([1] * 999 + [2**20])) == (1, 20)
    assert (
        sum(
            section.nbytes
            for section in AddressableCodes.encode(
                generate_skewed_values(100_000)
            ).sections()
        )
        < 125_000
    )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, ids_of):
    rows = [
        (-5, None),
        (2**62, ""),
        (None, "no id"),
        (7, "twice"),
        (7, "twice"),
        (8, "Ünï <|endoftext|> 日本語"),
    ]
    rows += [
        (9, generate_text(0, 60_000)),
        *((100 - i, generate_text(i, 40)) for i in range(60)),
    ]
    docs_df = with_conflicting_columns(table(spark, rows)).selectExpr(
        "*", "0 AS tokens", "0 AS content"
    )
    actual = sorted(
        collect_records(write(docs_df, tmp_path / "ids").documents()),
        key=lambda row: row["start"],
    )
    expected = [
        (doc_id, ids_of(text))
        for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    ]
    assert [
        (row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist()) for row in actual
    ] == expected
    assert [row["start"] + row["n_tokens"] for row in actual] == list(
        accumulate(len(ids) for _, ids in expected)
    )


def test_token_lookup_via_spark_and_memory_mapped_files(
    spark, tmp_path, ids_of, either_path
):
    rows = [(doc_id, generate_text(doc_id, 50)) for doc_id in range(40)]
    token_ids = [token for _, text in rows for token in ids_of(text)]
    token_files = write(table(spark, rows), tmp_path / "ids")
    positions = [
        *range(0, len(token_ids), 7),
        7,
        len(token_ids) - 1,
        len(token_ids),
        -1,
        None,
    ]
    tokens_df = token_files.tokens_at(
        table(spark, [(position,) for position in positions], "position long")
    )
    assert sorted(map(tuple, tokens_df.collect())) == [
        (i, token_ids[i]) for i in sorted(set(positions[:-3]))
    ]

    manifest = collect_records(token_files.manifest())
    assert len(manifest) > 5 and sum(row["tokens"] for row in manifest) == len(
        token_ids
    )
    for row in manifest:
        (path,) = (tmp_path / "ids").glob(f"shards/shard={row['shard']}/*/part-*")
        shard = TokenShard.from_buffer(np.memmap(path, mode="r"))
        assert (
            shard.tokens_at(range(len(shard))[::-1])[::-1].tolist()
            == token_ids[row["shard_start"] :][: row["tokens"]]
        )
    with pytest.raises(IndexError):
        shard.tokens_at([len(shard)])
    with pytest.raises(ValueError, match="cut off"):
        TokenShard.from_buffer(path.read_bytes()[:-40])


def test_handles_empty_input_and_rejects_incomplete_token_files(spark, tmp_path):
    assert collect_records(write(table(spark, []), tmp_path / "ids").documents()) == []
    with pytest.raises(FileNotFoundError, match="no complete set"):
        TokenFiles(spark, str(tmp_path / "elsewhere")).documents()


def test_stored_corpus_matches_tokenizer_output(spark, data_dir, ids_of):
    expected, offset = [], 0
    for row in query_records(
        data_dir, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    ):
        ids = np.array(ids_of(row["text"]), "<u4")
        expected.append((row["doc_id"], offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(map(tuple, queries.addressable_token_ids(spark, data_dir).collect()))
        == expected
    )

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from farelake.llm import token_store, tokenization
from farelake.llm.queries import (
    PACKING_TOKENIZER,
    STORE_TOKENIZER,
    resolve_tokenizer_path,
)
from farelake.llm.tokenization import ID_TYPE, Encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_df,
    random_prose,
    with_conflicting_columns,
)

_TEXT_FRAGMENTS = [*"ab Z.,\n\t'1", "  ", "'s", "É", "ß", "e\u0301"]
_TEXT_FRAGMENTS += [
    "\u00a0",
    "\u2003",
    "\u3000",
    "\x85",
    "\x1f",
    "İΣ",
    "😀",
    "<|endoftext|>",
]


def _split_by_offsets(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("special_as_text", [False, True])
@pytest.mark.parametrize("name", [STORE_TOKENIZER, PACKING_TOKENIZER])
def test_piecewise_encoding_matches_reference_tokenizer(
    name, special_as_text, monkeypatch
):
    monkeypatch.setattr(tokenization, "REMEMBERED_BYTES", 5_000)
    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = special_as_text
    encoder = Encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), special_as_text
    )

    @settings(max_examples=300, deadline=None, database=None)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20
            ).map("".join),
            max_size=5,
        )
    )
    def assert_matches_reference(texts):
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert (
            _split_by_offsets(*encoder.encode(pa.array(texts, pa.string()))) == expected
        )

    assert_matches_reference()


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    texts = ["one, two. three", "", "one, two. three"]
    assert _split_by_offsets(*Encoder(tokenizer.to_str()).encode(pa.array(texts))) == [
        tokenizer.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_shard_supports_random_access_reads(tmp_path, plane_bits):
    ids = np.random.default_rng(0).integers(2**32, size=1_003, dtype=np.uint32)
    writer = token_store.ShardWriter(str(tmp_path), "shard.bin", 100, plane_bits)
    for batch in np.split(ids, [0, 7, 100, 450]):
        writer.append(batch)
    writer.close()
    reader = token_store.ShardReader(str(tmp_path), "shard.bin")
    for offset, count in [(0, 1_003), (99, 2), (1_000, 3), (500, 0), (200, 100)]:
        assert (
            reader.read(offset, count).tolist() == ids[offset : offset + count].tolist()
        )
    with pytest.raises(IndexError):
        reader.read(1_000, 4)


def test_detects_corrupt_and_truncated_shards(tmp_path):
    writer = token_store.ShardWriter(str(tmp_path), "shard.bin", 100, 8)
    writer.append(np.arange(100, dtype=ID_TYPE))
    writer.close()
    shard_bytes = (tmp_path / "shard.bin").read_bytes()
    # Deliberately corrupt two copies: flip a bit in one and truncate the other.
    (tmp_path / "flipped.bin").write_bytes(
        shard_bytes[:30] + bytes([shard_bytes[30] ^ 1]) + shard_bytes[31:]
    )
    (tmp_path / "short.bin").write_bytes(shard_bytes[:-1])
    with pytest.raises(zstandard.ZstdError):
        token_store.ShardReader(str(tmp_path), "flipped.bin").read(0, 1)
    with pytest.raises(ValueError, match="not a complete"):
        token_store.ShardReader(str(tmp_path), "short.bin")


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_store_round_trips_documents_in_key_order(spark, tmp_path, plane_bits):
    rng = random.Random(10)
    store_path = str(tmp_path / "my store")
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(rng, rng.randint(1, 300)) for _ in range(200)),
    ]
    rows = [
        (None, "no key"),
        *((index * 3 - 50, text) for index, text in enumerate(texts)),
    ] + [(9_999, "twice")] * 2
    shuffled_df = with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rng.sample(rows, len(rows))),
        "ids",
        "start",
    )
    write_options = {
        "plane_bits": plane_bits,
        "chunk_ids": 4_096,
        "shard_text_bytes": 200_000,
    }
    token_store.write_token_store(
        shuffled_df,
        store_path,
        resolve_tokenizer_path(STORE_TOKENIZER),
        1,
        **write_options,
    )

    reference_tokenizer = Tokenizer.from_file(resolve_tokenizer_path(STORE_TOKENIZER))
    expected = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for _, text in rows
    ]
    actual = (
        token_store.read_token_store(spark, store_path)
        .toArrow()
        .sort_by("start")
        .to_pydict()
    )
    assert actual["doc_id"] == [key for key, _ in rows]
    assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in actual["ids"]] == expected
    assert actual["start"] == np.cumsum([0, *map(len, expected)])[:-1].tolist()
    shards = list(Path(store_path, "shards").glob("*.bin"))
    assert len(shards) > 2
    assert sum(shard.stat().st_size for shard in shards) < 2 * sum(actual["n_tokens"])


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    token_store.write_token_store(
        documents(spark, []), str(tmp_path), resolve_tokenizer_path(STORE_TOKENIZER), 1
    )
    assert token_store.read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        token_store.write_token_store(
            documents(spark, ["new"]),
            str(tmp_path),
            resolve_tokenizer_path(STORE_TOKENIZER),
            1,
        )

"""Byte-pair encode a corpus using a lookup table of its distinct words, and decode it using a vocabulary table."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder

from wattledger.functions.sql import with_columns, aggregate_by
from wattledger.llm.common.arrays import (
    get_bytes_and_offsets,
    to_column_dict,
    map_slices,
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
    flatten_lists,
)
from wattledger.llm.common.rows import ROW_KEY, ROW_KEY_DDL, with_row_key
from wattledger.llm.common.word_tables import (
    MAX_FREQUENT_WORDS,
    LOOKUP_BYTES,
    collect_frequent_words,
    lookup_word_indices,
)
from wattledger.llm.common.workspace import Workspace, persist_result

_WORD_SEPARATORS = b" \t\n\r"
_ENCODE_SLICE_BYTES = 2**16
_TOKEN_ID_DTYPE = np.dtype("<i4")


def encode(
    documents_df: DataFrame,
    tokenizer_path: Path | str,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, token ``ids`` and their little-endian 32-bit form ``packed_ids``.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding. The tokenizer must
    discard whitespace, so that a word's ids do not depend on adjacent words.

    Tasks split the texts into words, each distinct word is encoded once, and the ids are joined back by position.
    ``max_frequent_words`` limits how much of the word table is broadcast and does not affect the result.
    Null, empty and blank texts produce no tokens. Rows with a null or duplicate id are encoded normally.

    ``and_decode`` also adds the output of ``decode``, avoiding a pass through a second Python worker.
    """
    tokenizer = _load_word_tokenizer(tokenizer_path)
    texts_df = with_row_key(documents_df)
    broadcast = documents_df.sparkSession.sparkContext.broadcast
    with Workspace(documents_df.sparkSession) as workspace:
        with Workspace(documents_df.sparkSession) as temp_workspace:
            words_df = temp_workspace.keep(
                _encode_words(_count_words(texts_df), tokenizer)
            )
            frequent_words = collect_frequent_words(words_df, max_frequent_words)
            frequent_words_bc = broadcast(frequent_words["word"])
            rare_df = _find_rare_occurrences(texts_df, frequent_words_bc).join(
                words_df, "word"
            )
            rare_df = workspace.keep(rare_df.select(*ROW_KEY, "position", "ids"))
        ordered_ids_expr = "sort_array(collect_set(struct(position, ids))).ids"
        rare_ids_df = persist_result(
            aggregate_by(rare_df, ROW_KEY, rare_ids=ordered_ids_expr)
        )
    pieces_bc = broadcast(_load_piece_table(tokenizer_path)) if and_decode else None
    return _assemble_token_ids(
        _dictionary_encode(texts_df, frequent_words_bc).join(
            rare_ids_df, ROW_KEY, "left"
        ),
        broadcast(frequent_words["ids"]),
        pieces_bc,
    )


def decode(encoded_df: DataFrame, tokenizer_path: Path | str) -> DataFrame:
    """Replace the ``ids`` column with ``decoded``, the detokenized text including special tokens.

    The vocabulary table is broadcast, and each task hash-joins its ids to it without exploding the arrays. This avoids
    a shuffle and preserves token order. Unknown and null ids are skipped; a null or empty array decodes to an empty
    string. Other columns pass through, except that an existing ``decoded`` column is overwritten.
    """
    pieces_bc = encoded_df.sparkSession.sparkContext.broadcast(
        _load_piece_table(tokenizer_path)
    )

    def decode_ids(batch: pa.RecordBatch) -> dict:
        return {
            **to_column_dict(batch),
            "decoded": _decode_pieces(batch["ids"], *pieces_bc.value),
        }

    encoded_df = with_columns(
        encoded_df.drop("decoded"), ids="nvl(CAST(ids AS ARRAY<INT>), array())"
    )
    return map_slices(
        encoded_df,
        decode_ids,
        with_columns(encoded_df, decoded="string(NULL)").drop("ids").schema.toDDL(),
    )


def _load_piece_table(path: Path | str) -> tuple[pa.RecordBatch, Decoder | None]:
    tokenizer = Tokenizer.from_file(str(path))
    pieces, ids = zip(*tokenizer.get_vocab().items())
    return (
        pa.record_batch({"id": pa.array(ids, pa.int32()), "piece": pieces}),
        tokenizer.decoder,
    )


def _decode_pieces(
    id_lists: pa.ListArray, vocab: pa.RecordBatch, decoder: Decoder | None
) -> pa.Array:
    ids, offsets = flatten_lists(id_lists)
    matches = pc.index_in(ids, vocab["id"])
    match_offsets = lengths_to_offsets(
        matches.is_valid().to_numpy(zero_copy_only=False)
    )
    pieces = to_list_array(
        vocab["piece"].take(matches.drop_null()), match_offsets[offsets]
    )
    return (
        pc.binary_join(pieces, " ")
        if decoder is None
        else pa.array(map(decoder.decode, pieces.to_pylist()))
    )


def _load_word_tokenizer(path: Path | str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    whitespace_probe = tokenizer.encode(" one \t two\r\n", add_special_tokens=False)
    if (
        whitespace_probe.ids
        != tokenizer.encode(
            ["one", "two"], is_pretokenized=True, add_special_tokens=False
        ).ids
    ):
        raise ValueError(
            f"{path} encodes white space, so it cannot be applied word by word"
        )
    return tokenizer


def _count_words(texts_df: DataFrame) -> DataFrame:
    def count_words(batch: pa.RecordBatch) -> dict:
        words, _ = split_words(batch["text"], _WORD_SEPARATORS)
        return dict(zip(("word", "occurrences"), words.value_counts().flatten()))

    counts_df = map_slices(
        texts_df.select("text"),
        count_words,
        "word string, occurrences bigint",
        LOOKUP_BYTES,
    )
    return aggregate_by(counts_df, ["word"], occurrences="sum(occurrences)")


def _encode_words(words_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add each word's ``ids`` as packed binary, because a short array takes several times the space of its elements."""
    # Broadcast the tokenizer so it is loaded once per worker rather than once per task.
    tokenizer_bc = words_df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode_words(batch: pa.RecordBatch) -> dict:
        tokens = tokenizer_bc.value.encode(
            batch["word"].to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(tokens.word_ids, np.arange(len(batch) + 1))
        return {
            **to_column_dict(batch),
            "ids": _pack_token_ids(np.array(tokens.ids, _TOKEN_ID_DTYPE), offsets),
        }

    return map_slices(
        words_df,
        encode_words,
        "word string, occurrences bigint, ids binary",
        _ENCODE_SLICE_BYTES,
    )


def _find_rare_occurrences(
    texts_df: DataFrame, frequent_words_bc: Broadcast
) -> DataFrame:
    """Return each occurrence of a ``word`` missing from ``frequent_words_bc``, with its row key and ``position``."""

    def find_rare_words(batch: pa.RecordBatch) -> dict:
        words, offsets = split_words(batch["text"], _WORD_SEPARATORS)
        rare_indices = np.flatnonzero(
            lookup_word_indices(words, frequent_words_bc.value) < 0
        )
        row_indices = offsets_to_row_indices(offsets)[rare_indices]
        keys = to_column_dict(batch.select(ROW_KEY).take(row_indices))
        return {
            **keys,
            "position": rare_indices - offsets[row_indices],
            "word": words.take(rare_indices),
        }

    return map_slices(
        texts_df,
        find_rare_words,
        f"{ROW_KEY_DDL}, position int, word string",
        LOOKUP_BYTES,
    )


def _dictionary_encode(texts_df: DataFrame, frequent_words_bc: Broadcast) -> DataFrame:
    """Encode each text as frequent-word indices (``places``), which are cheaper to shuffle than text or token ids."""

    def index_words(batch: pa.RecordBatch) -> dict:
        words, offsets = split_words(batch["text"], _WORD_SEPARATORS)
        return {
            **to_column_dict(batch),
            "places": to_list_array(
                lookup_word_indices(words, frequent_words_bc.value), offsets
            ),
        }

    return map_slices(
        texts_df,
        index_words,
        f"doc_id bigint, {ROW_KEY_DDL}, places array<int>",
        LOOKUP_BYTES,
    )


def _assemble_token_ids(
    texts_df: DataFrame, frequent_ids_bc: Broadcast, pieces_bc: Broadcast | None
) -> DataFrame:
    """Merge the token ids of frequent and rare words in document order, and decode them if ``pieces_bc`` is given."""

    def assemble(batch: pa.RecordBatch) -> dict:
        word_indices, offsets = flatten_lists(batch["places"])
        word_indices = word_indices.to_numpy()
        is_rare = word_indices < 0
        lookup = pa.concat_arrays([frequent_ids_bc.value, batch["rare_ids"].flatten()])
        data, word_offsets = get_bytes_and_offsets(
            lookup.take(
                np.where(
                    is_rare,
                    len(frequent_ids_bc.value) + is_rare.cumsum() - 1,
                    word_indices,
                )
            )
        )
        ids = data.view(_TOKEN_ID_DTYPE)
        doc_offsets = word_offsets[offsets] // _TOKEN_ID_DTYPE.itemsize
        encoded = {
            "doc_id": batch["doc_id"],
            "ids": to_list_array(ids, doc_offsets),
            "packed_ids": _pack_token_ids(ids, doc_offsets),
        }
        return encoded | (
            {"decoded": _decode_pieces(encoded["ids"], *pieces_bc.value)}
            if pieces_bc
            else {}
        )

    schema = "doc_id bigint, ids array<int>, packed_ids binary" + (
        ", decoded string" if pieces_bc else ""
    )
    texts_df = texts_df.selectExpr(
        "doc_id", "places", "nvl(rare_ids, array()) AS rare_ids"
    )
    return map_slices(texts_df, assemble, schema, LOOKUP_BYTES // 4)


def _pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer((offsets * _TOKEN_ID_DTYPE.itemsize).astype(np.int32)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)

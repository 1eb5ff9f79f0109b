"""Encode documents to SentencePiece token ids and decode them, each in a single pass without a shuffle."""

import os
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from parcelcast.llm.batches import with_arrow_columns
from parcelcast.llm.unigram import UnigramModel
from parcelcast.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"


def load_model(path: str | None = None) -> UnigramModel:
    """Load a SentencePiece model file, defaulting to ``$TOKENIZER_DIR/piece_bpe_32k.model``.

    BPE models store merge ranks instead of log probabilities. The ranks are converted to log scores using Zipf's law,
    so the segmentation is valid for that vocabulary but may differ from the one BPE merges would produce.
    """
    processor = SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    )
    special_checks = (
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
        processor.is_byte,
    )
    ids = [
        token_id
        for token_id in range(len(processor))
        if not any(check(token_id) for check in special_checks)
    ]
    scores = np.array(processor.get_score(ids))
    if (scores == scores.round()).all():
        frequencies = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
        scores = np.log(frequencies / frequencies.sum()).astype(np.float32)
    byte_ids = processor.piece_to_id([f"<0x{byte:02X}>" for byte in range(256)])
    pieces = dict(zip(ids, zip(processor.id_to_piece(ids), scores)))
    return UnigramModel.of(
        pieces,
        processor.unk_id(),
        byte_ids if all(processor.is_byte(byte_ids)) else (),
        len(processor),
    )


def encode_documents(
    docs: DataFrame, model: UnigramModel, verify: bool = False
) -> DataFrame:
    """Replace the ``text`` column with ``token_ids`` and ``n_tokens``. Null and empty texts produce no tokens.

    If ``verify`` is set, add a ``round_trips`` column indicating whether the ids decode to the original text. Other
    columns pass through unless their names conflict with an output column.
    """
    output_schema = "token_ids array<int>, n_tokens long" + (
        ", round_trips boolean" if verify else ""
    )
    return with_arrow_columns(
        docs, ["text"], partial(_encode_batch, model, verify), output_schema
    )


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Replace the ``token_ids`` column with the decoded ``text``. A null list decodes to an empty string."""
    return with_arrow_columns(
        encoded,
        ["token_ids"],
        lambda token_ids: [model.decode(token_ids)],
        "text string",
    )


def _encode_batch(model: UnigramModel, verify: bool, texts: pa.Array) -> list[pa.Array]:
    token_ids = model.encode(texts)
    round_trip_columns = (
        [pc.equal(model.decode(token_ids), texts.fill_null(""))] if verify else []
    )
    return [token_ids, pc.list_value_length(token_ids), *round_trip_columns]

"""SentencePiece encoding and decoding of DataFrame columns, using the transducers in ``transducers.py``."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wearline.llm.batches import annotate
from wearline.llm.chunks import broadcast_file_loader
from wearline.llm.transducers import PieceTransducer


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add token ``ids``, their count ``n_pieces``, and ``round_trips``: whether decoding reproduces the text.

    The round trip fails if the model's normaliser changes the text, or the text contains the whitespace marker itself.
    Null text produces nulls and empty text produces no ids. There is no length limit, and encoding is deterministic:
    ties between equal-cost paths go to the one with the longer last piece. The columns in ``keep`` (all by default) are
    passed through, but any that shares a name with an output column is replaced. An empty input produces an empty
    output. There is no shuffle, and each worker segments a common word only once.
    """
    get_transducer = broadcast_file_loader(
        docs.sparkSession, model_file, PieceTransducer
    )

    def encode(texts: pa.Array) -> tuple[pa.Array, ...]:
        ids = get_transducer().encode(texts)
        return (
            ids,
            pc.list_value_length(ids),
            pc.equal(get_transducer().decode(ids), texts.cast(pa.string())),
        )

    return annotate(
        docs, text, "ids array<int>, n_pieces long, round_trips boolean", encode, keep
    )


def decode_pieces(
    df: DataFrame, model_file: str, ids: str = "ids", keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode token id arrays into a ``decoded`` text column. Null arrays give null, and empty arrays an empty string.

    Control ids are skipped, null or out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 bytes decode
    to the replacement character. Columns are passed through as in ``encode_pieces``.
    """
    get_transducer = broadcast_file_loader(df.sparkSession, model_file, PieceTransducer)
    return annotate(
        df, ids, "decoded string", lambda batch: [get_transducer().decode(batch)], keep
    )

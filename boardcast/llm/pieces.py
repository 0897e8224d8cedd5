"""SentencePiece encoding with source byte offsets for each piece, and decoding.

Texts are normalised here so that their alignment to the source is known. The ``sentencepiece``
library only segments the normalised words, and piece boundaries are then mapped back through the
alignment. Encoding and decoding are both row-wise transformations and need no shuffle.
"""

import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from boardcast.llm.arrays import counts_to_offsets, concat_ranges
from boardcast.llm.documents import with_struct_fields
from boardcast.llm.normalization import SPACE, SPACE_MARK, Normalizer
from boardcast.llm.texts import Texts, build_list_array, make_text_udf

# Each distinct word is segmented once per chunk, so larger chunks than usual are more efficient.
ENCODING_CHUNK_BYTES = 2**21


class Tokenizer:
    """Batch encoder and decoder built from a serialised SentencePiece model."""

    def __init__(self, serialized: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        piece_types = model.SentencePiece
        normalizer_spec = model.normalizer_spec
        trainer_spec = model.trainer_spec
        if (
            trainer_spec.treat_whitespace_as_suffix
            or model.denormalizer_spec.precompiled_charsmap
        ):
            raise ValueError(
                "models with trailing space marks or a denormaliser are not read"
            )
        reserved = [
            entry.piece.encode()
            for entry in model.pieces
            if entry.type == piece_types.USER_DEFINED
        ]
        self.normalizer = Normalizer(
            normalizer_spec.precompiled_charsmap,
            normalizer_spec.add_dummy_prefix,
            normalizer_spec.remove_extra_whitespaces,
            reserved,
        )
        normalizer_spec.precompiled_charsmap = b""
        normalizer_spec.add_dummy_prefix = normalizer_spec.remove_extra_whitespaces = (
            False
        )
        self._segmenter = SentencePieceProcessor(model_proto=model.SerializeToString())

        special_surfaces = {
            piece_types.CONTROL: b"",
            piece_types.UNKNOWN: trainer_spec.unk_surface.encode(),
        }
        surfaces = [
            (
                bytes.fromhex(entry.piece[3:5])
                if entry.type == piece_types.BYTE
                else special_surfaces.get(
                    entry.type, entry.piece.encode().replace(SPACE_MARK, b" ")
                )
            )
            for entry in model.pieces
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._sizes = np.array([len(surface) for surface in surfaces])
        self._opens_word = np.array(
            [entry.piece.startswith("▁") for entry in model.pieces]
        )
        self._words_are_independent = (
            trainer_spec.model_type == trainer_spec.BPE
            and not any(re.search("[^▁]▁", entry.piece) for entry in model.pieces)
        )

    def _segment(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Segment normalised texts and return the piece ids and their lengths in bytes."""
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        if self._words_are_independent:
            is_boundary[1:-1] = (texts.data[1:] == SPACE) & (texts.data[:-1] != SPACE)
        is_boundary[texts.offsets] = True
        words = (
            Texts(texts.data, np.flatnonzero(is_boundary))
            .to_arrow()
            .dictionary_encode()
        )
        unique_words = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        encoded = (
            self._segmenter.encode(unique_words, num_threads=1) if unique_words else []
        )
        counts = np.fromiter(map(len, encoded), np.int64, len(encoded))
        word_offsets = counts_to_offsets(counts)
        ids = np.fromiter(chain.from_iterable(encoded), np.int32, word_offsets[-1])
        sizes = self._sizes[ids]
        unk_positions = np.flatnonzero(ids == self._segmenter.unk_id())
        for word_index in np.unique(
            np.searchsorted(word_offsets, unk_positions, side="right") - 1
        ):
            pieces = self._segmenter.encode_as_pieces(unique_words[word_index].decode())
            piece_sizes = [len(piece.replace("▁", " ").encode()) for piece in pieces]
            sizes[word_offsets[word_index] : word_offsets[word_index + 1]] = piece_sizes
        word_indices = words.indices.to_numpy()
        positions = concat_ranges(word_offsets[word_indices], counts[word_indices])
        return ids[positions], sizes[positions]

    def encode(
        self, texts: pa.Array, add_end: bool = True
    ) -> tuple[pa.Array, pa.Array]:
        """Return each text's piece ids and the byte offsets of its piece boundaries."""
        source = Texts.of(texts)
        aligned = self.normalizer.normalize(source)
        ids, sizes = self._segment(aligned.texts)
        piece_starts = counts_to_offsets(sizes)[:-1]
        row_offsets = np.searchsorted(piece_starts, aligned.texts.offsets)
        boundaries = aligned.origins[piece_starts] - np.repeat(
            source.offsets[:-1], np.diff(row_offsets)
        )
        ends = aligned.source_ends - source.offsets[:-1]
        row_indices = np.arange(len(row_offsets))
        if add_end:
            ids = np.insert(ids, row_offsets[1:], self._segmenter.eos_id())
        ends_per_row = 1 + add_end
        boundaries = np.insert(
            boundaries,
            np.repeat(row_offsets[1:], ends_per_row),
            np.repeat(ends, ends_per_row),
        )
        return (
            build_list_array(row_offsets + add_end * row_indices, ids),
            build_list_array(
                row_offsets + ends_per_row * row_indices, boundaries.astype(np.int32)
            ),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of piece ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids < 0) | (ids >= len(self._sizes)), self._segmenter.unk_id(), ids
        )
        row_offsets = counts_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        data, byte_offsets = Texts.of(self._surfaces.take(ids))
        # A control piece ends a run of byte pieces, so invalidate any continuation byte after it.
        data, after_control = (
            np.append(data, np.uint8(0)),
            byte_offsets[:-1][self._sizes[ids] == 0],
        )
        data[after_control[data[after_control] & 0xC0 == 0x80]] = 0xFF
        return pa.array(
            [
                _decode_utf8_lossy(
                    data[
                        byte_offsets[start]
                        + self._prefix_bytes(ids[start:end]) : byte_offsets[end]
                    ]
                )
                for start, end in zip(row_offsets, row_offsets[1:])
            ],
            pa.string(),
        )

    def _prefix_bytes(self, ids: np.ndarray) -> int:
        """Return the number of leading spaces to strip from the decoded pieces."""
        normalizer, num_spaces = self.normalizer, 0
        for piece_id in (
            ids if normalizer.add_prefix or normalizer.squeeze_spaces else ()
        ):
            starts_word = int(self._opens_word[piece_id])
            num_spaces += starts_word
            if self._sizes[piece_id] > starts_word or (
                num_spaces and not normalizer.squeeze_spaces
            ):
                break
        return num_spaces


def _decode_utf8_lossy(data: np.ndarray) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", str(data, "utf-8", "surrogateescape"))


def load_model(spark: SparkSession, path: str) -> Broadcast:
    """Load a model file from any path Spark can read and broadcast it to the executors."""
    content = spark.read.format("binaryFile").load(path).first()["content"]
    return spark.sparkContext.broadcast(bytes(content))


def encode(
    docs: DataFrame, model: Broadcast, add_end: bool = True, round_trip: bool = False
) -> DataFrame:
    """Tokenise each ``text`` in full and add ``ids`` and ``offsets`` columns.

    Piece ``i`` spans the text's UTF-8 bytes from ``offsets[i]`` up to ``offsets[i + 1]``. The EOS
    token has an empty span, as do all but the last piece of a single source character. With
    ``round_trip``, the ids are also decoded into a ``decoded`` column in the same pass.

    A null text is treated as empty and gets only the EOS token. Malformed UTF-8 is replaced with
    U+FFFD before encoding. Every row is encoded, including duplicates. Existing columns are
    preserved unless they share a name with an output column.
    """
    fields = {"ids": "array<int>", "offsets": "array<int>"}
    fields |= {"decoded": "string"} if round_trip else {}

    def make_encoder():
        tokenizer = Tokenizer(model.value)

        def encode_batch(texts: pa.Array) -> pa.Array:
            ids, offsets = tokenizer.encode(texts, add_end)
            decoded = [tokenizer.decode(ids)] if round_trip else []
            return pa.StructArray.from_arrays([ids, offsets, *decoded], list(fields))

        return encode_batch

    schema = ", ".join(f"{name} {data_type}" for name, data_type in fields.items())
    encode_udf = make_text_udf(make_encoder, schema, ENCODING_CHUNK_BYTES)
    return with_struct_fields(docs, encode_udf(F.make_valid_utf8("text")))


def decode(df: DataFrame, model: Broadcast) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any column of that name.

    A null list decodes to an empty string. Null and out-of-vocabulary ids map to the unknown piece.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Tokenizer(model.value).decode, batches)

    return df.withColumn("decoded", F.arrow_udf(decode_batches, "string")("ids"))

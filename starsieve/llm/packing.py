"""Pack documents into fixed-length training sequences with little padding.

A document is split only if it is longer than the window. Spark counts the pieces of each length,
`packing_plan` turns that histogram into layouts, and the n-th piece of a given length is assigned to
the n-th slot of that length. The planner only sees the histogram, never the pieces.
"""

from __future__ import annotations

import itertools
import math
from collections import Counter
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsieve.llm.packing_plan import Layout, plan_layouts
from starsieve.llm.rows import KeyTable, select_id_and_text, shuffle_partitions
from starsieve.llm.tokens import DEFAULT_VOCABULARY, token_ids
from starsieve.operators.bounded import collect_bounded, local_table
from starsieve.operators.cumulative import with_running_totals
from starsieve.sources.folders import stage_table

WINDOW = 2_048
# Limits the size of the plan, and therefore of the two broadcast tables.
MAX_WINDOW = 1 << 17
END_OF_DOCUMENT = 1
ID_BYTES = 4
MIN_PIECES_PER_SALT = 256


def _id_bytes(token_id: int) -> bytes:
    return token_id.to_bytes(ID_BYTES, "little")


def split_into_pieces(
    docs: DataFrame,
    window: int = WINDOW,
    vocabulary: str = DEFAULT_VOCABULARY,
    end_id: int = END_OF_DOCUMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result into full windows and a remainder.

    Returns one row per piece with `doc_id`, `start`, `length`, `doc_tokens` and `ids` (four little-endian
    bytes per token). A null or empty text yields one piece containing only `end_id`. Rows are processed
    independently, so document ids may be null and duplicate rows produce duplicate pieces.
    """
    ids = F.concat(
        token_ids(docs.sparkSession, "text", vocabulary), F.lit(_id_bytes(end_id))
    )
    encoded = select_id_and_text(docs, id_col, text_col).select(
        "doc_id", ids.alias("all_ids")
    )
    n_tokens = (F.octet_length("all_ids") / ID_BYTES).cast("int")
    windows = F.transform(
        F.sequence(F.lit(0), n_tokens - 1, F.lit(window)),
        lambda start: F.col("all_ids").substr(
            start * ID_BYTES + 1, F.lit(window * ID_BYTES)
        ),
    )
    chunked = encoded.select(
        "doc_id", n_tokens.cast("long").alias("doc_tokens"), windows.alias("windows")
    )
    # posexplode_outer stops Spark from inferring a non-empty filter, which would tokenize every text twice.
    return chunked.select(
        "doc_id", "doc_tokens", F.posexplode_outer("windows").alias("piece_no", "ids")
    ).select(
        "doc_id",
        (F.col("piece_no").cast("long") * window).alias("start"),
        (F.octet_length("ids") / ID_BYTES).cast("long").alias("length"),
        "doc_tokens",
        "ids",
    )


def pack_pieces(
    pieces: DataFrame, window: int = WINDOW, length_col: str = "length"
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence, both contiguous from 0.

    Existing columns with these two names are replaced; all others are preserved. Duplicate rows each
    get their own slot. Raises an error if a length is null or not between 1 and `window`.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"window must lie between 1 and {MAX_WINDOW}")
    piece = F.struct("*")
    wrapped = pieces.drop("sequence_id", "offset").select(
        piece.alias("piece"), F.col(length_col).cast("long")
    )
    staged = stage_table(
        wrapped.toDF("piece", "length").withColumn("draw", F.xxhash64("piece"))
    )
    histogram = dict(
        collect_bounded(staged.groupBy("length").count(), "different lengths", window)
    )
    if not all(length and 1 <= length <= window for length in histogram):
        raise ValueError(f"every piece needs a length between 1 and {window}")

    schema = "length long, first_rank long, end_rank long, first_sequence long, per_sequence long, first_offset long"
    slots = local_table(
        pieces.sparkSession, _iter_layout_slots(plan_layouts(histogram, window)), schema
    )
    joined = _rank_within_length(staged, histogram).join(F.broadcast(slots), "length")
    return joined.where("rank >= first_rank AND rank < end_rank").selectExpr(
        "piece.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def _iter_layout_slots(layouts: Sequence[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and first slot position for each distinct length in each layout."""
    next_rank = Counter()
    first_sequences = itertools.accumulate(
        (layout.repeats for layout in layouts), initial=0
    )
    for layout, first_sequence in zip(layouts, first_sequences):
        offset = 0
        for length, count in Counter(layout.lengths).items():
            yield length, next_rank[length], next_rank[
                length
            ] + count * layout.repeats, first_sequence, count, offset
            next_rank[length] += count * layout.repeats
            offset += count * length


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. A length with n pieces is salted into up to sqrt(n) partitions."""
    salts_per_length = [
        (length, min(math.isqrt(n), math.ceil(n / MIN_PIECES_PER_SALT)))
        for length, n in histogram.items()
    ]
    salt_counts = F.broadcast(
        local_table(pieces.sparkSession, salts_per_length, "length long, lanes long")
    )
    salted = pieces.join(salt_counts, "length").withColumn(
        "lane", F.pmod("draw", "lanes")
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "lane")
        .count()
        .select("length", "lane", rank_offset.alias("earlier"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("draw")
    )
    joined = salted.join(salt_offsets.hint("shuffle_hash"), ["length", "lane"])
    return joined.select(
        "piece", "length", (F.col("earlier") + local_rank - 1).alias("rank")
    )


def renumber_sequences_by_time(packed: DataFrame, times: DataFrame) -> DataFrame:
    """Renumber sequences from 0 by the `time` of their longest piece, looked up in `times` by `doc_id`.

    Ordering by the earliest piece would move all sequences with many short pieces to the front.
    """
    pieces = packed.select(
        F.col("doc_id").alias("owner"), "sequence_id", "length", "offset"
    )
    piece_times = pieces.join(
        times.hint("merge"), F.col("owner").eqNullSafe(F.col("doc_id")), "left"
    )
    sequence_time = F.max_by("time", F.struct("length", -F.col("offset"))).alias("time")
    sequences = stage_table(
        piece_times.groupBy("sequence_id").agg(sequence_time)
    ).withColumn("rows", F.lit(1))
    ranked = with_running_totals(
        sequences,
        [],
        ["time", "sequence_id"],
        ["rows"],
        shuffle_partitions(packed.sparkSession),
    )
    id_mapping = KeyTable.of(
        ranked.selectExpr("sequence_id", "running_rows - 1 AS number")
    )
    joined = id_mapping.joined(packed, F.col("sequence_id"), "inner")
    key_col, new_id_col = joined.columns[-2:]
    return joined.withColumn("sequence_id", F.col(new_id_col)).drop(key_col, new_id_col)


def assemble_sequences(
    packed: DataFrame, window: int = WINDOW, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence with `sequence_id`, `ids` padded to the window, `n_tokens` and piece `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("n_tokens"))
        .select(
            "sequence_id",
            F.rpad(concatenated_ids, window * ID_BYTES, F.lit(_id_bytes(pad_id))).alias(
                "ids"
            ),
            "n_tokens",
            F.col("pieces.offset").alias("offsets"),
        )
    )

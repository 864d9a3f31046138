"""An exact Levenshtein similarity self-join that avoids comparing all pairs in a block.

A text split into ``k + 1`` segments keeps at least one intact under ``k`` edits (Li, Deng, Wang and Feng, "Pass-Join",
2011). So every text is *indexed* by each of its segments, and *probes* for texts of equal or shorter length using the
few substrings that could match such a segment. Only texts that share a signature are compared.

A common prefix, such as a popular first name, produces a hot signature, and comparison of its texts is deferred. With
the shared segment removed, matching texts are still at most ``k`` edits apart, so the same step is applied to the
remainders until no signature is hot. No pair is missed, and only texts with hot signatures need the extra iterations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.joins import choose_join_strategy
from rosterflow.storage import materialize

# A signature is hot if it indexes more than this many texts per remaining character. Below that, comparing is
# cheaper than splitting further.
TEXTS_PER_CHARACTER = 16
# A signature is also hot if its probe count exceeds this multiple of that limit, which would overload a single task.
PROBES_PER_INDEXED_TEXT = 1_000


def find_similar_texts(
    texts: DataFrame, max_edits: int, texts_per_character: int = TEXTS_PER_CHARACTER
) -> DataFrame:
    """Find pairs of rows in each ``block`` that are at most ``max_edits`` apart. ``text`` must be unique per block.

    Returns each pair once: its ``block``, both rows' other columns as the structs ``a`` and ``b``, and ``distance``.
    """
    index, probes = _expand_length_differences(
        texts, "a", max_surplus=0
    ), _expand_length_differences(texts, "b", max_surplus=max_edits)
    candidates = []
    while True:
        index, probes = _build_index_signatures(
            index, max_edits
        ), _build_probe_signatures(probes, max_edits)
        hot_in_index = _find_hot_signatures(
            index, texts_per_character * (F.length("rest") + 1)
        )
        hot_in_probes = _find_hot_signatures(
            probes.where(_can_segment(max_edits)),
            F.lit(PROBES_PER_INDEXED_TEXT * texts_per_character),
        )
        hot_signatures = materialize(
            hot_in_index.union(hot_in_probes)
            .distinct()
            .withColumn("crowded", F.lit(True)),
            "crowded-signatures",
        )
        if hot_signatures.isEmpty():
            candidates.append(_join_candidates(index, probes))
            break
        join = choose_join_strategy(hot_signatures)
        index = join(index, hot_signatures, ["signature"], "left", spread_by="a")
        probes = join(probes, hot_signatures, ["signature"], "left", spread_by="b")
        candidates.append(
            _join_candidates(
                index.where(F.isnull("crowded")), probes.where(F.isnull("crowded"))
            )
        )
        index, probes = (
            materialize(side.where("crowded").drop("crowded"), "crowded")
            for side in (index, probes)
        )

    return (
        reduce(lambda acc, df: acc.union(df), candidates)
        .withColumn("distance", F.levenshtein("a.text", "b.text", max_edits))
        .where(F.col("distance") >= 0)
        .distinct()
    )


def _find_hot_signatures(df: DataFrame, threshold: Column) -> DataFrame:
    return (
        df.withColumn("room", threshold)
        .groupBy("signature", "room")
        .count()
        .where("count > room")
        .select("signature")
    )


def _expand_length_differences(
    texts: DataFrame, side: str, max_surplus: int
) -> DataFrame:
    """Emit each row as the struct ``side``, once per ``surplus``: the amount by which it may be longer than a match."""
    row_struct = F.struct(*(name for name in texts.columns if name != "block")).alias(
        side
    )
    surplus = F.explode(F.lit(list(range(max_surplus + 1)))).alias("surplus")
    signature = F.xxhash64("block", _partner_length())
    return texts.select(
        "block", row_struct, F.col("text").alias("rest"), surplus
    ).withColumn("signature", signature)


def _build_index_signatures(df: DataFrame, max_edits: int) -> DataFrame:
    # Texts too short to segment are hashed to one of the segment numbers instead, which still splits a hot signature.
    is_assigned_segment = F.col("number") == F.pmod(
        F.xxhash64("signature", "a"), F.lit(max_edits + 1)
    )
    segments = _with_segment_numbers(df, max_edits).withColumn("shift", F.lit(0))
    return _extend_signature(
        segments.where(_can_segment(max_edits) | is_assigned_segment), max_edits
    )


def _build_probe_signatures(df: DataFrame, max_edits: int) -> DataFrame:
    # Some intact segment has at most `number` edits before it and at most `max_edits - number` after it.
    segment_number = F.col("number")
    shift = F.col("shift")
    is_valid_shift = (F.abs(shift) <= segment_number) & (
        F.abs(F.col("surplus") - shift) <= max_edits - segment_number
    )
    shifts = F.explode(F.lit(list(range(-max_edits, max_edits + 1))))
    segments = _with_segment_numbers(df, max_edits).withColumn("shift", shifts)
    return _extend_signature(
        segments.where(
            F.when(_can_segment(max_edits), is_valid_shift).otherwise(shift == 0)
        ),
        max_edits,
    )


def _extend_signature(segments: DataFrame, max_edits: int) -> DataFrame:
    """Hash segment ``number``, offset by ``shift``, into ``signature`` and remove it from ``rest``."""
    length = F.when(_can_segment(max_edits), _partner_length()).otherwise(0)
    segment_number = F.col("number")
    start, end = (
        F.floor(length * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment_number, segment_number + 1)
    )
    position = start + F.col("shift") + 1
    size = end - start
    signature = F.xxhash64(
        "signature", segment_number, F.substring("rest", position, size)
    )
    remainder = F.overlay("rest", F.lit(""), position, size)
    return segments.withColumns({"signature": signature, "rest": remainder}).drop(
        "number", "shift"
    )


def _join_candidates(index: DataFrame, probes: DataFrame) -> DataFrame:
    join_key = ["signature", "block"]
    pairs = index.select(*join_key, "a").join(
        probes.select(*join_key, "b", "surplus"), join_key
    )
    # Equal-length texts match in both orders and match themselves, so drop mirrored pairs and self-pairs.
    return pairs.where(
        (F.col("surplus") > 0) | (F.col("a.text") < F.col("b.text"))
    ).select("block", "a", "b")


def _with_segment_numbers(df: DataFrame, max_edits: int) -> DataFrame:
    return df.withColumn("number", F.explode(F.lit(list(range(max_edits + 1)))))


def _partner_length() -> Column:
    return F.length("rest") - F.col("surplus")


def _can_segment(max_edits: int) -> Column:
    return _partner_length() > max_edits

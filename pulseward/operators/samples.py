"""Signal processing on a long-format table of decoded samples, one row per segment and position.

The table may contain duplicates and gaps, and is never shuffled row by row. Position-only operations use
64-bit bitmap *words*, amplitude operations use *chunks* of 32 samples, and peak detection uses the few
samples above the threshold. Each representation deduplicates rows before its shuffle.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pulseward.domain import (
    BEAT_RADIUS,
    BEAT_THRESHOLD,
    MIN_SAMPLES,
    PATIENT_KEY,
    SAMPLES_PER_SECOND,
    SEGMENT_KEY,
)
from pulseward.functions.bitmaps import (
    WORD_SIZE,
    count_bits_below,
    bit_mask,
    set_bit_runs,
    word_start,
)
from pulseward.functions.numeric import finite_or_null, is_finite, sum_if
from pulseward.operators.ordered import (
    BLOCK,
    group_min,
    max_before,
    position_block,
    record_block,
    sum_before,
    add_block_overlap,
    with_running_aggregates,
    drop_block_overlap,
)
from pulseward.session import repartition_by_keys
from pulseward.sources.storage import materialize

# Width of the moving energy window in samples, about 150 ms.
ENERGY_WIDTH = 19
CHUNK_SIZE = 32
_BLOCK_KEY = (*SEGMENT_KEY, BLOCK)


def cleaned_samples(samples: DataFrame) -> DataFrame:
    """Deduplicate samples, drop segments shorter than ``MIN_SAMPLES`` and fill missing amplitudes with 0.

    Block summaries collect the chunk keys to remove for short segments. The anti-join is on the chunk key,
    so it reuses the scan and shuffle that built the chunks.
    """
    chunks = _build_chunks(_drop_null_keys(samples))
    n_rows = F.sum(F.size(F.array_compact("amplitudes")))
    blocks = chunks.groupBy(*SEGMENT_KEY, position_block("strip_i")).agg(
        n_rows.alias("n_rows"),
        F.when(n_rows < MIN_SAMPLES, F.collect_list("strip_i")).alias("strips"),
    )
    short_segment_blocks = _with_sig_len(blocks, SEGMENT_KEY).filter(
        F.col("sig_len") < MIN_SAMPLES
    )
    excluded_keys = short_segment_blocks.select(
        *SEGMENT_KEY, F.explode("strips").alias("strip_i")
    )
    valid_chunks = chunks.join(
        excluded_keys.hint("shuffle_hash"), excluded_keys.columns, "left_anti"
    )
    return _explode_chunks(valid_chunks).select(
        *SEGMENT_KEY,
        "sample_i",
        F.nanvl("value", F.lit(0.0)).alias("amplitude"),
        F.isnan("value").alias("was_missing"),
    )


def find_signal_gaps(samples: DataFrame) -> DataFrame:
    """Find each maximal range of positions without an amplitude between a segment's first and last row.

    ``gap_len`` is the length of the gap, and ``n_absent`` counts its positions that have no row at all.
    """
    present, known = F.col("present"), F.col("known")
    bitmaps_by_status = F.create_map(
        F.lit(True), known, F.lit(False), present.bitwiseXOR(known)
    )
    ranges = (
        _build_bitmaps(samples)
        .select(
            *SEGMENT_KEY,
            "word_i",
            F.explode(bitmaps_by_status).alias("is_known", "word"),
        )
        .select("*", F.inline(set_bit_runs(F.col("word"))))
        .select(
            *SEGMENT_KEY,
            "is_known",
            (F.col("word_i") + F.col("first")).alias("first_i"),
            (F.col("word_i") + F.col("last") + 1).alias("end_i"),
        )
    )
    is_known = F.col("is_known")
    annotated_ranges = with_running_aggregates(
        ranges,
        SEGMENT_KEY,
        ["first_i"],
        position_block("first_i"),
        known_until=max_before(F.when(is_known, F.col("end_i"))),
        span_start=group_min("first_i"),
    )
    # A gap starts at the end of the last known range, includes any unknown ranges and ends at the next known one.
    gap_start = F.coalesce("known_until", "span_start")
    gap_end = F.when(is_known, F.col("first_i")).otherwise(F.col("end_i"))
    gap_len = F.max(gap_end - gap_start)
    n_rows = sum_if(~is_known, F.col("end_i") - F.col("first_i"))
    return (
        annotated_ranges.filter(gap_end > gap_start)
        .groupBy(*SEGMENT_KEY, gap_start.alias("start_i"))
        .agg(gap_len.alias("gap_len"), (gap_len - n_rows).alias("n_absent"))
    )


def compute_slope_energy(samples: DataFrame, width: int = ENERGY_WIDTH) -> DataFrame:
    """Compute each sample's ``slope`` (first difference) and the mean squared slope of the last ``width`` positions.

    The slope is 0 after an absent position, and absent positions contribute 0 to the ``energy``.
    """
    if not 0 < width <= CHUNK_SIZE:
        raise ValueError(f"the width must be from 1 to {CHUNK_SIZE} samples")
    ordered_window = Window.partitionBy(*SEGMENT_KEY, BLOCK).orderBy("strip_i")
    is_contiguous = (
        F.lag("strip_i").over(ordered_window) == F.col("strip_i") - CHUNK_SIZE
    )
    chunks = add_block_overlap(_build_chunks(samples), "strip_i", CHUNK_SIZE)
    lagged_chunks = chunks.withColumn(
        "earlier", F.when(is_contiguous, F.lag("amplitudes").over(ordered_window))
    )

    # Prepend just enough of the previous chunk to compute the energy at the first position.
    previous_chunk = F.coalesce(
        "earlier", F.array_repeat(F.lit(None).cast("double"), CHUNK_SIZE)
    )
    padded_chunk = F.concat(F.slice(previous_chunk, -width, width), "amplitudes")
    n_slopes = width - 1 + CHUNK_SIZE
    slopes = F.zip_with(
        F.slice(padded_chunk, 1, n_slopes),
        F.slice(padded_chunk, 2, n_slopes),
        lambda prev, curr: F.coalesce(
            F.nanvl(curr, F.lit(0.0)) - F.nanvl(prev, F.lit(0.0)), F.lit(0.0)
        ),
    )
    window_slopes = [F.get("slopes", F.col("slot") + offset) for offset in range(width)]
    return _explode_chunks(
        drop_block_overlap(lagged_chunks, "strip_i").withColumn("slopes", slopes)
    ).select(
        *SEGMENT_KEY,
        "sample_i",
        window_slopes[-1].alias("slope"),
        (sum(x * x for x in window_slopes) / width).alias("energy"),
    )


def detect_numbered_beats(samples: DataFrame) -> DataFrame:
    """Detect beats in segments of at least ``MIN_SAMPLES`` samples, with a 1-based ``beat_no`` per segment."""
    beats = F.sort_array(
        F.collect_list(
            F.when(F.col("beat_i").isNotNull(), F.struct("beat_i", "amplitude"))
        )
    )
    by_block = _build_bitmaps_with_beats(samples).groupBy(*_BLOCK_KEY)
    blocks = materialize(
        by_block.agg(_row_count().alias("n_rows"), beats.alias("beats"))
    )
    n_before = F.zeroifnull(
        F.sum("n_beats").over(_preceding_window(SEGMENT_KEY, BLOCK))
    ).alias("n_before")
    offsets = _filter_by_min_length(
        blocks.withColumn("n_beats", F.size("beats")), SEGMENT_KEY
    ).select(*_BLOCK_KEY, n_before)
    positioned_blocks = blocks.join(offsets.hint("shuffle_hash"), list(_BLOCK_KEY))
    indexed_beats = positioned_blocks.select(
        *SEGMENT_KEY, "n_before", F.posexplode("beats").alias("place", "beat")
    )
    return indexed_beats.select(
        *SEGMENT_KEY,
        "beat.*",
        (F.col("n_before") + F.col("place") + 1).alias("beat_no"),
    )


def compute_heart_rate_series(
    samples: DataFrame, fs: float = SAMPLES_PER_SECOND
) -> DataFrame:
    """Compute each sample's heart rate and offset in the patient's series, skipping short segments.

    The rate comes from the segment's last two beats at or before the sample, and is 0 until there are two.
    Each block gets its offset and two preceding beats from one summary row before being exploded into samples.
    """
    words = (
        _build_bitmaps_with_beats(samples)
        .groupBy(*_BLOCK_KEY, "word_i")
        .agg(
            F.bit_or("present").alias("present"),
            F.sort_array(F.collect_list("beat_i"), asc=False).alias("beats"),
        )
    )
    last_two_beats = F.slice(
        F.sort_array(F.flatten(F.collect_list("beats")), asc=False), 1, 2
    )
    blocks = words.groupBy(*_BLOCK_KEY).agg(
        _row_count().alias("n_rows"), last_two_beats.alias("beats")
    )
    preceding_window = _preceding_window(_BLOCK_KEY, "word_i")
    annotated_words = _with_previous_beats(
        words.withColumn("rows_before", _row_count().over(preceding_window)),
        preceding_window,
    )
    positioned_words = annotated_words.join(
        _compute_block_offsets(blocks).hint("shuffle_hash"), list(_BLOCK_KEY)
    ).select(
        *SEGMENT_KEY,
        "word_i",
        "present",
        (F.col("block_start") + F.zeroifnull("rows_before")).alias("word_start"),
        F.array_compact(F.concat("beats", "beats_before", "beats_outside")).alias(
            "beats"
        ),
    )
    position = F.col("sample_i")
    beats_desc = [
        F.get("beats", n) for n in range(math.ceil(WORD_SIZE / (BEAT_RADIUS + 1)) + 2)
    ]
    rates = [
        F.when(beat <= position, 60 * fs / (beat - previous))
        for beat, previous in pairwise(beats_desc)
    ]
    return _explode_bitmaps(positioned_words).select(
        *SEGMENT_KEY,
        "sample_i",
        (F.col("word_start") + count_bits_below(F.col("present"), position)).alias(
            "series_i"
        ),
        F.coalesce(*rates, F.lit(0.0)).cast("float").alias("hr"),
    )


def _build_bitmaps_with_beats(samples: DataFrame) -> DataFrame:
    """Build ``present`` bitmaps per block and word in one scan, with a separate row per above-threshold sample.

    Such a sample gets a ``beat_i`` if it is a local maximum within ``BEAT_RADIUS``: greater than the preceding
    samples and no less than the following ones. Only another above-threshold sample can suppress a peak, so
    all other amplitudes are dropped during the scan.
    """
    amplitude = F.col("amplitude")
    position = F.col("sample_i")
    is_candidate = (amplitude > BEAT_THRESHOLD) & (amplitude < math.inf)
    candidate_columns = F.when(is_candidate, position).alias("high_i"), F.when(
        is_candidate, amplitude
    ).alias("amplitude")
    by_word = _drop_null_keys(samples).groupBy(
        *SEGMENT_KEY, word_start(position).alias("word_i"), *candidate_columns
    )
    words = by_word.agg(F.bit_or(bit_mask(position)).alias("present"))
    overlapped = add_block_overlap(
        words.withColumn("at_i", F.coalesce("high_i", "word_i")),
        "at_i",
        BEAT_RADIUS,
        BEAT_RADIUS,
    )
    ordered_window = Window.partitionBy(*_BLOCK_KEY).orderBy("at_i")

    def max_amplitude(start: int, end: int) -> Column:
        return F.coalesce(
            F.max(amplitude).over(ordered_window.rangeBetween(start, end)),
            F.lit(BEAT_THRESHOLD),
        )

    is_peak = (amplitude > max_amplitude(-BEAT_RADIUS, -1)) & (
        amplitude >= max_amplitude(1, BEAT_RADIUS)
    )
    flagged = repartition_by_keys(overlapped.drop("high_i"), *_BLOCK_KEY).withColumn(
        "beat_i", F.when(is_peak, F.col("at_i"))
    )
    return flagged.filter(F.col(BLOCK) == position_block("at_i"))


def _compute_block_offsets(blocks: DataFrame) -> DataFrame:
    """Compute each block's series offset (``block_start``) and two preceding beats (``beats_outside``).

    Segments shorter than ``MIN_SAMPLES`` are excluded.
    """
    # Co-partition adjacent segments so the within-segment and cross-segment windows share one shuffle.
    partitioned = blocks.withColumn("records", record_block("record_name")).repartition(
        *PATIENT_KEY, "records"
    )
    segment_key = [*PATIENT_KEY, "records", "record_name"]
    order = ["record_name", "block_no"]
    lagged_blocks = _with_previous_beats(
        _filter_by_min_length(partitioned, segment_key),
        _preceding_window(segment_key, BLOCK),
    )
    renamed = lagged_blocks.withColumnsRenamed(
        {BLOCK: "block_no", "beats_before": "beats_outside"}
    )
    offsets = with_running_aggregates(
        renamed, PATIENT_KEY, order, F.col("records"), block_start=sum_before("n_rows")
    )
    return offsets.select(
        *SEGMENT_KEY, F.col("block_no").alias(BLOCK), "block_start", "beats_outside"
    )


def _with_previous_beats(rows: DataFrame, earlier: WindowSpec) -> DataFrame:
    """Add ``beats_before``, the last two ``beats`` from preceding rows. Both arrays are sorted descending."""
    last_beat = F.max(F.get("beats", 0)).over(earlier)
    second_last_beat = F.when(
        F.size("beats") > 0, F.coalesce(F.get("beats", 1), "last_i")
    )
    previous_beats = F.array("last_i", F.max(second_last_beat).over(earlier))
    return (
        rows.withColumn("last_i", last_beat)
        .withColumn("beats_before", previous_beats)
        .drop("last_i")
    )


def _preceding_window(keys: Sequence[str], order: str) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _row_count() -> Column:
    return F.sum(F.bit_count("present"))


def _with_sig_len(blocks: DataFrame, segment_key: Sequence[str]) -> DataFrame:
    """Add ``sig_len``, the segment's distinct sample count, to each block summary."""
    return blocks.withColumn(
        "sig_len", F.sum("n_rows").over(Window.partitionBy(*segment_key))
    )


def _filter_by_min_length(blocks: DataFrame, segment_key: Sequence[str]) -> DataFrame:
    return _with_sig_len(blocks, segment_key).filter(F.col("sig_len") >= MIN_SAMPLES)


def _drop_null_keys(samples: DataFrame) -> DataFrame:
    """Apply the not-null filters that joins would infer, so all branches of the plan share one scan."""
    return samples.filter(
        F.col("patient_id").isNotNull() & F.col("record_name").isNotNull()
    )


def _build_bitmaps(samples: DataFrame) -> DataFrame:
    """Build bitmaps, starting at ``word_i``, of positions with a row (``present``) and a finite amplitude (``known``)."""
    bit = bit_mask(F.col("sample_i"))
    return (
        _drop_null_keys(samples)
        .groupBy(*SEGMENT_KEY, word_start(F.col("sample_i")).alias("word_i"))
        .agg(
            F.bit_or(bit).alias("present"),
            F.bit_or(F.when(is_finite("amplitude"), bit).otherwise(0)).alias("known"),
        )
    )


def _explode_bitmaps(words: DataFrame) -> DataFrame:
    """Explode each bitmap word into one row per present position, as ``sample_i``."""
    positions = F.sequence(
        F.col("word_i") + F.col("first"), F.col("word_i") + F.col("last")
    )
    return words.select("*", F.inline(set_bit_runs(F.col("present")))).withColumn(
        "sample_i", F.explode(positions)
    )


def _chunk_start() -> Column:
    return F.col("sample_i").bitwiseAND(-CHUNK_SIZE)


def _build_chunks(samples: DataFrame) -> DataFrame:
    """Pack samples into ``amplitudes`` arrays starting at ``strip_i``: NaN for missing values, null for absent rows."""
    indexed_samples = samples.select(
        *SEGMENT_KEY,
        _chunk_start().alias("strip_i"),
        (F.col("sample_i") - _chunk_start()).alias("slot"),
        F.coalesce(finite_or_null("amplitude"), F.lit(math.nan)).alias("value"),
    )
    slot_values = [
        F.max(F.when(F.col("slot") == slot, F.col("value")))
        for slot in range(CHUNK_SIZE)
    ]
    return indexed_samples.groupBy(*SEGMENT_KEY, "strip_i").agg(
        F.array(*slot_values).alias("amplitudes")
    )


def _explode_chunks(chunks: DataFrame) -> DataFrame:
    """Explode each chunk into one row per present position, with its array index ``slot``, ``sample_i`` and ``value``."""
    exploded = chunks.select("*", F.posexplode("amplitudes").alias("slot", "value"))
    return exploded.filter(F.col("value").isNotNull()).withColumn(
        "sample_i", F.col("strip_i") + F.col("slot")
    )

"""Joins over time: high- with low-calorie readings of one product, and drink
records with the latest reading of their product.

A high reading h and a low reading l pair when their keys are equal (exact
text, non-null) and ``|h.ts - l.ts| <= interval``. Joining on the key alone
would put a hot product's readings in one task and compare all of them; here
both sides carry an event-time bucket of the interval's width, the high side
is repeated into the three buckets that can hold a partner, and the join runs
on (key, bucket). Each pair is found exactly once, from the low reading's own
bucket. The join shuffles for itself, so AQE can split a (key, bucket) that is
still large.

The per-product reports (pairs and readings taking part, readings without a
partner) need counts, not pairs, so they are computed from block scans in
time order and never materialise a hot product's pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastery.functions.decode import NUTRITION_FIELDS
from roastery.functions.timecols import epoch_ms
from roastery.operators.decoding import decode_nutrition
from roastery.operators.routing import nutrition_split
from roastery.operators.scan import running
from roastery.operators.totals import TIME_GRAIN_MS, TIME_SCAN_LEVELS
from roastery.session import materialize

JOIN_INTERVAL_MS = 300_000
READING_FIELDS = NUTRITION_FIELDS[1:]


def calorie_pairs(feed: DataFrame, interval_ms: int = JOIN_INTERVAL_MS) -> DataFrame:
    """Every (high, low) pair within the interval, with both sides' columns.

    Readings are decoded and written once; both join sides read them, tagged
    with their join buckets (three for a high reading, one for a low one).
    """
    s = materialize(nutrition_split(feed).where(F.col("key").isNotNull()).drop("value").withColumn("ms", epoch_ms("ts")))
    b = F.floor(F.col("ms") / interval_ms)
    tagged = s.select("partition", "offset", "key", "ts", "ms", "product_name", "calories", "high",
                      F.explode(F.when(F.col("high"), F.array(b - 1, b, b + 1)).otherwise(F.array(b)))
                      .alias("bucket"))
    high = tagged.where("high").select(
        F.col("partition").alias("high_partition"), F.col("offset").alias("high_offset"),
        F.col("key").alias("h_key"), F.col("ts").alias("high_ts"), F.col("ms").alias("h_ms"),
        F.col("product_name").alias("high_calorie_product"), F.col("calories").alias("high_calorie_value"),
        F.col("bucket").alias("h_bucket"))
    low = tagged.where(~F.col("high")).select(
        F.col("partition").alias("low_partition"), F.col("offset").alias("low_offset"),
        F.col("key").alias("l_key"), F.col("ts").alias("low_ts"), F.col("ms").alias("l_ms"),
        F.col("product_name").alias("low_calorie_product"), F.col("calories").alias("low_calorie_value"),
        F.col("bucket").alias("l_bucket"))
    cond = ((F.col("h_key") == F.col("l_key")) & (F.col("h_bucket") == F.col("l_bucket"))
            & (F.abs(F.col("h_ms") - F.col("l_ms")) <= interval_ms))
    return high.join(low, cond, "inner").select(
        "high_partition", "high_offset", "low_partition", "low_offset",
        F.col("h_key").alias("key"), "high_ts", "low_ts",
        F.greatest("high_ts", "low_ts").alias("ts"),
        "high_calorie_product", "high_calorie_value", "low_calorie_product", "low_calorie_value")


def joined_payload(pairs: DataFrame) -> DataFrame:
    """Joined-pair records: JSON value, null when either product name is missing."""
    value = F.when(
        F.col("high_calorie_product").isNotNull() & F.col("low_calorie_product").isNotNull(),
        F.to_json(F.struct("high_calorie_product", "high_calorie_value",
                           "low_calorie_product", "low_calorie_value"), {"ignoreNullFields": "false"}))
    return pairs.select("high_partition", "high_offset", "low_partition", "low_offset",
                        F.lit("joined-nutrition-info").alias("topic"), "key", value.alias("value"), "ts")


def _readings(feed: DataFrame) -> DataFrame:
    """Narrow keyed readings (partition, offset, key, ms, high), decoded once
    and written: the scans below each read them twice."""
    return materialize(nutrition_split(feed).where(F.col("key").isNotNull())
                       .select("partition", "offset", "key", epoch_ms("ts").alias("ms"), "high"))


def _partner_counts(readings: DataFrame, interval_ms: int, grain_ms: int) -> DataFrame:
    """Each reading with ``partners``: how many opposite readings of its key
    lie within the interval, counted without forming pairs.

    A reading at ``t`` has as many partners as there are opposite readings at
    or before ``t + interval`` minus those at or before ``t - interval - 1``.
    Each reading adds two probe rows at those times (signs +1 and -1) to its
    key's readings; one block scan in time order keeps running counts of low
    and high readings (ties included), so each probe sees the count of the
    opposite kind at its time. A reading's signed probe counts are then
    summed. The work is a sort per block of one second of one key's rows.
    """
    one, zero = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    marks = readings.select("key", "ms", F.when(~F.col("high"), one).otherwise(zero).alias("_low"),
                            F.when(F.col("high"), one).otherwise(zero).alias("_high"),
                            F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
                            F.lit(None).cast("boolean").alias("high"), zero.alias("_sign"))
    probes = readings.select(
        "key", "partition", "offset", "high", zero.alias("_low"), zero.alias("_high"),
        F.inline(F.array(
            F.struct((F.col("ms") + interval_ms).alias("ms"), one.alias("_sign")),
            F.struct((F.col("ms") - interval_ms - 1).alias("ms"), (-one).alias("_sign")))))
    counted = running(marks.unionByName(probes), ["key"], F.floor(F.col("ms") / grain_ms), [F.col("ms")],
                      {"_lows": ("sum", F.col("_low")), "_highs": ("sum", F.col("_high"))},
                      inclusive=True, range_order="ms", levels=TIME_SCAN_LEVELS)
    opposite = F.when(F.col("high"), F.col("_lows")).otherwise(F.col("_highs"))
    return counted.where(F.col("_sign") != 0).groupBy("key", "partition", "offset", "high").agg(
        F.sum(F.col("_sign") * F.coalesce(opposite, zero)).alias("partners"))


def join_pairs_by_product(feed: DataFrame, interval_ms: int = JOIN_INTERVAL_MS,
                          grain_ms: int = TIME_GRAIN_MS) -> DataFrame:
    """Per key with at least one pair: the pairs the interval join finds, and
    the distinct high and low readings taking part, computed from scans so a
    hot product's pairs (quadratic in its readings) are never materialised."""
    per_key = _partner_counts(_readings(feed), interval_ms, grain_ms).groupBy("key").agg(
        F.sum(F.when(F.col("high"), F.col("partners"))).alias("pair_count"),
        F.count(F.when(F.col("high") & (F.col("partners") > 0), 1)).alias("high_matched"),
        F.count(F.when(~F.col("high") & (F.col("partners") > 0), 1)).alias("low_matched"))
    return per_key.where(F.col("pair_count") > 0).select("key", "pair_count", "high_matched", "low_matched")


def unmatched_readings(feed: DataFrame, interval_ms: int = JOIN_INTERVAL_MS,
                       grain_ms: int = TIME_GRAIN_MS) -> DataFrame:
    """Per key: high and low readings, and how many find no partner within the
    interval (partner counts from one time-ordered scan; no pairs formed)."""
    counts = _partner_counts(_readings(feed), interval_ms, grain_ms)
    return counts.groupBy("key").agg(
        F.count(F.when(F.col("high"), 1)).alias("high_readings"),
        F.count(F.when(F.col("high") & (F.col("partners") == 0), 1)).alias("high_unmatched"),
        F.count(F.when(~F.col("high"), 1)).alias("low_readings"),
        F.count(F.when(~F.col("high") & (F.col("partners") == 0), 1)).alias("low_unmatched"))


def latest_readings(drinks: DataFrame, nutrition: DataFrame, grain_ms: int = TIME_GRAIN_MS) -> DataFrame:
    """Every drink record with the latest nutrition reading of its product known at that time.

    Readings and records of one product are put in one time order (a reading
    before a record of the same time) and the latest reading is carried along
    by a block scan, so a hot product is spread over blocks of event time and
    no record is paired with readings it does not keep. Of readings with one
    time the larger (partition, offset) wins. Records without a key have no
    reading and skip the scan. Payloads of drink records are never read.
    """
    # Decoded once; the scan reads its input twice.
    readings = materialize(decode_nutrition(nutrition, ["partition", "offset", "ts", "key"])
                           .where(F.col("is_object") & F.col("key").isNotNull())
                           .select("key", "ts", F.struct("ts", "partition", "offset", *READING_FIELDS).alias("reading")))
    records = drinks.select("partition", "offset", "ts", "key")
    events = readings.withColumn("is_record", F.lit(False)).unionByName(
        records.where("key IS NOT NULL").withColumn("is_record", F.lit(True)), allowMissingColumns=True)
    known = running(events, ["key"], F.floor(epoch_ms("ts") / grain_ms), [F.col("ts"), F.col("is_record")],
                    {"latest": ("max", F.col("reading"))}, levels=TIME_SCAN_LEVELS).where("is_record")
    rows = known.select("partition", "offset", "ts", "key", "latest").unionByName(
        records.where("key IS NULL"), allowMissingColumns=True)
    return rows.select("partition", "offset", "ts", "key", *[F.col(f"latest.{c}").alias(f"reading_{c}") for c in ("partition", "offset", "ts")],
                       *[f"latest.{c}" for c in READING_FIELDS])

"""Batch jobs over a folder of feed and product tables.

Each function reads the tables it needs from ``folder`` (``<folder>/<table>.parquet``)
and returns the job's result as a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastery.operators import audit, decoding, joins, lateness, producer, publish, results, routing, sketches, \
    totals, windows
from roastery.functions import payloads
from roastery.sources import feeds, menu_csv, product_table

DEFAULT_PRODUCER_ID = "drink-producer"


def _drinks(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_drink_feed(spark, folder)


def _nutrition(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_nutrition_feed(spark, folder)


def _results(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_result_feed(spark, folder)


# Decoding and routing of the drink feed.

def drink_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed drink columns for every record whose value is a JSON object."""
    return decoding.drink_decode(_drinks(spark, folder))


def drink_decode_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Records the analytics cannot process (null or non-object value, undecodable milk or calories)."""
    return decoding.drink_reject_reasons(_drinks(spark, folder))


def nutrition_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed nutrition columns for every record whose value is a JSON object."""
    return decoding.nutrition_decode(_nutrition(spark, folder))


def high_calorie_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Drink records above 200 calories."""
    return routing.high_calorie_filter(_drinks(spark, folder))


def milk_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with a milk code, labelled no_milk, coconut_milk or other_milk."""
    return routing.milk_branches(_drinks(spark, folder))


def high_calorie_routing(spark: SparkSession, folder: str) -> DataFrame:
    """High-calorie records tagged with their milk feed, key and value unchanged."""
    return routing.high_calorie_routing(_drinks(spark, folder))


def nutrition_high(spark: SparkSession, folder: str) -> DataFrame:
    """Nutrition records at or above 200 calories."""
    return routing.nutrition_high(_nutrition(spark, folder))


def nutrition_low(spark: SparkSession, folder: str) -> DataFrame:
    """Nutrition records below 200 calories."""
    return routing.nutrition_low(_nutrition(spark, folder))


def nutrition_balance_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: high, low and undecodable nutrition readings."""
    return routing.nutrition_balance_by_product(_nutrition(spark, folder))


# Feed audits.

def drink_feed_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The drink feed with each (partition, offset) once."""
    return audit.drink_feed_dedup(_drinks(spark, folder))


def duplicate_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Redelivered offsets and producer resends of the drink feed."""
    return audit.duplicate_delivery_audit(_drinks(spark, folder))


def feed_partition_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (topic, partition) of both input feeds: counts, offset and time ranges, nulls."""
    return audit.feed_partition_summary(_drinks(spark, folder), _nutrition(spark, folder))


def missing_offset_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Per (topic, partition) of both input feeds: each run of missing offsets."""
    return audit.missing_offset_ranges(_drinks(spark, folder), _nutrition(spark, folder))


def consumer_group_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per consumer group and feed partition: how far the latest commit trails the feed."""
    return audit.consumer_group_lag(_drinks(spark, folder), _nutrition(spark, folder),
                                    feeds.read_table(spark, folder, feeds.GROUP_OFFSETS))


def resume_from_offsets(spark: SparkSession, folder: str, group: str = "drink-analytics") -> DataFrame:
    """Drink feed rows a consumer group reads on restart from its committed offsets."""
    return audit.resume_from_offsets(_drinks(spark, folder),
                                     feeds.read_table(spark, folder, feeds.GROUP_OFFSETS), group)


# Running totals.

def high_calorie_count(spark: SparkSession, folder: str) -> DataFrame:
    """The high-calorie running total under key ``total``."""
    return totals.high_calorie_count(_drinks(spark, folder))


def no_milk_calories_sum(spark: SparkSession, folder: str) -> DataFrame:
    """The no-milk calorie sum under key ``total``."""
    return totals.no_milk_calories_sum(_drinks(spark, folder))


def running_totals_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Every successive value of both running totals, record by record."""
    return totals.running_totals_changelog(_drinks(spark, folder))


def running_totals_per_commit(spark: SparkSession, folder: str) -> DataFrame:
    """Both running totals at the end of each 30-second commit interval in which they changed."""
    return totals.running_totals_per_commit(_drinks(spark, folder))


# Windows.

def tumbling_count(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per 30-second window."""
    return windows.tumbling_count(_drinks(spark, folder))


def hopping_avg_calories(spark: SparkSession, folder: str) -> DataFrame:
    """Calorie sum, count and average per 30-second window advancing 10 seconds."""
    return windows.hopping_avg_calories(_drinks(spark, folder))


def session_calorie_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per milk type, sessions split by over 5 seconds of inactivity."""
    return windows.session_calorie_stats(_drinks(spark, folder))


def windowed_calories(spark: SparkSession, folder: str) -> DataFrame:
    """Calories per product key per 5-minute window."""
    return windows.windowed_calories(_drinks(spark, folder))


def windowed_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records per product key per 5-minute window advancing every minute."""
    return windows.windowed_count(_drinks(spark, folder))


def high_calorie_share_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Share of records above 200 calories per 30-second window."""
    return windows.high_calorie_share_by_window(_drinks(spark, folder))


def milk_type_window_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and calorie totals per 30-second window and milk type."""
    return windows.milk_type_window_counts(_drinks(spark, folder))


def product_calorie_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Calorie statistics per product key."""
    return windows.product_calorie_summary(_drinks(spark, folder))


def window_feed_payloads(spark: SparkSession, folder: str, producer_id: str = DEFAULT_PRODUCER_ID) -> DataFrame:
    """Tumbling, hopping and session results as records of their three metric feeds."""
    d = _drinks(spark, folder)
    return (payloads.tumbling_records(windows.tumbling_count(d), producer_id)
            .unionByName(payloads.hopping_records(windows.hopping_avg_calories(d), producer_id))
            .unionByName(payloads.session_records(windows.session_calorie_stats(d), producer_id)))


# Late data.

def tumbling_drop_late(spark: SparkSession, folder: str) -> DataFrame:
    """30-second counts with zero grace, late records dropped."""
    return lateness.tumbling_drop_late(_drinks(spark, folder))


def hopping_grace(spark: SparkSession, folder: str) -> DataFrame:
    """Hopping calorie windows with a 5-second grace judged per window."""
    return lateness.hopping_grace(_drinks(spark, folder))


def late_drop_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per 30-second window: arrived, dropped and kept messages."""
    return lateness.late_drop_report(_drinks(spark, folder))


def lateness_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: how many records arrive behind stream time and by how much."""
    return lateness.lateness_profile(_drinks(spark, folder))


# Join.

def calorie_interval_join(spark: SparkSession, folder: str) -> DataFrame:
    """High/low nutrition readings of one product within five minutes."""
    return joins.calorie_pairs(_nutrition(spark, folder))


def join_pairs_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: pairs found and readings taking part."""
    return joins.join_pairs_by_product(_nutrition(spark, folder))


# Producer progress.

def producer_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer progress reports at every tenth message and at the end."""
    return producer.producer_progress(_drinks(spark, folder))


def producer_rate_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer and 30-second window: messages and bytes sent, and their rates."""
    return producer.producer_rate_by_window(_drinks(spark, folder))


def producer_metrics_records(spark: SparkSession, folder: str) -> DataFrame:
    """Producer progress reports as producer_metrics feed records."""
    return producer.producer_metrics_records(producer.producer_progress(_drinks(spark, folder)))


# Sketches.

def approx_distinct_products_per_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct product keys per 5-minute window."""
    return sketches.approx_distinct_products_per_window(_drinks(spark, folder))


def approx_calorie_median_by_window(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median and 90th percentile calories per hopping window."""
    return sketches.approx_calorie_median_by_window(_drinks(spark, folder))


def approx_top_products(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The products carrying the most drink records."""
    return sketches.approx_top_products(_drinks(spark, folder), k)


# Result feeds.

def results_union(spark: SparkSession, folder: str) -> DataFrame:
    """The eight followed result feeds as one record set."""
    return results.results_union(_results(spark, folder))


def window_key_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Windowed result keys split into name and UTC window time."""
    return results.window_key_decode(_results(spark, folder))


def results_console_report(spark: SparkSession, folder: str) -> DataFrame:
    """One readable line per followed result record."""
    return results.results_console_report(_results(spark, folder))


def latest_running_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The latest value on each running-total feed partition."""
    return results.latest_running_totals(_results(spark, folder))


def window_result_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows of the window metric feeds."""
    return results.window_result_decode(_results(spark, folder))


def joined_result_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed joined nutrition pair records."""
    return results.joined_result_decode(_results(spark, folder))


def producer_metrics_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Typed producer metric reports."""
    return results.producer_metrics_decode(_results(spark, folder))


# Menu CSV and product table.

def menu_csv_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Menu CSV data lines a load must refuse, with a reason."""
    return menu_csv.menu_csv_rejects(feeds.read_table(spark, folder, feeds.MENU_CSV))


def menu_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid menu CSV lines as numbered product rows (not yet written)."""
    return menu_csv.valid_menu_rows(feeds.read_table(spark, folder, feeds.MENU_CSV)) \
        .select(*product_table.PRODUCT_COLUMNS)


def drink_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows projected to the six drink fields, unknown integers as 0."""
    return product_table.drink_projection(feeds.read_table(spark, folder, feeds.MENU_PRODUCTS))


def menu_table_publish_records(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows as coffee_products drink records."""
    return publish.menu_table_publish(feeds.read_table(spark, folder, feeds.MENU_PRODUCTS))


def menu_csv_publish_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid menu CSV lines as unkeyed 15-field records."""
    rows = menu_csv.parse_menu_lines(feeds.read_table(spark, folder, feeds.MENU_CSV)).where("reason IS NULL")
    return publish.menu_csv_publish(rows)


def menu_split_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """A drink and a nutrition record per product, from one scan."""
    return publish.menu_split_feeds(feeds.read_table(spark, folder, feeds.MENU_PRODUCTS))


def menu_reload_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Product rows with ids restarted at 1 (not yet written)."""
    return product_table.reload_rows(feeds.read_table(spark, folder, feeds.MENU_PRODUCTS))


# Further reports over the same feeds.

def nutrition_join_unmatched(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: high and low readings with no partner within five minutes."""
    return joins.unmatched_readings(_nutrition(spark, folder))


def late_records_by_producer(spark: SparkSession, folder: str) -> DataFrame:
    """Per producer and 30-second window: records arriving behind stream time."""
    return lateness.late_records_by_producer(_drinks(spark, folder))


def session_gap_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per milk type: the distribution of gaps between consecutive drink records."""
    return windows.session_gap_profile(_drinks(spark, folder))


def commit_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Consumer-group commits that move backwards, with the records read again."""
    return audit.commit_regressions(feeds.read_table(spark, folder, feeds.GROUP_OFFSETS))


def hot_key_window_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per 30-second window: the busiest product key and its share of records."""
    return sketches.hot_key_window_share(_drinks(spark, folder))


def drink_nutrition_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Every drink record with the latest nutrition reading of its product known at that time."""
    return joins.latest_readings(_drinks(spark, folder), _nutrition(spark, folder))

"""Batch applications that write their results: feeds, quarantine tables and
the product table. Each writes under a fresh folder of the session's
checkpoint root (or a folder passed in) and returns what it wrote, read back.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roastery.functions import payloads
from roastery.operators import audit, decoding, joins, producer, product_names, publish, repair, results, routing, totals, windows
from roastery.session import job_dir, materialize
from roastery.sources import feed_log, feeds, menu_csv, product_history, product_table, sinks
from roastery.streaming.queries import REPORT_LINES, results_report_query

DEFAULT_PRODUCER_ID = "drink-producer"
HIGH_TOPIC, LOW_TOPIC = "high-calorie-nutrition", "low-calorie-nutrition"
OWN_COMMITS = "group_id string, topic string, partition int, committed_offset bigint, commit_ts timestamp, metadata string"


class RejectedInputError(ValueError):
    """Strict mode found input it must refuse; nothing was written to the target."""


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or job_dir(spark, name)


def _sent_at() -> Column:
    """The clock of the task that writes a record."""
    return F.timestamp_millis(F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("bigint"))


def drink_decode_strict(spark: SparkSession, folder: str, strict: bool = False,
                        out_dir: str | None = None) -> DataFrame:
    """Quarantine every drink record the analytics cannot process.

    Rejected records (with envelope, raw value and reason) are written to a
    quarantine table. In strict mode the job then stops with an error when
    any record was rejected.
    """
    out = _out(spark, "drink-quarantine", out_dir)
    rejects = decoding.drink_reject_reasons(feeds.read_drink_feed(spark, folder))
    sinks.write_table(rejects, f"{out}/quarantine")
    written = spark.read.parquet(f"{out}/quarantine")
    if strict:
        n = written.count()
        if n:
            raise RejectedInputError(f"{n} drink records failed strict validation; see {out}/quarantine")
    return written


def high_calorie_routing(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append high-calorie drink records to no_milk_drinks, coconut_milk_drinks
    and other_milk_drinks in one partitioned write; return the three feeds."""
    out = _out(spark, "milk-routing", out_dir)
    routed = routing.high_calorie_routing(feeds.read_drink_feed(spark, folder))
    sinks.append_to_feeds(routed, f"{out}/feeds")
    return sinks.read_feeds(spark, f"{out}/feeds", routed.schema, list(routing.MILK_TOPICS.values())) \
        .select("topic", "key", "value", "source_partition", "source_offset", "ts")


def _nutrition_feed_job(spark: SparkSession, folder: str, topic: str, high: bool,
                        out_dir: str | None) -> DataFrame:
    out = _out(spark, topic, out_dir)
    nf = feeds.read_nutrition_feed(spark, folder)
    recs = routing.nutrition_high(nf) if high else routing.nutrition_low(nf)
    recs = recs.withColumn("topic", F.lit(topic))
    sinks.append_to_feeds(recs, f"{out}/feeds")
    return sinks.read_feeds(spark, f"{out}/feeds", recs.schema, [topic]) \
        .select("partition", "offset", "ts", "key", "value", "calories")


def nutrition_high(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append nutrition records of 200 calories or more to high-calorie-nutrition."""
    return _nutrition_feed_job(spark, folder, HIGH_TOPIC, True, out_dir)


def nutrition_low(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append nutrition records under 200 calories to low-calorie-nutrition."""
    return _nutrition_feed_job(spark, folder, LOW_TOPIC, False, out_dir)


def nutrition_join_app(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The join application: publish both halves of the nutrition feed, then
    every high/low pair of one product within five minutes as joined records."""
    return publish_pairs(feeds.read_nutrition_feed(spark, folder), f"{_out(spark, 'nutrition-join', out_dir)}/feeds")


def publish_pairs(nutrition: DataFrame, path: str) -> DataFrame:
    """Append nutrition records to their high- and low-calorie feed under ``path`` and their pairs to a third; returns the pairs."""
    split = routing.nutrition_split(nutrition).select(
        F.when(F.col("high"), F.lit(HIGH_TOPIC)).otherwise(F.lit(LOW_TOPIC)).alias("topic"), "key", "value", "partition", "offset", "ts")
    sinks.append_to_feeds(split, path)
    joined = joins.joined_payload(joins.calorie_pairs(nutrition))
    sinks.append_to_feeds(joined, path)
    return sinks.read_feeds(nutrition.sparkSession, path, joined.schema, [results.JOINED_TOPIC]).select(
        "high_partition", "high_offset", "low_partition", "low_offset", "topic", "key", "value", "ts")


MENU_PARTITIONS = 8
SEND_EVERY_MS = 100


def menu_to_pairs(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The nutrition side of the system on the product table: (topic, total) of records that each feed received.

    Products are published in the order of their ids, as a drink and a nutrition record each, as if
    one were sent every 100 ms. The join application splits and joins the nutrition records, and
    each pair gets a line under ``report``.
    """
    out = _out(spark, "menu-to-pairs", out_dir)
    started_ms = time.time_ns() // 1_000_000
    rows = product_table.reload_rows(feeds.read_table(spark, folder, feeds.MENU_PRODUCTS))
    sent = publish.menu_split_feeds(rows).withColumns({
        "partition": feed_log.partition_of(F.col("key"), MENU_PARTITIONS), "ts": F.timestamp_millis(F.lit(started_ms) + F.col("id") * SEND_EVERY_MS)})
    feed_log.append_batch(sent, f"{out}/published", 0, "id")
    published = feed_log.read_log(spark, f"{out}/published")
    pairs = publish_pairs(published.where(F.col("topic") == publish.NUTRITION_INFO_TOPIC), f"{out}/feeds")
    read = results.joined_result_decode(pairs.withColumnsRenamed({"high_partition": "partition", "high_offset": "offset"}))
    read.select(F.format_string("%s: a reading of %d calories and one of %d within five minutes", "key", "high_calorie_value", "low_calorie_value")) \
        .write.mode("overwrite").text(f"{out}/report")
    received = published.select("topic").union(sinks.read_feeds(spark, f"{out}/feeds", feeds.ENVELOPE).select("topic"))
    names = [publish.DRINKS_INFO_TOPIC, publish.NUTRITION_INFO_TOPIC, HIGH_TOPIC, LOW_TOPIC, results.JOINED_TOPIC]
    nothing = spark.createDataFrame([(n, 0) for n in names], "topic string, total bigint")
    return received.groupBy("topic").agg(F.count("*").alias("total")).union(nothing).groupBy("topic").agg(F.max("total").alias("total"))


def _quarantined(spark: SparkSession, parsed: DataFrame, out: str, strict: bool) -> DataFrame:
    """The valid ones of ``parsed`` menu lines, after the others were written to ``out``/quarantine."""
    sinks.write_table(parsed.where(F.col("reason").isNotNull())
                      .select("file_name", "line_no", "line", "reason"), f"{out}/quarantine")
    if strict:
        n = spark.read.parquet(f"{out}/quarantine").count()
        if n:
            raise RejectedInputError(f"{n} menu CSV lines are invalid; the product table was not changed")
    return parsed.where(F.col("reason").isNull())


def menu_csv_load(spark: SparkSession, folder: str, strict: bool = False, table_path: str | None = None,
                  out_dir: str | None = None, csv_path: str | None = None) -> DataFrame:
    """Load menu CSV lines into the product table.

    All lines are validated before the table is touched: invalid lines go to a
    quarantine table with file, line number and reason. In strict mode any
    invalid line fails the load and leaves the table unchanged. Otherwise the
    valid lines, numbered 1..n by file name then line number, replace the
    table in one overwrite. Lines come from the ``menu_csv`` table of
    ``folder``, or from raw export files under ``csv_path`` when given.
    """
    out = _out(spark, "menu-load", out_dir)
    target = table_path or f"{out}/coffee_products"
    lines = (menu_csv.read_menu_csv_files(spark, csv_path) if csv_path
             else feeds.read_table(spark, folder, feeds.MENU_CSV))
    valid = _quarantined(spark, menu_csv.parse_menu_lines(lines), out, strict)
    rows = menu_csv.number_rows(valid).select(*product_table.PRODUCT_COLUMNS)
    product_table.write_parquet_table(rows, target)
    return product_table.read_parquet_table(spark, target)


def menu_table_reload(spark: SparkSession, folder: str, table_path: str | None = None,
                      jdbc_url: str | None = None, jdbc_table: str = "coffee_products",
                      out_dir: str | None = None) -> DataFrame:
    """Empty the product table keeping its schema, restart ids at 1 and load the rows again.

    With a JDBC URL the table is truncated in place (schema and definitions
    kept). Otherwise the rows of the Parquet table at ``table_path`` are
    replaced in one overwrite; rows that do not fit its schema are refused.
    """
    rows = product_table.reload_rows(feeds.read_table(spark, folder, feeds.MENU_PRODUCTS))
    if jdbc_url:
        product_table.write_jdbc_table(rows, jdbc_url, jdbc_table, truncate=True)
        return product_table.read_jdbc_table(spark, jdbc_url, jdbc_table)
    target = table_path or f"{_out(spark, 'menu-reload', out_dir)}/coffee_products"
    product_table.truncate_and_load(rows, target)
    return product_table.read_parquet_table(spark, target)


def menu_refresh(spark: SparkSession, folder: str, strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Merge a new menu export into the product table: known drinks are
    updated, new ones added, superseded rows removed and the rest kept.

    All lines are validated first; invalid ones go to a quarantine table with
    a reason and, in strict mode, end the job. The merged table is written
    beside the old one, so a failed merge leaves a whole table behind.
    """
    out = _out(spark, "menu-refresh", out_dir)
    parsed = _quarantined(spark, menu_csv.parse_menu_lines(feeds.read_table(spark, folder, feeds.MENU_CSV)), out, strict)
    merged = product_table.merge_products(feeds.read_table(spark, folder, feeds.MENU_PRODUCTS), parsed)
    product_table.write_parquet_table(merged, f"{out}/coffee_products")
    return product_table.read_parquet_table(spark, f"{out}/coffee_products")


def menu_history(spark: SparkSession, folder: str, strict: bool = False, out_dir: str | None = None) -> DataFrame:
    """Every version of every drink: the product table first, then each menu export in the order of file names.

    Invalid lines go to a quarantine table. Each export makes a new version of the stored history
    under ``menu_history``; a repeated run with the same ``out_dir`` goes on behind the last one.
    """
    out = _out(spark, "menu-history", out_dir)
    table = f"{out}/menu_history"
    lines = feeds.read_table(spark, folder, feeds.MENU_CSV)
    valid = _quarantined(spark, menu_csv.parse_menu_lines(lines), out, strict)
    if not product_table.table_versions(spark, table):
        product_table.write_parquet_table(product_history.start_history(feeds.read_table(spark, folder, feeds.MENU_PRODUCTS)), table)
    applied = product_table.read_parquet_table(spark, table).agg(F.max("as_of")).first()[0]
    # One name for each export file.
    for export in sorted(r["file_name"] for r in lines.select("file_name").distinct().collect()):
        if applied is None or export > applied:
            history = product_table.read_parquet_table(spark, table)
            product_table.write_parquet_table(product_history.apply_export(history, valid.where(F.col("file_name") == export), export), table)
    return product_table.read_parquet_table(spark, table).select(*product_history.HISTORY_COLUMNS)


def product_name_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Every spelling of a product name in the feeds and the product table, with the name that stands for all of them."""
    return product_names.name_catalog(feeds.read_drink_feed(spark, folder).select("key"), feeds.read_nutrition_feed(spark, folder).select("key"),
                                      feeds.read_table(spark, folder, feeds.MENU_PRODUCTS).select("product_name"))


def menu_table_publish(spark: SparkSession, folder: str, out_dir: str | None = None,
                       producer_id: str = "db-publisher") -> DataFrame:
    """Publish every product row on coffee_products, and the publisher's
    progress on producer_metrics at every 10th record and at the end."""
    out = _out(spark, "menu-publish", out_dir)
    started_ms = time.time_ns() // 1_000_000
    recs = publish.menu_table_publish(feeds.read_table(spark, folder, feeds.MENU_PRODUCTS)).withColumn("ts", _sent_at())
    sinks.append_to_feeds(recs, f"{out}/feeds")
    sent = sinks.read_feeds(spark, f"{out}/feeds", recs.schema, [publish.DRINK_TOPIC])
    sent_as_feed = sent.select("value", "ts", F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit(producer_id).alias("producer"))
    # A cluster sends far more in a second than one producer does, so blocks are milliseconds.
    metrics = producer.producer_metrics_records(producer.producer_progress(sent_as_feed, grain_ms=1, started_ms=started_ms))
    sinks.append_to_feeds(metrics.select("topic", "key", "value"), f"{out}/feeds")
    return sent.select("id", "topic", "key", "value")


def publish_products(products: DataFrame, log: str, places: list[int], producer_id: str, start: DataFrame | None = None) -> DataFrame:
    """Add a drink record for each product to the feed log at ``log``; returns them with the product's id.

    A product's partition is one of ``places`` and follows from its name; in each, records ascend with
    id from the offsets in ``start`` on. A repeated run adds nothing.
    """
    spark = products.sparkSession
    place = F.element_at(F.array(*map(F.lit, places)), feed_log.partition_of(F.col("key"), len(places)) + 1)
    records = publish.menu_table_publish(products).withColumns({"partition": place, "ts": _sent_at(), "producer": F.lit(producer_id)})
    feed_log.append_batch(records, log, 0, "id", start)
    return feed_log.read_log(spark, log, T.StructType([T.StructField("id", T.LongType()), *feeds.DRINK_FEED_SCHEMA.fields]))


def menu_feed_append(spark: SparkSession, folder: str, out_dir: str | None = None, producer_id: str = "db-publisher") -> DataFrame:
    """Publish the product table into the present drink feed, numbered behind its last records.

    The new records go to a feed log beside the feed, which streaming jobs
    read like it. A repeated run with the same ``out_dir`` adds nothing.
    """
    log = f"{_out(spark, 'feed-append', out_dir)}/{feeds.DRINK_FEED}"
    present = feed_log.next_offsets(feeds.read_drink_feed(spark, folder))
    # A feed has few partitions.
    places = [r["partition"] for r in present.where(F.col("topic") == publish.DRINK_TOPIC).select("partition").orderBy("partition").collect()]
    return publish_products(feeds.read_table(spark, folder, feeds.MENU_PRODUCTS), log, places or [0], producer_id, present).drop("producer")


def menu_csv_publish(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish every valid menu CSV line on coffee-products as an unkeyed 15-field record."""
    out = _out(spark, "csv-publish", out_dir)
    parsed = menu_csv.parse_menu_lines(feeds.read_table(spark, folder, feeds.MENU_CSV))
    recs = publish.menu_csv_publish(parsed.where(F.col("reason").isNull()))
    sinks.append_to_feeds(recs, f"{out}/feeds")
    return sinks.read_feeds(spark, f"{out}/feeds", recs.schema, [publish.CSV_TOPIC]) \
        .select("file_name", "line_no", "topic", "key", "value")


def menu_split_feeds(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Publish a drink record on drinks-info and a nutrition record on
    nutrition-info for each product, reading the table once."""
    out = _out(spark, "split-feeds", out_dir)
    recs = publish.menu_split_feeds(feeds.read_table(spark, folder, feeds.MENU_PRODUCTS))
    sinks.append_to_feeds(recs, f"{out}/feeds")
    return sinks.read_feeds(spark, f"{out}/feeds", recs.schema).select("id", "topic", "key", "value")


def producer_metrics_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Append one producer_metrics record per producer progress report."""
    out = _out(spark, "producer-metrics", out_dir)
    recs = producer.producer_metrics_records(producer.producer_progress(feeds.read_drink_feed(spark, folder)))
    sinks.append_to_feeds(recs, f"{out}/feeds")
    return sinks.read_feeds(spark, f"{out}/feeds", recs.schema, [producer.METRICS_TOPIC]) \
        .select("producer", "total_messages", "is_final", "topic", "key", "value")


def window_records(drinks: DataFrame, producer_id: str) -> DataFrame:
    """Tumbling, hopping and session results as records of their three metric feeds."""
    return (payloads.tumbling_records(windows.tumbling_count(drinks), producer_id)
            .unionByName(payloads.hopping_records(windows.hopping_avg_calories(drinks), producer_id))
            .unionByName(payloads.session_records(windows.session_calorie_stats(drinks), producer_id)))


def window_feed_payloads(spark: SparkSession, folder: str, producer_id: str = DEFAULT_PRODUCER_ID,
                         out_dir: str | None = None) -> DataFrame:
    """Append tumbling, hopping and session window results to their three metric feeds."""
    out = _out(spark, "window-feeds", out_dir)
    recs = window_records(feeds.read_drink_feed(spark, folder), producer_id)
    sinks.append_to_feeds(recs, f"{out}/feeds")
    return sinks.read_feeds(spark, f"{out}/feeds", recs.schema).select("topic", "key", "value")


def result_feed_repair(spark: SparkSession, folder: str, producer_id: str = DEFAULT_PRODUCER_ID, out_dir: str | None = None) -> DataFrame:
    """Bring the two running totals and three window feeds in line with the drink feed; returns what was wrong.

    Correcting records are numbered behind those of the result feed and go to a feed log beside
    it, with a null value where a result is withdrawn. A further run with the same ``out_dir``
    reads both and finds nothing to do.
    """
    log = f"{_out(spark, 'result-repair', out_dir)}/{feeds.RESULT_FEED}"
    feed_log.ensure_log(spark, log)
    # Five results are taken from the feed, so it is decoded once.
    drinks = materialize(decoding.decode_drinks(feeds.read_drink_feed(spark, folder), ["ts"]))
    count, total = totals.high_calorie_count(drinks), totals.no_milk_calories_sum(drinks)
    right = (window_records(drinks, producer_id)
             .union(count.select(F.lit("high_calorie_count"), "key", F.col("count").cast("string")))
             .union(total.where("total_calories IS NOT NULL").select(F.lit("no_milk_calories_sum"), "key", F.col("total_calories").cast("string"))))
    feed = feeds.read_result_feed(spark, folder).select(*feeds.ENVELOPE.names)
    found = materialize(repair.feed_repairs(right, feed.union(feed_log.read_log(spark, log))))
    # A record must be later than the one it replaces, also where clocks differ.
    sent = F.greatest(F.current_timestamp(), F.col("ts") + F.expr("INTERVAL 1 MILLISECOND"))
    records = found.select("topic", F.coalesce("partition", F.lit(0)).alias("partition"), "key", "value", sent.alias("ts"),
                           F.pmod(F.xxhash64("key"), F.lit(1 << 30)).alias("place"))
    feed_log.append_batch(records, log, feed_log.next_batch(spark, log), "place", feed_log.next_offsets(feed))
    return found.select("topic", "key", "action", "value", "published_value")


def resume_from_offsets(spark: SparkSession, folder: str, group: str = "drink-analytics",
                        out_dir: str | None = None) -> DataFrame:
    """Read the drink feed as a consumer group, from its committed offsets on.

    The feed is streamed, and with each batch the group's new position (one
    past the last offset read per partition) is committed under
    ``group_offsets``. A later run with the same ``out_dir`` goes on from
    there and reads only what arrived since. Returns all rows read so far.
    """
    out = _out(spark, "resume", out_dir)
    source = feeds.read_table_stream(spark, folder, feeds.DRINK_FEED, feeds.DRINK_FEED_SCHEMA)

    def read(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        commits = feeds.read_table(session, folder, feeds.GROUP_OFFSETS).select(*feeds.GROUP_OFFSETS_SCHEMA.names)
        if batch_id:
            # A batch that is repeated starts where it started first, not at its own commit.
            own = session.read.schema(f"{OWN_COMMITS}, batch_id bigint").parquet(f"{out}/group_offsets")
            commits = commits.unionByName(own.where(F.col("batch_id") < batch_id).drop("batch_id"))
        audit.resume_from_offsets(batch, commits, group).write.mode("overwrite").parquet(f"{out}/read/batch_id={batch_id}")
        position = session.read.parquet(f"{out}/read/batch_id={batch_id}").groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
        position.select(F.lit(group).alias("group_id"), F.lit(audit.DRINK_TOPIC).alias("topic"), "partition", "committed_offset",
                        F.current_timestamp().alias("commit_ts"), F.lit(None).cast("string").alias("metadata")) \
            .write.mode("overwrite").parquet(f"{out}/group_offsets/batch_id={batch_id}")

    source.writeStream.foreachBatch(read).option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(feeds.DRINK_FEED_SCHEMA).parquet(f"{out}/read").drop("batch_id")


def results_console_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write one report line per followed result record to text files under ``report``.

    Runs as a stream over the result feed with a checkpoint, so read progress
    is committed and a restart continues after the last reported record.
    """
    out = _out(spark, "results-report", out_dir)
    src = feeds.read_table_stream(spark, folder, feeds.RESULT_FEED, feeds.RESULT_FEED_SCHEMA)
    results_report_query(src, f"{out}/checkpoint", out).awaitTermination()
    return spark.read.schema(REPORT_LINES).parquet(f"{out}/lines/batch_id=*")

"""Reference SQL (DuckDB dialect) stating what each batch query returns.

Each statement runs over views named after the tables (``drink_feed``,
``nutrition_feed``, ``result_feed``, ``group_offsets``, ``menu_products``)
and is written independently of the Spark plans: plain windows over whole
partitions, self-joins and scalar expressions, fine for test-sized data. The
test suite compares each query's rows with its statement's rows.
"""

from __future__ import annotations


def _quoted(v: str = "value") -> str:
    """DuckDB text of the payload with unquoted field names quoted."""
    return f"""regexp_replace({v}, '([{{,])\\s*([A-Za-z_][A-Za-z0-9_]*)\\s*:', '\\1"\\2":', 'g')"""


def _obj(v: str = "value") -> str:
    """The payload as JSON text when it is valid JSON, else null."""
    return f"(CASE WHEN json_valid({_quoted(v)}) THEN {_quoted(v)} END)"


def _is_object(v: str = "value") -> str:
    return f"coalesce(json_type({_obj(v)}) = 'OBJECT', false)"


def _int_field(name: str, v: str = "value") -> str:
    """A JSON number or decimal string, truncated toward zero into 32 bits; else null."""
    j = _obj(v)
    t = f"json_type({j}, '$.{name}')"
    raw = f"json_extract_string({j}, '$.{name}')"
    num = rf"regexp_full_match({raw}, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')"
    return (f"(CASE WHEN {_is_object(v)} AND ({t} IN ('UBIGINT','BIGINT','HUGEINT','DOUBLE') "
            f"OR ({t} = 'VARCHAR' AND {num})) THEN TRY_CAST(trunc(TRY_CAST({raw} AS DOUBLE)) AS INTEGER) END)")


def _str_field(name: str, v: str = "value") -> str:
    j = _obj(v)
    return (f"(CASE WHEN {_is_object(v)} AND json_type({j}, '$.{name}') = 'VARCHAR' "
            f"THEN json_extract_string({j}, '$.{name}') END)")


def _dbl_field(name: str, v: str = "value") -> str:
    j = _obj(v)
    t = f"json_type({j}, '$.{name}')"
    raw = f"json_extract_string({j}, '$.{name}')"
    num = rf"regexp_full_match({raw}, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?')"
    return (f"(CASE WHEN {_is_object(v)} AND ({t} IN ('UBIGINT','BIGINT','HUGEINT','DOUBLE') "
            f"OR ({t} = 'VARCHAR' AND {num})) THEN TRY_CAST({raw} AS DOUBLE) END)")


DECODED_DRINKS = f"""
SELECT *, epoch_ms(ts) AS ms, {_is_object()} AS is_object,
       {_str_field('product_name')} AS product_name, {_str_field('size')} AS size,
       {_int_field('milk')} AS milk, {_int_field('whip')} AS whip,
       {_int_field('serv_size_m_l')} AS serv_size_m_l, {_int_field('calories')} AS calories
FROM drink_feed"""

DECODED_NUTRITION = f"""
SELECT *, epoch_ms(ts) AS ms, {_is_object()} AS is_object, {_str_field('product_name')} AS product_name,
       {_int_field('calories')} AS calories, {_dbl_field('total_fat_g')} AS total_fat_g,
       {_dbl_field('saturated_fat_g')} AS saturated_fat_g, {_dbl_field('trans_fat_g')} AS trans_fat_g,
       {_int_field('cholesterol_mg')} AS cholesterol_mg, {_int_field('sodium_mg')} AS sodium_mg,
       {_dbl_field('total_carbs_g')} AS total_carbs_g, {_dbl_field('fiber_g')} AS fiber_g,
       {_dbl_field('sugar_g')} AS sugar_g, {_int_field('caffeine_mg')} AS caffeine_mg
FROM nutrition_feed"""

MILK_TYPE = "CASE WHEN milk = 0 THEN 'no_milk' WHEN milk = 5 THEN 'coconut_milk' ELSE 'other_milk' END"

# Exclusive running max of event time per feed partition in offset order.
STREAM_TIME = """
SELECT *, max(ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms
FROM d"""

NUTRITION_PAIRS = f"""
WITH n AS ({DECODED_NUTRITION}),
h AS (SELECT * FROM n WHERE calories >= 200 AND key IS NOT NULL),
l AS (SELECT * FROM n WHERE calories < 200 AND key IS NOT NULL)
SELECT h."partition" AS high_partition, h."offset" AS high_offset, l."partition" AS low_partition,
       l."offset" AS low_offset, h.key AS key, h.ts AS high_ts, l.ts AS low_ts, greatest(h.ts, l.ts) AS ts,
       h.product_name AS high_calorie_product, h.calories AS high_calorie_value,
       l.product_name AS low_calorie_product, l.calories AS low_calorie_value
FROM h JOIN l ON h.key = l.key AND abs(h.ms - l.ms) <= 300000"""

ORACLE_SQL: dict[str, str] = {
    "drink_decode": f"""WITH d AS ({DECODED_DRINKS})
SELECT "partition", "offset", ts, key, producer, product_name, size, milk, whip, serv_size_m_l, calories
FROM d WHERE is_object""",
    "nutrition_decode": f"""WITH d AS ({DECODED_NUTRITION})
SELECT "partition", "offset", ts, key, product_name, calories, total_fat_g, saturated_fat_g, trans_fat_g,
       cholesterol_mg, sodium_mg, total_carbs_g, fiber_g, sugar_g, caffeine_mg FROM d WHERE is_object""",
    "drink_decode_strict": f"""WITH d AS ({DECODED_DRINKS})
SELECT "partition", "offset", ts, key, value,
       CASE WHEN value IS NULL THEN 'null value' WHEN NOT is_object THEN 'value is not a JSON object'
            WHEN milk IS NULL THEN 'milk is missing or not a 32-bit number'
            ELSE 'calories is missing or not a 32-bit number' END AS reason FROM d
WHERE value IS NULL OR NOT is_object OR milk IS NULL OR calories IS NULL""",
    "high_calorie_filter": f"""WITH d AS ({DECODED_DRINKS})
SELECT "partition", "offset", ts, key, milk, calories FROM d WHERE calories > 200""",
    "milk_branches": f"""WITH d AS ({DECODED_DRINKS})
SELECT "partition", "offset", ts, key, milk, calories, {MILK_TYPE} AS branch FROM d WHERE milk IS NOT NULL""",
    "high_calorie_routing": f"""WITH d AS ({DECODED_DRINKS})
SELECT {MILK_TYPE.replace("'no_milk'", "'no_milk_drinks'").replace("'coconut_milk'", "'coconut_milk_drinks'")
        .replace("'other_milk'", "'other_milk_drinks'")} AS topic,
       key, value, "partition" AS source_partition, "offset" AS source_offset, ts
FROM d WHERE calories > 200 AND milk IS NOT NULL""",
    "nutrition_high": f"""WITH d AS ({DECODED_NUTRITION})
SELECT "partition", "offset", ts, key, value, calories FROM d WHERE calories >= 200""",
    "nutrition_low": f"""WITH d AS ({DECODED_NUTRITION})
SELECT "partition", "offset", ts, key, value, calories FROM d WHERE calories < 200""",
    "nutrition_balance_by_product": f"""WITH d AS ({DECODED_NUTRITION})
SELECT key, count(*) FILTER (WHERE calories >= 200) AS high_count,
       count(*) FILTER (WHERE calories < 200) AS low_count,
       count(*) FILTER (WHERE calories IS NULL) AS invalid_count
FROM d WHERE key IS NOT NULL GROUP BY key""",
    "drink_feed_dedup": """SELECT DISTINCT ON ("partition", "offset") topic, key, value, "partition", "offset", ts, producer
FROM drink_feed""",
    "high_calorie_count": f"""WITH d AS ({DECODED_DRINKS})
SELECT 'total' AS key, count(*) AS count FROM d WHERE calories > 200 HAVING count(*) > 0""",
    "no_milk_calories_sum": f"""WITH d AS ({DECODED_DRINKS})
SELECT 'total' AS key, CAST(sum(calories) AS BIGINT) AS total_calories FROM d
WHERE milk = 0 AND calories IS NOT NULL HAVING count(*) > 0""",
    "running_totals_changelog": f"""WITH d AS ({DECODED_DRINKS}),
o AS (SELECT *, row_number() OVER (ORDER BY ts, "partition", "offset") AS rn FROM d)
SELECT 'high_calorie_count' AS topic, "partition", "offset", ts,
       count(*) OVER (ORDER BY rn ROWS UNBOUNDED PRECEDING) AS value FROM o WHERE calories > 200
UNION ALL
SELECT 'no_milk_calories_sum', "partition", "offset", ts,
       CAST(sum(calories) OVER (ORDER BY rn ROWS UNBOUNDED PRECEDING) AS BIGINT) FROM o
WHERE milk = 0 AND calories IS NOT NULL""",
    "tumbling_count": """SELECT epoch_ms(ts) // 30000 * 30000 AS window_start,
       epoch_ms(ts) // 30000 * 30000 + 30000 AS window_end, count(*) AS message_count
FROM drink_feed GROUP BY 1, 2""",
    "hopping_avg_calories": f"""WITH d AS ({DECODED_DRINKS}),
p AS (SELECT ms // 10000 * 10000 - k * 10000 AS window_start, calories FROM d, range(3) r(k)
      WHERE calories IS NOT NULL)
SELECT window_start, window_start + 30000 AS window_end, CAST(sum(calories) AS DOUBLE) AS total_calories,
       CAST(count(*) AS INTEGER) AS message_count,
       floor(CAST(sum(calories) AS DOUBLE) / count(*) * 100 + 0.5) / 100 AS avg_calories_per_drink
FROM p GROUP BY window_start""",
    "session_calorie_stats": f"""WITH d AS ({DECODED_DRINKS}),
r AS (SELECT {MILK_TYPE} AS milk_type, ms, calories FROM d WHERE milk IS NOT NULL AND calories IS NOT NULL),
g AS (SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY milk_type ORDER BY ms) <= 5000 THEN 0 ELSE 1 END AS s
      FROM r),
i AS (SELECT *, sum(s) OVER (PARTITION BY milk_type ORDER BY ms ROWS UNBOUNDED PRECEDING) AS sid FROM g)
SELECT milk_type, min(ms) AS session_start, max(ms) AS session_end, max(ms) - min(ms) AS session_duration_ms,
       CAST(count(*) AS INTEGER) AS message_count, min(calories) AS min_calories, max(calories) AS max_calories
FROM i GROUP BY milk_type, sid""",
    "windowed_calories": f"""WITH d AS ({DECODED_DRINKS})
SELECT key, ms // 300000 * 300000 AS window_start, ms // 300000 * 300000 + 300000 AS window_end,
       CAST(sum(calories) AS BIGINT) AS total_calories, key || '@' || CAST(ms // 300000 * 300000 AS VARCHAR) AS result_key
FROM d WHERE key IS NOT NULL AND calories IS NOT NULL GROUP BY ALL""",
    "windowed_count": """WITH p AS (SELECT key, epoch_ms(ts) // 60000 * 60000 - k * 60000 AS window_start
      FROM drink_feed, range(5) r(k) WHERE key IS NOT NULL)
SELECT key, window_start, window_start + 300000 AS window_end, count(*) AS message_count,
       key || '@' || CAST(window_start AS VARCHAR) AS result_key FROM p GROUP BY key, window_start""",
    "high_calorie_share_by_window": f"""WITH d AS ({DECODED_DRINKS})
SELECT ms // 30000 * 30000 AS window_start, ms // 30000 * 30000 + 30000 AS window_end, count(*) AS message_count,
       count(*) FILTER (WHERE calories > 200) AS high_count,
       count(*) FILTER (WHERE calories > 200) / count(*) AS high_share
FROM d WHERE calories IS NOT NULL GROUP BY 1, 2""",
    "milk_type_window_counts": f"""WITH d AS ({DECODED_DRINKS})
SELECT ms // 30000 * 30000 AS window_start, {MILK_TYPE} AS milk_type, ms // 30000 * 30000 + 30000 AS window_end,
       count(*) AS message_count, CAST(sum(calories) AS BIGINT) AS total_calories,
       count(*) FILTER (WHERE calories > 200) AS high_count
FROM d WHERE milk IS NOT NULL GROUP BY 1, 2, 3""",
    "product_calorie_summary": f"""WITH d AS ({DECODED_DRINKS})
SELECT key, count(*) AS message_count, min(calories) AS min_calories, max(calories) AS max_calories,
       avg(calories) AS avg_calories, count(*) FILTER (WHERE calories > 200) AS high_count
FROM d WHERE key IS NOT NULL AND calories IS NOT NULL GROUP BY key""",
    "tumbling_drop_late": f"""WITH d AS (SELECT *, epoch_ms(ts) AS ms FROM drink_feed), s AS ({STREAM_TIME})
SELECT ms // 30000 * 30000 AS window_start, ms // 30000 * 30000 + 30000 AS window_end, count(*) AS message_count
FROM s WHERE stream_ms IS NULL OR ms // 30000 * 30000 + 30000 > stream_ms GROUP BY 1, 2""",
    "late_drop_report": f"""WITH d AS (SELECT *, epoch_ms(ts) AS ms FROM drink_feed), s AS ({STREAM_TIME})
SELECT ms // 30000 * 30000 AS window_start, ms // 30000 * 30000 + 30000 AS window_end, count(*) AS message_count,
       count(*) FILTER (WHERE ms // 30000 * 30000 + 30000 <= stream_ms) AS dropped_count,
       count(*) FILTER (WHERE stream_ms IS NULL OR ms // 30000 * 30000 + 30000 > stream_ms) AS kept_count
FROM s GROUP BY 1, 2""",
    "hopping_grace": f"""WITH d AS ({DECODED_DRINKS}), s AS ({STREAM_TIME}),
p AS (SELECT ms // 10000 * 10000 - k * 10000 AS window_start, calories, stream_ms FROM s, range(3) r(k)
      WHERE calories IS NOT NULL),
k AS (SELECT * FROM p WHERE stream_ms IS NULL OR window_start + 30000 > stream_ms - 5000)
SELECT window_start, window_start + 30000 AS window_end, CAST(sum(calories) AS DOUBLE) AS total_calories,
       CAST(count(*) AS INTEGER) AS message_count,
       floor(CAST(sum(calories) AS DOUBLE) / count(*) * 100 + 0.5) / 100 AS avg_calories_per_drink
FROM k GROUP BY window_start""",
    "lateness_profile": f"""WITH d AS (SELECT DISTINCT "partition", "offset", epoch_ms(ts) AS ms FROM drink_feed),
s AS ({STREAM_TIME})
SELECT "partition", count(*) AS records, count(*) FILTER (WHERE ms < stream_ms) AS late_records,
       max(stream_ms - ms) FILTER (WHERE ms < stream_ms) AS max_lateness_ms,
       count(*) FILTER (WHERE stream_ms - ms > 5000) AS late_over_5s
FROM s GROUP BY "partition\"""",
    "calorie_interval_join": NUTRITION_PAIRS,
    "join_pairs_by_product": f"""WITH p AS ({NUTRITION_PAIRS})
SELECT key, count(*) AS pair_count, count(DISTINCT (high_partition, high_offset)) AS high_matched,
       count(DISTINCT (low_partition, low_offset)) AS low_matched FROM p GROUP BY key""",
    "feed_partition_summary": """SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS distinct_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       min(ts) AS min_ts, max(ts) AS max_ts, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM (SELECT topic, key, value, "partition", "offset", ts FROM drink_feed
      UNION ALL SELECT topic, key, value, "partition", "offset", ts FROM nutrition_feed) GROUP BY 1, 2""",
    "consumer_group_lag": """WITH l AS (SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_ts, committed_offset)) AS committed_offset
       FROM group_offsets GROUP BY ALL),
e AS (SELECT 'coffee_products' AS topic, "partition", max("offset") + 1 AS end_offset FROM drink_feed GROUP BY 2
      UNION ALL SELECT 'nutrition-info', "partition", max("offset") + 1 FROM nutrition_feed GROUP BY 2)
SELECT l.group_id, l.topic, l."partition", l.committed_offset, coalesce(e.end_offset, 0) AS end_offset,
       coalesce(e.end_offset, 0) - l.committed_offset AS lag
FROM l LEFT JOIN e ON l.topic = e.topic AND l."partition" = e."partition\"""",
    "resume_from_offsets": """WITH r AS (SELECT "partition", arg_max(committed_offset, (commit_ts, committed_offset)) AS ro
  FROM group_offsets WHERE group_id = 'drink-analytics' AND topic = 'coffee_products' GROUP BY 1)
SELECT f.* FROM drink_feed f LEFT JOIN r USING ("partition") WHERE f."offset" >= coalesce(r.ro, 0)""",
    "duplicate_delivery_audit": """WITH c AS (SELECT "partition", "offset", count(*) AS copies, any_value(key) AS key,
       any_value(value) AS value, any_value(ts) AS ts, any_value(producer) AS producer FROM drink_feed GROUP BY 1, 2),
e AS (SELECT c.*, coalesce(p."offset" IS NOT NULL AND c.key IS NOT DISTINCT FROM p.key
        AND c.value IS NOT DISTINCT FROM p.value AND c.ts IS NOT DISTINCT FROM p.ts
        AND c.producer IS NOT DISTINCT FROM p.producer, false) AS same
      FROM c LEFT JOIN c p ON p."partition" = c."partition" AND p."offset" = c."offset" - 1),
r AS (SELECT *, max(CASE WHEN NOT same THEN "offset" END) OVER (PARTITION BY "partition" ORDER BY "offset"
        ROWS UNBOUNDED PRECEDING) AS run_start FROM e)
SELECT 'redelivery' AS kind, "partition", "offset", copies FROM c WHERE copies > 1
UNION ALL SELECT 'resend', "partition", "offset", "offset" - run_start + 1 FROM r WHERE same""",
    "producer_progress": """WITH o AS (SELECT producer, ts, epoch_ms(ts) AS ms,
         row_number() OVER w AS n, sum(coalesce(octet_length(encode(value)), 0)) OVER w AS b,
         count(*) OVER (PARTITION BY producer) AS total, min(epoch_ms(ts)) OVER (PARTITION BY producer) AS first_ms
       FROM drink_feed WINDOW w AS (PARTITION BY producer ORDER BY ts, "partition", "offset" ROWS UNBOUNDED PRECEDING)),
r AS (SELECT *, false AS is_final FROM o WHERE n % 10 = 0 UNION ALL SELECT *, true FROM o WHERE n = total)
SELECT producer, n AS total_messages, is_final, CAST(b AS BIGINT) AS total_bytes, ts AS report_ts,
       CASE WHEN ms > first_ms THEN n / ((ms - first_ms) / 1000.0) END AS messages_per_second FROM r""",
    "results_union": """SELECT topic, key, value, "partition", "offset", ts FROM result_feed
WHERE topic IN ('no_milk_drinks', 'coconut_milk_drinks', 'other_milk_drinks', 'high_calorie_count',
                'no_milk_calories_sum', 'windowed_calories', 'windowed_count', 'producer_metrics')""",
    "latest_running_totals": """SELECT topic, "partition", max("offset") AS "offset", arg_max(ts, "offset") AS ts,
       CASE WHEN regexp_full_match(trim(arg_max(value, "offset")), '[-+]?[0-9]+')
            THEN TRY_CAST(trim(arg_max(value, "offset")) AS BIGINT) END AS value
FROM result_feed WHERE topic IN ('high_calorie_count', 'no_milk_calories_sum') GROUP BY 1, 2""",
    "drink_projection": """SELECT id, product_name, size, coalesce(milk, 0) AS milk, coalesce(whip, 0) AS whip,
       coalesce(serv_size_m_l, 0) AS serv_size_m_l, coalesce(calories, 0) AS calories FROM menu_products""",
    "menu_table_reload": """SELECT row_number() OVER (ORDER BY id) AS id, product_name, size, milk, whip, serv_size_m_l,
       calories, total_fat_g, saturated_fat_g, trans_fat_g, cholesterol_mg, sodium_mg, total_carbs_g, fiber_g,
       sugar_g, caffeine_mg FROM menu_products""",
    "nutrition_join_unmatched": f"""WITH n AS ({DECODED_NUTRITION}),
r AS (SELECT * FROM n WHERE calories IS NOT NULL AND key IS NOT NULL),
f AS (SELECT r.key, r.calories >= 200 AS high,
             EXISTS (SELECT 1 FROM r o WHERE o.key = r.key AND (o.calories >= 200) <> (r.calories >= 200)
                     AND abs(o.ms - r.ms) <= 300000) AS matched FROM r)
SELECT key, count(*) FILTER (WHERE high) AS high_readings,
       count(*) FILTER (WHERE high AND NOT matched) AS high_unmatched,
       count(*) FILTER (WHERE NOT high) AS low_readings,
       count(*) FILTER (WHERE NOT high AND NOT matched) AS low_unmatched
FROM f GROUP BY key""",
    "late_records_by_producer": f"""WITH d AS (SELECT *, epoch_ms(ts) AS ms FROM drink_feed), s AS ({STREAM_TIME})
SELECT producer, ms // 30000 * 30000 AS window_start, ms // 30000 * 30000 + 30000 AS window_end,
       count(*) AS message_count, count(*) FILTER (WHERE ms < stream_ms) AS late_count,
       max(stream_ms - ms) FILTER (WHERE ms < stream_ms) AS max_lateness_ms
FROM s GROUP BY 1, 2, 3""",
    "commit_regressions": """WITH o AS (SELECT group_id, topic, "partition", commit_ts, committed_offset,
         lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                     ORDER BY commit_ts, committed_offset) AS previous_offset
       FROM group_offsets)
SELECT group_id, topic, "partition", commit_ts, committed_offset, previous_offset,
       previous_offset - committed_offset AS reread_records
FROM o WHERE committed_offset < previous_offset""",
    "hot_key_window_share": """WITH c AS (SELECT epoch_ms(ts) // 30000 * 30000 AS window_start, key, count(*) AS n
       FROM drink_feed WHERE key IS NOT NULL GROUP BY 1, 2)
SELECT window_start, window_start + 30000 AS window_end, sum(n) AS message_count,
       arg_max(key, (n, key)) AS top_key, max(n) AS top_count, max(n) / sum(n) AS top_share
FROM c GROUP BY window_start""",
    "missing_offset_ranges": """WITH p AS (SELECT DISTINCT topic, "partition", "offset" FROM drink_feed
           UNION SELECT DISTINCT topic, "partition", "offset" FROM nutrition_feed),
l AS (SELECT *, lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM p)
SELECT topic, "partition", prev + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - prev - 1 AS missing_count FROM l WHERE "offset" - prev > 1""",
    "producer_rate_by_window": """SELECT producer, epoch_ms(ts) // 30000 * 30000 AS window_start,
       epoch_ms(ts) // 30000 * 30000 + 30000 AS window_end, count(*) AS message_count,
       CAST(sum(coalesce(octet_length(encode(value)), 0)) AS BIGINT) AS total_bytes,
       count(*) / 30.0 AS messages_per_second,
       sum(coalesce(octet_length(encode(value)), 0)) / 30.0 AS bytes_per_second
FROM drink_feed GROUP BY 1, 2, 3""",
}

ORACLE_SQL["running_totals_per_commit"] = f"""WITH d AS ({DECODED_DRINKS}),
i AS (SELECT ms // 30000 * 30000 AS commit_start,
             count(*) FILTER (WHERE calories > 200) AS hi_n,
             count(*) FILTER (WHERE milk = 0 AND calories IS NOT NULL) AS nm_n,
             coalesce(sum(calories) FILTER (WHERE milk = 0 AND calories IS NOT NULL), 0) AS nm_sum
      FROM d GROUP BY 1),
c AS (SELECT *, sum(hi_n) OVER w AS hi_total, sum(nm_sum) OVER w AS nm_total FROM i
      WINDOW w AS (ORDER BY commit_start ROWS UNBOUNDED PRECEDING))
SELECT 'high_calorie_count' AS topic, commit_start, commit_start + 30000 AS commit_end,
       CAST(hi_total AS BIGINT) AS value, hi_n AS updates FROM c WHERE hi_n > 0
UNION ALL
SELECT 'no_milk_calories_sum', commit_start, commit_start + 30000, CAST(nm_total AS BIGINT), nm_n
FROM c WHERE nm_n > 0"""

ORACLE_SQL["drink_nutrition_enrich"] = f"""WITH n AS ({DECODED_NUTRITION}),
r AS (SELECT DISTINCT ON (key, ts) * FROM n WHERE is_object AND key IS NOT NULL
      ORDER BY key, ts, "partition" DESC, "offset" DESC)
SELECT d."partition", d."offset", d.ts, d.key, r."partition" AS reading_partition, r."offset" AS reading_offset,
       r.ts AS reading_ts, r.calories, r.total_fat_g, r.saturated_fat_g, r.trans_fat_g, r.cholesterol_mg, r.sodium_mg,
       r.total_carbs_g, r.fiber_g, r.sugar_g, r.caffeine_mg
FROM drink_feed d ASOF LEFT JOIN r ON d.key = r.key AND d.ts >= r.ts"""

ORACLE_SQL["result_feed_current"] = """WITH l AS (SELECT DISTINCT ON (topic, "partition", key) * FROM result_feed
      WHERE key IS NOT NULL AND topic IN ('high_calorie_count', 'no_milk_calories_sum', 'windowed_calories', 'windowed_count',
            'producer_metrics_tumbling', 'producer_metrics_hopping', 'producer_metrics_session')
      ORDER BY topic, "partition", key, "offset" DESC)
SELECT topic, "partition", key, value, "offset", ts FROM l WHERE value IS NOT NULL"""

ORACLE_SQL["menu_to_pairs"] = """WITH p AS (SELECT *, row_number() OVER (ORDER BY id) AS n FROM menu_products)
SELECT 'drinks-info' AS topic, count(*) AS total FROM p
UNION ALL SELECT 'nutrition-info', count(*) FROM p
UNION ALL SELECT 'high-calorie-nutrition', count(*) FROM p WHERE calories >= 200
UNION ALL SELECT 'low-calorie-nutrition', count(*) FROM p WHERE calories < 200
UNION ALL SELECT 'joined-nutrition-info', count(*)
FROM p h JOIN p l ON h.product_name = l.product_name AND h.calories >= 200 AND l.calories < 200 AND abs(h.n - l.n) <= 3000"""

"""Shop clickstream reports over ``user_actions`` (with ``products`` and ``cities``).

A raw action row is normally one of: a search (keyword set), a click (category
and product set), an order or a payment (comma-separated id lists).  Absent
values are sentinels: ``-1`` for ids and the text ``null`` for keywords and
lists.  The reports below read those rows as they arrive, in one scan each.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickloom.functions.parsing import (id_list, id_list_has_bad_entry, is_null_sentinel, no_id,
                                         parse_action_time)
from clickloom.functions.text import code_point_slice, space_tokens
from clickloom.operators.aggregates import frequency_map
from clickloom.operators.joins import bounded_broadcast, join_dimension
from clickloom.operators.ranking import rank_per_group, top_k, top_n_per_group
from clickloom.operators.sequences import consecutive_pairs
from clickloom.session import Workspace, use_utc
from clickloom.sources.files import from_collection
from clickloom.sources.tables import read_table
from clickloom.sources.writers import durable

# Product and city rows are narrow (~50 bytes): at most ~100 MB is ever broadcast.
DIMENSION_ROWS = 2_000_000

# ---------------------------------------------------------------------------
# Category rankings
# ---------------------------------------------------------------------------

_CLICK, _ORDER, _PAY = 0, 1, 2


def _category_events(actions: DataFrame, first_action_only: bool) -> DataFrame:
    """One row (category_id, kind) per counted action on a category.

    With ``first_action_only`` a row counts only for its first applicable kind:
    a click, else its order list, else its pay list.  Otherwise every kind of
    every row counts.
    """
    cc = F.col("click_category_id")
    is_click = ~no_id(cc)
    has_order = ~is_null_sentinel("order_category_ids")
    has_pay = ~is_null_sentinel("pay_category_ids")

    def tagged(ids, kind):
        return F.transform(ids, lambda x: F.struct(x.alias("category_id"), F.lit(kind).alias("kind")))

    click_ev = F.array(F.struct(cc.alias("category_id"), F.lit(_CLICK).alias("kind")))
    order_ev = tagged(id_list("order_category_ids"), _ORDER)
    pay_ev = tagged(id_list("pay_category_ids"), _PAY)
    empty = F.array().cast("array<struct<category_id:bigint,kind:int>>")
    if first_action_only:
        events = (F.when(is_click, click_ev).when(has_order, order_ev).when(has_pay, pay_ev).otherwise(empty))
    else:
        events = F.concat(F.when(is_click, click_ev).otherwise(empty),
                          F.coalesce(order_ev, empty), F.coalesce(pay_ev, empty))
    return actions.select(F.inline(events))


def _count_kinds(events: DataFrame) -> DataFrame:
    k = F.col("kind")
    return events.groupBy("category_id").agg(
        F.count_if(k == _CLICK).alias("click_count"),
        F.count_if(k == _ORDER).alias("order_count"),
        F.count_if(k == _PAY).alias("pay_count"))


def category_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments of every category, each kind counted independently."""
    return _count_kinds(_category_events(actions, first_action_only=False))


def hot_categories(actions: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` categories by clicks, then orders, then payments (then category id).

    A row counts only for its first applicable action.  One scan, one partial
    aggregation per task, and a top-K that merges at most ``n`` rows per task.
    """
    counts = _count_kinds(_category_events(actions, first_action_only=True))
    order = [F.desc("click_count"), F.desc("order_count"), F.desc("pay_count"), F.asc("category_id")]
    return top_k(counts, order, n).select("category_id", "click_count", "order_count", "pay_count",
                                          F.col("rank").cast("int"))


def hot_category_sessions(actions: DataFrame, n: int = 10, m: int = 10) -> DataFrame:
    """For each of the top ``n`` categories, the ``m`` sessions that clicked it most.

    The top categories are at most ``n`` rows, so they are broadcast into a
    semi-join that keeps only their clicks.
    """
    top = hot_categories(actions, n).select(F.col("category_id").alias("click_category_id"))
    clicks = actions.select("click_category_id", "session_id").join(F.broadcast(top), "click_category_id",
                                                                       "left_semi")
    per_session = clicks.groupBy("click_category_id", "session_id").agg(F.count(F.lit(1)).alias("click_count"))
    ranked = top_n_per_group(per_session, ["click_category_id"], [F.desc("click_count"), F.asc("session_id")], m)
    return ranked.select(F.col("click_category_id").alias("category_id"), "session_id", "click_count",
                         F.col("rank").cast("int"))


# ---------------------------------------------------------------------------
# Page flow
# ---------------------------------------------------------------------------

def page_flow_conversion(spark: SparkSession, actions: DataFrame, path: Sequence[int] = tuple(range(1, 8)),
                         bucket_seconds: int = 60) -> DataFrame:
    """Single-step conversion rates along ``path`` within sessions.

    Rows with a malformed action time are left out.  Within a session rows are
    ordered by time, then page id (NULL last); a move a->b is a pair of
    adjacent rows.  rate = moves a->b / rows on page a.  Sessions are paired in
    time buckets (see ``consecutive_pairs``), so a very long session is split
    over many tasks.
    """
    use_utc(spark)
    kept = (actions.select("session_id", "page_id", parse_action_time("action_time").alias("ts"))
                   .where(F.col("ts").isNotNull()))
    order = [F.col("ts"), F.col("page_id").isNull(), F.col("page_id")]
    bucket = F.floor(F.unix_seconds("ts") / bucket_seconds)
    pairs = consecutive_pairs(kept, "session_id", order, "page_id", bucket)
    steps = from_collection(spark, [(int(a), int(b)) for a, b in zip(path, path[1:])],
                            "from_page bigint, to_page bigint")
    moves = (pairs.join(F.broadcast(steps), (pairs.value == steps.from_page) & (pairs.next_value == steps.to_page))
                  .groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("moves")))
    visits = (kept.where(F.col("page_id").isin([int(p) for p in path[:-1]]))
                  .groupBy(F.col("page_id").alias("from_page")).agg(F.count(F.lit(1)).alias("visits")))
    return (moves.join(visits, "from_page")
                 .select("from_page", "to_page", "moves", "visits",
                         (F.col("moves") / F.col("visits")).cast("double").alias("conversion_rate")))


# ---------------------------------------------------------------------------
# Area top products with city share remark
# ---------------------------------------------------------------------------

# Label of the remainder share in the city remark ("other").
OTHER_CITIES_LABEL = "其他"


def city_share_remark(city_counts: DataFrame, group_cols: Sequence[str], city_col: str = "city_name",
                      count_col: str = "clicks", shown: int = 2, other_label: str = OTHER_CITIES_LABEL) -> DataFrame:
    """Per group: total count and a remark naming its two largest cities as ``name p%``, joined by ``, ``,
    plus ``other r%`` when the group has more cities than shown.

    ``p`` is the truncated percentage of the group total; ``r`` is 100 minus the
    shown percentages.  Input: one row per (group, city) with its count.  One
    window over each group (at most one row per city) gives the total, the
    number of cities and the city ranks; the final gathering of the top cities
    needs no further shuffle.
    """
    w = Window.partitionBy(*group_cols)
    ranked = (city_counts
              .withColumn("_total", F.sum(count_col).over(w))
              .withColumn("_cities", F.count(F.lit(1)).over(w))
              .withColumn("_rn", F.row_number().over(w.orderBy(F.desc(count_col), F.asc(city_col)))))
    top = ranked.where(F.col("_rn") <= shown).groupBy(*group_cols).agg(
        F.sort_array(F.collect_list(F.struct("_rn", F.col(city_col).alias("name"), F.col(count_col).alias("n"))))
        .alias("_top"), F.first("_total").alias("_total"), F.first("_cities").alias("_cities"))

    def pct(x):
        return F.floor(x["n"] * 100 / F.col("_total")).cast("bigint")

    parts = F.transform("_top", lambda x: F.concat(x["name"], F.lit(" "), pct(x).cast("string"), F.lit("%")))
    shown_pct = F.aggregate("_top", F.lit(0).cast("bigint"), lambda acc, x: acc + pct(x))
    remark = F.concat(F.array_join(parts, ", "),
                      F.when(F.col("_cities") > shown,
                             F.concat(F.lit(f", {other_label} "), (F.lit(100) - shown_pct).cast("string"), F.lit("%")))
                      .otherwise(F.lit("")))
    return top.select(*group_cols, F.col("_total").cast("bigint").alias("click_count"), remark.alias("city_remark"))


def area_top_products(actions: DataFrame, products: DataFrame, cities: DataFrame, n: int = 3) -> DataFrame:
    """Per area, the product names with click rank <= ``n`` (ties share a rank) and their city remark.

    Clicks are joined to the product and city dimensions (broadcast after a row
    count check) and counted per (area, product name, city) in one partial
    aggregation; a window per (area, product name) builds each remark, and a
    rank per area (limited before its shuffle) keeps the top names.
    """
    clicks = actions.where(~no_id("click_product_id")).select(
        F.col("click_product_id").alias("product_id"), "city_id")
    prod = bounded_broadcast(products.select("product_id", "product_name"), DIMENSION_ROWS)
    city = bounded_broadcast(cities.select("city_id", "city_name", "area"), DIMENSION_ROWS)
    per_city = (clicks.join(prod, "product_id").join(city, "city_id")
                      .groupBy("area", "product_name", "city_name").agg(F.count(F.lit(1)).alias("clicks")))
    groups = city_share_remark(per_city, ["area", "product_name"])
    ranked = rank_per_group(groups, ["area"], [F.desc("click_count")], n)
    return ranked.select("area", "product_name", "click_count", "city_remark", F.col("rank").cast("int"))


# ---------------------------------------------------------------------------
# Sessions, enrichment and flattening
# ---------------------------------------------------------------------------

SESSION_SUMMARY_SCHEMA = T.StructType([
    T.StructField("session_id", T.StringType()), T.StructField("user_id", T.LongType()),
    T.StructField("first_ts", T.TimestampType()), T.StructField("last_ts", T.TimestampType()),
    T.StructField("actions", T.LongType()), T.StructField("clicks", T.LongType()),
    T.StructField("orders", T.LongType()), T.StructField("pays", T.LongType()),
    T.StructField("pages", T.LongType())])


def session_summary(actions: DataFrame) -> DataFrame:
    """One row per session: owner, first and last time, action counts and distinct pages."""
    ts = parse_action_time("action_time")
    return actions.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts"),
        F.count(F.lit(1)).alias("actions"),
        F.count_if(~no_id("click_category_id")).alias("clicks"),
        F.count_if(~is_null_sentinel("order_category_ids")).alias("orders"),
        F.count_if(~is_null_sentinel("pay_category_ids")).alias("pays"),
        F.count_distinct("page_id").alias("pages"))


def enrich_clicks_with_products(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Every click row with its product name and channel (NULL when the product is unknown)."""
    clicks = actions.where(~no_id("click_product_id")).select(
        "session_id", "action_time", "click_category_id", "click_product_id")
    prod = products.select(F.col("product_id").alias("click_product_id"), "product_name", "extend_info")
    return join_dimension(clicks, prod, "click_product_id", "left", DIMENSION_ROWS).select(
        "session_id", "action_time", "click_category_id", "click_product_id", "product_name", "extend_info")


def actions_with_area(actions: DataFrame, cities: DataFrame, unknown: str = "unknown") -> DataFrame:
    """Every action with its city name and area; NULL, 0 or unlisted cities give ``unknown``."""
    joined = join_dimension(actions.select("session_id", "action_time", "city_id"),
                            cities.select("city_id", "city_name", "area"), "city_id", "left", DIMENSION_ROWS)
    return joined.select("session_id", "action_time", "city_id",
                         F.coalesce("city_name", F.lit(unknown)).alias("city_name"),
                         F.coalesce("area", F.lit(unknown)).alias("area"))


def action_product_rows(actions: DataFrame) -> DataFrame:
    """One row per product an action touched: the clicked one, and each ordered or paid entry."""
    click = F.when(~no_id("click_product_id"),
                   F.array(F.struct(F.lit("click").alias("kind"), F.lit(1).alias("pos"),
                                    F.col("click_product_id").alias("product_id"))))

    def listed(col, kind):
        return F.transform(id_list(col), lambda x, i: F.struct(F.lit(kind).alias("kind"),
                                                                (i + 1).alias("pos"), x.alias("product_id")))

    empty = F.array().cast("array<struct<kind:string,pos:int,product_id:bigint>>")
    rows = F.concat(F.coalesce(click, empty), F.coalesce(listed("order_product_ids", "order"), empty),
                    F.coalesce(listed("pay_product_ids", "pay"), empty))
    return actions.select("session_id", "action_time", F.inline(rows))


# ---------------------------------------------------------------------------
# Typed ingest with quarantine
# ---------------------------------------------------------------------------

ID_COLUMNS = ("user_id", "page_id", "click_category_id", "click_product_id", "city_id")
LIST_COLUMNS = ("order_category_ids", "order_product_ids", "pay_category_ids", "pay_product_ids")

TYPED_ACTIONS_SCHEMA = T.StructType([
    T.StructField("action_date", T.DateType()), T.StructField("user_id", T.LongType()),
    T.StructField("session_id", T.StringType()), T.StructField("page_id", T.LongType()),
    T.StructField("action_ts", T.TimestampType()), T.StructField("search_keyword", T.StringType()),
    T.StructField("click_category_id", T.LongType()), T.StructField("click_product_id", T.LongType()),
    *[T.StructField(c, T.ArrayType(T.LongType())) for c in LIST_COLUMNS],
    T.StructField("city_id", T.LongType())])


def reject_reason(actions: DataFrame) -> F.Column:
    """Why a raw action row cannot be typed, or NULL if it can."""
    bad_list = F.lit(False)
    for c in LIST_COLUMNS:
        bad_list = bad_list | id_list_has_bad_entry(c)
    return (F.when(parse_action_time("action_time").isNull(), F.lit("unparsable action_time"))
             .when(bad_list, F.lit("non-integer list entry")))


def typed_actions(actions: DataFrame) -> DataFrame:
    """Typed view of raw actions (valid rows only): dates and times parsed, -1 ids and
    ``null`` keywords as NULL, id lists as arrays of bigint."""
    good = actions.where(reject_reason(actions).isNull())
    ids = {c: F.when(F.col(c) != F.lit(-1), F.col(c)) for c in ID_COLUMNS}
    return good.select(
        F.try_to_date("action_date", "yyyy-MM-dd").alias("action_date"), ids["user_id"].alias("user_id"),
        "session_id", ids["page_id"].alias("page_id"), parse_action_time("action_time").alias("action_ts"),
        F.when(F.col("search_keyword") != F.lit("null"), F.col("search_keyword")).alias("search_keyword"),
        ids["click_category_id"].alias("click_category_id"), ids["click_product_id"].alias("click_product_id"),
        *[id_list(c).alias(c) for c in LIST_COLUMNS], ids["city_id"].alias("city_id"))


def quarantined_actions(actions: DataFrame) -> DataFrame:
    """Raw rows that cannot be typed, unchanged, with the reason."""
    return actions.withColumn("reason", reject_reason(actions)).where(F.col("reason").isNotNull())


def ingest_user_actions(spark: SparkSession, actions: DataFrame, typed_path: str,
                        quarantine_path: str) -> DataFrame:
    """Write the typed action table partitioned by day, and the rejected rows with a reason.

    Returns the typed table as stored.  Every input row lands in exactly one of
    the two outputs.
    """
    use_utc(spark)
    typed_actions(actions).hint("rebalance", "action_date").write.partitionBy("action_date").parquet(typed_path)
    quarantined_actions(actions).write.parquet(quarantine_path)
    stored = spark.read.schema(TYPED_ACTIONS_SCHEMA).parquet(typed_path)
    return stored.select(*TYPED_ACTIONS_SCHEMA.fieldNames())


# ---------------------------------------------------------------------------
# Jobs over a folder of input tables
# ---------------------------------------------------------------------------

def hot_categories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_categories(read_table(spark, data_dir, "user_actions"))


def hot_category_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_category_sessions(read_table(spark, data_dir, "user_actions"))


def category_action_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_action_counts(read_table(spark, data_dir, "user_actions"))


def page_flow_conversion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return page_flow_conversion(spark, read_table(spark, data_dir, "user_actions"))


def area_top_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return area_top_products(read_table(spark, data_dir, "user_actions"), read_table(spark, data_dir, "products"),
                             read_table(spark, data_dir, "cities"))


def session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session summary stored once in this run's workspace; later steps read the stored table."""
    use_utc(spark)
    ws = Workspace(spark, "session_summary")
    summary = session_summary(read_table(spark, data_dir, "user_actions"))
    return durable(spark, summary, ws.sub("sessions"), SESSION_SUMMARY_SCHEMA)


def enrich_clicks_with_products_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_clicks_with_products(read_table(spark, data_dir, "user_actions"),
                                       read_table(spark, data_dir, "products"))


def actions_with_area_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return actions_with_area(read_table(spark, data_dir, "user_actions"), read_table(spark, data_dir, "cities"))


def action_product_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return action_product_rows(read_table(spark, data_dir, "user_actions"))


def ingest_user_actions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = Workspace(spark, "ingest_user_actions")
    return ingest_user_actions(spark, read_table(spark, data_dir, "user_actions"), ws.sub("actions_typed"),
                               ws.sub("actions_quarantine"))


# ---------------------------------------------------------------------------
# Search keywords
# ---------------------------------------------------------------------------

def _searches(actions: DataFrame) -> DataFrame:
    return actions.where(~is_null_sentinel("search_keyword"))


def split_keywords_outer(actions: DataFrame) -> DataFrame:
    """One row per space-separated token of each search keyword; keywords without tokens keep one row."""
    tokens = space_tokens("search_keyword")
    exploded = _searches(actions).select("session_id", "action_time", "search_keyword",
                                         F.posexplode_outer(tokens).alias("p", "token"))
    return exploded.select("session_id", "action_time", "search_keyword", (F.col("p") + 1).cast("int").alias("pos"),
                           "token", F.length("token").cast("int").alias("token_length"))


def keyword_frequency_map(actions: DataFrame) -> DataFrame:
    """Per action date, a map from each exact keyword text to its number of searches."""
    return frequency_map(_searches(actions), ["action_date"], "search_keyword", "keyword_counts")


def keyword_substring(actions: DataFrame, begin: int = 0, end: int = 5) -> DataFrame:
    """Code-point slice [begin, end) of each keyword (rows whose keyword is not the text ``null``)."""
    kw = F.col("search_keyword")
    rows = actions.where(kw.isNull() | (kw != F.lit("null")))
    return rows.select("session_id", "action_time", "search_keyword",
                       code_point_slice("search_keyword", begin, end).alias("keyword_part"))


def split_keywords_outer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_keywords_outer(read_table(spark, data_dir, "user_actions"))


def keyword_frequency_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_frequency_map(read_table(spark, data_dir, "user_actions"))


def keyword_substring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyword_substring(read_table(spark, data_dir, "user_actions"))


def split_keywords_lateral(actions: DataFrame) -> DataFrame:
    """One (token, length) row per space-separated token of each search keyword; keywords
    without tokens give no row (the inner form of ``split_keywords_outer``)."""
    exploded = _searches(actions).select("session_id", "action_time", "search_keyword",
                                         F.posexplode(space_tokens("search_keyword")).alias("p", "token"))
    return exploded.select("session_id", "action_time", "search_keyword", (F.col("p") + 1).cast("int").alias("pos"),
                           "token", F.length("token").cast("int").alias("token_length"))


def mean_page_per_user(actions: DataFrame) -> DataFrame:
    """Per user, the truncated mean page id of the actions that have one."""
    from clickloom.operators.aggregates import mean_by_key
    return mean_by_key(actions, ["user_id"], "page_id", "mean_page_id")


def split_keywords_lateral_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_keywords_lateral(read_table(spark, data_dir, "user_actions"))


def mean_page_per_user_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_page_per_user(read_table(spark, data_dir, "user_actions"))


def top_keywords_per_day(actions: DataFrame, n: int = 10) -> DataFrame:
    """Per action date, the ``n`` most searched exact keyword texts, ties by keyword, ranked 1..n.

    Searches are counted per (day, keyword) with partial aggregation, and the
    per-day limit is applied within each task before the shuffle by day.
    """
    counts = _searches(actions).groupBy("action_date", F.col("search_keyword").alias("keyword")).agg(
        F.count(F.lit(1)).alias("searches"))
    ranked = top_n_per_group(counts, ["action_date"], [F.desc("searches"), F.asc("keyword")], n)
    return ranked.select("action_date", "keyword", "searches", F.col("rank").cast("int"))


def top_keywords_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_keywords_per_day(read_table(spark, data_dir, "user_actions"))


def category_funnel(actions: DataFrame) -> DataFrame:
    """Per category: sessions that clicked it, and how many of them later ordered or paid it in the same session.

    Rows with a malformed action time are left out.  "Later" is strictly after
    the session's first click on the category.  One aggregation per (session,
    category) holds the first click and the last order and payment times, so a
    long session is combined within tasks before any shuffle.
    """
    ts = parse_action_time("action_time")
    kept = actions.select("session_id", ts.alias("ts"), "click_category_id", "order_category_ids",
                          "pay_category_ids").where(F.col("ts").isNotNull())
    events = kept.select("session_id", "ts", F.inline(F.concat(
        F.when(~no_id("click_category_id"), F.array(F.struct(F.col("click_category_id").alias("category_id"),
                                                              F.lit(_CLICK).alias("kind"))))
         .otherwise(F.array().cast("array<struct<category_id:bigint,kind:int>>")),
        F.coalesce(F.transform(id_list("order_category_ids"),
                               lambda x: F.struct(x.alias("category_id"), F.lit(_ORDER).alias("kind"))),
                   F.array().cast("array<struct<category_id:bigint,kind:int>>")),
        F.coalesce(F.transform(id_list("pay_category_ids"),
                               lambda x: F.struct(x.alias("category_id"), F.lit(_PAY).alias("kind"))),
                   F.array().cast("array<struct<category_id:bigint,kind:int>>")))))
    k = F.col("kind")
    per_session = events.groupBy("session_id", "category_id").agg(
        F.min(F.when(k == _CLICK, F.col("ts"))).alias("first_click"),
        F.max(F.when(k == _ORDER, F.col("ts"))).alias("last_order"),
        F.max(F.when(k == _PAY, F.col("ts"))).alias("last_pay")).where(F.col("first_click").isNotNull())
    counts = per_session.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("clicked_sessions"),
        F.count_if(F.col("last_order") > F.col("first_click")).alias("ordered_sessions"),
        F.count_if(F.col("last_pay") > F.col("first_click")).alias("paid_sessions"))
    return counts.select("category_id", "clicked_sessions", "ordered_sessions", "paid_sessions",
                         (F.col("ordered_sessions") / F.col("clicked_sessions")).alias("order_rate"),
                         (F.col("paid_sessions") / F.col("clicked_sessions")).alias("pay_rate"))


def category_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return category_funnel(read_table(spark, data_dir, "user_actions"))


def lapsed_users(actions: DataFrame) -> DataFrame:
    """Users who were active on one day and absent on the next: ``(absent_date, user_id)``.

    Only days on which the log has any action count as a next day, so the end of the log makes nobody absent.  Rows
    without a user or a valid date are left out.
    """
    active = actions.select(F.col("action_date").try_cast("date").alias("absent_date"), "user_id").dropna().distinct()
    expected = active.select(F.date_add("absent_date", 1).alias("absent_date"), "user_id")
    days = active.select("absent_date").distinct()
    return expected.join(days, "absent_date", "left_semi").join(active, ["absent_date", "user_id"], "left_anti")


def lapsed_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lapsed_users(read_table(spark, data_dir, "user_actions"))


def products_paid_together(actions: DataFrame, n: int = 5) -> DataFrame:
    """For each product, the ``n`` others that stand in most of its paid baskets; the smaller id wins a tie.

    Equal baskets are counted first, so a basket that one account pays for over and over is paired up once.
    """
    baskets = actions.select(F.array_sort(F.array_distinct(id_list("pay_product_ids"))).alias("basket")) \
        .where(F.size("basket") > 1).groupBy("basket").agg(F.count(F.lit(1)).alias("times"))
    pairs = baskets.select("basket", "times", F.explode("basket").alias("product_id")) \
        .select("times", "product_id", F.explode("basket").alias("companion_id")).where("product_id <> companion_id")
    counted = pairs.groupBy("product_id", "companion_id").agg(F.sum("times").alias("baskets"))
    return top_n_per_group(counted, ["product_id"], [F.desc("baskets"), F.asc("companion_id")], n)


def products_paid_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_paid_together(read_table(spark, data_dir, "user_actions"))

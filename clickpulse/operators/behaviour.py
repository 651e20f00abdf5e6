"""Operators over the user-action log that follow visitors from one action to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions.text import not_blank, trimmed
from clickpulse.functions.time import parse_strict_date, parse_strict_utc_time
from clickpulse.operators.actions import (
    action_category_tokens,
    action_kind,
    actions_in_date_range,
    following_actions,
    is_click,
)
from clickpulse.operators.ranking import top_k_per_group


def daily_traffic(loaded: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Actions, sessions, users and actions of each kind per day of the loaded catalog table.

    The loaded table holds null where the raw log has no click or a blank list.
    Date bounds select partitions; with a bound, rows without a day are left out.
    """
    click = F.col("click_category_id").isNotNull()
    order = ~click & F.col("order_category_ids").isNotNull()
    pay = ~click & F.col("order_category_ids").isNull() & F.col("pay_category_ids").isNotNull()
    return actions_in_date_range(loaded, start, end).groupBy("date").agg(
        F.count("*").alias("action_count"),
        F.count_distinct("session_id").alias("session_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_if(click).alias("click_actions"),
        F.count_if(order).alias("order_actions"),
        F.count_if(pay).alias("pay_actions"),
    )


def page_hops(actions: DataFrame) -> DataFrame:
    """How often visits of a page continue to each next page of the session.

    ``visit_count`` includes visits that end a session, so a page's rates sum to 1 at most.
    """
    hops = following_actions(actions).groupBy("page_id", "next_page_id").agg(F.count("*").alias("hop_count"))
    return (
        hops.withColumn("visit_count", F.sum("hop_count").over(Window.partitionBy("page_id")))
        .where("next_page_id is not null")
        .select("page_id", "next_page_id", "hop_count", "visit_count",
                (F.col("hop_count") / F.col("visit_count")).alias("conversion_rate"))
    )


def area_top_products(actions: DataFrame, cities: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k most-clicked products of each area; unlisted cities form one group with a null area.

    Clicks are counted per city first, so the joins see counts and not clicks.
    """
    product_click = is_click() & F.col("click_product_id").isNotNull() & (F.col("click_product_id") != -1)
    per_city = actions.where(product_click).groupBy("city_id", F.col("click_product_id").alias("product_id")).count()
    per_area = (
        per_city.join(cities.select("city_id", "area"), "city_id", "left")
        .groupBy("area", "product_id").agg(F.sum("count").alias("click_count"))
    )
    best = top_k_per_group(per_area, ["area"], [F.desc("click_count"), F.asc("product_id")], k)
    return best.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "area", "rank", "product_id", "product_name", "click_count")


def category_funnel(actions: DataFrame) -> DataFrame:
    """Sessions that clicked a category, then ordered it, then paid for it.

    A session ordered when its last order is not before its first click.  It
    paid when one of its orders lies between its first click and last payment.
    """
    timed = actions.withColumn("action_time", parse_strict_utc_time(F.col("action_time"))).where("action_time is not null")
    keys = ["category_id", "session_id"]
    tokens = action_category_tokens(timed, keep=("session_id", "action_time"))
    at = lambda kind: F.when(F.col("action_kind") == kind, F.col("action_time"))
    clicked = tokens.groupBy(*keys).agg(
        F.min(at("click")).alias("first_click"), F.max(at("order")).alias("last_order"), F.max(at("pay")).alias("last_pay"),
    ).where("first_click is not null")
    paid = (
        tokens.where("action_kind = 'order'").select(*keys, "action_time").distinct()
        .join(clicked.where("last_pay >= first_click"), keys)
        .where("action_time between first_click and last_pay")
        .select(*keys, F.lit(True).alias("paid")).distinct()
    )
    return clicked.join(paid, keys, "left").groupBy("category_id").agg(
        F.count("*").alias("clicked_sessions"),
        F.count_if(F.col("last_order") >= F.col("first_click")).alias("ordered_sessions"),
        F.count("paid").alias("paid_sessions"),
    )


def user_retention(actions: DataFrame) -> DataFrame:
    """Users active again on each day after the day they were first seen."""
    days = actions.select("user_id", parse_strict_date(F.col("date")).alias("date")).where("date is not null").distinct()
    first = F.min("date").over(Window.partitionBy("user_id"))
    active = (
        days.withColumn("first_date", first)
        .groupBy("first_date", F.date_diff("date", "first_date").alias("day_number"))
        .agg(F.count("*").alias("active_users"))
    )
    # Everybody is active on day 0, the largest count of each cohort.
    return active.withColumn("cohort_users", F.max("active_users").over(Window.partitionBy("first_date")))


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """Pairs of products that share orders, with their lift over chance.

    An order is one action; its products are the different trimmed ids of its list.
    """
    ids = F.array_distinct(F.transform(F.split("order_product_ids", ",", -1), trimmed))
    baskets = actions.where(action_kind() == "order").select(
        F.array_sort(F.filter(ids, lambda p: p != "")).alias("products")).where("size(products) > 0")
    orders = baskets.agg(F.count("*")).scalar()
    alone = baskets.select(F.explode("products").alias("product")).groupBy("product").count()
    later = F.expr("slice(products, position + 2, size(products))")
    pairs = (
        baskets.select("products", F.posexplode("products").alias("position", "product_a"))
        .select("product_a", F.explode(later).alias("product_b"))
        .groupBy("product_a", "product_b").agg(F.count("*").alias("order_count"))
    )
    of = lambda name: alone.select(F.col("product").alias(name), F.col("count").alias(f"{name}_orders"))
    # Products of counts can pass the range of a long, so they are doubles.
    lift = F.col("order_count").cast("double") * orders / (F.col("product_a_orders").cast("double") * F.col("product_b_orders"))
    return pairs.join(of("product_a"), "product_a").join(of("product_b"), "product_b").select(
        "product_a", "product_b", "order_count", lift.alias("lift"))


def search_outcomes(actions: DataFrame) -> DataFrame:
    """How often each keyword was searched, and how often a click or an order followed before the session's next search.

    Actions are first reduced to one row for each second of a session, so a
    session with very many actions is bounded by the time it spans.
    """
    kind, at = action_kind(), parse_strict_utc_time(F.col("action_time"))
    timed = actions.select("session_id", at.alias("at"), kind.alias("kind"), "search_keyword").where("at is not null")
    searches = timed.where(not_blank(F.col("search_keyword"))).select(
        "session_id", "at", trimmed(F.regexp_replace(F.lower("search_keyword"), r"[\x00-\x20]+", " ")).alias("keyword"))
    seconds = timed.groupBy("session_id", "at").agg(
        F.bool_or(not_blank(F.col("search_keyword"))).alias("searched"), F.bool_or(F.col("kind") == "click").alias("clicked"),
        F.bool_or(F.col("kind") == "order").alias("ordered"))
    so_far = Window.partitionBy("session_id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outcomes = (
        seconds.withColumn("since", F.last(F.when(F.col("searched"), F.col("at")), ignorenulls=True).over(so_far))
        .where("since is not null").groupBy("session_id", F.col("since").alias("at"))
        .agg(F.bool_or("clicked").alias("clicked"), F.bool_or("ordered").alias("ordered"))
    )
    times = searches.groupBy("session_id", "at", "keyword").agg(F.count("*").alias("n"))
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))
    return times.join(outcomes, ["session_id", "at"]).groupBy("keyword").agg(
        F.sum("n").alias("search_count"), total(F.col("clicked")).alias("clicked_count"), total(F.col("ordered")).alias("ordered_count"))


def category_audience(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Clicks of each category by age group, gender and occupation, and how far that is from the average shopper.

    Clicks are counted per user and category before users are looked up, so a
    very active user costs one row for each category.
    """
    def label(name: str):
        text = trimmed(F.lower(name))
        return F.when(text != "", text)

    gender = label("gender")
    people = users.select(
        "user_id", F.when(F.col("age").between(1, 120), (F.floor(F.col("age") / 10) * 10).cast("string")).alias("age"),
        F.when(gender == "m", "male").when(gender == "f", "female").otherwise(gender).alias("gender"), label("professional").alias("professional"))
    clicks = actions.where(is_click()).groupBy("user_id", F.col("click_category_id").alias("category_id")).agg(F.count("*").alias("n"))
    each = clicks.join(people, "user_id", "left").select("category_id", "n", F.explode(F.array(*(
        F.struct(F.lit(name).alias("attribute"), F.col(name).alias("label")) for name in ("age", "gender", "professional")))).alias("part"))
    counts = each.groupBy("part.attribute", "part.label", "category_id").agg(F.sum("n").alias("click_count"))
    within = lambda *keys: F.sum("click_count").over(Window.partitionBy("attribute", *keys))
    affinity = (F.col("click_count") / within("label")) / (within("category_id") / within())
    return counts.select("attribute", "label", "category_id", "click_count", affinity.alias("affinity"))

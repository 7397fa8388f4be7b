"""Live tables fed by the visit stream: clean visits, conversion, sessions and abandoned carts."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    explode,
    isnotnull,
    lit,
    max_by,
    pmod,
    struct,
    unix_date,
    when,
    xxhash64,
)

from anaquel.functions.relational import (
    lookup_join,
    alias_columns,
    filter_not_null,
    union_by_name,
)
from anaquel.functions.scalars import null_as_false, safe_divide, total
from anaquel.operators.cleaning import fill_missing_text, standardise
from anaquel.operators.conversion import CART, MARKET_KEYS, channel_activity
from anaquel.schemas import PRODUCTS, SALES, VISITS
from anaquel.session import scratch_tables
from anaquel.sources.batch_log import BatchLog
from anaquel.sources.lakehouse import SILVER
from anaquel.sources.upsert_table import DELETED
from anaquel.streaming.live_table import (
    DeduplicatedLog,
    LiveTable,
    UpsertLiveTable,
    append_new_rows,
)

# Days a product can stay in a cart unpurchased before it counts as abandoned.
CART_ABANDONMENT_DAYS = 7

_MEMBER_PRODUCT_KEY = ["id_miembro", "art_id"]
# Number of hash buckets for the state that tracks already counted members.
_MEMBER_BUCKETS = 32


class CleanVisits(LiveTable):
    """Silver visits table, deduplicated so that redelivered visits are written only once."""

    name = f"live_{VISITS}"
    layer = SILVER
    sources = (VISITS,)

    def apply_batch(self, batch_id: int, visits: DataFrame) -> None:
        """Append new visits, using the table itself as the deduplication state.

        Rows with the same id are exact duplicates, so filling missing values first is safe.
        """
        DeduplicatedLog(self.spark, self.table.path, "fec_visita").add(
            standardise(VISITS, visits), batch_id
        )


class ChannelConversion(UpsertLiveTable):
    """Exact visitor-to-buyer conversion rate per channel and category.

    Tracks distinct counts of visitors, buyers and their union. The intersection is derived by
    inclusion-exclusion, which avoids a stream-stream join.
    """

    name = "live_channel_conversion"
    sources = (VISITS, SALES)
    key = MARKET_KEYS

    def apply_batch(self, batch_id: int, visits: DataFrame, sales: DataFrame) -> None:
        bucket = pmod(xxhash64("id_miembro"), _MEMBER_BUCKETS)
        seen_members = BatchLog(self.spark, f"{self.state_path}/members", bucket)
        with scratch_tables(self.spark) as materialise:
            roles = materialise(self._roles(visits, sales))
            buckets = [row[0] for row in roles.select(bucket).distinct().collect()]
            partial_counts = [
                append_new_rows(seen_members, roles, buckets, batch_id).withColumn(
                    "n", lit(1)
                )
            ]

        totals = BatchLog(self.spark, f"{self.state_path}/totals")
        if totals.exists():
            partial_counts.append(totals.read(batch_id - 1))
        totals.replace(
            union_by_name(partial_counts)
            .groupBy(*MARKET_KEYS, "role")
            .agg(F.sum("n").alias("n")),
            batch_id,
        )

        def count_members(role: str) -> Column:
            return total(when(col("role") == role, col("n")))

        converted_count = (
            count_members("visitor") + count_members("buyer") - count_members("either")
        )
        rates = (
            totals.read()
            .groupBy(*MARKET_KEYS)
            .agg(
                *alias_columns(
                    clientes_visitantes=count_members("visitor"),
                    clientes_compradores=converted_count,
                )
            )
            .filter(col("clientes_visitantes") > 0)
            .withColumn(
                "tasa_conversion",
                safe_divide("clientes_compradores", "clientes_visitantes"),
            )
        )
        self.table.replace(rates, batch_id)

    def _roles(self, visits: DataFrame, sales: DataFrame) -> DataFrame:
        """Return the distinct roles of each member per market.

        Events are deduplicated before the join to limit skew from shared membership cards.
        """

        def deduplicate_events(events: DataFrame, channel_col: str) -> DataFrame:
            member_events = filter_not_null(events, "id_miembro").select(
                *_MEMBER_PRODUCT_KEY, channel_col
            )
            return fill_missing_text(member_events).distinct()

        activity = channel_activity(
            deduplicate_events(visits, "canal_visita"),
            deduplicate_events(sales, "canal_venta"),
            self.masters.clean(PRODUCTS, "id_categ_n1"),
        )
        roles = array(when(col("is_sale"), "buyer").otherwise("visitor"), lit("either"))
        return activity.select(
            *MARKET_KEYS, "id_miembro", explode(roles).alias("role")
        ).distinct()


class VisitSessions(UpsertLiveTable):
    """Sessions of consecutive visit days per member.

    Sessions are built incrementally: each day in a batch is a one-day session, and overlapping or
    adjacent sessions are merged. A late-arriving visit can therefore merge two stored sessions
    without rereading their visits.
    """

    name = "live_visit_sessions"
    sources = (VISITS,)
    key = ("id_miembro", "first_day")
    key_date = "first_day"

    def read(self) -> DataFrame:
        sessions = self.table.read()
        return sessions.withColumn("entry_channel", col("entry.canal_visita")).drop(
            "entry"
        )

    def apply_batch(self, batch_id: int, batch_df: DataFrame) -> None:
        visits = filter_not_null(batch_df, "id_miembro", "fec_visita").drop(
            "id_tienda", "art_id"
        )
        visit_delta = self.ledger(VISITS, "fec_visita").add(
            fill_missing_text(visits), batch_id
        )
        by_member_day = visit_delta.new_rows.groupBy(
            "id_miembro", col("fec_visita").alias("first_day")
        )
        daily_sessions = by_member_day.agg(
            F.max("fec_visita").alias("last_day"),
            count("*").alias("visits"),
            count_if(col("tipo_interaccion") == CART).alias("cart_visits"),
            F.min(struct("fec_visita", "id_visita", "canal_visita")).alias("entry"),
        )
        partial_sessions = [daily_sessions.withColumn("is_new", lit(True))]
        if self.table.exists() and visit_delta.days:
            cutoff_date = date_from_unix_date(lit(min(visit_delta.days) - 1))
            recent_sessions = self.table.read().filter(col("last_day") >= cutoff_date)
            visitors = visit_delta.new_rows.select("id_miembro").distinct()
            candidate_sessions = lookup_join(
                recent_sessions, visitors, "id_miembro", "left_semi"
            )
            partial_sessions.insert(
                0, candidate_sessions.withColumn("is_new", lit(False))
            )
        self.table.merge(_merge_sessions(union_by_name(partial_sessions)), batch_id)


def _merge_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Return upserts for new or changed sessions and tombstones for stored ones merged into them."""
    member_window = Window.partitionBy("id_miembro").orderBy("first_day", "is_new")
    previous_end = F.max("last_day").over(
        member_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = ~null_as_false(col("first_day") <= previous_end + 1)
    stored_start = when(~col("is_new"), col("first_day"))
    return (
        partial_sessions.withColumn("start", when(is_session_start, col("first_day")))
        .withColumn("start", F.max("start").over(member_window))
        .groupBy("id_miembro", "start")
        .agg(
            F.max("last_day").alias("last_day"),
            F.sum("visits").alias("visits"),
            F.sum("cart_visits").alias("cart_visits"),
            F.min("entry").alias("entry"),
            F.max("is_new").alias("changed"),
            # The list is bounded: at most one stored session per two calendar days.
            collect_list(stored_start).alias("absorbed"),
        )
        .filter("changed")
        .withColumn("first_day", explode(array_union(array("start"), "absorbed")))
        .withColumn(DELETED, col("first_day") != col("start"))
        .select(
            "id_miembro",
            "first_day",
            "last_day",
            "visits",
            "cart_visits",
            "entry",
            DELETED,
        )
    )


class AbandonedCarts(UpsertLiveTable):
    """Products added to a cart and not purchased by that member within seven days.

    Event time advances with the latest sale date seen. A cart is retracted if a late-arriving sale
    shows it was purchased.
    """

    name = "live_abandoned_carts"
    sources = (VISITS, SALES)
    key = (*_MEMBER_PRODUCT_KEY, "cart_date")
    key_date = "cart_date"

    def apply_batch(self, batch_id: int, visits: DataFrame, sales: DataFrame) -> None:
        """Classify carts that are new, may match a new sale, or have just expired."""
        carts = self.ledger("carts", "day")
        purchases = self.ledger("purchases", "day")
        cart_events = (
            filter_not_null(visits, *_MEMBER_PRODUCT_KEY, "fec_visita")
            .filter(col("tipo_interaccion") == CART)
            .select(
                *_MEMBER_PRODUCT_KEY,
                col("fec_visita").alias("day"),
                "id_visita",
                "canal_visita",
            )
        )
        # Keep sales with a null member or product, because they still advance event time.
        sale_events = filter_not_null(sales, "fec_trans").select(
            *_MEMBER_PRODUCT_KEY, col("fec_trans").alias("day")
        )
        cart_delta = carts.add(fill_missing_text(cart_events), batch_id)
        sale_delta = purchases.add(sale_events, batch_id)

        cart_days = cart_delta.days_around(0, 0) | sale_delta.days_around(
            CART_ABANDONMENT_DAYS, 0
        )
        expired_days = set()
        if sale_delta.latest != sale_delta.latest_before:
            since = (
                -math.inf
                if sale_delta.latest_before is None
                else sale_delta.latest_before - CART_ABANDONMENT_DAYS
            )
            expired_days = {
                day
                for day in carts.stored_days()
                if since <= day < sale_delta.latest - CART_ABANDONMENT_DAYS
            }
        changed_keys = (
            union_by_name([cart_delta.new_rows, sale_delta.new_rows])
            .select(*_MEMBER_PRODUCT_KEY)
            .distinct()
        )
        affected_carts = lookup_join(
            carts.on_days(cart_days - expired_days),
            changed_keys,
            _MEMBER_PRODUCT_KEY,
            "left_semi",
        )
        candidate_carts = union_by_name([affected_carts, carts.on_days(expired_days)])

        sale_days = {
            day + offset
            for day in cart_days | expired_days
            for offset in range(CART_ABANDONMENT_DAYS + 1)
        }
        candidate_keys = candidate_carts.select(*_MEMBER_PRODUCT_KEY).distinct()
        matching_sales = lookup_join(
            purchases.on_days(sale_days),
            candidate_keys,
            _MEMBER_PRODUCT_KEY,
            "left_semi",
        )
        self.table.merge(
            _classify_carts(candidate_carts, matching_sales, sale_delta.latest),
            batch_id,
        )


def _classify_carts(
    carts: DataFrame, sales: DataFrame, as_of_day: int | None
) -> DataFrame:
    """Return one row per cart, marked as deleted unless over seven days passed without a sale."""
    day = col("day")
    is_cart = isnotnull("cart_visits")
    daily_carts = carts.groupBy(*_MEMBER_PRODUCT_KEY, day).agg(
        *alias_columns(
            cart_visits=count("*"), canal_visita=max_by("canal_visita", "id_visita")
        )
    )
    descending_window = Window.partitionBy(*_MEMBER_PRODUCT_KEY).orderBy(day.desc())
    next_sale_day = F.min(when(~is_cart, unix_date(day))).over(descending_window)
    return (
        union_by_name([daily_carts, sales])
        .withColumn("waited", coalesce(next_sale_day, lit(as_of_day)) - unix_date(day))
        .filter(is_cart)
        .select(
            *_MEMBER_PRODUCT_KEY,
            day.alias("cart_date"),
            "cart_visits",
            "canal_visita",
            (~null_as_false(col("waited") > CART_ABANDONMENT_DAYS)).alias(DELETED),
        )
    )

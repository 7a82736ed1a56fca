"""Event processing: from raw messages to orders, lines, products and stock.

Messages arrive as (seq, value): seq is the arrival position and decides
the order in which events apply, whatever their timestamps say.  Each event
applies as if it were its own transaction:

1. decode (unwrapping double-encoded JSON), route by type, validate;
2. check new products against the dimensions, resolve their product ids and
   note from which seq each new product is visible;
3. check sales and stock events against stores and against the products
   visible at their seq; a failed check voids the whole event;
4. only then drop repeated sales (first seq per event id, unless the id is
   already stored as an order), so a voided sale does not claim its id;
5. derive orders, lines, stock movements and the zero-floored stock.

Everything is set-based: per-seq results are joins and aggregates, the stock
recursion is a windowed scan (see ``operators.floored_stock``) and new ids
come from ``operators.surrogate_keys``.  Nothing is applied row by row.
"""

from __future__ import annotations

from decimal import Decimal
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import lax_json as J
from shelfwise.functions.text import clean_name
from shelfwise.operators.floored_stock import CHUNK_SEQ_WIDTH, capped_stock_levels
from shelfwise.operators.sale_ids import ids_like, sale_ids
from shelfwise.operators.surrogate_keys import assign_sequential_ids, next_id_base
from shelfwise.plans.refined import PRODUCT_DIMENSIONS
from shelfwise.operators.lineage import materialize
from shelfwise.tables import Tables, as_tables

EVENT_TYPES = ("sale", "restock", "stock_update", "new_product")
# A new or re-announced product gets this stock, set (not added) in these stores.
SEED_STORES = (1, 2)
SEED_AMOUNT = 10
# Money columns are decimal(10,2): a value that rounds to this or more does not fit.
MONEY_LIMIT = 100_000_000
NAME_MAX_LENGTH = 50
PRICE = "decimal(24,10)"

MALFORMED, UNKNOWN, VALIDATION, CONSTRAINT = "malformed_json", "unknown_event_type", "validation", "constraint"

ITEM_TYPE = "array<struct<product_id:bigint,price:decimal(24,10),quantity:bigint>>"


# 1. Decode and validate ------------------------------------------------------

def spread(log: DataFrame) -> DataFrame:
    """Parsing is the costly step; when a log arrives in fewer partitions than the
    cluster has cores (one small file, one micro-batch), spread its raw rows first."""
    cores = log.sparkSession.sparkContext.defaultParallelism
    if log.rdd.getNumPartitions() < cores:
        return log.repartition(cores)
    return log


def decode(event_log: DataFrame) -> DataFrame:
    """seq, value, double_encoded, malformed, doc (VARIANT), event_type, event_id_text."""
    event_log = spread(event_log)
    value = F.col("value")
    unwrapped = F.get_json_object(value, "$")
    double = F.coalesce(F.ltrim(value).startswith('"') & F.rtrim(value).endswith('"') & unwrapped.isNotNull(), F.lit(False))
    text = F.when(double, unwrapped).otherwise(value)
    df = (event_log.select("seq", "value")
          .withColumn("double_encoded", double)
          .withColumn("_text", text)
          .withColumn("malformed", F.json_object_keys("_text").isNull())
          .withColumn("_listed", F.when(~F.col("malformed"), J.listed_json(F.col("_text"))))
          .withColumn("doc", J.only_value(F.col("_listed"))))
    df = df.withColumn("malformed", F.col("malformed") | F.col("doc").isNull())
    etype = J.lax_string(J.field(F.col("doc"), "$.event_type"))
    id_leaf = J.field(F.col("doc"), "$.event_id")
    id_text = F.when(J.has_value(id_leaf), F.try_variant_get(id_leaf, "$", "string"))
    return (df.withColumn("event_type", F.when(~F.col("malformed"), etype))
            .withColumn("event_id_text", F.when(~F.col("malformed"), id_text))
            .drop("_text", "_listed"))


def _envelope(doc: Column) -> list[Column]:
    return [J.lax_int(J.field(doc, "$.event_id")).alias("event_id"),
            J.lax_timestamp(J.field(doc, "$.timestamp")).alias("ts")]


def _positive(c: Column) -> Column:
    return F.coalesce(c > 0, F.lit(False))


def sales_checked(decoded: DataFrame, type_value: str | None = "sale") -> DataFrame:
    """Sale rows with typed fields and ``valid``.  With ``type_value=None`` every
    row is read as a sale (used where a missing type defaults to sale)."""
    doc = F.col("doc")
    rows = decoded if type_value is None else decoded.where(F.col("event_type") == type_value)
    arr = F.try_variant_get(doc, "$.items", "array<variant>")
    items = F.transform(arr, lambda e: F.struct(
        J.lax_int(J.field(e, "$.product_id")).alias("product_id"),
        J.lax_decimal(J.field(e, "$.price")).alias("price"),
        J.lax_int(J.field(e, "$.quantity")).alias("quantity")))
    df = rows.select("seq", "value", *_envelope(doc),
                     J.lax_int(J.field(doc, "$.store_id")).alias("store_id"),
                     items.cast(ITEM_TYPE).alias("items"))
    items_ok = F.col("items").isNotNull() & F.forall(
        "items", lambda x: F.coalesce(x.product_id.isNotNull() & (x.price > 0) & (x.quantity > 0), F.lit(False)))
    valid = (F.col("event_id").isNotNull() & F.col("ts").isNotNull() & F.col("store_id").isNotNull()
             & F.coalesce(items_ok, F.lit(False)))
    return df.withColumn("valid", valid)


def stock_events_checked(decoded: DataFrame) -> DataFrame:
    doc = F.col("doc")
    rows = decoded.where(F.col("event_type").isin("restock", "stock_update"))
    store_leaf = J.field(doc, "$.store_id")
    sae_leaf = J.field(doc, "$.stock_after_event")
    df = rows.select(
        "seq", "value", *_envelope(doc), "event_type",
        F.when(J.is_present(store_leaf), J.lax_int(store_leaf))
        .otherwise(J.lax_int(J.field(doc, "$.warehouse_id"))).alias("store_id"),
        J.lax_int(J.field(doc, "$.product_id")).alias("product_id"),
        J.lax_int(J.field(doc, "$.quantity_change")).alias("quantity_change"),
        J.has_value(sae_leaf).alias("_sae_given"),
        J.lax_int(sae_leaf).alias("stock_after_event"))
    change, sae = F.col("quantity_change"), F.col("stock_after_event")
    sae_ok = ~F.col("_sae_given") | F.coalesce(sae >= 0, F.lit(False))
    rule = (F.when(F.col("event_type") == "restock", _positive(change))
            .otherwise(F.coalesce(change != 0, F.lit(False)) | sae.isNotNull()))
    valid = (F.col("event_id").isNotNull() & F.col("ts").isNotNull() & F.col("store_id").isNotNull()
             & F.col("product_id").isNotNull() & change.isNotNull() & sae_ok & rule)
    return df.withColumn("valid", valid).drop("_sae_given")


def new_products_checked(decoded: DataFrame) -> DataFrame:
    doc = F.col("doc")
    rows = decoded.where(F.col("event_type") == "new_product")

    def p(name: str) -> Column:
        return J.field(doc, f"$.product.{name}")

    dims = [J.lax_int(p(key)).alias(key) for _, key, _ in PRODUCT_DIMENSIONS]
    df = rows.select("seq", "value", *_envelope(doc),
                     J.kind(J.field(doc, "$.product")).startswith("OBJECT").alias("_is_object"),
                     J.lax_int(p("product_code")).alias("product_code"),
                     clean_name(J.lax_string(p("product_name"))).alias("product_name"),
                     *dims, J.lax_decimal(p("price")).alias("price"))
    valid = (F.col("event_id").isNotNull() & F.col("ts").isNotNull() & F.coalesce(F.col("_is_object"), F.lit(False))
             & F.col("product_code").isNotNull() & F.col("product_name").isNotNull() & _positive(F.col("price")))
    for _, key, _ in PRODUCT_DIMENSIONS:
        valid = valid & _positive(F.col(key))
    return df.withColumn("valid", valid).drop("_is_object")


# 2-5. Apply ------------------------------------------------------------------

def _fits_money(amount: Column) -> Column:
    return F.coalesce(F.round(amount, 2) < MONEY_LIMIT, F.lit(False))


def _line_total(price: Column, quantity: Column) -> Column:
    """Exact price * quantity, or null if it is far too large for a money column.

    The whole quantity times a price with ten places has more digits than a
    decimal holds, so its billions are multiplied apart.
    """
    billion = 10 ** 9
    billions = F.call_function("div", quantity, F.lit(billion)).cast("decimal(10,0)")
    large = (price * billions).try_cast("decimal(14,10)") * F.lit(Decimal(billion))
    return (large + price * (quantity % billion).cast("decimal(9,0)")).try_cast("decimal(20,10)")


def _order_total(items: Column) -> Column:
    """Exact sum of price * quantity over the items (0 for an empty list); null if one is far too large."""
    zero = F.lit(0).cast("decimal(38,10)")
    return F.aggregate(items, zero, lambda acc, x: (acc + _line_total(x.price, x.quantity)).cast("decimal(38,10)"))


SALE_COLUMNS = ["seq", "event_id", "ts", "store_id", "items"]
PRODUCT_COLUMNS = ["product_id", "product_code", "product_name", "brand_id", "category_id", "colour_id",
                   "size_id", "price", "gender_id", "active"]
STOCK_COLUMNS = ["inventory_id", "product_id", "amount", "store_id", "update_date", "created_at"]
STOCK_KEYS = ["store_id", "product_id"]


class EventReplay:
    """One replay of an event log against stored tables, computed stage by stage.

    Every stage is built on first use and checkpointed (see
    ``operators.lineage``), so a report that needs only the orders never
    computes the stock, and a stage used by several outputs runs once.
    """

    def __init__(self, t: Tables, decoded: DataFrame | None = None, ingest_time: Column | None = None,
                 chunk_width: int = CHUNK_SEQ_WIDTH):
        self.t = t
        self._given_decoded = decoded
        self.ingest = F.current_timestamp() if ingest_time is None else ingest_time
        self.chunk_width = chunk_width
        self._stock_rows: DataFrame | None = None
        self._stock_id_base: Column | None = None
        self._product_rows: DataFrame | None = None
        self._product_id_base: Column | None = None
        self._sale_ids: DataFrame | None = None
        self._last_ids: DataFrame | None = None

    def use_order_index(self, known_ids: DataFrame, last: DataFrame) -> None:
        """Look for repeated sales in ``known_ids`` (see ``operators.sale_ids``) instead of the stored orders,
        and number new orders and lines after ``last(table_name, last_id)``, whose largest ids count."""
        self._sale_ids, self._last_ids = known_ids, last

    def _last_stored_id(self, table: str, column: str) -> Column:
        if self._last_ids is None:
            return next_id_base(self.t[table], column)
        return next_id_base(self._last_ids.where(F.col("table_name") == table), "last_id")

    def use_product_rows(self, rows: DataFrame, id_base: Column) -> None:
        """Read stored products only from ``rows`` (at least every product the log
        references by id or announces by code) and number new products after
        ``id_base``.  The whole-table ``products`` output is not meaningful then;
        ``product_updates`` is."""
        self._product_rows = rows
        self._product_id_base = id_base

    def _stored_products(self) -> DataFrame:
        return self.t["products"] if self._product_rows is None else self._product_rows

    def referenced_products(self) -> tuple[DataFrame, DataFrame]:
        """Product ids that sales and stock events name, and codes that announcements name."""
        from_sales = (self._sales_all.where("valid").select(F.explode("items").alias("i"))
                      .select(F.col("i.product_id").alias("product_id")))
        from_stock = self._stock_all.where("valid").select("product_id")
        ids = from_sales.unionByName(from_stock).distinct()
        codes = self._np_checked.where("valid").select("product_code").distinct()
        return ids, codes

    def use_stock_rows(self, rows: DataFrame, id_base: Column) -> None:
        """Read stored stock only from ``rows`` (at least every touched pair) and
        number new pairs after ``id_base``.  Only ``stock_updates`` stays
        meaningful then; an incremental job uses this to avoid reading the
        whole stock table."""
        self._stock_rows = rows
        self._stock_id_base = id_base

    def _stored_stock(self) -> DataFrame:
        return self.t["stock_levels"] if self._stock_rows is None else self._stock_rows

    # Decode and validate.

    @cached_property
    def decoded(self) -> DataFrame:
        d = self._given_decoded if self._given_decoded is not None else decode(self.t["event_log"])
        return materialize(d)

    @cached_property
    def _stores(self) -> DataFrame:
        return self.t.dim("stores").select("store_id", F.lit(True).alias("_store_ok"))

    @cached_property
    def _np_checked(self) -> DataFrame:
        """New-product events with ``valid`` and ``accepted`` (dimensions, name length, price)."""
        df = new_products_checked(self.decoded)
        ok = F.col("valid") & (F.char_length("product_name") <= NAME_MAX_LENGTH) & _fits_money(F.col("price"))
        for table, key, _ in PRODUCT_DIMENSIONS:
            flag = f"_{key}_ok"
            df = df.join(self.t.dim(table).select(key, F.lit(True).alias(flag)), key, "left")
            ok = ok & F.coalesce(F.col(flag), F.lit(False))
        return materialize(df.withColumn("accepted", ok))

    @cached_property
    def _resolved(self) -> DataFrame:
        """Per announced code: first accepted seq, last values, and the product id it resolves to.

        A known code keeps its id; a new code gets the next id in the order of
        its first accepted announcement.
        """
        products = self._stored_products()
        per_code = (self._np_checked.where("accepted").groupBy("product_code")
                    .agg(F.min("seq").alias("first_seq"),
                         F.max_by(F.struct("product_name", *[k for _, k, _ in PRODUCT_DIMENSIONS], "price"), "seq")
                         .alias("last")))
        known = products.select("product_code", F.col("product_id").alias("_known_id"))
        per_code = per_code.join(known, "product_code", "left")
        new_codes = assign_sequential_ids(
            per_code.where(F.col("_known_id").isNull()).select("product_code", "first_seq"),
            ["first_seq", "product_code"], "_new_id",
            self._product_id_base if self._product_id_base is not None else next_id_base(products, "product_id"))
        return materialize(
            per_code.join(new_codes.select("product_code", "_new_id"), "product_code", "left")
            .withColumn("product_id", F.coalesce("_known_id", "_new_id"))
            .withColumn("visible_from", F.when(F.col("_known_id").isNull(), F.col("first_seq"))))

    def _product_visible(self, df: DataFrame) -> DataFrame:
        """Per row carrying seq and product_id: is the product visible at that seq?"""
        visible = (self._stored_products().select("product_id", F.lit(None).cast("bigint").alias("visible_from"))
                   .unionByName(self._resolved.where(F.col("_known_id").isNull())
                                .select("product_id", "visible_from")))
        v = visible.select(F.col("product_id").alias("_vp"), "visible_from")
        return (df.join(v, F.col("product_id") == F.col("_vp"), "left")
                .withColumn("_visible", F.col("_vp").isNotNull()
                            & (F.col("visible_from").isNull() | (F.col("visible_from") < F.col("seq"))))
                .drop("_vp", "visible_from"))

    @cached_property
    def _sales_all(self) -> DataFrame:
        """Every sale, typed.  Reading fields from JSON costs more than all joins, so it is done once."""
        return materialize(sales_checked(self.decoded))

    @cached_property
    def _sales_c(self) -> DataFrame:
        """Valid sales with ``accepted``: store exists, every product visible, money fits."""
        valid = self._sales_all.where("valid")
        items = (valid.select("seq", F.posexplode("items").alias("pos", "item"))
                 .select("seq", "pos", F.col("item.product_id").alias("product_id"),
                         F.col("item.price").alias("price")))
        item_checks = (self._product_visible(items).groupBy("seq")
                       .agg(F.bool_and(F.col("_visible") & _fits_money(F.col("price"))).alias("_items_ok")))
        ok = (F.coalesce(F.col("_store_ok"), F.lit(False)) & F.coalesce(F.col("_items_ok"), F.lit(True))
              & _fits_money(F.col("_total")))
        return materialize(valid.withColumn("_total", _order_total(F.col("items")))
                           .join(self._stores, "store_id", "left").join(item_checks, "seq", "left")
                           .withColumn("accepted", ok))

    @cached_property
    def _stock_all(self) -> DataFrame:
        """Every restock and stock update, typed."""
        return materialize(stock_events_checked(self.decoded))

    @cached_property
    def _stock_c(self) -> DataFrame:
        """Valid stock events with ``accepted``: store exists and product visible."""
        df = self._product_visible(self._stock_all.where("valid")).join(self._stores, "store_id", "left")
        return materialize(df.withColumn("accepted", F.coalesce(F.col("_store_ok"), F.lit(False)) & F.col("_visible")))

    @property
    def applied_stock_events(self) -> DataFrame:
        """Restock and stock-update events that pass every check, one row per message."""
        return self._stock_c.where("accepted").select("seq", "event_id", "event_type", "ts", "store_id", "product_id",
                                                      "quantity_change", "stock_after_event")

    @property
    def sales(self) -> DataFrame:
        return self._sales_all.where("valid").select(*SALE_COLUMNS)

    @property
    def stock_events(self) -> DataFrame:
        return self._stock_all.where("valid").select("seq", "event_id", "event_type", "ts", "store_id", "product_id",
                                                     "quantity_change", "stock_after_event")

    @property
    def new_products(self) -> DataFrame:
        return new_products_checked(self.decoded).where("valid").select(
            "seq", "event_id", "ts", "product_code", "product_name", *[k for _, k, _ in PRODUCT_DIMENSIONS], "price")

    @property
    def dead_letters(self) -> DataFrame:
        """seq, value and error_class of every message that could not be applied."""
        d = self.decoded

        def failures(df: DataFrame) -> DataFrame:
            return df.where(~F.col("valid")).select("seq", "value", F.lit(VALIDATION).alias("error_class"))

        def refused(df: DataFrame) -> DataFrame:
            return df.where(~F.col("accepted")).select("seq", "value", F.lit(CONSTRAINT).alias("error_class"))

        unknown = ~F.col("malformed") & (F.col("event_type").isNull() | ~F.col("event_type").isin(*EVENT_TYPES))
        return (d.where("malformed").select("seq", "value", F.lit(MALFORMED).alias("error_class"))
                .unionByName(d.where(unknown).select("seq", "value", F.lit(UNKNOWN).alias("error_class")))
                .unionByName(failures(self._sales_all)).unionByName(failures(self._stock_all))
                .unionByName(failures(self._np_checked))
                .unionByName(refused(self._sales_c)).unionByName(refused(self._stock_c))
                .unionByName(refused(self._np_checked.where("valid"))))

    # Orders and lines.

    @cached_property
    def _accepted(self) -> DataFrame:
        """The first accepted sale per event id, unless that id is already an order."""
        accepted = self._sales_c.where("accepted")
        others = [c for c in (*SALE_COLUMNS, "_total") if c != "event_id"]
        # The id stays the grouping column, so that the rows are not dealt out again for the join.
        first = (accepted.groupBy("event_id").agg(F.min_by(F.struct(*others), "seq").alias("s"))
                 .select("event_id", "s.*").select(*SALE_COLUMNS, "_total"))
        stored = sale_ids(self.t["store_orders"]) if self._sale_ids is None else ids_like(self._sale_ids, accepted)
        return materialize(first.join(stored, "event_id", "left_anti"))

    @property
    def accepted_sales(self) -> DataFrame:
        return self._accepted.select(*SALE_COLUMNS)

    @property
    def ignored_sales(self) -> DataFrame:
        """Sales that pass every check but whose event id was taken, with their exact ``total``."""
        return (self._sales_c.where("accepted").join(self._orders_numbered.select("seq"), "seq", "left_anti")
                .select(*SALE_COLUMNS, F.col("_total").alias("total")))

    @cached_property
    def _orders_numbered(self) -> DataFrame:
        return materialize(assign_sequential_ids(self._accepted, ["seq"], "order_id",
                                                 self._last_stored_id("store_orders", "order_id")))

    @property
    def orders(self) -> DataFrame:
        return self._orders_numbered.select(
            "order_id", F.col("event_id").cast("string").alias("source_event_id"), "store_id",
            F.round("_total", 2).cast("decimal(10,2)").alias("order_price"), F.col("ts").alias("order_date"))

    @property
    def last_ids(self) -> DataFrame:
        """``table_name`` and ``last_id``, the largest id, of orders and order lines after the events."""
        found = []
        for table, column, rows in (("store_orders", "order_id", self.orders), ("order_lines", "item_id", self.order_lines)):
            found.append(rows.agg(F.greatest(F.max(column), self._last_stored_id(table, column)).alias("last_id"))
                         .select(F.lit(table).alias("table_name"), "last_id"))
        return found[0].unionByName(found[1])

    @cached_property
    def _exploded(self) -> DataFrame:
        return self._orders_numbered.select("order_id", "seq", "ts", "store_id",
                                            F.posexplode("items").alias("pos", "item"))

    @cached_property
    def order_lines(self) -> DataFrame:
        lines = materialize(assign_sequential_ids(self._exploded, ["seq", "pos"], "item_id",
                                                  self._last_stored_id("order_lines", "item_id")))
        return lines.select("item_id", F.col("item.product_id").alias("product_id"),
                            F.round("item.price", 2).cast("decimal(10,2)").alias("item_price"), "order_id",
                            F.col("item.quantity").alias("quantity"), self.ingest.alias("created_at"))

    # Products.

    @property
    def product_updates(self) -> DataFrame:
        last = self._resolved.select("product_id", "product_code", "last.*")
        return last.select("product_id", "product_code", "product_name", "brand_id", "category_id", "colour_id",
                           "size_id", F.round("price", 2).cast("decimal(10,2)").alias("price"), "gender_id",
                           F.lit(True).alias("active"))

    @property
    def announcements(self) -> DataFrame:
        """New-product events that pass every check, as the product row that each of them writes, with ``seq``."""
        accepted = self._np_checked.where("accepted").join(self._resolved.select("product_code", "product_id"), "product_code")
        return (accepted.withColumn("price", F.round("price", 2).cast("decimal(10,2)")).withColumn("active", F.lit(True))
                .select("seq", *PRODUCT_COLUMNS))

    @property
    def products(self) -> DataFrame:
        updates = self.product_updates
        unchanged = (self.t["products"].join(updates.select("product_id"), "product_id", "left_anti")
                     .select(*PRODUCT_COLUMNS))
        return unchanged.unionByName(updates.select(*PRODUCT_COLUMNS))

    # Stock.

    @cached_property
    def movements(self) -> DataFrame:
        """store_id, product_id, seq, pos, ts, delta, set_to and kind of every stock change."""
        null_long = F.lit(None).cast("bigint")
        from_sales = self._exploded.select(
            "store_id", F.col("item.product_id").alias("product_id"), "seq", F.col("pos").cast("int"), "ts",
            (-F.col("item.quantity")).alias("delta"), null_long.alias("set_to"), F.lit("sale").alias("kind"))
        is_count = (F.col("event_type") == "stock_update") & F.col("stock_after_event").isNotNull()
        from_stock = self._stock_c.where("accepted").select(
            "store_id", "product_id", "seq", F.lit(0).alias("pos"), "ts",
            F.when(~is_count, F.col("quantity_change")).alias("delta"),
            F.when(is_count, F.col("stock_after_event")).alias("set_to"), F.col("event_type").alias("kind"))
        seeds = F.array(*[F.lit(s).cast("bigint") for s in SEED_STORES])
        from_products = (self._np_checked.where("accepted").select("seq", "ts", "product_code")
                         .join(self._resolved.select("product_code", "product_id"), "product_code")
                         .select(F.posexplode(seeds).alias("pos", "store_id"), "product_id", "seq", "ts")
                         .select("store_id", "product_id", "seq", F.col("pos").cast("int"), "ts",
                                 null_long.alias("delta"), F.lit(SEED_AMOUNT).cast("bigint").alias("set_to"),
                                 F.lit("new_product").alias("kind")))
        return materialize(from_sales.unionByName(from_stock).unionByName(from_products))

    @cached_property
    def history(self) -> DataFrame:
        """Every movement with amount_before and amount_after."""
        stock = self._stored_stock()
        opening = stock.groupBy(*STOCK_KEYS).agg(F.max_by("amount", "inventory_id").alias("amount"))
        levels = capped_stock_levels(self.movements, opening, STOCK_KEYS, self.chunk_width)
        return levels.select("store_id", "product_id", "seq", "pos", "ts", "amount_before", "amount_after", "delta", "set_to", "kind")

    @cached_property
    def _finals(self) -> DataFrame:
        """Per touched pair: final amount, last movement time and seq, first movement."""
        return materialize(
            self.history.groupBy(*STOCK_KEYS)
            .agg(F.max_by(F.struct("amount_after", "ts", "seq"), F.struct("seq", "pos")).alias("l"),
                 F.min(F.struct("seq", "pos")).alias("f"))
            .select(*STOCK_KEYS, F.col("l.amount_after").alias("_final"), F.col("l.ts").alias("_last_ts"),
                    F.col("l.seq").alias("last_seq"), F.col("f.seq").alias("_first_seq"),
                    F.col("f.pos").alias("_first_pos")))

    @cached_property
    def _moved_pairs(self) -> DataFrame:
        """Per touched pair its ``_finals``, with each stored row of the pair; ``_stored`` is null for new pairs."""
        stored = self._stored_stock().select(*STOCK_KEYS, "inventory_id", "created_at", F.lit(True).alias("_stored"))
        return materialize(self._finals.join(stored, STOCK_KEYS, "left"))

    @cached_property
    def stock_updates(self) -> DataFrame:
        """Only the changed and new stock rows, with the seq of each pair's last movement."""
        pairs = self._moved_pairs
        new = assign_sequential_ids(pairs.where("_stored is null").drop("inventory_id"), ["_first_seq", "_first_pos"], "inventory_id",
                                    self._stock_id_base if self._stock_id_base is not None
                                    else next_id_base(self._stored_stock(), "inventory_id"))

        def rows(df: DataFrame, created: Column) -> DataFrame:
            return df.select("inventory_id", "product_id", F.col("_final").alias("amount"), "store_id",
                             F.col("_last_ts").alias("update_date"), created.alias("created_at"), "last_seq")

        return rows(pairs.where("_stored"), F.col("created_at")).unionByName(rows(new, self.ingest))

    @property
    def stock(self) -> DataFrame:
        """The whole stock table after the events."""
        untouched = self.t["stock_levels"].join(self._finals.select(*STOCK_KEYS), STOCK_KEYS, "left_anti")
        return untouched.select(*STOCK_COLUMNS).unionByName(self.stock_updates.select(*STOCK_COLUMNS))


def replay(t: Tables, decoded: DataFrame | None = None, ingest_time: Column | None = None,
           chunk_width: int = CHUNK_SEQ_WIDTH) -> EventReplay:
    """Apply the event log of ``t`` to its stored tables; stages are computed on use."""
    return EventReplay(t, decoded, ingest_time, chunk_width)


# Jobs of (spark, source) ------------------------------------------------------

def decoded_events(spark: SparkSession, source) -> DataFrame:
    """Each raw message parsed, double-encoded JSON unwrapped, with type and id text."""
    d = decode(as_tables(spark, source)["event_log"])
    return d.select("seq", "double_encoded", "malformed", "event_type", "event_id_text")


def typed_sales(spark: SparkSession, source) -> DataFrame:
    """Valid sale events, typed."""
    d = decode(as_tables(spark, source)["event_log"])
    return sales_checked(d).where("valid").select("seq", "event_id", "ts", "store_id", "items")


def typed_stock_events(spark: SparkSession, source) -> DataFrame:
    """Valid restock and stock-update events, typed."""
    d = decode(as_tables(spark, source)["event_log"])
    return stock_events_checked(d).where("valid").select(
        "seq", "event_id", "event_type", "ts", "store_id", "product_id", "quantity_change", "stock_after_event")


def typed_new_products(spark: SparkSession, source) -> DataFrame:
    """Valid new-product events, typed, with the product name cleaned."""
    d = decode(as_tables(spark, source)["event_log"])
    return new_products_checked(d).where("valid").select(
        "seq", "event_id", "ts", "product_code", "product_name", *[k for _, k, _ in PRODUCT_DIMENSIONS], "price")


def event_dead_letters(spark: SparkSession, source) -> DataFrame:
    """Every message that could not be applied, with its failure class."""
    return replay(as_tables(spark, source)).dead_letters


def accepted_sales(spark: SparkSession, source) -> DataFrame:
    """Sales that create orders: valid, within constraints, first of their event id."""
    return replay(as_tables(spark, source)).accepted_sales


def event_orders(spark: SparkSession, source) -> DataFrame:
    """New orders, one per accepted sale."""
    return replay(as_tables(spark, source)).orders


def event_order_lines(spark: SparkSession, source) -> DataFrame:
    """New order lines, one per item of each accepted sale."""
    return replay(as_tables(spark, source)).order_lines


def stock_movements(spark: SparkSession, source) -> DataFrame:
    """Every stock change the event log implies, per store and product."""
    return replay(as_tables(spark, source)).movements.drop("kind")


def stock_after_events(spark: SparkSession, source) -> DataFrame:
    """The stock table after applying the event log, never below zero at any step."""
    return replay(as_tables(spark, source)).stock


def stock_level_history(spark: SparkSession, source) -> DataFrame:
    """Stock level before and after every single movement."""
    return replay(as_tables(spark, source)).history.drop("delta", "set_to", "kind")


def products_after_events(spark: SparkSession, source) -> DataFrame:
    """The product table after new-product announcements."""
    return replay(as_tables(spark, source)).products

"""Event messages in and out: publishing typed events, splitting batch bodies.

Single-event routes send each event as a JSON string holding the event's
JSON (double-encoded); the batch route sends plain JSON.  Batch request
bodies are JSON arrays of events; a body is accepted only when every
element is a valid event, so one bad element rejects the whole body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.lineage import materialize
from shelfwise.plans.events import (decode, new_products_checked, sales_checked, stock_events_checked)
from shelfwise.tables import as_tables


def json_string_literal(text: Column) -> Column:
    """Encode text as a JSON string literal (the text is JSON, so it holds no raw control characters)."""
    escaped = F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), '"', '\\\\"')
    return F.concat(F.lit('"'), escaped, F.lit('"'))


def event_messages(decoded: DataFrame, double_encode: bool = True) -> DataFrame:
    """One keyless message per valid event, in seq order: seq, key (null), value."""
    sales = sales_checked(decoded).where("valid").select(
        "seq", F.to_json(F.struct("event_id", F.lit("sale").alias("event_type"),
                                  F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"),
                                  "store_id",
                                  F.transform("items", lambda i: F.struct(
                                      i.product_id.alias("product_id"), i.price.alias("price"),
                                      i.quantity.alias("quantity"))).alias("items"))).alias("json"))
    stock = stock_events_checked(decoded).where("valid").select(
        "seq", F.to_json(F.struct("event_id", "event_type",
                                  F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"),
                                  "store_id", "product_id", "quantity_change", "stock_after_event")).alias("json"))
    products = new_products_checked(decoded).where("valid").select(
        "seq", F.to_json(F.struct("event_id", F.lit("new_product").alias("event_type"),
                                  F.date_format("ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"),
                                  F.struct("product_code", "product_name", "brand_id", "category_id", "colour_id",
                                           "size_id", "gender_id", "price")
                                  .alias("product"))).alias("json"))
    messages = sales.unionByName(stock).unionByName(products)
    value = json_string_literal(F.col("json")) if double_encode else F.col("json")
    return messages.orderBy("seq").select("seq", F.lit(None).cast("string").alias("key"), value.alias("value"))


def publish_events(spark: SparkSession, source, double_encode: bool = True) -> DataFrame:
    """Re-serialise the valid events of the log as topic messages (seq, key, value).

    Write the result with ``df.write.format('kafka')`` (given the connector)
    or as text; reading the messages back with ``decode`` gives the same
    typed events.
    """
    # Parsed and written out in one stage, the code would be too large to compile.
    return event_messages(materialize(decode(as_tables(spark, source)["event_log"])), double_encode)


def explode_batches(bodies: DataFrame) -> DataFrame:
    """Split JSON-array bodies (body_id, body) into events, keeping only fully valid bodies.

    Returns body_id, position (from 0), event_type and event_id.  A sale
    element without an event_type is read as a sale.
    """
    elements = (bodies.select("body_id", F.try_variant_get(F.try_parse_json("body"), "$", "array<variant>").alias("a"))
                .select("body_id", F.posexplode_outer("a").alias("position", "e")))
    # One synthetic message per element; a body that is not an array yields one null element.
    msgs = elements.select("body_id", "position", F.to_json("e").alias("value"),
                           F.monotonically_increasing_id().alias("seq"))
    msgs = materialize(msgs)  # fixes the numbers
    decoded = materialize(decode(msgs.select("seq", "value")))
    untyped = decoded.where(~F.col("malformed") & F.variant_get("doc", "$.event_type", "variant").isNull())
    ok = (sales_checked(decoded).select("seq", "valid")
          .unionByName(sales_checked(untyped, type_value=None).select("seq", "valid"))
          .unionByName(stock_events_checked(decoded).select("seq", "valid"))
          .unionByName(new_products_checked(decoded).select("seq", "valid")))
    per_element = (msgs.join(decoded.select("seq", "event_type", "malformed"), "seq")
                   .join(ok, "seq", "left")
                   .withColumn("valid", F.coalesce(F.col("valid"), F.lit(False)) & ~F.col("malformed")
                               & F.col("position").isNotNull()))
    good = per_element.groupBy("body_id").agg(F.bool_and("valid").alias("ok")).where("ok").select("body_id")
    typed_ids = (sales_checked(decoded).select("seq", "event_id")
                 .unionByName(sales_checked(untyped, type_value=None).select("seq", "event_id"))
                 .unionByName(stock_events_checked(decoded).select("seq", "event_id"))
                 .unionByName(new_products_checked(decoded).select("seq", "event_id")))
    return (per_element.join(good, "body_id").join(typed_ids, "seq", "left")
            .select("body_id", F.col("position").cast("int"),
                    F.coalesce(F.col("event_type"), F.lit("sale")).alias("event_type"), "event_id"))

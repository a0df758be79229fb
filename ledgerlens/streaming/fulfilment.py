"""Orders matched with their shipments as both arrive.

Two streams are joined on the order number within the time that a shipment may take. The watermark
of both lets Spark forget orders and shipments whose time has passed, so its state holds the last
weeks however long the streams run. A shipment is passed on when it meets its order; one that never
does is passed on without, once no order can come for it any more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.streaming.results import ResultLog

#: Time from the start of the order's day in which its shipments leave.
SHIPPING_HOURS = 60 * 24
ORDER = ["order_number", "customer_number", "order_date", "required_date"]


def _one_each(keys: list[str]):
    """One row for each key, the least of those that disagree; matched shipments come before others."""

    def choose(rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(F.min(F.struct(*rest)).alias("row")).select(*keys, "row.*")

    return choose


def _logs(spark: SparkSession, out_dir: str) -> tuple[ResultLog, ResultLog]:
    logs = {
        "orders": ("order_number", "order_number bigint, customer_number bigint, order_date date, required_date date"),
        "shipments": (
            "shipment_id",
            "shipment_id bigint, unmatched boolean, order_number bigint, shipped_at timestamp, warehouse_code string, cartons int",
        ),
    }
    orders, shipments = (
        ResultLog(spark, f"{out_dir.rstrip('/')}/{name}", [key], choose=_one_each([key]), schema=schema) for name, (key, schema) in logs.items()
    )
    return orders, shipments


def start_order_fulfilment(
    spark: SparkSession, orders: DataFrame, shipments: DataFrame, out_dir: str, late: str = "1 day",
    available_now: bool = True, interval: str = "1 minute", fold_every: int = 100,
) -> list[StreamingQuery]:
    """Start the two queries of the job: one keeps the orders, one matches shipments with them.

    Both streams arrive in the order of their times, or up to ``late`` behind the newest. Rows sent
    twice count once. Stopped queries go on where they were, with all that still waits.
    """
    dated = orders.filter("order_date IS NOT NULL")
    # Midnight UTC, whatever the session's time zone.
    ordered_at = F.timestamp_seconds(F.unix_date("order_date").cast("bigint") * 86_400)
    waiting = dated.select(F.col("order_number").alias("of_order"), ordered_at.alias("ordered_at")).withWatermark("ordered_at", late)
    sent = shipments.withWatermark("shipped_at", late)
    matched = sent.join(
        waiting,
        F.expr(f"order_number = of_order AND shipped_at >= ordered_at AND shipped_at < ordered_at + INTERVAL {SHIPPING_HOURS} HOURS"),
        "left",
    ).select(F.col("of_order").isNull().alias("unmatched"), "shipment_id", "order_number", "shipped_at", "warehouse_code", "cartons")

    def start(rows: DataFrame, log: ResultLog, name: str) -> StreamingQuery:
        def process(batch: DataFrame, batch_id: int) -> None:
            log.write(batch, batch_id)
            if fold_every > 0 and batch_id > 0 and batch_id % fold_every == 0 and log.log() is not None:
                log.fold(batch_id)

        writer = rows.writeStream.foreachBatch(process).option("checkpointLocation", f"{out_dir.rstrip('/')}/{name}-checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()

    order_log, shipment_log = _logs(spark, out_dir)
    return [start(dated.select(*ORDER), order_log, "orders"), start(matched, shipment_log, "shipments")]


def read_order_fulfilment(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per dated order its shipments so far: their number and cartons, the first and last, and whether that was late."""
    orders, shipments = (log.current() for log in _logs(spark, out_dir))
    sent = shipments.filter("NOT unmatched").groupBy("order_number").agg(
        F.count("*").alias("shipment_count"), F.sum("cartons").alias("cartons"),
        F.min("shipped_at").alias("first_shipped_at"), F.max("shipped_at").alias("last_shipped_at"),
    )
    last_day = F.floor(F.unix_seconds("last_shipped_at") / 86_400)
    return orders.join(sent, "order_number", "left").select(
        *ORDER, *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("shipment_count", "cartons")),
        "first_shipped_at", "last_shipped_at", (last_day > F.unix_date("required_date")).alias("shipped_late"),
    )


def read_unmatched_shipments(spark: SparkSession, out_dir: str) -> DataFrame:
    """Shipments for which no order came in time; those that may still find one are not listed yet."""
    return _logs(spark, out_dir)[1].current().filter("unmatched").drop("unmatched")

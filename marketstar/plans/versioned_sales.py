"""Sales with the place their buyer had when buying.

The star load rejects a buyer whose rows disagree and drops that buyer's sales.
Here such rows are versions of the buyer instead, each valid from the moment it
landed, and every sale refers to the version that held when it was made.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.functions.money import uplift_low_price
from marketstar.operators.merge import BUYER_RECORD_COLUMNS, buyer_records, keep_each_landing, place_versions
from marketstar.operators.screening import Screening, screen_buyers, screen_lines, screen_orders, screen_products, screen_sellers
from marketstar.schema import MONEY
from marketstar.sources.raw import RawExtracts


@dataclass(frozen=True)
class VersionedSales:
    """The buyer versions, the sales that refer to them, and the rejected raw rows."""

    buyer_versions: DataFrame
    sales: DataFrame
    quarantine: DataFrame


def build_versioned_sales(raw: RawExtracts, path: str | None = None) -> VersionedSales:
    """Build the sales of all buyers that have a version, by the rules of the star load otherwise.

    A sale takes the last version that began at or before the purchase, or the
    first one if all began later.  Each version is joined with its own period, so
    a sale meets exactly one, and the versions of a buyer are few.  ``path`` is where
    the conflicting ids are kept for the quarantine (see :meth:`ScreenedTable.quarantined`).
    """
    records = buyer_records(raw.buyer_accounts)
    versions = place_versions(keep_each_landing(records.limit(0), records.select(*BUYER_RECORD_COLUMNS)))
    buyers = screen_buyers(raw.buyer_accounts)
    # Rows that disagree are versions, not conflicts.
    buyers = replace(buyers, groups=buyers.groups.withColumn("__greatest", F.col("__least")))
    orders, products, sellers = screen_orders(raw.order_headers), screen_products(raw.product_catalog), screen_sellers(raw.seller_accounts)
    lines = screen_lines(raw.order_lines, orders, buyers, products, sellers)
    periods = versions.select(
        F.col("customer_id").alias("buyer"),
        F.col("version").alias("buyer_version"),
        *["customer_unique_id", "city", "state"],
        F.when(F.col("version") > 1, F.col("valid_from")).alias("since"),
        F.col("valid_to").alias("until"),
    )
    held = (F.col("since").isNull() | (F.col("since") <= F.col("purchase_instant"))) & (
        F.col("until").isNull() | (F.col("purchase_instant") < F.col("until"))
    )
    sales = lines.clean.where(F.col("price").isNotNull()).join(periods, (F.col("customer_id") == F.col("buyer")) & held)
    names = ["order_id", "customer_id", "buyer_version", "customer_unique_id", "city", "state", "seller_id", "product_id", "order_date"]
    sales = sales.select(*names, uplift_low_price("price").alias("price"), F.col("freight_value").cast(MONEY).alias("freight_value"))
    return VersionedSales(versions, sales, Screening(buyers, orders, products, sellers, lines).quarantined(path=path))

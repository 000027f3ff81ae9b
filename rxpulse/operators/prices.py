"""What channels ask for medicines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxpulse.functions import text
from rxpulse.operators.partitioning import spread_if_narrow

MEDICINES = ("paracetamol", "ibuprofen", "aspirin", "amoxicillin", "penicillin")
# A number, with or without thousands commas and decimals, before the currency.
PRICE = rf"((?:[0-9]+|[0-9]{{1,3}}(?:,[0-9]{{3}})+)(?:\.[0-9]+)?)(?:{text.WHITESPACE_RUN})?[Ee][Tt][Bb]"


def medicine_offers(posts: DataFrame, medicines: Sequence[str] = MEDICINES) -> DataFrame:
    """Messages that name exactly one medicine and exactly one price."""
    rows = spread_if_narrow(posts.where(F.lower("message_text").contains("etb")).select("channel_name", "message_text"))
    found = rows.select("channel_name", text.words_present(F.col("message_text"), medicines).alias("named"),
                        F.regexp_extract_all("message_text", F.lit(PRICE), 1).alias("prices"))
    return found.where((F.size("named") == 1) & (F.size("prices") == 1)).select(
        F.col("named")[0].alias("medicine"), "channel_name",
        F.regexp_replace(F.col("prices")[0], ",", "").try_cast("double").alias("price"))


def medicine_price_comparison(posts: DataFrame, medicines: Sequence[str] = MEDICINES) -> DataFrame:
    """Per medicine and channel, the offers and their prices beside the median over all channels.

    Medians are lower medians.  Spark keeps one count per distinct price for them, not the offers.
    """
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY price)")
    offers = medicine_offers(posts, medicines)
    market = offers.groupBy("medicine").agg(median.alias("market_median"))
    return (offers.groupBy("medicine", "channel_name")
            .agg(F.count(F.lit(1)).alias("offers"), F.min("price").alias("min_price"), median.alias("median_price"),
                 F.max("price").alias("max_price")).join(market, "medicine"))

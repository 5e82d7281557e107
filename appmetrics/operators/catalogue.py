"""Resolution of app keys against the catalogue.

The catalogue (apps, channels, keys, categories, platforms) has a fixed size
that does not grow with the feeds, so it is broadcast to the fact loads; the
size is checked first and a shuffle join is used beyond the bound.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows above which a lookup is joined by shuffle instead of broadcast.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when it has at most ``limit`` rows, else leave it to a shuffle join.

    The count is one small job over a catalogue-sized table.
    """
    return F.broadcast(df) if df.limit(limit + 1).count() <= limit else df


@dataclass(frozen=True)
class Catalogue:
    products: DataFrame
    channels: DataFrame
    app_keys: DataFrame
    categories: DataFrame
    platforms: DataFrame


def key_catalogue(cat: Catalogue) -> DataFrame:
    """One row per app key with its app, channel, owner, labels and validity flags.

    Columns: productkey, product_id, channel_id, user_id, product_name,
    category_name, channel_name, platform_name, product_active, channel_active,
    has_product, has_channel, has_category, has_platform.  Keys whose app or
    channel is missing keep NULL attributes; the ``has_*`` flags say which part
    of the catalogue is missing.
    """
    p = cat.products.select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name"),
        F.col("category"), F.col("active").alias("product_active"), F.lit(True).alias("has_product"))
    c = cat.channels.select(
        "channel_id", "channel_name", "platform", F.col("active").alias("channel_active"),
        F.lit(True).alias("has_channel"))
    cg = cat.categories.select(F.col("id").alias("category"), F.col("name").alias("category_name"),
                               F.lit(True).alias("has_category"))
    pf = cat.platforms.select(F.col("id").alias("platform"), F.col("name").alias("platform_name"),
                              F.lit(True).alias("has_platform"))
    keys = cat.app_keys.select("productkey", "product_id", "channel_id", "user_id")
    out = (keys.join(p, "product_id", "left").join(c, "channel_id", "left")
           .join(cg, "category", "left").join(pf, "platform", "left"))
    return out.select(
        "productkey", "product_id", "channel_id", "user_id", "product_name", "category_name",
        "channel_name", "platform_name", "product_active", "channel_active",
        *[F.coalesce(F.col(f), F.lit(False)).alias(f)
          for f in ("has_product", "has_channel", "has_category", "has_platform")])


def resolvable(keys: DataFrame) -> DataFrame:
    """Keys whose app category and channel platform exist (active or not)."""
    return keys.filter(F.col("has_category") & F.col("has_platform"))


def active(keys: DataFrame) -> DataFrame:
    """Keys that resolve and whose app and channel are both active."""
    return resolvable(keys).filter((F.col("product_active") == 1) & (F.col("channel_active") == 1))

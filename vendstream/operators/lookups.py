"""Joins with the small lookup tables: machine sites and product short names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vendstream.functions import machine_label


def with_location(df: DataFrame, sites: DataFrame, code: str = "machine_code") -> DataFrame:
    """Add ``location``: the site of exactly that machine code, else ``""``.

    The site table grows with the fleet, so no broadcast is forced: the
    planner broadcasts it while its measured size is under the broadcast
    threshold and falls back to a shuffled join beyond it."""
    s = sites.select(F.col("machine_code").alias("_site_code"), F.col("location").alias("_site"))
    return (df.join(s, df[code] == s["_site_code"], "left")
              .withColumn("location", F.coalesce(F.col("_site"), F.lit("")))
              .drop("_site_code", "_site"))


def attach_locations(book: DataFrame, sites: DataFrame) -> DataFrame:
    """Every machine seen in the book with its location and display label.

    The location is looked up again from the sites table, so machines that
    share a label stay separate rows, keyed by code."""
    machines = book.select("machine_code").distinct()
    return (with_location(machines, sites)
            .select("machine_code", "location",
                    machine_label("location", "machine_code").alias("label")))


def attach_short_names(product_sales: DataFrame, aliases: DataFrame) -> DataFrame:
    """Add ``display_name``: the short name of exactly that product name, else
    the name itself. Applied after grouping, so two products with one short
    name stay two rows. The alias list grows with the catalogue, so, as with
    the sites, the planner picks a broadcast only while it is measured small."""
    a = aliases.select(F.col("product_name").alias("_alias_of"), "short_name")
    return (product_sales.join(a, F.col("product_name") == F.col("_alias_of"), "left")
            .withColumn("display_name", F.coalesce("short_name", "product_name"))
            .drop("_alias_of", "short_name"))

"""Finding snapshot dates offered on fetched dump index pages.

A page offers date D for city C when its html contains '<url_path of C>/D/'
with D in yyyy-MM-dd digit form. Each page is split at its dates, in time that
grows with its length; the city is then found by an equality
join on the path's last segment (broadcast: the catalogue has one row per
city) and confirmed by checking that the path ends with the city's url_path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A date between slashes; the second slash may open the next one.
DATE_SEGMENT = r"/([0-9]{4}-[0-9]{2}-[0-9]{2})(?=/)"
LAST_SEGMENT = r"([^/]*)$"


def offered_dates(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct (city_slug, snapshot_date) offered on any page, catalogued cities only."""
    # The text before each date ends with the path that the date belongs to.
    pieces, dates = F.split("html", DATE_SEGMENT), F.regexp_extract_all("html", F.lit(DATE_SEGMENT), 1)
    hits = pages.select(F.explode(F.arrays_zip(pieces.alias("_path"), dates.alias("snapshot_date"))).alias("_hit"))
    hits = hits.select("_hit.*").where(F.col("snapshot_date").isNotNull())
    hits = hits.withColumn("_segment", F.substring_index("_path", "/", -1))
    cities = catalog.select("city_slug", "url_path").withColumn(
        "_segment", F.regexp_extract("url_path", LAST_SEGMENT, 1)
    )
    found = hits.join(F.broadcast(cities), "_segment").where(F.col("_path").endswith(F.col("url_path")))
    return found.select("city_slug", "snapshot_date").distinct()


def discover_snapshots(pages: DataFrame, catalog: DataFrame) -> DataFrame:
    """Offered dates per catalogued city, ascending by city then date."""
    return offered_dates(pages, catalog).orderBy("city_slug", "snapshot_date")
